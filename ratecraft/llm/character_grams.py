"""Sparse text vectors built from hashed character n-grams.

Letters and combining marks are lower-cased, and all other characters are word separators. An n-gram never crosses a
word boundary, but may include one separator on each side of the word.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

# An odd multiplier with well-mixed bits: 2**32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)
# Counting uses about 80 bytes per character, so longer texts are processed in windows of this many characters.
_WINDOW = 2**18


class Vectors(NamedTuple):
    """Sparse text vectors in compressed sparse row (CSR) format.

    Text ``i`` has its ``buckets`` and ``values`` at ``bounds[i]:bounds[i + 1]`` and contains ``n_letters[i]`` letters.
    """

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    n_letters: np.ndarray

    @classmethod
    def stacked(cls, batches: Sequence["Vectors"]) -> "Vectors":
        """Concatenate batches of vectors, preserving their order."""
        buckets, values, bounds, n_letters = zip(*batches)
        offsets = np.concatenate([[0], *map(np.diff, bounds)]).cumsum()
        return cls(
            np.concatenate(buckets),
            np.concatenate(values),
            offsets,
            np.concatenate(n_letters),
        )

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the ``(buckets, values)`` of each text."""
        return (
            (self.buckets[start:end], self.values[start:end])
            for start, end in pairwise(self.bounds.tolist())
        )

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalised TF-IDF vectors. Sublinear TF scaling keeps any one n-gram from dominating."""
        values = (1 + np.log(self.values)) * idf.take(self.buckets)
        sizes = np.diff(self.bounds)
        norms = np.sqrt(
            np.add.reduceat(values * values, self.bounds[:-1][sizes > 0], dtype=float)
        )
        return self._replace(
            values=values / np.repeat(norms.astype(np.float32), sizes[sizes > 0])
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per bucket."""
        products = np.zeros((len(self.n_letters), matrix.shape[1]), np.float32)
        for row, (buckets, values) in enumerate(self.each()):
            products[row] = values @ matrix.take(buckets, axis=0)
        return products


@dataclass(frozen=True)
class Grams:
    """Hashing vectoriser that maps n-grams of 1 to ``longest`` characters into ``2**bits`` buckets."""

    longest: int = 3
    bits: int = 16

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.bits <= 22:
            raise ValueError(
                f"N-grams need at least one character, and 1 to 22 bits: {self}"
            )

    @property
    def n_buckets(self) -> int:
        """The number of hash buckets, which is the vector dimension."""
        return 2**self.bits

    def count(self, texts: Sequence[str]) -> Vectors:
        """Count n-grams per bucket for each text. Texts without letters produce empty vectors."""
        parts = []
        for is_long, group in groupby(texts, lambda text: len(text) > _WINDOW):
            parts += (
                map(self._count_in_windows, group)
                if is_long
                else [self._count_at_once(list(group))]
            )
        return parts[0] if len(parts) == 1 else Vectors.stacked(parts)

    def _count_at_once(self, texts: Sequence[str]) -> Vectors:
        codes, is_letter = _normalise_chars(f" {'  '.join(texts)} ")
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
        n_letters = np.add.reduceat(is_letter, np.cumsum(sizes) - sizes, dtype=np.int64)
        base_keys = (
            np.arange(
                len(texts) + 1,
                dtype=np.min_scalar_type(len(texts) << self.bits | 2**31),
            )
            << self.bits
        )
        in_word = (codes > 0) & np.repeat(n_letters > 0, sizes)
        prefixes = np.repeat(base_keys[:-1], sizes)
        keys = [
            (prefixes[: len(buckets)] | buckets)[mask]
            for buckets, mask in self._by_length(codes, in_word)
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        buckets = (keys & (self.n_buckets - 1)).astype(np.intp)
        return Vectors(
            buckets,
            counts.astype(np.float32),
            np.searchsorted(keys, base_keys),
            n_letters,
        )

    def _count_in_windows(self, text: str) -> Vectors:
        """Count a long text in windows. Each n-gram is counted in the window where it starts and may extend past it."""
        padded = f" {text} "
        counts = np.zeros(self.n_buckets, np.int64)
        n_letters = 0
        for start in range(0, len(padded), _WINDOW):
            codes, is_letter = _normalise_chars(
                padded[start : start + _WINDOW + self.longest - 1]
            )
            n_letters += np.count_nonzero(is_letter[:_WINDOW])
            window_buckets = [
                buckets[:_WINDOW][mask[:_WINDOW]]
                for buckets, mask in self._by_length(codes, codes > 0)
            ]
            counts += np.bincount(
                np.concatenate(window_buckets), minlength=self.n_buckets
            )
        buckets = np.flatnonzero(counts * (n_letters > 0))
        return Vectors(
            buckets,
            counts[buckets].astype(np.float32),
            np.array([0, len(buckets)]),
            np.array([n_letters]),
        )

    def _by_length(
        self, codes: np.ndarray, in_word: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket at every start position and a mask of the within-word n-grams."""
        hashes = np.zeros_like(codes)
        inner_letters = np.ones(len(codes), bool)
        for offset in range(min(self.longest, len(codes))):
            n_grams = len(codes) - offset
            hashes = (
                (hashes ^ (hashes >> 15))[:n_grams] + codes[offset:] + 1
            ) * _MULTIPLIER
            if offset > 1:
                inner_letters = inner_letters[:n_grams] & in_word[offset - 1 : -1]
            yield hashes >> (32 - self.bits), (
                inner_letters if offset > 1 else in_word[:n_grams] | in_word[offset:]
            )


def _normalise_chars(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's lower-case code point (0 for separators) and a mask of the letters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    unique_points = np.flatnonzero(np.bincount(code_points))
    codes = np.zeros(unique_points[-1] + 1, np.uint32)
    is_letter = np.zeros(unique_points[-1] + 1, bool)
    for code_point in unique_points.tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            codes[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return codes.take(code_points), is_letter.take(code_points)
