"""Vectorised tokenisation and shingling of text batches into flat arrays of hashes.

Texts are split into words on ASCII whitespace, with A-Z lower-cased. Each flat array has an offsets array, ``bounds``:
the items of text ``i`` are ``bounds[i]:bounds[i + 1]``.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecraft.functions.draws import mix_bits

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """Each word's hash and its starting byte offset in the concatenated texts."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


class ShingleSets(NamedTuple):
    """Each text's distinct shingle hashes."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each text."""
        return np.diff(self.bounds)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the hashes in each ``[start, end)`` range, modulo 2**64."""
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)]
    )
    return prefix_sums[ends] - prefix_sums[starts]


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets. Texts must be non-null."""
    large_strings = texts.cast(pa.large_string())
    _, offsets_buffer, data = large_strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes without copying them. Offsets must fall on character boundaries."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def iter_chunk_slices(texts: pa.Array, n_bytes: int = 2**19) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``n_bytes``, to keep working arrays small at any batch size."""
    chunk_ids = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // n_bytes
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    yield from (
        slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)])
    )
    # Workers are reused, and would otherwise hold their peak memory through all later stages.
    pa.default_memory_pool().release_unused()


def iter_byte_windows(
    data: np.ndarray | pa.Buffer, separator: bytes, n_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield byte ranges covering ``data``, splitting at the first ``separator`` at least ``n_bytes`` into each."""
    pattern, start = re.compile(separator), 0
    while match := pattern.search(data, start + n_bytes):
        yield start, match.start()
        start = match.start()
    yield start, len(data)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of True in a byte mask, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_words(texts: pa.Array) -> HashedWords:
    """Split texts into words and hash each one, eight bytes at a time."""
    data, offsets = utf8_buffers(pc.ascii_lower(texts))
    starts, ends = find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(block_starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - bytes_left, 0)).astype(np.uint64)
        return mix_bits(
            (uint64_windows[block_starts] << excess_bits)
            + bytes_left.astype(np.uint64) * HASH_BASE
        )

    hashes = hash_blocks(starts, ends - starts)
    long_idx = np.flatnonzero(ends - starts > 8)
    n_extra = (ends[long_idx] - starts[long_idx] - 1) // 8
    block_starts = np.repeat(starts[long_idx], n_extra) + 8 * concat_ranges(
        np.ones(len(long_idx), np.int64), n_extra
    )
    hashes[long_idx] += np.add.reduceat(
        hash_blocks(block_starts, np.repeat(ends[long_idx], n_extra) - block_starts),
        sizes_to_offsets(n_extra)[:-1],
    )
    return HashedWords(hashes, starts, np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles. Shorter texts have one shingle, or none without words."""
    words = hash_words(texts)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    text_starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(text_starts, n_words)] = words.hashes
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        rolling_hashes *= HASH_BASE
        rolling_hashes += padded[position : position + len(rolling_hashes)]
    sizes = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    hashes = mix_bits(rolling_hashes[concat_ranges(text_starts, sizes)])
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    distinct_idx = np.flatnonzero(is_first[:-1])
    return ShingleSets(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))
