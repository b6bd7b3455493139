"""Extract terms from a batch of texts for lexicon matching and linear models.

A term is either a lowercase alphanumeric word or a stem, which is a word prefix followed by ``*``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecraft.llm.words import (
    sizes_to_offsets,
    strings_from_buffers,
    find_runs,
    utf8_buffers,
)

STEM_LENGTHS = (4, 6)

# Unicode ranges for Latin-1, general and CJK punctuation.
_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_IS_WORD_BYTE = np.array([code > 0x7F or chr(code).isalnum() for code in range(256)])


class TokenizedTexts:
    """Texts split into words and dictionary-encoded for fast lookups."""

    def __init__(self, texts: pa.Array) -> None:
        data, bounds = utf8_buffers(
            pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION, " ")
        )
        is_word_byte = _IS_WORD_BYTE.take(data)
        starts, ends = find_runs(is_word_byte, bounds)
        encoded = strings_from_buffers(
            data[is_word_byte], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        self.n_words = np.diff(np.searchsorted(starts, bounds))
        self._rows = np.repeat(np.arange(len(texts)), self.n_words)
        self._codes = encoded.indices.to_numpy()
        self._forms = [
            encoded.dictionary,
            *(_stems(encoded.dictionary, length) for length in STEM_LENGTHS),
        ]

    def terms(self) -> pa.Array:
        """Return the distinct terms across all texts."""
        return pa.concat_arrays(self._forms).drop_null().unique()

    def counts(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the given terms in each text, returning sorted row indices, term indices and non-zero counts."""
        packed_keys = []
        for form in self._forms:
            term_ids = (
                pc.index_in(form, terms).fill_null(-1).to_numpy().take(self._codes)
            )
            matches = np.flatnonzero(term_ids >= 0)
            packed_keys.append(self._rows[matches] << 32 | term_ids[matches])
        unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        return *np.divmod(unique_keys, 2**32), counts

    def hits(self, lexicons: Sequence[Sequence[str]]) -> np.ndarray:
        """Count the words that match exactly or by stem, per lexicon and text. Supports up to 63 lexicons."""
        term_masks: dict[str, int] = {}
        for bit, lexicon in enumerate(lexicons):
            term_masks |= {term: term_masks.get(term, 0) | 1 << bit for term in lexicon}
        terms = pa.array(list(term_masks), pa.string())
        masks = np.array([*term_masks.values(), 0])
        form_masks = [
            masks[pc.index_in(form, terms).fill_null(-1).to_numpy()]
            for form in self._forms
        ]
        word_masks = np.bitwise_or.reduce(form_masks).take(self._codes)
        rows, word_masks = self._rows[word_masks > 0], word_masks[word_masks > 0]
        return np.array(
            [
                np.bincount(rows, word_masks >> bit & 1, len(self.n_words))
                for bit in range(len(lexicons))
            ]
        )


def _stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "", "*"
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)
