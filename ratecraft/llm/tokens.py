"""Encode batches of texts into token ids identical to those from the ``tokenizers`` library.

A byte-level tokenizer never merges across word boundaries, and most words recur. Each task therefore encodes every
distinct word once and caches the result, which is several times faster than encoding the full texts.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratecraft.llm.words import (
    sizes_to_offsets,
    strings_from_buffers,
    iter_chunk_slices,
    concat_ranges,
    utf8_buffers,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A chunk's row slice, its flattened token ids, and the token count of each text.
EncodedBatch = tuple[slice, np.ndarray, np.ndarray]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``path``, or the default tokenizer in ``TOKENIZER_DIR`` if omitted."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def splits_at_words(definition: str) -> bool:
    """Return whether encoding word by word is guaranteed to produce the same ids as encoding the full text."""
    config = json.loads(definition)
    splitter = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex")
        and not splitter["add_prefix_space"]
    )
    is_plain_bpe = model.get("type") == "BPE" and not any(
        model.get(name)
        for name in (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
    )
    may_span_words = any(
        token["lstrip"]
        or token["rstrip"]
        or not token["content"].isascii()
        or set(token["content"]) & set(" \n.,")
        for token in config["added_tokens"]
    )
    covers_all_bytes = (
        is_plain_bpe and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    return bool(
        is_byte_level
        and covers_all_bytes
        and not may_span_words
        and not config["normalizer"]
    )


def load(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[EncodedBatch]:
    """Encode each text in full. Works with any tokenizer."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for rows in iter_chunk_slices(texts, 2**15):
        encodings = tokenizer.encode_batch_fast(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        yield rows, np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


class WordEncoder:
    """Encoder with a per-word cache. Matches ``encode_texts`` for tokenizers that satisfy ``splits_at_words``.

    The ids of word k are ``ids[bounds[k]:bounds[k + 1]]``. The cache is cleared once it holds ``max_ids`` ids.
    """

    def __init__(self, tokenizer: Tokenizer, max_ids: int = 3_000_000) -> None:
        self.tokenizer, self.max_ids = tokenizer, max_ids
        self._forget()

    def __call__(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        for rows in iter_chunk_slices(texts, 2**20):
            words, text_bounds = _pretokenize(texts[rows])
            dict_encoded = words.dictionary_encode()
            cache_indices = self._numbers_of(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            starts = self.bounds[cache_indices]
            sizes = self.bounds[cache_indices + 1] - self.bounds[cache_indices]
            yield rows, self.ids[concat_ranges(starts, sizes)], np.diff(
                sizes_to_offsets(sizes)[text_bounds]
            )

    def _forget(self) -> None:
        self.words, self.ids, self.bounds = (
            [],
            np.empty(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _numbers_of(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any new words."""
        if len(self.ids) >= self.max_ids:
            self._forget()
        # Build the hash table from the input words and probe it with the cached words to keep the table small.
        positions = (
            pc.index_in(pa.chunked_array(self.words, pa.string()), unique_words)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(positions) + np.arange(len(cache_misses))
        self.words.append(unique_words.take(cache_misses))
        ids, bounds = _encode_distinct(self.tokenizer, self.words[-1])
        self.bounds, self.ids = np.append(
            self.bounds, len(self.ids) + bounds[1:]
        ), np.append(self.ids, ids)
        return cache_indices


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where the byte-level pre-tokenizer always splits. Return the words and each text's word offsets.

    Splits occur before a space that follows a visible character, and before a full stop, comma or newline that follows
    a letter. The only non-ASCII characters assumed to be visible are the accented Latin-1 letters.
    """
    data, bounds = utf8_buffers(texts)
    prev_byte, next_byte = data[:-1], data[1:]
    is_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_letter[1:] |= (data[:-2] == 0xC3) & (prev_byte[1:] | 0x20 != 0xB7)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (next_byte == ord(" ")) & (
        is_letter | ((prev_byte > 0x20) & (prev_byte < 0x7F))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_byte == ord(".")) | (next_byte == ord(",")) | (next_byte == ord("\n"))
    )
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return strings_from_buffers(data, word_bounds), np.searchsorted(word_bounds, bounds)


def _encode_distinct(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty words, returning the flattened token ids and each word's offsets into them."""
    data, bounds = utf8_buffers(words)
    # Concatenate up to 64 adjacent words into one input, provided the pre-tokenizer will split them again.
    last_byte = data[bounds[1:-1] - 1]
    first_byte = data[bounds[1:-1]]
    can_concat = (first_byte == ord(" ")) & (last_byte > 0x20) & (last_byte < 0x7F)
    can_concat[::64] = False
    phrases = strings_from_buffers(
        data, np.delete(bounds, 1 + np.flatnonzero(can_concat))
    )
    ids = np.concatenate(
        [
            np.empty(0, np.uint32),
            *(ids for _, ids, _ in encode_texts(tokenizer, phrases)),
        ]
    )
    # A byte-level token has one character per byte, so token lengths determine where each word's ids start.
    n_bytes = np.bincount(ids)
    used_ids = np.flatnonzero(n_bytes)
    n_bytes[used_ids] = [
        len(tokenizer.id_to_token(token_id)) for token_id in used_ids.tolist()
    ]
    return ids, np.searchsorted(sizes_to_offsets(n_bytes[ids]), bounds)
