"""MinHash signatures of shingle sets (Broder, 1997) and the sketch table used to find similar documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratecraft.functions.draws import DEFAULT_SEED, mix_bits
from ratecraft.llm.corpus import select_keyed_texts, configure_arrow_batch_size
from ratecraft.llm.words import (
    HASH_BASE,
    ShingleSets,
    iter_chunk_slices,
    shingle_sets,
    range_sums,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words, and the minimum Jaccard similarity of shingle sets for two texts to be near duplicates."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding never excludes a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**4).as_integer_ratio()


def minhash_signatures(
    sets: ShingleSets, n_hashes: int, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Return one row per text with its minimum shingle hash under each of ``n_hashes`` permutations.

    The permutations are ``a * x + b`` modulo 2**32 with odd ``a``, the universal multiply-add family. An empty set
    gets the maximum uint32 value in every position.
    """
    coefficients = mix_bits(
        mix_bits(np.full(2 * n_hashes, seed, np.uint64))
        + np.arange(2 * n_hashes, dtype=np.uint64)
    )
    multipliers, increments = coefficients.astype(np.uint32).reshape(n_hashes, 2).T
    shingles = sets.hashes.astype(np.uint32)
    non_empty = np.flatnonzero(sets.sizes)
    starts = sets.bounds[non_empty]
    permuted = np.empty_like(shingles)
    signatures = np.full(
        (n_hashes, len(sets.sizes)), np.iinfo(np.uint32).max, np.uint32
    )
    for row, multiplier, increment in zip(signatures, multipliers | 1, increments):
        np.multiply(shingles, multiplier, out=permuted)
        permuted += increment
        row[non_empty] = np.minimum.reduceat(permuted, starts)
    return signatures.T


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, n_bands: int, band_hashes: int
) -> DataFrame:
    """Return ``doc_id, version, n_shingles``, the shingle set ``digest`` and the LSH band ``keys`` for each input row.

    Each key hashes ``band_hashes`` signature values with the band index. Its lowest bit is the parity of that index.
    """
    configure_arrow_batch_size(docs.sparkSession)
    schema = (
        "doc_id long, version long, n_shingles long, digest binary, keys array<long>"
    )
    return select_keyed_texts(docs).mapInArrow(
        partial(_sketch_batches, similarity.shingle_words, n_bands, band_hashes), schema
    )


def _sketch_batches(
    width: int, n_bands: int, band_hashes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bands = np.arange(n_bands, dtype=np.uint64)
    for batch in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        sets = shingle_sets(batch["text"], width)
        keys = bands * HASH_BASE
        for values in np.split(
            minhash_signatures(sets, n_bands * band_hashes), band_hashes, axis=1
        ):
            keys = mix_bits(keys + values)
        digest_inputs = sets.hashes, mix_bits(sets.hashes)
        hash_sums = [
            range_sums(hashes, sets.bounds[:-1], sets.bounds[1:])
            for hashes in digest_inputs
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "n_shingles": sets.sizes,
                "digest": pa.array(
                    [pair.tobytes() for pair in np.column_stack(hash_sums)], pa.binary()
                ),
                "keys": to_arrow_lists((keys << 1 | bands % 2).view(np.int64)),
            }
        )
