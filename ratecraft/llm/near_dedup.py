"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Standard banding computes new hashes for every table. Tensoring computes two small collections of half keys, and uses
each pair of a left and a right half as the key of one table. With the defaults, 2 x 24 half keys of 4 hashes give 576
tables of 8 hashes from 192 hash functions instead of 4,608.

A table key can only collide if both its halves do. Pairs are therefore built only from half keys shared with another
document, so most documents never get a table key.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, explode, xxhash64

from ratecraft.llm.corpus import filter_kept_documents
from ratecraft.llm.linking import cluster_verified_duplicates
from ratecraft.llm.minhash import SimilarityConfig, compute_sketches
from ratecraft.llm.verification import BLOCK_SHINGLES


def tensor_shape(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the number of hashes per half key and of half keys per collection.

    The false negative rate at ``threshold`` is at most ``miss_rate``. A pair is missed if no left half matches or no
    right half does. Each half key uses the most hashes, from one to four, that keep its collision probability at the
    threshold at least 1/3.
    """
    if not 0 < miss_rate < 1:
        raise ValueError(f"The miss rate must lie between 0 and 1, not {miss_rate}")
    hashes_per_half = max(
        [1, *(count for count in range(1, 5) if threshold**count >= 1 / 3)]
    )
    mismatch_prob = 1 - threshold**hashes_per_half
    return hashes_per_half, (
        math.ceil(math.log(miss_rate / 2, mismatch_prob)) if mismatch_prob else 1
    )


def table_keys(nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``bucket`` by hashing each of the node's even ``keys`` with each of its odd ones."""
    with_right_keys = nodes.withColumn(
        "rights", F.filter("keys", lambda key: key % 2 != 0)
    )
    with_left_key = with_right_keys.withColumn(
        "left", explode(array_except("keys", "rights"))
    )
    key_pairs = with_left_key.withColumn("right", explode("rights"))
    return key_pairs.select(*nodes.columns, xxhash64("left", "right").alias("bucket"))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    miss_rate: float = 1e-5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, version, n_shingles, component_id, kept`` for each input row.

    Documents are linked when their full shingle sets are verified to meet the similarity threshold. ``component_id``
    is the smallest ``doc_id`` in the connected component, and that document is marked ``kept``. A pair exactly at the
    threshold is missed as a candidate with probability ``miss_rate``, and more similar pairs far less often.
    ``block_shingles`` limits how many shingles a task compares at once.

    Null texts and texts without words are never linked. ``component_id`` is null only if no member has an id.
    Duplicate rows get the same result. Other columns are ignored, and empty input returns an empty result.
    """
    hashes_per_half, n_halves = tensor_shape(similarity.threshold, miss_rate)
    sketches = compute_sketches(docs, similarity, 2 * n_halves, hashes_per_half)
    return cluster_verified_duplicates(
        docs, sketches, table_keys, similarity, block_shingles
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from ``find_near_duplicates``, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))
