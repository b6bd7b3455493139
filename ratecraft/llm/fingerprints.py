"""Document fingerprints: short MinHash signatures that can be stored and compared in place of the texts."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    explode,
    lit,
    size,
    zip_with,
)

from ratecraft.llm.linking import cluster_verified_duplicates
from ratecraft.llm.minhash import (
    SimilarityConfig,
    to_arrow_lists,
    minhash_signatures,
    compute_sketches,
)
from ratecraft.llm.verification import BLOCK_SHINGLES
from ratecraft.llm.words import iter_chunk_slices, shingle_sets

# A pair with a Jaccard similarity of 0.8 matches on at least one LSH band in all but 3 of 100,000 cases.
N_BANDS, BAND_HASHES = 26, 5


def fingerprint(
    text: Column, shingle_words: int = 5, n_hashes: int = N_BANDS * BAND_HASHES
) -> Column:
    """Compute the MinHash signature of a whole text as an array of ``n_hashes`` integers.

    The signature depends only on the text and ignores differences in ASCII case and whitespace. Null texts and texts
    without words all share the same signature.
    """

    @arrow_udf("array<int>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        chunks = (
            minhash_signatures(shingle_sets(texts[row_slice], shingle_words), n_hashes)
            for row_slice in iter_chunk_slices(texts)
        )
        return pa.chunked_array(
            [to_arrow_lists(chunk.view("int32")) for chunk in chunks],
            pa.list_(pa.int32()),
        ).combine_chunks()

    return compute_signatures(coalesce(text, lit("")))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts as the fraction of positions where their fingerprints match."""
    matches = zip_with(left, right, lambda x, y: x == y)
    return size(array_remove(matches, False)) / size(left)


def find_matching_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    n_bands: int = N_BANDS,
    band_hashes: int = BAND_HASHES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, version, n_shingles, component_id, kept`` per input row.

    Documents are joined on the LSH bands of their fingerprints, then linked if their full shingle sets meet the
    similarity threshold. ``component_id`` is the smallest ``doc_id`` in the connected component, or null if no member
    has an ID. Null texts and texts without words match nothing. Duplicate rows get the same result. Other columns are
    ignored, and empty input produces empty output.
    """

    def bucket_by_band(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("bucket", explode("keys"))

    return cluster_verified_duplicates(
        docs,
        compute_sketches(docs, similarity, n_bands, band_hashes),
        bucket_by_band,
        similarity,
        BLOCK_SHINGLES,
    )
