"""Tests for MinHash fingerprints, Jaccard similarity estimates and LSH band matching."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from ratecraft.functions.draws import DEFAULT_SEED, mix_bits
from ratecraft.llm.fingerprints import (
    fingerprint,
    estimate_jaccard,
    find_matching_documents,
)
from ratecraft.llm.words import shingle_sets
from ratecraft.session import create_local_df
from tests.llm.corpora import documents, generate_text, get_shingles, collect_row_counts


def compute_similarities(spark, pairs):
    pairs_df = create_local_df(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(
            estimate_jaccard(*(fingerprint(col(name)) for name in pairs_df.columns))
        ).collect()
    ]


def test_jaccard_estimate_is_as_accurate_as_independent_permutations(spark):
    pairs = [
        (
            generate_text(seed, 400),
            f"{generate_text(seed, seed)} {generate_text(-seed, 400 - seed)}",
        )
        for seed in range(40, 390)
    ]
    shingle_pairs = [
        (get_shingles(left, 5), get_shingles(right, 5)) for left, right in pairs
    ]
    jaccard = np.array(
        [len(left & right) / len(left | right) for left, right in shingle_pairs]
    )
    z_scores = (compute_similarities(spark, pairs) - jaccard) / np.sqrt(
        jaccard * (1 - jaccard) / 130
    )
    assert abs(z_scores.mean()) < 0.2 and 0.85 < z_scores.std() < 1.15


def test_fingerprint_is_minimum_shingle_hash_per_permutation(spark):
    def hash_shingle(shingle):
        return shingle_sets(pa.array([" ".join(shingle)]), 5).hashes.item()

    texts = [generate_text("long", 200), "Two words", "again " * 30, ""]
    n_hashes = 16
    coefficients = mix_bits(
        mix_bits(np.full(32, DEFAULT_SEED, np.uint64)) + np.arange(32, dtype=np.uint64)
    )
    signatures = create_local_df(spark, zip(texts), "text string").select(
        "text", fingerprint(col("text"), 5, n_hashes)
    )
    for text, signature in signatures.collect():
        shingle_hashes = [hash_shingle(shingle) for shingle in get_shingles(text, 5)]
        for value, (a, b) in zip(
            signature, coefficients.reshape(-1, 2).tolist(), strict=True
        ):
            assert value % 2**32 == min(
                (((a | 1) * x + b) % 2**32 for x in shingle_hashes), default=2**32 - 1
            )


def test_similarity_of_null_empty_short_and_long_texts(spark):
    head = generate_text("head", 100_000)
    pairs = [
        (None, ""),
        ("One  word", "one word"),
        ("", "a"),
        ("a", "b"),
        (head, f"{head} {generate_text('tail', 100_000)}"),
    ]
    *short_scores, long_score = compute_similarities(spark, pairs)
    assert short_scores == [1, 1, 0, 0] and 0.35 < long_score < 0.65


def test_band_matches_are_verified_on_full_shingle_sets(spark):
    words = generate_text("text", 104).split()
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:84], words[21:])
    )
    rows = [
        (5, full_text),
        (5, full_text),
        (None, full_text),
        (3, at_threshold),
        (1, below_threshold),
    ]
    rows += [(6, None), (7, ""), (None, "alone")]
    actual = collect_row_counts(
        find_matching_documents(documents(spark, rows)),
        "doc_id",
        "component_id",
        "kept",
    )
    representatives = [(doc_id, doc_id, True) for doc_id in (3, 1, 6, 7, None)]
    assert actual == Counter(
        [(5, 3, False), (5, 3, False), (None, 3, False), *representatives]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_matching_documents(
        documents(spark, [])
    ).count() == 0 and not compute_similarities(spark, [])
