"""Tests for importance weighting and sampling against pure-Python references. All texts are synthetic."""

import hashlib
import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ratecraft.catalogue import get_equivalent_sql
from ratecraft.llm import importance
from ratecraft.llm.importance import (
    Features,
    ImportanceModel,
    sample_by_weight,
    importance_weights,
    resample,
)
from ratecraft.llm.queries import importance_draw
from tests.llm.corpora import (
    ascii_lower,
    documents,
    run_corpus_sql,
    check_passthrough_and_collect,
    generate_text,
    collect_row_counts,
)
from tests.support import assert_same_rows

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def extract_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text or ""))


def get_ngram_buckets(text, features):
    words = extract_words(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, features.longest + 1)
        for start in range(len(words) - n + 1)
    )
    return [
        zlib.crc32(" ".join(ngram).encode()) % features.n_buckets for ngram in ngrams
    ]


def reference_sample(rows, target, features, fraction, min_words):
    source_counts, target_counts = (
        Counter(
            bucket for _, text in table for bucket in get_ngram_buckets(text, features)
        )
        for table in (rows, target)
    )
    source_total, target_total = (
        counts.total() + features.n_buckets for counts in (source_counts, target_counts)
    )
    scored = []
    for doc_id, text in rows:
        buckets = get_ngram_buckets(text, features)
        weight = sum(
            math.floor(
                1000
                * math.log(
                    (target_counts[b] + 1)
                    * source_total
                    / ((source_counts[b] + 1) * target_total)
                )
            )
            for b in buckets
        )
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append(
            (
                len(extract_words(text)) < min_words,
                -score,
                doc_id is None,
                doc_id,
                len(buckets),
                weight,
                score,
            )
        )
    sample_size = math.floor(fraction * sum(not row[0] for row in scored))
    return Counter(
        (*row[3:], rank if rank <= sample_size else None)
        for rank, row in enumerate(sorted(scored), 1)
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aB9é語 \x00\n_"), min_size=1, max_size=6),
    st.integers(1, 4),
    st.sampled_from([7, 999, 70_000]),
)
def test_features_do_not_cross_text_boundaries(texts, max_n, n_buckets):
    features = Features(max_n, n_buckets)
    n_words, n_features, buckets = features.of(pa.array(["skipped", *texts])[1:])
    assert n_words.tolist() == [len(extract_words(text)) for text in texts]
    assert n_features.tolist() == [
        len(get_ngram_buckets(text, features)) for text in texts
    ]
    assert buckets.tolist() == [
        bucket for text in texts for bucket in get_ngram_buckets(text, features)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aB語 \x00-", max_size=30), min_size=1, max_size=5),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_windowed_features_match_full_text_features(texts, max_n, window):
    features = Features(max_n, 999)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(importance, "_WINDOW_BYTES", window)
        n_words, n_features, buckets = features.of(pa.array(texts))
    assert n_words.tolist() == [len(extract_words(text)) for text in texts]
    actual = np.split(buckets, n_features.cumsum()[:-1])
    assert [sorted(text_buckets) for text_buckets in actual] == [
        sorted(get_ngram_buckets(text, features)) for text in texts
    ]


def test_long_text_is_featurized_in_bounded_memory():
    texts = pa.array(["so it is " * 3_000_000])
    tracemalloc.start()
    n_words, n_features, buckets = Features(2).of(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (n_words.item(), n_features.item()) == (9_000_000, 17_999_999)
    assert peak < 2 * buckets.nbytes + 2**26


@pytest.mark.parametrize(
    "features, n_targets", [(Features(1), 4), (Features(3, 101), 4), (Features(), 0)]
)
def test_weights_and_sample_match_reference_on_edge_cases(
    spark, as_if_large, features, n_targets
):
    rows = [
        (doc_id, generate_text(doc_id % 90, doc_id % 40)) for doc_id in range(-5, 150)
    ]
    rows += [
        (None, generate_text(7, 30)),
        (200, None),
        (201, ""),
        (202, "?!"),
        (203, generate_text("long", 150_000)),
        *[rows[44]] * 70,
    ]
    target = [
        (1, generate_text(39, 39).upper()),
        (2, None),
        (3, generate_text(7, 30)),
        (3, generate_text(7, 30)),
    ][:n_targets]
    weighted = importance_weights(
        documents(spark, rows), documents(spark, target), features
    )
    assert collect_row_counts(
        sample_by_weight(weighted, 0.25, 5), *COLUMNS
    ) == reference_sample(rows, target, features, 0.25, 5)


def test_score_ties_are_broken_by_smallest_id(spark):
    weighted = spark.range(6).selectExpr(
        "nullif(id, 0) doc_id", "0L version", "20L n_words", "0L weight"
    )
    tied_docs = (
        sample_by_weight(weighted)
        .withColumn("weight", -col("score"))
        .drop("score", "rank")
    )
    assert dict(
        collect_row_counts(sample_by_weight(tied_docs, 0.7), "doc_id", "rank").keys()
    ) == {**{doc_id: doc_id for doc_id in range(1, 5)}, 5: None, None: None}


def test_resample_favours_target_and_preserves_columns(spark):
    topic = generate_text("topic", 400).split()
    rows = [
        (n, " ".join(topic[n : n + 30]) if n % 10 == 0 else generate_text(n, 30))
        for n in range(200)
    ]
    docs = documents(spark, rows)
    assert check_passthrough_and_collect(
        resample(docs, documents(spark, [(0, " ".join(topic * 20))])), docs
    ) == Counter(rows[::10])


def test_incrementally_fitted_and_reloaded_model_matches_reference_sample(
    spark, tmp_path
):
    rows = [(n, generate_text(n % 25, n)) for n in range(60)] + [
        (None, generate_text(3, 9)),
        (61, None),
    ]
    target = [(1, generate_text(7, 30))]
    features = Features(2, 501)
    path = str(tmp_path / "model.json")
    model = ImportanceModel.fit(
        documents(spark, []), documents(spark, target), features
    )
    model.including(documents(spark, rows[:20])).save(spark, path)
    weighted = (
        ImportanceModel.load(spark, path)
        .including(documents(spark, rows[20:]))
        .weigh(documents(spark, rows))
    )
    assert collect_row_counts(
        sample_by_weight(weighted, 0.25, 5), *COLUMNS
    ) == reference_sample(rows, target, features, 0.25, 5)


def test_streaming_weights_match_batch_and_high_weight_documents_are_closer_to_target(
    spark, tmp_path
):
    topic = generate_text("topic", 100).split()
    docs = documents(
        spark,
        [
            (n, " ".join(topic[n : n + 30]) if n % 10 == 0 else generate_text(n, 30))
            for n in range(80)
        ],
    )
    target = documents(spark, [(0, " ".join(topic * 20))])
    model = ImportanceModel.fit(docs, target)
    docs.write.parquet(str(tmp_path / "crawl"))
    writer = model.weigh(
        spark.readStream.schema("doc_id long, text string").parquet(f"{tmp_path}/crawl")
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "state")
    )
    assert query.awaitTermination(120)
    weighted = spark.read.parquet(str(tmp_path / "out"))
    assert collect_row_counts(weighted, "*") == collect_row_counts(
        importance_weights(docs, target), "*"
    )
    high_weight_docs = docs.join(weighted.filter("weight > 0"), "doc_id", "semi")
    assert (
        0
        == model.divergence(target)
        < model.divergence(high_weight_docs)
        < model.divergence()
    )


def test_empty_input_returns_no_rows(spark):
    empty_docs = documents(spark, [])
    assert (
        check_passthrough_and_collect(resample(empty_docs, empty_docs), empty_docs)
        == Counter()
    )


def test_query_matches_equivalent_sql(spark, small):
    assert_same_rows(
        importance_draw(spark, small),
        run_corpus_sql(get_equivalent_sql(importance_draw), small),
    )
