"""Tests for quotient filters and exact deduplication."""

import hashlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecraft.catalogue import get_equivalent_sql
from ratecraft.llm import exact_dedup
from ratecraft.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from ratecraft.llm.queries import exact_duplicates
from ratecraft.llm.quotient_filter import build, entries, merge
from ratecraft.session import configured
from tests.llm.corpora import (
    documents,
    run_corpus_sql,
    check_passthrough_and_collect,
    generate_text,
    collect_row_counts,
)
from tests.support import assert_same_rows

LONG = generate_text("long", 200_000)
ROWS = [
    *[
        (1, "same"),
        (7, "same"),
        (7, "same"),
        (None, "same"),
        (2, "Same"),
        (3, "same "),
        (3, "other"),
    ],
    *[
        (4, None),
        (5, ""),
        (None, "nameless"),
        (8, LONG),
        (9, LONG),
        (10, LONG[:-1] + "!"),
    ],
    *((100 + i, "crowd") for i in range(900)),
]


def expected_groups():
    for doc_id, text in ROWS:
        matching_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(matching_ids), doc_id == keep_id, hashlib.sha256(
            (text or "").encode()
        ).hexdigest()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 20) | st.integers(0, 2**62 - 1)), min_size=1, max_size=5
    )
)
def test_merging_filters_sums_counts_exactly(partitions):
    filters = [
        build(*np.unique(np.array(partition, np.int64), return_counts=True))
        for partition in partitions
    ]
    assert list(zip(*entries(merge(filters)))) == sorted(
        Counter(value for partition in partitions for value in partition).items()
    )


def test_filter_does_not_store_quotients():
    fingerprints = np.unique(np.random.default_rng(1).integers(0, 2**32, 2**16))
    quotient_filter = build(fingerprints, np.ones(len(fingerprints), np.int64))
    assert 8 * sum(map(len, quotient_filter[2:])) / len(fingerprints) < 18.1


def test_filter_count_is_bounded_with_many_slabs_and_partitions(spark, monkeypatch):
    n_filters = spark.sparkContext.accumulator(0)

    def build_spy(fingerprints, counts):
        n_filters.add(1)
        return build(fingerprints, counts)

    monkeypatch.setattr(exact_dedup, "build", build_spy)
    values = spark.range(0, 60_000, 1, 20).selectExpr(
        "shiftrightunsigned(xxhash64(if(id % 3 = 0, 0, id % 50021)), 16)"
    )
    expected = {
        value: n
        for value, n in Counter(values.toArrow()[0].to_pylist()).items()
        if n > 1
    }
    with configured(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert (
            dict(find_duplicate_fingerprints(values, slab_rows=600).collect())
            == expected
        )
    # 10 coarse filters per input partition, then 10 fine filters for each of 10 merge groups x 10 coarse slabs.
    assert n_filters.value == 20 * 10 + 10**3


def test_byte_verification_separates_colliding_fingerprints(spark, as_if_large):
    result = find_exact_duplicates(documents(spark, ROWS), fingerprint_bits=2)
    assert collect_row_counts(
        result, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == Counter(expected_groups())


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    expected = {row for row, group in zip(ROWS, expected_groups()) if group[3]}
    assert check_passthrough_and_collect(drop_exact_duplicates(docs), docs) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert not check_passthrough_and_collect(drop_exact_duplicates(docs), docs)


def test_query_matches_equivalent_sql(spark, medium):
    assert_same_rows(
        exact_duplicates(spark, medium),
        run_corpus_sql(get_equivalent_sql(exact_duplicates), medium),
    )
