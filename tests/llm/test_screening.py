"""Tests for Bloom filtering when a table is too large to broadcast: all matches pass, most other rows skip the shuffle."""

from collections import Counter

import pytest

from ratecraft.llm.corpus import KEY_COLUMNS, select_keyed_rows
from ratecraft.llm.exact_dedup import drop_exact_duplicates
from ratecraft.llm.line_dedup import drop_duplicate_lines
from ratecraft.llm.screening import split_by_bloom_filter
from ratecraft.operators.joins import BROADCAST_SETTING, fits_broadcast
from ratecraft.session import configured, materialise
from tests.llm.corpora import (
    documents,
    check_passthrough_and_collect,
    collect_row_counts,
)

FOOTER = "a footer that many pages share"
UNIQUE_ROWS = [(i, f"text {i}") for i in range(2000)] + [(-1, None)]
DUPLICATE_ROWS = [(doc_id, FOOTER) for doc_id in (None, *range(5000, 5200))]


@pytest.fixture
def little_to_broadcast(spark):
    with configured(spark, {BROADCAST_SETTING: "2000"}):
        yield


def test_bloom_filter_passes_all_matches_with_few_false_positives(
    spark, little_to_broadcast
):
    keyed_df = select_keyed_rows(documents(spark, UNIQUE_ROWS + DUPLICATE_ROWS))
    lookup_df = materialise(
        select_keyed_rows(documents(spark, DUPLICATE_ROWS)).select(*KEY_COLUMNS)
    )
    candidates, unmatched = (
        collect_row_counts(df, "doc_id", "row.text")
        for df in split_by_bloom_filter(keyed_df, lookup_df, KEY_COLUMNS)
    )
    assert not fits_broadcast(lookup_df) and candidates + unmatched == Counter(
        UNIQUE_ROWS + DUPLICATE_ROWS
    )
    assert candidates >= Counter(DUPLICATE_ROWS) and candidates.total() < len(
        DUPLICATE_ROWS
    ) + 0.03 * len(UNIQUE_ROWS)


def test_all_rows_pass_when_bloom_filter_would_saturate(spark, little_to_broadcast):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(-50, 0), materialise(spark.range(5000)), ["id"]
    )
    assert (candidates_df.count(), unmatched_df.count()) == (50, 0)


def test_bloom_filter_does_not_change_dedup_results(spark, little_to_broadcast):
    docs = documents(spark, UNIQUE_ROWS + DUPLICATE_ROWS)
    assert check_passthrough_and_collect(drop_exact_duplicates(docs), docs) == Counter(
        [*UNIQUE_ROWS, DUPLICATE_ROWS[-1]]
    )
    emptied_rows = [(doc_id, "") for doc_id, _ in DUPLICATE_ROWS[:-1]]
    assert check_passthrough_and_collect(drop_duplicate_lines(docs), docs) == Counter(
        [*UNIQUE_ROWS, *emptied_rows, DUPLICATE_ROWS[-1]]
    )
