"""Tests for splitting documents into balanced, contiguous shards."""

import zlib
from collections import Counter
from importlib import resources

import numpy as np
import pandas as pd

from ratecraft.llm.queries import balanced_shards
from ratecraft.llm.sharding import shard_documents, write_shards
from tests.llm.corpora import (
    documents,
    run_corpus_sql,
    check_passthrough_and_collect,
    generate_text,
)
from tests.support import assert_same_rows


def test_written_shards_are_contiguous_balanced_and_complete(
    spark, as_if_large, tmp_path
):
    rows = [(None, "no id"), (None, None), (-5, ""), *[(7, "a crowd of répeats")] * 300]
    rows += [(i * 37 % 601, generate_text(i, i % 20)) for i in range(600)]
    docs = documents(spark, rows)
    write_shards(docs, str(tmp_path / "shards"), 7)
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert check_passthrough_and_collect(shards_df.select("row.*"), docs) == Counter(
        rows
    )

    assignments = (
        shards_df.select("shard", "slot", "row.doc_id", "row.text")
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    sizes = assignments.text.fillna("").str.encode("utf-8").str.len() + 1
    assert assignments.doc_id.fillna(-np.inf).is_monotonic_increasing
    assert (assignments.groupby("shard").cumcount() == assignments.slot).all() and set(
        assignments.shard
    ) == set(range(7))
    assert (
        sizes.groupby(assignments.shard).sum() - sizes.sum() / 7
    ).abs().max() <= sizes.max()


def test_assigns_slots_in_partitions_without_shard_boundary(spark, as_if_large):
    assignments = shard_documents(
        documents(spark, [(i, "x") for i in range(90)]), 2
    ).collect()
    assert {row.row.doc_id: (row.shard, row.slot) for row in assignments} == {
        n: divmod(n, 45) for n in range(90)
    }


def test_handles_oversized_document_and_empty_table(spark):
    assignments = shard_documents(
        documents(spark, [(1, "a"), (2, "x" * 3_000_000), (3, "b")]), 5
    ).collect()
    assert sorted((row.row.doc_id, row.shard, row.slot) for row in assignments) == [
        (1, 0, 0),
        (2, 2, 0),
        (3, 4, 0),
    ]
    assert shard_documents(documents(spark, []), 4).count() == 0


def test_query_matches_reference_sql_and_checksums(spark, medium):
    result = balanced_shards(spark, medium).toArrow()
    statement = resources.files("ratecraft.llm").joinpath("shard_slots.sql").read_text()
    assert_same_rows(
        result.drop_columns("text_crc32"), run_corpus_sql(statement, medium)
    )
    joined = result.to_pandas().merge(pd.read_parquet(f"{medium}/documents.parquet"))
    assert joined.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in joined.text
    ]


def test_query_matches_reference_prefix_sum(spark, small):
    texts = (
        pd.read_parquet(f"{small}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )
    sizes = {doc_id: len(text.encode()) + 1 for doc_id, text in texts.items()}
    expected, offset, shard_counts = {}, 0, Counter()
    for doc_id, size in sizes.items():
        shard = 16 * (2 * offset + size) // (2 * sum(sizes.values()))
        expected[doc_id], offset = (shard, shard_counts[shard]), offset + size
        shard_counts[shard] += 1
    assert {
        row.doc_id: (row.shard, row.slot)
        for row in balanced_shards(spark, small).collect()
    } == expected
