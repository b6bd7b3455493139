"""Exact deduplication using counting quotient filters, with byte-for-byte verification.

1. Each partition counts its text fingerprints in quotient filters, one per slab (bucket) of the fingerprint space.
2. Filters are merged by slab. A text with a billion duplicates needs only one counter per partition. Merging runs in
   two stages, coarse slabs and then fine slabs, so filters stay well filled regardless of the number of slabs.
3. Only texts whose fingerprint occurs more than once are compared, so collisions affect runtime but not correctness.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    lit,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecraft.llm.corpus import KEY_COLUMNS, filter_kept_documents, select_keyed_texts
from ratecraft.llm.quotient_filter import SCHEMA, QuotientFilter, build, entries, merge
from ratecraft.llm.screening import split_by_bloom_filter
from ratecraft.operators.joins import fits_broadcast, join_totals
from ratecraft.session import materialise

# Approximate maximum number of fingerprints that a task merges at a time.
SLAB_ROWS = 2**17

_FILTERS_SCHEMA = f"slab long, {SCHEMA}"


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Group identical texts and return ``doc_id, version, keep_id, group_size, kept, text_sha256`` per input row.

    Texts are compared byte for byte, with null treated as empty. The largest ``doc_id`` in each group is kept;
    ``keep_id`` is null only if no row in the group has an ID. ``group_size`` includes duplicate rows, and all duplicate
    rows of the kept document are marked as kept. Other columns are ignored, and empty input produces empty output.

    Among n distinct texts, about one in ``2**fingerprint_bits / n`` is a false positive that still has to be compared.
    """
    if not 1 <= fingerprint_bits <= 62:
        raise ValueError(f"A fingerprint has 1 to 62 bits, not {fingerprint_bits}")
    texts = select_keyed_texts(docs).withColumn(
        "fingerprint", shiftrightunsigned("version", 64 - fingerprint_bits)
    )
    duplicate_counts = materialise(
        find_duplicate_fingerprints(texts.select("fingerprint"))
    )
    if fits_broadcast(duplicate_counts):
        with_counts = texts.join(broadcast(duplicate_counts), "fingerprint", "left")
    else:
        candidates, non_candidates = split_by_bloom_filter(
            texts, duplicate_counts, ["fingerprint"]
        )
        with_counts = join_totals(
            candidates, duplicate_counts, ["fingerprint"], "n_rows", "left"
        )
        with_counts = with_counts.unionByName(non_candidates, allowMissingColumns=True)
    candidate_text = when(col("n_rows") > 1, col("text")).alias("text")
    hashed_docs = materialise(
        with_counts.select(
            *KEY_COLUMNS, sha2("text", 256).alias("text_sha256"), candidate_text
        )
    )

    unique_docs = hashed_docs.where("text is null").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    results = unique_docs.unionByName(
        _verify_duplicates(hashed_docs.where("text is not null"))
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return results.select(*KEY_COLUMNS, "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Return one row per distinct text, with all its columns. See ``find_exact_duplicates`` for which row is kept."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, fingerprint_bits))


def find_duplicate_fingerprints(
    fingerprints: DataFrame, slab_rows: int = SLAB_ROWS
) -> DataFrame:
    """Return ``fingerprint, n_rows`` for values that occur more than once in a single-column DataFrame.

    A fingerprint's last digit in base ``fan_out`` selects its coarse slab, and the last two select its fine slab.
    Partitions are divided into ``fan_out`` groups (the ``team`` column), so one group's portion of a coarse slab is no
    larger than a whole fine slab.
    """
    fan_out = max(math.ceil(math.sqrt(fingerprints.count() / slab_rows)), 2)
    schema = StructType.fromDDL(_FILTERS_SCHEMA)
    build_filters = partial(_build_filters_by_digit, fan_out, to_arrow_schema(schema))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_fingerprints = np.concatenate(
            [np.empty(0, np.int64), *(batch[0].to_numpy() for batch in batches)]
        )
        yield build_filters(0, *np.unique(partition_fingerprints, return_counts=True))

    def merge_coarse(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [build_filters(table["slab"][0].as_py(), *_merge_filters(table))]
        )

    def merge_fine(table: pa.Table) -> pa.Table:
        (local_fingerprints, counts), (coarse_digit, fine_digit) = _merge_filters(
            table
        ), divmod(table["slab"][0].as_py(), fan_out)
        duplicates = (
            local_fingerprints[counts > 1] * fan_out + fine_digit
        ) * fan_out + coarse_digit
        return pa.table({"fingerprint": duplicates, "n_rows": counts[counts > 1]})

    coarse_filters = fingerprints.mapInArrow(count_partition, schema).withColumn(
        "team", spark_partition_id() % fan_out
    )
    fine_filters = coarse_filters.groupBy("slab", "team").applyInArrow(
        merge_coarse, schema
    )
    return fine_filters.groupBy("slab").applyInArrow(
        merge_fine, "fingerprint long, n_rows long"
    )


def _build_filters_by_digit(
    fan_out: int,
    schema: pa.Schema,
    slab: int,
    fingerprints: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Build one filter per last digit of the sorted fingerprints, moving that digit to the end of the slab ID."""
    local_fingerprints, digits = np.divmod(fingerprints, fan_out)
    order = np.argsort(digits, kind="stable")
    unique_digits, group_starts = np.unique(digits[order], return_index=True)
    filters = [
        {"slab": slab * fan_out + digit}
        | build(local_fingerprints[indices], counts[indices])._asdict()
        for digit, indices in zip(
            unique_digits.tolist(), np.split(order, group_starts[1:])
        )
    ]
    return pa.RecordBatch.from_pylist(filters, schema)


def _merge_filters(filters: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return entries(
        merge(
            QuotientFilter(**row)
            for row in filters.select(QuotientFilter._fields).to_pylist()
        )
    )


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact text. Duplicates are pre-aggregated per task, then joined back with a salted join."""
    groups = candidates.groupBy("version", col("text").alias("group_text")).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    # Texts that also collide on all 64 bits of ``version`` share a row, which keeps the join key unique.
    group_list = collect_list(struct("group_text", "keep_id", "group_size")).alias(
        "options"
    )
    by_version = materialise(
        groups.groupBy("version").agg(group_list, F.sum("group_size").alias("n_rows"))
    )
    matching_group = F.filter(
        "options", lambda group: group["group_text"] == col("text")
    )[0]
    matched = join_totals(candidates, by_version, ["version"], "n_rows").withColumn(
        "own", matching_group
    )
    return matched.select(*candidates.columns, "own.keep_id", "own.group_size")
