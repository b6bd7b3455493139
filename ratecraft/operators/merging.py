"""Validate a feed of dated batches and resolve its upserts against a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, first, row_number, when

from ratecraft.functions.columns import all_not_null
from ratecraft.operators.joins import lookup_join, lookup_join_unique
from ratecraft.session import materialise


def validate_feed(
    feed: DataFrame,
    key_cols: Sequence[str],
    required_cols: Sequence[str],
    batch_col: str,
) -> DataFrame:
    """Deduplicate the feed and add a ``reject_reason`` column, which is null for valid rows.

    Rows missing a required value are rejected first. If a key still has multiple rows in a batch,
    all of them are rejected, because there is no way to tell which one is correct.
    """
    deduplicated = materialise(feed.distinct())
    is_complete = all_not_null(*required_cols)
    key_counts = (
        deduplicated.filter(is_complete)
        .groupBy(batch_col, *key_cols)
        .agg(count("*").alias("_rivals"))
    )
    reason = when(~is_complete, "missing_required_value").when(
        col("_rivals") > 1, "conflicting_rows"
    )
    flagged = lookup_join(
        deduplicated, key_counts.filter(col("_rivals") > 1), [batch_col, *key_cols]
    )
    return flagged.withColumn("reject_reason", reason).drop("_rivals")


def resolve_batch_upserts(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
    batch_col: str,
) -> DataFrame:
    """Return the full post-upsert row for each validated source row, and whether it ``matched`` an existing key.

    Only ``update_cols`` are updated; other columns keep their originally inserted values. All batches are
    resolved in one scan of the target table, and each key's window holds at most one row per batch.
    """
    immutable_cols = [
        name
        for name in source.columns
        if name not in (*key_cols, *update_cols, batch_col)
    ]
    existing = lookup_join_unique(
        target, source.select(*key_cols).distinct(), key_cols, "left_semi"
    )
    versions = existing.select(*key_cols, *update_cols, *immutable_cols).unionByName(
        source, allowMissingColumns=True
    )
    key_window = Window.partitionBy(*key_cols).orderBy(col(batch_col).asc_nulls_first())
    original_values = {name: first(name).over(key_window) for name in immutable_cols}
    resolved = versions.withColumns(
        original_values | {"matched": row_number().over(key_window) > 1}
    )
    return resolved.filter(col(batch_col).isNotNull()).select(
        *source.columns, "matched"
    )
