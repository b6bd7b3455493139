"""Weighted isotonic regression for many groups at once.

Adjacent violators can be pooled in any order with the same result, so tasks process fixed-size
slices, and the slice boundaries shift between iterations until no violators remain.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, least, lit, sequence

from ratecraft.operators.joins import join_groups
from ratecraft.operators.ordering import running_totals
from ratecraft.session import materialise

SLICE_SIZE = 500_000


def _pool_adjacent_violators(steps: pd.DataFrame) -> pd.DataFrame:
    steps = steps.sort_values("start", ignore_index=True)
    blocks: list[tuple[int, int, float, float]] = []
    for start_index, (length, total, weight) in enumerate(
        zip(steps["length"], steps["total"], steps["weight"])
    ):
        while blocks and blocks[-1][2] * weight >= total * blocks[-1][3]:
            start_index, prev_length, prev_total, prev_weight = blocks.pop()
            length = length + prev_length
            total = total + prev_total
            weight = weight + prev_weight
        blocks.append((start_index, length, total, weight))
    start_indices, lengths, totals, weights = zip(*blocks)
    return steps.iloc[list(start_indices)].assign(
        length=lengths, total=totals, weight=weights
    )


def _aggregate_by_x(
    df: DataFrame, x: str, total: Column, weight: Column, by: Sequence[str]
) -> DataFrame:
    measures = {"total": total, "weight": weight}
    aggregated_df = df.groupBy(*by, x).agg(
        *(F.sum(v).cast("double").alias(name) for name, v in measures.items())
    )
    totals_df = running_totals(
        aggregated_df, [x], by, {name: col(name) for name in measures}
    )
    return totals_df.select(*by, x, col("n_before").alias("start"), "total", "weight")


def _blocks(steps: DataFrame, by: Sequence[str], slice_size: int) -> DataFrame:
    measures = {name: col(name) for name in ("length", "total", "weight")}
    ranked_df = steps.withColumns(
        {"length": lit(1).cast("long"), "n_before": col("start")}
    )
    block_counts: list[int] = []
    while True:
        shift = len(block_counts) % 2 * (slice_size // 2)
        sliced_df = ranked_df.select(
            *by,
            "start",
            *measures,
            floor((col("n_before") + shift) / slice_size).alias("slice"),
        )
        blocks_df = materialise(
            sliced_df.groupBy(*by, "slice").applyInPandas(
                _pool_adjacent_violators, sliced_df.schema
            )
        )
        n_blocks, last_slice = blocks_df.agg(count("*"), F.max("slice")).first()
        if not last_slice or block_counts[-2:] == [n_blocks, n_blocks]:
            return blocks_df.drop("slice")
        block_counts.append(n_blocks)
        ranked_df = running_totals(blocks_df, ["start"], by, measures)


def isotonic_blocks(
    df: DataFrame,
    x: str,
    total: Column,
    weight: Column,
    by: Sequence[str] = (),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return the constant blocks of the best non-decreasing fit of ``total / weight`` on ``x``.

    A block covers ``length`` distinct values of ``x`` from sorted position ``start``, and its fitted
    value is its ``total / weight``. Fitted values strictly increase within a group.
    """
    return _blocks(_aggregate_by_x(df, x, total, weight, by), by, slice_size)


def isotonic_fit(
    df: DataFrame,
    x: str,
    total: Column,
    weight: Column,
    by: Sequence[str] = (),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return one row per group and distinct ``x``, with its ``weight`` and its ``observed`` and ``fitted`` ratios."""
    steps = _aggregate_by_x(df, x, total, weight, by)
    block_end = col("start") + col("length") - 1
    positions = sequence("piece", least(col("piece") + slice_size - 1, block_end))
    fitted_df = (
        _blocks(steps, by, slice_size)
        .withColumn("piece", explode(sequence("start", block_end, lit(slice_size))))
        .repartition(*by, "piece")
        .select(
            *by,
            explode(positions).alias("start"),
            (col("total") / col("weight")).alias("fitted"),
        )
    )
    observed = (col("total") / col("weight")).alias("observed")
    return join_groups(steps, fitted_df, [*by, "start"]).select(
        *by, x, "weight", observed, "fitted"
    )
