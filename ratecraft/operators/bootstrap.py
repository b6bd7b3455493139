"""Poisson bootstraps. Each task aggregates its rows for all replicates, so rows are never duplicated per replicate."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    min_by,
    percentile,
    struct,
    to_json,
    try_divide,
    var_samp,
    when,
)
from pyspark.sql.types import StructType

from ratecraft.functions.draws import DEFAULT_SEED, bootstrap_weights, key_hash
from ratecraft.session import materialise


def _prepare_bootstrap_rows(
    df: DataFrame, by: Sequence[str], key: str, seed: int, **values: Column
) -> DataFrame:
    """Select a JSON-encoded group key, a seeded hash of the row key, and the values cast to double."""
    group_key = to_json(struct(*by)) if by else lit("{}")
    value_cols = (value.cast("double").alias(name) for name, value in values.items())
    return df.select(
        group_key.alias("group"),
        key_hash(key, "bootstrap", seed).alias("bits"),
        *value_cols
    )


def _restore_group_columns(df: DataFrame, group_schema: StructType) -> DataFrame:
    parsed = from_json("group", group_schema)
    return df.select(
        *(parsed[name].alias(name) for name in group_schema.names),
        *df.drop("group").columns
    )


def _resampled_sums(
    replicates: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for group, pdf in batch.groupby("group"):
            numerators, denominators = pdf[
                ["top", "bottom"]
            ].to_numpy().T @ bootstrap_weights(pdf["bits"].to_numpy(), replicates)
            sums = {
                "top": [pdf["top"].sum(), *numerators],
                "bottom": [pdf["bottom"].sum(), *denominators],
            }
            yield pd.DataFrame(
                {"group": group, "replicate": range(replicates + 1), "n_rows": len(pdf)}
                | sums
            )


def ratio_with_bounds(
    df: DataFrame,
    numerator: Column,
    denominator: Column,
    key: str,
    by: Sequence[str] = (),
    replicates: int = 999,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``n_rows``, the ``ratio`` of two sums and its 95% percentile bootstrap interval for each group."""
    # Repartition evenly first: resampling costs far more than shuffling these narrow rows.
    prepared_df = (
        _prepare_bootstrap_rows(df, by, key, seed, top=numerator, bottom=denominator)
        .repartition("bits")
        .sortWithinPartitions("group")
    )
    sums_df = prepared_df.mapInPandas(
        partial(_resampled_sums, replicates),
        "group string, replicate int, n_rows long, top double, bottom double",
    )
    # Replicate 0 is the original sample.
    ratios_df = sums_df.groupBy("group", "replicate").agg(
        F.sum("n_rows").alias("n_rows"),
        try_divide(F.sum("top"), F.sum("bottom")).alias("ratio"),
    )
    resampled_ratio = when(col("replicate") > 0, col("ratio"))
    intervals_df = ratios_df.groupBy("group").agg(
        F.max("n_rows").alias("n_rows"),
        min_by("ratio", "replicate").alias("ratio"),
        percentile(resampled_ratio, 0.025).alias("lower_ci"),
        percentile(resampled_ratio, 0.975).alias("upper_ci"),
    )
    return _restore_group_columns(intervals_df, df.select(*by).schema)


def _merge_segments(
    scores: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted Lorenz curve segments into at most three: the first score, all interior scores, and the last.

    A segment holds its width, its rise, and the area between it and its chord, per replicate. The first
    and last scores stay separate because their ties may continue in another batch or partition.
    """
    scores, starts = np.unique(scores, return_index=True)
    if len(scores) < len(segments):
        segments = np.add.reduceat(segments, starts)
    if len(scores) <= 3:
        return scores, segments
    x, y, chord_area = segments[1:-1].transpose(1, 0, 2)
    area = (chord_area + x * (y.cumsum(axis=0) - y / 2)).sum(axis=0)
    width, rise = x.sum(axis=0), y.sum(axis=0)
    return scores[[0, 1, -1]], np.array(
        [segments[0], [width, rise, area - width * rise / 2], segments[-1]]
    )


def _lorenz_segments(
    pdf: pd.DataFrame, replicates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build linear Lorenz curve segments from sorted rows, merging consecutive interior scores with no rise."""
    scores, starts, score_idx = np.unique(
        pdf["score"], return_index=True, return_inverse=True
    )
    keep_separate = np.bincount(score_idx, pdf["y"] != 0) > 0
    keep_separate[[0, -1]] = True
    is_segment_start = keep_separate | np.roll(keep_separate, 1)
    weights = np.ones((replicates + 1, len(pdf)), np.uint8)
    weights[1:] = bootstrap_weights(pdf["bits"].to_numpy(), replicates).T
    xy_values, starts = (
        np.ascontiguousarray(pdf[["x", "y"]].to_numpy().T),
        starts[is_segment_start],
    )
    segments = np.array(
        [
            np.add.reduceat(xy_values * row_weights, starts, axis=1)
            for row_weights in weights
        ]
    ).T
    return scores[is_segment_start], np.pad(segments, [(0, 0), (0, 1), (0, 0)])


def _resampled_segments(
    replicates: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    curves: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for group, pdf in batch.groupby("group"):
            curve = _merge_segments(*_lorenz_segments(pdf, replicates))
            curves[group] = (
                _merge_segments(*map(np.concatenate, zip(curves[group], curve)))
                if group in curves
                else curve
            )
    for group, curve in curves.items():
        for score, (x, y, chord_area) in zip(*curve):
            segment = {"score": score, "x": x, "y": y, "bulge": chord_area}
            yield pd.DataFrame(
                {"group": group, "replicate": range(replicates + 1)} | segment
            )


def gini_with_variance(
    df: DataFrame,
    score: Column,
    x: Column,
    y: Column,
    key: str,
    by: Sequence[str] = (),
    replicates: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each group's Lorenz ``gini`` of ``y`` against ``x`` by ascending score, and its bootstrap ``variance``.

    Rows are sorted once for all replicates, and even a single heavily skewed score is spread across tasks.
    """
    prepared_df = materialise(
        _prepare_bootstrap_rows(df, by, key, seed, score=score, x=x, y=y)
    )
    sorted_df = prepared_df.repartitionByRange(
        "group", "score", "bits"
    ).sortWithinPartitions("group", "score")
    segments_df = (
        sorted_df.mapInPandas(
            partial(_resampled_segments, replicates),
            "group string, replicate int, score double, x double, y double, bulge double",
        )
        .groupBy("group", "replicate", "score")
        .agg(*(F.sum(name).alias(name) for name in ("x", "y", "bulge")))
    )
    # Each window holds at most three rows per partition of the sorted data.
    height = (
        F.sum("y").over(Window.partitionBy("group", "replicate").orderBy("score"))
        - col("y") / 2
    )
    gini_df = (
        segments_df.withColumn("area", col("bulge") + col("x") * height)
        .groupBy("group", "replicate")
        .agg((1 - 2 * try_divide(F.sum("area"), F.sum("x") * F.sum("y"))).alias("gini"))
    )
    results_df = gini_df.groupBy("group").agg(
        min_by("gini", "replicate").alias("gini"),
        var_samp(when(col("replicate") > 0, col("gini"))).alias("variance"),
    )
    return _restore_group_columns(results_df, df.select(*by).schema)
