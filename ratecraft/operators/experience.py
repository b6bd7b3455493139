"""Claims experience by rating factor and actual-to-expected (A/E) analysis."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping,
    grouping_id,
    lit,
    split,
    sqrt,
    try_divide,
    when,
)

from ratecraft.functions.columns import map_levels
from ratecraft.functions.distributions import poisson_bounds

MAX_LEVELS = 100_000
NORMAL_95 = 1.96


def aggregate_grouping_sets(
    df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    label_col: str,
    *aggregates: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over named grouping sets in one pass. Columns outside a row's grouping set are null."""
    keys = list(dict.fromkeys(name for cols in grouping_sets.values() for name in cols))
    name_by_grouping_id = {
        sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in cols): name
        for name, cols in grouping_sets.items()
    }
    grouped = df.groupingSets(
        [[*by, *cols] for cols in grouping_sets.values()], *by, *keys
    )
    totals = grouped.agg(grouping_id().cast("int").alias(label_col), *aggregates)
    return totals.withColumn(label_col, map_levels(label_col, name_by_grouping_id))


def totals_by_level(
    df: DataFrame, factors: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by each factor separately: one row per ``feature`` and ``factor_level`` (as a string, including null)."""
    keys = {name: f"_level_of_{name}" for name in factors}
    keyed_df = df.withColumns({key: col(name) for name, key in keys.items()})
    totals = aggregate_grouping_sets(
        keyed_df, {name: [key] for name, key in keys.items()}, "feature", *aggregates
    )
    level = coalesce(*(col(key).cast("string") for key in keys.values()))
    return totals.select(
        "feature", level.alias("factor_level"), *totals.columns[len(keys) + 1 :]
    )


def level_weights(
    df: DataFrame, factors: Sequence[str], weight: Column | None = None
) -> dict[str, dict[str, float]]:
    """Collect each factor's non-null levels and total weights, in code point order, for use as model parameters."""
    level_rows = []
    if factors:
        totals = totals_by_level(
            df, factors, F.sum(lit(1) if weight is None else weight).alias("weight")
        )
        level_rows = (
            totals.filter(col("factor_level").isNotNull())
            .limit(MAX_LEVELS + 1)
            .collect()
        )
    if len(level_rows) > MAX_LEVELS:
        raise ValueError(
            f"{list(factors)} have over {MAX_LEVELS} levels; merge the sparse ones first"
        )
    levels: dict[str, dict[str, float]] = {name: {} for name in factors}
    for feature, level, total in sorted(level_rows):
        levels[feature][level] = total
    return levels


def one_way_summary(
    policies: DataFrame,
    factors: Sequence[str],
    exposure_col: str = "exposure_years",
    claims_col: str = "claim_count",
    cost_col: str = "incurred",
) -> DataFrame:
    """Summarise volume, frequency (with an exact 95% confidence interval) and severity for each factor level."""
    totals = totals_by_level(
        policies,
        factors,
        count("*").alias("n_policies"),
        F.sum(exposure_col).alias("exposure"),
        F.sum(claims_col).alias("claims"),
        F.sum(cost_col).alias("incurred"),
    )
    valid_exposure = when(col("exposure") > 1e-6, col("exposure"))
    lower, upper = poisson_bounds("claims")
    return totals.withColumns(
        {
            "frequency": col("claims") / valid_exposure,
            "freq_lower": lower / valid_exposure,
            "freq_upper": upper / valid_exposure,
            "severity": try_divide("incurred", "claims"),
        }
    )


def with_ae_ratio(totals: DataFrame, exact: bool = True) -> DataFrame:
    """Add ``ae_ratio`` (``actual`` / ``expected`` claims) with an exact Poisson or normal 95% confidence interval."""
    actual = col("actual")
    margin = NORMAL_95 * sqrt(actual)
    lower, upper = (
        poisson_bounds(actual) if exact else (actual - margin, actual + margin)
    )
    numerators = {"ae_ratio": actual, "ci_lower": lower, "ci_upper": upper}
    return totals.withColumns(
        {
            name: try_divide(numerator, "expected")
            for name, numerator in numerators.items()
        }
    )


def pairwise_ae_spreads(
    df: DataFrame,
    features: Sequence[str],
    actual: Column,
    expected: Column,
    min_claims: int = 10,
) -> DataFrame:
    """Compute the range of A/E ratios for each feature pair, over cells with at least ``min_claims`` claims."""
    # Pre-aggregate by all features so that the grouping sets replicate cells, rather than policies, once per pair.
    cells = df.groupBy(*features).agg(
        F.sum(actual).alias("actual"), F.sum(expected).alias("expected")
    )
    pairs = {f"{a} {b}": (a, b) for a, b in combinations(sorted(features), 2)}
    pair_cells = aggregate_grouping_sets(
        cells,
        pairs,
        "pair",
        F.sum("actual").alias("actual"),
        F.sum("expected").alias("expected"),
    )
    ae_ratio = col("actual") / col("expected")
    return (
        pair_cells.dropna(thresh=2, subset=list(features))
        .filter(col("actual") >= min_claims)
        .groupBy(
            split("pair", " ")[0].alias("feature_a"),
            split("pair", " ")[1].alias("feature_b"),
        )
        .agg(
            count("*").alias("n_cells"),
            F.min(ae_ratio).alias("min_ae"),
            F.max(ae_ratio).alias("max_ae"),
        )
        .filter(col("n_cells") >= 2)
        .withColumn("ae_spread", col("max_ae") - col("min_ae"))
    )


def segment_profile(
    df: DataFrame, segment: Column, metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute the row count and mean of each metric per ``segment``, plus a portfolio-wide row labelled 'all'."""
    metrics_df = df.select(
        segment.alias("_segment"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    label = when(grouping("_segment") == 1, "all").otherwise(col("_segment"))
    profile = metrics_df.rollup("_segment").agg(
        label.alias("segment"),
        count("*").alias("n_rows"),
        *(avg(name).alias(name) for name in metrics),
    )
    return profile.drop("_segment")
