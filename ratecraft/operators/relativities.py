"""Rating factors and smoothed curves derived from per-policy attributions in ``phi_<feature>`` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    exp,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from ratecraft.functions.columns import (
    add_up,
    map_levels,
    explode_alternatives,
    weighted_mean,
)
from ratecraft.operators.experience import NORMAL_95
from ratecraft.operators.isotonic import isotonic_fit
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import running_totals, fraction_divmod, value_at
from ratecraft.session import materialise

SPARSE_THRESHOLD = 30


def reconstruction_error(features: Sequence[str]) -> Column:
    """Return the absolute difference between a row's base value plus attributions and its log prediction."""
    return F.abs(
        col("base_value")
        + add_up(col(f"phi_{name}") for name in features)
        - col("log_prediction")
    )


def level_relativities(
    df: DataFrame,
    levels: Mapping[str, Column],
    bases: Mapping[str, str] | None,
    exposure: str = "exposure_years",
    count: str | None = None,
) -> DataFrame:
    """Compute each level's relativity to its feature's base level, with 95% confidence intervals.

    Relativities are derived from exposure-weighted mean attributions. ``levels`` maps each feature to its level or
    band. If ``bases`` is None, the level with the most exposure is the base. Policies with identical features may be
    pre-aggregated into one row, with their summed exposure and the number of policies in ``count``.
    """
    n_obs, total, sum_squares = (
        F.sum(col("n") * factor) for factor in (1, col("phi"), col("phi") ** 2)
    )
    sum_squared_deviations = greatest(sum_squares - total**2 / n_obs, lit(0.0))
    unpivoted = df.select(
        (col(count) if count else lit(1)).alias("n"),
        col(exposure).alias("weight"),
        explode_alternatives(
            {
                "feature": name,
                "factor_level": level.cast("string"),
                "phi": col(f"phi_{name}"),
            }
            for name, level in levels.items()
        ),
    )
    level_stats = materialise(
        unpivoted.filter(col("factor_level").isNotNull())
        .groupBy("feature", "factor_level")
        .agg(
            n_obs.alias("n_obs"),
            F.sum("weight").alias("exposure"),
            weighted_mean("phi", "weight").alias("mean_attribution"),
            try_divide(sum_squared_deviations / n_obs, n_obs - 1).alias("variance"),
        )
    )
    base_candidates = (
        level_stats
        if bases is None
        else level_stats.filter(col("factor_level") == map_levels("feature", bases))
    )
    base = F.max(
        struct("exposure", "factor_level", "mean_attribution", "variance")
    ).alias("base")
    log_relativity = col("mean_attribution") - col("base.mean_attribution")
    standard_error = sqrt(col("variance") + col("base.variance"))
    margin = when(col("factor_level") == col("base.factor_level"), 0.0).otherwise(
        NORMAL_95 * standard_error
    )
    # Safe to broadcast: one row per feature.
    return level_stats.join(
        broadcast(base_candidates.groupBy("feature").agg(base)), "feature", "left"
    ).select(
        *level_stats.drop("variance").columns,
        exp(log_relativity).alias("relativity"),
        exp(log_relativity - margin).alias("lower_ci"),
        exp(log_relativity + margin).alias("upper_ci"),
        (col("n_obs") < SPARSE_THRESHOLD).alias("sparse"),
    )


def _aggregate_by_feature_value(
    df: DataFrame, features: Sequence[str], exposure: str
) -> DataFrame:
    unpivoted = df.select(
        col(exposure).alias("weight"),
        explode_alternatives(
            {"feature": n, "x": col(n).cast("double"), "phi": col(f"phi_{n}")}
            for n in features
        ),
    )
    return materialise(
        unpivoted.filter(col("x").isNotNull())
        .groupBy("feature", "x")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("weight").alias("weight"),
            F.sum(col("weight") * col("phi")).alias("total"),
        )
    )


def loess_curve(
    df: DataFrame,
    feature: str,
    exposure: str = "exposure_years",
    n_points: int = 100,
    span: float = 0.3,
) -> DataFrame:
    """Smooth a feature's attribution by local linear regression on an evenly spaced grid.

    Each grid point is fitted on the nearest ``span`` fraction of the rows.
    """
    value_sums = _aggregate_by_feature_value(df, [feature], exposure)
    feature_stats = value_sums.agg(
        F.min("x").alias("lowest"),
        F.max("x").alias("highest"),
        (F.sum("total") / F.sum("weight")).alias("mean"),
    )
    grid_offset = (
        (col("highest") - col("lowest")) * (col("point_no") - 1) / (n_points - 1)
    )
    distances = (
        lookup_join(value_sums, feature_stats, ())
        .withColumn("point_no", explode(sequence(lit(1), lit(n_points))))
        .withColumn("feature_value", col("lowest") + grid_offset)
        .withColumn("gap", col("x") - col("feature_value"))
        .withColumn("distance", F.abs("gap"))
    )
    quotient, remainder = fraction_divmod(col("n_total"), span)
    bandwidths = (
        running_totals(
            distances, ["distance"], ["point_no"], {"n": col("n_rows")}, around=[span]
        )
        .groupBy("point_no")
        .agg(value_at("distance", quotient + ceil(remainder) - 1).alias("reach"))
    )
    tricube = when(
        col("distance") < col("reach"), (1 - (col("distance") / col("reach")) ** 3) ** 3
    )
    w0, w1, w2 = (
        F.sum(tricube * col("weight") * col("gap") ** power) for power in range(3)
    )
    y0, y1 = (F.sum(tricube * col("total") * col("gap") ** power) for power in range(2))
    fitted_value = when(
        F.count(tricube) >= 2, try_divide(w2 * y0 - w1 * y1, w0 * w2 - w1 * w1)
    )
    return (
        lookup_join(distances, bandwidths, ["point_no"])
        .groupBy("point_no", "feature_value")
        .agg(
            fitted_value.alias("smoothed"),
            exp(fitted_value - F.max("mean")).alias("relativity"),
        )
    )


def monotone_curves(
    df: DataFrame, features: Sequence[str], exposure: str = "exposure_years"
) -> DataFrame:
    """Compute the mean attribution, its non-decreasing isotonic fit and the relativity per feature and distinct value."""
    value_sums = _aggregate_by_feature_value(df, features, exposure)
    means = value_sums.groupBy("feature").agg(
        (F.sum("total") / F.sum("weight")).alias("mean")
    )
    fit = isotonic_fit(value_sums, "x", col("total"), col("weight"), ["feature"])
    # Safe to broadcast: one row per feature.
    return fit.join(broadcast(means), "feature").select(
        "feature",
        col("x").alias("feature_value"),
        col("weight").alias("exposure"),
        col("observed").alias("mean_attribution"),
        "fitted",
        exp(col("fitted") - col("mean")).alias("relativity"),
    )
