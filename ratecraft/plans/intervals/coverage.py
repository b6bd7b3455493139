"""Checks of empirical against nominal coverage for conformal intervals around the stored predictions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
    trunc,
)

from ratecraft.functions.deviance import GAMMA
from ratecraft.operators import conformal
from ratecraft.operators.conformal import ErrorScore
from ratecraft.operators.experience import NORMAL_95
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import running_totals, with_row_index
from ratecraft.plans.inputs import load_premium_predictions, load_scored_policies
from ratecraft.plans.intervals.uses import CALIBRATION_YEAR, split_calibration_test
from ratecraft.session import materialise


def conformal_calibrate(
    spark: SparkSession, data_dir: str, *, calibration_year: int = CALIBRATION_YEAR
) -> DataFrame:
    """Calibrate pure premium intervals with three nonconformity scores, and compare next-year coverage and width."""
    calibration_df, test_df = split_calibration_test(
        load_premium_predictions(spark, data_dir), calibration_year
    )
    levels = (0.8, 0.9, 0.95)
    calibrations = conformal.calibrate_each(
        calibration_df,
        [ErrorScore(kind) for kind in ("raw", "pearson", "deviance")],
        levels,
    )

    def summarise_coverage(calibration: conformal.Calibration, level: float) -> Column:
        lower, upper = calibration.bounds(level)
        return struct(
            lit(calibration.score.kind).alias("score_name"),
            lit(round(100 * level)).alias("target_pct"),
            lit(calibration.n_rows).cast("long").alias("n_calibration"),
            lit(calibration.quantiles[level]).alias("q"),
            count("*").alias("n_test"),
            avg(calibration.covers(level).cast("int")).alias("coverage"),
            avg(upper - lower).alias("mean_width"),
        )

    summaries = array(
        *(
            summarise_coverage(calibration, level)
            for calibration in calibrations
            for level in levels
        )
    )
    return test_df.agg(summaries.alias("outcomes")).select(inline("outcomes"))


def coverage_by_decile(
    spark: SparkSession, data_dir: str, *, calibration_year: int = CALIBRATION_YEAR
) -> DataFrame:
    """Check the coverage of 90% severity intervals by prediction decile, using raw and Pearson scores."""
    policies_with_claims = load_scored_policies(
        spark, data_dir, "claim_count", "incurred", "sev_pred"
    )
    severities = policies_with_claims.withColumns(
        {"actual": col("incurred") / col("claim_count"), "point": col("sev_pred")}
    )
    calibration_df, test_df = split_calibration_test(severities, calibration_year)
    calibrations = conformal.calibrate_each(
        calibration_df, [ErrorScore("raw"), ErrorScore("pearson", GAMMA)], [0.9]
    )
    return conformal.decile_coverage(
        test_df, {cal.score.kind: cal.covers(0.9) for cal in calibrations}
    )


def calibration_size_study(
    spark: SparkSession,
    data_dir: str,
    *,
    calibration_year: int = CALIBRATION_YEAR,
    sizes: Sequence[int] = (200, 500, 1000, 2000, 5000),
) -> DataFrame:
    """Measure 90% interval coverage by calibration set size. Within 3 percentage points of target is ``adequate``."""
    year = col("accident_year")
    scored = load_premium_predictions(spark, data_dir).filter(
        year.between(calibration_year, calibration_year + 1)
    )
    coverage_stats = conformal.coverage_by_sample_size(
        scored, ErrorScore().column(), year == calibration_year, sizes
    )
    mean = col("mean_coverage")
    margin = NORMAL_95 * col("sd_coverage")
    return coverage_stats.withColumn(
        "adequate", (mean - margin >= 0.87) & (mean + margin <= 0.93)
    )


def coverage_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    calibration_year: int = CALIBRATION_YEAR,
    recent_rows: int = 2000,
) -> DataFrame:
    """Compare monthly 90% interval coverage using the calibration year's quantile and a rolling-window quantile."""
    policy_start = col("policy_start")
    scored = load_premium_predictions(spark, data_dir).filter(policy_start.isNotNull())
    month = trunc(policy_start, "month").alias("month_start")
    error_scores = materialise(
        scored.select(
            "policy_id",
            policy_start,
            month,
            "actual",
            "point",
            ErrorScore().column().alias("score"),
        )
    )
    calibration = conformal.calibrate(
        error_scores.filter(F.year(policy_start) == calibration_year), levels=[0.9]
    )
    test_df = error_scores.filter(policy_start >= date(calibration_year + 1, 1, 1))
    recent_q = coalesce("recent_q", lit(float("inf")))
    coverage = avg(calibration.covers(0.9).cast("int"))
    return (
        lookup_join(
            test_df, _recent_quantiles(error_scores, recent_rows), ["month_start"]
        )
        .groupBy("month_start")
        .agg(
            count("*").alias("n_rows"),
            coverage.alias("coverage"),
            (coverage < conformal.MIN_DECILE_COVERAGE).alias("needs_recalibration"),
            F.max(recent_q).alias("recent_q"),
            avg((col("score") <= recent_q).cast("int")).alias("recent_coverage"),
        )
    )


def _recent_quantiles(error_scores: DataFrame, window_size: int) -> DataFrame:
    """Compute each month's conformal quantile from the latest ``window_size`` policies that started before it."""
    # Prune before sorting: a day with at least window_size later rows in its month cannot fall in any window.
    daily_counts = error_scores.groupBy("month_start", "policy_start").count()
    rows_after = F.sum("count").over(
        Window.partitionBy("month_start").orderBy(desc("policy_start"))
    ) - col("count")
    candidate_days = (
        daily_counts.withColumn("after", rows_after)
        .filter(col("after") < window_size)
        .select("policy_start")
    )
    indexed = with_row_index(
        lookup_join(error_scores, candidate_days, ["policy_start"], "left_semi"),
        ["policy_start", "policy_id"],
    )
    month_offsets = indexed.groupBy("month_start").agg(F.min("position").alias("first"))
    window_positions = month_offsets.withColumn(
        "position", explode(sequence(col("first") - window_size, col("first") - 1))
    )
    window_scores = window_positions.join(
        indexed.select("position", "score"), "position"
    )
    totals = running_totals(window_scores, ["score"], ["month_start"])
    return totals.groupBy("month_start").agg(
        conformal.conformal_quantile("score", 0.9).alias("recent_q")
    )
