"""Training a pure premium model and publishing its conformal prediction intervals."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit

from ratecraft.operators import conformal
from ratecraft.operators.boosting import boost_with_early_stopping
from ratecraft.operators.families import Response
from ratecraft.operators.splits import split_in_order
from ratecraft.operators.trees import TreeEnsemble
from ratecraft.plans.inputs import load_exposed_policies
from ratecraft.session import materialise
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs

FEATURES = (
    "driver_age",
    "vehicle_age",
    "vehicle_group",
    "ncd_years",
    "area_band",
    "region_code",
)
SPLIT_FRACTIONS = {"train": 0.6, "calibrate": 0.2, "publish": 0.2}


def conformal_interval_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None
) -> DataFrame:
    """Publish 90% pure premium intervals, referral flags and premium floors for the latest 20% of policies.

    The split is chronological: the first 60% trains a boosted Tweedie model and the next 20% is reserved
    for calibration. Early stopping uses only training rows, which preserves the coverage guarantee.
    """
    fingerprints = fingerprint_inputs(spark, data_dir, "motor_policies")
    run = Run.start(
        spark, "conformal_interval_release", out_dir, run_date, inputs=fingerprints
    )
    policies = load_exposed_policies(spark, data_dir).filter(col("incurred") >= 0)
    actual = (col("incurred") / col("exposure_years")).alias("actual")
    sort_cols = ["accident_year", "policy_id"]
    splits = split_in_order(
        policies.select(*sort_cols, actual, *FEATURES), sort_cols, SPLIT_FRACTIONS
    )
    train_df, calibration_df, publish_df = (
        splits.filter(col("part") == split) for split in SPLIT_FRACTIONS
    )
    unweighted_response = Response.pure_premium("actual", lit(1.0))
    run.publish(
        "model",
        boost_with_early_stopping(
            train_df, unweighted_response, FEATURES, "policy_id"
        ).to_table(spark),
    )
    return recalibrate_intervals(run, calibration_df, publish_df)


def recalibrate_intervals(
    run: Run, calibration_df: DataFrame, policies: DataFrame
) -> DataFrame:
    """Calibrate the model saved in the run directory and publish intervals for ``policies``, without retraining.

    Both DataFrames must contain the model's features and the ``actual`` pure premium.
    """
    prediction = TreeEnsemble.from_table(run.read("model")).predict()
    calibration = conformal.calibrate(calibration_df.withColumn("point", prediction))
    run.record("calibration", **asdict(calibration))
    scored = materialise(
        policies.select("policy_id", "actual", prediction.alias("point"))
    )
    coverage = run.log(
        "coverage_log",
        conformal.decile_coverage(scored, {"pearson": calibration.covers(0.9)}),
    )
    passed, min_coverage, max_coverage = coverage.agg(
        every("gate_passed"), F.min("coverage"), F.max("coverage")
    ).first()
    run.record(
        "coverage_gate",
        passed=passed,
        lowest_coverage=min_coverage,
        highest_coverage=max_coverage,
    )
    intervals = conformal.with_premium_floors(
        calibration.with_interval(scored), calibration
    )
    return run.publish(
        "intervals",
        conformal.with_referrals(intervals).drop("width"),
        coverage_level=0.9,
    )
