"""Calibration and accuracy checks for the latest stored predictions, overall and by segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratecraft.functions.columns import band
from ratecraft.operators import metrics
from ratecraft.operators.bootstrap import ratio_with_bounds
from ratecraft.operators.experience import aggregate_grouping_sets, with_ae_ratio
from ratecraft.plans.inputs import (
    MODEL_YEAR,
    load_frequency_predictions,
    load_scored_policies,
)

BREAKDOWNS = {
    "total": [],
    "area": ["area_band"],
    "age": ["age_band"],
    "area_age": ["area_band", "age_band"],
}


def actual_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's claims A/E ratio with exact 95% confidence intervals: overall, by area, age and both."""
    age_band = band("driver_age", [25, 40, 60], ["17-24", "25-39", "40-59", "60+"])
    banded = (
        load_frequency_predictions(spark, data_dir)
        .withColumn("age_band", age_band)
        .fillna("Unknown", BREAKDOWNS["area_age"])
    )
    sum_cols = {
        "exposure": "exposure_years",
        "actual": "claim_count",
        "expected": "expected_claims",
    }
    cells = banded.groupBy("model_name", *BREAKDOWNS["area_age"]).agg(
        *(F.sum(v).alias(n) for n, v in sum_cols.items())
    )
    totals = aggregate_grouping_sets(
        cells,
        BREAKDOWNS,
        "breakdown",
        *(F.sum(name).alias(name) for name in sum_cols),
        by=["model_name"]
    )
    return with_ae_ratio(
        totals.select("model_name", "breakdown", *BREAKDOWNS["area_age"], *sum_cols)
    )


def balance_test(
    spark: SparkSession, data_dir: str, *, replicates: int = 999
) -> DataFrame:
    """Test whether the bootstrap confidence interval for A/E contains 1, per model and accident year."""
    scored = load_frequency_predictions(spark, data_dir)
    ratios = ratio_with_bounds(
        scored,
        col("claim_count"),
        col("expected_claims"),
        "policy_id",
        MODEL_YEAR,
        replicates,
    )
    is_balanced = lit(1).between(col("lower_ci"), col("upper_ci"))
    return ratios.withColumnRenamed("ratio", "balance_ratio").withColumn(
        "balanced", is_balanced
    )


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and predicted claim frequency by prediction decile, and test each decile's calibration."""
    scored = load_frequency_predictions(spark, data_dir)
    return metrics.lift_by_decile(
        scored, "freq_pred", "claim_count", "exposure_years", ["model_name"]
    )


def murphy_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose deviance per model and accident year, to help choose between rescaling and refitting."""
    scored = load_frequency_predictions(spark, data_dir)
    return metrics.decompose_deviance(
        scored, "freq_pred", "claim_count", "exposure_years", MODEL_YEAR
    )


def severity_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and bias of severity predictions per model and accident year."""
    policies_with_claims = load_scored_policies(
        spark, data_dir, "claim_count", "incurred", "sev_pred"
    )
    return metrics.severity_error_metrics(
        policies_with_claims, "sev_pred", "claim_count", "incurred", MODEL_YEAR
    )
