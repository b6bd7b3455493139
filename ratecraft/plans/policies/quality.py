"""Data quality checks and profiling to review before model fitting."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from ratecraft.operators.experience import one_way_summary
from ratecraft.operators.profiling import count_failures, exact_profile, approx_profile
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs, read_table

NUMERIC_COLUMNS = (
    "exposure_years",
    "claim_count",
    "incurred",
    "ncd_years",
    "vehicle_group",
    "driver_age",
    "annual_mileage",
    "conviction_points",
    "vehicle_age",
    "earned_premium",
)
ONE_WAY_FACTORS = (
    "accident_year",
    "area_band",
    "ncd_years",
    "vehicle_group",
    "driver_age",
    "conviction_points",
    "region_code",
    "postcode_sector",
)
EXTREME_SEVERITY = 50_000


def quality_rules() -> dict[str, Column]:
    """Return the failure condition for each policy data quality rule, keyed by rule name."""
    claim_count = col("claim_count")
    incurred = col("incurred")
    return {
        "non_positive_exposure": col("exposure_years") <= 0,
        "negative_incurred": incurred < 0,
        "missing_area": col("area_band").isNull(),
        "extreme_severity": (claim_count > 0)
        & (try_divide(incurred, claim_count) > EXTREME_SEVERITY),
        "cost_without_claims": (incurred > 0) & (claim_count == 0),
        "claims_without_cost": (claim_count > 0) & (incurred == 0),
    }


def daily_data_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target_table: str = "motor_policies",
    output_table: str = "quality_log",
    run_date: date | None = None,
    alert_pct: float = 5.0,
) -> DataFrame:
    """Log failure counts per quality rule and accident year, alerting when the failure rate exceeds ``alert_pct``."""
    results = count_failures(
        read_table(spark, data_dir, target_table),
        quality_rules(),
        ["accident_year"],
        alert_pct,
    )
    inputs = fingerprint_inputs(spark, data_dir, target_table)
    run = Run.start(
        spark,
        f"quality_of_{target_table}",
        out_dir,
        run_date,
        inputs=inputs,
        alert_pct=alert_pct,
    )
    return run.log(output_table, results, target_table=target_table)


def one_way_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise exposure, claims, frequency (with an exact 95% CI) and severity for each rating factor level."""
    return one_way_summary(
        read_table(spark, data_dir, "motor_policies"), ONE_WAY_FACTORS
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts, moments and quartiles for the policy table's numeric columns."""
    return exact_profile(read_table(spark, data_dir, "motor_policies"), NUMERIC_COLUMNS)


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quantiles per accident year in a single scan."""
    return approx_profile(
        read_table(spark, data_dir, "motor_policies"),
        NUMERIC_COLUMNS,
        ["accident_year"],
    )
