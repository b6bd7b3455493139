"""Shared loaders and filters for the input tables, so that jobs select rows consistently."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from ratecraft.functions.columns import band, flag, all_finite_positive
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import filter_to_max
from ratecraft.operators.trees import TreeEnsemble
from ratecraft.session import materialise
from ratecraft.sources.tables import read_table

AREA_BANDS = ("A", "B", "C", "D", "E", "F")
MODEL_YEAR = ("model_name", "accident_year")
RATING_FEATURES = (
    "area_band",
    "ncd_years",
    "conviction_points",
    "vehicle_group",
    "driver_age",
    "annual_mileage",
)

# Source column and cut points for each banded feature. A value equal to a cut point falls in the upper band.
BANDS = {
    "age_band": ("driver_age", (22, 26, 35, 50, 70)),
    "vehicle_band": ("vehicle_group", (11, 21, 31, 41)),
    "mileage_band": ("annual_mileage", (8_000, 15_000, 25_000)),
}

# Default end dates (inclusive) of the reference and current periods for drift checks.
REFERENCE_END = date(2023, 11, 30)
CURRENT_END = date(2024, 12, 31)


def load_exposed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load policies with positive exposure."""
    return read_table(spark, data_dir, "motor_policies").filter(
        col("exposure_years") > 0
    )


def materialise_claim_costs(policies: DataFrame, features: Sequence[str]) -> DataFrame:
    """Materialise policies with a positive claim count and cost, a small subset that training reads repeatedly."""
    columns = ["policy_id", "accident_year", "claim_count", "incurred", *features]
    return materialise(
        policies.filter(all_finite_positive("claim_count", "incurred")).select(*columns)
    )


def in_rated_area() -> Column:
    """Return a predicate that is true when the area band exactly matches one of ``AREA_BANDS``."""
    return col("area_band").isin(*AREA_BANDS)


def convicted() -> Column:
    """Return an indicator that is 1 if the policyholder has conviction points, otherwise 0."""
    return flag(col("conviction_points") > 0)


def labelled_bands() -> dict[str, Column]:
    """Return an expression for each banded feature, with labels such as 'under 22', '22-25' and '70+'."""
    return {
        name: band(
            source,
            cuts,
            [
                f"under {cuts[0]}",
                *(f"{a}-{b - 1}" for a, b in pairwise(cuts)),
                f"{cuts[-1]}+",
            ],
        )
        for name, (source, cuts) in BANDS.items()
    }


def accident_years(policies: DataFrame) -> list[int]:
    """Return the distinct accident years in ascending order."""
    return sorted(
        year for (year,) in policies.select("accident_year").distinct().collect()
    )


def latest_year(policies: DataFrame) -> int | None:
    """Return the latest accident year."""
    return policies.agg(F.max("accident_year")).first()[0]


def filter_to_periods(
    policies: DataFrame, reference_end: date, current_end: date
) -> DataFrame:
    """Keep policies that start by ``current_end``, flagging those after ``reference_end`` as ``is_current``."""
    policy_start = col("policy_start")
    return policies.filter(policy_start <= current_end).withColumn(
        "is_current", policy_start > reference_end
    )


def load_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest scoring batch, which has one row per policy."""
    return filter_to_max(read_table(spark, data_dir, "predictions"), "prediction_date")


def load_scored_policies(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Join policies to the latest predictions, keeping rows where all ``required_cols`` are finite and positive."""
    policies = read_table(spark, data_dir, "motor_policies")
    return (
        load_latest_predictions(spark, data_dir)
        .join(policies, "policy_id")
        .filter(all_finite_positive(*required_cols))
    )


def load_frequency_predictions(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Load policies with positive exposure and a valid frequency prediction, and add ``expected_claims``."""
    scored = load_scored_policies(
        spark, data_dir, "exposure_years", "freq_pred", *required_cols
    )
    return scored.withColumn(
        "expected_claims", col("freq_pred") * col("exposure_years")
    )


def load_premium_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load policies with their predicted (``point``) and non-negative observed (``actual``) pure premium."""
    scored = load_frequency_predictions(spark, data_dir, "sev_pred").filter(
        col("incurred") >= 0
    )
    return scored.withColumns(
        {
            "point": col("freq_pred") * col("sev_pred"),
            "actual": col("incurred") / col("exposure_years"),
        }
    )


def load_approved_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the approved boosted frequency model."""
    return TreeEnsemble.from_table(read_table(spark, data_dir, "boosted_trees"))


def sector_totals(policies: DataFrame) -> DataFrame:
    """Aggregate ``n_policies``, ``claims`` and ``exposure`` by postcode sector.

    Join these totals instead of policy rows to avoid skew from large sectors.
    """
    return policies.groupBy("postcode_sector").agg(
        count("*").alias("n_policies"),
        F.sum("claim_count").alias("claims"),
        F.sum("exposure_years").alias("exposure"),
    )


def with_territory_offset(
    policies: DataFrame, sectors: DataFrame, factor_col: str = "current_factor"
) -> DataFrame:
    """Add ``territory_log_offset``: the log of the sector's factor, or 0 if the factor is missing or not positive."""
    offsets = sectors.filter(col(factor_col) > 0).select(
        "postcode_sector", log(factor_col).alias("territory_log_offset")
    )
    return lookup_join(policies, offsets, ["postcode_sector"]).fillna(
        0.0, "territory_log_offset"
    )
