"""Calculate premiums from the tariff's factor tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from ratecraft.operators import tariffs
from ratecraft.operators.experience import totals_by_level
from ratecraft.operators.ordering import filter_to_max
from ratecraft.plans.inputs import load_exposed_policies, with_territory_offset
from ratecraft.sources.tables import read_table

BASE_RATE = 350.0
TARIFF_FEATURES = (
    "region_code",
    "driver_age",
    "vehicle_group",
    "ncd_years",
    "conviction_points",
)
RISK_FEATURES = (
    "area_band",
    "driver_age",
    "vehicle_group",
    "ncd_years",
    "conviction_points",
)


def _read_model_factors(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return read_table(spark, data_dir, "factor_tables").filter(
        col("model_name") == model
    )


def rate_policies(
    spark: SparkSession, data_dir: str, *, base_rate: float = BASE_RATE
) -> DataFrame:
    """Calculate each policy's annual premium from the latest tariff and its sector's territory factor.

    No policy is dropped: a value missing from the tariff defaults to relativity 1 and is counted in
    ``n_defaulted``.
    """
    tariff = filter_to_max(
        _read_model_factors(spark, data_dir, "tariff"), "model_version"
    )
    policies = read_table(spark, data_dir, "motor_policies").select(
        "policy_id", "postcode_sector", *TARIFF_FEATURES
    )
    policies_with_offset = with_territory_offset(
        policies, read_table(spark, data_dir, "sectors")
    )
    premium = base_rate * col("factor_product") * exp("territory_log_offset")
    return tariffs.apply_tariff(policies_with_offset, tariff, TARIFF_FEATURES).select(
        "policy_id",
        "n_defaulted",
        "factor_product",
        "territory_log_offset",
        premium.alias("annual_premium"),
    )


def tariff_change_impact(
    spark: SparkSession, data_dir: str, *, base_rate: float = BASE_RATE
) -> DataFrame:
    """Re-rate the book under each tariff version and summarise premium changes from the previous version by region."""
    cells = (
        read_table(spark, data_dir, "motor_policies").groupBy(*TARIFF_FEATURES).count()
    )
    rated = tariffs.rerate(
        cells, _read_model_factors(spark, data_dir, "tariff"), TARIFF_FEATURES
    )
    old_premium = base_rate * col("old_product")
    new_premium = base_rate * col("new_product")
    impact = tariffs.price_changes(
        rated, old_premium, new_premium, ["model_version", "region_code"], col("count")
    )
    return impact.withColumnsRenamed(
        {"p10": "p10_change", "p50": "median_change", "p90": "p90_change"}
    )


def pure_premium_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the latest frequency and severity factors, and rebase to the book's mean and to its largest level."""
    latest_factors = {
        m: filter_to_max(_read_model_factors(spark, data_dir, m), "model_version")
        for m in ("frequency", "severity")
    }
    combined = tariffs.combine(latest_factors).filter(
        col("feature").isin(*RISK_FEATURES)
    )
    exposure_by_level = totals_by_level(
        load_exposed_policies(spark, data_dir),
        RISK_FEATURES,
        F.sum("exposure_years").alias("exposure"),
    )
    return tariffs.rebase(
        combined.join(exposure_by_level, tariffs.LEVEL, "left").fillna(0.0, "exposure"),
        "combined",
    )
