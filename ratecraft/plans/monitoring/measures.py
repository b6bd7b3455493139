"""Drift metrics for production models, comparing the current period with a reference period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators import drift
from ratecraft.operators.drift import DriftThresholds
from ratecraft.plans.inputs import (
    CURRENT_END,
    REFERENCE_END,
    load_frequency_predictions,
    filter_to_periods,
)

MODEL_KEYS = ["model_name"]
MONITORED_FEATURES = (
    "driver_age",
    "vehicle_age",
    "vehicle_group",
    "annual_mileage",
    "ncd_years",
    "area_band",
    "region_code",
)


def gini_test(scored: DataFrame, group_keys: list[str] = MODEL_KEYS) -> DataFrame:
    """Test the change in Gini between the reference and current periods for each group (per model by default)."""
    return drift.gini_change(
        scored, "freq_pred", "claim_count", "exposure_years", "policy_id", group_keys
    )


def score_psi(
    spark: SparkSession,
    data_dir: str,
    *,
    reference_end: date = REFERENCE_END,
    current_end: date = CURRENT_END
) -> DataFrame:
    """Compute each model's exposure-weighted population stability index (PSI), broken down by score decile."""
    scored = filter_to_periods(
        load_frequency_predictions(spark, data_dir), reference_end, current_end
    )
    bins = drift.score_stability(scored, "freq_pred", "exposure_years", MODEL_KEYS)
    return bins.withColumn("band", DriftThresholds().stability_band("psi"))


def feature_csi(
    spark: SparkSession,
    data_dir: str,
    *,
    reference_end: date = REFERENCE_END,
    current_end: date = CURRENT_END
) -> DataFrame:
    """Compute the characteristic stability index (CSI) per model and rating factor, with added and removed levels."""
    scored = filter_to_periods(
        load_frequency_predictions(spark, data_dir), reference_end, current_end
    )
    band = DriftThresholds().stability_band("csi").alias("band")
    csi = drift.feature_stability(scored, MONITORED_FEATURES, MODEL_KEYS)
    return csi.select(
        *MODEL_KEYS, "feature", "csi", band, "new_levels", "vanished_levels"
    )


def gini_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    reference_end: date = REFERENCE_END,
    current_end: date = CURRENT_END
) -> DataFrame:
    """Test each model for a significant change in Gini.

    The threshold is one standard error, because missed drift costs more than investigating a false positive.
    """
    results = gini_test(
        filter_to_periods(
            load_frequency_predictions(spark, data_dir), reference_end, current_end
        )
    )
    return results.withColumn(
        "significant", DriftThresholds().gini_band("p_value") != "green"
    )
