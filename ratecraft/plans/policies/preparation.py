"""Prepare model inputs from policies: targets, features, encoded terms and samples."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, log

from ratecraft.functions.columns import band, flag, all_not_null
from ratecraft.functions.draws import DEFAULT_SEED, bootstrap_count, uniform
from ratecraft.operators import features
from ratecraft.operators.design import Design
from ratecraft.operators.specification import FeatureSpec
from ratecraft.operators.splits import with_fixed_sample
from ratecraft.plans.inputs import load_exposed_policies, latest_year
from ratecraft.session import spread
from ratecraft.sources import files
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import (
    POLICY_KEY,
    POLICY_MEASURES,
    SCHEMAS,
    read_source,
    read_table,
    table_path,
)
from ratecraft.sources.versioned import VersionedTable

MODEL_FEATURES = ("region_code", "ncb_deficit", "vehicle_ord", "age_mid", "mileage_ord")
FEATURE_COLUMNS = (*MODEL_FEATURES, "log_exposure", "young_high_vg")


def filter_modelling_policies(policies: DataFrame) -> DataFrame:
    """Filter to policies eligible for training: in-force or expired, with positive exposure."""
    return policies.filter(
        (col("exposure_years") > 0) & col("policy_status").isin("in-force", "expired")
    )


def _with_ordinals(policies: DataFrame) -> DataFrame:
    return policies.withColumns(
        {
            "ncb_deficit": 5 - col("ncd_years"),
            "vehicle_ord": ceil(col("vehicle_group") / 10).cast("int"),
            "age_mid": band(
                "driver_age", [17, 26, 36, 51, 66], [None, 21.0, 30.0, 43.0, 58.0, 72.0]
            ),
            "mileage_ord": band(
                "annual_mileage", [5_000, 10_000, 15_000], [1, 2, 3, 4]
            ),
        }
    )


def _with_offset(policies: DataFrame) -> DataFrame:
    return policies.withColumn("log_exposure", log("exposure_years"))


def _with_young_high_vehicle_group(policies: DataFrame) -> DataFrame:
    return policies.withColumn(
        "young_high_vg", flag(col("age_mid") == 21, col("vehicle_ord") >= 4)
    )


def with_model_features(policies: DataFrame) -> DataFrame:
    """Add the shared model features. All transforms are row-wise, which avoids training/serving skew."""
    return features.apply_transforms(
        policies, [_with_ordinals, _with_offset, _with_young_high_vehicle_group]
    )


def feature_table(run: Run) -> VersionedTable:
    """Return the run's versioned feature table."""
    return VersionedTable(run.spark, run.path("features"), ["accident_year"])


def write_feature_table(
    run: Run, data_dir: str, renames: Mapping[str, str] | None = None
) -> dict[str, int]:
    """Write the modelling policies, their features and the feature spec. Return the raw and feature table versions."""
    source = read_source(
        run.spark,
        table_path(data_dir, "motor_policies"),
        SCHEMAS["motor_policies"],
        renames,
    )
    raw_table = VersionedTable(run.spark, run.path("raw"), ["accident_year"])
    output_table = feature_table(run)
    raw_version = raw_table.overwrite(spread(filter_modelling_policies(source)))
    features_df = with_model_features(raw_table.read(raw_version)).select(
        *POLICY_KEY, *FEATURE_COLUMNS, *POLICY_MEASURES
    )
    feature_version = output_table.overwrite(features_df, raw_version=raw_version)
    FeatureSpec.record(output_table.read(feature_version), FEATURE_COLUMNS).save(
        run.spark, run.path("feature_spec.json")
    )
    return {"raw_version": raw_version, "feature_version": feature_version}


def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the feature table shared by training and scoring. ``renames`` maps source columns to canonical names."""
    run = Run.start(spark, "feature_table_build", out_dir)
    versions = write_feature_table(run, data_dir, renames)
    run.record("versions", **versions)
    return (
        feature_table(run)
        .read(versions["feature_version"])
        .select(*POLICY_KEY, *FEATURE_COLUMNS)
    )


def modelling_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset, model targets, capped cost and two risk flags for each policy with exposure."""
    return features.cap_large_losses(
        features.with_targets(load_exposed_policies(spark, data_dir))
    ).select(
        "policy_id",
        "log_exposure",
        "frequency",
        "pure_premium",
        "severity",
        "incurred_capped",
        "capped",
        flag(col("driver_age") < 25, col("vehicle_group") > 35).alias(
            "young_high_group"
        ),
        flag(col("ncd_years") >= 3, col("conviction_points") > 0).alias(
            "ncd3_convicted"
        ),
    )


def clean_rating_factors(
    spark: SparkSession, data_dir: str, *, min_exposure: float = 50
) -> DataFrame:
    """Impute missing rating factors, and merge levels with under ``min_exposure`` policy-years into 'Other'."""
    factor_cols = ["area_band", "region_code", "postcode_sector"]
    numeric_cols = ["vehicle_group", "annual_mileage"]
    policies = read_table(spark, data_dir, "motor_policies").select(
        "policy_id", "exposure_years", *factor_cols, *numeric_cols
    )
    imputed = features.fill_with_mean(policies, numeric_cols).fillna(
        "Unknown", factor_cols
    )
    cleaned = features.merge_sparse_levels(
        imputed, factor_cols, min_exposure=min_exposure
    )
    return cleaned.select(
        "policy_id",
        *factor_cols,
        *(c for name in numeric_cols for c in (name, f"{name}_missing")),
    )


def encode_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each policy as its non-zero model terms, using only levels seen before the latest accident year.

    Each factor's base level is the one with the most exposure. The levels are saved to ``design.json``,
    so ``Design(**document)`` can apply the same encoding to new policies.
    """
    factor_cols = ["area_band", "region_code"]
    numeric_cols = ["driver_age", "vehicle_group"]
    policies = load_exposed_policies(spark, data_dir).filter(
        all_not_null(*factor_cols, *numeric_cols)
    )
    training = policies.filter(col("accident_year") < latest_year(policies))
    design = Design.learn(
        training, factor_cols, numeric_cols, base_weight=col("exposure_years")
    ).crossed(
        ("area_band", "region_code"),
        ("area_band", "vehicle_group"),
        ("driver_age", "vehicle_group"),
    )
    files.write_json(
        spark,
        Run.start(spark, "encode_factors", out_dir).path("design.json"),
        asdict(design),
    )
    return design.encode(policies, ["policy_id"])


def expand_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode policies into one row per claim for severity modelling, splitting each policy's cost equally."""
    claims = features.one_row_per_claim(read_table(spark, data_dir, "motor_policies"))
    return claims.select(
        "policy_id",
        "claim_no",
        "accident_year",
        "area_band",
        "vehicle_group",
        "claim_cost",
    )


def sample_policies(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = 0.2,
    size: int = 5000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign policies to a train-test split, a fixed-size sample and a bootstrap, independently and reproducibly."""
    policies = read_table(spark, data_dir, "motor_policies").select("policy_id")
    return with_fixed_sample(policies, "policy_id", size, "in_sample", seed).select(
        "policy_id",
        (uniform("policy_id", "split", seed) < test_share).alias("is_test"),
        "in_sample",
        bootstrap_count("policy_id", seed).alias("bootstrap_count"),
    )
