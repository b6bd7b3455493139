"""Derive factor tables and relativity curves from the approved GBM for rating engines and committee review."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, when

from ratecraft.functions.columns import band, map_levels, all_not_null
from ratecraft.operators import relativities
from ratecraft.operators.boosting import boost_with_early_stopping
from ratecraft.operators.design import CONTINUOUS
from ratecraft.operators.families import Response
from ratecraft.operators.glm import fit_glm
from ratecraft.operators.guards import require_all
from ratecraft.operators.shapley import with_attributions
from ratecraft.operators.tariffs import LEVEL, parity
from ratecraft.operators.trees import TreeEnsemble
from ratecraft.plans.inputs import (
    RATING_FEATURES,
    load_approved_model,
    materialise_claim_costs,
    convicted,
    load_exposed_policies,
    in_rated_area,
)
from ratecraft.session import create_local_df
from ratecraft.sources.factor_csv import as_factor_csv, read_factor_csv
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs, read_table

AGE_CUTS = (22, 25, 30, 40, 55, 70)
AGE_MIDPOINTS = {
    "17-21": 19,
    "22-24": 23,
    "25-29": 27,
    "30-39": 34,
    "40-54": 47,
    "55-69": 62,
    "70+": 75,
}
BASES = {
    "area_band": "A",
    "ncd_years": "0",
    "conviction_points": "0",
    "driver_age": "30-39",
}
RECONSTRUCTION_TOLERANCE = 1e-6


def _factor_levels() -> dict[str, Column]:
    return {
        "area_band": col("area_band"),
        "ncd_years": col("ncd_years"),
        "driver_age": band("driver_age", AGE_CUTS, list(AGE_MIDPOINTS)),
    }


def attribution_relativity_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None
) -> DataFrame:
    """Publish the approved model's banded factor tables with 95% intervals and export them as CSV.

    Validation results are always logged. Other outputs are written only if the attributions cover every
    model feature and reconstruct every prediction.
    """
    inputs = fingerprint_inputs(spark, data_dir, "motor_policies", "boosted_trees")
    run = Run.start(
        spark, "attribution_relativity_release", out_dir, run_date, inputs=inputs
    )
    model = load_approved_model(spark, data_dir)
    attributions = with_attributions(
        load_exposed_policies(spark, data_dir), model, RATING_FEATURES
    )
    n_policies, max_error = attributions.agg(
        count("*"), F.max(relativities.reconstruction_error(RATING_FEATURES))
    ).first()
    n_unattributed = len(set(model.features) - set(RATING_FEATURES))
    checks = [
        ("features_without_attribution", float(n_unattributed), not n_unattributed),
        (
            "largest_reconstruction_error",
            max_error,
            (max_error or 0) <= RECONSTRUCTION_TOLERANCE,
        ),
    ]
    validation_log = run.log(
        "validation_log",
        create_local_df(
            spark, checks, "check_name string, value double, passed boolean"
        ),
    )
    require_all(
        validation_log, col("passed"), "a pass in the attribution validation log"
    )

    factors = relativities.level_relativities(
        attributions, _factor_levels() | {"conviction_points": convicted()}, BASES
    )
    factors = run.publish(
        "relativities", factors, model_name="approved_frequency", n_policies=n_policies
    )
    non_null_factors = factors.dropna(subset="relativity")
    csv_path = run.export("rating_engine_import", as_factor_csv(non_null_factors))
    round_trip = parity(non_null_factors, read_factor_csv(spark, csv_path))
    require_all(
        round_trip,
        F.abs(col("our_relativity") - col("vendor_relativity")) < 1e-4,
        "their value in the CSV",
    )
    return factors


def boosted_premium_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pure premium relativities by multiplying those of the approved frequency GBM and a new severity GBM."""
    claims = materialise_claim_costs(
        read_table(spark, data_dir, "motor_policies"), RATING_FEATURES
    )
    severity_model = boost_with_early_stopping(
        claims, Response.severity(), RATING_FEATURES, "policy_id"
    )

    def compute_relativities(
        output_col: str, df: DataFrame, model: TreeEnsemble, weight_col: str
    ) -> DataFrame:
        attributions = with_attributions(df, model, list(_factor_levels()))
        factors = relativities.level_relativities(
            attributions, _factor_levels(), BASES, weight_col
        )
        return factors.select(*LEVEL, col("relativity").alias(output_col))

    frequency = compute_relativities(
        "frequency",
        load_exposed_policies(spark, data_dir),
        load_approved_model(spark, data_dir),
        "exposure_years",
    )
    joined = frequency.join(
        compute_relativities("severity", claims, severity_model, "claim_count"),
        LEVEL,
        "left",
    )
    return joined.withColumn("pure_premium", col("frequency") * col("severity"))


def attribution_curve_loess(
    spark: SparkSession, data_dir: str, *, feature: str = "driver_age"
) -> DataFrame:
    """Smooth the attributions for ``feature`` into a 100-point relativity curve using LOESS."""
    attributions = with_attributions(
        load_exposed_policies(spark, data_dir),
        load_approved_model(spark, data_dir),
        [feature],
    )
    return relativities.loess_curve(attributions, feature)


def attribution_curve_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit non-decreasing relativity curves to the vehicle group and mileage attributions."""
    features = ["vehicle_group", "annual_mileage"]
    attributions = with_attributions(
        load_exposed_policies(spark, data_dir),
        load_approved_model(spark, data_dir),
        features,
    )
    return relativities.monotone_curves(attributions, features)


def compare_model_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GLM and GBM relativities to show the non-linear effects that the GLM misses."""
    numeric_features = ["ncd_years", "vehicle_group", "driver_age"]
    policies = load_exposed_policies(spark, data_dir).filter(
        in_rated_area() & all_not_null("conviction_points", *numeric_features)
    )
    glm_input = policies.withColumn("convicted", convicted())
    glm = fit_glm(
        glm_input,
        Response.frequency(),
        ["area_band"],
        ["convicted", *numeric_features],
        bases=BASES,
    )
    coefs = dict(zip(glm.design.terms, glm.coefficients))
    area_coefs = {
        level: coefs.get(("area_band", level), 0.0)
        for level in glm.design.levels["area_band"]
    }

    feature = col("feature")
    level = col("factor_level")
    years_above_base = (
        map_levels(level, AGE_MIDPOINTS) - AGE_MIDPOINTS[BASES["driver_age"]]
    )
    glm_log_relativity = (
        when(feature == "area_band", map_levels(level, area_coefs))
        .when(
            feature == "ncd_years",
            coefs["ncd_years", CONTINUOUS] * level.try_cast("int"),
        )
        .otherwise(coefs["driver_age", CONTINUOUS] * years_above_base)
    )
    attributions = with_attributions(
        policies, load_approved_model(spark, data_dir), list(_factor_levels())
    )
    return relativities.level_relativities(
        attributions, _factor_levels(), BASES
    ).select(
        feature,
        level,
        exp(glm_log_relativity).alias("glm_relativity"),
        col("relativity").alias("gbm_relativity"),
    )
