"""Feature attribution reports for the approved boosted model."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    inline,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from ratecraft.functions.columns import explode_alternatives
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.metrics import correlations
from ratecraft.operators.ordering import top
from ratecraft.operators.shapley import interaction_values, with_attributions
from ratecraft.plans.inputs import (
    CURRENT_END,
    RATING_FEATURES,
    REFERENCE_END,
    load_approved_model,
    filter_to_periods,
)
from ratecraft.session import create_local_df, spread
from ratecraft.sources.tables import read_table

PHI_COLUMNS = tuple(f"phi_{name}" for name in RATING_FEATURES)


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each policy's log claim rate into a base value and exact path-dependent Shapley values."""
    policies = read_table(spark, data_dir, "motor_policies")
    shap_df = with_attributions(
        policies, load_approved_model(spark, data_dir), RATING_FEATURES
    )
    return shap_df.select(
        "policy_id",
        "base_value",
        *PHI_COLUMNS,
        exp("log_prediction").alias("freq_pred"),
    )


def shapley_values_interventional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values with all policies as background, so correlated features do not share credit."""
    policies = read_table(spark, data_dir, "motor_policies")
    shap_df = with_attributions(
        policies,
        load_approved_model(spark, data_dir),
        RATING_FEATURES,
        background=policies,
    )
    return shap_df.select("policy_id", "base_value", *PHI_COLUMNS)


def shapley_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feature pairs by their mean absolute interaction value over all policies."""
    interactions = interaction_values(
        load_approved_model(spark, data_dir), RATING_FEATURES
    )
    means = (
        avg(F.abs(value)).alias(f"{a}_by_{b}") for (a, b), value in interactions.items()
    )
    pairs = explode_alternatives(
        {"feature_a": a, "feature_b": b, "strength": col(f"{a}_by_{b}")}
        for a, b in interactions
    )
    strengths = read_table(spark, data_dir, "motor_policies").agg(*means).select(pairs)
    return top(
        strengths,
        [-col("strength"), col("feature_a"), col("feature_b")],
        len(interactions),
        "strength_rank",
    )


def attribution_importance_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    reference_end: date = REFERENCE_END,
    current_end: date = CURRENT_END,
) -> DataFrame:
    """Compare each feature's mean absolute Shapley value and rank between the reference and current periods."""
    policies = filter_to_periods(
        read_table(spark, data_dir, "motor_policies"), reference_end, current_end
    )
    shap_df = with_attributions(
        policies, load_approved_model(spark, data_dir), RATING_FEATURES
    )
    period_filters = {"reference": ~col("is_current"), "current": col("is_current")}

    def aggregate_importance(name: str) -> Column:
        means = (
            avg(when(in_period, F.abs(f"phi_{name}"))).alias(f"{p}_importance")
            for p, in_period in period_filters.items()
        )
        return struct(lit(name).alias("feature"), *means)

    drift_df = shap_df.agg(
        array(*map(aggregate_importance, RATING_FEATURES)).alias("features")
    ).select(inline("features"))
    drift_df = drift_df.withColumn(
        "pct_change",
        100 * (try_divide("current_importance", "reference_importance") - 1),
    )
    for period in period_filters:
        importance = col(f"{period}_importance")
        rank_col = f"{period}_rank"
        drift_df = top(
            drift_df, [-importance, col("feature")], len(RATING_FEATURES), rank_col
        )
        drift_df = drift_df.withColumn(
            rank_col, when(importance.isNotNull(), col(rank_col))
        )
    return drift_df


def proxy_correlation(
    spark: SparkSession, data_dir: str, *, flag_above: float = 0.5
) -> DataFrame:
    """Correlate each feature's contribution to price with neighbourhood deprivation, and flag possible proxies."""
    scores = (
        read_table(spark, data_dir, "sectors")
        .select("postcode_sector", "deprivation_score")
        .dropna()
    )
    policies = read_table(spark, data_dir, "motor_policies").select(
        "postcode_sector", *RATING_FEATURES
    )
    enriched_df = lookup_join(spread(policies), scores, ["postcode_sector"], "inner")
    model = load_approved_model(spark, data_dir)
    add_attributions = partial(with_attributions, model=model, features=RATING_FEATURES)
    # Round to nine decimals so floating-point error does not break rank ties. Scaling does not affect correlations.
    rounded_shap = {name: rint(col(f"phi_{name}") * 1e9) for name in RATING_FEATURES}
    correlations_df = correlations(
        enriched_df, rounded_shap, "deprivation_score", model.cell(), add_attributions
    )
    all_features_df = create_local_df(
        spark, zip(RATING_FEATURES), "feature string"
    ).join(correlations_df, "feature", "left")
    return all_features_df.withColumn("flagged", F.abs("pearson") > flag_above).fillna(
        {"n_rows": 0, "flagged": False}
    )
