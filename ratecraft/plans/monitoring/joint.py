"""Multivariate drift detection across combinations of rating factors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from ratecraft.operators import joint_drift
from ratecraft.operators.drift import DriftThresholds, feature_stability
from ratecraft.operators.joins import lookup_join
from ratecraft.plans.inputs import (
    CURRENT_END,
    REFERENCE_END,
    load_frequency_predictions,
    filter_to_periods,
)
from ratecraft.plans.monitoring.measures import MODEL_KEYS, MONITORED_FEATURES
from ratecraft.session import materialise
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs


def joint_drift_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    reference_end: date = REFERENCE_END,
    current_end: date = CURRENT_END,
    n_rounds: int = 5,
    order: int = 2,
) -> DataFrame:
    """Detect joint drift in rating factors by training a classifier to separate current from reference policies.

    The joint distribution can shift while the marginals stay stable, e.g. young drivers move into fast cars.
    ``hidden_drift`` flags this case: the periods are separable although every feature's CSI is green. Each policy
    gets an out-of-fold probability of being current and a ``density_ratio``. A model needs at least five policies
    in each period.

    Writes one row per model to the drift log, including the feature combination with the strongest evidence.
    """
    periods = {"reference_end": reference_end, "current_end": current_end}
    inputs = fingerprint_inputs(spark, data_dir, "predictions", "motor_policies")
    run = Run.start(
        spark,
        "joint_drift_run",
        out_dir,
        run_date,
        inputs=inputs,
        learner=[n_rounds, order],
        **periods,
    )
    policies = filter_to_periods(load_frequency_predictions(spark, data_dir), **periods)
    policies = materialise(
        policies.select("policy_id", *MODEL_KEYS, "is_current", *MONITORED_FEATURES)
    )
    min_counts = policies.groupBy(*MODEL_KEYS).agg(
        expr("least(count_if(is_current), count_if(not is_current)) as fewest")
    )
    eligible = lookup_join(
        policies,
        min_counts.filter(col("fewest") >= joint_drift.N_FOLDS),
        MODEL_KEYS,
        "semi",
    )

    classifier = joint_drift.classify_periods(
        eligible, "policy_id", MONITORED_FEATURES, MODEL_KEYS, n_rounds, order
    )
    max_csi = (
        feature_stability(eligible, MONITORED_FEATURES, MODEL_KEYS)
        .groupBy(*MODEL_KEYS)
        .agg(F.max("csi").alias("max_csi"))
    )
    top_combinations = classifier.evidence.groupBy(*MODEL_KEYS).agg(
        F.max(struct("evidence", "combination")).alias("leading")
    )
    drift_results = (
        joint_drift.auc_drift_test(classifier.scored, MODEL_KEYS)
        .join(max_csi, MODEL_KEYS)
        .withColumn(
            "hidden_drift",
            col("drifted") & (DriftThresholds().stability_band("max_csi") == "green"),
        )
        .join(
            top_combinations.select(
                *MODEL_KEYS, "leading.combination", "leading.evidence"
            ),
            MODEL_KEYS,
            "left",
        )
    )
    policy_results = lookup_join(
        classifier.scored, run.log("drift_log", drift_results, **periods), MODEL_KEYS
    )
    density_ratio = joint_drift.density_ratio().alias("density_ratio")
    return policy_results.select(
        *classifier.scored.columns, density_ratio, "auc", "drifted", "hidden_drift"
    )
