"""Monthly drift monitoring for claim severity predictions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from ratecraft.operators import drift
from ratecraft.operators.drift import DriftThresholds
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import quantiles
from ratecraft.plans.inputs import filter_to_periods, load_scored_policies
from ratecraft.plans.monitoring.measures import MODEL_KEYS
from ratecraft.plans.monitoring.runs import (
    DEFAULT_RUN_DATE,
    GINI_MEASURES,
    recommendation_columns,
    monitored_periods,
)
from ratecraft.session import materialise
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs


def severity_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    reference_end: date | None = None,
    current_end: date | None = None,
    thresholds: DriftThresholds = DriftThresholds(),
    cap_quantile: float = 0.99,
) -> DataFrame:
    """Check every production model's predicted severity for drift, log the red/amber/green status, and raise alerts.

    A few large losses can dominate the total, so A/E is reported both capped and uncapped, and Gini uses capped
    costs only. Cost per claim is capped at the reference period's ``cap_quantile``. Current-period policies that
    exceed the cap are written out. Uses the same periods as the monthly frequency check.
    """
    periods = monitored_periods(run_date, reference_end, current_end)
    run_params = [
        fingerprint_inputs(spark, data_dir, "motor_policies", "predictions"),
        periods,
        thresholds,
        cap_quantile,
    ]
    run = Run.start(
        spark, "severity_monitoring_run", out_dir, run_date, given=run_params
    )
    value_cols = ["claim_count", "incurred", "sev_pred"]
    is_current = col("is_current")
    claims = filter_to_periods(
        load_scored_policies(spark, data_dir, *value_cols), *periods.values()
    )
    claims = materialise(
        claims.select(*MODEL_KEYS, "policy_id", is_current, *value_cols)
    )
    severities = claims.filter(~is_current).withColumn(
        "severity", col("incurred") / col("claim_count")
    )
    claims = lookup_join(
        claims,
        quantiles(severities, "severity", {"cap": cap_quantile}, MODEL_KEYS),
        MODEL_KEYS,
        "inner",
    )
    claims = claims.withColumn(
        "capped_cost", least("incurred", col("cap") * col("claim_count"))
    )
    run.publish(
        "capped_policies",
        claims.filter(is_current & (col("capped_cost") < col("incurred"))),
        **periods,
    )

    def compute_ae_ratio(cost_col: str, in_period: Column) -> Column:
        return F.sum(when(in_period, col(cost_col))) / F.sum(
            when(in_period, col("sev_pred") * col("claim_count"))
        )

    ae_metrics = claims.groupBy(*MODEL_KEYS).agg(
        F.sum(when(~is_current, col("claim_count"))).alias("reference_claims"),
        F.sum(when(is_current, col("claim_count"))).alias("current_claims"),
        F.max("cap").alias("cap"),
        compute_ae_ratio("incurred", is_current).alias("ae_ratio"),
        compute_ae_ratio("capped_cost", ~is_current).alias("capped_ae_ref"),
        compute_ae_ratio("capped_cost", is_current).alias("capped_ae_cur"),
    )
    psi = drift.score_stability(claims, "sev_pred", "claim_count", MODEL_KEYS).filter(
        "bin_no = 1"
    )
    gini = drift.gini_change(
        claims, "sev_pred", "capped_cost", "claim_count", "policy_id", MODEL_KEYS
    )
    gini = gini.withColumnsRenamed({"se": "gini_se", "p_value": "gini_p_value"}).select(
        *MODEL_KEYS, *GINI_MEASURES
    )
    metrics = ae_metrics.join(
        psi.select(*MODEL_KEYS, col("psi").alias("score_psi")), MODEL_KEYS
    ).join(gini, MODEL_KEYS)
    summary = run.log(
        "severity_monitoring_log",
        metrics.withColumns(recommendation_columns(thresholds, ["score_psi"])),
        **periods,
    )
    run.log(
        "severity_alerts",
        summary.filter(col("recommendation") != "NO_ACTION"),
        **periods,
    )
    return summary
