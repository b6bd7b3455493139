"""Scheduled monitoring jobs: the monthly drift check and the historical backfill."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    last_day,
    lit,
    map_from_entries,
    struct,
    when,
)

from ratecraft.functions.columns import explode_alternatives
from ratecraft.operators import drift
from ratecraft.operators.drift import DriftThresholds
from ratecraft.operators.experience import with_ae_ratio
from ratecraft.plans.inputs import (
    CURRENT_END,
    load_frequency_predictions,
    filter_to_periods,
)
from ratecraft.plans.monitoring.measures import (
    MODEL_KEYS,
    MONITORED_FEATURES,
    gini_test,
)
from ratecraft.session import materialise
from ratecraft.sources.outputs import Run, get_current_folders
from ratecraft.sources.tables import fingerprint_inputs

CURRENT_PERIOD_MONTHS = 13
DEFAULT_RUN_DATE = CURRENT_END + timedelta(days=1)
GINI_MEASURES = ("gini_ref", "gini_cur", "gini_se", "gini_p_value")
MEASURED_COLUMNS = (
    *(
        "policy_id",
        "is_current",
        "freq_pred",
        "exposure_years",
        "claim_count",
        "expected_claims",
    ),
    *MONITORED_FEATURES,
)
_BACKFILL_SCHEMA = """model_name string, period_end date, reference_date date, reference_n bigint, current_n bigint,
    actual_claims bigint, expected_claims double, ae_ratio double, score_psi double"""


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month that is ``month_offset`` months from ``day``."""
    year, month = divmod(day.year * 12 + day.month + month_offset, 12)
    return date(year, month + 1, 1) - timedelta(days=1)


def aggregate_by_score(scored: DataFrame, *keys: str) -> DataFrame:
    """Aggregate scored policies by model, ``keys`` and predicted frequency."""
    sum_cols = {
        "n_rows": lit(1),
        "weight": "exposure_years",
        "actual": "claim_count",
        "expected": "expected_claims",
    }
    return materialise(
        scored.groupBy(*MODEL_KEYS, *keys, "freq_pred").agg(
            *(F.sum(v).alias(n) for n, v in sum_cols.items())
        )
    )


def ae_totals_and_psi(score_totals: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute row counts per period, current ``actual`` and ``expected`` claims, and ``score_psi`` for each group.

    Only groups present in both periods are returned.
    """
    is_current = col("is_current")
    totals = score_totals.groupBy(*group_keys).agg(
        F.sum(when(~is_current, col("n_rows"))).alias("reference_n"),
        F.sum(when(is_current, col("n_rows"))).alias("current_n"),
        *(
            F.sum(when(is_current, col(name))).alias(name)
            for name in ("actual", "expected")
        ),
    )
    psi = drift.stability_by_bin(score_totals, "freq_pred", group_keys).filter(
        "bin_no = 1"
    )
    return totals.join(
        psi.select(*group_keys, col("psi").alias("score_psi")), group_keys
    )


def monitored_periods(
    run_date: date, reference_end: date | None, current_end: date | None
) -> dict[str, date]:
    """Return the end dates of the reference and current periods.

    The current period defaults to the 13 months before the month of ``run_date``.
    """
    current_end = current_end or month_end(run_date, -1)
    reference_end = reference_end or month_end(current_end, -CURRENT_PERIOD_MONTHS)
    return {"reference_date": reference_end, "period_end": current_end}


def drift_measures(
    scored: DataFrame, features: DataFrame, ae_metrics: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Join ``ae_metrics``, the Gini test and the maximum CSI in ``features`` for each group present in both periods."""
    gini = gini_test(scored, group_keys).withColumnsRenamed(
        {"se": "gini_se", "p_value": "gini_p_value"}
    )
    metrics = ae_metrics.join(gini, group_keys).join(
        features.groupBy(*group_keys).agg(F.max("csi").alias("max_csi")), group_keys
    )
    return metrics.select(
        *group_keys,
        "reference_n",
        "current_n",
        "ae_ratio",
        *GINI_MEASURES,
        "score_psi",
        "max_csi",
    )


def recommendation_columns(
    thresholds: DriftThresholds,
    stability_cols: Sequence[str] = ("score_psi", "max_csi"),
) -> dict[str, Column]:
    """Build expressions for ``overall_band`` (the worst band across all metrics) and ``recommendation``."""
    ae_band = thresholds.ae_band("ae_ratio")
    gini_band = thresholds.gini_band("gini_p_value")
    bands = array(ae_band, gini_band, *map(thresholds.stability_band, stability_cols))
    any_red = array_contains(bands, "red")
    any_amber = array_contains(bands, "amber")
    recommendation = (
        when((gini_band == "red") & (col("gini_cur") < col("gini_ref")), "REFIT")
        .when(ae_band == "red", "RECALIBRATE")
        .when(any_red, "INVESTIGATE")
        .when(any_amber, "MONITOR_CLOSELY")
        .otherwise("NO_ACTION")
    )
    overall_band = when(any_red, "red").when(any_amber, "amber").otherwise("green")
    return {"overall_band": overall_band, "recommendation": recommendation}


def with_recommendation(
    metrics: DataFrame, thresholds: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Add ``overall_band`` and ``recommendation`` columns to a frequency model's drift metrics."""
    return metrics.withColumns(recommendation_columns(thresholds))


def monthly_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    reference_end: date | None = None,
    current_end: date | None = None,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Check every production model for drift, log the metrics and red/amber/green status, and raise alerts.

    Unless overridden, the current period is the 13 months before the month of ``run_date``, and
    the reference period is everything earlier. Also writes a JSON report per model.
    """
    periods = monitored_periods(run_date, reference_end, current_end)
    inputs = fingerprint_inputs(spark, data_dir, "motor_policies", "predictions")
    run = Run.start(
        spark,
        "monthly_monitoring_run",
        out_dir,
        run_date,
        inputs=inputs,
        thresholds=thresholds,
        **periods,
    )
    scored = filter_to_periods(
        load_frequency_predictions(spark, data_dir), *periods.values()
    )
    scored = materialise(scored.select(*MODEL_KEYS, *MEASURED_COLUMNS))

    csi = run.log(
        "feature_stability_log",
        drift.feature_stability(scored, MONITORED_FEATURES, MODEL_KEYS),
        **periods,
    )
    ae_metrics = with_ae_ratio(
        ae_totals_and_psi(aggregate_by_score(scored, "is_current"), MODEL_KEYS)
    )
    ae_metrics = run.log("actual_vs_expected_log", ae_metrics, **periods)
    metrics = drift_measures(scored, csi, ae_metrics, MODEL_KEYS).drop("gini_se")
    summary = run.log(
        "monitoring_log", with_recommendation(metrics, thresholds), **periods
    )
    run.log("alerts", summary.filter(col("recommendation") != "NO_ACTION"), **periods)
    csi_by_feature = csi.groupBy(*MODEL_KEYS).agg(
        map_from_entries(collect_list(struct("feature", "csi"))).alias("csi")
    )
    reports = run.stamp(summary.join(csi_by_feature, MODEL_KEYS), **periods)
    run.export(
        f"reports/run_id={run.run_id}",
        reports.write.partitionBy(*MODEL_KEYS).format("json"),
    )
    return summary


def monitoring_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: date = date(2024, 1, 31),
    last_month: date = CURRENT_END,
) -> DataFrame:
    """Backfill A/E and score PSI for a range of months, each with its own reference and current periods.

    The log is partitioned by month. A rerun computes only the missing partitions,
    all from a single scan of the policies.
    """
    run = Run.start(spark, "monitoring_backfill", out_dir)
    n_months = (
        12 * (last_month.year - first_month.year)
        + last_month.month
        - first_month.month
        + 1
    )
    months = [month_end(first_month, offset) for offset in range(n_months)]
    existing_partitions = get_current_folders(
        spark, run.path("monitoring_log_by_month"), "period_end"
    )
    if missing_months := [
        month for month in months if f"period_end={month}" not in existing_partitions
    ]:
        scored = load_frequency_predictions(spark, data_dir).withColumn(
            "start_month", last_day("policy_start")
        )
        periods = explode_alternatives(
            {"period_end": m, "reference_date": month_end(m, -CURRENT_PERIOD_MONTHS)}
            for m in missing_months
        )
        score_totals = (
            aggregate_by_score(scored, "start_month")
            .select("*", periods)
            .filter("start_month <= period_end")
        )
        score_totals = score_totals.withColumn(
            "is_current", col("start_month") > col("reference_date")
        )
        results = ae_totals_and_psi(
            score_totals, [*MODEL_KEYS, "period_end", "reference_date"]
        )
        results = results.withColumn("ae_ratio", col("actual") / col("expected"))
        results = results.withColumnsRenamed(
            {"actual": "actual_claims", "expected": "expected_claims"}
        )
        run.replace_partitions("monitoring_log_by_month", results, "period_end")
    return run.read("monitoring_log_by_month", "period_end", _BACKFILL_SCHEMA).filter(
        col("period_end").isin(months)
    )
