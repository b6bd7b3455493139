"""Monthly drift monitoring by segment, to catch shifts that offset each other at portfolio level."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, expr, lit, when

from ratecraft.functions.columns import explode_alternatives
from ratecraft.operators import drift
from ratecraft.operators.drift import DriftThresholds
from ratecraft.plans.inputs import load_frequency_predictions, filter_to_periods
from ratecraft.plans.monitoring import runs
from ratecraft.plans.monitoring.measures import MODEL_KEYS, MONITORED_FEATURES
from ratecraft.session import materialise
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs

SEGMENTS = {
    "age_band": """case when driver_age < 25 then '17-24' when driver_age < 40 then '25-39'
        when driver_age < 60 then '40-59' when driver_age >= 60 then '60+' end""",
    "region_code": "region_code",
}
_SEGMENT_KEYS = [*MODEL_KEYS, "segment_by", "segment"]


def segment_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = runs.DEFAULT_RUN_DATE,
    reference_end: date | None = None,
    current_end: date | None = None,
    segments: Mapping[str, str] = SEGMENTS,
    thresholds: DriftThresholds = DriftThresholds(),
    segment_thresholds: Mapping[str, Mapping[str, DriftThresholds]] | None = None,
) -> DataFrame:
    """Check every production model for drift within each age band and region, and log and alert per segment.

    ``segments`` maps each segmentation name to its SQL expression; nulls go to the 'Unknown' segment.
    Metrics are computed independently per segment. ``segment_thresholds[segment_by][segment]`` overrides
    ``thresholds`` for that segment. Segments present in only one period cannot be compared and are logged separately.
    """
    periods = runs.monitored_periods(run_date, reference_end, current_end)
    run_params = [
        fingerprint_inputs(spark, data_dir, "motor_policies", "predictions"),
        periods,
        segments,
        thresholds,
    ]
    run = Run.start(
        spark,
        "segment_monitoring_run",
        out_dir,
        run_date,
        given=run_params,
        overrides=segment_thresholds,
    )
    exploded_segments = explode_alternatives(
        {
            "segment_by": name,
            "segment": coalesce(expr(sql_expr).cast("string"), lit("Unknown")),
        }
        for name, sql_expr in segments.items()
    )
    scored = filter_to_periods(
        load_frequency_predictions(spark, data_dir), *periods.values()
    )
    scored = materialise(
        scored.select(*MODEL_KEYS, *runs.MEASURED_COLUMNS, exploded_segments)
    )

    score_totals = runs.aggregate_by_score(
        scored, "segment_by", "segment", "is_current"
    )
    only_in = when(bool_and("is_current"), "current").when(
        ~bool_or("is_current"), "reference"
    )
    period_coverage = score_totals.groupBy(*_SEGMENT_KEYS).agg(
        only_in.alias("only_in"), F.sum("n_rows").alias("n_policies")
    )
    run.log("one_period_segments", period_coverage.dropna(subset="only_in"), **periods)

    ae_metrics = runs.ae_totals_and_psi(score_totals, _SEGMENT_KEYS).withColumn(
        "ae_ratio", col("actual") / col("expected")
    )
    metrics = runs.drift_measures(
        scored,
        drift.feature_stability(scored, MONITORED_FEATURES, _SEGMENT_KEYS),
        ae_metrics,
        _SEGMENT_KEYS,
    )
    results = metrics.withColumns(
        _segment_recommendation_columns(thresholds, segment_thresholds or {})
    )
    summary = run.log("segment_monitoring_log", results, **periods)
    run.log(
        "segment_alerts",
        summary.filter(col("recommendation") != "NO_ACTION"),
        **periods,
    )
    return summary


def _segment_recommendation_columns(
    defaults: DriftThresholds, overrides: Mapping[str, Mapping[str, DriftThresholds]]
) -> dict[str, Column]:
    columns = runs.recommendation_columns(defaults)
    for segment_by, segment_overrides in overrides.items():
        for segment, thresholds in segment_overrides.items():
            in_segment = (col("segment_by") == segment_by) & (col("segment") == segment)
            override_cols = runs.recommendation_columns(thresholds)
            columns = {
                name: when(in_segment, override_cols[name]).otherwise(fallback)
                for name, fallback in columns.items()
            }
    return columns
