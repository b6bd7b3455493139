"""Recalibration decisions, alerts and audit reports derived from the monitoring log.

Window functions run per model after reruns are deduplicated, so partition size is bounded by the number of periods.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    lit,
    row_number,
    when,
    year,
)

from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import get_latest_records
from ratecraft.session import materialise
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import read_table

PERIOD_KEYS = ["model_name", "period_end"]
RECOMMENDATIONS = (
    "NO_ACTION",
    "MONITOR_CLOSELY",
    "RECALIBRATE",
    "REFIT",
    "INVESTIGATE",
)
_TREND_MEASURES = (
    "ae_ratio",
    "ae_ci_lower",
    "ae_ci_upper",
    "gini_cur",
    "gini_p_value",
    "recommendation",
)


def _load_latest_runs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the latest run for each model and period, including the given columns."""
    runs = read_table(spark, data_dir, "monitoring_log").select(
        *PERIOD_KEYS, "run_date", "run_id", *columns
    )
    return get_latest_records(runs, PERIOD_KEYS, ["run_date", "run_id"])


def recalibration_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to retrain, recalibrate or watch each model in each period, without look-ahead.

    A period is in breach when its A/E confidence interval excludes 1. A single breach may be noise;
    two consecutive breaches trigger recalibration.
    """
    runs = _load_latest_runs(
        spark,
        data_dir,
        "ae_ratio",
        "ae_ci_lower",
        "ae_ci_upper",
        "gini_ref",
        "gini_cur",
        "gini_p_value",
    )
    period_window = Window.partitionBy("model_name").orderBy("period_end")
    is_breach = coalesce(
        (col("ae_ci_lower") > 1) | (col("ae_ci_upper") < 1), lit(False)
    )
    last_non_breach_period = F.max(when(is_breach, 0).otherwise(col("period_no"))).over(
        period_window
    )
    ae_ratio = col("ae_ratio")
    gini_degraded = (col("gini_p_value") < 0.05) & (
        F.round(col("gini_ref") - col("gini_cur"), 8) >= 0.03
    )
    action = (
        when(~ae_ratio.between(0.85, 1.15) | gini_degraded, "RETRAIN")
        .when(
            ~ae_ratio.between(0.90, 1.10) | (col("breach_streak") >= 2), "RECALIBRATE"
        )
        .when(is_breach, "WATCH")
        .otherwise("NO_ACTION")
    )
    return (
        runs.withColumn("period_no", row_number().over(period_window))
        .withColumn("breach_streak", col("period_no") - last_non_breach_period)
        .select(*PERIOD_KEYS, "breach_streak", action.alias("action"))
    )


def monitoring_alerts(
    spark: SparkSession, data_dir: str, *, today: date | None = None
) -> DataFrame:
    """Return runs from the last week that need attention, flagging a REFIT in the last three days as urgent.

    ``today`` defaults to the latest run date in the log.
    """
    log = read_table(spark, data_dir, "monitoring_log")
    as_of_date = lit(today or log.agg(F.max("run_date")).first()[0]).cast("date")
    run_date = col("run_date")
    recommendation = col("recommendation")
    recent = log.filter(
        run_date.between(date_sub(as_of_date, 7), as_of_date)
        & recommendation.isin(*RECOMMENDATIONS[1:])
    )
    runs = recent.select(
        "run_id",
        "model_name",
        run_date,
        "period_end",
        recommendation,
        "ae_ratio",
        "score_psi",
    ).distinct()
    return runs.withColumn(
        "urgent", (recommendation == "REFIT") & (run_date >= date_sub(as_of_date, 3))
    )


def monitoring_trend(
    spark: SparkSession, data_dir: str, *, n_periods: int = 12
) -> DataFrame:
    """Return each model's latest ``n_periods`` monitoring results, ranked by recency."""
    recency = row_number().over(
        Window.partitionBy("model_name").orderBy(desc("period_end"))
    )
    runs = _load_latest_runs(spark, data_dir, *_TREND_MEASURES)
    return runs.select(*PERIOD_KEYS, recency.alias("recency"), *_TREND_MEASURES).filter(
        col("recency") <= n_periods
    )


def breach_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods where action was recommended or taken, joined to recalibrations effective on the period end."""
    recalibrations = read_table(spark, data_dir, "recalibrations").withColumnRenamed(
        "effective_from", "period_end"
    )
    runs = materialise(_load_latest_runs(spark, data_dir, "recommendation", "ae_ratio"))
    # Union an inner and an anti join: a left join from the runs could not split a skewed period's recalibrations.
    matched = lookup_join(recalibrations, runs, PERIOD_KEYS, "inner")
    unmatched = runs.filter("recommendation != 'NO_ACTION'").join(
        recalibrations.select(PERIOD_KEYS).distinct(), PERIOD_KEYS, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *PERIOD_KEYS,
        "recalibration_id",
        "recommendation",
        "ae_ratio",
        "recalibration_factor",
        "reason",
        "applied_by",
    )


def annual_evidence_pack(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each model's yearly summary of monitoring outcomes and recalibrations, plus its period history."""
    run = Run.start(spark, "annual_evidence_pack", out_dir)
    group_keys = ["model_name", "report_year"]
    periods = _load_latest_runs(spark, data_dir, *_TREND_MEASURES, "score_psi")
    outcomes = (
        run.publish(
            "period_history", periods.withColumn("report_year", year("period_end"))
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_periods"),
            *(
                count_if(col("recommendation") == label).alias(f"n_{label.lower()}")
                for label in RECOMMENDATIONS
            ),
            F.min("ae_ratio").alias("min_ae"),
            F.max("ae_ratio").alias("max_ae"),
            F.max("score_psi").alias("max_psi"),
        )
    )
    recalibrations = read_table(spark, data_dir, "recalibrations").withColumn(
        "report_year", year("effective_from")
    )
    recalibration_counts = recalibrations.groupBy(*group_keys).agg(
        count("*").alias("n_recalibrations")
    )
    return run.publish(
        "yearly_summary",
        outcomes.join(recalibration_counts, group_keys, "left").fillna(
            0, "n_recalibrations"
        ),
    )
