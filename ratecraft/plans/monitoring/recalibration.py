"""Recalibration factors that correct a model's overall claim level.

Each factor supersedes the previous one; factors never compound.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ratecraft.functions.columns import all_finite_positive
from ratecraft.operators.guards import require_all
from ratecraft.operators.joins import as_of, lookup_join
from ratecraft.operators.ordering import get_latest_records, with_row_index
from ratecraft.plans.inputs import (
    CURRENT_END,
    REFERENCE_END,
    load_exposed_policies,
    filter_to_periods,
    load_latest_predictions,
)
from ratecraft.plans.monitoring.measures import MODEL_KEYS
from ratecraft.session import materialise
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs, read_table
from ratecraft.sources.versioned import VersionedTable

_HISTORY_ENTRY_COLUMNS = [
    *MODEL_KEYS,
    "effective_from",
    "recalibration_id",
    "recalibration_factor",
]


def active_factor_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the latest predictions by the factor effective as of each policy's start date, defaulting to 1."""
    start_dates = read_table(spark, data_dir, "motor_policies").select(
        "policy_id", "policy_start"
    )
    predictions = (
        load_latest_predictions(spark, data_dir)
        .select("policy_id", *MODEL_KEYS, "freq_pred")
        .join(start_dates, "policy_id", "left")
    )
    history = read_table(spark, data_dir, "recalibrations").select(
        *_HISTORY_ENTRY_COLUMNS
    )
    deduplicated_history = get_latest_records(
        history, [*MODEL_KEYS, "effective_from"], ["recalibration_id"]
    )
    factor = coalesce("recalibration_factor", lit(1.0))
    return as_of(
        predictions, deduplicated_history, MODEL_KEYS, "policy_start", "effective_from"
    ).select(
        "policy_id",
        *MODEL_KEYS,
        "effective_from",
        factor.alias("recalibration_factor"),
        (col("freq_pred") * factor).alias("adjusted_freq"),
    )


def recalibration_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reference_end: date = REFERENCE_END,
    current_end: date = CURRENT_END,
    run_date: date | None = None,
) -> DataFrame:
    """Multiply each model's predictions by its current A/E, and record that factor in a stored copy of the history.

    The factor is recorded only after validating that the written predictions have an A/E of 1.
    """
    inputs = fingerprint_inputs(spark, data_dir, "motor_policies", "predictions")
    run = Run.start(
        spark,
        "recalibration_run",
        out_dir,
        run_date,
        inputs=inputs,
        periods=[reference_end, current_end],
    )
    predictions = (
        load_latest_predictions(spark, data_dir)
        .filter(all_finite_positive("freq_pred"))
        .select("policy_id", *MODEL_KEYS, "freq_pred")
    )
    current_policies = filter_to_periods(
        load_exposed_policies(spark, data_dir), reference_end, current_end
    ).filter("is_current")

    def compute_ae_ratio(df: DataFrame, rate_col: str) -> DataFrame:
        ratio = F.sum("claim_count") / F.sum(col(rate_col) * col("exposure_years"))
        return (
            df.join(current_policies, "policy_id")
            .groupBy(*MODEL_KEYS)
            .agg(ratio.alias("ratio"))
            .filter("ratio > 0")
        )

    history = read_table(spark, data_dir, "recalibrations")
    history_to_date = history.filter(col("effective_from") <= current_end).select(
        *_HISTORY_ENTRY_COLUMNS
    )
    active_factors = get_latest_records(
        history_to_date, MODEL_KEYS, ["effective_from", "recalibration_id"]
    )
    factors = materialise(
        predictions.select(*MODEL_KEYS)
        .distinct()
        .join(
            active_factors.select(
                *MODEL_KEYS, col("recalibration_factor").alias("previous_factor")
            ),
            MODEL_KEYS,
            "left",
        )
        .join(
            compute_ae_ratio(predictions, "freq_pred").withColumnRenamed(
                "ratio", "new_factor"
            ),
            MODEL_KEYS,
            "left",
        )
        .fillna(1.0)
    )
    recalibrated_freq = col("freq_pred") * col("new_factor")
    recalibrated = lookup_join(predictions, factors, MODEL_KEYS).withColumn(
        "recalibrated_freq", recalibrated_freq
    )
    recalibrated = run.publish(
        "recalibrated_predictions", recalibrated.drop("freq_pred")
    )
    recalibrated_ae = compute_ae_ratio(recalibrated, "recalibrated_freq")
    require_all(
        recalibrated_ae,
        F.abs(col("ratio") - 1) < 1e-6,
        "as many expected as actual claims",
    )
    _record_factors(run, history, factors, current_end)
    return recalibrated


def _record_factors(
    run: Run, history: DataFrame, factors: DataFrame, effective_date: date
) -> None:
    table = VersionedTable(run.spark, run.path("recalibration_history"))
    if not table.exists():
        table.overwrite(history)
    existing = get_latest_records(
        table.read().filter(col("effective_from") == effective_date),
        MODEL_KEYS,
        ["recalibration_id"],
    )
    is_unchanged = F.abs(col("recalibration_factor") / col("new_factor") - 1) < 1e-12
    if (
        factors.join(existing, MODEL_KEYS, "left")
        .filter(~coalesce(is_unchanged, lit(False)))
        .isEmpty()
    ):
        return
    last_id = table.read().agg(F.max("recalibration_id")).first()[0] or 0
    new_entries = with_row_index(factors, MODEL_KEYS).select(
        (col("position") + last_id + 1).alias("recalibration_id"),
        *MODEL_KEYS,
        lit(effective_date).alias("effective_from"),
        col("new_factor").alias("recalibration_factor"),
        lit(run.run_date).alias("logged_date"),
        lit(run.run_id).alias("applied_by"),
        lit("Actual over expected claims of the current period").alias("reason"),
    )
    table.append(new_entries, effective_from=effective_date.isoformat())
