"""Batch scoring with the approved model, including input and output validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratecraft.functions.columns import clip
from ratecraft.operators.features import SMALLEST_EXPOSURE
from ratecraft.operators.guards import inspect_batches, repair_batches
from ratecraft.operators.specification import FeatureSpec
from ratecraft.plans.inputs import RATING_FEATURES, load_approved_model
from ratecraft.session import materialise, union_all
from ratecraft.sources.footers import read_by_file_schema
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import read_table

_SCORING_INPUT_TYPES = {
    **dict.fromkeys(("exposure_years", *RATING_FEATURES), "double"),
    **{
        "batch_date": "date",
        "policy_id": "string",
        "accident_year": "int",
        "area_band": "string",
    },
}


def batch_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate incoming batches against the feature specification and score valid ones with the approved GBM.

    The specification is derived from the policy table. Each input file is validated using its own
    schema. A batch with a missing column, a type mismatch or an unseen categorical level is rejected
    in full, and its violations are written out. Scores are partitioned by batch: rescoring a batch
    overwrites its partition, and rejecting it removes any existing scores.
    """
    run = Run.start(spark, "batch_scoring", out_dir)
    spec_path = run.path("feature_spec.json")
    FeatureSpec.record(
        read_table(spark, data_dir, "motor_policies"), RATING_FEATURES
    ).save(spark, spec_path)
    feature_spec = FeatureSpec.load(spark, spec_path)
    deliveries = read_by_file_schema(spark, data_dir, "bordereaux")
    raw_violations = union_all(
        feature_spec.violations(delivery, ["batch_date"]) for delivery in deliveries
    )
    violations = run.publish(
        "violations",
        raw_violations.groupBy(*raw_violations.columns[:-1]).agg(
            F.sum("n_rows").alias("n_rows")
        ),
    )
    rejected_dates = [
        batch_date
        for (batch_date,) in violations.select("batch_date").distinct().collect()
    ]

    is_accepted = ~col("batch_date").isin(rejected_dates)
    expected_claims = col("freq_pred") * clip(
        "exposure_years", SMALLEST_EXPOSURE, float("inf")
    )
    scores = (
        union_all(map(_cast_scoring_inputs, deliveries))
        .filter(is_accepted)
        .withColumn("freq_pred", load_approved_model(spark, data_dir).predict())
        .select(
            "batch_date",
            "policy_id",
            "accident_year",
            "freq_pred",
            expected_claims.alias("expected_claims"),
        )
    )
    return run.replace_partitions(
        "scores", scores, "batch_date", withdrawn=rejected_dates
    )


def _cast_scoring_inputs(delivery: DataFrame) -> DataFrame:
    """Cast the scoring input columns to a common schema. Missing columns and failed casts become null."""
    source_types = dict(delivery.dtypes)

    def cast_column(name: str, dtype: str) -> Column:
        value = col(name) if name in source_types else lit(None)
        return (
            value
            if source_types.get(name) == dtype
            else value.cast("string").try_cast(dtype)
        ).alias(name)

    return delivery.select(
        *(cast_column(name, dtype) for name, dtype in _SCORING_INPUT_TYPES.items())
    )


def guard_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reject batches with non-finite severity predictions, and replace non-positive values with the 1st percentile."""
    predictions = read_table(spark, data_dir, "predictions").select(
        "prediction_date", "policy_id", "sev_pred"
    )
    batch_stats = materialise(
        inspect_batches(predictions, "sev_pred", ["prediction_date"])
    )
    rejected_batches = batch_stats.filter(col("n_non_finite") > 0).drop("fallback")
    Run.start(spark, "guard_predictions", out_dir).publish(
        "refused_batches", rejected_batches
    )
    repaired = repair_batches(predictions, batch_stats, "sev_pred", ["prediction_date"])
    return repaired.withColumnRenamed("sev_pred", "sev_clean")
