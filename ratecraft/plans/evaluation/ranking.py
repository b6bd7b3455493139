"""Risk ranking metrics and champion/challenger comparisons for the latest stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratecraft.functions.columns import explode_alternatives
from ratecraft.operators import metrics
from ratecraft.plans.inputs import (
    MODEL_YEAR,
    load_frequency_predictions,
    load_premium_predictions,
)
from ratecraft.sources.outputs import Run


def champion_challenger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare champion and challenger on the same policies by deviance and Gini, and write their ROC points."""
    scored = load_frequency_predictions(spark, data_dir, "challenger_freq")
    predictions = scored.withColumnsRenamed(
        {"freq_pred": "champion", "challenger_freq": "challenger"}
    )
    steps = metrics.roc_steps(
        predictions,
        ["champion", "challenger"],
        "claim_count",
        "exposure_years",
        MODEL_YEAR,
    )
    Run.start(spark, "champion_challenger", out_dir).publish(
        "roc_points", metrics.roc_points(steps, MODEL_YEAR)
    )
    return metrics.compare_models(steps, "champion", "challenger", MODEL_YEAR)


def gini_lorenz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Lorenz curve Gini coefficients per model and accident year.

    The frequency curve is claims against exposure, ordered by predicted frequency. The loss curve is
    losses against policy count, ordered by predicted pure premium.
    """
    curves = [
        {
            "curve": "frequency_gini",
            "score": col("freq_pred"),
            "x": col("exposure_years"),
            "y": col("claim_count"),
        },
        {"curve": "loss_gini", "score": col("point"), "x": 1.0, "y": col("actual")},
    ]
    stacked = load_premium_predictions(spark, data_dir).select(
        *MODEL_YEAR, explode_alternatives(curves)
    )
    steps = metrics.lorenz_steps(
        stacked, "score", col("x"), col("y"), [*MODEL_YEAR, "curve"]
    )
    ginis = steps.groupBy(*MODEL_YEAR, "curve").agg(
        F.sum("n").alias("n_rows"), metrics.gini().alias("gini")
    )
    return (
        ginis.groupBy(*MODEL_YEAR, "n_rows")
        .pivot("curve", [curve["curve"] for curve in curves])
        .max("gini")
    )


def double_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed, champion and challenger frequencies by decile of the ratio between the two predictions."""
    scored = load_frequency_predictions(spark, data_dir, "challenger_freq")
    deciles = metrics.double_lift_table(
        scored, "freq_pred", "challenger_freq", "claim_count", "exposure_years"
    )
    return deciles.drop("lowest_ratio")
