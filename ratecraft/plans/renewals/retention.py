"""Gradient-boosted model of renewal probability."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, when

from ratecraft.functions.columns import clip
from ratecraft.operators.boosting import boost_single_model
from ratecraft.operators.families import Response
from ratecraft.operators.growing import BoostSettings
from ratecraft.plans.renewals.offers import (
    CATEGORICAL_CONFOUNDERS,
    NUMERIC_CONFOUNDERS,
    deduplicate_offers,
)
from ratecraft.session import materialise, spread
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import read_table

FEATURES = ("log_price_change", *NUMERIC_CONFOUNDERS, *CATEGORICAL_CONFOUNDERS)
_MIN_PROBABILITY = 1e-12


def retention_model_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    test_from: date = date(2024, 10, 1),
    settings: BoostSettings = BoostSettings(
        n_trees=500, tree_depth=3, learning_rate=0.03, l2_penalty=10.0
    ),
) -> DataFrame:
    """Train boosted trees on labelled offers before ``test_from`` and publish each offer's renewal probability.

    Later offers form the test set, and unlabelled offers are also scored. The saved trees' outputs sum to the log odds.
    If the training set does not contain both classes, no model is fitted and the probabilities are null.
    """
    run = Run.start(spark, "retention_model_release", out_dir, run_date)
    renewed = col("renewed")
    renewal_prob = col("renewal_prob")
    split = (
        when(renewed.isNull(), "undecided")
        .when(col("renewal_date") < test_from, "train")
        .otherwise("test")
    )
    offers = read_table(spark, data_dir, "renewal_offers").withColumn("split", split)
    offers = materialise(deduplicate_offers(offers, "split", "renewed", *FEATURES))
    train_df = offers.filter("split = 'train'")
    odds = lit(None).cast("double")
    if train_df.agg(F.max(renewed) > F.min(renewed)).first()[0]:
        model = boost_single_model(
            train_df, Response.probability("renewed"), FEATURES, settings
        ).model()
        run.publish("model", model.to_table(spark))
        run.record(
            "model",
            features=FEATURES,
            settings=asdict(settings),
            link="logit",
            test_from=test_from,
        )
        odds = model.predict()

    predicted_prob = clip(
        1 - 1 / (1 + odds), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    ).alias("renewal_prob")
    predictions = run.publish(
        "renewal_chances",
        spread(offers).select("offer_id", "split", predicted_prob, renewed),
    )
    test_metrics = predictions.filter("split = 'test'").agg(
        count("*").alias("n_offers"),
        avg(-log(when(renewed == 1, renewal_prob).otherwise(1 - renewal_prob))).alias(
            "log_loss"
        ),
        F.sum(renewed).alias("actual_renewals"),
        F.sum(renewal_prob).alias("predicted_renewals"),
    )
    run.record("validation", **test_metrics.first().asDict())
    return predictions.drop("renewed")
