"""Evaluate a challenger frequency GBM against the benchmark GLM."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ratecraft.functions.columns import all_not_null
from ratecraft.operators import metrics, validation
from ratecraft.operators.binning import Bins
from ratecraft.operators.boosting import RatingCells, Trial, boost_with_early_stopping
from ratecraft.operators.experience import segment_profile
from ratecraft.operators.families import Response
from ratecraft.operators.glm import fit_glm
from ratecraft.operators.growing import BoostSettings
from ratecraft.operators.splits import walk_forward_folds
from ratecraft.plans.inputs import (
    accident_years,
    materialise_claim_costs,
    load_exposed_policies,
    in_rated_area,
)
from ratecraft.session import materialise
from ratecraft.sources.outputs import Run

FACTORS = ("area_band", "conviction_points")
NUMBERS = ("driver_age", "vehicle_group", "ncd_years")
FEATURES = FACTORS + NUMBERS


def gbm_challenger_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_trials: int = 20,
) -> DataFrame:
    """Train a tuned GBM and the benchmark GLM on the same years, and compare them on the held-out latest year.

    Saves the challenger with its hyperparameters and metrics. Also writes its validation folds,
    tuning trials, feature importances, the double lift against the benchmark, and the test errors
    of a severity GBM.
    """
    run = Run.start(spark, "gbm_challenger_review", out_dir)
    policies = load_exposed_policies(spark, data_dir).filter(
        in_rated_area() & all_not_null(*FEATURES)
    )
    policies = policies.withColumns(
        {name: col(name).cast("string") for name in FACTORS}
    )
    *training_years, test_year = accident_years(policies) or [None]
    training, test = (
        policies.filter(col("accident_year").isin(years))
        for years in (training_years, [test_year])
    )

    cells = RatingCells.of(
        training,
        Response.frequency(),
        Bins.learn(training, FEATURES),
        col("accident_year"),
    )
    settings = _validate_and_tune(run, cells, training_years, n_trials)
    (fit,) = cells.boost([Trial(training_years, settings=settings)])
    challenger = fit.model()
    benchmark = fit_glm(training, Response.frequency(), FACTORS, NUMBERS)
    run.publish("feature_importance", validation.importance_table(spark, fit))
    _assess_severity(
        run,
        materialise_claim_costs(policies, FEATURES),
        col("accident_year") == test_year,
    )

    prediction_cols = benchmark.predict().alias("glm"), challenger.predict().alias(
        "gbm"
    )
    scored = materialise(
        test.select(*NUMBERS, "claim_count", "exposure_years", *prediction_cols)
    )
    _publish_disagreement_profile(run, scored)
    roc_steps = metrics.roc_steps(
        scored, ["glm", "gbm"], "claim_count", "exposure_years"
    )
    comparison = metrics.compare_models(roc_steps, "glm", "gbm")
    summary = comparison.withColumnRenamed("n_rows", "n_test").select(
        lit(test_year).cast("int").alias("test_year"),
        lit(fit.n_train).cast("long").alias("n_train"),
        "*",
    )
    summary = run.publish("comparison", summary)
    run.publish("challenger", challenger.to_table(spark))
    run.record("challenger", settings=asdict(settings), **summary.first().asDict())
    return summary


def _validate_and_tune(
    run: Run, cells: RatingCells, years: list[int], n_trials: int
) -> BoostSettings:
    folds = walk_forward_folds(years)
    trials = validation.fold_trials(folds) + validation.tuning_trials(
        years, validation.search_settings(n_trials)
    )
    fits = cells.boost(trials)
    run.publish(
        "validation_folds", validation.fold_table(run.spark, folds, fits[: len(folds)])
    )
    run.publish("tuning_trials", validation.trial_table(run.spark, fits[len(folds) :]))
    return validation.best_settings(fits[len(folds) :])


def _assess_severity(run: Run, claims: DataFrame, is_test: Column) -> None:
    model = boost_with_early_stopping(
        claims.filter(~is_test), Response.severity(), FEATURES, "policy_id"
    )
    run.publish("severity_model", model.to_table(run.spark))
    scored = claims.filter(is_test).withColumn("sev_pred", model.predict())
    run.record(
        "severity_errors",
        **metrics.severity_error_metrics(scored, "sev_pred", "claim_count", "incurred")
        .first()
        .asDict(),
    )


def _publish_disagreement_profile(run: Run, scored: DataFrame) -> None:
    deciles = run.publish(
        "double_lift",
        metrics.double_lift_table(
            scored, "glm", "gbm", "claim_count", "exposure_years"
        ),
    )
    in_top_decile = (
        col("gbm") / col("glm") >= deciles.agg(F.max("lowest_ratio")).first()[0]
    )
    segment = when(in_top_decile, "top_decile").otherwise("rest")
    run.publish(
        "top_decile_profile",
        segment_profile(
            scored, segment, {f"mean_{name}": col(name) for name in NUMBERS}
        ),
    )
