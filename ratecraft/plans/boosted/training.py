"""Training, validating and tuning boosted frequency and severity models."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, lit, try_divide, when

from ratecraft.functions.columns import band, explode_alternatives, all_finite_positive
from ratecraft.functions.deviance import GAMMA, TWEEDIE
from ratecraft.functions.draws import DEFAULT_SEED, uniform
from ratecraft.operators import validation
from ratecraft.operators.boosting import (
    Trial,
    boost,
    boost_folds,
    boost_losses_with_early_stopping,
    boost_single_model,
    boost_with_early_stopping,
)
from ratecraft.operators.families import LogLink, Response
from ratecraft.operators.growing import BoostSettings
from ratecraft.operators.metrics import severity_error_metrics
from ratecraft.operators.splits import walk_forward_folds
from ratecraft.plans.inputs import (
    RATING_FEATURES,
    accident_years,
    materialise_claim_costs,
    load_exposed_policies,
    latest_year,
)
from ratecraft.plans.policies.preparation import (
    MODEL_FEATURES,
    filter_modelling_policies,
    with_model_features,
)
from ratecraft.session import create_local_df
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import read_table

SEVERITY_FEATURES = ("region_code", *RATING_FEATURES)
SEVERITY_LOSSES = {"gamma": GAMMA, "tweedie": TWEEDIE, "squared": 0.0}


def boost_frequency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Train a Poisson GBM on all but the latest accident year, save it, and score every exposed policy."""
    policies = load_exposed_policies(spark, data_dir)
    is_test = col("accident_year") == latest_year(policies)
    model = boost_single_model(
        policies.filter(~is_test), Response.frequency(), RATING_FEATURES, settings
    ).model()
    Run.start(spark, "boost_frequency", out_dir).publish("model", model.to_table(spark))
    return policies.withColumn("freq_rate", model.predict()).select(
        "policy_id",
        is_test.alias("is_test"),
        "freq_rate",
        (col("freq_rate") * col("exposure_years")).alias("expected_claims"),
    )


def boost_severity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Train a Gamma GBM on the claims before the latest accident year, save it, and score every policy."""
    policies = read_table(spark, data_dir, "motor_policies")
    is_training = all_finite_positive("claim_count", "incurred") & (
        col("accident_year") < latest_year(policies)
    )
    claims = policies.filter(is_training)
    model = boost_with_early_stopping(
        claims, Response.severity(), SEVERITY_FEATURES, "policy_id", settings
    )
    Run.start(spark, "boost_severity", out_dir).publish("model", model.to_table(spark))
    return policies.select(
        "policy_id", is_training.alias("is_training"), model.predict().alias("sev_pred")
    )


def walk_forward_cv(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_years: int = 1,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Validate the frequency GBM on each of the last three years, with a gap for unreported claims."""
    policies = load_exposed_policies(spark, data_dir)
    folds = walk_forward_folds(accident_years(policies), gap=gap_years)
    trials = validation.fold_trials(folds, settings)
    fits = boost(
        policies, Response.frequency(), RATING_FEATURES, col("accident_year"), trials
    )
    return validation.fold_table(spark, folds, fits)


def reporting_gap_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_months: Sequence[int] = (6, 12, 24),
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Measure the accuracy lost by excluding months with incomplete claim reporting from training.

    Validates on each of the last three policy start years, with training ending ``gap_months`` before that year.
    Gaps are never shortened: folds with no training claims are omitted from the result.
    """
    policy_start = col("policy_start")
    policies = load_exposed_policies(spark, data_dir).filter(policy_start.isNotNull())
    start_with_claim = when(all_finite_positive("claim_count"), policy_start)
    years, min_start_with_claim = policies.agg(
        collect_set(F.year(policy_start)), F.min(start_with_claim)
    ).first()
    folds = [
        (year, gap, date(year + -gap // 12, -gap % 12 + 1, 1))
        for year in sorted(years)[-3:]
        for gap in gap_months
    ]
    folds = [
        fold
        for fold in folds
        if min_start_with_claim and min_start_with_claim < fold[2]
    ]

    # Bucket start dates at every fold's training and validation boundaries. Bucket k ends at the k-th cutoff.
    fold_bounds = [
        (train_before, date(year, 1, 1), date(year + 1, 1, 1))
        for year, _, train_before in folds
    ]
    cutoffs = sorted({cutoff for bounds in fold_bounds for cutoff in bounds})
    bucket_bounds = (
        [cutoffs.index(cutoff) + 1 for cutoff in bounds] for bounds in fold_bounds
    )
    trials = [
        Trial(range(train_end), range(valid_start, valid_end), settings)
        for train_end, valid_start, valid_end in bucket_bounds
    ]
    fits = boost_folds(
        policies,
        Response.frequency(),
        RATING_FEATURES,
        band(policy_start, cutoffs),
        trials,
    )
    rows = [
        (
            *fold,
            fit.n_train,
            fit.n_valid,
            fit.baseline_deviance,
            fit.deviance,
            fit.ae_ratio,
        )
        for fold, fit in zip(folds, fits)
    ]
    schema = """valid_year int, gap_months int, train_before date, n_train bigint, n_valid bigint,
        baseline_deviance double, deviance double, ae_ratio double"""
    mean_deviance = avg("deviance").over(Window.partitionBy("gap_months"))
    return create_local_df(spark, rows, schema).withColumn(
        "mean_deviance", mean_deviance
    )


def validation_optimism(
    spark: SparkSession, data_dir: str, *, settings: BoostSettings = BoostSettings()
) -> DataFrame:
    """Compare frequency model deviance on a random 20% holdout and an out-of-time holdout of the latest year.

    A random split leaks the validation years into training. ``optimism_pct`` is the percentage by
    which it understates the deviance expected in production.
    """
    policies = load_exposed_policies(spark, data_dir)
    is_latest_year = col("accident_year") == latest_year(policies)
    is_random_holdout = uniform("policy_id", "split") < 0.2
    trials = {
        "latest_year": Trial([0, 1], [2, 3], settings),
        "random": Trial([0, 2], [1, 3], settings),
    }
    split_id = 2 * is_latest_year.cast("int") + is_random_holdout.cast("int")
    fits = boost(
        policies, Response.frequency(), RATING_FEATURES, split_id, list(trials.values())
    )
    rows = [
        (name, fit.n_train, fit.n_valid, fit.baseline_deviance, fit.deviance)
        for name, fit in zip(trials, fits)
    ]
    schema = "held_out string, n_train bigint, n_valid bigint, baseline_deviance double, deviance double"
    optimism = 100 * (1 - try_divide("deviance", lit(fits[0].deviance)))
    return create_local_df(spark, rows, schema).withColumn("optimism_pct", optimism)


def severity_loss_comparison(
    spark: SparkSession, data_dir: str, *, settings: BoostSettings = BoostSettings()
) -> DataFrame:
    """Compare latest-year test errors of severity GBMs trained with Gamma, Tweedie and squared loss."""
    claims = materialise_claim_costs(
        read_table(spark, data_dir, "motor_policies"), SEVERITY_FEATURES
    )
    is_test = col("accident_year") == latest_year(claims)
    families = [LogLink(power) for power in SEVERITY_LOSSES.values()]
    models = boost_losses_with_early_stopping(
        claims.filter(~is_test),
        Response.severity(),
        families,
        SEVERITY_FEATURES,
        "policy_id",
        settings,
    )
    predictions = (
        {"loss": loss, "sev_pred": model.predict()}
        for loss, model in zip(SEVERITY_LOSSES, models)
    )
    scored = claims.filter(is_test).select("*", explode_alternatives(predictions))
    return severity_error_metrics(
        scored, "sev_pred", "claim_count", "incurred", ["loss"]
    )


def tune_frequency_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_trials: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune GBM hyperparameters, validating on the latest accident year. Failed trials have null deviance.

    Writes the trials, the best hyperparameters and each hyperparameter's influence on deviance.
    """
    run = Run.start(spark, "tune_frequency_model", out_dir)
    policies = with_model_features(
        filter_modelling_policies(read_table(spark, data_dir, "motor_policies"))
    )
    trials = validation.tuning_trials(
        accident_years(policies), validation.search_settings(n_trials, seed)
    )
    fits = boost(
        policies, Response.frequency(), MODEL_FEATURES, col("accident_year"), trials
    )
    trial_results = run.publish("trials", validation.trial_table(spark, fits))
    run.record("best_settings", **asdict(validation.best_settings(fits)))
    run.publish("setting_influence", validation.setting_influence(trial_results))
    return trial_results.drop("failure")


def feature_importance(
    spark: SparkSession, data_dir: str, *, settings: BoostSettings = BoostSettings()
) -> DataFrame:
    """Rank features by their share of the loss reduction in a frequency GBM trained on all exposed policies."""
    features = ["vehicle_age", *RATING_FEATURES]
    fit = boost_single_model(
        load_exposed_policies(spark, data_dir), Response.frequency(), features, settings
    )
    return validation.importance_table(spark, fit)
