"""Walk-forward validation and hyperparameter tuning of boosted models."""

from collections.abc import Sequence
from dataclasses import astuple, fields
from statistics import fmean, pstdev

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ratecraft.functions.columns import correlation, explode_alternatives
from ratecraft.functions.draws import DEFAULT_SEED
from ratecraft.operators.boosting import BoostedFit, Trial
from ratecraft.operators.growing import BoostSettings
from ratecraft.operators.ordering import top
from ratecraft.operators.splits import Fold
from ratecraft.session import create_local_df


def search_settings(
    n_trials: int = 20, seed: int = DEFAULT_SEED
) -> list[BoostSettings]:
    """Sample a Latin hypercube over 200-600 trees, depth 4-7, learning rate 0.02-0.15 and L2 penalty 1-10.

    No trial depends on another's outcome, so all of them can train in the same passes.
    """
    rng = np.random.default_rng(seed)
    unit_samples = np.column_stack(
        [(rng.permutation(n_trials) + 0.5) / n_trials for _ in fields(BoostSettings)]
    )
    return [
        BoostSettings(
            round(200 + 400 * trees),
            4 + int(4 * depth),
            0.02 * (0.15 / 0.02) ** rate,
            1 + 9 * penalty,
        )
        for trees, depth, rate, penalty in unit_samples.tolist()
    ]


def tuning_trials(
    periods: Sequence[int], candidates: Sequence[BoostSettings]
) -> list[Trial]:
    """Build one trial per candidate, validated on the last period and trained on the earlier ones."""
    return [Trial(periods[:-1], periods[-1:], settings) for settings in candidates]


def fold_trials(
    folds: Sequence[Fold], settings: BoostSettings = BoostSettings()
) -> list[Trial]:
    """Build one trial per walk-forward fold."""
    return [Trial(fold.train, [fold.valid], settings) for fold in folds]


def best_fit(fits: Sequence[BoostedFit]) -> BoostedFit | None:
    """Return the first fit with the lowest validation deviance, or None if no fit was scored."""
    return min(
        (fit for fit in fits if fit.deviance is not None),
        key=lambda fit: fit.deviance,
        default=None,
    )


def best_settings(fits: Sequence[BoostedFit]) -> BoostSettings:
    """Return the hyperparameters of the best fit, or the defaults if no fit was scored."""
    best = best_fit(fits)
    return best.trial.settings if best else BoostSettings()


def trial_table(spark: SparkSession, fits: Sequence[BoostedFit]) -> DataFrame:
    """Return one row per tuning trial, including failed trials."""
    best = best_fit(fits)
    rows = [
        (
            trial_no,
            *astuple(fit.trial.settings),
            fit.deviance,
            fit.baseline_deviance,
            fit is best,
            fit.failure,
        )
        for trial_no, fit in enumerate(fits, start=1)
    ]
    schema = """trial_no int, n_trees int, tree_depth int, learning_rate double, l2_penalty double,
        deviance double, baseline_deviance double, is_best boolean, failure string"""
    return create_local_df(spark, rows, schema)


def setting_influence(trials: DataFrame) -> DataFrame:
    """Rank hyperparameters by the fraction of variance in trial deviance that each explains linearly (R squared)."""
    setting_names = [setting.name for setting in fields(BoostSettings)]
    unpivoted_df = trials.dropna(subset="deviance").select(
        "deviance",
        explode_alternatives(
            {"setting": name, "value": col(name).cast("double")}
            for name in setting_names
        ),
    )
    r_squared = coalesce(correlation("value", "deviance") ** 2, lit(0.0))
    influence = unpivoted_df.groupBy("setting").agg(r_squared.alias("influence"))
    return top(
        influence,
        [-col("influence"), col("setting")],
        len(setting_names),
        "influence_rank",
    )


def mean_deviance(fits: Sequence[BoostedFit]) -> float | None:
    """Return the mean validation deviance across folds, or None if there are no folds."""
    return fmean(fit.deviance for fit in fits) if fits else None


def fold_table(
    spark: SparkSession, folds: Sequence[Fold], fits: Sequence[BoostedFit]
) -> DataFrame:
    """Return one row per fold, with the mean and population standard deviation of deviance repeated on each."""
    summary = (
        (mean_deviance(fits), pstdev(fit.deviance for fit in fits)) if fits else ()
    )
    rows = [
        (
            fold.valid,
            fold.train_end,
            fit.n_train,
            fit.n_valid,
            fit.baseline_deviance,
            fit.deviance,
            *summary,
        )
        for fold, fit in zip(folds, fits, strict=True)
    ]
    schema = """valid_year int, train_end_year int, n_train bigint, n_valid bigint, baseline_deviance double,
        deviance double, mean_deviance double, sd_deviance double"""
    return create_local_df(spark, rows, schema)


def importance_table(spark: SparkSession, fit: BoostedFit) -> DataFrame:
    """Rank a fit's features by their share of the total loss reduction."""
    ranked = sorted(fit.importances().items(), key=lambda item: (-item[1], item[0]))
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_local_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )
