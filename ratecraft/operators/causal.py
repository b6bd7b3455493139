"""Estimate the causal effect of a continuous treatment, such as price, on an outcome, such as renewal.

Uses double machine learning (Chernozhukov et al., 2018): both are predicted out of fold from the confounders,
and the effect is the slope of the outcome residuals on the treatment residuals. It may itself vary with the
confounders (Nie and Wager, 2021). With additive adjustment every step is least squares, so three passes of
cross-products cover all folds and all confounder sets. Flexible adjustment adds random forests.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from ratecraft.functions.columns import weighted_mean
from ratecraft.functions.draws import DEFAULT_SEED, key_hash
from ratecraft.operators.crossfitting import ForestConfig, with_out_of_fold_predictions
from ratecraft.operators.design import Design
from ratecraft.operators.experience import NORMAL_95
from ratecraft.operators.glm import (
    validate_design_sizes,
    independent_columns,
    scaled_pseudoinverse,
)
from ratecraft.operators.passes import sum_batches

N_FOLDS = 5
MIN_VARIATION, MAX_R_SQUARED = 0.10, 0.90
INTERCEPT_ONLY = Design({})

# Ridge penalty, in equivalent rows, on deviations from the average effect. Stabilises sparse factor levels.
_SHRINKAGE_ROWS = 100


@dataclass(frozen=True)
class CrossFit:
    """Cross-fitted treatment and outcome models, with diagnostics of the residual treatment variation."""

    design: Design
    coefficients: np.ndarray
    n_rows: int
    treatment_variance: float | None = None
    residual_variance: float | None = None
    mean_squared_error: float | None = None

    @property
    def variation_fraction(self) -> float | None:
        """The fraction of treatment variance that remains after adjusting for the confounders."""
        return (
            self.residual_variance / self.treatment_variance
            if self.treatment_variance
            else None
        )

    @property
    def r_squared(self) -> float | None:
        """The fraction of treatment variance that the confounders explain out of fold."""
        return (
            1 - self.mean_squared_error / self.treatment_variance
            if self.treatment_variance
            else None
        )

    @property
    def is_weak(self) -> bool:
        """Whether too little treatment variation remains after adjustment to estimate an effect reliably."""
        return (
            not self.treatment_variance
            or self.variation_fraction < MIN_VARIATION
            or self.r_squared > MAX_R_SQUARED
        )

    def residuals(self, batch: pd.DataFrame) -> np.ndarray:
        """Return the treatment and outcome residuals for a batch of ``prepare_experiment`` output."""
        predicted = np.einsum(
            "rt,rtk->rk", self.design.matrix(batch), self.coefficients[batch["fold"]]
        )
        return (batch[["treatment", "outcome"]].to_numpy() - predicted).T


@dataclass(frozen=True)
class Effect:
    """The change in outcome per unit of treatment, linear in the terms of ``design``."""

    design: Design
    coefficients: np.ndarray
    covariance: np.ndarray

    def per_row(self, df: DataFrame, effect_col: str) -> DataFrame:
        """Add each row's effect and its 95% confidence bounds, ``lower_ci`` and ``upper_ci``."""

        @pandas_udf("double")
        def standard_error(batch: pd.DataFrame) -> pd.Series:
            # Round for reproducibility: the last digits depend on the row's position in its batch.
            return pd.Series(
                np.linalg.norm(self._error_sources(batch), axis=1).round(10)
            )

        effects_df = df.withColumn(
            effect_col, self.design.linear_predictor(self.coefficients)
        )
        return with_confidence_bounds(
            effects_df, effect_col, standard_error(self._inputs())
        )

    def per_group(
        self,
        df: DataFrame,
        by: Sequence[str],
        effect_col: str,
        count_col: str = "n_rows",
    ) -> DataFrame:
        """Return each group's row count, mean effect and 95% bounds, allowing for correlated errors across rows."""

        @pandas_udf("array<double>")
        def error_sources(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(list(self._error_sources(batch)))

        cells = df.groupBy(*dict.fromkeys([*by, *self.design.features])).count()
        cells = cells.withColumns(
            {
                effect_col: self.design.linear_predictor(self.coefficients),
                "errors": error_sources(self._inputs()),
            }
        )
        return mean_effects(cells, by, effect_col, count_col)

    def _inputs(self) -> Column:
        factors = (col(name).cast("string").alias(name) for name in self.design.levels)
        return struct(lit(1).alias("intercept"), *factors, *self.design.numbers)

    def _error_sources(self, batch: pd.DataFrame) -> np.ndarray:
        """Return the loadings of each row's effect on independent, unit-variance error sources."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        return (
            self.design.matrix(batch)
            @ (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0)))
            @ eigenvectors.T
        )


NO_EFFECT = Effect(INTERCEPT_ONLY, np.zeros(1), np.zeros((1, 1)))


def with_confidence_bounds(df: DataFrame, column: str, se: Column) -> DataFrame:
    """Add 95% confidence bounds ``lower_ci`` and ``upper_ci`` for ``column``, given its standard error."""
    return df.withColumns(
        {
            "lower_ci": col(column) - NORMAL_95 * se,
            "upper_ci": col(column) + NORMAL_95 * se,
        }
    )


def mean_effects(
    cells: DataFrame, by: Sequence[str], effect_col: str, count_col: str
) -> DataFrame:
    """Average cell effects per group, weighted by ``count``, with bounds from the shared loadings in ``errors``."""
    grouped_df = (
        cells.select(
            *by, "count", effect_col, posexplode("errors").alias("source", "error")
        )
        .groupBy(*by, "source")
        .agg(
            F.sum("count").alias(count_col),
            *(weighted_mean(c, "count").alias(c) for c in (effect_col, "error")),
        )
        .groupBy(*by)
        .agg(
            F.max(count_col).alias(count_col),
            F.max(effect_col).alias(effect_col),
            sqrt(F.sum(col("error") ** 2)).alias("se"),
        )
    )
    return with_confidence_bounds(grouped_df, effect_col, col("se")).drop("se")


def prepare_experiment(
    df: DataFrame,
    treatment_col: str,
    outcome_col: str,
    key_col: str,
    design: Design,
    seed: int = DEFAULT_SEED,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep`` and the estimator inputs: the design's features, ``treatment``, ``outcome`` and ``fold``."""
    return df.select(
        *keep,
        *(col(name).cast("string").alias(name) for name in design.levels),
        *design.numbers,
        col(treatment_col).cast("double").alias("treatment"),
        col(outcome_col).cast("double").alias("outcome"),
        pmod(key_hash(key_col, "fold", seed), lit(N_FOLDS)).alias("fold"),
    )


def cross_fit(df: DataFrame, designs: Sequence[Design]) -> list[CrossFit]:
    """Regress treatment and outcome on each confounder set, training each fold's model on all other folds."""
    validate_design_sizes(designs)
    variance = when(
        F.max("treatment") > F.min("treatment"), var_pop("treatment")
    ).otherwise(0.0)
    n_rows, treatment_variance = df.agg(count("*"), variance).first()
    if not n_rows:
        return [
            CrossFit(design, np.zeros((N_FOLDS, len(design.terms), 2)), 0)
            for design in designs
        ]
    products = sum_batches(
        df, lambda batch: [_fold_products(design, batch) for design in designs]
    )
    return [
        _solve_cross_fit(design, grams, n_rows, treatment_variance)
        for design, grams in zip(designs, products)
    ]


def _solve_cross_fit(
    design: Design, fold_grams: np.ndarray, n_rows: int, treatment_variance: float
) -> CrossFit:
    """Solve the normal equations from per-fold Gram matrices of the terms, treatment and outcome, in that order."""
    coefficients = np.zeros((N_FOLDS, len(design.terms), 2))
    residual_sum = 0.0
    residual_ss = 0.0
    for fold, holdout_gram in enumerate(fold_grams):
        train_gram = fold_grams.sum(axis=0) - holdout_gram
        active = np.flatnonzero(independent_columns(train_gram[:-2, :-2]))
        if active.size:
            coefficients[fold, active] = (
                scaled_pseudoinverse(train_gram[np.ix_(active, active)])
                @ train_gram[active, -2:]
            )
        residual_weights = np.concatenate([-coefficients[fold, :, 0], [1, 0]])
        residual_sum += holdout_gram[0] @ residual_weights
        residual_ss += residual_weights @ holdout_gram @ residual_weights
    mse = max(float(residual_ss) / n_rows, 0.0)
    residual_variance = max(mse - float(residual_sum / n_rows) ** 2, 0.0)
    return CrossFit(
        design, coefficients, n_rows, treatment_variance, residual_variance, mse
    )


def _fold_products(design: Design, batch: pd.DataFrame) -> np.ndarray:
    matrix = np.hstack(
        [design.matrix(batch), batch[["treatment", "outcome"]].to_numpy()]
    )
    return np.array(
        [fold.T @ fold for fold in (matrix[batch["fold"] == k] for k in range(N_FOLDS))]
    )


def estimate_effects(
    df: DataFrame, requests: Sequence[tuple[CrossFit, Design]]
) -> list[Effect | None]:
    """Estimate the effect for each pair of cross-fit and effect design, with sandwich standard errors.

    ``INTERCEPT_ONLY`` gives the average effect. A result is None if the treatment has no residual variation.
    """
    estimable = [
        (fit, design)
        for fit, design in requests
        if fit.treatment_variance and fit.mean_squared_error
    ]
    inverses, solutions, priors = [], [], []
    for (fit, design), gram in zip(
        estimable, sum_batches(df, partial(_effect_products, estimable))
    ):
        penalty = np.diag(
            [0.0] + [_SHRINKAGE_ROWS * fit.mean_squared_error] * (len(design.terms) - 1)
        )
        inverses.append(scaled_pseudoinverse(gram[:-1, :-1] + penalty))
        solutions.append(inverses[-1] @ gram[:-1, -1])
        priors.append(penalty * gram[-1, -1] / fit.n_rows)
    score_covs = sum_batches(df, partial(_score_products, estimable, solutions))
    effects = (
        Effect(design, solution, inverse @ (score_cov + prior) @ inverse)
        for (_, design), solution, inverse, score_cov, prior in zip(
            estimable, solutions, inverses, score_covs, priors
        )
    )
    return [
        next(effects) if fit.treatment_variance and fit.mean_squared_error else None
        for fit, _ in requests
    ]


def _residual_regression(
    fit: CrossFit, design: Design, batch: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    treatment, outcome = fit.residuals(batch)
    return design.matrix(batch) * treatment[:, None], outcome


def _effect_products(
    requests: list[tuple[CrossFit, Design]], batch: pd.DataFrame
) -> list[np.ndarray]:
    return [
        xy.T @ xy
        for xy in (
            np.column_stack(_residual_regression(*request, batch))
            for request in requests
        )
    ]


def _score_products(
    requests: list[tuple[CrossFit, Design]], solutions: list, batch: pd.DataFrame
) -> list[np.ndarray]:
    products = []
    for request, solution in zip(requests, solutions):
        regressors, outcome = _residual_regression(*request, batch)
        scores = regressors * (outcome - regressors @ solution)[:, None]
        products.append(scores.T @ scores)
    return products


def residualise(
    df: DataFrame,
    design: Design,
    adjustment: str,
    forest_config: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Add out-of-fold residuals ``d`` (treatment) and ``y`` (outcome) to materialised ``prepare_experiment`` output.

    'additive' adjustment is least squares on the design's terms. 'flexible' adjustment adds a random forest for the
    remaining non-linearities and interactions. Trees alone would waste depth approximating the linear terms.
    """
    if adjustment not in ("additive", "flexible"):
        raise ValueError(
            f"The adjustment is 'additive' or 'flexible', not {adjustment!r}"
        )
    (fit,) = cross_fit(df, [design])
    residuals_df = _with_residuals(df, fit)
    if not fit.treatment_variance:
        return residuals_df.withColumn("d", lit(0.0))
    if adjustment == "flexible":
        target_coefs = zip(
            ["treatment", "outcome"], fit.coefficients.transpose(2, 0, 1)
        )
        baselines = {
            target: [*map(design.linear_predictor, fold_coefs)]
            for target, fold_coefs in target_coefs
        }
        residual_cols = expr("treatment - predicted_treatment as d"), expr(
            "outcome - predicted_outcome as y"
        )
        residuals_df = with_out_of_fold_predictions(
            df, design.features, baselines, forest_config
        ).select(*df.columns, *residual_cols)
    # If the confounders fully determine the treatment, its residual is only rounding error, so set it to zero.
    return residuals_df.withColumn(
        "d", expr("if(abs(d) > 1e-9 * abs(treatment) + 1e-14, d, 0)")
    )


def average_effect(residuals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows``, ``ate``, ``se``, 95% bounds and ``treatment_mse`` per group of ``residualise`` output.

    The effect is null for groups with no residual treatment variation.
    """
    effect, se = slope_with_error()
    totals = coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"), F.sum("dd").alias("dd")
    effects_df = (
        _product_sums(residuals_df, by)
        .groupBy(*by)
        .agg(*totals, effect.alias("ate"), se)
    )
    intervals_df = with_confidence_bounds(effects_df, "ate", col("se"))
    return intervals_df.withColumn("treatment_mse", try_divide("dd", "n_rows")).drop(
        "dd"
    )


def slope_sums(df: DataFrame, fit: CrossFit) -> DataFrame:
    """Aggregate ``prepare_experiment`` output by its factors into ``n_rows`` and the sums for ``slope_with_error``."""
    return _product_sums(_with_residuals(df, fit), list(fit.design.levels))


def _with_residuals(df: DataFrame, fit: CrossFit) -> DataFrame:
    @pandas_udf("d double, y double")
    def compute_residuals(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(dict(zip("dy", fit.residuals(batch))))

    return df.withColumn("_residuals", compute_residuals(struct(*df.columns))).select(
        *df.columns, "_residuals.*"
    )


def _product_sums(residuals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    terms = {"n_rows": "1", "outcome": "outcome"} | {
        p: " * ".join(p) for p in ("dd", "dy", "ddyy", "dddy", "dddd")
    }
    return residuals_df.groupBy(*by).agg(
        *(F.sum(expr(term)).alias(name) for name, term in terms.items())
    )


def slope_with_error() -> list[Column]:
    """Return aggregate expressions over ``slope_sums`` for a group's unpooled ``effect`` and its ``se``."""
    effect = try_divide(F.sum("dy"), F.sum("dd"))
    score_variance = (
        F.sum("ddyy") - 2 * effect * F.sum("dddy") + effect**2 * F.sum("dddd")
    )
    # A single row is fitted exactly, so force its variance to zero regardless of rounding error.
    score_variance = when(
        (F.sum("n_rows") > 1) & (score_variance > 0), score_variance
    ).otherwise(0.0)
    return [
        effect.alias("effect"),
        try_divide(sqrt(score_variance), F.sum("dd")).alias("se"),
    ]
