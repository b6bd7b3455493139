"""Unpenalised generalised linear models, fitted by Newton's method on rating cells.

The policy data is read once. Each Newton step is then a single pass over the cells, shared by all
models being fitted. MLlib's estimator fits one model per run and does not report standard errors
if any term is aliased, which is common with sparse interaction cells.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp

from ratecraft.operators.design import Design
from ratecraft.operators.families import Family, LogLink, LogitLink, Response
from ratecraft.operators.passes import Search, run_in_lockstep, passes_over
from ratecraft.session import materialise, create_local_df
from ratecraft.sources import files

MAX_TERMS = 2000
MAX_PASSES = 100
WALD_95 = 1.959964


@dataclass(frozen=True)
class Glm:
    """A fitted GLM. Statistics refer to the unaggregated rows. Aliased terms have coefficient 0 and no standard error."""

    design: Design
    family: Family
    coefficients: list[float]
    standard_errors: list[float | None]
    aliased: list[tuple[str, str]]
    n_rows: int
    deviance: float
    null_deviance: float
    pearson_chi2: float
    converged: bool
    iterations: int

    @property
    def n_parameters(self) -> int:
        """The number of linearly independent terms."""
        return len(self.coefficients) - len(self.aliased)

    @property
    def aic(self) -> float:
        """The Akaike information criterion on the deviance scale."""
        return self.deviance + 2 * self.n_parameters

    @property
    def bic(self) -> float:
        """The Bayesian information criterion on the deviance scale."""
        return self.deviance + self.n_parameters * math.log(max(self.n_rows, 1))

    def summary(self) -> dict:
        """Return the convergence status, aliased terms and goodness-of-fit statistics."""
        names = "converged iterations aliased n_rows n_parameters deviance null_deviance aic bic".split()
        return {name: getattr(self, name) for name in names}

    def predict(self) -> Column:
        """Return the predicted mean per unit of weight as a native Spark expression over the feature columns."""
        return self.family.mean_column(self.design.linear_predictor(self.coefficients))

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return a ``feature, factor_level, coefficient, se`` DataFrame, with zeros for the base levels."""
        estimates = zip(self.design.terms, self.coefficients, self.standard_errors)
        rows = [
            (*term, None if math.isnan(value) else value, se)
            for term, value, se in estimates
        ]
        rows += [
            (name, levels[0], 0.0, 0.0)
            for name, levels in self.design.levels.items()
            if levels
        ]
        return create_local_df(
            spark,
            rows,
            "feature string, factor_level string, coefficient double, se double",
        )

    def factor_table(self, spark: SparkSession) -> DataFrame:
        """Return relativities with their log-scale standard errors and 95% Wald confidence intervals."""
        coefficient = col("coefficient")
        margin = WALD_95 * col("se")
        return self.coefficient_table(spark).select(
            "feature",
            "factor_level",
            exp(coefficient).alias("relativity"),
            "se",
            exp(coefficient - margin).alias("lower_ci"),
            exp(coefficient + margin).alias("upper_ci"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its summary as JSON."""
        files.write_json(
            spark, path, {"model": asdict(self), "summary": self.summary()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Glm":
        """Read a saved model."""
        model_dict = files.read_json(spark, path)["model"]
        family = (
            LogLink(**model_dict["family"]) if model_dict["family"] else LogitLink()
        )
        return cls(
            **model_dict | {"design": Design(**model_dict["design"]), "family": family}
        )


def build_rating_cells(
    rows: DataFrame,
    response: Response,
    factors: Sequence[str],
    numbers: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows into materialised cells with string factors. ``keep`` lists extra grouping keys to filter on."""
    cells_df = response.cells(rows, [*factors, *numbers, *keep])
    return materialise(
        cells_df.withColumns({name: col(name).cast("string") for name in factors})
    )


def fit_glm(
    rows: DataFrame,
    response: Response,
    factors: Sequence[str] = (),
    numbers: Sequence[str] = (),
    interactions: Sequence[tuple[str, str]] = (),
    bases: Mapping[str, str] | None = None,
) -> Glm:
    """Fit a single GLM with an intercept. Rows must have a positive weight and non-null numeric features."""
    cells_df = build_rating_cells(rows, response, factors, numbers)
    return fit_glms(
        cells_df,
        response.family,
        [Design.learn(cells_df, factors, numbers, bases).crossed(*interactions)],
    )[0]


def fit_glms(
    cells_df: DataFrame, family: Family, designs: Sequence[Design]
) -> list[Glm]:
    """Fit several designs to the output of ``build_rating_cells``, sharing each pass over the data."""
    validate_design_sizes(designs)
    with passes_over(cells_df) as aggregate:
        sums = aggregate(
            lambda batch: [
                batch[["n_rows", "weight", "total", "least_loss"]]
                .to_numpy(float)
                .sum(axis=0)
            ]
        )
        if not sums:
            return [empty_glm(design, family) for design in designs]

        def evaluate(trials: list[tuple[Design, np.ndarray]]) -> list[list[np.ndarray]]:
            derivatives = aggregate(partial(_batch_derivatives, family, trials))
            return [
                derivatives[start : start + 4]
                for start in range(0, len(derivatives), 4)
            ]

        return run_in_lockstep(
            [newton_search(design, family, *map(float, sums[0])) for design in designs],
            evaluate,
        )


def validate_design_sizes(designs: Sequence[Design]) -> None:
    """Raise ``ValueError`` if a design's terms-by-terms matrices would be too large to collect to the driver."""
    if any(len(design.terms) > MAX_TERMS for design in designs):
        raise ValueError(
            f"A model may have at most {MAX_TERMS} terms; wider ones need LevelledCells or WideCells"
        )


def independent_columns(gram: np.ndarray) -> np.ndarray:
    """Given a Gram matrix, return a mask of the columns that are linearly independent of the preceding columns."""
    residual = gram.copy()
    independent = np.zeros(len(gram), bool)
    for j in range(len(gram)):
        if residual[j, j] > 1e-10 * gram[j, j]:
            independent[j] = True
            residual[j:, j:] -= np.outer(
                residual[j:, j], residual[j, j:] / residual[j, j]
            )
    return independent


def scaled_pseudoinverse(information: np.ndarray) -> np.ndarray:
    """Compute a generalised inverse of a positive semi-definite matrix, scaled so the terms' units do not matter."""
    scale = np.sqrt(np.where(np.diag(information) > 0, np.diag(information), 1.0))
    return np.linalg.pinv(
        information / np.outer(scale, scale), 1e-14, hermitian=True
    ) / np.outer(scale, scale)


def empty_glm(design: Design, family: Family) -> Glm:
    """Return a placeholder model for empty input, with NaN coefficients and ``converged=False``."""
    n_terms = len(design.terms)
    return Glm(
        design,
        family,
        [math.nan] * n_terms,
        [None] * n_terms,
        design.terms,
        0,
        0.0,
        0.0,
        0.0,
        False,
        0,
    )


def _batch_derivatives(
    family: Family, trials: list[tuple[Design, np.ndarray]], batch: pd.DataFrame
) -> list[np.ndarray]:
    weight, total, squares = (
        batch[name].to_numpy() for name in ("weight", "total", "squares")
    )
    results, cache_key, columns = [], None, {}
    for design, coefficients in trials:
        if cache_key != (design.levels, design.numbers):
            cache_key = (design.levels, design.numbers)
            columns = design.feature_columns(batch)
        matrix = design.matrix(batch, columns)
        results += cell_derivatives(
            family,
            matrix,
            np.clip(matrix @ coefficients, -100, 100),
            weight,
            total,
            squares,
        )
    return results


def cell_derivatives(
    family: Family,
    matrix: np.ndarray,
    eta: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
    squares: np.ndarray,
) -> list[np.ndarray]:
    """Return [loss, Pearson statistic], score, observed information and expected information for a batch of cells."""
    mean = family.mean(eta)
    pearson = (squares - 2 * mean * total + mean**2 * weight) / family.variance(eta)
    score, observed, expected = family.derivatives(weight, total, eta)
    hessian = (matrix.T * observed) @ matrix
    information = (matrix.T * expected) @ matrix if family.has_dispersion else hessian
    return [
        np.array([family.loss(weight, total, eta).sum(), pearson.sum()]),
        score @ matrix,
        hessian,
        information,
    ]


def newton_search(
    design: Design,
    family: Family,
    n_rows: float,
    weight: float,
    total: float,
    least_loss: float,
    label: object = None,
) -> Search:
    """Fit a GLM by Newton's method, as a generator.

    Yields ``(label, coefficients)`` and receives the matching ``cell_derivatives``. ``label`` defaults to the design.
    """
    label = design if label is None else label
    coefficients = np.zeros(len(design.terms))
    coefficients[0] = family.link(total / weight)
    (null_loss, pearson), score, hessian, information = yield label, coefficients
    independent = independent_columns(information)
    block = np.ix_(independent, independent)
    loss = null_loss
    last_gain = math.inf
    step_size = 1.0
    for iterations in range(1, MAX_PASSES + 1):
        step = np.zeros_like(coefficients)
        step[independent] = scaled_pseudoinverse(hessian[block]) @ score[independent]
        gain = score @ step
        # A level with no claims has no finite coefficient, so its gain converges linearly rather than quadratically.
        converged = bool(
            gain < 1e-15 or last_gain / 10 < gain < 1e-9 + 1e-20 * abs(loss)
        )
        if converged:
            break
        trial = coefficients + step_size * step
        (trial_loss, trial_pearson), *derivatives = yield label, trial
        if trial_loss <= loss + 1e-12 * abs(loss):
            coefficients = trial
            loss = trial_loss
            pearson = trial_pearson
            last_gain = gain
            step_size = 1.0
            score, hessian, information = derivatives
        else:
            step_size /= 4

    residual_dof = n_rows - independent.sum()
    dispersion = (
        (pearson / residual_dof if residual_dof > 0 else math.nan)
        if family.has_dispersion
        else 1.0
    )
    std_errors = np.full(len(coefficients), math.nan)
    std_errors[independent] = np.sqrt(
        np.abs(dispersion * np.diag(scaled_pseudoinverse(information[block])))
    )
    return Glm(
        design=design,
        family=family,
        coefficients=coefficients.tolist(),
        standard_errors=[None if math.isnan(se) else se for se in std_errors.tolist()],
        aliased=[
            term
            for term, is_independent in zip(design.terms, independent)
            if not is_independent
        ],
        n_rows=int(n_rows),
        deviance=max(0.0, float(2 * (loss - least_loss))),
        null_deviance=max(0.0, float(2 * (null_loss - least_loss))),
        pearson_chi2=max(0.0, float(pearson)),
        converged=converged,
        iterations=iterations,
    )
