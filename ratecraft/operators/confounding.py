"""Sensitivity analysis and instrumental variable estimation for unobserved confounding.

``omitted_variable_table`` benchmarks each observed confounder by omitting it, and ``Omission`` bounds the bias from an
unobserved confounder of a given strength (Cinelli and Hazlett, 2020). ``estimate_iv_effect`` needs no assumed strength,
but requires an instrument: a variable that affects the outcome only through the treatment.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratecraft.operators.causal import CrossFit, cross_fit
from ratecraft.operators.design import Design
from ratecraft.operators.experience import NORMAL_95
from ratecraft.operators.passes import sum_batches

# The usual rule of thumb for the first-stage F statistic (Staiger and Stock, 1997).
WEAK_INSTRUMENT_F = 10


@dataclass(frozen=True)
class Omission:
    """Cross-product sums of the treatment residuals (d) and outcome residuals (y) for one confounder set."""

    dd: float
    dy: float
    yy: float

    @property
    def effect(self) -> float:
        """The slope of the outcome residuals on the treatment residuals."""
        return self.dy / self.dd

    @property
    def unexplained(self) -> float:
        """The outcome's residual sum of squares after also adjusting for the treatment."""
        return max(self.yy - self.dy * self.effect, 0.0)

    def strength(self, reduced: "Omission") -> tuple[float, float]:
        """Return the partial R² with treatment and with outcome of the confounders omitted from ``reduced``."""
        outcome_r2 = (
            1 - self.unexplained / reduced.unexplained if reduced.unexplained else 0.0
        )
        return max(1 - self.dd / reduced.dd, 0.0), max(outcome_r2, 0.0)

    def bias_bound(self, treatment_r2: float, outcome_r2: float) -> float:
        """Return the maximum bias from an unobserved confounder with these partial R² values."""
        if treatment_r2 >= 1:
            return math.inf
        return math.sqrt(
            min(outcome_r2, 1)
            * treatment_r2
            / (1 - treatment_r2)
            * self.unexplained
            / self.dd
        )

    def robustness_value(self) -> float:
        """Return the partial R² with both treatment and outcome that a confounder needs to explain away the effect."""
        if not self.unexplained:
            return 1.0 if self.dy else 0.0
        f_squared = self.dy * self.effect / self.unexplained
        return (math.sqrt(f_squared**2 + 4 * f_squared) - f_squared) / 2


def omitted_variable_table(
    df: DataFrame, design: Design, omitted: Mapping[str, Sequence[str]]
) -> dict[str, Omission]:
    """Compute residual cross-products with each named feature set omitted, sharing passes across all sets.

    Expects materialised ``prepare_experiment`` output. The result is empty if no residual treatment variation remains.
    """
    fits = cross_fit(df, [design.without(*features) for features in omitted.values()])
    if not all(map(_has_treatment_variation, fits)):
        return {}

    def compute_cross_products(batch: pd.DataFrame) -> list[np.ndarray]:
        return [
            residuals @ residuals.T
            for residuals in (fit.residuals(batch) for fit in fits)
        ]

    named_grams = zip(omitted, sum_batches(df, compute_cross_products))
    return {
        name: Omission(*gram[np.triu_indices(2)].tolist()) for name, gram in named_grams
    }


@dataclass(frozen=True)
class IVEstimate:
    """An instrumental variable estimate, with its sandwich standard error and first-stage F statistic.

    The 95% bounds invert the test of Anderson and Rubin (1949), so unlike ``se`` they remain valid under a weak
    instrument. They are infinite if the instrument's effect on the treatment is not statistically significant.
    """

    n_rows: int
    effect: float
    se: float
    lower_ci: float
    upper_ci: float
    first_stage_f: float

    @property
    def is_weak(self) -> bool:
        """Whether the instrument is weak, biasing ``effect`` towards the confounded slope. If so, use only the bounds."""
        return self.first_stage_f < WEAK_INSTRUMENT_F


def estimate_iv_effect(
    df: DataFrame, design: Design, instrument: str
) -> IVEstimate | None:
    """Estimate the effect from materialised ``prepare_experiment`` output with a numeric, non-null ``instrument``.

    Treatment, outcome and instrument are all residualised out of fold. Return None unless the treatment and
    instrument residuals covary.
    """
    instrument_df = df.withColumn("treatment", col(instrument).cast("double"))
    fit, instrument_fit = (
        cross_fit(input_df, [design])[0] for input_df in (df, instrument_df)
    )
    if not (_has_treatment_variation(fit) and _has_treatment_variation(instrument_fit)):
        return None
    (zd, zy), score_gram, first_stage = sum_batches(
        df, partial(_instrument_sums, fit, instrument_fit, instrument)
    )
    if not zd:
        return None
    zz, zzzd, zzzz = first_stage
    effect, first_stage_slope = zy / zd, zd / zz
    first_stage_score_var = (
        score_gram[0, 0] - 2 * first_stage_slope * zzzd + first_stage_slope**2 * zzzz
    )
    first_stage_f = (
        zd**2 / first_stage_score_var if first_stage_score_var > 0 else math.inf
    )
    score_cov = score_gram - np.outer([zd, zy], [zd, zy]) / fit.n_rows
    se = math.sqrt(max([-effect, 1] @ score_cov @ [-effect, 1], 0)) / abs(zd)
    # An effect e is not rejected when (zy - e * zd)**2 <= NORMAL_95**2 * Var(zy - e * zd), a quadratic in e.
    (a, b), (_, c) = np.outer([zd, zy], [zd, zy]) - NORMAL_95**2 * score_cov
    sqrt_discriminant = math.sqrt(max(b * b - a * c, 0))
    bounds = (
        ((b - sqrt_discriminant) / a, (b + sqrt_discriminant) / a)
        if a > 0
        else (-math.inf, math.inf)
    )
    return IVEstimate(fit.n_rows, *map(float, (effect, se, *bounds, first_stage_f)))


def _has_treatment_variation(fit: CrossFit) -> bool:
    """Return whether the residual treatment variation exceeds rounding error."""
    return bool(fit.treatment_variance) and fit.variation_fraction > 1e-9


def _instrument_sums(
    fit: CrossFit, of_instrument: CrossFit, instrument: str, batch: pd.DataFrame
) -> list[np.ndarray]:
    z, _ = of_instrument.residuals(
        batch.assign(treatment=batch[instrument].astype(float))
    )
    scores = z * fit.residuals(batch)
    return [
        scores.sum(axis=1),
        scores @ scores.T,
        np.array([z @ z, z**2 @ scores[0], (z**4).sum()]),
    ]
