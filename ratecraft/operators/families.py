"""Response distribution families, and aggregation of rows into rating cells of sufficient statistics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, lit, log, when

from ratecraft.functions.columns import ColumnOrName, column
from ratecraft.functions.deviance import GAMMA, POISSON, TWEEDIE

_MIN_MEAN = 1e-12

# Boosting state: per-cell arrays from which the score (negative gradient) and Hessian are computed.
State = list[np.ndarray]


@dataclass(frozen=True)
class LogLink:
    """A Tweedie distribution with a log link. Power 0 is squared loss, 1 is Poisson and 2 is Gamma.

    Methods operate on aggregated cells, given as their summed ``weight``, weighted ``total`` outcome and
    linear predictor ``eta``.
    """

    power: float

    @property
    def has_dispersion(self) -> bool:
        """Whether the dispersion is estimated rather than fixed at 1."""
        return self.power != POISSON

    def link(self, mean: float) -> float:
        """Apply the link function, mapping a mean to its linear predictor."""
        return float(np.log(max(mean, _MIN_MEAN)))

    def mean(self, eta: np.ndarray) -> np.ndarray:
        """Apply the inverse link to get the mean outcome per unit of weight."""
        return np.exp(eta)

    def mean_column(self, eta: Column) -> Column:
        """Return ``mean`` as a column expression."""
        return exp(eta)

    def variance(self, eta: np.ndarray) -> np.ndarray:
        """Return the variance at unit weight and dispersion."""
        return np.exp(self.power * eta)

    def sides(
        self, weight: np.ndarray, total: np.ndarray, eta: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fitted and observed terms of the score equation, which balance at the optimum.

        They are equivalent to the cell's weight and total with ``eta`` reset to 0, so cells with
        different predictions can be aggregated.
        """
        if self.power == POISSON:
            return weight * np.exp(eta), total * 1.0
        return weight * np.exp((2 - self.power) * eta), total * np.exp(
            (1 - self.power) * eta
        )

    def loss(
        self, weight: np.ndarray, total: np.ndarray, eta: np.ndarray
    ) -> np.ndarray:
        """Return each cell's loss: half the deviance plus the saturated loss (``least_loss``) of its rows."""
        fitted, observed = self.sides(weight, total, eta)
        if self.power == POISSON:
            return fitted - observed * eta
        if self.power == GAMMA:
            return fitted * eta + observed
        return fitted / (2 - self.power) + observed / (self.power - 1)

    def least_loss(self, y: Column) -> Column:
        """Return the saturated model's loss for a row with unit weight."""
        if self.power == POISSON:
            return when(y > 0, y - y * log(y)).otherwise(0.0)
        if self.power == GAMMA:
            return 1 + log(y)
        return y ** (2 - self.power) / ((2 - self.power) * (self.power - 1))

    def curvature(self, fitted: np.ndarray, observed: np.ndarray) -> np.ndarray:
        """Compute the Hessian of the loss from the ``sides`` terms, using its expectation if it could be negative."""
        return (
            fitted
            if self.power < POISSON
            else (2 - self.power) * fitted + (self.power - 1) * observed
        )

    def derivatives(
        self, weight: np.ndarray, total: np.ndarray, eta: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the score, observed information and expected information."""
        fitted, observed = self.sides(weight, total, eta)
        return observed - fitted, self.curvature(fitted, observed), fitted

    def state(self, weight: np.ndarray, total: np.ndarray, eta: float) -> State:
        """Build the minimal boosting state: both ``sides`` terms, or only the fitted term if all totals are zero."""
        fitted, observed = self.sides(weight, total, eta)
        return (
            [fitted, total if self.power == POISSON else observed]
            if total.any()
            else [fitted]
        )

    def moves(self, steps: np.ndarray) -> list[np.ndarray | None]:
        """Return each state term's multipliers for adding ``steps`` to ``eta``, or None for an unaffected term."""
        return [
            np.exp(slope * steps) if slope else None
            for slope in (2 - self.power, 1 - self.power)
        ]

    def moved(
        self, state: State, updates: list[np.ndarray | None], leaf_indices: np.ndarray
    ) -> State:
        """Return the ``state`` after applying each leaf's update to its cells."""
        return [
            term if multipliers is None else term * multipliers.take(leaf_indices)
            for term, multipliers in zip(state, updates)
        ]

    def newton_sums(
        self, state: State, sum_fn: Callable[..., np.ndarray]
    ) -> np.ndarray:
        """Aggregate the score and Hessian with ``sum_fn``. If all totals are zero, both are multiples of one sum."""
        if len(state) == 1:
            (fitted,) = sum_fn(*state)
            return np.stack([-fitted, self.curvature(fitted, 0.0)])
        fitted, observed = state
        return sum_fn(
            observed - fitted,
            fitted if self.power == POISSON else self.curvature(fitted, observed),
        )


@dataclass(frozen=True)
class LogitLink:
    """A binary outcome with a logit link. Implements the ``LogLink`` methods used by linear and boosted models."""

    has_dispersion = False

    def link(self, mean: float) -> float:
        return float(np.log(max(mean, _MIN_MEAN) / max(1 - mean, _MIN_MEAN)))

    def mean(self, eta: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -eta))

    def mean_column(self, eta: Column) -> Column:
        return 1 / (1 + exp(-eta))

    def variance(self, eta: np.ndarray) -> np.ndarray:
        return self.mean(eta) * self.mean(-eta)

    def loss(
        self, weight: np.ndarray, total: np.ndarray, eta: np.ndarray
    ) -> np.ndarray:
        return weight * np.logaddexp(0, eta) - total * eta

    def least_loss(self, y: Column) -> Column:
        return 0.0 * y

    def derivatives(
        self, weight: np.ndarray, total: np.ndarray, eta: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        information = weight * self.variance(eta)
        return total - weight * self.mean(eta), information, information

    def state(self, weight: np.ndarray, total: np.ndarray, eta: float) -> State:
        return [weight, total, np.full(len(weight), eta)]

    def moves(self, steps: np.ndarray) -> list[np.ndarray]:
        return [steps]

    def moved(
        self, state: State, updates: list[np.ndarray], leaf_indices: np.ndarray
    ) -> State:
        weight, total, eta = state
        return [weight, total, eta + updates[0].take(leaf_indices)]

    def newton_sums(
        self, state: State, sum_fn: Callable[..., np.ndarray]
    ) -> np.ndarray:
        return sum_fn(*self.derivatives(*state)[:2])


Family = LogLink | LogitLink


@dataclass(frozen=True)
class Response:
    """A model's response variable: ``total`` per unit of ``weight``, such as claims per policy-year."""

    family: Family
    total: ColumnOrName
    weight: ColumnOrName

    @classmethod
    def frequency(
        cls,
        claims: ColumnOrName = "claim_count",
        exposure: ColumnOrName = "exposure_years",
    ) -> "Response":
        """Create a Poisson response for claim counts with offset ln(exposure). Multiply the exposure to add offsets."""
        return cls(LogLink(POISSON), claims, exposure)

    @classmethod
    def severity(
        cls, cost: ColumnOrName = "incurred", claims: ColumnOrName = "claim_count"
    ) -> "Response":
        """Create a Gamma response for cost per claim, weighted by claim count."""
        return cls(LogLink(GAMMA), cost, claims)

    @classmethod
    def pure_premium(
        cls,
        cost: ColumnOrName = "incurred",
        exposure: ColumnOrName = "exposure_years",
        power: float = TWEEDIE,
    ) -> "Response":
        """Create a Tweedie response for cost per policy-year, weighted by exposure."""
        return cls(LogLink(power), cost, exposure)

    @classmethod
    def probability(cls, outcome: ColumnOrName) -> "Response":
        """Create a response for a 0/1 outcome such as renewal."""
        return cls(LogitLink(), outcome, lit(1.0))

    def cells(self, df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
        """Aggregate ``df`` into rating cells grouped by ``keys``.

        ``n_rows``, ``squares`` and ``least_loss`` let a model fitted on cells report row-level deviance and
        dispersion without rescanning the input.
        """
        total = column(self.total).cast("double")
        weight = column(self.weight).cast("double")
        return df.groupBy(*keys).agg(
            count("*").alias("n_rows"),
            F.sum(weight).alias("weight"),
            F.sum(total).alias("total"),
            F.sum(total * total / weight).alias("squares"),
            F.sum(weight * self.family.least_loss(total / weight)).alias("least_loss"),
        )
