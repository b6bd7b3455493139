"""Profit-maximising price optimisation for a book of policies under portfolio-level constraints.

Lagrange multipliers move the portfolio constraints into each policy's cost, so every policy can be
solved independently. The search runs over the multipliers only, with one pass over the data per
iteration, shared by all scenarios.

A book has the schema of the ``pricing_book`` table.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, pandas_udf, try_divide, when

from ratecraft.functions.columns import ColumnOrName, column
from ratecraft.operators.demand import DEMAND_MODELS, Policies
from ratecraft.operators.passes import Search, run_in_lockstep, passes_over
from ratecraft.session import spread

_TOLERANCE = 1e-9
_FINITE_DIFFERENCE_STEP = 1e-6
_MAX_STEPS = 80

# Caps the value of a retained renewal at e**25 times the mean cost, which puts every renewal at its price floor.
_MAX_LOG_VALUE = 25.0


@dataclass(frozen=True)
class Limits:
    """Constraints and demand assumptions for one pricing scenario.

    ``safety`` is the number of standard deviations by which the loss ratio must stay under its
    limit; it requires a ``claims_variance`` column. ``enbp_buffer=None`` disables the renewal ceiling.
    ``elasticity`` is the name of the elasticity column to use.
    """

    max_loss_ratio: float = 0.72
    min_retention: float = 0.85
    min_gwp: float = 0.0
    safety: float = 0.0
    max_change: float = 0.20
    enbp_buffer: float | None = 0.0
    technical_floor: bool = True
    elasticity: str = "elasticity"
    demand_model: str = "log_linear"

    def price_bounds(self) -> tuple[str, str]:
        """Return SQL for a policy's price floor and ceiling. The floor may be higher, in which case the ceiling applies."""
        floor, ceiling = (
            f"current_premium * {1 + sign * self.max_change}d" for sign in (-1, 1)
        )
        if self.enbp_buffer is not None:
            ceiling = f"least({ceiling}, if(renewal_flag, enbp * {1 - self.enbp_buffer}d, null))"
        return (
            f"greatest({floor}, technical_price)" if self.technical_floor else floor
        ), ceiling

    def inputs(self) -> dict[str, str]:
        """Return the SQL expression for each input needed to price a policy."""
        floor, ceiling = self.price_bounds()
        return {
            **{
                name: name
                for name in (
                    "technical_price",
                    "expected_loss_cost",
                    "p_demand",
                    "renewal_flag",
                )
            },
            "elasticity": f"`{self.elasticity}`",
            "min_price": f"least({floor}, {ceiling})",
            "max_price": ceiling,
            "claims_variance": "claims_variance" if self.safety else "0d",
        }


def safety_for(confidence: float) -> float:
    """Return the ``safety`` that guarantees this confidence for any claims distribution (Cantelli's inequality)."""
    return round(math.sqrt(confidence / (1 - confidence)), 12)


def tweedie_variance(
    cost: ColumnOrName, dispersion: float, power: float = 1.5
) -> Column:
    """Return the variance of a policy's claims cost under a Tweedie model."""
    return dispersion * column(cost) ** power


def compound_variance(
    claim_count: Column,
    severity: Column,
    severity_variance: Column,
    dispersion: float = 1.0,
) -> Column:
    """Return the variance of a policy's claims cost when its claim count is overdispersed Poisson."""
    return claim_count * (severity_variance + dispersion * severity**2)


class Multipliers(NamedTuple):
    """Portfolio constraints as terms in a policy's objective: cost and risk weights, and a retention reward."""

    cost_weight: float
    retention_value: float
    risk_weight: float


class PortfolioTotals(NamedTuple):
    """Expected totals for a book at a given set of prices."""

    gwp: float
    cost: float
    retained: float
    variance: float


@dataclass(frozen=True)
class Solution:
    """The optimisation result for a scenario. The result fields are None if the scenario is infeasible.

    ``shadow_prices`` maps each binding constraint to the profit gained per unit by which it is relaxed.
    """

    limits: Limits
    converged: bool
    multipliers: Multipliers | None = None
    profit: float | None = None
    gwp: float | None = None
    loss_ratio: float | None = None
    lr_sd: float | None = None
    retention: float | None = None
    shadow_prices: dict[str, float] = field(default_factory=dict)

    @property
    def feasible(self) -> bool:
        """Whether the search found prices that satisfy the constraints."""
        return self.multipliers is not None

    @property
    def attainable(self) -> bool | None:
        """Whether any prices satisfy the constraints; None if still unknown at the iteration limit."""
        return self.feasible if self.feasible or self.converged else None

    def price(self) -> Column:
        """Return each policy's optimal price, or null if the scenario is infeasible."""

        @pandas_udf("double")
        def best_price(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(
                _optimal_prices(
                    {name: batch[name].to_numpy() for name in batch},
                    self.limits,
                    self.multipliers,
                )
            )

        fields = ", ".join(
            f"{expr} as {name}" for name, expr in self.limits.inputs().items()
        )
        return (
            best_price(F.expr(f"struct({fields})"))
            if self.feasible
            else lit(None).cast("double")
        )

    def apply(self, book: DataFrame) -> DataFrame:
        """Add each policy's ``new_premium`` and ``expected_demand``, using this scenario's ``elasticity``."""
        priced = book.withColumns(
            {"new_premium": self.price(), "elasticity": col(self.limits.elasticity)}
        )
        demand = DEMAND_MODELS[self.limits.demand_model].column(col("new_premium"))
        return priced.withColumn("expected_demand", demand)


def portfolio_results(price: Column, demand: Column) -> list[Column]:
    """Return aggregate expressions for expected ``profit``, ``gwp``, ``loss_ratio`` and renewal ``retention``."""
    gwp = F.sum(price * demand)
    cost = F.sum(col("expected_loss_cost") * demand)
    return [
        (gwp - cost).alias("profit"),
        gwp.alias("gwp"),
        try_divide(cost, gwp).alias("loss_ratio"),
        avg(when(col("renewal_flag"), demand)).alias("retention"),
    ]


def optimise(book: DataFrame, scenarios: Sequence[Limits]) -> list[Solution]:
    """Solve every scenario over all policies in the book, which should be a scan or a materialised DataFrame."""
    solutions = _run_scenario_searches(book, scenarios, _DualSearch.solve)
    return solutions or [Solution(limits, converged=True) for limits in scenarios]


def find_min_loss_ratio_targets(
    book: DataFrame, scenarios: Sequence[Limits]
) -> list[tuple[float | None, bool]]:
    """Return the lowest feasible ``max_loss_ratio`` for each scenario, and whether its search converged.

    The volume constraint is ignored. The target is None if the retention constraint cannot be met.
    """
    return _run_scenario_searches(book, scenarios, _DualSearch.lowest_target) or [
        (None, True)
    ] * len(scenarios)


def _run_scenario_searches(
    book: DataFrame,
    scenarios: Sequence[Limits],
    search_fn: Callable[["_DualSearch"], Search],
) -> list:
    """Run one search per scenario, sharing passes over the data. Return an empty list for an empty book."""
    if not scenarios:
        return []
    # Scenarios share most of their inputs, so deduplicate the expressions and cache each one once.
    distinct_exprs = sorted(
        {expr for limits in scenarios for expr in limits.inputs().values()}
    )
    aliases = {expr: f"input_{index}" for index, expr in enumerate(distinct_exprs)}
    layouts = {
        limits: {name: aliases[expr] for name, expr in limits.inputs().items()}
        for limits in scenarios
    }
    mean_cost, n_renewals = book.agg(
        avg("expected_loss_cost"), count_if("renewal_flag")
    ).first()
    if mean_cost is None:
        return []
    with passes_over(
        spread(
            book.selectExpr(*(f"{expr} as {name}" for expr, name in aliases.items()))
        )
    ) as run_pass:
        searches = [
            search_fn(_DualSearch(limits, mean_cost, n_renewals))
            for limits in scenarios
        ]
        return run_in_lockstep(
            searches,
            lambda requests: run_pass(partial(_batch_totals, layouts, requests)),
        )


def _optimal_prices(
    policies: Policies, limits: Limits, multipliers: Multipliers
) -> np.ndarray:
    cost_weight, retention_value, risk_weight = multipliers
    cost = (
        cost_weight * policies["expected_loss_cost"]
        - retention_value * policies["renewal_flag"]
    )
    return DEMAND_MODELS[limits.demand_model].best_price(
        policies, cost, risk_weight * policies["claims_variance"]
    )


def _batch_totals(
    layouts: dict[Limits, dict[str, str]],
    requests: list[tuple[Limits, list[Multipliers]]],
    batch: pd.DataFrame,
) -> list[np.ndarray]:
    arrays = {name: batch[name].to_numpy(float) for name in batch}

    def compute_totals(limits: Limits, multipliers: Multipliers) -> PortfolioTotals:
        policies = {
            name: arrays[source_col] for name, source_col in layouts[limits].items()
        }
        price = _optimal_prices(policies, limits, multipliers)
        demand = DEMAND_MODELS[limits.demand_model].at(policies, price)
        cost, renewal, variance = (
            policies[n]
            for n in ("expected_loss_cost", "renewal_flag", "claims_variance")
        )
        return PortfolioTotals(
            price @ demand, cost @ demand, renewal @ demand, variance @ demand**2
        )

    return [
        np.array([compute_totals(limits, multipliers) for multipliers in trials])
        for limits, trials in requests
    ]


class _DualSearch:
    """Two nested one-dimensional searches, each for the smallest multiplier that satisfies a constraint.

    The inner search finds the value of a retained renewal. The outer search finds the signed multiplier
    ``pressure``: positive (raising prices) when the loss ratio binds, negative when premium volume binds.
    Every pass also perturbs both variables to estimate derivatives by finite differences.
    """

    def __init__(self, limits: Limits, mean_cost: float, n_renewals: int):
        self.scenario = self.limits = limits
        self.mean_cost = mean_cost
        self.n_renewals = n_renewals
        self.pressure = 0.0
        self.log_value = 0.0
        self.value_slope = 0.0
        self.deviation, self.converged = 1.0, True
        self.measured: list[PortfolioTotals] = []

    def solve(self) -> Search:
        if not (yield from self._keep_renewals(0.0)):
            return Solution(self.limits, self.converged)
        if self._volume_slack(self.measured[0]) < 0:
            yield from self._least(
                partial(self._probe_pressure, self._volume_slack, -1), 0.2, 1.0
            )
        elif self._loss_slack(self.measured[0]) < 0:
            yield from self._meet_loss_ratio()
        slack = min(
            self._volume_slack(self.measured[0]), self._loss_slack(self.measured[0])
        )
        return (
            self._solution()
            if slack >= -100 * _TOLERANCE
            else Solution(self.limits, self.converged)
        )

    def lowest_target(self) -> Search:
        """Find the lowest feasible loss ratio target (Dinkelbach, 1967).

        Each iteration applies the largest multiplier the target allows and uses the result as the next target.
        """
        if not (yield from self._keep_renewals(0.0)):
            return None, self.converged
        for _ in range(_MAX_STEPS):
            target = self.limits.max_loss_ratio - self._loss_slack(self.measured[0])
            self.limits = replace(self.limits, max_loss_ratio=target)
            self.deviation = math.sqrt(self.measured[0].variance) or 1.0
            yield from self._keep_renewals(1 / target)
            if abs(improvement := self._loss_slack(self.measured[0])) < 1e-7:
                return target - improvement, self.converged
        return None, False

    def _meet_loss_ratio(self) -> Search:
        """Solve for the loss ratio multiplier.

        The risk weight depends on the book's standard deviation, so iterate until that converges.
        """
        upper_bound = 1 / self.limits.max_loss_ratio
        for _ in range(_MAX_STEPS):
            self.deviation = math.sqrt(self.measured[0].variance) or 1.0
            initial_guess = self.pressure or upper_bound / 2
            yield from self._least(
                partial(self._probe_pressure, self._loss_slack, 1),
                initial_guess,
                upper_bound,
            )
            if math.isclose(
                self.deviation,
                math.sqrt(self.measured[0].variance) or 1.0,
                rel_tol=1e-5,
            ):
                return
        self.converged = False

    def _least(
        self, evaluate: Callable[[float], Search], point: float, upper_bound: float
    ) -> Search:
        """Search [0, upper_bound] for the smallest point with non-negative slack, using a bracketed Newton's method."""
        low = 0.0
        high = upper_bound
        untried_bounds = {0.0, upper_bound}
        errors = [math.inf, math.inf]
        for _ in range(_MAX_STEPS):
            slack, slope = yield from evaluate(point)
            if abs(slack) <= _TOLERANCE or point == (0.0 if slack > 0 else upper_bound):
                return slack >= -_TOLERANCE
            untried_bounds.discard(point)
            low, high = (low, point) if slack > 0 else (point, high)
            newton_point = (
                point - slack / slope if slope > 0 else -math.copysign(math.inf, slack)
            )
            point = min(max(newton_point, low), high)
            if point not in untried_bounds and (
                point in (low, high) or abs(slack) > errors[-2] / 2
            ):
                point = min((low + high) / 2, 2 * low + 1)
            errors.append(abs(slack))
        self.converged = False
        return slack >= -100 * _TOLERANCE

    def _keep_renewals(self, pressure: float) -> Search:
        predicted_log_value = self.log_value + self.value_slope * (
            pressure - self.pressure
        )
        self.pressure = pressure
        initial_guess = min(
            max(predicted_log_value, 0.0), self.log_value + 1, _MAX_LOG_VALUE
        )
        return (
            yield from self._least(self._probe_value, initial_guess, _MAX_LOG_VALUE)
        )

    def _probe_value(self, log_value: float) -> Search:
        self.log_value = log_value
        perturbations = (
            (0, 0),
            (_FINITE_DIFFERENCE_STEP, 0),
            (0, _FINITE_DIFFERENCE_STEP),
        )
        evaluations = yield self.scenario, [
            self._multipliers(self.pressure + a, log_value + b)
            for a, b in perturbations
        ]
        self.measured = [
            PortfolioTotals(*evaluation) for evaluation in evaluations.tolist()
        ]
        slack, grad_pressure, grad_value = self._with_slopes(self._retention_slack)
        self.value_slope = (
            -grad_pressure / grad_value if log_value > 0 and grad_value > 0 else 0.0
        )
        return slack, grad_value

    def _probe_pressure(
        self,
        slack_fn: Callable[[PortfolioTotals], float],
        direction: int,
        magnitude: float,
    ) -> Search:
        yield from self._keep_renewals(direction * magnitude)
        slack, grad_pressure, grad_value = self._with_slopes(slack_fn)
        return slack, direction * (grad_pressure + grad_value * self.value_slope)

    def _with_slopes(
        self, slack_fn: Callable[[PortfolioTotals], float]
    ) -> tuple[float, float, float]:
        slack, pressure_step_slack, value_step_slack = map(slack_fn, self.measured)
        return (
            slack,
            (pressure_step_slack - slack) / _FINITE_DIFFERENCE_STEP,
            (value_step_slack - slack) / _FINITE_DIFFERENCE_STEP,
        )

    def _multipliers(self, pressure: float, log_value: float) -> Multipliers:
        loss_multiplier = max(pressure, 0.0)
        return Multipliers(
            cost_weight=1 + pressure - loss_multiplier * self.limits.max_loss_ratio,
            retention_value=self.mean_cost * math.expm1(log_value),
            risk_weight=loss_multiplier * self.limits.safety / self.deviation,
        )

    def _retention_slack(self, totals: PortfolioTotals) -> float:
        return (
            totals.retained / self.n_renewals - self.limits.min_retention
            if self.n_renewals
            else 1.0
        )

    def _loss_slack(self, totals: PortfolioTotals) -> float:
        return (
            self.limits.max_loss_ratio
            - (totals.cost + self.limits.safety * math.sqrt(totals.variance))
            / totals.gwp
        )

    def _volume_slack(self, totals: PortfolioTotals) -> float:
        return 1 - self.limits.min_gwp / totals.gwp

    def _solution(self) -> Solution:
        gwp, cost, retained, variance = self.measured[0]
        multipliers = self._multipliers(self.pressure, self.log_value)
        loss_multiplier = max(self.pressure, 0.0)
        volume_multiplier = max(-self.pressure, 0.0)
        profit_weight = max(
            1 - loss_multiplier * self.limits.max_loss_ratio - volume_multiplier,
            _TOLERANCE,
        )
        dual_values = {
            "loss_ratio": loss_multiplier * gwp,
            "gwp": volume_multiplier,
            "retention": multipliers.retention_value * self.n_renewals,
        }
        return Solution(
            self.limits,
            self.converged,
            multipliers,
            profit=gwp - cost,
            gwp=gwp,
            loss_ratio=cost / gwp,
            lr_sd=math.sqrt(variance) / gwp,
            retention=retained / self.n_renewals if self.n_renewals else None,
            shadow_prices={
                name: dual / profit_weight
                for name, dual in dual_values.items()
                if dual > 0
            },
        )
