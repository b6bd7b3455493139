"""Scenario analysis of optimal profit under alternative constraints and assumptions."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from statistics import median

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, when

from ratecraft.functions.columns import clip
from ratecraft.operators.demand import DEMAND_MODELS
from ratecraft.operators.guards import GateFailed
from ratecraft.operators.pricing import (
    Limits,
    Solution,
    optimise,
    safety_for,
    tweedie_variance,
)
from ratecraft.operators.renewals import PENNY
from ratecraft.plans.pricing.book import is_priceable
from ratecraft.session import create_local_df
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import read_table

# Assumed new customer elasticities: (price comparison website, other channels).
ELASTICITY_SCENARIOS = {
    "low": (-1.2, -0.8),
    "medium": (-2.2, -1.3),
    "high": (-3.5, -2.0),
}

# (start, stop, number of points) for each swept constraint.
SWEEPS = {"gwp_min": (0.96, 1.03, 15), "lr_max": (0.68, 0.78, 12)}


def frontier_scenarios(limits: Limits) -> list[Limits]:
    """Return copies of ``limits`` for 15 retention floors from 0.80 to 0.97."""
    return [
        replace(limits, min_retention=floor)
        for floor in np.linspace(0.80, 0.97, 15).tolist()
    ]


def publish_frontier(run: Run, points: Sequence[Solution]) -> DataFrame:
    """Write the frontier. The knee is the first point whose marginal cost of retention is at least twice the median."""
    feasible_indices = [
        index
        for index, point in enumerate(points)
        if point.feasible and point.retention is not None
    ]
    marginal_costs = {}
    for prev_index, index in zip(feasible_indices, feasible_indices[1:]):
        retention_gain = 100 * (points[index].retention - points[prev_index].retention)
        if retention_gain >= 0.001:
            marginal_costs[index] = (
                points[prev_index].profit - points[index].profit
            ) / retention_gain
    knee = next(
        (
            index
            for index, cost in marginal_costs.items()
            if cost >= 2 * median(marginal_costs.values())
        ),
        None,
    )
    rows = [
        (
            i + 1,
            point.limits.min_retention,
            *_frontier_point_results(point),
            marginal_costs.get(i),
            i == knee,
            point.converged,
        )
        for i, point in enumerate(points)
    ]
    schema = """point_no int, retention_floor double, feasible boolean, profit double, gwp double, loss_ratio double,
        retention double, profit_cost double, is_knee boolean, converged boolean"""
    frontier = create_local_df(run.spark, rows, schema)
    return run.publish(
        "efficient_frontier", frontier, max_loss_ratio=points[0].limits.max_loss_ratio
    ).drop("converged")


def _frontier_point_results(point: Solution) -> tuple:
    """Return ``feasible`` and the portfolio metrics. ``feasible`` is null, not false, if the search stopped early."""
    return point.attainable, point.profit, point.gwp, point.loss_ratio, point.retention


def efficient_frontier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Compute the optimal profit at each retention floor, and flag the knee point. Infeasible points are included."""
    book = read_table(spark, data_dir, "pricing_book").filter(is_priceable())
    run = Run.start(spark, "efficient_frontier", out_dir, run_date)
    return publish_frontier(run, optimise(book, frontier_scenarios(limits)))


def volume_loss_ratio_frontier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    sweeps: Mapping[str, Sequence[float]] = SWEEPS,
    limits: Limits = Limits(),
) -> DataFrame:
    """Compute the optimal profit at each premium volume floor and each loss ratio cap.

    ``sweeps`` gives (start, stop, number of points) for 'gwp_min', a fraction of the premium at current prices,
    or for 'lr_max'. Infeasible points are included. The published table also has a ``converged`` column.
    """
    if unknown := set(sweeps) - set(SWEEPS):
        raise ValueError(f"Only {list(SWEEPS)} can be swept, not {sorted(unknown)}")
    book = read_table(spark, data_dir, "pricing_book").filter(is_priceable())
    current_premium = col("current_premium")
    baseline_gwp = book.agg(
        F.sum(
            current_premium * DEMAND_MODELS[limits.demand_model].column(current_premium)
        )
    ).first()[0]
    points = [
        (sweep, point_no, value)
        for sweep, grid_spec in sweeps.items()
        for point_no, value in enumerate(np.linspace(*grid_spec).tolist(), start=1)
    ]
    limit_overrides = [
        (
            {"min_gwp": value * (baseline_gwp or 0)}
            if sweep == "gwp_min"
            else {"max_loss_ratio": value}
        )
        for sweep, _, value in points
    ]
    solutions = optimise(
        book, [replace(limits, **override) for override in limit_overrides]
    )
    rows = [
        (*point, baseline_gwp, *_frontier_point_results(solution), solution.converged)
        for point, solution in zip(points, solutions)
    ]
    schema = """sweep string, point_no int, limit_value double, baseline_gwp double, feasible boolean, profit double,
        gwp double, loss_ratio double, retention double, converged boolean"""
    run = Run.start(spark, "volume_loss_ratio_frontier", out_dir, run_date)
    return run.publish(
        "volume_loss_ratio_frontier", create_local_df(spark, rows, schema)
    ).drop("converged")


def chance_constrained_pricing(
    spark: SparkSession,
    data_dir: str,
    *,
    confidence: float = 0.9,
    dispersion: float = 1.2,
) -> DataFrame:
    """Compare the profit from meeting each of 12 loss ratio targets with ``confidence`` versus in expectation."""
    book = read_table(spark, data_dir, "pricing_book").filter(is_priceable())
    book = book.withColumn(
        "claims_variance", tweedie_variance("expected_loss_cost", dispersion)
    )
    targets = np.linspace(0.68, 0.78, 12).tolist()
    scenarios = [
        Limits(target, safety=safety_factor)
        for target in targets
        for safety_factor in (0.0, safety_for(confidence))
    ]
    solutions = optimise(book, scenarios)
    if inconclusive_limits := [
        solution.limits for solution in solutions if solution.attainable is None
    ]:
        raise GateFailed(
            f"The search did not converge, so these limits may or may not be attainable: {inconclusive_limits}"
        )
    solution_pairs = list(zip(solutions[::2], solutions[1::2]))
    loadings = book.agg(
        *(
            100 * avg(robust.price() / baseline.price() - 1)
            for baseline, robust in solution_pairs
        )
    ).first()
    rows = [
        (
            i + 1,
            targets[i],
            baseline.profit,
            robust.profit,
            robust.loss_ratio,
            robust.lr_sd,
            robust.retention,
            loadings[i],
        )
        for i, (baseline, robust) in enumerate(solution_pairs)
    ]
    schema = """point_no int, lr_target double, plain_profit double, safe_profit double, loss_ratio double,
        lr_sd double, retention double, loading_pct double"""
    return create_local_df(spark, rows, schema)


def scenario_sensitivity(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits(0.74)
) -> DataFrame:
    """Re-optimise under alternative renewal ceilings and elasticities to measure how sensitive profit is to them."""

    def build_elasticity_column(
        pcw_elasticity: float, direct_elasticity: float
    ) -> Column:
        base_elasticity = when(col("channel") == "PCW", pcw_elasticity).otherwise(
            direct_elasticity
        )
        return clip(base_elasticity + 0.03 * coalesce("tenure", lit(0.0)), -4.0, -0.3)

    book = read_table(spark, data_dir, "pricing_book").filter(is_priceable())
    book = book.withColumns(
        {
            name: build_elasticity_column(*values)
            for name, values in ELASTICITY_SCENARIOS.items()
        }
    )
    scenarios = {
        "as_given": limits,
        "no_enbp": replace(limits, enbp_buffer=None),
        **{
            f"buffer_{pct}": replace(limits, enbp_buffer=pct / 100)
            for pct in range(1, 6)
        },
        **{name: replace(limits, elasticity=name) for name in ELASTICITY_SCENARIOS},
    }
    solutions = optimise(book, list(scenarios.values()))
    breach_counts = (
        book.filter("renewal_flag")
        .agg(*(count_if(s.price() - col("enbp") > PENNY) for s in solutions))
        .first()
    )
    rows = [
        (
            name,
            s.attainable,
            s.profit,
            s.loss_ratio,
            s.retention,
            n_above_enbp if s.feasible else None,
        )
        for name, s, n_above_enbp in zip(scenarios, solutions, breach_counts)
    ]
    schema = """scenario string, feasible boolean, profit double, loss_ratio double, retention double,
        n_above_enbp bigint"""
    return create_local_df(spark, rows, schema)
