"""Tests that optimised prices satisfy their constraints and are near-optimal, using weak duality bounds."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx
from ratecraft.operators.pricing import (
    Limits,
    compound_variance,
    optimise,
    safety_for,
    tweedie_variance,
)
from ratecraft.plans.pricing import scenarios
from ratecraft.plans.pricing.book import is_priceable
from ratecraft.plans.pricing.causal_action import causal_rate_action
from ratecraft.plans.pricing.conversion import conversion_model
from ratecraft.plans.pricing.release import cross_subsidy, rate_action_release
from ratecraft.plans.pricing.volatility import claims_volatility_pricing
from ratecraft.sources.tables import read_table
from tests import brute
from tests.support import read_pandas, write_tables, read_output_pandas
from tests.test_renewals import make_synthetic_offers


def priceable(data_dir):
    valid_condition = "technical_price > 0 and expected_loss_cost > 0 and current_premium > 0 and p_demand > 0"
    return read_pandas(data_dir, "pricing_book").query(
        f"{valid_condition} and elasticity < 0 and (not renewal_flag or enbp > 0)"
    )


class PriceGrid:
    """Grid of 201 candidate prices per policy, spanning its allowed price range."""

    def __init__(self, book, limits):
        self.book = book
        self.limits = limits
        self.cost = book.expected_loss_cost.to_numpy()
        self.ceiling = 1.2 * book.current_premium
        if limits.enbp_buffer is not None:
            self.ceiling = np.fmin(
                self.ceiling,
                book.enbp.where(book.renewal_flag) * (1 - limits.enbp_buffer),
            )
        self.floor = np.maximum(book.technical_price, 0.8 * book.current_premium)
        self.prices = np.linspace(
            np.minimum(self.floor, self.ceiling), self.ceiling, 201
        )
        self.share = book.renewal_flag.to_numpy() / book.renewal_flag.sum()

    def demand(self, prices):
        p, technical, elasticity = (
            self.book[["p_demand", "technical_price", "elasticity"]].to_numpy().T
        )
        if self.limits.demand_model == "logistic":
            return 1 / (
                1
                + (1 / p - 1) * np.exp(-elasticity * (prices / technical - 1) / (1 - p))
            )
        return p * (prices / technical) ** elasticity

    def profit_bound(self, reference_prices=None, variance=None):
        """Return the tightest Lagrangian upper bound on profit, which is very negative for infeasible constraints.

        The safety margin is linearised at ``reference_prices``, which can only relax the constraint.
        """
        demand = self.demand(self.prices)
        limits = self.limits
        loaded_cost = self.cost
        if reference_prices is not None:
            risk = (
                1.2 * self.cost**1.5 if variance is None else variance
            ) * self.demand(reference_prices)
            loaded_cost = self.cost + limits.safety * risk / math.sqrt(
                risk @ self.demand(reference_prices)
            )
        profit = (self.prices - self.cost) * demand
        retention = self.share * demand
        slack = (
            self.prices * demand
            if limits.min_gwp
            else (limits.max_loss_ratio * self.prices - loaded_cost) * demand
        )

        def dual_bound(multiplier):
            objective = profit + multiplier * slack
            return (
                least(
                    lambda mu: (objective + mu * retention).max(axis=0).sum()
                    - mu * limits.min_retention,
                    1e10,
                )
                - multiplier * limits.min_gwp
            )

        return least(dual_bound, 1e4)


def least(convex_fn, upper_bound):
    """Return the minimum of a convex function over [0, upper_bound] using golden-section search on a log scale."""
    ratio = (math.sqrt(5) - 1) / 2
    low = 0.0
    high = math.log1p(upper_bound)
    inner = low + ratio * (high - low)
    best_value = convex_fn(math.expm1(inner))
    for _ in range(26):
        probe = low + high - inner
        probe_value = convex_fn(math.expm1(probe))
        if probe_value < best_value:
            inner, probe, best_value = probe, inner, probe_value
        low, high = (probe, high) if probe < inner else (low, probe)
    return best_value


def test_safety_factor_and_variance_formulas(spark):
    assert safety_for(0.9) == 3
    variances = spark.range(1).select(
        tweedie_variance(lit(4.0), 1.2),
        compound_variance(lit(0.1), lit(3.0), lit(2.0), 2),
    )
    assert tuple(variances.first()) == approx((9.6, 2.0))


def test_optimise_maximises_profit_under_each_constraint_type(spark, odd, as_if_large):
    book_df = read_table(spark, odd, "pricing_book").where(
        is_priceable() & (col("p_demand") < 1)
    )
    book_df = book_df.withColumn(
        "claims_variance", tweedie_variance("expected_loss_cost", 1.2)
    )
    relaxed = Limits(max_loss_ratio=0.99, min_retention=0.0)
    unconstrained, logistic = optimise(
        book_df, [relaxed, replace(relaxed, demand_model="logistic")]
    )
    with_retention = replace(relaxed, min_retention=unconstrained.retention + 0.05)
    (constrained,) = optimise(book_df, [with_retention])
    cases = {
        relaxed: set(),
        with_retention: {"retention"},
        replace(relaxed, max_loss_ratio=unconstrained.loss_ratio - 0.002): {
            "loss_ratio"
        },
        replace(relaxed, min_gwp=1.03 * unconstrained.gwp): {"gwp"},
        replace(with_retention, max_loss_ratio=constrained.loss_ratio - 0.002): {
            "retention",
            "loss_ratio",
        },
        replace(
            with_retention, max_loss_ratio=constrained.loss_ratio + 0.028, safety=3.0
        ): {"retention", "loss_ratio"},
        replace(logistic.limits, min_retention=logistic.retention + 0.01): {
            "retention"
        },
    }
    solutions = optimise(book_df, list(cases))
    book = priceable(odd).query("p_demand < 1")
    prices = (
        book_df.select(*(solution.price() for solution in solutions))
        .toPandas()
        .to_numpy()
        .T
    )
    for (limits, binding), solution, price in zip(cases.items(), solutions, prices):
        grid = PriceGrid(book, limits)
        demand = grid.demand(price)
        margin = limits.safety * math.sqrt(1.2 * grid.cost**1.5 @ demand**2)
        assert (solution.converged, set(solution.shadow_prices)) == (
            True,
            binding,
        ), limits
        assert (grid.prices[0] - 1e-9 <= price).all() and (
            price <= grid.prices[-1] + 1e-9
        ).all()
        assert (grid.cost @ demand + margin) / (
            price @ demand
        ) <= limits.max_loss_ratio + 1e-8
        assert (
            grid.share @ demand >= limits.min_retention - 1e-8
            and price @ demand >= limits.min_gwp - 1e-3
        )
        assert (price - grid.cost) @ demand == approx(solution.profit)
        assert solution.profit == approx(grid.profit_bound(price), rel=1e-4)
    (stricter,) = optimise(
        book_df,
        [replace(with_retention, min_retention=with_retention.min_retention + 1e-5)],
    )
    assert constrained.shadow_prices["retention"] == approx(
        (constrained.profit - stricter.profit) / 1e-5, rel=0.01
    )


def test_rate_action_release(spark, medium, tmp_path):
    book = priceable(medium)
    grid = PriceGrid(book, Limits())
    actual = (
        rate_action_release(spark, medium, str(tmp_path))
        .toPandas()
        .set_index("policy_id")
        .loc[book.policy_id]
    )
    price = actual.new_premium.to_numpy()
    binding = book.renewal_flag & ((book.enbp - price).abs() <= 0.01)
    bounds = [
        grid.prices[0],
        grid.ceiling,
        grid.floor > grid.ceiling,
        np.ones(len(book)),
    ]
    results = [
        price,
        grid.demand(price),
        100 * (price / book.current_premium - 1),
        binding,
    ]
    assert actual.to_numpy(float).T == approx(np.array(bounds + results))
    audit = json.loads(next((tmp_path / "pricing_audit").glob("*.json")).read_text())
    assert audit["profit"] == approx((price - grid.cost) @ grid.demand(price))
    assert audit["loss_ratio"] <= 0.72 + 1e-8 and audit["retention"] >= 0.85 - 1e-8
    assert len(read_output_pandas(tmp_path / "unpriced_policies")) == len(
        read_pandas(medium, "pricing_book")
    ) - len(book)


def test_infeasible_constraints_publish_no_prices(spark, odd, tmp_path):
    actual = rate_action_release(
        spark, odd, str(tmp_path), limits=Limits(max_loss_ratio=0.5)
    ).toPandas()
    assert len(actual) == len(priceable(odd)) and not actual.feasible.any()
    assert (
        actual[["new_premium", "expected_demand", "rate_change_pct", "enbp_binding"]]
        .isna()
        .all(axis=None)
    )
    assert not (tmp_path / "policy_prices").exists()


def assert_optimal_profit(profit, bound):
    assert profit is None if bound < 0 else profit == approx(bound, rel=1e-4)


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_efficient_frontier(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    frontier = scenarios.efficient_frontier(spark, data_dir)
    for point in frontier.collect():
        assert_optimal_profit(
            point.profit,
            PriceGrid(
                priceable(data_dir), Limits(min_retention=point.retention_floor)
            ).profit_bound(),
        )
    points = frontier.toPandas().sort_values("point_no").query("feasible")
    retention_gain = 100 * points.retention.diff()
    costs = (-points.profit.diff() / retention_gain).where(retention_gain >= 0.001)
    assert list(points.profit_cost) == approx(list(costs), nan_ok=True)
    assert (
        list(points.point_no[points.is_knee])
        == list(points.point_no[costs >= 2 * costs.median()])[:1]
    )


def test_chance_constrained_pricing(spark, small):
    points = scenarios.chance_constrained_pricing(spark, small).collect()
    assert {point.safe_profit is None for point in points} == {True, False}
    for point in points:
        assert_optimal_profit(
            point.plain_profit,
            PriceGrid(priceable(small), Limits(point.lr_target)).profit_bound(),
        )
        if point.safe_profit is None:
            assert point[4:] == (None,) * 4
        else:
            assert (
                point.loss_ratio + 3 * point.lr_sd <= point.lr_target + 1e-8
                and point.retention >= 0.85 - 1e-8
            )
            assert (
                point.safe_profit <= point.plain_profit + 1e-6
                and point.loading_pct >= 0
            )


def test_scenario_sensitivity(spark, odd):
    book, limits = priceable(odd), Limits(0.74)
    actual = {
        row.scenario: row
        for row in scenarios.scenario_sensitivity(spark, odd).collect()
    }
    high = (
        np.where(book.channel == "PCW", -3.5, -2.0) + 0.03 * book.tenure.fillna(0)
    ).clip(-4, -0.3)
    low = (
        np.where(book.channel == "PCW", -1.2, -0.8) + 0.03 * book.tenure.fillna(0)
    ).clip(-4, -0.3)
    grids = {
        "as_given": PriceGrid(book, limits),
        "no_enbp": PriceGrid(book, replace(limits, enbp_buffer=None)),
        "buffer_3": PriceGrid(book, replace(limits, enbp_buffer=0.03)),
        "high": PriceGrid(book.assign(elasticity=high), limits),
        "low": PriceGrid(book.assign(elasticity=low), limits),
    }
    for name, grid in grids.items():
        assert_optimal_profit(actual[name].profit, grid.profit_bound())
    assert len(actual) == 10
    assert [name for name, row in actual.items() if row.n_above_enbp] == ["no_enbp"]


def test_cross_subsidy_aggregates_published_prices(spark, odd):
    summary = cross_subsidy(spark, odd).toPandas()
    priced = rate_action_release(spark, odd).toPandas().merge(priceable(odd))
    assert (summary.n_policies.sum(), summary.n_at_enbp.sum()) == (
        len(priced),
        priced.enbp_binding.sum(),
    )
    assert summary.profit_share.sum() == approx(1)
    long_tenure = priced.query("renewal_flag and channel == 'direct' and tenure >= 6")
    actual = summary.query("channel == 'direct' and tenure_band == '6+'")
    assert actual.mean_change_pct.item() == approx(long_tenure.rate_change_pct.mean())


def test_volume_and_loss_ratio_sweeps(spark, small, tmp_path):
    sweeps = {"gwp_min": (0.9, 1.3, 5), "lr_max": (0.6, 0.8, 3)}
    book = priceable(small)
    limits = Limits(max_loss_ratio=0.99, min_retention=0.8)
    points = scenarios.volume_loss_ratio_frontier(
        spark, small, str(tmp_path), sweeps=sweeps, limits=limits
    ).collect()
    baseline = book.current_premium @ PriceGrid(book, limits).demand(
        book.current_premium.to_numpy()
    )
    assert {(point.sweep, point.feasible) for point in points} == {
        (s, ok) for s in sweeps for ok in (False, True)
    }
    for point in points:
        is_gwp_sweep = point.sweep == "gwp_min"
        overrides = (
            {"min_gwp": point.limit_value * baseline}
            if is_gwp_sweep
            else {"max_loss_ratio": point.limit_value}
        )
        assert point.baseline_gwp == approx(baseline)
        assert_optimal_profit(
            point.profit, PriceGrid(book, replace(limits, **overrides)).profit_bound()
        )
    assert read_output_pandas(tmp_path / "volume_loss_ratio_frontier").converged.all()


def test_volatility_targets_and_profits_match_dual_bounds(spark, small, tmp_path):
    limits = Limits(max_loss_ratio=0.95)
    book = priceable(small)
    actual = (
        claims_volatility_pricing(spark, small, str(tmp_path), limits=limits)
        .toPandas()
        .sort_values("z")
    )
    costs = (
        read_pandas(small, "motor_policies")
        .query("claim_count == 1 and incurred > 0")
        .incurred.clip(upper=1e5)
    )
    assert actual.z.to_numpy() == approx(
        [0.8416, 1.0364, 1.2816, 1.6449, 2, 2.3805, 3, 4.3589], abs=1e-4
    )
    assert actual[["severity_mean", "severity_variance"]].iloc[0].to_numpy() == approx(
        [costs.mean(), costs.var()]
    )
    assert (
        actual.feasible == (actual.lowest_target <= 0.95)
    ).all() and 0 < actual.feasible.sum() < 8
    assert (actual.profit.notna() == actual.feasible).all()
    assert read_output_pandas(tmp_path / "claims_volatility_pricing").converged.all()

    variance_to_mean = costs.var() / costs.mean() + 1.2 * costs.mean()
    row = actual[actual.feasible].iloc[-1]
    book_df = read_table(spark, small, "pricing_book").where(is_priceable())
    targets = [0.95, row.lowest_target + 1e-5, row.lowest_target - 1e-3]
    cases = [
        replace(limits, max_loss_ratio=float(target), safety=float(row.z))
        for target in targets
    ]
    book_df = book_df.withColumn(
        "claims_variance", col("expected_loss_cost") * float(variance_to_mean)
    )
    base_solution, boundary_solution = optimise(book_df, cases[:2])
    base_prices, boundary_prices = (
        book_df.select(base_solution.price(), boundary_solution.price())
        .toPandas()
        .to_numpy()
        .T
    )
    variance = book.expected_loss_cost.to_numpy() * variance_to_mean
    assert row.profit == approx(
        PriceGrid(book, cases[0]).profit_bound(base_prices, variance), rel=1e-3
    )
    assert (
        boundary_solution.feasible
        and PriceGrid(book, cases[2]).profit_bound(boundary_prices, variance) < 0
    )


def test_causal_rate_action_reprices_with_estimated_elasticity(spark, small, tmp_path):
    offers = make_synthetic_offers(20_000, 0.2)
    limits = Limits(0.99, 0.0)
    out_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path / "in",
        renewal_offers=offers,
        pricing_book=read_pandas(small, "pricing_book"),
    )
    book = priceable(small)
    prices = causal_rate_action(spark, data_dir, str(out_dir), limits=limits)
    actual = prices.toPandas().set_index("policy_id").loc[book.policy_id]
    (estimate,) = set(actual.elasticity_used[book.renewal_flag.to_numpy()])
    assert estimate == approx(offers.effect.mean() / offers.renewed.mean(), rel=0.1)
    grid = PriceGrid(
        book.assign(elasticity=book.elasticity.mask(book.renewal_flag, estimate)),
        limits,
    )
    premiums = actual[["assumed_premium", "new_premium"]].to_numpy().T
    old, new = (premiums - grid.cost) * grid.demand(premiums)
    assert (
        actual.profit_gain.to_numpy() == approx(new - old, abs=1e-9)
        and actual.profit_gain.sum() > 0
    )
    assert new.sum() == approx(grid.profit_bound(), rel=1e-4)
    audit = json.loads(next((out_dir / "pricing_audit").glob("*.json")).read_text())
    assert (audit["assumed_prices"]["profit"], audit["new_prices"]["profit"]) == approx(
        (old.sum(), new.sum())
    )
    assert set(read_output_pandas(out_dir / "policy_prices").estimate_run_id) == {
        audit["run_id"]
    }

    write_tables(tmp_path / "in", renewal_offers=make_synthetic_offers(2_000, 0.001))
    assert causal_rate_action(spark, data_dir, str(out_dir)).count() == 0


def test_conversion_model_matches_reference_glm(spark, small, tmp_path):
    factors = ["vehicle_band", "region_code", "channel"]
    numeric_cols = ["driver_age", "ncd_years"]
    quotes = read_pandas(small, "new_business_quotes").drop_duplicates().dropna()
    quotes = quotes.query(
        "offer_price > 0 and tech_prem > 0 and market_premium > 0 and market_rank > 0"
    )
    prices = {
        "log_loading": np.log(quotes.offer_price / quotes.tech_prem),
        "log_market_ratio": np.log(quotes.offer_price / quotes.market_premium),
        "log_rank": np.log(quotes.market_rank),
    }
    fit = brute.glm(
        brute.build_design_matrix(
            quotes.assign(**prices), factors, [*prices, *numeric_cols]
        ),
        quotes.bought,
        None,
    )
    actual = (
        conversion_model(spark, small, str(tmp_path))
        .toPandas()
        .set_index(["feature", "factor_level"])
    )
    assert sorted(actual.coefficient[actual.se > 0]) == approx(
        sorted(fit.coefficients), abs=1e-5
    )
    direct = quotes.bought[quotes.channel == "direct"]
    assert actual.loc["channel", "direct"].tolist()[:2] == [len(direct), direct.sum()]
    assert actual.loc["log_rank", "continuous"].tolist()[:2] == [
        len(quotes),
        quotes.bought.sum(),
    ]
    assert actual.loc["channel", "PCW"].tolist()[2:] == [0, 0, 1]
    assert read_output_pandas(
        tmp_path / "conversion_chances"
    ).conversion_prob.sum() == approx(quotes.bought.sum())
