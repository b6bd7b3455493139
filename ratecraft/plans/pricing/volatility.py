"""Estimate the cost of meeting a loss ratio target under claims volatility."""

from dataclasses import replace
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, least, lit, var_samp

from ratecraft.operators.pricing import (
    Limits,
    Solution,
    compound_variance,
    find_min_loss_ratio_targets,
    optimise,
    safety_for,
)
from ratecraft.plans.pricing.book import is_priceable
from ratecraft.session import create_local_df
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import read_table

# Convert a confidence level to a number of standard deviations: distribution-free, or assuming normal claims.
TAIL_RULES = {"chebyshev": safety_for, "normal": NormalDist().inv_cdf}
CONFIDENCE_PCTS = (80, 85, 90, 95)

_SCHEMA = """tail_rule string, confidence_pct int, z double, severity_mean double, severity_variance double,
    lowest_target double, feasible boolean, profit double, loss_ratio double, lr_sd double, retention double,
    converged boolean"""


def claims_volatility_pricing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limits: Limits = Limits(max_loss_ratio=0.74),
    dispersion: float = 1.2,
    large_loss: float = 100_000.0,
) -> DataFrame:
    """Compute the lowest feasible loss ratio target and the profit at the given target for each confidence level.

    Claim counts are overdispersed Poisson. Severity is estimated from single-claim policies, with costs capped
    at ``large_loss``. Returns an empty DataFrame if there are fewer than two such policies. The published table
    also has a ``converged`` column; ``feasible`` is null where the optimiser could not determine feasibility.
    """
    single_claim_policies = read_table(spark, data_dir, "motor_policies").filter(
        "claim_count = 1 and incurred > 0"
    )
    capped_severity = least("incurred", lit(large_loss))
    mean, variance = single_claim_policies.agg(
        avg(capped_severity), var_samp(capped_severity)
    ).first()
    if variance is None:
        return create_local_df(spark, [], _SCHEMA).drop("converged")

    claims_variance = compound_variance(
        col("expected_loss_cost") / mean, lit(mean), lit(variance), dispersion
    )
    book = read_table(spark, data_dir, "pricing_book").filter(is_priceable())
    book = book.withColumn("claims_variance", claims_variance)
    cases = [
        (rule, pct, z_score_fn(pct / 100))
        for rule, z_score_fn in TAIL_RULES.items()
        for pct in CONFIDENCE_PCTS
    ]
    scenarios = [replace(limits, safety=z) for *_, z in cases]
    min_targets = dict(zip(scenarios, find_min_loss_ratio_targets(book, scenarios)))
    feasible_scenarios = [
        s
        for s, (target, _) in min_targets.items()
        if target is not None and target <= s.max_loss_ratio
    ]
    solutions = dict(zip(feasible_scenarios, optimise(book, feasible_scenarios)))

    def get_scenario_results(scenario: Limits) -> tuple:
        target, converged = min_targets[scenario]
        solution = solutions.get(scenario, Solution(scenario, converged))
        metrics = (
            solution.profit,
            solution.loss_ratio,
            solution.lr_sd,
            solution.retention,
        )
        return target, solution.attainable, *metrics, converged and solution.converged

    rows = [
        (*case, mean, variance, *get_scenario_results(scenario))
        for case, scenario in zip(cases, scenarios)
    ]
    run = Run.start(spark, "claims_volatility_pricing", out_dir)
    return run.publish(
        "claims_volatility_pricing", create_local_df(spark, rows, _SCHEMA)
    ).drop("converged")
