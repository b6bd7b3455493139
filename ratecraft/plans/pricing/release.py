"""Optimise, validate and publish next quarter's prices."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    try_divide,
    when,
)

from ratecraft.functions.columns import band
from ratecraft.operators.demand import DEMAND_MODELS
from ratecraft.operators.guards import require_all
from ratecraft.operators.pricing import Limits, Solution, optimise, portfolio_results
from ratecraft.operators.renewals import PENNY, with_enbp_audit
from ratecraft.operators.tariffs import price_changes
from ratecraft.plans.pricing.book import is_priceable
from ratecraft.session import materialise
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs, read_table


def rate_action_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Price policies to maximise profit subject to the loss ratio, retention, rate change and renewal constraints.

    If the constraints are infeasible, the rows contain only price bounds and no prices are written. Prices are also
    not written if the optimiser did not converge; ``feasible`` is then null unless it had found a feasible solution.
    """
    book = read_table(spark, data_dir, "pricing_book")
    (solution,) = optimise(book.filter(is_priceable()), [limits])
    inputs = fingerprint_inputs(spark, data_dir, "pricing_book")
    run = Run.start(
        spark, "rate_action_release", out_dir, run_date, inputs=inputs, limits=limits
    )
    return publish_rate_action(run, book, solution)


def publish_rate_action(run: Run, book: DataFrame, solution: Solution) -> DataFrame:
    """Validate a solution against the renewal ceiling, write its prices and audit record, and return the prices."""
    limits = solution.limits
    price = col("new_premium")
    floor, ceiling = map(expr, limits.price_bounds())
    result_columns = {
        "min_price": least(floor, ceiling),
        "max_price": ceiling,
        "bounds_conflict": floor > ceiling,
        "feasible": lit(solution.attainable).cast("boolean"),
        "new_premium": price,
        "expected_demand": col("expected_demand"),
        "rate_change_pct": 100 * (price / col("current_premium") - 1),
        "enbp_binding": when(
            price.isNotNull(),
            col("renewal_flag") & (F.abs(price - col("enbp")) <= PENNY),
        ),
    }
    priced = materialise(
        solution.apply(book.filter(is_priceable())).withColumns(result_columns)
    )
    prices = priced.select("policy_id", *result_columns)
    if solution.feasible and solution.converged:
        renewals = with_enbp_audit(
            priced.filter("renewal_flag").select("policy_id", price, "enbp"),
            "new_premium",
        )
        require_all(
            renewals,
            col("compliant"),
            "a price within the equivalent new business price",
        )
        run.publish("enbp_compliance", renewals)
        limit_metadata = {
            name: getattr(limits, name)
            for name in ("max_loss_ratio", "min_retention", "max_change")
        }
        prices = run.publish("policy_prices", prices, **limit_metadata)
        run.publish(
            "rate_changes_by_channel",
            price_changes(priced, col("current_premium"), price, ["channel"]),
        )
    run.publish("unpriced_policies", book.filter(~is_priceable()))
    current_premium = col("current_premium")
    baseline = (
        priced.agg(
            *portfolio_results(
                current_premium,
                DEMAND_MODELS[limits.demand_model].column(current_premium),
            )
        )
        .first()
        .asDict()
    )
    audit = {
        "feasible": solution.attainable,
        "binding_limits": list(solution.shadow_prices),
        "baseline": baseline,
    }
    run.record(f"pricing_audit/{run.run_id}", **audit, **asdict(solution))
    return prices


def cross_subsidy(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Summarise markup, rate change and profit share by channel and tenure at the optimised prices.

    Optimising on elasticity gives long-tenure, direct customers the highest loadings, which a fairness review
    needs to detect. Returns an empty DataFrame if the constraints are infeasible.
    """
    book = read_table(spark, data_dir, "pricing_book").filter(is_priceable())
    (solution,) = optimise(book, [limits])
    price = col("new_premium")
    is_renewal = col("renewal_flag")
    tenure_band = when(
        is_renewal, band("tenure", [3, 6], ["under 3", "3 to under 6", "6+"])
    ).otherwise("new business")
    priced = solution.apply(book).filter(lit(solution.feasible))
    return (
        priced.groupBy("channel", tenure_band.alias("tenure_band"))
        .agg(
            count("*").alias("n_policies"),
            avg(100 * (price / col("technical_price") - 1)).alias("mean_markup_pct"),
            avg(100 * (price / col("current_premium") - 1)).alias("mean_change_pct"),
            count_if(is_renewal & (F.abs(price - col("enbp")) <= PENNY)).alias(
                "n_at_enbp"
            ),
            *portfolio_results(price, col("expected_demand")),
        )
        .withColumn("profit_share", try_divide("profit", lit(solution.profit)))
    )
