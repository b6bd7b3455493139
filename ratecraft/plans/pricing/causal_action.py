"""Reprice the book using the price elasticity estimated from historical renewals."""

from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, least, lit, struct, when
from pyspark.sql.types import StructType

from ratecraft.operators import causal
from ratecraft.operators.demand import DEMAND_MODELS
from ratecraft.operators.guards import require_all
from ratecraft.operators.pricing import Limits, optimise, portfolio_results
from ratecraft.operators.renewals import with_enbp_audit
from ratecraft.plans.pricing.book import is_priceable
from ratecraft.plans.renewals.elasticity import Study, effect_with_bounds
from ratecraft.session import materialise, create_local_df
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs, read_table

_PRICES_SCHEMA = """policy_id string, elasticity_used double, min_price double, max_price double, assumed_premium double,
    feasible boolean, new_premium double, expected_demand double, profit_gain double"""


def causal_rate_action(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Price renewals with the estimated elasticity, and report the profit gain over using the assumed elasticity.

    Returns an empty DataFrame unless historical prices varied enough to give a negative estimate. Prices are published
    only if the optimiser converged to a feasible solution. The audit evaluates both sets of prices under the estimate.
    """
    inputs = fingerprint_inputs(spark, data_dir, "renewal_offers", "pricing_book")
    run = Run.start(
        spark, "causal_rate_action", out_dir, run_date, inputs=inputs, limits=limits
    )
    elasticity = _renewal_elasticity(run, Study.of(spark, data_dir))
    if elasticity is None:
        return create_local_df(spark, [], _PRICES_SCHEMA)

    book = read_table(spark, data_dir, "pricing_book")
    run.publish("unpriced_policies", book.filter(~is_priceable()))
    elasticity_used = when(col("renewal_flag"), elasticity).otherwise(col("elasticity"))
    book = book.filter(is_priceable()).withColumn("elasticity_used", elasticity_used)
    assumed_solution, estimated_solution = optimise(
        book, [limits, replace(limits, elasticity="elasticity_used")]
    )
    priced = materialise(
        estimated_solution.apply(
            book.withColumn("assumed_premium", assumed_solution.price())
        )
    )

    demand = DEMAND_MODELS[limits.demand_model].column
    cost = col("expected_loss_cost")
    assumed_price = col("assumed_premium")
    new_price = col("new_premium")
    floor, ceiling = map(expr, limits.price_bounds())
    result_columns = {
        "min_price": least(floor, ceiling),
        "max_price": ceiling,
        "feasible": lit(estimated_solution.attainable).cast("boolean"),
        "profit_gain": (new_price - cost) * demand(new_price)
        - (assumed_price - cost) * demand(assumed_price),
    }
    prices = priced.withColumns(result_columns).select(
        *StructType.fromDDL(_PRICES_SCHEMA).names
    )
    if estimated_solution.feasible and estimated_solution.converged:
        renewals = with_enbp_audit(
            priced.filter("renewal_flag").select(new_price, "enbp"), "new_premium"
        )
        require_all(
            renewals,
            col("compliant"),
            "a price within the equivalent new business price",
        )
        prices = run.publish("policy_prices", prices, estimate_run_id=run.run_id)

    totals = priced.agg(
        *(
            struct(*portfolio_results(price, demand(price)))
            for price in (assumed_price, new_price)
        )
    ).first()
    audit = {
        name: {"feasible": solution.attainable, "converged": solution.converged}
        | metrics.asDict()
        for name, solution, metrics in zip(
            ("assumed_prices", "new_prices"),
            (assumed_solution, estimated_solution),
            totals,
        )
    }
    run.record(
        f"pricing_audit/{run.run_id}",
        elasticity=elasticity,
        limits=asdict(limits),
        **audit,
    )
    return prices


def _renewal_elasticity(run: Run, study: Study) -> float | None:
    """Return the price ATE divided by the renewal rate, or None. Record the estimate or the reason it is unusable."""
    fit = study.cross_fit()
    record_name = f"estimates/{run.run_id}"
    summary = {
        "n_rows": fit.n_rows,
        "confounders": study.design.features,
        "r_squared": fit.r_squared,
    }
    if fit.r_squared is None or fit.r_squared > causal.MAX_R_SQUARED:
        run.record(
            record_name,
            stopped="price changes are almost fully explained by risk",
            **summary,
        )
        return None
    (ate_estimate,) = causal.estimate_effects(
        study.rows, [(fit, causal.INTERCEPT_ONLY)]
    )
    summary |= dict(
        zip(("ate", "se", "lower_ci", "upper_ci"), effect_with_bounds(ate_estimate))
    )
    renewal_rate = study.offers.agg(avg("renewed")).first()[0]
    # If the renewal rate is 0 or 1, any estimate is floating-point noise.
    is_valid = 0 < renewal_rate < 1 and summary["ate"] < 0
    run.record(
        record_name,
        stopped=None if is_valid else "higher prices are not seen to lose renewals",
        **summary,
    )
    return summary["ate"] / renewal_rate if is_valid else None
