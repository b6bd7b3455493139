"""Identify priceable policies and simulate uniform price changes across the book."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from ratecraft.functions.columns import explode_alternatives, all_finite_positive
from ratecraft.operators.demand import DEMAND_MODELS, LogLinearDemand
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.pricing import portfolio_results
from ratecraft.session import materialise, spread
from ratecraft.sources.tables import read_table


def _is_price_sensitive() -> Column:
    return all_finite_positive("technical_price", "expected_loss_cost", "p_demand") & (
        col("elasticity") < 0
    )


def is_priceable() -> Column:
    """Return a predicate that is true when all of a row's required pricing inputs are valid. Never null."""
    has_valid_ceiling = ~col("renewal_flag") | all_finite_positive("enbp")
    return coalesce(
        _is_price_sensitive()
        & all_finite_positive("current_premium")
        & has_valid_ceiling,
        lit(False),
    )


def demand_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit, premium, loss ratio and retention at 80% to 120% of technical price for both demand models."""
    book = read_table(spark, data_dir, "pricing_book").filter(
        _is_price_sensitive() & (col("p_demand") < 1)
    )
    price = col("technical_price") * (col("price_pct") / 100)
    demand_by_model = explode_alternatives(
        {"demand_model": name, "demand": model.column(price)}
        for name, model in DEMAND_MODELS.items()
    )
    return (
        book.withColumn("price_pct", explode(sequence(lit(80), lit(120), lit(5))))
        .select("*", demand_by_model)
        .groupBy("demand_model", "price_pct")
        .agg(*portfolio_results(price, col("demand")))
    )


def factor_rate_action(
    spark: SparkSession,
    data_dir: str,
    *,
    n_factors: int = 5,
    max_loss_ratio: float = 0.72,
    min_volume: float = 0.97
) -> DataFrame:
    """Grid search uniform rating factor adjustments from -10% to +15%, and flag the smallest feasible change."""
    book = read_table(spark, data_dir, "pricing_book").filter(is_priceable())
    current_premium = col("current_premium")
    baseline_gwp = book.agg(
        F.sum(current_premium * LogLinearDemand.column(current_premium))
    ).first()[0]
    multiplier = col("factor_permille") / 1000
    price = least(
        current_premium * multiplier**n_factors, when(col("renewal_flag"), col("enbp"))
    )
    candidates = (
        spread(book)
        .withColumn("factor_permille", explode(sequence(lit(900), lit(1150))))
        .withColumn("price", price)
        .withColumn("demand", LogLinearDemand.column(col("price")))
        .groupBy("factor_permille")
        .agg(*portfolio_results(col("price"), col("demand")))
    )
    volume_ratio = col("gwp") / baseline_gwp
    candidates = materialise(
        candidates.select(
            "factor_permille",
            "loss_ratio",
            volume_ratio.alias("volume_ratio"),
            (n_factors * (multiplier - 1) ** 2).alias("dislocation"),
            (
                (col("loss_ratio") <= max_loss_ratio) & (volume_ratio >= min_volume)
            ).alias("feasible"),
        )
    )
    smallest_adjustment = min_by(
        "factor_permille",
        struct(F.abs(col("factor_permille") - 1000), "factor_permille"),
    )
    joined = lookup_join(
        candidates,
        candidates.filter("feasible").agg(smallest_adjustment.alias("chosen")),
        (),
    )
    return joined.withColumn("chosen", col("factor_permille").eqNullSafe(col("chosen")))
