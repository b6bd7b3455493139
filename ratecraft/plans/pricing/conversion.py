"""Model new business quote conversion from price and market position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, log, try_divide

from ratecraft.functions.columns import all_finite_positive, all_not_null
from ratecraft.operators.experience import totals_by_level
from ratecraft.operators.families import Response
from ratecraft.operators.glm import fit_glm
from ratecraft.session import materialise
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import read_table

FACTORS = ("vehicle_band", "region_code", "channel")
CUSTOMER_NUMBERS = ("driver_age", "ncd_years")


def conversion_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a logistic conversion model, and return its coefficients with quote and purchase counts.

    The price features are the loading on technical premium, the ratio to market price, and the rank among competitors.
    Records the excluded quote count and convergence, and writes the conversion probability of every quote used.
    """
    run = Run.start(spark, "conversion_model", out_dir)
    price_features = {
        "log_loading": log(try_divide("offer_price", "tech_prem")),
        "log_market_ratio": log(try_divide("offer_price", "market_premium")),
        "log_rank": log("market_rank"),
    }
    has_valid_prices = all_finite_positive(
        "offer_price", "tech_prem", "market_premium", "market_rank"
    )
    is_valid = (
        col("bought").isin(0, 1)
        & has_valid_prices
        & all_not_null(*FACTORS, *CUSTOMER_NUMBERS)
    )
    distinct_quotes = materialise(
        read_table(spark, data_dir, "new_business_quotes").drop("quote_date").distinct()
    )
    quotes = distinct_quotes.filter(is_valid).withColumns(price_features)
    model = fit_glm(
        quotes,
        Response.probability("bought"),
        FACTORS,
        [*price_features, *CUSTOMER_NUMBERS],
    )
    n_distinct, n_bought = distinct_quotes.agg(
        count("*"), count_if(is_valid & (col("bought") == 1))
    ).first()
    run.record("fit", quotes_left_out=n_distinct - model.n_rows, **model.summary())
    run.publish(
        "conversion_chances",
        quotes.select("quote_id", "bought", model.predict().alias("conversion_prob")),
    )

    counts = totals_by_level(
        quotes, FACTORS, count("*").alias("n_quotes"), F.sum("bought").alias("n_bought")
    )
    return (
        counts.join(
            model.coefficient_table(spark), ["feature", "factor_level"], "right"
        )
        .fillna({"n_quotes": model.n_rows, "n_bought": n_bought})
        .withColumn("odds_ratio", exp("coefficient"))
    )
