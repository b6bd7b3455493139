"""Descriptive analysis of renewal offers and their outcomes, without causal adjustment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, exp

from ratecraft.functions.columns import (
    explode_alternatives,
    all_finite_positive,
    all_not_null,
)
from ratecraft.operators.families import Response
from ratecraft.operators.glm import fit_glm
from ratecraft.operators.ordering import sums_by_quantile_bin
from ratecraft.operators.renewals import with_enbp_audit
from ratecraft.operators.tariffs import price_changes
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs, read_table

CATEGORICAL_CONFOUNDERS = ("vehicle_band", "region_code", "channel")
NUMERIC_CONFOUNDERS = ("driver_age", "ncd_years")


def deduplicate_offers(offers: DataFrame, *columns: str) -> DataFrame:
    """Select ``offer_id`` and the given columns, then deduplicate. Rows sharing an ID are assumed identical."""
    return offers.select("offer_id", *columns).distinct()


def get_complete_offers(offers: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated offers whose outcome, price change and confounders are all non-null."""
    required_columns = (
        "renewed",
        "log_price_change",
        *CATEGORICAL_CONFOUNDERS,
        *NUMERIC_CONFOUNDERS,
    )
    return deduplicate_offers(
        offers.filter(all_not_null(*required_columns)),
        *required_columns,
        *extra_columns,
    )


def rate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of renewal price changes, by channel and overall."""
    price_columns = ["last_premium", "offer_price"]
    offers = deduplicate_offers(
        read_table(spark, data_dir, "renewal_offers").filter(
            all_finite_positive(*price_columns)
        ),
        "channel",
        *price_columns,
    )
    grouping_sets = [
        {"is_total": False, "channel": col("channel")},
        {"is_total": True, "channel": None},
    ]
    changes = price_changes(
        offers.select(*price_columns, explode_alternatives(grouping_sets)),
        *map(col, price_columns),
        ["is_total", "channel"],
    )
    return changes.select(
        "is_total",
        "channel",
        col("n_policies").alias("n_offers"),
        col("mean_change").alias("mean_change_pct"),
        ((col("new_premium") - col("old_premium")) / col("n_policies")).alias(
            "mean_change_amount"
        ),
        *("p10", "p50", "p90", "n_above_10", "n_above_20"),
    )


def enbp_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    model_version: str = "current",
) -> DataFrame:
    """Check every offer against its equivalent new business price, write the compliance log, and count breaches."""
    inputs = fingerprint_inputs(spark, data_dir, "renewal_offers")
    run = Run.start(
        spark,
        "enbp_audit",
        out_dir,
        run_date,
        inputs=inputs,
        model_version=model_version,
    )
    offers = deduplicate_offers(
        read_table(spark, data_dir, "renewal_offers"), "offer_price", "enbp"
    )
    audited = run.log(
        "compliance_log",
        with_enbp_audit(offers, "offer_price"),
        model_version=model_version,
    )
    counts = audited.agg(
        count_if(~col("compliant")).alias("n_breaches"),
        count_if("at_ceiling").alias("n_at_ceiling"),
        count_if(col("compliant").isNull()).alias("n_unchecked"),
    )
    run.record("compliance_summary", **counts.first().asDict())
    return audited


def renewal_by_price_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unadjusted renewal rate for each decile of price change."""
    columns = ["renewed", "log_price_change"]
    offers = deduplicate_offers(
        read_table(spark, data_dir, "renewal_offers").filter(all_not_null(*columns)),
        *columns,
    )
    sum_columns = {"change": col("log_price_change"), "renewals": col("renewed")}
    return sums_by_quantile_bin(offers, "log_price_change", sum_columns).select(
        col("bin_no").alias("decile"),
        col("n_rows").alias("n_offers"),
        col("lowest").alias("min_change"),
        col("highest").alias("max_change"),
        (col("change") / col("n_rows")).alias("mean_change"),
        (col("renewals") / col("n_rows")).alias("renewal_rate"),
    )


def glm_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a logistic renewal model, whose price coefficient is the naive baseline for the causal estimates."""
    offers = get_complete_offers(read_table(spark, data_dir, "renewal_offers"))
    numeric_features = ["log_price_change", *NUMERIC_CONFOUNDERS]
    model = fit_glm(
        offers,
        Response.probability("renewed"),
        CATEGORICAL_CONFOUNDERS,
        numeric_features,
    )
    Run.start(spark, "glm_retention", out_dir).record("fit", **model.summary())
    return model.coefficient_table(spark).withColumn("odds_ratio", exp("coefficient"))
