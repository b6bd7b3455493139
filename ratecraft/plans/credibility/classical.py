"""Bühlmann-Straub credibility for postcode districts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, try_divide, when

from ratecraft.functions.columns import band, explode_alternatives, weighted_mean
from ratecraft.operators.credibility import (
    credibility_weighted_means,
    estimate_accuracy,
    on_log_scale,
)
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import top
from ratecraft.plans.inputs import (
    load_exposed_policies,
    load_frequency_predictions,
    latest_year,
)
from ratecraft.session import materialise, union_all
from ratecraft.sources.tables import read_table

DISTRICT = "postcode_district"
MIN_CELL_EXPOSURE = 0.5


def aggregate_district_years(
    policies: DataFrame, sectors: DataFrame, **extra_sums: str
) -> DataFrame:
    """Sum exposure, claims and extra columns by district and accident year, dropping cells with negligible exposure."""
    sum_cols = {"exposure": "exposure_years", "claims": "claim_count"} | extra_sums
    # Pre-aggregate by sector so that large sectors do not skew the join.
    by_sector = policies.groupBy("postcode_sector", "accident_year").agg(
        *(F.sum(source).alias(name) for name, source in sum_cols.items())
    )
    with_district = by_sector.join(sectors, "postcode_sector")
    cells = with_district.groupBy(DISTRICT, "accident_year").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return cells.filter(F.round("exposure", 9) > MIN_CELL_EXPOSURE)


def _load_district_years(
    spark: SparkSession, data_dir: str, **extra_sums: str
) -> DataFrame:
    return aggregate_district_years(
        load_exposed_policies(spark, data_dir),
        read_table(spark, data_dir, "sectors"),
        **extra_sums,
    )


def credible_frequency(cells: DataFrame, **extra_measures: Column) -> DataFrame:
    """Estimate credibility-weighted claim frequency and any ``extra_measures`` for each district.

    ``cells`` is the output of ``aggregate_district_years``.
    """
    rates = credibility_weighted_means(
        cells,
        DISTRICT,
        col("claims") / col("exposure"),
        col("exposure"),
        **extra_measures,
    )
    return rates.withColumnsRenamed({"weight": "exposure", "n_periods": "n_years"})


def buhlmann_straub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each district's claim frequency with the portfolio's, on both linear and log scales."""
    rate = col("claims") / col("exposure")
    rates = credible_frequency(
        _load_district_years(spark, data_dir), log_estimate=on_log_scale(rate)
    )
    return rates.drop("raw_between_variance").withColumn(
        "log_estimate", exp("log_estimate")
    )


def residual_credibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district multipliers for the production models from credibility-weighted actual/expected ratios."""
    sectors = read_table(spark, data_dir, "sectors")
    cells = aggregate_district_years(
        load_frequency_predictions(spark, data_dir), sectors, expected="expected_claims"
    )
    return credibility_weighted_means(
        cells, DISTRICT, col("claims") / col("expected"), col("exposure")
    ).select(
        DISTRICT,
        col("weight").alias("exposure"),
        col("observed").alias("observed_ratio"),
        "credibility",
        col("estimate").alias("adjustment"),
    )


def credibility_pure_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district pure premiums as the product of credibility-weighted frequency and severity.

    Also reports each component's percentage change from its observed value.
    """
    cells = materialise(_load_district_years(spark, data_dir, incurred="incurred"))
    severity_cells = cells.filter((col("claims") > 0) & (col("incurred") > 0))
    components = {
        "freq": credible_frequency(cells),
        "sev": credibility_weighted_means(
            severity_cells, DISTRICT, col("incurred") / col("claims"), col("claims")
        ),
    }
    frequency, severity = (
        rates.select(
            DISTRICT,
            col("observed").alias(f"observed_{name}"),
            col("estimate").alias(f"credible_{name}"),
        )
        for name, rates in components.items()
    )
    prefixes = ("observed", "credible")
    return frequency.join(severity, DISTRICT).select(
        DISTRICT,
        *(f"{prefix}_{name}" for prefix in prefixes for name in components),
        *(
            (col(f"{prefix}_freq") * col(f"{prefix}_sev")).alias(f"{prefix}_premium")
            for prefix in prefixes
        ),
        *(
            (100 * (col(f"credible_{name}") / col(f"observed_{name}") - 1)).alias(
                f"{name}_effect_pct"
            )
            for name in components
        ),
    )


def band_deviation(
    spark: SparkSession, data_dir: str, *, limit: float = 1.15
) -> DataFrame:
    """Flag districts whose credibility-weighted frequency is more than a factor of ``limit`` from their band mean."""
    bands = (
        read_table(spark, data_dir, "sectors")
        .groupBy(DISTRICT)
        .agg(F.min("area_band").alias("area_band"))
    )
    rates = credible_frequency(_load_district_years(spark, data_dir)).join(
        bands.fillna("Unknown"), DISTRICT
    )
    districts = materialise(rates.select(DISTRICT, "area_band", "exposure", "estimate"))
    band_means = districts.groupBy("area_band").agg(
        weighted_mean("estimate", "exposure").alias("band_mean")
    )
    ratio = try_divide("estimate", "band_mean")
    flag = when(ratio > limit, "HIGH").when(ratio < 1 / limit, "LOW").otherwise("OK")
    return lookup_join(districts, band_means, ["area_band"]).withColumns(
        {"ratio": ratio, "flag": flag}
    )


def top_districts(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """Return four district rankings: highest frequency, lowest frequency, lowest exposure and largest shrinkage."""
    rates = credible_frequency(_load_district_years(spark, data_dir)).select(
        DISTRICT, "exposure", "observed", "estimate"
    )
    sort_keys = {
        "highest": -col("estimate"),
        "lowest": col("estimate"),
        "thinnest": col("exposure"),
        "most_shrunk": -F.abs(col("estimate") - col("observed")),
    }
    return union_all(
        top(rates, [F.round(sort_key, 9), col(DISTRICT)], size, "list_rank").select(
            lit(name).alias("list_name"), "list_rank", *rates.columns
        )
        for name, sort_key in sort_keys.items()
    )


def credibility_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest raw, portfolio and credibility rates from earlier years against the latest year, by exposure tier."""
    cells = materialise(_load_district_years(spark, data_dir))
    is_latest_year = col("accident_year") == latest_year(cells)
    actuals = cells.filter(is_latest_year).select(
        DISTRICT, (col("claims") / col("exposure")).alias("truth")
    )
    estimators = {
        "raw": "observed",
        "portfolio": "grand_mean",
        "credibility": "estimate",
    }
    joined = credible_frequency(cells.filter(~is_latest_year)).join(actuals, DISTRICT)
    unpivoted = joined.select(
        band(F.round("exposure", 9), [50, 200, 1000], [1, 2, 3, 4]).alias("tier"),
        "truth",
        explode_alternatives(
            {"estimator": name, "rate": col(source)}
            for name, source in estimators.items()
        ),
    )
    return estimate_accuracy(
        unpivoted, "rate", "truth", ["estimator", "tier"]
    ).withColumnRenamed("n_rows", "n_districts")
