"""Hierarchical Poisson models of district claim rates and their diagnostics."""

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from ratecraft.functions.columns import clip
from ratecraft.operators.guards import GateFailed
from ratecraft.operators.hierarchical import PooledModel
from ratecraft.operators.nested import fit_nested
from ratecraft.operators.posterior import central_bounds
from ratecraft.plans.credibility.classical import (
    DISTRICT,
    credible_frequency,
    aggregate_district_years,
)
from ratecraft.plans.inputs import load_exposed_policies, sector_totals
from ratecraft.session import materialise, create_local_df, spread
from ratecraft.sources.factor_csv import as_csv
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import read_table

THIN_EXPOSURE = 100


def _aggregate_by_district(by_sector: DataFrame, sectors: DataFrame) -> DataFrame:
    agg_exprs = F.sum("claims").alias("claims"), F.sum("exposure").alias("exposure")
    districts = (
        by_sector.join(sectors, "postcode_sector")
        .groupBy(DISTRICT, "postcode_area")
        .agg(*agg_exprs)
    )
    # District rows are small but CPU-intensive to process, so repartition to use all cores.
    return materialise(
        districts.repartition(
            sectors.sparkSession.sparkContext.defaultParallelism, DISTRICT
        )
    )


def _district_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregate_by_district(
        sector_totals(load_exposed_policies(spark, data_dir)),
        read_table(spark, data_dir, "sectors"),
    )


def credibility_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None
) -> DataFrame:
    """Publish partially pooled district claim rates with 90% credible intervals, as a table and as CSV.

    ``shrinkage`` ranges from 0 (the district's observed rate) to 1 (the grand rate).
    Nothing is written unless the fit converged.
    """
    sectors = read_table(spark, data_dir, "sectors")
    by_sector = materialise(sector_totals(load_exposed_policies(spark, data_dir)))
    districts = _aggregate_by_district(by_sector, sectors)
    model = PooledModel.fit(districts)
    if not model.posterior.converged:
        raise GateFailed("The hierarchical model did not converge")

    grand_rate = math.exp(model.posterior.mean("alpha"))
    observed_rate = col("claims") / col("exposure")
    posterior_rate = col("posterior_rate")
    deviation = F.abs(observed_rate - grand_rate)
    estimates = model.with_rates(districts).select(
        DISTRICT,
        "claims",
        "exposure",
        observed_rate.alias("observed_rate"),
        posterior_rate,
        lit(grand_rate).alias("grand_rate"),
        *("posterior_sd", "lower_90", "upper_90"),
        (posterior_rate / grand_rate).alias("relativity"),
        when(
            deviation > 1e-6,
            clip(1 - F.abs(posterior_rate - grand_rate) / deviation, 0.0, 1.0),
        )
        .otherwise(1.0)
        .alias("shrinkage"),
    )
    run = Run.start(spark, "credibility_release", out_dir, run_date)
    estimates = run.publish(
        "district_estimates", estimates, model_name="hierarchical_poisson"
    )
    run.export("district_estimates_csv", as_csv(estimates))
    unmatched_sectors = run.publish(
        "unknown_sectors", by_sector.join(sectors, "postcode_sector", "left_anti")
    )
    run.record(
        "fit",
        sigma=model.posterior.mean("sigma"),
        grand_rate=grand_rate,
        n_districts=districts.count(),
        n_policies_without_sector=unmatched_sectors.agg(F.sum("n_policies")).first()[0]
        or 0,
    )
    return estimates


def credibility_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Bühlmann-Straub and hierarchical rates by district to show where the simpler method is sufficient."""
    policies = load_exposed_policies(spark, data_dir)
    sectors = read_table(spark, data_dir, "sectors")
    districts = _aggregate_by_district(sector_totals(policies), sectors)
    estimate = col("estimate")
    classical = credible_frequency(aggregate_district_years(policies, sectors)).select(
        DISTRICT, "credibility", estimate
    )
    pooled = PooledModel.fit(districts).with_rates(districts)
    return pooled.join(classical, DISTRICT).select(
        *(DISTRICT, "claims", "exposure", "credibility"),
        estimate.alias("classical_rate"),
        "posterior_rate",
        (100 * (estimate / col("posterior_rate") - 1)).alias("pct_difference"),
        estimate.between(col("lower_90"), col("upper_90")).alias("within_bounds"),
    )


def nested_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate district claim rates with partial pooling within postcode areas and then across the portfolio."""
    fit = fit_nested(_district_experience(spark, data_dir), DISTRICT, "postcode_area")
    Run.start(spark, "nested_rates", out_dir).record(
        "fit", converged=fit.converged, refinements=fit.refinements
    )
    lower, upper = central_bounds("components", 0.9)
    return fit.groups.select(
        DISTRICT,
        "postcode_area",
        "claims",
        "exposure",
        exp("mean").alias("posterior_rate"),
        exp(lower).alias("lower_90"),
        exp(upper).alias("upper_90"),
        exp("parent_mean").alias("area_rate"),
        lit(fit.parent_sigma).alias("sigma_area"),
        lit(fit.group_sigma).alias("sigma_district"),
    )


def predictive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run posterior predictive checks on total claims, variance-to-mean ratio and low-exposure district coverage."""
    districts = _district_experience(spark, data_dir)
    is_low_exposure = F.round("exposure", 9) < THIN_EXPOSURE
    n_districts, total_claims, observed_vmr, n_low_exposure = districts.agg(
        count("*"),
        F.sum("claims"),
        try_divide(var_pop("claims"), avg("claims")),
        count_if(is_low_exposure),
    ).first()
    sim_totals, sim_sum_squares, n_covered = PooledModel.fit(districts).replicate(
        districts, DISTRICT, is_low_exposure
    )
    p_total = float(np.mean(sim_totals >= total_claims)) if n_districts else None
    p_vmr = (
        float(
            np.mean(
                sim_sum_squares / np.maximum(sim_totals, 1) - sim_totals / n_districts
                >= observed_vmr - 1e-9
            )
        )
        if total_claims
        else None
    )
    row = (
        n_districts,
        total_claims or 0,
        observed_vmr,
        p_total,
        p_vmr,
        n_low_exposure,
        n_covered / n_low_exposure if n_low_exposure else None,
    )
    schema = """n_districts bigint, total_claims bigint, observed_vmr double, p_total double, p_vmr double,
        n_thin bigint, thin_coverage double"""
    return create_local_df(spark, [row], schema)


def compare_count_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Poisson and negative binomial models of district claim counts by leave-one-out ELPD.

    A difference within two standard errors is reported as a tie.
    """
    districts = _district_experience(spark, data_dir)
    log_probs = spread(districts).select(
        PooledModel.fit(districts).held_out_log_probability().alias("poisson"),
        PooledModel.fit(districts, negative_binomial=True)
        .held_out_log_probability()
        .alias("negbin"),
    )
    elpd_diff = F.sum(col("poisson") - col("negbin"))
    diff_se = sqrt(count("*") * var_pop(col("poisson") - col("negbin")))
    return log_probs.agg(
        count("*").alias("n_districts"),
        F.sum("poisson").alias("poisson_elpd"),
        F.sum("negbin").alias("negbin_elpd"),
        elpd_diff.alias("elpd_diff"),
        diff_se.alias("diff_se"),
        when(elpd_diff > 2 * diff_se, "poisson")
        .when(elpd_diff < -2 * diff_se, "negbin")
        .otherwise("tie")
        .alias("winner"),
    )
