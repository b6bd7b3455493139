"""Postcode sectors as a factor in the frequency GLM."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit

from ratecraft.functions.columns import explode_alternatives
from ratecraft.operators.design import CONTINUOUS, INTERCEPT, Design
from ratecraft.operators.families import Response
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.penalised import LevelledCells, PenalisedGlm, best_penalty
from ratecraft.operators.tariffs import LEVEL
from ratecraft.plans.inputs import latest_year
from ratecraft.plans.linear.models import BASES, FREQUENCY_FACTORS, NUMBERS, rateable
from ratecraft.plans.territory.maps import SECTOR
from ratecraft.session import materialise, create_local_df
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs, read_table

_TRIALS_SCHEMA = "penalty double, held_out_deviance double, effective_sectors double, converged boolean"


def sector_glm_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    penalties: Sequence[float] = (1, 10, 100, 1000),
) -> DataFrame:
    """Fit all postcode sectors jointly with the rating factors and publish the factor table.

    The joint fit controls for each sector's mix of drivers and vehicles. Sector coefficients are shrunk towards 0
    with a strength equivalent to ``penalty`` claims at the portfolio rate. The penalty is selected by training on
    earlier years and validating on the latest accident year. Sectors without policies have relativity 1.

    The run writes each penalty's held-out deviance and records convergence and the excluded row count. The table is
    always returned, but replaces the published one only if the fit converged.
    """
    input_fingerprint = fingerprint_inputs(spark, data_dir, "motor_policies", "sectors")
    penalties = [*map(float, penalties)]
    run = Run.start(
        spark,
        "sector_glm_release",
        out_dir,
        run_date,
        inputs=input_fingerprint,
        penalties=penalties,
    )
    policies = read_table(spark, data_dir, "motor_policies")
    sectors = read_table(spark, data_dir, "sectors").select(SECTOR)
    valid_policies = lookup_join(rateable(policies), sectors, [SECTOR], "semi")
    is_latest = col("accident_year") == latest_year(valid_policies)
    model_data = LevelledCells.of(
        valid_policies,
        Response.frequency(),
        SECTOR,
        FREQUENCY_FACTORS,
        NUMBERS,
        held_out=is_latest,
    )

    train_cells = model_data.cells.filter("not held_out")
    trials = model_data.validate(
        Design.learn(train_cells, FREQUENCY_FACTORS, NUMBERS, BASES), penalties
    )
    penalty = (
        max(penalties)
        if train_cells.filter("total > 0").isEmpty()
        else best_penalty(trials)
    )
    trial_rows = [
        (fit.penalty, fit.held_out_deviance, fit.effective_levels, fit.shared.converged)
        for fit in trials
    ]
    run.publish(
        "penalty_trials",
        create_local_df(spark, trial_rows, _TRIALS_SCHEMA),
        chosen_penalty=penalty,
    )

    model = model_data.fit(
        Design.learn(model_data.cells, FREQUENCY_FACTORS, NUMBERS, BASES), penalty
    )
    run.record(
        "fit", rows_left_out=policies.count() - model.shared.n_rows, **model.summary()
    )
    factors = _build_factor_table(
        materialise(model_data.fitted(model)), model, sectors
    ).withColumn("penalty", lit(penalty))
    if not model.shared.converged:
        return factors
    return run.publish(
        "factor_table",
        factors,
        model_name="sector_frequency",
        run_id=run.run_id,
        data_version=input_fingerprint,
    )


def _build_factor_table(
    cells: DataFrame, model: PenalisedGlm, sectors: DataFrame
) -> DataFrame:
    """Return exposure, claims, fitted claims and relativity for every shared term, base level and sector."""
    agg_exprs = (
        expr("sum(weight) exposure"),
        expr("bigint(sum(total)) claims"),
        expr("sum(fitted) fitted_claims"),
    )
    terms = [
        INTERCEPT,
        *((name, CONTINUOUS) for name in NUMBERS),
        *((name, col(name)) for name in FREQUENCY_FACTORS),
    ]
    term_totals = (
        cells.select(
            "*", explode_alternatives(dict(zip(LEVEL, term)) for term in terms)
        )
        .groupBy(*LEVEL)
        .agg(*agg_exprs)
    )
    shared_factors = (
        model.shared.coefficient_table(cells.sparkSession)
        .drop("se")
        .join(term_totals, list(LEVEL), "left")
    )

    sector_totals = cells.groupBy(SECTOR).agg(
        F.max("coefficient").alias("coefficient"), *agg_exprs
    )
    sector_factors = sectors.join(sector_totals, SECTOR, "left").fillna(
        0.0, "coefficient"
    )
    factors = shared_factors.unionByName(
        sector_factors.withColumnRenamed(SECTOR, "factor_level").withColumn(
            "feature", lit(SECTOR)
        )
    )
    volume_cols = ["exposure", "claims", "fitted_claims"]
    return factors.fillna(0, volume_cols).select(
        *LEVEL, *volume_cols, exp("coefficient").alias("relativity")
    )
