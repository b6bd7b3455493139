"""Goodness-of-fit diagnostics and factor significance tests for the frequency GLM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when

from ratecraft.functions.deviance import deviance_residual
from ratecraft.functions.distributions import chi_square_tail, normal_quantile
from ratecraft.operators.design import Design
from ratecraft.operators.experience import totals_by_level, with_ae_ratio
from ratecraft.operators.families import Response
from ratecraft.operators.features import fill_with_mean
from ratecraft.operators.glm import fit_glms, build_rating_cells
from ratecraft.operators.ordering import quantile_curve, running_totals
from ratecraft.plans.inputs import load_exposed_policies, in_rated_area, labelled_bands
from ratecraft.plans.linear.models import BASES, fit_frequency, rateable
from ratecraft.session import create_local_df, union_all
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import read_table

OVERDISPERSION_THRESHOLD = 1.3
OUTLIER_THRESHOLD = 2


def glm_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the frequency model for overdispersion, and compute the quasi-Poisson standard error multiplier."""
    model = fit_frequency(rateable(read_table(spark, data_dir, "motor_policies")))
    fit_stats = create_local_df(
        spark,
        [
            (
                model.n_rows,
                model.n_parameters,
                model.deviance,
                model.null_deviance,
                model.pearson_chi2,
            )
        ],
        "n_rows bigint, n_parameters int, deviance double, null_deviance double, pearson_chi2 double",
    )
    residual_dof = when(
        col("n_rows") > col("n_parameters"), col("n_rows") - col("n_parameters")
    )
    return fit_stats.withColumns(
        {
            "deviance_ratio": col("deviance") / residual_dof,
            "overdispersed": col("deviance") / residual_dof > OVERDISPERSION_THRESHOLD,
            "se_scale": sqrt(col("pearson_chi2") / residual_dof),
        }
    )


def glm_deviance_residuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each policy's deviance residual under the frequency model.

    Also writes the proportion of outliers and the points of a normal Q-Q plot.
    """
    run = Run.start(spark, "glm_deviance_residuals", out_dir)
    policies = rateable(read_table(spark, data_dir, "motor_policies"))
    is_outlier = F.abs("residual") > OUTLIER_THRESHOLD
    residuals = (
        policies.withColumn(
            "fitted_claims", fit_frequency(policies).predict() * col("exposure_years")
        )
        .withColumn("residual", deviance_residual("claim_count", "fitted_claims"))
        .select("policy_id", "fitted_claims", "residual", is_outlier.alias("outlier"))
    )
    totals = running_totals(residuals, ["residual"])
    outlier_share = totals.agg(
        F.sum(when(is_outlier, col("n")).otherwise(0)) / F.sum("n")
    ).first()[0]
    run.record("outliers", share=outlier_share, beyond=OUTLIER_THRESHOLD)
    qq_points = quantile_curve(totals, "residual", 1000)
    run.publish(
        "normal_quantile_plot",
        qq_points.withColumn("normal_quantile", normal_quantile("probability")),
    )
    return residuals


def nested_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run likelihood ratio tests for adding vehicle group, then convictions, to a model of area and no-claims years."""
    factors = ["area_band", "ncd_years"]
    added_features = ["vehicle_group", "convicted"]
    response = Response.frequency()
    cells = build_rating_cells(
        rateable(read_table(spark, data_dir, "motor_policies")),
        response,
        factors,
        added_features,
    )
    levels = Design.learn(cells, factors, bases=BASES).levels
    models = fit_glms(
        cells,
        response.family,
        [Design(levels, added_features[:n]) for n in range(len(added_features) + 1)],
    )
    deviance_drops = [
        None,
        *(
            max(0.0, reduced.deviance - full.deviance)
            for reduced, full in zip(models, models[1:])
        ),
    ]
    rows = [
        (n + 1, m.n_parameters, m.deviance, m.aic, m.bic, deviance_drops[n])
        for n, m in enumerate(models)
    ]
    schema = "model_no int, n_parameters int, deviance double, aic double, bic double, deviance_drop double"
    return create_local_df(spark, rows, schema).withColumn(
        "p_value", chi_square_tail("deviance_drop", lit(1))
    )


def glm_actual_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency model's A/E by level, with exact 95% confidence intervals, for omitted or linear features.

    Fitted categorical factors balance by construction. A level flagged as ``misfit`` suggests a missing term.
    """
    policies = rateable(read_table(spark, data_dir, "motor_policies"))
    expected = fit_frequency(policies).predict() * col("exposure_years")
    features = [
        "age_band",
        "vehicle_band",
        "mileage_band",
        "region_code",
        "accident_year",
    ]
    banded = policies.withColumn("expected", expected).withColumns(labelled_bands())
    totals = totals_by_level(
        banded,
        features,
        F.sum("claim_count").alias("actual"),
        F.sum("expected").alias("expected"),
    )
    return with_ae_ratio(totals).withColumn(
        "misfit", (col("ci_lower") > 1) | (col("ci_upper") < 1)
    )


def missing_value_strategies(
    spark: SparkSession, data_dir: str, *, feature: str = "vehicle_group"
) -> DataFrame:
    """Compare frequency factor tables under three missing-value strategies for a numeric feature.

    The strategies are dropping the row, mean imputation, and mean imputation with a missing indicator.
    """
    factors = ["area_band", "ncd_years"]
    indicator = f"{feature}_missing"
    response = Response.frequency()
    policies = load_exposed_policies(spark, data_dir).filter(
        in_rated_area() & col("ncd_years").between(0, 5)
    )
    imputed = fill_with_mean(policies, [feature]).dropna(subset=feature)
    cells = build_rating_cells(imputed, response, factors, [feature, indicator])
    levels = Design.learn(cells, factors, bases=BASES).levels
    base_design = Design(levels, [feature])
    indicator_design = Design(levels, [feature, indicator])
    models = fit_glms(cells.filter(~col(indicator)), response.family, [base_design])
    models += fit_glms(cells, response.family, [base_design, indicator_design])
    return union_all(
        model.factor_table(spark).select(
            lit(name).alias("strategy"),
            lit(model.n_rows).cast("long").alias("n_rows"),
            "*",
        )
        for name, model in zip(["drop", "mean", "mean_with_indicator"], models)
    )
