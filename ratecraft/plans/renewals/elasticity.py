"""Estimate the causal effect of price on renewal and optimise renewal prices.

Riskier customers get larger increases and also shop around more, so the naive slope of renewal on price
is confounded. Effects are expressed as changes in renewal probability per unit of log price.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    log1p,
    regr_slope,
    sequence,
)

from ratecraft.functions.columns import (
    band,
    clip,
    explode_alternatives,
    all_finite_positive,
)
from ratecraft.operators import causal
from ratecraft.operators.causal_forest import CorrectedEffect, CausalForestConfig
from ratecraft.operators.crossfitting import ForestConfig
from ratecraft.operators.design import Design
from ratecraft.operators.experience import NORMAL_95
from ratecraft.operators.guards import require_all
from ratecraft.operators.ordering import top
from ratecraft.operators.renewals import with_best_renewal_price, with_enbp_audit
from ratecraft.plans.renewals.offers import (
    CATEGORICAL_CONFOUNDERS,
    NUMERIC_CONFOUNDERS,
    get_complete_offers,
)
from ratecraft.session import materialise, create_local_df
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import fingerprint_inputs, read_table

MONETARY_COLUMNS = ("offer_price", "tech_prem", "enbp")
OMITTED_CONFOUNDERS = {
    "full": (),
    "no_channel": ("channel",),
    "no_channel_ncd": ("channel", "ncd_years"),
}
_PRICES_SCHEMA = """offer_id bigint, base_prob double, cate double, optimal_price double, renewal_prob double,
    expected_profit double, enbp_headroom double"""


@dataclass(frozen=True)
class Study:
    """Offers with known outcomes, and the confounder design used to model price, renewal and the treatment effect."""

    offers: DataFrame
    design: Design

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, *extra_columns: str) -> "Study":
        """Load and materialise the offers, selecting the columns required for estimation plus ``extra_columns``."""
        age_band = band(
            "driver_age", [25, 35, 50, 65], ["17-24", "25-34", "35-49", "50-64", "65+"]
        )
        offers = get_complete_offers(
            read_table(spark, data_dir, "renewal_offers"), *extra_columns
        )
        offers = materialise(offers.withColumn("age_band", age_band))
        # Add age bands alongside numeric age and treat no-claims years as categorical to capture non-linear effects.
        factors = [*CATEGORICAL_CONFOUNDERS, "ncd_years", "age_band"]
        return cls(
            offers, Design.learn(offers, factors, ["driver_age"], base_weight=lit(1))
        )

    @property
    def confounders(self) -> Design:
        """The unbanded confounder design, for models that learn non-linear effects directly."""
        return Design(
            {name: self.design.levels[name] for name in CATEGORICAL_CONFOUNDERS},
            NUMERIC_CONFOUNDERS,
        )

    @property
    def rows(self) -> DataFrame:
        """The offers in the input format of the causal estimators."""
        return causal.prepare_experiment(
            self.offers, "log_price_change", "renewed", "offer_id", self.design
        )

    @property
    def unbanded_rows(self) -> DataFrame:
        """Like ``rows``, but built from the ``confounders`` design and retaining the offer ID and age band."""
        columns = "log_price_change", "renewed", "offer_id"
        return causal.prepare_experiment(
            self.offers, *columns, self.confounders, keep=["offer_id", "age_band"]
        )

    def cross_fit(self) -> causal.CrossFit:
        """Cross-fit out-of-fold predictions of price change and renewal from all confounders."""
        return causal.cross_fit(self.rows, [self.design])[0]

    def residuals(self, config: ForestConfig = ForestConfig()) -> DataFrame:
        """Residualise ``unbanded_rows`` using flexible adjustment and materialise the result."""
        return materialise(
            causal.residualise(self.unbanded_rows, self.confounders, "flexible", config)
        )

    def causal_forest(
        self, residuals: DataFrame, config: CausalForestConfig = CausalForestConfig()
    ) -> CorrectedEffect | None:
        """Fit a causal forest for heterogeneous price effects, or return None if there is no price variation."""
        return CorrectedEffect.fit(
            residuals, self.design, self.confounders.features, "offer_id", config
        )

    def customer_effects(
        self, flexible: bool = False
    ) -> causal.Effect | CorrectedEffect:
        """Estimate conditional price effects, additive in the confounders or, if ``flexible``, with interactions."""
        if flexible:
            return self.causal_forest(self.residuals()) or causal.NO_EFFECT
        (effect,) = causal.estimate_effects(
            self.rows, [(self.cross_fit(), self.design)]
        )
        return effect or causal.NO_EFFECT

    def priceable(
        self, effects: causal.Effect | CorrectedEffect, *extra_columns: str
    ) -> DataFrame:
        """Return offers eligible for repricing. ``base_prob`` blends each outcome with the overall renewal rate."""
        base_prob = 0.8 * col("renewed") + 0.2 * lit(
            self.offers.agg(avg("renewed")).first()[0]
        )
        offers = effects.per_row(
            self.offers.filter(all_finite_positive(*MONETARY_COLUMNS)), "cate"
        )
        return offers.select(
            "offer_id",
            *extra_columns,
            *MONETARY_COLUMNS,
            base_prob.alias("base_prob"),
            "cate",
        )


def effect_with_bounds(
    average_effect: causal.Effect | None,
) -> tuple[float | None, ...]:
    """Return the average treatment effect (ATE), its standard error and its 95% confidence bounds."""
    if average_effect is None:
        return None, None, None, None
    ate = average_effect.coefficients.item()
    std_error = math.sqrt(average_effect.covariance.item())
    return ate, std_error, ate - NORMAL_95 * std_error, ate + NORMAL_95 * std_error


def treatment_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that price changes have enough residual variance, after adjusting for risk, to estimate their effect."""
    fit = Study.of(spark, data_dir).cross_fit()
    row = (
        fit.n_rows,
        fit.treatment_variance,
        fit.residual_variance,
        fit.variation_fraction,
        fit.r_squared,
        fit.is_weak,
    )
    schema = """n_rows bigint, price_variance double, residual_variance double, variation_fraction double,
        r_squared double, weak_treatment boolean"""
    return create_local_df(spark, [row], schema)


def dml_ate(spark: SparkSession, data_dir: str, *, flexible: bool = False) -> DataFrame:
    """Estimate the ATE of price on renewal and its sensitivity to omitting confounders.

    ``flexible`` adds random forests to the adjustment, which is slower but also controls for confounder interactions.
    """
    study = Study.of(spark, data_dir)
    if flexible:
        designs = [
            study.confounders.without(*names) for names in OMITTED_CONFOUNDERS.values()
        ]
        ate_dfs = (
            causal.average_effect(
                causal.residualise(study.unbanded_rows, design, "flexible")
            )
            for design in designs
        )
        estimates = [ate_df.drop("treatment_mse").first() for ate_df in ate_dfs]
    else:
        fits = causal.cross_fit(
            study.rows,
            [study.design.without(*names) for names in OMITTED_CONFOUNDERS.values()],
        )
        effects = causal.estimate_effects(
            study.rows, [(fit, causal.INTERCEPT_ONLY) for fit in fits]
        )
        estimates = [
            (fit.n_rows, *effect_with_bounds(effect))
            for fit, effect in zip(fits, effects)
        ]
    naive_slope = study.offers.agg(regr_slope("renewed", "log_price_change")).first()[0]
    rows = [
        (name, n_rows, naive_slope, *effect)
        for name, (n_rows, *effect) in zip(OMITTED_CONFOUNDERS, estimates)
    ]
    schema = """confounder_set string, n_rows bigint, naive_slope double, ate double, se double, lower_ci double,
        upper_ci double"""
    return create_local_df(spark, rows, schema)


def dml_cate(
    spark: SparkSession, data_dir: str, *, flexible: bool = False
) -> DataFrame:
    """Estimate each customer's price effect (CATE) with a 95% confidence interval, flagging significant negatives.

    ``flexible`` adds a causal forest, which is slower but also captures feature interactions.
    """
    study = Study.of(spark, data_dir)
    effects = study.customer_effects(flexible).per_row(study.offers, "cate")
    return effects.select(
        "offer_id",
        "cate",
        "lower_ci",
        "upper_ci",
        (col("upper_ci") < 0).alias("significant"),
    )


def elasticity_surface(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    flexible: bool = False,
) -> DataFrame:
    """Publish price sensitivity by no-claims years, channel and age band, with the effect of a 10% increase.

    ``flexible`` adds a causal forest, as in ``dml_cate``.
    """
    study = Study.of(spark, data_dir)
    group_keys = ["ncd_years", "channel", "age_band"]
    renewal_rates = study.offers.groupBy(*group_keys).agg(
        avg("renewed").alias("renewal_rate")
    )
    effects = study.customer_effects(flexible).per_group(
        study.offers, group_keys, "mean_effect", "n_offers"
    )
    surface = effects.join(renewal_rates, group_keys).select(
        *group_keys,
        *("n_offers", "renewal_rate", "mean_effect", "lower_ci", "upper_ci"),
        (col("mean_effect") * math.log(1.1)).alias("effect_at_10pct"),
    )
    return Run.start(spark, "elasticity_surface", out_dir).publish(
        "elasticity_surface", surface
    )


def elasticity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean price sensitivity with a 95% confidence interval for each level of each categorical feature."""
    study = Study.of(spark, data_dir)
    levels = explode_alternatives(
        {"feature": name, "factor_level": col(name).cast("string")}
        for name in study.design.levels
    )
    segments = study.offers.select("*", levels)
    return study.customer_effects().per_group(
        segments, ["feature", "factor_level"], "mean_effect", "n_offers"
    )


def demand_curve(
    spark: SparkSession, data_dir: str, *, reach: float = 0.25, n_points: int = 50
) -> DataFrame:
    """Use the ATE to project renewal rate and profit per policy for uniform price changes of up to +/- ``reach``."""
    study = Study.of(spark, data_dir, "offer_price", "tech_prem")
    (average_effect,) = causal.estimate_effects(
        study.rows, [(study.cross_fit(), causal.INTERCEPT_ONLY)]
    )
    means = study.offers.filter(all_finite_positive("offer_price", "tech_prem")).agg(
        avg("renewed").alias("base_rate"),
        avg("offer_price").alias("price"),
        avg("tech_prem").alias("cost"),
    )
    price_change = -reach + 2 * reach * (col("point_no") - 1) / (n_points - 1)
    ate = lit(effect_with_bounds(average_effect)[0]).cast("double")
    margin = col("price") * (1 + price_change) - col("cost")
    renewal_rate = clip(col("base_rate") + ate * log1p(price_change), 0.0, 1.0)
    curve = means.withColumn(
        "point_no", explode(sequence(lit(1), lit(n_points)))
    ).select(
        "point_no",
        price_change.alias("price_change"),
        "base_rate",
        margin.alias("mean_margin"),
        ate.alias("ate"),
        renewal_rate.alias("renewal_rate"),
        (margin * renewal_rate).alias("profit_per_policy"),
    )
    ranked = top(
        curve, [-col("profit_per_policy"), col("point_no")], n_points, "is_best"
    )
    return ranked.withColumn(
        "is_best", (col("is_best") == 1) & col("profit_per_policy").isNotNull()
    )


def enbp_ceiling_binding(
    spark: SparkSession, data_dir: str, *, within: float = 1.0
) -> DataFrame:
    """Report how often the new business price cap binds on the optimal price, by no-claims years and channel."""
    study = Study.of(spark, data_dir, *MONETARY_COLUMNS)
    group_keys = ["ncd_years", "channel"]
    priced = with_best_renewal_price(
        study.priceable(study.customer_effects(), *group_keys)
    )
    return priced.groupBy(*group_keys).agg(
        count("*").alias("n_offers"),
        avg((col("enbp_headroom") < within).cast("int")).alias("share_at_ceiling"),
        avg("cate").alias("mean_effect"),
        avg("enbp_headroom").alias("mean_headroom"),
        avg("expected_profit").alias("mean_profit"),
    )


def renewal_pricing_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    objective: str = "profit",
    floor_loading: float = 1.0,
    flexible: bool = False,
) -> DataFrame:
    """Publish each customer's optimal renewal price, capped at the equivalent new business price (ENBP).

    Pricing is skipped if price variation is too weak to estimate sensitivities, and no table is
    written unless every price passes the compliance audit. ``flexible`` adds a causal forest
    to the sensitivity estimates, as in ``dml_cate``.
    """
    inputs = fingerprint_inputs(spark, data_dir, "renewal_offers")
    settings = [objective, floor_loading, flexible]
    run = Run.start(
        spark,
        "renewal_pricing_run",
        out_dir,
        run_date,
        inputs=inputs,
        settings=settings,
    )
    study = Study.of(spark, data_dir, *MONETARY_COLUMNS)
    fit = study.cross_fit()
    r_squared, ate_stats, effects = (
        _estimate_forest_effects if flexible else _estimate_additive_effects
    )(study, fit)
    if effects is None or r_squared > causal.MAX_R_SQUARED:
        run.record(
            "stopped",
            reason="price changes are almost fully explained by risk",
            r_squared=r_squared,
        )
        return create_local_df(spark, [], _PRICES_SCHEMA)

    priced = materialise(
        with_best_renewal_price(study.priceable(effects), objective, floor_loading)
    )
    audited = with_enbp_audit(
        priced.select("offer_id", "optimal_price", "enbp"), "optimal_price"
    )
    require_all(
        audited, col("compliant"), "a price within the equivalent new business price"
    )

    estimates = dict(zip(["ate", "se", "lower_ci", "upper_ci"], ate_stats))
    run.record(
        "average_effect",
        **estimates,
        n_rows=fit.n_rows,
        n_folds=causal.N_FOLDS,
        terms=study.design.features,
    )
    run.log("compliance_log", audited)
    return run.publish("renewal_prices", priced.drop(*MONETARY_COLUMNS))


def _estimate_additive_effects(
    study: Study, fit: causal.CrossFit
) -> tuple[float | None, Sequence, causal.Effect | None]:
    """Return the treatment model's R-squared, the ATE with its confidence bounds, and the additive CATE model."""
    average_effect, effects = causal.estimate_effects(
        study.rows, [(fit, causal.INTERCEPT_ONLY), (fit, study.design)]
    )
    return fit.r_squared, effect_with_bounds(average_effect), effects


def _estimate_forest_effects(
    study: Study, fit: causal.CrossFit
) -> tuple[float | None, Sequence, CorrectedEffect | None]:
    """Like ``_estimate_additive_effects``, but with forests, which may explain price variation additive models miss."""
    if not fit.treatment_variance:
        return None, effect_with_bounds(None), None
    residuals = study.residuals()
    _, *ate_stats, treatment_mse = causal.average_effect(residuals).first()
    return (
        1 - treatment_mse / fit.treatment_variance,
        ate_stats,
        study.causal_forest(residuals),
    )
