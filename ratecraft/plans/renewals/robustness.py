"""Robustness of the estimated price effect to unobserved confounders of price and renewal."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from ratecraft.functions.columns import all_not_null
from ratecraft.operators import causal
from ratecraft.operators.confounding import estimate_iv_effect, omitted_variable_table
from ratecraft.operators.design import Design
from ratecraft.plans.renewals.elasticity import Study
from ratecraft.plans.renewals.offers import (
    CATEGORICAL_CONFOUNDERS,
    NUMERIC_CONFOUNDERS,
    deduplicate_offers,
)
from ratecraft.session import materialise, create_local_df

# Maps each observed confounder to the features that encode it.
BENCHMARKS = {name: (name,) for name in (*CATEGORICAL_CONFOUNDERS, "ncd_years")}
BENCHMARKS["driver_age"] = ("driver_age", "age_band")

_BOUNDS_SCHEMA = """benchmark string, multiple double, treatment_share double, outcome_share double, ate double,
    ate_without double, bias_bound double, lowest_ate double, highest_ate double, sign_holds boolean,
    robustness_value double"""
_IV_RESULT_SCHEMA = """n_rows bigint, effect double, se double, lower_ci double, upper_ci double, first_stage_f double,
    weak_instrument boolean"""


def hidden_confounder_bounds(
    spark: SparkSession, data_dir: str, *, multiples: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Bound the average price effect given an unobserved confounder whose strength is a multiple of an observed one's.

    A ``benchmark``'s strength is its partial R-squared with price change and with renewal, given the other confounders.
    The unobserved confounder is assigned a ``multiple`` of both values and the worst-case bias direction. The
    ``robustness_value`` is the partial R-squared it would need with both to reduce the effect to zero. The bounds
    exclude sampling error, which ``dml_ate`` reports. The result is empty if risk fully determines price changes.
    """
    study, rows = Study.of(spark, data_dir), []
    fits = omitted_variable_table(
        study.rows, study.design, {"nothing": ()} | BENCHMARKS
    )
    full_fit = fits.pop("nothing", None)
    for name, reduced_fit in fits.items():
        for multiple in map(float, multiples):
            partial_r2 = [
                min(multiple * r2, 1.0) for r2 in full_fit.strength(reduced_fit)
            ]
            bias = full_fit.bias_bound(*partial_r2)
            bounds = (
                bias,
                full_fit.effect - bias,
                full_fit.effect + bias,
                abs(full_fit.effect) > bias,
            )
            rows.append(
                (
                    name,
                    multiple,
                    *partial_r2,
                    full_fit.effect,
                    reduced_fit.effect,
                    *bounds,
                    full_fit.robustness_value(),
                )
            )
    return create_local_df(spark, rows, _BOUNDS_SCHEMA)


def instrumented_price_effect(
    offers: DataFrame,
    instrument: str,
    factors: Sequence[str] = CATEGORICAL_CONFOUNDERS,
    numeric_features: Sequence[str] = NUMERIC_CONFOUNDERS,
    price: str = "log_price_change",
    outcome: str = "renewed",
) -> DataFrame:
    """Estimate the price effect for the given offers using an instrumental variable.

    ``instrument`` is a numeric or boolean column that affects renewal only through price, such as a bulk rate change
    flag. Rows sharing an ``offer_id`` are assumed to be duplicates, and incomplete rows are dropped. Returns one row,
    or none if the confounders fully determine the price or the instrument.
    """
    required_columns = [*factors, *numeric_features, price, outcome, instrument]
    complete_offers = materialise(
        deduplicate_offers(
            offers.filter(all_not_null(*required_columns)), *required_columns
        )
    )
    design = Design.learn(complete_offers, factors, numeric_features)
    experiment_df = causal.prepare_experiment(
        complete_offers, price, outcome, "offer_id", design, keep=[instrument]
    )
    estimate = estimate_iv_effect(experiment_df, design, instrument)
    return create_local_df(
        offers.sparkSession,
        [(*astuple(estimate), estimate.is_weak)] if estimate else [],
        _IV_RESULT_SCHEMA,
    )
