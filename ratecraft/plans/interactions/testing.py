"""Screening and testing factor pairs for interactions in claim frequency."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from ratecraft.functions.columns import all_not_null
from ratecraft.functions.distributions import chi_square_tail
from ratecraft.operators.design import Design
from ratecraft.operators.experience import pairwise_ae_spreads
from ratecraft.operators.families import Response
from ratecraft.operators.glm import Glm, fit_glm, fit_glms, build_rating_cells
from ratecraft.plans.inputs import (
    convicted,
    load_exposed_policies,
    load_frequency_predictions,
    in_rated_area,
    labelled_bands,
    latest_year,
)
from ratecraft.session import create_local_df

FACTORS = ("area_band", "age_band", "vehicle_band", "mileage_band")
NUMBERS = ("ncd_years", "convicted")
BASES = {
    "area_band": "A",
    "age_band": "35-49",
    "vehicle_band": "11-20",
    "mileage_band": "8000-14999",
}
CHOSEN_PAIRS = (("age_band", "vehicle_band"), ("ncd_years", "convicted"))
SIGNIFICANCE = 0.05

# Floor on predicted rates: a cell with no training claims is fitted at 0, so a test claim would give infinite deviance.
MIN_TEST_RATE = 0.0001


def with_bands(policies: DataFrame) -> DataFrame:
    """Add the banded features used for interaction detection."""
    return policies.withColumns(labelled_bands() | {"convicted": convicted()})


def filter_fully_banded(policies: DataFrame) -> DataFrame:
    """Add the banded features and keep policies in rated areas with all six features non-null."""
    return with_bands(policies).filter(
        in_rated_area() & all_not_null(*FACTORS, *NUMBERS)
    )


def pair_tests(cells: DataFrame, response: Response) -> tuple[Glm, DataFrame]:
    """Return the main-effects model and a Bonferroni-corrected likelihood ratio test for each pairwise interaction."""
    design = Design.learn(cells, FACTORS, NUMBERS, base_weight=col("weight"))
    pairs = list(combinations(sorted(design.features), 2))
    base_model, *pair_models = fit_glms(
        cells, response.family, [design, *(design.crossed(pair) for pair in pairs)]
    )
    rows = [
        (
            *pair,
            len(model.design.terms) - len(design.terms),
            max(0.0, base_model.deviance - model.deviance),
        )
        for pair, model in zip(pairs, pair_models)
    ]
    lr_tests = create_local_df(
        cells.sparkSession,
        rows,
        "feature_a string, feature_b string, df int, deviance_drop double",
    )
    lr_tests = lr_tests.withColumn("p_value", chi_square_tail("deviance_drop", "df"))
    return base_model, lr_tests.withColumn(
        "recommended", col("p_value") < SIGNIFICANCE / len(pairs)
    )


def pair_ae_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each factor pair by the spread of the production models' A/E ratios across its cells."""
    scored = with_bands(load_frequency_predictions(spark, data_dir))
    return pairwise_ae_spreads(
        scored, FACTORS + NUMBERS, col("claim_count"), col("expected_claims")
    )


def interaction_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each of the 15 factor pairs by adding it to the frequency model. All 16 fits share passes over the data."""
    response = Response.frequency()
    cells = build_rating_cells(
        filter_fully_banded(load_exposed_policies(spark, data_dir)),
        response,
        FACTORS,
        NUMBERS,
    )
    return pair_tests(cells, response)[1]


def glm_with_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frequency model with and without ``CHOSEN_PAIRS``, in sample and on the held-out latest year."""
    response = Response.frequency()
    policies = filter_fully_banded(load_exposed_policies(spark, data_dir))
    policies = policies.withColumn(
        "is_test", col("accident_year") == latest_year(policies)
    )
    cells = build_rating_cells(policies, response, FACTORS, NUMBERS, keep=["is_test"])
    train_cells = cells.filter("not is_test")
    design = Design.learn(train_cells, FACTORS, NUMBERS, BASES)
    models = fit_glms(
        train_cells, response.family, [design, design.crossed(*CHOSEN_PAIRS)]
    )
    rates = [greatest(model.predict(), lit(MIN_TEST_RATE)) for model in models]
    losses = (
        rate * col("weight") - col("total") * log(rate) - col("least_loss")
        for rate in rates
    )
    test_deviances = (
        cells.filter("is_test").agg(*(2 * F.sum(loss) for loss in losses)).first()
    )
    rows = [
        (
            variant,
            model.n_parameters,
            model.deviance,
            test_deviance,
            model.aic,
            model.bic,
        )
        for variant, model, test_deviance in zip(
            ("base", "enhanced"), models, test_deviances
        )
    ]
    schema = "variant string, n_parameters int, train_deviance double, test_deviance double, aic double, bic double"
    return create_local_df(spark, rows, schema)


def interaction_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency factor table with ``CHOSEN_PAIRS``. Interaction relativities multiply the main effects."""
    policies = filter_fully_banded(load_exposed_policies(spark, data_dir))
    return fit_glm(
        policies, Response.frequency(), FACTORS, NUMBERS, CHOSEN_PAIRS, BASES
    ).factor_table(spark)
