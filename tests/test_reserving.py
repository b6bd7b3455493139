"""Tests for reserves and standard errors on the Taylor and Ashe (1983) triangle, checked against Mack (1993)."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from ratecraft.operators.reserving import reserves
from ratecraft.plans.development.ultimates import (
    claims_development_run,
    unreported_claims_reserve,
)
from ratecraft.session import create_local_df
from tests.support import read_pandas, write_tables

TRIANGLE = [
    [
        357848,
        1124788,
        1735330,
        2218270,
        2745596,
        3319994,
        3466336,
        3606286,
        3833515,
        3901463,
    ],
    [352118, 1236139, 2170033, 3353322, 3799067, 4120063, 4647867, 4914039, 5339085],
    [290507, 1292306, 2218525, 3235179, 3985995, 4132918, 4628910, 4909315],
    [310608, 1418858, 2195047, 3757447, 4029929, 4381982, 4588268],
    [443160, 1136350, 2128333, 2897821, 3402672, 3873311],
    [396132, 1333217, 2180715, 2985752, 3691712],
    [440832, 1288463, 2419861, 3483130],
    [359480, 1421128, 2864498],
    [376686, 1363294],
    [344014],
]
EXPECTED_STANDARD_ERRORS = [
    0,
    75535,
    121699,
    133549,
    261406,
    411010,
    558317,
    875328,
    971258,
    1363155,
]


def collect_reserves(spark, triangle, exposures):
    rows = [
        (cohort, age, paid)
        for cohort, history in enumerate(triangle)
        for age, paid in enumerate(history)
    ]
    triangle_df = create_local_df(spark, rows, "cohort int, age_months int, paid long")
    exposure_df = create_local_df(
        spark, enumerate(exposures), "cohort int, exposure double"
    )
    return {
        row.cohort_group: row
        for row in reserves(triangle_df, exposure_df, ["paid"], col("cohort")).collect()
    }


@pytest.fixture(scope="module")
def published(spark):
    return collect_reserves(spark, TRIANGLE, range(10, 20))


def test_reserves_and_standard_errors_match_published_values(published):
    assert [published[cohort].standard_error for cohort in range(10)] == approx(
        EXPECTED_STANDARD_ERRORS, abs=1
    )
    assert (published[None].reserve, published[None].standard_error) == approx(
        (18_680_856, 2_447_095), abs=1
    )


def test_only_process_error_is_independent_across_cohorts(published):
    process, estimation = np.array(
        [(published[n].process_error, published[n].estimation_error) for n in range(10)]
    ).T
    assert published[None].process_error == approx(np.linalg.norm(process))
    assert (
        1.5 * np.linalg.norm(estimation)
        < published[None].estimation_error
        < estimation.sum()
    )


def test_cape_cod_applies_single_rate_to_unreported_exposure(published):
    reported = np.array([history[-1] for history in TRIANGLE])
    exposure = np.arange(10, 20)
    reported_fraction = reported / (
        reported + [published[cohort].reserve for cohort in range(10)]
    )
    expected = (
        reported.sum()
        / (exposure @ reported_fraction)
        * exposure
        * (1 - reported_fraction)
    )
    assert [
        published[cohort].cape_cod_reserve for cohort in (*range(10), None)
    ] == approx([*expected, expected.sum()])


def test_proportional_development_has_zero_error_even_with_non_positive_totals(spark):
    total = collect_reserves(
        spark, [[10, 20, 30], [20, 40], [0, 0], [-5]], [1, 1, 0, 1]
    )[None]
    assert (total.reported, total.reserve, total.standard_error) == approx(
        (65, 20 - 10, 0)
    )


def test_reserve_reconciles_with_projected_ultimates(spark, odd):
    cohorts = claims_development_run(spark, odd).toPandas()
    totals = (
        unreported_claims_reserve(spark, odd)
        .where("cohort_year is null")
        .toPandas()
        .set_index("measure")
    )
    ultimates = {
        "claim_count": cohorts.ultimate_claims.sum(),
        "incurred": cohorts.ultimate_cost.sum(),
    }
    assert (totals.reported + totals.reserve).to_dict() == approx(ultimates)


def test_empty_bordereaux_returns_no_reserves(spark, odd, tmp_path):
    data_dir = write_tables(
        tmp_path, motor_policies=read_pandas(odd, "motor_policies"), bordereaux=[]
    )
    assert unreported_claims_reserve(spark, data_dir).count() == 0
