"""Chain ladder tests against a hand-calculated development triangle.

Claim counts (and incurred cost) for the three cohorts at the four month ends:

    cohort       December    January     February    March
    October      4 (400)     5 (500)     5 (500)     5 (550)
    November     2 (100)     4 (300)     4 (300)     4 (300)
    December     1 (-50)     2 (100)     2 (100)     3 (250)
"""

import json
from datetime import date

import pytest
from pytest import approx

from ratecraft.plans.development.ultimates import (
    FollowedBook,
    claims_development_run,
    development_backtest,
)
from tests.support import read_pandas, write_tables, read_output_pandas

# Age-to-age factors: cohort totals one month later divided by totals at the current age. A negative total gives 1.
COUNT_LINK_RATIOS = [
    2 / 1,
    (4 + 2) / (2 + 2),
    (5 + 4 + 3) / (4 + 4 + 2),
    (5 + 4) / (5 + 4),
    5 / 5,
    1,
]
COST_LINK_RATIOS = [
    1,
    (300 + 100) / (100 + 100),
    (500 + 300 + 250) / (400 + 300 + 100),
    1,
    550 / 500,
    1,
]


def row(policy_id, claim_count, incurred, **overrides):
    return {
        "policy_id": policy_id,
        "accident_year": 2024,
        "claim_count": claim_count,
        "incurred": incurred,
    } | overrides


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    start_dates = (
        date(2024, 10, 31),
        date(2024, 10, 1),
        date(2024, 11, 15),
        date(2024, 12, 2),
        None,
    )
    policies = [
        row("a", 3, 300),
        row("b", 1, 100),
        row("c", 2, 100),
        row("d", 1, -50),
        row("undated", 9, 900),
    ]
    batches = {
        date(2025, 1, 10): [
            row("a", 7, 700),
            row("d", 2, 100),
            row("inserted", 5, 500, policy_start=start_dates[0]),
        ],
        date(2025, 1, 31): [
            row("a", 4, 400),
            row("c", 4, 300),
            row("c", 4, 300),
            row("undated", 10, 1000),
        ],
        date(2025, 3, 5): [
            *(row("b", 1, 150), row("d", 3, 250), row("d", 8, 800, accident_year=2023)),
            *(row("c", 5, 1), row("c", 6, 1), row("a", None, 1)),
        ],
    }
    scores = {
        "prediction_date": date(2024, 12, 31),
        "model_name": "core",
        "freq_pred": 2.0,
        "sev_pred": 100.0,
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        motor_policies=[
            policy | {"policy_start": start, "exposure_years": 1}
            for policy, start in zip(policies, start_dates)
        ],
        bordereaux=[
            record | {"batch_date": day, "exposure_years": 1}
            for day, rows in batches.items()
            for record in rows
        ],
        predictions=[{"policy_id": policy_id} | scores for policy_id in "abd"],
    )


def test_chain_ladder_matches_hand_calculated_triangle(spark, worked, tmp_path):
    assert [
        row[1:]
        for row in sorted(
            claims_development_run(spark, worked, str(tmp_path)).collect()
        )
    ] == [
        approx((5, 5, 550, 1, 1, 5, 550, 3)),
        approx((4, 4, 300, 1, 1.1, 4, 330, 3)),
        approx((3, 3, 250, 1, 1.1, 3, 275, 3)),
    ]
    triangle = read_output_pandas(tmp_path / "triangles").sort_values(
        ["cohort", "valuation"]
    )
    assert triangle.claim_count.tolist() == [4, 5, 5, 5, 2, 4, 4, 4, 1, 2, 2, 3]
    assert triangle.valuation[:4].tolist() == [
        date(2024, 12, 31),
        date(2025, 1, 31),
        date(2025, 2, 28),
        date(2025, 3, 31),
    ]
    factors = triangle.groupby("age_months").first()
    assert (factors.count_link.tolist(), factors.cost_link.tolist()) == (
        approx(COUNT_LINK_RATIOS),
        approx(COST_LINK_RATIOS),
    )
    assert factors.count_factor[0] == approx(2 * 1.5 * 1.2)

    ultimate_costs = (
        read_output_pandas(tmp_path / "developed_policies")
        .set_index("policy_id")
        .ultimate_cost
    )
    assert ultimate_costs.to_dict() == approx({"a": 400, "b": 150, "c": 330, "d": 275})
    assert read_output_pandas(tmp_path / "model_ae").iloc[0, 1:6].tolist() == approx(
        [3, 8 / 6, 8 / 6, 800 / 800, 825 / 800]
    )
    exclusions = json.loads((tmp_path / "left_out.json").read_text())
    assert list(exclusions.values())[1:] == [
        1,
        1,
        {"conflicting_rows": 2, "missing_required_value": 1},
        3,
    ]


def test_immature_cohorts_are_developed_to_ultimate_and_set_gap_months(
    spark, worked, tmp_path
):
    tables = {
        name: read_pandas(worked, name)
        for name in ("motor_policies", "bordereaux", "predictions")
    }
    tables["bordereaux"] = tables["bordereaux"].loc[
        lambda feed: feed.batch_date < date(2025, 2, 1)
    ]
    cohorts = claims_development_run(
        spark, write_tables(tmp_path, **tables), str(tmp_path / "out")
    ).toPandas()
    assert cohorts.sort_values("cohort").ultimate_claims.tolist() == approx(
        [5, 4 * 5 / 4, 2 * 4 / 2 * 5 / 4]
    )
    assert set(cohorts.gap_months) == {3}
    ratios = read_output_pandas(tmp_path / "out/model_ae")[
        ["frequency_ae", "developed_frequency_ae"]
    ]
    assert ratios.iloc[0].tolist() == approx([7 / 6, 10 / 6])


def test_backtest_predicts_march_from_prior_months(spark, worked):
    result = {
        row.measure: row[2:5] for row in development_backtest(spark, worked).collect()
    }
    assert result == {
        "claim_count": approx((11, 1, 2 * (9 / 8 - 1))),
        "incurred": approx((900, 200, 100 * (8 / 7 - 1))),
    }


def test_empty_feed_returns_no_rows(spark, worked, tmp_path):
    data_dir = write_tables(
        tmp_path,
        motor_policies=read_pandas(worked, "motor_policies"),
        bordereaux=[],
        predictions=[],
    )
    assert (
        claims_development_run(spark, data_dir).count()
        == development_backtest(spark, data_dir).count()
        == 0
    )


def test_feed_is_column_pruned_before_shuffle_and_joined_once(
    spark, worked, as_if_large, shuffles
):
    book = FollowedBook.of(spark, worked, stored=True)
    assert max(len(shuffle.columns) for shuffle in shuffles) == 7
    assert sorted(row.policy_id for row in book.changed.collect()) == list("abcd")
    for reused_df in (book.policies, book.changed):
        assert "Join" not in reused_df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("day", [date(2025, 1, 31), None])
def test_invalid_feed_rows_and_duplicate_policies_are_counted(spark, tmp_path, day):
    policies = [
        row(policy_id, 1, 10)
        for policy_id in ("twice", "twice", "zero", "blank", "swap", "no date", None)
    ]
    feed = [
        *(
            row("twice", 2, 20),
            row("unknown", 2, 20),
            row(None, 2, 20),
            row("no date", 2, 20, batch_date=None),
        ),
        *(row("zero", 2, 20, earned_premium=premium) for premium in (0.0, -0.0)),
        *(row("blank", 2, 20, region_code=region) for region in ("", None)),
        *(row("swap", 2, 20, driver_age=30), row("swap", 2, 20, vehicle_group=30)),
    ]
    data_dir = write_tables(
        tmp_path,
        motor_policies=[
            policy | {"policy_start": date(2024, 10, 1), "exposure_years": 1}
            for policy in policies
        ],
        bordereaux=[
            {"batch_date": day, "exposure_years": 1} | record for record in feed
        ],
        predictions=[],
    )
    cohorts = claims_development_run(spark, data_dir, str(tmp_path / "out")).collect()
    assert [cohort.claims for cohort in cohorts] == ([3 * 2 + 4] if day else [])
    exclusions = json.loads((tmp_path / "out/left_out.json").read_text())
    assert list(exclusions.values())[1:] == [
        0,
        1,
        {"conflicting_rows": 4, "missing_required_value": 1},
        1,
    ]
