"""Test reports on small synthetic inputs against hand-calculated results. Most rows cover boundary values or ties."""

import json
import math
from datetime import date

import pandas as pd
import pytest
from pytest import approx

from ratecraft.catalogue import discover_jobs
from tests.support import write_tables, read_output_pandas

PREDICTION_DEFAULTS = {"prediction_date": date(2024, 12, 31), "model_name": "m"}


def table(columns, *rows, **constants):
    return [dict(zip(columns.split(), row)) | constants for row in rows]


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job on the tables in ``tmp_path`` and asserts its rows for the given columns."""

    def assert_job_output(job, columns, *expected, where="true", **options):
        actual = (
            discover_jobs()[job](spark, str(tmp_path), **options)
            .where(where)
            .select(*columns.split())
            .collect()
        )
        assert len(actual) == len(expected) and all(
            approx(r) in map(tuple, actual) for r in expected
        ), (job, actual)

    return assert_job_output


def test_monitoring_history(expect, tmp_path):
    january = date(2024, 1, 31)
    february = date(2024, 2, 29)
    april = date(2024, 4, 30)
    may = date(2024, 5, 31)
    monitoring_log = table(
        "run_id model_name period_end run_date recommendation ae_ratio ae_ci_lower ae_ci_upper score_psi gini_p_value",
        (1, "m", january, date(2024, 2, 1), "REFIT", 1.5),
        (2, "m", january, date(2024, 2, 1), "NO_ACTION", 1.1, 1.0, 1.2),
        (
            3,
            "m",
            february,
            date(2024, 6, 2),
            "MONITOR_CLOSELY",
            1.05,
            1.01,
            1.09,
            0.2,
            0.05,
        ),
        *[(4, "m", april, date(2024, 6, 3), "RECALIBRATE", 0.95, 0.9, 0.99)] * 2,
        (5, "m", may, date(2024, 6, 7), "REFIT", 1.0, None, None, None, 0.04),
        (6, "n", date(2023, 12, 31), date(2024, 6, 10), "NO_ACTION", 1.15),
        gini_ref=0.33,
        gini_cur=0.30,
    )
    policy_starts = ("a", date(2024, 1, 30)), ("b", january), ("c", date(2025, 6, 1))
    recalibrations = (1, january, 1.1), (2, january, 1.2), (3, date(2025, 1, 1), 0.9)
    write_tables(
        tmp_path,
        monitoring_log=monitoring_log,
        recalibrations=table(
            "recalibration_id effective_from recalibration_factor",
            *recalibrations,
            model_name="m",
        ),
        motor_policies=table("policy_id policy_start", *policy_starts),
        predictions=table(
            "policy_id freq_pred",
            ("a", 0.5),
            ("b", 0.5),
            ("c", None),
            ("d", 0.5),
            **PREDICTION_DEFAULTS,
        ),
    )
    actions = (
        (january, 0, "NO_ACTION"),
        (february, 1, "WATCH"),
        (april, 2, "RECALIBRATE"),
        (may, 0, "RETRAIN"),
    )
    expect(
        "recalibration_trigger",
        "period_end breach_streak action",
        *actions,
        (date(2023, 12, 31), 0, "RECALIBRATE"),
    )
    expect("monitoring_alerts", "run_id urgent", (4, False), (5, True))
    expect(
        "monitoring_trend",
        "recency ae_ratio",
        (1, 1.0),
        (2, 0.95),
        (3, 1.05),
        (4, 1.1),
        (1, 1.15),
    )
    unmatched_breaches = [(month, None) for month in (february, april, may)]
    expect(
        "breach_action_log",
        "period_end recalibration_id",
        (january, 1),
        (january, 2),
        *unmatched_breaches,
    )
    columns = "report_year n_periods n_no_action n_refit min_ae max_ae max_psi n_recalibrations"
    annual_summaries = (2024, 4, 1, 1, 0.95, 1.1, 0.2, 2), (
        2023,
        1,
        1,
        0,
        1.15,
        1.15,
        None,
        0,
    )
    expect(
        "annual_evidence_pack",
        columns,
        *annual_summaries,
        out_dir=str(tmp_path / "pack"),
    )
    assert sorted(
        len(read_output_pandas(output)) for output in (tmp_path / "pack").iterdir()
    ) == [2, 5]
    adjusted = ("a", 1, 0.5), ("b", 1.2, 0.6), ("c", 0.9, None), ("d", 1, 0.5)
    expect(
        "active_factor_as_of", "policy_id recalibration_factor adjusted_freq", *adjusted
    )


def test_conformal_intervals_from_nine_calibration_scores(expect, tmp_path):
    # Pearson scores are 1 to 9 for 2023, and 9 and 10 for 2024.
    rows = [(str(score), 2023, 16.0, 16.0 + 8 * score) for score in range(1, 10)]
    rows += [("on the bound", 2024, 16.0, 88.0, "A"), ("beyond", 2024, 1.0, 11.0)]
    constants = {
        "exposure_years": 1.0,
        "claim_count": 1,
        "freq_pred": 1.0,
    } | PREDICTION_DEFAULTS
    policies = table(
        "policy_id accident_year sev_pred incurred area_band", *rows, **constants
    )
    write_tables(tmp_path, motor_policies=policies, predictions=policies)
    levels = (80, 8, 0, 44.5), (90, 9, 0.5, 49), (95, math.inf, 1, math.inf)
    expect(
        "conformal_calibrate",
        "target_pct q coverage mean_width",
        *levels,
        where="score_name = 'pearson'",
    )
    columns = (
        "lower_bound upper_bound floor_conventional floor_conformal floor_practical"
    )
    expect(
        "premium_floors", columns, (0, 88, 250, math.inf, 80), (0, 10, 250, math.inf, 9)
    )
    segments = ("referred", 10, 0), ("not_referred", 5.5, 1), ("all", 7.75, 0.5)
    expect(
        "referral_profile",
        "segment mean_width coverage",
        *segments,
        out_dir=str(tmp_path / "referrals"),
    )
    assert read_output_pandas(
        next((tmp_path / "referrals").iterdir())
    ).policy_id.tolist() == ["beyond"]
    ranges = (
        (False, "A", 88, 60),
        (False, None, 10, 6),
        (True, None, 98, 17 + math.hypot(88, 10) / 2),
    )
    expect(
        "reserve_range", "is_total area_band dependent_upper independent_upper", *ranges
    )
    deciles = (
        ("raw", 1, 1, True),
        ("raw", 10, 1, True),
        ("pearson", 1, 0, False),
        ("pearson", 10, 1, False),
    )
    expect("coverage_by_decile", "score_name decile coverage gate_passed", *deciles)
    expect(
        "gini_lorenz",
        "accident_year frequency_gini loss_gini",
        (2023, 0, 0),
        (2024, 0, 7 / 18),
    )


def test_tariffs(expect, tmp_path):
    factors = table(
        "model_name model_version feature factor_level relativity",
        *[
            ("tariff", 1, "region_code", "N", 1.0),
            ("tariff", 1, "driver_age", "20", 2.0),
        ],
        *[
            ("tariff", 3, "region_code", "N", 1.1),
            ("tariff", 3, "driver_age", "20", 2.0),
        ],
        ("tariff", 3, "ncd_years", "5", 0.5),
        *[
            ("frequency", 1, "ncd_years", "0", 2.0),
            ("frequency", 1, "ncd_years", "5", 1.0),
        ],
        *[
            ("severity", 1, "ncd_years", "0", 1.5),
            ("severity", 1, "ncd_years", "5", 1.0),
        ],
    )
    levels = "05,1", "0,n/a", "0,2.001", "0,9", '"5",1.25'
    vendor_csv = "\r\n".join(
        ["Factor,Level,Relativity,SE", *(f"ncd_years,{level}," for level in levels)]
    )
    columns = (
        "policy_id region_code driver_age ncd_years postcode_sector exposure_years"
    )
    write_tables(
        tmp_path,
        factor_tables=factors,
        motor_policies=table(
            columns, ("a", "N", 20, 0, "S", 1.0), ("b", None, 30, 5, "s", 3.0)
        ),
        sectors=table("postcode_sector current_factor", ("S", 2.0)),
        vendor_factor_files=table(
            "file_name model_name model_version csv_text",
            ("f", "frequency", 1, vendor_csv),
        ),
    )
    expect(
        "rate_policies",
        "n_defaulted factor_product annual_premium",
        (3, 2.2, 1540),
        (4, 0.5, 175),
    )
    columns = "region_code old_premium new_premium median_change n_above_10"
    expect(
        "tariff_change_impact",
        columns,
        ("N", 700, 770, 10, 0),
        (None, 350, 175, -50, 0),
    )
    changes = (1, 10, "UP", True), (1, 0, "SAME", False)
    expect(
        "factor_change_log", "previous_version pct_change direction flagged", *changes
    )
    expect(
        "pure_premium_relativities",
        "combined rebased_to_mean rebased_to_level",
        (3, 2, 3),
        (1, 2 / 3, 1),
    )
    expect(
        "factor_csv_parity",
        "factor_level vendor_relativity is_match",
        ("0", 2.001, True),
        ("5", 1.25, False),
    )


def test_renewal_offers(expect, tmp_path):
    rows = [(1, 110.0, 109.99, "PCW", 0.1, 1)] * 2 + [
        (2, 120.0, 100.0, "PCW", 0.1, 0),
        (3, 90.0, None, None, -0.1, 1),
    ]
    offers = table(
        "offer_id offer_price enbp channel log_price_change renewed",
        *rows,
        last_premium=100.0,
    )
    write_tables(tmp_path, renewal_offers=offers)
    audit_rows = (-0.01, True, True, 1 / 109.99), (-20, False, False, 20), (None,) * 4
    expect(
        "enbp_audit",
        "margin compliant at_ceiling pct_above",
        *audit_rows,
        out_dir=str(tmp_path),
    )
    summary = json.loads((tmp_path / "compliance_summary.json").read_text())
    assert [
        summary[name] for name in ("n_breaches", "n_at_ceiling", "n_unchecked")
    ] == [1, 1, 1]
    changes = (False, "PCW", 11, 1, 0), (False, None, -10, 0, 0), (True, None, -6, 1, 0)
    expect("rate_impact", "is_total channel p10 n_above_10 n_above_20", *changes)
    expect(
        "renewal_by_price_decile",
        "decile n_offers renewal_rate",
        (1, 1, 1),
        (10, 2, 0.5),
    )


def test_uniform_price_changes_for_single_policy(expect, tmp_path):
    columns = "policy_id renewal_flag technical_price current_premium expected_loss_cost p_demand elasticity"
    write_tables(
        tmp_path,
        pricing_book=table(columns, ("a", False, 100.0, 100.0, 75.0, 0.5, -1.0)),
    )
    responses = ("log_linear", 50, 0.625, None), (
        "logistic",
        120 / (1 + math.exp(0.4)),
        0.625,
        None,
    )
    expect(
        "demand_response",
        "demand_model gwp loss_ratio retention",
        *responses,
        where="price_pct = 120",
    )
    expect(
        "factor_rate_action",
        "factor_permille loss_ratio volume_ratio",
        (1009, 0.75 / 1.009**5, 1),
        where="chosen",
    )


def test_policy_data_preparation(expect, tmp_path):
    policies = table(
        "policy_id exposure_years claim_count incurred area_band vehicle_group driver_age",
        ("a", 50.0, 2, 300_000.0, "A", 36, 24),
        ("b", 50.5, 0, 10.0, None, 35, None),
        ("c", -1.0, 1, -5.0, None, None, 30),
        accident_year=2024,
    )
    updates = (
        ("a", 50.0, 3),
        ("a", 50.0, 3),
        ("b", 1.0, 1),
        ("b", 1.0, 2),
        ("new", 0.5, 0),
        (None, 1.0, 9),
    )
    constants = {
        "accident_year": 2024,
        "incurred": 0.0,
        "batch_date": date(2025, 1, 31),
    }
    bordereaux = table("policy_id exposure_years claim_count", *updates, **constants)
    write_tables(tmp_path, motor_policies=policies, bordereaux=bordereaux)
    columns = "frequency severity incurred_capped capped young_high_group"
    expect(
        "modelling_targets",
        columns,
        (0.04, 150_000, 200_000, True, 1),
        (0, None, 0, True, None),
    )
    cleaned = ("A", 36, False), ("Other", 35, False), ("Other", 35, True)
    expect(
        "clean_rating_factors",
        "area_band vehicle_group vehicle_group_missing",
        *cleaned,
    )
    expect(
        "expand_claims",
        "policy_id claim_no claim_cost",
        ("a", 1, 150_000),
        ("a", 2, 150_000),
        ("c", 1, -5),
    )
    profiles = [(2, 1, math.sqrt(18), 25.5), (0, 3, None, None)]
    age_columns_filter = "right(column_name, 4) = '_age'"
    expect(
        "profile_columns",
        "n_distinct n_nulls sd p25",
        *profiles,
        where=age_columns_filter,
    )
    columns = "table_version n_rows exposure claims n_inserted n_updated"
    expect(
        "policy_snapshot_history", columns, (0, 3, 99.5, 3, 0, 0), (1, 4, 100, 4, 1, 1)
    )


def test_prediction_quality_checks(expect, tmp_path):
    rows = (
        ("a", 21, 10, 100.0),
        ("b", 22, 30, 200.0),
        ("c", 26, 9, 0.0),
        ("d", None, 50, None),
    )
    constants = {
        "exposure_years": 1.0,
        "freq_pred": 20.0,
        "area_band": "A",
    } | PREDICTION_DEFAULTS
    policies = pd.DataFrame(
        table("policy_id driver_age claim_count sev_pred", *rows, **constants)
    )
    invalid_batch = policies.assign(
        prediction_date=date(2024, 6, 30), sev_pred=[1.0, 1.0, 1.0, math.inf]
    )
    write_tables(
        tmp_path,
        motor_policies=policies,
        predictions=pd.concat([policies, invalid_batch]),
    )
    expect(
        "pair_ae_spread",
        "feature_a feature_b n_cells min_ae max_ae",
        ("age_band", "area_band", 2, 0.5, 1.5),
    )
    cleaned = (100, False), (200, False), (101, True), (None, False)
    expect("guard_predictions", "sev_clean replaced", *cleaned, out_dir=str(tmp_path))
    assert read_output_pandas(tmp_path / "refused_batches").n_non_finite.tolist() == [1]
