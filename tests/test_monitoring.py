"""Tests for the scheduled monitoring jobs: recommendations, and behaviour under retries and restarts."""

import math
from datetime import date

import numpy as np
import pandas as pd
from pytest import approx

from ratecraft.catalogue import get_equivalent_sql
from ratecraft.operators.drift import DriftThresholds
from ratecraft.plans.monitoring import measures, runs
from ratecraft.plans.monitoring.recalibration import recalibration_run
from ratecraft.plans.monitoring.segments import segment_monitoring_run
from ratecraft.plans.monitoring.severity import severity_monitoring_run
from ratecraft.session import create_local_df
from ratecraft.sources.outputs import get_current_folders
from ratecraft.sources.versioned import VersionedTable
from tests import brute
from tests.support import (
    assert_same_rows,
    read_pandas,
    run_sql,
    write_tables,
    read_output_pandas,
)


def periods(data_dir):
    """Return the reference and current rows for each model that has data in both periods."""
    policies = brute.scored(data_dir).dropna(subset="policy_start")
    periods_by_model = {
        model: [
            period_df
            for _, period_df in model_df.groupby(
                model_df.policy_start > date(2023, 11, 30)
            )
        ]
        for model, model_df in policies.groupby("model_name")
    }
    return {
        model: period_dfs
        for model, period_dfs in periods_by_model.items()
        if len(period_dfs) == 2
    }


def gini(rows):
    return brute.lorenz_gini(rows.freq_pred, rows.exposure_years, rows.claim_count)


def test_month_end_applies_offset():
    assert runs.month_end(date(2025, 1, 1), -1) == date(2024, 12, 31)
    assert runs.month_end(date(2025, 3, 31), -13) == date(2024, 2, 29)


def test_recommendation_uses_first_matching_rule(spark):
    cases = [
        (1.3, 0.2, 0.05, 0.0, 0.0, "red", "REFIT"),
        (1.3, 0.4, 0.05, 0.3, 0.0, "red", "RECALIBRATE"),
        (1.0, 0.4, 0.05, 0.0, 0.0, "red", "INVESTIGATE"),
        (1.0, 0.2, None, 0.0, 0.25, "red", "INVESTIGATE"),
        (1.2, 0.2, 0.10, 0.1, 0.0, "amber", "MONITOR_CLOSELY"),
        (0.95, 0.2, 0.32, 0.09, None, "green", "NO_ACTION"),
    ]
    schema = "gini_ref double, ae_ratio double, gini_cur double, gini_p_value double, score_psi double, max_csi double"
    result_df = runs.with_recommendation(
        create_local_df(spark, [(0.3, *case[:5]) for case in cases], schema)
    )
    assert [row[1:] for row in result_df.collect()] == cases


def test_gini_drift(spark, odd):
    actual = {row.model_name: row for row in measures.gini_drift(spark, odd).collect()}
    expected = periods(odd)
    assert set(actual) == set(expected)
    for model in ("core", "plus"):
        row, period_dfs = actual[model], expected[model]
        variances = [
            np.nanvar(
                [
                    gini(df.sample(frac=1, replace=True, random_state=seed))
                    for seed in range(600)
                ]
            )
            for df in period_dfs
        ]
        assert (row.gini_ref, row.gini_cur) == approx(tuple(map(gini, period_dfs)))
        assert row.se == approx(math.sqrt(sum(variances)), rel=0.15)
        assert row.p_value == approx(
            math.erfc(abs(row.gini_change) / row.se / math.sqrt(2))
        )
        assert row.significant == (row.p_value < 0.32)


def test_monthly_run_matches_individual_metrics_and_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        summary = runs.monthly_monitoring_run(
            spark, odd, str(tmp_path), run_date=date(2025, 1, 9)
        ).collect()
    psi = (
        run_sql(get_equivalent_sql(measures.score_psi), odd)
        .to_pandas()
        .groupby("model_name")
        .psi.max()
    )
    csi = (
        run_sql(get_equivalent_sql(measures.feature_csi), odd)
        .to_pandas()
        .groupby("model_name")
        .csi.max()
    )
    assert {row.model_name for row in summary} == set(periods(odd))
    for row in summary:
        reference, current = periods(odd)[row.model_name]
        assert row[1:4] == approx(
            (
                len(reference),
                len(current),
                current.claim_count.sum() / current.expected.sum(),
            )
        )
        assert (row.score_psi, row.max_csi) == approx(
            (psi[row.model_name], csi[row.model_name])
        )
    row_counts = {
        name: len(read_output_pandas(tmp_path / name))
        for name in ("monitoring_log", "feature_stability_log", "alerts")
    }
    assert list(row_counts.values()) == [
        len(summary),
        7 * len(summary),
        sum(row.recommendation != "NO_ACTION" for row in summary),
    ]
    assert spark.read.json(
        list(get_current_folders(spark, str(tmp_path / "reports")).values())
    ).count() == len(summary)


def test_backfill_resumes_without_rewriting_existing_partitions(spark, odd, tmp_path):
    runs.monitoring_backfill(
        spark,
        odd,
        str(tmp_path),
        first_month=date(2024, 3, 1),
        last_month=date(2024, 3, 1),
    )
    (march_partition,) = tmp_path.glob("*/*/period_end=*")
    assert_same_rows(
        runs.monitoring_backfill(spark, odd, str(tmp_path)),
        run_sql(get_equivalent_sql(runs.monitoring_backfill), odd),
    )
    assert list(tmp_path.glob("*/*/period_end=2024-03-31")) == [march_partition]


def test_recalibration_retry_does_not_duplicate_history(spark, odd, tmp_path):
    for _ in range(2):
        factors = dict(
            recalibration_run(spark, odd, str(tmp_path))
            .select("model_name", "new_factor")
            .distinct()
            .collect()
        )
    history = (
        VersionedTable(spark, str(tmp_path / "recalibration_history")).read().toPandas()
    )
    assert history.recalibration_id.is_unique and len(history) == len(
        read_pandas(odd, "recalibrations")
    ) + len(factors)
    added = history[history.effective_from == date(2024, 12, 31)]
    assert dict(zip(added.model_name, added.recalibration_factor)) == approx(factors)


def write_two_period_portfolio(folder, **columns):
    """Write synthetic policies for one model, alternating start dates between the reference and current periods."""
    policies = pd.DataFrame(
        {
            "exposure_years": 1.0,
            "model_name": "m",
            "prediction_date": date(2024, 12, 31),
        }
        | columns
    )
    start_dates = [
        date(2023, 12, 1) if i % 2 else date(2023, 11, 30) for i in policies.index
    ]
    policies = policies.assign(
        policy_id=policies.index.astype(str), policy_start=start_dates
    )
    return write_tables(folder, motor_policies=policies, predictions=policies)


def test_single_large_loss_affects_only_uncapped_severity(spark, tmp_path):
    columns = {
        "claim_count": [1, 1, 2, 1],
        "incurred": [100.0, 100.0, 400.0, 5000.0],
        "sev_pred": [100.0, 100, 200, 200],
    }
    row = severity_monitoring_run(
        spark, write_two_period_portfolio(tmp_path / "in", **columns), str(tmp_path)
    ).first()
    psi = (1 / 2 - 1 / 3) * math.log(3 / 2) + (1 / 2 - 2 / 3) * math.log(3 / 4)
    ginis = brute.lorenz_gini([100, 200], [1, 2], [100, 398]), brute.lorenz_gini(
        [100, 200], [1, 1], [100, 199]
    )
    assert row[1:10] == approx(
        (3, 2, 199, 5100 / 300, 498 / 500, 299 / 300, psi, *ginis)
    )
    assert (
        row[-2:] == ("red", "RECALIBRATE")
        and len(read_output_pandas(tmp_path / "severity_alerts")) == 1
    )
    assert read_output_pandas(tmp_path / "capped_policies").policy_id.tolist() == ["3"]


def test_detects_segment_drift_that_cancels_at_portfolio_level(spark, tmp_path):
    columns = {
        "driver_age": [24, 24, 25, 25] * 10 + [60, None],
        "region_code": [None] * 42,
        "claim_count": [2, 3, 2, 1] * 10 + [2, 2],
    }
    data_dir = write_two_period_portfolio(tmp_path / "in", freq_pred=2.0, **columns)
    relaxed_thresholds = {"age_band": {"25-39": DriftThresholds(ae_green=(0.5, 2.0))}}
    results = segment_monitoring_run(
        spark, data_dir, str(tmp_path), segment_thresholds=relaxed_thresholds
    ).collect()
    assert {
        row.segment: (*row[3:6], row.score_psi, row.max_csi, row.recommendation)
        for row in results
    } == {
        "17-24": (10, 10, 1.5, 0, 0, "RECALIBRATE"),
        "25-39": (10, 10, 0.5, 0, 0, "NO_ACTION"),
        "Unknown": (21, 21, 1.0, 0, approx(0.2975, abs=1e-3), "INVESTIGATE"),
    }
    assert set(read_output_pandas(tmp_path / "segment_alerts").segment) == {
        "17-24",
        "Unknown",
    }
    single_period = read_output_pandas(tmp_path / "one_period_segments")
    assert dict(zip(single_period.segment, single_period.only_in)) == {
        "60+": "reference",
        "Unknown": "current",
    }
