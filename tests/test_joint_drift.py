"""Drift in the joint feature distribution is detected even when the marginal distributions are unchanged."""

import math
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pytest import approx

from ratecraft.operators import joint_drift
from ratecraft.operators.joint_drift import classify_periods, auc_drift_test
from ratecraft.plans.monitoring.joint import joint_drift_run
from ratecraft.plans.monitoring.measures import MONITORED_FEATURES
from tests import brute
from tests.support import assert_same_rows, write_tables, read_output_pandas


def make_synthetic_portfolio(model, n_reference, n_current, drift_fraction=0.0):
    """Generate policies; a ``drift_fraction`` of current ones get a high vehicle group if under 40, else a low one."""
    rng = np.random.default_rng(len(model))
    n = n_reference + n_current
    is_current = np.arange(n) >= n_reference
    age = rng.integers(20, 60, n)
    is_high_group = rng.random(n) < 0.5
    is_high_group = np.where(
        is_current & (rng.random(n) < drift_fraction), age < 40, is_high_group
    )
    features = {
        "driver_age": age,
        "vehicle_group": 25 * is_high_group + rng.integers(1, 26, n),
        "vehicle_age": rng.integers(0, 15, n),
        "annual_mileage": rng.uniform(2_000, 30_000, n),
        "area_band": rng.choice(["A", "B", None], n),
    }
    start_dates = np.where(is_current, date(2024, 6, 1), date(2023, 6, 1))
    scores = {
        "model_name": model,
        "prediction_date": date(2024, 12, 31),
        "freq_pred": 0.1,
        "exposure_years": 1.0,
    }
    return pd.DataFrame(
        {"policy_id": [f"{model}{k}" for k in range(n)], "policy_start": start_dates}
        | features
        | scores
    )


def compute_auc(scores, is_current):
    m = is_current.sum()
    return (scores.rank()[is_current].sum() - m * (m + 1) / 2) / m / (len(scores) - m)


def best_pair_auc(df):
    """Return the highest AUC of any feature pair, using out-of-fold target encoding on reference-decile bins."""
    bins = df.filter(MONITORED_FEATURES).assign(fold=np.arange(len(df)) % 5)
    for name in bins.columns.drop(["area_band", "fold"]):
        bins[name] = np.digitize(
            bins[name], bins[name][~df.is_current].quantile(np.arange(1, 10) / 10)
        )

    def target_encode(pair):
        by_cell, by_fold = (
            df.is_current.groupby([bins[n] for n in keys], dropna=False)
            for keys in (pair, [*pair, "fold"])
        )
        return (by_cell.transform("sum") - by_fold.transform("sum")) / (
            by_cell.transform("size") - by_fold.transform("size")
        )

    return max(
        compute_auc(target_encode(pair), df.is_current)
        for pair in combinations(bins.columns.drop("fold"), 2)
    )


def test_flags_joint_drift_but_not_stable_portfolio(spark, tmp_path):
    portfolio_specs = [
        ("shifted", 15_000, 10_000, 0.25),
        ("steady", 3_000, 2_000),
        ("new", 4, 99),
    ]
    portfolio = pd.concat(make_synthetic_portfolio(*spec) for spec in portfolio_specs)
    output_dir = tmp_path / "out"
    data_dir = write_tables(tmp_path, motor_policies=portfolio, predictions=portfolio)
    results = (
        joint_drift_run(spark, data_dir, str(output_dir)).toPandas().merge(portfolio)
    )
    log = read_output_pandas(output_dir / "drift_log").set_index("model_name")
    assert (
        log.hidden_drift.to_dict()
        == log.drifted.to_dict()
        == {"shifted": True, "steady": False}
    )
    assert (
        log.combination["shifted"] == "driver_age:vehicle_group"
        and log.max_csi["shifted"] < 0.01
    )

    for model, rows in results.groupby("model_name"):
        n, m = np.bincount(rows.is_current)
        assert len(rows) == sum(
            portfolio.model_name == model
        ) and rows.p_current.mean() == approx(m / (n + m), abs=0.005)
        assert rows.auc.unique() == approx(
            [compute_auc(rows.p_current, rows.is_current)]
        )
        assert rows.density_ratio.tolist() == approx(
            (rows.p_current / (1 - rows.p_current) * n / m).tolist()
        )
        assert log.auc_limit[model] == approx(
            0.5 + 3 * math.sqrt((n + m + 1) / (12 * n * m))
        )
    shifted = results[results.model_name == "shifted"]
    assert log.auc["shifted"] > best_pair_auc(shifted) - 0.01
    reference = shifted[~shifted.is_current]
    matches_drift_pattern = (reference.driver_age < 40) == (
        reference.vehicle_group > 25
    )
    # The true share rises from 1/2 to 5/8; cells of 250 policies give that shift a credibility weight of about 0.75.
    assert np.average(matches_drift_pattern, weights=reference.density_ratio) == approx(
        0.5 + 0.75 * 0.125, abs=0.015
    )


def test_detects_three_way_drift_without_label_leakage(spark, as_if_large):
    df = spark.range(800).selectExpr(
        "id", "'all' book", *(f"string(getbit(id, {bit})) f{bit}" for bit in range(3))
    )

    def score_rows(label_expr):
        labelled_df = df.withColumn("is_current", expr(label_expr))
        return classify_periods(
            labelled_df, "id", ["f0", "f1", "f2"], ["book"], n_rounds=1, order=3
        ).scored

    parity_df = score_rows("bit_count(id % 8) % 2 = 1")
    flipped_df = score_rows("bit_count(id % 8) % 2 = 1 or id = 0")
    assert (
        auc_drift_test(parity_df, ["book"]).first().auc == 1
        and parity_df.where("p_current in (0, 1)").isEmpty()
    )
    assert (
        flipped_df.where("id = 0").first().p_current
        == parity_df.where("id = 0").first().p_current
    )


def test_edge_case_rows_are_scored_and_retry_is_idempotent(spark, odd, tmp_path):
    first, retried = (
        joint_drift_run(spark, odd, str(tmp_path), n_rounds=1).toArrow()
        for _ in range(2)
    )
    assert_same_rows(retried, first)
    policies = brute.scored(odd).dropna(subset="policy_start")
    min_counts = pd.crosstab(
        policies.model_name, policies.policy_start > date(2023, 11, 30)
    ).min(axis=1)
    assert sorted(first["policy_id"].to_pylist()) == sorted(
        policies.policy_id[policies.model_name.map(min_counts) >= 5]
    )
    assert sorted(read_output_pandas(tmp_path / "drift_log").model_name) == sorted(
        min_counts.index[min_counts >= 5]
    )


def test_single_period_portfolio_returns_no_rows(spark, odd):
    assert (
        joint_drift_run(
            spark, odd, reference_end=date(2024, 12, 31), n_rounds=1
        ).count()
        == 0
    )


def test_training_state_has_one_row_per_learner_and_cell(spark, monkeypatch):
    def spy_best_tables(state_df, *args):
        state_sizes.append(tuple(state_df.agg(count("*"), F.sum("n")).first()))
        return original_best_tables(state_df, *args)

    original_best_tables = joint_drift._best_tables
    state_sizes = []
    monkeypatch.setattr(joint_drift, "_best_tables", spy_best_tables)
    df = spark.range(600).selectExpr(
        "id", "0 model", "id % 5 = 0 is_current", "string(id % 2) a", "string(id % 3) b"
    )
    assert (
        classify_periods(df, "id", ["a", "b"], ["model"], n_rounds=1)
        .scored.dropna()
        .count()
        == 600
    )
    assert state_sizes == [
        (2 * 3 * joint_drift.N_FOLDS, 600 * (joint_drift.N_FOLDS - 1))
    ]
