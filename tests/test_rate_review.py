"""End-to-end tests for the rate review: audit logging, the model validation gate and resuming after a failure."""

import json
import math

import numpy as np
import pytest
from pytest import approx

from ratecraft.operators.shapley import with_attributions
from ratecraft.plans.policies.preparation import MODEL_FEATURES, feature_table
from ratecraft.plans.review.rate_review import RateReview, rate_review
from ratecraft.sources.outputs import Run
from tests import brute
from tests.support import (
    read_pandas,
    load_saved_model,
    write_tables,
    read_output_pandas,
)


def test_review_resumes_after_failure_and_recalibrates_biased_model(
    spark, odd, tmp_path, monkeypatch
):
    policies = read_pandas(odd, "motor_policies")
    policies.loc[policies.accident_year == 2024, "claim_count"] += 1
    data_dir = write_tables(
        tmp_path / "data",
        motor_policies=policies,
        pricing_book=read_pandas(odd, "pricing_book"),
    )
    out_dir = tmp_path / "out"

    def bound(review):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(RateReview, "bound", bound)
        rate_review(spark, data_dir, str(out_dir), n_trials=2)
    failed_run = read_output_pandas(out_dir / "audit_log").iloc[0]
    model_files = set(out_dir.glob("models/**/*.parquet"))
    assert (
        "stopped for the test" in failed_run.failure
        and failed_run.test_year == 2024
        and failed_run.verdict is None
    )

    audit = rate_review(spark, data_dir, str(out_dir), n_trials=2).first()
    assert model_files == set(out_dir.glob("models/**/*.parquet"))
    eligible = policies.query(
        "exposure_years > 0 and policy_status in ('in-force', 'expired')"
    )
    sizes = [
        len(eligible.query(condition))
        for condition in ("accident_year < 2024", "accident_year == 2024")
    ]
    assert audit[:4] == (
        2024,
        *sizes,
        len(
            eligible.query("accident_year == 2023 and claim_count > 0 and incurred > 0")
        ),
    )
    scores = read_output_pandas(out_dir / "test_year_scores").set_index("policy_id")
    expected = scores.freq_pred * scores.exposure_years
    claims = scores.query("claim_count > 0 and incurred > 0")
    assert audit.test_deviance == approx(
        brute.deviances(scores.claim_count, expected).sum()
        / scores.exposure_years.sum()
    )
    assert audit.generalisation_gap == approx(
        audit.test_deviance
        - read_output_pandas(out_dir / "validation_folds").deviance.mean()
    )
    assert audit.sev_rmse == approx(
        math.sqrt(
            np.mean((claims.incurred / claims.claim_count - claims.sev_pred) ** 2)
        )
    )
    assert audit.balance_ratio == approx(scores.claim_count.sum() / expected.sum())

    assert (audit.verdict, audit.stopped, audit.enbp_violations) == (
        "RECALIBRATE",
        False,
        0,
    )
    assert audit.expected_lr <= 0.72 + 1e-8 and audit.expected_retention >= 0.85 - 1e-8
    published = read_output_pandas(out_dir / "pure_premiums").set_index("policy_id")
    assert published.freq_pred @ scores.exposure_years == approx(
        scores.claim_count.sum()
    )
    (log_entry,) = read_output_pandas(out_dir / "audit_log").itertuples()
    assert (
        log_entry.failure is None
        and json.loads(log_entry.settings)["review_settings"]["n_trials"] == 2
    )


def test_refit_verdict_publishes_no_prices(spark, odd, tmp_path):
    audit = rate_review(spark, odd, str(tmp_path), n_trials=1).first()
    assert audit[-5:] == ("REFIT", True, None, None, None)
    assert (tmp_path / "audit_log").exists() and not (
        tmp_path / "policy_prices"
    ).exists()


def test_changed_input_starts_new_review_and_short_history_skips_cv(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        RateReview, "stages", lambda review: [review.ingest, review.tune, review.train]
    )
    policies = read_pandas(odd, "motor_policies")
    book = read_pandas(odd, "pricing_book")
    for rows in (policies, policies.query("accident_year >= 2021")):
        rate_review(
            spark,
            write_tables(tmp_path, motor_policies=rows, pricing_book=book),
            str(tmp_path),
            n_trials=1,
        )
    short, full = (
        read_output_pandas(tmp_path / "audit_log")
        .sort_values("n_training_rows")
        .itertuples()
    )
    assert (
        full.mean_cv_deviance > 0
        and full.validation_note is None
        and full.frequency_model != short.frequency_model
    )
    assert (
        math.isnan(short.mean_cv_deviance) and "too few years" in short.validation_note
    )


def test_large_book_model_beats_baseline_and_relativities_match_row_level_reference(
    spark, large, tmp_path
):
    audit = rate_review(spark, large, str(tmp_path)).first()
    train_df = (
        feature_table(Run.start(spark, "reading", str(tmp_path)))
        .read()
        .where("accident_year < 2024")
    )
    model = load_saved_model(
        tmp_path / read_output_pandas(tmp_path / "audit_log").frequency_model[0]
    )
    rows = with_attributions(train_df, model, MODEL_FEATURES).toPandas()
    scores = read_output_pandas(tmp_path / "test_year_scores")
    baseline = (
        rows.claim_count.sum() / rows.exposure_years.sum() * scores.exposure_years
    )
    assert audit.n_training_rows == len(rows) >= 100_000
    assert (
        audit.test_deviance
        < brute.deviances(scores.claim_count, baseline).sum()
        / scores.exposure_years.sum()
    )

    regions = rows.eval("weighted = phi_region_code * exposure_years").groupby(
        "region_code"
    )
    mean = regions.weighted.sum() / regions.exposure_years.sum()
    std_error = regions.phi_region_code.sem()
    base_level = regions.exposure_years.sum().idxmax()
    actual = (
        read_output_pandas(tmp_path / "relativities")
        .query("feature == 'region_code'")
        .set_index("factor_level")
    )
    margin = (
        1.96
        * np.hypot(std_error, std_error[base_level])
        * (std_error.index != base_level)
    )
    assert actual.n_obs.to_dict() == regions.size().to_dict()
    assert actual.relativity.to_dict() == approx(
        np.exp(mean - mean[base_level]).to_dict()
    )
    assert np.log(actual.upper_ci / actual.relativity).to_dict() == approx(
        margin.to_dict(), rel=1e-4
    )
