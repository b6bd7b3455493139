"""Tests that a penalised factor of any cardinality matches a dense fit, with the penalty tuned on the latest year."""

import json

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from ratecraft.operators import glm
from ratecraft.plans.territory.sector_model import sector_glm_release
from tests import brute
from tests.support import read_pandas, write_tables, read_output_pandas

FACTORS = ["area_band", "ncd_years", "convicted"]


def fit_dense_glm(matrix, levels, y, weight, penalty, power=1):
    """Fit a row-level GLM by Fisher scoring, with ridge-penalised one-hot levels. Logistic if ``power`` is None."""
    x = np.hstack([matrix, pd.get_dummies(levels, dtype=float)])
    ridge = penalty * (np.arange(x.shape[1]) >= matrix.shape[1])
    coefficients = np.zeros(x.shape[1])
    for _ in range(80):
        mean = (
            np.exp(x @ coefficients) if power else 1 / (1 + np.exp(-x @ coefficients))
        )
        slope, variance = (mean, mean**power) if power else (mean * (1 - mean),) * 2
        score = x.T @ (weight * (y - mean) * slope / variance) - ridge * coefficients
        coefficients += np.linalg.solve(
            (x.T * (weight * slope**2 / variance)) @ x + np.diag(ridge), score
        )
    return coefficients, mean


def test_release_matches_dense_glm_on_edge_case_data(spark, odd, tmp_path):
    policies = read_pandas(odd, "motor_policies")
    sectors = read_pandas(odd, "sectors").postcode_sector
    rows = policies.query("exposure_years > 0 and ncd_years <= 5").dropna(
        subset=["conviction_points", "vehicle_group"]
    )
    rows = rows[
        rows.area_band.isin(list("ABCDEF")) & rows.postcode_sector.isin(sectors)
    ]
    matrix = brute.build_design_matrix(
        rows.assign(convicted=rows.conviction_points > 0), FACTORS, ["vehicle_group"]
    )
    claims = rows.claim_count.to_numpy()
    exposure = rows.exposure_years.to_numpy()
    is_latest = rows.accident_year == 2024
    deviances = {}
    for penalty in (1, 10, 100, 1000):
        _, rates = fit_dense_glm(
            matrix,
            rows.postcode_sector,
            claims / exposure,
            exposure * ~is_latest.to_numpy(),
            penalty,
        )
        deviances[penalty] = brute.deviances(claims, rates * exposure)[is_latest].sum()
    best_penalty = min(deviances, key=deviances.get)
    coefficients, _ = fit_dense_glm(
        matrix, rows.postcode_sector, claims / exposure, exposure, best_penalty
    )
    terms = [
        *matrix.columns,
        *(("postcode_sector", sector) for sector in sorted(set(rows.postcode_sector))),
    ]
    default_terms = [
        *zip(FACTORS, "A00"),
        *(("postcode_sector", sector) for sector in sectors),
    ]

    table = (
        sector_glm_release(spark, odd, str(tmp_path))
        .toPandas()
        .set_index(["feature", "factor_level"])
    )
    assert table.relativity.to_dict() == approx(
        dict.fromkeys(default_terms, 1) | dict(zip(terms, np.exp(coefficients)))
    )
    is_sector = table.index.get_level_values(0) == "postcode_sector"
    expected_residuals = is_sector * table.penalty * np.log(table.relativity)
    assert (table.claims - table.fitted_claims).tolist() == approx(
        expected_residuals.tolist(), abs=1e-6
    )
    assert table.groupby("feature").exposure.sum().tolist() == approx(
        [exposure.sum()] * 6
    )
    assert read_output_pandas(tmp_path / "penalty_trials").set_index(
        "penalty"
    ).held_out_deviance.to_dict() == approx(deviances)
    assert json.loads((tmp_path / "fit.json").read_text())["rows_left_out"] == len(
        policies
    ) - len(rows)
    assert {"run_date", "run_id", "data_version"} < set(
        read_output_pandas(tmp_path / "factor_table")
    )


def test_single_year_uses_max_penalty_and_unconverged_fit_is_not_published(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(glm, "MAX_PASSES", 1)
    sectors = read_pandas(odd, "sectors")
    for name, policies in {
        "year": read_pandas(odd, "motor_policies").assign(accident_year=2024),
        "none": [],
    }.items():
        data_dir = write_tables(
            tmp_path / name, motor_policies=policies, sectors=sectors
        )
        table = sector_glm_release(spark, data_dir, str(tmp_path / "out")).toPandas()
        assert set(table.penalty) == {1000} and sum(
            table.feature == "postcode_sector"
        ) == len(sectors)
    assert not (tmp_path / "out/factor_table").exists()
