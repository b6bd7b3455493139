"""Test that data-parallel training takes few passes and reads only the data needed to select splits."""

import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from pytest import approx

from ratecraft.operators import boosting
from ratecraft.operators.binning import Bins
from ratecraft.operators.boosting import RatingCells, Trial
from ratecraft.operators.families import LogLink, Response
from ratecraft.operators.growing import BoostSettings
from ratecraft.operators.resident import ResidentBlocks
from ratecraft.plans.boosted import training
from ratecraft.session import configured
from tests import brute
from tests.test_boosting import fit_reference_boosting

FEATURES, N_LEVELS = list("abcd"), 10
N_CELLS = N_LEVELS ** len(FEATURES)


@pytest.fixture(scope="module")
def rows():
    """Generate three years of data with the same rating cells each year, most with no claims."""
    levels = [*[range(N_LEVELS)] * len(FEATURES), range(3)]
    pdf = pd.MultiIndex.from_product(levels, names=[*FEATURES, "year"]).to_frame(
        index=False
    )
    mean = 0.05 * np.exp(1.0 * (pdf.a > 6) + 0.8 * (pdf.b < 3) + 0.6 * (pdf.c > 4))
    return pdf.assign(w=1.0, y=np.random.default_rng(6).poisson(mean))


@pytest.fixture(scope="module")
def cells(spark, rows):
    df = spark.createDataFrame(rows)
    return RatingCells.of(
        df, Response.frequency("y", "w"), Bins.learn(df, FEATURES), col("year")
    )


@pytest.fixture
def passes(spark, monkeypatch):
    """Force the data-parallel training path used for large portfolios and record each pass's requests."""

    def record_requests(blocks, requests):
        requests_by_pass.append(requests)
        return original_add_up(blocks, requests)

    original_add_up = ResidentBlocks.add_up
    requests_by_pass = []
    monkeypatch.setattr(ResidentBlocks, "add_up", record_requests)
    monkeypatch.setattr(boosting, "_LOOK_AHEAD_BYTES", 0)
    with configured(spark, {boosting.DATA_PARALLEL_CONF_KEY: "true"}):
        yield requests_by_pass


def reference_deviance(rows, trial, power=1.0):
    """Compute a trial's validation deviance using an exhaustive row-level split search."""
    splits = [rows[name] > cut for name in FEATURES for cut in range(N_LEVELS - 1)]
    predictions = fit_reference_boosting(
        rows, rows.year.isin(trial.train), power, trial.settings, splits
    )
    return np.average(
        brute.deviances(rows.y, predictions, power), weights=rows.year.isin(trial.valid)
    )


def test_folds_with_same_training_config_share_model_and_scan_only_training_cells(
    rows, cells, passes, monkeypatch
):
    def record_bytes_read(blocks, requests):
        bytes_read.append(
            blocks._blocks.map(lambda block: len(pickle.dumps(block))).sum()
        )
        return original_add_up(blocks, requests)

    original_add_up = ResidentBlocks.add_up
    bytes_read = []
    monkeypatch.setattr(ResidentBlocks, "add_up", record_bytes_read)
    trials = [
        Trial([0], [year], BoostSettings(n_trees=2, tree_depth=2)) for year in (1, 2)
    ]
    fits = cells.boost(trials)
    assert {len(requests) for requests in passes} == {1}
    assert max(bytes_read[:-1]) < (len(FEATURES) + 9) * N_CELLS
    assert [fit.deviance for fit in fits] == approx(
        [reference_deviance(rows, trial) for trial in trials], rel=1e-10
    )
    assert all(tree.leaf_weights.sum() == N_CELLS for fit in fits for tree in fit.trees)


def test_severity_losses_share_passes(spark, odd, passes):
    training.severity_loss_comparison(spark, odd, settings=BoostSettings(n_trees=1))
    assert len(passes) == 5 + 1


def test_batched_losses_match_standalone_fits(spark, rows, passes):
    df = spark.createDataFrame(rows.assign(y=rows.y + 0.5).reset_index())
    families = [LogLink(2.0), LogLink(0.0)]
    common_args = FEATURES, "index", BoostSettings(n_trees=3, tree_depth=2)
    batched_models = boosting.boost_losses_with_early_stopping(
        df, Response.severity("y", "w"), families, *common_args
    )
    for family, batched in zip(families, batched_models, strict=True):
        standalone = boosting.boost_with_early_stopping(
            df, Response(family, "y", "w"), *common_args
        )
        for tree, expected in zip(batched.trees, standalone.trees, strict=True):
            assert tree.splits == expected.splits and tree.leaf_values == approx(
                expected.leaf_values
            )


def test_speculative_splits_reduce_passes_without_changing_results(rows, cells, passes):
    trial = Trial(
        [0, 1], [2], BoostSettings(n_trees=12, tree_depth=4, learning_rate=0.1)
    )
    (fit,) = cells.boost([trial])
    assert len(passes) <= 12 * 2
    assert fit.deviance == approx(reference_deviance(rows, trial), rel=1e-10)


def test_features_are_preserved_when_packed_bin_codes_exceed_one_integer(spark):
    rng = np.random.default_rng(7)
    features = [f"x{i}" for i in range(24)]
    wide_pdf = pd.DataFrame(
        rng.integers(0, 6, (500, len(features))), columns=features
    ).assign(w=rng.uniform(1, 2, 500))
    wide_pdf["y"] = rng.poisson(
        np.exp(
            1.0 * (wide_pdf.x0 > 2)
            + 1.0 * (wide_pdf.x20 > 3)
            - 1.0 * (wide_pdf.x23 > 1)
        )
    )
    df = spark.createDataFrame(wide_pdf)
    settings = BoostSettings(n_trees=4, tree_depth=3)
    model = boosting.boost_single_model(
        df, Response.frequency("y", "w"), features, settings
    ).model()
    splits = [wide_pdf[name] > cut for name in features for cut in range(5)]
    expected = fit_reference_boosting(
        wide_pdf.assign(y=wide_pdf.y / wide_pdf.w), 1, 1.0, settings, splits
    )
    assert [mean for (mean,) in df.select(model.predict()).collect()] == approx(
        expected
    )


def test_early_stopping_skips_aggregation_for_remaining_trees(spark, rows, passes):
    noise_pdf = (
        rows[::20]
        .reset_index()
        .assign(y=lambda pdf: np.random.default_rng(8).gamma(2, size=len(pdf)))
    )
    args = (
        spark.createDataFrame(noise_pdf),
        Response.severity("y", "w"),
        FEATURES,
        "index",
        BoostSettings(300, 1, 0.5),
    )
    model = boosting.boost_with_early_stopping(*args)
    assert len(passes) < len(model.trees) + 60 < 300
    with configured(spark, {boosting.DATA_PARALLEL_CONF_KEY: "false"}):
        single_task_model = boosting.boost_with_early_stopping(*args)
    assert [tree.splits for tree in model.trees] == [
        tree.splits for tree in single_task_model.trees
    ]
