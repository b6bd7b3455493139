"""Boosting's driver traffic and task memory do not scale with the number of trials, tasks or bin pairs."""

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql.functions import col
from pytest import approx

from ratecraft.operators import boosting, resident
from ratecraft.operators.boosting import Trial, boost
from ratecraft.operators.families import Response
from ratecraft.operators.growing import BoostSettings
from ratecraft.operators.joins import BROADCAST_SETTING
from ratecraft.operators.resident import ResidentBlocks
from ratecraft.plans.attribution import factors
from ratecraft.plans.boosted import training
from ratecraft.plans.intervals import release
from ratecraft.session import configured

TWO_TREES = BoostSettings(n_trees=2)
# Histogram size for one side of a tree's last split: gradient and Hessian for 8 leaves and 250 bins.
ONE_SIDE = 2 * 8 * 250


@pytest.fixture
def answers(spark, monkeypatch):
    """Force data-parallel training and record how many values each pass returns to the driver per trial."""

    def add_up_spy(blocks, requests):
        sums = original_add_up(blocks, requests)
        sizes.append(sum(map(np.size, sums)) / len(requests))
        return sums

    original_add_up, sizes = ResidentBlocks.add_up, []
    monkeypatch.setattr(ResidentBlocks, "add_up", add_up_spy)
    monkeypatch.setattr(boosting, "_LOOK_AHEAD_BYTES", 0, raising=False)
    with configured(spark, {boosting.DATA_PARALLEL_CONF_KEY: "true"}):
        yield sizes


def fit_on_yearly_cells(spark, trials):
    """Fit the trials on six years of synthetic data with the same 400 cells in each year."""
    rng = np.random.default_rng(5)
    cells = pd.MultiIndex.from_product(
        [range(20), range(20), range(6)], names=["a", "b", "year"]
    ).to_frame(index=False)
    pdf = cells.assign(
        w=1.0,
        y=rng.poisson(np.exp(0.8 * (cells.a > 12) * (cells.b < 5) + 0.02 * cells.b)),
    )
    return boost(
        spark.createDataFrame(pdf),
        Response.frequency("y", "w"),
        ["a", "b"],
        col("year"),
        trials,
    )


def test_small_tuning_trials_merge_years_and_skip_distributed_aggregation(
    spark, answers
):
    trials = [
        Trial(range(5), [5], BoostSettings(n_trees=3, tree_depth=depth))
        for depth in (2, 7)
    ]
    with configured(
        spark, {boosting.DATA_PARALLEL_CONF_KEY: "auto", BROADCAST_SETTING: "40000"}
    ):
        local_fits = fit_on_yearly_cells(spark, trials)
    assert not answers
    for local, distributed in zip(
        local_fits, fit_on_yearly_cells(spark, trials), strict=True
    ):
        assert [tree.splits for tree in distributed.trees] == [
            tree.splits for tree in local.trees
        ]
        assert [*distributed.deviances, distributed.ae_ratio] == approx(
            [*local.deviances, local.ae_ratio], rel=1e-10
        )


def test_folds_are_partitioned_across_tasks(spark, answers, monkeypatch):
    def record_fold_counts(blocks):
        fold_counts.extend(
            blocks._blocks.mapPartitions(
                lambda part: [len({block["number"] for block in part})]
            ).collect()
        )
        return blocks

    fold_counts = []
    monkeypatch.setattr(ResidentBlocks, "__enter__", record_fold_counts)
    monkeypatch.setattr(boosting, "_n_tasks", lambda cells: 4)
    fit_on_yearly_cells(
        spark,
        [Trial(range(year), [year], BoostSettings(n_trees=1)) for year in range(2, 6)],
    )
    assert fold_counts == [1] * 4


def test_large_partial_sums_are_reduced_before_collect(spark, monkeypatch):
    def collect_spy(rdd):
        result_counts.append(len(collected := original_collect(rdd)))
        return collected

    original_collect = RDD.collect
    result_counts = []
    large_size = resident._MAX_DIRECT_BYTES // 8
    with ResidentBlocks(
        spark.range(0, 100, 1, 4),
        lambda size, block: [np.full(size, block["id"].sum())],
        part_bytes=lambda size, n_tasks: 8 * size * n_tasks,
    ) as blocks:
        monkeypatch.setattr(RDD, "collect", collect_spy)
        assert all((blocks.add_up(size)[0] == 4950).all() for size in (1, large_size))
    assert result_counts == [4, 1]


def test_walk_forward_cv_collects_one_side_per_split(spark, odd, answers):
    training.walk_forward_cv(spark, odd, settings=TWO_TREES)
    assert 0 < max(answers) < ONE_SIDE


def test_severity_model_collects_one_side_per_split(spark, odd, answers):
    training.boost_severity(spark, odd, settings=TWO_TREES)
    assert 0 < max(answers) < ONE_SIDE


@pytest.fixture
def two_trees(monkeypatch):
    """Limit training to two trees for jobs that do not accept a settings argument."""
    monkeypatch.setattr(
        boosting,
        "Trial",
        lambda train, valid=(), settings=None: Trial(train, valid, TWO_TREES),
    )


def test_premium_relativities_training_collects_one_side_per_split(
    spark, odd, answers, two_trees
):
    factors.boosted_premium_relativities(spark, odd)
    assert 0 < max(answers) < ONE_SIDE


def test_validation_optimism_collects_one_side_per_split(spark, odd, answers):
    training.validation_optimism(spark, odd, settings=TWO_TREES)
    assert 0 < max(answers) < ONE_SIDE


def test_interval_model_collects_one_side_per_split(spark, odd, answers, two_trees):
    release.conformal_interval_release(spark, odd)
    assert 0 < max(answers) < ONE_SIDE


def test_feature_importance_collects_one_side_per_split(spark, odd, answers):
    training.feature_importance(spark, odd, settings=TWO_TREES)
    assert 0 < max(answers) < ONE_SIDE


def test_frequency_model_collects_one_side_per_split(spark, odd, answers):
    training.boost_frequency(spark, odd, settings=TWO_TREES)
    assert 0 < max(answers) < ONE_SIDE
