"""Test histogram-based boosting against a row-level reference and evaluate models on held-out years."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, least, lit
from pytest import approx

from ratecraft.operators import boosting, resident, validation
from ratecraft.operators.binning import Bins
from ratecraft.operators.boosting import Trial, boost, boost_single_model
from ratecraft.operators.families import LogLink, Response
from ratecraft.operators.growing import BoostSettings
from ratecraft.operators.joins import BROADCAST_SETTING
from ratecraft.operators.resident import ResidentBlocks
from ratecraft.plans.boosted import training
from ratecraft.plans.boosted.challenger import gbm_challenger_review
from ratecraft.plans.boosted.scoring import batch_scoring
from ratecraft.plans.inputs import RATING_FEATURES, load_exposed_policies
from ratecraft.session import configured
from ratecraft.sources.outputs import read_output
from tests import brute
from tests.support import (
    assert_same_rows,
    read_pandas,
    load_saved_model,
    write_tables,
    read_output_pandas,
)

FEW_TREES = BoostSettings(n_trees=6, tree_depth=3, learning_rate=0.3, l2_penalty=2.0)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "age": rng.integers(0, 9, 600).astype(float),
            "area": rng.choice(["a", "b", "c", None], 600),
        }
    )
    pdf["age"] = pdf.age.mask(rng.random(600) < 0.1)
    mean = np.exp(0.8 * (pdf.age > 5) * (pdf.area == "b") + 0.7 * pdf.age.isna())
    return pdf.assign(
        w=rng.uniform(0.5, 2, 600),
        y=rng.gamma(2, mean / 2),
        part=np.arange(600) % 3,
        constant=1,
    )


def fit_reference_boosting(rows, train_mask, power, settings, splits=None):
    """Run Newton boosting with an exhaustive row-level split search and return the predictions."""
    splits = splits or [rows.age > cut for cut in range(-1, 8)] + [
        rows.area == area for area in "abc"
    ]
    y = rows.y.to_numpy()
    w = (rows.w * train_mask).to_numpy()
    mu = np.full(len(rows), np.average(y, weights=w))
    for _ in range(settings.n_trees):
        neg_gradient, hessian = w * (y - mu) * mu ** (1 - power), w * (
            (2 - power) * mu + (power - 1) * y
        ) * mu ** (1 - power)

        def compute_leaf_values(ids):
            return np.bincount(ids, neg_gradient) / (
                np.bincount(ids, hessian) + settings.l2_penalty
            )

        leaf_ids = np.zeros(len(rows), int)
        for _ in range(settings.tree_depth):
            leaf_ids = max(
                (2 * leaf_ids + split.to_numpy() for split in splits),
                key=lambda ids: compute_leaf_values(ids)[ids] @ neg_gradient,
            )
        mu = mu * np.exp(
            settings.learning_rate * compute_leaf_values(leaf_ids)[leaf_ids]
        )
    return mu


@pytest.mark.parametrize("power", [1.0, 1.5, 2.0])
def test_histogram_boosting_matches_row_level_reference(
    spark, as_if_large, rows, power
):
    df = spark.createDataFrame(rows)
    response = Response(LogLink(power), col("y") * col("w"), "w")
    (fit,) = boost(
        df,
        response,
        ["age", "area", "constant"],
        col("part"),
        [Trial([0, 1], [2], FEW_TREES)],
    )
    expected = fit_reference_boosting(rows, rows.part < 2, power, FEW_TREES)
    valid_mask = rows.part == 2
    assert [mean for (mean,) in df.select(fit.model().predict()).collect()] == approx(
        expected
    )
    assert fit.deviance == approx(
        np.average(
            brute.deviances(rows.y, expected, power), weights=rows.w * valid_mask
        )
    )
    assert fit.importances()["constant"] == 0
    assert all(tree.leaf_weights.sum() == 400 for tree in fit.trees)


@pytest.mark.parametrize("broadcast_bytes", ["0", "10000000"])
def test_split_search_is_exhaustive_for_large_feature_space(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 7)
    rng = np.random.default_rng(4)
    features = list("abcde")
    pdf = pd.DataFrame(rng.integers(0, 12, (20_000, 5)), columns=features).assign(w=1.0)
    pdf["y"] = rng.poisson(
        np.exp(0.9 * (pdf.a > 8) * (pdf.b < 3) + 0.03 * pdf.c - 0.2 * (pdf.e == 0))
    )
    df = spark.createDataFrame(pdf)
    with configured(spark, {BROADCAST_SETTING: broadcast_bytes}):
        model = boost_single_model(
            df, Response.frequency("y", "w"), features, FEW_TREES
        ).model()
    expected = fit_reference_boosting(
        pdf,
        1,
        1.0,
        FEW_TREES,
        [pdf[name] > cut for name in features for cut in range(11)],
    )
    assert df.select(model.predict()).toPandas().iloc[:, 0].to_numpy() == approx(
        expected
    )


@pytest.fixture
def tasks_by_pass(monkeypatch):
    def record_task_count(blocks, request):
        task_counts.append(blocks.n_tasks)
        return original_add_up(blocks, request)

    original_add_up = ResidentBlocks.add_up
    task_counts = []
    monkeypatch.setattr(ResidentBlocks, "add_up", record_task_count)
    return task_counts


def test_data_parallel_training_grows_two_levels_per_pass_and_matches_single_task(
    spark, odd, tasks_by_pass
):
    def fit_predict():
        return training.boost_frequency(
            spark, odd, settings=BoostSettings(n_trees=8)
        ).toArrow()

    single_task_predictions = fit_predict()
    with configured(spark, {boosting.DATA_PARALLEL_CONF_KEY: "true"}):
        assert_same_rows(fit_predict(), single_task_predictions)
    assert tasks_by_pass == [2] * (8 * 3 + 1)


def test_partitions_by_cell_or_trial_to_maximise_parallelism(
    spark, rows, monkeypatch, tasks_by_pass
):
    df = spark.createDataFrame(rows)
    cells = boosting.RatingCells.of(
        df, Response.frequency("y", "w"), Bins.learn(df, ["age", "area"]), lit(0)
    )
    monkeypatch.setattr(boosting, "_CELLS_PER_TASK", cells.cells.count() - 1)
    trial = Trial([0], settings=replace(FEW_TREES, n_trees=1))
    cells.boost([trial, trial])
    with configured(spark, {boosting.DATA_PARALLEL_CONF_KEY: "false"}):
        cells.boost([trial])
    assert not tasks_by_pass
    cells.boost([trial])
    assert set(tasks_by_pass) == {2}


@pytest.mark.parametrize("is_binary", [False, True])
def test_batched_heterogeneous_trials_match_standalone_fits(
    spark, rows, monkeypatch, is_binary
):
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 4)
    df = spark.createDataFrame(rows.assign(high=(rows.y > 1).astype(int)))
    response = (
        Response.probability("high") if is_binary else Response.frequency("y", "w")
    )
    cells = boosting.RatingCells.of(
        df, response, Bins.learn(df, ["age", "area"]), col("part")
    )
    trials = [
        Trial([0], [1], replace(FEW_TREES, n_trees=3, tree_depth=2)),
        Trial([0, 1], [2], FEW_TREES),
    ]
    with configured(spark, {boosting.DATA_PARALLEL_CONF_KEY: "true"}):
        batched_fits = cells.boost(trials)
    for batched, standalone in zip(batched_fits, cells.boost(trials), strict=True):
        assert [*batched.deviances, batched.ae_ratio] == approx(
            [*standalone.deviances, standalone.ae_ratio]
        )


@pytest.mark.parametrize("is_spread", ["true", "false"])
def test_folds_share_cells_and_passes_but_use_separate_bins(
    spark, rows, tasks_by_pass, is_spread
):
    shifted = rows.assign(
        age=rows.age + 3 * rows.part,
        area=rows.area.mask((rows.part == 0) & (rows.area == "a"), "c"),
    )
    df = spark.createDataFrame(shifted)
    response = Response.frequency("y", "w")
    part_col = col("part")
    trials = [
        Trial([0], [1], FEW_TREES),
        Trial([9], [1], FEW_TREES),
        Trial([0, 1], [2], FEW_TREES),
    ]
    with configured(spark, {boosting.DATA_PARALLEL_CONF_KEY: is_spread}):
        first, failed, last = boosting.boost_folds(
            df, response, ["age", "area"], part_col, trials, max_cuts=3
        )
    assert failed.failure and all(
        first.bins.splits[name] != last.bins.splits[name] for name in ("age", "area")
    )
    assert len(tasks_by_pass) == (6 * 2 + 1 if is_spread == "true" else 0)
    for batched in (first, last):
        (standalone,) = boost(
            df, response, ["age", "area"], part_col, [batched.trial], max_cuts=3
        )
        assert batched.bins == standalone.bins
        assert [*batched.deviances, batched.ae_ratio] == approx(
            [*standalone.deviances, standalone.ae_ratio]
        )


def test_resident_blocks_tree_aggregation_survives_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(resident, "FEW_TASKS", 2)
    df = spark.range(0, 1200, 1, 12).where("id < 1000")
    with ResidentBlocks(
        df,
        lambda scale, block: [scale * block["id"].sum()],
        lambda step, block: {"id": block["id"] + step},
    ) as blocks:
        assert blocks.add_up(1) == [499_500]
        blocks.advance(0.5)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert blocks.add_up(2) == [1_000_000]


def test_high_cardinality_factor_is_encoded_with_lookup_join(spark):
    df = spark.range(700).selectExpr("if(id = 0, null, concat('r', id)) as region")
    bins = Bins.learn(df.where("region != 'r5'"), ["region"])
    encoded_df = bins.with_codes(df)
    expected = {
        split.category: code
        for code, split in enumerate(bins.splits["region"], start=1)
    }
    assert dict(encoded_df.collect()) == expected | {None: 0, "r5": 0}
    assert "array_position" not in encoded_df._jdf.queryExecution().toString()


def test_learns_rates_for_rare_levels_of_high_cardinality_factor(spark):
    rates = [0.2] * 100 + [0.05, 0.5] * 10
    regions = pd.DataFrame(
        {
            "region": [f"r{n}" for n in range(120)],
            "w": 500.0,
            "y": np.multiply(rates, 500),
        }
    )
    df = spark.createDataFrame(pd.concat([regions, regions[:100]]))
    model = boost_single_model(
        df, Response.frequency("y", "w"), ["region"], BoostSettings(100, 5, 0.3)
    ).model()
    assert [rate for (rate,) in df.select(model.predict()).collect()][:120] == approx(
        rates, rel=0.02
    )


def test_failed_trials_are_recorded_without_aborting_others(spark, rows):
    trials = [
        Trial([0], [1], replace(FEW_TREES, learning_rate=1e9)),
        Trial([7], [1]),
        Trial([0], [1], FEW_TREES),
    ]
    fits = boost(
        spark.createDataFrame(rows),
        Response.frequency("y", "w"),
        ["age"],
        col("part"),
        trials,
    )
    results = validation.trial_table(spark, fits).collect()
    outcomes = [
        {row.failure is None, row.deviance is not None, row.is_best} for row in results
    ]
    assert outcomes == [{False}, {False}, {True}]


def test_bins_numeric_features_by_quantile_and_keeps_all_categories(spark):
    df = spark.range(1000).select(
        "id", least("id", lit(600)).cast("string").alias("name")
    )
    splits = Bins.learn(df, ["id", "name"], max_cuts=4).splits
    assert [split.threshold for split in splits["id"]] == [249, 499, 749]
    assert {split.category for split in splits["name"]} == set(map(str, range(601)))


def test_frequency_model_beats_baseline_on_held_out_year(spark, large, tmp_path):
    predictions = training.boost_frequency(spark, large, str(tmp_path)).toPandas()
    policies = predictions.merge(read_pandas(large, "motor_policies"), on="policy_id")
    train = policies[~policies.is_test]
    test = policies[policies.is_test]
    baseline_claims = (
        train.claim_count.sum() / train.exposure_years.sum() * test.exposure_years
    )
    assert train.expected_claims.sum() == approx(train.claim_count.sum(), rel=0.005)
    deviance, baseline = (
        brute.deviances(test.claim_count, mean).sum()
        for mean in (test.expected_claims, baseline_claims)
    )
    assert deviance < 0.95 * baseline
    assert (
        policies.groupby(list(RATING_FEATURES), dropna=False).freq_rate.nunique().max()
        == 1
    )
    rescored_df = load_exposed_policies(spark, large).select(
        load_saved_model(tmp_path / "model").predict()
    )
    assert (rescored_df.toPandas().iloc[:, 0] == predictions.freq_rate).all()


@pytest.mark.parametrize("job", [training.boost_frequency, training.boost_severity])
def test_held_out_year_does_not_leak_into_training(spark, odd, tmp_path, job):
    policies = read_pandas(odd, "motor_policies")
    policies.loc[policies.accident_year == 2024, ["claim_count", "incurred"]] = (
        3,
        9999.0,
    )
    predictions = job(spark, odd, settings=FEW_TREES).toArrow()
    assert_same_rows(
        job(spark, write_tables(tmp_path, motor_policies=policies), settings=FEW_TREES),
        predictions,
    )
    assert np.isfinite(np.log(predictions.column(2))).all()


def test_severity_model_is_balanced_and_beats_baseline(spark, medium):
    train = (
        training.boost_severity(spark, medium)
        .where("is_training")
        .toPandas()
        .merge(read_pandas(medium, "motor_policies"))
    )
    severity = train.incurred / train.claim_count
    claims = train.claim_count
    assert np.average(severity / train.sev_pred, weights=claims) == approx(1, abs=0.1)
    assert (
        brute.deviances(severity, train.sev_pred, 2) @ claims
        < brute.deviances(severity, np.average(severity, weights=claims), 2) @ claims
    )


def test_walk_forward_folds_are_scored_on_validation_year(spark, odd):
    policies = read_pandas(odd, "motor_policies").query("exposure_years > 0")
    folds = training.walk_forward_cv(spark, odd, settings=FEW_TREES).toPandas()
    assert list(zip(folds.train_end_year, folds.valid_year)) == [
        (2020, 2022),
        (2021, 2023),
        (2022, 2024),
    ]
    for fold in folds.itertuples():
        train = policies[policies.accident_year <= fold.train_end_year]
        valid = policies[policies.accident_year == fold.valid_year]
        baseline_claims = (
            train.claim_count.sum() / train.exposure_years.sum() * valid.exposure_years
        )
        baseline = (
            brute.deviances(valid.claim_count, baseline_claims).sum()
            / valid.exposure_years.sum()
        )
        assert (fold.n_train, fold.n_valid, fold.baseline_deviance) == approx(
            (len(train), len(valid), baseline)
        )
        assert (fold.mean_deviance, fold.sd_deviance) == approx(
            (folds.deviance.mean(), folds.deviance.std(ddof=0))
        )


def test_tuned_hyperparameters_beat_baseline(spark, medium, tmp_path):
    trials = training.tune_frequency_model(spark, medium, str(tmp_path)).toPandas()
    ranges = {
        "n_trees": (200, 600),
        "tree_depth": (4, 7),
        "learning_rate": (0.02, 0.15),
        "l2_penalty": (1, 10),
    }
    assert len(trials.drop_duplicates(list(ranges))) == 20
    assert all(
        trials[name].between(*bounds).all() and trials[name].nunique() > 3
        for name, bounds in ranges.items()
    )
    assert (
        trials.deviance[trials.is_best].item()
        == trials.deviance.min()
        < trials.baseline_deviance.min()
    )
    assert set(read_output_pandas(tmp_path / "setting_influence").setting) == set(
        ranges
    )


def test_feature_importance_ranks_true_predictor_first(spark, odd):
    ranking = training.feature_importance(spark, odd, settings=FEW_TREES).toPandas()
    assert (ranking.feature[0], len(ranking), ranking.importance.sum()) == (
        "driver_age",
        7,
        approx(100),
    )


def test_challenger_review(spark, odd, tmp_path):
    factors = ["area_band", "conviction_points"]
    numeric_cols = ["driver_age", "vehicle_group", "ncd_years"]
    policies = (
        read_pandas(odd, "motor_policies")
        .query("exposure_years > 0")
        .dropna(subset=factors + numeric_cols)
    )
    policies = policies[policies.area_band.isin(list("ABCDEF"))]
    train = policies.query("accident_year < 2024")
    test = policies.query("accident_year == 2024")
    review = gbm_challenger_review(spark, odd, str(tmp_path), n_trials=2).first()
    challenger = load_saved_model(tmp_path / "challenger").predict()
    rates = {
        "glm": np.exp(
            brute.build_design_matrix(test, factors, numeric_cols)
            @ brute.fit_poisson_glm(train, factors, numeric_cols).coefficients
        ),
        "gbm": test.policy_id.map(
            dict(
                load_exposed_policies(spark, odd)
                .select("policy_id", challenger)
                .collect()
            )
        ),
    }
    assert review[:3] == (2024, len(train), len(test))
    for model, rate in rates.items():
        deviance = brute.deviances(
            test.claim_count, rate.to_numpy() * test.exposure_years
        ).sum()
        assert review[f"{model}_deviance"] == approx(
            deviance / test.exposure_years.sum()
        )
        assert review[f"{model}_gini"] == approx(
            brute.lorenz_gini(rate, test.claim_count == 0, test.claim_count > 0)
        )
    outputs = {path.name for path in tmp_path.iterdir()}
    assert outputs >= {
        "validation_folds",
        "tuning_trials",
        "feature_importance",
        "double_lift",
        "severity_errors.json",
    }


def test_batch_scoring_is_idempotent(spark, odd, tmp_path):
    first_run = batch_scoring(spark, odd, str(tmp_path)).toArrow()
    assert_same_rows(batch_scoring(spark, odd, str(tmp_path)), first_run)
    assert list(read_output_pandas(tmp_path / "violations").level) == ["G"]


def test_batch_scoring_validates_schema_per_file(spark, odd, tmp_path):
    tables = {
        name: read_pandas(odd, name) for name in ("motor_policies", "boosted_trees")
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    valid_pdf = pd.DataFrame([dict.fromkeys(RATING_FEATURES, 3)]).assign(
        area_band="A", policy_id="p", exposure_years=1.0
    )
    feed_dir = tmp_path / "in/bordereaux.parquet"
    out_dir = tmp_path / "out"
    feed_dir.mkdir()

    def score_batches(**batches):
        for month, (name, pdf) in enumerate(batches.items(), start=1):
            pdf.assign(batch_date=date(2025, month, 1)).to_parquet(
                feed_dir / f"{name}.parquet"
            )
        return sorted(
            row.batch_date.month
            for row in batch_scoring(spark, data_dir, str(out_dir)).collect()
        )

    assert score_batches(
        a=valid_pdf.drop(columns="driver_age"),
        b=valid_pdf,
        c=valid_pdf.assign(ncd_years="three"),
    ) == [2]
    actual = {
        (row.batch_date.month, row.feature, row.problem)
        for row in read_output_pandas(out_dir / "violations").itertuples()
    }
    assert actual == {
        (1, "driver_age", "missing_column"),
        (3, "ncd_years", "wrong_kind"),
    }
    assert score_batches(a=valid_pdf, b=valid_pdf.drop(columns="driver_age")) == [1]
    assert [
        row.batch_date.month
        for row in read_output(spark, str(out_dir / "scores"), "batch_date").collect()
    ] == [1]


def test_reporting_gap_is_never_shortened(spark, odd):
    policies = (
        read_pandas(odd, "motor_policies")
        .query("exposure_years > 0")
        .dropna(subset="policy_start")
    )
    folds = training.reporting_gap_validation(
        spark, odd, gap_months=[6, 600], settings=FEW_TREES
    ).collect()
    assert sorted(fold[:3] for fold in folds) == [
        (year, 6, date(year - 1, 7, 1)) for year in (2022, 2023, 2024)
    ]
    for fold in folds:
        train = policies[policies.policy_start < fold.train_before]
        valid = policies[
            [start.year == fold.valid_year for start in policies.policy_start]
        ]
        baseline_claims = (
            train.claim_count.sum() / train.exposure_years.sum() * valid.exposure_years
        )
        baseline = (
            brute.deviances(valid.claim_count, baseline_claims).sum()
            / valid.exposure_years.sum()
        )
        assert fold[3:6] == approx((len(train), len(valid), baseline))
        assert fold.mean_deviance == approx(np.mean([row.deviance for row in folds]))
    exposed_df = load_exposed_policies(spark, odd)
    train_df = exposed_df.where(col("policy_start") < fold.train_before)
    standalone = boost_single_model(
        train_df, Response.frequency(), RATING_FEATURES, FEW_TREES
    )
    predictions = valid.policy_id.map(
        dict(exposed_df.select("policy_id", standalone.model().predict()).collect())
    )
    assert fold.ae_ratio == approx(
        valid.claim_count.sum() / (predictions @ valid.exposure_years)
    )


def test_folds_beat_baseline_and_strongest_feature_ranks_high_on_large_portfolio(
    spark, large
):
    folds = training.walk_forward_cv(spark, large).where("n_train >= 50000").collect()
    assert folds and all(fold.deviance < fold.baseline_deviance for fold in folds)
    policies = read_pandas(large, "motor_policies").query("exposure_years > 0")

    def compute_one_way_deviance(feature):
        totals = policies.groupby(feature, dropna=False)[
            ["claim_count", "exposure_years"]
        ].transform("sum")
        rates = np.maximum(totals.claim_count / totals.exposure_years, 1e-12)
        return brute.deviances(
            policies.claim_count, rates * policies.exposure_years
        ).sum()

    ranked_features = (
        training.feature_importance(spark, large).toPandas().feature.tolist()
    )
    assert min(ranked_features, key=compute_one_way_deviance) in ranked_features[:3]


def test_random_split_masks_drift_in_latest_year(spark, medium):
    actual = {
        row.held_out: row
        for row in training.validation_optimism(
            spark, medium, settings=FEW_TREES
        ).collect()
    }
    years = (
        read_pandas(medium, "motor_policies").query("exposure_years > 0").accident_year
    )
    assert (actual["latest_year"].n_valid, actual["latest_year"].optimism_pct) == (
        (years == years.max()).sum(),
        0,
    )
    assert actual["random"].n_train + actual["random"].n_valid == len(years)
    assert actual["random"].n_valid == approx(len(years) / 5, rel=0.05)
    assert actual["random"].optimism_pct > 0


def test_all_severity_losses_recover_injected_effect(spark, odd, tmp_path):
    policies = read_pandas(odd, "motor_policies")
    policies["incurred"] = policies.claim_count * np.where(
        policies.vehicle_group > 25, 3000.0, 1000.0
    )
    errors = training.severity_loss_comparison(
        spark, write_tables(tmp_path, motor_policies=policies)
    ).collect()
    assert {row.loss for row in errors} == {"gamma", "tweedie", "squared"}
    assert max(row.rmse for row in errors) < 10


def test_challenger_is_no_worse_than_glm_on_large_portfolio(spark, large):
    review = gbm_challenger_review(spark, large).first()
    assert (
        review.n_train >= 100_000 and review.gbm_deviance <= 1.005 * review.glm_deviance
    )
