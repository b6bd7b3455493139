"""Tests for policy job versioning, restarts and logging, and for summaries with no SQL equivalent."""

import json
import math
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from pytest import approx

from ratecraft.operators.design import Design
from ratecraft.operators.specification import FeatureSpec
from ratecraft.plans.policies import preparation, quality, storage
from ratecraft.session import create_local_df
from ratecraft.sources.outputs import Run, read_output
from ratecraft.sources.tables import SchemaError, read_table, table_path
from ratecraft.sources.versioned import UnknownVersion, VersionedTable
from tests import brute
from tests.support import (
    assert_same_rows,
    read_pandas,
    write_tables,
    read_output_pandas,
)

# Synthetic policy record.
POLICY = {
    "policy_id": "P1",
    "accident_year": 2023,
    "exposure_years": 1.0,
    "claim_count": 0,
    "incurred": 0.0,
}


def test_time_travel_by_version_and_timestamp(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["k"])
    before_first_write = datetime.now(UTC)
    table.overwrite(create_local_df(spark, [(1, "a"), (2, "b")], "k int, v string"))
    after_first_write = datetime.now(UTC)
    table.upsert(create_local_df(spark, [(2, "B"), (3, "c")], "k int, v string"))
    table.overwrite(table.read().where("k > 1"))
    assert [dict(table.read(version).collect()) for version in range(3)] == [
        {1: "a", 2: "b"},
        {1: "a", 2: "B", 3: "c"},
        {2: "B", 3: "c"},
    ]
    assert table.version_at(after_first_write) == 0
    assert [row.rows_written for row in table.history().collect()] == [2, 2, 2]
    with pytest.raises(UnknownVersion):
        table.version_at(before_first_write)
    with pytest.raises(UnknownVersion):
        table.read(3)
    with pytest.raises(SchemaError):
        table.append(create_local_df(spark, [("1", "a")], "k string, v string"))


def test_failed_write_does_not_commit_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(3))
    with pytest.raises(PySparkException):
        table.append(spark.range(100).where(assert_true(col("id") < 90).isNull()))
    assert (len(table.versions()), table.read().count()) == (1, 3)


def test_run_log_overwrites_on_retry_and_supports_schema_evolution(spark, tmp_path):
    for day, metadata in ((1, {}), (2, {"note": "first try"}), (2, {"note": "retry"})):
        run = Run.start(spark, "job", str(tmp_path), date(2025, 1, day))
        run.log("log", spark.range(1), **metadata)
    assert dict(run.read("log").select("run_date", "note").collect()) == {
        date(2025, 1, 1): None,
        date(2025, 1, 2): "retry",
    }


def test_stages_rerun_only_when_forced_or_settings_change(spark, tmp_path):
    run = Run.start(spark, "job", str(tmp_path))

    def run_stages(setting, rerun_from=None):
        context, executed = {"setting": setting}, []
        for name in "abc":
            context |= run.stage(
                name, lambda: executed.append(name) or {}, context, name == rerun_from
            )
        return "".join(executed)

    assert [
        run_stages(1),
        run_stages(1),
        run_stages(1, rerun_from="b"),
        run_stages(2),
    ] == ["abc", "", "bc", "abc"]


def test_failed_overwrite_preserves_previous_table(spark, tmp_path):
    run = Run.start(spark, "job", str(tmp_path))
    run.publish("prices", spark.range(3))
    with pytest.raises(PySparkException):
        run.publish(
            "prices", spark.range(100).where(assert_true(col("id") < 90).isNull())
        )
    assert run.read("prices").count() == 3
    run.publish("prices", spark.range(0))
    assert run.read("prices").count() == 0


def test_reload_returns_same_audit_with_empty_version(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", motor_policies=[POLICY])
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        audit = sorted(
            map(tuple, storage.policy_table_load(spark, data_dir, output_dir).collect())
        )
        assert audit == [(1, 0, 0, 0.0, [], 0, 0, 0), (2, 1, 0, 1.0, [2023], 0, 0, 1)]
    assert list((tmp_path / "out").glob("policies/data/*/accident_year=2023"))


def test_load_rejects_nulls_and_type_mismatches(spark, tmp_path):
    data_dir = write_tables(tmp_path, motor_policies=[POLICY | {"incurred": None}])
    with pytest.raises(SchemaError, match="incurred"):
        storage.policy_table_load(spark, data_dir)
    pd.DataFrame([POLICY | {"claim_count": "0"}]).to_parquet(
        table_path(data_dir, "motor_policies")
    )
    with pytest.raises(SchemaError, match="claim_count should be int but is string"):
        storage.policy_table_load(spark, data_dir)


def test_merge_resumes_after_failure_and_is_idempotent(
    spark, odd, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    original_upsert = VersionedTable.upsert

    def fail_on_third_batch(table, df, **metadata):
        if metadata["batch_date"] == "2025-03-31":
            raise InterruptedError
        return original_upsert(table, df, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "upsert", fail_on_third_batch)
        storage.bordereaux_merge(spark, odd, output_dir)
    uninterrupted = storage.bordereaux_merge(spark, odd).toArrow()
    for _ in range(2):
        assert_same_rows(
            storage.bordereaux_merge(spark, odd, output_dir), uninterrupted
        )

    log = read_output_pandas(tmp_path / "batch_log").sort_values("table_version")
    feed = read_pandas(odd, "bordereaux").drop_duplicates()
    assert list(log.n_inserted + log.n_updated + log.n_rejected) == list(
        feed.groupby("batch_date").size()
    )
    assert (
        read_output(spark, f"{output_dir}/quarantine", "batch_date").count()
        == log.n_rejected.sum()
    )
    table_dir = f"{output_dir}/policies"
    assert_same_rows(
        storage.policies_as_of(spark, table_dir, day=date(2025, 2, 27)),
        storage.policies_as_of(spark, table_dir, 1),
    )
    assert_same_rows(
        storage.policies_as_of(spark, table_dir, 0).drop("last_batch_date"),
        read_table(spark, odd, "motor_policies"),
    )


def test_feature_build_applies_column_renames(spark, odd, tmp_path):
    source_df = read_table(spark, odd, "motor_policies")
    source_df.withColumnRenamed("driver_age", "AGE").write.parquet(
        table_path(str(tmp_path), "motor_policies")
    )
    features_df = preparation.feature_table_build(
        spark, str(tmp_path), str(tmp_path / "out"), renames={"AGE": "driver_age"}
    )
    assert_same_rows(
        features_df,
        preparation.with_model_features(
            preparation.filter_modelling_policies(source_df)
        ).select(features_df.columns),
    )
    spec = FeatureSpec.load(spark, str(tmp_path / "out/feature_spec.json")).features
    assert spec["region_code"]["levels"] == [
        "Newland",
        "North",
        "South",
        "south",
        "Ånsey",
    ]
    assert spec["age_mid"] == {"kind": "numeric", "min": 21, "max": 72}


def test_feature_spec_reports_each_violation_type(spark):
    spec = FeatureSpec.record(
        create_local_df(spark, [("A", 1, 1, 1)], "a string, b int, c int, d int"),
        list("abcd"),
    )
    incoming_df = create_local_df(
        spark,
        [("A", "1", 99), ("a", "2", None), (None, "3", 0)],
        "a string, b string, d int",
    )
    assert sorted(map(tuple, spec.violations(incoming_df).collect())) == [
        ("a", "unseen_level", "a", 1),
        ("b", "wrong_kind", None, 3),
        ("c", "missing_column", None, 3),
    ]


def test_saved_design_encodes_unseen_levels_as_base_level(spark, odd, tmp_path):
    preparation.encode_factors(spark, odd, str(tmp_path))
    design = Design(**json.loads((tmp_path / "design.json").read_text()))
    unseen_df = create_local_df(
        spark,
        [("G", "Newland", 30, 2)],
        "area_band string, region_code string, driver_age int, vehicle_group int",
    )
    assert dict(design.encode(unseen_df, []).collect()) == {
        "driver_age": 30,
        "vehicle_group": 2,
        "driver_age:vehicle_group": 60,
    }


def test_one_way_analysis(spark, odd):
    policies = read_pandas(odd, "motor_policies").convert_dtypes()
    summary = quality.one_way_analysis(spark, odd).toPandas()
    assert dict(summary.groupby("feature").n_policies.sum()) == dict.fromkeys(
        quality.ONE_WAY_FACTORS, len(policies)
    )
    for row in summary.itertuples():
        levels = policies[row.feature].astype("string")
        level_policies = policies[
            levels.isna() if row.factor_level is None else levels == row.factor_level
        ]
        assert (row.exposure, row.claims, row.incurred) == approx(
            tuple(level_policies[["exposure_years", "claim_count", "incurred"]].sum())
        )
        assert row.severity == approx(
            row.incurred / row.claims if row.claims else math.nan, nan_ok=True
        )
        if row.exposure > 1e-6:
            assert brute.poisson_cdf(
                row.claims, row.freq_upper * row.exposure
            ) == approx(0.025)
            assert row.freq_lower <= row.frequency == approx(row.claims / row.exposure)
        else:
            assert np.isnan([row.frequency, row.freq_lower, row.freq_upper]).all()


@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_approximate_profile_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    policies = read_pandas(data_dir, "motor_policies")
    for row in quality.profile_columns_approx(spark, data_dir).collect():
        values = np.sort(
            policies.loc[
                policies.accident_year == row.accident_year, row.column_name
            ].dropna()
        )
        assert (row.n_values, row.approx_distinct) == (
            len(values),
            approx(len(set(values)), rel=0.03),
        )
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            rank_tolerance = 0.001 * len(values) + 1
            if not len(values):
                assert estimate is None
                continue
            assert estimate in values
            assert (
                values.searchsorted(estimate) - rank_tolerance
                <= percentile / 100 * len(values)
                <= values.searchsorted(estimate, "right") + rank_tolerance
            )


def test_samples_have_expected_sizes_and_are_independent_of_row_order(
    spark, medium, tmp_path
):
    samples_df = preparation.sample_policies(spark, medium)
    samples = samples_df.toPandas().sort_values("policy_id")
    assert samples.in_sample.sum() == 5000
    for subset in (
        samples,
        samples[:4000],
        samples[-4000:],
        samples[samples.in_sample],
    ):
        std_error = 1 / math.sqrt(len(subset))
        assert subset.is_test.mean() == approx(0.2, abs=2 * std_error)
        assert subset.bootstrap_count.mean() == approx(1, abs=5 * std_error)
        assert (subset.bootstrap_count == 0).mean() == approx(
            math.exp(-1), abs=2.5 * std_error
        )
    read_table(spark, medium, "motor_policies").repartition(5).write.parquet(
        table_path(str(tmp_path), "motor_policies")
    )
    assert_same_rows(preparation.sample_policies(spark, str(tmp_path)), samples_df)


def test_small_portfolio_is_fully_sampled(spark, odd):
    assert preparation.sample_policies(spark, odd).where("not in_sample").count() == 0
