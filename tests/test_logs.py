"""Distinct runs on the same date get separate log entries, and retries do not create duplicates."""

import json
from datetime import date

import pytest

from ratecraft.catalogue import discover_jobs
from ratecraft.operators.pricing import Limits
from ratecraft.session import configured
from ratecraft.sources.outputs import RUN_ID_SETTING, Run
from ratecraft.sources.versioned import VersionedTable
from tests.insurer import make_edge_case_tables
from tests.support import read_pandas, write_tables, read_output_pandas


class RunStarted(Exception):
    """Raised to abort a job as soon as its run ID is assigned."""


@pytest.fixture(scope="module")
def own_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("changing")
    write_tables(data_dir, **make_edge_case_tables())
    return data_dir


def test_run_id_can_be_set_via_spark_conf(spark):
    with configured(spark, {RUN_ID_SETTING: "nightly-7"}):
        assert Run.start(spark, "job", limits=Limits()).run_id == "job-nightly-7"


def test_compliance_log_records_each_model_version_once(spark, odd, tmp_path):
    for version in ("v1", "v2", "v2"):
        n_offers = discover_jobs()["enbp_audit"](
            spark, odd, str(tmp_path), model_version=version
        ).count()
    compliance_log = read_output_pandas(tmp_path / "compliance_log")
    assert compliance_log.model_version.value_counts().to_dict() == {
        "v1": n_offers,
        "v2": n_offers,
    }


def test_infeasible_run_preserves_audit_of_published_prices(spark, small, tmp_path):
    for max_loss_ratio in (0.8, 0.5, 0.5):
        discover_jobs()["rate_action_release"](
            spark, small, str(tmp_path), limits=Limits(max_loss_ratio, 0.8)
        )
    audits = [
        json.loads(path.read_text())
        for path in (tmp_path / "pricing_audit").glob("*.json")
    ]
    outcomes = sorted(
        (audit["limits"]["max_loss_ratio"], audit["feasible"]) for audit in audits
    )
    assert outcomes == [(0.5, False), (0.8, True)]


def test_run_log_retains_every_loaded_version(spark, odd, tmp_path):
    for year in (2022, 2020, 2020):
        discover_jobs()["policy_table_load"](
            spark, odd, str(tmp_path), last_initial_year=year
        )
    assert sorted(read_output_pandas(tmp_path / "run_log").stored_version) == [
        1,
        2,
        3,
        4,
    ]


def test_corrected_claims_add_new_recalibration_factors(spark, odd, tmp_path):
    tables = {
        name: read_pandas(odd, name)
        for name in ("motor_policies", "predictions", "recalibrations")
    }
    for _ in range(2):
        tables["motor_policies"]["claim_count"] *= 2
        discover_jobs()["recalibration_run"](
            spark, write_tables(tmp_path, **tables), str(tmp_path)
        )
    history_df = VersionedTable(spark, str(tmp_path / "recalibration_history")).read()
    added_df = history_df.where(
        "applied_by like 'recalibration_run%' and model_name = 'core'"
    ).orderBy("recalibration_id")
    original_factor, corrected_factor = (
        row.recalibration_factor for row in added_df.collect()
    )
    assert corrected_factor == pytest.approx(2 * original_factor)
