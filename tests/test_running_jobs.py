"""Tests for the job catalogue, the CLI and checkpoint directory configuration."""

import inspect
from datetime import date
from types import SimpleNamespace

import pandas as pd
import pytest

from ratecraft.__main__ import main, parse_options
from ratecraft.catalogue import discover_jobs
from ratecraft.operators.pricing import Limits
from ratecraft.session import get_checkpoint_dir
from tests.support import read_output_pandas


def test_every_job_has_docstring_and_option_defaults():
    for job in discover_jobs().values():
        options = list(inspect.signature(job).parameters.values())[2:]
        assert inspect.getdoc(job) and all(
            option.default is not option.empty for option in options
        )


def test_options_are_parsed_by_parameter_type():
    job = discover_jobs()["rate_action_release"]
    options = parse_options(
        job, ["out_dir=2025", "run_date=2025-02-01", 'limits={"min_retention": 0.9}']
    )
    assert options == {
        "out_dir": "2025",
        "run_date": date(2025, 2, 1),
        "limits": Limits(min_retention=0.9),
    }
    with pytest.raises(ValueError, match="no option 'colour'"):
        parse_options(job, ["colour=red"])


def test_cli_lists_describes_and_runs_jobs(spark, odd, tmp_path, capsys):
    main([])
    main(["daily_data_quality"])
    stdout = capsys.readouterr().out
    assert "rate_review" in stdout and "alert_pct=5.0" in stdout
    main(
        [
            "daily_data_quality",
            odd,
            "alert_pct=100",
            f"out_dir={tmp_path}",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert not pd.read_parquet(tmp_path / "result").alert.any()
    assert len(read_output_pandas(tmp_path / "quality_log")) == 36


def make_stub_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_explicit_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(make_stub_session(master, {}))
