"""Shared fixtures for the Spark session and test datasets."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from ratecraft.operators.joins import BROADCAST_SETTING
from ratecraft.session import configured, create_session
from tests.insurer import make_edge_case_tables
from tests.support import ShuffleMetrics, iter_shuffle_metrics, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def only_plans_that_scale(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail on checkpoint, toArrow or toPandas if the plan has a cross join or a row-at-a-time Python UDF."""

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not re.search(
                "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
            ), plan
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "toArrow", "toPandas"):
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: multiple partitions, multiple Arrow batches and no broadcasts."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        BROADCAST_SETTING: "0",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def shuffles(
    only_plans_that_scale: None, monkeypatch: pytest.MonkeyPatch
) -> list[ShuffleMetrics]:
    """Return a list that accumulates shuffle metrics for every DataFrame the test checkpoints or collects."""
    metrics = []

    def with_shuffle_tracking(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            result = action(df, *args, **kwargs)
            metrics.extend(iter_shuffle_metrics(df))
            return result

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            DataFrame, name, with_shuffle_tracking(getattr(DataFrame, name))
        )
    return metrics


def _get_dataset_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small() -> str:
    """Path to a dataset of about 2,000 policies."""
    return _get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Path to a dataset of about 20,000 policies."""
    return _get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """Path to a dataset of about 200,000 policies."""
    return _get_dataset_dir("sf0.1")


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small generated edge-case dataset with nulls, duplicates, ties and skewed keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())
