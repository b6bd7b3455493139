"""Job discovery and lookup of equivalent SQL queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from ratecraft import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find all public functions taking ``(spark, data_dir)`` in ``streaming`` and the subpackages of ``plans``."""
    package_names = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if info.ispkg
    ]
    jobs = {}
    for package in map(importlib.import_module, [*package_names, streaming.__name__]):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to a job with its default settings, or None if there is none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
