"""Helpers for comparing results and for building small input tables."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecraft.operators.trees import TreeEnsemble
from ratecraft.sources.outputs import read_output
from ratecraft.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
                )
        return pa.table(connection.sql(statement))


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into a pandas DataFrame."""
    return pd.read_parquet(table_path(data_dir, name))


def read_output_pandas(path: Path) -> pd.DataFrame:
    """Read the current rows of a job's output table or log into a pandas DataFrame."""
    return read_output(SparkSession.active(), str(path)).toPandas()


def load_saved_model(path: Path) -> TreeEnsemble:
    """Load a boosted tree model saved by a job."""
    return TreeEnsemble.from_table(read_output(SparkSession.active(), str(path)))


def write_tables(folder: Path, **tables: Iterable[Mapping] | pd.DataFrame) -> str:
    """Write input tables from partial rows, filling omitted columns with nulls."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        if isinstance(rows, pd.DataFrame):
            rows = rows.astype(object).where(rows.notna(), None).to_dict("records")
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), table_path(str(folder), name)
        )
    return str(folder)


class ShuffleMetrics(NamedTuple):
    """Column names and shuffled row count for one Exchange node in a physical plan."""

    columns: list[str]
    rows: int


def iter_shuffle_metrics(df: DataFrame) -> Iterator[ShuffleMetrics]:
    """Yield metrics for each shuffle in the physical plan. ``df`` must already have been executed."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name == "Exchange":
            yield ShuffleMetrics(
                list(node.schema().fieldNames()),
                node.metrics().apply("shuffleRecordsWritten").value(),
            )
        elif name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(children.apply, range(children.size()))


def _sort_rows(table: pa.Table) -> list[tuple]:
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )

    def sort_key(row: Sequence) -> list[str]:
        return [
            f"{row[i] + 0.0:.6g}" if isinstance(row[i], float) else repr(row[i])
            for i in column_order
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    result, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (result, expected)
    )
    assert result.column_names == expected.column_names
    assert [dtype.id for dtype in result.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ], expected.schema
    assert (
        result.num_rows == expected.num_rows
    ), f"{result.num_rows} rows instead of {expected.num_rows}"
    for result_row, expected_row in zip(_sort_rows(result), _sort_rows(expected)):
        assert all(
            map(_values_match, result_row, expected_row)
        ), f"{result_row} instead of {expected_row}"
