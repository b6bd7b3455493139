"""Input files are grouped by schema on the executors, on any file system that Spark can read."""

import pandas as pd

from ratecraft.session import configured
from ratecraft.sources.footers import read_file_schemas, read_by_file_schema

BASELINE_DF = pd.DataFrame({"policy_id": ["p"], "driver_age": [30]})


def write_mixed_schema_files(directory, n_baseline_files):
    directory.mkdir()
    content = BASELINE_DF.to_parquet()
    for i in range(n_baseline_files):
        (directory / f"{i}.parquet").write_bytes(content)
    BASELINE_DF.assign(driver_age="thirty").to_parquet(
        directory / "a broker's 100% é.parquet"
    )
    for i in range(2):
        BASELINE_DF.drop(columns="driver_age").to_parquet(
            directory / f"short{i}.parquet"
        )


def test_detects_schema_drift_among_thousands_of_files(spark, tmp_path):
    write_mixed_schema_files(tmp_path / "bordereaux.parquet", 2_000)
    dfs = read_by_file_schema(spark, str(tmp_path), "bordereaux")
    result = [(dict(df.dtypes).get("driver_age"), len(df.collect())) for df in dfs]
    assert result == [("bigint", 2_000), (None, 2), ("string", 1)]


def test_reads_schemas_from_hadoop_viewfs(spark, tmp_path):
    write_mixed_schema_files(tmp_path / "feed", 3)
    with configured(
        spark, {"fs.viewfs.mounttable.elsewhere.link./data": tmp_path.as_uri()}
    ):
        viewfs_schemas = read_file_schemas(
            spark, "viewfs://elsewhere/data/feed"
        ).toPandas()
    assert sorted(viewfs_schemas.layout) == sorted(
        read_file_schemas(spark, str(tmp_path / "feed")).toPandas().layout
    )
    assert viewfs_schemas.layout.value_counts().tolist() == [3, 2, 1]


def test_empty_directory_uses_declared_schema(spark, tmp_path):
    (tmp_path / "bordereaux.parquet").mkdir()
    (df,) = read_by_file_schema(spark, str(tmp_path), "bordereaux")
    assert "batch_date" in df.columns and df.isEmpty()
