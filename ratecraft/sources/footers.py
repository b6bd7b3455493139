"""Read a directory of Parquet files with mixed schemas. Footers are always read on executors."""

from contextlib import suppress
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pandas_udf

from ratecraft.session import materialise
from ratecraft.sources.files import is_folder
from ratecraft.sources.tables import read_table, table_path

_FILE_PATH_COLUMN = "_metadata.file_path"
# A Parquet file ends with its footer, a 4-byte little-endian footer length, and a 4-byte magic number.
_FOOTER_LENGTH_SQL = " + ".join(
    f"bigint(conv(hex(substring(content, {k - 8}, 1)), 16, 10)) * {256**k}"
    for k in range(4)
)


def read_by_file_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> list[DataFrame]:
    """Read a table as one DataFrame per distinct file schema, most common schema first.

    To limit driver memory, the full file list is collected only for the less common schemas.
    """
    path = table_path(data_dir, table_name)
    file_schemas = read_file_schemas(spark, path)
    schema_groups = sorted(
        file_schemas.groupBy("layout").agg(-count("*"), F.min("file")).collect(),
        key=lambda row: row[1:],
    )
    if not schema_groups:
        return [read_table(spark, data_dir, table_name)]
    drifted_files = dict(
        file_schemas.where(col("layout") != schema_groups[0].layout).collect()
    )
    options = {"basePath": path} if is_folder(spark, path) else {}

    def read_schema_group(signature: str, sample_file: str) -> DataFrame:
        matching_files = [
            file
            for file, file_signature in drifted_files.items()
            if file_signature == signature
        ]
        # File path filters prune the listing, so no file is opened with the wrong schema.
        df = spark.read.schema(
            spark.read.options(**options).parquet(unquote(sample_file)).schema
        ).parquet(path)
        return df.where(
            col(_FILE_PATH_COLUMN).isin(matching_files)
            if matching_files
            else ~col(_FILE_PATH_COLUMN).isin(list(drifted_files))
        )

    return [
        read_schema_group(signature, sample_file)
        for signature, _, sample_file in schema_groups
    ]


def read_file_schemas(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, layout`` for each Parquet file under a path. ``layout`` encodes the column names and types.

    Tasks fetch only the footers. If Arrow cannot open the file system, Spark's binary file reader is the fallback.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_schemas = materialise(
        files_df.select(
            col(_FILE_PATH_COLUMN).alias("file"),
            _schema_from_path(col(_FILE_PATH_COLUMN)).alias("layout"),
        )
    )
    if file_schemas.where("layout is null").isEmpty():
        return file_schemas
    footer = expr(f"substring(content, -int({_FOOTER_LENGTH_SQL}) - 8)")
    return materialise(
        files_df.select(
            col(_FILE_PATH_COLUMN).alias("file"),
            _schema_from_footer(footer).alias("layout"),
        )
    )


def _read_schema_signature(
    source: str | pa.NativeFile, fs: FileSystem | None = None
) -> str:
    return repr(
        [
            (field.name, str(field.type))
            for field in pq.read_schema(source, filesystem=fs)
        ]
    )


def _schema_from_path(file_path: Column) -> Column:
    def try_read_signature(uri: str) -> str | None:
        with suppress(OSError, pa.ArrowException):
            fs, path = FileSystem.from_uri(uri)
            return _read_schema_signature(path, fs)

    @pandas_udf("string")
    def read_signatures(uris: pd.Series) -> pd.Series:
        return uris.map(try_read_signature)

    return read_signatures(file_path)


def _schema_from_footer(footer: Column) -> Column:
    @pandas_udf("string")
    def read_signatures(footers: pd.Series) -> pd.Series:
        return footers.map(
            lambda footer_bytes: _read_schema_signature(pa.BufferReader(footer_bytes))
        )

    return read_signatures(footer)
