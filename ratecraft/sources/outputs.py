"""Outputs of a job run: result tables, logs, exports and JSON records.

An output is overwritten by adding a new ``write=N`` subdirectory, and the latest successful write is
the current one. Readers therefore see the old prices until the new ones are committed, a failed
write has no effect, and nothing is ever deleted.
"""

import hashlib
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ratecraft.session import make_temp_path, create_local_df
from ratecraft.sources import files

logger = logging.getLogger("ratecraft")

RUN_ID_SETTING = "spark.ratecraft.runId"


@dataclass(frozen=True)
class Run:
    """A single job run and its output directory.

    The run ID is derived from the job name, date, settings and input fingerprint. Logging is therefore
    idempotent: a retry has the same ID and supersedes the failed attempt's rows, while any other run
    appends its own. A scheduler can name the run with ``spark.ratecraft.runId``.
    """

    spark: SparkSession
    folder: str
    run_date: date
    run_id: str

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        job: str,
        out_dir: str | None = None,
        run_date: date | None = None,
        **given: object,
    ) -> "Run":
        """Begin a run, by default dated today and in a new folder under ``spark.checkpoint.dir``.

        A job that keeps a log passes everything that it is ``given``: its settings, and the ``input_state``.
        """
        run_date = run_date or date.today()
        digest = hashlib.sha256(files.to_json(given).encode()).hexdigest()[:12]
        run_id = (
            f"{job}-{spark.conf.get(RUN_ID_SETTING, None) or f'{run_date}-{digest}'}"
        )
        run = cls(
            spark, (out_dir or make_temp_path(spark, job)).rstrip("/"), run_date, run_id
        )
        logger.info("%s writes to %s", run.run_id, run.folder)
        return run

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def stamp(self, rows: DataFrame, **metadata: object) -> DataFrame:
        """Add the run date and ``metadata`` as literal columns, without overwriting existing columns."""
        metadata = {"run_date": self.run_date} | metadata
        return rows.withColumns(
            {
                name: lit(value)
                for name, value in metadata.items()
                if name not in rows.columns
            }
        )

    def export(self, name: str, writer: DataFrameWriter) -> str:
        """Overwrite an output in any format and return the new write directory."""
        write_numbers = [
            int(entry.removeprefix("write="))
            for entry in _entries(self.spark, self.path(name), "write")
        ]
        write_dir = f"{self.path(name)}/write={max(write_numbers, default=0) + 1:06d}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            write_dir
        )
        return write_dir

    def publish(self, name: str, rows: DataFrame, **metadata: object) -> DataFrame:
        """Overwrite a table with ``rows`` plus metadata columns, and read it back without the added columns."""
        output_df = self.stamp(rows, **metadata)
        # Rebalance local data so that a few summary rows do not produce one file per core.
        write_dir = self.export(
            name,
            (output_df.hint("rebalance") if rows.isLocal() else output_df).write.format(
                "parquet"
            ),
        )
        return self.spark.read.schema(rows.schema).parquet(write_dir)

    def log(self, name: str, rows: DataFrame, **metadata: object) -> DataFrame:
        """Write ``rows`` plus metadata columns to this run's partition of a log, and read the rows back."""
        return self.publish(f"{name}/run_id={self.run_id}", rows, **metadata)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_col: str,
        withdrawn: Iterable[object] = (),
    ) -> DataFrame:
        """Overwrite the partitions present in ``rows``, empty the ``withdrawn`` ones, and read the rows back."""
        write_dir = self.export(
            name, self.stamp(rows).write.partitionBy(partition_col).format("parquet")
        )
        for value in withdrawn:
            files.write_json(
                self.spark,
                f"{write_dir}/{partition_col}={value}/_withdrawn.json",
                {"run_id": self.run_id},
            )
        return (
            self.spark.read.schema(rows.schema).parquet(write_dir).select(*rows.columns)
        )

    def read(
        self, name: str, partition_col: str | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read a table or log from this run's output directory. See ``read_output``."""
        return read_output(self.spark, self.path(name), partition_col, schema)

    def record(self, name: str, **facts: object) -> None:
        """Save metrics or settings to ``<name>.json`` and log them to the ``ratecraft`` logger."""
        logger.info("%s %s: %s", self.run_id, name, facts)
        files.write_json(
            self.spark, self.path(f"{name}.json"), {"run_id": self.run_id} | facts
        )

    def recall(self, name: str) -> dict:
        """Load a JSON document saved by ``record``."""
        return files.read_json(self.spark, self.path(f"{name}.json"))

    def stage(
        self, name: str, stage_fn: Callable[[], dict], given: dict, redo: bool = False
    ) -> dict:
        """Run ``stage_fn`` and save its result, unless this run already completed it with the same ``given`` inputs.

        The result includes the completion time, so passing it in a downstream stage's ``given`` makes that stage
        rerun after this one. Runs in one directory share tables, so a stage is stale once another run executes it.
        """
        marker_path = self.path(f"stages/{name}.json")
        cache_key = files.to_json([self.run_id, given])
        is_complete = (
            files.exists(self.spark, marker_path)
            and files.read_json(self.spark, marker_path)["given"] == cache_key
        )
        if redo or not is_complete:
            logger.info("%s starts stage %s", self.run_id, name)
            result = stage_fn() | {f"{name}_finished_at": datetime.now(UTC)}
            files.write_json(
                self.spark, marker_path, {"given": cache_key, "found": result}
            )
        return files.read_json(self.spark, marker_path)["found"]


def _entries(spark: SparkSession, directory: str, partition_col: str) -> list[str]:
    return [
        entry
        for entry in files.list_names(spark, directory)
        if entry.startswith(f"{partition_col}=")
    ]


def get_current_folders(
    spark: SparkSession, path: str, partition_col: str | None = None
) -> dict[str, str]:
    """Return an output's current directories: one per run for a log, one per ``partition_col`` value, or just one."""
    current_dirs = {}
    for run_dir in _entries(spark, path, "run_id"):
        current_dirs |= {
            run_dir: directory
            for directory in get_current_folders(spark, f"{path}/{run_dir}").values()
        }
    for write_dir in _entries(spark, path, "write"):
        if files.exists(spark, f"{path}/{write_dir}/_SUCCESS"):
            partitions = (
                _entries(spark, f"{path}/{write_dir}", partition_col)
                if partition_col
                else [""]
            )
            current_dirs |= {
                partition: f"{path}/{write_dir}/{partition}" for partition in partitions
            }
    return current_dirs


def read_output(
    spark: SparkSession,
    path: str,
    partition_col: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read the current rows of a table or log. Pass ``partition_col`` for tables that are overwritten by partition.

    Without a ``schema``, the output must exist and the schemas of its current files are merged.
    """
    current_dirs = list(get_current_folders(spark, path, partition_col).values())
    reader = spark.read.option("basePath", path)
    if schema is not None:
        rows = (
            reader.schema(schema).parquet(*current_dirs)
            if current_dirs
            else create_local_df(spark, [], schema)
        )
        return rows.select(*StructType.fromDDL(schema).names)
    if not current_dirs:
        raise FileNotFoundError(f"Nothing has been written to {path}")
    return reader.option("mergeSchema", True).parquet(*current_dirs).drop("write")
