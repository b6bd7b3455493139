"""Versioned Parquet tables with time travel, so that a model can reference the data it was fitted on.

Each write goes to a new directory and is committed by a small marker file pointing to that directory,
so partial writes are never visible. Existing data is never rewritten or deleted.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from ratecraft.session import create_local_df, union_all
from ratecraft.sources import files
from ratecraft.sources.tables import SchemaError


class UnknownVersion(LookupError):
    """Raised when the requested table version does not exist."""


@dataclass(frozen=True)
class Version:
    """A committed write. ``notes`` holds caller-supplied metadata, such as a batch date."""

    number: int
    committed_at: str
    operation: str
    rows_written: int
    notes: dict
    folder: str
    schema: dict


@dataclass(frozen=True)
class VersionedTable:
    """A table with numbered versions, starting at 0. ``key`` is needed only for upserts."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._n_versions() > 0

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [
            self._version(version_number)
            for version_number in range(self._n_versions())
        ]

    def history(self) -> DataFrame:
        """Return one row per version with its commit time, operation, written row count and notes as JSON."""
        rows = [
            (
                v.number,
                datetime.fromisoformat(v.committed_at),
                v.operation,
                v.rows_written,
                json.dumps(v.notes),
            )
            for v in self.versions()
        ]
        schema = "table_version int, committed_at timestamp, operation string, rows_written bigint, notes string"
        return create_local_df(self.spark, rows, schema)

    def overwrite(self, rows: DataFrame, **notes: object) -> int:
        """Commit a version containing only ``rows``. Use ``overwrite(read())`` to compact accumulated upserts."""
        return self._commit(rows, "overwrite", notes)

    def append(self, rows: DataFrame, **notes: object) -> int:
        """Commit a version that appends ``rows``."""
        return self._commit(rows, "append", notes)

    def upsert(self, rows: DataFrame, **notes: object) -> int:
        """Commit a version that upserts ``rows``, which must be unique by key. Only these rows are written."""
        return self._commit(rows, "upsert", notes)

    def version_at(self, timestamp: datetime) -> int:
        """Return the latest version number as of ``timestamp``."""
        version_numbers = [
            v.number
            for v in self.versions()
            if datetime.fromisoformat(v.committed_at) <= timestamp.astimezone()
        ]
        if not version_numbers:
            raise UnknownVersion(f"{self.path} had no version at {timestamp}")
        return version_numbers[-1]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        commits = self._writes_behind(version)
        base_df = self._scan(
            [commit for commit in commits if commit.operation != "upsert"]
        ).drop("table_version")
        upserts = [commit for commit in commits if commit.operation == "upsert"]
        if not upserts:
            return base_df
        if not self.key:
            raise ValueError(f"{self.path} holds upserts, so reading it needs its key")
        changes_df = self._scan(upserts)
        latest_df = changes_df.groupBy(*self.key).agg(
            max_by(struct(*base_df.columns), "table_version").alias("row")
        )
        unchanged_df = base_df.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        return latest_df.select("row.*").unionByName(unchanged_df)

    def written_rows(self) -> DataFrame:
        """Return every row written from the last overwrite onwards, with the ``table_version`` that wrote it."""
        return self._scan(self._writes_behind(None))

    def _n_versions(self) -> int:
        return len(files.list_names(self.spark, f"{self.path}/versions"))

    def _marker(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:06d}.json"

    def _version(self, version_number: int) -> Version:
        return Version(**files.read_json(self.spark, self._marker(version_number)))

    def _writes_behind(self, version: int | None) -> list[Version]:
        n_versions = self._n_versions()
        version_number = n_versions - 1 if version is None else version
        if not 0 <= version_number < n_versions:
            raise UnknownVersion(
                f"{self.path} has no version {version_number}; it has {n_versions}, numbered from 0"
            )
        commits = [self._version(version_number)]
        while commits[0].operation != "overwrite" and commits[0].number > 0:
            commits.insert(0, self._version(commits[0].number - 1))
        return commits

    def _scan(self, commits: Sequence[Version]) -> DataFrame:
        schema = StructType.fromJson(commits[0].schema)
        reader = self.spark.read.schema(schema)
        version_dfs = (
            reader.parquet(f"{self.path}/{v.folder}").select(
                *schema.names, lit(v.number).alias("table_version")
            )
            for v in commits
        )
        return union_all(version_dfs)

    def _commit(self, rows: DataFrame, operation: str, notes: dict) -> int:
        version_number = self._n_versions()
        if version_number and operation != "overwrite":
            existing_schema = StructType.fromJson(
                self._version(version_number - 1).schema
            ).simpleString()
            if rows.schema.simpleString() != existing_schema:
                raise SchemaError(
                    f"{self.path} holds {existing_schema}, not {rows.schema.simpleString()}"
                )
        version_dir = f"data/{version_number:06d}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{version_dir}")
        row_count = (
            self.spark.read.schema(rows.schema)
            .parquet(f"{self.path}/{version_dir}")
            .count()
        )
        committed_at = datetime.now(UTC).isoformat()
        commit = Version(
            version_number,
            committed_at,
            operation,
            row_count,
            notes,
            version_dir,
            rows.schema.jsonValue(),
        )
        files.write_json(
            self.spark, self._marker(version_number), asdict(commit), replace=False
        )
        return version_number
