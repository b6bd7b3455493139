"""Read the event stream with exactly-once semantics and incrementally update a result table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from ratecraft.functions.columns import utc_day
from ratecraft.session import materialise, create_local_df
from ratecraft.sources import files
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import SCHEMAS
from ratecraft.sources.versioned import VersionedTable

# Compaction interval: tables are fully rewritten every N batches, which bounds the number of writes merged on read.
_BATCHES_PER_FOLD = 16


@dataclass(frozen=True)
class Report:
    """Defines how daily totals are aggregated into at most one row per model and ``period``.

    ``periods_of_day`` is the array of periods that an ``event_date`` belongs to. ``summarise`` receives the totals
    exploded by period, and must return ``model_name`` and the period as its first two columns.
    """

    period: str
    periods_of_day: Column
    summarise: Callable[[DataFrame], DataFrame]

    def whole(self, totals: DataFrame) -> DataFrame:
        """Compute the report for all periods."""
        return self.summarise(self._by_period(totals))

    def changes(self, totals: DataFrame, updated_totals: DataFrame) -> DataFrame:
        """Recompute the periods affected by ``updated_totals``. A period with no result has null non-key columns."""
        join_keys = ["model_name", self.period]
        affected_keys = self._by_period(updated_totals).select(*join_keys).distinct()
        return affected_keys.join(
            self.summarise(
                self._by_period(totals).join(affected_keys, join_keys, "semi")
            ),
            join_keys,
            "left",
        )

    def _by_period(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn(self.period, explode(self.periods_of_day))


def read_raw_events(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream all events, including duplicates, from a file or landing directory, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS["risk_events"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so a single file is passed as a glob that matches only that file.
    return reader.parquet(
        path if files.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )


def deduplicate_within_batch(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id`` within each Arrow batch.

    Streaming deduplication has no map-side step, so a burst of duplicates would otherwise be shuffled to one task.
    """
    return events.mapInPandas(
        lambda batches: (batch.drop_duplicates("event_id") for batch in batches),
        events.schema,
    )


def get_trigger_options(interval: str | None) -> dict[str, object]:
    """Return ``processingTime`` trigger options for an interval such as '5 minutes', or ``availableNow`` if unset."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def read_events(
    spark: SparkSession,
    path: str,
    event_types: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream timestamped events of the given types from a file or landing directory, adding the UTC ``event_date``.

    Redelivered events are deduplicated however late they arrive. That rules out a watermark: every id seen
    stays in the state store, which is partitioned by id and should use RocksDB on a cluster.
    """
    events = read_raw_events(spark, path, files_per_batch)
    filtered_events = events.where(
        col("event_time").isNotNull() & col("event_type").isin(*event_types)
    )
    columns = ["event_id", "event_type", "model_name", "freq_pred", "exposure_years"]
    return deduplicate_within_batch(
        filtered_events.select(*columns, utc_day("event_time").alias("event_date"))
    ).dropDuplicates(["event_id"])


def read_results(
    spark: SparkSession, out_dir: str, version: int | None = None
) -> DataFrame:
    """Read a streaming job's result table at ``version`` (default: latest). Each micro-batch commits one version."""
    path = f"{out_dir.rstrip('/')}/results"
    model_col, period_col, *metric_cols = (
        VersionedTable(spark, path).written_rows().drop("table_version").columns
    )
    return (
        VersionedTable(spark, path, key=(model_col, period_col))
        .read(version)
        .dropna("all", subset=metric_cols)
    )


def run_streaming_report(
    run: Run,
    totals: DataFrame,
    keys: Sequence[str],
    report: Report,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming aggregation and maintain the ``report`` of its running totals in a versioned table.

    Between compactions, a micro-batch upserts only the updated totals and the results that depend on them. These are
    absolute values, not increments, so replaying a batch after a restart is idempotent. The job stops once all
    available data is processed, unless ``every`` sets a trigger interval such as '5 minutes'.
    """
    totals_table = VersionedTable(run.spark, run.path("totals"), key=keys)
    results_table = VersionedTable(run.spark, run.path("results"))
    empty_df = create_local_df(run.spark, [], totals.schema.toDDL())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_totals = materialise(batch_df)
        if batch_id % _BATCHES_PER_FOLD:
            totals_table.upsert(updated_totals.hint("rebalance"), batch_id=batch_id)
            results_table.upsert(
                report.changes(totals_table.read(), updated_totals), batch_id=batch_id
            )
        else:
            unchanged_totals = (
                totals_table.read() if totals_table.exists() else empty_df
            ).join(updated_totals, list(keys), "left_anti")
            totals_table.overwrite(
                unchanged_totals.unionByName(updated_totals).hint("rebalance"),
                batch_id=batch_id,
            )
            results_table.overwrite(
                report.whole(totals_table.read()), batch_id=batch_id
            )

    writer = totals.writeStream.outputMode("update").option(
        "checkpointLocation", run.path("checkpoint")
    )
    query = (
        writer.trigger(**get_trigger_options(every)).foreachBatch(write_batch).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return (
        read_results(run.spark, run.folder)
        if results_table.exists()
        else report.whole(empty_df)
    )
