"""Daily claims monitoring with bounded state: each day is finalised after a grace period and its state is evicted.

Lateness depends only on an event's event time and ingest time, so results are independent of micro-batch boundaries.
On-time events are deduplicated and aggregated under a watermark, and a day's totals are appended once, when it closes.
Other events go to a stateless quarantine stream. Both tables are Parquet sinks, which commit each batch exactly once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lit,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ratecraft.functions.columns import all_finite_positive, utc_day
from ratecraft.session import configured
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import table_path
from ratecraft.streaming.feed import (
    read_raw_events,
    deduplicate_within_batch,
    get_trigger_options,
)
from ratecraft.streaming.monitors import MODEL_DAY_KEY

LATE = "late"

_SECONDS_PER_DAY = 86_400
_MIN_WATERMARK_CONF = {"spark.sql.streaming.multipleWatermarkPolicy": "min"}


def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grace_days: int = 7,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Finalise each model's daily A/E after a grace period and count late-arriving events.

    A UTC day's cutoff is ``grace_days`` after its end. Events ingested at or after the cutoff are late, and the day
    closes once an on-time event has an event time past the cutoff. State holds only open days. To process new files,
    rerun with the same ``out_dir`` and ``grace_days``, or pass a trigger interval as ``every`` and query the results
    with ``read_daily_close``.

    Files must arrive in ``ingest_time`` order. An on-time row that arrives after its day has closed is treated as a
    redelivery and dropped. The number dropped is recorded as ``ignored_after_close`` in ``progress.json``.
    """
    run = Run.start(spark, "stream_daily_close", out_dir)
    events = validate_events(
        read_raw_events(spark, table_path(data_dir, "risk_events"), files_per_batch),
        grace_days,
    )
    run_close_streams(
        run,
        closed_days(events.filter("reason is null"), grace_days),
        events.filter("reason is not null"),
        every,
    )
    return read_daily_close(spark, run.folder)


def run_close_streams(
    run: Run, closed: DataFrame, quarantined: DataFrame, every: str | None
) -> None:
    """Append the two streams to the run's ``closed_days`` and ``quarantine`` sinks, and record state metrics."""
    streams = {
        "closed_days": closed.repartition("event_date"),
        "quarantine": quarantined,
    }
    queries = []
    try:
        with configured(run.spark, _MIN_WATERMARK_CONF):
            for name, stream_df in streams.items():
                writer = stream_df.writeStream.option(
                    "checkpointLocation", run.path(f"checkpoints/{name}")
                )
                queries.append(
                    writer.trigger(**get_trigger_options(every)).start(
                        run.path(name), "parquet"
                    )
                )
        _await_all(queries)
    finally:
        for query in queries:
            query.stop()
    run.record("progress", **_get_state_metrics(queries[0]))


def validate_events(events: DataFrame, grace_days: int) -> DataFrame:
    """Filter to claims and valid exposure events, then apply ``with_quarantine_reason``."""
    event_type = col("event_type")
    eligible_events = events.filter(
        (event_type == "claim")
        | (event_type == "exposure")
        & all_finite_positive("freq_pred", "exposure_years")
    )
    return with_quarantine_reason(eligible_events, grace_days)


def with_quarantine_reason(events: DataFrame, grace_days: int) -> DataFrame:
    """Add ``event_date`` and a quarantine ``reason``, which is null for accepted events."""
    event_time = col("event_time")
    ingest_time = col("ingest_time")
    reason = (
        when(event_time.isNull(), "no_event_time")
        .when(event_time > ingest_time, "event_after_ingestion")
        .when(datediff(utc_day(ingest_time), utc_day(event_time)) > grace_days, LATE)
    )
    return events.withColumns({"event_date": utc_day(event_time), "reason": reason})


def closed_days(timely: DataFrame, grace_days: int) -> DataFrame:
    """Sum ``actual`` and ``expected`` claims per model and closed day using ``aggregate_closed_days``."""
    is_claim = col("event_type") == "claim"
    expected = when(is_claim, 0.0).otherwise(col("freq_pred") * col("exposure_years"))
    return aggregate_closed_days(
        timely, grace_days, {"actual": is_claim.cast("int"), "expected": expected}
    )


def aggregate_closed_days(
    timely: DataFrame, grace_days: int, terms: Mapping[str, Column]
) -> DataFrame:
    """Sum ``terms`` per model and day over a stream of on-time events, emitting each day's totals when it closes.

    A row with a null model marks all days up to and including its date as closed, even those without on-time events.
    """
    events = deduplicate_within_batch(
        timely.select(
            "event_id",
            *MODEL_DAY_KEY,
            *(term.alias(name) for name, term in terms.items()),
        )
    )
    # Spark drops rows exactly on the watermark, which always falls on midnight, so timestamp every event at noon.
    noon = timestamp_seconds((unix_date("event_date") + 0.5) * _SECONDS_PER_DAY)
    daily_totals = (
        events.withColumn("noon", noon)
        .withWatermark("noon", f"{grace_days} days")
        .dropDuplicates(["event_id", "noon"])
        .groupBy(*MODEL_DAY_KEY, "noon")
        .agg(*(F.sum(name).alias(name) for name in terms))
    )
    # This watermark lags the first, so it sets the global watermark. An event exactly on a cutoff does not advance it.
    last_closed_date = date_sub(
        utc_day(timestamp_micros(unix_micros("event_time") - 1)), grace_days + 1
    )
    last_closed_end = timestamp_seconds(
        (unix_date(last_closed_date).cast("long") + 1) * _SECONDS_PER_DAY
    )
    watermark_df = timely.select(
        last_closed_date.alias("event_date"), last_closed_end.alias("end")
    ).withWatermark("end", "0 seconds")
    close_markers = (
        watermark_df.groupBy("event_date", "end").count().select("event_date")
    )
    return daily_totals.drop("noon").unionByName(
        close_markers, allowMissingColumns=True
    )


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read deduplicated late and invalid events with their ``reason``. The stored table retains redeliveries."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine").distinct()


def read_closed_and_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read each closed day's totals, plus a zero-filled row with an ``event_type`` for each of its late events."""
    closed = spark.read.parquet(f"{out_dir.rstrip('/')}/closed_days")
    is_closed = col("event_date") <= lit(closed.agg(F.max("event_date")).first()[0])
    late_events = (
        read_quarantine(spark, out_dir)
        .filter((col("reason") == LATE) & is_closed)
        .select(*MODEL_DAY_KEY, "event_type")
    )
    return (
        closed.dropna(subset="model_name")
        .unionByName(late_events, allowMissingColumns=True)
        .fillna(0)
    )


def read_daily_close(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the final A/E metrics and current late-event counts for each model and closed day."""
    return (
        read_closed_and_late(spark, out_dir)
        .groupBy(*MODEL_DAY_KEY)
        .agg(
            F.sum("actual").alias("actual"),
            F.sum("expected").alias("expected"),
            try_divide(F.sum("actual"), F.sum("expected")).alias("ae_ratio"),
            count("event_type").alias("late_events"),
            count_if(col("event_type") == "claim").alias("late_claims"),
        )
    )


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as one fails."""
    while not all([query.awaitTermination(0.2) for query in queries]):
        continue


def _get_state_metrics(query: StreamingQuery) -> dict[str, object]:
    """Return the state row count after each recent batch and the total events those batches dropped by watermark."""
    batches = [
        progress.stateOperators
        for progress in query.recentProgress
        if progress.stateOperators
    ]
    dedupe_operators = (
        operator
        for batch in batches
        for operator in batch
        if operator.operatorName == "dedupe"
    )
    return {
        "state_rows": [
            sum(operator.numRowsTotal for operator in batch) for batch in batches
        ],
        "ignored_after_close": sum(
            operator.numRowsDroppedByWatermark for operator in dedupe_operators
        ),
    }
