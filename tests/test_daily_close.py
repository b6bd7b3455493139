"""Daily windows are finalised exactly once, late events are counted, and streaming state stays bounded."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratecraft.catalogue import get_equivalent_sql
from ratecraft.session import configured
from ratecraft.sources.tables import table_path
from ratecraft.streaming import closing
from ratecraft.streaming.closing import read_quarantine, stream_daily_close
from tests.support import assert_same_rows, run_sql, write_tables
from tests.test_streaming import write_event_batch

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(autouse=True)
def far_from_greenwich(spark):
    with configured(
        spark,
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        yield


def day(number):
    return datetime(2024, 10, 1, tzinfo=UTC) + timedelta(days=number - 1)


def make_event(event_id, event_time, ingest_time=None, kind="claim", model="core"):
    base_fields = {
        "event_id": event_id,
        "event_time": event_time,
        "ingest_time": ingest_time or event_time,
    }
    return base_fields | {
        "event_type": kind,
        "model_name": model,
        "freq_pred": 0.5,
        "exposure_years": 1,
    }


def write_event_rows(data_dir, events):
    write_event_batch(
        data_dir,
        pq.read_table(
            table_path(
                write_tables(data_dir / "staged", risk_events=events), "risk_events"
            )
        ),
    )


def test_close_deadlines_have_microsecond_precision(spark, tmp_path):
    def ingest_and_close(*events):
        write_event_rows(tmp_path, events)
        rows = stream_daily_close(spark, str(tmp_path), str(tmp_path / "out")).collect()
        return {(row.model_name, row.event_date.day): row[2:] for row in rows}

    invalid_events = [make_event(20, None, day(2)), make_event(21, day(30), day(2))]
    assert (
        ingest_and_close(
            make_event(1, day(1)),
            make_event(2, day(1.5), kind="exposure"),
            *invalid_events,
            make_event(3, day(8.9))
        )
        == {}
    )
    # The deadline for day 1 is the start of day 9. An event at exactly that time does not close the window.
    just_on_time = make_event(4, day(1), day(9) - ONE_MICROSECOND)
    just_late = make_event(5, day(2) - ONE_MICROSECOND, day(9))
    assert (
        ingest_and_close(
            make_event(1, day(1)), just_on_time, just_late, make_event(6, day(9))
        )
        == {}
    )
    assert ingest_and_close(make_event(7, day(9) + ONE_MICROSECOND), just_late) == {
        ("core", 1): (2, 0.5, 4.0, 1, 1)
    }

    # Day 3 has no on-time events, and day 4 is still open.
    late_events = [
        make_event(8, day(3), day(12), "exposure", "plus"),
        make_event(9, day(4), day(12)),
        make_event(10, day(1), day(12)),
    ]
    expected = {("core", 1): (2, 0.5, 4.0, 2, 2), ("plus", 3): (0, 0.0, None, 1, 0)}
    assert (
        ingest_and_close(make_event(11, day(11.5)), *late_events, make_event(1, day(1)))
        == expected
    )
    assert (
        json.loads((tmp_path / "out/progress.json").read_text())["ignored_after_close"]
        == 1
    )
    reasons = sorted(
        read_quarantine(spark, str(tmp_path / "out"))
        .select("event_id", "reason")
        .collect()
    )
    assert reasons == [
        *((n, "late") for n in (5, 8, 9, 10)),
        (20, "no_event_time"),
        (21, "event_after_ingestion"),
    ]


def test_state_is_bounded_and_days_are_written_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    events = [
        make_event(n, day(n / 20 - n % 11), day(n / 20), ["claim", "exposure"][n % 2])
        for n in range(1800)
    ]
    for start in range(0, len(events), 300):
        write_event_rows(tmp_path, events[max(start - 30, 0) : start + 300])
    out_dir = tmp_path / "out"
    original_closed_days = closing.closed_days

    def failing_closed_days(on_time_df, grace_days):
        return original_closed_days(on_time_df, grace_days).filter(
            "assert_true(event_date < '2024-11-01' or actual is null) is null"
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(closing, "closed_days", failing_closed_days)
        stream_daily_close(spark, str(tmp_path), str(out_dir), files_per_batch=1)
    files_before_restart = set(
        spark.read.parquet(str(out_dir / "closed_days")).inputFiles()
    )
    result = stream_daily_close(spark, str(tmp_path), str(out_dir), files_per_batch=1)

    batch_dir = write_tables(tmp_path / "whole", risk_events=events)
    assert_same_rows(result, run_sql(get_equivalent_sql(stream_daily_close), batch_dir))
    closed_df = spark.read.parquet(str(out_dir / "closed_days"))
    assert set() < files_before_restart < set(closed_df.inputFiles())
    assert (
        closed_df.count()
        == closed_df.select("model_name", "event_date").distinct().count()
    )
    state_rows = json.loads((out_dir / "progress.json").read_text())["state_rows"]
    assert len(state_rows) >= 4 and max(state_rows) <= 1.05 * state_rows[0] < 450
