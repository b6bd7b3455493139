"""Streaming results do not depend on arrival order, batch sizes, redelivery or restarts."""

from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratecraft.catalogue import get_equivalent_sql
from ratecraft.sources.tables import table_path
from ratecraft.sources.versioned import VersionedTable
from ratecraft.streaming import feed
from ratecraft.streaming.monitors import (
    stream_breach_alerts,
    stream_daily_psi,
    stream_weekly_ae,
)
from tests.support import assert_same_rows, read_pandas, run_sql, write_tables


def write_event_batch(data_dir, events):
    events_dir = data_dir / "risk_events.parquet"
    events_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(events, events_dir / f"{len(list(events_dir.iterdir()))}.parquet")


@pytest.mark.parametrize(
    "job", [stream_weekly_ae, stream_daily_psi, stream_breach_alerts]
)
def test_matches_sql_after_out_of_order_events_and_restart(
    spark, odd, tmp_path, monkeypatch, job
):
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    write_tables(data_dir, predictions=read_pandas(odd, "predictions"))
    events = pq.read_table(table_path(odd, "risk_events"))
    first_batch, second_batch, last_batch = (
        events.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(len(events)), 3
        )
    )
    write_event_batch(data_dir, first_batch)
    write_event_batch(data_dir, second_batch)
    original_upsert = VersionedTable.upsert

    def fail_on_results_upsert(table, df, **metadata):
        if table.path.endswith("results") and metadata["batch_id"] == 1:
            raise RuntimeError("stopped for the test")
        return original_upsert(table, df, **metadata)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "upsert", fail_on_results_upsert)
        job(spark, str(data_dir), out_dir, files_per_batch=1)
    write_event_batch(data_dir, last_batch)
    # The persisted reference must remain usable after its source predictions are deleted.
    write_tables(data_dir, predictions=[])
    assert_same_rows(
        job(spark, str(data_dir), out_dir, files_per_batch=1),
        run_sql(get_equivalent_sql(job), odd),
    )


def write_events_and_run(spark, data_dir, job, day, events):
    defaults = {
        "model_name": "core",
        "event_time": datetime(2024, 10, day, 23, 30, tzinfo=UTC),
    }
    staging_dir = write_tables(
        data_dir / "staged", risk_events=[defaults | event for event in events]
    )
    write_event_batch(data_dir, pq.read_table(table_path(staging_dir, "risk_events")))
    return job(spark, str(data_dir), str(data_dir / "out")).collect()


def exposure(event_id, years):
    return {
        "event_id": event_id,
        "event_type": "exposure",
        "freq_pred": 0.5,
        "exposure_years": years,
    }


def claims(*event_ids):
    return [{"event_id": event_id, "event_type": "claim"} for event_id in event_ids]


def test_late_events_retract_and_reraise_alerts(spark, tmp_path):
    alerts = write_events_and_run(
        spark, tmp_path, stream_breach_alerts, 1, [exposure(0, 10.0)]
    )
    assert sorted((alert.window_end.day, alert.direction) for alert in alerts) == [
        (day, "LOW") for day in range(1, 8)
    ]
    assert (
        write_events_and_run(spark, tmp_path, stream_breach_alerts, 1, claims(1, 2, 3))
        == []
    )
    new_alerts = write_events_and_run(
        spark, tmp_path, stream_breach_alerts, 6, claims(*range(4, 14))
    )
    assert sorted(
        (row.window_end.day, row.actual, row.expected) for row in new_alerts
    ) == [(6, 13, 5), (7, 13, 5)]
    assert sorted(
        feed.read_results(spark, str(tmp_path / "out"), version=0).collect()
    ) == sorted(alerts)


def test_batches_write_only_affected_rows_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed, "_BATCHES_PER_FOLD", 3)
    for day, events in [
        (1, [exposure(0, 4.0)]),
        (8, [exposure(1, 6.0)]),
        (2, claims(2)),
        (15, claims(3, 4)),
    ]:
        weeks = write_events_and_run(spark, tmp_path, stream_weekly_ae, day, events)
    assert {week.week_start.day: (week.actual, week.expected) for week in weeks} == {
        30: (1, 2),
        7: (0, 3),
        14: (2, 0),
    }
    for table_name, expected_row_counts in {
        "totals": [1, 1, 1, 4],
        "results": [1, 1, 1, 3],
    }.items():
        versions = VersionedTable(spark, str(tmp_path / "out" / table_name)).versions()
        assert [version.rows_written for version in versions] == expected_row_counts
