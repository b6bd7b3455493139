"""Tests for CUSUM monitoring on synthetic data: alarm persistence across restarts and sustained shift detection."""

import json
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from ratecraft.operators.sequential import with_cusum
from ratecraft.session import configured
from ratecraft.streaming.standing import stream_claims_cusum
from tests.test_daily_close import write_event_rows, day, make_event


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_alarm_persists_after_late_events(spark, tmp_path):
    def ingest_and_get_alarms(events):
        write_event_rows(tmp_path, events)
        daily_df = stream_claims_cusum(
            spark, str(tmp_path), str(tmp_path / "out"), grace_days=1
        )
        return [
            (row.event_date.day, row.alarm, row.alarm_since.day)
            for row in daily_df.dropna().collect()
        ]

    exposures = [make_event(n, day(1 + n // 20), kind="exposure") for n in range(80)]
    claims = [
        make_event(100 * d + n, day(d))
        for d, count in enumerate([10, 10, 30, 30], 1)
        for n in range(count)
    ]
    assert ingest_and_get_alarms([*exposures, *claims, make_event(900, day(6.5))]) == [
        (4, "HIGH", 3)
    ]
    assert ingest_and_get_alarms(
        [make_event(1000 + n, day(4), day(7), "exposure") for n in range(99)]
    ) == [(4, "HIGH", 3)]


def test_cusum_matches_recurrence_and_distinguishes_sustained_shift_from_noise(spark):
    rng = np.random.default_rng(6)
    days = pd.DataFrame(
        [(model, day) for model in range(60) for day in range(150)],
        columns=["model", "day"],
    )
    days["expected"] = rng.choice([0.0, 10.0, 30.0], len(days), p=[0.05, 0.5, 0.45])
    ratio = np.select(
        [days.day < 100, days.model < 5, days.model < 10], [1, 1.25, 0.8], 1
    )
    days["actual"] = rng.poisson(np.maximum(days.expected * ratio, 1))
    result = (
        with_cusum(spark.createDataFrame(days), ["model"], "day", 1.25, 1000)
        .toPandas()
        .sort_values("day")
    )

    for _, model_rows in result.groupby("model"):
        high = low = 0.0
        for row in model_rows.itertuples():
            if row.expected:
                high = max(high + row.actual * math.log(1.25) - 0.25 * row.expected, 0)
                low = max(low + row.actual * math.log(0.8) + 0.2 * row.expected, 0)
            assert (row.evidence_high, row.evidence_low) == approx(
                (high, low), abs=1e-9
            )
    first_alarms = result.dropna().groupby("model").first()
    assert (
        first_alarms.alarm.loc[:9].tolist() == ["HIGH"] * 5 + ["LOW"] * 5
        and len(first_alarms) <= 10 + 50 * 150 / 1000
    )
    assert first_alarms.day.loc[:9].between(
        100, 140
    ).all() and first_alarms.alarm_since.loc[:9].median() == approx(100, abs=3)
    with pytest.raises(ValueError, match="above 1"):
        with_cusum(spark.createDataFrame(days), ["model"], "day", 0.8, 1000)
