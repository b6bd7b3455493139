"""Score drift and claims alerts that can run indefinitely, because they are based on finalised daily aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, try_element_at, when

from ratecraft.functions.columns import add_up, bin_number, all_finite_positive
from ratecraft.operators.drift import N_BINS, DriftThresholds, share, stability_term
from ratecraft.operators.sequential import with_cusum
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import table_path
from ratecraft.sources.versioned import VersionedTable
from ratecraft.streaming.closing import (
    read_closed_and_late,
    aggregate_closed_days,
    run_close_streams,
    stream_daily_close,
    with_quarantine_reason,
)
from ratecraft.streaming.feed import read_raw_events
from ratecraft.streaming.monitors import (
    MODEL_DAY_KEY,
    get_or_create_reference,
    join_bin_edges,
)

_BIN_COLUMNS = {bin_no: f"in_bin_{bin_no}" for bin_no in range(1, N_BINS + 1)}


def stream_psi_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grace_days: int = 1,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Finalise each day's quote score PSI after a grace period of ``grace_days``, and count late quotes.

    This is ``stream_daily_psi`` with the cutoffs, quarantine and bounded state of ``stream_daily_close``. Quotes are
    most of the feed, and state is kept only for open days. Quotes with an invalid score, or for a model without
    stored predictions, are ignored. If ``every`` sets a trigger interval, read the results with ``read_psi_close``.
    """
    run = Run.start(spark, "stream_psi_close", out_dir)
    edges = get_or_create_reference(run, data_dir).select("model_name", "edges")
    events = read_raw_events(
        spark, table_path(data_dir, "risk_events"), files_per_batch
    )
    quotes = join_bin_edges(
        events.filter(
            (col("event_type") == "quote") & all_finite_positive("freq_pred")
        ),
        edges,
    )
    binned_quotes = quotes.select(
        *events.columns, bin_number("freq_pred", "edges", N_BINS - 1).alias("bin_no")
    )
    tagged_quotes = with_quarantine_reason(binned_quotes, grace_days)
    bin_indicators = {
        name: (col("bin_no") == bin_no).cast("int")
        for bin_no, name in _BIN_COLUMNS.items()
    }
    closed_days = aggregate_closed_days(
        tagged_quotes.filter("reason is null"),
        grace_days,
        bin_indicators | {"scores": col("freq_pred")},
    )
    run_close_streams(
        run, closed_days, tagged_quotes.filter("reason is not null"), every
    )
    return read_psi_close(spark, run.folder)


def read_psi_close(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the PSI of on-time quotes (null if there are none) and the late quote count per model and closed day."""
    agg_exprs = (F.sum(name).alias(name) for name in (*_BIN_COLUMNS.values(), "scores"))
    daily_totals = (
        read_closed_and_late(spark, out_dir)
        .groupBy(*MODEL_DAY_KEY)
        .agg(*agg_exprs, F.count("event_type").alias("late_quotes"))
    )
    reference = VersionedTable(spark, f"{out_dir.rstrip('/')}/reference_bins").read()
    daily_totals = daily_totals.withColumn(
        "n_quotes", add_up(map(col, _BIN_COLUMNS.values()))
    ).join(reference, "model_name")
    reference_counts = {
        name: try_element_at("reference", lit(bin_no))
        for bin_no, name in _BIN_COLUMNS.items()
    }
    psi = add_up(
        stability_term(
            share(count, col("n_reference")), share(col(name), col("n_quotes"))
        )
        for name, count in reference_counts.items()
    )
    return daily_totals.withColumn("psi", when(col("n_quotes") > 0, psi)).select(
        *MODEL_DAY_KEY,
        "n_quotes",
        try_divide("scores", "n_quotes").alias("mean_score"),
        "psi",
        when(col("n_quotes") > 0, DriftThresholds().stability_band("psi")).alias(
            "band"
        ),
        "late_quotes",
    )


def stream_claims_cusum(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shift: float = 1.25,
    quiet_days: int = 1_000,
    grace_days: int = 7,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alert on a sustained shift in a model's actual vs. expected claims, and report the day it started.

    The job runs ``stream_daily_close`` on the available data, then applies ``with_cusum`` to the closed days, so
    unlike in ``stream_breach_alerts``, alerts are never retracted. Claims that arrive after their day closes are
    not counted, so a feed with many late claims needs a larger ``grace_days`` to avoid false 'LOW' alerts.
    """
    closed_days = stream_daily_close(
        spark, data_dir, out_dir, grace_days=grace_days, files_per_batch=files_per_batch
    )
    days_with_exposure = closed_days.filter(col("expected") > 0).select(
        *MODEL_DAY_KEY, "actual", "expected"
    )
    return with_cusum(
        days_with_exposure, ["model_name"], "event_date", shift, quiet_days
    )
