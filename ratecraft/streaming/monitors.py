"""Streaming A/E, score drift and breach alerts. Rerun a job with the same ``out_dir`` to process new files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from ratecraft.functions.columns import bin_number, all_finite_positive
from ratecraft.operators.drift import N_BINS, DriftThresholds, share, stability_term
from ratecraft.operators.experience import with_ae_ratio
from ratecraft.operators.joins import fits_broadcast, lookup_join
from ratecraft.operators.ordering import quantile_edges
from ratecraft.plans.inputs import load_latest_predictions
from ratecraft.session import materialise
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import table_path
from ratecraft.sources.versioned import VersionedTable
from ratecraft.streaming.feed import Report, run_streaming_report, read_events

MODEL_DAY_KEY = ["model_name", "event_date"]

# Salt the join when the bin edges are too large to broadcast, to avoid skew from high-volume models.
_N_SALT_BUCKETS = 32


def _aggregate_daily_claims(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    events = read_events(
        spark,
        table_path(data_dir, "risk_events"),
        ["claim", "exposure"],
        files_per_batch,
    )
    is_claim = col("event_type") == "claim"
    exposure = when(is_claim, 0.0).otherwise(col("exposure_years"))
    expected = when(is_claim, 0.0).otherwise(col("freq_pred") * col("exposure_years"))
    return (
        events.filter(is_claim | all_finite_positive("freq_pred", "exposure_years"))
        .groupBy(*MODEL_DAY_KEY)
        .agg(
            count_if(is_claim).alias("actual"),
            F.sum(exposure).alias("exposure"),
            F.sum(expected).alias("expected"),
        )
    )


def stream_weekly_ae(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute actual vs. expected claims per model and UTC week, with normal 95% bounds and a traffic-light band."""

    def compute_weekly_ae(daily_totals: DataFrame) -> DataFrame:
        by_week = daily_totals.groupBy("model_name", "week_start")
        totals = by_week.agg(
            *(F.sum(name).alias(name) for name in ("actual", "exposure", "expected"))
        )
        return with_ae_ratio(totals, exact=False).withColumn(
            "band", DriftThresholds().ae_band("ae_ratio")
        )

    run = Run.start(spark, "stream_weekly_ae", out_dir)
    report = Report("week_start", array(trunc("event_date", "week")), compute_weekly_ae)
    return run_streaming_report(
        run,
        _aggregate_daily_claims(spark, data_dir, files_per_batch),
        MODEL_DAY_KEY,
        report,
        every,
    )


def stream_breach_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag the days on which a model's trailing seven-day claim count is outside its exact 95% Poisson interval.

    An alert is retracted when late events bring its window back into range.
    """

    def find_breaches(daily_totals: DataFrame) -> DataFrame:
        totals = daily_totals.groupBy("model_name", "window_end").agg(
            *(F.sum(name).alias(name) for name in ("actual", "expected"))
        )
        breaches = with_ae_ratio(totals).filter(
            (col("ci_lower") > 1) | (col("ci_upper") < 1)
        )
        direction = when(col("ae_ratio") > 1, "HIGH").otherwise("LOW")
        return breaches.drop("ci_lower", "ci_upper").withColumn("direction", direction)

    run = Run.start(spark, "stream_breach_alerts", out_dir)
    report = Report(
        "window_end", sequence("event_date", date_add("event_date", 6)), find_breaches
    )
    return run_streaming_report(
        run,
        _aggregate_daily_claims(spark, data_dir, files_per_batch),
        MODEL_DAY_KEY,
        report,
        every,
    )


def get_or_create_reference(run: Run, data_dir: str) -> DataFrame:
    """Return each model's reference score bin ``edges`` and counts, computed on the first run and reused afterwards."""
    table = VersionedTable(run.spark, run.path("reference_bins"))
    if not table.exists():
        scores = load_latest_predictions(run.spark, data_dir).filter(
            all_finite_positive("freq_pred")
        )
        scores = materialise(scores.groupBy("model_name", "freq_pred").count())
        edges = quantile_edges(
            scores, "freq_pred", ["model_name"], N_BINS, col("count")
        )
        scores_with_edges = lookup_join(scores, edges, ["model_name"])
        bin_counts = scores_with_edges.groupBy("model_name", "edges", _bin_no()).agg(
            F.sum("count").alias("count")
        )
        agg_exprs = _collect_bin_counts().alias("reference"), F.sum("count").alias(
            "n_reference"
        )
        table.overwrite(bin_counts.groupBy("model_name", "edges").agg(*agg_exprs))
    return table.read()


def _bin_no() -> Column:
    return bin_number("freq_pred", "edges", N_BINS - 1).alias("bin_no")


def _collect_bin_counts() -> Column:
    return map_from_entries(collect_list(struct("bin_no", "count")))


def join_bin_edges(quotes: DataFrame, edges: DataFrame) -> DataFrame:
    """Join a stream of quotes to each model's bin ``edges``. Quotes for models without edges are dropped."""
    if fits_broadcast(edges):
        return quotes.join(broadcast(edges), "model_name")
    salted_edges = edges.withColumn(
        "salt", explode(sequence(lit(0), lit(_N_SALT_BUCKETS - 1)))
    )
    return quotes.withColumn(
        "salt", pmod(F.hash("event_id"), lit(_N_SALT_BUCKETS))
    ).join(salted_edges, ["model_name", "salt"])


def stream_daily_psi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute the PSI of each UTC day's quote scores against fixed reference deciles of the stored predictions."""
    run = Run.start(spark, "stream_daily_psi", out_dir)
    reference = get_or_create_reference(run, data_dir)
    quotes = read_events(
        spark, table_path(data_dir, "risk_events"), ["quote"], files_per_batch
    )
    counts = (
        join_bin_edges(
            quotes.filter(all_finite_positive("freq_pred")),
            reference.select("model_name", "edges"),
        )
        .groupBy(*MODEL_DAY_KEY, _bin_no())
        .agg(count("*").alias("count"), F.sum("freq_pred").alias("scores"))
    )

    def add_psi_term(acc: Column, bin_no: Column) -> Column:
        shares = (
            share(try_element_at(population, bin_no), col(f"n_{population}"))
            for population in ("reference", "quotes")
        )
        return acc + stability_term(*shares)

    def compute_daily_psi(bin_counts: DataFrame) -> DataFrame:
        daily_totals = bin_counts.groupBy(*MODEL_DAY_KEY).agg(
            _collect_bin_counts().alias("quotes"),
            F.sum("count").alias("n_quotes"),
            (F.sum("scores") / F.sum("count")).alias("mean_score"),
        )
        psi = aggregate(sequence(lit(1), lit(N_BINS)), lit(0.0), add_psi_term).alias(
            "psi"
        )
        daily_psi = daily_totals.join(reference, "model_name").select(
            *MODEL_DAY_KEY, "n_quotes", "mean_score", psi
        )
        return daily_psi.withColumn("band", DriftThresholds().stability_band("psi"))

    return run_streaming_report(
        run,
        counts,
        [*MODEL_DAY_KEY, "bin_no"],
        Report("event_date", array("event_date"), compute_daily_psi),
        every,
    )
