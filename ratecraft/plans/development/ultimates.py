"""Project portfolio claims to ultimate from the month-end feed and backtest the projection."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    lag,
    lit,
    sha2,
    struct,
    to_json,
    trunc,
    try_divide,
    unhex,
    when,
    year,
)

from ratecraft.functions.columns import explode_alternatives, all_finite_positive
from ratecraft.operators import development
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.merging import validate_feed
from ratecraft.operators.ordering import filter_to_max
from ratecraft.operators.reserving import reserves
from ratecraft.plans.inputs import load_latest_predictions
from ratecraft.session import make_temp_path, materialise
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import (
    POLICY_KEY,
    POLICY_MEASURES,
    POLICY_REQUIRED,
    read_table,
)

MEASURES = ("claim_count", "incurred")
_ULTIMATE_EXPRS = (
    "claim_count * count_factor as ultimate_claims",
    "incurred * cost_factor as ultimate_cost",
)


@dataclass(frozen=True)
class FollowedBook:
    """Policies with a start date, after applying the ``feed``, and their development ``triangle``.

    Policies inserted by the feed are not tracked, since they would be mistaken for claims development. Valuations run
    from the month before the first batch to the month of the last, so no policies are tracked if there are no batches.
    ``changed`` holds the keys of the tracked policies that have an accepted feed row.
    """

    feed: DataFrame
    policies: DataFrame
    triangle: DataFrame
    changed: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, stored: bool = False
    ) -> "FollowedBook":
        """Validate the feed as ``bordereaux_merge`` does, and aggregate the triangle in one scan of the policies.

        Set ``stored`` to stage the policies in Parquet, so jobs that read them repeatedly join to the feed only once.
        """
        raw_feed = read_table(spark, data_dir, "bordereaux")
        validated_feed = validate_feed(
            _hash_detail_columns(raw_feed), POLICY_KEY, POLICY_REQUIRED, "batch_date"
        )
        feed = materialise(
            validated_feed.select(*POLICY_REQUIRED, "batch_date", "reject_reason")
        )
        batch_month = trunc("batch_date", "month")
        start_month, end_month = feed.agg(
            add_months(F.min(batch_month), -1), F.max(batch_month)
        ).first()
        policies = (
            read_table(spark, data_dir, "motor_policies")
            .dropna(subset="policy_start")
            .filter(lit(bool(end_month)))
        )
        policies = policies.select(
            *POLICY_REQUIRED, trunc("policy_start", "month").alias("cohort")
        )
        accepted = feed.filter("reject_reason is null")
        start_month = start_month or date.max
        end_month = end_month or date.max
        history = development.with_state_history(
            policies, accepted, POLICY_KEY, POLICY_MEASURES, "batch_date", start_month
        )
        if stored:
            # Checkpointing the full portfolio would use many times more storage than Parquet.
            staging_path = make_temp_path(spark, "followed_policies")
            history.write.parquet(staging_path)
            history = spark.read.schema(history.schema).parquet(staging_path)
        triangle = materialise(development.triangle(history, MEASURES, end_month))
        changed_keys = history.filter("has_changes").select(*POLICY_KEY)
        return cls(feed, history.drop("states", "has_changes"), triangle, changed_keys)


def claims_development_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    settled: float = 1.05,
) -> DataFrame:
    """Project each monthly cohort's claims and cost to ultimate by the chain ladder, and estimate the reporting gap.

    ``gap_months`` is the development age from which claim counts grow by a factor of at most ``settled``. Exclude that
    many months from training, as in ``reporting_gap_validation``, or train on the run's ``developed_policies``. The run
    also writes both triangles with their link ratios, each production model's A/E before and after development, and
    counts of excluded rows.
    """
    run = Run.start(spark, "claims_development_run", out_dir, run_date)
    book = FollowedBook.of(spark, data_dir, stored=True)
    run.record("left_out", **_count_excluded_rows(spark, data_dir, book))
    dev_factors = development.chain_ladder(book.triangle, MEASURES)
    dev_factors = dev_factors.toDF(
        "age_months",
        "n_cohorts",
        "count_link",
        "cost_link",
        "count_factor",
        "cost_factor",
    )
    cohorts = filter_to_max(
        run.publish("triangles", book.triangle.join(dev_factors, "age_months")),
        "valuation",
    )

    cohort_factors = cohorts.select(
        "cohort", "age_months", "count_factor", "cost_factor"
    )
    developed = lookup_join(book.policies, cohort_factors, ["cohort"]).selectExpr(
        "*", *_ULTIMATE_EXPRS
    )
    developed = run.publish("developed_policies", developed)
    run.publish(
        "model_ae",
        _model_ae(
            developed.join(load_latest_predictions(spark, data_dir), "policy_id")
        ),
    )
    gap_months = lit(development.reporting_gap(cohorts, "count_factor", settled)).cast(
        "int"
    )
    columns = (
        "cohort",
        "age_months",
        "claim_count as claims",
        "incurred",
        "count_factor",
        "cost_factor",
        *_ULTIMATE_EXPRS,
    )
    return cohorts.selectExpr(*columns).withColumn("gap_months", gap_months)


def development_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest month's movement with the chain ladder forecast from earlier valuations, by cohort year.

    Link ratios with a large one-month forecast error are unreliable for projecting to ultimate.
    """
    triangle = FollowedBook.of(spark, data_dir).triangle
    is_latest = col("valuation") == lit(triangle.agg(F.max("valuation")).first()[0])
    dev_factors = development.chain_ladder(triangle.filter(~is_latest), MEASURES)
    prev_measures = lag(struct(*MEASURES)).over(
        Window.partitionBy("cohort").orderBy("valuation")
    )
    latest_diagonal = triangle.withColumns(
        {"before": prev_measures, "age_months": col("age_months") - 1}
    ).filter(is_latest)
    measures = explode_alternatives(
        {
            "measure": name,
            "opening": col(f"before.{name}"),
            "closing": col(name),
            "link": col(f"{name}_link"),
        }
        for name in MEASURES
    )
    unpivoted = latest_diagonal.join(dev_factors, "age_months").select(
        year("cohort").alias("cohort_year"), measures
    )
    totals = unpivoted.groupBy("cohort_year", "measure").agg(
        F.sum("opening").alias("opening"),
        F.expr("sum(closing - opening) as actual_movement"),
        F.expr("sum(opening * (link - 1)) as expected_movement"),
    )
    return totals.withColumn(
        "error_pct",
        F.expr("100 * try_divide(expected_movement - actual_movement, opening)"),
    )


def unreported_claims_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IBNR claim counts and costs with standard errors, by cohort year and in total (null year).

    ``reserve`` is the chain ladder estimate. If ``standard_error`` is large relative to a year's ultimate, the year is
    too immature for model evaluation. ``cape_cod_reserve`` instead assumes the same ultimate rate for all positive
    exposure, so a difference of several standard errors indicates that the year's risk differs from the portfolio's.
    """
    book = FollowedBook.of(spark, data_dir)
    exposures = book.policies.groupBy("cohort").agg(
        F.expr("sum(greatest(exposure_years, 0)) as exposure")
    )
    by_year = reserves(book.triangle, exposures, MEASURES, year("cohort"))
    return by_year.withColumnRenamed("cohort_group", "cohort_year")


def _hash_detail_columns(feed: DataFrame) -> DataFrame:
    """Replace the columns needed only to distinguish duplicate from conflicting rows with a single hash."""
    required_cols = *POLICY_REQUIRED, "batch_date"
    # Adding zero normalises -0.0 to 0.0, so equal values produce the same hash.
    detail_cols = [
        col(name) + 0.0 if dtype == "double" else col(name)
        for name, dtype in feed.dtypes
        if name not in required_cols
    ]
    details_json = to_json(array(*(column.cast("string") for column in detail_cols)))
    return feed.select(*required_cols, unhex(sha2(details_json, 256)).alias("details"))


def _count_excluded_rows(
    spark: SparkSession, data_dir: str, book: FollowedBook
) -> dict[str, object]:
    policies, raw_feed = (
        read_table(spark, data_dir, name) for name in ("motor_policies", "bordereaux")
    )
    counts_by_reason = dict(book.feed.groupBy("reject_reason").count().collect())
    accepted = book.feed.filter("reject_reason is null")
    # Reuse the keys already matched by FollowedBook, unless no batch has a date and no policies were tracked.
    known_policies = (
        policies.dropna(subset="policy_start")
        if book.triangle.isEmpty()
        else book.changed
    )
    unmatched = accepted.join(known_policies, list(POLICY_KEY), "anti")
    return {
        "policies_without_start": policies.filter("policy_start is null").count(),
        "feed_rows_repeated": raw_feed.count() - sum(counts_by_reason.values()),
        "feed_rows_rejected": {
            reason: count for reason, count in counts_by_reason.items() if reason
        },
        "feed_rows_not_followed": unmatched.count(),
    }


def _model_ae(scored: DataFrame) -> DataFrame:
    """Compute frequency and severity actual/expected (A/E) ratios per model, before and after development."""

    def ae_ratio(actual: str, expected: str, *required_cols: str) -> Column:
        return try_divide(
            *(
                F.sum(when(all_finite_positive(*required_cols), F.expr(expr)))
                for expr in (actual, expected)
            )
        )

    frequency_cols = ("exposure_years", "freq_pred")
    severity_cols = ("claim_count", "incurred", "sev_pred")
    return scored.groupBy("model_name").agg(
        F.count("*").alias("n_policies"),
        ae_ratio("claim_count", "freq_pred * exposure_years", *frequency_cols).alias(
            "frequency_ae"
        ),
        ae_ratio(
            "ultimate_claims", "freq_pred * exposure_years", *frequency_cols
        ).alias("developed_frequency_ae"),
        ae_ratio("incurred", "sev_pred * claim_count", *severity_cols).alias(
            "severity_ae"
        ),
        ae_ratio("ultimate_cost", "sev_pred * ultimate_claims", *severity_cols).alias(
            "developed_severity_ae"
        ),
    )
