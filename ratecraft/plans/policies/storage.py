"""Load the policy table, upsert the month-end feed into it, and read its historical versions."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    from_json,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    when,
)

from ratecraft.functions.columns import map_levels
from ratecraft.operators.merging import resolve_batch_upserts, validate_feed
from ratecraft.session import materialise, spread, union_all
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import (
    POLICY_KEY,
    POLICY_MEASURES,
    POLICY_REQUIRED,
    SCHEMAS,
    fingerprint_inputs,
    read_source,
    read_table,
    require_non_null,
    table_path,
)
from ratecraft.sources.versioned import VersionedTable


def policy_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    """Return the versioned policy table at ``table_dir``."""
    return VersionedTable(
        spark, table_dir, partition_by=["accident_year"], key=POLICY_KEY
    )


def policy_table_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table_dir: str | None = None,
    last_initial_year: int = 2022,
    run_date: date | None = None,
) -> DataFrame:
    """Load the policies into a versioned table, and audit the table after each of the two writes.

    The first write overwrites the table with the years up to ``last_initial_year``, and the second
    appends the rest. The result numbers them 1 and 2. Each new load adds table versions and run log
    rows, so earlier ones remain readable. Retrying the latest load is idempotent.
    """
    inputs = fingerprint_inputs(spark, data_dir, "motor_policies")
    run = Run.start(
        spark,
        "policy_table_load",
        out_dir,
        run_date,
        given=[inputs, table_dir, last_initial_year],
    )
    source = read_source(
        spark, table_path(data_dir, "motor_policies"), SCHEMAS["motor_policies"]
    )
    require_non_null(source, *POLICY_REQUIRED)
    table = policy_table(spark, table_dir or run.path("policies"))
    if not table.exists():
        table.overwrite(source.limit(0))
    latest_version = table.versions()[-1]
    if latest_version.notes.get("run_id") == run.run_id:
        overwrite_version, append_version = (
            latest_version.number - 1,
            latest_version.number,
        )
    else:
        overwrite_version = table.overwrite(
            spread(source.filter(col("accident_year") <= last_initial_year))
        )
        append_version = table.append(
            spread(source.filter(col("accident_year") > last_initial_year)),
            run_id=run.run_id,
        )
    run.publish("history", table.history())
    audits = (
        _audit_version(table.read(version), number, version)
        for number, version in enumerate([overwrite_version, append_version], start=1)
    )
    return (
        replace(run, run_id=f"{run.run_id}-v{append_version}")
        .log("run_log", union_all(audits))
        .drop("stored_version")
    )


def _audit_version(
    policies: DataFrame, write_number: int, stored_version: int
) -> DataFrame:
    return policies.agg(
        lit(write_number).alias("table_version"),
        count("*").alias("n_rows"),
        coalesce(F.sum("claim_count"), lit(0)).alias("n_claims"),
        coalesce(F.sum("exposure_years"), lit(0.0)).alias("total_exposure"),
        sort_array(collect_set("accident_year")).alias("accident_years"),
        count_if(col("exposure_years") <= 0).alias("bad_exposure"),
        count_if(col("incurred") < 0).alias("negative_incurred"),
        count_if(col("area_band").isNull()).alias("missing_area"),
        lit(stored_version).alias("stored_version"),
    )


def batch_dates(table: VersionedTable) -> dict[int, date]:
    """Map each table version written by a feed batch to its batch date."""
    return {
        v.number: date.fromisoformat(v.notes["batch_date"])
        for v in table.versions()
        if "batch_date" in v.notes
    }


def apply_feed(run: Run, policies: DataFrame, feed: DataFrame) -> VersionedTable:
    """Upsert pending feed batches into the run's policy table. Version 0 is ``policies``; each batch adds a version.

    Each commit stores its batch date and row counts, so a restart applies only the batches that
    have not been committed yet.
    """
    table = policy_table(run.spark, run.path("policies"))
    if not table.exists():
        table.overwrite(
            spread(policies).withColumn("last_batch_date", lit(None).cast("date"))
        )
    pending = feed.filter(~col("batch_date").isin(list(batch_dates(table).values())))
    validated = validate_feed(pending, POLICY_KEY, POLICY_REQUIRED, "batch_date")
    rejected = validated.filter(col("reject_reason").isNotNull())
    run.replace_partitions("quarantine", rejected, "batch_date")

    accepted = validated.filter(col("reject_reason").isNull()).drop("reject_reason")
    changes = materialise(
        resolve_batch_upserts(
            table.read(), accepted, POLICY_KEY, POLICY_MEASURES, "batch_date"
        )
    )
    outcomes = changes.select("batch_date", "matched").unionByName(
        rejected.select("batch_date"), True
    )
    batch_counts = outcomes.groupBy("batch_date").agg(
        count_if(~col("matched")).alias("n_inserted"),
        count_if("matched").alias("n_updated"),
        count_if(col("matched").isNull()).alias("n_rejected"),
    )
    for batch in sorted(batch_counts.collect()):
        batch_changes = changes.filter(col("batch_date") == batch.batch_date).drop(
            "matched"
        )
        commit_metadata = batch.asDict() | {"batch_date": batch.batch_date.isoformat()}
        table.upsert(
            batch_changes.withColumnRenamed("batch_date", "last_batch_date"),
            **commit_metadata,
        )

    upsert_history = (
        table.history()
        .filter("operation = 'upsert'")
        .withColumn("notes", from_json("notes", batch_counts.schema))
    )
    run.publish(
        "batch_log", upsert_history.select("table_version", "committed_at", "notes.*")
    )
    return table


def policies_as_of(
    spark: SparkSession,
    table_dir: str,
    version: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Read the policy table snapshot at ``version``, or after the last batch dated on or before ``day``."""
    table = policy_table(spark, table_dir)
    if day is not None:
        if version is not None:
            raise ValueError("Give a version or a day, not both")
        version = max(
            (
                number
                for number, batch_date in batch_dates(table).items()
                if batch_date <= day
            ),
            default=0,
        )
    return table.read(version)


def bordereaux_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert month-end claim movements and new business into the policy table, and return the latest snapshot.

    Matched keys have their exposure, claim count and cost updated; unmatched keys are inserted as full rows.
    Incomplete and conflicting feed rows are written to a quarantine table.
    """
    run = Run.start(spark, "bordereaux_merge", out_dir)
    table = apply_feed(
        run,
        read_table(spark, data_dir, "motor_policies"),
        read_table(spark, data_dir, "bordereaux"),
    )
    return table.read().select(*POLICY_REQUIRED, "area_band", "last_batch_date")


def policy_snapshot_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise claims development by accident year, as of each feed batch.

    Each stored row is valid from the version that wrote it until the one that replaced it, so all
    versions are aggregated in one scan. Use ``policies_as_of`` to read a full snapshot.
    """
    run = Run.start(spark, "policy_snapshot_history", out_dir)
    table = apply_feed(
        run,
        read_table(spark, data_dir, "motor_policies"),
        read_table(spark, data_dir, "bordereaux"),
    )
    key_window = Window.partitionBy(*POLICY_KEY).orderBy("table_version")
    validity_ranges = table.written_rows().withColumns(
        {
            "first": col("table_version"),
            "last": lead("table_version", default=len(table.versions())).over(
                key_window
            )
            - 1,
            "matched": row_number().over(key_window) > 1,
        }
    )
    totals = validity_ranges.groupBy("accident_year", "first", "last", "matched").agg(
        count("*").alias("n_rows"),
        *(F.sum(name).alias(name) for name in POLICY_MEASURES),
    )

    def count_batch_rows(condition: Column) -> Column:
        in_batch = (col("first") == col("table_version")) & (col("first") > 0)
        return F.sum(when(in_batch & condition, col("n_rows")).otherwise(0))

    return (
        totals.withColumn("table_version", explode(sequence("first", "last")))
        .groupBy("table_version", "accident_year")
        .agg(
            map_levels("table_version", batch_dates(table)).cast("date").alias("as_of"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("exposure_years").alias("exposure"),
            F.sum("claim_count").alias("claims"),
            F.sum("incurred").alias("incurred"),
            count_batch_rows(~col("matched")).alias("n_inserted"),
            count_batch_rows(col("matched")).alias("n_updated"),
        )
    )
