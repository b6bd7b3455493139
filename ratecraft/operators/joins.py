"""Many-to-one joins that handle skew, where a single join key may account for much of the portfolio."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lead,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    trunc,
    when,
)

from ratecraft.functions.columns import all_of
from ratecraft.session import materialise, get_shuffle_partitions

BROADCAST_SETTING = "spark.ratecraft.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Salt at most this many of the most frequent keys. Any key past the limit has under 1 / _MAX_HOT_KEYS of all rows.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 250


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, as set by ``spark.ratecraft.broadcastBytes``."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table's estimated uncompressed size is within the ``broadcast_limit``."""
    varlen_exprs = [
        f"`{name}`" for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    varlen_exprs += [
        f"to_json(`{name}`)"
        for name, dtype in table.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    fixed_bytes = 16 + 8 * len(table.columns)
    row_bytes = " + ".join(
        [
            str(fixed_bytes),
            *(f"coalesce(octet_length({expr}), 0)" for expr in varlen_exprs),
        ]
    )
    return (table.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= broadcast_limit(
        table.sparkSession
    )


def join_groups(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. Null keys match each other, as they do in ``groupBy``."""
    renamed_df = right.withColumnsRenamed({key: f"_right_{key}" for key in on})
    join_condition = all_of(col(key).eqNullSafe(col(f"_right_{key}")) for key in on)
    return left.join(renamed_df, join_condition, how).drop(
        *(f"_right_{key}" for key in on)
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the columns of the lookup ``table`` to ``rows`` using a null-safe join.

    The table is broadcast if it fits the broadcast limit. Otherwise both sides are shuffled, with the
    hot keys salted. Without join keys the table must be a one-row summary, which is added as literals.
    """
    if not on:
        summary = table.first()
        return rows.withColumns(
            {
                field.name: lit(summary[field.name] if summary else None).cast(
                    field.dataType
                )
                for field in table.schema
            }
        )
    table = materialise(table)
    return (_broadcast_join if fits_broadcast(table) else _salted_join)(
        rows, table, on, how
    )


def lookup_join_unique(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, but skips hot key detection because the join key is unique in ``rows``."""
    table = materialise(table)
    return (_broadcast_join if fits_broadcast(table) else join_groups)(
        rows, table, on, how
    )


def join_totals(
    rows: DataFrame,
    totals_df: DataFrame,
    on: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows back to their materialised group totals. Join keys must be non-null.

    Hot keys are identified from ``count_col`` in the totals, so salting needs no extra pass over the rows.
    """
    salted_df, replicated_df = _add_salt(
        rows, totals_df, totals_df.select(*on, col(count_col).alias("_rows")), on
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def lookup_levels(
    rows: DataFrame, table: DataFrame, features: Sequence[str], value: str
) -> DataFrame:
    """Look up each feature, as a string, in a ``feature, factor_level, <value>`` table. Adds ``<feature>_<value>``."""
    table = materialise(table)
    join = _broadcast_join if fits_broadcast(table) else _salted_join
    for feature in features:
        levels_df = table.filter(col("feature") == feature)
        levels_df = levels_df.select(
            col("factor_level").alias("_level"), col(value).alias(f"{feature}_{value}")
        )
        rows = join(
            rows.withColumn("_level", col(feature).cast("string")),
            levels_df,
            ["_level"],
            "left",
        ).drop("_level")
    return rows


def _broadcast_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    return join_groups(rows, broadcast(table), on, how)


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    counts_df = materialise(
        rows.groupBy(*on)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > _ROWS_PER_SALT)
    )
    return join_groups(
        *_add_salt(rows, table, counts_df, on), [*on, "_salt"], how
    ).drop("_salt")


def _add_salt(
    rows: DataFrame, table: DataFrame, counts_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    n_salts = least(
        ceil(col("_rows") / _ROWS_PER_SALT),
        lit(get_shuffle_partitions(rows.sparkSession)),
    )
    hot_keys_df = (
        counts_df.filter(col("_rows") > _ROWS_PER_SALT)
        .orderBy(desc("_rows"), *on)
        .limit(_MAX_HOT_KEYS)
    )
    salt_counts_df = broadcast(hot_keys_df.select(*on, n_salts.alias("_salts")))
    salt_count = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_groups(df, salt_counts_df, on, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Lookup rows are replicated for every salt, so the result does not depend on which salt a row is assigned.
    row_salt = pmod(spark_partition_id(), salt_count)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    return with_salt(rows, row_salt), with_salt(table, all_salts)


def as_of(
    rows: DataFrame,
    history_df: DataFrame,
    on: Sequence[str],
    date_col: str,
    effective_col: str,
) -> DataFrame:
    """As-of join each row to the latest history record with ``effective_col`` on or before the row's ``date_col``.

    ``history_df`` has one row per key and date, so each window partition is bounded by the date range. Records
    are replicated for every month they span, which turns the range condition into an equi-join.
    """
    last_month = lit(
        history_df.agg(trunc(F.max(effective_col), "month")).first()[0]
    ).cast("date")
    value_cols = [
        name for name in history_df.columns if name not in on and name != effective_col
    ]
    end_month = trunc(
        lead(effective_col).over(Window.partitionBy(*on).orderBy(effective_col)),
        "month",
    )
    months = sequence(
        trunc(effective_col, "month"),
        coalesce(end_month, last_month),
        F.expr("interval 1 month"),
    )
    monthly_df = (
        history_df.withColumn("_months", months)
        .withColumn("_month", explode("_months"))
        .groupBy(*on, "_month")
        .agg(
            sort_array(
                collect_list(struct(effective_col, *value_cols)), asc=False
            ).alias("_entries")
        )
    )
    month = when(col(date_col).isNotNull(), least(trunc(date_col, "month"), last_month))
    joined_df = lookup_join(
        rows.withColumn("_month", month), monthly_df, [*on, "_month"]
    )
    effective_entry = get(
        F.filter("_entries", lambda entry: entry[effective_col] <= col(date_col)), 0
    )
    return joined_df.withColumn("_entry", effective_entry).select(
        *rows.columns, "_entry.*"
    )
