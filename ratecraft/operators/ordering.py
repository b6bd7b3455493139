"""Exact ranks, running sums and quantiles within groups of any size.

A window partitioned by group, or ``percentile``, processes a whole group in one task. To avoid that,
rows are pre-aggregated by value, the distinct values are range-partitioned, and each partition is
offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from ratecraft.functions.columns import bin_number
from ratecraft.operators.joins import lookup_join
from ratecraft.session import materialise, get_num_partitions


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    around: Sequence[float] = (),
) -> DataFrame:
    """Compute running totals with one row per group and distinct ``order_by`` value, nulls first.

    Each name in ``sums`` produces three columns: ``name`` for that value, ``name_before`` for all
    smaller values, and ``name_total`` for the group. ``n`` is the row count by default; pass an ``n``
    entry in ``sums`` to weight the rows instead.

    If only certain quantiles are needed, list their probabilities in ``around``. Partitions that
    cannot contain any of them still count towards the totals, but are neither sorted nor returned.
    """
    sums = {"n": lit(1)} | dict(sums or {})
    value_sums = df.groupBy(*by, *order_by).agg(
        *(coalesce(F.sum(v), lit(0)).alias(name) for name, v in sums.items())
    )
    # Range boundaries are sampled, so materialise the partitions to keep them consistent across both reads.
    partitioned = materialise(
        value_sums.repartitionByRange(*by, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_all": lit(0)}
        )
    )
    group = by or ["_all"]
    n_partitions = get_num_partitions(partitioned)
    totals = {
        f"{name}_total": F.sum(name).over(Window.partitionBy(*group)) for name in sums
    }
    if n_partitions <= 1:
        prefix_sums = {
            f"{name}_before": _sum_before(name, group, order_by) for name in sums
        }
        return partitioned.withColumns(prefix_sums | totals).drop("_slice", "_all")

    offsets = {f"{name}_offset": _sum_before(name, group, ["_slice"]) for name in sums}
    partition_sums = partitioned.groupBy(*group, "_slice").agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    partition_sums = partition_sums.withColumns(offsets | totals)
    if around:
        partition_sums = partition_sums.filter(
            " or ".join(
                f"{p}d * n_total between n_offset - 2 and n_offset + n + 2"
                for p in around
            )
        )
    joined = lookup_join(
        partitioned, partition_sums.drop("_all", *sums), [*by, "_slice"], "inner"
    ).repartitionById(n_partitions, "_slice")
    prefix_sums = {
        f"{name}_before": col(f"{name}_offset")
        + _sum_before(name, ["_slice", *by], order_by)
        for name in sums
    }
    return joined.withColumns(prefix_sums).select(
        *by, *order_by, *sums, *prefix_sums, *totals
    )


def _sum_before(col_name: str, group: Sequence[str], order_by: Sequence[str]) -> Column:
    preceding_rows = (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(col_name).over(preceding_rows), lit(0))


def fraction_divmod(count: Column, proportion: float) -> tuple[Column, Column]:
    """Split ``count * proportion`` into integer and fractional parts. Uses integer arithmetic, so 0.3 of 10 is exactly 3."""
    fraction = Fraction(proportion).limit_denominator(10**6)
    scaled = count * fraction.numerator
    quotient = call_function("div", scaled, lit(fraction.denominator))
    return quotient, scaled % fraction.denominator / fraction.denominator


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate running totals to the value at a 0-based sorted position, or null if it is past the end."""
    return F.min(when(expr("n_before + n") > position, col(value_col)))


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate running totals to a linearly interpolated quantile. Positions are compared as integers."""
    numerator, denominator = (
        Fraction(probability).limit_denominator(10**6).as_integer_ratio()
    )
    low = f"min(if(n > 0 and (n_before + n) * {denominator} > (n_total - 1) * {numerator}, `{value_col}`, null))"
    high = f"min(if(n > 0 and (n_before + n - 1) * {denominator} >= (n_total - 1) * {numerator}, `{value_col}`, null))"
    remainder = f"(max(n_total) - 1) * {numerator} % {denominator} / {denominator}"
    return expr(
        f"double(if({high} > {low}, {low} + {remainder} * ({high} - {low}), {low}))"
    )


def mid_rank() -> Column:
    """Return the 1-based rank from running totals, assigning tied rows their average rank."""
    return expr("n_before + (n + 1) / 2")


def quantile_curve(totals: DataFrame, value_col: str, n_points: int) -> DataFrame:
    """Return the order statistic at each ``probability`` (k + 1/2) / ``n_points``, given running totals."""

    def count_points_below(n_rows: Column) -> Column:
        return ceil(n_rows / col("n_total") * n_points - 0.5)

    first = count_points_below(col("n_before"))
    last = count_points_below(col("n_before") + col("n")) - 1
    points = totals.filter(first <= last).select(
        explode(sequence(first, last)).alias("point"), value_col
    )
    return points.select(
        ((col("point") + 0.5) / n_points).alias("probability"), value_col
    )


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact interpolated quantiles of the non-null values, with one named column per probability."""
    totals = running_totals(
        df.filter(col(value_col).isNotNull()),
        [value_col],
        by,
        around=list(probabilities.values()),
    )
    return totals.groupBy(*by).agg(
        *(quantile(value_col, p).alias(name) for name, p in probabilities.items())
    )


def quantile_edges(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    n_bins: int = 10,
    count: Column | None = None,
) -> DataFrame:
    """Compute an ``edges`` array per group that splits the non-null values into ``n_bins`` equal-frequency bins.

    For pre-aggregated input, ``count`` is the number of original rows that each row represents.
    """
    count = lit(1) if count is None else count
    probabilities = [k / n_bins for k in range(1, n_bins)]
    totals = running_totals(
        df.filter(col(value_col).isNotNull() & (count > 0)),
        [value_col],
        by,
        {"n": count},
        probabilities,
    )
    return totals.groupBy(*by).agg(
        array(*(quantile(value_col, p) for p in probabilities)).alias("edges")
    )


def with_quantile_bin(
    df: DataFrame,
    value_col: str,
    output_col: str,
    by: Sequence[str] = (),
    n_bins: int = 10,
    count: Column | None = None,
) -> DataFrame:
    """Add a 1-based quantile bin number. Values on an edge go to the upper bin, so ties share a bin."""
    edges = quantile_edges(df, value_col, by, n_bins, count)
    return (
        lookup_join(df, edges, by)
        .withColumn(output_col, bin_number(value_col, "edges", n_bins - 1))
        .drop("edges")
    )


def sums_by_quantile_bin(
    df: DataFrame,
    value_col: str,
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
    n_bins: int = 10,
) -> DataFrame:
    """Compute ``n_rows``, the ``lowest`` and ``highest`` value, and the named sums per group and non-empty ``bin_no``.

    The input is scanned once; bin edges are derived from the totals per distinct value.
    """
    sums = {"n_rows": lit(1)} | dict(sums)
    value_sums = materialise(
        df.groupBy(*by, value_col).agg(
            *(F.sum(v).alias(name) for name, v in sums.items())
        )
    )
    return (
        with_quantile_bin(value_sums, value_col, "bin_no", by, n_bins, col("n_rows"))
        .groupBy(*by, "bin_no")
        .agg(
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
            *(F.sum(n).alias(n) for n in sums),
        )
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a 0-based row index sorted by ``order_by``, which must have no ties."""
    row_id = monotonically_increasing_id()
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialise(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_id": row_id, "_all": lit(0)}
        )
    )
    partition_sizes = partitioned.groupBy("_all", "_slice").agg(
        F.count("*").alias("_size"), F.min("_id").alias("_first")
    )
    rows_before = F.sum("_size").over(
        Window.partitionBy("_all").orderBy("_slice")
    ) - col("_size")
    # Safe to broadcast: one row per partition, regardless of data size.
    offsets = broadcast(
        partition_sizes.select("_slice", (rows_before - col("_first")).alias("_shift"))
    )
    return partitioned.join(offsets, "_slice").select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )


def get_latest_records(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per group. Partial aggregation reduces skewed groups before the shuffle."""
    return (
        df.groupBy(*by)
        .agg(max_by(struct(*df.columns), struct(*order_by)).alias("_row"))
        .select("_row.*")
    )


def filter_to_max(df: DataFrame, col_name: str) -> DataFrame:
    """Filter to the rows with a column's maximum value, using a literal predicate for file and partition pruning."""
    return df.filter(col(col_name) == lit(df.agg(F.max(col_name)).first()[0]))


def top(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str) -> DataFrame:
    """Return the first ``k`` rows in ascending order, ranked from 1. Each task keeps only its local top ``k``."""
    sort_keys = [key.alias(f"_key{i}") for i, key in enumerate(order_by)]
    top_k = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(sort_array(collect_list(struct(*sort_keys, "*"))).alias("_rows"))
    )
    ranked = top_k.select(posexplode("_rows").alias("_position", "_row"))
    return ranked.select(
        *(f"_row.{name}" for name in df.columns), (col("_position") + 1).alias(rank_col)
    )
