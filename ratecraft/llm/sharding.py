"""Split rows into contiguous shards of near-equal byte size using a global prefix sum.

Rows are range-partitioned and sorted, and each partition's offset is the total size of the preceding partitions.
Running sums are only needed in the few partitions that contain a shard boundary. No shard has to be processed by a
single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ratecraft.llm.corpus import key_columns, stored_size
from ratecraft.session import materialise, create_local_df


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order: Column
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``size``, ``shard`` and ``slot`` (index within the shard).

    Rows are sorted by ``order``, nulls first, with shard boundaries at multiples of the total size divided by
    ``n_shards``. Each row is assigned by its midpoint, so a shard deviates from the target size by at most the largest
    row. A row larger than the target can leave a shard empty. Tied and duplicate rows get distinct slots. Sizes that
    are null or below 1 are treated as 1. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError(f"At least one shard is needed, not {n_shards}")
    sized_df = df.select(
        struct("*").alias("row"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        order.alias("rank"),
        # Tie-breaker that spreads rows with the same sort key across partitions to avoid skew.
        spark_partition_id().alias("origin"),
    )
    sorted_df = sized_df.repartitionByRange("rank", "origin").sortWithinPartitions(
        "rank", "origin"
    )
    id_cols = spark_partition_id().alias("part"), monotonically_increasing_id().alias(
        "serial"
    )
    partitioned_df = materialise(sorted_df.select("row", "size", *id_cols))

    slot_offset = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("part")
    ) - col("n_rows")
    ranges_df = _partition_shard_ranges(partitioned_df, n_shards).withColumn(
        "first_slot", slot_offset
    )
    # Safe to broadcast: the number of ranges is at most the number of partitions plus the number of shards.
    joined_df = partitioned_df.join(broadcast(ranges_df), "part").filter(
        "serial >= first and serial < first + n_rows"
    )
    return joined_df.select(
        "row", "size", "shard", expr("first_slot + serial - first").alias("slot")
    )


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Assign documents to shards in ``doc_id`` order, sized by UTF-8 byte length (0 for null text) plus one."""
    return assign_shards(docs, n_shards, stored_size(), struct(*key_columns()))


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write ``slot, row`` to new ``<path>/shard=N`` directories. Each partition writes its own files in parallel."""
    sharded_df = shard_documents(docs, n_shards).select("shard", "slot", "row")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _partition_shard_ranges(partitioned_df: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``first`` serial number and ``n_rows`` for each overlapping (partition, shard) pair."""
    range_aggs = F.min("serial").alias("first"), count("*").alias("n_rows")
    # Collects only one row per partition, regardless of the number of documents.
    partition_stats = sorted(
        partitioned_df.groupBy("part")
        .agg(*range_aggs, F.sum("size").alias("size"))
        .collect()
    )
    target_size = max(-(-sum(stats.size for stats in partition_stats) // n_shards), 1)
    single_shard_ranges = []
    multi_shard_offsets = []
    offset = 0
    for stats in partition_stats:
        if offset // target_size == (offset + stats.size - 1) // target_size:
            single_shard_ranges.append(
                (stats.part, offset // target_size, stats.first, stats.n_rows)
            )
        else:
            multi_shard_offsets.append((stats.part, offset))
        offset += stats.size

    spark = partitioned_df.sparkSession
    offsets_df = broadcast(
        create_local_df(spark, multi_shard_offsets, "part int, before long")
    )
    window = (
        Window.partitionBy("part")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumsum_df = (
        partitioned_df.drop("row")
        .join(offsets_df, "part")
        .withColumn("through", F.sum("size").over(window))
    )
    shard = expr(
        f"int((before + through - size + size div 2) div {target_size})"
    ).alias("shard")
    single_shard_df = create_local_df(
        spark, single_shard_ranges, "part int, shard int, first long, n_rows long"
    )
    return (
        cumsum_df.groupBy("part", shard).agg(*range_aggs).unionByName(single_shard_df)
    )
