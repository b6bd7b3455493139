"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target size divided by its actual size. The number of copies of each document is
sampled from a Poisson distribution with that mean, and all copies are shuffled globally. Random values are derived
from a hash of the seed and the document, so the result is deterministic across reruns, task retries and partitionings.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    least,
    lit,
    log,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ratecraft.functions.draws import DEFAULT_SEED, uniform
from ratecraft.llm.corpus import (
    KEY_COLUMNS,
    key_columns,
    select_keyed_rows,
    stored_size,
    join_decisions,
)
from ratecraft.operators.joins import join_groups, lookup_join
from ratecraft.operators.ordering import with_row_index
from ratecraft.session import materialise, get_shuffle_partitions, create_local_df

# Documents with more copies than this are replicated across several tasks.
_COPIES_PER_BUNDLE = 64


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, ``target_weight`` and mean document repetition ``rate`` of each ``source``.

    ``weights`` are the target shares of the mixture. They are normalised over the sources present, and a source
    without a weight is excluded from the mixture. By default, a weight is the source's size to the power
    1 / ``temperature``, which upsamples small sources. The mixture is ``epochs`` times as large as the input. ``size``
    is the document size expression, in bytes by default. Null is treated as a source of its own.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature positive"
        )
    size = stored_size() if size is None else size
    sources = docs.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(size).alias("size")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        target_weights = create_local_df(
            docs.sparkSession, rows, "source string, weight double"
        )
        sources = join_groups(sources, broadcast(target_weights), ["source"], "left")
    effective_weight = coalesce(when(col("size") > 0, col("weight")), lit(0.0))
    sources = materialise(sources.withColumn("weight", effective_weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = coalesce(
        try_divide(share * (epochs * (total_size or 0)), col("size")), lit(0.0)
    )
    return sources.select(
        "source", "size", share.alias("target_weight"), rate.alias("rate")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    The PMF is computed in log space because its first term underflows for means above about 745.
    """

    def make_state(remaining: Column, log_mass: Column, count: Column) -> Column:
        return struct(
            remaining.alias("rest"), log_mass.alias("log_mass"), count.alias("count")
        )

    def subtract_mass(acc: Column, count: Column) -> Column:
        remaining = acc["rest"] - exp(acc["log_mass"])
        quantile = when(remaining >= 0, count).otherwise(acc["count"])
        return make_state(remaining, acc["log_mass"] + log(mean / count), quantile)

    # The tail probability beyond this count is below double-precision machine epsilon.
    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 16).cast("int"))
    return aggregate(
        counts,
        make_state(probability, -mean, lit(0)),
        subtract_mass,
        lambda acc: acc["count"],
    )


def replicate(docs: DataFrame, rates: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return one row per copy, shuffled: the input ``row`` and ``target_weight, rate, n_copies, copy, shuffle_key``.

    The output is range-partitioned and sorted by ``shuffle_key``, so written files are read back in that order.
    """
    rows = _number_duplicate_rows(docs)
    id_columns = (*KEY_COLUMNS, "repeat")
    with_rates = lookup_join(
        rows.withColumn("source", col("row.source").cast("string")), rates, ["source"]
    )
    n_copies = poisson_quantile(
        uniform(struct(*id_columns), "copies", seed), col("rate")
    )
    # Using explode evaluates the sample once, so it is not recomputed in the filters below.
    sampled = with_rates.withColumn("n_copies", explode(array(n_copies))).filter(
        "n_copies > 0"
    )
    if not rates.filter(col("rate") > _COPIES_PER_BUNDLE).isEmpty():
        bundle_starts = sequence(lit(0), col("n_copies") - 1, lit(_COPIES_PER_BUNDLE))
        bundles = sampled.withColumn("first", explode(bundle_starts))
        overflow_bundles = bundles.filter("first > 0").repartition(
            get_shuffle_partitions(docs.sparkSession), *id_columns, "first"
        )
        bundles = bundles.filter("first = 0").union(overflow_bundles)
    else:
        bundles = sampled.withColumn("first", lit(0))
    last_copy = least(col("first") + _COPIES_PER_BUNDLE, col("n_copies")) - 1
    copies = bundles.withColumn("copy", explode(sequence("first", last_copy)))
    shuffle_key = uniform(struct(*id_columns, "copy"), "order", seed).alias(
        "shuffle_key"
    )
    keyed = copies.select(
        "row", "target_weight", "rate", "n_copies", "copy", shuffle_key
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without a pass to sample boundaries.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned = keyed.repartitionById(
        n_partitions, (col("shuffle_key") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample and shuffle documents so each source has its target share of bytes, preserving all columns.

    The shares hold in expectation; see ``repetition_rates`` for the parameters. Copies keep their ``doc_id``. Rows
    with null ids and null or empty texts are sampled normally. Duplicate rows are sampled independently. Empty input
    returns an empty result.
    """
    return replicate(
        docs, repetition_rates(docs, weights, temperature, epochs), seed
    ).select("row.*")


def _number_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Return ``select_keyed_rows`` plus a ``repeat`` index that distinguishes duplicates and is null for other rows.

    Without it, identical rows would get the same copy count and shuffle key, skewing them all into a single task.
    """
    null_index = lit(None).cast("long")
    # For most tables, the ids alone rule out duplicates, which avoids reading the text column.
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return select_keyed_rows(docs).withColumn("repeat", null_index)
    duplicate_keys = materialise(
        docs.groupBy(*key_columns()).count().filter("count > 1").select(*KEY_COLUMNS)
    )
    # Only fully identical rows tie, and the source partition id acts as a salt to spread them across partitions.
    sort_columns = {
        "content": xxhash64(col("row").cast("string")),
        "origin": spark_partition_id(),
    }
    ranked = with_row_index(
        materialise(
            join_decisions(docs, duplicate_keys, "semi").withColumns(sort_columns)
        ),
        list(sort_columns),
    )
    unique_rows = join_decisions(docs, duplicate_keys, "anti").withColumn(
        "repeat", null_index
    )
    return unique_rows.unionByName(
        ranked.select(*KEY_COLUMNS, "row", col("position").alias("repeat"))
    )
