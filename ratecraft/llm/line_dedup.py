"""Lines that many documents share, such as menus and footers, removed with built-in functions only.

Lines travel as hashes. These are range-partitioned and sorted by hash, document and position, so that one streaming
pass sees each line's first holder before the others. What comes back is a compressed bitmap per document.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    broadcast,
    btrim,
    char_length,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    dense_rank,
    explode,
    flatten,
    lit,
    lower,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from ratecraft.llm.corpus import KEY_COLUMNS, select_keyed_texts, join_decisions
from ratecraft.session import materialise, get_shuffle_partitions

_WHITE_SPACE = " \t\n\v\f\r"
# Two hashes, since 64 bits alone collide among the trillions of lines of a large corpus.
_HASH_COLUMNS = ("hash_high", "hash_low")


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, and with A-Z lower-cased."""
    stripped = btrim(line, lit(_WHITE_SPACE))
    # ``lower`` is far faster than ``translate``, but would also change letters beyond ASCII.
    lowered = when(octet_length(line) == char_length(line), lower(stripped))
    return lowered.otherwise(
        translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    )


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """``doc_id, version, n_dropped, keep_runs`` for each document that loses a line.

    Texts are split at line feeds. A key of ``min_length`` code points or more that at least ``min_documents``
    documents hold stays only in the one with the largest ``doc_id``, there as often as it occurs.

    ``keep_runs`` is a run-length encoded bitmap: so many lines stay, so many go, so many stay, and so on. Lines after
    the last run stay. A null or empty text is one empty line. Repeated rows count as one document, and a null id
    ranks below all others. Other columns are ignored, and no rows give no rows.
    """
    lines = select_keyed_texts(docs).select(
        *KEY_COLUMNS, posexplode(split("text", "\n")).alias("position", "line")
    )
    # A generator fixes the key in a column, so that the filter and the two hashes do not each compute it.
    keys = lines.withColumn("key", explode(array(line_key(col("line"))))).filter(
        F.length("key") >= min_length
    )
    hashes = xxhash64("key").alias(_HASH_COLUMNS[0]), xxhash64(lit("low"), "key").alias(
        _HASH_COLUMNS[1]
    )
    dropped = _find_duplicate_occurrences(
        materialise(keys.select(*hashes, *KEY_COLUMNS, "position")), min_documents
    )

    positions = dropped.groupBy(*KEY_COLUMNS).agg(
        collect_set("position").alias("positions")
    )
    after = transform("positions", lambda position: position + 1)
    flips = sort_array(
        concat(array_except("positions", after), array_except(after, "positions"))
    )
    flipped = positions.select(
        *KEY_COLUMNS,
        size("positions").cast("long").alias("n_dropped"),
        flips.alias("flips")
    )
    runs = zip_with(
        "flips", array_prepend("flips", 0), lambda flip, previous: flip - previous
    )
    return flipped.select(
        *KEY_COLUMNS, "n_dropped", array_compact(runs).alias("keep_runs")
    )


def apply_keep_bitmap(text: Column, keep_runs: Column) -> Column:
    """The lines that a bitmap keeps, joined by line feeds. Without a bitmap the text is unchanged."""
    bits = flatten(
        transform(
            keep_runs, lambda length, number: array_repeat(number % 2 == 0, length)
        )
    )
    lines = zip_with(
        split(text, "\n"),
        bits,
        lambda line, keep: when(coalesce(keep, lit(True)), line),
    )
    return when(keep_runs.isNull(), text).otherwise(array_join(lines, "\n"))


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Every input row and column, with the ``keep_bitmaps`` applied. A text that loses all lines becomes empty."""
    marked = join_decisions(
        docs, build_keep_bitmaps(docs, min_length, min_documents).drop("n_dropped")
    )
    cleaned = col("row").withField(
        "text", apply_keep_bitmap(col("row.text"), col("keep_runs"))
    )
    return marked.select(cleaned.alias("row")).select("row.*")


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """The occurrences outside a line's first document, for lines that have enough documents."""
    marked = occurrences.join(
        broadcast(_find_skewed_lines(occurrences)), list(_HASH_COLUMNS), "left"
    )
    # A crowded line is ranged by document too, and so spreads over partitions. Its totals come with it.
    striped = marked.withColumn(
        "stripe", when(col("n_holders").isNotNull(), F.hash(*KEY_COLUMNS))
    )
    order = [col(name).desc_nulls_last() for name in KEY_COLUMNS]
    ranged = striped.repartitionByRange(*_HASH_COLUMNS, "stripe").sortWithinPartitions(
        *_HASH_COLUMNS, "stripe", *order, "position"
    )

    same_line = Window.partitionBy(*_HASH_COLUMNS, "stripe")
    ranked = ranged.withColumn("rank", dense_rank().over(same_line.orderBy(*order)))
    is_first = coalesce(struct(*KEY_COLUMNS) == col("first_holder"), col("rank") == 1)
    n_holders = coalesce("n_holders", F.max("rank").over(same_line))
    return (
        ranked.withColumn("goes", ~is_first & (n_holders >= min_documents))
        .filter("goes")
        .select(*KEY_COLUMNS, "position")
    )


def _find_skewed_lines(occurrences: DataFrame) -> DataFrame:
    """Totals of the lines that would fill over a quarter of a partition. There are at most four per partition."""
    limit = occurrences.count() / (4 * get_shuffle_partitions(occurrences.sparkSession))
    crowded = occurrences.groupBy(_HASH_COLUMNS[0]).count().filter(col("count") > limit)
    holders = (
        occurrences.join(broadcast(crowded), _HASH_COLUMNS[0], "semi")
        .select(*_HASH_COLUMNS, *KEY_COLUMNS)
        .distinct()
    )
    return holders.groupBy(*_HASH_COLUMNS).agg(
        F.max(struct(*KEY_COLUMNS)).alias("first_holder"), count("*").alias("n_holders")
    )
