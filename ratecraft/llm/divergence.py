"""Divergence between the term distributions of sources in the same language.

Sources are compared on their language's frequent terms (see ``find_frequent_terms``) using triangular discrimination:
the sum over terms of (p - q)**2 / (p + q), where p and q are smoothed relative frequencies. Frequencies are fixed-point
integers in billionths and every division rounds down, so sums are exact and independent of aggregation order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from ratecraft.functions.columns import explode_alternatives
from ratecraft.llm.frequent_terms import (
    GROUP_COLUMNS,
    find_frequent_terms,
    group_columns,
    term_tallies,
    count_terms_by_source,
)
from ratecraft.operators.joins import lookup_join
from ratecraft.session import materialise

SCALE = 1_000_000_000

# Each task compares two blocks of sources on one slab (hash bucket) of terms, so no matrix grows with the corpus.
_SOURCES_PER_BLOCK, _TERMS_PER_SLAB = 32, 4096


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    n_terms: int = 10,
    smoothing: int = 2,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Rank the pairwise divergences and overrepresented terms of each (language, source) group in ``docs``.

    Returns ``lang, source, part, item, value, rank``. Where ``part`` is 'pair', the items are all other sources in the
    language and the value is the divergence: 0 for identical distributions, and about twice ``SCALE`` for no terms in
    common. Where ``part`` is 'term', the items are the source's ``n_terms`` most overrepresented terms relative to the
    whole language. Items are ranked by descending value, with ties broken by byte order. Additive smoothing adds
    ``smoothing`` to the count of every term that appears in at least ``min_documents`` rows of the language.

    A null text, language or source is treated as empty. Every row counts as a document, including duplicates, and IDs
    are not read. Sources without terms are still compared, and all divergences are 0 in a language without frequent
    terms. Other columns are ignored, and empty input produces empty output.

    To process a corpus incrementally, store each batch's ``term_tallies`` and pass their union as ``tallies``.
    ``docs`` then needs only the ``lang`` and ``source`` columns.
    """
    tallies = term_tallies(docs) if tallies is None else tallies
    vocabulary = find_frequent_terms(tallies, min_documents)
    term_counts = materialise(count_terms_by_source(tallies, vocabulary))
    group_stats = materialise(_groups(docs, vocabulary, term_counts, smoothing))
    frequencies = lookup_join(term_counts, group_stats, GROUP_COLUMNS).withColumns(
        {
            "p": _share(f"uses + {smoothing}", "total"),
            "q": _share(f"lang_uses + {smoothing}", "lang_total"),
        }
    )
    pairs = _pair_divergences(
        frequencies, group_stats.withColumn("p", _share(f"{smoothing}L", "total"))
    )
    overrepresented = frequencies.filter("p > q").selectExpr(
        *GROUP_COLUMNS, "string(term) item", "(p - q) * (p - q) div (p + q) value"
    )
    return _rank_items(pairs, "pair").union(
        _rank_items(overrepresented, "term").filter(col("rank") <= n_terms)
    )


def _groups(
    docs: DataFrame, vocabulary: DataFrame, uses: DataFrame, smoothing: int
) -> DataFrame:
    """Return ``n_kept, n_sources`` and the smoothed occurrence counts ``total, lang_total`` per language and source."""
    counts = docs.select(*group_columns(), lit(0).alias("uses")).union(
        uses.select(*GROUP_COLUMNS, "uses")
    )
    group_totals = materialise(
        counts.groupBy(*GROUP_COLUMNS).agg(F.sum("uses").alias("uses"))
    )
    lang_stats = group_totals.groupBy("lang").agg(
        count("*").alias("n_sources"), F.sum("uses").alias("lang_uses")
    )
    lang_stats = lang_stats.join(
        vocabulary.groupBy("lang").agg(count("*").alias("n_kept")), "lang", "left"
    ).fillna(0)
    total_exprs = (
        f"greatest({prefix}uses + {smoothing} * n_kept, 1) {prefix}total"
        for prefix in ("", "lang_")
    )
    return lookup_join(group_totals, lang_stats, ["lang"]).selectExpr(
        *GROUP_COLUMNS, "n_kept", "n_sources", *total_exprs
    )


def _share(uses: str, total: str) -> Column:
    """Return the relative frequency in billionths, at least 1. Falls back to slower decimals on 64-bit overflow."""
    long_expr = f"try_multiply({uses}, {SCALE})"
    decimal_expr = f"cast({uses} as decimal(20)) * {SCALE}"
    return expr(f"1 + coalesce({long_expr} div {total}, {decimal_expr} div {total})")


def _rank_items(values: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return values.select(
        *GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _pair_divergences(frequencies: DataFrame, unused: DataFrame) -> DataFrame:
    """Compute the divergence between every pair of sources in each language.

    ``frequencies`` holds each group's relative frequency ``p`` for its observed terms. ``unused`` holds one default
    ``p`` per group, which applies to each of its unseen terms.
    """
    n_slabs = floor(col("n_kept") / _TERMS_PER_SLAB) + 1
    n_blocks = ceil(col("n_sources") / _SOURCES_PER_BLOCK)
    common_columns = *GROUP_COLUMNS, "n_sources", "p"
    term_rows = frequencies.select(
        *common_columns, "term", pmod(xxhash64("term"), n_slabs).alias("slab")
    )
    source_rows = unused.select(
        *common_columns, "n_kept", explode(sequence(lit(0), n_slabs - 1)).alias("slab")
    )
    source_block = pmod(xxhash64("source"), n_blocks)
    other_block = col("other")
    tile_id = (
        (col("slab") * n_blocks + least(source_block, other_block)) * n_blocks
        + greatest(source_block, other_block)
    ).alias("tile")
    tiled_rows = (
        term_rows.unionByName(source_rows, allowMissingColumns=True)
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .select(
            tile_id,
            *GROUP_COLUMNS,
            "term",
            "p",
            (source_block - other_block).alias("side"),
            expr("if(slab = 0, n_kept, 0) n_owed"),
        )
    )
    partial_sums = tiled_rows.groupBy("tile", "lang").applyInArrow(
        _tile_divergence_sums, "lang string, one string, another string, value long"
    )
    pairs = partial_sums.groupBy("lang", "one", "another").agg(
        F.sum("value").alias("value")
    )
    pair_columns = col("one"), col("another")
    return pairs.select(
        "lang",
        "value",
        explode_alternatives(
            {"source": a, "item": b} for a, b in (pair_columns, pair_columns[::-1])
        ),
    )


def _tile_divergence_sums(tile: pa.Table) -> pa.Table:
    """Compute one slab's partial divergences between two blocks of sources, or within one block if ``side`` is 0.

    The first slab adds a baseline that treats the whole vocabulary as unseen by both sources. Each term in the tile
    replaces one term of that baseline, so terms unseen by all of these sources need no rows.
    """
    source_rows = tile.filter(tile["term"].is_null()).sort_by("source")
    term_rows = tile.filter(tile["term"].is_valid())
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    sides = source_rows["side"].to_numpy()
    n_tile_terms = len(terms.dictionary)
    frequencies = np.repeat(
        source_rows["p"].to_numpy()[:, None], n_tile_terms + 1, axis=1
    )
    frequencies[
        pc.index_in(term_rows["source"], source_rows["source"]).to_numpy(),
        terms.indices.to_numpy(),
    ] = term_rows["p"]
    weights = np.append(
        np.ones(n_tile_terms, np.int64), source_rows["n_owed"][0].as_py() - n_tile_terms
    )
    left_indices, right_indices = np.nonzero(np.triu(sides[:, None] == -sides, 1))
    partial_sums = [
        (frequencies[i] - right_frequencies) ** 2
        // (frequencies[i] + right_frequencies)
        @ weights
        for i in range(len(source_rows))
        for right_frequencies in [frequencies[right_indices[left_indices == i]]]
    ]
    left_columns = {
        "lang": source_rows["lang"].take(left_indices),
        "one": source_rows["source"].take(left_indices),
    }
    return pa.table(
        left_columns
        | {
            "another": source_rows["source"].take(right_indices),
            "value": np.concatenate(partial_sums),
        }
    )
