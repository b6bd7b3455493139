"""Verify near-duplicate candidates against their full shingle sets, in tiles of bounded size.

Candidates are grouped by ``home``. A group's ``core`` members are already connected, so only pairs involving a non-core
member (a "stray" in column names) need comparing. Core and non-core members are hashed into separate blocks, and a tile
is a pair of blocks. Each tile returns only the links that merge components rather than all matching pairs, so a group
of any size produces about one link per document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from ratecraft.functions.columns import clip
from ratecraft.llm.minhash import SimilarityConfig
from ratecraft.llm.words import sizes_to_offsets, iter_chunk_slices, shingle_sets
from ratecraft.operators.joins import join_totals
from ratecraft.session import materialise, get_shuffle_partitions

BLOCK_SHINGLES = 200_000
# The target block size is the average number of documents per task, clamped to this range.
_FEWEST_DOCUMENTS, _MOST_DOCUMENTS = 100, 1000
# For groups with up to this many maximum-size non-core blocks, comparing all pairs is cheaper than pruning first.
_SMALL_GROUP_BLOCKS = 4


def find_links_to_core(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Find links by comparing each non-core block with itself and with its group's core.

    The cost is linear in the number of non-core members. ``members`` has ``home, node, component, core, n_shingles``,
    and ``texts`` has ``node, text``. Returns ``node, neighbour`` links between the members' components.
    """
    blocks_df = _count_blocks(members, block_shingles)
    return _find_block_links(
        members, blocks_df, texts, similarity, last_partner=lit(-1)
    )


def find_all_links(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Like ``find_links_to_core``, but also compare non-core blocks pairwise, so no link within a group is missed."""
    blocks_df = _count_blocks(members, block_shingles)
    last_partner = col("stray_blocks") - 1
    large_groups_df = blocks_df.filter("crowded")
    if large_groups_df.isEmpty():
        return _find_block_links(members, blocks_df, texts, similarity, last_partner)
    flags_df = _flag_unlikely_matches(
        join_totals(members, large_groups_df, ["home"], "n_members"), texts, similarity
    )
    members = materialise(
        members.join(flags_df, ["home", "node"], "left")
        .fillna(False)
        .filter("not hopeless")
    )
    # Outliers need no pairwise comparison, so treat them as core first, then compare them with the actual core.
    relabelled_df = materialise(members.withColumn("core", expr("core or outlier")))
    links_df = _find_block_links(
        *_split_large_groups(relabelled_df, texts, similarity, block_shingles),
        texts,
        similarity,
        last_partner,
    )
    return links_df.union(
        find_links_to_core(
            members.filter("core != outlier"), texts, similarity, block_shingles
        )
    )


def _count_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    docs_per_task = members.count() // get_shuffle_partitions(members.sparkSession)
    docs_per_block = min(max(docs_per_task, _FEWEST_DOCUMENTS), _MOST_DOCUMENTS)

    def count_required_blocks(condition: Column, max_docs: int) -> Column:
        block_fraction = clip(col("n_shingles") / block_shingles, 1 / max_docs, 1.0)
        return ceil(F.sum(when(condition, block_fraction))).cast("int")

    blocks_df = members.groupBy("home").agg(
        count("*").alias("n_members"),
        count_if(~col("core")).alias("n_strays"),
        coalesce(count_required_blocks(col("core"), docs_per_block), lit(1)).alias(
            "core_blocks"
        ),
        count_required_blocks(~col("core"), docs_per_block).alias("stray_blocks"),
        (
            count_required_blocks(~col("core"), _MOST_DOCUMENTS) > _SMALL_GROUP_BLOCKS
        ).alias("crowded"),
    )
    return materialise(blocks_df.filter("stray_blocks > 0"))


def _flag_unlikely_matches(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``home, node, hopeless, outlier``, based on the shingles each component shares with others in its group.

    A text's remaining shingles are unique to its component, and a pair's union includes the unique shingles of both
    texts. A ``hopeless`` text falls below the threshold on its own unique shingles alone. An ``outlier`` falls below it
    when paired with any text that has at least as many, so no two outliers match (Xiao et al., 2008). A large group
    that shares only a template therefore takes linear time, however close it is to the threshold.
    """
    shingles_df = materialise(
        _explode_member_shingles(members, texts, "component", similarity).distinct()
    )
    freq_df = shingles_df.groupBy("home", "shingle").agg(
        count("*").alias("n"), F.min("component").alias("component")
    )
    unique_df = freq_df.filter("n = 1").select(
        "home", "component", lit(-1).alias("change")
    )
    deltas_df = shingles_df.select("home", "component", lit(1).alias("change")).union(
        unique_df
    )
    shared_df = deltas_df.groupBy("home", "component").agg(
        F.sum("change").alias("n_shared"), count("*").alias("n")
    )
    numerator, denominator = similarity.ratio
    joined_df = join_totals(members, materialise(shared_df), ["home", "component"], "n")
    size = col("n_shingles")
    overlap = least("n_shared", "n_shingles")
    cannot_match, is_outlier = (
        overlap * denominator < union * numerator
        for union in (size, 2 * size - overlap)
    )
    return joined_df.select(
        "home", "node", cannot_match.alias("hopeless"), is_outlier.alias("outlier")
    )


def _split_large_groups(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> tuple[DataFrame, DataFrame]:
    """Return members and block counts, splitting large groups by prefix filtering where that shuffles fewer texts."""
    blocks_df = _count_blocks(members, block_shingles)
    large_groups_df = blocks_df.filter("crowded")
    if large_groups_df.isEmpty():
        return members, blocks_df
    subgroups_df = _prefix_filter_subgroups(
        join_totals(members, large_groups_df, ["home"], "n_members"), texts, similarity
    )
    regrouped_df = members.join(subgroups_df, ["home", "node"]).withColumnRenamed(
        "home", "old"
    )
    regrouped_df = materialise(regrouped_df.withColumnRenamed("room", "home"))
    n_shuffled = expr("n_members * stray_blocks + n_strays * (core_blocks - 1)")
    split_blocks_df = _count_blocks(regrouped_df, block_shingles).join(
        regrouped_df.select("home", "old").distinct(), "home"
    )
    costs_df = large_groups_df.select("home", n_shuffled.alias("saved")).union(
        split_blocks_df.select("old", -n_shuffled)
    )
    savings_df = (
        costs_df.groupBy("home").agg(F.sum("saved").alias("saved")).filter("saved > 0")
    )
    to_split_df = materialise(
        large_groups_df.join(savings_df, "home").select("home", "n_members")
    )
    unsplit_df = join_totals(members, to_split_df, ["home"], "n_members", "anti")
    split_df = join_totals(
        regrouped_df,
        to_split_df.withColumnRenamed("home", "old"),
        ["old"],
        "n_members",
        "semi",
    )
    result_df = materialise(unsplit_df.unionByName(split_df.select(unsplit_df.columns)))
    return result_df, _count_blocks(result_df, block_shingles)


def _prefix_filter_subgroups(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split each group into overlapping subgroups such that every matching pair of texts shares at least one.

    Returns ``home, node, room``, where ``room`` is the subgroup id. With a group's shingles ranked rarest first, the
    first shingle that two matching texts share precedes the rest of their overlap in both, so it lies in a short prefix
    of each (prefix filtering: Chaudhuri et al., 2006). A subgroup contains the texts with the same shingle in that
    prefix. Shingles from one passage select the same texts and are deduplicated into a single subgroup.
    """
    shingles_df = materialise(
        _explode_member_shingles(members, texts, "node", similarity)
    )
    freq_df = materialise(
        shingles_df.groupBy("home", "shingle").agg(count("*").alias("n"))
    )
    freq_window = Window.partitionBy("home", "node").orderBy(desc("n"), "shingle")
    size = count("*").over(
        freq_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numerator, denominator = similarity.ratio
    in_prefix = (
        row_number().over(freq_window).cast("long") * denominator >= size * numerator
    )
    ranked_df = join_totals(shingles_df, freq_df, ["home", "shingle"], "n").withColumn(
        "in_prefix", in_prefix
    )
    prefixes_df = materialise(
        ranked_df.filter("in_prefix and n > 1").select("home", "shingle", "node")
    )
    signature_aggs = count("*").alias("n"), bit_xor(xxhash64("node")).alias("company")
    signatures_df = (
        prefixes_df.groupBy("home", "shingle").agg(*signature_aggs).filter("n > 1")
    )
    deduped_df = materialise(
        signatures_df.groupBy("home", "n", "company").agg(
            F.min("shingle").alias("shingle")
        )
    )
    subgroup_id = xxhash64("home", "shingle").alias("room")
    return join_totals(prefixes_df, deduped_df, ["home", "shingle"], "n").select(
        "home", "node", subgroup_id
    )


def _explode_member_shingles(
    members: DataFrame, texts: DataFrame, owner: str, similarity: SimilarityConfig
) -> DataFrame:
    member_texts_df = members.join(texts, "node").select("home", owner, "text")
    schema = f"home long, {owner} long, shingle long"
    return member_texts_df.mapInArrow(
        partial(_shingle_batches, similarity.shingle_words, owner), schema
    )


def _shingle_batches(
    width: int, owner: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        shingles = shingle_sets(batch["text"], width)
        key_cols = {
            name: np.repeat(batch[name].to_numpy(), shingles.sizes)
            for name in ("home", owner)
        }
        yield pa.record_batch(key_cols | {"shingle": shingles.hashes.view(np.int64)})


def _find_block_links(
    members: DataFrame,
    blocks_df: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    last_partner: Column,
) -> DataFrame:
    # Non-core blocks are numbered 0, 1, ... and core blocks -1, -2, ...
    block = expr(
        "if(core, -1 - pmod(hash(node, 1), core_blocks), pmod(hash(node, 1), stray_blocks))"
    )
    non_core_blocks = sequence(lit(0), col("stray_blocks") - 1)
    partner_blocks = when(col("core"), non_core_blocks).otherwise(
        sequence(-col("core_blocks"), last_partner)
    )
    assigned_df = (
        join_totals(members, blocks_df, ["home"], "n_members")
        .withColumn("block", block)
        .join(texts, "node")
    )
    paired_df = assigned_df.withColumn("partner", explode(partner_blocks)).filter(
        "partner != block"
    )
    tile_keys = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    tiles_df = paired_df.select("home", *tile_keys, "component", "text")
    width = similarity.shingle_words
    ratio = similarity.ratio

    def find_tile_links(tile: pa.Table) -> pa.Table:
        links = spanning_links(
            tile["text"].combine_chunks(), tile["component"].to_numpy(), width, ratio
        )
        return pa.table(
            dict(zip(("node", "neighbour"), np.array(links, np.int64).reshape(-1, 2).T))
        )

    # Tiles are compute-heavy for their size, so repartition explicitly to stop AQE from coalescing partitions.
    repartitioned_df = tiles_df.repartition(
        get_shuffle_partitions(members.sparkSession), "home", "low", "high"
    )
    return repartitioned_df.groupBy("home", "low", "high").applyInArrow(
        find_tile_links, "node long, neighbour long"
    )


def spanning_links(
    texts: pa.Array, components: np.ndarray, width: int, ratio: tuple[int, int]
) -> list[tuple]:
    """Return a spanning forest of component pairs connecting all texts with Jaccard similarity at least ``ratio``."""
    shingles = shingle_sets(texts, width)
    sizes, labels, (numerator, denominator) = shingles.sizes, components.copy(), ratio
    _, shingle_ids, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(doc_freqs[shingle_ids] > 1)
    bounds = np.searchsorted(shared_indices, shingles.bounds)
    shared_shingles = np.split(shingle_ids[shared_indices], bounds[1:-1])
    n_shared = np.diff(bounds)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return overlap * denominator >= (size_sum - overlap) * numerator

    links = []
    in_current_text = np.zeros(len(doc_freqs), bool)
    for i in range(1, len(labels)):
        may_match = meets_threshold(
            np.minimum(n_shared[:i], n_shared[i]), sizes[:i] + sizes[i]
        )
        candidates = np.flatnonzero(may_match & (labels[:i] != labels[i]))
        if not candidates.size:
            continue
        in_current_text[shared_shingles[i]] = True
        hits = in_current_text[
            np.concatenate([shared_shingles[j] for j in candidates.tolist()])
        ]
        in_current_text[shared_shingles[i]] = False
        overlaps = np.add.reduceat(
            hits, sizes_to_offsets(n_shared[candidates])[:-1], dtype=np.int64
        )
        for label in np.unique(
            labels[candidates[meets_threshold(overlaps, sizes[candidates] + sizes[i])]]
        ):
            links.append((labels[i], label))
            labels[labels == labels[i]] = label
    return links
