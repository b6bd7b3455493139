"""Build verified near-duplicate clusters from LSH buckets without enumerating the pairs in each bucket.

1. Collapse documents with identical shingle sets into one node.
2. Drop keys that occur in only one node, and build buckets from the rest.
3. Pick the most central node of each bucket as its leader, so every candidate pair has a leader in common.
4. Verify each node against its most frequent leader. This connects nearly every group of duplicates.
5. Where a leader and a follower remain in different components, compare all candidates under that leader exactly.

Two similar documents that share a bucket therefore always end up in the same cluster. No bucket is capped or skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    max_by,
    monotonically_increasing_id,
    struct,
)

from ratecraft.functions.draws import uniform
from ratecraft.llm.corpus import (
    KEY_COLUMNS,
    join_document_table,
    select_keyed_texts,
    document_sort_key,
)
from ratecraft.llm.minhash import SimilarityConfig
from ratecraft.llm.verification import find_all_links, find_links_to_core
from ratecraft.operators.components import symmetrise_edges, find_component_roots
from ratecraft.operators.joins import join_totals
from ratecraft.session import materialise

# Explodes each node's array of shared ``keys`` into one row per ``bucket``.
Bucketing = Callable[[DataFrame], DataFrame]


def cluster_verified_duplicates(
    docs: DataFrame,
    sketches: DataFrame,
    bucketing: Bucketing,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Cluster near duplicates and return one row per sketch: ``doc_id, version, n_shingles, component_id, kept``."""
    sketches = materialise(sketches)
    by_shingle_set = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    nodes = by_shingle_set.agg(
        F.min(document_sort_key()).alias("first"),
        count("*").alias("n"),
        first("keys").alias("keys"),
    )
    nodes = materialise(nodes.withColumn("node", monotonically_increasing_id()))

    leader_edges = _count_leader_buckets(bucketing(_find_shared_keys(nodes)))
    candidate_ids = leader_edges.select(
        explode(array("node", "leader")).alias("node")
    ).distinct()
    candidates = materialise(
        nodes.join(candidate_ids, "node").select("node", "n_shingles", "first")
    )
    candidate_keys = candidates.select("first.doc_id", "first.version", "node")
    texts = (
        join_document_table(select_keyed_texts(docs), candidate_keys, "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    components = _find_connected_components(
        candidates.drop("first"),
        leader_edges,
        materialise(texts),
        similarity,
        block_shingles,
    )

    linked_nodes = candidates.join(components, "node").select("node", "root", "first")
    canonical_docs = materialise(
        linked_nodes.groupBy("root").agg(
            F.min("first").alias("eldest"), count("*").alias("n")
        )
    )
    labelled_nodes = nodes.join(
        join_totals(linked_nodes, canonical_docs, ["root"], "n").select(
            "node", "eldest"
        ),
        "node",
        "left",
    )
    clusters = labelled_nodes.filter("n > 1 or eldest is not null").selectExpr(
        "digest", "n", "coalesce(eldest, first) as eldest"
    )
    clustered = join_totals(
        sketches.drop("keys"), materialise(clusters), ["digest"], "n", "left"
    )
    canonical_key = coalesce("eldest", document_sort_key())
    result_columns = canonical_key["doc_id"].alias("component_id"), (
        canonical_key == document_sort_key()
    ).alias("kept")
    return clustered.select(*KEY_COLUMNS, "n_shingles", *result_columns)


def _find_shared_keys(nodes: DataFrame) -> DataFrame:
    """Return the shared ``keys`` and a centrality score (``typical``) for each node that shares a key with another."""
    keys = nodes.select("node", explode("keys").alias("key"))
    shared_keys = materialise(keys.groupBy("key").count().filter("count > 1"))
    centrality = F.sum("count") + uniform("node", "leader")
    by_node = join_totals(keys, shared_keys, ["key"], "count").groupBy("node")
    return materialise(
        by_node.agg(collect_list("key").alias("keys"), centrality.alias("typical"))
    )


def _count_leader_buckets(bucketed_nodes: DataFrame) -> DataFrame:
    """Count each node's buckets by leader, excluding those it leads itself: ``node, leader, n_buckets``."""
    leaders = bucketed_nodes.groupBy("bucket").agg(
        max_by("node", "typical").alias("leader"), count("*").alias("n")
    )
    with_leader = join_totals(
        bucketed_nodes.select("bucket", "node"),
        materialise(leaders.filter("n > 1")),
        ["bucket"],
        "n",
    )
    return materialise(
        with_leader.filter("node != leader")
        .groupBy("node", "leader")
        .agg(count("*").alias("n_buckets"))
    )


def _find_connected_components(
    nodes: DataFrame,
    leader_edges: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return ``node, root`` for each node with a verified edge."""
    top_leaders = leader_edges.groupBy("node").agg(
        max_by("leader", struct("n_buckets", "leader")).alias("home")
    )
    members = top_leaders.select(
        "home", explode(array("node", "home")).alias("node")
    ).distinct()
    members = _join_node_attributes(members, nodes.withColumn("component", col("node")))
    initial_roots = find_component_roots(
        symmetrise_edges(find_links_to_core(members, texts, similarity, block_shingles))
    )

    node_components = nodes.join(initial_roots, "node", "left").selectExpr(
        "node", "n_shingles", "coalesce(root, node) as component"
    )
    node_components = materialise(node_components)
    unresolved = _join_node_attributes(
        _find_unresolved_groups(leader_edges, node_components), node_components
    )
    if unresolved.isEmpty():
        return initial_roots
    known_edges = initial_roots.toDF("node", "neighbour")
    return find_component_roots(
        symmetrise_edges(
            known_edges.union(
                find_all_links(unresolved, texts, similarity, block_shingles)
            )
        )
    )


def _join_node_attributes(members: DataFrame, nodes: DataFrame) -> DataFrame:
    return materialise(
        members.join(nodes, "node").withColumn("core", col("component") == col("home"))
    )


def _find_unresolved_groups(
    leader_edges: DataFrame, node_components: DataFrame
) -> DataFrame:
    """Return ``home, node`` for leaders that have a follower in another component, and for all their followers.

    ``home`` is the leader's component, so a cluster with many leaders forms only one group.
    """
    component_ranges = leader_edges.join(node_components, "node").groupBy("leader")
    component_ranges = component_ranges.agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        count("*").alias("n"),
    )
    leader_components = node_components.selectExpr(
        "node as leader", "component as home"
    )
    unresolved_leaders = materialise(
        component_ranges.join(leader_components, "leader").filter(
            "low != home or high != home"
        )
    )
    unresolved_edges = join_totals(leader_edges, unresolved_leaders, ["leader"], "n")
    return unresolved_edges.select(
        "home", explode(array("node", "leader")).alias("node")
    ).distinct()
