"""Connected components by repeated local contraction (Łącki et al., 2018).

Each task contracts the nodes connected within its partition. Nodes that appear in several partitions link
the contracted nodes into a much smaller graph, which is processed recursively until its measured size fits
a single task. The number of rounds grows with the logarithm of the graph's size, not with its diameter.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from ratecraft.functions.columns import explode_alternatives
from ratecraft.operators.joins import fits_broadcast, lookup_join
from ratecraft.session import materialise, get_num_partitions


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each ``node, neighbour`` edge in both directions."""
    endpoints = col("node"), col("neighbour")
    return edges.select(
        explode_alternatives(
            dict(zip(("node", "neighbour"), pair))
            for pair in (endpoints, endpoints[::-1])
        )
    )


def _merge_locally(
    depth: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    edge_arrays = [batch.to_numpy() for batch in batches]
    if not edge_arrays:
        return
    codes, nodes = pd.factorize(np.concatenate(edge_arrays).ravel())
    # All tasks choose roots in the same pseudo-random order, which keeps the contracted graph small.
    order = np.argsort(
        pd.util.hash_array(nodes.astype(str).astype(object), hash_key=f"{depth:016d}"),
        kind="stable",
    )
    src, dst = np.argsort(order)[codes].reshape(-1, 2).T
    root = np.arange(len(nodes))
    while np.any(root[src] != root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while np.any(root != root[root]):
            root = root[root]
    yield pd.DataFrame({"node": nodes[order], "neighbour": nodes[order][root]})


def find_component_roots(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return ``node, root`` for every node in ``edges``, which must be symmetric. Connected nodes share a root."""
    edges = materialise(edges.select("node", "neighbour"))
    fits_one_task = fits_broadcast(edges)
    partitioned_edges = (
        edges.coalesce(1)
        if fits_one_task
        else edges.repartitionByRange("node", "neighbour")
    )
    local_roots = materialise(
        partitioned_edges.mapInPandas(partial(_merge_locally, depth), edges.schema)
    )
    if fits_one_task or get_num_partitions(local_roots) <= 1:
        return local_roots.toDF("node", "root")
    min_roots = local_roots.groupBy("node").agg(F.min("neighbour").alias("root"))
    root_edges = (
        local_roots.join(min_roots, "node")
        .where("neighbour != root")
        .select(col("root").alias("node"), "neighbour")
    )
    global_roots = find_component_roots(
        symmetrise_edges(root_edges.distinct()), depth + 1
    ).toDF("root", "higher")
    return materialise(
        lookup_join(min_roots, global_roots, ["root"]).select(
            "node", coalesce("higher", "root").alias("root")
        )
    )


def with_component(nodes: DataFrame, key_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the minimum key reachable from each node, and ``component_size``. Edges must be symmetric."""
    roots = find_component_roots(edges).toDF(key_col, "_root")
    labelled_nodes = materialise(
        nodes.join(roots, key_col, "left").withColumn(
            "_root", coalesce("_root", key_col)
        )
    )
    components = labelled_nodes.groupBy("_root").agg(
        F.min(key_col).alias("component"), count("*").alias("component_size")
    )
    return lookup_join(labelled_nodes, components, ["_root"]).drop("_root")


def largest_component(nodes: DataFrame) -> object:
    """Return the ID of the largest component, breaking ties by the lowest ID."""
    return nodes.agg(
        min_by("component", struct(-col("component_size"), "component"))
    ).first()[0]
