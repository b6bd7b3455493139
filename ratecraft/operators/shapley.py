"""Exact Shapley values and interaction values of tree ensembles (Lundberg et al., 2020).

In a symmetric tree these values depend only on a row's leaf index. They are therefore precomputed
as one small lookup table per tree, and a row's values are the sum of its entries in those tables.
"""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame

from ratecraft.operators.passes import sum_batches
from ratecraft.operators.trees import Tree, TreeEnsemble


def _tree_features(tree: Tree) -> list[str]:
    return sorted({split.feature for split in tree.splits})


def _unknown_splits(tree: Tree, coalition: int) -> list[int]:
    """Return the indices of splits on features outside ``coalition``, a bitmask over the tree's features."""
    tree_features = _tree_features(tree)
    return [
        k
        for k, split in enumerate(tree.splits)
        if not coalition >> tree_features.index(split.feature) & 1
    ]


def _reshape_by_split(tree: Tree, leaf_array: np.ndarray) -> np.ndarray:
    """Reshape a per-leaf array to have one axis per split."""
    return leaf_array.reshape((2,) * len(tree.splits), order="F")


def _path_dependent_coalition_values(tree: Tree) -> np.ndarray:
    """Compute the (coalition, leaf) value matrix, weighting unknown splits by the training rows in each branch."""
    values = _reshape_by_split(tree, tree.leaf_values)
    weights = _reshape_by_split(tree, tree.leaf_weights)
    branch_probs = []
    for k in range(values.ndim):
        cover = weights.sum(axis=tuple(range(k + 1, values.ndim)), keepdims=True)
        parent_cover = cover.sum(axis=k, keepdims=True)
        branch_probs.append(
            np.divide(
                cover,
                parent_cover,
                out=np.full(cover.shape, 0.5),
                where=parent_cover > 0,
            )
        )
    coalition_values = []
    for coalition in range(2 ** len(_tree_features(tree))):
        expectation = values
        for k in reversed(_unknown_splits(tree, coalition)):
            expectation = (expectation * branch_probs[k]).sum(axis=k, keepdims=True)
        coalition_values.append(
            np.broadcast_to(expectation, values.shape).ravel(order="F")
        )
    return np.array(coalition_values)


def _interventional_coalition_values(
    tree: Tree, background_counts: np.ndarray
) -> np.ndarray:
    """Compute the (coalition, leaf) value matrix, averaging unknown splits over their joint background distribution."""
    values = _reshape_by_split(tree, tree.leaf_values)
    leaf_probs = _reshape_by_split(tree, background_counts / background_counts.sum())
    coalition_values = []
    for coalition in range(2 ** len(_tree_features(tree))):
        unknown_axes = tuple(_unknown_splits(tree, coalition))
        known_axes = tuple(k for k in range(values.ndim) if k not in unknown_axes)
        expectation = (values * leaf_probs.sum(axis=known_axes, keepdims=True)).sum(
            axis=unknown_axes, keepdims=True
        )
        coalition_values.append(
            np.broadcast_to(expectation, values.shape).ravel(order="F")
        )
    return np.array(coalition_values)


def _interaction_index(
    tree: Tree, coalition_values: np.ndarray, features: Sequence[str]
) -> np.ndarray:
    """Compute the per-leaf Shapley interaction index of ``features``. For one feature this is its Shapley value."""
    tree_features = _tree_features(tree)
    if not set(features) <= set(tree_features):
        return np.zeros(coalition_values.shape[1])
    mask = sum(1 << tree_features.index(name) for name in features)
    n_others = len(tree_features) - len(features)
    weights = [
        (-1) ** (mask & ~coalition).bit_count()
        / (n_others + 1)
        / math.comb(n_others, (coalition & ~mask).bit_count())
        for coalition in range(len(coalition_values))
    ]
    return np.array(weights) @ coalition_values


def attributions(
    model: TreeEnsemble, features: Sequence[str], background: DataFrame | None = None
) -> Column:
    """Return a struct of ``base_value``, ``phi_<feature>`` for each feature, and their sum, ``log_prediction``.

    The values are path-dependent by default, or interventional against all rows of ``background`` if it
    is given. Background rows are counted per leaf in a single pass, which avoids a cross join.
    """
    leaf_counts = []
    if background is not None:
        leaf_counts = sum_batches(
            background.select(*model.inputs()),
            lambda batch: [
                np.bincount(idx, None, len(t.leaf_values))
                for t, idx in zip(model.trees, model.leaves(batch))
            ],
        )
    lookup_tables = []
    for i, tree in enumerate(model.trees):
        coalition_values = (
            _interventional_coalition_values(tree, leaf_counts[i])
            if leaf_counts
            else _path_dependent_coalition_values(tree)
        )
        lookup_tables.append(
            np.column_stack(
                [
                    coalition_values[0],
                    *(
                        _interaction_index(tree, coalition_values, [name])
                        for name in features
                    ),
                    tree.leaf_values,
                ]
            )
        )
    return model.sum_by_leaf(
        lookup_tables,
        ["base_value", *(f"phi_{name}" for name in features), "log_prediction"],
    )


def with_attributions(
    rows: DataFrame,
    model: TreeEnsemble,
    features: Sequence[str],
    background: DataFrame | None = None,
) -> DataFrame:
    """Add the fields of ``attributions`` as columns."""
    return rows.withColumn("_values", attributions(model, features, background)).select(
        *rows.columns, "_values.*"
    )


def interaction_values(
    model: TreeEnsemble, features: Sequence[str]
) -> dict[tuple[str, str], Column]:
    """Map each sorted feature pair to a column of path-dependent interaction values (half the interaction index)."""
    pairs = list(combinations(sorted(features), 2))
    lookup_tables = []
    for tree in model.trees:
        coalition_values = _path_dependent_coalition_values(tree)
        lookup_tables.append(
            np.column_stack(
                [_interaction_index(tree, coalition_values, pair) / 2 for pair in pairs]
            )
        )
    field_names = [f"pair_{i}" for i in range(len(pairs))]
    interactions = model.sum_by_leaf(lookup_tables, field_names)
    return {pair: interactions[name] for pair, name in zip(pairs, field_names)}
