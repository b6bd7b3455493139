"""Estimate individual treatment effects with an honest causal forest (Athey, Tibshirani and Wager, 2019).

The trees group rows with a similar slope of outcome residuals on treatment residuals, which captures non-linear effects
and feature interactions. Honesty comes from sample splitting: rows are hashed into bags by key, half of the trees
choose splits on even bags and estimate leaves on odd bags, and the rest do the reverse. Noise that drives a split
therefore cannot also bias its leaf estimates.

Rows are pre-aggregated into cells by binned features and bag. All trees are then grown together, with one pass over
the cells per level and one more for the leaves. Standard errors come from the variance between bags.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hypot, lit, pandas_udf, pmod, struct

from ratecraft.functions.draws import DEFAULT_SEED, key_hash
from ratecraft.operators import causal
from ratecraft.operators.binning import Bins
from ratecraft.operators.causal import mean_effects, with_confidence_bounds
from ratecraft.operators.design import Design
from ratecraft.operators.experience import NORMAL_95
from ratecraft.operators.growing import BinLayout
from ratecraft.operators.joins import join_groups
from ratecraft.operators.passes import passes_over
from ratecraft.session import materialise, spread

N_BAGS = 64
# Each task returns the deepest-level histograms of all trees at once, so their size is validated before training.
MAX_HISTOGRAM_BYTES = 2**26

_SUM_EXPRESSIONS = {"n": "1d", "dd": "d * d", "dy": "d * y"}
_UNSPLIT = -1


@dataclass(frozen=True)
class CausalForestConfig:
    """Causal forest hyperparameters. Each tree chooses its splits from random subsamples of the bags and features.

    A split needs at least ``min_leaf_rows`` sampled rows in each child, and the child slopes must differ by ``min_z``
    standard errors. A leaf with fewer than half that many estimation rows falls back to its parent's effect.
    """

    n_trees: int = 60
    tree_depth: int = 5
    bag_share: float = 0.7
    feature_share: float = 0.7
    min_leaf_rows: int = 150
    min_z: float = 1.5
    max_cuts: int = 32


@dataclass(frozen=True)
class ForestStructure:
    """The splits of all trees. ``splits[k][t, n]`` is the candidate split index at node n of level k in tree t."""

    slots: BinLayout
    columns: Sequence[str]
    splits: Sequence[np.ndarray] = ()

    def places(self, batch: pd.DataFrame) -> np.ndarray:
        """Return the histogram slot index for each row and feature."""
        return batch[list(self.columns)].to_numpy(np.intp) + self.slots.bounds[:-1]

    def nodes(self, tree: int, slot_ids: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. Node n routes rows that satisfy its split to 2n + 1, and all others to 2n."""
        row_ids = np.arange(len(slot_ids))
        nodes = np.zeros(len(slot_ids), np.intp)
        for level in self.splits:
            split = level[tree].take(nodes)
            slot = slot_ids[row_ids, self.slots.feature.take(split)]
            in_range = (self.slots.low.take(split) <= slot) & (
                slot < self.slots.high.take(split)
            )
            nodes = 2 * nodes + (in_range & (split != _UNSPLIT))
        return nodes


@dataclass(frozen=True)
class LeafEstimates:
    """``slopes[t, leaf]`` is a leaf's effect in tree t, and ``errors[t, leaf]`` holds each bag's error contribution."""

    routes: ForestStructure
    slopes: np.ndarray
    errors: np.ndarray

    def estimates(self, batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's effect and per-bag error contributions, averaged over the trees."""
        slot_ids, cell_ids = np.unique(
            self.routes.places(batch), axis=0, return_inverse=True
        )
        effects = np.zeros(len(slot_ids))
        errors = np.zeros((len(slot_ids), N_BAGS))
        for tree, (slopes, leaf_errors) in enumerate(zip(self.slopes, self.errors)):
            leaves = self.routes.nodes(tree, slot_ids)
            effects += slopes[leaves]
            errors += leaf_errors[leaves]
        return effects[cell_ids] / len(self.slopes), errors[cell_ids] / len(self.slopes)


@dataclass(frozen=True)
class ForestEffect:
    """The change in outcome per unit of treatment. ``gains`` holds each feature's reduction in squared error.

    Confidence bounds cover sampling error in the leaves, but not the bias where the true effect varies within a leaf.
    """

    bins: Bins
    leaves: LeafEstimates
    gains: np.ndarray

    def per_row(self, df: DataFrame, effect_col: str) -> DataFrame:
        """Add each row's effect and 95% bounds ``lower_ci``, ``upper_ci``. Nulls and unseen levels satisfy no split."""
        leaves = self.leaves
        code_cols = self.bins.code_columns()

        @pandas_udf("effect double, se double")
        def estimate(batch: pd.DataFrame) -> pd.DataFrame:
            effects, errors = leaves.estimates(batch)
            # Round for reproducibility: the last digits depend on the order in which task results were summed.
            return pd.DataFrame(
                {"effect": effects, "se": np.linalg.norm(errors, axis=1)}
            ).round(10)

        scored_df = (
            self.bins.with_codes(df)
            .withColumn("_found", estimate(struct(*code_cols)))
            .drop(*code_cols)
        )
        return with_confidence_bounds(
            scored_df.withColumn(effect_col, col("_found.effect")),
            effect_col,
            col("_found.se"),
        ).drop("_found")

    def per_group(
        self,
        df: DataFrame,
        by: Sequence[str],
        effect_col: str,
        count_col: str = "n_rows",
    ) -> DataFrame:
        """Return each group's row count, mean effect and 95% bounds, allowing for correlated errors across rows."""
        leaves = self.leaves
        code_cols = self.bins.code_columns()

        @pandas_udf(f"`{effect_col}` double, errors array<double>")
        def estimate(batch: pd.DataFrame) -> pd.DataFrame:
            effects, errors = leaves.estimates(batch)
            return pd.DataFrame({effect_col: effects, "errors": list(errors)})

        cells = (
            self.bins.with_codes(df)
            .groupBy(*by, *code_cols)
            .count()
            .withColumn("_found", estimate(struct(*code_cols)))
        )
        return mean_effects(
            cells.select(*by, "count", "_found.*"), by, effect_col, count_col
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's percentage of the total split gain, or all zeros if there are no splits."""
        return dict(
            zip(self.bins.splits, (100 * self.gains / (self.gains.sum() or 1)).tolist())
        )


@dataclass(frozen=True)
class CorrectedEffect:
    """An additive effect plus a forest fitted to its residuals. Trees alone would smooth out weak additive terms.

    The forest only models what the additive terms cannot explain, so the two errors are treated as independent.
    """

    additive: causal.Effect
    correction: ForestEffect

    @classmethod
    def fit(
        cls,
        residuals_df: DataFrame,
        design: Design,
        features: Sequence[str],
        key_col: str,
        config: CausalForestConfig = CausalForestConfig(),
    ) -> "CorrectedEffect | None":
        """Fit the ``design`` terms, then a causal forest on ``features``. Return None if either cannot be fitted."""
        experiment_df = causal.prepare_experiment(
            residuals_df, "d", "y", key_col, design
        )
        (additive,) = causal.estimate_effects(
            experiment_df,
            [(causal.cross_fit(experiment_df, [causal.INTERCEPT_ONLY])[0], design)],
        )
        if additive is None:
            return None
        unexplained_df = residuals_df.withColumn(
            "y", col("y") - col("d") * design.linear_predictor(additive.coefficients)
        )
        correction = grow_causal_forest(unexplained_df, features, key_col, config)
        return correction and cls(additive, correction)

    def per_row(self, df: DataFrame, effect_col: str) -> DataFrame:
        """Add each row's effect and its 95% confidence bounds, ``lower_ci`` and ``upper_ci``."""
        additive_df = self.additive.per_row(df, "_additive").withColumnRenamed(
            "upper_ci", "_upper"
        )
        return _combine_estimates(
            self.correction.per_row(additive_df.drop("lower_ci"), effect_col),
            effect_col,
        )

    def per_group(
        self,
        df: DataFrame,
        by: Sequence[str],
        effect_col: str,
        count_col: str = "n_rows",
    ) -> DataFrame:
        """Return each group's row count, mean effect and 95% confidence bounds."""
        additive_df = self.additive.per_group(df, by, "_additive").selectExpr(
            *by, "_additive", "upper_ci as _upper"
        )
        return _combine_estimates(
            join_groups(
                self.correction.per_group(df, by, effect_col, count_col),
                additive_df,
                by,
            ),
            effect_col,
        )


def _combine_estimates(df: DataFrame, effect_col: str) -> DataFrame:
    """Add ``_additive`` (upper bound ``_upper``) to ``effect_col``, combining their standard errors in quadrature."""
    se = (
        hypot(col("upper_ci") - col(effect_col), col("_upper") - col("_additive"))
        / NORMAL_95
    )
    combined_df = df.withColumns(
        {effect_col: col(effect_col) + col("_additive"), "_se": se}
    )
    return with_confidence_bounds(combined_df, effect_col, col("_se")).drop(
        "_additive", "_upper", "_se"
    )


def grow_causal_forest(
    residuals_df: DataFrame,
    features: Sequence[str],
    key_col: str,
    config: CausalForestConfig = CausalForestConfig(),
    seed: int = DEFAULT_SEED,
) -> ForestEffect | None:
    """Train a causal forest on the materialised residuals ``d`` and ``y`` from ``causal.residualise``.

    String features are categorical. Rows with the same ``key_col`` share a bag, so a household key gives standard
    errors clustered by household. Return None unless the treatment varies in both the even and the odd bags.
    """
    bins = Bins.learn(residuals_df, features, config.max_cuts)
    routes = ForestStructure(bins.slots(), bins.code_columns())
    max_width = max(routes.slots.bounds[-1], 2 * N_BAGS) * 2 ** (config.tree_depth - 1)
    if 8 * len(_SUM_EXPRESSIONS) * config.n_trees * max_width > MAX_HISTOGRAM_BYTES:
        raise ValueError(
            f"{config} is too large for {list(features)}; merge sparse levels, or grow less"
        )
    bag = pmod(key_hash(key_col, "bag", seed), lit(N_BAGS)).alias("bag")
    sums = (
        F.sum(expr(term)).alias(name)
        for name, term in (_SUM_EXPRESSIONS | {"yy": "y * y"}).items()
    )
    cells = materialise(
        bins.with_codes(residuals_df).groupBy(bag, *routes.columns).agg(*sums)
    )
    half_totals = cells.groupBy(col("bag") % 2).sum("n", "dd", "yy").toPandas()
    if (half_totals["sum(dd)"] > 0).sum() < 2:
        return None

    rng = np.random.default_rng(seed)
    gains = np.zeros(len(features))
    estimation_bags = (
        np.add.outer(np.arange(config.n_trees), np.arange(N_BAGS)) % 2 == 1
    )
    split_bags = ~estimation_bags & (
        rng.random(estimation_bags.shape) < config.bag_share
    )
    min_gain = (
        config.min_z**2 * half_totals["sum(yy)"].sum() / half_totals["sum(n)"].sum()
    )
    with passes_over(materialise(spread(cells))) as run_pass:
        for _ in range(config.tree_depth if len(routes.slots.feature) else 0):
            (histograms,) = run_pass(partial(_histograms, routes, split_bags))
            feature_mask = (
                rng.random((*histograms.shape[1:3], len(features)))
                < config.feature_share
            )
            candidate_gains = (
                _split_gains(histograms, routes.slots, config)
                * feature_mask[..., routes.slots.feature]
            )
            # Compare in single precision so that equivalent splits tie regardless of summation order.
            best_split, best_gain = candidate_gains.astype(np.float32).argmax(
                axis=-1
            ), candidate_gains.max(axis=-1)
            if not (is_split := best_gain > min_gain).any():
                break
            gains += np.bincount(
                routes.slots.feature[best_split[is_split]],
                best_gain[is_split],
                len(features),
            )
            routes = replace(
                routes,
                splits=[*routes.splits, np.where(is_split, best_split, _UNSPLIT)],
            )
        (leaf_sums,) = run_pass(partial(_leaf_sums, routes, estimation_bags))
    return ForestEffect(
        bins,
        LeafEstimates(routes, *_leaf_slopes(leaf_sums, config.min_leaf_rows / 2)),
        gains,
    )


def _histograms(
    routes: ForestStructure, bags: np.ndarray, cells: pd.DataFrame
) -> list[np.ndarray]:
    slot_ids = routes.places(cells)
    return [_sums_per_node(routes, bags, cells, slot_ids, routes.slots.bounds[-1])]


def _leaf_sums(
    routes: ForestStructure, bags: np.ndarray, cells: pd.DataFrame
) -> list[np.ndarray]:
    return [_sums_per_node(routes, bags, cells, cells[["bag"]].to_numpy(), N_BAGS)]


def _sums_per_node(
    routes: ForestStructure,
    bags: np.ndarray,
    cells: pd.DataFrame,
    bins: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Return sums by statistic, tree, node and bin. A cell counts in each of its ``bins``, for trees using its bag."""
    slot_ids = routes.places(cells)
    stats = cells[list(_SUM_EXPRESSIONS)].to_numpy().T
    n_nodes = 2 ** len(routes.splits)
    sums = np.zeros((len(_SUM_EXPRESSIONS), len(bags), n_nodes * n_bins))
    for tree, bag_mask in enumerate(bags):
        in_bag = np.flatnonzero(bag_mask.take(cells["bag"]))
        flat_ids = (
            routes.nodes(tree, slot_ids[in_bag])[:, None] * n_bins + bins[in_bag]
        ).ravel()
        sums[:, tree] = [
            np.bincount(flat_ids, stat[in_bag].repeat(bins.shape[1]), n_nodes * n_bins)
            for stat in stats
        ]
    return sums.reshape(len(_SUM_EXPRESSIONS), len(bags), n_nodes, n_bins)


def _split_gains(
    histograms: np.ndarray, slots: BinLayout, config: CausalForestConfig
) -> np.ndarray:
    """Return the reduction in squared error for each tree, node and candidate split, or 0 for invalid splits."""
    cumulative = np.insert(histograms.cumsum(axis=-1), 0, 0, axis=-1)
    parent = cumulative[..., slots.bounds[1:2]]
    child = cumulative[..., slots.high] - cumulative[..., slots.low]
    (n_in, dd_in, dy_in), (n_out, dd_out, dy_out), dd = child, parent - child, parent[1]
    # A child with almost no treatment variation would have a slope dominated by noise.
    is_valid = (np.minimum(n_in, n_out) >= config.min_leaf_rows) & (
        np.minimum(dd_in, dd_out) > 1e-3 * dd
    )
    return np.divide(
        (dy_in * dd_out - dy_out * dd_in) ** 2,
        dd_in * dd_out * dd,
        np.zeros_like(n_in),
        where=is_valid,
    )


def _leaf_slopes(
    leaf_sums: np.ndarray, min_rows: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return leaf slopes and per-bag errors. Sparse leaves fall back to their nearest ancestor with enough data."""
    n_sums, n_trees, n_leaves, _ = leaf_sums.shape
    sums, subtree_size = leaf_sums, 1
    while subtree_size < n_leaves:
        subtree_size *= 2
        ancestor_sums = (
            leaf_sums.reshape(n_sums, n_trees, -1, subtree_size, N_BAGS)
            .sum(axis=3)
            .repeat(subtree_size, axis=2)
        )
        n, dd, _ = sums.sum(axis=-1, keepdims=True)
        sums = np.where((n >= min_rows) & (dd > 0), sums, ancestor_sums)
    _, dd, dy = sums.sum(axis=-1, keepdims=True)
    # A slope and its error are estimated from the same bags, which costs one degree of freedom in each half.
    return (dy / dd)[..., 0], (sums[2] - dy / dd * sums[1]) / dd * np.sqrt(
        N_BAGS / (N_BAGS - 2)
    )
