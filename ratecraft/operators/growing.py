"""Histogram-based Newton boosting of symmetric trees.

``grow_trees`` requests histograms by leaf, feature and bin, and chooses splits from them. ``CellSums`` computes them
for a subset of the rating cells. Histograms are additive, so the trees do not depend on how the cells are partitioned.
Validation losses and row counts per leaf do not affect split selection, and are computed separately by ``judge``.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import combinations

import numpy as np

from ratecraft.operators.families import Family, State
from ratecraft.operators.passes import Search

_MAX_NEWTON_STEP = 5.0
# Pairwise histograms are requested only if a task's result has at most this many entries (about 4 MB).
_MAX_PAIR_SUMS = 2**18
# Maximum number of bin combinations in a bundle of features that is aggregated by one joint bin code.
_MAX_JOINT_BINS = 2**12
# Maximum number of distinct splits when trees are merged and applied as one deeper tree.
_MAX_MERGED_SPLITS = 12
# Number of predicted splits that a tree's first pass groups the cells by.
_N_SPECULATIVE_SPLITS = 3


@dataclass(frozen=True)
class BoostSettings:
    """Size and regularisation hyperparameters of a boosted model."""

    n_trees: int = 300
    tree_depth: int = 5
    learning_rate: float = 0.05
    l2_penalty: float = 3.0


@dataclass(frozen=True)
class Trial:
    """A training run: its hyperparameters and the IDs of the data subsets used for training and validation."""

    train: Sequence[int]
    valid: Sequence[int] = ()
    settings: BoostSettings = BoostSettings()


@dataclass(frozen=True)
class BinLayout:
    """Flattened layout of all features' bins. Feature f occupies the range ``bounds[f]:bounds[f + 1]``.

    Candidate split s tests ``feature[s]``, and its condition holds for the bins in ``low[s]:high[s]``.
    """

    names: Sequence[str]
    bounds: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def pairs(self) -> list[tuple[int, int, int, int]]:
        """Return every pair of feature indices with their bin counts."""
        return [
            (a, b, n_a, n_b)
            for (a, n_a), (b, n_b) in combinations(enumerate(self.sizes), 2)
        ]

    @cached_property
    def sizes(self) -> list[int]:
        """The number of bins per feature."""
        return np.diff(self.bounds).tolist()

    @cached_property
    def bundles(self) -> list[list[int]]:
        """Groups of features that share a joint bin code."""
        bundles: list[list[int]] = []
        for feature in sorted(range(len(self.sizes)), key=self.sizes.__getitem__):
            if (
                not bundles
                or math.prod(self.sizes[f] for f in (*bundles[-1], feature))
                > _MAX_JOINT_BINS
            ):
                bundles.append([])
            bundles[-1].append(feature)
        return bundles

    @cached_property
    def tests(self) -> list[tuple[int, int, bool]]:
        """Each split's condition: its feature, the lowest matching bin code, and whether all higher codes match."""
        is_open = self.high == self.bounds[self.feature + 1]
        return list(
            zip(
                self.feature.tolist(),
                (self.low - self.bounds[self.feature]).tolist(),
                is_open.tolist(),
            )
        )

    def passes(self, codes: Sequence[np.ndarray], split: int) -> np.ndarray:
        """Return a mask of the cells that satisfy a split condition, given their bin codes per feature."""
        feature, code, is_open = self.tests[split]
        return codes[feature] >= code if is_open else codes[feature] == code

    def leaves(self, codes: Sequence[np.ndarray], splits: Sequence[int]) -> np.ndarray:
        """Return each cell's leaf index under the given splits."""
        leaf = np.zeros(len(codes[0]), np.min_scalar_type(2 ** len(splits) - 1))
        for split in reversed(splits):
            leaf += leaf
            leaf += self.passes(codes, split).view(np.uint8)
        return leaf


# Training-time representation of a tree: its candidate split indices and its leaf values.
FittedTree = tuple[list[int], np.ndarray]


def grow_trees(
    layout: BinLayout,
    settings: BoostSettings,
    patience: int | None,
    max_trees: Callable[[], int],
) -> Search:
    """Grow trees as a generator that yields ``(trees, splits)`` and receives ``CellSums.histogram`` over all cells.

    ``splits`` holds the splits chosen so far for the next tree. When the early-stopping ``patience`` may be exhausted,
    it is None instead, and the generator receives the validation loss after each tree. ``max_trees`` returns the
    current tree limit, which may decrease during training. Returns the ``trees``, their split ``gains``, and whether
    the loss ``diverged``.
    """
    result = {"trees": [], "gains": [], "diverged": False}
    trees = result["trees"]
    penalty = max(settings.l2_penalty, 1e-6)
    best_n_trees = 1
    while len(trees) < max_trees():
        if patience and len(trees) - best_n_trees >= patience:
            losses = yield trees, None
            if not np.isfinite(losses).all():
                return result | {"diverged": True}
            best_n_trees = 1 + int(np.argmin(losses))
            if len(trees) - best_n_trees >= patience:
                break
        histogram = yield trees, []
        if not np.isfinite(histogram).all():
            return result | {"diverged": True}

        splits = []
        gains = []
        leaf_sums = histogram[:, :, : layout.bounds[1]].sum(axis=2)
        while len(splits) < settings.tree_depth and len(layout.low):
            if splits:
                histogram = yield trees, splits
            best_split, gain, child_sums = _find_best_split(
                histogram, leaf_sums, layout, penalty
            )
            if not gain > 1e-9:
                break
            splits = [*splits, best_split]
            gains = [*gains, gain]
            leaf_sums = child_sums
        newton_step = np.clip(
            leaf_sums[0] / (leaf_sums[1] + penalty), -_MAX_NEWTON_STEP, _MAX_NEWTON_STEP
        )
        trees.append((splits, settings.learning_rate * newton_step))
        result["gains"].append(gains)
    return result


def with_histogram_subtraction(
    search: Search, layout: BinLayout, settings: BoostSettings
) -> Search:
    """Wrap ``grow_trees`` to request only the lower-curvature side of the last split, via ``CellSums.side``.

    The other side is derived by subtraction from the parent histogram, which halves the result size and skips most
    cells. A tree's first request prefetches the histogram for a few predicted splits: as long as the tree chooses
    among those, its exact sums are already available. A misprediction costs a request but never changes a split.
    """
    histogram = None
    try:
        trees, splits = next(search)
        while True:
            if splits is None:
                trees, splits = search.send((yield trees, None, False, None))
            if not splits:
                predicted_splits = (
                    _predict_next_splits(histogram, trees[-1], layout, settings)
                    if trees
                    else []
                )
                prefetched, _ = yield trees, predicted_splits, False, None
            if set(splits) <= set(predicted_splits):
                histogram = np.zeros((2, 2 ** len(splits), layout.bounds[-1]))
                with np.errstate(all="ignore"):
                    np.add.at(
                        histogram,
                        (slice(None), _project_leaf_indices(predicted_splits, splits)),
                        prefetched,
                    )
            else:
                feature, split = layout.feature[splits[-1]], splits[-1]
                curvature = np.abs(histogram[1]).sum(axis=0)
                right_sum = curvature[layout.low[split] : layout.high[split]].sum()
                use_right = bool(
                    2 * right_sum
                    <= curvature[
                        layout.bounds[feature] : layout.bounds[feature + 1]
                    ].sum()
                )
                smaller_child, _ = yield trees, splits, False, use_right
                children = [histogram - smaller_child, smaller_child]
                histogram = np.concatenate(
                    children if use_right else children[::-1], axis=1
                )
            trees, splits = search.send(histogram)
    except StopIteration as stop:
        return stop.value


def _predict_next_splits(
    histogram: np.ndarray, tree: FittedTree, layout: BinLayout, settings: BoostSettings
) -> list[int]:
    """Predict the next tree's first splits from the previous tree and its final histogram."""
    splits, values = tree
    if not splits:
        return []
    with np.errstate(all="ignore"):
        if histogram.shape[1] < len(values):
            histogram = _approximate_split_histogram(histogram, splits[-1], layout)
        score, curvature = histogram
        predicted, histogram = [], np.stack(
            [score - curvature * values[:, None], curvature]
        ).sum(axis=1, keepdims=True)
        for _ in range(min(_N_SPECULATIVE_SPLITS, settings.tree_depth - 1)):
            leaf_sums = histogram[:, :, : layout.bounds[1]].sum(axis=2)
            predicted.append(
                _find_best_split(
                    histogram, leaf_sums, layout, max(settings.l2_penalty, 1e-6)
                )[0]
            )
            histogram = _approximate_split_histogram(histogram, predicted[-1], layout)
    return list(dict.fromkeys(predicted))


def _approximate_split_histogram(
    histogram: np.ndarray, split: int, layout: BinLayout
) -> np.ndarray:
    """Estimate the histogram after a split, assuming its feature is independent of the others within each leaf."""
    feature = layout.feature[split]
    feature_bins = slice(*layout.bounds[feature : feature + 2])
    right_bins = slice(layout.low[split], layout.high[split])
    leaf_sums, right_sums = (
        histogram[:, :, bins].sum(axis=2, keepdims=True)
        for bins in (feature_bins, right_bins)
    )
    curvature = np.abs(leaf_sums[1]) + 1e-6
    right = histogram * (right_sums[1] / curvature)
    right[0] += (
        (right_sums[0] - leaf_sums[0] * right_sums[1] / curvature)
        * histogram[1]
        / curvature
    )
    right[:, :, feature_bins] = 0
    right[:, :, right_bins] = histogram[:, :, right_bins]
    return np.concatenate([histogram - right, right], axis=1)


def with_level_lookahead(search: Search, layout: BinLayout, tree_depth: int) -> Search:
    """Wrap ``grow_trees`` to make fewer requests, each with a flag for whether it needs ``CellSums.pair_sums``.

    Pairwise histograms determine the next level's histogram for every possible split, so that level needs no
    separate request.
    """
    try:
        trees, splits = next(search)
        while True:
            if splits is None:
                trees, splits = search.send((yield trees, None, False, None))
            use_lookahead = (
                len(splits) + 1 < tree_depth
                and n_pair_sums(layout, len(splits)) <= _MAX_PAIR_SUMS
            )
            histogram, pair_sums = yield trees, splits, use_lookahead, None
            trees, splits = search.send(histogram)
            if use_lookahead and splits:
                trees, splits = search.send(
                    _split_histogram(histogram, pair_sums, splits[-1], layout)
                )
    except StopIteration as stop:
        return stop.value


def n_pair_sums(layout: BinLayout, level: int) -> int:
    """Return the number of (leaf, bin pair) combinations at a tree level."""
    return sum(n_a * n_b for _, _, n_a, n_b in layout.pairs()) * 2**level


def _split_histogram(
    histogram: np.ndarray, pair_sums: np.ndarray, split: int, layout: BinLayout
) -> np.ndarray:
    """Derive the exact histogram after a split from the pairwise histograms."""
    mask = np.zeros(layout.bounds[-1])
    mask[layout.low[split] : layout.high[split]] = 1
    right, offset = histogram * mask, 0
    for a, b, n_a, n_b in layout.pairs():
        table = pair_sums[:, :, offset : offset + n_a * n_b].reshape(2, -1, n_a, n_b)
        bins_a = slice(*layout.bounds[a : a + 2])
        bins_b = slice(*layout.bounds[b : b + 2])
        offset = offset + n_a * n_b
        if layout.feature[split] == a:
            right[:, :, bins_b] = mask[bins_a] @ table
        elif layout.feature[split] == b:
            right[:, :, bins_a] = table @ mask[bins_b]
    return np.concatenate([histogram - right, right], axis=1)


def _find_best_split(
    histogram: np.ndarray, leaf_sums: np.ndarray, layout: BinLayout, penalty: float
) -> tuple:
    """Find the split that most reduces the loss when applied to every leaf. Return its index, gain and leaf sums."""

    def structure_score(sums: np.ndarray) -> np.ndarray:
        return (sums[0] * sums[0] / (np.abs(sums[1]) + penalty)).sum(axis=0)

    cumulative = histogram.cumsum(axis=2)
    right = cumulative.take(layout.high - 1, axis=2) - cumulative.take(
        layout.low - 1, axis=2
    )
    left = leaf_sums[:, :, None] - right
    # Cast to float32 so that floating-point noise does not break ties between equally good splits.
    gains = (
        structure_score(right) + structure_score(left) - structure_score(leaf_sums)
    ).astype(np.float32) / 2
    best = int(gains.argmax())
    return (
        best,
        float(gains[best]),
        np.concatenate([left[:, :, best], right[:, :, best]], axis=1),
    )


def merge_trees(trees: Sequence[FittedTree]) -> Iterator[FittedTree]:
    """Merge consecutive trees into fewer, deeper trees with the same total prediction."""
    splits, merged = [], np.zeros(1)
    for tree_splits, values in trees:
        if splits and len({*splits, *tree_splits}) > _MAX_MERGED_SPLITS:
            yield splits, merged
            splits, merged = [], np.zeros(1)
        splits = list(dict.fromkeys([*splits, *tree_splits]))
        merged = (
            merged
            + values.take(_project_leaf_indices(splits, tree_splits)).reshape(
                -1, len(merged)
            )
        ).ravel()
    if trees:
        yield splits, merged


def _project_leaf_indices(splits: list[int], subset: list[int]) -> np.ndarray:
    """Map each leaf under ``splits`` to the leaf that contains it under a ``subset`` of those splits."""
    bits = (
        np.arange(2 ** len(splits))[:, None]
        >> np.array([splits.index(split) for split in subset], np.intp)
        & 1
    )
    return bits @ 2 ** np.arange(len(subset))


def judge(
    cells: Mapping,
    trees: Sequence[FittedTree],
    intercept: float,
    layout: BinLayout,
    family: Family,
) -> list[np.ndarray]:
    """Return the concatenated training row counts per leaf, and two metrics before the first tree and after each.

    Validation cells contribute their loss and predicted total. Training cells (``role`` 0) contribute only their final
    score and curvature, which show whether the last tree diverged.
    """
    weight, total, n_rows = (
        cells[name].astype(float, copy=False) for name in ("weight", "total", "n_rows")
    )
    eta, leaf_counts, metrics = (
        np.full(len(weight), intercept),
        [np.zeros(0)],
        np.zeros((len(trees) + 1, 2)),
    )
    with np.errstate(all="ignore"):
        for n_trees, (splits, values) in enumerate([([], np.zeros(1)), *trees]):
            leaf = layout.leaves(cells["codes"], splits).astype(np.intp)
            eta += values.take(leaf)
            if cells["role"]:
                metrics[n_trees] = (
                    family.loss(weight, total, eta).sum(),
                    (weight * family.mean(eta)).sum(),
                )
            elif n_trees:
                leaf_counts.append(np.bincount(leaf, n_rows, len(values)))
        if not cells["role"]:
            metrics[-1] = [
                values.sum() for values in family.derivatives(weight, total, eta)[:2]
            ]
    return [0.0 if cells["role"] else np.concatenate(leaf_counts), metrics]


@dataclass(frozen=True)
class CellSums:
    """Builds histograms for a batch of training cells from their bin codes and ``state`` under the current trees."""

    codes: Sequence[np.ndarray]
    state: State
    slots: BinLayout
    family: Family

    def side(self, split: int, is_right: bool) -> "CellSums":
        """Filter to the cells on one side of a split. The right side is the one that satisfies the condition."""
        indices = np.flatnonzero(self.slots.passes(self.codes, split) == is_right)
        return replace(
            self,
            codes=[c.take(indices) for c in self.codes],
            state=[s.take(indices) for s in self.state],
        )

    def after(self, trees: Sequence[tuple[list[int], list]]) -> "CellSums":
        """Return a copy with ``trees`` applied, each given as its splits and the family's ``moves`` for its leaves."""
        state = self.state
        for splits, updates in trees:
            state = self.family.moved(
                state, updates, self.slots.leaves(self.codes, splits).astype(np.intp)
            )
        return replace(self, state=state)

    def histogram(self, splits: list[int]) -> np.ndarray:
        """Sum the score and curvature per leaf and bin."""
        return self.family.newton_sums(self.state, partial(self._by_slot, splits))

    def pair_sums(self, splits: list[int]) -> np.ndarray:
        """Sum the score and curvature per leaf and bin pair, concatenated in ``BinLayout.pairs`` order."""
        return self.family.newton_sums(self.state, partial(self._by_pair, splits))

    def _by_pair(self, splits: list[int], *terms: np.ndarray) -> np.ndarray:
        n_leaves = 2 ** len(splits)
        leaf = self.slots.leaves(self.codes, splits).astype(np.intp)
        tables = []
        for a, b, n_a, n_b in self.slots.pairs():
            flat_index = (leaf * n_a + self.codes[a]) * n_b + self.codes[b]
            sums = [
                np.bincount(flat_index, values, n_leaves * n_a * n_b)
                for values in terms
            ]
            tables.append(np.reshape(sums, (len(terms), n_leaves, -1)))
        return np.concatenate([np.zeros((len(terms), n_leaves, 0)), *tables], axis=2)

    def _by_slot(self, splits: list[int], *terms: np.ndarray) -> np.ndarray:
        n_leaves = 2 ** len(splits)
        leaf = self.slots.leaves(self.codes, splits)
        sizes = self.slots.sizes
        histogram = np.empty((len(terms), n_leaves, self.slots.bounds[-1]))
        for bundle in self.slots.bundles:
            # A joint histogram is only worthwhile if it has fewer entries than there are cells.
            is_dense = n_leaves * math.prod(sizes[feature] for feature in bundle) < len(
                leaf
            )
            for features in [bundle] if is_dense else [[feature] for feature in bundle]:
                n_entries = n_leaves * math.prod(sizes[feature] for feature in features)
                flat_index = leaf.astype(np.min_scalar_type(n_entries))
                for feature in features:
                    flat_index *= sizes[feature]
                    flat_index += self.codes[feature]
                flat_index = flat_index.astype(np.intp)
                for sums, values in zip(histogram, terms):
                    table = np.bincount(flat_index, values, n_entries)
                    for feature in features:
                        table = table.reshape(n_leaves, sizes[feature], -1)
                        sums[
                            :,
                            self.slots.bounds[feature] : self.slots.bounds[feature + 1],
                        ] = table.sum(axis=2)
                        table = table.sum(axis=1)
        return histogram
