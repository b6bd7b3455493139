"""Gradient boosting for Poisson, Gamma, Tweedie and binary responses. MLlib has neither these losses nor an offset.

Rows are first aggregated into rating cells. Each tree level then evaluates every candidate split of every feature,
using histograms by leaf, feature and bin (see ``growing``). Trials that differ only in their validation set share a
model, and each model gets its own cells, aggregated across its training parts.

Data-parallel training computes the histograms in at most one Spark pass per level, which is shared by all models and
reads no validation cells. Task-parallel training (one task per model) is used instead when there are at least as many
trials as data-parallel tasks and each model's cells are measured to fit within the broadcast limit. Both strategies
produce the same trees, and ``spark.ratecraft.spreadTraining`` can request either.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    lit,
    pmod,
    posexplode,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from ratecraft.functions.draws import DEFAULT_SEED, uniform
from ratecraft.operators.binning import MAX_CUTS, Bins
from ratecraft.operators.families import Family, Response
from ratecraft.operators.growing import (
    BoostSettings,
    CellSums,
    BinLayout,
    Trial,
    grow_trees,
    judge,
    merge_trees,
    n_pair_sums,
    with_histogram_subtraction,
    with_level_lookahead,
)
from ratecraft.operators.joins import broadcast_limit
from ratecraft.operators.passes import Search, sum_partials, run_in_lockstep
from ratecraft.operators.resident import (
    Block,
    ResidentBlocks,
    column_blocks,
    downcast_integers,
)
from ratecraft.operators.trees import Tree, TreeEnsemble
from ratecraft.session import configured, materialise, create_local_df

DATA_PARALLEL_CONF_KEY = "spark.ratecraft.spreadTraining"

# With fewer cells than this, task startup would take longer than the aggregation.
_CELLS_PER_TASK = 2**15
# Checkpoint the cells with their current predictions at this interval, so no pass replays many trees.
_PASSES_PER_CHECKPOINT = 40
# Pairwise histograms save passes but are 100x larger. Use them only if the total transfer is within this limit.
_LOOK_AHEAD_BYTES = 2**26
# Task memory per cell, excluding bin codes: row count, weight, total and prediction.
_CELL_BYTES = 32
# At this block size, joint histograms pay off even on one side of a split.
_CELLS_PER_BLOCK = 2**17
# Zero-total cells need only half the sums. A separate block pays off once there are at least this many.
_SMALL_CELL_COUNT = 2**11
_SUM_COLUMNS = ("n_rows", "weight", "total")
# Whole-stage codegen would fuse all features' bin lookups into one method, too large for the JVM to compile.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@dataclass
class BoostedFit:
    """A trial's result. ``deviances`` are per unit of validation weight: the baseline, then one after each tree.

    ``ae_ratio`` is the full model's actual-to-expected ratio on the validation rows.
    """

    trial: Trial
    bins: Bins
    family: Family
    intercept: float
    n_train: int
    n_valid: int
    valid_weight: float
    valid_total: float
    deviances: list[float]
    trees: list[Tree] = field(default_factory=list)
    split_gains: list[list[float]] = field(default_factory=list)
    ae_ratio: float | None = None
    failure: str | None = None

    @property
    def baseline_deviance(self) -> float | None:
        """Validation deviance of the constant training mean."""
        return self.deviances[0] if self.deviances else None

    @property
    def deviance(self) -> float | None:
        """Validation deviance of the full model; None after a failure or without validation rows."""
        return self.deviances[-1] if self.deviances and not self.failure else None

    @property
    def best_size(self) -> int:
        """The number of trees, at least one, with the lowest validation deviance."""
        return (
            1 + int(np.argmin(self.deviances[1:]))
            if len(self.deviances) > 1
            else len(self.trees)
        )

    def model(self, n_trees: int | None = None) -> TreeEnsemble:
        """Return the ensemble, optionally truncated to ``n_trees`` trees. The first tree includes the intercept.

        If there were no training rows, the model predicts null.
        """
        if not self.n_train:
            return TreeEnsemble([Tree([], np.array([math.nan]), np.zeros(1))])
        if self.failure:
            raise ValueError(f"The model could not be trained: {self.failure}")
        first, *rest = self.trees[:n_trees]
        return TreeEnsemble(
            [first._replace(leaf_values=first.leaf_values + self.intercept), *rest]
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's percentage of the total split gain, or all zeros if there are no splits."""
        gains = dict.fromkeys(self.bins.splits, 0.0)
        for tree, tree_gains in zip(self.trees, self.split_gains):
            for split, gain in zip(tree.splits, tree_gains):
                gains[split.feature] += gain
        return {
            name: 100 * gain / (sum(gains.values()) or 1)
            for name, gain in gains.items()
        }


@dataclass(frozen=True)
class RatingCells:
    """Binned, pre-aggregated rows that can be reused across training runs. ``totals`` has one row per part."""

    bins: Bins
    family: Family
    cells: DataFrame
    totals: Sequence[Sequence[float]]

    @classmethod
    def of(
        cls, rows: DataFrame, response: Response, bins: Bins, part: Column
    ) -> "RatingCells":
        """Aggregate rows by bin codes and ``part``."""
        codes = [
            col(code).alias(feature)
            for code, feature in zip(bins.code_columns(), bins.splits)
        ]
        with configured(rows.sparkSession, _CODEGEN_CONF):
            cells_df = materialise(
                response.cells(
                    bins.with_codes(rows), [*codes, part.alias("part")]
                ).drop("squares")
            )
        totals = (
            cells_df.groupBy("part")
            .sum("n_rows", "weight", "total", "least_loss")
            .collect()
        )
        return cls(bins, response.family, cells_df.drop("least_loss"), totals)

    def boost(
        self,
        trials: Sequence[Trial],
        patience: int | None = None,
        coarser: Sequence[Bins] = (),
    ) -> list[BoostedFit]:
        """Train every trial as ``boost`` does, without rescanning the source rows.

        ``coarser`` gives each trial its own bins, whose splits must be a subset of the cells' splits.
        """
        trial_bins = zip(trials, coarser or [self.bins] * len(trials), strict=True)
        fits = [
            _init_fit(trial, bins, self.family, self.totals)
            for trial, bins in trial_bins
        ]
        _train(self, fits, patience)
        return fits


def boost(
    rows: DataFrame,
    response: Response,
    features: Sequence[str],
    part: Column,
    trials: Sequence[Trial],
    patience: int | None = None,
    max_cuts: int = MAX_CUTS,
) -> list[BoostedFit]:
    """Train every trial. ``part`` is an integer column, such as the accident year, that trials select rows by.

    String columns are categorical and keep all their levels. Numeric columns are cut at up to ``max_cuts`` quantiles.
    Nulls are allowed. A trial that cannot be trained records a ``failure`` and does not stop the others. With
    ``patience``, a trial with a validation set stops early after that many trees without improvement.
    """
    if not trials:
        return []
    bins = Bins.learn(
        rows.filter(part.isin(sorted({p for t in trials for p in t.train}))),
        features,
        max_cuts,
    )
    selected_df = rows.filter(
        part.isin(sorted({p for t in trials for p in (*t.train, *t.valid)}))
    )
    return RatingCells.of(selected_df, response, bins, part).boost(trials, patience)


def boost_folds(
    rows: DataFrame,
    response: Response,
    features: Sequence[str],
    part: Column,
    trials: Sequence[Trial],
    max_cuts: int = MAX_CUTS,
) -> list[BoostedFit]:
    """Like ``boost``, but fit each trial's bins on its own training rows only. Scans and passes are still shared."""
    if not trials:
        return []
    selected_df = rows.filter(
        part.isin(sorted({p for t in trials for p in (*t.train, *t.valid)}))
    )
    trial_bins = Bins.learn_each(
        selected_df,
        features,
        [part.isin(list(trial.train)) for trial in trials],
        max_cuts,
    )
    return RatingCells.of(selected_df, response, Bins.merged(trial_bins), part).boost(
        trials, coarser=trial_bins
    )


def boost_single_model(
    rows: DataFrame,
    response: Response,
    features: Sequence[str],
    settings: BoostSettings = BoostSettings(),
) -> BoostedFit:
    """Train a single model on all rows."""
    return boost(rows, response, features, lit(0), [Trial([0], settings=settings)])[0]


def boost_with_early_stopping(
    rows: DataFrame,
    response: Response,
    features: Sequence[str],
    key: str,
    settings: BoostSettings = BoostSettings(),
    seed: int = DEFAULT_SEED,
) -> TreeEnsemble:
    """Train on all rows, choosing the number of trees with an auxiliary model validated on a 20% holdout."""
    return boost_losses_with_early_stopping(
        rows, response, [response.family], features, key, settings, seed
    )[0]


def boost_losses_with_early_stopping(
    rows: DataFrame,
    response: Response,
    families: Sequence[Family],
    features: Sequence[str],
    key: str,
    settings: BoostSettings = BoostSettings(),
    seed: int = DEFAULT_SEED,
) -> list[TreeEnsemble]:
    """Train one model per family as in ``boost_with_early_stopping``, sharing the scans, cells and passes."""
    holdout_flag = (uniform(key, "early stopping", seed) < 0.2).cast("int")
    trials = [Trial([0, 1], settings=settings), Trial([0], [1], settings)]
    selected_df = rows.filter(holdout_flag.isNotNull())
    cells, fits = (
        RatingCells.of(
            selected_df, response, Bins.learn(selected_df, features), holdout_flag
        ),
        [],
    )
    for family in families:
        part_totals_df = (
            replace(response, family=family)
            .cells(selected_df, [holdout_flag])
            .drop("squares")
        )
        totals = cells.totals if family == cells.family else part_totals_df.collect()
        fits += [_init_fit(trial, cells.bins, family, totals) for trial in trials]
    _train(cells, fits, patience=50, has_twins=True)
    return [
        fit.model(None if aux_fit.failure else aux_fit.best_size)
        for fit, aux_fit in zip(fits[::2], fits[1::2])
    ]


def _init_fit(
    trial: Trial, bins: Bins, family: Family, totals: Sequence[Sequence[float]]
) -> BoostedFit:
    def sum_totals(parts: Sequence[int]) -> list[float]:
        return sum(
            (np.array(row[1:]) for row in totals if row[0] in parts), np.zeros(4)
        ).tolist()

    n_train, weight, total, _ = sum_totals(trial.train)
    n_valid, valid_weight, valid_total, saturated_loss = sum_totals(trial.valid)
    stats = int(n_train), int(n_valid), valid_weight, valid_total
    if not n_train:
        return BoostedFit(
            trial, bins, family, 0.0, *stats, [], failure="no training rows"
        )
    intercept = family.link(total / weight)
    excess_loss = float(
        family.loss(valid_weight, valid_total, intercept) - saturated_loss
    )
    return BoostedFit(
        trial,
        bins,
        family,
        intercept,
        *stats,
        [2 * excess_loss / valid_weight] if n_valid else [],
    )


def _train(
    cells: RatingCells,
    fits: Sequence[BoostedFit],
    patience: int | None,
    has_twins: bool = False,
) -> None:
    """Train, in place, the fits that have training rows. Fits that would grow identical trees share one model."""
    fit_groups = defaultdict(list)
    for fit in fits:
        if not fit.failure:
            stopping_parts = frozenset(fit.trial.valid if patience else ())
            splits = tuple(fit.bins.candidates())
            fit_groups[
                frozenset(fit.trial.train),
                stopping_parts,
                fit.trial.settings,
                fit.family,
                splits,
            ].append(fit)
    if not fit_groups:
        return
    models = [
        _build_shared_model_spec(group, cells.bins, patience)
        for group in fit_groups.values()
    ]
    max_values = {"_model": len(models), "_role": len(fits)} | {
        name: len(candidates) for name, candidates in cells.bins.splits.items()
    }
    training = _TrainingPlan(models, _bit_fields(max_values), has_twins)
    model_cells = _ModelCells.of(cells.cells, training.fields, models)
    n_tasks = _n_tasks(cells.cells)
    n_trials = sum(not fit.failure for fit in fits if fit.family == fits[0].family)
    is_data_parallel = _use_data_parallel(model_cells, n_tasks, n_trials)
    results = (
        _train_data_parallel(training, model_cells, max(n_tasks, 2))
        if is_data_parallel
        else _train_task_parallel(training, model_cells)
    )
    for group, result in zip(fit_groups.values(), results, strict=True):
        for role, fit in enumerate(group, start=1):
            _finalise_fit(fit, role, **result)


def _finalise_fit(
    fit: BoostedFit,
    role: int,
    trees: list,
    gains: list,
    rows: np.ndarray,
    judged: np.ndarray,
    diverged: bool,
) -> None:
    non_finite_idx = np.flatnonzero(~np.isfinite(judged[[0, role]]).all(axis=(0, 2)))
    if diverged or len(non_finite_idx):
        fit.failure = f"the loss was no longer finite after {min(non_finite_idx, default=len(trees))} trees"
        return
    candidates = fit.bins.candidates()
    leaf_counts = np.split(rows, np.cumsum([len(values) for _, values in trees]))
    fit.trees = [
        Tree([candidates[s] for s in splits], values, n)
        for (splits, values), n in zip(trees, leaf_counts)
    ]
    fit.split_gains = gains
    if fit.n_valid:
        losses, predicted = judged[role].T
        fit.deviances = (
            fit.deviances[0] + 2 * (losses - losses[0]) / fit.valid_weight
        ).tolist()
        fit.ae_ratio = float(fit.valid_total / predicted[-1])


@dataclass(frozen=True)
class _ModelSpec:
    """A model to train. ``roles[0]`` holds its training parts; each later role holds one trial's validation parts."""

    roles: Sequence[frozenset[int]]
    settings: BoostSettings
    family: Family
    intercept: float
    patience: int | None
    slots: BinLayout
    recoding: Mapping[str, np.ndarray]


def _build_shared_model_spec(
    fits: Sequence[BoostedFit], bins: Bins, patience: int | None
) -> _ModelSpec:
    """Build one spec for fits that would grow identical trees, on cells encoded with ``bins``."""
    first, trial = fits[0], fits[0].trial
    roles = [frozenset(trial.train), *(frozenset(fit.trial.valid) for fit in fits)]
    encoding = first.bins.slots(), first.bins.recoding(bins)
    return _ModelSpec(
        roles,
        trial.settings,
        first.family,
        first.intercept,
        patience if trial.valid else None,
        *encoding,
    )


def _bit_fields(max_values: Mapping[str, int]) -> dict[str, tuple[str, int, int]]:
    """Assign each field a column, bit offset and bit width for packing small integers into long columns."""
    fields, word, bit_offset = {}, 0, 0
    for name, max_value in max_values.items():
        if bit_offset + max_value.bit_length() > 63:
            word, bit_offset = word + 1, 0
        fields[name] = f"_word{word}", bit_offset, max_value.bit_length()
        bit_offset += max_value.bit_length()
    return fields


@dataclass(frozen=True)
class _ModelCells:
    """Cells keyed by ``_model``, ``_role`` and bin codes. ``sizes`` holds the cell count per model and role.

    The keys are bit-packed into the ``words`` columns, as every column adds shuffle and Python serialisation cost.
    """

    cells: DataFrame
    words: Sequence[str]
    model: Column
    n_features: int
    sizes: Sequence[Sequence[int]]

    @classmethod
    def of(
        cls,
        cells_df: DataFrame,
        fields: Mapping[str, tuple],
        models: Sequence[_ModelSpec],
    ) -> "_ModelCells":
        """Aggregate cells across parts, shuffling each cell once however many models and roles use its part."""
        (_, (first_word, _, model_bits)), _, *features = fields.items()
        words = defaultdict(lambda: lit(0))
        for name, (word, bit_offset, _) in features:
            words[word] += shiftleft(col(name).cast("long"), bit_offset)
        part_sets = list(
            dict.fromkeys(parts for model in models for parts in model.roles)
        )
        filters = (col("part").isin(sorted(parts)) for parts in part_sets)
        sums = (
            struct(*(F.sum(when(cond, col(name))).alias(name) for name in _SUM_COLUMNS))
            for cond in filters
        )
        merged_df = materialise(
            cells_df.withColumns(words).groupBy(*words).agg(array(*sums).alias("_sums"))
        )
        counts = merged_df.agg(
            *(count(col("_sums")[i]["n_rows"]) for i in range(len(part_sets)))
        ).first()
        sizes = [
            [counts[part_sets.index(parts)] for parts in model.roles]
            for model in models
        ]

        assignments = [
            (part_sets.index(parts), number + (role << model_bits))
            for number, model in enumerate(models)
            for role, parts in enumerate(model.roles)
        ]
        assigned_df = (
            merged_df.select(*words, posexplode("_sums").alias("_view", "_sums"))
            .filter(col("_sums.n_rows").isNotNull())
            .join(
                broadcast(
                    create_local_df(
                        cells_df.sparkSession, assignments, "_view int, _use long"
                    )
                ),
                "_view",
            )
            .withColumn(first_word, col(first_word) + col("_use"))
        )
        number = (col(first_word) % 2**model_bits).cast("int")
        return cls(
            assigned_df.select(*words, "_sums.*"),
            list(words),
            number,
            len(features),
            sizes,
        )

    def fit_one_task(self) -> bool:
        """Return whether the in-memory size of every model's cells is within the ``broadcast_limit``."""
        return max(map(sum, self.sizes)) * (
            _CELL_BYTES + self.n_features
        ) <= broadcast_limit(self.cells.sparkSession)

    def dealt(self, n_tasks: int) -> DataFrame:
        """Repartition in model order, balancing training cells across tasks so that each task handles few models."""
        offsets = np.cumsum([0, *(sizes[0] for sizes in self.sizes)])
        boundaries = lit((offsets * n_tasks / offsets[-1]).tolist())
        start = boundaries[self.model]
        end = boundaries[self.model + 1]
        hash_fraction = pmod(xxhash64(*self.words), lit(2**20)) / 2**20
        return self.cells.repartitionById(
            n_tasks, floor(start + hash_fraction * (end - start)).cast("int")
        )


@dataclass(frozen=True)
class _TrainingPlan:
    """The models to train, indexed by model number.

    A histogram request holds the model number, its trees, the splits that define the leaves, whether to compute
    pairwise histograms, and optionally a single side of the last split to aggregate. An evaluation request holds the
    model number, its trees, and whether training has finished. With ``has_twins``, a model that stops early caps the
    number of trees for the other models of its family.
    """

    models: Sequence[_ModelSpec]
    fields: Mapping[str, tuple[str, int, int]]
    has_twins: bool
    looks_ahead: bool = False

    def run(
        self,
        numbers: Sequence[int],
        measure: Callable[[list], list],
        evaluate: Callable[[list], list],
    ) -> list[dict]:
        """Train and evaluate the given models. The callbacks sum ``self.measure`` and ``self.judge`` over blocks."""

        def collect_by_model(
            aggregate: Callable[[list], list], requests: list[tuple]
        ) -> dict[int, list[np.ndarray]]:
            sums = aggregate(requests) if requests else []
            return {
                number: sums[2 * i : 2 * i + 2]
                for i, (number, *_) in enumerate(requests)
            }

        def handle_requests(requests: list[tuple]) -> list:
            responses = collect_by_model(
                measure, [request for request in requests if request[2] is not None]
            )
            eval_requests = [
                (number, trees, False)
                for number, trees, splits, *_ in requests
                if splits is None
            ]
            responses |= {
                number: metrics[1, 1:, 0]
                for number, (_, metrics) in collect_by_model(
                    evaluate, eval_requests
                ).items()
            }
            return [responses[number] for number, *_ in requests]

        tree_limits: dict[Family, int] = {}
        results = run_in_lockstep(
            [self.requests(number, tree_limits) for number in numbers], handle_requests
        )
        evaluations = collect_by_model(
            evaluate,
            [
                (number, result["trees"], True)
                for number, result in zip(numbers, results)
            ],
        )
        return [
            result | {"rows": leaf_counts, "judged": metrics}
            for result, (leaf_counts, metrics) in zip(results, evaluations.values())
        ]

    def requests(self, number: int, tree_limits: dict[Family, int]) -> Search:
        """Run ``grow_trees`` one pass at a time, tagging each request with the model number."""
        model = self.models[number]
        get_tree_limit = partial(tree_limits.get, model.family, model.settings.n_trees)
        search = grow_trees(model.slots, model.settings, model.patience, get_tree_limit)
        if self.looks_ahead:
            search = with_level_lookahead(
                search, model.slots, model.settings.tree_depth
            )
        else:
            search = with_histogram_subtraction(search, model.slots, model.settings)
        pass_result = None
        try:
            while True:
                pass_result = yield number, *search.send(pass_result)
        except StopIteration as stop:
            if self.has_twins and model.patience and not stop.value["diverged"]:
                tree_limits[model.family] = len(stop.value["trees"])
            return stop.value

    def look_ahead_bytes(self, n_tasks: int) -> int:
        """Estimate the bytes sent by all tasks over a full training run with lookahead (two levels per pass)."""
        n_sums = (
            model.settings.n_trees * n_pair_sums(model.slots, level)
            for model in self.models
            for level in range(0, model.settings.tree_depth - 1, 2)
        )
        return 16 * sum(n_sums) * self._tasks_per_model(n_tasks)

    def part_bytes(self, requests: list[tuple], n_tasks: int) -> int:
        """Estimate the bytes sent by all tasks in one pass."""
        n_sums = sum(
            self.models[number].slots.bounds[-1]
            * 2 ** (len(splits) - (side is not None))
            for number, _, splits, _, side in requests
        )
        return 16 * n_sums * self._tasks_per_model(n_tasks)

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        """Group the cells in Arrow batches into blocks by model and role."""
        buffers = defaultdict(list)
        for columns in column_blocks(batches):
            numbers = self._unpacked(columns, "_model")
            roles = self._unpacked(columns, "_role")
            for number in np.flatnonzero(np.bincount(numbers)).tolist():
                for role in np.flatnonzero(
                    np.bincount(roles[numbers == number])
                ).tolist():
                    row_idx = np.flatnonzero((numbers == number) & (roles == role))
                    buffers[number, role].append(
                        {name: values.take(row_idx) for name, values in columns.items()}
                    )
                    if (
                        sum(len(chunk["weight"]) for chunk in buffers[number, role])
                        >= _CELLS_PER_BLOCK
                    ):
                        yield self._block(number, role, buffers.pop((number, role)))
        yield from (
            self._block(number, role, chunks)
            for (number, role), chunks in buffers.items()
        )

    def judge(self, requests: list[tuple], block: Block) -> list[np.ndarray]:
        """Return a packed block's partial leaf counts and per-role metrics for all requests, as a flat list.

        Training cells are evaluated only once training has finished.
        """
        partials = []
        for number, trees, is_finished in requests:
            model = self.models[number]
            leaf_counts = 0.0
            metrics = (
                np.zeros((len(model.roles), len(trees) + 1, 2))
                if number == block["number"]
                else 0.0
            )
            if number == block["number"] and (block["role"] or is_finished):
                leaf_counts, metrics[block["role"]] = judge(
                    block, trees, model.intercept, model.slots, model.family
                )
            partials += [leaf_counts, metrics]
        return partials

    def start(self, block: Block) -> Iterator[Block]:
        """Yield training blocks (bin codes and initial state) from a packed block, skipping validation cells."""
        if block["role"]:
            return
        model = self.models[block["number"]]
        is_nonzero = block["total"] != 0
        should_split = (
            np.count_nonzero(~is_nonzero) >= _SMALL_CELL_COUNT and is_nonzero.any()
        )
        for rows in (is_nonzero, ~is_nonzero) if should_split else [slice(None)]:
            state = model.family.state(
                block["weight"][rows], block["total"][rows], model.intercept
            )
            yield {
                "number": block["number"],
                "codes": [codes[rows] for codes in block["codes"]],
                "state": state,
            }

    def prepare(self, requests: list[tuple]) -> list[tuple]:
        """Replace each request's trees with a cached function that merges them on first use."""
        return [
            (number, cache(partial(self._moves, number, trees)), *rest)
            for number, trees, *rest in requests
        ]

    def measure(self, prepared_requests: list[tuple], block: Block) -> list[np.ndarray]:
        """Return a training block's partial histograms as a flat list, with zeros for other models' requests."""
        partials = []
        with np.errstate(all="ignore"):
            for number, get_updates, splits, use_lookahead, side in prepared_requests:
                if number != block["number"]:
                    partials += [0.0, 0.0]
                elif side is not None:
                    partials += [
                        self._sums(block)
                        .side(splits[-1], side)
                        .after(get_updates())
                        .histogram(splits[:-1]),
                        0.0,
                    ]
                else:
                    sums = self._sums(block).after(get_updates())
                    partials += [
                        sums.histogram(splits),
                        sums.pair_sums(splits) if use_lookahead else 0.0,
                    ]
        return partials

    def carry_forward(self, prepared_requests: list[tuple], block: Block) -> Block:
        """Return the training block with the requests' trees applied to its state."""
        with np.errstate(all="ignore"):
            updates = next(
                (
                    get_updates()
                    for number, get_updates, *_ in prepared_requests
                    if number == block["number"]
                ),
                [],
            )
            return block | {"state": self._sums(block).after(updates).state}

    def _block(self, number: int, role: int, chunks: Sequence[Block]) -> Block:
        layout = self.models[number].slots
        recoding = self.models[number].recoding
        cells = {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }
        cells |= {name: self._unpacked(cells, name) for name in layout.names}
        cells |= {name: codes.take(cells[name]) for name, codes in recoding.items()}
        total = cells["total"]
        fits_int32 = np.all((np.abs(total) < 2**31) & (total == np.floor(total)))
        return {
            "number": number,
            "role": role,
            "codes": [
                cells[name].astype(np.min_scalar_type(size))
                for name, size in zip(layout.names, layout.sizes)
            ],
            "n_rows": cells["n_rows"],
            "weight": cells["weight"],
            "total": downcast_integers(total.astype(np.int64)) if fits_int32 else total,
        }

    def _unpacked(self, columns: Block, name: str) -> np.ndarray:
        word, bit_offset, n_bits = self.fields[name]
        return (columns[word].astype(np.int64) >> bit_offset) & (2**n_bits - 1)

    def _moves(self, number: int, trees: list) -> list[tuple]:
        return [
            (splits, self.models[number].family.moves(steps))
            for splits, steps in merge_trees(trees)
        ]

    def _sums(self, block: Block) -> CellSums:
        model = self.models[block["number"]]
        return CellSums(block["codes"], block["state"], model.slots, model.family)

    def _tasks_per_model(self, n_tasks: int) -> int:
        return math.ceil((n_tasks - 1) / len(self.models)) + 1


def _n_tasks(cells_df: DataFrame) -> int:
    """Derive the task count from the cell count. Tasks read blocks in sequence, so exceeding the cores won't help."""
    return min(
        cells_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(cells_df.count() / _CELLS_PER_TASK),
    )


def _use_data_parallel(model_cells: _ModelCells, n_tasks: int, n_trials: int) -> bool:
    """Return whether to use data-parallel training, which is required if any model's cells are too large for one task.

    Otherwise, follow the session config, defaulting to the strategy with more tasks.
    """
    mode = model_cells.cells.sparkSession.conf.get(
        DATA_PARALLEL_CONF_KEY, "auto"
    ).lower()
    if mode not in ("auto", "true", "false"):
        raise ValueError(
            f"{DATA_PARALLEL_CONF_KEY} must be auto, true or false, not {mode!r}"
        )
    prefer_data_parallel = n_tasks > n_trials if mode == "auto" else mode == "true"
    return prefer_data_parallel or not model_cells.fit_one_task()


def _train_data_parallel(
    training: _TrainingPlan, model_cells: _ModelCells, n_tasks: int
) -> list[dict]:
    """Train with the cells distributed across executors, in blocks of one model each."""
    n_applied, n_passes = {}, 0

    def compute_histograms(requests: list[tuple]) -> list[np.ndarray]:
        nonlocal n_passes
        # Send only the trees not yet applied to the tasks' checkpointed state.
        delta_requests = [
            (number, trees[n_applied.get(number, 0) :], *rest)
            for number, trees, *rest in requests
        ]
        sums = train_blocks.add_up(delta_requests)
        n_passes += 1
        if n_passes % _PASSES_PER_CHECKPOINT == 0:
            train_blocks.advance(delta_requests)
            n_applied.update({number: len(trees) for number, trees, *_ in requests})
        return sums

    training = replace(
        training, looks_ahead=training.look_ahead_bytes(n_tasks) <= _LOOK_AHEAD_BYTES
    )
    callbacks = (
        training.start,
        training.prepare,
        training.measure,
        training.carry_forward,
        training.part_bytes,
    )
    with ResidentBlocks(
        model_cells.dealt(n_tasks), training.judge, pack=training.pack
    ) as packed_blocks:
        with packed_blocks.derived(*callbacks) as train_blocks:
            return training.run(
                range(len(model_cells.sizes)), compute_histograms, packed_blocks.add_up
            )


def _train_task_parallel(
    training: _TrainingPlan, model_cells: _ModelCells
) -> list[dict]:
    """Train each model in its own task. The caller must have checked that each model's cells fit in one task."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compute_histograms(requests: list[tuple]) -> list[np.ndarray]:
            nonlocal train_blocks, n_applied
            ((number, trees, *rest),) = requests
            if len(trees) > n_applied:
                delta_requests, n_applied = training.prepare(
                    [(number, trees[n_applied:])]
                ), len(trees)
                train_blocks = [
                    training.carry_forward(delta_requests, block)
                    for block in train_blocks
                ]
            return sum_partials(
                map(
                    partial(training.measure, training.prepare([(number, [], *rest)])),
                    train_blocks,
                )
            )

        def evaluate(requests: list[tuple]) -> list[np.ndarray]:
            return sum_partials(
                training.judge(requests, block) for block in packed_blocks
            )

        if packed_blocks := list(training.pack(batches)):
            train_blocks, n_applied = [
                sub_block
                for block in packed_blocks
                for sub_block in training.start(block)
            ], 0
            (result,) = training.run(
                [packed_blocks[0]["number"]], compute_histograms, evaluate
            )
            yield pa.record_batch(
                {"model": [packed_blocks[0]["number"]], "grown": [pickle.dumps(result)]}
            )

    results_df = model_cells.cells.repartitionById(
        len(model_cells.sizes), model_cells.model
    ).mapInArrow(train_partition, "model long, grown binary")
    return [pickle.loads(payload) for _, payload in sorted(results_df.collect())]
