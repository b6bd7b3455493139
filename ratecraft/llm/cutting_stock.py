"""The cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961).

The input is a histogram of item lengths, so the runtime depends on the capacity rather than the number of items. A
pattern specifies how many items of each length are packed into one sequence. A linear program chooses how often to
use each pattern, and a knapsack subproblem over its dual prices finds improving patterns.
"""

import math
from collections import deque
from itertools import count
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# Stop when the total improvement over this many consecutive pricing iterations is less than the allowed gap.
_MAX_STALLED_PRICINGS = 100
# Full pricing tends to fill every candidate with the same few lengths, so other iterations price a random subset.
_FULL_PRICING_EVERY, _PRICED_SHARE = 4, 0.3


class CuttingPlan(NamedTuple):
    """A cutting-stock solution. Row k of ``patterns`` holds item counts by length and fills ``uses[k]`` sequences.

    No plan can have fewer sequences than ``lower_bound``.
    """

    patterns: np.ndarray
    uses: np.ndarray
    lower_bound: int


def plan_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-6
) -> CuttingPlan:
    """Find patterns that pack exactly ``demand[i]`` items of each of the distinct, ascending ``lengths``.

    The linear program runs until it is within one sequence plus a relative ``gap`` of its proven lower bound, or until
    its recent improvement falls within that same tolerance. All items are packed in either case.
    """
    if not len(lengths):
        return CuttingPlan(np.zeros((0, 0), np.int64), np.zeros(0, np.int64), 0)
    patterns, uses, lower_bound = _solve_lp_relaxation(lengths, demand, capacity, gap)
    remaining = demand.astype(np.int64)
    rounded = np.zeros(len(uses), np.int64)
    # Round down, then round up where the remaining demand allows, largest fractional parts first.
    for target in (np.floor(uses + _TOLERANCE), np.rint(uses)):
        for index in np.argsort(np.floor(uses) - uses, kind="stable"):
            items = np.flatnonzero(patterns[index])
            increment = max(
                min(
                    int(target[index]) - rounded[index],
                    *(remaining[items] // patterns[index, items]),
                ),
                0,
            )
            rounded[index] += increment
            remaining[items] -= increment * patterns[index, items]
    extra_patterns, extra_uses = _greedy_plan(lengths, remaining, capacity)
    used = rounded > 0
    return CuttingPlan(
        np.vstack([patterns[used], extra_patterns]),
        np.concatenate([rounded[used], extra_uses]),
        lower_bound,
    )


def solve_unbounded_knapsack(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum total price and its pattern for every knapsack size from 0 to ``capacity``."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(lengths)), np.int32)
    for size, n_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), "right")
    ):
        if n_fitting:
            candidate_values = values[size - lengths[:n_fitting]] + prices[:n_fitting]
            best = candidate_values.argmax()
            if candidate_values[best] >= values[size - 1]:
                values[size], patterns[size] = (
                    candidate_values[best],
                    patterns[size - lengths[best]],
                )
                patterns[size, best] += 1
            else:
                values[size], patterns[size] = values[size - 1], patterns[size - 1]
    return values, patterns


def _solve_lp_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> CuttingPlan:
    """Run the revised simplex method with one basic pattern per length, starting from the better of two heuristics."""
    rng = np.random.default_rng(0)
    # Perturb the demands to avoid stalling on degenerate pivots.
    perturbed_demand = demand + rng.uniform(1e-5, 1e-4, len(demand))
    initial_plans = (
        heuristic(lengths, perturbed_demand, capacity)
        for heuristic in (_greedy_plan, _min_slack_plan)
    )
    basis, uses = min(initial_plans, key=lambda plan: plan[1].sum())
    basis_inv = np.linalg.inv(basis.T)
    lower_bound = demand @ lengths / capacity
    objective_history = deque([math.inf], _MAX_STALLED_PRICINGS + 1)
    for iteration in count():
        prices = basis_inv.sum(axis=0)
        sample_fraction = _PRICED_SHARE if iteration % _FULL_PRICING_EVERY else 1
        sampled_prices = np.maximum(prices, 0) * (
            rng.random(len(lengths)) < sample_fraction
        )
        values, best_patterns = solve_unbounded_knapsack(
            lengths, sampled_prices, capacity
        )
        # Any prices, scaled so that no pattern's value exceeds 1, give a lower bound (Farley, 1990).
        lower_bound = max(
            lower_bound, demand @ sampled_prices / max(values[-1], _TOLERANCE)
        )
        objective_history.append(uses.sum())
        if (
            not min(uses.sum() - lower_bound, objective_history[0] - uses.sum())
            > 1 + gap * lower_bound
        ):
            break
        # One knapsack solve yields a candidate per length: one such item plus the best pattern for the remaining space.
        candidate_values = prices + values[capacity - lengths]
        for item in np.argsort(-candidate_values)[
            : np.count_nonzero(candidate_values > 1 + _TOLERANCE)
        ]:
            pattern = best_patterns[capacity - lengths[item]].copy()
            pattern[item] += 1
            items = np.flatnonzero(pattern)
            gain = prices[items] @ pattern[items] - 1
            if gain > _TOLERANCE:
                leaving = _pivot(basis_inv, uses, basis_inv[:, items] @ pattern[items])
                basis[leaving] = pattern
                prices -= gain * basis_inv[leaving]
    return CuttingPlan(basis, uses, math.ceil(lower_bound - _TOLERANCE))


def _pivot(basis_inv: np.ndarray, uses: np.ndarray, direction: np.ndarray) -> int:
    """Perform a simplex pivot, updating ``basis_inv`` and ``uses`` in place, and return the leaving pattern's index."""
    candidates = np.flatnonzero(direction > _TOLERANCE)
    leaving = candidates[(uses[candidates] / direction[candidates]).argmin()]
    step = uses[leaving] / direction[leaving]
    pivot_row = basis_inv[leaving] / direction[leaving]
    changed = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
    uses[changed] = np.maximum(uses[changed] - step * direction[changed], 0)
    basis_inv[changed] -= direction[changed, None] * pivot_row
    uses[leaving], basis_inv[leaving] = step, pivot_row
    return leaving


def _greedy_plan(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run first-fit decreasing on a histogram, repeating each pattern until one of its lengths is exhausted.

    Integer demands give integer usage counts. With fractional demands each pattern exhausts exactly one length, so the
    patterns form a basis.
    """
    remaining = demand.copy()
    is_integer = demand.dtype.kind == "i"
    pending, patterns, uses = remaining > 0, [], []
    while pending.any():
        pattern = np.zeros(len(lengths), np.int64)
        free_space = capacity
        candidates = np.flatnonzero(pending)
        while (candidates := candidates[lengths[candidates] <= free_space]).size:
            item, candidates = candidates[-1], candidates[:-1]
            pattern[item] = min(
                free_space // lengths[item], remaining[item] if is_integer else capacity
            )
            free_space -= pattern[item] * lengths[item]
        items = np.flatnonzero(pattern)
        max_uses = (
            remaining[items] // pattern[items]
            if is_integer
            else remaining[items] / pattern[items]
        )
        remaining[items] -= max_uses.min() * pattern[items]
        if is_integer:
            pending = remaining > 0
        else:
            pending[items[max_uses.argmin()]] = False
        patterns.append(pattern)
        uses.append(max_uses.min())
    return np.array(patterns, np.int64).reshape(-1, len(lengths)), np.array(
        uses, demand.dtype
    )


def _min_slack_plan(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a basis for fractional demands by repeatedly packing the longest remaining item with minimum slack.

    Free space is filled from the lengths with the most tokens remaining, which reserves short items for the last gaps.
    """
    remaining = demand.copy()
    pending = np.arange(len(lengths))
    patterns = np.zeros((len(lengths), len(lengths)), np.int64)
    uses = np.zeros(len(lengths))
    for index, pattern in enumerate(patterns):
        sizes = lengths[pending]
        fillable = _fillable_capacities(sizes, capacity)
        pattern[pending[-1]], free_space = (
            1,
            np.flatnonzero(fillable[: capacity - sizes[-1] + 1])[-1],
        )
        while free_space:
            candidates = pending[
                (sizes <= free_space) & fillable[np.maximum(free_space - sizes, 0)]
            ]
            scores = (
                remaining[candidates] * lengths[candidates] / (pattern[candidates] + 1)
            )
            item = candidates[
                -1 if lengths[candidates[-1]] == free_space else scores.argmax()
            ]
            pattern[item] += 1
            free_space -= lengths[item]
        items = np.flatnonzero(pattern)
        max_uses = remaining[items] / pattern[items]
        remaining[items] -= max_uses.min() * pattern[items]
        uses[index], pending = (
            max_uses.min(),
            pending[pending != items[max_uses.argmin()]],
        )
    return patterns, uses


def _fillable_capacities(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a mask of the sizes from 0 to ``capacity`` that these lengths can fill exactly (unbounded subset sum)."""
    reachable, bitmask = 1, 2 ** (capacity + 1) - 1
    for length in lengths.tolist():
        if not reachable >> length & 1:
            while length <= capacity:
                reachable = (reachable | reachable << length) & bitmask
                length = 2 * length
    packed = np.frombuffer(reachable.to_bytes(capacity // 8 + 1, "little"), np.uint8)
    return np.unpackbits(packed, count=capacity + 1, bitorder="little").astype(bool)
