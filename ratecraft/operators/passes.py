"""Repeated passes over a table for iterative fits. Each pass sums arrays whose size depends only on the model."""

import math
import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from ratecraft.session import held, get_num_partitions

BatchAggregator = Callable[[pd.DataFrame], Sequence[np.ndarray]]

# An iterative solver that yields each point to evaluate, receives the evaluation via send(), and returns its result.
Search = Generator

# Partial sums from up to this many tasks are collected directly. Above that, they are tree-aggregated first.
FEW_TASKS = 64


def sum_partials(partials: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Sum lists of arrays element-wise. Return an empty list for empty input."""
    total: list[np.ndarray] = []
    for arrays in partials:
        total = (
            [a + b for a, b in zip(total, arrays, strict=True)]
            if total
            else list(arrays)
        )
    return total


def _serialise_partial(partial_sum: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    if partial_sum:
        yield pd.DataFrame({"part": [pickle.dumps(partial_sum)]})


def rebatch_by_group(
    batches: Iterable[pd.DataFrame], group: str
) -> Iterator[pd.DataFrame]:
    """Realign batch boundaries so that no group spans two batches. The input must be sorted by ``group``."""
    buffered: list[pd.DataFrame] = []
    for batch in batches:
        batch = pd.concat([*buffered, batch], ignore_index=True)
        last_group_start = pd.factorize(batch[group], use_na_sentinel=False)[0].argmax()
        buffered = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from buffered


def sum_batches(
    rows: DataFrame,
    measure: BatchAggregator,
    n_tasks: int | None = None,
    group: str | None = None,
) -> list[np.ndarray]:
    """Apply ``measure`` to every Arrow batch of a scan or materialised DataFrame, and sum the resulting arrays.

    If the rows are partitioned and sorted by a column, pass it as ``group`` to keep each group in a single batch
    (see ``rebatch_by_group``).
    """

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _serialise_partial(
            sum_partials(
                map(measure, rebatch_by_group(batches, group) if group else batches)
            )
        )

    partials = rows.mapInPandas(aggregate_partition, "part binary")
    n_tasks = get_num_partitions(rows) if n_tasks is None else n_tasks
    if n_tasks > FEW_TASKS:
        keyed_partials = partials.withColumn("origin", spark_partition_id())
        partials = keyed_partials.repartition(
            math.isqrt(n_tasks), "origin"
        ).mapInPandas(
            lambda batches: _serialise_partial(
                sum_partials(
                    pickle.loads(payload)
                    for batch in batches
                    for payload in batch["part"]
                )
            ),
            "part binary",
        )
    return sum_partials(pickle.loads(row.part) for row in partials.collect())


@contextmanager
def passes_over(
    rows: DataFrame, group: str | None = None
) -> Iterator[Callable[[BatchAggregator], list[np.ndarray]]]:
    """Cache a scan or materialised DataFrame on the executors, and yield a function that runs ``sum_batches`` on it."""
    with held(rows) as cached:
        yield partial(
            sum_batches, cached, n_tasks=get_num_partitions(cached), group=group
        )


def run_in_lockstep(
    searches: Sequence[Search], evaluate: Callable[[list], Sequence]
) -> list:
    """Advance all searches one iteration at a time and return their results.

    ``evaluate`` receives the next point of every unfinished search, so all models or scenarios
    share one pass over the data per iteration.
    """
    results: list = [None] * len(searches)
    evaluations: dict[int, object] = dict.fromkeys(range(len(searches)))
    while True:
        requests = {}
        for index, evaluation in evaluations.items():
            try:
                requests[index] = searches[index].send(evaluation)
            except StopIteration as stop:
                results[index] = stop.value
        if not requests:
            return results
        evaluations = dict(
            zip(requests, evaluate(list(requests.values())), strict=True)
        )
