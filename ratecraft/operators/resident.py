"""Blocks of arrays cached on the executors for reuse across thousands of short passes.

Planning a DataFrame query takes longer than such a pass itself, so the blocks are stored in a cached RDD, as in MLlib's
iterative algorithms. They are also checkpointed to the shared directory so they can be recovered after executor loss.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import partial
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, cloudpickle
from pyspark.sql import DataFrame

from ratecraft.operators.passes import FEW_TASKS, sum_partials
from ratecraft.session import get_checkpoint_dir

ROWS_PER_BLOCK = 2**16
# Above this total size, partial results are worth summing on an executor in a second stage before collecting.
_MAX_DIRECT_BYTES = 2**18

Block = dict[str, np.ndarray]
Packer = Callable[[Iterable[pa.RecordBatch]], Iterator[Block]]


class ResidentBlocks:
    """Context manager that caches a DataFrame on the executors as blocks of arrays.

    ``measure`` computes a block's partial result for a request, and ``update`` returns the block's next state. Both are
    broadcast once, so each pass only sends its request. ``pack`` converts a partition into blocks. By default, all
    columns must be numeric and non-null, and a block holds one array per column. ``part_bytes`` returns the total size
    of the partial results, given the request and the number of tasks.
    """

    def __init__(
        self,
        rows: DataFrame,
        measure: Callable[[object, Block], Sequence[np.ndarray]],
        update: Callable[[object, Block], Block] | None = None,
        pack: Packer | None = None,
        part_bytes: Callable[[object, int], int] | None = None,
    ):
        get_checkpoint_dir(rows.sparkSession)
        serialised_df = rows.mapInArrow(
            partial(_serialise_blocks, pack or column_blocks), "block binary"
        )
        self._hold(
            serialised_df.rdd.map(lambda row: pickle.loads(row.block)),
            part_bytes,
            measure=measure,
            update=update,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()
        self._work.unpersist()

    @contextmanager
    def derived(
        self,
        transform: Callable[[Block], Iterable[Block]],
        prepare: Callable[[object], object],
        measure: Callable[[object, Block], Sequence[np.ndarray]],
        update: Callable[[object, Block], Block],
        part_bytes: Callable[[object, int], int],
    ) -> Iterator[Self]:
        """Cache a second set of blocks derived with ``transform``, for passes that need only a subset of the data.

        Each task calls ``prepare`` once to convert the request into the argument for ``measure`` or ``update``.
        """
        derived_blocks = copy(self)
        derived_blocks._hold(
            self._blocks.flatMap(transform),
            part_bytes,
            prepare=prepare,
            measure=measure,
            update=update,
        )
        try:
            yield derived_blocks
        finally:
            derived_blocks.__exit__()

    def add_up(self, request: object) -> list[np.ndarray]:
        """Sum ``measure`` over all blocks, reducing on the executors first if the partial results are many or large."""
        measure_partition = partial(_map_blocks, self._work, "measure", request)
        partials = self._blocks.mapPartitions(
            lambda partition: [sum_partials(measure_partition(partition))]
        )
        if self.n_tasks > FEW_TASKS:
            return partials.treeReduce(lambda *pair: sum_partials(filter(None, pair)))
        if (
            self._part_bytes
            and self.n_tasks > 1
            and self._part_bytes(request, self.n_tasks) > _MAX_DIRECT_BYTES
        ):
            partials = partials.repartition(1).mapPartitions(
                lambda partition: [sum_partials(filter(None, partition))]
            )
        return sum_partials(filter(None, partials.collect()))

    def advance(self, request: object) -> None:
        """Replace every block with the result of ``update``."""
        previous = self._blocks
        self._blocks = _persist_blocks(
            previous.mapPartitions(partial(_map_blocks, self._work, "update", request))
        )
        previous.unpersist()

    def _hold(
        self,
        blocks: RDD,
        part_bytes: Callable[[object, int], int] | None,
        **work: Callable | None
    ) -> None:
        self._work, self._blocks = blocks.context.broadcast(
            _PickleByValue(work)
        ), _persist_blocks(blocks)
        self.n_tasks, self._part_bytes = blocks.getNumPartitions(), part_bytes


class _PickleByValue:
    """Serialise a value with cloudpickle. Unpickling returns the value rather than this wrapper.

    A plain broadcast pickles functions by reference, which would require this package on the executors.
    """

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def _map_blocks(
    work: Broadcast, name: str, request: object, blocks: Iterable[Block]
) -> Iterator:
    prepared_request = (
        work.value["prepare"](request) if "prepare" in work.value else request
    )
    return (work.value[name](prepared_request, block) for block in blocks)


def _persist_blocks(blocks: RDD) -> RDD:
    blocks.cache().checkpoint()
    blocks.count()
    return blocks


def _serialise_blocks(
    pack: Packer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"block": [pickle.dumps(block)]}) for block in pack(batches)
    )


def column_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Combine numeric, non-null Arrow batches into blocks with one array per column."""
    batches = filter(len, batches)
    for first_batch in batches:
        table = pa.Table.from_batches(
            [first_batch, *islice(batches, ROWS_PER_BLOCK // len(first_batch))]
        )
        yield {
            name: downcast_integers(table[name].to_numpy())
            for name in table.column_names
        }


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers, such as counts and codes, to the smallest dtype that fits."""
    is_non_negative_int = values.dtype.kind == "i" and values.min() >= 0
    return (
        values.astype(np.min_scalar_type(values.max()))
        if is_non_negative_int
        else values
    )
