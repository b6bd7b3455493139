"""Pack tokenised documents into fixed-capacity training sequences with little padding.

Documents are split only when necessary, at multiples of the capacity. The histogram of piece lengths defines a
cutting-stock problem, whose solution is a small set of patterns and their usage counts. Pieces are then ranked within
each length, and the rank determines the sequence and offset, so no task has to track partially filled bins.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ratecraft.llm.corpus import configure_arrow_batch_size, text_or_empty
from ratecraft.llm.cutting_stock import CuttingPlan, plan_patterns
from ratecraft.llm.tokens import (
    WordEncoder,
    encode_texts,
    load,
    read_tokenizer,
    splits_at_words,
)
from ratecraft.llm.words import sizes_to_offsets, concat_ranges
from ratecraft.operators.ordering import with_row_index
from ratecraft.session import materialise, create_local_df
from ratecraft.sources.outputs import logger

CAPACITY = 1024


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise and split documents, returning ``doc_id, start, length, doc_tokens, ids`` for each piece.

    ``ids`` holds little-endian uint32 token ids. ``end_id`` is appended to every document, so a null or empty text
    yields only that token. Every row is treated as a document, including duplicates and rows with a null id. Other
    columns are ignored, and empty input returns an empty result. ``tokenizer_path`` is read only on the driver.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}")
    definition = read_tokenizer(tokenizer_path)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition.encode())
    split_batches = partial(
        _tokenize_and_split,
        broadcast_definition,
        splits_at_words(definition),
        capacity,
        end_id,
    )
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        split_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to pieces with a ``length`` column.

    Pieces of equal length are ranked by a hash of their columns, which mixes sources and makes the result independent
    of partitioning. Identical pieces get adjacent ranks and are assigned round-robin across their pattern's sequences.
    Existing ``sequence_id`` and ``offset`` columns are replaced. The sequence count and its lower bound are logged.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashed = pieces.select(
        struct("*").alias("piece"), "length", xxhash64("*").alias("draw")
    )
    # The source partition id acts as a salt to spread identical pieces across partitions.
    hashed = materialise(hashed.withColumn("origin", spark_partition_id()))
    # Collects at most one row per valid length, plus one for all invalid lengths.
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    lengths, demand = (
        np.array(sorted(hashed.groupBy(length_or_zero).count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    if 0 in lengths:
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    schema = "length long, first long, n_places long, first_sequence long, n_sequences long, first_offset long"
    plan = plan_patterns(lengths, demand, capacity)
    logger.info(
        "Packed into %d sequences; no plan has fewer than %d",
        plan.uses.sum(),
        plan.lower_bound,
    )
    placements = create_local_df(
        pieces.sparkSession, _iter_placements(lengths, demand, plan), schema
    )

    # Safe to broadcast: the number of placements is bounded by the capacity, not by the corpus size.
    joined = with_row_index(hashed, ["length", "draw", "origin"]).join(
        broadcast(placements), "length"
    )
    return joined.filter(
        "position >= first and position < first + n_places"
    ).selectExpr(
        "piece.*",
        "first_sequence + (position - first) % n_sequences as sequence_id",
        "first_offset + (position - first) div n_sequences * length as offset",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Return the pieces from ``split_into_pieces``, including token ids, with their ``sequence_id`` and ``offset``."""
    return assign_sequences(
        split_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )


def build_sequences(
    packed_pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return padded ``ids`` and ``n_tokens`` per ``sequence_id``, plus ``doc_ids, lengths`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
        "ids"
    )
    mask_columns = col("pieces.doc_id").alias("doc_ids"), col("pieces.length").alias(
        "lengths"
    )
    return sequences.select("sequence_id", padded_ids, "n_tokens", *mask_columns)


def _tokenize_and_split(
    definition: Broadcast,
    by_words: bool,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in batches:
        if encode is None:
            tokenizer = load(definition.value.decode())
            encode = (
                WordEncoder(tokenizer) if by_words else partial(encode_texts, tokenizer)
            )
        for rows, ids, n_ids in encode(batch["text"]):
            ids_with_eos = np.insert(ids, np.cumsum(n_ids), end_id).astype(
                "<u4", copy=False
            )
            n_pieces = n_ids // capacity + 1
            doc_indices = np.repeat(np.arange(len(n_ids)), n_pieces)
            starts = capacity * concat_ranges(np.zeros_like(n_pieces), n_pieces)
            doc_tokens = n_ids[doc_indices] + 1
            lengths = np.minimum(doc_tokens - starts, capacity)
            buffers = [
                None,
                pa.py_buffer((4 * sizes_to_offsets(lengths)).astype(np.int32)),
                pa.py_buffer(ids_with_eos),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )


def _iter_placements(
    lengths: np.ndarray, demand: np.ndarray, plan: CuttingPlan
) -> Iterator[list[int]]:
    """Yield the range of piece ranks, the target sequences and the start offset for each length in each pattern."""
    next_rank = sizes_to_offsets(demand)
    for pattern, n_sequences, first_sequence in zip(
        plan.patterns, plan.uses, sizes_to_offsets(plan.uses)
    ):
        offset = 0
        for length_idx in np.flatnonzero(pattern)[::-1]:
            n_slots = pattern[length_idx] * n_sequences
            yield [
                int(value)
                for value in (
                    lengths[length_idx],
                    next_rank[length_idx],
                    n_slots,
                    first_sequence,
                    n_sequences,
                    offset,
                )
            ]
            next_rank[length_idx] += n_slots
            offset += pattern[length_idx] * lengths[length_idx]
