"""Deduplicate passages by hashing normalised lines or paragraphs.

Texts are split into units, and each unit's digest ignores ASCII case and the amount of whitespace. Units are grouped
by digest across the corpus. The first occurrence is kept, and the others are removed at their original offsets.

A passage pasted into the middle of a line changes that line's digest. To catch these, texts are also split into
overlapping word windows ("soft lines") with content-defined start positions (winnowing: Schleimer et al., 2003), so
two copies of a passage produce the same windows regardless of their position.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    when,
)

from ratecraft.functions.draws import mix_bits
from ratecraft.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_texts,
    text_or_empty,
    join_decisions,
)
from ratecraft.llm.words import (
    HASH_BASE,
    hash_words,
    iter_chunk_slices,
    range_sums,
    utf8_buffers,
)

# Minimum number of newlines between two words that marks a unit boundary.
_NEWLINES_PER_BREAK = {"line": 1, "paragraph": 2}
_UNITS_SCHEMA = "digest long, check int, doc_id long, version long, start int, end int, known_repeat boolean"


@dataclass(frozen=True)
class PassageConfig:
    """Configuration for duplicate passage detection.

    A ``unit`` is a line or a paragraph. Units with fewer than ``min_words`` words are hashed together with their
    neighbours, so common short phrases are not removed. With ``inside_units``, any duplicate run of ``min_words``
    words is also detected, regardless of where it starts. Up to a fifth of ``min_words`` may remain at either end of
    the duplicate, and spans shorter than four fifths of ``min_words`` are never removed.
    """

    unit: str = "line"
    min_words: int = 50
    inside_units: bool = True

    def __post_init__(self) -> None:
        if self.unit not in _NEWLINES_PER_BREAK or self.min_words < 1:
            raise ValueError(
                f"A unit is one of {list(_NEWLINES_PER_BREAK)}, and a passage has at least one word"
            )


def find_duplicate_spans(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return ``doc_id, version, spans`` for each document that duplicates an earlier passage, its own or another's.

    Occurrences are ranked by ``doc_id``, nulls last, then by position. ``spans`` are sorted, non-overlapping and
    include trailing whitespace. Each has a ``start`` and exclusive ``end`` in code points of the original text.
    """
    units_df = select_keyed_texts(docs).mapInArrow(
        partial(_extract_units, passages), _UNITS_SCHEMA
    )
    # Only the first occurrence in each batch needs ranking. Salt the known duplicates by document to avoid skew.
    salt = when(col("known_repeat"), F.hash(*KEY_COLUMNS))
    sort_cols = asc_nulls_last("doc_id"), "version", "start"
    rank = F.rank().over(
        Window.partitionBy("digest", "check", "stripe").orderBy(*sort_cols)
    )
    ranked_df = (
        units_df.withColumn("stripe", salt)
        .drop("known_repeat")
        .withColumn("rank", rank)
    )
    duplicates_df = ranked_df.filter("stripe is not null or rank > 1").select(
        *KEY_COLUMNS, "start", "end"
    )

    prev_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev_end_df = duplicates_df.withColumn("reach", F.max("end").over(prev_window))
    is_new_span = col("reach").isNull() | (col("start") > col("reach"))
    merged_df = with_prev_end_df.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_list(when(is_new_span, col("start")))).alias("start"),
        array_append(
            sort_array(collect_list(when(is_new_span, col("reach")))), F.max("end")
        ).alias("end"),
    )
    return merged_df.select(*KEY_COLUMNS, arrays_zip("start", "end").alias("spans"))


def passage_report(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return ``doc_id, n_spans, removed_chars, removed_spans`` and the deduplicated ``text`` for each input row.

    Null text is treated as empty. Duplicate rows count as one document: they are not deduplicated against each other
    and get the same result. Other columns are ignored. Empty input returns an empty result.
    """
    joined_df = join_decisions(
        docs.select("doc_id", "text"), find_duplicate_spans(docs, passages)
    )
    spans = coalesce("spans", array())
    removed_chars = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return joined_df.select(
        "doc_id",
        size(spans).cast("long").alias("n_spans"),
        removed_chars.cast("long").alias("removed_chars"),
        spans.alias("removed_spans"),
        remove_spans(text_or_empty("row.text"), col("spans")).alias("text"),
    )


def drop_duplicate_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from each text, keeping all input rows and columns."""
    joined_df = join_decisions(docs, find_duplicate_spans(docs, passages))
    deduped_df = joined_df.select(
        "row", remove_spans(col("row.text"), col("spans")).alias("rest")
    )
    return deduped_df.select(
        col("row").withField("text", col("rest")).alias("row")
    ).select("row.*")


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, non-overlapping spans from a text. Texts with null spans are unchanged and not sent to Python."""

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        def drop_ranges(doc: str, ranges: list[dict]) -> str:
            bounds = [
                0,
                *(span[field] for span in ranges for field in ("start", "end")),
                len(doc),
            ]
            return "".join(
                doc[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )

        pairs = zip(texts, span_lists.to_pylist())
        return pa.array(
            [
                None if ranges is None else drop_ranges(doc.as_py(), ranges)
                for doc, ranges in pairs
            ],
            pa.string(),
        )

    return coalesce(remove_spans_udf(when(spans.isNotNull(), text), spans), text)


def _extract_units(
    passages: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        texts = batch["text"]
        chunks = [
            _digest_units(texts[rows], rows.start, passages)
            for rows in iter_chunk_slices(texts)
        ]
        row_ids, digests, checksums, starts, ends = map(np.concatenate, zip(*chunks))
        doc_ids = batch["doc_id"]
        keys = np.column_stack(
            [doc_ids.is_null(), doc_ids.fill_null(0), batch["version"]]
        )
        ranks = (
            np.unique(keys, axis=0, return_inverse=True)[1].ravel()[row_ids] << 32
        ) + starts
        order = np.argsort(digests)
        is_new_group = (np.diff(digests[order]) != 0) | (np.diff(checksums[order]) != 0)
        offsets = np.flatnonzero(np.concatenate([[True], is_new_group])[: len(order)])
        min_ranks = np.empty_like(ranks)
        min_ranks[order] = np.repeat(
            np.minimum.reduceat(ranks[order], offsets),
            np.diff(offsets, append=len(order)),
        )
        columns = {"digest": digests, "check": checksums} | {
            name: batch[name].take(row_ids) for name in KEY_COLUMNS
        }
        columns |= {"start": starts, "end": ends, "known_repeat": ranks > min_ranks}
        yield from pa.table(columns).to_batches(2**16)


def _digest_units(
    texts: pa.Array, row_offset: int, passages: PassageConfig
) -> tuple[np.ndarray, ...]:
    """Return each unit's row index, 96-bit digest (in two parts), and start and end offsets in code points."""
    data, text_bounds = utf8_buffers(texts)
    words = hash_words(texts)
    line_numbers = np.searchsorted(np.flatnonzero(data == 0x0A), words.starts)
    breaks = np.union1d(
        1 + np.flatnonzero(np.diff(line_numbers) >= _NEWLINES_PER_BREAK[passages.unit]),
        words.bounds,
    )
    hashers = [
        _make_range_hasher(hashes) for hashes in (words.hashes, mix_bits(words.hashes))
    ]
    ranges = _whole_unit_ranges(breaks, passages.min_words)
    if passages.inside_units:
        ranges = np.concatenate(
            [
                ranges,
                _soft_line_ranges(hashers[0], len(words.hashes), passages.min_words),
            ],
            axis=1,
        )
    starts, ends = np.divmod(np.unique(ranges[0] << 32 | ranges[1]), 2**32)
    row_ids = np.searchsorted(words.bounds, starts, "right") - 1
    within_text = ends <= words.bounds[row_ids + 1]
    row_ids, starts, ends = row_ids[within_text], starts[within_text], ends[within_text]

    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts = text_bounds - np.searchsorted(continuation_offsets, text_bounds)

    def to_char_offsets(word_indices: np.ndarray) -> np.ndarray:
        byte_pos = np.minimum(
            np.append(words.starts, len(data))[word_indices], text_bounds[row_ids + 1]
        )
        return (
            byte_pos
            - np.searchsorted(continuation_offsets, byte_pos)
            - text_starts[row_ids]
        ).astype(np.int32)

    digests, checksums = (hasher(starts, ends).view(np.int64) for hasher in hashers)
    return (
        row_offset + row_ids,
        digests,
        (checksums >> 32).astype(np.int32),
        to_char_offsets(starts),
        to_char_offsets(ends),
    )


def _make_range_hasher(hashes: np.ndarray):
    """Return a function that computes polynomial hashes of arbitrary word ranges using prefix sums."""
    inverse_base = np.uint64(pow(int(HASH_BASE), -1, 2**64))
    terms = hashes * np.cumprod(np.full(len(hashes), HASH_BASE))
    inverse_powers = np.cumprod(np.full(len(hashes), inverse_base))
    return lambda starts, ends: range_sums(terms, starts, ends) * inverse_powers[starts]


def _whole_unit_ranges(breaks: np.ndarray, min_words: int) -> np.ndarray:
    """Return word ranges of the shortest unit runs with at least ``min_words`` that start or end at each break."""
    end_indices = np.searchsorted(breaks, breaks + min_words)
    start_indices = np.searchsorted(breaks, breaks - min_words, "right") - 1
    forward_ranges = [
        breaks[end_indices < len(breaks)],
        breaks[end_indices[end_indices < len(breaks)]],
    ]
    backward_ranges = [
        breaks[start_indices[start_indices >= 0]],
        breaks[start_indices >= 0],
    ]
    return np.concatenate([forward_ranges, backward_ranges], axis=1)


def _soft_line_ranges(hasher, n_words: int, min_words: int) -> np.ndarray:
    """Return word ranges of soft lines by winnowing: each run of ``min_words`` words selects its min-hash window."""
    max_shift = min_words // 5
    width = min_words - max_shift
    n_windows = max(n_words - min_words + 1, 0)
    starts = np.arange(max(n_words - width + 1, 0))
    digests = hasher(starts, starts + width)
    min_digests = digests[:n_windows].copy()
    for shift in range(1, max_shift + 1):
        np.minimum(min_digests, digests[shift : shift + n_windows], out=min_digests)
    is_selected = np.zeros(len(digests), bool)
    for shift in range(max_shift + 1):
        is_selected[shift : shift + n_windows] |= (
            digests[shift : shift + n_windows] == min_digests
        )
    return np.array([starts[is_selected], starts[is_selected] + width])
