"""Find terms with a high document frequency in each language, using iceberg prefix refinement.

Most distinct terms in a corpus are rare, and shuffling them only to discard them makes building a vocabulary expensive.
A term's document frequency cannot exceed that of its prefix. Byte prefixes are therefore counted level by level:
infrequent prefixes are pruned and the rest are extended, until only complete terms remain.

Texts are scanned once. Each task computes partial term counts (tallies) and, for each prefix, attributes a document to
its first term with that prefix. Summing these counts gives the prefix's exact number of distinct documents, so no level
needs the texts or their IDs.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased, stored as UTF-8 bytes.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, get, inline, octet_length, substring

from ratecraft.llm.corpus import configure_arrow_batch_size, text_or_empty
from ratecraft.llm.screening import split_by_bloom_filter
from ratecraft.llm.words import (
    sizes_to_offsets,
    strings_from_buffers,
    iter_chunk_slices,
    find_runs,
    utf8_buffers,
    iter_byte_windows,
)
from ratecraft.operators.joins import fits_broadcast, lookup_join
from ratecraft.session import make_temp_path, materialise, union_all

GROUP_COLUMNS = ("lang", "source")
TERM_COLUMNS = ("lang", "term")

# Prefix width in bytes at each level. A term is complete at the first level whose width exceeds its length.
_PREFIX_WIDTHS = [4 * 2**level for level in range(29)]
_SEPARATOR = rb"[\x00-\x40\x5B-\x60\x7B-\x7F]"
_IS_TERM_BYTE = np.array(
    [not re.match(_SEPARATOR, bytes([code])) for code in range(256)]
)
_WINDOW_BYTES, _BYTES_PER_TALLY = 2**21, 2**25
_TALLIES_SCHEMA = "lang string, term binary, credits array<int>, n_uses long, sources array<string>, uses array<long>"


def group_columns() -> list[Column]:
    """Return the ``GROUP_COLUMNS`` with nulls replaced by empty strings."""
    return [text_or_empty(name).alias(name) for name in GROUP_COLUMNS]


def term_tallies(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute partial term counts without a shuffle, write them to a new ``folder`` and return them.

    Each task emits a few rows per term. ``folder`` defaults to a shared temporary directory. Reading the tallies of
    separate batches together is equivalent to counting the whole corpus.

    ``credits`` holds the number of documents attributed to the term at each prefix level, and ``uses`` holds its
    occurrence count in each of its ``sources``. A task buffers about 32 MiB of counts at a time. Long texts are read in
    2 MiB windows, so they need memory only for one copy of the text and for each window's distinct terms.
    """
    configure_arrow_batch_size(docs.sparkSession)
    folder = folder or make_temp_path(docs.sparkSession, "term_tallies")
    docs.select(*group_columns(), text_or_empty().alias("text")).mapInArrow(
        _tally_batches, _TALLIES_SCHEMA
    ).write.parquet(folder)
    return read_tallies(docs.sparkSession, folder)


def read_tallies(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the partial counts that ``term_tallies`` wrote to one or more folders."""
    return spark.read.schema(_TALLIES_SCHEMA).parquet(*folders)


def iter_frequent_prefixes(
    tallies: DataFrame, min_documents: int
) -> Iterator[DataFrame]:
    """Yield ``lang, prefix, n_documents, n_uses, complete`` at each level for prefixes that meet ``min_documents``."""
    candidates = terms = tallies.drop("sources", "uses")
    for level, width in enumerate(_PREFIX_WIDTHS):
        prefix = substring("term", 1, width).alias("prefix")
        prefix_counts = candidates.groupBy("lang", prefix).agg(
            F.sum(get("credits", level)).alias("n_documents"),
            F.sum("n_uses").alias("n_uses"),
        )
        frequent_prefixes = prefix_counts.where(col("n_documents") >= min_documents)
        frequent_prefixes = materialise(
            frequent_prefixes.withColumn("complete", octet_length("prefix") < width)
        )
        yield frequent_prefixes
        incomplete_prefixes = frequent_prefixes.where("not complete").select(
            "lang", "prefix"
        )
        if incomplete_prefixes.isEmpty():
            return
        longer_terms = terms.where(octet_length("term") >= width).select("*", prefix)
        candidates = _prefiltered_join(
            longer_terms, incomplete_prefixes, ["lang", "prefix"]
        ).drop("prefix")


def find_frequent_terms(tallies: DataFrame, min_documents: int = 10) -> DataFrame:
    """Return ``lang, term, n_documents, n_uses`` for terms found in at least ``min_documents`` rows of a language."""
    complete_terms = union_all(
        prefixes.where("complete")
        for prefixes in iter_frequent_prefixes(tallies, min_documents)
    )
    return complete_terms.drop("complete").withColumnRenamed("prefix", "term")


def count_terms_by_source(tallies: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``lang, term, source, uses, lang_uses`` for each source containing a term from ``find_frequent_terms``."""
    lang_counts = vocabulary.select(*TERM_COLUMNS, col("n_uses").alias("lang_uses"))
    frequent_tallies = _prefiltered_join(
        tallies.select(*TERM_COLUMNS, "sources", "uses"), lang_counts, TERM_COLUMNS
    )
    # Repartition before exploding the per-source arrays, so that far fewer rows are shuffled.
    exploded = frequent_tallies.repartition(*TERM_COLUMNS).select(
        *TERM_COLUMNS, "lang_uses", inline(arrays_zip("sources", "uses"))
    )
    per_source = exploded.groupBy(*TERM_COLUMNS, col("sources").alias("source"))
    return per_source.agg(
        F.sum("uses").alias("uses"), F.max("lang_uses").alias("lang_uses")
    )


def _prefiltered_join(
    tallies: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join that prunes ``tallies`` map-side, using a Bloom filter if ``table`` is too large to broadcast."""
    table = materialise(table)
    return lookup_join(
        (
            tallies
            if fits_broadcast(table)
            else split_by_bloom_filter(tallies, table, on)[0]
        ),
        table,
        on,
        "inner",
    )


def _tally_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, n_bytes, n_docs = [], 0, 0
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"], 2**20)
    ):
        data, offsets = utf8_buffers(pc.ascii_lower(batch["text"]))
        # Aggregate all windows of a document together so that it is counted only once.
        for start, end in iter_byte_windows(data, _SEPARATOR, _WINDOW_BYTES):
            pending.append(
                _count_document_terms(
                    batch, data[start:end], offsets.clip(start, end) - start, n_docs
                )
            )
            n_bytes += pending[-1].nbytes + len(batch)
        n_docs += len(batch)
        if n_bytes >= _BYTES_PER_TALLY:
            yield from _aggregate_tallies(pending)
            pending, n_bytes, n_docs = [], 0, 0
    yield from _aggregate_tallies(pending)


def _count_document_terms(
    batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, first_doc_index: int
) -> pa.Table:
    """Count occurrences per document and term in a window. Documents are numbered and strings dictionary-encoded."""
    term_mask = _IS_TERM_BYTE.take(data)
    starts, ends = find_runs(term_mask, offsets)
    terms = (
        strings_from_buffers(data[term_mask], sizes_to_offsets(ends - starts))
        .cast(pa.binary())
        .dictionary_encode()
    )
    term_doc_indices = np.repeat(
        np.arange(len(batch)), np.diff(np.searchsorted(starts, offsets))
    )
    doc_term_keys, counts = np.unique(
        term_doc_indices << 32 | terms.indices.to_numpy(), return_counts=True
    )
    doc_indices = (doc_term_keys >> 32).astype(np.int32)
    return pa.table(
        {
            name: batch[name].dictionary_encode().take(doc_indices)
            for name in GROUP_COLUMNS
        }
        | {
            "term": pa.DictionaryArray.from_arrays(
                doc_term_keys.astype(np.int32), terms.dictionary
            ),
            "text": first_doc_index + doc_indices,
            "uses": counts.astype(np.int32),
        }
    )


def _aggregate_tallies(doc_term_counts: Sequence[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Aggregate ``_count_document_terms`` results into tallies, ordered by language and term."""
    if not sum(map(len, doc_term_counts)):
        return
    lang, source, term, doc_indices, counts = (
        column.combine_chunks() for column in pa.concat_tables(doc_term_counts).columns
    )
    sort_order = pc.sort_indices(term.dictionary).to_numpy()
    ranks = np.argsort(sort_order).take(term.indices.to_numpy())
    term_indices, term_keys = pd.factorize(
        lang.indices.to_numpy().astype(np.int64) << 32 | ranks, sort=True
    )
    terms = term.dictionary.take(sort_order[term_keys.astype(np.int32)])
    term_source_indices, term_source_keys = pd.factorize(
        term_indices << 32 | source.indices.to_numpy(), sort=True
    )
    source_offsets = np.searchsorted(
        term_source_keys >> 32, np.arange(len(term_keys) + 1)
    ).astype(np.int32)
    tallies = {
        "lang": lang.dictionary.take(term_keys >> 32),
        "term": terms,
        "credits": _prefix_document_counts(terms, term_indices, doc_indices.to_numpy()),
        "n_uses": np.bincount(term_indices, counts).astype(np.int64),
        "sources": pa.ListArray.from_arrays(
            source_offsets, source.dictionary.take(term_source_keys.astype(np.int32))
        ),
        "uses": pa.ListArray.from_arrays(
            source_offsets, np.bincount(term_source_indices, counts).astype(np.int64)
        ),
    }
    yield from pa.table(tallies).to_batches(2**14)


def _prefix_document_counts(
    terms: pa.Array, term_indices: np.ndarray, doc_indices: np.ndarray
) -> pa.ListArray:
    """For each sorted term and prefix level, count the documents in which it is the first term with that prefix."""
    n_levels = np.searchsorted(_PREFIX_WIDTHS, pc.binary_length(terms), "right") + 1
    offsets = sizes_to_offsets(n_levels).astype(np.int32)
    doc_counts = np.zeros(offsets[-1], np.int32)
    doc_term_keys = np.sort(doc_indices.astype(np.int64) << 32 | term_indices)
    for level, width in enumerate(_PREFIX_WIDTHS[: n_levels.max()]):
        doc_term_keys = doc_term_keys[
            n_levels.take(doc_term_keys.astype(np.int32)) > level
        ]
        term_indices = doc_term_keys.astype(np.int32)
        prefix_ids = (
            pc.binary_slice(terms, 0, width).dictionary_encode().indices.to_numpy()
        )
        is_first = (
            np.diff(
                doc_term_keys - term_indices + prefix_ids.take(term_indices), prepend=-1
            )
            != 0
        )
        doc_counts += np.bincount(
            offsets.take(term_indices[is_first]) + level, minlength=len(doc_counts)
        )
    return pa.ListArray.from_arrays(offsets, doc_counts)
