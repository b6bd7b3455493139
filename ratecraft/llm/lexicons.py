"""Mine toxicity lexicons from labelled texts, for languages and slang that the built-in lists do not cover.

Some terms indicate toxicity whenever they occur. Others also have harmless uses, and are predictive only when they
occur frequently within a text (dense use). Both uses of every term are evaluated against all labels, and selection is
purely data-driven. Candidates stay in a DataFrame, regardless of how many there are.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    concat,
    desc,
    explode,
    expr,
    first,
    lit,
    row_number,
    substring,
    xxhash64,
)

from ratecraft.llm.terms import STEM_LENGTHS, TokenizedTexts
from ratecraft.llm.voters import Voter
from ratecraft.llm.words import iter_chunk_slices
from ratecraft.operators.joins import lookup_join
from ratecraft.session import materialise

# The model is shipped to every task. Exceeding this limit raises an error rather than truncating the indicators.
MAX_INDICATORS = 5_000_000

_N_LEXICONS = 6
# Dense use requires at least this many occurrences and this fraction of a text's words.
_DENSE_HITS, _DENSE_SHARE = 2, 0.005
# Precision thresholds for predictive and confident indicators, reached by 2 of 2 and 4 of 4 toxic texts respectively.
_TELLING, _SURE = 0.3, 0.5
# Each text nominates at most this many indicators, all within this margin of its highest precision.
_NOMINATIONS_PER_TEXT, _NOMINATION_MARGIN = 4, 0.3
_INDICATOR_COLUMNS = ["term", "dense"]


class ToxicityIndicator(NamedTuple):
    """Any use or dense use of a term, with a conservative estimate of the fraction of matching texts that are toxic."""

    term: str
    dense: bool
    precision: float
    nominations: int


def mine_indicators(labelled: DataFrame) -> list[ToxicityIndicator]:
    """Return the top indicators of every toxic text in ``text, label`` rows, sorted by descending precision.

    Every rare word in a heavily duplicated toxic text looks predictive, and other rare words do by chance. Each toxic
    text therefore nominates only its top indicators. Every toxic text with a predictive indicator keeps at least one.
    """
    toxic = labelled.filter("label = 1").select(
        xxhash64("text").alias("holder"), "text"
    )
    occurrences = toxic.mapInArrow(
        _explode_indicators, "holder long, term string, dense boolean"
    )
    rank_window = Window.partitionBy("holder").orderBy(
        desc("precision"), "dense", "term"
    )
    within_margin = (
        col("precision") >= first("precision").over(rank_window) - _NOMINATION_MARGIN
    )
    is_nominated = (
        row_number().over(rank_window) <= _NOMINATIONS_PER_TEXT
    ) & within_margin
    candidates = lookup_join(
        occurrences, _find_predictive_indicators(labelled), _INDICATOR_COLUMNS, "inner"
    ).withColumn("nominated", is_nominated)
    indicators = materialise(
        candidates.filter("nominated").groupBy(*_INDICATOR_COLUMNS, "precision").count()
    )
    if (n_indicators := indicators.count()) > MAX_INDICATORS:
        raise ValueError(
            f"The labels show {n_indicators} signs, but a model holds {MAX_INDICATORS}; fit one per language"
        )
    return sorted(
        map(ToxicityIndicator._make, indicators.collect()),
        key=lambda ind: (-ind.precision, ind.dense, ind.term),
    )


def select_confident_terms(
    indicators: Sequence[ToxicityIndicator], dense: bool = False
) -> tuple[str, ...]:
    """Return the terms with the given ``dense`` flag, at least two nominations and a precision of at least 0.5."""
    return tuple(
        ind.term
        for ind in indicators
        if ind.dense == dense and ind.nominations >= 2 and ind.precision >= _SURE
    )


def build_lexicon_voters(indicators: Sequence[ToxicityIndicator]) -> list[Voter]:
    """Build several small lexicon voters that can corroborate each other, plus voters for repeated or dense hits."""
    confident = select_confident_terms(indicators)
    ambiguous = select_confident_terms(indicators, dense=True)
    voters = [
        *(
            Voter(f"mined lexicon {shard + 1}", 3, confident[shard::_N_LEXICONS])
            for shard in range(_N_LEXICONS)
        ),
        Voter("repeated mined terms", 3, confident, min_hits=2),
        Voter("dense ambiguous terms", 3, ambiguous, _DENSE_HITS, _DENSE_SHARE),
        Voter(
            "very dense mined terms",
            3,
            confident + ambiguous,
            2 * _DENSE_HITS,
            2 * _DENSE_SHARE,
        ),
    ]
    return [voter for voter in voters if voter.terms]


def _find_predictive_indicators(labelled: DataFrame) -> DataFrame:
    """Return ``term, dense, precision`` for indicators whose precision (a Wilson lower bound) meets the threshold.

    An indicator must also double the baseline odds of toxicity, or ordinary words would pass when labels are balanced.
    A stem with the same precision as one of its words is dropped, since it could only add false positives.
    """
    doc_counts = labelled.mapInArrow(
        _count_indicator_documents, "term string, dense boolean, toxic long, n long"
    )
    totals = doc_counts.groupBy(*_INDICATOR_COLUMNS).agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    precision = expr(
        "(toxic + 2 - 2 * sqrt(toxic * (n - toxic) / n + 1)) / (n + 4)"
    ).alias("precision")
    base_rate = labelled.agg(avg("label")).first()[0] or 0.0
    candidates = totals.filter(
        col("toxic") >= col("n") * (2 * base_rate / (1 + base_rate))
    )
    predictive = materialise(
        candidates.select(*_INDICATOR_COLUMNS, precision).filter(
            col("precision") >= _TELLING
        )
    )
    stems = array(
        *(concat(substring("term", 1, length), lit("*")) for length in STEM_LENGTHS)
    )
    return predictive.subtract(
        predictive.select(
            explode(array_remove(stems, col("term"))), "dense", "precision"
        )
    )


def _extract_indicators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield each chunk with its terms, row indices and indicator ids: 2k for any use of term k, 2k + 1 for dense use."""
    for batch in (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], 2**20)
    ):
        tokenized = TokenizedTexts(batch["text"])
        terms = tokenized.terms()
        rows, term_ids, counts = tokenized.counts(terms)
        dense = counts >= np.maximum(
            _DENSE_HITS, _DENSE_SHARE * tokenized.n_words[rows]
        )
        yield batch, terms, np.concatenate([rows, rows[dense]]), np.concatenate(
            [2 * term_ids, 2 * term_ids[dense] + 1]
        )


def _count_indicator_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, terms, rows, indicator_ids in _extract_indicators(batches):
        n_docs = np.bincount(indicator_ids)
        n_toxic = np.bincount(indicator_ids, batch["label"].to_numpy()[rows]).astype(
            np.int64
        )
        seen_ids = np.flatnonzero(n_docs)
        indicators = {"term": terms.take(seen_ids // 2), "dense": seen_ids % 2 == 1}
        yield pa.record_batch(
            indicators | {"toxic": n_toxic[seen_ids], "n": n_docs[seen_ids]}
        )


def _explode_indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, terms, rows, indicator_ids in _extract_indicators(batches):
        indicators = {
            "term": terms.take(indicator_ids // 2),
            "dense": indicator_ids % 2 == 1,
        }
        yield pa.record_batch({"holder": batch["holder"].take(rows)} | indicators)
