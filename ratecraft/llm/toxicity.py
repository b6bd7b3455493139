"""Toxicity scoring with weak supervision.

1. Built-in lexicons and patterns, plus lexicons mined from any labelled texts, vote on every document.
2. A generative label model estimates the voters' accuracies and correlations from the votes on the whole corpus.
3. A logistic classifier over terms is trained on the label model's posterior labels and used to score the texts.

Labels are only used for training. A score depends on the text alone.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, when

from ratecraft.functions.draws import uniform
from ratecraft.llm.corpus import (
    KEY_COLUMNS,
    LABELS_SCHEMA,
    join_document_table,
    select_keyed_texts,
    configure_arrow_batch_size,
    text_or_empty,
)
from ratecraft.llm.label_model import (
    MAX_VOTERS,
    UNLABELLED,
    LabelModel,
    fit_label_model,
    logistic,
)
from ratecraft.llm.lexicons import (
    mine_indicators,
    build_lexicon_voters,
    select_confident_terms,
)
from ratecraft.llm.terms import TokenizedTexts
from ratecraft.llm.voters import ENGLISH_VOTERS, Voter, compute_votes
from ratecraft.llm.words import iter_chunk_slices
from ratecraft.session import materialise, create_local_df, spread

THRESHOLD = 0.5

_CHUNK_BYTES = 2**20
_STEPS = 400
_LEARNING_RATE = 0.3
_L1 = 0.3
_L2 = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """The classifier is trained on a hash-based sample of up to ``max_rows`` documents with posterior labels.

    No other step is sampled: lexicon mining uses all labels, and voting, the label model and scoring use all documents.
    """

    max_rows: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on log term counts, log term densities and log text length.

    The ``pooled`` terms are also summed into one extra term, so a high-confidence term contributes to the score even
    if it is missing from the training sample.
    """

    terms: tuple[str, ...]
    pooled: np.ndarray
    weights: np.ndarray
    voters: tuple[Voter, ...]
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic. Null text is treated as empty."""
        terms = pa.array(self.terms, pa.string())
        pooled = self.pooled
        weights = self.weights

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
                tokenized = TokenizedTexts(texts[chunk])
                rows, columns, values = _features(
                    *tokenized.counts(terms), tokenized.n_words, pooled
                )
                scores[chunk] = logistic(np.bincount(rows, values * weights[columns]))
            return pa.array(scores)

        return score_texts(coalesce(text, lit("")))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on a corpus, with optional ``doc_id, toxic`` labels for some of its documents.

    Labels that are null, are not 0 or 1, or match no document are ignored. An id with conflicting labels is treated
    as toxic. Duplicate rows are all counted in the votes, and null text is treated as empty. A model fitted on an
    empty corpus predicts every text as non-toxic.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labels_df = _clean_labels(
        create_local_df(docs.sparkSession, [], LABELS_SCHEMA)
        if labels is None
        else labels
    )
    texts_df = join_document_table(
        select_keyed_texts(docs), labels_df, "left", ["doc_id"]
    ).fillna(UNLABELLED, "label")
    labelled_df = spread(
        materialise(
            texts_df.where(col("label") != UNLABELLED)
            .select("text", "label")
            .distinct()
        )
    )
    indicators = mine_indicators(labelled_df)
    voters = (*voters, *build_lexicon_voters(indicators))
    if not 1 <= len(voters) <= MAX_VOTERS:
        raise ValueError(
            f"The label model takes 1 to {MAX_VOTERS} voters, mined ones included, not {len(voters)}"
        )
    terms = tuple(
        sorted(
            {indicator.term for indicator in indicators}.union(
                *(voter.terms for voter in voters)
            )
        )
    )
    pooled = pd.Index(terms).isin(select_confident_terms(indicators))

    draw = uniform(struct(*KEY_COLUMNS), "classifier")
    input_df = texts_df.select(
        "text",
        "label",
        when(draw * docs.count() < training.max_rows, draw).alias("draw"),
    )
    schema = "votes long, label int, draw double, n_words long, terms array<int>, counts array<int>"
    votes_df = materialise(
        input_df.mapInArrow(
            partial(_compute_votes_and_features, voters, pa.array(terms, pa.string())),
            schema,
        )
    )
    histogram = (
        votes_df.groupBy("votes", "label").count().orderBy("votes", "label").toArrow()
    )
    initial_log_odds = np.array([voter.lean for voter in voters])
    label_model = fit_label_model(
        *(column.to_numpy() for column in histogram.columns), initial_log_odds
    )

    sample = (
        votes_df.where("draw is not null")
        .orderBy("draw")
        .limit(training.max_rows)
        .toArrow()
    )
    posteriors = label_model.posterior(
        sample["votes"].to_numpy(), sample["label"].to_numpy()
    )
    coo_counts = (
        pc.list_parent_indices(sample["terms"]),
        pc.list_flatten(sample["terms"]),
        pc.list_flatten(sample["counts"]),
    )
    features = _features(
        *(column.to_numpy() for column in (*coo_counts, sample["n_words"])), pooled
    )
    return ToxicityModel(
        terms,
        pooled,
        _fit_logistic(*features, posteriors, len(terms) + 1),
        voters,
        label_model,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= 0.5``) for each input row.

    Rows are scored independently, regardless of id. Other columns are ignored. Empty input returns an empty result.
    """
    scored_df = docs.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, keeping all columns."""
    return docs.where(model.score(text_or_empty()) < THRESHOLD)


def _clean_labels(labels: DataFrame) -> DataFrame:
    cast_df = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("toxic").try_cast("int").alias("label"),
    )
    return (
        cast_df.where("label in (0, 1)")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def _compute_votes_and_features(
    voters: Sequence[Voter], terms: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute votes for every text, and term counts for the texts sampled for training."""
    for batch in (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    ):
        tokenized = TokenizedTexts(batch["text"])
        rows, term_ids, counts = tokenized.counts(terms)
        is_sampled = batch["draw"].is_valid().to_numpy(zero_copy_only=False)[rows]
        bounds = np.searchsorted(rows[is_sampled], np.arange(len(batch) + 1)).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "votes": compute_votes(voters, batch["text"], tokenized),
                "label": batch["label"],
                "draw": batch["draw"],
                "n_words": tokenized.n_words,
                "terms": pa.ListArray.from_arrays(
                    bounds, term_ids[is_sampled].astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(
                    bounds, counts[is_sampled].astype(np.int32)
                ),
            }
        )


def _features(
    rows: np.ndarray,
    term_ids: np.ndarray,
    counts: np.ndarray,
    n_words: np.ndarray,
    pooled: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse COO matrix (rows, columns, values) of term counts, densities, inverse length and an intercept."""
    all_rows = np.arange(len(n_words))
    length_norm = 1 + n_words / 100
    n_terms = len(pooled) + 1
    counts = np.append(
        counts, np.bincount(rows, counts * pooled[term_ids], len(all_rows))
    )
    rows = np.append(rows, all_rows)
    term_ids = np.append(term_ids, np.full(len(all_rows), len(pooled)))
    columns = (
        term_ids,
        n_terms + term_ids,
        np.full(len(all_rows), 2 * n_terms),
        np.full(len(all_rows), 2 * n_terms + 1),
    )
    # Counts have the larger scale, so regularisation favours them where non-toxic padding should not dilute a term.
    values = (
        2 * np.log1p(counts),
        np.log1p(3 * counts / length_norm[rows]),
        -np.log(length_norm),
        np.ones(len(all_rows)),
    )
    return (
        np.concatenate([rows, rows, all_rows, all_rows]),
        np.concatenate(columns),
        np.concatenate(values),
    )


def _fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    n_terms: int,
) -> np.ndarray:
    """Minimise cross-entropy against soft labels with an elastic-net penalty, using projected Adam.

    Term weights are constrained to be non-negative, so no term can be added to a text to mask its toxicity.
    """
    weights, avg_grad, avg_sq_grad = np.zeros((3, 2 * n_terms + 2))
    for step in range(1, _STEPS + 1):
        errors = (
            logistic(np.bincount(rows, values * weights[columns], len(targets)))
            - targets
        )
        grad = np.bincount(columns, values * errors[rows], len(weights)) + _L2 * weights
        grad[:-1] += _L1
        # One pseudo-observation (an empty, non-toxic text) constrains the intercept when the data do not.
        grad[-1] += logistic(weights[-1])
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.9 * avg_sq_grad + 0.1 * grad**2
        weights -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * avg_grad
            / (np.sqrt(avg_sq_grad) + 1e-9)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
