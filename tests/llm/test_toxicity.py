"""Tests for voters, the label model and the toxicity classifier. The abusive texts are synthetic test data."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ratecraft.llm.label_model import UNLABELLED, fit_label_model
from ratecraft.llm.queries import toxicity_scores
from ratecraft.llm.terms import TokenizedTexts
from ratecraft.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from ratecraft.llm.voters import ENGLISH_VOTERS, compute_votes
from ratecraft.operators.joins import BROADCAST_SETTING
from ratecraft.session import configured, create_local_df
from tests.llm.corpora import documents, check_passthrough_and_collect, generate_text


def test_voters_match_whole_words_stems_and_patterns():
    texts = pa.array(
        [
            "You are an “IDIOT”, you moron",
            "a foolproof trashcan",
            "Thank you. Fucking hell!!!",
            "",
        ]
    )
    votes = compute_votes(ENGLISH_VOTERS, texts, TokenizedTexts(texts))
    fired = [
        {voter.name for bit, voter in enumerate(ENGLISH_VOTERS) if bitmask >> bit & 1}
        for bitmask in votes
    ]
    assert fired == [
        {"insults", "repeated abuse", "name calling"},
        set(),
        {"courtesy", "profanity", "shouting"},
        set(),
    ]


def test_label_model_recovers_accuracies_and_discounts_correlated_voters_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(200_000) < 0.2
    rates = np.where(
        y_true[:, None],
        [0.8, 0.6, 0.7, 0.5, 0.5, 0.1],
        [0.02, 0.05, 0.03, 0.2, 0.2, 0.1],
    )
    fired = rng.random(rates.shape) < rates
    fired[:, 4] = np.where(rng.random(len(y_true)) < 0.95, fired[:, 3], fired[:, 4])
    votes, counts = np.unique(fired @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(
        votes, np.full(len(votes), UNLABELLED), counts, np.full(6, 2)
    )
    assert model.share == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [y_true[mask].mean() for mask in fired.T], abs=0.02
    )
    assert model.correlations[3, 4] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    expected_posterior = y_true[(fired == [0, 0, 0, 1, 1, 0]).all(axis=1)].mean()
    assert model.posterior(
        np.array([0b011000]), np.array([UNLABELLED])
    ) == pytest.approx(expected_posterior, abs=0.01)


def test_filters_edge_case_rows_on_full_text_without_labels(spark):
    clean = [
        *((i, generate_text(i, 20 + i)) for i in range(150)),
        (1, generate_text(1, 21)),
    ]
    clean += [
        (None, "no id"),
        (200, None),
        (201, ""),
        (202, generate_text("long", 100_000)),
    ]
    abusive = [
        (300 + i, f"{generate_text(-i, 20 + 5 * i)} stupid worthless idiot")
        for i in range(30)
    ]
    abusive += [
        (None, "Stupid idiot!"),
        (400, generate_text("long", 100_000) + " stupid idiot" * 3),
    ]
    docs = documents(spark, clean + abusive)
    assert check_passthrough_and_collect(
        drop_toxic(docs, fit_toxicity(docs)), docs
    ) == Counter(clean)


def test_learns_slang_from_bounded_sample_with_dirty_labels(spark, as_if_large):
    slang = ["blarg", "snorf", "drabbit", "oofta"]
    rows = [
        (
            n,
            (
                generate_text(n, 42)
                if n % 5
                else f"{generate_text(n, 40)} {slang[n % 4]} {slang[n // 4 % 4]}"
            ),
        )
        for n in range(600)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (None, 1),
        (301, None),
        (302, 7),
        (0, 0),
        (9999, 1),
    ]
    docs = documents(spark, rows)
    model = fit_toxicity(
        docs,
        create_local_df(spark, labels, "doc_id long, toxic int"),
        training=TrainingConfig(400),
    )
    assert all(
        row.predicted == (row.doc_id % 5 == 0)
        for row in score_toxicity(docs, model).collect()
    )


@pytest.mark.parametrize("broadcast_bytes", ["20000", "10000000"])
def test_no_false_positives_when_both_classes_are_downsampled(spark, broadcast_bytes):
    # Synthetic data: texts share a Zipf-distributed vocabulary, and every ninth text contains a slang term.
    rng = np.random.default_rng(2)
    vocabulary = generate_text("shared", 3_000).split()
    slang = [
        prefix + suffix for prefix in ("ba", "do", "fi", "su") for suffix in "bdfst"
    ]
    zipf_weights = 1 / np.arange(1, len(vocabulary) + 1)
    words = rng.choice(vocabulary, (5_400, 150), p=zipf_weights / zipf_weights.sum())
    texts = [" ".join(row[: rng.integers(30, 150)]) for row in words]
    docs = documents(
        spark,
        [
            (n, text if n % 9 else f"{text} {slang[n % 20]}")
            for n, text in enumerate(texts)
        ],
    )
    labels = create_local_df(
        spark, [(n, int(n % 9 == 0)) for n in range(3_600)], "doc_id int, toxic int"
    )
    with configured(spark, {BROADCAST_SETTING: broadcast_bytes}):
        model = fit_toxicity(docs, labels, training=TrainingConfig(max_rows=1_800))
    held_out = score_toxicity(docs.where("doc_id >= 3600"), model).collect()
    assert Counter((row.doc_id % 9 == 0, row.predicted) for row in held_out) == {
        (False, 0): 1_600,
        (True, 1): 200,
    }
    assert {
        term for voter in model.voters[len(ENGLISH_VOTERS) :] for term in voter.terms
    } == set(slang)


@pytest.mark.parametrize("n_slang", [2_000, 20_000])
def test_learns_large_slang_vocabulary(spark, n_slang):
    # Synthetic data: each slang term occurs in ten labelled texts and one held-out text. Half of all texts are clean.
    filler_expr = ", ".join(
        f"concat('w', pmod(hash(id, {pos}), 500))" for pos in range(8)
    )
    slang_expr = (
        f"if(id % 2 = 1, left(md5(string(id div 2 % {n_slang})), 9), 'harmless')"
    )
    docs = spark.range(22 * n_slang).selectExpr(
        "id doc_id", f"concat_ws(' ', {filler_expr}, {slang_expr}) text"
    )
    labels = spark.range(20 * n_slang).selectExpr("id doc_id", "id % 2 toxic")
    scores = score_toxicity(
        docs.where(f"doc_id >= {20 * n_slang}"), fit_toxicity(docs, labels)
    ).toPandas()
    assert scores.groupby(scores.doc_id % 2).predicted.mean().tolist() == pytest.approx(
        [0, 1], abs=0.01
    )


def test_scores_match_reference_implementation(spark):
    slang = ["Blarg!", "snorfs, idiot", "snorfing"]
    rows = [
        (n, f"{generate_text(n, 5 + n)} {slang[n % 3] * (n % 4 == 0)}")
        for n in range(120)
    ]
    docs = documents(spark, [*rows, (120, None), (121, "blarg " * 9)])
    model = fit_toxicity(
        docs,
        create_local_df(
            spark, [(n, int(n % 4 == 0)) for n in range(120)], "doc_id int, toxic int"
        ),
    )
    assert {"blarg", "snor*"} <= set(np.array(model.terms)[model.pooled])
    for (text,), actual in zip(
        docs.select("text").collect(),
        score_toxicity(docs, model).collect(),
        strict=True,
    ):
        words = re.findall(r"\w+", (text or "").lower())
        term_counts = Counter(
            [
                *words,
                *(
                    f"{word[:size]}*"
                    for word in words
                    for size in (4, 6)
                    if len(word) >= size
                ),
            ]
        )
        counts = np.array([term_counts[term] for term in model.terms])
        length_norm = 1 + len(words) / 100
        counts = np.append(counts, counts @ model.pooled)
        features = [
            *2 * np.log1p(counts),
            *np.log1p(3 * counts / length_norm),
            -math.log(length_norm),
            1,
        ]
        assert actual.score == pytest.approx(
            1 / (1 + math.exp(-model.weights @ features))
        )


def test_model_fitted_on_empty_table_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []))
    assert score_toxicity(documents(spark, []), model).count() == 0
    assert (
        0 <= score_toxicity(documents(spark, [(1, "idiot")]), model).first().score < 0.5
    )


def test_predicts_held_out_labels(spark, large):
    scores = toxicity_scores(spark, large).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    labelled = scores[scores.held_out].merge(pd.read_parquet(f"{large}/labels.parquet"))
    # Several texts labelled toxic are junk with no abusive words, so no text-based model can detect them.
    assert (
        labelled.predicted[labelled.toxic == 1].mean() > 0.88
        and labelled.predicted[labelled.toxic == 0].mean() < 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path):
    labels = pd.read_parquet(f"{small}/labels.parquet")
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id]
    labels.assign(toxic=labels.toxic.mask(held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    docs = pd.read_parquet(f"{small}/documents.parquet")
    docs.assign(lang="x", source="y").to_parquet(tmp_path / "documents.parquet")
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        toxicity_scores(spark, small).collect()
    )
