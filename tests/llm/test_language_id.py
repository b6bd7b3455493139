"""Tests for language identification: character n-grams, centroids and rejection. The languages are synthetic."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from ratecraft.llm import character_grams, language_id
from ratecraft.llm.character_grams import Grams
from ratecraft.llm.language_id import (
    ClusteringConfig,
    LanguageModel,
    accuracy_by_language,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from ratecraft.llm.queries import predicted_languages
from tests.llm.corpora import (
    documents,
    check_passthrough_and_collect,
    collect_row_counts,
)

SYLLABLES = {
    "north": "sk or ug fj el and tr øm st",
    "south": "la mi to ña re co sa di ve",
    "south in another script": "ла ми то ня ре ко са ди ве",
    "east": "山 川 田 中 大 小 人 口",
    "unknown": "wh ip zz ok la st ju qy be",
}


def generate_language_text(language, seed, n_words=40):
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def grams_of(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


@pytest.fixture(scope="module")
def training():
    """Training rows where 'south' has two scripts and about 10% of the 'east' rows are mislabelled 'north' texts."""
    languages = ["north", "south", "south in another script", "east"]
    rows = [
        (n, generate_language_text(language, n, 2 + n), language.split()[0])
        for language in languages
        for n in range(80)
    ]
    rows += [(n, generate_language_text("north", -n), "east") for n in range(1, 9)]
    return [
        *rows,
        (None, None, "mute"),
        (1, "12 34", "mute"),
        (2, generate_language_text("unknown", 0), None),
        *[rows[30]] * 160,
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(documents(spark, training, "lang string"))


def test_cosine_similarities_match_reference_tf_idf():
    texts = ["Ab ab, abc-ÑA 7", "", "ña b\tab ba", "́ 42", "山川 a"]
    counts = Grams(bits=22).count(texts)
    expected_counts = list(map(grams_of, texts))
    assert counts.n_letters.tolist() == [sum(map(str.isalpha, text)) for text in texts]
    assert [sorted(values) for _, values in counts.each()] == [
        sorted(ngrams.values()) for ngrams in expected_counts
    ]
    idf = 1 / np.maximum(np.bincount(counts.buckets, minlength=2**22), 1).astype(
        np.float32
    )
    actual = [dict(zip(*vector)) for vector in counts.weighted(idf).each()]
    doc_freqs = Counter(ngram for ngrams in expected_counts for ngram in ngrams)
    expected = [
        {ngram: (1 + math.log(n)) / doc_freqs[ngram] for ngram, n in ngrams.items()}
        for ngrams in expected_counts
    ]

    def dot(left, right):
        return sum(value * right.get(key, 0) for key, value in left.items())

    for a, b in [(0, 0), (0, 2), (0, 4), (2, 4)]:
        norm_product = math.sqrt(
            dot(expected[a], expected[a]) * dot(expected[b], expected[b])
        )
        assert dot(actual[a], actual[b]) == approx(
            dot(expected[a], expected[b]) / norm_product, abs=1e-6
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aB語\u0301 7", max_size=20), min_size=1, max_size=5),
    st.integers(1, 5),
    st.integers(1, 8),
)
def test_windowed_counts_match_full_text_counts(texts, max_n, window):
    vectorizer = Grams(max_n, bits=10)
    expected = vectorizer.count(texts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(character_grams, "_WINDOW", window)
        assert all(map(np.array_equal, vectorizer.count(texts), expected))


def test_long_text_without_spaces_is_counted_in_bounded_memory():
    text = "山川田中" * 5_000_000
    tracemalloc.start()
    counts = Grams().count([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        counts.n_letters == [len(text)]
        and counts.values.sum(dtype=float) == 3 * len(text) + 1
    )
    assert peak < 2 * len(text) + 2**25


def test_idf_uses_all_labelled_texts_containing_letters(training, model):
    texts = [text for _, text, lang in training if lang and lang != "mute"]
    doc_freqs = np.bincount(
        model.grams.count(texts).buckets, minlength=model.grams.n_buckets
    )
    assert model.rarities == approx(1 + np.log((1 + len(texts)) / (1 + doc_freqs)))


def test_centroids_cover_each_script_and_ignore_mislabelled_texts(spark, model):
    rows = [
        (n, generate_language_text(language, 1000 + n, 10 + n), language.split()[0])
        for language in [*SYLLABLES][:4]
        for n in range(50)
    ]
    predictions = identify_languages(
        documents(spark, rows, "lang string"), model
    ).toPandas()
    assert (
        predictions.language.tolist() == [lang for _, _, lang in rows]
        and predictions.cosine.between(0.5, 1).all()
    )
    assert (
        model.languages == ("east", "north", "south")
        and np.bincount(model.owners).min() > 1
    )


def test_unknown_languages_and_texts_without_letters_are_undetermined(spark, model):
    rows = [(n, generate_language_text("unknown", n)) for n in range(20)] + [
        (20, "αβγ δεζ"),
        (21, None),
        (22, ""),
        (23, "4 € ́"),
    ]
    rows += [
        (None, generate_language_text("north", "no id")),
        *[
            (
                24,
                f"{generate_language_text('north', 0, 5)} {generate_language_text('south', 0, 100_000)}",
            )
        ]
        * 2,
    ]
    docs = documents(spark, rows)
    predictions = identify_languages(docs, model).toPandas()
    assert predictions.language.tolist() == ["und"] * 24 + ["north", "south", "south"]
    assert predictions.nearest[:21].isin(model.languages).all()
    assert predictions[21:24][["nearest", "cosine"]].values.tolist() == [["und", 0]] * 3
    assert check_passthrough_and_collect(
        filter_by_language(docs, model, ["south", "north"]), docs
    ) == Counter(rows[24:])


def test_streaming_predictions_from_reloaded_model_match_batch(spark, model, tmp_path):
    docs = documents(
        spark,
        [
            (n, generate_language_text(language, -n, n))
            for language in SYLLABLES
            for n in range(12)
        ],
    )
    docs.write.parquet(str(tmp_path / "crawl"))
    model.save(spark, str(tmp_path / "model"))
    stream = spark.readStream.schema("doc_id long, text string").parquet(
        str(tmp_path / "crawl")
    )
    writer = identify_languages(
        stream, LanguageModel.load(spark, str(tmp_path / "model"))
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "state")
    )
    assert query.awaitTermination(120)
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "out")), "*"
    ) == collect_row_counts(identify_languages(docs, model), "*")


def test_accuracy_counts_misclassifications_and_rejections(spark, model):
    north, south, unknown = (
        generate_language_text(language, "unseen")
        for language in ("north", "south", "unknown")
    )
    rows = [
        (1, north, "north"),
        (1, north, "north"),
        (2, south, "north"),
        (3, None, "north"),
        (4, south, "south"),
    ]
    docs = documents(
        spark, [*rows, (5, unknown, "west"), (6, north, None)], "lang string"
    )
    assert {
        row.lang: row[1:] for row in accuracy_by_language(docs, model).collect()
    } == {
        "north": (4, 2, 1, 2, 1.0, 0.5),
        "south": (1, 1, 0, 2, 0.5, 1.0),
        "west": (1, 0, 1, 0, None, 0.0),
        "und": (0, 0, 0, 2, 0.0, None),
    }
    assert accuracy_by_language(docs.limit(0), model).isEmpty()


def test_model_fitted_on_capped_sample_is_independent_of_partitioning(
    spark, training, as_if_large
):
    docs = documents(spark, training, "lang string")
    clustering = ClusteringConfig(n_centroids=2, max_texts=15)
    first, second = (
        fit_language_model(df, clustering=clustering)
        for df in (docs, docs.repartition(3))
    )
    assert np.array_equal(first.centroids, second.centroids) and set(first.owners) == {
        0,
        1,
        2,
    }
    assert np.array_equal(first.usual_cosines, second.usual_cosines)


def test_model_fitted_on_empty_input_predicts_undetermined(spark, tmp_path):
    empty_docs = documents(spark, [], "lang string")
    model = fit_language_model(empty_docs)
    model.save(spark, str(tmp_path / "model"))
    assert (
        LanguageModel.load(spark, str(tmp_path / "model")).centroids.shape
        == model.centroids.shape
    )
    assert identify_languages(empty_docs, model).count() == 0
    predictions = identify_languages(documents(spark, [(1, "word")]), model)
    assert collect_row_counts(predictions, "language", "nearest", "cosine") == {
        ("und", "und", 0): 1
    }


def test_fit_raises_when_model_exceeds_size_limit(spark, training, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 2**21)
    with pytest.raises(ValueError, match="only 2 languages"):
        fit_language_model(documents(spark, training, "lang string"))


def test_held_out_languages_are_predicted_from_text_alone(spark, medium, tmp_path):
    docs = pd.read_parquet(f"{medium}/documents.parquet")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id]
    )
    predictions = (
        predicted_languages(spark, medium)
        .toPandas()
        .set_index("doc_id")
        .loc[docs.doc_id]
    )
    assert (
        predictions.held_out.tolist() == held_out.tolist()
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred.to_numpy() == docs.lang)[held_out].mean() > 0.97
    docs.assign(lang=docs.lang.mask(held_out, "xx"), source="y").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert (
        predicted_languages(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .loc[docs.doc_id]
        .equals(predictions)
    )
