"""Tests for prefix refinement and the source audit against pure-Python references. All texts are synthetic."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ratecraft.catalogue import get_equivalent_sql
from ratecraft.llm import divergence, frequent_terms
from ratecraft.llm.divergence import SCALE, audit_sources
from ratecraft.llm.frequent_terms import iter_frequent_prefixes, term_tallies
from ratecraft.llm.queries import source_divergence
from ratecraft.operators.joins import BROADCAST_SETTING
from ratecraft.session import configured, create_local_df
from tests.llm.corpora import (
    ascii_lower,
    documents,
    run_corpus_sql,
    generate_text,
    collect_row_counts,
)
from tests.support import assert_same_rows

GROUP_SCHEMA = "lang string, source string"
COLUMNS = ("lang", "source", "part", "item", "value", "rank")


def extract_terms(text):
    return re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", ascii_lower(text or ""))


def reference_audit(rows, min_documents, n_terms):
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(Counter)
    result = Counter()
    for _, text, lang, source in rows:
        doc_freqs[lang or ""].update(set(extract_terms(text)))
        term_counts[lang or "", source or ""].update(extract_terms(text))
    for lang, lang_doc_freqs in doc_freqs.items():
        vocabulary = [
            term for term, count in lang_doc_freqs.items() if count >= min_documents
        ]
        source_counts = {
            source: counts
            for (source_lang, source), counts in term_counts.items()
            if source_lang == lang
        }

        def compute_shares(counts):
            total = sum(counts[term] + 2 for term in vocabulary)
            return {
                term: 1 + SCALE * (counts[term] + 2) // total for term in vocabulary
            }

        def compute_divergences(p, q):
            return {
                term: (p[term] - q[term]) ** 2 // (p[term] + q[term])
                for term in vocabulary
            }

        lang_shares, source_shares = compute_shares(
            sum(source_counts.values(), Counter())
        ), {s: compute_shares(c) for s, c in source_counts.items()}
        for source, p in source_shares.items():
            pair_scores = {
                other: sum(compute_divergences(p, q).values())
                for other, q in source_shares.items()
                if other != source
            }
            term_scores = {
                t: score
                for t, score in compute_divergences(p, lang_shares).items()
                if source_counts[source][t] and p[t] > lang_shares[t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, n_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                result.update(
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                )
    return result


@pytest.fixture(scope="module")
def rows():
    """Documents with terms that are prefixes of each other, exactly fill a prefix width, or get truncated mid-character."""
    rng = random.Random(3)
    words = [
        "a",
        "abc",
        "abcd",
        "abcde",
        "abcdefgh",
        "abcdefghi",
        "ABCÉ",
        "abcé",
        "語語語",
        "\U0001d400",
        "￮",
        "x" * 70,
    ]
    words += generate_text("vocabulary", 60).split()
    random_rows = [
        (
            doc_id,
            rng.choice([" ", "-", "7", "_\n"]).join(
                rng.choices(words, k=rng.randint(0, 25))
            ),
            rng.choice(["en", "en", "fr", None, ""]),
            rng.choice(["crowd"] * 4 + ["a", "B", "é", "\U0001d400", "￮", None, ""]),
        )
        for doc_id in range(200)
    ]
    edge_cases = [
        (None, "abc abc", "en", "a"),
        (300, None, "en", "silent"),
        (301, "lone", "xx", "a"),
        (302, "", "xx", "b"),
    ]
    return [
        *random_rows,
        *edge_cases,
        (303, generate_text("long", 40_000), "fr", "a"),
        (304, "alone " * 50, "yy", "a"),
        *[random_rows[5]] * 100,
    ]


def test_each_level_counts_distinct_documents_and_extends_only_frequent_prefixes(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(frequent_terms, "_BYTES_PER_TALLY", 2_000)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        tallies = term_tallies(documents(spark, rows, GROUP_SCHEMA))
    levels = list(iter_frequent_prefixes(tallies, 9))
    assert len(levels) == 6
    for width, level in zip([4, 8, 16, 32, 64, 128], levels):
        doc_freqs = Counter(
            (lang or "", prefix)
            for _, text, lang, _ in rows
            for prefix in {term.encode()[:width] for term in extract_terms(text)}
            if width == 4 or len(prefix) >= width / 2
        )
        expected = Counter(
            (*key, count, len(key[1]) < width)
            for key, count in doc_freqs.items()
            if count >= 9
        )
        assert (
            collect_row_counts(level, "lang", "prefix", "n_documents", "complete")
            == expected
        )


def count_terms(texts):
    batch = pa.record_batch(
        {"lang": ["en"] * len(texts), "source": ["web"] * len(texts), "text": texts}
    )
    return [
        tally
        for output_batch in frequent_terms._tally_batches(iter([batch]))
        for tally in output_batch.to_pylist()
    ]


@pytest.mark.parametrize("window", [1, 7, 300])
def test_text_spanning_multiple_windows_is_counted_once(rows, monkeypatch, window):
    texts = ["", *(text for _, text, *_ in rows[:40]), "?", ""]
    expected = count_terms(texts)
    monkeypatch.setattr(frequent_terms, "_WINDOW_BYTES", window)
    assert count_terms(texts) == expected != []


def test_long_text_is_counted_in_bounded_memory():
    text = "so it is " * 6_000_000
    tracemalloc.start()
    tallies = count_terms([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [(tally["credits"], tally["n_uses"]) for tally in tallies] == [
        ([1], 6_000_000)
    ] * 3
    assert peak < len(text)


def test_audit_matches_reference_on_edge_cases(spark, rows):
    assert collect_row_counts(
        audit_sources(documents(spark, rows, GROUP_SCHEMA)), *COLUMNS
    ) == reference_audit(rows, 10, 10)


def test_audit_matches_reference_with_tiling_and_prefiltered_joins(
    spark, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(divergence, "_SOURCES_PER_BLOCK", 3)
    monkeypatch.setattr(divergence, "_TERMS_PER_SLAB", 16)
    with configured(spark, {BROADCAST_SETTING: "1500"}):
        actual = collect_row_counts(
            audit_sources(
                documents(spark, rows, GROUP_SCHEMA), min_documents=4, n_terms=3
            ),
            *COLUMNS,
        )
    assert actual == reference_audit(rows, 4, 3)


def test_saved_batch_tallies_reproduce_full_audit_without_text_column(
    spark, rows, tmp_path
):
    batches = {
        str(tmp_path / f"batch{n}"): batch
        for n, batch in enumerate([rows[::2], rows[1::2], []])
    }
    for path, batch in batches.items():
        frequent_terms.term_tallies(documents(spark, batch, GROUP_SCHEMA), path)
    docs = documents(spark, rows, GROUP_SCHEMA)
    actual = audit_sources(
        docs.select("lang", "source"),
        tallies=frequent_terms.read_tallies(spark, *batches),
    )
    assert_same_rows(actual, audit_sources(docs))


def test_shares_are_exact_when_product_exceeds_int64(spark):
    counts = [(3, 7), (9_223_372_037, 27_670_116_112), (10**15 - 1, 10**15)]
    shares = create_local_df(spark, counts, "uses long, total long").select(
        divergence._share("uses", "total")
    )
    assert [share for (share,) in shares.collect()] == [
        1 + SCALE * count // total for count, total in counts
    ]


def test_empty_input_returns_no_rows(spark):
    result = audit_sources(documents(spark, [], GROUP_SCHEMA))
    assert result.count() == 0 and result.columns == list(COLUMNS)


def test_query_matches_equivalent_sql(spark, medium):
    assert_same_rows(
        source_divergence(spark, medium),
        run_corpus_sql(get_equivalent_sql(source_divergence), medium),
    )
