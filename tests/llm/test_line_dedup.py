"""Tests for line-level deduplication across documents."""

import random
import re
from collections import Counter, defaultdict

from ratecraft.catalogue import get_equivalent_sql
from ratecraft.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from ratecraft.llm.queries import shared_lines
from tests.llm.corpora import (
    ascii_lower,
    documents,
    run_corpus_sql,
    check_passthrough_and_collect,
    generate_text,
)
from tests.support import assert_same_rows

FOOTER = "exactly twenty chars"


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((-1 if doc_id is None else doc_id, text))
    keep_id_by_line = {
        line: max(docs)[0]
        for line, docs in docs_by_line.items()
        if len(line) >= 20 and len(docs) >= 3
    }
    for doc_id, text in rows:
        yield doc_id, text and "\n".join(
            line
            for line in text.split("\n")
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        )


def test_bitmaps_are_run_length_encoded_and_highest_id_keeps_all_occurrences(spark):
    rows = [
        (1, f"a\n{FOOTER}\n \t{FOOTER.upper()}\r\nb\nc\n{FOOTER}\nd"),
        (2, FOOTER),
        (3, f"{FOOTER}\n{FOOTER}"),
    ]
    bitmaps = build_keep_bitmaps(documents(spark, rows))
    assert {row.doc_id: row[2:] for row in bitmaps.collect()} == {
        1: (3, [1, 2, 2, 1]),
        2: (1, [0, 1]),
    }
    plan = bitmaps._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_dedup_matches_reference_on_edge_cases_and_skewed_lines(spark, as_if_large):
    rng = random.Random(5)
    lines = [generate_text(seed, 6) for seed in range(400)]
    edge_cases = [
        "É" * 20,
        "é" * 20,
        "😀" * 19,
        "",
        f"Ü {FOOTER}",
        f"Ü {FOOTER.upper()}",
    ]
    rows = [
        (10 + n, "\n".join([FOOTER, *rng.choices(lines, k=3), rng.choice(edge_cases)]))
        for n in range(300)
    ]
    infrequent_line = "a line of two documents only"
    long_text = "\n".join(FOOTER if i % 2 else str(i) for i in range(100_000))
    rows += [(1, None), (2, ""), (None, FOOTER), (None, f"x\n{FOOTER}\n")]
    rows += [
        (3, infrequent_line),
        (3, infrequent_line),
        (4, infrequent_line),
        (5, long_text),
    ]
    docs = documents(spark, rows)
    assert check_passthrough_and_collect(drop_duplicate_lines(docs), docs) == Counter(
        reference_line_dedup(rows)
    )


def test_only_one_document_keeps_shared_line_when_ids_tie(spark):
    docs = documents(spark, [(7, f"{letter}\n{FOOTER}") for letter in "abc"])
    assert (
        sum(
            FOOTER in text
            for _, text in check_passthrough_and_collect(
                drop_duplicate_lines(docs), docs
            )
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert not check_passthrough_and_collect(drop_duplicate_lines(docs), docs)


def test_query_matches_equivalent_sql(spark, medium):
    assert_same_rows(
        shared_lines(spark, medium),
        run_corpus_sql(get_equivalent_sql(shared_lines), medium),
    )
