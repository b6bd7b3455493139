"""Tests for passage-level deduplication."""

import re
from collections import Counter

import pandas as pd

from ratecraft.llm.queries import repeated_passages
from ratecraft.llm.substring_dedup import (
    PassageConfig,
    drop_duplicate_passages,
    passage_report,
)
from tests.llm.corpora import (
    documents,
    check_passthrough_and_collect,
    generate_text,
    words_of,
)


def find_repeated_word_positions(texts, ngram_size):
    """For each text, yield the word positions covered by a previously seen n-gram of ``ngram_size`` words."""
    seen = set()
    for words in map(words_of, texts):
        covered = set()
        for start in range(len(words) - ngram_size + 1):
            ngram = " ".join(words[start : start + ngram_size])
            if ngram in seen:
                covered.update(range(start, start + ngram_size))
            seen.add(ngram)
        yield covered


def test_removes_later_duplicates_and_reports_original_offsets(spark):
    line = generate_text("line", 50)
    multiline = "\n".join(generate_text(i, 10) for i in range(6))
    reformatted = line.replace(" ", " \t").replace("g", "G")
    rows = [
        (2, f"😀 é\n{reformatted}\nend"),
        (1, f"{line}\nshort line\n{multiline}"),
        (3, f"short line\nz\n{multiline}"),
    ]
    report = {
        row.doc_id: row
        for row in passage_report(
            documents(spark, rows), PassageConfig(inside_units=False)
        ).collect()
    }
    assert [report[doc_id].text for doc_id in (1, 2, 3)] == [
        rows[1][1],
        "😀 é\nend",
        "short line\nz\n",
    ]
    assert report[2][1:4] == (
        1,
        len(reformatted) + 1,
        [(4, 5 + len(reformatted))],
    ) and report[1][1:4] == (0, 0, [])


def test_paragraph_mode_compares_whole_paragraphs(spark):
    rows = [(1, "a b\nc d\n\ne f"), (2, "x y\n \nA b c\nd\n\nc d")]
    docs = documents(spark, rows)
    deduped = check_passthrough_and_collect(
        drop_duplicate_passages(
            docs, PassageConfig("paragraph", 2, inside_units=False)
        ),
        docs,
    )
    assert deduped == Counter([rows[0], (2, "x y\n \nc d")])


def test_detects_all_fifty_word_duplicates_within_lines(spark, as_if_large):
    def add_context(seed, passage):
        return f"{generate_text((seed, 'before'), 1 + seed % 23)} {passage} {generate_text((seed, 'after'), 9)}"

    originals = [add_context(seed, generate_text(seed, 50)) for seed in range(150)]
    duplicates = [
        add_context(1000 + seed, generate_text(min(seed, 149), 50))
        for seed in range(600)
    ]
    too_short = [
        add_context(2000 + seed, generate_text("phrase", 39)) for seed in range(50)
    ]
    report = passage_report(
        documents(spark, enumerate(originals + duplicates + too_short))
    ).toPandas()
    assert sorted(report.doc_id[report.n_spans > 0]) == list(range(150, 750))


def test_handles_edge_case_rows(spark):
    line = generate_text("line", 60)
    repeated_line = generate_text("own", 60)
    tied_line = generate_text("tied", 60)
    long_text = generate_text("long", 150_000)
    unchanged_rows = [(1, None), (2, ""), (3, line), (3, line), (5, long_text)]
    rows = [
        (None, line),
        (4, f"{repeated_line}\n{repeated_line}"),
        (6, f"{long_text}\nnew"),
        (7, f"a\n{tied_line}"),
        (7, f"b\n{tied_line}"),
    ]
    docs = documents(spark, unchanged_rows + rows)
    expected = [*unchanged_rows, (None, ""), (4, f"{repeated_line}\n"), (6, "new")]
    valid_results = [
        Counter([*expected, (7, f"{winner}\n{tied_line}"), (7, f"{loser}\n")])
        for winner, loser in ("ab", "ba")
    ]
    assert (
        check_passthrough_and_collect(drop_duplicate_passages(docs.coalesce(1)), docs)
        in valid_results
    )


def test_handles_empty_table(spark):
    assert passage_report(documents(spark, [])).count() == 0


def test_query_removes_long_duplicates_and_preserves_unique_text(spark, medium):
    docs = pd.read_parquet(f"{medium}/documents.parquet").sort_values("doc_id")
    report = repeated_passages(spark, medium).orderBy("doc_id").collect()
    assert len(report) == len(docs) and any(row.n_spans for row in report)
    bounds = find_repeated_word_positions(docs.text, 40), find_repeated_word_positions(
        docs.text, 50
    )
    for text, row, allowed, required in zip(docs.text, report, *bounds):
        removed_chars = {
            pos for start, end in row.removed_spans for pos in range(start, end)
        }
        removed_words = {
            pos
            for pos, word in enumerate(re.finditer(r"(?a)\S+", text))
            if word.start() in removed_chars
        }
        assert removed_words <= allowed and len(required - removed_words) <= 0.2 * len(
            required
        )
        assert row.text == "".join(
            char for pos, char in enumerate(text) if pos not in removed_chars
        )
