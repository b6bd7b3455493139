"""End-to-end tests for the corpus pipeline. The abusive texts are synthetic test data."""

from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, length, lit

import corpus_pipeline
from ratecraft.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from ratecraft.llm.packing import build_sequences
from ratecraft.llm.tokens import load, read_tokenizer
from ratecraft.session import materialise, create_local_df
from tests.llm.corpora import (
    documents,
    check_passthrough_and_collect,
    generate_text,
    collect_row_counts,
)

FOOTER = "a footer that many pages share"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    bodies = {i: generate_text(i, 60) for i in range(60)}
    edge_cases = [
        (None, "no id"),
        (100, None),
        (101, ""),
        (102, generate_text("long", 30_000)),
        (103, "twice"),
        (103, "twice"),
    ]
    clean = [
        *((i, f"{text}\n{FOOTER}") for i, text in bodies.items()),
        *edge_cases,
        (104, f"{bodies[7]} more"),
    ]
    abusive = [
        (200 + i, f"{generate_text(-i - 1, 60)} stupid worthless idiot\n{FOOTER}")
        for i in range(15)
    ]
    rows = [
        (doc_id, text, None, "odd" if doc_id and doc_id % 2 else None, None)
        for doc_id, text in clean + abusive
    ]
    docs = documents(spark, rows, "lang string, source string, n_chars long")
    labels = create_local_df(
        spark, [(1, 1, 0), (200, None, 1), (2, 1, None)], LABELS_SCHEMA
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], str(tmp_path))))
    non_toxic, line_deduped, doc_deduped, mixed = (
        check_passthrough_and_collect(result, docs) for result in results[1:5]
    )

    assert non_toxic == Counter(clean)
    # The footer is kept in the last document that passed the first stage, not in the last input document.
    assert line_deduped == Counter(
        (doc_id, bodies[doc_id] if doc_id in range(59) else text)
        for doc_id, text in clean
    )
    assert results[2].filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()
    assert doc_deduped == Counter(row for row in line_deduped if row[0] != 104)
    assert set(mixed) < set(doc_deduped) and max(mixed.values()) > 1
    assert collect_row_counts(results[5].filter("start = 0"), "doc_id") == Counter(
        (doc_id,) for doc_id, _ in mixed.elements()
    )


def test_final_stage_writes_token_ids_for_every_document(spark, tmp_path):
    texts, (name, stage) = {
        1: generate_text(1, 20),
        2: generate_text(2, 900),
        3: "",
    }, corpus_pipeline.STAGES[-1]
    stage(spark, documents(spark, texts.items()), str(tmp_path)).write.parquet(
        str(tmp_path / name)
    )
    pieces = spark.read.parquet(str(tmp_path / name))
    tokenizer = load(read_tokenizer(None))
    written_ids = {doc_id: [] for doc_id in texts}
    for piece in pieces.orderBy("start").collect():
        written_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert written_ids == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in texts.items()
    }
    assert sum(row.n_tokens for row in build_sequences(pieces).collect()) == sum(
        map(len, written_ids.values())
    )


def test_empty_input_writes_output_for_every_stage(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        create_local_df(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert result.count() == 0 and result.columns[-2:] == ["sequence_id", "offset"]
    assert {stage_dir.name for stage_dir in (tmp_path / "out").iterdir()} == {
        name for name, _ in corpus_pipeline.STAGES
    }


def test_dedup_keeps_one_intact_copy_and_drops_emptied_documents(spark, tmp_path):
    text = "\n".join(generate_text(i, 12) for i in range(20))
    rows = [
        *((i, text, "copies") for i in range(5)),
        (5, generate_text("other", 100_000), "bulk"),
    ]
    docs = documents(spark, rows, "source string")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = materialise(stage(spark, docs, str(tmp_path)))
    assert set(
        collect_row_counts(docs.filter("source = 'copies'"), "doc_id", "text")
    ) == {(4, text)}


def test_resumes_after_failure_and_recomputes_on_new_input(
    spark, tmp_path, monkeypatch
):
    def fake_stage(name, spark, docs, sf_dir):
        started_stages.append(name)
        if started_stages == ["first", "second"]:
            raise RuntimeError("stopped for the test")
        return docs.withColumn("text", concat_ws(" ", "text", lit(name)))

    def append_and_run(*texts):
        for text in texts:
            df = create_local_df(spark, [(1, text, None, None, None)], DOCUMENTS_SCHEMA)
            df.write.mode("append").parquet(str(tmp_path / "documents.parquet"))
        return sorted(
            row.text
            for row in corpus_pipeline.run(
                spark, str(tmp_path), str(tmp_path / "out")
            ).collect()
        )

    started_stages = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(fake_stage, name)) for name in ("first", "second")],
    )
    create_local_df(spark, [], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    with pytest.raises(RuntimeError):
        append_and_run("a")
    assert append_and_run() == ["a first second"] and started_stages == [
        "first",
        "second",
        "second",
    ]
    assert append_and_run("b") == ["a first second", "b first second"]
