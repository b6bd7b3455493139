"""Tests for tokenisation, cutting-stock planning and sequence packing."""

import json
import os
import zlib
from collections import Counter
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecraft.llm.cutting_stock import solve_unbounded_knapsack, plan_patterns
from ratecraft.llm.packing import (
    assign_sequences,
    build_sequences,
    split_into_pieces,
    pack_documents,
)
from ratecraft.llm.queries import packed_pieces
from ratecraft.llm.tokens import WordEncoder, load, read_tokenizer, splits_at_words
from ratecraft.session import materialise, create_local_df
from tests.llm.corpora import documents, generate_text

EDGE_CASE_STRINGS = [
    *" \n\t\r.,'!aZ7é×÷ß\xa0\x85\x1c\x00漢😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "\N{EM SPACE}",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


@cache
def tokenizer():
    return load(read_tokenizer())


@cache
def forgetful_encoder():
    return WordEncoder(tokenizer(), max_ids=2000)


def encode_token_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def assert_gapless(pieces, capacity):
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ends - ordered.length == ordered.offset).all() and ends.max() <= capacity
    assert set(pieces.sequence_id) == set(range(pieces.sequence_id.max() + 1))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, max_size=5))
def test_word_encoder_matches_tokenizer_ids(texts):
    batches = forgetful_encoder()(pa.array(texts, pa.string()))
    actual = [
        text_ids.tolist()
        for _, ids, sizes in batches
        for text_ids in np.split(ids, np.cumsum(sizes)[:-1])
    ]
    assert actual == [encode_token_ids(text)[:-1] for text in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    lowercase_config = json.dumps(
        json.loads(read_tokenizer()) | {"normalizer": {"type": "Lowercase"}}
    )
    assert splits_at_words(read_tokenizer()) and not any(
        map(splits_at_words, [read_tokenizer(path), lowercase_config])
    )
    ids = np.frombuffer(
        split_into_pieces(documents(spark, [(1, "Two  Words.")]), path, end_id=9)
        .first()
        .ids,
        "<u4",
    )
    assert ids.tolist() == [
        *load(read_tokenizer(path)).encode("Two  Words.", add_special_tokens=False).ids,
        9,
    ]


def test_knapsack_matches_brute_force():
    lengths = np.array([3, 5, 7, 8])
    prices = np.array([0.14, 0.27, -0.1, 0.42])
    values, patterns = solve_unbounded_knapsack(lengths, prices, 20)
    candidates = np.array(list(product(range(7), repeat=4)))
    assert values == pytest.approx(
        [
            (candidates[candidates @ lengths <= capacity] @ prices).max()
            for capacity in range(21)
        ]
    )
    assert (
        patterns @ prices == pytest.approx(values)
        and (patterns @ lengths <= np.arange(21)).all()
    )


def test_column_generation_solves_first_fit_decreasing_worst_case():
    # Greedy packing needs 11 sequences for every 9 in the optimal plan.
    plan = plan_patterns(
        np.array([23, 26, 27, 51]), np.array([12, 6, 6, 6]) * 10**9, 100
    )
    assert (
        plan.uses.sum() == pytest.approx(9 * 10**9, abs=3)
        and plan.lower_bound <= plan.uses.sum()
    )


@pytest.mark.parametrize("most", [2, 1000, 10**8])
def test_plan_meets_demand_and_is_near_lower_bound(most):
    lengths = np.arange(50, 130)
    demand = np.random.default_rng(most).integers(1, most + 1, len(lengths))
    plan = plan_patterns(lengths, demand, 256)
    assert (plan.uses @ plan.patterns == demand).all() and (
        plan.patterns @ lengths <= 256
    ).all()
    assert plan.uses.min() > 0
    assert (
        demand @ lengths / 256
        <= plan.lower_bound
        <= plan.uses.sum()
        <= plan.lower_bound * 1.001 + 4
    )


@pytest.mark.parametrize("n_pieces", [10**4, 10**6])
def test_lognormal_lengths_pack_near_lower_bound(n_pieces):
    token_counts = (
        np.random.default_rng(n_pieces).lognormal(5.8, 0.8, n_pieces).astype(int)
    )
    lengths, demand = np.unique(token_counts % 1024 + 1, return_counts=True)
    plan = plan_patterns(lengths, demand, 1024)
    assert (plan.uses @ plan.patterns == demand).all() and (
        plan.patterns @ lengths <= 1024
    ).all()
    assert plan.lower_bound <= plan.uses.sum() <= plan.lower_bound + 4


def test_column_generation_converges_without_short_pieces():
    lengths = np.arange(100, 250)
    plan = plan_patterns(
        lengths, np.random.default_rng(1).integers(3000, 4000, len(lengths)), 512
    )
    assert plan.lower_bound <= plan.uses.sum() <= plan.lower_bound + 10


def test_packing_round_trips_edge_case_rows(spark, as_if_large):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, generate_text("long", 20_000)),
        (5, " a" * 63),
        (6, " a" * 64),
    ]
    rows += [(3, "a crowd of repeats")] * 100 + [
        (10 + i, generate_text(i, i)) for i in range(40)
    ]
    packed_df = materialise(pack_documents(documents(spark, rows), capacity=64))
    assert_gapless(packed_df.drop("ids").toPandas(), 64)
    unpacked = Counter()
    for sequence in build_sequences(packed_df, 64, pad_id=70_000).collect():
        *pieces, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert padding.tolist() == [70_000] * (64 - sequence.n_tokens)
        unpacked.update(zip(sequence.doc_ids, map(tuple, pieces)))
    encoded = [(doc_id, encode_token_ids(text)) for doc_id, text in rows]
    expected = [
        (doc_id, tuple(ids[start : start + 64]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert unpacked == Counter(expected)


def test_handles_empty_table_and_rejects_oversized_piece(spark):
    assert build_sequences(pack_documents(documents(spark, []))).count() == 0
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        assign_sequences(create_local_df(spark, [(9,)], "length long"), 8)


def test_query_packs_each_token_once_with_low_padding(spark, small):
    pieces = packed_pieces(spark, small).toPandas()
    assert_gapless(pieces, 1024)
    assert pieces.length.sum() / (1024 * pieces.sequence_id.nunique()) > 0.99
    expected = set()
    for doc in pd.read_parquet(f"{small}/documents.parquet").itertuples():
        ids = np.array(encode_token_ids(doc.text), "<u4")
        chunks = {
            start: ids[start : start + 1024] for start in range(0, len(ids), 1024)
        }
        expected |= {
            (doc.doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        }
    assert sorted(pieces.iloc[:, :5].itertuples(index=False, name=None)) == sorted(
        expected
    )


def test_repacking_replaces_assignments_and_logs_lower_bound(spark, caplog):
    pieces = create_local_df(
        spark,
        [(n, 7, 7) for n in (6, 6, 4, 3)],
        "length long, offset long, sequence_id long",
    )
    with caplog.at_level("INFO", "ratecraft"):
        packed_df = assign_sequences(pieces, capacity=10)
    assert (
        packed_df.columns == ["length", "sequence_id", "offset"]
        and packed_df.agg({"sequence_id": "max"}).first()[0] == 1
    )
    assert "2 sequences; no plan has fewer than 2" in caplog.text
