"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecraft.catalogue import get_equivalent_sql
from ratecraft.llm import verification
from ratecraft.llm.minhash import SimilarityConfig
from ratecraft.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    table_keys,
    tensor_shape,
)
from ratecraft.llm.queries import near_duplicates
from ratecraft.llm.verification import find_all_links, spanning_links
from ratecraft.llm.words import shingle_sets
from ratecraft.session import create_local_df
from tests.llm.corpora import (
    documents,
    run_corpus_sql,
    check_passthrough_and_collect,
    generate_text,
    get_shingles,
    collect_row_counts,
)
from tests.support import assert_same_rows


def brute_force_clusters(rows, shingle_size):
    sets = [get_shingles(text, shingle_size) for _, text in rows]
    labels = np.array([doc_id for doc_id, _ in rows])
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            labels[np.isin(labels, labels[[i, j]])] = labels[[i, j]].min()
    return Counter(
        (doc_id, len(shingles), label, doc_id == label)
        for (doc_id, _), shingles, label in zip(rows, sets, labels)
    )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aAbÉé \t\n\x00\xa0😀", "longer-than-8", "x" * 8])
        ).map("".join),
        max_size=6,
    )
)
def test_hashing_shingles_preserves_set_and_intersection_sizes(texts):
    sets = shingle_sets(pa.array(["skipped", *texts])[1:], 3)
    hashed_shingles = [
        set(sets.hashes[start:end]) for start, end in zip(sets.bounds, sets.bounds[1:])
    ]
    word_shingles = [get_shingles(text, 3) for text in texts]
    assert sets.sizes.tolist() == list(map(len, word_shingles))
    assert [len(a & b) for a, b in combinations(hashed_shingles, 2)] == [
        len(a & b) for a, b in combinations(word_shingles, 2)
    ]


def test_tensoring_builds_cross_product_of_left_and_right_half_keys(spark):
    assert tensor_shape(0.8, 1e-5) == (4, 24) and tensor_shape(1.0, 1e-5) == (4, 1)
    nodes = create_local_df(
        spark,
        [(1, [2, 4, -6, 1, -3]), (2, [2, -3]), (3, [2, 4])],
        "node long, keys array<long>",
    )
    buckets = table_keys(nodes).collect()
    assert (
        Counter(row.node for row in buckets) == {1: 6, 2: 1}
        and len({row.bucket for row in buckets}) == 6
    )


def test_tile_of_near_duplicates_yields_spanning_tree_instead_of_all_pairs():
    texts = pa.array(
        [apply_random_edits(generate_text("base", 300), 1, seed) for seed in range(200)]
    )
    assert len(spanning_links(texts, np.arange(200), 5, (4, 5))) == 199


def test_clusters_match_brute_force_for_large_groups_chains_and_threshold_pairs(
    spark, as_if_large
):
    base = generate_text("base", 150)
    template = generate_text("template", 100)
    chain_words = generate_text("chain", 400).split()
    threshold_words = generate_text("exact", 104).split()
    texts = [
        *(apply_random_edits(base, 1 + seed % 5, seed) for seed in range(150)),
        *(f"{template} {generate_text(seed // 2, 40)} {seed}" for seed in range(80)),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 250, 10)),
        *(
            " ".join(part)
            for part in (threshold_words, threshold_words[:84], threshold_words[21:])
        ),
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    result = find_near_duplicates(documents(spark, rows), block_shingles=1200)
    assert collect_row_counts(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(rows, 5)


def test_non_core_members_of_large_group_are_linked_across_blocks(spark):
    template = generate_text("template", 100)
    texts = [
        (node, f"{template} {generate_text(node % 50, 40)} {node}")
        for node in range(70)
    ]
    members = [(49, node, node, node == 49, 137) for node in range(70)]
    members = create_local_df(
        spark,
        members,
        "home long, node long, component long, core boolean, n_shingles long",
    )
    links = find_all_links(
        members,
        create_local_df(spark, texts, "node long, text string"),
        SimilarityConfig(),
        600,
    )
    assert {tuple(sorted(link)) for link in links.collect()} == {
        (node, node + 50) for node in range(20)
    }


def test_large_group_just_below_threshold_scales_linearly_without_missing_links(
    spark, monkeypatch
):
    # A text with a 15-word unique suffix has Jaccard similarity 0.76 to the others, and 0.83 to one with a 5-word suffix.
    n, template = 150, generate_text("template", 100)
    overrides_by_group = {0: {}, 1000: {1000: 5}, 2000: {2007: 5}}
    suffix_lengths = {
        node: overrides.get(node, 15)
        for group_id, overrides in overrides_by_group.items()
        for node in range(group_id, group_id + n)
    }
    texts = [
        (node, f"{template} {generate_text(node, count)}")
        for node, count in suffix_lengths.items()
    ]
    members = [
        (node - node % 1000, node, node, node in overrides_by_group, 96 + count)
        for node, count in suffix_lengths.items()
    ]
    members = create_local_df(
        spark,
        members,
        "home long, node long, component long, core boolean, n_shingles long",
    )
    n_compared = spark.sparkContext.accumulator(0)

    def spanning_links_spy(tile, *args):
        n_compared.add(len(tile))
        return spanning_links(tile, *args)

    monkeypatch.setattr(verification, "spanning_links", spanning_links_spy)
    labels = np.arange(3000)
    for link in find_all_links(
        members,
        create_local_df(spark, texts, "node long, text string"),
        SimilarityConfig(),
        600,
    ).collect():
        labels[np.isin(labels, labels[list(link)])] = labels[list(link)].min()
    assert labels[list(suffix_lengths)].tolist() == [
        *range(n),
        *[1000] * n,
        *[2000] * n,
    ]
    assert len(texts) <= n_compared.value + len(overrides_by_group) < 3 * len(texts)


def test_large_group_with_shared_passages_scales_linearly_without_missing_links(
    spark, monkeypatch
):
    def generate_group(group_id, n):
        """Generate texts from shared passages, so few shingles are unique to one text. Some texts get a near-duplicate."""
        rng = random.Random(group_id)
        originals = [
            " ".join(
                generate_text((group_id, passage), 26)
                for passage in rng.sample(range(n), 4)
            )
            for _ in range(n)
        ]
        truncated_copies = [
            " ".join(text.split()[20 + i % 2 :])
            for i, text in enumerate(originals[: n // 5])
        ]
        return list(enumerate(originals + truncated_copies, start=group_id))

    groups = {0: generate_group(0, 150), 1000: generate_group(1000, 300)}
    rows = [row for group_rows in groups.values() for row in group_rows]
    members = [
        (node - node % 1000, node, node, node in groups, len(get_shingles(text, 5)))
        for node, text in rows
    ]
    members = create_local_df(
        spark,
        members,
        "home long, node long, component long, core boolean, n_shingles long",
    )
    bytes_compared = {
        group_id: spark.sparkContext.accumulator(0) for group_id in groups
    }

    def spanning_links_spy(tile, components, *args):
        bytes_compared[components[0] // 1000 * 1000].add(tile.nbytes)
        return spanning_links(tile, components, *args)

    monkeypatch.setattr(verification, "spanning_links", spanning_links_spy)
    labels = np.arange(2000)
    for link in find_all_links(
        members,
        create_local_df(spark, rows, "node long, text string"),
        SimilarityConfig(),
        600,
    ).collect():
        labels[np.isin(labels, labels[list(link)])] = labels[list(link)].min()
    expected = {node: label for node, _, label, _ in brute_force_clusters(rows, 5)}
    assert {node: labels[node] for node in expected} == expected and len(
        set(expected.values())
    ) == len(rows) - 45
    assert all(
        bytes_compared[group_id].value
        < 3 * sum(len(text.encode()) for _, text in group_rows)
        for group_id, group_rows in groups.items()
    )


def test_keeps_one_row_per_cluster_on_edge_cases(spark):
    text = generate_text("text", 200)
    long_text = generate_text("long", 200_000)
    expected = [(1, None), (2, ""), (3, " \n"), (4, "Two words"), (6, "two words more")]
    expected += [(7, text), (None, "nameless"), (9, long_text)]
    duplicates = [
        (5, "two\tWORDS "),
        (7, text),
        (None, text + " x"),
        (8, text.upper().replace("É", "é").replace("Ü", "ü")),
    ]
    docs = documents(
        spark,
        [
            *duplicates,
            *expected,
            (10, "x " + long_text),
            (2, ""),
            (11, "tied"),
            (11, "Tied"),
        ],
    )
    actual = check_passthrough_and_collect(drop_near_duplicates(docs), docs)
    assert actual in (
        Counter([*expected, (11, "tied")]),
        Counter([*expected, (11, "Tied")]),
    )


def test_query_matches_equivalent_sql(spark, medium):
    assert_same_rows(
        near_duplicates(spark, medium),
        run_corpus_sql(get_equivalent_sql(near_duplicates), medium),
    )


def test_query_matches_brute_force_with_four_word_shingles(spark, small):
    rows = list(
        pd.read_parquet(f"{small}/documents.parquet")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    actual = collect_row_counts(
        near_duplicates(spark, small), "doc_id", "n_shingles", "component_id", "kept"
    )
    assert actual == brute_force_clusters(rows, 4)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert not check_passthrough_and_collect(drop_near_duplicates(docs), docs)
