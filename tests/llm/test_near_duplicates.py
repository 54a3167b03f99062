"""Tests comparing ProbMinHash and near-duplicate clustering with reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from crewlens.llm import probminhash, queries, verification
from crewlens.llm.components import connected_components
from crewlens.llm.near_duplicates import drop_near_duplicates, assign_duplicate_classes
from crewlens.llm.words import GOLDEN_GAMMA, mix64, word_hashes
from crewlens.operators.joins import Lookup
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import documents, prose, read_stored_rows, replace_words
from tests.sample_data import create_dataframe

# Texts whose single-word shingles have unequal weights.
WEIGHTED_TEXTS = ["a a a a b c d", "a b b c e", "a a a a b c d d", "e", "a b c d"]


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    union = x.keys() | y.keys()
    return sum(
        1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in union)
        for i in x.keys() & y.keys()
    )


def brute_force_clusters(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    words = [re.findall(r"\w+", text.lower()) for text in texts]
    shingles = [
        Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w))))
        for w in words
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        is_candidate = (
            2 * sum(shingles[a][key] for key in shingles[a].keys() & shingles[b])
            > shingles[a].total()
        )
        if labels[a] != labels[b] and (
            texts[a] == texts[b]
            or (
                is_candidate
                and reference_probability_jaccard(shingles[a], shingles[b]) > 0.8 - 1e-9
            )
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    doc_labels = [
        (doc_id, label) for (doc_id, _), label in zip(rows, labels, strict=True)
    ]
    min_ids = {
        label: doc_id
        for doc_id, label in sorted(x for x in doc_labels if x[0] is not None)[::-1]
    }
    return [
        (doc_id, min_ids.get(label), doc_id == min_ids.get(label))
        for doc_id, label in doc_labels
    ]


def test_word_hashes_are_independent_of_case_position_and_text_length():
    texts = ["Éa, bc", "", "—éA\nBC!", "中文", "bc " * 500_000 + "éa"]
    hashes, offsets = word_hashes(pa.array(texts))
    first, empty, second, han, long = (
        hashes[a:b].tolist() for a, b in pairwise(offsets)
    )
    assert first == second and not empty and len({*first, *han}) == 4
    assert long == [first[1]] * 500_000 + [first[0]]


def test_similarity_upper_bound_and_estimate_agree_with_reference():
    shingled = probminhash.shingle(pa.array(WEIGHTED_TEXTS), 1)
    signatures = probminhash.compute_signatures(shingled, 8192)
    bounds = probminhash.SimilarityBounds(shingled, 0)
    for a, b in combinations(range(len(WEIGHTED_TEXTS)), 2):
        exact = reference_probability_jaccard(
            Counter(WEIGHTED_TEXTS[a].split()), Counter(WEIGHTED_TEXTS[b].split())
        )
        assert probminhash.probability_jaccard(
            shingled[a], shingled[b]
        ) == pytest.approx(exact)
        assert bounds.against_block(a)[b] >= exact - 1e-12
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(exact, abs=0.02)


def test_early_stopping_does_not_change_signatures():
    shingled = probminhash.shingle(pa.array([*WEIGHTED_TEXTS, prose(1)]), 1)
    for text, signature in zip(
        shingled, probminhash.compute_signatures(shingled, 16), strict=True
    ):
        random_bits = mix64(
            text.hashes[:, None] + np.arange(1, 600, dtype=np.uint64) * GOLDEN_GAMMA
        )
        arrival_times = (
            np.cumsum(-np.log(((random_bits >> 24) + 0.5) / 2**40), 1)
            / text.weights[:, None]
        )
        registers = (random_bits & (2**24 - 1)) * 16 >> 24
        min_indices = [
            np.where(registers == k, arrival_times, np.inf).min(1).argmin()
            for k in range(16)
        ]
        assert signature.tolist() == text.hashes[min_indices].tolist()


def test_query_matches_brute_force_clusters(spark, corpus):
    expected = brute_force_clusters(
        read_stored_rows(corpus, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.near_duplicate_classes(spark, corpus), expected)


def test_tiling_loosely_connected_group_preserves_all_matches(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(verification, "MAX_BLOCK_BYTES", 12_000)
    monkeypatch.setattr(verification, "CROWD", 10)
    rng = random.Random(2)
    base = prose(1, 100)
    other = prose(2, 100)
    texts = [
        replace_words(base, rng.sample(range(0, 100, 9), rng.randint(1, 5)))
        for _ in range(110)
    ]
    chain = [replace_words(other, range(5, 5 + 7 * step, 7)) for step in range(12)]
    at_threshold = [" ".join(prose(3, 54).split()[:size]) for size in (54, 44, 35)]
    texts += [
        *chain,
        *at_threshold,
        *(f"{prose(seed, 60)} {base}" for seed in range(10, 20)),
    ]
    expected = brute_force_clusters(list(enumerate(texts)))
    assert [class_id for _, class_id, _ in expected[110:125]] == [110] * 12 + [
        122,
        122,
        124,
    ]
    assert_same_rows(assign_duplicate_classes(documents(spark, texts)), expected)


def test_prunes_texts_sharing_only_a_passage_before_pairwise_comparison(spark):
    texts = [f"{prose(0, 150)} {prose(seed, 50)}" for seed in range(1, 30)]
    texts += [replace_words(texts[3], [170]), prose(0, 150)]
    nodes_df = documents(spark, texts).selectExpr(
        "binary(string(doc_id)) AS node", "text"
    )
    members_df = nodes_df.selectExpr("node", "0L AS cell")
    candidates_df = verification._prune_unmatchable_texts(
        members_df, Lookup(spark.range(1).toDF("cell")), nodes_df, 5, 0.8
    )
    assert sorted(int(row.node) for row in candidates_df.collect()) == [3, 29, 30]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text, other = prose(1), prose(2)
    rows = [
        (5, text, "a"),
        (5, text, "a"),
        (5, replace_words(text, [9]), "b"),
        (None, text, "c"),
    ]
    rows += [
        (None, other, "d"),
        (None, other, "d"),
        (1, None, "e"),
        (2, "", "f"),
        (5, "?", "g"),
    ]
    docs_df = create_dataframe(
        spark, "doc_id long, text string, node string", rows
    ).repartition(3)
    retained_nodes = sorted(
        node for (node,) in collect_rows(drop_near_duplicates(docs_df).select("node"))
    )
    assert retained_nodes in (["a", "d", "e", "g"], ["b", "d", "e", "g"])


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [
        *pairwise(range(40)),
        *((100, leaf) for leaf in range(101, 150)),
        (200, 200),
    ]
    labels = dict(
        collect_rows(
            connected_components(create_dataframe(spark, "a long, b long", edges))
        )
    )
    assert len(labels) == 91
    assert len({(node // 100, label) for node, label in labels.items()}) == 3
    assert len(set(labels.values())) == 3
