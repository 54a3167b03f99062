"""Tests for ordered sequence packing: optimal split points and lossless round trips."""

import zlib
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crewlens.llm import queries
from crewlens.llm.corpus import read_corpus_table
from crewlens.llm.packing import (
    SEQUENCES_PER_RANGE,
    CutPenalties,
    find_optimal_cuts,
    pack_in_order,
)
from crewlens.llm.tokenizer import resolve_tokenizer_path
from tests.helpers import assert_same_rows, collect_rows, session_settings
from tests.llm.corpora import documents, prose, read_stored_rows


@pytest.fixture(scope="module")
def word_bpe() -> str:
    return resolve_tokenizer_path(queries.WORD_BPE)


def encoded_documents(
    corpus_dir: str, tokenizer_path: str
) -> list[tuple[int | None, bytes]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        (doc_id, np.array([*tokenizer.encode(text or "").ids, 1], "<u4").tobytes())
        for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 7), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]

    def cost(cuts) -> float:
        gaps = [end - start for start, end in pairwise(cuts)]
        total = sum(7 - gap for gap in gaps) + sum(
            penalties[positions.index(cut)] for cut in cuts
        )
        return total if max(gaps) <= 7 else np.inf

    candidates = positions[1:-1]
    subsets = (
        subset
        for size in range(len(steps))
        for subset in combinations(candidates, size)
    )
    cuts = find_optimal_cuts(positions, penalties, 7)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert cost(cuts) == min(cost([0, *subset, positions[-1]]) for subset in subsets)


@pytest.mark.parametrize(("window", "horizon"), [(2048, 2_000_000), (37, 1)])
def test_sequences_contain_all_documents_in_order(
    spark, corpus, word_bpe, like_a_cluster, window, horizon
):
    docs = read_corpus_table(spark, corpus, "documents")
    packed = pack_in_order(
        docs, word_bpe, 1, window, range_bytes=50_000, horizon=horizon
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        segments = sorted(
            packed.collect(), key=lambda row: (row.sequence_id, row.offset)
        )
    for _, group in groupby(segments, lambda row: row.sequence_id):
        sequence = list(group)
        *offsets, size = accumulate((segment.length for segment in sequence), initial=0)
        assert [segment.offset for segment in sequence] == offsets
        assert sequence[0].sequence_tokens == size <= window

    restored: list[tuple[int | None, bytes]] = []
    for segment in segments:
        doc_id, ids = restored.pop() if segment.start else (segment.doc_id, b"")
        assert (segment.doc_id, segment.start) == (doc_id, len(ids) / 4)
        assert segment.length == len(segment.ids) / 4
        restored.append((doc_id, ids + segment.ids))
    assert Counter(restored) == Counter(encoded_documents(corpus, word_bpe))
    sort_keys = [(doc_id is not None, doc_id or 0) for doc_id, _ in restored]
    assert sort_keys == sorted(sort_keys)


def test_packed_sequences_have_valid_checksums_and_low_padding(
    spark, data_dir, word_bpe
):
    encoded = dict(encoded_documents(data_dir, word_bpe))
    segments = queries.packed_sequences(spark, data_dir).collect()
    for segment in segments:
        ids = encoded[segment.doc_id]
        assert segment.doc_tokens == len(ids) // 4
        assert segment.ids_crc32 == zlib.crc32(
            ids[4 * segment.start :][: 4 * segment.length]
        )
    capacity = 2048 * len({segment.sequence_id for segment in segments})
    assert sum(segment.length for segment in segments) > 0.98 * capacity


@pytest.mark.parametrize(
    ("between_sentences", "expected"),
    [
        (1, [(0, 0, 5, 0), (1, 0, 3, 0), (1, 3, 4, 1), (2, 0, 4, 1)]),
        (9, [(0, 0, 5, 0), (1, 0, 7, 1), (2, 0, 4, 2)]),
    ],
)
def test_splits_at_sentence_boundary_only_when_cost_is_lower(
    spark, word_bpe, between_sentences, expected
):
    docs = documents(spark, ["a b c d", "a b. c d.", "a b c"])
    packed = pack_in_order(docs, word_bpe, 1, 8, CutPenalties(between_sentences))
    assert (
        sorted(collect_rows(packed.select("doc_id", "start", "length", "sequence_id")))
        == expected
    )


def test_packing_is_independent_of_input_partitioning(spark, word_bpe):
    inputs = [
        documents(spark, map(prose, range(60)), partitions) for partitions in (1, 7)
    ]
    assert_same_rows(
        *(pack_in_order(docs, word_bpe, 1, range_bytes=9000) for docs in inputs)
    )


def test_heavily_duplicated_row_is_spread_across_tasks(spark, word_bpe, like_a_cluster):
    docs = spark.range(0, 4000, 1, 8).selectExpr("7L AS doc_id", "'same text' AS text")
    ids = collect_rows(
        pack_in_order(docs, word_bpe, 1, range_bytes=50_000).select("sequence_id")
    )
    rows_per_task = Counter(
        sequence_id // SEQUENCES_PER_RANGE for (sequence_id,) in ids
    )
    assert len(ids) == 4000 and max(rows_per_task.values()) <= 1000
