"""Tests comparing cached encoding, token counts and token matrices with full-text tokenization."""

import json
import random
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crewlens.llm import queries
from crewlens.llm import tokenizer as tokenizing
from crewlens.llm.id_cache import IdCache, IdLists
from crewlens.llm.token_counts import LengthTable, count_tokens, build_length_table
from crewlens.llm.token_matrices import Shard, best_fit_decreasing, write_token_matrices
from crewlens.llm.tokenizer import Encoder, resolve_tokenizer_path
from tests.helpers import assert_same_rows, explain_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, read_stored_rows

FRAGMENTS = [
    *set("".join(EDGE_CASE_TEXTS)),
    "<|endoftext|>",
    "'s",
    "'ll",
    "word",
    "  ",
    ". ",
    "à",
]
FRAGMENTS += [*tokenizing.PUNCTUATION, "\nword", "\nà", "\n×"]
TEXTS = (
    st.lists(st.sampled_from(sorted(FRAGMENTS)), max_size=25).map("".join) | st.text()
)


@pytest.fixture(scope="module", params=[queries.WORD_BPE, queries.BYTE_BPE])
def encoder(request) -> Encoder:
    return Encoder(resolve_tokenizer_path(request.param))


@pytest.fixture(scope="module")
def byte_bpe() -> str:
    return resolve_tokenizer_path(queries.BYTE_BPE)


def assert_encodes_like_whole_texts(encoder: Encoder, texts: list[str]) -> None:
    encoded = encoder.encode(pa.array(texts), end_id=1)
    actual = [
        encoded.ids[start:end].tolist() for start, end in pairwise(encoded.bounds)
    ]
    reference = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert actual == [[*encoding.ids, 1] for encoding in reference]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_pretoken_splitting_preserves_token_ids(encoder, texts):
    assert encoder.respects_cuts
    assert_encodes_like_whole_texts(encoder, texts)


def test_alphabetic_word_encoding_matches_tokenizer(encoder):
    letters = [*filter(str.isalpha, map(chr, range(tokenizing.ALPHABETS_END)))]
    rng = random.Random(1)
    words = [*letters, *("".join(rng.choices(letters, k=3)) for _ in range(5000))]
    assert encoder._plain_words[0].fullmatch(" Größe")
    assert_encodes_like_whole_texts(encoder, [" ".join(words), "\n".join(words)])


def test_letter_symbol_and_whitespace_combinations_match_tokenizer(encoder):
    texts = ["".join(chars) for chars in product("sé'-<1 \n\u00a0\u0301", repeat=4)]
    assert_encodes_like_whole_texts(encoder, texts)


def test_cache_returns_stored_entries_and_skips_oversized_ones():
    cacheable = {"": [], "a": [70_000], "a\x00": [2, 3], "b" * 31: [4] * 16}
    oversized = {"b" * 32: [5], "c": [6] * 17}
    id_lists = [*cacheable.values(), *oversized.values()]
    cache = IdCache(9973, 70_000)
    pretokens = pa.array([*cacheable, *oversized])
    assert not cache.get(pretokens)[0].any()
    cache.put(
        pretokens, IdLists(np.array(sum(id_lists, [])), np.array([*map(len, id_lists)]))
    )
    is_hit, cached = cache.get(pretokens)
    assert is_hit.tolist() == [True] * 4 + [False] * 2
    assert cached.ids.tolist() == sum(cacheable.values(), [])
    assert cached.lengths.tolist() == [0, 1, 2, 16]


def test_full_cache_stays_bounded_and_correct(byte_bpe, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_PRETOKENS", 40)
    encoder = Encoder(byte_bpe)
    for seed in range(4):
        assert_encodes_like_whole_texts(encoder, [prose(seed)])
        assert 0 < len(encoder._cache) <= 40


def test_split_sensitive_tokenizer_falls_back_to_full_text(byte_bpe, tmp_path):
    config = json.loads(Path(byte_bpe).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    encoder = Encoder(str(tmp_path / "prefixing.json"))
    assert not encoder.respects_cuts
    assert_encodes_like_whole_texts(encoder, [*EDGE_CASE_TEXTS, "", prose(1)])


def test_token_counts_match_tokenizer(spark, corpus, byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    expected = []
    for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text"):
        count = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), count, count > 1024))
    assert_same_rows(queries.token_counts(spark, corpus), expected)


def test_length_table_requires_exact_key_match(byte_bpe):
    table = LengthTable.of(pa.array(["x" * 15]), Encoder(byte_bpe))
    hit, *misses = table.get(
        pa.array(["x" * 15, "x" * 16, "x" * 271, "x" * 14, "x" * 14 + "\0"])
    )
    assert hit > 0 and misses == [-1] * 4


def test_length_table_merges_partitions_and_counting_avoids_shuffle(spark, byte_bpe):
    texts = [f"first{i}" + " often" * 3 + f" rare{i}" for i in range(40)]
    table = build_length_table(
        documents(spark, texts, partitions=11), byte_bpe, entries=2
    )
    assert table.get(pa.array([" often"])).tolist() == [1]
    assert (table.lengths >= 0).sum() <= 2

    docs = spark.range(2).selectExpr("id AS doc_id", "'Hello often' AS text")
    counts = count_tokens(docs, byte_bpe, table)
    assert "Exchange" not in explain_plan(counts)
    assert_same_rows(counts, [(0, 11, 2), (1, 11, 2)])


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 13), max_size=40))
def test_best_fit_decreasing_matches_linear_search(lengths):
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        if not (candidates := [space for space in free_space if space >= length]):
            free_space.append(13)
        free_space[free_space.index(min(candidates, default=13))] -= length
    rows, offsets = best_fit_decreasing(np.array(lengths, np.int64), 13)
    assert sorted(13 - np.bincount(rows, lengths)) == sorted(free_space)
    cells = {
        (r, o + i)
        for r, o, n in zip(rows, offsets, lengths, strict=True)
        for i in range(n)
    }
    assert len(cells) == sum(lengths)


def test_token_matrices_round_trip_all_documents(spark, corpus, byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    expected = Counter()
    for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "").ids, queries.BYTE_BPE_END_ID], "<u2"
        )
        starts = range(0, len(ids), 2048)
        expected.update(
            (doc_id, pos, len(ids), ids[pos : pos + 2048].tobytes()) for pos in starts
        )
    segments = queries.token_matrices(spark, corpus)
    assert (
        Counter(collect_rows(segments.select("doc_id", "start", "doc_tokens", "ids")))
        == expected
    )


def test_shard_records_segments_padding_and_positions(spark, tmp_path, byte_bpe):
    docs = documents(spark, [" a" * 6, " b" * 2, " c" * 3], partitions=1)
    output_dir = str(tmp_path / "the shards")
    index = write_token_matrices(docs, output_dir, byte_bpe, end_id=9, window=5)
    ((name,),) = collect_rows(index.select("shard").distinct())
    shard, (a, b, c) = Shard.load(output_dir, name), (257, 275, 269)
    assert shard.ids.tolist() == [[a, a, a, a, a], [c, c, c, 9, 0], [b, b, 9, a, 9]]
    assert shard.cu_seqlens.tolist() == [0, 5, 9, 10, 13, 15]
    assert shard.position_ids().tolist() == [
        [0, 1, 2, 3, 4],
        [0, 1, 2, 3, 0],
        [0, 1, 2, 0, 1],
    ]
    assert (
        np.load(f"{output_dir}/shards/{name}.ids.npy", mmap_mode="r").dtype == np.uint16
    )

    files = sorted(Path(output_dir, "shards").iterdir())
    assert shard.save(output_dir, name.rpartition("-")[0]) == name
    assert sorted(Path(output_dir, "shards").iterdir()) == files


def test_task_writes_shards_of_bounded_size(spark, tmp_path, byte_bpe):
    docs = documents(spark, [prose(seed) for seed in range(30)], partitions=1)
    index = write_token_matrices(
        docs, str(tmp_path), byte_bpe, 9, window=64, shard_tokens=1000
    )
    sizes = [size for _, size in collect_rows(index.groupBy("shard").sum("length"))]
    assert len(sizes) > 3 and max(sizes) < 2000
