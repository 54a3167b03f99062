"""Tests that each corpus pipeline stage removes exactly the expected documents."""

import re

import pytest

import corpus_pipeline
from crewlens.llm.corpus import read_corpus_table
from crewlens.sources.scratch import materialize
from tests.helpers import collect_rows
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, prose, replace_words, write_corpus

CLEAN_DOC_IDS = range(200)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    benchmark_text = prose(900, 30)
    # Deliberately bad texts, ordered by the stage that should filter them out.
    bad_texts = {
        300: " ".join(map(str, range(100))),
        301: None,
        310: prose(310, 20),
        311: re.sub(r"\s", "### ", prose(311)),
        312: re.sub(r"\s", "$$$ ", prose(312)),
        320: prose(0),
        321: replace_words(prose(1), [60]),
        330: f"{prose(330)} {replace_words(benchmark_text, [7, 19])} {prose(331)}",
    }
    texts = {doc_id: prose(doc_id) for doc_id in CLEAN_DOC_IDS} | bad_texts
    tables = {
        "documents": [(doc_id, text, "en") for doc_id, text in texts.items()],
        "labels": [*((doc_id, 1) for doc_id in CLEAN_DOC_IDS[:160]), (311, 0)],
        "benchmark": [(1, benchmark_text)],
    }
    return write_corpus(tmp_path_factory.mktemp("planted"), tables)


def test_each_filter_removes_expected_rows_and_preserves_the_rest(spark, planted):
    docs = read_corpus_table(spark, planted, "documents")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, docs, planted))
        assert filtered.columns == ["doc_id", "text", "lang", *COLLIDING_COLUMN_NAMES]
        before, after = set(collect_rows(docs)), set(collect_rows(filtered))
        assert after <= before
        docs, removed_ids[name] = filtered, sorted(row[0] for row in before - after)
    assert removed_ids == {
        "language_id": [300, 301],
        "quality_rules": [310, 311, 312],
        "near_dedup": [320, 321],
        "decontamination": [330],
    }


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    starts = corpus_pipeline.run(spark, odd_corpus).filter("start = 0")
    packed_ids = [
        doc_id for (doc_id,) in collect_rows(starts.orderBy("doc_id").select("doc_id"))
    ]
    assert packed_ids == [None, -(2**63), 7, *range(11, 22), 50, 50]


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
