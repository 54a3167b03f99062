"""Tests comparing the lattice with brute-force segmentation, and the baseline scores with SQL."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from crewlens.llm import queries
from crewlens.llm.lattice import END, Lattice, Subwords
from crewlens.llm.lm_scoring import LatticeModel
from crewlens.llm.tokenizer import resolve_tokenizer_path
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import run_corpus_sql, documents, prose

WORDS = ["the", "a", "unrelated", "naïve", "😀x", "ß\x00", "中文"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path(queries.SUBWORD_MODEL_FILE)


@pytest.fixture(scope="module")
def subwords(vocabulary) -> Subwords:
    return Subwords.load(vocabulary)


def segmentations(word: str, subwords: Subwords) -> list[list[int]]:
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(subwords.pieces)}

    def segment(suffix: bytes) -> Iterator[list[int]]:
        if not suffix:
            yield []
        for end in range(1, len(suffix) + 1):
            if suffix[:end] in piece_ids:
                yield from (
                    [piece_ids[suffix[:end]], *tail] for tail in segment(suffix[end:])
                )

    return list(segment(f" {word}".encode()))


def test_forward_backward_sums_over_all_segmentations(subwords):
    lattice = Lattice(pa.array(WORDS), subwords, np.log(subwords.prior))
    log_marginals = []
    expected_counts = np.zeros(len(subwords.pieces))
    for count, word in enumerate(WORDS, start=1):
        paths = segmentations(word, subwords)
        weights = [subwords.prior[path].prod() for path in paths]
        log_marginals.append(math.log(sum(weights)))
        for path, weight in zip(paths, weights, strict=True):
            np.add.at(expected_counts, path, count * weight / sum(weights))
    np.testing.assert_allclose(lattice.log_likelihoods, log_marginals)
    np.testing.assert_allclose(
        lattice.expected_counts(np.arange(len(WORDS)) + 1), expected_counts
    )


def test_long_text_without_spaces_factorizes_into_independent_spans(subwords):
    repeats = 50_000
    words = pa.array(["😀", "😀the😀", "😀" + "the😀" * repeats])
    lattice = Lattice(words, subwords, np.log(subwords.prior))
    prefix, single, repeated = lattice.log_likelihoods
    assert repeated == pytest.approx(prefix + repeats * (single - prefix), rel=1e-9)
    prefix, single, repeated = map(lattice.expected_counts, np.eye(3))
    np.testing.assert_allclose(
        repeated, prefix + repeats * (single - prefix), atol=1e-6
    )


def test_document_score_sums_word_and_end_token_log_probabilities(
    spark, vocabulary, subwords
):
    model = LatticeModel.fit(documents(spark, ["the the a", "a naïve one"]), vocabulary)
    weights = np.exp(model.log_probabilities)
    marginals = [
        sum(weights[path].prod() for path in segmentations(w, subwords)) for w in WORDS
    ]
    scores_df = model.score(
        documents(spark, [" \n".join(WORDS).replace("the", "THE"), None])
    )
    end_score = math.log10(weights[END])
    assert weights.sum() == pytest.approx(1)
    assert_same_rows(
        scores_df.select("doc_id", "score"),
        [(0, sum(map(math.log10, marginals)) + end_score), (1, end_score)],
    )


def test_fitting_improves_held_out_likelihood_and_scores_other_language_lower(
    spark, vocabulary
):
    train_df = documents(spark, [prose(seed) for seed in range(40)])
    held_out_df = documents(spark, [prose(100), prose(100, lang="de")])
    models = [
        LatticeModel.fit(train_df, vocabulary, iterations) for iterations in (0, 2)
    ]
    (initial_score, _), (fitted_score, german_score) = (
        [row.score for row in sorted(model.score(held_out_df).collect())]
        for model in models
    )
    assert fitted_score > 0.7 * initial_score
    assert german_score < 2 * fitted_score


def test_scores_are_independent_of_broadcast_size(spark, vocabulary, like_a_cluster):
    docs_df = documents(spark, [prose(seed) for seed in range(20)])
    train_df = docs_df.filter("doc_id > 3")
    sizes = (0, 2000, 10**7)
    models = [
        LatticeModel.fit(train_df, vocabulary, 1, broadcast_bytes=size)
        for size in sizes
    ]
    empty_count, partial_count, full_count = (
        len(model.frequent_words.value) for model in models
    )
    assert 0 == empty_count < partial_count < full_count
    for model in models[:2]:
        assert_same_rows(model.score(docs_df), models[2].score(docs_df))


def test_baseline_matches_sql_and_scores_are_finite(spark, corpus):
    rows = collect_rows(queries.lattice_scores(spark, corpus))
    assert_same_rows(
        [row[:-1] for row in rows], run_corpus_sql(corpus, "word_frequency_scores")
    )
    assert all(-math.inf < row[-1] < 0 for row in rows)
