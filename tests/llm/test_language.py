"""Tests for hypervector encoding against its definition, and predictions on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crewlens.llm import queries
from crewlens.llm.language import Hypervectors, LanguageProfiles
from tests.helpers import assert_same_rows, explain_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    SYLLABLES,
    documents,
    prose,
    read_stored_rows,
)
from tests.sample_data import create_dataframe


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    rows = [
        (seed, prose(seed, lang=lang), lang) for lang in SYLLABLES for seed in range(5)
    ]
    rows += [(9, "中文没有空格", None), (9, "123", "digits")]
    return LanguageProfiles.fit(create_dataframe(spark, SCHEMAS["documents"], rows))


@pytest.mark.parametrize("size", [1, 2, 3])
def test_text_vector_is_weighted_sum_of_ngram_vectors(size):
    encoder = Hypervectors(128, size)
    texts = [*EDGE_CASE_TEXTS, "", "a", prose(1, 400), "!"]

    def encode_letter(character: str) -> np.ndarray:
        bits = encoder._rotated_letters(np.array([ord(character)]))[0]
        return 1 - 2 * np.unpackbits(bits).astype(int)

    vectors = encoder.bundle(pa.array(texts), np.arange(len(texts)))
    for text, vector in zip(texts, vectors, strict=True):
        words = "".join(c.lower()[0] if c.isalpha() else " " for c in text).split()
        normalized, expected = " ".join(["", *words, ""]), np.zeros(128)
        ngram_counts = Counter(
            normalized[i : i + size] for i in range(len(normalized) - size + 1)
        )
        for ngram, count in ngram_counts.items():
            ngram_vector = np.prod(
                [
                    np.roll(encode_letter(c), position)
                    for position, c in enumerate(ngram)
                ],
                axis=0,
            )
            expected += round(count**0.5) * ngram_vector * (ngram != " ")
        assert vector.tolist() == expected.tolist()


def test_identifies_short_unseen_texts(spark, profiles):
    languages = [lang for lang in SYLLABLES for _ in range(30)]
    texts = [prose(100 + seed, 6, lang).upper() for seed, lang in enumerate(languages)]
    predictions = sorted(collect_rows(profiles.identify(documents(spark, texts))))
    assert profiles.languages == sorted(SYLLABLES)
    assert [(lang, is_kept) for _, lang, _, is_kept in predictions] == [
        (lang, True) for lang in languages
    ]


def test_prediction_uses_full_text(spark, profiles):
    text = f"{prose(1, 2_000, 'de')} {prose(2, 60_000, 'ru')}"
    assert profiles.identify(documents(spark, [text])).first().lang_pred == "ru"


def test_drops_unknown_scripts_and_texts_without_letters(spark, profiles):
    texts = [prose(50), "αυτό είναι ένα άλλο αλφάβητο", "12 + 34", "", None]
    identified_df = profiles.keep_identified(
        create_dataframe(spark, "doc_id long, text string", enumerate(texts))
    )
    assert "Exchange" not in explain_plan(identified_df)
    assert collect_rows(identified_df) == [(0, texts[0])]


def test_model_without_labels_predicts_undetermined_and_keeps_rows(spark):
    docs_df = create_dataframe(spark, SCHEMAS["documents"], [(1, "some text", None)])
    assert collect_rows(LanguageProfiles.fit(docs_df).identify(docs_df)) == [
        (1, "und", 0.0, True)
    ]


def test_held_out_accuracy(spark, data_dir):
    true_labels = dict(read_stored_rows(data_dir, "documents", "doc_id", "lang"))
    held_out = queries.document_languages(spark, data_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        >= 0.99 * len(held_out)
        > 0
    )


def test_query_assigns_folds_and_predicts_language_for_texts_with_letters(
    spark, corpus
):
    expected = [
        (
            doc_id,
            None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 4 == 2,
            any(map(str.isalpha, text or "")),
            True,
        )
        for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text")
    ]
    check_exprs = ("doc_id", "held_out", "lang_pred <> 'und'", "score BETWEEN 0 AND 1")
    assert_same_rows(
        queries.document_languages(spark, corpus).selectExpr(*check_exprs), expected
    )
