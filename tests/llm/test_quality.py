"""Tests for quality threshold calibration and for quality counts against reference SQL."""

from fractions import Fraction
from itertools import accumulate
from math import comb

import pytest

from crewlens.llm import queries
from crewlens.llm.quality import QualityFilter, RiskTarget, with_max_allowed_errors
from tests.helpers import assert_same_rows, explain_plan, collect_rows
from tests.llm.corpora import SCHEMAS, run_corpus_sql, read_stored_rows
from tests.sample_data import create_dataframe


def make_text_with_symbols(count: int) -> str:
    """Return a text of 100 distinct five-character words, `count` of which contain a symbol."""
    return " ".join(f"{'#' if i < count else 'a'}{i:04d}" for i in range(100))


@pytest.fixture(scope="module")
def labelled(spark):
    """Build documents and labels from per-stratum row counts keyed by (quality, symbol count)."""
    strata = {
        "clear": {(1, 0): 300, (0, 30): 50},
        None: {(1, 40): 300, (0, 90): 50},
        # Rejecting at 30 symbols would catch far more bad documents, but drop 10% of the good ones.
        "mixed": {(1, 0): 270, (1, 30): 30, (0, 30): 400, (0, 90): 10},
        "thin": {(1, 0): 40, (0, 90): 40},
    }
    rows = [
        (make_text_with_symbols(symbol_count), stratum, quality)
        for stratum, doc_counts in strata.items()
        for (quality, symbol_count), count in doc_counts.items()
        for _ in range(count)
    ]
    docs = create_dataframe(
        spark, SCHEMAS["documents"], [(n, *row[:2]) for n, row in enumerate(rows)]
    )
    return docs, create_dataframe(
        spark, SCHEMAS["labels"], [(n, row[2]) for n, row in enumerate(rows)]
    )


def count_rejections(docs, labels, target: RiskTarget) -> list[tuple]:
    result = QualityFilter.calibrate(docs, labels, target=target).judge(docs)
    assert "Python" not in explain_plan(
        result
    ) and "hashpartitioning" not in explain_plan(result)
    rejected = result.filter("NOT kept").join(docs, "doc_id").join(labels, "doc_id")
    return collect_rows(rejected.groupBy("lang", "quality", "failed_rule").count())


def test_each_stratum_uses_only_thresholds_certified_by_its_labels(labelled):
    rule = "symbols_per_word"
    assert_same_rows(
        count_rejections(*labelled, RiskTarget()),
        [("clear", 0, rule, 50), (None, 0, rule, 50), ("mixed", 0, rule, 10)],
    )


def test_looser_risk_target_allows_stricter_thresholds(labelled):
    rejected = count_rejections(*labelled, RiskTarget(false_rejection=0.25))
    counts = {(stratum, quality): count for stratum, quality, _, count in rejected}
    assert (counts["mixed", 0], counts["mixed", 1], counts["thin", 0]) == (410, 30, 40)


@pytest.mark.parametrize(("rate", "level"), [("1/20", "1/2480"), ("1/2", "1/10")])
def test_max_allowed_errors_match_exact_binomial(spark, rate, level):
    rate, level, expected = Fraction(rate), Fraction(level), []
    sample_sizes = [0, 1, 4, 152, 153, 400, 2500]
    for n in sample_sizes:
        masses = (comb(n, k) * (rate.denominator - 1) ** (n - k) for k in range(n + 1))
        if num_passing := sum(
            tail <= level * rate.denominator**n for tail in accumulate(masses)
        ):
            expected.append((n, num_passing - 1))
    df = create_dataframe(spark, "n_good long", [(n,) for n in sample_sizes])
    assert_same_rows(with_max_allowed_errors(df, float(rate), float(level)), expected)


def test_counts_match_sql_and_base_failures_are_rejected(spark, corpus):
    rows = collect_rows(queries.quality_verdicts(spark, corpus))
    assert_same_rows(
        [row[:7] for row in rows], run_corpus_sql(corpus, "quality_counts")
    )
    assert all(kept is (not failed and rule is None) for *_, failed, kept, rule in rows)


def test_rules_reject_only_low_quality_or_unlabelled_documents(spark, data_dir):
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    rejected = queries.quality_verdicts(spark, data_dir).filter(
        "failed_rule IS NOT NULL"
    )
    assert {
        labels.get(doc_id) for (doc_id,) in collect_rows(rejected.select("doc_id"))
    } == {0, None}
