"""Tests for URL rules against reference SQL and for template inference on synthetic sites."""

import pytest
from pyspark.sql import functions as F

from crewlens.llm import queries
from crewlens.llm.url_templates import ALLOW, BLOCK, UrlRule, filter_urls, is_junk_page
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import run_corpus_sql
from tests.sample_data import create_dataframe


def pages(
    pattern: str, count: int, bad_count: int | None
) -> list[tuple[str, bool | None]]:
    """Generate URLs with the first `bad_count` labelled bad, or all unlabelled if it is None."""
    slugs = [f"{chr(97 + n % 26)}-{chr(97 + n // 26)}" for n in range(count)]
    urls = [f"https://{pattern.format(n=n, slug=slug)}" for n, slug in enumerate(slugs)]
    return [
        (url, None if bad_count is None else n < bad_count)
        for n, url in enumerate(urls)
    ]


SITES = [
    *pages("a.test/news/{n}", 60, 3),
    *pages("a.test/tag/{slug}", 30, 28),
    *pages("a.test/tag/new-{slug}", 3, None),
    *pages("a.test/tag/pardoned", 1, 1),
    *pages("a.test/shop/{n}", 10, None),
    *pages("b.test/tag/{slug}", 30, 0),
    *(
        row
        for lang in ("en", "fr", "es")
        for row in pages(f"c.test/{lang}/ads/{{n}}", 4, 4)
    ),
    *(
        row
        for lang in ("en", "fr", "es")
        for row in pages(f"c.test/{lang}/post/{{n}}", 8, 0)
    ),
    *pages("d.test/{slug}", 2, 2),
    *pages("e.test/0123abcd-0000-4000-8000-00000000000{n}/a/b/c/d/e/f/{slug}", 9, 9),
]


def test_hosts_paths_and_rules_match_sql(spark, corpus):
    verdicts = queries.url_verdicts(spark, corpus).collect()
    assert_same_rows(
        [row[:4] for row in verdicts], run_corpus_sql(corpus, "url_rule_matches")
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert all(row.verdict == verdict_by_rule[row.rule] for row in verdicts if row.rule)
    assert {row.verdict for row in verdicts} <= {ALLOW, BLOCK}


@pytest.mark.parametrize("joins", ["like_a_cluster", "nothing_is_small"])
def test_templates_generalise_merge_and_block(spark, request, joins):
    request.getfixturevalue(joins)
    df = create_dataframe(spark, "url string, bad boolean", SITES).withColumn(
        "page_id", F.lit(0)
    )
    result = filter_urls(df, F.col("bad"), [UrlRule(ALLOW, "test", "/tag/pardoned")])
    assert_same_rows(
        result.groupBy("host", "template", "verdict", "bad_share").count(),
        [
            ("a.test", "/news/{n}", ALLOW, 3.5 / 65, 60),
            ("a.test", "/tag/*", BLOCK, 29.5 / 36, 33),
            ("a.test", "/tag/*", ALLOW, 29.5 / 36, 1),
            ("a.test", "/shop/{n}", ALLOW, 0.1, 10),
            ("b.test", "/tag/*", ALLOW, 0.5 / 35, 30),
            # No single language has enough ad pages to be blocked without merging templates.
            ("c.test", "/*/ads/{n}", BLOCK, 12.5 / 17, 12),
            ("c.test", "/*/post/{n}", ALLOW, 0.5 / 29, 24),
            ("d.test", "/*", ALLOW, 2.5 / 7, 2),
            ("e.test", "/{id}/a/b/c/d/e/**", BLOCK, 9.5 / 14, 9),
        ],
    )


def test_is_junk_page_counts_only_symbols_in_visible_text(spark):
    cases = {
        "<p>a | b | c</p>": True,
        "<style>*{width:9%}</style><script>a&&b||c</script><p>a &amp; b</p>": False,
        "": False,
        None: None,
    }
    df = create_dataframe(spark, "html string", [(html,) for html in cases])
    assert dict(collect_rows(df.select("html", is_junk_page(F.col("html"))))) == cases
