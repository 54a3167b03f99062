"""Tests for main-text extraction on synthetic pages with a variety of layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewlens.llm import queries
from crewlens.llm.html_text import cluster_threshold, gaussian_smooth, parse_main_text
from tests.helpers import assert_same_rows, explain_plan
from tests.llm.corpora import prose, read_stored_rows


def make_sentence(seed: int, word_count: int) -> str:
    return " ".join(prose(seed, word_count).split())


TITLE = "A title"
BLOCKS = [
    make_sentence(1, 60),
    "No.",
    make_sentence(2, 300),
    make_sentence(3, 25),
    "The end.",
]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS)
STORY = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
NOISE = make_sentence(4, 25)
ESSAY = make_sentence(5, 900)
REPLY = f"<div><b>someone</b><p>{make_sentence(6, 50)}</p></div>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{STORY}</article>"
    f"<aside><p>{ESSAY}</p></aside></main><footer>{NOISE}</footer>",
    "named": f'<div id="cookieBanner">{NOISE}</div><div class="post">{STORY}</div>'
    f'<div class="reader-comments"><p>{ESSAY}</p></div><div role="contentinfo">{NOISE}</div>',
    "anonymous": f"<div>{MENU}</div><div>{NOISE}</div><div><div>{STORY}</div>"
    f"<div>{REPLY * 9}</div></div><div><h3>About</h3><p>{NOISE}</p></div>",
    "flat": f"<body><div>{NOISE}</div>{MENU}{STORY}{REPLY}<div>{NOISE}</div></body>",
    "table": f"<table><tr><td>{MENU}<td><b>{TITLE}</b><br>{'<br><br>'.join(BLOCKS)}<td>{NOISE}"
    "</table>",
    "div paragraphs": f'<div class="a">{NOISE}</div><div><h2>{TITLE}</h2>'
    + "".join(f'<div class="b">{block}</div>' for block in BLOCKS)
    + f'<div class="c">{NOISE}</div></div>',
    "interrupted": f"<article><header><h1>{TITLE}</h1></header>"
    + f'<div class="ad">{NOISE}</div><script>"</p>"</script><p hidden>{NOISE}</p>'.join(
        f"<p>{block}</p>" for block in BLOCKS
    )
    + f"{MENU}<form><label>Name</label></form><article><p>{NOISE}</p></article></article>",
    "split": f'{MENU}<h1>{TITLE}</h1><div class="part"><p>{BLOCKS[0]}<p>{BLOCKS[1]}</div>'
    f'<div>{NOISE}</div><div class="part"><p>{"<p>".join(BLOCKS[2:])}</div>',
    "wrapped": f'<form><div class="with-sidebar"><div>{STORY}</div><aside>{NOISE}</aside></div>',
    "teasers": f"<article><h2>Other</h2><p>{NOISE}</p></article><article>{STORY}</article>",
    "talkative readers": f'<div class="a">{STORY}</div><div class="b"><p>{ESSAY}<p>{NOISE}</div>',
    "unnamed boxes": f"<article><div><h1>{TITLE}</h1></div>"
    + f'<div class="x7">{NOISE[:40]}</div>'.join(f"<p>{block}</p>" for block in BLOCKS)
    + f'<div class="k2">{REPLY * 3}</div></article>',
    "lead apart": f'<main><div class="a"><header><h1>{TITLE}</h1></header><p>{BLOCKS[0]}</div>'
    f'<div class="b"><p>{"<p>".join(BLOCKS[1:])}</div></main>',
    "chunks": f'<div class="has-sidebar"><div class="post-header"><h1 id="ad-hoc">{TITLE}</h1>'
    f'</div><div><p>{"<p>".join(BLOCKS[:2])}</div><div><p>{"<p>".join(BLOCKS[2:])}</div></div>'
    f"<aside>{ESSAY}</aside>",
    "unclosed": f"<nav>{MENU}<article><h1>{TITLE}</h1><p><b>{'<br><p>'.join(BLOCKS)}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<html><head><title>Tab</title><style>p{{}}</style></head>{LAYOUTS[layout]}"
    assert parse_main_text(page).split("\n") == [TITLE, *BLOCKS]


@pytest.mark.parametrize(
    ("page", "text"),
    {
        "<p> a&nbsp;&amp;\n\t<i>b</i>c &#x41;&lt;p&gt; <!-- d --></p>": "a & bc A<p>",
        "<p>See <a href=x>this page</a>.<ul><li>one<li>two</ul>": "See this page.\none\ntwo",
        "bare text": "bare text",
        '<pre>x = 1 <span class="comment"># one</span></pre>': "x = 1 # one",
        '<p>one <a href="open>two</a> three' + "<a " * 50_000: "one two three",
        "<p>text" + "<!-- > " * 50_000: "text",
        f"<div>{NOISE[:90]}</div><article><h1>Hi</h1><p>Short.</p></article>": "Hi\nShort.",
        f"<p>a<![ odd ]>b &#{'9' * 5000};": "ab \N{REPLACEMENT CHARACTER}",
        "<nav>Home</nav><footer>Imprint</footer><script>x</script>": "",
        "": "",
    }.items(),
    ids=lambda value: value[:20],
)
def test_small_pages(page, text):
    assert parse_main_text(page) == text


def test_smoothing_keeps_short_line_between_long_lines_and_drops_isolated_line():
    smoothed = gaussian_smooth(np.array([0, 3, 0, 0, 5, 5, 1, 5, 5, 0.0]), sigma=1)
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


TAGS = [
    "p",
    "div",
    "article",
    "section",
    "h1",
    "a href=x",
    "li",
    "td",
    "nav",
    "br",
    "b",
    "html",
]
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    "<![",
    "<",
    "&",
    " ",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(HTML_FRAGMENTS) | st.sampled_from(["word", NOISE]), max_size=30
    )
)
def test_arbitrary_markup_produces_trimmed_non_empty_lines(fragments):
    text = parse_main_text("".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_query_extracts_article_from_each_page(spark, corpus):
    def extract_article(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0] or page
        blocks = re.split(r"</?(?:p|h1|br|div)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = [
        (page_id, url, text := extract_article(page or ""), len(text))
        for page_id, url, page in read_stored_rows(
            corpus, "pages", "page_id", "url", "html"
        )
    ]
    texts_df = queries.page_texts(spark, corpus)
    assert "Exchange" not in explain_plan(texts_df)
    assert_same_rows(texts_df, expected)
