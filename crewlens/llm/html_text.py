"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

The parser splits a page into lines at block boundaries. Each line is scored by characters per tag,
treating links and boilerplate as markup. The ratios are smoothed with a Gaussian kernel and split
into two clusters. Elements containing lines from the high-density cluster are candidate content
regions. The highest-scoring one is kept in full, including its headline and short paragraphs.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.corpus import normalize_text
from crewlens.llm.workers import (
    MIB,
    Batches,
    Columns,
    map_batches,
    to_python_strings,
    sliced,
)

# HTML tags grouped by their role in a page.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = {"article", "body", "center", "div", "html", "main", "section", "td"}
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
PROSE_TAGS = HEADING_TAGS | {
    "address",
    "blockquote",
    "caption",
    "dd",
    "details",
    "dl",
    "dt",
    "fieldset",
    "figcaption",
    "figure",
    "hgroup",
    "li",
    "ol",
    "p",
    "pre",
    "summary",
    "table",
    "th",
    "tr",
    "ul",
}
BLOCK_TAGS = CONTAINER_TAGS | BOILERPLATE_TAGS | PROSE_TAGS | {"br", "hr"}
IGNORED_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
    "video",
}
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}

# Keywords in class, id and role attributes that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "advertising",
    "adverts",
    "alert",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "comments",
    "complementary",
    "consent",
    "contentinfo",
    "cookie",
    "cookies",
    "copyright",
    "dialog",
    "discussion",
    "foot",
    "footer",
    "gdpr",
    "header",
    "login",
    "masthead",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pagination",
    "popup",
    "promo",
    "related",
    "replies",
    "reply",
    "share",
    "sharing",
    "side",
    "sidebar",
    "signup",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
    "toolbar",
    "widget",
}
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
NON_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(?:has|no|with|without)[-_]\S*|(?:article|entry|post)[-_]+header"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Numeric character references that could exceed Python's digit limit for int conversion.
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{600,};?")
UNCLOSED_MARKUP_PATTERN = re.compile(r"<!--.*|<[^>]+>?", re.DOTALL)

MAX_LINK_DENSITY = 0.7

# Score multiplier, applied once if a region contains the headline and once if it is an <article>.
ARTICLE_WEIGHT = 4


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return `page_id`, `url`, the main `text` (one block per line) and `n_chars` for each page.

    `sigma` is the standard deviation of the Gaussian kernel, in lines. Character references are
    decoded, and whitespace within a block is collapsed to a single space. No shuffle is required.

    Null, empty or boilerplate-only HTML yields empty text. Pages are parsed in full regardless of
    length, nesting depth or malformed markup. Ties between regions go to the first. Null ids, null
    URLs and duplicate rows are passed through. Other columns are ignored, and empty input returns
    no rows.
    """

    def extract(batches: Batches) -> Iterator[Columns]:
        for batch in sliced(batches, 4 * MIB):
            texts = [
                parse_main_text(html, sigma)
                for html in to_python_strings(batch["text"])
            ]
            yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    typed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "html"
    )
    extracted = map_batches(
        typed_pages.select("page_id", "url", normalize_text("html")),
        extract,
        "page_id long, url string, text string",
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def parse_main_text(html: str, sigma: float = 1.0) -> str:
    lines = _LineReader().read(html)
    ratios = np.array([line.content_chars / max(line.tags, 1) for line in lines])
    if not ratios.any():
        return ""
    # Use a log scale so that one huge paragraph does not push typical ones into the lower cluster.
    smoothed = gaussian_smooth(np.log1p(ratios), sigma) * (ratios > 0)
    dense_indices = set(
        np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist()
    )
    return "\n".join(line.text for line in _find_content_region(lines, dense_indices))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the k-means (k=2) decision boundary, with the lower centroid fixed at zero."""
    threshold = values.max() / 2
    while (new_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = new_threshold
    return threshold


@dataclass(eq=False, repr=False, slots=True)
class _Element:
    """An element spanning lines [`first`, `end`). `container` is its nearest container ancestor."""

    tag: str
    classes: str = ""
    parent: "_Element | None" = None
    container: "_Element | None" = None
    article: "_Element | None" = None
    first: int = 0
    end: int = 0
    chars: int = 0
    has_title: bool = False
    is_furniture: bool = False
    is_unseen: bool = False
    is_link: bool = False


@dataclass(slots=True)
class _Line:
    number: int
    text: str
    link_chars: int
    tags: int
    block: _Element

    @property
    def content_chars(self) -> int:
        return 0 if self.is_boilerplate else max(len(self.text) - self.link_chars, 0)

    @property
    def is_boilerplate(self) -> bool:
        is_prose = self.block.tag == "p" or self.block.tag in HEADING_TAGS
        is_menu = not is_prose and self.link_chars > MAX_LINK_DENSITY * len(self.text)
        return is_menu or self.block.is_furniture

    @property
    def region(self) -> _Element:
        """The nearest container, skipping single-line wrappers because they act as paragraphs."""
        element = self.block
        while element.container and (
            element.tag not in CONTAINER_TAGS or _wraps_one_line(element)
        ):
            element = element.container
        return element

    @property
    def story(self) -> _Element:
        return self.block.article or self.region


def _wraps_one_line(element: _Element) -> bool:
    return element.tag in ("div", "td", "center") and element.end - element.first == 1


def _find_content_region(lines: list[_Line], dense_indices: set[int]) -> list[_Line]:
    """Select the highest-scoring candidate region and expand it to the full article."""
    lines = [line for line in lines if not line.is_boilerplate]
    headlines = [line for line in lines if line.block.tag == "h1"]
    seed_lines = [
        line for line in lines if line.number in dense_indices or line.block.tag == "h1"
    ]
    headline_regions = {line.story for line in headlines}
    scores = _score_elements(lines, seed_lines, attrgetter("story"))
    for element in scores:
        scores[element] *= ARTICLE_WEIGHT ** (
            (element in headline_regions) + (element.tag == "article")
        )
    regions = _select_best_with_siblings(scores, headline_regions)
    line_numbers = {
        number for region in regions for number in range(region.first, region.end)
    }
    region_lines = [line for line in lines if line.number in line_numbers]

    if region_lines[0].block.article in regions:
        # Include regions at the same level as the article body, but not more deeply nested ones.
        region_scores = _score_elements(
            region_lines, region_lines, attrgetter("region")
        )
        main_region = max(region_scores, key=region_scores.get)
        regions |= {
            region
            for region in region_scores
            if region.container is main_region.container
        }
    content_lines = _trim_boilerplate(region_lines, regions, dense_indices)
    prior_headlines = [
        line for line in headlines if line.number < content_lines[0].number
    ]
    if prior_headlines and not any(line.block.tag == "h1" for line in content_lines):
        intro = [
            line
            for line in lines
            if prior_headlines[-1].number <= line.number < content_lines[0].number
        ]
        if all(
            line.story is intro[0].story and line.block.tag in PROSE_TAGS
            for line in intro
        ):
            return intro + content_lines
    return content_lines


def _score_elements(
    lines: list[_Line],
    seed_lines: list[_Line],
    get_element: Callable[[_Line], _Element],
) -> dict[_Element, int]:
    """Count the content characters in each element that contains a seed line."""
    scores = dict.fromkeys(map(get_element, seed_lines), 0)
    for line in lines:
        if (element := get_element(line)) in scores:
            scores[element] += line.content_chars
    return scores


def _select_best_with_siblings(
    scores: dict[_Element, int], headline_regions: set[_Element]
) -> set[_Element]:
    """Return the top-scoring element and similar siblings, as a long article may span several."""
    best = max(scores, key=scores.get)
    under_headline = best.parent in headline_regions and best.parent.tag not in (
        "body",
        "html",
    )
    skip_score_check = best.tag == "section" or (
        best.tag == "div" and (best.classes or under_headline)
    )
    return {
        element
        for element in scores
        if (element.parent, element.tag, element.classes)
        == (best.parent, best.tag, best.classes)
        and (skip_score_check or 2 * scores[element] >= scores[best])
    }


def _trim_boilerplate(
    lines: list[_Line], regions: set[_Element], dense_indices: set[int]
) -> list[_Line]:
    """Trim to the span of the regions' own paragraphs and drop non-content blocks within it."""
    direct_lines = [
        line for line in lines if line.region in regions or line.region.tag == "section"
    ] or lines
    # Treat a container as a paragraph if its tag and class cover at least 25% of the dense text.
    dense_chars = Counter()
    for line in direct_lines:
        dense_chars[line.block.tag, line.block.classes] += len(line.text) * (
            line.number in dense_indices
        )
    min_chars = dense_chars.total() / 4

    def is_paragraph(block: _Element) -> bool:
        return (
            block.tag in PROSE_TAGS
            or block in regions
            or dense_chars[block.tag, block.classes] >= min_chars
        )

    def is_cell_or_classless(line: _Line) -> bool:
        return line.block.tag == "td" or not line.block.classes

    line_numbers = [
        line.number
        for line in direct_lines
        if is_paragraph(line.block)
        or (line.block.article in regions and is_cell_or_classless(line))
    ] or [line.number for line in direct_lines]
    start = 0 if lines[0].block.article in regions else line_numbers[0]
    span_lines = [line for line in lines if start <= line.number <= line_numbers[-1]]
    return [
        line
        for line in span_lines
        if is_paragraph(line.block) or is_cell_or_classless(line)
    ] or span_lines


class _LineReader(HTMLParser):
    """HTML parser that splits a page into lines and implicitly closes unclosed elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = _Element("html")
        self._stack = [root]
        self._open_blocks = [root]
        self._blocks = []
        self._open = Counter()
        self._lines: list[_Line] = []
        self._text: list[str] = []
        self._link_chars = self._tags = 0

    def read(self, html: str) -> list[_Line]:
        self.feed(OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
        # Drop unterminated markup, which `close` would otherwise emit as text in quadratic time.
        while not self.cdata_elem and (
            unclosed := UNCLOSED_MARKUP_PATTERN.match(self.rawdata)
        ):
            self.rawdata = self.rawdata[unclosed.end() :]
            self.feed("")
        self.close()
        self._end_line()
        while len(self._stack) > 1:
            self._pop()
        (root,) = self._stack
        root.end = len(self._lines)
        for block, parent_block in self._blocks:
            # A block with the title and most of the text is a page wrapper, regardless of its name.
            is_large = 2 * block.chars > root.chars and block.tag != "header"
            is_wrapper = block.has_title and (is_large or block is block.article)
            block.is_furniture = parent_block.is_furniture or (
                block.is_furniture and not is_wrapper
            )
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            open_tag = self._open_blocks[-1].tag
            if (open_tag == "p" and tag != "br") or (
                open_tag == tag and tag in ("li", "td", "th")
            ):
                self._close(open_tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![` as a comment, as browsers do. The standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self._stack[-1]
        element = _Element(tag, attrs.get("class", ""), parent, first=len(self._lines))
        element.container = parent if parent.tag in CONTAINER_TAGS else parent.container
        element.article = parent.article or (element if tag == "article" else None)
        element.is_link = (parent.is_link and tag != "p") or (
            tag == "a" and "href" in attrs
        )
        element.has_title = tag in ("h1", "main")
        element.is_furniture = self._names_furniture(tag, attrs)
        is_hidden = "hidden" in attrs or bool(
            HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        is_inline_boilerplate = element.is_furniture and tag not in BLOCK_TAGS
        element.is_unseen = (
            parent.is_unseen
            or tag in IGNORED_TAGS
            or is_hidden
            or is_inline_boilerplate
        )
        self._stack.append(element)
        self._open[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append((element, self._open_blocks[-1]))
            self._open_blocks.append(element)

    def _close(self, tag: str) -> None:
        while self._pop().tag != tag:
            pass

    def _pop(self) -> _Element:
        if self._stack[-1] is self._open_blocks[-1]:
            self._end_line()
            self._open_blocks.pop()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        element.end = len(self._lines)
        element.parent.chars += element.chars
        element.parent.has_title |= element.has_title
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            block = self._open_blocks[-1]
            block.chars += len(text)
            self._lines.append(
                _Line(len(self._lines), text, self._link_chars, self._tags, block)
            )
            self._tags = 0
        self._text.clear()
        self._link_chars = 0

    def _names_furniture(self, tag: str, attrs: dict[str, str]) -> bool:
        """Return whether the tag or its class, role or id indicates boilerplate.

        An article's own header is exempt because it contains the title. Nested articles are
        treated as user comments.
        """
        if tag == "article" and self._open["article"]:
            return True
        if (
            tag in ("html", "body", "main")
            or self._open["pre"]
            or not (attrs or tag in BOILERPLATE_TAGS)
        ):
            return False
        # Ignore heading and anchor ids, which are usually generated from the article text.
        is_anchor = tag in HEADING_TAGS or tag not in BLOCK_TAGS
        attr_names = ("class", "role") if is_anchor else ("class", "role", "id")
        attr_text = NON_BOILERPLATE_NAME_PATTERN.sub(
            "", " ".join(attrs.get(name, "") for name in attr_names)
        )
        matches = {
            token.lower() for token in NAME_TOKEN_PATTERN.findall(attr_text)
        } & BOILERPLATE_KEYWORDS
        matches |= {tag} & BOILERPLATE_TAGS
        return bool(
            matches - {"header"}
            if self._open["article"] or self._open["main"]
            else matches
        )
