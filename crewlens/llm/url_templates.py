"""Classify URLs with explicit rules and a path template tree, using only Spark SQL functions.

Each host has a tree with one level per path segment. Numbers and hexadecimal ids are normalized
to `{n}` and `{id}`. Then, top-down, a branch is merged into its parent's wildcard `*` if it is
rare, or if its bad page rate does not differ significantly from its siblings'. Merged branches
combine their subtrees and labels. A template is blocked when its smoothed bad page rate is high.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.llm.corpus import materialize_lookup
from crewlens.llm.quality import WHITESPACE_CHARS, SYMBOLS
from crewlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


@dataclass(frozen=True)
class UrlRule:
    """Rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        in_domain = (host == self.host) | host.endswith(f".{self.host}")
        return in_domain & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates.

    A branch with fewer than `min_urls` URLs becomes a wildcard. Two groups with at least
    `min_labels` labels each are similar if Pearson's chi-square is below `critical_value`
    (p = 0.01). Segments beyond `depth` collapse into one `**`. A template's bad page rate is
    smoothed with `prior_weight` pseudo-observations at rate `prior`, and the template is blocked
    if the result is at least `block_at`.
    """

    min_urls: int = 5
    min_labels: int = 5
    critical_value: float = 6.635
    depth: int = 6
    prior: float = 0.1
    prior_weight: float = 5.0
    block_at: float = 0.6


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and its `bad_share` per row.

    `is_bad` is a nullable label. Unlabelled rows, such as URLs not yet fetched, are classified
    from the labelled rows in their template; a template without labels is allowed. The longest
    matching rule overrides the template, with ties broken by rule order.

    A URL that is null, empty or missing `://` gets an empty host and path. Long URLs are not
    truncated. Null ids and duplicate rows are preserved, and every row is counted. Other columns
    are ignored, and empty input returns no rows.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    path = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    columns = {
        "host": host,
        "path": path,
        "shape": _normalize_path(path, settings.depth),
        "is_bad": is_bad,
    }
    urls = materialize(
        pages.select("page_id", *(columns[name].alias(name) for name in columns))
    )

    scored_urls = materialize_lookup(build_path_templates(urls, settings)).attach(
        urls, ["host", "shape"]
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [F.when(rule.fits(), rule.name) for rule in sorted_rules]
    rule_verdicts = [F.when(rule.fits(), rule.verdict) for rule in sorted_rules]
    template_verdict = F.when(F.col("bad_share") >= settings.block_at, BLOCK).otherwise(
        ALLOW
    )
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        F.coalesce(*rule_names, F.lit(None).cast("string")).alias("rule"),
        F.coalesce(*rule_verdicts, template_verdict).alias("verdict"),
        "template",
        "bad_share",
    )


def build_path_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the `template` and its smoothed `bad_share` for each `host` and path `shape`.

    URLs are pre-aggregated by shape before any shuffle, and no step needs a whole host in one task.
    """
    counts = F.count("*"), F.count("is_bad"), F.count_if("is_bad")
    agg_exprs = [
        count.alias(name) for count, name in zip(counts, COUNT_COLUMNS, strict=True)
    ]
    leaves = materialize(
        urls.groupBy("host", "shape").agg(*agg_exprs, F.lit("").alias("template"))
    )
    (max_depth,) = leaves.select(F.max(F.regexp_count("shape", F.lit("/")))).first()
    for level in range(1, (max_depth or 0) + 1):
        leaves = materialize(_extend_templates(leaves, level, settings))

    smoothed_rate = (F.sum("n_bad") + settings.prior * settings.prior_weight) / (
        F.sum("n_labelled") + settings.prior_weight
    )
    template_scores = materialize_lookup(
        leaves.groupBy("host", "template").agg(smoothed_rate.alias("bad_share"))
    )
    return template_scores.attach(leaves.drop(*COUNT_COLUMNS), ["host", "template"])


def is_junk_page(html: Column, symbols_per_word: float = 0.2) -> Column:
    """Label fetched pages with a cheap heuristic: a high symbol-to-word ratio outside markup."""
    text = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>|&#?\w+;", " "
    )
    word_count = F.regexp_count(text, F.lit(f"[^{WHITESPACE_CHARS}]+"))
    return F.regexp_count(text, F.lit(f"[{SYMBOLS}]")) > symbols_per_word * word_count


def _normalize_path(path: Column, depth: int) -> Column:
    truncated = F.regexp_replace(path, rf"(?s)^((?:/[^/]*){{{depth}}})/.*", "$1/**")
    without_ids = F.regexp_replace(
        truncated, r"(?i)\b[0-9a-f]{8}[0-9a-f-]{8,}\b", "{id}"
    )
    return F.regexp_replace(without_ids, "[0-9]+", "{n}")


def _extend_templates(
    leaves: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append the path segment at `level`, or a wildcard, to each leaf's template."""
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    with_segment = leaves.withColumn("segment", F.get(F.split("shape", "/"), level))
    active_leaves = with_segment.filter(F.col("segment").isNotNull())
    parent_counts = active_leaves.groupBy(*parent_keys).agg(
        *(F.sum(name).alias(f"all_{name}") for name in COUNT_COLUMNS)
    )
    branch_counts = active_leaves.groupBy(*branch_keys).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    literal_branches = (
        materialize_lookup(parent_counts)
        .attach(branch_counts.filter(F.col("n_urls") >= settings.min_urls), parent_keys)
        .filter(~_is_similar_to_siblings(settings))
        .select(*branch_keys, F.col("segment").alias("literal"))
    )
    next_segment = F.coalesce(
        "literal", F.when(F.col("segment") == "**", "**").otherwise("*")
    )
    new_template = F.concat_ws(
        "/", "template", F.when(F.col("segment").isNotNull(), next_segment)
    )
    joined = materialize_lookup(literal_branches).attach(with_segment, branch_keys)
    return joined.withColumn("template", new_template).select(*leaves.columns)


def _is_similar_to_siblings(settings: TreeSettings) -> Column:
    """Apply Pearson's chi-square test to the 2x2 contingency table of a branch and its siblings."""
    n = F.col("n_labelled").cast("double")
    total = F.col("all_n_labelled").cast("double")
    n_bad = F.col("n_bad")
    total_bad = F.col("all_n_bad")
    marginal_product = n * (total - n) * total_bad * (total - total_bad)
    chi_square = F.zeroifnull(
        F.try_divide(total * (n_bad * total - n * total_bad) ** 2, marginal_product)
    )
    return (F.least(n, total - n) >= settings.min_labels) & (
        chi_square < settings.critical_value
    )
