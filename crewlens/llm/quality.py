"""Quality rules with thresholds calibrated on labelled documents, using only Spark SQL functions.

Each rule has a fixed threshold grid, ordered from lenient to strict and indexed by `rung`. A
candidate is a rule set at one grid index. It is certified for a stratum if an exact binomial test
shows that its false rejection rate is within the target. This is Learn then Test (Angelopoulos et
al., 2021), with fixed-sequence testing over each rule set's thresholds and a Bonferroni correction
across rule sets and strata. Nothing else is fitted to the labels, so they all serve as the holdout
set, and any certified candidate can be selected afterwards.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.llm.corpus import wrap_in_struct, materialize_lookup, normalize_text
from crewlens.operators.joins import Lookup
from crewlens.sources.scratch import materialize

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
THRESHOLD_STEPS = 32

# Binomial mass beyond this many standard deviations (plus a margin) is below double precision.
TAIL_DEVIATIONS = 14


@dataclass(frozen=True)
class Rule:
    """A threshold rule on the ratio of two count columns.

    The threshold is an upper limit if `mildest > strictest` and a lower limit otherwise.
    """

    name: str
    numerator: str
    denominator: str
    mildest: float
    strictest: float

    @property
    def ladder(self) -> list[float]:
        step_ratio = (self.strictest / self.mildest) ** (1 / (THRESHOLD_STEPS - 1))
        return [round(self.mildest * step_ratio**i, 4) for i in range(THRESHOLD_STEPS)]

    def first_rejecting_rung(self) -> Column:
        """Return the index of the first failed threshold, or `THRESHOLD_STEPS` if all pass."""
        ratio = F.try_divide(self.numerator, self.denominator)
        sign = 1 if self.mildest > self.strictest else -1
        return F.size(
            F.filter(
                F.lit(self.ladder), lambda threshold: (threshold - ratio) * sign >= 0
            )
        )


RULES = (
    Rule("symbols_per_word", "n_symbols", "n_words", 2.0, 0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.9, 0.2),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.5, 0.15),
    Rule("long_words", "word_chars", "n_words", 20.0, 7.0),
    Rule("short_words", "word_chars", "n_words", 1.5, 3.5),
)


@dataclass(frozen=True)
class RiskTarget:
    """The maximum false rejection rate per stratum, guaranteed jointly at the given `confidence`.

    Within that limit, rejecting one good document is weighted the same as keeping `cost` bad ones.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    cost: float = 5.0


@dataclass(frozen=True)
class QualityFilter:
    """A calibrated filter. `thresholds.table` holds thresholds and test counts per stratum."""

    stratum: str
    rules: Sequence[Rule]
    thresholds: Lookup

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        stratum_col: str = "lang",
        target: RiskTarget = RiskTarget(),
        rules: Sequence[Rule] = RULES,
    ) -> "QualityFilter":
        """Calibrate thresholds on all documents whose id has a `quality` of 0 or 1 in `labels`.

        The guarantee applies to good documents that pass both base rules. A stratum gets no
        thresholds if it has too few good documents for certification or if no threshold reduces
        the loss. Null is treated as its own stratum. An id with both labels counts as good. Ties
        are broken by the fewest rules, then the most lenient thresholds.
        """
        valid_labels = labels.filter(
            F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(
            (F.max("quality") == 1).alias("good")
        )
        texts = docs.select("doc_id", _stratum(stratum_col), normalize_text())
        labelled_docs = with_counts(
            materialize_lookup(doc_labels).attach(texts, ["doc_id"], "inner")
        )
        candidates = _candidates(labelled_docs.filter(~base_failed()), rules)
        return cls(
            stratum_col,
            rules,
            materialize_lookup(_select_best_certified(candidates, rules, target)),
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the counts, `base_failed`, `kept` and the first `failed_rule` per row.

        Each row is evaluated on its full text and stratum, so null ids and duplicate rows need no
        special handling. Null or empty text has no words and fails the base rules. A ratio equal
        to its threshold passes. Other columns are ignored, and empty input returns no rows.
        """
        evaluated_docs = self._judged(
            docs.select("doc_id", _stratum(self.stratum), normalize_text())
        )
        return evaluated_docs.select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rule"
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `judge` marks as `kept`, preserving all input columns."""
        evaluated_docs = self._judged(
            wrap_in_struct(docs, _stratum(self.stratum), normalize_text())
        )
        return evaluated_docs.filter("kept").select("doc.*")

    def _judged(self, docs: DataFrame) -> DataFrame:
        failures = [
            F.when(
                _has_rule(i) & (rule.first_rejecting_rung() <= F.col("rung")), rule.name
            )
            for i, rule in enumerate(self.rules)
        ]
        return (
            self.thresholds.attach(with_counts(docs), ["stratum"])
            .withColumns(
                {"base_failed": base_failed(), "failed_rule": F.coalesce(*failures)}
            )
            .withColumn(
                "failed_rule", F.when(~F.col("base_failed"), F.col("failed_rule"))
            )
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
        )


def with_counts(docs: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with `COUNT_COLUMNS` and `n_lines`, without a shuffle."""
    text = F.col("text")
    words = F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )

    def compute_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
        )

    # The generator blocks predicate pushdown, which would recompute the counts inside filters.
    inlined_counts = F.inline(
        F.zip_with(F.array(words), F.array(lines), compute_counts)
    )
    return docs.select(
        *(name for name in docs.columns if name != "text"), inlined_counts
    )


def base_failed() -> Column:
    """Return a predicate for documents that are too short or mostly repeated phrases."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    trigrams = F.transform(
        starts, lambda i: F.concat_ws(" ", words[i], words[i + 1], words[i + 2])
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(sorted_trigrams) - 1)
        duplicate_indices = F.filter(
            indices,
            lambda i: sorted_trigrams[i]["window"] == sorted_trigrams[i - 1]["window"],
        )
        lag_offsets = [(lag, offset) for lag in (0, 1) for offset in (0, 1, 2)]
        spans = F.transform(
            duplicate_indices,
            lambda i: F.array(
                *(
                    sorted_trigrams[i - lag]["at"] + offset
                    for lag, offset in lag_offsets
                )
            ),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    def count_from_trigrams(trigrams: Column) -> Column:
        indexed_trigrams = F.transform(
            trigrams,
            lambda trigram, i: F.struct(trigram.alias("window"), i.alias("at")),
        )
        all_distinct = F.size(F.array_distinct(trigrams)) == F.size(trigrams)
        return F.when(all_distinct, 0).otherwise(
            _let(F.sort_array(indexed_trigrams), count_covered_words)
        )

    return _let(trigrams, count_from_trigrams)


def _stratum(stratum_col: str) -> Column:
    """Wrap the stratum column in a struct to make it a null-safe join key."""
    return F.struct(F.col(stratum_col).cast("string").alias("value")).alias("stratum")


def _has_rule(rule_index: int) -> Column:
    return F.bit_get("rule_set", F.lit(rule_index)) == 1


def _candidates(labelled_docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count total good, rejected good and rejected bad documents per stratum and candidate.

    Each window partition has at most `THRESHOLD_STEPS + 1` rows, regardless of stratum size.
    """
    rejection_indices = F.array(*(rule.first_rejecting_rung() for rule in rules)).alias(
        "rungs"
    )
    active_rejection_indices = [
        F.when(_has_rule(i), F.col("rungs")[i]) for i in range(len(rules))
    ]
    rule_set_window = Window.partitionBy("stratum", "rule_set")
    return (
        labelled_docs.select("stratum", "good", rejection_indices)
        .groupBy("stratum", "rungs")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .withColumn(
            "rule_set", F.explode(F.sequence(F.lit(1), F.lit(2 ** len(rules) - 1)))
        )
        .groupBy(
            "stratum",
            "rule_set",
            F.array_min(F.array(*active_rejection_indices)).alias("rung"),
        )
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .select(
            "stratum",
            "rule_set",
            "rung",
            F.sum("good").over(rule_set_window).alias("n_good"),
            F.sum("good").over(rule_set_window.orderBy("rung")).alias("good_rejected"),
            F.sum("bad").over(rule_set_window.orderBy("rung")).alias("bad_rejected"),
        )
    )


def _select_best_certified(
    candidates: DataFrame, rules: Sequence[Rule], target: RiskTarget
) -> DataFrame:
    candidates = materialize(candidates)
    sample_sizes = candidates.select("stratum", "n_good").distinct()
    significance_level = (1 - target.confidence) / (
        max(sample_sizes.count(), 1) * (2 ** len(rules) - 1)
    )
    error_limits = with_max_allowed_errors(
        sample_sizes, target.false_rejection, significance_level
    )
    loss = target.cost * F.col("good_rejected") - F.col("bad_rejected")
    stat_columns = ("n_good", "allowed", "good_rejected", "bad_rejected")
    sort_key = F.struct(
        loss, F.bit_count("rule_set"), "rung", "rule_set", *stat_columns
    )
    thresholds = {
        rule.name: F.when(_has_rule(i), F.get(F.lit(rule.ladder), "rung"))
        for i, rule in enumerate(rules)
    }
    return (
        candidates.join(error_limits, ["stratum", "n_good"])
        .filter(
            (F.col("good_rejected") <= F.col("allowed"))
            & (F.col("rung") < THRESHOLD_STEPS)
            & (loss < 0)
        )
        .groupBy("stratum")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "stratum", *(f"best.{name}" for name in ("rule_set", "rung", *stat_columns))
        )
        .withColumns(thresholds)
    )


def with_max_allowed_errors(
    sample_sizes: DataFrame, rate: float, level: float
) -> DataFrame:
    """Add `allowed`, the largest k such that P(Binomial(n_good, rate) <= k) <= level.

    Rows with no such k are dropped. With at most k errors, the Clopper-Pearson upper bound on the
    error rate is at most `rate`.
    """
    n, k = F.col("n_good"), F.col("k")
    half_width = TAIL_DEVIATIONS * (F.sqrt(n * rate * (1 - rate)) + 4)
    min_k = F.greatest(F.floor(n * rate - half_width), F.lit(0))
    max_k = F.ceil(n * rate + half_width)
    log_ratio = F.log(F.try_divide((n - k + 1) * rate, k * (1 - rate)))
    partition_window = Window.partitionBy(*sample_sizes.columns)
    cumulative_window = partition_window.orderBy("k")
    return (
        sample_sizes.withColumn("k", F.explode(F.sequence(min_k, F.least(max_k, n))))
        .withColumn(
            "log_mass", F.sum(F.coalesce(log_ratio, F.lit(0.0))).over(cumulative_window)
        )
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(partition_window))
        )
        .withColumn(
            "tail",
            F.sum("mass").over(cumulative_window)
            / F.sum("mass").over(partition_window),
        )
        .filter(F.col("tail") <= level)
        .groupBy(*sample_sizes.columns)
        .agg(F.max("k").alias("allowed"))
    )
