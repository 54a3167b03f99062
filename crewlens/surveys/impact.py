"""Initiative impact metrics, computed from the response pairs returned by `Workforce.pairs`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.domain import ENVIRONMENT, EMPLOYEE_NUMBER, SCORES, Score
from crewlens.functions.arithmetic import percent
from crewlens.functions.scores import improvement_status, all_scores_valid
from crewlens.functions.student_t import t_critical
from crewlens.operators.frequencies import value_distribution
from crewlens.operators.profiling import top_n_rows
from crewlens.operators.reshaping import (
    OVERALL,
    explode_records,
    group_by_segment,
    union_with_label,
)
from crewlens.surveys.comparison import (
    AFTER_COLUMNS,
    BEFORE_COLUMNS,
    delta_columns,
    score_delta,
    total_delta,
)
from crewlens.warehouse.workforce import PLACEMENT_COLUMNS

CHANGE_DIRECTIONS = ("improved", "unchanged", "deteriorated")


def initiative_impact(pairs: DataFrame) -> DataFrame:
    """Return each score's before and after means and its pair counts by direction of change."""
    score_stats = pairs.agg(
        explode_records({"metric": s.title} | _change_aggregates(s) for s in SCORES)
    )
    delta = F.col("avg_after") - F.col("avg_before")
    return score_stats.select(
        "metric",
        "pair_count",
        "avg_before",
        "avg_after",
        delta.alias("delta"),
        percent(delta, "avg_before").alias("change_pct"),
        *CHANGE_DIRECTIONS,
        *[
            percent(direction, "pair_count").alias(f"{direction}_pct")
            for direction in CHANGE_DIRECTIONS
        ],
    )


def change_summary(pairs: DataFrame, score: Score = ENVIRONMENT) -> DataFrame:
    """Summarize one score's change in a single row, rounding the change in mean to 2 decimals."""
    aggregates = _change_aggregates(score)
    change = (aggregates["avg_after"] - aggregates["avg_before"]).try_cast(
        "decimal(5,2)"
    )
    counts = [
        aggregates[name].alias(name) for name in ("pair_count", *CHANGE_DIRECTIONS)
    ]
    return pairs.agg(*counts, change.alias("avg_change"))


def change_significance(pairs: DataFrame, level: float = 0.95) -> DataFrame:
    """Test each score's mean change for statistical significance, overall and per department.

    Uses a paired t confidence interval over valid scores. Multiple responses from one employee
    are not independent, so their changes are averaged into a single observation.
    """
    employee_deltas = pairs.groupBy(EMPLOYEE_NUMBER, "department_name").agg(
        *[
            F.avg(F.when(all_scores_valid(pair_cols), score_delta(score))).alias(
                score.short
            )
            for score, *pair_cols in zip(
                SCORES, BEFORE_COLUMNS, AFTER_COLUMNS, strict=True
            )
        ]
    )
    aggregates = explode_records(
        {
            "metric": score.column,
            "respondents": F.count(score.short),
            "avg_delta": F.avg(score.short),
            "sd_delta": F.stddev_samp(score.short),
        }
        for score in SCORES
    )
    deltas = employee_deltas.withColumnRenamed("department_name", "department")
    sample_size = F.col("respondents")
    mean = F.col("avg_delta")
    margin = t_critical(sample_size - 1, level) * F.try_divide(
        "sd_delta", F.sqrt(sample_size)
    )
    significance_cols = {
        "lower_bound": mean - margin,
        "upper_bound": mean + margin,
        "is_significant": F.abs(mean) > margin,
    }
    return (
        group_by_segment(deltas, OVERALL, "department")
        .agg(aggregates)
        .withColumns(significance_cols)
    )


def improvement_distribution(pairs: DataFrame) -> DataFrame:
    """Count response pairs by improvement status, based on the total of all five scores."""
    statuses = pairs.select(
        improvement_status(total_delta()).alias("improvement_status")
    )
    return value_distribution(statuses, "improvement_status", "employee_count")


def department_impact(pairs: DataFrame) -> DataFrame:
    """Return pair counts by direction of change and the mean total score change per department."""
    delta = F.col("total_delta")
    improved = F.count_if(delta > 0)
    deteriorated = F.count_if(delta < 0)
    return (
        pairs.withColumn("total_delta", total_delta())
        .groupBy("department_name")
        .agg(
            F.count("*").alias("pair_count"),
            improved.alias("improved"),
            deteriorated.alias("deteriorated"),
            (F.count("*") - improved - deteriorated).alias("no_change"),
            F.avg(delta).alias("avg_total_delta"),
        )
    )


def top_movers(pairs: DataFrame, limit: int = 10, valid_only: bool = True) -> DataFrame:
    """Return the top and bottom `limit` response pairs by total score change.

    By default, only pairs with all ten scores in range are ranked, since an invalid value like 99
    would outrank any real change. If `valid_only` is False, null totals sort lowest.
    """
    if valid_only:
        pairs = pairs.filter(all_scores_valid(BEFORE_COLUMNS + AFTER_COLUMNS))
    total = total_delta().try_cast("int").alias("total_delta")
    deltas = pairs.select(EMPLOYEE_NUMBER, *PLACEMENT_COLUMNS, *delta_columns(), total)
    tiebreakers = [
        F.col(EMPLOYEE_NUMBER),
        *(F.col(f"{score.short}_delta") for score in SCORES),
    ]
    sort_orders = {
        "improved": F.desc("total_delta"),
        "deteriorated": F.asc("total_delta"),
    }
    rankings = {
        name: top_n_rows(deltas, limit, [order, *tiebreakers])
        for name, order in sort_orders.items()
    }
    return union_with_label(rankings, "direction")


def score_transitions(pairs: DataFrame) -> DataFrame:
    """Count rating transitions per score, with their share of pairs that have the same baseline."""
    transitions = explode_records(
        {
            "metric": score.column,
            "score_before": F.col(before),
            "score_after": F.col(after),
        }
        for score, before, after in zip(
            SCORES, BEFORE_COLUMNS, AFTER_COLUMNS, strict=True
        )
    )
    baseline_window = Window.partitionBy("metric", "score_before")
    return (
        pairs.select(transitions)
        .filter(all_scores_valid(["score_before", "score_after"]))
        .groupBy("metric", "score_before", "score_after")
        .agg(F.count("*").alias("pair_count"))
        .withColumn(
            "share", F.col("pair_count") / F.sum("pair_count").over(baseline_window)
        )
    )


def _change_aggregates(score: Score) -> dict[str, Column]:
    delta = score_delta(score)
    return {
        "pair_count": F.count("*"),
        "avg_before": F.avg(f"{score.short}_before"),
        "avg_after": F.avg(f"{score.short}_after"),
        "improved": F.count_if(delta > 0),
        "unchanged": F.count_if(delta == 0),
        "deteriorated": F.count_if(delta < 0),
    }
