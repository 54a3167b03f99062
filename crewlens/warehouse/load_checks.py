"""Distributions for sanity-checking a load or a backfill."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewlens.domain import ENVIRONMENT, PERCENT_SCORES, Score
from crewlens.functions.builders import label, scale_percent
from crewlens.operators.frequencies import value_distribution
from crewlens.operators.reshaping import explode_records
from crewlens.warehouse.workforce import Workforce

PERCENT_COLUMNS = tuple(f"{score.column}_pct" for score in PERCENT_SCORES)


def attrition_distribution(workforce: Workforce) -> DataFrame:
    """Count employees per raw attrition value to reveal inconsistent spellings."""
    return value_distribution(
        workforce.employees("attrition"), "attrition", "employee_count"
    )


def generation_distribution(workforce: Workforce) -> DataFrame:
    """Return employee count and mean age in whole years per generation, ranked youngest first."""
    return (
        workforce.employees("generation", "age")
        .groupBy("generation")
        .agg(
            F.count("*").alias("employee_count"),
            F.expr("int(sum(age) div count(age))").alias("avg_age"),
        )
        .withColumn("rank_no", F.row_number().over(Window.orderBy("avg_age")))
    )


def score_distribution(
    satisfaction: DataFrame, score: Score = ENVIRONMENT
) -> DataFrame:
    """Count rows per score value, including the value's scaled percentage and label."""
    score_value = F.col(score.column)
    return satisfaction.groupBy(score_value).agg(
        scale_percent(score_value).alias(f"{score.column}_pct"),
        label(score_value, score.labels).alias(f"{score.column}_label"),
        F.count("*").alias("row_count"),
    )


def with_percentages(satisfaction: DataFrame) -> DataFrame:
    """Add the percentage columns to a table that was deployed without them."""
    return satisfaction.withColumns(
        {
            f"{score.column}_pct": scale_percent(F.col(score.column))
            for score in PERCENT_SCORES
        }
    )


def percent_summary(
    satisfaction: DataFrame, columns: Sequence[str] = PERCENT_COLUMNS
) -> DataFrame:
    """Return the mean, minimum and maximum of each percentage column."""

    def build_summary_stats(name: str) -> dict:
        return {
            "metric": name,
            "avg_pct": F.avg(F.col(name).cast("double")),
            "min_pct": F.min(name),
            "max_pct": F.max(name),
        }

    return satisfaction.agg(explode_records(map(build_summary_stats, columns)))
