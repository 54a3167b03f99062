"""Metrics for the dashboard's well-being page: satisfaction and performance of active employees."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.dashboard.segments import group_by_dimensions
from crewlens.domain import SCALE_MAX, SCALE_MIN, SCORE_COLUMNS
from crewlens.functions.arithmetic import pearson, percent
from crewlens.functions.scores import score_means
from crewlens.operators.reshaping import explode_records
from crewlens.surveys import impact
from crewlens.warehouse.workforce import Workforce

MIN_SATISFIED_SCORE = 3
RATING = "performance_rating"


def satisfaction_split(
    workforce: Workforce, threshold: int = MIN_SATISFIED_SCORE
) -> DataFrame:
    """Count satisfied, dissatisfied and unrated (no valid answer) employees for each score."""

    def build_aggregates(score: str) -> dict:
        satisfied = F.count_if(F.col(score).between(threshold, SCALE_MAX))
        rated = F.count_if(F.col(score).between(SCALE_MIN, SCALE_MAX))
        return {
            "metric": score,
            "satisfied": satisfied,
            "dissatisfied": rated - satisfied,
            "unrated": F.count("*") - rated,
            "satisfied_pct": percent(satisfied, rated),
        }

    return workforce.active(*SCORE_COLUMNS).agg(
        explode_records(map(build_aggregates, SCORE_COLUMNS))
    )


def satisfaction_by_segment(workforce: Workforce) -> DataFrame:
    """Return mean survey scores by department, gender, generation, role and tenure."""
    dimensions = (
        "department_name",
        "gender",
        "generation",
        "job_role_name",
        "tenure_category",
    )
    active = workforce.active(*SCORE_COLUMNS, *dimensions)
    return group_by_dimensions(active, *dimensions).agg(
        F.count("*").alias("headcount"), *score_means()
    )


def satisfaction_vs_performance(workforce: Workforce) -> DataFrame:
    """Return each score's mean by rating and its overall correlation with the rating."""
    active = workforce.active(RATING, *SCORE_COLUMNS)
    answers = active.unpivot(RATING, list(SCORE_COLUMNS), "metric", "score").dropna()
    return _aggregate_by_rating(
        answers, ["metric"], "score", F.avg("score").alias("avg_score")
    )


def pay_vs_performance(workforce: Workforce) -> DataFrame:
    """Return mean raise and income by performance rating, and the raise-rating correlation."""
    pay_cols = ("percent_salary_hike", "monthly_income")
    means = [F.avg(name).alias(f"avg_{name}") for name in pay_cols]
    return _aggregate_by_rating(
        workforce.active(RATING, *pay_cols), [], "percent_salary_hike", *means
    )


def initiative_impact(
    workforce: Workforce, pairs: DataFrame | None = None
) -> DataFrame:
    """Compare each score before and after the initiative, using precomputed `pairs` if given."""
    return impact.initiative_impact(workforce.pairs() if pairs is None else pairs)


def _aggregate_by_rating(
    df: DataFrame, by: list[str], corr_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by rating, taking the overall correlation from a grouping-set subtotal."""
    grouped = (
        df.withColumn("_rating", F.col(RATING))
        .groupingSets([[*by, RATING], by], *by, RATING)
        .agg(
            F.count("*").alias("headcount"),
            *aggregates,
            pearson(corr_col, "_rating").alias("overall_r"),
            (F.grouping(RATING) == 1).alias("_is_subtotal"),
        )
    )
    overall_r = F.max(F.when(F.col("_is_subtotal"), F.col("overall_r"))).over(
        Window.partitionBy(*by)
    )
    return (
        grouped.withColumn("overall_r", overall_r)
        .filter("NOT _is_subtotal")
        .drop("_is_subtotal")
    )
