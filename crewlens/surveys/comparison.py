"""The four views comparing baseline and follow-up survey waves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.domain import ENVIRONMENT, EMPLOYEE_NUMBER, PERCENT_SCORES, SCORES, Score
from crewlens.functions.builders import label, scale_percent
from crewlens.functions.scores import improvement_status, score_means, score_total
from crewlens.warehouse.workforce import PLACEMENT_COLUMNS, Workforce

SIDES = ("before", "after")
BEFORE_COLUMNS = tuple(f"{score.short}_before" for score in SCORES)
AFTER_COLUMNS = tuple(f"{score.short}_after" for score in SCORES)

RESPONDENT_COLUMNS = (
    "age",
    "age_band",
    "gender",
    "marital_status",
    "generation",
    "department_name",
    "job_role_name",
    "job_level",
    "job_level_label",
    "is_manager",
)
DISTRIBUTION_COLUMNS = tuple(
    f"{ENVIRONMENT.short}_{name.lower().replace(' ', '_')}"
    for name in ENVIRONMENT.labels
)


def score_delta(score: Score) -> Column:
    """Return a response pair's change in one score as a long, or null if either value is null."""
    return F.col(f"{score.short}_after").cast("long") - F.col(f"{score.short}_before")


def total_delta() -> Column:
    """Return a pair's total change across all five scores as a long, or null if any value is null."""
    return score_total(AFTER_COLUMNS) - score_total(BEFORE_COLUMNS)


def delta_columns() -> list[Column]:
    return [score_delta(s).try_cast("int").alias(f"{s.short}_delta") for s in SCORES]


def wave_comparison(workforce: Workforce) -> DataFrame:
    """Return before and after scores for each response pair, with deltas, labels and percentages."""
    labels = [
        label(F.col(f"{score.short}_{period}"), score.labels).alias(
            f"{score.short}_label_{period}"
        )
        for score in SCORES
        for period in SIDES
    ]
    percentages = []
    for score in PERCENT_SCORES:
        before, after = (
            scale_percent(F.col(f"{score.short}_{period}")) for period in SIDES
        )
        percentages += [
            before.alias(f"{score.short}_pct_before"),
            after.alias(f"{score.short}_pct_after"),
            (after - before).alias(f"{score.short}_pct_delta"),
        ]
    return workforce.pairs(*RESPONDENT_COLUMNS).select(
        EMPLOYEE_NUMBER,
        *RESPONDENT_COLUMNS,
        *BEFORE_COLUMNS,
        *AFTER_COLUMNS,
        *delta_columns(),
        *labels,
        *percentages,
    )


def wave_improvements(workforce: Workforce) -> DataFrame:
    """Return the total score change and improvement status for each response pair."""
    return workforce.pairs("age", "gender").select(
        EMPLOYEE_NUMBER,
        "age",
        "gender",
        *PLACEMENT_COLUMNS,
        total_delta().try_cast("int").alias("total_delta"),
        improvement_status(total_delta()).alias("improvement_status"),
    )


def wave_department_stats(workforce: Workforce) -> DataFrame:
    """Return counts, mean scores and the environment score distribution per department and wave.

    Includes both paired and unpaired responses.
    """
    rating_counts = [
        F.count_if(F.col(ENVIRONMENT.column) == rating).alias(name)
        for rating, name in enumerate(DISTRIBUTION_COLUMNS, start=1)
    ]
    responses = workforce.responses("department_name").filter(
        "department_name IS NOT NULL"
    )
    return responses.groupBy("department_name", "survey_type").agg(
        *_wave_aggregates(), *rating_counts
    )


def wave_generation_stats(workforce: Workforce) -> DataFrame:
    """Return counts and mean scores per generation and wave, including unpaired responses."""
    responses = workforce.responses("generation")
    return responses.groupBy("generation", "survey_type").agg(*_wave_aggregates())


def wave_department_report(department_stats: DataFrame) -> DataFrame:
    """Format `wave_department_stats` with means to 2 decimals, sorted by department and wave."""
    means = [F.col(f"avg_{score.short}").try_cast("decimal(5,2)") for score in SCORES]
    report = department_stats.select(
        "department_name", "survey_type", "employee_count", *means
    )
    return report.orderBy("department_name", "survey_type")


def _wave_aggregates() -> list[Column]:
    percent_means = [
        F.avg(scale_percent(F.col(score.column)).cast("double")).alias(
            f"avg_{score.short}_pct"
        )
        for score in PERCENT_SCORES
    ]
    return [F.count("*").alias("employee_count"), *score_means(), *percent_means]
