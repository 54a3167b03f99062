"""Diversity metrics for active employees: gender balance, pay, age distribution and retirement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.dashboard.segments import group_by_dimensions
from crewlens.domain import FEMALE, MALE
from crewlens.functions.arithmetic import percent, percent_of_total
from crewlens.operators.reshaping import OVERALL
from crewlens.warehouse.workforce import PLACEMENT_COLUMNS, Workforce

FEMALE_TARGET_PCT = 50


def gender_parity(
    workforce: Workforce, target_pct: float = FEMALE_TARGET_PCT
) -> DataFrame:
    """Compute the share of women and the gap to target: overall, by level and by department."""
    active = workforce.active("gender", "job_level", "department_name")
    headcount = F.count("*")
    female_count = F.count_if(_is_gender(FEMALE))
    male_count = F.count_if(_is_gender(MALE))
    return group_by_dimensions(active, OVERALL, "job_level", "department_name").agg(
        headcount.alias("headcount"),
        female_count.alias("female_count"),
        male_count.alias("male_count"),
        (headcount - female_count - male_count).alias("other_count"),
        percent(female_count, headcount).alias("female_pct"),
        (percent(female_count, headcount) - target_pct).alias("gap_points"),
    )


def gender_pay_gap(workforce: Workforce, by: str = "job_role_name") -> DataFrame:
    """Compute mean pay of women and men per group. The gap is a percentage of the men's mean."""
    income = F.col("monthly_income")
    eligible = workforce.active(by, "gender", "monthly_income").filter(
        income.isNotNull() & (_is_gender(FEMALE) | _is_gender(MALE))
    )
    female_mean, male_mean = (
        F.avg(F.when(_is_gender(gender), income)) for gender in (FEMALE, MALE)
    )
    return eligible.groupBy(by).agg(
        F.count_if(_is_gender(FEMALE)).alias("female_count"),
        F.count_if(_is_gender(MALE)).alias("male_count"),
        female_mean.alias("avg_female_income"),
        male_mean.alias("avg_male_income"),
        percent(male_mean - female_mean, male_mean).alias("gap_pct"),
    )


def gender_progression(workforce: Workforce) -> DataFrame:
    """Compute manager share and mean level, years since promotion and years in role by gender."""
    career_columns = (
        "job_level",
        "years_since_last_promotion",
        "years_in_current_role",
    )
    return (
        workforce.active("gender", "is_manager", *career_columns)
        .groupBy("gender")
        .agg(
            F.count("*").alias("headcount"),
            *[F.avg(name).alias(f"avg_{name}") for name in career_columns],
            percent(F.count_if(F.col("is_manager") == 1), F.count("*")).alias(
                "manager_pct"
            ),
        )
    )


def workforce_composition(workforce: Workforce) -> DataFrame:
    """Compute headcount, share and mean age by level, generation and age band."""
    dimensions = ("job_level", "generation", "age_band")
    segment_stats = group_by_dimensions(
        workforce.active("age", *dimensions), *dimensions
    ).agg(F.count("*").alias("headcount"), F.avg("age").alias("avg_age"))
    share = percent_of_total("headcount", "dimension").alias("share_pct")
    return segment_stats.select("dimension", "segment", "headcount", share, "avg_age")


def retirement_exposure(workforce: Workforce) -> DataFrame:
    """Count staff retiring within five years or already eligible: overall, by department and by role."""
    active = workforce.active(
        "retire_in_5yrs_flag_bit", "retirement_risk", *PLACEMENT_COLUMNS
    )
    retiring_soon = F.sum("retire_in_5yrs_flag_bit")
    return group_by_dimensions(active, OVERALL, *PLACEMENT_COLUMNS).agg(
        F.count("*").alias("headcount"),
        retiring_soon.alias("retiring_soon"),
        percent(retiring_soon, F.count("*")).alias("retiring_soon_pct"),
        F.sum("retirement_risk").alias("at_retirement_age"),
    )


def _is_gender(gender: str) -> Column:
    return F.col("gender") == gender
