"""Derived employee attributes used by the warehouse.

Source values are not validated, so arithmetic is done in 64 bits and narrowed with `try_cast`. For
example, a birth year that overflows becomes null instead of failing the load.
"""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.domain import (
    AS_OF,
    RETIREMENT_AGE,
    RETIREMENT_HORIZON,
    SATISFACTION_LABELS,
    WORK_LIFE_LABELS,
)
from crewlens.functions.builders import band, flag, label

# Labels for 1-based codes.
JOB_LEVELS = ("Associate", "Specialist", "Expert", "Lead", "Principal")
EDUCATION_LEVELS = ("Below College", "College", "Bachelor", "Master", "Doctor")
PERFORMANCE_RATINGS = ("Low", "Good", "Excellent", "Outstanding")

# Band labels mapped to their inclusive lower bounds.
AGE_BANDS = {"18-19": 18, "20-29": 20, "30-39": 30, "40-49": 40, "50-59": 50, "60+": 60}
GENERATIONS = {
    "Baby Boomers": 1946,
    "Generation X": 1965,
    "Millennials": 1981,
    "Generation Z": 1997,
    "Generation Alpha": 2011,
    "Generation Beta": 2025,
}
DISTANCE_BANDS = {"Near (0-5)": 0, "Medium (6-15)": 6, "Far (>15)": 16}
TENURE_STAGES = {
    "New Hire (0-1)": 0,
    "Early (2-5)": 2,
    "Mid (6-10)": 6,
    "Senior (11+)": 11,
}
PAY_LEVELS = {"Low": -math.inf, "Medium": 3000, "High": 8001}

# Keywords that identify a management role.
MANAGEMENT_KEYWORDS = ("Manager", "Director")


def job_level_label(level: Column) -> Column:
    return label(level, JOB_LEVELS)


def education_label(level: Column) -> Column:
    return label(level, EDUCATION_LEVELS)


def performance_label(rating: Column) -> Column:
    return label(rating, PERFORMANCE_RATINGS)


def likert_label(score: Column) -> Column:
    return label(score, SATISFACTION_LABELS)


def work_life_label(score: Column) -> Column:
    return label(score, WORK_LIFE_LABELS)


def age_band(age: Column) -> Column:
    return band(age, AGE_BANDS)


def distance_band(distance: Column) -> Column:
    return band(distance, DISTANCE_BANDS)


def tenure_category(years_at_company: Column) -> Column:
    return band(years_at_company, TENURE_STAGES)


def compensation_level(monthly_income: Column) -> Column:
    return band(monthly_income, PAY_LEVELS)


def annual_income(monthly_income: Column) -> Column:
    return monthly_income.cast("long") * 12


def is_manager(role: Column) -> Column:
    """Return 1 if the role name contains a management keyword (case-insensitive), else 0."""
    return flag(role.rlike("(?i)" + "|".join(MANAGEMENT_KEYWORDS)))


def attrition_flag(attrition: Column) -> Column:
    """Return 1 for 'Yes', ignoring case and trailing spaces, and 0 for any other value or null."""
    return flag(attrition.rlike(r"(?i)\Ayes *\z"))


def birth_year(age: Column, as_of: date = AS_OF) -> Column:
    return (as_of.year - age.cast("long")).try_cast("int")


def generation(age: Column, as_of: date = AS_OF) -> Column:
    """Return the generation of someone who is `age` years old in the year of `as_of`."""
    return band(as_of.year - age.cast("long"), GENERATIONS)


def retirement_risk(age: Column, retirement_age: int = RETIREMENT_AGE) -> Column:
    """Return 1 if `age` is at or above the retirement age, else 0."""
    return flag(age >= retirement_age)


def years_to_retirement(age: Column, retirement_age: int = RETIREMENT_AGE) -> Column:
    """Return the years until retirement, negative for employees past the retirement age."""
    return (retirement_age - age.cast("long")).try_cast("int")


def retire_within(
    age: Column, horizon: int = RETIREMENT_HORIZON, retirement_age: int = RETIREMENT_AGE
) -> Column:
    """Return 1 if retirement is 0 to `horizon` years away. Employees past retirement age get 0."""
    return flag(age.between(retirement_age - horizon, retirement_age))


def retire_within_label(age: Column, horizon: int = RETIREMENT_HORIZON) -> Column:
    return F.when(
        retire_within(age, horizon) == 1, f"Within {horizon} years"
    ).otherwise("No")


def movement_date(
    years_since_promotion: Column, attrition: Column, as_of: date = AS_OF
) -> Column:
    """Return the last promotion date, or null for leavers and dates outside years 1 to 9999."""
    in_date_range = years_since_promotion.between(
        as_of.year - date.max.year, as_of.year - date.min.year
    )
    return F.when(
        in_date_range & (attrition_flag(attrition) == 0),
        F.add_months(F.lit(as_of), years_since_promotion * -12),
    )


def years_since(day: Column, as_of: date = AS_OF) -> Column:
    """Count calendar-year boundaries between `day` and `as_of`, so Dec 31 to Jan 1 counts as 1."""
    return as_of.year - F.year(day)
