"""Derivation rules for warehouse columns.

Stored tables and queries that run directly on an extract share these rules, which keeps them
consistent. A column without a rule is passed through from the source record.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.domain import AS_OF
from crewlens.functions import attributes
from crewlens.functions.builders import scale_percent


def _identity(value: Column) -> Column:
    return value


def _if_both_not_null(value: Column, other: Column) -> Column:
    """Return `value`, or null if `other` is null, since role and level form a composite key."""
    return F.when(other.isNotNull(), value)


def _level_label(level: Column, role: Column) -> Column:
    return F.when(
        role.isNotNull() & level.isNotNull(), attributes.job_level_label(level)
    )


def _manager_flag(role: Column, level: Column) -> Column:
    return F.when(role.isNotNull() & level.isNotNull(), attributes.is_manager(role))


def _null_flag() -> Column:
    return F.lit(None).cast("int")


def _derivation_rules(as_of: date) -> dict[str, tuple]:
    """Map each derived column to a tuple of its transform followed by the transform's input fields."""
    return {
        "age_band": (attributes.age_band, "age"),
        "annual_income": (attributes.annual_income, "monthly_income"),
        "attrition_flag": (attributes.attrition_flag, "attrition"),
        "birth_year": (partial(attributes.birth_year, as_of=as_of), "age"),
        "compensation_level_label": (attributes.compensation_level, "monthly_income"),
        "date_movement": (
            partial(attributes.movement_date, as_of=as_of),
            "years_since_last_promotion",
            "attrition",
        ),
        "date_movement_flag": (_null_flag,),
        "department_name": (_identity, "department"),
        "distance_from_home_band": (attributes.distance_band, "distance_from_home"),
        "education_level": (_identity, "education"),
        "education_level_label": (attributes.education_label, "education"),
        "environment_satisfaction_label": (
            attributes.likert_label,
            "environment_satisfaction",
        ),
        "environment_satisfaction_pct": (scale_percent, "environment_satisfaction"),
        "generation": (partial(attributes.generation, as_of=as_of), "age"),
        "is_manager": (_manager_flag, "job_role", "job_level"),
        "job_involvement_label": (attributes.likert_label, "job_involvement"),
        "job_level": (_if_both_not_null, "job_level", "job_role"),
        "job_level_label": (_level_label, "job_level", "job_role"),
        "job_role_name": (_if_both_not_null, "job_role", "job_level"),
        "job_satisfaction_pct": (scale_percent, "job_satisfaction"),
        "performance_percent": (scale_percent, "performance_rating"),
        "performance_rating_label": (
            attributes.performance_label,
            "performance_rating",
        ),
        "relationship_satisfaction_label": (
            attributes.likert_label,
            "relationship_satisfaction",
        ),
        "retire_in_5yrs_flag_bit": (attributes.retire_within, "age"),
        "retire_in_5yrs_flag_varchar": (attributes.retire_within_label, "age"),
        "retirement_risk": (attributes.retirement_risk, "age"),
        "tenure_category": (attributes.tenure_category, "years_at_company"),
        "work_life_balance_label": (attributes.work_life_label, "work_life_balance"),
        "years_to_retirement": (attributes.years_to_retirement, "age"),
    }


def source_fields(columns: Iterable[str]) -> set[str]:
    """Return the source fields that `derive_columns` needs for the given warehouse columns."""
    rules = _derivation_rules(AS_OF)
    return {
        field
        for name in columns
        for field in (rules[name][1:] if name in rules else [name])
    }


def derive_columns(
    employees: DataFrame, columns: Iterable[str], as_of: date = AS_OF
) -> DataFrame:
    """Project employee records onto the named warehouse columns."""
    rules = _derivation_rules(as_of)

    def build_column(name: str) -> Column:
        transform, *fields = rules[name]
        return transform(*map(F.col, fields)).alias(name)

    return employees.select(
        *[build_column(name) if name in rules else name for name in columns]
    )
