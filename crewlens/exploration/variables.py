"""Variable and cohort definitions for the exploratory analysis.

The analysis uses the raw extract without deduplication. Only the exact attrition values 'Yes' and
'No' identify leavers and stayers, whereas the warehouse matches them more leniently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from crewlens.functions.builders import first_match
from crewlens.operators import profiling
from crewlens.sources.schemas import EMPLOYEE

LEFT, STAYED = "Yes", "No"
OVERALL_COHORT = "all"
COHORTS = {"leavers": LEFT, "stayers": STAYED}

# Categorical columns, including those stored as numeric codes.
CATEGORICAL_VARIABLES = (
    "attrition",
    "gender",
    "department",
    "marital_status",
    "job_role",
    "job_level",
    "job_satisfaction",
    "work_life_balance",
    "performance_rating",
)
# Bookkeeping columns that are expected to be constant.
BOOKKEEPING_COLUMNS = ("employee_count", "standard_hours")
NUMERIC_VARIABLES = tuple(
    field.name
    for field in EMPLOYEE
    if isinstance(field.dataType, NumericType)
    and field.name not in CATEGORICAL_VARIABLES + BOOKKEEPING_COLUMNS
)


def has_left() -> Column:
    """Return whether the employee has left, or null if `attrition` is null."""
    return F.col("attrition") == LEFT


def attrition_target() -> Column:
    """Encode attrition as 1 or 0 for use in correlations, preserving nulls."""
    return has_left().cast("int")


def cohort() -> Column:
    """Return the cohort label: 'leavers', 'stayers' or null."""
    return first_match(
        {name: F.col("attrition") == value for name, value in COHORTS.items()}
    )


def filter_cohort(extract: DataFrame, name: str) -> DataFrame:
    return extract.filter(F.col("attrition") == COHORTS[name])


def with_cohorts(extract: DataFrame) -> DataFrame:
    """Explode each row into 'all' and its own `cohort`, so one groupBy covers all three cohorts."""
    cohort_names = F.explode(F.array(F.lit(OVERALL_COHORT), cohort()))
    return extract.withColumn("cohort", cohort_names).filter("cohort IS NOT NULL")


def prepare(extract: DataFrame) -> DataFrame:
    """Drop the constant columns and mark the categorical ones."""
    non_constant = profiling.drop_constant_columns(extract)
    return profiling.mark_categorical(non_constant, CATEGORICAL_VARIABLES)


def build_cohort_tables(extract: DataFrame) -> dict[str, DataFrame]:
    """Build a numeric and a categorical table per cohort, keyed by names like 'leavers_numeric'.

    A table is omitted if all of its columns are constant in the extract.
    """
    prepared = prepare(extract)
    marked = profiling.mark_categorical(extract, CATEGORICAL_VARIABLES)
    return {
        f"{name}_{role}": filter_cohort(marked, name).select(*columns)
        for name in COHORTS
        for role in (profiling.NUMERIC, profiling.CATEGORICAL)
        if (columns := profiling.columns_with_role(prepared, role))
    }


def assign_cohorts(extract: DataFrame) -> DataFrame:
    """Return each row's cohort and attrition target, with categorical columns cast to string."""
    return extract.select(
        "employee_number",
        cohort().alias("cohort"),
        attrition_target().alias("attrition_target"),
        *[F.col(name).cast("string") for name in CATEGORICAL_VARIABLES],
    )
