"""Data quality audits for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.operators import constraints, profiling
from crewlens.operators.constraints import Key
from crewlens.operators.reshaping import union_with_label
from crewlens.quality import movement_dates, plausibility
from crewlens.sources.tables import read_table, read_tables
from crewlens.warehouse.workforce import staged_workforce

ONE_ROW_PER_EMPLOYEE = (
    "stg_employee_raw",
    "stg_survey_raw",
    "legacy_movement",
    "legacy_satisfaction",
)
DELIVERED_TABLES = (
    "stg_employee_raw",
    "stg_survey_raw",
    "employee_updates",
    "pulse_responses",
)

EMPLOYEE_KEY = Key("employees", EMPLOYEE_NUMBER)
FOREIGN_KEYS = {
    Key("stg_survey_raw", EMPLOYEE_NUMBER): EMPLOYEE_KEY,
    Key("pulse_responses", EMPLOYEE_NUMBER): EMPLOYEE_KEY,
    Key("legacy_movement", EMPLOYEE_NUMBER): EMPLOYEE_KEY,
    Key("legacy_satisfaction", EMPLOYEE_NUMBER): EMPLOYEE_KEY,
    Key("legacy_movement", "job_role_id"): Key("legacy_job_role", "job_role_id"),
    Key("legacy_movement", "department_id"): Key("legacy_department", "department_id"),
}

# Warehouse constraints on staged rows: non-nullable columns and maximum string lengths.
NOT_NULL = {
    "stg_employee_raw": (EMPLOYEE_NUMBER, "age"),
    "stg_survey_raw": (EMPLOYEE_NUMBER, "datasurvey"),
}
MAX_LENGTH = {
    "stg_employee_raw": {
        "attrition": 10,
        "business_travel": 50,
        "department": 100,
        "education_field": 100,
        "gender": 20,
        "job_role": 100,
        "marital_status": 50,
        "over18": 5,
        "over_time": 10,
    }
}


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate employee numbers in tables that should have one row per employee."""
    tables = read_tables(spark, data_dir, *ONE_ROW_PER_EMPLOYEE)
    violations = constraints.find_key_violations(
        tables, [Key(name, EMPLOYEE_NUMBER) for name in tables]
    )
    return violations.withColumnRenamed("key_value", EMPLOYEE_NUMBER).drop(
        "column_name"
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference a missing employee, job role or department."""
    table_names = {
        key.table
        for pair in FOREIGN_KEYS.items()
        for key in pair
        if key != EMPLOYEE_KEY
    }
    tables = read_tables(spark, data_dir, *table_names)
    tables[EMPLOYEE_KEY.table] = staged_workforce(spark, data_dir).employees()
    return constraints.orphans(tables, FOREIGN_KEYS)


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each not-null or maximum-length constraint."""
    reports = {
        name: constraints.count_rule_violations(
            df, NOT_NULL[name], MAX_LENGTH.get(name)
        )
        for name, df in read_tables(spark, data_dir, *NOT_NULL).items()
    }
    return union_with_label(reports, "table_name")


def audit_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows with out-of-range codes or inconsistent career histories, per rule."""
    return plausibility.implausible_values(
        read_table(spark, data_dir, "stg_employee_raw")
    )


def audit_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values that differ from a more frequent one only in case or padding."""
    return plausibility.spelling_variants(
        read_table(spark, data_dir, "stg_employee_raw")
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicate rows in the staging tables and the update and pulse feeds."""
    tables = read_tables(spark, data_dir, *DELIVERED_TABLES)
    return union_with_label(
        {name: profiling.duplicate_rows(df) for name, df in tables.items()},
        "table_name",
    )


def audit_movement_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each legacy movement date against the stored years since last promotion."""
    movement = read_table(spark, data_dir, "legacy_movement")
    return movement_dates.movement_years(movement, staged_workforce(spark, data_dir))


def audit_time_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy movement dates that have a time component."""
    return movement_dates.time_components(
        read_table(spark, data_dir, "legacy_movement")
    )


def movement_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, minimum and maximum of the legacy movement dates."""
    return movement_dates.date_range(read_table(spark, data_dir, "legacy_movement"))
