"""Queries for warehouse tables, views and load checks over a data directory.

Table queries write the table to scratch storage and read it back.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewlens.domain import AS_OF, EMPLOYEE_NUMBER
from crewlens.operators.keys import with_surrogate_key
from crewlens.sources.scratch import scratch_folder
from crewlens.sources.store import Tables, TableStore
from crewlens.sources.tables import read_table
from crewlens.warehouse import load_checks, model, views
from crewlens.warehouse.derived import source_fields
from crewlens.warehouse.intake import accepted_employees
from crewlens.warehouse.workforce import Warehouse, staged_workforce


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department dimension with surrogate keys."""
    return _build_tables(spark, data_dir, model.DEPARTMENT).read(model.DEPARTMENT)


def dim_job_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job role dimension: one row per role and level, with level label and manager flag."""
    return _build_tables(spark, data_dir, model.JOB_ROLE).read(model.JOB_ROLE)


def dim_employee(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Build the employee dimension with age band, generation, retirement fields and attrition flag."""
    return _build_tables(spark, data_dir, model.EMPLOYEE, as_of=as_of).read(
        model.EMPLOYEE
    )


def dim_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the education dimension with each employee's education level and field."""
    return _build_tables(spark, data_dir, model.EDUCATION).read(model.EDUCATION)


def fact_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the satisfaction fact with each employee's baseline scores, percentages and labels."""
    return _build_tables(spark, data_dir, model.SATISFACTION).read(model.SATISFACTION)


def fact_movement(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Build the employee movement fact, joined to its job role and department dimensions."""
    dimensions = (model.DEPARTMENT, model.JOB_ROLE)
    tables = _build_tables(spark, data_dir, *dimensions, model.MOVEMENT, as_of=as_of)
    enriched = Warehouse(tables).with_members(tables.read(model.MOVEMENT), *dimensions)
    keys = model.COLUMNS[model.MOVEMENT][:4]
    measures = model.COLUMNS[model.MOVEMENT][4:]
    return enriched.select(
        *keys, "job_role_name", "job_level", "department_name", *measures
    )


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the legacy department and role ids for each staged row; unmatched ids are null."""
    resolved = model.resolve_keys(
        read_table(spark, data_dir, "stg_employee_raw"),
        read_table(spark, data_dir, "legacy_department"),
        read_table(spark, data_dir, "legacy_job_role"),
    )
    return resolved.select(
        EMPLOYEE_NUMBER,
        "department",
        "job_role",
        "job_level",
        "department_id",
        "job_role_id",
    )


def employee_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized view of all employees."""
    return views.employee_analytics(staged_workforce(spark, data_dir))


def attrition_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attrition analysis view."""
    return views.attrition_analysis(staged_workforce(spark, data_dir))


def compensation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compensation analysis view."""
    return views.compensation_analysis(staged_workforce(spark, data_dir))


def attrition_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per raw attrition value."""
    return load_checks.attrition_distribution(staged_workforce(spark, data_dir))


def generation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee count and mean age per generation."""
    return load_checks.generation_distribution(staged_workforce(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legacy satisfaction rows per environment score, with its percentage and label."""
    return load_checks.score_distribution(
        read_table(spark, data_dir, "legacy_satisfaction")
    )


def percent_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the job and environment satisfaction percentages for the legacy table."""
    satisfaction = read_table(spark, data_dir, "legacy_satisfaction")
    return load_checks.percent_summary(load_checks.with_percentages(satisfaction))


def _build_tables(
    spark: SparkSession, data_dir: str, *tables: str, as_of: date = AS_OF
) -> Tables:
    staged = read_table(spark, data_dir, "stg_employee_raw")
    fields = source_fields(
        column for table in tables for column in model.COLUMNS[table]
    )
    employees = accepted_employees(staged, fields)
    if set(tables) & set(model.NUMBERED_TABLES):
        employees = with_surrogate_key(
            employees, model.ROW_KEY, [EMPLOYEE_NUMBER], staged.count()
        )
    with TableStore(spark, scratch_folder(spark)).release() as release:
        model.write_tables(
            release, employees, model.bucket_count(staged), as_of, tables
        )
        model.check_foreign_keys(release)
    return release
