"""Merge queries over a data directory. Each merge writes to scratch space and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.changes import jobs, spells, timeline
from crewlens.changes.differences import diff_employees
from crewlens.operators.reshaping import union_with_label
from crewlens.sources.scratch import scratch_folder
from crewlens.sources.staging import stage_employees
from crewlens.sources.store import TableStore
from crewlens.sources.tables import read_table, table_path
from crewlens.warehouse.intake import accepted_employees
from crewlens.warehouse.model import DEPARTMENT, JOB_ROLE


def employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees after applying the change feed's inserts, updates and deletes."""
    return jobs.merge_change_feed(
        read_table(spark, data_dir, "stg_employee_raw"),
        read_table(spark, data_dir, "employee_updates"),
        scratch_folder(spark),
    )


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged department and job role dimensions. New members have a null `legacy_id`."""
    departments = read_table(spark, data_dir, "legacy_department")
    roles = read_table(spark, data_dir, "legacy_job_role")
    staged = read_table(spark, data_dir, "stg_employee_raw")
    merged = jobs.merge_dimensions(staged, departments, roles, scratch_folder(spark))

    def select_members(
        dimension: DataFrame, legacy_dimension: DataFrame, prefix: str
    ) -> DataFrame:
        key = F.col(f"{prefix}_id")
        is_legacy = key <= legacy_dimension.agg(F.max(key)).scalar()
        return dimension.select(
            F.col(f"{prefix}_name").alias("member_name"),
            "job_level",
            F.when(is_legacy, key).alias("legacy_id"),
            key.alias("member_id"),
        )

    merged_departments = merged.read(DEPARTMENT).withColumn(
        "job_level", F.lit(None).cast("int")
    )
    members_by_dimension = {
        "department": select_members(merged_departments, departments, "department"),
        "job_role": select_members(merged.read(JOB_ROLE), roles, "job_role"),
    }
    return union_with_label(members_by_dimension, "dimension")


def survey_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged survey with corrected responses replacing the originals."""
    return jobs.merge_survey_corrections(
        read_table(spark, data_dir, "stg_survey_raw"),
        table_path(data_dir, "survey_csv_lines"),
        scratch_folder(spark),
    )


def movement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's effective-dated history of department, role and level."""
    return jobs.write_movement_history(
        read_table(spark, data_dir, "stg_employee_raw"),
        read_table(spark, data_dir, "employee_updates"),
        scratch_folder(spark),
    )


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers by source and destination department."""
    return spells.count_department_transfers(movement_history(spark, data_dir))


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly headcount per department, reconciled with hires, transfers and exits."""
    return jobs.write_monthly_turnover(
        read_table(spark, data_dir, "stg_employee_raw"),
        read_table(spark, data_dir, "employee_updates"),
        scratch_folder(spark),
    )


def responses_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each pulse response with the employee's status and position at submission time."""
    staged = read_table(spark, data_dir, "stg_employee_raw")
    employees = accepted_employees(staged, timeline.STATE_FIELDS)
    states = timeline.build_employee_states(
        employees, read_table(spark, data_dir, "employee_updates")
    )
    return timeline.with_state_at_submission(
        read_table(spark, data_dir, "pulse_responses"), states
    )


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the incoming CSV against the staged extract to find new employees and changed values."""
    store = TableStore(spark, scratch_folder(spark))
    incoming = stage_employees(store, table_path(data_dir, "employee_csv_lines"))
    stored = read_table(spark, data_dir, "stg_employee_raw")
    return diff_employees(accepted_employees(stored), accepted_employees(incoming))
