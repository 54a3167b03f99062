"""Batch jobs that read from a data directory and write their tables to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.changes.jobs import merge_change_feed
from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.exploration.variables import assign_cohorts
from crewlens.plans import education_star, impact_report, migrations, survey_load
from crewlens.plans.dashboard_refresh import refresh_dashboard
from crewlens.plans.exploratory_report import (
    write_cohort_tables,
    write_exploratory_report,
)
from crewlens.plans.publishing import (
    DICTIONARY_TABLE,
    publish,
    publish_with_dictionary,
    view_inventory,
)
from crewlens.plans.warehouse_load import (
    build_warehouse,
    load_warehouse,
    validate_extract,
)
from crewlens.plans.warehouse_reload import reload_outcomes, reload_warehouse
from crewlens.sources.scratch import materialize, scratch_folder
from crewlens.sources.store import TableStore
from crewlens.sources.tables import read_table, table_path
from crewlens.warehouse.history import read_waves
from crewlens.warehouse.model import EDUCATION, MOVEMENT, SATISFACTION
from crewlens.warehouse.workforce import Warehouse, staged_workforce, surveyed_workforce


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the employee files and return the row count of each table."""
    return load_warehouse(
        spark, table_path(data_dir, "employee_csv_lines"), scratch_folder(spark)
    )


def employee_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that fail warehouse validation, with their rejection reasons."""
    return validate_extract(
        read_table(spark, data_dir, "stg_employee_raw"), scratch_folder(spark)
    )


def survey_integration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from staging, load the survey files and report coverage per wave."""
    store = _build_staged_warehouse(spark, data_dir)
    return survey_load.integrate_survey(
        spark, store.uri, table_path(data_dir, "survey_csv_lines")
    )


def fact_satisfaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the baseline and follow-up waves, with labels and percentages."""
    survey = read_table(spark, data_dir, "stg_survey_raw")
    with TableStore(spark, scratch_folder(spark)).release() as release:
        survey_load.load_both_waves(release, staged_workforce(spark, data_dir), survey)
    return read_waves(release)


def wave_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pulse waves to a baseline history and summarise every wave."""
    responses = read_table(spark, data_dir, "pulse_responses")
    workforce = staged_workforce(spark, data_dir)
    return survey_load.append_pulse_waves(workforce, responses, scratch_folder(spark))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all seven tables, publish them with their views, and return each view's shape."""
    return view_inventory(
        publish(Warehouse(_build_warehouse_with_survey(spark, data_dir).current()))
    )


def warehouse_catalog(
    spark: SparkSession, data_dir: str, search: str = "pct"
) -> DataFrame:
    """Publish the fourteen tables and views, and list their columns, flagging `search` matches."""
    store = _build_warehouse_with_survey(spark, data_dir)
    dictionary = publish_with_dictionary(Warehouse(store.current()), search)
    return store.write(DICTIONARY_TABLE, dictionary)


def warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a published warehouse with the change feed applied and report per-employee outcomes."""
    store = _build_warehouse_with_survey(spark, data_dir)
    initial_warehouse = Warehouse(store.current())
    publish(initial_warehouse)
    previous_employees = materialize(initial_warehouse.employees())
    staged_df = read_table(spark, data_dir, "stg_employee_raw")
    changes = read_table(spark, data_dir, "employee_updates")
    merged_df = merge_change_feed(staged_df, changes, scratch_folder(spark)).select(
        *staged_df.columns
    )
    return reload_outcomes(previous_employees, reload_warehouse(store.uri, merged_df))


def files_to_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the initiative's impact per department from the employee and survey CSV files."""
    return impact_report.files_to_impact_report(
        spark,
        table_path(data_dir, "employee_csv_lines"),
        table_path(data_dir, "survey_csv_lines"),
        scratch_folder(spark),
    )


def wave_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response counts, mean scores and environment distribution per department and wave."""
    workforce = surveyed_workforce(spark, data_dir)
    tables = impact_report.write_department_stats(workforce, scratch_folder(spark))
    return tables.read(impact_report.DEPARTMENT_STATS)


def migrate_movement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed movement fact table with its timestamps cast to dates."""
    movement = read_table(spark, data_dir, "legacy_movement")
    tables = migrations.cast_movement_to_date(
        movement, scratch_folder(spark), allow_loss=True
    )
    return tables.read(MOVEMENT)


def migrate_environment_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed satisfaction fact table with the environment percentage backfilled."""
    satisfaction = read_table(spark, data_dir, "legacy_satisfaction")
    return migrations.add_score_percentage(satisfaction, scratch_folder(spark)).read(
        SATISFACTION
    )


def migrate_education_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate education to a shared dimension and join it to each employee's movement row."""
    store = _build_staged_warehouse(spark, data_dir)
    star_tables = education_star.migrate_education_dimension(
        store.read(EDUCATION), store.read(MOVEMENT), scratch_folder(spark)
    )
    education_dim = star_tables.read(EDUCATION)
    joined_df = education_star.with_education(star_tables.read(MOVEMENT), education_dim)
    return joined_df.select(EMPLOYEE_NUMBER, "monthly_income", *education_dim.columns)


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory analysis on the employee files and return its headline metrics."""
    source = table_path(data_dir, "employee_csv_lines")
    return write_exploratory_report(spark, source, scratch_folder(spark))


def cohort_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort analysis tables and return each staged row's cohort and target."""
    extract = read_table(spark, data_dir, "stg_employee_raw")
    write_cohort_tables(extract, scratch_folder(spark))
    return assign_cohorts(extract)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three dashboard pages and return their headline metrics."""
    return refresh_dashboard(surveyed_workforce(spark, data_dir), scratch_folder(spark))


def _build_staged_warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore(spark, scratch_folder(spark))
    build_warehouse(store, read_table(spark, data_dir, "stg_employee_raw"))
    return store


def _build_warehouse_with_survey(spark: SparkSession, data_dir: str) -> TableStore:
    store = _build_staged_warehouse(spark, data_dir)
    with store.release() as release:
        survey = read_table(spark, data_dir, "stg_survey_raw")
        survey_load.load_both_waves(release, Warehouse(store.current()), survey)
    return store
