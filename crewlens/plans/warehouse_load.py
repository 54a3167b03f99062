"""Build, validate and publish the warehouse from employee files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewlens.domain import AS_OF, SCORE_COLUMNS
from crewlens.operators.profiling import row_counts
from crewlens.plans.publishing import publish
from crewlens.session import run_concurrently
from crewlens.sources.scratch import read_one_file_per_task, materialize
from crewlens.sources.staging import STAGED_EMPLOYEES, stage_employees
from crewlens.sources.store import Tables, TableStore
from crewlens.warehouse import history, model
from crewlens.warehouse.intake import validate_employees
from crewlens.warehouse.workforce import Warehouse

STEP = "warehouse"
ACCEPTED_EMPLOYEES = "accepted_employees"
QUARANTINE_EMPLOYEES = "quarantine_employees"


def load_warehouse(
    spark: SparkSession, source: str, output_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Stage the employee files at `source`, build and publish the warehouse, and count its rows.

    A restart skips completed steps, and readers never see a partially written warehouse.
    """
    store = TableStore(spark, output_dir)
    load_from_files(store, source, as_of)
    tables = store.current()
    publish(Warehouse(tables))
    return table_row_counts(tables)


def load_from_files(store: TableStore, source: str, as_of: date = AS_OF) -> None:
    staged_df = stage_employees(store, source)
    build_warehouse(
        store, staged_df, as_of, version=store.current().folders(STAGED_EMPLOYEES)
    )


def build_warehouse(
    store: TableStore,
    staged_df: DataFrame,
    as_of: date = AS_OF,
    version: object = None,
    readmit: bool = True,
) -> None:
    """Atomically replace the six tables and the quarantine, provided all key constraints hold.

    If a history exists, its baseline is rebuilt and its orphans are quarantined in the same release.
    `version` identifies the staged rows; the build is skipped if the stored warehouse has the same
    version and date. With `readmit`, quarantined responses are restored once their employee exists.
    """
    inputs = {"as_of": as_of.isoformat(), "staged": version}
    if version is not None and store.last_inputs(STEP) == inputs:
        return
    with store.release(STEP, inputs) as release:
        validation = validate_employees(staged_df)
        num_buckets = model.bucket_count(staged_df)
        employees = model.with_row_key(validation.accepted, num_buckets)
        run_concurrently(
            store.spark,
            [
                lambda: model.write_tables(release, employees, num_buckets, as_of),
                lambda: release.write(QUARANTINE_EMPLOYEES, validation.refused),
            ],
        )
        if history.HISTORY in release:
            warehouse = Warehouse(release)
            baseline = history.baseline_answers(warehouse.active(*SCORE_COLUMNS), as_of)
            # Materialize the three-table join, which is reused for counting, range sampling and sorting.
            baseline = read_one_file_per_task(materialize(baseline))
            reconcile_history = (
                history.realign if readmit else history.set_orphans_aside
            )
            reconcile_history(release, warehouse.employees(), baseline)
        checks = (model.check_primary_keys, model.check_foreign_keys)
        run_concurrently(store.spark, [partial(check, release) for check in checks])


def warehouse_date(store: TableStore) -> date:
    """Return the as-of date of the stored warehouse."""
    if (inputs := store.last_inputs(STEP)) is None:
        raise FileNotFoundError(
            f"{store.uri} holds no warehouse; load the employees first"
        )
    return date.fromisoformat(inputs["as_of"])


def table_row_counts(tables: Tables) -> DataFrame:
    """Return row counts per table. Employee and quarantine counts sum to the staged row count."""
    dfs_by_name = {name: tables.read(name) for name in model.TABLES}
    return row_counts(dfs_by_name | {"quarantine": tables.read(QUARANTINE_EMPLOYEES)})


def validate_extract(staged_df: DataFrame, output_dir: str) -> DataFrame:
    """Write an extract's accepted and rejected rows, and return the rejected rows."""
    validation = validate_employees(staged_df)
    with TableStore(staged_df.sparkSession, output_dir).release() as release:
        release.write_all(
            {
                ACCEPTED_EMPLOYEES: validation.accepted,
                QUARANTINE_EMPLOYEES: validation.refused,
            }
        )
    return release.read(QUARANTINE_EMPLOYEES)
