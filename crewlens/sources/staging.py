"""Load CSV deliveries into typed staging tables and quarantine invalid lines.

Staging is idempotent: unchanged deliveries are skipped and changed ones overwrite the table, so
reruns never duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crewlens.sources import schemas
from crewlens.sources.csv_parsing import DATE_FORMAT, parse_lines
from crewlens.sources.deliveries import open_delivery
from crewlens.sources.store import Release, TableStore

STAGED_EMPLOYEES = "stg_employee_raw"
BAD_EMPLOYEE_LINES = "quarantine_employee_lines"
STAGED_SURVEY = "stg_survey_raw"
BAD_SURVEY_LINES = "quarantine_survey_lines"


def stage_employees(store: TableStore, source: str) -> DataFrame:
    """Stage the employee files at `source` and return the valid rows."""
    return _stage(
        store, source, schemas.EMPLOYEE_FILE, STAGED_EMPLOYEES, BAD_EMPLOYEE_LINES
    )


def stage_survey(
    store: TableStore, source: str, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Stage the survey files at `source` and return the valid rows."""
    return _stage(
        store, source, schemas.SURVEY, STAGED_SURVEY, BAD_SURVEY_LINES, date_format
    )


def _stage(
    store: TableStore,
    source: str,
    schema: StructType,
    table: str,
    quarantine_table: str,
    date_format: str = DATE_FORMAT,
) -> DataFrame:
    delivery = open_delivery(store.spark, source)

    def write_tables(release: Release) -> None:
        parsed_df = parse_lines(delivery.lines(), schema, date_format)
        release.write_screened(
            table, parsed_df, quarantine_table, evidence=["file_name", "line_text"]
        )

    store.run_once(
        table,
        {"files": delivery.fingerprint(), "date_format": date_format},
        write_tables,
    )
    return store.read(table)
