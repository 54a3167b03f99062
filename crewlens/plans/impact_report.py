"""Reports on the initiative's impact per department."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewlens.domain import AS_OF
from crewlens.plans import survey_load, warehouse_load
from crewlens.sources.csv_parsing import DATE_FORMAT
from crewlens.sources.store import Tables, TableStore
from crewlens.surveys import comparison
from crewlens.surveys.impact import department_impact
from crewlens.warehouse.history import HISTORY
from crewlens.warehouse.model import EMPLOYEE
from crewlens.warehouse.workforce import Warehouse, Workforce

IMPACT_TABLE = "department_impact"
DEPARTMENT_STATS = "wave_department_stats"
DEPARTMENT_REPORT = "wave_department_report"


def files_to_impact_report(
    spark: SparkSession,
    employee_source: str,
    survey_source: str,
    output_dir: str,
    as_of: date = AS_OF,
    date_format: str = DATE_FORMAT,
) -> DataFrame:
    """Run the full pipeline from the employee and survey files to the department impact report.

    The five stages (staged employees, warehouse, staged survey, history, report) each record their
    inputs. A restart reruns only the stages that are missing or stale.
    """
    store = TableStore(spark, output_dir)
    warehouse_load.load_from_files(store, employee_source, as_of)
    survey_load.load_from_files(store, survey_source, date_format)
    tables = store.current()
    store.run_once(
        IMPACT_TABLE,
        {name: tables.folders(name) for name in (EMPLOYEE, HISTORY)},
        lambda release: release.write(
            IMPACT_TABLE, department_impact(Warehouse(tables).pairs())
        ),
    )
    return store.read(IMPACT_TABLE)


def write_department_stats(workforce: Workforce, output_dir: str) -> Tables:
    """Write the statistics per department and wave, both unrounded and formatted for reporting."""
    with TableStore(workforce.spark, output_dir).release() as release:
        release.write(DEPARTMENT_STATS, comparison.wave_department_stats(workforce))
        report = comparison.wave_department_report(release.read(DEPARTMENT_STATS))
        release.write(DEPARTMENT_REPORT, report)
    return release
