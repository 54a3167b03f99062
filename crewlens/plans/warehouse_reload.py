"""Full reload of a published warehouse's employees from a newer, complete extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.domain import BASELINE_WAVE, FOLLOW_UP_WAVE, EMPLOYEE_NUMBER
from crewlens.plans.publishing import publish
from crewlens.plans.warehouse_load import build_warehouse, warehouse_date
from crewlens.sources.store import TableStore
from crewlens.warehouse import history
from crewlens.warehouse.workforce import Warehouse

REPORT_COLUMNS = ("attrition_flag", "department_name", "monthly_income")
COUNT_COLUMNS = ("baseline_rows", "follow_up_rows", "orphan_rows", "comparison_rows")


def reload_warehouse(warehouse_dir: str, extract: DataFrame) -> Warehouse:
    """Rebuild dimensions, facts and the baseline from `extract`, validate all keys and publish.

    Responses from removed employees are quarantined, and previously rejected ones stay quarantined.
    The reload is one atomic release, so an interruption leaves either the old or the new warehouse.
    """
    store = TableStore(extract.sparkSession, warehouse_dir)
    if history.HISTORY not in store.current():
        raise FileNotFoundError(
            f"{store.uri} holds no survey history; use a plain load"
        )
    build_warehouse(store, extract, warehouse_date(store), readmit=False)
    warehouse = Warehouse(store.current())
    publish(warehouse)
    return warehouse


def reload_outcomes(previous_employees: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the status ('added', 'removed' or 'kept') and current data per employee in either load."""
    wave = F.col("survey_type")
    response_stats = warehouse.history.groupBy(EMPLOYEE_NUMBER).agg(
        F.max(F.when(wave == BASELINE_WAVE, F.col("job_satisfaction"))).alias(
            "baseline_job_sat"
        ),
        F.count_if(wave == BASELINE_WAVE).alias("baseline_rows"),
        F.count_if(wave == FOLLOW_UP_WAVE).alias("follow_up_rows"),
    )
    orphans = warehouse.table(history.QUARANTINE_ANSWERS).filter(
        F.col("reason") == history.ORPHAN_REASON
    )
    previous_keys = previous_employees.select(
        EMPLOYEE_NUMBER, F.lit(True).alias("was_present")
    )
    df = warehouse.employees(*REPORT_COLUMNS).withColumn("is_present", F.lit(True))
    df = df.join(response_stats, EMPLOYEE_NUMBER, "left")
    df = df.join(
        _count_per_employee(warehouse.pairs(), "comparison_rows"),
        EMPLOYEE_NUMBER,
        "left",
    )
    df = df.join(
        previous_keys.join(
            _count_per_employee(orphans, "orphan_rows"), EMPLOYEE_NUMBER, "left"
        ),
        EMPLOYEE_NUMBER,
        "full",
    )
    status = F.when(F.isnull("was_present"), "added").when(
        F.isnull("is_present"), "removed"
    )
    return df.select(
        EMPLOYEE_NUMBER,
        status.otherwise("kept").alias("status"),
        *REPORT_COLUMNS,
        "baseline_job_sat",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in COUNT_COLUMNS),
    )


def _count_per_employee(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(EMPLOYEE_NUMBER).agg(F.count("*").alias(count_column))
