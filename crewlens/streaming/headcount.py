"""Headcount and attrition per department, updated incrementally from the employee change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewlens.changes import feed
from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.functions.arithmetic import percent
from crewlens.functions.attributes import attrition_flag
from crewlens.operators.reshaping import union_all
from crewlens.session import run_concurrently
from crewlens.sources.scratch import materialized
from crewlens.sources.store import Release, TableStore
from crewlens.streaming.keyed_table import KeyedTable
from crewlens.streaming.runner import start_job
from crewlens.warehouse.workforce import Workforce

STATUS_TABLE = KeyedTable("employee_status", EMPLOYEE_NUMBER)
TURNOVER_TABLE = "department_turnover"


def monitor_attrition(
    changes: DataFrame,
    workforce: Workforce,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain headcount, leavers and turnover rate per department, initialized from `workforce`.

    Each micro-batch shuffles only the affected employees: their previous records are subtracted
    from the stored counts, and their latest records are added.
    """
    if TURNOVER_TABLE not in store.current():
        employees = workforce.employees("department_name", "attrition_flag")
        employees = employees.withColumnRenamed("department_name", "department")
        with store.release() as release:
            STATUS_TABLE.upsert(release, feed.build_initial_records(employees))
            release.write(
                TURNOVER_TABLE,
                _aggregate_by_department(_count_deltas(STATUS_TABLE.read(release), 1)),
            )

    def apply_changes(release: Release, batch_df: DataFrame) -> None:
        affected_df = STATUS_TABLE.read(
            release, keys=batch_df.select(EMPLOYEE_NUMBER).distinct()
        )
        with materialized(store.spark, affected_df) as before_df:
            after_df = feed.merge_records(before_df, batch_df)
            stored_counts = release.read(TURNOVER_TABLE).drop("turnover_pct")
            counts = _aggregate_by_department(
                stored_counts, _count_deltas(before_df, -1), _count_deltas(after_df, 1)
            )
            run_concurrently(
                store.spark,
                [
                    lambda: STATUS_TABLE.upsert(release, after_df),
                    lambda: release.write(TURNOVER_TABLE, counts),
                ],
            )

    flag = attrition_flag(F.col("attrition")).alias("attrition_flag")
    stream = feed.build_change_records(changes).select(
        EMPLOYEE_NUMBER, "department", flag, *feed.VERSION_COLUMNS, "is_deleted"
    )
    return start_job(TURNOVER_TABLE, stream, store, apply_changes, every=every)


def _count_deltas(records: DataFrame, sign: int) -> DataFrame:
    """Return headcount and leaver deltas per non-deleted record; `sign` 1 adds and -1 retracts."""
    has_left = F.col("attrition_flag")
    return records.filter("NOT is_deleted").select(
        "department",
        ((1 - has_left) * sign).alias("headcount"),
        (has_left * sign).alias("leavers"),
    )


def _aggregate_by_department(*partial_counts: DataFrame) -> DataFrame:
    headcount = F.sum("headcount")
    leavers = F.sum("leavers")
    return (
        union_all(partial_counts)
        .groupBy("department")
        .agg(
            headcount.alias("headcount"),
            leavers.alias("leavers"),
            percent(leavers, headcount + leavers).alias("turnover_pct"),
        )
        .filter("headcount + leavers > 0")
    )
