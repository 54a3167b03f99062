"""Movement history (SCD Type 2): employment spells by department, role and level."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.changes.feed import (
    VERSION_COLUMNS,
    build_change_records,
    build_initial_records,
)
from crewlens.domain import AS_OF, EMPLOYEE_NUMBER
from crewlens.operators.keys import latest_per_key
from crewlens.operators.ordered import OrderedGroups, lead, lag, preceding_sum
from crewlens.operators.reshaping import union_all

POSITION_COLUMNS = ("department", "job_role", "job_level")


def build_employment_spells(
    employees: DataFrame, changes: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Build one row per continuous period in a position, starting from the extract on `as_of`.

    A position change or a delete ends a spell; an exit or a raise does not. For changes with the
    same timestamp, only the highest change id is kept. Window partitions are sliced to handle
    skew, so a single employee can account for any share of the changes.
    """
    columns = (EMPLOYEE_NUMBER, *POSITION_COLUMNS, *VERSION_COLUMNS, "is_deleted")
    sources = (build_initial_records(employees), build_change_records(changes))
    states = union_all(records.select(*columns) for records in sources).select(
        EMPLOYEE_NUMBER,
        F.coalesce("last_changed_at", F.lit(as_of).cast("timestamp_ntz")).alias(
            "valid_from"
        ),
        "last_change_id",
        F.when(~F.col("is_deleted"), F.struct(*POSITION_COLUMNS)).alias("position"),
    )
    timeline = latest_per_key(
        states, [EMPLOYEE_NUMBER, "valid_from"], ["last_change_id"]
    )

    # The position is null both after a delete and before the employee is hired.
    position = F.col("position")
    position_changes = (
        OrderedGroups.of(
            timeline.drop("last_change_id"), [EMPLOYEE_NUMBER], "valid_from"
        )
        .with_columns(position_before=lag(position))
        .filter(~position.eqNullSafe(F.col("position_before")))
        .stored()
        .with_columns(
            valid_to=lead(F.col("valid_from")),
            earlier_spells=preceding_sum(position.isNotNull().cast("int")),
        )
    )
    return position_changes.rows.filter(position.isNotNull()).select(
        EMPLOYEE_NUMBER,
        (F.col("earlier_spells") + 1).cast("int").alias("spell_no"),
        "position.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def count_department_transfers(spells: DataFrame) -> DataFrame:
    """Count direct transfers for each pair of departments, and how many were promotions.

    As in the spells, a null department is treated as a department of its own.
    """

    def select_join_side(
        prefix: str, spell_no_expr: str, timestamp_column: str
    ) -> DataFrame:
        return spells.selectExpr(
            EMPLOYEE_NUMBER,
            f"{spell_no_expr} AS spell_no",
            f"{timestamp_column} AS moved_at",
            f"department AS {prefix}_department",
            f"job_level AS {prefix}_level",
        )

    from_spells = select_join_side("from", "spell_no + 1", "valid_to")
    to_spells = select_join_side("to", "spell_no", "valid_from").filter("spell_no > 1")
    return (
        from_spells.join(to_spells, [EMPLOYEE_NUMBER, "spell_no", "moved_at"])
        .filter("from_department IS DISTINCT FROM to_department")
        .groupBy("from_department", "to_department")
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(F.col("to_level") > F.col("from_level")).alias("promotions"),
        )
    )
