"""Diff an incoming extract against stored employees, for review before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.domain import EMPLOYEE_NUMBER


def diff_employees(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per 'added' employee and per 'changed' value.

    Both inputs must have one row per employee. Values are compared as exact strings. Empty strings
    are treated as null, since the source files cannot distinguish them. Employees missing from
    `incoming` are not reported, since an extract may cover only some sites.
    """
    value_columns = [name for name in stored.columns if name != EMPLOYEE_NUMBER]
    values = F.array(
        *(F.nullif(F.col(name).cast("string"), F.lit("")) for name in value_columns)
    )
    joined = incoming.select(EMPLOYEE_NUMBER, values.alias("new_value")).join(
        stored.select(EMPLOYEE_NUMBER, values.alias("old_value")),
        EMPLOYEE_NUMBER,
        "left",
    )
    fields = F.arrays_zip(
        F.lit(value_columns).alias("column_name"), "old_value", "new_value"
    )
    changed_fields = F.filter(
        fields, lambda field: ~field["old_value"].eqNullSafe(field["new_value"])
    )
    change_type = F.when(F.col("column_name").isNull(), "added").otherwise("changed")
    return (
        joined.filter("old_value IS DISTINCT FROM new_value")
        .select(EMPLOYEE_NUMBER, F.inline_outer(changed_fields))
        .select(
            EMPLOYEE_NUMBER,
            "column_name",
            change_type.alias("change_type"),
            "old_value",
            "new_value",
        )
    )
