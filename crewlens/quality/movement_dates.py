"""Data quality checks on `date_movement`, the date of an employee's last promotion."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.domain import AS_OF, EMPLOYEE_NUMBER
from crewlens.functions.attributes import years_since
from crewlens.operators.joins import salted_join
from crewlens.warehouse.workforce import Workforce

ROW_ID_COLUMNS = ("employee_movement_id", EMPLOYEE_NUMBER)

# Placeholder for the computed years when the date is null, which is expected for leavers.
NO_DATE = "NULL (Attrition)"


def time_components(movement: DataFrame) -> DataFrame:
    """Return the rows whose timestamp would lose its time component if cast to a date."""
    movement_ts = F.col("date_movement").cast("timestamp_ntz")
    movement_date = movement_ts.cast("date")
    midnight = movement_date.cast("timestamp_ntz")
    lost_seconds = (
        (movement_ts - midnight).cast("interval second").cast("decimal(11,6)")
    )
    return movement.filter(movement_ts != midnight).select(
        *ROW_ID_COLUMNS,
        movement_ts.alias("date_movement"),
        movement_date.alias("date_only"),
        (lost_seconds * 1_000_000).cast("long").alias("lost_microseconds"),
    )


def movement_years(
    movement: DataFrame, workforce: Workforce, as_of: date = AS_OF
) -> DataFrame:
    """Compare the stored years since promotion with the value recomputed from the date."""
    movement_date = F.col("date_movement").cast("date")
    computed_years = years_since(movement_date, as_of)
    return salted_join(
        movement, workforce.employees("attrition_flag"), [EMPLOYEE_NUMBER]
    ).select(
        *ROW_ID_COLUMNS,
        "attrition_flag",
        "years_since_last_promotion",
        movement_date.alias("date_movement"),
        F.coalesce(computed_years.cast("string"), F.lit(NO_DATE)).alias(
            "computed_years"
        ),
        (computed_years == F.col("years_since_last_promotion")).alias("is_consistent"),
    )


def date_range(movement: DataFrame) -> DataFrame:
    """Return one row with the row count, non-null date count, and earliest and latest dates."""
    movement_date = F.col("date_movement").cast("date")
    return movement.agg(
        F.count("*").alias("row_count"),
        F.count(movement_date).alias("dated_count"),
        F.min(movement_date).alias("first_date"),
        F.max(movement_date).alias("last_date"),
    )
