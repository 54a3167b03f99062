"""Queries for inspecting the CSV deliveries in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.operators.reshaping import union_with_label
from crewlens.sources import schemas
from crewlens.sources.csv_inference import (
    EXTRACT,
    infer_types,
    split_lines,
    stage_inferred,
)
from crewlens.sources.csv_parsing import parse_lines
from crewlens.sources.deliveries import open_delivery
from crewlens.sources.scratch import scratch_folder
from crewlens.sources.store import TableStore
from crewlens.sources.tables import table_path

DELIVERIES = {
    "employee_csv_lines": schemas.EMPLOYEE_FILE,
    "survey_csv_lines": schemas.SURVEY,
}


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee files' column names and types, inferred from a full scan."""
    delivery = open_delivery(spark, table_path(data_dir, "employee_csv_lines"))
    header = delivery.header()
    inferred_types = infer_types(split_lines(delivery.lines(), len(header)), header)
    return inferred_types.drop("text_count", "number_type")


def employee_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employee files with column names from the header and inferred types.

    Invalid values in numeric fields and lines with the wrong field count are quarantined.
    """
    delivery = open_delivery(spark, table_path(data_dir, "employee_csv_lines"))
    store = TableStore(spark, scratch_folder(spark))
    tables = stage_inferred(store, delivery, schemas.NUMERIC_FIELDS)
    return tables.read(EXTRACT) if EXTRACT in tables else spark.range(0).select()


def csv_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by delivery, file and reason, to report back to the source sites."""

    def get_rejection_reasons(name: str) -> DataFrame:
        lines = open_delivery(spark, table_path(data_dir, name)).lines()
        return parse_lines(lines, DELIVERIES[name]).select("file_name", "reason")

    reasons = union_with_label(
        {name: get_rejection_reasons(name) for name in DELIVERIES}, "delivery"
    )
    counts = reasons.groupBy(*reasons.columns).agg(
        F.count("reason").alias("line_count")
    )
    return counts.filter("line_count > 0")
