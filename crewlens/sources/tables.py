"""Readers for input tables, each stored as a `<name>.parquet` file or folder in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.sources.schemas import INPUT_TABLES

FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they land."""
    # The file source treats a plain path as a directory; a glob also matches a single file.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
