"""Streaming jobs over a data directory. Each processes all available input and returns its table."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.sources.scratch import scratch_folder
from crewlens.sources.store import TableStore
from crewlens.sources.tables import stream_table
from crewlens.streaming import headcount, responses
from crewlens.warehouse.history import read_waves
from crewlens.warehouse.workforce import staged_workforce


def stream_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid responses, deduplicated and enriched with labels and percentages."""
    stream, store = _open(spark, data_dir, "pulse_responses")
    responses.ingest_history(
        stream, staged_workforce(spark, data_dir), store
    ).awaitTermination()
    return read_waves(store.current(), responses.RESPONSE_HISTORY)


def stream_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response counts and mean scores per department and wave."""
    stream, store = _open(spark, data_dir, "pulse_responses")
    workforce = staged_workforce(spark, data_dir)
    responses.track_department_stats(stream, workforce, store).awaitTermination()
    return store.read(responses.DEPARTMENT_STATS)


def stream_daily_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, late and dissatisfied response counts per wave and day."""
    stream, store = _open(spark, data_dir, "pulse_responses")
    responses.track_daily_responses(stream, store).awaitTermination()
    return store.read(responses.DAILY_RESPONSES)


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's latest scores and total score change since their first response."""
    stream, store = _open(spark, data_dir, "pulse_responses")
    responses.track_latest_scores(stream, store).awaitTermination()
    return responses.LATEST_SCORES.read(store.current())


def stream_attrition_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, leavers and turnover rate per department after applying all changes."""
    stream, store = _open(spark, data_dir, "employee_updates")
    headcount.monitor_attrition(
        stream, staged_workforce(spark, data_dir), store
    ).awaitTermination()
    return store.read(headcount.TURNOVER_TABLE)


def _open(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, TableStore]:
    return stream_table(spark, data_dir, table_name), TableStore(
        spark, scratch_folder(spark)
    )
