"""Test helpers for comparing results and inspecting query plans."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from crewlens.plain_sql import plain_sql
from crewlens.sources.schemas import INPUT_TABLES

TOLERANCE = 1e-9

# Keep small inputs spread across many tasks and disable automatic broadcast joins.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows via Arrow so the Python process's time zone does not affect naive timestamps."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def run_sql(data_dir: str, query_name: str) -> tuple[list[str], list[tuple]]:
    """Run one of the library's plain SQL queries in DuckDB and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        result = conn.execute(plain_sql(query_name))
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, query_name: str, ignored_columns: Iterable[str] = ()
):
    """Assert that `df` matches the SQL query, excluding `ignored_columns` the query cannot produce."""
    columns, expected = run_sql(data_dir, query_name)
    actual_df = df.drop(*ignored_columns)
    assert actual_df.columns == columns, f"{actual_df.columns} are not {columns}"
    assert_same_rows(actual_df, expected)


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the query plan of every DataFrame collected, counted or written within the block."""
    df_class, plans = type(spark.range(0)), []

    def with_plan_capture(action):
        return lambda df: plans.append(explain_plan(df)) or action(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "collect", with_plan_capture(df_class.collect))
        patch.setattr(df_class, "count", with_plan_capture(df_class.count))
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        yield plans


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return got == wanted and type(got) is type(wanted)
