"""Data profiling: schema, missing values, duplicate rows, constant columns and previews."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from crewlens.functions.builders import quoted
from crewlens.operators.reshaping import union_with_label

CATEGORICAL = "categorical"
NUMERIC = "numeric"
TEXT = "text"
CONSTANT = "constant"
SAMPLE_ROWS = 100


def mark_categorical(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Mark columns as categorical in their metadata, so that codes are not treated as numeric."""
    categorical = set(columns)
    return df.select(
        *[
            (
                F.col(name).alias(name, metadata={CATEGORICAL: True})
                if name in categorical
                else name
            )
            for name in df.columns
        ]
    )


def columns_with_role(df: DataFrame, role: str) -> list[str]:
    """Return the names of columns with the given role: 'categorical', 'numeric' or 'text'."""
    return [field.name for field in df.schema if _infer_role(field) == role]


def structure(df: DataFrame, like: str = "%") -> DataFrame:
    """Return the name, position, type, nullability and role of columns whose name matches `like`.

    Uses only the schema and reads no data.
    """
    attributes = {
        "column_name": df.columns,
        "data_type": [data_type for _, data_type in df.dtypes],
        "is_nullable": [field.nullable for field in df.schema],
        "column_role": [_infer_role(field) for field in df.schema],
    }
    position = F.col("id").cast("int")
    column_info = df.sparkSession.range(0, len(df.columns), 1, 1).select(
        (position + 1).alias("column_no"),
        *[
            F.get(F.lit(values), position).alias(name)
            for name, values in attributes.items()
        ],
    )
    return column_info.filter(F.col("column_name").ilike(like))


def column_profile(df: DataFrame) -> DataFrame:
    """Extend `structure` with exact row, null and distinct counts and a sample value per column.

    Null counts as a distinct value. Columns with one distinct value get the role 'constant'.
    """
    string_casts = ", ".join(f"string({quoted(name)})" for name in df.columns)
    column_stats = (
        df.selectExpr(f"posexplode(array({string_casts})) AS (position, value)")
        .groupBy("position", "value")
        .count()
        .groupBy((F.col("position") + 1).alias("column_no"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            F.count("*").alias("distinct_count"),
            F.min("value").alias("sample_value"),
        )
    )
    role = F.when(F.col("distinct_count") == 1, CONSTANT).otherwise(
        F.col("column_role")
    )
    return (
        structure(df)
        .join(column_stats, "column_no", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .withColumn("column_role", role)
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return the `null_count` of each column with nulls, plus the table's total `missing_cells`."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quoted(name)})" for name in df.columns
    )
    totals = df.selectExpr(f"array({null_counts_sql}) AS null_count").withColumns(
        {
            "column_name": F.lit(df.columns),
            "missing_cells": F.expr(
                "aggregate(null_count, 0L, (total, n) -> total + n)"
            ),
        }
    )
    per_column = F.inline(F.arrays_zip("column_name", "null_count"))
    return totals.select(per_column, "missing_cells").filter("null_count > 0")


def constant_columns(df: DataFrame) -> list[str]:
    """Return the columns with exactly one distinct value, counting null as a value.

    Most columns can be ruled out because they have two distinct values in the first few rows.
    Only the remaining candidates are checked with a full scan.
    """
    sample = df.take(SAMPLE_ROWS)
    candidates = [
        name for name in df.columns if len({repr(row[name]) for row in sample}) == 1
    ]
    if not candidates:
        return []
    is_constant_exprs = [
        f"count({name}) IN (0, count(*)) AND min({name}) <=> max({name})"
        for name in map(quoted, candidates)
    ]
    return list(compress(candidates, df.selectExpr(*is_constant_exprs).first()))


def drop_constant_columns(df: DataFrame) -> DataFrame:
    return df.drop(*constant_columns(df))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and duplicate (total minus distinct) row counts."""
    occurrences = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    counts = occurrences.selectExpr(
        "nvl(sum(_copies), 0) AS row_count", "count(*) AS distinct_rows"
    )
    return counts.withColumn(
        "duplicate_rows", F.col("row_count") - F.col("distinct_rows")
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def top_n_rows(df: DataFrame, limit: int, order: Sequence[Column]) -> DataFrame:
    """Return the top rows by `order`, numbered in `rank_no`. Each task keeps only its local top N."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(rank.alias("rank_no"), "*")


def head(df: DataFrame, limit: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first `limit` rows in ascending order, with nulls last."""
    return top_n_rows(df, limit, [F.asc_nulls_last(name) for name in order_by])


def tail(df: DataFrame, limit: int, order_by: Sequence[str]) -> DataFrame:
    """Return the last `limit` rows, sorted and numbered in the same order as `head`."""
    last_rows = df.orderBy(*[F.desc_nulls_first(name) for name in order_by]).limit(
        limit
    )
    return head(last_rows, limit, order_by)


def _infer_role(field: StructField) -> str:
    if field.metadata.get(CATEGORICAL):
        return CATEGORICAL
    return NUMERIC if isinstance(field.dataType, NumericType) else TEXT
