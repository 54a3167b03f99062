"""Reshaping helpers for computing several groupings or measures with one scan and one shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Pseudo-dimension that covers the whole table with the single segment 'all'.
OVERALL = "overall"
SEGMENT_COLUMNS = ("dimension", "segment")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode records into one row each, in `select` or `agg`. Non-Column values become literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def with_segments(df: DataFrame, *dimensions: str) -> DataFrame:
    """Repeat each row per dimension, with its name in `dimension` and string value in `segment`."""
    segments = explode_records(
        {
            "dimension": name,
            "segment": "all" if name == OVERALL else F.col(name).cast("string"),
        }
        for name in dimensions
    )
    return df.select(segments, "*")


def group_by_segment(df: DataFrame, *dimensions: str) -> GroupedData:
    """Group by each dimension separately. Null values form their own segment."""
    return with_segments(df, *dimensions).groupBy(*SEGMENT_COLUMNS)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, prepending a column with each one's name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
