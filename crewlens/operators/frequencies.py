"""Category counts, shares and rates. Window functions run on aggregated counts, not input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from crewlens.functions.arithmetic import percent, percent_of_total
from crewlens.operators.reshaping import (
    SEGMENT_COLUMNS,
    explode_records,
    group_by_segment,
    with_segments,
)


def value_distribution(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Count rows per value, including null, with `percentage` rounded half up to 2 decimals."""
    counts = df.groupBy(column).agg(F.count("*").alias(count_name))
    return counts.withColumn(
        "percentage", percent_of_total(count_name).cast("decimal(5,2)")
    )


def ranked_value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value, including null, with a percentage to 1 decimal and a frequency rank."""
    rank_window = Window.orderBy(F.desc("n"), F.asc_nulls_last(column))
    counts = df.groupBy(column).agg(F.count("*").alias("n"))
    return counts.withColumns(
        {
            "pct": F.bround(percent_of_total("n"), 1),
            "rank_no": F.row_number().over(rank_window),
        }
    )


def frequency_table(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count and percentage of every non-null value in each column.

    `category_no` numbers values in the column's natural order, and `rank_no` by descending count.
    """
    categories = explode_records(
        {"variable": name, "category": F.col(name).cast("string")} for name in columns
    )
    counts = (
        df.select(*by, categories)
        .filter("category IS NOT NULL")
        .groupBy(*by, "variable", "category")
        .agg(F.count("*").alias("n"))
    )
    numeric_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    numeric_value = F.when(
        F.col("variable").isin(numeric_columns), F.col("category").try_cast("double")
    )
    window = Window.partitionBy(*by, "variable")
    return counts.withColumns(
        {
            "pct": F.bround(percent_of_total("n", *by, "variable"), 2),
            "category_no": F.row_number().over(
                window.orderBy(numeric_value, "category")
            ),
            "rank_no": F.row_number().over(
                window.orderBy(F.desc("n"), numeric_value, "category")
            ),
        }
    )


def event_rates(
    df: DataFrame, dimensions: Sequence[str], event: Column, count_name: str
) -> DataFrame:
    """Return the `total` row count, event count, percentage `rate` and rank for each segment.

    Rates are rounded half to even to 1 decimal, and equal rates share a rank.
    """
    rank_window = Window.partitionBy("dimension").orderBy(F.desc("rate"))
    return (
        group_by_segment(df, *dimensions)
        .agg(F.count("*").alias("total"), F.count_if(event).alias(count_name))
        .withColumn("rate", F.bround(percent(count_name, "total"), 1))
        .withColumn("rank_no", F.rank().over(rank_window))
    )


def event_rate_grid(
    df: DataFrame, axes: Sequence[str], event: Column, count_name: str
) -> DataFrame:
    """Return the percentage `rate` per observed `axes` combination, ignoring null events."""
    counts = df.groupBy(*axes).agg(
        F.count("*").alias("total"),
        F.count(event).alias("known_count"),
        F.count_if(event).alias(count_name),
    )
    return counts.withColumn("rate", F.bround(percent(count_name, "known_count"), 1))


def crosstab_shares(
    df: DataFrame, dimensions: Sequence[str], outcome: str, rank_by: object
) -> DataFrame:
    """Cross-tabulate each dimension against an outcome, with row and column shares.

    `segment_share` is the cell's fraction of its segment and `cohort_pct` its percentage of its
    outcome. `segment_rank` ranks segments by ascending share of the outcome value `rank_by`.
    """
    segment_window = Window.partitionBy(*SEGMENT_COLUMNS)
    segment_size = F.sum("n").over(segment_window)
    outcome_count = F.sum(
        F.when(F.col(outcome) == rank_by, F.col("n")).otherwise(0)
    ).over(segment_window)
    rank_window = Window.partitionBy("dimension").orderBy("_ranked_share")
    return (
        with_segments(df, *dimensions)
        .groupBy(*SEGMENT_COLUMNS, outcome)
        .agg(F.count("*").alias("n"))
        .repartition("dimension")
        .withColumns(
            {
                "segment_share": F.col("n") / segment_size,
                "cohort_pct": F.bround(percent_of_total("n", "dimension", outcome), 1),
                "_ranked_share": outcome_count / segment_size,
            }
        )
        .withColumn("segment_rank", F.dense_rank().over(rank_window))
        .drop("_ranked_share")
    )
