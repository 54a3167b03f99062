"""Pearson correlations of many columns in one pass over the data.

Rows with a null in any input column are dropped (listwise deletion), so all coefficients use the
same rows. A coefficient is null if either column is constant. Any data collected, paired or
ranked after the pass scales with the number of columns, not rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import (
    correlation_from_moments,
    pearson,
    has_variation,
)
from crewlens.functions.builders import quoted

# Round to this precision before ranking, so floating-point summation order cannot affect ranks.
RANKING_DECIMALS = 9


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's full matrix in long form: `var1`, `var2`, `n`, `r`, `in_upper_triangle`."""
    # One aggregate per pair would exceed JVM compilation limits. Instead, group by column index
    # and pair each column with the next `max_offset` columns, wrapping around, to cover all pairs.
    num_columns = len(columns)
    max_offset = num_columns // 2
    pair_exprs = [
        f"_values[(_at + {offset}) % {num_columns}] AS _y{offset}"
        for offset in range(max_offset + 1)
    ]
    covariance_sql = ", ".join(
        f"covar_pop(_x, _y{offset})" for offset in range(max_offset + 1)
    )
    covariances_or_null = F.when(
        has_variation("_x"), F.expr(f"array({covariance_sql})")
    )
    covariances_df = (
        _unpivot_complete_rows(df, columns, by)
        .selectExpr(*map(quoted, by), "_at", "_x", *pair_exprs)
        .groupBy(*by, "_at")
        .agg(F.count("*").alias("n"), covariances_or_null.alias("ahead"))
        .groupBy(*by, "n")
        .agg(
            F.sort_array(F.collect_list(F.struct("_at", "ahead")))["ahead"].alias(
                "ahead"
            )
        )
    )
    column_names = F.lit(list(columns))
    cells_df = covariances_df.select(
        "*", F.posexplode(column_names).alias("i", "var1")
    ).select("*", F.posexplode(column_names).alias("j", "var2"))
    covariances = F.col("ahead")
    low = F.least("i", "j")
    high = F.greatest("i", "j")
    gap = high - low
    covariance = F.when(gap <= max_offset, covariances[low][gap]).otherwise(
        covariances[high][num_columns - gap]
    )
    return cells_df.select(
        *by,
        "var1",
        "var2",
        "n",
        correlation_from_moments(
            covariance, covariances[low][0], covariances[high][0]
        ).alias("r"),
        (F.col("var1") <= F.col("var2")).alias("in_upper_triangle"),
    )


def correlations_with(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    by: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Return each column's correlation with `target`, ranked by signed `r` with nulls last."""
    with_target_df = df.filter(F.col(target).isNotNull()).withColumn(
        "_target", F.col(target)
    )
    unpivoted_df = _unpivot_complete_rows(with_target_df, columns, [*by, "_target"])
    if not by:
        column_indices_df = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
            "int(id) AS _at"
        )
        unpivoted_df = unpivoted_df.unionByName(
            column_indices_df, allowMissingColumns=True
        )
    coefficients_df = unpivoted_df.groupBy(*by, "_at").agg(
        F.get(F.lit(list(columns)), "_at").alias("variable"),
        pearson("_x", "_target").alias("r"),
    )
    rounded_r = F.round("r", RANKING_DECIMALS)
    order_by = rounded_r.desc_nulls_last() if descending else rounded_r.asc_nulls_last()
    return _ranked(coefficients_df.drop("_at"), by, [order_by, F.col("variable")])


def strongest_pairs(
    matrix_df: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` pairs of distinct variables by absolute `r` in each group."""
    pairs_df = matrix_df.filter("var1 < var2 AND r IS NOT NULL")
    order_by = [
        F.round(F.abs("r"), RANKING_DECIMALS).desc(),
        F.col("var1"),
        F.col("var2"),
    ]
    top_pairs_df = _ranked(pairs_df, by, order_by).filter(F.col("rank_no") <= limit)
    return top_pairs_df.select(*by, "rank_no", "var1", "var2", "r")


def variable_similarity(matrix_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank each variable's neighbours by Euclidean distance between correlation matrix rows.

    A small distance means similar correlations with all variables. Constant variables are excluded.
    """
    profiles_df = (
        matrix_df.filter("r IS NOT NULL")
        .groupBy(*by, "var1")
        .agg(F.sort_array(F.collect_list(F.struct("var2", "r")))["r"].alias("profile"))
        .groupBy(*by)
        .agg(F.collect_list(F.struct("var1", "profile")).alias("profiles"))
    )
    pairs_df = (
        profiles_df.select("*", F.inline("profiles").alias("var1", "own"))
        .select("*", F.inline("profiles").alias("var2", "other"))
        .filter("var1 <> var2")
    )
    squared_diffs = F.zip_with("own", "other", lambda a, b: (a - b) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    distances_df = pairs_df.select(*by, "var1", "var2", distance.alias("distance"))
    return _ranked(
        distances_df,
        [*by, "var1"],
        [F.round("distance", RANKING_DECIMALS), F.col("var2")],
    )


def _unpivot_complete_rows(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot rows with no nulls in `columns` to index `_at`, value `_x` and array `_values`."""
    values = F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )
    complete_df = df.dropna(subset=list(columns)).select(
        *id_columns, values.alias("_values")
    )
    return complete_df.select("*", F.posexplode("_values").alias("_at", "_x"))


def _ranked(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("rank_no", F.row_number().over(window))
