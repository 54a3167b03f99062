"""Test the generic statistical operators against NumPy and hand-computed results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewlens.operators import correlation, distributions, frequencies, profiling
from crewlens.operators.distributions import Distribution
from tests.helpers import assert_same_rows, collect_rows
from tests.sample_data import create_dataframe


def column(spark, values, data_type="long"):
    return create_dataframe(spark, f"x {data_type}", [(value,) for value in values])


def test_summary_of_doubles_matches_numpy(spark, like_a_cluster):
    rng = np.random.default_rng(1)
    samples = {
        "wide": rng.lognormal(size=2000),
        None: np.append(rng.normal(size=50), [0.5] * 400),
    }
    rows = [(group, float(x)) for group, values in samples.items() for x in values]
    df = create_dataframe(
        spark, "g string, x double", [*rows, ("wide", None), ("blank", None)]
    )
    expected = [("blank", "x", 0, 1, *[None] * 7)]
    for group, x in samples.items():
        minimum, q1, median, q3, maximum = np.quantile(x, [0, 0.25, 0.5, 0.75, 1])
        stats = (minimum, q1, median, x.mean(), q3, maximum, x.std(ddof=1))
        expected.append((group, "x", len(x), int(group == "wide"), *map(float, stats)))
    assert_same_rows(Distribution.of(df, ["x"], ["g"]).summary(), expected)


@pytest.mark.parametrize(
    ("box", "expected"),
    [
        (distributions.hinges, (2.0, 5.0, 9, 0)),
        (distributions.quartiles, (2.25, 4.75, 5, 1)),
    ],
)
def test_box_plot_bounds_differ_for_hinges_and_quartiles(spark, box, expected):
    box_plot_df = Distribution.of(column(spark, [1, 2, 3, 4, 5, 9]), ["x"]).box_plot(
        box
    )
    stats_df = box_plot_df.select(
        "box_lower", "box_upper", "upper_whisker", "outlier_count"
    )
    assert collect_rows(stats_df) == [expected]


def test_find_outliers_without_grouping(spark):
    outliers_df = distributions.find_outliers(
        column(spark, [-9, 2, 3, 4, 5, 9, None]), "x"
    )
    assert collect_rows(outliers_df) == [(-9, "low", -2.5, 9.5)]


@pytest.mark.parametrize(
    ("values", "edges", "bins", "filled"),
    [
        ([18, 20, 21, 60], (18, 60), 21, {1: 2, 2: 1, 21: 1}),
        ([0, 21], (0, 21), 21, {1: 1, 21: 1}),
        ([0, 22], (0, 22), 11, {1: 1, 11: 1}),
        ([1, 2, 3, 4], (1, 4), 15, {1: 1, 5: 1, 10: 1, 15: 1}),
        ([-7, -5, 95], (-10, 95), 21, {1: 2, 21: 1}),
        ([7, 8], (7, 8), 20, {1: 1, 20: 1}),
        ([5, 5], (5, 5), 1, {1: 2}),
    ],
)
def test_histogram_bins_are_right_closed(spark, values, edges, bins, filled):
    rows = (
        Distribution.of(column(spark, values), ["x"])
        .histogram()
        .orderBy("bin_no")
        .collect()
    )
    assert [row.bin_no for row in rows] == list(range(1, bins + 1))
    assert (rows[0].lower_edge, rows[-1].upper_edge) == edges
    assert {row.bin_no: row.n for row in rows if row.n} == filled


def test_approximate_quantiles_are_within_rank_error_bound(spark):
    num_rows = 300_000
    df = spark.range(0, num_rows, 1, 12).selectExpr(f"id * 7919 % {num_rows} + 1 AS x")
    quantiles_df = distributions.approximate_quantiles(df, "x", [10, 50, 90])
    for percentile, count, value in collect_rows(quantiles_df):
        assert count == num_rows
        assert abs(value - num_rows * percentile / 100) <= num_rows * 0.0002 + 1


@pytest.mark.parametrize("size", [1, 2, 5, 6])
def test_correlation_matrix_matches_numpy_with_large_offset(spark, size):
    rng = np.random.default_rng(size)
    data = (
        np.rint(rng.normal(size=(300, size)) @ rng.normal(size=(size, size)) * 1000)
        + 1e9
    )
    columns = [f"v{i}" for i in range(size)]
    rows = [*map(tuple, data.tolist()), (None, *[0.0] * (size - 1))]
    df = create_dataframe(spark, ", ".join(f"{name} double" for name in columns), rows)
    r = np.atleast_2d(np.corrcoef(data.T))
    expected = [
        (columns[i], columns[j], 300, float(r[i, j]), i <= j)
        for i, j in np.ndindex(r.shape)
    ]
    assert_same_rows(correlation.correlation_matrix(df, columns), expected)


def test_constant_column_has_null_correlation_and_ranks_last(spark):
    df = create_dataframe(
        spark, "x int, flat double, y int", [(1, 0.1, 6), (2, 0.1, 4), (3, 0.1, 2)]
    )
    ranked_df = correlation.correlations_with(df, df.columns, "x")
    assert_same_rows(ranked_df, [("x", 1.0, 1), ("y", -1.0, 2), ("flat", None, 3)])
    similarity_df = correlation.variable_similarity(
        correlation.correlation_matrix(df, df.columns)
    )
    assert_same_rows(
        similarity_df, [("x", "y", math.sqrt(8), 1), ("y", "x", math.sqrt(8), 1)]
    )


def test_uncorrelated_columns_have_exactly_zero_correlation(spark):
    df = spark.range(-21, 22, 1, 1).selectExpr("id AS x", "id * id AS y")
    assert correlation.correlations_with(df, ["x"], "y").first().r == 0


def test_rates_round_half_to_even_and_percentages_half_up(spark):
    df = spark.range(32).selectExpr("'a' AS team", "id < 2 AS gone", "id = 0 AS first")
    assert frequencies.event_rates(df, ["team"], F.col("gone"), "n").first().rate == 6.2
    distribution_df = frequencies.value_distribution(df, "first", "n")
    assert str(distribution_df.filter("first").first().percentage) == "3.13"


def test_constant_column_detection_checks_all_rows(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr(
        "id",
        "'Y' AS same",
        "int(NULL) AS blank",
        "if(id = 999, 2, 1) AS late_change",
        "if(id = 999, NULL, 1) AS late_null",
    )
    assert profiling.constant_columns(df) == ["same", "blank"]
    assert profiling.constant_columns(df.limit(0)) == []


def test_categorical_codes_are_not_numeric(spark):
    df = create_dataframe(spark, "level int, pay int, note string", [])
    marked_df = profiling.mark_categorical(df, ["level"])
    column_roles = collect_rows(
        profiling.structure(marked_df).select("column_name", "column_role")
    )
    assert column_roles == [
        ("level", "categorical"),
        ("pay", "numeric"),
        ("note", "text"),
    ]


def test_structure_filters_columns_by_like_pattern(spark):
    df = create_dataframe(spark, "score int, job_pct double, Env_PCT double", [])
    matched_df = profiling.structure(df, like="%pct").select("column_no", "column_name")
    assert collect_rows(matched_df) == [(2, "job_pct"), (3, "Env_PCT")]
