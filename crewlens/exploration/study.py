"""Exploratory analysis tables. Each holds the data for a chart or a printed summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.exploration.variables import (
    CATEGORICAL_VARIABLES,
    OVERALL_COHORT,
    LEFT,
    NUMERIC_VARIABLES,
    STAYED,
    attrition_target,
    has_left,
    filter_cohort,
    with_cohorts,
)
from crewlens.operators import correlation, distributions, frequencies, regression
from crewlens.operators.distributions import Box, Distribution
from crewlens.operators.reshaping import (
    OVERALL,
    SEGMENT_COLUMNS,
    explode_records,
    with_segments,
)

INCOME = "monthly_income"
KEY_VARIABLES = ("age", INCOME, "years_at_company")
PERCENTILES = (10, 25, 50, 75, 90)
RATE_DIMENSIONS = (
    "department",
    "job_role",
    "marital_status",
    "job_satisfaction",
    "over_time",
)

# (x, y) column pairs for the stayers' scatter plots: pay, stability, progression and promotions.
TRENDS = (
    ("total_working_years", INCOME),
    ("years_with_curr_manager", "years_at_company"),
    ("years_at_company", "years_in_current_role"),
    ("years_in_current_role", "years_since_last_promotion"),
)
BIN_WIDTHS = {INCOME: 500}


def cohort_statistics(
    extract: DataFrame, variables: Sequence[str] = NUMERIC_VARIABLES
) -> DataFrame:
    """Compute summary statistics per cohort and variable.

    Includes counts, min, max, exact quartiles, mean and standard deviation.
    """
    values = extract.unpivot("attrition", list(variables), "variable", "value")
    # Pre-aggregate so that the 'all' cohort duplicates only the value counts, not every row.
    counts = with_cohorts(values.groupBy(*values.columns).count())
    return Distribution(counts.select("cohort", "variable", "value", "count")).summary()


def format_cohort_statistics(statistics: DataFrame) -> DataFrame:
    """Format `cohort_statistics` as a comparison table, rounding `mean` and `sd` to 1 decimal."""
    mean, stddev = (F.bround(name, 1).alias(name) for name in ("mean", "sd"))
    return statistics.select(
        "cohort", "variable", mean, "median", stddev, "min_value", "max_value"
    )


def cohort_means(
    extract: DataFrame, variables: Sequence[str] = KEY_VARIABLES
) -> DataFrame:
    """Return the overall, leaver and stayer means of each variable, rounded to 1 decimal."""

    def build_aggregates(name: str) -> dict:
        value = F.col(name)
        return {
            "variable": name,
            "overall_mean": F.bround(F.avg(value), 1),
            "leaver_mean": F.bround(F.avg(F.when(has_left(), value)), 1),
            "stayer_mean": F.bround(
                F.avg(F.when(F.col("attrition") == STAYED, value)), 1
            ),
        }

    return extract.agg(explode_records(map(build_aggregates, variables)))


def frequency_tables(
    extract: DataFrame, variables: Sequence[str] = CATEGORICAL_VARIABLES
) -> DataFrame:
    return frequencies.frequency_table(with_cohorts(extract), variables, ["cohort"])


def histograms(extract: DataFrame) -> DataFrame:
    return Distribution.of(extract, KEY_VARIABLES).histogram()


def hinge_box_plots(extract: DataFrame) -> DataFrame:
    """Compute box plots of income overall and by job level, and of key variables by attrition.

    Uses Tukey hinges. Null dimension values do not form a group.
    """
    plots = [(INCOME, "job_level"), *((name, "attrition") for name in KEY_VARIABLES)]
    filters = {(INCOME, OVERALL): F.lit(True)} | {
        plot: F.col(plot[1]).isNotNull() for plot in plots
    }
    return _compute_box_plot_stats(
        extract, filters, distributions.hinges, "lower_hinge", "upper_hinge"
    )


def quartile_box_plots(extract: DataFrame) -> DataFrame:
    """Compute box plots of income and age by attrition, and of stayers' income by job level.

    Uses interpolated quartiles. Null dimension values form their own group.
    """
    filters = {
        (INCOME, "attrition"): F.lit(True),
        ("age", "attrition"): F.lit(True),
        (INCOME, "job_level"): F.col("attrition") == STAYED,
    }
    return _compute_box_plot_stats(
        extract, filters, distributions.quartiles, "q1", "q3"
    )


def income_outliers(extract: DataFrame) -> DataFrame:
    """Return incomes outside the outlier fences, computed overall and within each job level."""
    incomes = extract.select(EMPLOYEE_NUMBER, "job_level", INCOME)
    level = F.col("job_level").cast("string")
    peer_groups = explode_records(
        [
            {"dimension": OVERALL, "peers": OVERALL_COHORT},
            {"dimension": "job_level", "peers": level},
        ]
    )
    peer_incomes = incomes.select(peer_groups, "*").filter("peers IS NOT NULL")
    return distributions.find_outliers(
        peer_incomes, INCOME, ["dimension", "peers"]
    ).drop("peers")


def estimate_income_quantiles(extract: DataFrame) -> DataFrame:
    segmented = with_segments(extract, OVERALL, "department")
    estimates = distributions.approximate_quantiles(
        segmented, INCOME, PERCENTILES, SEGMENT_COLUMNS
    )
    return estimates.withColumnRenamed("value", "income")


def attrition_rates(extract: DataFrame) -> DataFrame:
    return frequencies.event_rates(extract, RATE_DIMENSIONS, has_left(), "leavers")


def attrition_rate_grid(extract: DataFrame) -> DataFrame:
    return frequencies.event_rate_grid(
        extract, ["department", "job_level"], has_left(), "leavers"
    )


def attrition_shares(extract: DataFrame) -> DataFrame:
    return frequencies.crosstab_shares(extract, RATE_DIMENSIONS, "attrition", LEFT)


def leaver_profile(extract: DataFrame, column: str = "over_time") -> DataFrame:
    """Return the distribution of `column` among leavers, ranked by descending count."""
    return frequencies.ranked_value_distribution(
        filter_cohort(extract, "leavers"), column
    )


def correlation_matrices(
    extract: DataFrame, variables: Sequence[str] = NUMERIC_VARIABLES
) -> DataFrame:
    return correlation.correlation_matrix(with_cohorts(extract), variables, ["cohort"])


def income_correlations(
    extract: DataFrame, variables: Sequence[str] = NUMERIC_VARIABLES
) -> DataFrame:
    return correlation.correlations_with(extract, variables, INCOME)


def attrition_correlations(
    extract: DataFrame, variables: Sequence[str] = NUMERIC_VARIABLES
) -> DataFrame:
    """Rank variables by their correlation with attrition, from most negative to most positive."""
    encoded = extract.withColumn("attrition", attrition_target())
    ranked = correlation.correlations_with(
        encoded, variables, "attrition", descending=False
    )
    rounded = F.bround("r", 2)
    is_positive = F.col("r") > 0
    return ranked.select(
        "variable",
        "r",
        rounded.alias("r_rounded"),
        is_positive.alias("is_positive"),
        "rank_no",
    )


def strongest_pairs(
    extract: DataFrame, variables: Sequence[str] = NUMERIC_VARIABLES
) -> DataFrame:
    """Return the ten most strongly correlated variable pairs for all employees and for stayers.

    Attrition is included as a variable. It is constant among stayers, so its correlations are
    undefined and it does not appear in that cohort's results.
    """
    cohorts = with_cohorts(extract).filter(
        F.col("cohort").isin(OVERALL_COHORT, "stayers")
    )
    encoded = cohorts.withColumn("attrition", attrition_target())
    matrices = correlation.correlation_matrix(
        encoded, [*variables, "attrition"], ["cohort"]
    )
    return correlation.strongest_pairs(matrices, by=["cohort"])


def variable_similarity(
    extract: DataFrame, variables: Sequence[str] = NUMERIC_VARIABLES
) -> DataFrame:
    return correlation.variable_similarity(
        correlation.correlation_matrix(extract, variables)
    )


def linear_trends(extract: DataFrame) -> DataFrame:
    return regression.linear_trends(filter_cohort(extract, "stayers"), TRENDS)


def trend_bands(extract: DataFrame) -> DataFrame:
    return regression.trend_bands(filter_cohort(extract, "stayers"), TRENDS)


def scatter_density(extract: DataFrame) -> DataFrame:
    return regression.scatter_density(
        filter_cohort(extract, "stayers"), TRENDS, BIN_WIDTHS
    )


def _compute_box_plot_stats(
    extract: DataFrame,
    filters: dict[tuple[str, str], Column],
    box: Box,
    lower_col: str,
    upper_col: str,
) -> DataFrame:
    """Compute statistics for all box plots in one pass.

    `filters` maps each (variable, dimension) pair to the predicate that selects its rows.
    """
    points = explode_records(
        {
            "variable": variable,
            "dimension": dimension,
            "segment": (
                OVERALL_COHORT
                if dimension == OVERALL
                else F.col(dimension).cast("string")
            ),
            "value": F.when(predicate, F.col(variable)),
        }
        for (variable, dimension), predicate in filters.items()
    )
    values = extract.select(points)
    distribution = Distribution(values.groupBy(*values.columns).count())
    return distribution.box_plot(box).select(
        *distribution.keys,
        "n",
        "lower_whisker",
        F.col("box_lower").alias(lower_col),
        "median",
        F.col("box_upper").alias(upper_col),
        "upper_whisker",
        "mean",
        "outlier_count",
    )
