"""Exploratory analysis queries that run against the staged extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.exploration import study
from crewlens.exploration.variables import CATEGORICAL_VARIABLES
from crewlens.operators import profiling
from crewlens.operators.reshaping import union_with_label
from crewlens.sources.tables import read_table

PREVIEW_ROWS = 6


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's data type, null and distinct counts, and role in the analysis."""
    marked = profiling.mark_categorical(
        _extract(spark, data_dir), CATEGORICAL_VARIABLES
    )
    count_cols = ("row_count", "null_count", "distinct_count")
    return profiling.column_profile(marked).select(
        "column_name",
        "column_no",
        "data_type",
        *count_cols,
        "column_role",
        "sample_value"
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with missing values and the total number of missing values."""
    return profiling.missing_values(_extract(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last rows, sorted by all columns from left to right."""
    extract = _extract(spark, data_dir)
    previews = {
        "head": profiling.head(extract, PREVIEW_ROWS, extract.columns),
        "tail": profiling.tail(extract, PREVIEW_ROWS, extract.columns),
    }
    return union_with_label(previews, "side")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, exact quartiles and mean of each numeric variable by cohort."""
    return study.cohort_statistics(_extract(spark, data_dir)).drop("sd")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded mean and standard deviation, median and range per cohort and variable."""
    return study.format_cohort_statistics(
        study.cohort_statistics(_extract(spark, data_dir))
    )


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean age, income and tenure for all employees, leavers and stayers."""
    return study.cohort_means(_extract(spark, data_dir))


def frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and percentages for each categorical variable by cohort."""
    return study.frequency_tables(_extract(spark, data_dir))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of age, income and tenure, with mean and median markers."""
    return study.histograms(_extract(spark, data_dir))


def box_stats_hinges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics using Tukey hinges."""
    return study.hinge_box_plots(_extract(spark, data_dir))


def box_stats_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics using interpolated quartiles."""
    return study.quartile_box_plots(_extract(spark, data_dir))


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose income is an outlier overall or within their job level."""
    return study.income_outliers(_extract(spark, data_dir))


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income quantiles in one pass, overall and by department."""
    return study.estimate_income_quantiles(_extract(spark, data_dir))


def attrition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition rates by department, role and other dimensions."""
    return study.attrition_rates(_extract(spark, data_dir))


def attrition_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition rates by department and job level."""
    return study.attrition_rate_grid(_extract(spark, data_dir))


def attrition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate segments against attrition status, with row and column shares."""
    return study.attrition_shares(_extract(spark, data_dir))


def leaver_overtime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leavers by overtime status."""
    return study.leaver_profile(_extract(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation matrix of the numeric variables for each cohort."""
    return study.correlation_matrices(_extract(spark, data_dir))


def income_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric variables by their correlation with income."""
    return study.income_correlations(_extract(spark, data_dir))


def attrition_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric variables by their correlation with attrition."""
    return study.attrition_correlations(_extract(spark, data_dir))


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most strongly correlated variable pairs for all employees and for stayers."""
    return study.strongest_pairs(_extract(spark, data_dir))


def variable_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity between numeric variables from their correlation matrix."""
    return study.variable_similarity(_extract(spark, data_dir))


def linear_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to each variable pair in `study.TRENDS`, for stayers only."""
    return study.linear_trends(_extract(spark, data_dir))


def trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stayers' regression lines with 95% confidence bands."""
    return study.trend_bands(_extract(spark, data_dir))


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2D bin counts for each variable pair in `study.TRENDS`, for stayers only."""
    return study.scatter_density(_extract(spark, data_dir))


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_employee_raw")
