"""Ratios and aggregates that return null instead of raising when the result is undefined."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

ROUNDING_TOLERANCE = 1e-14


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator.

    Multiplying first limits floating-point error to a single rounding step, so an exact tie such
    as 1/16 (6.25%) is still a tie when the result is rounded.
    """
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def percent_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return a count as a percentage of its window total. Intended for pre-aggregated rows."""
    return percent(
        count_col, F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )


def correlation_from_moments(
    covariance: Column, x_variance: Column, y_variance: Column
) -> Column:
    """Return Pearson's r, or null if either variance is null or 0.

    To absorb floating-point error, the result is clamped to [-1, 1] and near-zero values become 0.
    """
    r = F.try_divide(covariance, F.sqrt(x_variance * y_variance))
    return (
        F.when(F.abs(r) > 1, F.signum(r))
        .when(F.abs(r) < ROUNDING_TOLERANCE, 0.0)
        .otherwise(r)
    )


def has_variation(x: str, paired_col: str | None = None) -> Column:
    """Return an aggregate that checks whether `x` has more than one distinct value.

    If `paired_col` is given, rows where it is null are ignored. Checking the variance would be
    unreliable, because merging moments across partitions introduces floating-point error.
    """
    value = F.col(x).cast("double")
    if paired_col:
        value = F.when(F.col(paired_col).isNotNull(), value)
    return F.min(value) < F.max(value)


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation aggregate over rows where both columns are non-null.

    Returns null for a constant column, whereas `F.corr` raises in ANSI mode.
    """
    r = correlation_from_moments(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x))
    return F.when(has_variation(x, y) & has_variation(y, x), r)
