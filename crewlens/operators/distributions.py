"""Exact quantiles, box plots and histograms for numeric columns of any cardinality.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module counts
the values and range-partitions them into slices instead. Per-slice totals identify the slices
that contain a requested rank, and only those are sorted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from crewlens.operators.joins import Lookup
from crewlens.operators.ordered import materialize_range_slices, is_split
from crewlens.sources.scratch import materialize

# Values more than this many interquartile ranges (IQRs) outside the box are outliers.
WHISKER_IQR_MULTIPLIER = 1.5

# Maps each nice bin width within a power of ten to the largest raw width that rounds to it.
NICE_BIN_WIDTHS = {1: 1.4, 2: 2.8, 5: 7}

# Returns the ranks of the lower and upper edges of a box plot's box.
Box = Callable[[], tuple[Column, Column]]


def _value_at_rank(rank: Column) -> Column:
    """Build an aggregate for the value at a 1-based rank, interpolating fractional ranks."""

    def value_at(integer_rank: Column) -> Column:
        return F.max(F.when(F.col("_below") < integer_rank, F.col("value"))).cast(
            "double"
        )

    lower = value_at(F.floor(rank))
    return lower + F.max(rank - F.floor(rank)) * (value_at(F.ceil(rank)) - lower)


def _preceding_weight(partition_by: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("_weight").over(window))


def _quantile_rank(fraction: float) -> Column:
    return (F.col("_size") - 1) * fraction + 1


def quartiles() -> tuple[Column, Column]:
    """Return the ranks of the linearly interpolated first and third quartiles."""
    return _quantile_rank(0.25), _quantile_rank(0.75)


def hinges() -> tuple[Column, Column]:
    """Return the ranks of Tukey's hinges, the medians of the lower and upper halves."""
    depth = F.floor((F.col("_size") + 3) / 2) / 2
    return depth, F.col("_size") + 1 - depth


class Distribution:
    """Per-group distribution of a `value` column, built from value counts.

    `counts` has `value` and `count` columns; all other columns are grouping keys. A value may
    appear in a few rows. The input is read once, on construction. Null values are counted but
    excluded from all statistics; a null key forms a regular group.
    """

    def __init__(self, counts: DataFrame):
        self.keys = [name for name in counts.columns if name not in ("value", "count")]
        is_integral = isinstance(counts.schema["value"].dataType, IntegralType)
        value = F.col("value").cast("long" if is_integral else "double")
        self._sliced = materialize_range_slices(
            counts.withColumn("value", value), self.keys, "value"
        )

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> "Distribution":
        """Build the distribution of `columns`, grouped by `by` and the column name in `variable`."""
        unpivoted = df.unpivot(list(by), list(columns), "variable", "value")
        return cls(unpivoted.groupBy(*unpivoted.columns).count())

    def summary(self) -> DataFrame:
        """Return counts, min, max, quartiles, mean and sample standard deviation per group."""
        q1, median, q3 = map(_quantile_rank, (0.25, 0.5, 0.75))
        grouped = self._ranked(q1, median, q3).groupBy(*self.keys)
        return grouped.agg(
            F.max("_size").alias("n"),
            (F.sum("count") - F.max("_size")).alias("null_count"),
            F.min("value").alias("min_value"),
            _value_at_rank(q1).alias("q1"),
            _value_at_rank(median).alias("median"),
            F.max("_mean").alias("mean"),
            _value_at_rank(q3).alias("q3"),
            F.max("_last").alias("max_value"),
            F.sqrt(F.try_divide(F.sum("_squares"), F.max("_size") - 1)).alias("sd"),
        )

    def fences(self, box: Box) -> DataFrame:
        """Return the box edges and outlier fences for each group with non-null values."""
        lower_rank, upper_rank = box()
        stats = self._centres(box_lower=lower_rank, box_upper=upper_rank)
        margin = (F.col("box_upper") - F.col("box_lower")) * WHISKER_IQR_MULTIPLIER
        return stats.withColumns(
            {
                "lower_fence": F.col("box_lower") - margin,
                "upper_fence": F.col("box_upper") + margin,
            }
        )

    def box_plot(self, box: Box) -> DataFrame:
        """Return whiskers, box, median, mean and outlier count per group with non-null values."""
        is_inlier = F.col("value").between(F.col("lower_fence"), F.col("upper_fence"))
        stat_columns = ("n", "box_lower", "median", "box_upper", "mean")
        return (
            self._counts_with(materialize(self.fences(box)))
            .groupBy(*self.keys, *stat_columns)
            .agg(
                F.min(F.when(is_inlier, F.col("value"))).alias("lower_whisker"),
                F.max(F.when(is_inlier, F.col("value"))).alias("upper_whisker"),
                F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias(
                    "outlier_count"
                ),
            )
        )

    def histogram(self, bins: int = 15) -> DataFrame:
        """Return about `bins` bins per group, including empty ones, aligned to a nice bin width.

        Bins include their upper edge, and the first also includes its lower edge. A constant
        group has one bin with both edges equal to its value.
        """
        grids = materialize(_with_bin_grid(self._centres(), bins))
        edge_index = F.ceil(F.col("value") * F.col("divisor") / F.col("step"))
        bin_no = F.greatest(edge_index - F.col("first"), F.lit(1))
        binned = self._counts_with(grids).withColumn("bin_no", bin_no).drop("value")
        empty_bins = grids.selectExpr(
            "*", "explode(sequence(1, bin_count)) AS bin_no", "0 AS count"
        )

        def bin_edge(index: Column) -> Column:
            edge = (F.col("first") + index) * F.col("step") / F.col("divisor")
            return F.when(F.col("low") < F.col("high"), edge).otherwise(F.col("low"))

        return (
            binned.unionByName(empty_bins)
            .groupBy(*self.keys, F.col("bin_no").cast("int").alias("bin_no"))
            .agg(
                F.max(bin_edge(F.col("bin_no") - 1)).alias("lower_edge"),
                F.max(bin_edge(F.col("bin_no"))).alias("upper_edge"),
                F.sum("count").alias("n"),
                F.max("mean").alias("mean"),
                F.max("median").alias("median"),
            )
        )

    def _centres(self, **ranks: Column) -> DataFrame:
        """Return count, mean, min, max, median and values at `ranks`, skipping all-null groups."""
        ranks = {"median": _quantile_rank(0.5)} | ranks
        non_null = self._ranked(*ranks.values()).filter(F.col("value").isNotNull())
        return non_null.groupBy(*self.keys).agg(
            F.max("_size").alias("n"),
            F.max("_mean").alias("mean"),
            F.min("value").cast("double").alias("low"),
            F.max("_last").cast("double").alias("high"),
            *[_value_at_rank(rank).alias(name) for name, rank in ranks.items()],
        )

    def _ranked(self, *ranks: Column) -> DataFrame:
        """Return runs from `value` to `_last`, with the preceding count in `_below`, in two scans.

        Slices containing one of `ranks` yield one run per value. Every other slice is aggregated
        into a single run before the shuffle. If there is only one slice, it contains all ranks.
        """
        value, count = F.col("value"), F.col("count")
        weighted = self._sliced.withColumns(
            {
                "_weight": F.when(value.isNotNull(), count).otherwise(0),
                "_sum": value * 1.0 * count,
            }
        )
        slice_keys = [*self.keys, "_slice"]
        group_window = Window.partitionBy(*self.keys)
        size = F.sum("_weight").over(group_window)
        squared_deviations = count * (value - F.col("_mean")) ** 2
        totals = {
            "_size": size,
            "_mean": F.try_divide(F.sum("_sum").over(group_window), size),
        }
        if not is_split(self._sliced):
            runs = weighted.withColumns(
                totals | {"_below": _preceding_weight(self.keys, "value")}
            )
            return runs.withColumns({"_last": value, "_squares": squared_deviations})

        start = _preceding_weight(self.keys, "_slice")
        totals |= {"_start": start, "_end": start + F.col("_weight")}
        slice_sums = weighted.groupBy(slice_keys).agg(
            *[F.sum(c).alias(c) for c in ("_weight", "_sum")]
        )
        slice_stats = materialize(
            slice_sums.withColumns(totals).select(*slice_keys, *totals)
        )

        contains_rank = [
            (F.col("_start") < F.ceil(r)) & (F.floor(r) <= F.col("_end")) for r in ranks
        ]
        run_key = F.when(F.array_contains(F.array(*contains_rank), True), value).alias(
            "_run"
        )
        runs = _join_group_stats(weighted, slice_stats, slice_keys).groupBy(
            *slice_keys, *totals, run_key
        )
        return runs.agg(
            F.min(value).alias("value"),
            F.max(value).alias("_last"),
            F.sum(count).alias("count"),
            F.sum(squared_deviations).alias("_squares"),
            F.sum("_weight").alias("_weight"),
        ).withColumn("_below", F.col("_start") + _preceding_weight(slice_keys, "value"))

    def _counts_with(self, group_stats: DataFrame) -> DataFrame:
        non_null = self._sliced.filter(F.col("value").isNotNull()).drop("_slice")
        return _join_group_stats(non_null, group_stats, self.keys)


def find_outliers(
    df: DataFrame, column: str, by: Sequence[str] = (), box: Box = hinges
) -> DataFrame:
    """Return rows strictly outside their group's fences, adding `side` and both fences."""
    distribution = Distribution.of(df, [column], by)
    fences = distribution.fences(box).select(
        *distribution.keys, "lower_fence", "upper_fence"
    )
    value = F.col(column)
    side = F.when(value < F.col("lower_fence"), "low").when(
        value > F.col("upper_fence"), "high"
    )
    if by:
        with_fences = _join_group_stats(df, materialize(fences.drop("variable")), by)
    else:
        bounds = fences.agg(F.max("lower_fence"), F.max("upper_fence")).first()
        lower, upper = (F.lit(bound).cast("double") for bound in bounds)
        with_fences = df.withColumns({"lower_fence": lower, "upper_fence": upper})
    flagged = with_fences.select(
        *df.columns, side.alias("side"), "lower_fence", "upper_fence"
    )
    return flagged.filter(F.col("side").isNotNull())


def approximate_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate quantiles per group in one pass, as observed values within 0.01% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(column, fractions).alias("value"),
        )
        .withColumn("percent_point", F.lit(list(percentiles)))
    )
    estimates = aggregated.select(
        *by, "n", F.inline(F.arrays_zip("percent_point", "value"))
    )
    return estimates.select(*by, "percent_point", "n", "value")


def _join_group_stats(
    df: DataFrame, group_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group statistics to `df`, using a struct join key so that null keys match."""
    join_key = F.struct(*keys)
    lookup = Lookup(group_stats.withColumn("_group", join_key).drop(*keys))
    return lookup.attach(df.withColumn("_group", join_key), ["_group"], "inner").drop(
        "_group"
    )


def _with_bin_grid(group_stats: DataFrame, bins: int) -> DataFrame:
    """Add the bin width (`step` / `divisor`), the `first` edge in bin widths, and `bin_count`.

    The width is a ratio of integers, so that floating-point error in a width such as 0.2 does not
    put a value in the wrong bin.
    """
    value_range = F.when(
        F.col("low") < F.col("high"), F.col("high") - F.col("low")
    ).otherwise(bins)
    exponent = F.floor(F.log10(value_range / bins))
    with_scale = group_stats.withColumns(
        {
            "power": F.pow(10.0, F.greatest(exponent, F.lit(0))),
            "divisor": F.pow(10.0, F.greatest(-exponent, F.lit(0))),
        }
    )
    raw_width = value_range * F.col("divisor") / (F.col("power") * bins)
    nice_widths = [
        F.when(raw_width <= limit, width) for width, limit in NICE_BIN_WIDTHS.items()
    ]
    with_step = with_scale.withColumn(
        "step", F.coalesce(*nice_widths, F.lit(10)) * F.col("power")
    )
    first = F.floor(F.col("low") * F.col("divisor") / F.col("step"))
    last = F.ceil(F.col("high") * F.col("divisor") / F.col("step"))
    return with_step.withColumns(
        {"first": first, "bin_count": F.greatest(last - first, F.lit(1))}
    )
