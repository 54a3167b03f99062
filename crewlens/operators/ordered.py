"""Window functions for groups that may be too large for one task.

A standard window sorts each group in a single task. This module range-partitions rows into slices
of similar size, so a large group spans many slices. The window is evaluated within each slice,
and the result is merged with one-row summaries of the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crewlens.sources.scratch import materialize


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be computed slice by slice.

    `summarize` aggregates a slice, given the value and ordering columns. `apply` runs on the values
    within a slice and on the slice summaries. `merge` combines those two results, in that order.
    """

    value: Column
    apply: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def lag(value: Column) -> WindowFunction:
    """Build a window function for the value in the group's previous row."""
    return _offset_function(value, F.lag, F.max_by)


def lead(value: Column) -> WindowFunction:
    """Build a window function for the value in the group's next row."""
    return _offset_function(value, F.lead, F.min_by)


def last_non_null(value: Column) -> WindowFunction:
    """Build a window function for the last non-null value in the group's preceding rows."""

    def apply(column: Column, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(preceding_window)

    def summarize(column: Column, order: Column) -> Column:
        return F.max_by(column, F.when(column.isNotNull(), order))

    return WindowFunction(value, apply, summarize, F.coalesce)


def preceding_sum(value: Column) -> WindowFunction:
    """Build a window function for the sum of the group's preceding rows, or 0 for the first row."""
    return WindowFunction(
        value,
        lambda column, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda column, _: F.sum(column),
        lambda in_slice, cross_slice: F.zeroifnull(in_slice)
        + F.zeroifnull(cross_slice),
    )


def _offset_function(
    value: Column, offset_func: Callable, boundary_agg: Callable
) -> WindowFunction:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    return WindowFunction(
        F.struct(value.alias("value")),
        lambda column, window: offset_func(column).over(window),
        boundary_agg,
        lambda in_slice, cross_slice: F.coalesce(in_slice, cross_slice)["value"],
    )


def materialize_range_slices(
    df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Range-partition `df` and materialize it with the partition ID in `_slice`.

    Materializing keeps slices stable, since Spark may choose different range bounds for each plan.
    """
    partitioned = df.repartitionByRange(*keys, order)
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def is_split(sliced: DataFrame) -> bool:
    """Return whether `materialize_range_slices` may have produced more than one slice."""
    return len(sliced.inputFiles()) > 1


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys`, including null keys, and ordered by a column unique per group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: str
    is_split: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: str) -> "OrderedGroups":
        sliced = materialize_range_slices(df, keys, order)
        return cls(sliced, keys, order, is_split(sliced))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def filter(self, condition: Column) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.filter(condition))

    def stored(self) -> "OrderedGroups":
        """Materialize split data. Use between `with_columns` calls, which each scan it twice."""
        return replace(self, sliced=materialize(self.sliced)) if self.is_split else self

    def with_columns(self, **functions: WindowFunction) -> "OrderedGroups":
        """Add one column per window function."""
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(self.order)
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        slice_key = F.struct(*self.keys, "_slice")
        order = F.col(self.order)

        summaries = [
            f.summarize(f.value, order).alias(name) for name, f in functions.items()
        ]
        corrections = [
            f.apply(F.col(name), group_window).alias(name)
            for name, f in functions.items()
        ]
        # Only the first and last groups of a slice can span other slices, which limits the
        # broadcast to two rows per slice. With a single slice the optimizer removes it entirely.
        summary = F.struct(*self.keys, *functions)
        slice_corrections = (
            self.sliced.filter(F.lit(self.is_split))
            .groupBy(*self.keys, "_slice")
            .agg(*summaries)
            .groupBy("_slice")
            .agg(F.inline(F.array_distinct(F.array(F.min(summary), F.max(summary)))))
            .select(slice_key.alias("_part"), F.struct(*corrections).alias("_outside"))
        )
        results = {
            name: f.merge(f.apply(f.value, slice_window), F.col("_outside")[name])
            for name, f in functions.items()
        }
        joined = self.sliced.join(
            F.broadcast(slice_corrections), slice_key == F.col("_part"), "left"
        )
        return replace(
            self, sliced=joined.withColumns(results).drop("_part", "_outside")
        )
