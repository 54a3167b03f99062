"""Generic expression builders for band, label and percentage columns."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.domain import SCALE_MAX, SCALE_MIN

UNKNOWN = "Unknown"


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def first_match(cases: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if none matches."""
    (name, condition), *remaining_cases = cases.items()
    result = F.when(condition, name)
    for name, condition in remaining_cases:
        result = result.when(condition, name)
    return result


def band(value: Column, lower_bounds: Mapping[str, float]) -> Column:
    """Bucket `value` into a labelled band. `lower_bounds` are inclusive and must be ascending."""
    cases = {
        name: value >= bound for name, bound in reversed(list(lower_bounds.items()))
    }
    return first_match(cases).otherwise(UNKNOWN)


def label(code: Column, labels: Sequence[str]) -> Column:
    """Map a 1-based code to its label. Null and out-of-range codes map to 'Unknown'."""
    cases = {name: code == number for number, name in enumerate(labels, start=1)}
    return first_match(cases).otherwise(UNKNOWN)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def scale_percent(score: Column, low: int = SCALE_MIN, high: int = SCALE_MAX) -> Column:
    """Rescale `low`..`high` to 0..100 as decimal(5,2), without clamping. Overflow returns null."""
    # Cast from integer hundredths to avoid the string round trip of a double-to-decimal cast.
    hundredths = F.rint(
        (score.cast("double") - low) * (10_000 / (high - low))
    ).try_cast("long")
    return (hundredths.try_cast("decimal(5,0)") * Decimal("0.01")).cast("decimal(5,2)")
