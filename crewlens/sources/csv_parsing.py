"""Strict parsing of CSV lines against a declared schema.

Quoting is not supported: lines are split on every comma and fields map to columns by position.
Spark's casts accept padding and loosely formatted dates, so each field's format is also validated.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewlens.sources.deliveries import SEPARATOR

DATE_FORMAT = "dd/MM/yyyy"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Maximum number of digits guaranteed not to overflow each integer type.
SAFE_DIGITS = {"int": 9, "bigint": 18}


def parse_lines(
    lines: DataFrame, schema: StructType, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Parse every non-empty line into typed columns without raising on malformed input.

    The result has the schema's columns, with empty fields as null, followed by `file_name`,
    `line_text` and `reason`. These three are null for valid lines and are the only meaningful
    columns for rejected lines. `reason` is 'wrong_field_count' or names the first invalid field,
    e.g. 'invalid_age'.
    """
    types = {field.name: field.dataType.simpleString() for field in schema}
    split_df = lines.filter("line_text <> ''").withColumn(
        "_fields", F.split("line_text", SEPARATOR)
    )
    typed_df = split_df.withColumns(
        {
            name: _convert(
                F.expr(f"get(_fields, {position})"), types[name], date_format
            )
            for position, name in enumerate(types)
        }
    )
    reason = F.when(
        ~_passes_fast_validation(types), _rejection_reason(types, date_format)
    )
    is_rejected = F.col("reason").isNotNull()
    source_columns = [
        F.when(is_rejected, F.col(name)).alias(name)
        for name in ("file_name", "line_text")
    ]
    return typed_df.withColumn("reason", reason).select(
        *types, *source_columns, "reason"
    )


def _convert(text: Column, data_type: str, date_format: str) -> Column:
    if data_type in SAFE_DIGITS:
        return text.try_cast(data_type)
    if data_type == "string":
        return F.when(text != "", text)
    if data_type == "date":
        parsed = F.try_to_date(F.when(text != "", text), date_format)
        matches_format = F.date_format(parsed, date_format) == text
        return F.when(
            matches_format & F.year(parsed).between(date.min.year, date.max.year),
            parsed,
        )
    raise TypeError(f"CSV fields can be text, integers or dates, not {data_type}")


def _passes_fast_validation(types: dict[str, str]) -> Column:
    """Fast path: match the whole line with one regex so most lines skip per-field validation."""
    field_patterns = [
        (
            f"(?:[+-]?[0-9]{{1,{SAFE_DIGITS[data_type]}}})?+"
            if data_type in SAFE_DIGITS
            else f"[^{SEPARATOR}]*+"
        )
        for data_type in types.values()
    ]
    is_valid = F.col("line_text").rlike(rf"\A{SEPARATOR.join(field_patterns)}\z")
    for name, data_type in types.items():
        if data_type == "date":
            is_valid &= F.col(name).isNotNull()
    return is_valid


def _rejection_reason(types: dict[str, str], date_format: str) -> Column:
    """Return the rejection reason for a line, or null if it is valid."""

    def is_invalid(text: Column, declared_type: Column) -> Column:
        is_valid = text == ""
        for data_type in dict.fromkeys(types.values()):
            checked_text = (
                F.when(text.rlike(INTEGER_PATTERN), text)
                if data_type in SAFE_DIGITS
                else text
            )
            is_valid |= (declared_type == data_type) & _convert(
                checked_text, data_type, date_format
            ).isNotNull()
        return ~is_valid

    invalid_flags = F.zip_with("_fields", F.lit(list(types.values())), is_invalid)
    first_invalid_index = F.array_position(invalid_flags, True).cast("int") - 1
    field_reason = F.get(
        F.lit([f"invalid_{name}" for name in types]), first_invalid_index
    )
    return F.when(F.size("_fields") != len(types), "wrong_field_count").otherwise(
        field_reason
    )
