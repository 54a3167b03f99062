"""Schema inference for CSV deliveries. Types are inferred from all values, without sampling."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.sources.csv_parsing import INTEGER_PATTERN
from crewlens.sources.deliveries import SEPARATOR, Delivery
from crewlens.sources.store import Release, Tables, TableStore

MISSING_MARKERS = ("", "NA")
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Ordered from narrowest to widest.
TYPES = ("int", "bigint", "double", "string")
STRING_TYPE_INDEX = TYPES.index("string")

QUOTED_OR_PLAIN_FIELD = rf'\G("(?:[^"]++|"")*+"|[^{SEPARATOR}]*+){SEPARATOR}'
WELL_QUOTED_FIELDS = rf'\A(?:(?:"(?:[^"]++|"")*+"|[^{SEPARATOR}"]*+){SEPARATOR})*+\z'

EXTRACT, COLUMN_TYPES = "extract", "column_types"
REFUSED_LINES = "quarantine_lines"
UNREADABLE_CELLS = "quarantine_cells"


def split_lines(lines: DataFrame, field_count: int, quotes: bool = False) -> DataFrame:
    """Split each line into a `fields` array, with missing values as null.

    The array itself is null unless the line has exactly `field_count` fields. With `quotes`,
    double-quoted fields may contain commas and escaped (doubled) quotes, but not line breaks.
    """
    fields = F.split("line_text", SEPARATOR)
    if quotes:
        terminated_line = F.concat("line_text", F.lit(SEPARATOR))
        fields = F.transform(
            F.regexp_extract_all(terminated_line, F.lit(QUOTED_OR_PLAIN_FIELD)),
            _unquote,
        )
    values = F.transform(
        "fields", lambda field: F.when(~field.isin(*MISSING_MARKERS), field)
    )
    valid_fields = F.when(F.size("fields") == field_count, values)
    return lines.withColumn("fields", fields).withColumn("fields", valid_fields)


def is_well_quoted() -> Column:
    """Check that every double quote in `line_text` encloses a field or is escaped within one."""
    return F.concat("line_text", F.lit(SEPARATOR)).rlike(WELL_QUOTED_FIELDS)


def infer_types(split_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in `split_lines` output.

    Returns one row per column. A single non-numeric value widens the column to 'string'.
    `text_count` counts the non-numeric values, and `number_type` is the type inferred without them.
    """
    value, type_index = F.col("value"), F.col("width")
    cells = split_df.select(F.posexplode("fields").alias("position", "value"))
    # Aggregate first: values repeat heavily, and counting is much cheaper than type checking.
    value_counts = cells.groupBy("position", "value").count()
    value_types = value_counts.withColumn(
        "width", F.when(value.isNotNull(), _narrowest_type_index(value))
    )
    all_positions = split_df.sparkSession.range(0, len(names), 1, 1).selectExpr(
        "int(id) AS position"
    )

    def count_cells_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    types = F.lit(list(TYPES))
    return (
        value_types.unionByName(all_positions, allowMissingColumns=True)
        .groupBy(
            (F.col("position") + 1).alias("column_no"),
            F.get(F.lit(list(names)).cast("array<string>"), "position").alias(
                "column_name"
            ),
        )
        .agg(
            F.get(types, F.coalesce(F.max(type_index), F.lit(STRING_TYPE_INDEX))).alias(
                "inferred_type"
            ),
            count_cells_where(type_index.isNull()).alias("missing_count"),
            count_cells_where(type_index.isNotNull()).alias("value_count"),
            count_cells_where(type_index == STRING_TYPE_INDEX).alias("text_count"),
            F.get(
                types, F.max(F.when(type_index < STRING_TYPE_INDEX, type_index))
            ).alias("number_type"),
        )
    )


def name_fields(split_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand `split_lines` output into string columns, dropping rows with the wrong field count."""
    field_exprs = [f"get(fields, {index})" for index in range(len(names))]
    return split_df.filter("fields IS NOT NULL").selectExpr(*field_exprs).toDF(*names)


def write_typed(
    release: Release,
    split_df: DataFrame,
    names: Sequence[str],
    numeric: Collection[str] = (),
) -> None:
    """Write `split_lines` output as a typed extract, plus its column types and quarantine tables.

    A column with any non-numeric value stays a string unless it is listed in `numeric`, which
    forces a numeric type. Cells that fail to cast and non-empty lines with the wrong field count
    are quarantined with their file name and raw line.
    """
    release.write(COLUMN_TYPES, infer_types(split_df, names))
    types = [
        (
            (column.number_type or "double")
            if column.column_name in numeric
            else column.inferred_type
        )
        for column in sorted(release.read(COLUMN_TYPES).take(len(names)))
    ]
    cast_exprs = [
        _cast_sql(f"get(fields, {index})", data_type)
        for index, data_type in enumerate(types)
    ]
    cast_failed = [
        f"isnull({sql}) AND isnotnull(get(fields, {index}))"
        for index, sql in enumerate(cast_exprs)
    ]
    valid_lines = split_df.filter("fields IS NOT NULL")
    cells = valid_lines.select(
        "*",
        F.posexplode(F.array(*map(F.expr, cast_failed)).cast("array<boolean>")).alias(
            "at", "lost"
        ),
    )
    invalid_cells = cells.filter("lost").select(
        "file_name",
        "line_text",
        F.get(F.lit(list(names)).cast("array<string>"), "at").alias("column_name"),
        F.get("fields", "at").alias("cell_text"),
    )
    rejected_lines = split_df.filter("fields IS NULL AND line_text <> ''").select(
        "file_name", "line_text"
    )
    quarantine_tables = {UNREADABLE_CELLS: invalid_cells, REFUSED_LINES: rejected_lines}
    # An empty delivery has no columns, and Parquet does not support an empty schema.
    extract = (
        {EXTRACT: valid_lines.selectExpr(*cast_exprs).toDF(*names)} if names else {}
    )
    release.write_all(quarantine_tables | extract)


def stage_inferred(
    store: TableStore,
    delivery: Delivery,
    numeric: Collection[str] = (),
    quotes: bool = False,
) -> Tables:
    """Stage a delivery with snake_case header names. See `write_typed` for the output tables."""
    names = column_names(delivery.header(), quotes)
    with store.release() as release:
        write_typed(
            release, split_lines(delivery.lines(), len(names), quotes), names, numeric
        )
    return release


def column_names(header: Sequence[str], quotes: bool = False) -> list[str]:
    """Normalize a header to unique snake_case names, e.g. 'MonthlyIncome' to 'monthly_income'."""
    if quotes:
        terminated_line = "".join(raw_name + SEPARATOR for raw_name in header)
        header = re.findall(rf'("[^"]*"|[^{SEPARATOR}]*){SEPARATOR}', terminated_line)
    names: list[str] = []
    for position, raw_name in enumerate(header, start=1):
        sanitized = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|\W+", "_", raw_name).strip("_")
        name = sanitized.lower() or f"column_{position}"
        while name in names:
            name += f"_{position}"
        names.append(name)
    return names


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _cast_sql(field_expr: str, data_type: str) -> str:
    """Build SQL that casts a string to one of `TYPES`; invalid or overflowing values give null."""
    if data_type == "string":
        return field_expr
    cast_expr = f"try_cast({field_expr} AS {data_type})"
    if data_type == "double":
        is_valid = f"{field_expr} RLIKE r'{DECIMAL_PATTERN}' AND abs({cast_expr}) < double('inf')"
    else:
        is_valid = f"{field_expr} RLIKE r'{INTEGER_PATTERN}'"
    return f"CASE WHEN {is_valid} THEN {cast_expr} END"


def _narrowest_type_index(value: Column) -> Column:
    """Return the index in `TYPES` of the narrowest type that fits the value."""
    integer = F.when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint"))
    return (
        F.when(integer.between(-(2**31), 2**31 - 1), TYPES.index("int"))
        .when(integer.isNotNull(), TYPES.index("bigint"))
        .when(value.rlike(DECIMAL_PATTERN), TYPES.index("double"))
        .otherwise(STRING_TYPE_INDEX)
    )
