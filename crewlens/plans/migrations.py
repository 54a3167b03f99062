"""Schema migrations for deployed tables, with pre- and post-migration validation.

Each migration writes a new table and leaves its source unchanged. Migrations are idempotent and
safe to run on an already migrated table. Reports, including the new schema and a preview, are
written alongside the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.domain import ENVIRONMENT, EMPLOYEE_NUMBER, Score
from crewlens.functions.attributes import years_since
from crewlens.functions.builders import scale_percent
from crewlens.operators.constraints import ConstraintViolation, require_no_violations
from crewlens.operators.profiling import head, structure
from crewlens.quality.movement_dates import date_range, time_components
from crewlens.sources.store import Tables, TableStore
from crewlens.warehouse.load_checks import percent_summary
from crewlens.warehouse.model import MOVEMENT, SATISFACTION

LOST_TIMES = "lost_times_of_day"
DATE_RANGE = "movement_date_range"
PERCENT_COUNTS = "percentage_counts"
PERCENT_SUMMARY = "percentage_summary"
STRUCTURE, PREVIEW = "structure", "preview"

PERCENT_TYPE = "decimal(5,2)"
PREVIEW_ROWS = 20


def cast_movement_to_date(
    movement: DataFrame, output_dir: str, allow_loss: bool = False
) -> Tables:
    """Cast `date_movement` from timestamp to date.

    Raises `ConstraintViolation` if a row has a time component, unless `allow_loss` is set. Also
    writes reports of the truncated rows and of the count and range of the dates.
    """
    _require_type(movement, "date_movement", "timestamp_ntz", "date")
    lost_times_df = time_components(movement)
    if not allow_loss:
        require_no_violations(lost_times_df, "Times of day would be lost")

    migrated_df = movement.withColumn(
        "date_movement", F.col("date_movement").cast("date")
    )
    years = years_since(F.col("date_movement")).alias("years_since")
    dated_df = migrated_df.filter("date_movement IS NOT NULL")
    reports = {
        LOST_TIMES: lost_times_df,
        DATE_RANGE: date_range(movement),
        STRUCTURE: structure(migrated_df),
        PREVIEW: _preview(dated_df.select(EMPLOYEE_NUMBER, "date_movement", years)),
    }
    with TableStore(movement.sparkSession, output_dir).release() as release:
        release.write_all({MOVEMENT: migrated_df} | reports)
        written_df = release.read(MOVEMENT)
        _require_schema(written_df, dict(movement.dtypes) | {"date_movement": "date"})
        _require_equal(release.read(DATE_RANGE).first(), date_range(written_df).first())
    return release


def add_score_percentage(
    satisfaction: DataFrame, output_dir: str, score: Score = ENVIRONMENT
) -> Tables:
    """Add a score's percentage as a nullable column and backfill it for every row.

    Also writes the row counts per score and percentage, and the column's mean and range.
    """
    pct_column = f"{score.column}_pct"
    _require_type(satisfaction, score.column, "int")
    if pct_column in satisfaction.columns:
        _require_type(satisfaction, pct_column, PERCENT_TYPE)

    migrated_df = satisfaction.withColumn(
        pct_column, scale_percent(F.col(score.column))
    )
    with TableStore(satisfaction.sparkSession, output_dir).release() as release:
        release.write(SATISFACTION, migrated_df)
        written_df = release.read(SATISFACTION)
        _require_schema(
            written_df, dict(satisfaction.dtypes) | {pct_column: PERCENT_TYPE}
        )
        _require_equal(satisfaction.count(), written_df.count())
        counts = written_df.groupBy(score.column, pct_column).agg(
            F.count("*").alias("row_count")
        )
        release.write_all(
            {
                PERCENT_COUNTS: counts,
                PERCENT_SUMMARY: percent_summary(written_df, [pct_column]),
                STRUCTURE: structure(written_df),
                PREVIEW: _preview(
                    written_df.select(EMPLOYEE_NUMBER, score.column, pct_column)
                ),
            }
        )
    return release


def _preview(df: DataFrame) -> DataFrame:
    return head(df, PREVIEW_ROWS, df.columns)


def _require_type(df: DataFrame, column: str, *allowed_types: str) -> None:
    actual_type = dict(df.dtypes).get(column, "missing")
    if actual_type not in allowed_types:
        raise ConstraintViolation(
            f"{column} should be {' or '.join(allowed_types)} but is {actual_type}"
        )


def _require_schema(df: DataFrame, expected: dict[str, str]) -> None:
    """Validate the schema stored in a Parquet file, rather than the schema applied on read."""
    file_dtypes = df.sparkSession.read.parquet(min(df.inputFiles())).dtypes
    _require_equal(list(expected.items()), file_dtypes)


def _require_equal(expected: object, actual: object) -> None:
    if actual != expected:
        raise ConstraintViolation(
            f"The migrated table has {actual} where {expected} was expected"
        )
