"""Validation and deduplication of staged employee rows.

Employee number and age are required. Exact duplicates are reduced to one row. If rows with the
same employee number conflict, all are rejected, because there is no way to tell which is correct.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.functions.builders import first_match
from crewlens.operators.joins import Lookup
from crewlens.operators.keys import deduplicate_by_key, repeat_rows
from crewlens.operators.reshaping import union_all

# Required columns, each mapped to the rejection reason used when it is null.
REQUIRED_FIELD_REASONS = {EMPLOYEE_NUMBER: "missing_number", "age": "missing_age"}


class IntakeResult(NamedTuple):
    accepted: DataFrame
    refused: DataFrame


def accepted_employees(
    staged: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Return one row per valid employee. Pass `columns` to shuffle less data; see `deduplicate_by_key`."""
    return _drop_conflicting(
        deduplicate_by_key(_filter_complete_rows(staged), EMPLOYEE_NUMBER, columns)
    )


def validate_employees(staged: DataFrame) -> IntakeResult:
    """Split staged rows into accepted employees and rejected rows tagged with a `reason`."""
    deduplicated = deduplicate_by_key(_filter_complete_rows(staged), EMPLOYEE_NUMBER)
    conflicts = Lookup(
        deduplicated.filter("conflicting").select(EMPLOYEE_NUMBER).alias("conflict")
    )
    null_checks = {
        reason: F.col(name).isNull() for name, reason in REQUIRED_FIELD_REASONS.items()
    }
    reject_reason = first_match(
        null_checks
        | {"conflicting_key": F.col(f"conflict.{EMPLOYEE_NUMBER}").isNotNull()}
    )
    duplicates = repeat_rows(
        deduplicated.filter("NOT conflicting"), F.col("row_count") - 1
    )
    rejections = (
        (
            conflicts.attach(staged, [EMPLOYEE_NUMBER]).filter(
                reject_reason.isNotNull()
            ),
            reject_reason,
        ),
        (duplicates, F.lit("repeated_row")),
    )
    rejected_dfs = (
        df.select(*staged.columns, reason.alias("reason")) for df, reason in rejections
    )
    return IntakeResult(_drop_conflicting(deduplicated), union_all(rejected_dfs))


def _filter_complete_rows(staged: DataFrame) -> DataFrame:
    return staged.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELD_REASONS)
    )


def _drop_conflicting(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.filter("NOT conflicting").drop("row_count", "conflicting")
