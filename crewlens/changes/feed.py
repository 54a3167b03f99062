"""Apply the HR system's change data capture (CDC) feed to versioned employee records.

A *record* has the 35 employee fields plus `last_changed_at`, `last_change_id` and `is_deleted`.
A delete leaves a tombstone with every employee field null except the employee number. Without
the tombstone, an older, late-arriving change would reinsert the employee.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.functions.builders import first_match
from crewlens.operators.joins import Lookup
from crewlens.operators.keys import latest_per_key, split_by_candidate_keys
from crewlens.sources.schemas import EMPLOYEE

VERSION_COLUMNS = ("last_changed_at", "last_change_id")
ERASED_FIELDS = tuple(name for name in EMPLOYEE.names if name != EMPLOYEE_NUMBER)


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add a rejection `reason` column, which is null for valid changes."""
    rejection_rules = {
        "missing_number": F.col(EMPLOYEE_NUMBER).isNull(),
        "missing_age": F.col("age").isNull() & ~F.col("is_deleted"),
    }
    return changes.withColumn("reason", first_match(rejection_rules))


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    return validate_changes(changes).filter("reason IS NOT NULL")


def build_change_records(changes: DataFrame) -> DataFrame:
    """Build one versioned record per valid change."""
    field_exprs = [f"if(is_deleted, NULL, {name}) AS {name}" for name in ERASED_FIELDS]
    version_exprs = ("changed_at AS last_changed_at", "change_id AS last_change_id")
    valid = validate_changes(changes).filter("reason IS NULL")
    return valid.selectExpr(EMPLOYEE_NUMBER, *field_exprs, *version_exprs, "is_deleted")


def build_initial_records(employees: DataFrame) -> DataFrame:
    """Convert employees to records with a null version, so that any change supersedes them."""
    return employees.withColumns(
        {
            "last_changed_at": F.lit(None).cast("timestamp_ntz"),
            "last_change_id": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
        }
    )


def merge_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest record per employee. Idempotent and independent of arrival order."""
    combined = stored.unionByName(incoming.select(*stored.columns))
    return latest_per_key(combined, [EMPLOYEE_NUMBER], VERSION_COLUMNS).select(
        *stored.columns
    )


def apply_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert into a large table with `merge_records`, shuffling only records the feed may affect."""
    incoming_keys = Lookup(incoming.select(EMPLOYEE_NUMBER).distinct())
    if incoming_keys.is_small:
        candidates = incoming_keys.attach(stored, [EMPLOYEE_NUMBER], "left_semi")
        unchanged = incoming_keys.attach(stored, [EMPLOYEE_NUMBER], "left_anti")
    else:
        candidates, unchanged = split_by_candidate_keys(
            stored, incoming, EMPLOYEE_NUMBER
        )
    return (
        merge_records(candidates, incoming)
        .unionByName(unchanged)
        .select(*stored.columns)
    )


def get_current_employees(records: DataFrame) -> DataFrame:
    """Return non-deleted employees, each with the id of their latest change."""
    return records.filter("NOT is_deleted").drop("last_changed_at", "is_deleted")
