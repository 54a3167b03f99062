"""Jobs that merge incremental batches into stored tables.

The first run in an output directory initializes it from the input table. Later runs continue from
the stored state. Batches and rejected rows accumulate, and replaying a batch is a no-op.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.changes import corrections, feed, spells, timeline
from crewlens.changes.dimensions import extend_dimension
from crewlens.domain import AS_OF, EMPLOYEE_NUMBER
from crewlens.operators.ordered import OrderedGroups
from crewlens.sources.csv_parsing import DATE_FORMAT
from crewlens.sources.scratch import materialize
from crewlens.sources.staging import BAD_SURVEY_LINES, stage_survey
from crewlens.sources.store import Tables, TableStore
from crewlens.warehouse.intake import accepted_employees
from crewlens.warehouse.model import DEPARTMENT, JOB_ROLE

RECORDS_TABLE = "employee_records"
REJECTED_CHANGES_TABLE = "quarantine_changes"
MERGED_SURVEY_TABLE = "merged_survey"
REJECTED_CORRECTIONS_TABLE = "quarantine_corrections"
MALFORMED_CORRECTIONS_TABLE = "quarantine_correction_lines"
MOVEMENT_HISTORY_TABLE = "movement_history"
STAFF_MOVEMENTS = "staff_movements"
TURNOVER = "monthly_turnover"


def merge_change_feed(
    staged: DataFrame, changes: DataFrame, output_dir: str
) -> DataFrame:
    """Apply inserts, updates and deletes to the stored records and return the current employees."""
    store = TableStore(staged.sparkSession, output_dir)
    if RECORDS_TABLE not in store.current():
        store.write(
            RECORDS_TABLE, feed.build_initial_records(accepted_employees(staged))
        )
    with store.release() as release:
        merge = partial(
            feed.apply_records,
            release.read(RECORDS_TABLE),
            feed.build_change_records(changes),
        )
        quarantines = _merge_quarantines(
            release, {REJECTED_CHANGES_TABLE: feed.get_rejected_changes(changes)}
        )
        release.write_all({RECORDS_TABLE: merge} | quarantines)
    return feed.get_current_employees(release.read(RECORDS_TABLE))


def merge_dimensions(
    staged: DataFrame, departments: DataFrame, roles: DataFrame, output_dir: str
) -> Tables:
    """Add the extract's new departments and roles to the deployed dimensions."""
    positions = accepted_employees(staged, spells.POSITION_COLUMNS).select(
        *spells.POSITION_COLUMNS
    )
    positions = materialize(positions.distinct())
    source_departments = positions.select(
        F.col("department").alias("department_name")
    ).dropna()
    source_roles = positions.selectExpr("job_role AS job_role_name", "job_level")
    source_roles = source_roles.filter("job_role_name IS NOT NULL")

    with TableStore(staged.sparkSession, output_dir).release() as release:
        if DEPARTMENT in release:
            departments, roles = release.read(DEPARTMENT), release.read(JOB_ROLE)
        release.write_all(
            {
                DEPARTMENT: lambda: extend_dimension(
                    departments, "department_id", source_departments
                ),
                JOB_ROLE: lambda: extend_dimension(roles, "job_role_id", source_roles),
            }
        )
    return release


def merge_survey_corrections(
    survey: DataFrame, source: str, output_dir: str, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Merge the correction files at `source` into the staged survey and return the result."""
    store = TableStore(survey.sparkSession, output_dir)
    incoming = stage_survey(store, source, date_format)
    rejected = corrections.validate_corrections(incoming).filter("reason IS NOT NULL")
    with store.release() as release:
        stored = (
            release.read(MERGED_SURVEY_TABLE)
            if MERGED_SURVEY_TABLE in release
            else survey
        )
        merged = corrections.apply_corrections(stored, incoming)
        quarantines = {
            REJECTED_CORRECTIONS_TABLE: rejected,
            MALFORMED_CORRECTIONS_TABLE: release.read(BAD_SURVEY_LINES),
        }
        release.write_all(
            {MERGED_SURVEY_TABLE: merged} | _merge_quarantines(release, quarantines)
        )
    return release.read(MERGED_SURVEY_TABLE)


def write_movement_history(
    staged: DataFrame, changes: DataFrame, output_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild all spells from the extract and full feed, since a late-arriving change can split one."""
    employees = accepted_employees(staged, spells.POSITION_COLUMNS)
    history = spells.build_employment_spells(employees, changes, as_of)
    return TableStore(staged.sparkSession, output_dir).write(
        MOVEMENT_HISTORY_TABLE, history
    )


def write_monthly_turnover(
    staged: DataFrame, changes: DataFrame, output_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write all hire, transfer, exit and erasure events and return the monthly turnover table.

    Changes up to the start of `as_of` are ignored because the extract already includes them. The
    months run from `as_of` to the last change. Nothing is published unless headcounts reconcile.
    """
    employees = accepted_employees(staged, timeline.STATE_FIELDS)
    new_changes = changes.filter(
        F.col("changed_at") > F.lit(as_of).cast("timestamp_ntz")
    )
    state_history = timeline.build_employee_states(employees, new_changes, as_of)
    with TableStore(staged.sparkSession, output_dir).release() as release:
        states = OrderedGroups.of(state_history, [EMPLOYEE_NUMBER], "valid_from")
        release.write(STAFF_MOVEMENTS, timeline.derive_movements(states, as_of))
        (end_date,) = states.rows.select(F.max("valid_from").cast("date")).first()
        movements = release.read(STAFF_MOVEMENTS)
        release.write(
            TURNOVER,
            timeline.compute_monthly_headcounts(movements, as_of, end_date or as_of),
        )
        timeline.check_closing_headcounts(release.read(TURNOVER), states.rows)
    return release.read(TURNOVER)


def _merge_quarantines(
    stored: Tables, rejected_by_table: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Merge rejected rows into each quarantine table without duplicating rows already stored."""
    return {
        name: (
            stored.read(name).exceptAll(rejected).union(rejected)
            if name in stored
            else rejected
        )
        for name, rejected in rejected_by_table.items()
    }
