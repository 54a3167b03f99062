"""Columns, keys, storage layouts and builders for the four dimension and two fact tables."""

import math
from collections.abc import Collection, Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.domain import AS_OF, EMPLOYEE_NUMBER
from crewlens.functions.attributes import is_manager, job_level_label
from crewlens.operators.constraints import (
    Key,
    is_sequential_from_one,
    find_key_violations,
    orphans,
    require_no_violations,
)
from crewlens.operators.joins import Lookup
from crewlens.operators.keys import with_surrogate_key
from crewlens.session import run_concurrently, parallelism
from crewlens.sources.schemas import MOVEMENT_FIELDS, SATISFACTION_FIELDS
from crewlens.sources.store import DEFAULT_LAYOUT, Layout, Release, Tables
from crewlens.warehouse.derived import derive_columns
from crewlens.warehouse.history import HISTORY

DEPARTMENT = "d_department"
JOB_ROLE = "d_job_role"
EMPLOYEE = "d_employee"
EDUCATION = "d_education"
MOVEMENT = "f_employee_movement"
SATISFACTION = "f_satisfaction"

# The first column of each table is its primary key.
COLUMNS = {
    DEPARTMENT: ("department_id", "department_name"),
    JOB_ROLE: (
        "job_role_id",
        "job_role_name",
        "job_level",
        "job_level_label",
        "is_manager",
    ),
    EMPLOYEE: (
        EMPLOYEE_NUMBER,
        "age",
        "gender",
        "marital_status",
        "over18",
        "distance_from_home",
        "employee_count",
        "total_working_years",
        "num_companies_worked",
        "standard_hours",
        "attrition",
        "age_band",
        "birth_year",
        "generation",
        "retirement_risk",
        "years_to_retirement",
        "retire_in_5yrs_flag_bit",
        "retire_in_5yrs_flag_varchar",
        "attrition_flag",
    ),
    EDUCATION: (
        "education_id",
        EMPLOYEE_NUMBER,
        "education_level",
        "education_field",
        "education_level_label",
    ),
    MOVEMENT: (
        "employee_movement_id",
        EMPLOYEE_NUMBER,
        "job_role_id",
        "department_id",
        *MOVEMENT_FIELDS,
        "distance_from_home_band",
        "job_involvement_label",
        "tenure_category",
        "compensation_level_label",
        "annual_income",
        "performance_percent",
        "performance_rating_label",
        "date_movement",
        "date_movement_flag",
    ),
    SATISFACTION: (
        "satisfaction_id",
        EMPLOYEE_NUMBER,
        *SATISFACTION_FIELDS,
        "job_satisfaction_pct",
        "environment_satisfaction_pct",
        "environment_satisfaction_label",
        "relationship_satisfaction_label",
        "work_life_balance_label",
    ),
}
TABLES = tuple(COLUMNS)

# These tables take their surrogate keys from one shared per-employee sequence.
NUMBERED_TABLES = (EDUCATION, MOVEMENT, SATISFACTION)
ROW_KEY = "row_key"

FOREIGN_KEYS = {
    Key(EDUCATION, EMPLOYEE_NUMBER): Key(EMPLOYEE, EMPLOYEE_NUMBER),
    Key(MOVEMENT, EMPLOYEE_NUMBER): Key(EMPLOYEE, EMPLOYEE_NUMBER),
    Key(MOVEMENT, "job_role_id"): Key(JOB_ROLE, "job_role_id"),
    Key(MOVEMENT, "department_id"): Key(DEPARTMENT, "department_id"),
    Key(SATISFACTION, EMPLOYEE_NUMBER): Key(EMPLOYEE, EMPLOYEE_NUMBER),
    Key(HISTORY, EMPLOYEE_NUMBER): Key(EMPLOYEE, EMPLOYEE_NUMBER),
}

# The per-employee tables are co-bucketed, so they join without a shuffle and a lookup by employee
# number reads one bucket. Common filters prune partitions, or skip row groups via the sort order.
LAYOUTS = {
    EMPLOYEE: Layout(
        "attrition_flag", sort_by=("generation", "age_band"), bucket_by=EMPLOYEE_NUMBER
    ),
    EDUCATION: Layout(bucket_by=EMPLOYEE_NUMBER),
    MOVEMENT: Layout(
        "tenure_category",
        sort_by=("compensation_level_label",),
        bucket_by=EMPLOYEE_NUMBER,
    ),
    SATISFACTION: Layout(bucket_by=EMPLOYEE_NUMBER),
}

# One task sorts a whole bucket to write or join it, using up to 700 bytes of memory per employee.
EMPLOYEES_PER_BUCKET = 250_000


def joins_for(columns: Iterable[str]) -> list[tuple[str, str]]:
    """Return the (table, join key) pairs to join to the employee dimension to get `columns`."""
    required_columns = set(columns) - {EMPLOYEE_NUMBER}
    dimensions = [
        name
        for name in (DEPARTMENT, JOB_ROLE)
        if required_columns & set(COLUMNS[name][1:])
    ]
    required_columns |= {COLUMNS[name][0] for name in dimensions}
    employee_joins = [
        (name, EMPLOYEE_NUMBER)
        for name in NUMBERED_TABLES
        if required_columns & set(COLUMNS[name])
    ]
    return employee_joins + [(name, COLUMNS[name][0]) for name in dimensions]


def department_dimension(employees: DataFrame) -> DataFrame:
    """Build the department dimension. Each distinct spelling gets its own row."""
    departments = derive_columns(employees, ["department_name"]).dropna().distinct()
    return with_surrogate_key(departments, "department_id", departments.columns)


def job_role_dimension(employees: DataFrame) -> DataFrame:
    """Build one dimension row per role and level. Null levels are kept, but no fact references them."""
    roles = employees.selectExpr("job_role AS job_role_name", "job_level")
    roles = roles.filter("job_role_name IS NOT NULL").distinct()
    return with_surrogate_key(roles, "job_role_id", roles.columns).withColumns(
        {
            "job_level_label": job_level_label(F.col("job_level")),
            "is_manager": is_manager(F.col("job_role_name")),
        }
    )


def per_employee_table(
    employees: DataFrame, table: str, as_of: date = AS_OF
) -> DataFrame:
    """Build one of the four employee-grain tables. Its surrogate key, if any, comes from `ROW_KEY`."""
    if table in NUMBERED_TABLES:
        employees = employees.withColumnRenamed(ROW_KEY, COLUMNS[table][0])
    return derive_columns(employees, COLUMNS[table], as_of)


def resolve_keys(
    records: DataFrame, departments: DataFrame, roles: DataFrame
) -> DataFrame:
    """Add `department_id` and `job_role_id`. Unmatched records are kept with a null id.

    A role and level pair that is duplicated in the dimension resolves to its smallest id.
    """
    department_ids = departments.selectExpr(
        "department_name AS department", "department_id"
    )
    role_ids = roles.groupBy(F.col("job_role_name").alias("job_role"), "job_level").agg(
        F.min("job_role_id").alias("job_role_id")
    )
    with_department = Lookup(department_ids).attach(records, ["department"])
    return Lookup(role_ids).attach(with_department, ["job_role", "job_level"])


def bucket_count(staged: DataFrame) -> int:
    """Return a bucket count that keeps buckets small and uses every core even on small inputs."""
    spark = staged.sparkSession
    target_buckets = max(
        math.ceil(staged.count() / EMPLOYEES_PER_BUCKET), parallelism(spark)
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def with_row_key(employees: DataFrame, buckets: int) -> DataFrame:
    """Bucket the employees and add `ROW_KEY`, a sequence from 1 ordered by employee number.

    Only employee numbers are sorted. Full records are shuffled once, for both bucketing and the join.
    """
    expected_rows = buckets * EMPLOYEES_PER_BUCKET
    ranks = with_surrogate_key(
        employees.select(EMPLOYEE_NUMBER), "rank", [EMPLOYEE_NUMBER], expected_rows
    )
    # Rename last: Spark resizes two shuffles that feed directly into a join, which breaks bucketing.
    keys = ranks.repartition(buckets, EMPLOYEE_NUMBER).withColumnRenamed(
        "rank", ROW_KEY
    )
    return employees.repartition(buckets, EMPLOYEE_NUMBER).join(
        keys.hint("shuffle_hash"), EMPLOYEE_NUMBER, "left"
    )


def write_tables(
    release: Release,
    employees: DataFrame,
    buckets: int,
    as_of: date = AS_OF,
    tables: Collection[str] = TABLES,
) -> None:
    """Write the named tables. The movement fact requires both of its dimensions in the release."""
    # Repartition into buckets once and cache the result; the tables are projections of it.
    bucketed = employees.repartition(buckets, EMPLOYEE_NUMBER).persist()
    dimension_source = bucketed if LAYOUTS.keys() & tables else employees

    def write_table(table: str) -> None:
        if table == DEPARTMENT:
            df = department_dimension(dimension_source)
        elif table == JOB_ROLE:
            df = job_role_dimension(dimension_source)
        elif table == MOVEMENT:
            resolved = resolve_keys(
                bucketed, release.read(DEPARTMENT), release.read(JOB_ROLE)
            )
            df = per_employee_table(resolved, table, as_of)
        else:
            df = per_employee_table(bucketed, table, as_of)
        layout = (
            replace(LAYOUTS[table], buckets=buckets)
            if table in LAYOUTS
            else DEFAULT_LAYOUT
        )
        release.write(table, df, layout)

    def build_writers(*candidates: str) -> list:
        return [partial(write_table, table) for table in candidates if table in tables]

    def write_roles_then_movement() -> None:
        run_concurrently(release.spark, build_writers(JOB_ROLE))
        run_concurrently(release.spark, build_writers(MOVEMENT))

    independent_writers = build_writers(EMPLOYEE, EDUCATION, SATISFACTION)
    try:
        # Write the smallest table first to warm the cache. With a cold cache, concurrent writers
        # would compute the same buckets on different executors.
        run_concurrently(release.spark, build_writers(DEPARTMENT))
        run_concurrently(
            release.spark, [write_roles_then_movement, *independent_writers]
        )
    finally:
        bucketed.unpersist()


def check_primary_keys(stored: Tables) -> None:
    """Raise `ConstraintViolation` if a stored table has a null or duplicate primary key."""
    tables = {name: stored.read(name) for name in TABLES if name in stored}

    def check_primary_key(name: str) -> None:
        key = Key(name, COLUMNS[name][0])
        # Bucketing avoids a shuffle for the employee key; a checksum avoids one for surrogate keys.
        if name == EMPLOYEE or not is_sequential_from_one(tables[name], key.column):
            require_no_violations(
                find_key_violations(tables, [key]), "A primary key is broken"
            )

    run_concurrently(
        stored.spark, [partial(check_primary_key, name) for name in tables]
    )


def check_foreign_keys(stored: Tables) -> None:
    """Raise `ConstraintViolation` if a foreign key in a stored table has no matching parent row."""
    foreign_keys = {
        child: parent
        for child, parent in FOREIGN_KEYS.items()
        if child.table in stored and parent.table in stored
    }
    tables = {
        name: stored.read(name)
        for name in {key.table for key in (*foreign_keys, *foreign_keys.values())}
    }

    def check_foreign_key(child: Key) -> None:
        require_no_violations(
            orphans(tables, {child: foreign_keys[child]}), "A foreign key has no parent"
        )

    # Check each key separately. A combined check would load three tables' keys into each bucket's
    # task, and the history table would force all of them through its shuffle.
    run_concurrently(
        stored.spark, [partial(check_foreign_key, child) for child in foreign_keys]
    )
