"""Migrate the per-employee education table to a dimension referenced by the movement fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.changes.dimensions import extend_dimension
from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.functions.attributes import education_label
from crewlens.operators.constraints import ConstraintViolation, require_no_violations
from crewlens.operators.joins import Lookup
from crewlens.operators.keys import with_surrogate_key
from crewlens.sources.store import Tables, TableStore
from crewlens.warehouse.model import EDUCATION, MOVEMENT

KEY = "education_id"
LABEL = "education_level_label"
EDUCATION_KEY_COLUMNS = ("education_level", "education_field")


def migrate_education_dimension(
    education: DataFrame, movement: DataFrame, output_dir: str
) -> Tables:
    """Write one dimension row per level and field, and the full fact table with `education_id`.

    Null is a valid level or field. The input tables are not modified. Reruns preserve the IDs in
    `output_dir`, and already migrated inputs keep their own. Raises `ConstraintViolation` and
    publishes nothing unless every fact row references its employee's original education.
    """
    with TableStore(movement.sparkSession, output_dir).release() as release:
        existing = release.read(EDUCATION) if EDUCATION in release else None
        if EMPLOYEE_NUMBER not in education.columns:
            existing, education = education, with_education(movement, education)
        elif existing is not None and EMPLOYEE_NUMBER in existing.columns:
            raise ValueError(
                f"{output_dir} holds the original tables; migrate to another folder"
            )

        distinct_keys = education.select(*EDUCATION_KEY_COLUMNS).distinct()
        if existing is None:
            dimension = with_surrogate_key(distinct_keys, KEY, EDUCATION_KEY_COLUMNS)
        else:
            dimension = extend_dimension(existing.drop(LABEL), KEY, distinct_keys)
        release.write(
            EDUCATION,
            dimension.withColumn(
                LABEL, education_label(F.col(EDUCATION_KEY_COLUMNS[0]))
            ),
        )

        # Wrap the key columns in a struct to make the join null-safe.
        natural_key = F.struct(*EDUCATION_KEY_COLUMNS)
        employee_education = education.select(EMPLOYEE_NUMBER, natural_key.alias("own"))
        id_lookup = Lookup(
            release.read(EDUCATION).select(KEY, natural_key.alias("own"))
        )
        fact = movement.drop(KEY)
        keyed_fact = fact.join(
            id_lookup.attach(employee_education, ["own"]).drop("own"),
            EMPLOYEE_NUMBER,
            "left",
        )
        release.write(MOVEMENT, keyed_fact.select(*fact.columns, KEY))

        migrated = release.read(MOVEMENT)
        if migrated.count() != movement.count():
            raise ConstraintViolation("An employee has several education rows")
        joined = with_education(migrated, release.read(EDUCATION)).join(
            employee_education, EMPLOYEE_NUMBER, "left"
        )
        is_invalid = F.isnull(LABEL) | ~natural_key.eqNullSafe(F.col("own"))
        require_no_violations(
            joined.filter(is_invalid).select(EMPLOYEE_NUMBER),
            "Education is missing or changed",
        )
    return release


def with_education(movement: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join the education level, field and label to the migrated fact table."""
    return Lookup(dimension).attach(movement, [KEY])
