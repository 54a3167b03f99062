"""The satisfaction history: all accepted survey answers, partitioned by wave.

Each source is first normalized to a common *answer* schema: `employee_number`, `survey_type` (the
wave), `survey_date`, the five scores, and `response_id` and `submitted_at` for rows from the
feed. A final column, `part`, splits identical answers into groups small enough for one task.

Within a wave, the ids of an employee's answers increase in submission order.
"""

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.domain import (
    AS_OF,
    BASELINE_WAVE,
    FOLLOW_UP_WAVE,
    EMPLOYEE_NUMBER,
    SCORE_COLUMNS,
)
from crewlens.functions.builders import first_match
from crewlens.functions.scores import score_descriptions
from crewlens.operators.constraints import ConstraintViolation
from crewlens.operators.joins import (
    HOT_KEY_ROWS,
    Lookup,
    salted_join,
    key_counts,
    compute_salt_counts,
)
from crewlens.operators.keys import with_surrogate_key
from crewlens.session import run_concurrently
from crewlens.sources.scratch import materialize
from crewlens.sources.store import Layout, Release, Tables

HISTORY = "f_satisfaction_history"
HISTORY_KEY = "satisfaction_history_id"
QUARANTINE_ANSWERS = "quarantine_answers"
ANSWER_COUNTS = "answer_counts"
ORPHAN_REASON = "employee_removed"

PARTITION_ID = "part"
WAVE = "wave"
SUBMISSION_FIELDS = {"submitted_at": "timestamp_ntz", "response_id": "long"}
BY_WAVE = Layout(partition_by=WAVE)

# Wave names that fit in a directory name after Spark escapes them. All other names are hashed.
SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_ .:/()+-]{0,79}"
HASHED_NAME_MARKER = "-"

# A feed with more distinct waves than this has the wrong data in its wave column.
MAX_WAVES_PER_LOAD = 10_000


def baseline_answers(active_employees: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Build baseline answers from active employees' scores in the extract."""
    return _project_answers(active_employees, F.lit(BASELINE_WAVE), F.lit(as_of))


def survey_answers(staged_survey: DataFrame, wave: str = FOLLOW_UP_WAVE) -> DataFrame:
    """Convert each staged row to an answer, preserving duplicates."""
    answers = _project_answers(staged_survey, F.lit(wave), F.col("datasurvey"))
    return answers.withColumn(PARTITION_ID, F.spark_partition_id())


def pulse_answers(responses: DataFrame) -> DataFrame:
    """Convert each survey feed row to an answer, using its submission date as the survey date."""
    return _project_answers(
        responses, F.col("survey_type"), F.col("submitted_at").cast("date")
    )


def validate_answers(
    answers: DataFrame, employees: DataFrame, salts: Mapping[int, int] | None = None
) -> DataFrame:
    """Add a `reason` column holding the rejection reason, or null for valid answers.

    `salts` holds the salt counts for hot employee keys; see `salted_join`.
    """
    known_employees = employees.select(EMPLOYEE_NUMBER, F.lit(True).alias("_is_known"))
    reason = first_match(
        {
            "missing_wave": F.col("survey_type").isNull(),
            "missing_date": F.col("survey_date").isNull(),
            "missing_number": F.col(EMPLOYEE_NUMBER).isNull(),
            "unknown_employee": F.col("_is_known").isNull(),
        }
    )
    joined = salted_join(
        answers, known_employees, [EMPLOYEE_NUMBER], "left", salts=salts
    )
    return joined.select(*answers.columns, reason.alias("reason"))


def load_waves(
    release: Release,
    validated: DataFrame,
    waves: Sequence[str] | None = None,
    expected_rows: int | None = None,
) -> None:
    """Write validated answers, overwriting the partitions of the given waves.

    `waves` defaults to those present in `validated`. All other waves keep their files and ids, and
    new ids continue from their maximum, baseline rows first. Rejected answers are quarantined.
    The answers are counted to size the tasks, unless `expected_rows` gives an upper bound.
    """
    if expected_rows is None:
        expected_rows = validated.count()
    # Key assignment also range-partitions the rows: each file gets a range of one wave's employees.
    # The sort key extends beyond the employee number so that a hot key can span several files.
    is_rejected = F.col("reason").isNotNull()
    answer_columns = (EMPLOYEE_NUMBER, "survey_date", *SCORE_COLUMNS)
    within_wave_order = (
        EMPLOYEE_NUMBER,
        "survey_date",
        *SUBMISSION_FIELDS,
        *SCORE_COLUMNS,
        PARTITION_ID,
    )
    sort_order = [is_rejected, F.col(WAVE) != BASELINE_WAVE, WAVE, *within_wave_order]
    answers = with_wave_folder(validated)
    keyed_answers = with_surrogate_key(
        answers, HISTORY_KEY, sort_order, expected_rows
    ).drop(PARTITION_ID)
    target_partitions = (
        _collect_wave_folders(keyed_answers)
        if waves is None
        else list(map(wave_folder, waves))
    )

    history = (
        keyed_answers.filter(~is_rejected)
        .sortWithinPartitions(WAVE, HISTORY_KEY)
        .withColumn(
            HISTORY_KEY,
            F.col(HISTORY_KEY) + _max_history_id(release, without=target_partitions),
        )
        .select(
            HISTORY_KEY,
            *answer_columns,
            "survey_type",
            *score_descriptions(),
            *SUBMISSION_FIELDS,
            WAVE,
        )
    )
    tables = {
        HISTORY: history,
        QUARANTINE_ANSWERS: keyed_answers.filter(is_rejected).drop(HISTORY_KEY),
        # Precompute the counts so that readers can identify hot keys without another scan.
        ANSWER_COUNTS: _answer_counts(keyed_answers.filter(~is_rejected)),
    }
    write = partial(
        release.replace_partitions, layout=BY_WAVE, replaced=target_partitions
    )
    run_concurrently(
        release.spark, [partial(write, name, df) for name, df in tables.items()]
    )


def realign(release: Release, employees: DataFrame, baseline: DataFrame) -> None:
    """Reconcile the stored history with updated `employees` and their `baseline` answers.

    Answers from removed employees are quarantined, and quarantined answers that now match an
    employee are restored. Unaffected waves keep their files and ids.
    """
    history = release.read(HISTORY)
    quarantined = release.read(QUARANTINE_ANSWERS)
    unmatched = quarantined.filter("reason = 'unknown_employee'")
    waves = _later_waves(history, employees, "left_anti")
    waves |= _later_waves(unmatched, employees, "left_semi")
    answers = baseline.union(_answers_for_waves(history, waves)).union(
        _answers_for_waves(quarantined, waves)
    )
    load_waves(release, validate_answers(answers, employees), [BASELINE_WAVE, *waves])


def set_orphans_aside(
    release: Release, employees: DataFrame, baseline: DataFrame
) -> None:
    """Like `realign`, but tag orphans with `ORPHAN_REASON` and never restore quarantined answers."""
    history = release.read(HISTORY)
    quarantined = release.read(QUARANTINE_ANSWERS)
    waves = _later_waves(history, employees, "left_anti")
    counts = _filter_waves(release.read(ANSWER_COUNTS), waves)
    # The stored counts are per wave, so they miss keys that are only hot across multiple waves.
    salts = compute_salt_counts(counts) if len(waves) == 1 else None
    validated = validate_answers(_answers_for_waves(history, waves), employees, salts)
    tagged = validated.withColumn(
        "reason", F.when(F.isnotnull("reason"), ORPHAN_REASON)
    )
    target_waves = [BASELINE_WAVE, *waves]
    rejected = _answers_for_waves(quarantined, target_waves, "reason")
    # The baseline is derived from the employee records, so it has no orphans.
    passthrough = baseline.unionByName(rejected, allowMissingColumns=True)
    # Validation preserves the row count, so it can be computed without running the join.
    row_counts = counts.select("count").union(passthrough.select(F.lit(1)))
    (expected_rows,) = row_counts.selectExpr("nvl(sum(count), 0)").first()
    load_waves(release, tagged.unionByName(passthrough), target_waves, expected_rows)


def wave_folder(name: str) -> str:
    """Return a wave's partition value, hashing names that are not path-safe."""
    is_safe_name = re.fullmatch(SAFE_NAME_PATTERN, name)
    return (
        name
        if is_safe_name
        else HASHED_NAME_MARKER + hashlib.sha256(name.encode()).hexdigest()
    )


def with_wave_folder(answers: DataFrame) -> DataFrame:
    """Add the wave partition column, using the same logic as `wave_folder`."""
    name = F.col("survey_type")
    hashed_name = F.concat(
        F.lit(HASHED_NAME_MARKER), F.coalesce(F.sha2(name, 256), F.lit("null"))
    )
    partition_value = F.when(name.rlike(rf"\A{SAFE_NAME_PATTERN}\z"), name).otherwise(
        hashed_name
    )
    return answers.withColumn(WAVE, partition_value)


def read_waves(tables: Tables, name: str = HISTORY) -> DataFrame:
    """Read a wave-partitioned table so that filters on `survey_type` enable partition pruning."""
    df = tables.read(name)
    columns = df.drop(WAVE, *(SUBMISSION_FIELDS if name == HISTORY else ())).columns
    is_hashed = F.col(WAVE).startswith(HASHED_NAME_MARKER)
    unhashed = df.filter(~is_hashed).withColumn("survey_type", F.col(WAVE))
    return unhashed.union(df.filter(is_hashed)).select(*columns)


def waves_sql(table: str, columns: Sequence[str]) -> str:
    """Return the SQL equivalent of `read_waves` for a catalog table."""
    select_exprs = [
        f"{WAVE} AS {name}" if name == "survey_type" else name for name in columns
    ]
    return (
        f"SELECT {', '.join(select_exprs)} FROM {table} WHERE {WAVE} NOT LIKE '{HASHED_NAME_MARKER}%' UNION ALL "
        f"SELECT {', '.join(columns)} FROM {table} WHERE {WAVE} LIKE '{HASHED_NAME_MARKER}%'"
    )


def _answer_counts(keyed_answers: DataFrame) -> DataFrame:
    """Count answers per wave and hot employee key, grouping all other keys under a null hash.

    An employee's ids within a wave are consecutive, so a hot key's ids include at least two
    multiples of `HOT_KEY_ROWS // 2`. One scan finds these candidates and each wave's row count.
    Only the candidates need an exact count, and Spark skips that second scan if there are none.
    """
    sampled_key = F.when(
        F.col(HISTORY_KEY) % (HOT_KEY_ROWS // 2) == 0, F.col(EMPLOYEE_NUMBER)
    )
    sample_counts = materialize(
        keyed_answers.groupBy(WAVE, sampled_key.alias(EMPLOYEE_NUMBER)).count()
    )
    candidates = Lookup(
        sample_counts.filter("count > 1").select(EMPLOYEE_NUMBER).dropna().distinct()
    )
    hot_counts = key_counts(
        candidates.attach(keyed_answers, [EMPLOYEE_NUMBER], "left_semi"),
        [EMPLOYEE_NUMBER],
        by=[WAVE],
    )
    other_counts = sample_counts.select(WAVE, "count").union(
        hot_counts.select(WAVE, -F.col("count"))
    )
    counts = hot_counts.unionByName(other_counts, allowMissingColumns=True)
    return (
        counts.groupBy("key_hash", WAVE)
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
    )


def _collect_wave_folders(answers: DataFrame) -> list[str]:
    partitions = answers.select(WAVE).distinct().take(MAX_WAVES_PER_LOAD + 1)
    if len(partitions) > MAX_WAVES_PER_LOAD:
        raise ConstraintViolation(
            f"The answers name more than {MAX_WAVES_PER_LOAD} waves"
        )
    return [partition for (partition,) in partitions]


def _max_history_id(tables: Tables, without: Sequence[str]) -> int:
    if not tables.partitions(HISTORY).keys() - without:
        return 0
    retained_history = tables.read(HISTORY).filter(~F.col(WAVE).isin(without))
    return retained_history.agg(F.max(HISTORY_KEY)).first()[0]


def _later_waves(answers: DataFrame, employees: DataFrame, how: str) -> set[str]:
    """Return the non-baseline waves with rows left after the join; at most one per stored partition."""
    non_baseline = answers.filter(F.col(WAVE) != BASELINE_WAVE)
    respondents = (
        non_baseline.select("survey_type", EMPLOYEE_NUMBER)
        .distinct()
        .join(employees, EMPLOYEE_NUMBER, how)
    )
    return {name for (name,) in respondents.select("survey_type").distinct().collect()}


def _filter_waves(df: DataFrame, waves: Iterable[str]) -> DataFrame:
    return df.filter(F.col(WAVE).isin(list(map(wave_folder, waves))))


def _answers_for_waves(
    df: DataFrame, waves: Iterable[str], *extra_columns: str
) -> DataFrame:
    filtered = _filter_waves(df, waves)
    answers = _project_answers(
        filtered, F.col("survey_type"), F.col("survey_date"), *extra_columns
    )
    return answers.withColumn(PARTITION_ID, F.spark_partition_id())


def _project_answers(
    df: DataFrame, wave: Column, day: Column, *extra_columns: str
) -> DataFrame:
    null_defaults = {
        name: F.lit(None).cast(data_type)
        for name, data_type in SUBMISSION_FIELDS.items()
    }
    return df.select(
        *[
            name if name in df.columns else null_defaults[name].alias(name)
            for name in SUBMISSION_FIELDS
        ],
        EMPLOYEE_NUMBER,
        wave.alias("survey_type"),
        day.alias("survey_date"),
        *SCORE_COLUMNS,
        F.lit(0).alias(PARTITION_ID),
        *extra_columns,
    )
