"""Tests that loads and views avoid redundant scans and joins. All test data is synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from crewlens.domain import BASELINE_WAVE, FOLLOW_UP_WAVE, EMPLOYEE_NUMBER
from crewlens.operators.constraints import is_sequential_from_one
from crewlens.operators.joins import BROADCAST_BYTES, HOT_KEY_ROWS, Lookup
from crewlens.plans.survey_load import append_pulse_waves, load_both_waves
from crewlens.plans.warehouse_load import build_warehouse
from crewlens.plans.warehouse_reload import reload_warehouse
from crewlens.sources.schemas import EMPLOYEE, PULSE_RESPONSE, SURVEY
from crewlens.sources.store import TableStore
from crewlens.sources.tables import read_table
from crewlens.warehouse import history, intake, model
from crewlens.warehouse.workforce import Warehouse
from tests.helpers import assert_same_rows, explain_plan, recorded_plans
from tests.sample_data import (
    answer,
    employee,
    create_dataframe,
    make_response,
    write_tables,
)


def create_survey_store(spark, store_dir, employees, responses) -> TableStore:
    store = TableStore(spark, str(store_dir))
    build_warehouse(store, create_dataframe(spark, EMPLOYEE, employees))
    with store.release() as release:
        load_both_waves(
            release,
            Warehouse(store.current()),
            create_dataframe(spark, SURVEY, responses),
        )
    return store


def find_plans_scanning_tables(plans: list[str], *tables: str) -> list[str]:
    return [
        plan for plan in plans if all(f"/{table}/load=" in plan for table in tables)
    ]


def test_reload_estimates_history_row_count_without_running_joins(
    spark, tmp_path, monkeypatch
):
    responses = [
        *map(answer, (1, 1, 2, 2, 9, None)),
        answer(1, None),
        answer(1, datasurvey=None),
    ]
    store = create_survey_store(spark, tmp_path, map(employee, (1, 2)), responses)
    updated_employees = [
        employee(1, attrition="Yes"),
        *map(employee, (9, 9, None)),
        employee(2, age=None),
    ]
    add_key = history.with_surrogate_key
    row_estimates = []
    monkeypatch.setattr(
        history,
        "with_surrogate_key",
        lambda *args: row_estimates.append(args[-1]) or add_key(*args),
    )
    with recorded_plans(spark) as plans:
        reloaded = reload_warehouse(
            store.uri, create_dataframe(spark, EMPLOYEE, updated_employees)
        )

    assert_same_rows(
        reloaded.history.select(
            history.HISTORY_KEY, "survey_type", EMPLOYEE_NUMBER, "job_satisfaction"
        ),
        [
            (1, BASELINE_WAVE, 9, 2),
            (2, FOLLOW_UP_WAVE, 1, None),
            (3, FOLLOW_UP_WAVE, 1, 3),
            (4, FOLLOW_UP_WAVE, 1, 3),
        ],
    )
    prior_rejections = [
        (9, "unknown_employee"),
        (None, "missing_number"),
        (1, "missing_date"),
    ]
    assert_same_rows(
        store.read(history.QUARANTINE_ANSWERS).select(EMPLOYEE_NUMBER, "reason"),
        [*prior_rejections, *[(2, history.ORPHAN_REASON)] * 2],
    )
    assert row_estimates == [len(responses) + 1]
    (baseline_plan,) = find_plans_scanning_tables(
        plans, model.MOVEMENT, model.SATISFACTION
    )
    assert "rangepartitioning" not in baseline_plan
    # One scan each to find waves with orphaned rows, rewrite them, and check the foreign key.
    assert len(find_plans_scanning_tables(plans, history.HISTORY)) == 3


@pytest.mark.parametrize("pulses", [0, HOT_KEY_ROWS // 2])
def test_reload_salts_hot_keys_within_and_across_waves(spark, tmp_path, pulses):
    responses = [answer(1), *[answer(2)] * (HOT_KEY_ROWS - pulses)]
    store = create_survey_store(spark, tmp_path, map(employee, (1, 2)), responses)
    pulse_df = create_dataframe(
        spark, PULSE_RESPONSE, [make_response(n, 2, "MARCH") for n in range(pulses)]
    )
    append_pulse_waves(Warehouse(store.current()), pulse_df, store.uri)
    with recorded_plans(spark) as plans:
        reload_warehouse(store.uri, create_dataframe(spark, EMPLOYEE, [employee(1)]))
    assert any(
        "_salt" in plan for plan in find_plans_scanning_tables(plans, history.HISTORY)
    )
    rejected_counts_df = (
        store.read(history.QUARANTINE_ANSWERS)
        .groupBy(EMPLOYEE_NUMBER, "reason")
        .agg(F.count("*"))
    )
    assert_same_rows(rejected_counts_df, [(2, history.ORPHAN_REASON, HOT_KEY_ROWS)])


def test_bucketed_employees_are_cached_before_parallel_writes(
    spark, tmp_path, monkeypatch
):
    build_table = model.per_employee_table
    cache_loaded_flags = []

    def record_cache_state(employees_df, table, as_of):
        if employees_df.is_cached:
            cache_builder = (
                employees_df._jdf.queryExecution().withCachedData().cacheBuilder()
            )
            cache_loaded_flags.append(cache_builder.isCachedColumnBuffersLoaded())
        return build_table(employees_df, table, as_of)

    monkeypatch.setattr(model, "per_employee_table", record_cache_state)
    build_warehouse(
        TableStore(spark, str(tmp_path)),
        create_dataframe(spark, EMPLOYEE, [employee(1)]),
    )
    assert cache_loaded_flags == [True] * 3


@pytest.mark.parametrize(
    ("limit", "nameless"), [(BROADCAST_BYTES, 2), (0, 2), (0, HOT_KEY_ROWS)]
)
def test_single_extract_scan_finds_all_rejected_rows(
    spark, tmp_path, monkeypatch, limit, nameless
):
    monkeypatch.setattr(intake, "Lookup", partial(Lookup, max_bytes=limit))
    rows = [
        *map(employee, (1, 2, 2, 3, 3)),
        employee(3, gender=None),
        employee(3, age=None),
    ]
    rows += [employee(1, age=None), *[employee(None, age=None)] * nameless]
    data_dir = write_tables(tmp_path, {"stg_employee_raw": rows})
    accepted_df, rejected_df = intake.validate_employees(
        read_table(spark, data_dir, "stg_employee_raw")
    )
    assert_same_rows(accepted_df.select(EMPLOYEE_NUMBER), [(1,), (2,)])
    assert_same_rows(
        rejected_df.groupBy(EMPLOYEE_NUMBER, "reason").count(),
        [
            (None, "missing_number", nameless),
            (1, "missing_age", 1),
            (2, "repeated_row", 1),
            (3, "conflicting_key", 3),
            (3, "missing_age", 1),
        ],
    )
    assert explain_plan(rejected_df).count("stg_employee_raw.parquet") == 1


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [1],
        [3, 1, 2],
        [0],
        [2],
        [None],
        [-(2**63)],
        [1, 1],
        [1, 3],
        [1, None],
        [1, 2, 2, 2],
    ],
)
def test_sequential_ids_are_validated_in_single_query(spark, ids):
    with recorded_plans(spark) as plans:
        is_sequential = is_sequential_from_one(
            create_dataframe(spark, "id long", [(n,) for n in ids]), "id"
        )
    assert is_sequential is (set(ids) == set(range(1, len(ids) + 1)))
    assert len(plans) == 1


def make_sequential_responses(spark, runs: list[tuple]):
    """Build responses with sequential keys from (wave, employee number, row count) tuples."""
    responses = [
        (wave, number) for wave, number, row_count in runs for _ in range(row_count)
    ]
    schema = (
        f"{history.HISTORY_KEY} long, {history.WAVE} string, {EMPLOYEE_NUMBER} long"
    )
    return create_dataframe(
        spark, schema, [(key, *row) for key, row in enumerate(responses, start=1)]
    )


def test_responses_without_hot_keys_are_counted_in_single_scan(spark, tmp_path):
    runs = [("A", number, 3) for number in range(HOT_KEY_ROWS)]
    stored_df = TableStore(spark, str(tmp_path)).write(
        "answers", make_sequential_responses(spark, runs)
    )
    counts_df = history._answer_counts(stored_df)
    # Corrupt the source files so that any further scan fails.
    for path in tmp_path.glob("answers/*/*.parquet"):
        path.write_bytes(b"damaged on purpose")
    assert_same_rows(counts_df, [(None, "A", 3 * HOT_KEY_ROWS)])


@pytest.mark.parametrize("ahead", [0, 1, HOT_KEY_ROWS // 2 - 1])
def test_response_counts_are_exact_for_any_id_offset(spark, ahead):
    runs = [("A", None, ahead), ("A", 1, HOT_KEY_ROWS), ("A", 2, HOT_KEY_ROWS - 1)]
    runs += [("B", 1, HOT_KEY_ROWS), ("C", 1, 2)]
    (hot_key_hash,) = spark.range(1, 2).select(F.xxhash64("id")).first()
    assert_same_rows(
        history._answer_counts(make_sequential_responses(spark, runs)),
        [
            (hot_key_hash, "A", HOT_KEY_ROWS),
            (None, "A", ahead + HOT_KEY_ROWS - 1),
            (hot_key_hash, "B", HOT_KEY_ROWS),
            (None, "C", 2),
        ],
    )


def test_response_counts_are_empty_for_empty_input(spark):
    assert_same_rows(history._answer_counts(make_sequential_responses(spark, [])), [])
