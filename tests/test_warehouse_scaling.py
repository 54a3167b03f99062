"""Tests that large warehouses avoid wide reshuffles and large broadcasts to save memory and disk."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from crewlens.changes import feed
from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.operators import keys
from crewlens.operators.joins import HOT_KEY_ROWS, Lookup
from crewlens.plans.publishing import publish, publish_with_dictionary
from crewlens.plans.survey_load import append_pulse_waves, load_both_waves
from crewlens.plans.warehouse_load import build_warehouse
from crewlens.sources import scratch
from crewlens.sources.schemas import EMPLOYEE, PULSE_RESPONSE, SURVEY
from crewlens.sources.store import TableStore
from crewlens.warehouse import history, model, views
from crewlens.warehouse.intake import validate_employees
from crewlens.warehouse.workforce import Warehouse
from tests.helpers import assert_same_rows, explain_plan, collect_rows, session_settings
from tests.sample_data import answer, employee, create_dataframe, make_response


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    build_warehouse(
        store, create_dataframe(spark, EMPLOYEE, map(employee, range(1, 5)))
    )
    survey_df = create_dataframe(
        spark, SURVEY, [answer(1), *[answer(2)] * HOT_KEY_ROWS, answer(3), answer(9)]
    )
    with store.release() as release:
        load_both_waves(release, Warehouse(store.current()), survey_df)
    return Warehouse(store.current())


def test_employee_grain_tables_are_never_broadcast(warehouse):
    view_dfs = [*publish(warehouse).values(), views.employee_analytics(warehouse)]
    for df in [*view_dfs, warehouse.answers_before("age")]:
        for node in explain_plan(df).split("\n\n")[1:]:
            assert not ("BroadcastHashJoin" in node and EMPLOYEE_NUMBER in node), node


def test_data_dictionary_plan_has_no_joins(warehouse):
    dictionary_df = publish_with_dictionary(warehouse)
    assert "Join" not in explain_plan(dictionary_df)
    view_stats_df = dictionary_df.filter("object_name = 'vw_pingpong_improvements'")
    assert_same_rows(
        view_stats_df.select("row_count", "null_count"), [(HOT_KEY_ROWS + 2, 0)] * 7
    )


def find_shuffles_with_column(df, column: str) -> list[str]:
    return [
        node
        for node in explain_plan(df).split("\n\n")
        if ") Exchange" in node and column in node
    ]


def test_full_rows_are_shuffled_once_and_assigned_sequential_keys(
    spark, like_a_cluster
):
    staged_rows = [
        *map(employee, (30, 10, 20, 20, 15)),
        employee(15, age=41),
        employee(5, age=None),
    ]
    keyed_df = model.with_row_key(
        validate_employees(create_dataframe(spark, EMPLOYEE, staged_rows)).accepted, 3
    )
    (shuffle,) = find_shuffles_with_column(
        keyed_df.repartition(3, EMPLOYEE_NUMBER), "monthly_income"
    )
    assert ", 3), REPARTITION_BY_NUM" in shuffle
    assert_same_rows(
        keyed_df.select(EMPLOYEE_NUMBER, model.ROW_KEY), [(10, 1), (20, 2), (30, 3)]
    )


@pytest.mark.parametrize("words", [1, 2**20])
def test_deduplication_is_unaffected_by_hash_collisions(spark, monkeypatch, words):
    monkeypatch.setattr(keys, "SIEVE_WORDS", words)
    unique_rows = [(key, "a") for key in (None, *range(200))]
    duplicates = [(key, "a" if key % 2 else None) for key in range(20)] + [(None, "a")]
    deduped_df = keys.deduplicate_by_key(
        create_dataframe(spark, "key long, text string", unique_rows + duplicates),
        "key",
    )
    assert not find_shuffles_with_column(deduped_df, "key")
    expected = [(key, 1 + (key < 20), key < 20 and key % 2 == 0) for key in range(200)]
    assert_same_rows(deduped_df.drop("text"), [*expected, (None, 2, False)])


def test_large_change_feed_merges_only_affected_records(spark, monkeypatch):
    def make_records(employee_numbers, version: int):
        schema = f"{EMPLOYEE_NUMBER} long, last_changed_at long, last_change_id long"
        return create_dataframe(
            spark, schema, [(number, version, version) for number in employee_numbers]
        )

    original_merge = feed.merge_records
    merge_inputs = []
    monkeypatch.setattr(feed, "Lookup", partial(Lookup, max_bytes=0))
    monkeypatch.setattr(
        feed,
        "merge_records",
        lambda a, b: merge_inputs.append(a) or original_merge(a, b),
    )
    result_df = feed.apply_records(
        make_records(range(100), 1), make_records([99, 100], 2)
    )
    assert_same_rows(
        result_df, [*((n, 1, 1) for n in range(99)), (99, 2, 2), (100, 2, 2)]
    )
    assert_same_rows(merge_inputs[0], [(99, 1, 1)])


def test_per_key_response_counts_are_stored_only_for_hot_keys(spark, warehouse):
    (hot_key_hash,) = spark.range(2, 3).select(F.xxhash64("id")).first()
    assert_same_rows(
        warehouse.table(history.ANSWER_COUNTS),
        [
            (None, "BASELINE", 4),
            (None, "POST_PINGPONG", 2),
            (hot_key_hash, "POST_PINGPONG", HOT_KEY_ROWS),
        ],
    )


@pytest.mark.parametrize("employees", [10_000_000, 60_000_000])
def test_bucket_size_stays_bounded_as_employee_count_grows(spark, employees):
    assert employees / model.bucket_count(spark.range(employees)) <= 250_000


def test_each_foreign_key_is_checked_separately(warehouse, monkeypatch):
    find_orphans, checked = model.orphans, []
    monkeypatch.setattr(
        model,
        "orphans",
        lambda tables, fks: checked.append(list(fks)) or find_orphans(tables, fks),
    )
    model.check_foreign_keys(warehouse.tables)
    assert sorted(checked) == sorted([child] for child in model.FOREIGN_KEYS)


def test_views_join_without_shuffle_when_buckets_exceed_cores(
    spark, tmp_path, monkeypatch
):
    num_buckets = model.bucket_count(spark.range(5_000_000))
    monkeypatch.setattr(model, "bucket_count", lambda _: num_buckets)
    store = TableStore(spark, str(tmp_path))
    build_warehouse(store, create_dataframe(spark, EMPLOYEE, map(employee, range(30))))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        analytics_df = publish(Warehouse(store.current()))["vw_employee_analytics"]
        assert "SelectedBucketsCount: 1 out of 20" in explain_plan(
            analytics_df.filter(f"{EMPLOYEE_NUMBER} = 7")
        )
        assert not find_shuffles_with_column(analytics_df, EMPLOYEE_NUMBER)
        assert_same_rows(
            analytics_df.select(EMPLOYEE_NUMBER), [(number,) for number in range(30)]
        )


@pytest.mark.parametrize("load", ["survey", "pulse", "reload"])
def test_history_is_sorted_and_written_in_small_range_partitions(
    spark, tmp_path, monkeypatch, load
):
    monkeypatch.setattr(keys, "ROWS_PER_RANGE", 50, raising=False)
    store = TableStore(spark, str(tmp_path))
    employee_numbers = range(1000)
    employees_df = create_dataframe(spark, EMPLOYEE, map(employee, employee_numbers))
    build_warehouse(store, employees_df)
    workforce = Warehouse(store.current())
    if load == "pulse":
        responses_df = create_dataframe(
            spark,
            PULSE_RESPONSE,
            [make_response(n, n, "MARCH") for n in employee_numbers],
        )
        append_pulse_waves(workforce, responses_df, store.uri)
    else:
        with store.release() as release:
            load_both_waves(
                release,
                workforce,
                create_dataframe(spark, SURVEY, map(answer, employee_numbers)),
            )
    if load == "reload":
        build_warehouse(store, employees_df)

    history_df = store.read(history.HISTORY)
    key_col = history.HISTORY_KEY
    file_stats_df = history_df.groupBy(F.input_file_name()).agg(
        F.count("*"), F.max(key_col) - F.min(key_col) + 1
    )
    for _, row_count, key_span in collect_rows(file_stats_df):
        assert row_count == key_span <= 100
    first_key = 1001 if load == "reload" else 1
    assert_same_rows(
        history_df.select(key_col, EMPLOYEE_NUMBER),
        enumerate([*employee_numbers, *employee_numbers], start=first_key),
    )


def test_small_files_are_read_in_separate_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path / "50% a+b"))
    num_files = 3 * spark.sparkContext.defaultParallelism + 1
    df = scratch.read_one_file_per_task(
        scratch.materialize(spark.range(0, 10 * num_files, 1, num_files))
    )
    assert_same_rows(df, spark.range(10 * num_files))
    assert_same_rows(
        df.groupBy(F.spark_partition_id()).count().select("count"), [(10,)] * num_files
    )


@pytest.mark.parametrize("salted", [False, True])
def test_pairs_keep_bucket_partitioning_when_shuffle_partitions_exceed_buckets(
    spark, warehouse, salted
):
    warehouse_copy = Warehouse(warehouse.tables)
    num_buckets = model.bucket_count(warehouse.employees())
    warehouse_copy.salts = warehouse.salts if salted else {}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        for pairs_df in (
            warehouse_copy.pairs("age"),
            publish(warehouse_copy)["vw_pingpong_improvements"],
        ):
            partition_counts = re.findall(
                rf"hashpartitioning\({EMPLOYEE_NUMBER}#\d+L, (\d+)\)",
                explain_plan(pairs_df),
            )
            assert str(num_buckets) in partition_counts
            # Responses for a hot key are aggregated in a separate shuffle.
            assert [n for n in map(int, partition_counts) if n != num_buckets] == (
                [200] if salted else []
            )
            assert pairs_df.count() == HOT_KEY_ROWS + 2
