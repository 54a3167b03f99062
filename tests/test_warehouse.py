"""Tests for a stored warehouse's query results, physical layout and survey history."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from crewlens.dashboard.headline import headline_figures
from crewlens.domain import BASELINE_WAVE, FOLLOW_UP_WAVE
from crewlens.plans import dashboard_refresh, survey_load
from crewlens.plans.publishing import publish
from crewlens.plans.warehouse_load import (
    ACCEPTED_EMPLOYEES,
    build_warehouse,
    validate_extract,
)
from crewlens.sources.schemas import EMPLOYEE, PULSE_RESPONSE, SURVEY
from crewlens.sources.store import TableStore
from crewlens.sources.tables import read_table
from crewlens.surveys import coverage, impact
from crewlens.surveys.queries import approx_respondent_counts
from crewlens.warehouse import history, views
from crewlens.warehouse.queries import dim_employee
from crewlens.warehouse.workforce import StagedWorkforce, Warehouse
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    collect_rows,
    run_sql,
)
from tests.sample_data import answer, employee, create_dataframe, make_response


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    build_warehouse(store, read_table(spark, odd_dir, "stg_employee_raw"))
    with store.release() as release:
        survey_df = read_table(spark, odd_dir, "stg_survey_raw")
        survey_load.load_both_waves(release, Warehouse(store.current()), survey_df)
    return Warehouse.open(spark, store.uri)


@pytest.fixture(scope="module")
def published(spark, warehouse):
    return {name: spark.newSession().table(name) for name in publish(warehouse)}


@pytest.mark.parametrize(
    ("view", "statement"),
    {
        "vw_employee_analytics": "employee_analytics",
        "vw_attrition_analysis": "attrition_analysis",
        "vw_compensation_analysis": "compensation_analysis",
        "vw_pingpong_comparison": "wave_comparison",
        "vw_pingpong_dept_stats": "wave_department_stats",
        "vw_pingpong_generation_stats": "wave_generation_stats",
        "vw_pingpong_improvements": "wave_improvements",
    }.items(),
)
def test_published_views_match_sql(published, odd_dir, view, statement):
    assert_matches_sql(published[view], odd_dir, statement)


def test_dashboard_tables_from_stored_warehouse_match_sql(
    spark, warehouse, odd_dir, tmp_path
):
    dashboard_refresh.refresh_dashboard(warehouse, str(tmp_path))
    dashboard_tables = TableStore(spark, str(tmp_path)).current()
    assert set(dashboard_tables) == set(dashboard_refresh.TABLES)
    for table, query_fn in dashboard_refresh.TABLES.items():
        statement = (
            "dashboard_refresh" if query_fn is headline_figures else query_fn.__name__
        )
        assert_matches_sql(dashboard_tables.read(table), odd_dir, statement)


def test_missing_respondents_from_stored_warehouse_match_sql(warehouse, odd_dir):
    assert_matches_sql(
        coverage.missing_respondents(warehouse), odd_dir, "missing_respondents"
    )


def test_employee_analytics_view_joins_without_shuffle(warehouse, like_a_cluster):
    plan = explain_plan(views.employee_analytics(warehouse))
    assert "SortMergeJoin" in plan
    assert "hashpartitioning" not in plan


def test_scans_only_tables_needed_for_requested_columns(warehouse):
    plan = explain_plan(warehouse.employees("age", "job_satisfaction"))
    assert "f_satisfaction" in plan
    assert "f_employee_movement" not in plan and "d_education" not in plan


def test_common_filters_use_pruning_and_predicate_pushdown(warehouse, like_a_cluster):
    def get_partition_filters(df) -> str:
        return "".join(
            line for line in explain_plan(df).splitlines() if "PartitionFilters" in line
        )

    employees_df = warehouse.employees("tenure_category", "generation")
    assert "attrition_flag" in get_partition_filters(warehouse.active())
    assert FOLLOW_UP_WAVE in get_partition_filters(warehouse.answers_after())
    assert "Mid" in get_partition_filters(
        employees_df.filter("tenure_category = 'Mid (6-10)'")
    )
    assert "EqualTo(generation,Unknown)" in explain_plan(
        employees_df.filter("generation = 'Unknown'")
    )
    assert "SelectedBucketsCount: 1 out of" in explain_plan(
        employees_df.filter("employee_number = 7")
    )


def test_history_assigns_baseline_keys_first_and_accounts_for_all_responses(
    spark, warehouse, odd_dir
):
    rows = sorted(
        collect_rows(warehouse.history.select(history.HISTORY_KEY, "survey_type"))
    )
    baseline_count = warehouse.active().count()
    expected_waves = [BASELINE_WAVE] * baseline_count + [FOLLOW_UP_WAVE] * (
        len(rows) - baseline_count
    )
    assert rows == list(enumerate(expected_waves, start=1))

    rejected_df = warehouse.tables.read(history.QUARANTINE_ANSWERS)
    staged_df = read_table(spark, odd_dir, "stg_survey_raw")
    assert len(rows) - baseline_count + rejected_df.count() == staged_df.count()
    reasons = {reason for (reason,) in collect_rows(rejected_df.select("reason"))}
    assert reasons == {"missing_date", "missing_number", "unknown_employee"}


def test_accepted_and_rejected_rows_reconcile_with_extract(spark, odd_dir, tmp_path):
    staged_df = read_table(spark, odd_dir, "stg_employee_raw")
    rejected_df = validate_extract(staged_df, str(tmp_path))
    accepted_df = TableStore(spark, str(tmp_path)).read(ACCEPTED_EMPLOYEES)
    assert_matches_sql(accepted_df, odd_dir, "employees")
    assert_same_rows(accepted_df.union(rejected_df.drop("reason")), staged_df)


def test_birth_year_is_derived_from_as_of_date(spark, small_dir):
    employees_df = dim_employee(spark, small_dir, as_of=date(2031, 5, 1))
    assert collect_rows(employees_df.selectExpr("birth_year + age").distinct()) == [
        (2031,)
    ]


def test_wave_reload_overwrites_only_that_wave(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    build_warehouse(
        store, create_dataframe(spark, EMPLOYEE, [employee(1), employee(2)])
    )

    def load_responses(*responses) -> dict:
        responses_df = create_dataframe(spark, PULSE_RESPONSE, responses)
        summary_df = survey_load.append_pulse_waves(
            Warehouse(store.current()), responses_df, store.uri
        )
        return dict(collect_rows(summary_df.select("survey_type", "row_count")))

    march = [make_response(1, 1, "MARCH", 1), make_response(2, 1, "MARCH", 2)]
    april = [make_response(3, 1, "APRIL"), make_response(4, 99, "APRIL")]
    assert load_responses(*march, *march, *april) == {
        BASELINE_WAVE: 2,
        "MARCH": 2,
        "APRIL": 1,
    }
    unchanged_folders = {
        path for path in store.current().folders(history.HISTORY) if "APRIL" not in path
    }

    april_reload = [
        make_response(5, 1, "APRIL", 4),
        make_response(6, 1, "APRIL", 3),
        make_response(7, 2, "APRIL"),
    ]
    assert load_responses(*april_reload) == {BASELINE_WAVE: 2, "MARCH": 2, "APRIL": 3}
    assert unchanged_folders < set(store.current().folders(history.HISTORY))
    assert (
        store.read(history.HISTORY).select(history.HISTORY_KEY).distinct().count() == 7
    )
    assert store.read(history.QUARANTINE_ANSWERS).count() == 0

    pairs_df = Warehouse(store.current(), before="MARCH", after="APRIL").pairs()
    assert_same_rows(pairs_df.select("wlb_before", "wlb_after"), [(2, 4), (2, 3)])
    assert load_responses(make_response(8, 99, "MARCH")) == {
        BASELINE_WAVE: 2,
        "APRIL": 3,
    }


def test_pairs_prune_partitions_for_any_wave_name_and_use_latest_response(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    build_warehouse(store, create_dataframe(spark, EMPLOYEE, [employee(1)]))
    waves = ["PULSE-2026-09", "Q1 2026", "x" * 200, "2026/Q2: (final)", "it's"]
    latest_response = make_response(0, 1, waves[0], 1) | {
        "submitted_at": datetime(2026, 3, 2, 17)
    }
    responses = [
        latest_response,
        *(make_response(n, 1, wave, 4) for n, wave in enumerate(waves, start=1)),
    ]
    survey_load.append_pulse_waves(
        Warehouse(store.current()),
        create_dataframe(spark, PULSE_RESPONSE, responses),
        store.uri,
    )
    # Corrupt the baseline partition so that any read that opens its files fails.
    for path in tmp_path.glob(f"{history.HISTORY}/*/wave={BASELINE_WAVE}/*.parquet"):
        path.write_bytes(b"damaged on purpose")

    for wave in waves[1:]:
        warehouse = Warehouse(store.current(), before=waves[0], after=wave)
        for pairs_df in (
            warehouse.pairs(),
            publish(warehouse)["vw_pingpong_comparison"],
        ):
            assert collect_rows(pairs_df.select("wlb_before", "wlb_after")) == [(1, 4)]
        for history_df in (warehouse.history, spark.table(history.HISTORY)):
            assert history_df.filter(F.col("survey_type") == wave).count() == 1


def test_publish_drops_stale_catalog_entries_and_keeps_data_files(spark, tmp_path):
    def list_employee_tables() -> set[str]:
        return {
            table.tableName
            for table in spark.sql("SHOW TABLES LIKE 'd_employee_*'").collect()
        }

    store = TableStore(spark, str(tmp_path))
    existing_tables = list_employee_tables()
    for employee_number in (1, 2):
        build_warehouse(
            store, create_dataframe(spark, EMPLOYEE, [employee(employee_number)])
        )
        publish(Warehouse(store.current()))
    assert len(list_employee_tables() - existing_tables) == 1
    assert len(list(tmp_path.glob("d_employee/load=*/*/*.parquet"))) == 2
    assert (
        spark.newSession().table("vw_employee_analytics").first().employee_number == 2
    )


def test_top_movers_optionally_includes_null_and_invalid_scores(spark):
    employees_df = create_dataframe(
        spark, EMPLOYEE, [employee(number) for number in (1, 2, 3)]
    )
    survey_df = create_dataframe(
        spark, SURVEY, [answer(1, 1), answer(2, None), answer(3, 99)]
    )
    pairs_df = StagedWorkforce(employees_df, survey_df).pairs()

    def get_top_movers(valid_only: bool) -> dict:
        movers_df = impact.top_movers(pairs_df, limit=1, valid_only=valid_only)
        return dict(collect_rows(movers_df.select("direction", "employee_number")))

    assert get_top_movers(valid_only=True) == {"improved": 1, "deteriorated": 1}
    assert get_top_movers(valid_only=False) == {"improved": 3, "deteriorated": 2}


def test_significance_counts_each_respondent_once(spark):
    employees_df = create_dataframe(
        spark, EMPLOYEE, [employee(number) for number in (1, 2, 3)]
    )
    survey_df = create_dataframe(
        spark, SURVEY, [answer(1, 2), answer(2, 3), *[answer(3, 4)] * 50]
    )
    result_df = impact.change_significance(
        StagedWorkforce(employees_df, survey_df).pairs()
    )
    overall_df = result_df.filter(
        "dimension = 'overall' AND metric = 'job_satisfaction'"
    )
    margin = 4.302652729749 / 3**0.5
    expected = (
        "overall",
        "all",
        "job_satisfaction",
        3,
        1.0,
        1.0,
        1 - margin,
        1 + margin,
        False,
    )
    assert_same_rows(overall_df, [expected])


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
def test_approx_respondent_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = {
        row[:2]: row[2] for row in run_sql(data_dir, "exact_respondent_counts")[1]
    }
    estimates = collect_rows(approx_respondent_counts(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for *group_key, estimate in estimates:
        assert estimate == pytest.approx(
            exact_counts[tuple(group_key)], rel=0.05, abs=2
        )


def test_hot_key_responses_are_distributed_without_data_loss(
    spark, like_a_cluster, tmp_path
):
    employees_df = create_dataframe(spark, EMPLOYEE, [employee(1), employee(2)])
    hot_key_df = spark.range(0, 40_000, 1, 8).select(
        *[F.lit(v).alias(k) for k, v in answer(1).items()]
    )
    survey_df = create_dataframe(spark, SURVEY, [answer(2)]).union(hot_key_df)
    build_warehouse(store := TableStore(spark, str(tmp_path)), employees_df)
    with store.release() as release:
        survey_load.load_both_waves(release, StagedWorkforce(employees_df), survey_df)
    history_df = release.read(history.HISTORY)
    rows_per_file = [
        count
        for _, count in collect_rows(history_df.groupBy(F.input_file_name()).count())
    ]
    assert sum(rows_per_file) == 40_003
    assert max(rows_per_file) < 40_003 / 3
    assert StagedWorkforce(employees_df, survey_df).pairs().count() == 40_001
    warehouse = Warehouse(release)
    for pairs_df in (warehouse.pairs(), publish(warehouse)["vw_pingpong_improvements"]):
        assert "salt" in explain_plan(pairs_df) and pairs_df.count() == 40_001
