"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crewlens import cli
from crewlens.changes import feed
from crewlens.changes import jobs as merges
from crewlens.changes.spells import count_department_transfers
from crewlens.operators.constraints import ConstraintViolation
from crewlens.plans import (
    exploratory_report,
    impact_report,
    migrations,
    survey_load,
    warehouse_load,
)
from crewlens.sources.schemas import (
    EMPLOYEE,
    EMPLOYEE_CHANGE,
    EMPLOYEE_FILE,
    PULSE_RESPONSE,
    SURVEY,
)
from crewlens.sources.store import Release, TableStore
from crewlens.sources.tables import read_table
from crewlens.warehouse import history, model
from crewlens.warehouse.workforce import Warehouse
from tests import sample_data
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    collect_rows,
)
from tests.sample_data import (
    answer,
    make_change_event,
    employee,
    create_dataframe,
    make_response,
    write_csv,
)

STUDY_STATEMENTS = {
    "comparison": "describe_numeric",
    "cohort_means": "cohort_means",
    "income_outliers": "income_outliers",
    "income_correlations": "income_correlations",
    "variable_similarity": "variable_similarity",
    "attrition_shares": "attrition_shares",
    "leaver_overtime": "leaver_overtime_profile",
    "trend_bands": "trend_bands",
    "scatter_density": "scatter_density",
}


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def deliveries(tmp_path) -> tuple[str, str]:
    employees = [employee(1), employee(2), employee(2), employee(3, attrition="Yes")]
    answers = [answer(1, 4), answer(2, 1), answer(3), answer(9)]
    return (
        write_csv(tmp_path / "employees" / "a.csv", EMPLOYEE_FILE, employees),
        write_csv(tmp_path / "survey" / "a.csv", SURVEY, answers),
    )


def get_table_versions(spark, output: str) -> dict:
    tables = TableStore(spark, output).current()
    return {name: tables.folders(name) for name in tables}


def inject_failure_after_write(monkeypatch, table: str) -> None:
    original_record = Release._record

    def record_or_fail(self, name, *args):
        if name == table:
            raise InterruptedError(table)
        original_record(self, name, *args)

    monkeypatch.setattr(Release, "_record", record_or_fail)


def test_impact_report_resumes_without_rerunning_completed_stages(
    spark, deliveries, output, monkeypatch
):
    previous_versions = {}
    for table in (model.MOVEMENT, history.HISTORY, impact_report.IMPACT_TABLE):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_failure_after_write(patch, table)
            impact_report.files_to_impact_report(spark, *deliveries, output)
        current_versions = get_table_versions(spark, output)
        assert table not in current_versions
        assert previous_versions.items() < current_versions.items()
        previous_versions = current_versions

    report_df = impact_report.files_to_impact_report(spark, *deliveries, output)
    assert collect_rows(report_df) == [("Sales", 2, 1, 1, 0, 2.5)]
    assert previous_versions.items() < get_table_versions(spark, output).items()


def test_new_survey_files_overwrite_wave_without_rebuilding_warehouse(
    spark, deliveries, output, tmp_path, capsys
):
    employees_path, survey_path = deliveries
    cli.main(["load-warehouse", employees_path, output, "--as-of", "2027-03-01"])
    cli.main(["add-survey", survey_path, output])
    initial_versions = get_table_versions(spark, output)
    cli.main(["load-warehouse", employees_path, output, "--as-of", "2027-03-01"])
    cli.main(["add-survey", survey_path, output])
    assert get_table_versions(spark, output) == initial_versions

    write_csv(tmp_path / "survey" / "a.csv", SURVEY, [answer(1)])
    cli.main(["add-survey", survey_path, output])
    assert (
        get_table_versions(spark, output)[model.EMPLOYEE]
        == initial_versions[model.EMPLOYEE]
    )
    wave_counts_df = spark.table(history.HISTORY).groupBy("survey_date").count()
    assert_same_rows(wave_counts_df, [(date(2027, 3, 1), 2), (date(2026, 2, 4), 1)])

    cli.main(["sql", output, "SELECT improvement_status FROM vw_pingpong_improvements"])
    assert "Improved" in capsys.readouterr().out


def test_reload_removes_orphaned_answers_and_refreshes_baseline(
    spark, deliveries, output, tmp_path
):
    def reload_warehouse(*employees) -> list:
        source_path = write_csv(
            tmp_path / "employees" / "a.csv", EMPLOYEE_FILE, employees
        )
        warehouse_load.load_warehouse(spark, source_path, output)
        history_df = spark.table(history.HISTORY)
        return sorted(
            collect_rows(
                history_df.select("survey_type", "employee_number", "job_satisfaction")
            )
        )

    impact_report.files_to_impact_report(spark, *deliveries, output)
    pulse_df = create_dataframe(spark, PULSE_RESPONSE, [make_response(1, 3, "PULSE")])
    survey_load.append_pulse_waves(Warehouse.open(spark, output), pulse_df, output)
    (pulse_partition,) = (
        path
        for path in get_table_versions(spark, output)[history.HISTORY]
        if "PULSE" in path
    )

    assert reload_warehouse(
        employee(1, attrition="Yes"), employee(3, job_satisfaction=4), employee(9)
    ) == [
        ("BASELINE", 3, 4),
        ("BASELINE", 9, 2),
        ("POST_PINGPONG", 1, 4),
        ("POST_PINGPONG", 3, 3),
        ("POST_PINGPONG", 9, 3),
        ("PULSE", 3, 3),
    ]
    assert pulse_partition in get_table_versions(spark, output)[history.HISTORY]
    assert_same_rows(
        spark.table("vw_pingpong_comparison").select("employee_number"), [(3,), (9,)]
    )
    quarantined_df = TableStore(spark, output).read(history.QUARANTINE_ANSWERS)
    assert collect_rows(quarantined_df.select("employee_number", "reason")) == [
        (2, "unknown_employee")
    ]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        ConstraintViolation, match="history"
    ):
        patch.setattr(history, "realign", lambda *_: None)
        reload_warehouse(employee(1))


@pytest.mark.parametrize(
    ("broken_id", "problem"),
    [("1L", "primary key"), ("department_id + 100", "foreign key")],
)
def test_warehouse_with_key_violations_is_not_published(
    spark, output, monkeypatch, broken_id, problem
):
    key_column = "employee_movement_id" if problem == "primary key" else "department_id"
    original_build = model.per_employee_table

    def build_with_invalid_keys(employees, table, as_of):
        df = original_build(employees, table, as_of)
        return (
            df.withColumn(key_column, F.expr(broken_id))
            if table == model.MOVEMENT
            else df
        )

    monkeypatch.setattr(model, "per_employee_table", build_with_invalid_keys)
    employees_df = create_dataframe(spark, EMPLOYEE, [employee(1), employee(2)])
    with pytest.raises(ConstraintViolation, match=problem):
        warehouse_load.build_warehouse(TableStore(spark, output), employees_df)
    assert get_table_versions(spark, output) == {}


def test_lossy_date_cast_requires_allow_loss(spark, odd_dir, output):
    movement_df = read_table(spark, odd_dir, "legacy_movement")
    with pytest.raises(ConstraintViolation, match="would be lost"):
        migrations.cast_movement_to_date(movement_df, output)
    assert get_table_versions(spark, output) == {}

    first_run = migrations.cast_movement_to_date(movement_df, output, allow_loss=True)
    assert_matches_sql(
        first_run.read(migrations.LOST_TIMES), odd_dir, "audit_time_component"
    )
    assert_matches_sql(
        first_run.read(migrations.DATE_RANGE), odd_dir, "movement_date_range"
    )

    second_run = migrations.cast_movement_to_date(
        first_run.read(model.MOVEMENT), output
    )
    assert_same_rows(second_run.read(model.MOVEMENT), first_run.read(model.MOVEMENT))


def test_migrations_reject_unexpected_column_types(spark, output):
    df = create_dataframe(
        spark, "date_movement string, environment_satisfaction double", []
    )
    with pytest.raises(ConstraintViolation, match="but is string"):
        migrations.cast_movement_to_date(df, output)
    with pytest.raises(ConstraintViolation, match="but is double"):
        migrations.add_score_percentage(df, output)


def test_percentage_backfill_writes_reports_and_is_idempotent(spark, output):
    df = create_dataframe(
        spark, "employee_number long, environment_satisfaction int", [(1, 2), (2, 4)]
    )
    first_run = migrations.add_score_percentage(df, output)
    min_pct = Decimal("33.33")
    max_pct = Decimal("100.00")
    assert_same_rows(
        first_run.read(migrations.PERCENT_COUNTS), [(2, min_pct, 1), (4, max_pct, 1)]
    )
    expected_summary = ("environment_satisfaction_pct", 66.665, min_pct, max_pct)
    assert_same_rows(first_run.read(migrations.PERCENT_SUMMARY), [expected_summary])
    second_run = migrations.add_score_percentage(
        first_run.read(model.SATISFACTION), output
    )
    assert_same_rows(
        second_run.read(model.SATISFACTION), [(1, 2, min_pct), (2, 4, max_pct)]
    )


def test_headline_resolves_columns_by_position_and_study_by_name(
    spark, output, tmp_path
):
    # Deliberately malformed header: two names are swapped, one is unknown and the last is missing.
    renames = {
        "Attrition": "OverTime",
        "OverTime": "Attrition",
        "Age": "Idade",
        "Gender": "Sex",
    }
    header = [
        renames.get(name, name)
        for name in sample_data.format_csv_header(EMPLOYEE_FILE).split(",")
    ]
    employees = [
        employee(1, attrition="Yes"),
        *(employee(n, over_time="Yes") for n in (2, 3)),
    ]
    lines = [
        ",".join(header[:-1]),
        *(sample_data.format_csv_line(EMPLOYEE_FILE, row) for row in employees),
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    headline_df = exploratory_report.write_exploratory_report(
        spark, str(tmp_path / "a.csv"), output
    )
    assert collect_rows(headline_df.select("leavers", "stayers")) == [(1, 2)]

    tables = TableStore(spark, output).current()
    assert collect_rows(tables.read("leaver_overtime")) == [("No", 2, 100.0, 1)]
    name_origins = dict(collect_rows(tables.read(exploratory_report.COLUMN_NAMES)))
    inferred_names = {
        name for name, origin in name_origins.items() if origin != "header"
    }
    assert "sex" in name_origins and inferred_names == {
        "age",
        "years_with_curr_manager",
    }


def test_cohort_tables_exclude_constant_columns(spark, output):
    leaver = employee(1, attrition="Yes", age=30, job_level=1)
    employees_df = create_dataframe(
        spark, EMPLOYEE, [leaver, employee(2), employee(3, attrition="yes")]
    )
    tables = exploratory_report.write_cohort_tables(employees_df, output)
    assert {name: collect_rows(tables.read(name)) for name in tables} == {
        "leavers_numeric": [(1, 30)],
        "leavers_categorical": [("Yes", 1)],
        "stayers_numeric": [(2, 40)],
        "stayers_categorical": [("No", 2)],
    }


def test_change_feed_merges_consistently_across_batches(spark, output):
    employees_df = create_dataframe(
        spark, EMPLOYEE, [employee(number) for number in (1, 2, 3)]
    )

    def merge(*changes) -> list:
        merged_df = merges.merge_change_feed(
            employees_df, create_dataframe(spark, EMPLOYEE_CHANGE, changes), output
        )
        return sorted(
            collect_rows(merged_df.select("employee_number", "age", "last_change_id"))
        )

    delete_event = make_change_event(1, 1, day=10) | {"is_deleted": True}
    assert merge(delete_event, make_change_event(2, 2, day=10, age=41)) == [
        (2, 41, 2),
        (3, 40, None),
    ]
    tombstone = (
        TableStore(spark, output)
        .read(merges.RECORDS_TABLE)
        .filter("is_deleted")
        .first()
    )
    assert [name for name in EMPLOYEE.names if tombstone[name] is not None] == [
        "employee_number"
    ]

    late_events = [
        make_change_event(3, 1, day=5),
        make_change_event(4, 2, day=5, age=99),
        make_change_event(5, 3, day=5, age=None),
    ]
    assert merge(delete_event, *late_events) == [(2, 41, 2), (3, 40, None)]
    merge(*late_events)
    assert merge(make_change_event(6, 1, day=11))[0] == (1, 40, 6)
    rejected_df = TableStore(spark, output).read(merges.REJECTED_CHANGES_TABLE)
    assert collect_rows(rejected_df.select("change_id", "reason")) == [
        (5, "missing_age")
    ]


def test_small_change_feed_shuffles_only_affected_employees(spark, like_a_cluster):
    stored_df = feed.build_initial_records(
        create_dataframe(spark, EMPLOYEE, [employee(1), employee(2)])
    )
    incoming_df = feed.build_change_records(
        create_dataframe(spark, EMPLOYEE_CHANGE, [make_change_event(1, 1, day=2)])
    )
    plan_tree = explain_plan(feed.apply_records(stored_df, incoming_df)).partition(
        "\n\n"
    )[0]
    affected_plan, unaffected_plan = plan_tree.split("\n   +- ")
    assert "BroadcastHashJoin LeftSemi" in affected_plan.partition("- Exchange")[2]
    assert "BroadcastHashJoin LeftAnti" in unaffected_plan.partition("Exchange")[0]


def test_dimension_merge_preserves_existing_surrogate_keys(spark, output):
    departments_df = create_dataframe(
        spark, "department_id long, department_name string", [(7, "Sales")]
    )
    roles_df = create_dataframe(
        spark, "job_role_id long, job_role_name string, job_level int", []
    )

    def merge(*employees) -> tuple[list, ...]:
        tables = merges.merge_dimensions(
            create_dataframe(spark, EMPLOYEE, employees),
            departments_df,
            roles_df,
            output,
        )
        return tuple(
            sorted(collect_rows(tables.read(t)))
            for t in (model.DEPARTMENT, model.JOB_ROLE)
        )

    employees = [employee(1, department="Lab", job_level=None), employee(2)]
    expected_roles = [(1, "Clerk", None), (2, "Clerk", 2)]
    assert merge(*employees) == ([(7, "Sales"), (8, "Lab")], expected_roles)
    updated_dimensions = merge(*employees, employee(3, department="Audit"))
    assert updated_dimensions == (
        [(7, "Sales"), (8, "Lab"), (9, "Audit")],
        expected_roles,
    )


def test_survey_corrections_merge_is_idempotent(spark, output, tmp_path):
    survey_df = create_dataframe(
        spark, SURVEY, [answer(1, 1), answer(1, 2), answer(2, 1), answer(None, 1)]
    )
    corrections = [
        answer(1, 4),
        answer(1, 4),
        answer(2, 4, datasurvey=None),
        answer(None, 4),
    ]
    source_path = write_csv(
        tmp_path / "resent" / "a.csv", SURVEY, [*corrections, "cut,off"]
    )
    for _ in range(2):
        merged_df = merges.merge_survey_corrections(survey_df, source_path, output)
        assert_same_rows(
            merged_df.select("employee_number", "job_satisfaction", "origin"),
            [(1, 4, "correction"), (2, 1, "stored"), (None, 1, "stored")],
        )
    next_batch_path = write_csv(tmp_path / "later" / "a.csv", SURVEY, [answer(3)])
    merges.merge_survey_corrections(survey_df, next_batch_path, output)
    assert (
        TableStore(spark, output).read(merges.MALFORMED_CORRECTIONS_TABLE).count() == 1
    )
    rejected_df = TableStore(spark, output).read(merges.REJECTED_CORRECTIONS_TABLE)
    assert_same_rows(
        rejected_df.select("reason"), [("missing_date",), ("missing_number",)]
    )


def test_employment_spells_end_only_on_job_change_or_delete(spark, output):
    changes = [
        make_change_event(1, 1, day=2, monthly_income=5000, attrition="Yes"),
        make_change_event(2, 1, day=4, department="Overruled"),
        make_change_event(3, 1, day=4, department="Lab"),
        make_change_event(4, 1, day=6, erased=True),
        make_change_event(5, 1, day=8, department="Lab"),
    ]
    employees_df = create_dataframe(spark, EMPLOYEE, [employee(1)])
    spells_df = merges.write_movement_history(
        employees_df, create_dataframe(spark, EMPLOYEE_CHANGE, changes), output
    )
    assert_same_rows(
        spells_df.select("spell_no", "department", "valid_from", "valid_to"),
        [
            (1, "Sales", datetime(2026, 1, 22), datetime(2026, 2, 4)),
            (2, "Lab", datetime(2026, 2, 4), datetime(2026, 2, 6)),
            (3, "Lab", datetime(2026, 2, 8), None),
        ],
    )


def test_transfers_include_moves_to_and_from_null_department(spark, output):
    changes = [
        make_change_event(1, 1, day=2, department=None),
        make_change_event(2, 1, day=3, job_level=3),
    ]
    employees_df = create_dataframe(spark, EMPLOYEE, [employee(1)])
    changes_df = create_dataframe(spark, EMPLOYEE_CHANGE, changes)
    transfers_df = count_department_transfers(
        merges.write_movement_history(employees_df, changes_df, output)
    )
    assert_same_rows(transfers_df, [("Sales", None, 1, 0), (None, "Sales", 1, 1)])
