"""Tests for turnover and as-of lookups against manually calculated results."""

from datetime import date, datetime

from crewlens.changes import jobs, timeline
from crewlens.cli import main
from crewlens.sources.schemas import EMPLOYEE, EMPLOYEE_CHANGE, PULSE_RESPONSE
from crewlens.sources.store import TableStore
from tests.helpers import assert_same_rows
from tests.sample_data import (
    make_change_event,
    employee,
    create_dataframe,
    make_response,
    write_tables,
)


def test_turnover_counts_each_movement_type_by_department(spark, tmp_path):
    change_events = [
        make_change_event(1, 1, 3, department="Lab"),
        make_change_event(2, 2, 4, department="Lab", attrition="yes "),
        make_change_event(3, 3, 5, erased=True),
        make_change_event(4, 5, 6),
        make_change_event(5, 5, 6, department=None),
    ]
    tables = {
        "stg_employee_raw": [employee(n) for n in (1, 2, 3, 4)],
        "employee_updates": change_events,
    }
    output_dir = str(tmp_path / "out")
    main(["turnover", write_tables(tmp_path / "in", tables), output_dir])
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    assert_same_rows(
        TableStore(spark, output_dir).read(jobs.TURNOVER),
        [
            (january, "Sales", 4, 0, 0, 0, 0, 0, 4, 0.0),
            (january, "Lab", 0, 0, 0, 0, 0, 0, 0, None),
            (january, None, 0, 0, 0, 0, 0, 0, 0, None),
            (february, "Sales", 4, 0, 0, 1, 1, 1, 1, 40.0),
            (february, "Lab", 0, 0, 1, 0, 0, 0, 1, 0.0),
            (february, None, 0, 1, 0, 0, 0, 0, 1, 0.0),
        ],
    )


def test_as_of_join_propagates_hot_key_state_across_partitions(spark, like_a_cluster):
    change_events = [
        make_change_event(1, 1, 10, department="Lab"),
        make_change_event(2, 1, 20, erased=True),
    ]
    employees_df = create_dataframe(spark, EMPLOYEE, [employee(1)])
    states_df = timeline.build_employee_states(
        employees_df, create_dataframe(spark, EMPLOYEE_CHANGE, change_events)
    )
    timestamps = [
        None,
        datetime(2026, 1, 1),
        datetime(2026, 2, 9),
        datetime(2026, 2, 20),
    ]
    timestamps += [datetime(2026, 2, 10)] * 400
    responses = [
        make_response(n, 1, "PULSE") | {"submitted_at": ts}
        for n, ts in enumerate(timestamps)
    ]
    joined_df = timeline.with_state_at_submission(
        create_dataframe(spark, PULSE_RESPONSE, responses * 2), states_df
    )
    assert len(joined_df.inputFiles()) > 4
    assert_same_rows(
        joined_df.groupBy("status", "department").count(),
        [
            ("unknown", None, 2),
            ("active", "Sales", 1),
            ("active", "Lab", 400),
            ("erased", None, 1),
        ],
    )
