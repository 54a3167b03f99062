"""Tests for warehouse reload, data dictionary and migration against manually calculated results."""

import pytest

from crewlens.cli import main
from crewlens.operators.constraints import ConstraintViolation
from crewlens.plans.education_star import migrate_education_dimension
from crewlens.plans.publishing import DICTIONARY_TABLE, data_dictionary
from crewlens.plans.survey_load import load_both_waves
from crewlens.plans.warehouse_load import build_warehouse
from crewlens.plans.warehouse_reload import reload_warehouse
from crewlens.sources.schemas import EMPLOYEE, SURVEY
from crewlens.sources.store import TableStore
from crewlens.warehouse import history
from crewlens.warehouse.model import EDUCATION, MOVEMENT
from crewlens.warehouse.workforce import Warehouse
from tests.helpers import assert_same_rows, collect_rows
from tests.sample_data import answer, employee, create_dataframe, write_tables


def test_repeated_reload_preserves_responses_and_published_objects(spark, tmp_path):
    store, output_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("warehouse", "output")
    )
    build_warehouse(
        store, create_dataframe(spark, EMPLOYEE, [employee(1), employee(2)])
    )
    survey_df = create_dataframe(
        spark, SURVEY, [answer(1), answer(1), answer(2), answer(2), answer(9)]
    )
    with store.release() as release:
        load_both_waves(release, Warehouse(store.current()), survey_df)

    updated_employees = [employee(1, attrition="Yes"), employee(9, gender=None)]
    reload_warehouse(store.uri, create_dataframe(spark, EMPLOYEE, updated_employees))
    data_dir = write_tables(tmp_path / "later", {"stg_employee_raw": updated_employees})
    main(["reload-warehouse", data_dir, store.uri])
    assert_same_rows(
        spark.newSession()
        .table(history.HISTORY)
        .select("survey_type", "employee_number"),
        [("BASELINE", 9), ("POST_PINGPONG", 1), ("POST_PINGPONG", 1)],
    )
    assert_same_rows(
        store.read(history.QUARANTINE_ANSWERS).select("employee_number", "reason"),
        [(2, "employee_removed"), (2, "employee_removed"), (9, "unknown_employee")],
    )

    main(["dictionary", store.uri, output_store.uri, "--search", "GEND"])
    column_metadata = {
        row[:2]: row[2:] for row in collect_rows(output_store.read(DICTIONARY_TABLE))
    }
    assert len({name for name, _ in column_metadata}) == 14
    assert column_metadata["d_employee", "gender"] == ("string", 2, 1, True)
    assert column_metadata["vw_pingpong_comparison", "age"] == ("int", 0, 0, False)

    main(["migrate-education", store.uri, output_store.uri])
    assert (store.read(EDUCATION).count(), output_store.read(EDUCATION).count()) == (
        2,
        1,
    )


def test_data_dictionary_uses_literal_search_and_treats_empty_strings_as_non_null(
    spark,
):
    df = create_dataframe(
        spark, "a_b string, axb int", [("", None), ("", None), (None, 1)]
    )
    assert_same_rows(
        data_dictionary({"t": df}, "A_"),
        [("t", "a_b", "string", 3, 1, True), ("t", "axb", "int", 3, 2, False)],
    )


def test_education_ids_are_shared_and_stable_across_reruns_and_failures(
    spark, tmp_path
):
    def make_source_tables(*rows) -> tuple:
        schema = "employee_number long, education_level int, education_field string"
        education_df = create_dataframe(spark, schema, rows)
        return education_df, education_df.select("employee_number")

    employees = [(1, 3, "Law"), (2, 3, "Law"), (3, 3, "law"), (4, None, None)]
    output_dir = str(tmp_path / "star")
    expected_ids = [(1, 2), (2, 2), (3, 3), (4, 1)]
    first_run = migrate_education_dimension(*make_source_tables(*employees), output_dir)
    rerun = migrate_education_dimension(
        first_run.read(EDUCATION), first_run.read(MOVEMENT), str(tmp_path / "again")
    )
    assert_same_rows(rerun.read(MOVEMENT), expected_ids)

    education_df, movement_df = make_source_tables(*employees, (5, 1, "Art"))
    migrate_education_dimension(education_df, movement_df, output_dir)
    with pytest.raises(ConstraintViolation, match="missing"):
        migrate_education_dimension(
            education_df.filter("employee_number <> 4"), movement_df, output_dir
        )
    assert_same_rows(
        TableStore(spark, output_dir).read(MOVEMENT), [*expected_ids, (5, 4)]
    )
