"""Tests for the table store, scratch space and CSV staging."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from crewlens.sources import csv_inference, scratch, staging
from crewlens.sources.csv_inference import column_names, stage_inferred
from crewlens.sources.deliveries import open_delivery
from crewlens.sources.queries import csv_rejections, employee_csv_inferred
from crewlens.sources.schemas import EMPLOYEE_FILE, SURVEY, TEXT
from crewlens.sources.store import Layout, TableStore
from crewlens.sources.tables import table_path
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    collect_rows,
    run_sql,
    session_settings,
)
from tests.sample_data import (
    answer,
    format_csv_line,
    employee,
    create_dataframe,
    unpack_archive,
    write_csv,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "it's output"))


def test_interrupted_release_leaves_tables_unchanged(spark, store):
    store.write("a", spark.range(1))
    with pytest.raises(InterruptedError), store.release("step", {}) as release:
        release.write_all({"a": spark.range(5), "b": spark.range(5)})
        assert (release.read("a").count(), store.read("a").count()) == (5, 1)
        raise InterruptedError
    reopened_store = TableStore(spark, store.uri)
    assert list(reopened_store.current()) == ["a"]
    assert reopened_store.read("a").count() == 1
    assert reopened_store.last_inputs("step") is None


def test_readers_keep_their_snapshot_when_table_is_overwritten(spark, store):
    old_df = store.write("a", spark.range(2))
    (old_folder,) = store.current().folders("a")
    new_df = store.write("a", old_df.selectExpr("id + 10 AS id"))
    assert_same_rows(old_df, [(0,), (1,)])
    assert_same_rows(new_df, [(10,), (11,)])
    assert store.unused_folders() == [f"{store.uri}/{old_folder}"]


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.release() as release:
        release.write("a", spark.range(1))
        TableStore(spark, store.uri).write("a", spark.range(2))
    assert store.read("a").count() == 2


def test_bucketing_is_preserved_without_existing_catalog_entry(spark, store, tmp_path):
    df = spark.range(40).selectExpr(
        "id", "if(id % 2 = 0, 'Mid (6-10)', '11+') AS stage"
    )
    store.write("a", df, Layout("stage", bucket_by="id", buckets=4))
    copy_path = shutil.copytree(tmp_path / "it's output", tmp_path / "it's a copy")
    stored_df = TableStore(spark, str(copy_path)).read("a")
    assert_same_rows(stored_df, df)
    assert "Exchange" not in explain_plan(stored_df.groupBy("id").count())


def test_scratch_space_uses_checkpoint_dir(spark, tmp_path, monkeypatch):
    settings = {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    monkeypatch.setattr(spark.conf, "get", settings.get)
    (tmp_path / "other").touch()
    with scratch.materialized(spark, spark.range(3)) as df:
        assert all(str(tmp_path) in path for path in df.inputFiles())
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_release_cleans_up_its_intermediate_results(
    spark, store, tmp_path, monkeypatch
):
    settings = {scratch.CHECKPOINT_SETTING: str(tmp_path / "shared")}
    monkeypatch.setattr(spark.conf, "get", settings.get)
    existing_df = scratch.materialize(spark.range(3))
    with store.release() as release:
        release.write_all({"a": lambda: scratch.materialize(existing_df)})
        assert len(list((tmp_path / "shared").iterdir())) == 2
    assert len(list((tmp_path / "shared").iterdir())) == 1
    assert_same_rows(store.read("a"), existing_df)


def test_repeated_appends_are_compacted(spark, store):
    for batch_id in range(18):
        with store.release() as release:
            batch_df = spark.range(0, 2, 1, 1).selectExpr(
                f"{batch_id} AS batch", "string(id) AS wave"
            )
            release.append("a", batch_df, Layout("wave"))
    assert release.partitions("a") == {"0": 4, "1": 4}
    assert_same_rows(
        store.read("a"), [(batch_id, wave) for batch_id in range(18) for wave in "01"]
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("kind", ["employee", "survey"])
def test_csv_files_and_archive_stage_identically(
    spark, tmp_path, request, folder, kind
):
    data_dir = request.getfixturevalue(folder)
    stage_fn = staging.stage_employees if kind == "employee" else staging.stage_survey
    archive = table_path(data_dir, f"{kind}_csv_lines")
    sources = (archive, unpack_archive(archive, tmp_path / "the files"))
    quarantined_dfs = []
    for index, source in enumerate(sources):
        store = TableStore(spark, str(tmp_path / str(index)))
        assert_matches_sql(stage_fn(store, source), data_dir, f"good_{kind}_lines")
        quarantined_dfs.append(store.read(f"quarantine_{kind}_lines").drop("file_name"))
    assert_same_rows(*quarantined_dfs)
    assert (
        open_delivery(spark, sources[0]).header()
        == open_delivery(spark, sources[1]).header()
    )


def test_csv_round_trip_preserves_records(spark, store, tmp_path):
    records = [
        employee(2**40, department=' "Süd" '),
        employee(None, gender="NA", age=None),
    ]
    source = write_csv(tmp_path / "in" / "a.csv", EMPLOYEE_FILE, records)
    assert_same_rows(
        staging.stage_employees(store, source),
        create_dataframe(spark, EMPLOYEE_FILE, records),
    )


def test_malformed_lines_are_quarantined_with_text_and_reason(store, tmp_path):
    # Intentionally malformed lines, mapped to their rejection reasons.
    expected_reasons = {
        "1,3,3": "wrong_field_count",
        "1, 3,3,3,3,3,04/02/2026": "invalid_environment_satisfaction",
        "1,3,3,3,3,2147483648,04/02/2026": "invalid_work_life_balance",
        "1,3,3,3,3,3,30/02/2026": "invalid_datasurvey",
        "1,3,3,3,3,3,01/01/0000": "invalid_datasurvey",
    }
    source = write_csv(
        tmp_path / "in" / "a.csv", SURVEY, [answer(1), "", *expected_reasons]
    )
    assert staging.stage_survey(store, source).count() == 1
    quarantined_rows = collect_rows(store.read(staging.BAD_SURVEY_LINES))
    assert {text: reason for _, text, reason in quarantined_rows} == expected_reasons
    assert {Path(file_name).name for file_name, *_ in quarantined_rows} == {"a.csv"}


def test_restaging_is_skipped_unless_files_or_date_format_change(store, tmp_path):
    source = write_csv(
        tmp_path / "in" / "a.csv", SURVEY, [answer(1), "2,3,3,3,3,3,2026-02-05"]
    )
    staging.stage_survey(store, source)
    initial_folders = store.current().folders(staging.STAGED_SURVEY)
    assert staging.stage_survey(store, source).count() == 1
    assert store.current().folders(staging.STAGED_SURVEY) == initial_folders

    write_csv(tmp_path / "in" / "b.csv", SURVEY, [answer(3)])
    assert staging.stage_survey(store, source).count() == 2
    iso_date_df = staging.stage_survey(store, source, "yyyy-MM-dd")
    assert collect_rows(iso_date_df.select("employee_number", "datasurvey")) == [
        (2, date(2026, 2, 5))
    ]


@pytest.mark.parametrize("split_bytes", ["128m", "200"])
def test_staging_skips_only_headers_and_empty_lines(
    spark, store, tmp_path, split_bytes
):
    valid_lines = [format_csv_line(SURVEY, answer(number)) for number in range(30)]
    # The headers and blank lines are intentionally malformed.
    headers = ["", "  ", "\N{BYTE ORDER MARK}\r", valid_lines[0]]
    (tmp_path / "in").mkdir()
    for index, header in enumerate(headers):
        lines = [header, *valid_lines[:10], "", " ", "\t", *valid_lines[10:]]
        (tmp_path / "in" / f"{index}.csv").write_bytes("\n".join(lines).encode())
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        staged_df = staging.stage_survey(store, str(tmp_path / "in"))
    assert_same_rows(staged_df.select("employee_number"), [(n,) for n in range(30)] * 4)
    quarantined_df = store.read(staging.BAD_SURVEY_LINES).select("line_text")
    assert_same_rows(quarantined_df, [(" ",), ("\t",)] * 4)


def test_schema_is_inferred_from_all_files(spark, store, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "SmallOne,Big,Rate,Pay,Blank\n" + "1,2,3,4,NA\n" * 99
    )
    (tmp_path / "in" / "b.csv").write_text(
        "any,header\n-1,2147483648,.5e1,lots,\ncut,off\n"
    )
    tables = stage_inferred(store, open_delivery(spark, str(tmp_path / "in")))
    extract_df = tables.read(csv_inference.EXTRACT)
    expected_types = {
        "small_one": "int",
        "big": "bigint",
        "rate": "double",
        "pay": "string",
    }
    assert dict(extract_df.dtypes) == expected_types | {"blank": "string"}
    assert_same_rows(
        extract_df, [(1, 2, 3.0, "4", None)] * 99 + [(-1, 2**31, 5.0, "lots", None)]
    )
    assert collect_rows(
        tables.read(csv_inference.REFUSED_LINES).select("line_text")
    ) == [("cut,off",)]


def test_invalid_numeric_values_are_quarantined_at_any_error_rate(
    spark, store, tmp_path
):
    invalid_counts = {"few": 4, "more": 6, "most": 99}
    lines = [
        ",".join("word" if n < k else "7" for k in invalid_counts.values())
        for n in range(100)
    ]
    (tmp_path / "a.csv").write_text("\n".join([",".join(invalid_counts), *lines]))
    tables = stage_inferred(
        store, open_delivery(spark, str(tmp_path / "a.csv")), numeric=invalid_counts
    )
    assert_same_rows(
        tables.read(csv_inference.EXTRACT).groupBy().sum(), [(7 * 96, 7 * 94, 7)]
    )
    counts_df = (
        tables.read(csv_inference.UNREADABLE_CELLS)
        .groupBy("column_name", "cell_text")
        .count()
    )
    assert_same_rows(
        counts_df, [(name, "word", count) for name, count in invalid_counts.items()]
    )


def test_quotes_option_parses_quoted_fields(spark, store, tmp_path):
    lines = [
        '"Team, main",Size',
        '"Research, Development","3"',
        '"say ""hi""",',
        'a"b,5',
        '"",6',
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    tables = stage_inferred(
        store, open_delivery(spark, str(tmp_path / "a.csv")), quotes=True
    )
    assert tables.read(csv_inference.EXTRACT).columns == ["team_main", "size"]
    assert_same_rows(
        tables.read(csv_inference.EXTRACT),
        [("Research, Development", 3), ('say "hi"', None), ('a"b', 5), (None, 6)],
    )


def test_rejection_counts_match_unstaged_line_counts(spark, odd_dir):
    rejected_counts = dict(
        collect_rows(
            csv_rejections(spark, odd_dir).groupBy("delivery").sum("line_count")
        )
    )
    for kind in ("employee", "survey"):
        lines = [
            fields
            for _, fields in run_sql(odd_dir, f"{kind}_fields")[1]
            if fields != [""]
        ]
        staged_rows = run_sql(odd_dir, f"good_{kind}_lines")[1]
        assert rejected_counts[f"{kind}_csv_lines"] == len(lines) - len(staged_rows)


def test_schema_inference_keeps_all_complete_lines(spark, small_dir):
    inferred_df = employee_csv_inferred(spark, small_dir)
    lines = [
        fields
        for _, fields in run_sql(small_dir, "employee_fields")[1]
        if len(fields) == 35
    ]
    assert inferred_df.columns == EMPLOYEE_FILE.names
    assert inferred_df.count() == len(lines)
    string_columns = {
        name for name, data_type in inferred_df.dtypes if data_type == "string"
    }
    assert string_columns == {
        field.name for field in EMPLOYEE_FILE if field.dataType == TEXT
    }


def test_column_names_are_distinct_snake_case():
    header = ["MonthlyIncome", "Over18", "monthly income", ""]
    assert column_names(header) == [
        "monthly_income",
        "over18",
        "monthly_income_3",
        "column_4",
    ]
