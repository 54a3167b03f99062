"""Tests that each CLI command runs its job and prints the expected output."""

import pytest

from crewlens import cli
from crewlens.sources.tables import table_path

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    sources = [
        table_path(small_dir, f"{kind}_csv_lines") for kind in ("employee", "survey")
    ]
    cli.main(["impact-report", *sources, warehouse_dir])
    return warehouse_dir


@pytest.mark.parametrize(
    ("command", "shown"),
    {
        "show {warehouse}": "f_satisfaction_history",
        "show {warehouse} --table department_impact": "avg_total_delta",
        "add-waves {data} {warehouse}": "PULSE_2026_03",
        "refresh-dashboard {warehouse} {output}": "deteriorated_pct",
        "score-risk {warehouse} {output}": "auc",
        "score-income {warehouse} {output}": "baseline_median_error",
        "explore {data}/employee_csv_lines.parquet {output}": "missing_cells",
        "migrate-dates {data}/legacy_movement.parquet {output} --allow-loss": "dated_count",
        "migrate-percentage {data}/legacy_satisfaction.parquet {output}": "66.67",
        "merge-changes {data} {output}": "last_change_id",
        "query salary_distribution {data} --output {output}": "share_pct",
    }.items(),
)
def test_command_prints_expected_output(
    warehouse, small_dir, tmp_path, capsys, command, shown
):
    paths = {"warehouse": warehouse, "data": small_dir, "output": tmp_path}
    cli.main([arg.format(**paths) for arg in command.split()])
    assert shown in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(
    warehouse, small_dir, tmp_path, capsys
):
    cli.main(
        ["stream", "attrition", small_dir, str(tmp_path), "--warehouse", warehouse]
    )
    cli.main(["show", str(tmp_path), "--table", "department_turnover"])
    assert "turnover_pct" in capsys.readouterr().out


def test_expected_failures_exit_with_error_message(small_dir, tmp_path):
    with pytest.raises(SystemExit, match="Times of day would be lost"):
        cli.main(
            ["migrate-dates", table_path(small_dir, "legacy_movement"), str(tmp_path)]
        )
    with pytest.raises(SystemExit, match="has no table"):
        cli.main(["sql", str(tmp_path), "SELECT 1"])
