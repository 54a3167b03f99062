"""Correlations and slopes are null for constant columns, regardless of partitioning."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crewlens.catalog import all_queries
from crewlens.sources.tables import table_path
from tests.helpers import CLUSTER_LIKE_SETTINGS, collect_rows, session_settings
from tests.sample_data import write_table

CONSTANT_COLUMNS = {"stock_option_level": 1, "total_working_years": 1}


@pytest.fixture(scope="module")
def complete_rows(data_dir) -> list[dict]:
    return (
        pq.read_table(table_path(data_dir, "stg_employee_raw")).drop_null().to_pylist()
    )


def write_four_file_extract(base_dir: Path, rows: list[dict]) -> str:
    # Merging the moments of four partitions of 49 ones each gives a variance just above zero
    # because of floating-point error.
    for part in range(4):
        path = Path(table_path(str(base_dir), "stg_employee_raw")) / f"{part}.parquet"
        write_table(path, "stg_employee_raw", rows[part::4])
    return str(base_dir)


@pytest.fixture(scope="module")
def stayers(complete_rows, tmp_path_factory) -> str:
    rows = [
        row | CONSTANT_COLUMNS for row in complete_rows if row["attrition"] == "No"
    ][:196]
    return write_four_file_extract(tmp_path_factory.mktemp("stayers"), rows)


def run(spark, query_name: str, input_dir: str) -> list:
    return all_queries()[query_name](spark, input_dir).collect()


def test_correlation_matrix_is_null_only_for_constant_columns(spark, stayers):
    for cell in run(spark, "correlation_matrix", stayers):
        assert (cell.r is None) == (
            cell.var1 in CONSTANT_COLUMNS or cell.var2 in CONSTANT_COLUMNS
        )


def test_constant_columns_rank_last_against_income_and_attrition(
    spark, complete_rows, tmp_path
):
    input_dir = write_four_file_extract(
        tmp_path, [row | CONSTANT_COLUMNS for row in complete_rows[:196]]
    )
    for query_name in ("income_correlations", "attrition_correlations"):
        lowest_ranked = [
            (row.variable, row.r)
            for row in run(spark, query_name, input_dir)
            if row.rank_no > 18
        ]
        assert sorted(lowest_ranked) == [(name, None) for name in CONSTANT_COLUMNS]


def test_top_pairs_and_similarity_exclude_constant_columns(spark, stayers):
    pairs = run(spark, "top_correlated_pairs", stayers)
    assert not {name for pair in pairs for name in (pair.var1, pair.var2)} & set(
        CONSTANT_COLUMNS
    )
    assert len(run(spark, "variable_similarity", stayers)) == 18 * 17


def test_linear_trend_is_null_for_constant_predictor(spark, stayers):
    trends = {row.x_variable: row[3:] for row in run(spark, "linear_trends", stayers)}
    assert trends["total_working_years"] == (None, None, None)


@pytest.mark.parametrize("name", ["satisfaction_vs_performance", "pay_vs_performance"])
def test_correlation_is_null_for_constant_rating(spark, complete_rows, tmp_path, name):
    rows = [row | {"performance_rating": 3} for row in complete_rows]
    with session_settings(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.shuffle.partitions": "20"}
    ):
        result_df = all_queries()[name](spark, write_four_file_extract(tmp_path, rows))
        assert set(collect_rows(result_df.select("overall_r"))) == {(None,)}
