"""Tests that documents are repartitioned only when their file layout would leave cores idle."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewlens.llm import queries
from crewlens.llm.corpus import read_corpus_table
from tests.helpers import explain_plan, session_settings

ROWS = 4096


@pytest.mark.parametrize(("rows_per_group", "is_dealt_out"), [(ROWS, True), (8, False)])
def test_repartitions_only_with_too_few_non_empty_splits(
    spark, tmp_path, rows_per_group, is_dealt_out
):
    table = pa.table(
        {"doc_id": range(ROWS), "text": [f"text {row}" for row in range(ROWS)]}
    )
    pq.write_table(table, tmp_path / "documents.parquet", row_group_size=rows_per_group)
    cores = spark.sparkContext.defaultParallelism
    split_bytes = (tmp_path / "documents.parquet").stat().st_size // (4 * cores)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        docs_df = read_corpus_table(spark, str(tmp_path), "documents")
        assert ("Exchange" in explain_plan(docs_df)) == (is_dealt_out and cores > 1)
        assert docs_df.count() == ROWS


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.url_verdicts])
def test_rule_filters_do_not_use_rdd_api(spark, empty_corpus, monkeypatch, query):
    fail_on_access = property(lambda _: pytest.fail("An RDD was asked for"))
    monkeypatch.setattr(type(spark.range(0)), "rdd", fail_on_access)
    assert query(spark, empty_corpus).isEmpty()
