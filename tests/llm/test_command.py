"""Tests for the text query CLI."""

from crewlens.llm.__main__ import QUERIES, main
from tests.llm.corpora import read_stored_rows


def test_writes_query_result_as_parquet(spark, small_dir, tmp_path):
    main(["page_texts", small_dir, str(tmp_path / "texts.parquet")])
    written_rows = read_stored_rows(str(tmp_path), "texts", "page_id")
    assert sorted(written_rows) == sorted(
        read_stored_rows(small_dir, "pages", "page_id")
    )
    assert len(QUERIES) == 10
