"""Tests that streaming results match batch regardless of arrival order, batching or failures."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crewlens.sources.files import Folder
from crewlens.sources.store import TableStore
from crewlens.streaming import headcount, responses
from crewlens.streaming.keyed_table import KeyedTable
from crewlens.warehouse.history import read_waves
from tests.helpers import assert_same_rows, collect_rows
from tests.sample_data import create_dataframe, write_table

# SQL statement name -> (source table, function that starts the job, result reader).
JOBS = {
    "stream_history_ingest": (
        "pulse_responses",
        responses.ingest_history,
        lambda tables: read_waves(tables, responses.RESPONSE_HISTORY),
    ),
    "stream_department_stats": (
        "pulse_responses",
        responses.track_department_stats,
        lambda tables: tables.read(responses.DEPARTMENT_STATS),
    ),
    "stream_daily_responses": (
        "pulse_responses",
        lambda feed, _, store: responses.track_daily_responses(feed, store),
        lambda tables: tables.read(responses.DAILY_RESPONSES),
    ),
    "stream_latest_scores": (
        "pulse_responses",
        lambda feed, _, store: responses.track_latest_scores(feed, store),
        responses.LATEST_SCORES.read,
    ),
    "stream_attrition_monitor": (
        "employee_updates",
        headcount.monitor_attrition,
        lambda tables: tables.read(headcount.TURNOVER_TABLE),
    ),
}


def inject_failure_at_release(monkeypatch, after_commit: bool) -> None:
    """Simulate a crash just before or after a release commits, before Spark commits the batch."""
    original_create_text = Folder.create_text

    def failing_create_text(self, name, text):
        if after_commit:
            original_create_text(self, name, text)
        raise InterruptedError("simulated crash")

    monkeypatch.setattr(Folder, "create_text", failing_create_text)


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    table = KeyedTable("t", "key", 1, compact_after=2)
    store = TableStore(spark, str(tmp_path))
    expected = {}
    for batch_id, expected_folder_count in enumerate([1, 2, 1, 2]):
        updates = {0: -batch_id, batch_id + 1: None}
        expected |= updates
        with store.release() as release:
            table.upsert(
                release, create_dataframe(spark, "key int, value int", updates.items())
            )
        assert len(release.folders("t")) == expected_folder_count
        assert sorted(collect_rows(table.read(release))) == sorted(expected.items())


def test_batch_reads_and_compacts_only_affected_shards(spark, tmp_path):
    table = KeyedTable("t", "key", 4, compact_after=2)
    store = TableStore(spark, str(tmp_path))
    with store.release() as initial_release:
        table.upsert(
            initial_release, spark.range(40).selectExpr("id AS key", "0 AS value")
        )
    for batch_id in range(1, 6):
        with store.release() as release:
            table.upsert(
                release, create_dataframe(spark, "key long, value int", [(7, batch_id)])
            )
        assert len(release.folders("t")) <= 5
    assert_same_rows(table.read(release), [(key, 5 * (key == 7)) for key in range(40)])

    unchanged_folders = set(initial_release.folders("t")) & set(release.folders("t"))
    assert len(unchanged_folders) == 3
    for path in (
        path
        for folder in unchanged_folders
        for path in (tmp_path / folder).glob("*.parquet")
    ):
        path.write_bytes(b"damaged on purpose")
    assert collect_rows(
        table.read(release, keys=create_dataframe(spark, "key long", [(7,)]))
    ) == [(7, 5)]
