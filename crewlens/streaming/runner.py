"""Write a stream to a table store with exactly-once semantics.

Spark may replay a micro-batch after a restart. Each batch's output is therefore committed
atomically with its batch ID, and batches that are already committed are skipped.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crewlens.sources.scratch import materialized
from crewlens.sources.store import Release, TableStore

# Arbitrarily late rows are accepted, so there is no watermark and state is never evicted.
# RocksDB keeps state on disk rather than on the heap. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics costs an extra lookup for every row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_job(
    name: str,
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Release, DataFrame], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming job, checkpointing in the store's folder alongside its tables.

    The job stops after processing all available data, unless `every` sets a trigger interval
    such as '5 minutes'.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_commit = store.last_inputs(name)
        # Evaluating a batch updates the streaming state, so it must be evaluated exactly once,
        # even if it is then skipped.
        with materialized(store.spark, batch_df) as materialized_df:
            if last_commit is None or batch_id > last_commit["batch"]:
                with store.release(name, {"batch": batch_id}) as release:
                    apply_batch(release, materialized_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _with_default_settings(store.spark, STATE_SETTINGS):
        return (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{store.uri}/_progress/{name}")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A stream copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
