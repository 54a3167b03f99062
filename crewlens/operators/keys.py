"""Key-based operations: deduplication, latest row per key, and gap-free surrogate keys.

Reductions use aggregates rather than windows. Spark partially aggregates before the shuffle, so
even a key with a third of the rows sends one row per input partition and cannot overload a task.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Sequence
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.builders import quoted
from crewlens.session import parallelism, shuffle_partitions
from crewlens.sources.scratch import read_one_file_per_task, materialize

COPIES_PER_CHUNK = 50_000
ROWS_PER_RANGE = 500_000
SIEVE_WORDS = 2**20


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `keys` and all other rows.

    Rows with the same key, including null, stay together. Each key in `keys` sets three bits of one
    Bloom filter word, so the broadcast size is bounded; more keys only add false positives.
    """
    key_hash = F.xxhash64(F.col(key).try_cast(df.schema[key].dataType))
    low, middle, high = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(shifted_hash, 64).cast("int")
        )
        for shifted_hash in (F.shiftright(key_hash, shift) for shift in (40, 48, 56))
    )
    word_index = F.pmod(key_hash, SIEVE_WORDS)
    mask = low.bitwiseOR(middle).bitwiseOR(high)
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    is_candidate = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates = joined.filter(is_candidate)
    unmatched = joined.filter(~is_candidate)
    return candidates.drop(*bloom_filter.columns), unmatched.drop(*bloom_filter.columns)


def deduplicate_by_key(
    df: DataFrame, key: str, columns: Collection[str] | None = None
) -> DataFrame:
    """Return one row per key, with its `row_count` and a `conflicting` flag.

    Rows conflict if they differ in any column, using null-safe equality. By default all columns
    are kept and compared by value. Keys are counted first, so that rows with a unique key can
    skip the shuffle and the result can be reread without one.

    If `columns` is given, only those columns are shuffled and kept, and rows are compared by a
    64-bit hash. Hashes are only compared within a key, so the probability of missing a conflict
    is 1 in 2^64 regardless of table size.
    """
    if columns is not None:
        return _aggregate_by_key(df, key, columns)
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )
    candidates, unique_rows = split_by_candidate_keys(df, duplicate_keys, key)
    unique_rows = unique_rows.withColumns(
        {"row_count": F.lit(1).cast("long"), "conflicting": F.lit(False)}
    )
    return materialize(_aggregate_by_key(candidates, key, None)).unionByName(
        unique_rows
    )


def _aggregate_by_key(
    df: DataFrame, key: str, columns: Collection[str] | None
) -> DataFrame:
    value_columns = [name for name in df.columns if name != key]
    output_columns = (
        value_columns
        if columns is None
        else [name for name in value_columns if name in columns]
    )
    content_sql = f"struct({', '.join(map(quoted, output_columns))}) AS _content"
    if columns is None:
        projected = df.selectExpr(quoted(key), content_sql)
        compare_column = "_content"
        agg_func = F.min
    else:
        # xxhash64 skips nulls, so hash a null indicator for each column as well.
        hash_args = ", ".join(
            f"{name}, isnull({name})" for name in map(quoted, value_columns)
        )
        projected = df.selectExpr(
            quoted(key), content_sql, f"xxhash64({hash_args}) AS _digest"
        )
        compare_column, agg_func = "_digest", F.first
    aggregated = projected.groupBy(key).agg(
        agg_func("_content").alias("_row"),
        F.count("*").alias("row_count"),
        (F.min(compare_column) != F.max(compare_column)).alias("conflicting"),
    )
    return aggregated.select(key, "_row.*", "row_count", "conflicting")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`. Nulls sort first, and other columns break ties."""
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key` in each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side combine and sends every duplicate of a row to the
    same task. Deduplicating each batch first serves the same purpose as a combine.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def with_surrogate_key(
    df: DataFrame, name: str, order: Sequence[Column | str], expected_rows: int = 0
) -> DataFrame:
    """Prepend a surrogate key numbering rows 1 to n by `order`, without a single-partition sort.

    Rows are range-partitioned, sorted and materialized with their position, so executor loss cannot
    renumber them. Each partition is then offset by the row count of the preceding ones. If `order`
    is unique, the keys are the same on any cluster and no single value can skew a partition.

    For large tables, pass `expected_rows` (an upper bound is enough) so that each task sorts and
    reads back about `ROWS_PER_RANGE` rows. Otherwise, partition size grows with the table.
    """
    if expected_rows > ROWS_PER_RANGE:
        num_partitions = max(
            ceil(expected_rows / ROWS_PER_RANGE), parallelism(df.sparkSession)
        )
        partitioned = df.repartitionByRange(num_partitions, *order)
    else:
        partitioned = df.repartitionByRange(*order)
    position_columns = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    indexed = materialize(
        partitioned.sortWithinPartitions(*order).withColumns(position_columns)
    )
    # Only one row per partition is collected to the driver.
    partition_stats = (
        indexed.groupBy("_range").agg(F.count("*"), F.max("_position")).collect()
    )
    offsets, total_rows = [], 0
    for partition_id, row_count, last_position in sorted(partition_stats):
        total_rows += row_count
        offsets += [0] * (partition_id - len(offsets)) + [total_rows - last_position]
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_range")
    return read_one_file_per_task(indexed).select(
        (F.col("_position") + offset).alias(name), *df.columns
    )


def repeat_rows(df: DataFrame, repeat_count: Column) -> DataFrame:
    """Repeat each row `repeat_count` times, distributing large counts across tasks."""
    chunks = (
        df.withColumn("_times", repeat_count.cast("long"))
        .filter("_times > 0")
        .withColumn(
            "_left", F.expr(f"explode(sequence(_times, 1L, -{COPIES_PER_CHUNK}L))")
        )
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_left")
    )
    copies = F.expr(f"explode(sequence(1L, least(_left, {COPIES_PER_CHUNK})))")
    return chunks.withColumn("_copy", copies).drop("_times", "_left", "_copy")
