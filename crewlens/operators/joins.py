"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from crewlens.functions.builders import quoted
from crewlens.session import shuffle_partitions

HOT_KEY_ROWS = 10_000
SALTS_PER_PARTITION = 8
BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16


def key_counts(
    df: DataFrame,
    on: Sequence[str],
    by: Sequence[str] = (),
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Count rows per `key_hash`, setting the hash to null for keys below `hot_key_rows`."""
    counts = df.groupBy(*by, F.xxhash64(*on).alias("key_hash")).count()
    return counts.withColumn(
        "key_hash", F.when(F.col("count") >= hot_key_rows, F.col("key_hash"))
    )


def compute_salt_counts(counts: DataFrame) -> dict[int, int]:
    """Return salt counts for keys from `key_counts` that fill at least half an average partition.

    Salt counts are proportional to row share, totalling about eight per partition over all keys.
    """
    num_partitions = shuffle_partitions(counts.sparkSession)
    sizes = counts.rollup("key_hash").agg(F.sum("count").alias("size"))
    # Allow two extra rows: the grand total and the combined count of keys below the threshold.
    largest = sizes.orderBy(F.desc("size")).take(2 * num_partitions + 2)
    total_rows = largest[0].size if largest else 0
    return {
        key: ceil(SALTS_PER_PARTITION * num_partitions * size / total_rows)
        for key, size in largest
        if key is not None and 2 * num_partitions * size >= total_rows
    }


def salt_count_sql(key_hash: str, salts: Mapping[int, int]) -> str:
    """Build a SQL expression for a key's salt count, defaulting to 1."""
    pairs = ", ".join(f"{key}L, {count}" for key, count in salts.items())
    keys = ", ".join(f"{key}L" for key in salts)
    return f"if({key_hash} IN ({keys}), map({pairs})[{key_hash}], 1)"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
    salts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join `df` to a large `lookup` with one row per key, salting hot keys.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregate or a bucketed table, as most lookups here do. The keys of `df` are therefore counted
    first, unless `salts` is provided. Rows with a hot key, including null, are salted by their
    content and source partition ID, both of which are stable across task retries. Only the
    lookup rows for hot keys are replicated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copied lookup rows")
    if salts is None:
        salts = compute_salt_counts(key_counts(df, on, hot_key_rows=hot_key_rows))
    if not salts:
        return df.join(lookup, list(on), how)

    key_hash = F.xxhash64(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in on]
    )
    salt_count = F.expr(salt_count_sql("_salt", salts))
    hashable_columns = [
        quoted(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    salt = F.pmod(
        F.xxhash64(*hashable_columns, F.spark_partition_id()), salt_count
    ).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    salted = df.withColumn("_salt", key_hash).withColumn("_salt", salt)
    replicated_lookup = lookup.withColumn("_salt", key_hash).withColumn(
        "_salt", all_salts
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


class Lookup:
    """A typically small lookup table with one row per key, such as a dimension.

    Its size is estimated once. It is broadcast if it fits within `max_bytes` and joined with
    `salted_join` otherwise.
    """

    def __init__(self, table: DataFrame, max_bytes: int = BROADCAST_BYTES):
        self.table = table
        self._max_bytes = max_bytes

    @cached_property
    def is_small(self) -> bool:
        row_size_sql = " + ".join(_field_size_exprs(self.table.schema))
        (size_bytes,) = self.table.selectExpr(f"nvl(sum({row_size_sql}), 0)").first()
        return size_bytes <= self._max_bytes

    def attach(self, df: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Join the lookup table to `df`. Null join keys never match."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(on), how)
        return salted_join(df, self.table, on, how)

    def prefilter(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Drop unmatched rows if the lookup can be broadcast; otherwise skip to avoid a shuffle."""
        return self.attach(df, on, "left_semi") if self.is_small else df


def _field_size_exprs(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield SQL expressions that sum to a conservative estimate of the row size in bytes."""
    for field in schema:
        name = prefix + quoted(field.name)
        yield f"{BYTES_PER_FIELD}L"
        if isinstance(field.dataType, StructType):
            yield from _field_size_exprs(field.dataType, f"{name}.")
        elif not isinstance(field.dataType, NumericType):
            yield f"nvl(octet_length(string({name})), 0)"
