"""Upserts into a large table without a full scan or rewrite for every batch."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.operators.joins import Lookup
from crewlens.operators.keys import latest_per_key
from crewlens.sources.store import Layout, Release, Tables

SHARD, REVISION = "shard", "revision"
BY_SHARD = Layout(partition_by=SHARD)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, hash-partitioned by key into `shards` shards.

    An upsert appends only the incoming rows, and readers select the latest revision of each key.
    A shard is compacted once it has more than `compact_after` folders. The number of shards must
    stay the same for the lifetime of the table.
    """

    name: str
    key: str
    shards: int = 32
    compact_after: int = 16

    def upsert(self, release: Release, updates_df: DataFrame) -> None:
        """Insert or replace rows. `updates_df` must contain at most one row per key."""

        def write_shards(df: DataFrame, replaced: list[str]) -> None:
            metadata_cols = {REVISION: F.lit(release.number), SHARD: self._shard()}
            sharded_df = df.withColumns(metadata_cols).hint("rebalance", SHARD)
            release.replace_partitions(self.name, sharded_df, BY_SHARD, replaced)

        write_shards(updates_df, replaced=[])
        folder_counts = release.partitions(self.name).items()
        if shards_to_compact := [
            shard for shard, count in folder_counts if count > self.compact_after
        ]:
            write_shards(
                self._newest(release, self._stored(release, shards_to_compact)),
                replaced=shards_to_compact,
            )

    def read(self, tables: Tables, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally for distinct `keys` only, scanning just their shards."""
        if keys is None:
            return self._newest(tables, tables.read(self.name))
        matching_shards = [
            shard
            for (shard,) in keys.select(self._shard()).distinct().take(self.shards)
        ]
        matched_df = Lookup(keys).attach(
            self._stored(tables, matching_shards), [self.key], "left_semi"
        )
        return self._newest(tables, matched_df)

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.shards)).cast("string")

    def _stored(self, tables: Tables, shards: list[str]) -> DataFrame:
        return tables.read(self.name).filter(F.col(SHARD).isin(shards))

    def _newest(self, tables: Tables, df: DataFrame) -> DataFrame:
        if any(
            folder_count > 1 for folder_count in tables.partitions(self.name).values()
        ):
            df = latest_per_key(df, [self.key], [REVISION]).select(*df.columns)
        return df.drop(REVISION, SHARD)
