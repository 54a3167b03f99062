"""Versioned Parquet storage for job output, with atomic multi-table commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Jobs therefore always
write to a new folder, then commit by adding a small release manifest listing the active folders:

    <root>/d_employee/load=000002-5f3a9c1e/...parquet
    <root>/_releases/000002.json

An interrupted job writes no manifest, so readers continue to see the previous release.
This module never deletes data files. Each root supports only one writer at a time.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewlens.functions.builders import sql_string_literal
from crewlens.session import run_concurrently
from crewlens.sources.files import Folder
from crewlens.sources.scratch import scratch_scope

RELEASES = "_releases"
REASON = "reason"
MERGE_EVERY = 8

# IDs and employee numbers account for much of a table's size and compress poorly with Snappy.
CODEC = "zstd"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, bucketing and sort order, chosen for its typical queries.

    `bucket_by` suits a unique key: tables with equal `buckets` join on it without a shuffle.
    Within a bucket, rows are sorted by `sort_by` and then by the key.
    """

    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int = 0


DEFAULT_LAYOUT = Layout()


class Tables:
    """A snapshot of the tables in one release, isolated from later releases."""

    def __init__(self, spark: SparkSession, root: Folder, entries: Mapping[str, dict]):
        self.spark = spark
        self._root = root
        self._entries = dict(entries)

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders. They change with its data, so they identify its version."""
        return list(self._entries[name]["folders"]) if name in self else []

    def partitions(self, name: str) -> Counter[str]:
        """Return the folder count per partition value for a partitioned, unbucketed table."""
        return Counter(map(_partition_value, self.folders(name)))

    def layout(self, name: str) -> Layout:
        return self._description(name)[1]

    def read(self, name: str) -> DataFrame:
        schema, layout = self._description(name)
        if layout.bucket_by:
            # Bucketing metadata is only available through the Spark catalog.
            return self.spark.table(self.register(name)).select(*schema.names)
        return self._scan(self.folders(name), schema)

    def register(self, name: str) -> str:
        """Register this version of a table in the Spark catalog and return its catalog name."""
        (schema, layout), folders = self._description(name), self.folders(name)
        table = self._catalog_name(name, folders)
        if self.spark.catalog.tableExists(table):
            return table
        # The partitions of an unbucketed table come from different loads.
        has_partition_paths = layout.partition_by and not layout.bucket_by
        if len(folders) != (len(self.partitions(name)) if has_partition_paths else 1):
            raise ValueError(f"The catalog cannot describe the folders of {name}")
        columns = schema.toNullable().toDDL()
        clauses = [f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet"]
        if layout.partition_by:
            clauses.append(f"PARTITIONED BY ({layout.partition_by})")
        if layout.bucket_by:
            clauses.append(
                f"CLUSTERED BY ({layout.bucket_by}) INTO {layout.buckets} BUCKETS"
            )
        self.spark.sql(
            " ".join(
                [*clauses, self._location(name if has_partition_paths else folders[0])]
            )
        )
        if has_partition_paths and folders:
            partition_specs = (
                f"PARTITION ({layout.partition_by} = {sql_string_literal(value)}) {self._location(path)}"
                for value, path in zip(self.partitions(name), folders, strict=True)
            )
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        elif layout.partition_by and layout.bucket_by:
            self.spark.catalog.recoverPartitions(table)
        return table

    def unregister_others(self) -> None:
        """Drop the catalog entries of all other table versions in this store, keeping their files."""
        snapshot_tables = {
            self._catalog_name(name, self.folders(name)) for name in self
        }
        for entry in self.spark.sql(
            f"SHOW TABLES LIKE '*_{_digest(self._root.uri)}_*'"
        ).collect():
            if entry.tableName not in snapshot_tables:
                self.spark.sql(f"DROP TABLE IF EXISTS {entry.tableName}")

    def _description(self, name: str) -> tuple[StructType, Layout]:
        if name not in self:
            raise FileNotFoundError(f"{self._root.uri} has no table {name}")
        entry = self._entries[name]
        return StructType.fromJson(entry["schema"]), Layout(**entry["layout"])

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self._root.uri}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", paths[0].rpartition("/load=")[0])
        return reader.parquet(*paths).select(*schema.names)

    def _catalog_name(self, name: str, folders: Sequence[str]) -> str:
        return f"{name}_{_digest(self._root.uri)}_{_digest(*folders)}".lower()

    def _location(self, folder: str) -> str:
        return "LOCATION " + sql_string_literal(f"{self._root.uri}/{folder}")


class Release(Tables):
    """An uncommitted release. It reads its own writes, which other readers see only after commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        entries: Mapping[str, dict],
        number: int,
    ):
        super().__init__(spark, root, entries)
        self.number = number

    def write(self, name: str, df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> None:
        """Replace a table."""
        self._record(name, df.schema, layout, self._save(name, df, layout))

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> None:
        """Replace independent tables concurrently. Each callable runs in its table's writer thread."""

        def write_table(name: str, table: DataFrame | Callable[[], DataFrame]) -> None:
            self.write(name, table if isinstance(table, DataFrame) else table())

        run_concurrently(
            self.spark,
            [partial(write_table, name, table) for name, table in tables.items()],
        )

    def append(self, name: str, df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> None:
        """Append rows to an unbucketed table, periodically compacting earlier loads.

        Every 8th release compacts the loads of the last 8, every 64th those of the last 64, and so
        on. Folder count and write amplification therefore grow only logarithmically.
        """
        compaction_span = 1
        while self.number % (compaction_span * MERGE_EVERY) == 0:
            compaction_span *= MERGE_EVERY
        retained_folders = [
            path
            for path in self.folders(name)
            if _load_number(path) <= self.number - compaction_span
        ]
        if folders_to_compact := self.folders(name)[len(retained_folders) :]:
            df = self._scan(folders_to_compact, df.schema).union(df)
        self._record(
            name, df.schema, layout, retained_folders + self._save(name, df, layout)
        )

    def replace_partitions(
        self, name: str, df: DataFrame, layout: Layout, replaced: Iterable[str]
    ) -> None:
        """Drop the `replaced` partitions and append `df`, leaving all other files untouched."""
        replaced = set(replaced)
        retained_folders = [
            folder
            for folder in self.folders(name)
            if _partition_value(folder) not in replaced
        ]
        self._record(
            name, df.schema, layout, retained_folders + self._save(name, df, layout)
        )

    def write_screened(
        self,
        name: str,
        validated_df: DataFrame,
        quarantine_table: str,
        evidence: Sequence[str],
    ) -> None:
        """Replace a table and its quarantine table in a single pass over `validated_df`.

        Rows with a non-null `reason` are quarantined with only that column and the `evidence`
        columns. The remaining rows and columns form the main table.
        """
        is_rejected = F.col(REASON).isNotNull()
        folders = self._save(
            name, validated_df.withColumn("refused", is_rejected), Layout("refused")
        )
        outputs = (
            (name, "false", validated_df.drop(*evidence, REASON)),
            (quarantine_table, "true", validated_df.select(*evidence, REASON)),
        )
        for table, value, output_df in outputs:
            table_folders = [
                folder for folder in folders if _partition_value(folder) == value
            ]
            self._record(table, output_df.schema, DEFAULT_LAYOUT, table_folders)

    def entries(self) -> dict[str, dict]:
        return dict(self._entries)

    def _save(self, name: str, df: DataFrame, layout: Layout) -> list[str]:
        folder = f"{name}/load={self.number:06d}-{uuid4().hex[:8]}"
        path = f"{self._root.uri}/{folder}"
        partition_cols = [layout.partition_by] if layout.partition_by else []
        if layout.bucket_by:
            table = self._catalog_name(name, [folder])
            (
                df.repartition(layout.buckets, layout.bucket_by)
                .write.bucketBy(layout.buckets, layout.bucket_by)
                .sortBy(*layout.sort_by, layout.bucket_by)
                .saveAsTable(
                    table,
                    "parquet",
                    partitionBy=partition_cols,
                    path=path,
                    compression=CODEC,
                )
            )
            return [folder]
        df.write.parquet(path, partitionBy=partition_cols, compression=CODEC)
        if not partition_cols:
            return [folder]
        return [
            f"{folder}/{entry}" for entry in self._root.names_in(folder) if "=" in entry
        ]

    def _record(
        self, name: str, schema: StructType, layout: Layout, folders: list[str]
    ) -> None:
        entry = {
            "schema": schema.jsonValue(),
            "layout": asdict(layout),
            "folders": folders,
        }
        self._entries[name] = entry


class TableStore:
    """A job's output folder, tracking its current tables and the inputs of each completed step."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self.uri = self._root.uri
        manifest_files = [
            name for name in self._root.names_in(RELEASES) if name.endswith(".json")
        ]
        self._number = max(
            (int(name.removesuffix(".json")) for name in manifest_files), default=0
        )

    def current(self) -> Tables:
        return Tables(self.spark, self._root, self._latest()["tables"])

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def write(
        self, name: str, df: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> DataFrame:
        """Replace a single table and return a DataFrame that reads the committed data."""
        with self.release() as release:
            release.write(name, df, layout)
        return release.read(name)

    def last_inputs(self, step: str):
        """Return the inputs recorded by the last successful run of `step`, or None if it has none."""
        return self._latest()["steps"].get(step)

    @contextmanager
    def release(self, step: str | None = None, inputs=None) -> Iterator[Release]:
        """Open a release whose writes commit atomically when the block exits without an error.

        `inputs` is any JSON value. It is recorded for `step` in the same commit, which lets a
        restarted job identify completed steps. Intermediate results created within the block
        are cleaned up on exit.
        """
        manifest = self._latest()
        release = Release(self.spark, self._root, manifest["tables"], self._number + 1)
        with scratch_scope():
            yield release
        steps = manifest["steps"] | ({step: inputs} if step else {})
        content = json.dumps({"tables": release.entries(), "steps": steps})
        self._root.create_text(_release_file(release.number), content)

    def run_once(
        self, step: str, inputs: dict, run_step: Callable[[Release], None]
    ) -> None:
        """Call `run_step` in a new release, unless the step's last run had the same inputs."""
        if self.last_inputs(step) != inputs:
            with self.release(step, inputs) as release:
                run_step(release)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned load folders, which can be deleted once no job uses them."""
        tables = self.current()
        active_loads = {
            "/".join(path.split("/")[:2])
            for name in tables
            for path in tables.folders(name)
        }
        loads = (
            f"{name}/{load}" for name in tables for load in self._root.names_in(name)
        )
        return [f"{self.uri}/{load}" for load in loads if load not in active_loads]

    def _latest(self) -> dict:
        while self._root.has(_release_file(self._number + 1)):
            self._number += 1
        if not self._number:
            return {"tables": {}, "steps": {}}
        return json.loads(self._root.read_text(_release_file(self._number)))


def _release_file(number: int) -> str:
    return f"{RELEASES}/{number:06d}.json"


def _partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _load_number(folder: str) -> int:
    return int(folder.partition("/load=")[2].partition("-")[0])


def _digest(*values: str) -> str:
    return hashlib.sha256("\n".join(values).encode()).hexdigest()[:12]
