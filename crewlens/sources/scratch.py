"""Intermediate results, stored in the shared directory set by `spark.checkpoint.dir`.

All executors can read this directory, so intermediate results survive executor loss.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from crewlens.session import local_scratch
from crewlens.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PREFIX = "crewlens"

# Cap rows per file: scans are split by byte size, and repetitive rows compress to almost nothing.
ROWS_PER_FILE = 2_000_000

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return Folder(spark, _shared_root(spark)).create_temporary(PREFIX)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and return it as a Parquet scan.

    This truncates the lineage and freezes any values that depend on partitioning. Unlike a plain
    checkpoint, it preserves column pruning, filter pushdown and size statistics downstream.
    The files are deleted when the enclosing `scratch_scope` exits, or at application exit if there
    is no scope.
    """
    if scope := _scope.get():
        return scope.enter_context(materialized(df.sparkSession, df))
    return _write_and_read_back(df.sparkSession, df, scratch_folder(df.sparkSession))


@contextmanager
def materialized(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` and clean up on context exit, so long-running jobs do not leak files."""
    with Folder(spark, _shared_root(spark)).temporary(PREFIX) as folder:
        yield _write_and_read_back(spark, df, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all files written by `materialize` within this context."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def read_one_file_per_task(df: DataFrame) -> DataFrame:
    """Re-read a `materialize` result with about one file per task, regardless of file count.

    Spark packs files into tasks by compressed size but aims for at least one task per core in each
    scan, so this unions scans that each have no more files than there are cores.
    """
    spark = df.sparkSession
    files = sorted(map(unquote, df.inputFiles()))
    cores = spark.sparkContext.defaultParallelism
    if len(files) <= cores:
        return df
    file_groups = (
        files[start : start + cores] for start in range(0, len(files), cores)
    )
    return reduce(
        DataFrame.union,
        (spark.read.schema(df.schema).parquet(*paths) for paths in file_groups),
    )


def _write_and_read_back(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root := checkpoint_dir or local_scratch(spark):
        return root
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )
