"""Helpers for running NumPy code over a DataFrame in size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewlens.sources.files import Folder
from crewlens.sources.scratch import scratch_folder

MIB = 1024 * 1024
PACKAGE = Path(__file__).parents[1]
ARCHIVE = f"{PACKAGE.name}-workers.zip"

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

_ship_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` via `mapInArrow`. It must yield mappings of column name to array or list."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    return df.mapInArrow(process_batches, schema)


def sliced(
    batches: Batches, target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into non-empty slices with about `target_bytes` of `column` each."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        for start, end in find_runs((np.cumsum(row_sizes) - row_sizes) // target_bytes):
            yield batch.slice(start, end - start)


def find_runs(values: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)]) if len(values) else ()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings and their offsets."""
    _, offsets_buffer, data_buffer = (
        binary := strings.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(strings: pa.Array) -> list:
    """Convert an Arrow string array to a list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so it need not be installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it came from an archive Spark has already distributed.
        if not PACKAGE.is_dir() or any(name.endswith(ARCHIVE) for name in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in PACKAGE.rglob("*.py"):
                archive.writestr(
                    source.relative_to(PACKAGE.parent).as_posix(), source.read_bytes()
                )
        folder = Folder(spark, scratch_folder(spark))
        folder.create_file(ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{ARCHIVE}")
