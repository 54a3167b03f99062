"""Line readers for CSV deliveries: sets of UTF-8 files that each start with a header.

A delivery is either a directory of CSV files or a Parquet archive of their lines. Every job that
reads a delivery accepts both formats.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.sources.schemas import CSV_LINES

SEPARATOR = ","
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


class Delivery(ABC):
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def lines(self) -> DataFrame:
        """Return `file_name` and `line_text` for non-header lines, stripping a trailing CR."""
        line = F.col("line_text")
        stripped = F.when(
            line.endswith("\r"), F.left(line, F.length(line) - 1)
        ).otherwise(line)
        return self._data_lines().select("file_name", stripped.alias("line_text"))

    def header(self) -> list[str]:
        """Return the first file's header fields, or an empty list if the delivery is empty."""
        row = self._header_lines().select("line_text").first()
        if row is None:
            return []
        return (
            row.line_text.removeprefix(BYTE_ORDER_MARK)
            .removesuffix("\r")
            .split(SEPARATOR)
        )

    def fingerprint(self) -> str:
        """Hash file metadata to detect added, removed or rewritten files without opening them."""
        metadata_hash = F.xxhash64("path", "length", "modificationTime")
        file_count, digest = (
            self._files().agg(F.count("*"), F.bit_xor(metadata_hash)).first()
        )
        return f"{file_count}:{digest}"

    def _files(self) -> DataFrame:
        return self.spark.read.load(
            self.path, format="binaryFile", recursiveFileLookup=True
        )

    @abstractmethod
    def _data_lines(self) -> DataFrame: ...

    @abstractmethod
    def _header_lines(self) -> DataFrame:
        """Return a DataFrame whose first row is the delivery's header line."""


class CsvFolder(Delivery):
    """CSV files in a directory and its subdirectories. Large files are read in parallel splits."""

    def _data_lines(self) -> DataFrame:
        # Spark's CSV reader skips blank lines, so it could mistake a data line for the header.
        def drop_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last_marker = ""
            for batch in filter(len, batches):
                file_markers = batch["opened"]
                prev_markers = pa.concat_arrays(
                    [pa.array([last_marker], file_markers.type), file_markers[:-1]]
                )
                is_data = pc.or_(
                    pc.equal(file_markers, prev_markers), pc.equal(file_markers, "")
                )
                last_marker = file_markers[-1].as_py()
                yield batch.drop_columns("opened").filter(is_data)

        lines = self._raw_lines(self.path)
        return lines.mapInArrow(drop_headers, lines.drop("opened").schema)

    def _header_lines(self) -> DataFrame:
        first_file = (
            self._files().filter("length > 0").select("path").orderBy("path").take(1)
        )
        return self._raw_lines([file.path for file in first_file]).filter(
            "opened <> ''"
        )

    def _raw_lines(self, paths: str | list[str]) -> DataFrame:
        """Read all physical lines. `opened` is the path in a file's first split, else empty."""
        return self.spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS file_name",
            "value AS line_text",
            "if(_metadata.file_block_start = 0, _metadata.file_path, '') AS opened",
        )


class LineArchive(Delivery):
    """A Parquet table with one row per line; line 1 of each file is its header."""

    def _data_lines(self) -> DataFrame:
        return self._archive().filter("line_no <> 1")

    def _header_lines(self) -> DataFrame:
        return self._archive().filter("line_no = 1").orderBy("line_id")

    def _archive(self) -> DataFrame:
        return self.spark.read.schema(CSV_LINES).parquet(self.path)


def open_delivery(spark: SparkSession, path: str) -> Delivery:
    """Return a `LineArchive` if the path ends in `.parquet`, otherwise a `CsvFolder`."""
    is_archive = str(path).rstrip("/").endswith(".parquet")
    return LineArchive(spark, path) if is_archive else CsvFolder(spark, path)
