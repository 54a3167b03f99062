"""Pack token ids into NumPy matrices with best-fit decreasing, without splitting short documents.

The output directory contains a Parquet `index` with one row per segment, and three files per shard:

- `<shard>.ids.npy`: token ids, one sequence per row, in the smallest unsigned dtype that fits.
- `<shard>.cu_seqlens.npy`: cumulative segment lengths over the flattened matrix, starting at 0,
  as expected by variable-length attention. A row's padding counts as a segment.
- `<shard>.resets.npy`: one bit per token, set where the position id resets to 0.

The index is committed last and lists the valid shards. Shard names include a content hash and
files are published atomically, so task retries and speculative execution are safe.
"""

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from crewlens.llm.corpus import select_id_and_text
from crewlens.llm.tokenizer import SLICE_BYTES, Encoder
from crewlens.llm.workers import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    find_runs,
    sliced,
)
from crewlens.sources.files import Folder

INDEX_SCHEMA = "doc_id long, start long, length long, doc_tokens long, shard string, row long, offset long"
SHARD_FILES = ("ids", "cu_seqlens", "resets")


def write_token_matrices(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    pad_id: int = 0,
    window: int = 2048,
    shard_tokens: int = 8_000_000,
) -> DataFrame:
    """Encode and pack `docs` into a new `output_dir` shared by all executors; return the index.

    There is no shuffle: each task packs its own partition, about `shard_tokens` tokens at a time.
    Each document is encoded as its token ids followed by `end_id`. Only documents longer than
    `window` are split, into full rows and a remainder. `start` is a segment's offset within its
    document.

    Null or empty text encodes to just `end_id`. Each row is a separate document, even if its id
    is null or duplicated. Segments of equal length are placed in input order. Other columns are
    ignored, and empty input produces an empty index and no shards.
    """
    if window < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = docs.sparkSession
    uri = Folder(spark, output_dir).uri
    encoder_bc = spark.sparkContext.broadcast(Encoder(tokenizer_path))

    def write_shards(batches: Batches) -> Iterator[Columns]:
        max_id = max(encoder_bc.value.tokenizer.get_vocab_size() - 1, end_id, pad_id)
        blocks = _blocks(
            batches, encoder_bc.value, end_id, np.min_scalar_type(max_id), shard_tokens
        )
        for block_idx, (doc_ids, ids, doc_tokens) in enumerate(blocks):
            shard, doc_indices, segments = _pack(ids, doc_tokens, window, pad_id)
            name = shard.save(
                uri, f"{TaskContext.get().partitionId():06d}-{block_idx:04d}"
            )
            yield segments | {
                "doc_id": doc_ids.take(doc_indices),
                "shard": [name] * len(doc_indices),
            }

    map_batches(select_id_and_text(docs), write_shards, INDEX_SCHEMA).write.parquet(
        f"{uri}/index"
    )
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{uri}/index")


def read_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the index with each segment's `ids` loaded from the matrices.

    The ids are little-endian unsigned integers of `id_bytes` bytes each.
    """
    uri = Folder(spark, input_dir).uri

    def read_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shard_names = batch["shard"].to_numpy(zero_copy_only=False)
            for start, end in find_runs(shard_names):
                matrix = Shard.load(uri, shard_names[start]).ids
                segments = batch.slice(start, end - start).to_pydict()
                spans = zip(
                    segments["row"], segments["offset"], segments["length"], strict=True
                )
                ids = [
                    matrix[row, offset : offset + length].tobytes()
                    for row, offset, length in spans
                ]
                yield segments | {"id_bytes": [matrix.itemsize] * len(ids), "ids": ids}

    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{uri}/index")
    # The index is much smaller than the matrices, so its input splits would give too few tasks.
    by_shard = index.repartition(max(len(index.inputFiles()), 1), "shard")
    return map_batches(
        by_shard.sortWithinPartitions("shard"),
        read_shards,
        f"{INDEX_SCHEMA}, id_bytes int, ids binary",
    )


@dataclass(frozen=True)
class Shard:
    """A shard's token matrix, cumulative segment lengths and position reset bitmap."""

    ids: np.ndarray
    cu_seqlens: np.ndarray
    resets: np.ndarray

    @classmethod
    def load(cls, base_dir: str, name: str) -> "Shard":
        fs, root = _resolve_file_system(base_dir)
        arrays = []
        for array_name in SHARD_FILES:
            with fs.open_input_stream(
                f"{root}/shards/{name}.{array_name}.npy"
            ) as stream:
                arrays.append(np.load(io.BytesIO(stream.read())))
        return cls(*arrays)

    def save(self, base_dir: str, prefix: str) -> str:
        """Write the files and return the shard's name."""
        digest = hashlib.sha256(self.ids)
        digest.update(self.cu_seqlens)
        name = f"{prefix}-{digest.hexdigest()[:16]}"
        fs, root = _resolve_file_system(base_dir)
        fs.create_dir(f"{root}/shards")
        for array_name in SHARD_FILES:
            temp_path = f"{root}/shards/.{uuid4().hex}.draft"
            with fs.open_output_stream(temp_path) as stream:
                np.save(stream, getattr(self, array_name))
            fs.move(temp_path, f"{root}/shards/{name}.{array_name}.npy")
        return name

    def position_ids(self) -> np.ndarray:
        """Return the position of each token within its segment."""
        columns = np.arange(self.ids.shape[1])
        is_reset = np.unpackbits(self.resets, axis=1, count=len(columns))
        return columns - np.maximum.accumulate(is_reset * columns, axis=1)


class CapacityTree:
    """Segment tree that indexes open rows by remaining capacity for best-fit lookups.

    Leaf c stores c while some row has exactly c free slots, and each internal node stores the
    maximum of its children. The tree is sized by the row width, so lookup cost is independent of
    the number of open rows.
    """

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, row: int, capacity: int) -> None:
        self._rows[capacity].append(row)
        self._refresh(capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit row for `size` and return `(row, capacity)`, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._refresh(capacity)
        return row, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._rows[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each segment a row and offset, longest first. Lengths must be from 1 to `window`."""
    rows, offsets = np.zeros((2, len(lengths)), np.int64)
    tree, n_rows = CapacityTree(window), 0
    order = np.argsort(-lengths, kind="stable")
    for segment, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        row, capacity = tree.take(length) or (n_rows, window)
        n_rows = max(n_rows, row + 1)
        rows[segment], offsets[segment] = row, window - capacity
        tree.add(row, capacity - length)
    return rows, offsets


def _blocks(
    batches: Batches,
    encoder: Encoder,
    end_id: int,
    id_dtype: np.dtype,
    target_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, token ids and document lengths in blocks of about `target_tokens`."""
    slices = sliced(batches, min(SLICE_BYTES, target_tokens))
    while True:
        doc_ids, ids, lengths = [], [], []
        while (
            sum(map(len, ids)) < target_tokens
            and (batch := next(slices, None)) is not None
        ):
            encoded = encoder.encode(batch["text"], end_id)
            doc_ids += batch["doc_id"].to_pylist()
            ids.append(encoded.ids.astype(id_dtype))
            lengths.append(np.diff(encoded.bounds))
        if not doc_ids:
            return
        yield pa.array(doc_ids, pa.int64()), np.concatenate(ids), np.concatenate(
            lengths
        )


def _pack(
    ids: np.ndarray, doc_tokens: np.ndarray, window: int, pad_id: int
) -> tuple[Shard, np.ndarray, dict[str, np.ndarray]]:
    """Pack a block and return the shard, each segment's document index, and the index columns."""
    segment_counts = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), segment_counts)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(segment_counts)[doc_indices]
    ) * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    rows, offsets = best_fit_decreasing(lengths, window)

    flat_ids = np.full((rows.max() + 1) * window, pad_id, ids.dtype)
    targets = rows * window + offsets
    for source, target, length in zip(
        lengths_to_offsets(lengths)[:-1], targets, lengths, strict=True
    ):
        flat_ids[target : target + length] = ids[source : source + length]
    cu_seqlens = np.unique([*targets, *(targets + lengths), len(flat_ids)]).astype(
        np.int32
    )
    is_reset = np.zeros(len(flat_ids), bool)
    is_reset[cu_seqlens[:-1]] = True

    resets = np.packbits(is_reset.reshape(-1, window), axis=1)
    segments = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
    }
    positions = {"row": rows, "offset": offsets}
    return (
        Shard(flat_ids.reshape(-1, window), cu_seqlens, resets),
        doc_indices,
        segments | positions,
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
