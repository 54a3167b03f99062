"""Pack documents into training sequences while preserving their order.

Documents are concatenated into one token stream, and dynamic programming selects the cut points.
Cuts are free at document boundaries and penalised elsewhere. Each padding token has a cost of one.
"""

import json
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crewlens.llm.corpus import select_id_and_text
from crewlens.llm.tokenizer import SLICE_BYTES, EncodedBatch, Encoder
from crewlens.llm.workers import MIB, Batches, Columns, map_batches, sliced
from crewlens.operators.ordered import OrderedGroups, preceding_sum

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " sequence_tokens long, ids binary"
)
SEQUENCES_PER_RANGE = 2**32
MAX_RANGES = 100_000
BYTES_PER_ROW = 64
MID_SENTENCE_STEP = 16
NO_CUT = np.iinfo(np.int32).max


@dataclass(frozen=True)
class CutPenalties:
    """Penalties for splitting a document, measured in padding tokens."""

    between_sentences: int = 16
    inside_sentence: int = 128


def pack_in_order(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    window: int = 2048,
    penalties: CutPenalties = CutPenalties(),
    range_bytes: int = 4 * MIB,
    horizon: int = 2_000_000,
) -> DataFrame:
    """Pack documents into sequences of at most `window` tokens, with one row per document piece.

    `ids` holds the piece's token ids as little-endian uint32, and `start` is its token offset in
    the document. Sorting by `sequence_id` and `offset` reconstructs all documents in `doc_id`
    order, each followed by `eos_token_id`. Sequence ids are increasing but not consecutive.

    Each task packs one range of document ids with about `range_bytes` of text, or more if needed to
    stay within `MAX_RANGES`. It optimises about `horizon` tokens at a time and carries over the
    incomplete sequence, so memory usage is independent of the range size.

    Null or empty text yields only `eos_token_id`, and long texts span multiple sequences. Null ids
    sort first. Rows that share an id, including duplicate rows, are packed as separate documents.
    Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        buffer = _TokenBuffer(
            window, penalties, TaskContext.get().partitionId() * SEQUENCES_PER_RANGE
        )
        for batch in sliced(batches, SLICE_BYTES):
            buffer.append(
                batch["doc_id"], encoder.value.encode(batch["text"], eos_token_id)
            )
            if len(buffer.ids) >= horizon:
                yield buffer.take_sequences(is_last=False)
        yield buffer.take_sequences(is_last=True)

    return map_batches(
        _range_partition_by_bytes(select_id_and_text(docs), range_bytes),
        pack_partition,
        PIECES_SCHEMA,
    )


def _range_partition_by_bytes(texts: DataFrame, range_bytes: int) -> DataFrame:
    """Sort rows into deterministic range partitions of roughly equal byte size.

    `repartitionByRange` would balance row counts instead, using a sample that varies between runs.
    """
    # The tie-breakers spread a skewed id across ranges and are stable under task retries.
    tie_breakers = F.xxhash64("text").alias("digest"), F.spark_partition_id().alias(
        "origin"
    )
    keyed_texts = texts.withColumn("key", F.struct("doc_id", *tie_breakers))
    key_sizes = keyed_texts.groupBy("key").agg(
        F.sum(F.octet_length("text") + BYTES_PER_ROW).alias("size")
    )
    ordered_sizes = OrderedGroups.of(key_sizes, [], "key")
    (total_bytes,) = ordered_sizes.rows.select(F.zeroifnull(F.sum("size"))).first()
    range_id = F.floor(
        F.col("before") / max(range_bytes, total_bytes // MAX_RANGES + 1)
    )
    ranges = ordered_sizes.with_columns(
        before=preceding_sum(F.col("size"))
    ).rows.groupBy(range_id)
    start_keys = [key.asDict() for _, key in sorted(ranges.agg(F.min("key")).collect())]

    lower_bounds = F.from_json(
        F.lit(json.dumps(start_keys)), ArrayType(keyed_texts.schema["key"].dataType)
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + step) <= F.col("key"), index + step
        ).otherwise(index)

    steps = [2**power for power in range(len(start_keys).bit_length(), -1, -1)]
    partition_id = F.aggregate(F.lit(steps), F.lit(0), binary_search_step)
    partitioned_texts = keyed_texts.withColumn("range", partition_id).repartitionById(
        max(len(start_keys), 1), "range"
    )
    return partitioned_texts.sortWithinPartitions("key").select(*texts.columns)


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int, is_last: bool = True
) -> list[int]:
    """Return the cut positions, starting at 0, that minimise padding plus penalties.

    `positions` must increase from 0 to the end of the stream, at most `window` apart. If `is_last`
    is false, a remainder shorter than `window` may be left unpacked at no cost.

    Let `costs[j]` be the minimum cost up to cut j plus its position. A sequence from i to j gives
    `costs[j] = costs[i] + window + penalties[j]`. The best i is therefore a sliding-window minimum,
    which a monotonic queue provides in amortised constant time.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    queue = deque([0])
    for cut in range(1, len(positions)):
        while positions[queue[0]] < positions[cut] - window:
            queue.popleft()
        predecessors[cut] = queue[0]
        costs[cut] = current_cost = costs[queue[0]] + window + penalties[cut]
        while costs[queue[-1]] >= current_cost:
            queue.pop()
        queue.append(cut)

    remainder_limit = 1 if is_last else window
    end_candidates = (
        cut for cut in queue if positions[-1] - positions[cut] < remainder_limit
    )
    path = [min(end_candidates, key=lambda cut: costs[cut] - positions[cut])]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


class _TokenBuffer:
    """Per-task buffer of tokens awaiting packing. The first document's offset may be negative."""

    def __init__(self, window: int, penalties: CutPenalties, next_sequence: int):
        self.window = window
        self.penalties = penalties
        self.next_sequence = next_sequence
        self.ids = np.empty(0, "<u4")
        self.doc_ids = pa.array([], pa.int64())
        self.doc_bounds = np.zeros(1, np.int64)
        self.sentence_starts = np.empty(0, np.int64)

    def append(self, doc_ids: pa.Array, encoded: EncodedBatch) -> None:
        offset = len(self.ids)
        self.ids = np.append(self.ids, encoded.ids)
        self.doc_ids = pa.concat_arrays([self.doc_ids, doc_ids])
        self.doc_bounds = np.append(self.doc_bounds, encoded.bounds[1:] + offset)
        self.sentence_starts = np.append(
            self.sentence_starts, encoded.sentence_starts + offset
        )

    def take_sequences(self, is_last: bool) -> Columns:
        """Split the buffer, return the pieces before the last cut, and retain the remainder."""
        cuts = np.array(find_optimal_cuts(*self._candidates(), self.window, is_last))
        pieces = self._pieces(cuts)
        n_packed_tokens = cuts[-1]
        n_packed_docs = np.searchsorted(self.doc_bounds, n_packed_tokens, "right") - 1
        self.ids = self.ids[n_packed_tokens:]
        self.doc_ids = self.doc_ids[n_packed_docs:]
        self.doc_bounds = self.doc_bounds[n_packed_docs:] - n_packed_tokens
        self.sentence_starts = (
            self.sentence_starts[self.sentence_starts > n_packed_tokens]
            - n_packed_tokens
        )
        self.next_sequence += len(cuts) - 1
        return pieces

    def _candidates(self) -> tuple[list[int], list[int]]:
        """Return the candidate cut positions and their penalties."""
        penalties = np.full(len(self.ids) + 1, NO_CUT, np.int32)
        penalties[self.sentence_starts] = self.penalties.between_sentences
        penalties[self.doc_bounds.clip(0)] = 0
        sentence_bounds = np.flatnonzero(penalties != NO_CUT)
        # Allow a split only if the sentence exceeds the window, or if moving it to the next
        # sequence could cost more in padding than the split penalty.
        is_splittable = np.diff(sentence_bounds) > min(
            self.penalties.inside_sentence, self.window
        )
        grid = np.arange(0, len(self.ids), gcd(self.window, MID_SENTENCE_STEP))
        mid_sentence_cuts = grid[
            is_splittable[np.searchsorted(sentence_bounds, grid, "right") - 1]
        ]
        penalties[mid_sentence_cuts[penalties[mid_sentence_cuts] == NO_CUT]] = (
            self.penalties.inside_sentence
        )
        positions = np.flatnonzero(penalties != NO_CUT)
        return positions.tolist(), penalties[positions].tolist()

    def _pieces(self, cuts: np.ndarray) -> Columns:
        piece_bounds = np.union1d(cuts, self.doc_bounds.clip(0, cuts[-1]))
        starts = piece_bounds[:-1]
        doc_indices = np.searchsorted(self.doc_bounds, starts, "right") - 1
        sequence_indices = np.searchsorted(cuts, starts, "right") - 1
        buffers = [
            None,
            pa.py_buffer(piece_bounds * self.ids.itemsize),
            pa.py_buffer(self.ids),
        ]
        return {
            "doc_id": self.doc_ids.take(doc_indices),
            "start": starts - self.doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(self.doc_bounds)[doc_indices],
            "sequence_id": self.next_sequence + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "sequence_tokens": np.diff(cuts)[sequence_indices],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
        }


def with_checksums(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add the CRC-32 of each piece's token ids and the `padding` required by its sequence.

    Sequences whose length is a power of two can be batched directly and need no padding.
    """
    sequence_length = F.col("sequence_tokens")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        F.when(F.bit_count(sequence_length) == 1, 0)
        .otherwise(window - sequence_length)
        .alias("padding"),
        "ids",
    )
