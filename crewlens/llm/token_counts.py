"""Exact map-side token counting with a two-tier lookup of pre-token lengths.

The first tier is a compact, broadcast hash table of frequent pre-tokens. Misses fall back to the
second tier, the worker's cached encoder. The table is only an optimization: the counts match the
tokenizer's regardless of which pre-tokens it contains.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.corpus import select_id_and_text, normalize_text
from crewlens.llm.id_cache import compute_keys_and_slots
from crewlens.llm.tokenizer import SLICE_BYTES, Encoder
from crewlens.llm.workers import Batches, Columns, map_batches, sliced, segment_sums

KEY_BYTES = 16
SLOTS_PER_ENTRY = 4
SUMMARIES_PER_MERGE = 8
SUMMARY_SCHEMA = "pretokens array<string>, counts array<long>"


@dataclass(frozen=True)
class LengthTable:
    """Hash table of token counts for short pre-tokens: 17 bytes per slot, one probe per lookup.

    Each slot stores the full pre-token, so hash collisions never cause false hits.
    """

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pretokens: pa.Array, encoder: Encoder) -> "LengthTable":
        """Build a table from pre-tokens under 16 bytes, keeping the first on a slot collision."""
        n_slots = SLOTS_PER_ENTRY * len(pretokens) + 1
        table = cls(np.zeros((n_slots, 2), np.uint64), np.full(n_slots, -1, np.int8))
        keys, slots = compute_keys_and_slots(pretokens, KEY_BYTES, n_slots)
        slots, first_indices = np.unique(slots, return_index=True)
        table.keys[slots] = keys[first_indices]
        table.lengths[slots] = encoder.lookup(pretokens.take(first_indices)).lengths
        return table

    def get(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 on a miss."""
        keys, slots = compute_keys_and_slots(pretokens, KEY_BYTES, len(self.keys))
        is_hit = (self.keys[slots] == keys).all(axis=1)
        return np.where(is_hit, self.lengths[slots], -1).astype(np.int64)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table: LengthTable | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, without adding special tokens.

    If `table` is omitted, it is built from `docs` first. Passing a table built with the same
    tokenizer, from any corpus, reduces the job to a single scan with no shuffle.

    Null text is treated as empty, and long text is not truncated. Null ids and duplicate rows
    are preserved. Other columns are ignored, and empty input returns no rows.
    """
    sc = docs.sparkSession.sparkContext
    table_bc = sc.broadcast(table or build_length_table(docs, tokenizer_path))
    encoder_bc = sc.broadcast(Encoder(tokenizer_path))

    def count_partition_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in sliced(batches, SLICE_BYTES):
            pretokens = encoder_bc.value.pretokens(batch["text"])
            lengths = table_bc.value.get(pretokens.distinct)
            misses = np.flatnonzero(lengths < 0)
            lengths[misses] = encoder_bc.value.lookup(
                pretokens.distinct.take(misses)
            ).lengths
            yield {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]),
                "n_tokens": segment_sums(
                    lengths[pretokens.index], pretokens.text_bounds
                ),
            }

    return map_batches(
        select_id_and_text(docs),
        count_partition_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )


def build_length_table(
    docs: DataFrame, tokenizer_path: str, entries: int = 100_000
) -> LengthTable:
    """Build a table of approximately the `entries` most frequent pre-tokens in `docs`.

    There is no shuffle by pre-token. Each task reduces its partition to one row of at most
    `entries` heavy hitters, and those rows are combined by tree aggregation.
    """
    encoder = Encoder(tokenizer_path)
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def count_pretokens(batch: pa.RecordBatch) -> pa.Table:
        pretokens = encoder_bc.value.pretokens(batch["text"])
        counts = pa.table(
            {"pretoken": pretokens.distinct, "n": np.bincount(pretokens.index)}
        )
        return counts.filter(pc.less(pc.binary_length(pretokens.distinct), KEY_BYTES))

    def summarize_partition(batches: Batches) -> Iterator[Columns]:
        return _merge_heavy_hitters(
            map(count_pretokens, sliced(batches, SLICE_BYTES)), entries
        )

    def merge_summaries(batches: Batches) -> Iterator[Columns]:
        columns = ([column.flatten() for column in batch.columns] for batch in batches)
        return _merge_heavy_hitters(
            (pa.table(pair, ["pretoken", "n"]) for pair in columns), entries
        )

    texts = docs.select(normalize_text())
    summaries = map_batches(texts, summarize_partition, SUMMARY_SCHEMA)
    n_partitions = texts.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = -(-n_partitions // SUMMARIES_PER_MERGE)
        with_partition_id = summaries.withColumn("origin", F.spark_partition_id())
        repartitioned = with_partition_id.repartitionById(n_partitions, "origin").drop(
            "origin"
        )
        summaries = map_batches(repartitioned, merge_summaries, SUMMARY_SCHEMA)
    top_pretokens = (
        summaries.select("pretokens").toArrow()["pretokens"].combine_chunks().flatten()
    )
    return LengthTable.of(top_pretokens, encoder)


def _merge_heavy_hitters(tables: Iterable[pa.Table], entries: int) -> Iterator[Columns]:
    """Merge count tables into at most one summary row, sorted by descending frequency."""
    acc: list[pa.Table] = []
    for table in tables:
        grouped = pa.concat_tables([*acc, table]).group_by(
            "pretoken", use_threads=False
        )
        totals = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        top_indices = np.argsort(-totals["n"].to_numpy())[:entries]
        acc = [totals.select(["pretoken", "n"]).take(top_indices)]
    for summary in acc:
        pretokens, counts = (column.combine_chunks() for column in summary.columns)
        yield {
            "pretokens": pa.ListArray.from_arrays([0, len(summary)], pretokens),
            "counts": pa.ListArray.from_arrays([0, len(summary)], counts),
        }
