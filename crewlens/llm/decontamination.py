"""Benchmark contamination detection in training documents using spaced seeds.

A document overlaps a benchmark item if they share an aligned window of words with only a few
substitutions. A seed is a hash of the words at the 1 positions of a mask. The 0 positions are
wildcards, and the masks are chosen so that every overlap has at least one matching seed.

Documents are not shuffled. Their seeds are pre-filtered map-side with a Bloom filter of benchmark
seeds, and only the remaining candidates, with their context words, are joined to the benchmark.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.llm.corpus import (
    wrap_in_struct,
    materialize_lookup,
    text_key,
    normalize_text,
)
from crewlens.llm.words import SLICE_BYTES, window_hashes, word_hashes
from crewlens.llm.workers import Batches, Columns, map_batches, sliced
from crewlens.sources.scratch import materialize

# The Bloom filter uses one 64-bit word per seed, up to this cap. Additional seeds only raise the
# false positive rate.
MAX_FILTER_WORDS = 2**22
PROBE_SHIFTS = (36, 24, 12, 0)


@dataclass(frozen=True)
class SpacedSeeds:
    """Match settings: an overlap is `window` aligned words with up to `substitutions` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self):
        if self.reach + self.window > 62:
            raise ValueError("The window is too wide")
        if not all(mask[0] == mask[-1] == "1" for mask in self.masks):
            raise ValueError("A mask must begin and end with 1")
        shifted_masks = [
            int(mask[::-1], 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if all(
                any(mask >> pos & 1 for pos in mismatches) for mask in shifted_masks
            ):
                raise ValueError(
                    f"The masks miss an overlap whose words {mismatches} differ"
                )

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of its window, in words."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one overlap row per distinct text, benchmark item and alignment.

    The columns are `text_key`, `item_id`, `start_word`, `end_word` (exclusive) and
    `item_start_word`. Matching ignores case, punctuation and whitespace. Items too short to reach
    the match threshold must match in full. Null items and items shorter than every mask never
    match. Items are deduplicated by text, keeping the smallest id.
    """
    items = benchmark.groupBy(normalize_text()).agg(F.min("item_id").alias("item_id"))
    item_seeds = materialize_lookup(
        _extract_seeds(items, "item_id", seeds, edge=1).toDF(
            "item_id", "seed", "item_word", "item_context", "item_words"
        )
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds.table)
    )
    texts = docs.select(text_key(), normalize_text())
    candidates = _extract_seeds(
        texts,
        "text_key",
        seeds,
        0,
        lambda hashes: _probe_bloom_filter(bloom_filter.value, hashes),
    )
    # A salted join counts its keys first, so materialize to avoid hashing the corpus twice.
    candidates = candidates if item_seeds.is_small else materialize(candidates)
    joined = item_seeds.attach(candidates, ["seed"], "inner").withColumn(
        "agreeing", _word_match_mask(seeds)
    )

    verified = F.col("verified")
    context_start = F.col("word") - seeds.reach
    lowest_bit = F.bit_count(verified.bitwiseAND(-verified) - 1)
    return (
        joined.withColumn("verified", _matching_window_mask(F.col("agreeing"), seeds))
        .groupBy(
            "text_key", "item_id", (F.col("word") - F.col("item_word")).alias("shift")
        )
        .agg(
            F.min(F.when(verified > 0, context_start + lowest_bit)).alias("start_word"),
            F.max(
                F.when(verified > 0, context_start + F.length(F.bin(verified)))
            ).alias("end_word"),
        )
        .filter(F.col("start_word").isNotNull())
        .withColumn("item_start_word", F.col("start_word") - F.col("shift"))
        .drop("shift")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Flag the documents that overlap the benchmark.

    Returns `doc_id`, `contaminated`, `n_overlaps`, and the item and span of the longest overlap
    for each input row. Ties are broken by smallest item id, then earliest start.

    Results depend only on each row's full text, so null ids and duplicate rows need no special
    handling. Null or empty text is never flagged. Other columns are ignored. An empty benchmark
    flags nothing, and empty input returns no rows.
    """
    span_cols = ("item_id", "start_word", "end_word")
    longest_first = F.struct(
        (F.col("start_word") - F.col("end_word")).alias("rank"), *span_cols
    )
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, seeds)
        .groupBy("text_key")
        .agg(F.count("*").alias("n_overlaps"), F.min(longest_first).alias("longest"))
    )
    joined = materialize_lookup(overlap_stats).attach(
        docs.select("doc_id", text_key()), ["text_key"]
    )
    return joined.select(
        "doc_id",
        F.col("n_overlaps").isNotNull().alias("contaminated"),
        F.coalesce("n_overlaps", F.lit(0)).alias("n_overlaps"),
        *(f"longest.{name}" for name in span_cols),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    contaminated_keys = (
        find_benchmark_overlaps(docs, benchmark, seeds).select("text_key").distinct()
    )
    clean_docs = materialize_lookup(contaminated_keys).attach(
        wrap_in_struct(docs, text_key()), ["text_key"], "left_anti"
    )
    return clean_docs.select("doc.*")


def _extract_seeds(
    texts: DataFrame,
    key_col: str,
    seeds: SpacedSeeds,
    edge: int,
    select_indices: Callable[[np.ndarray], np.ndarray] = lambda hashes: np.arange(
        len(hashes)
    ),
) -> DataFrame:
    """Return the selected seeds and their context words, padded with `edge` at text boundaries."""

    def extract(batches: Batches) -> Iterator[Columns]:
        context_offsets = np.arange(-seeds.reach, seeds.window)
        for batch in sliced(batches, SLICE_BYTES):
            words, offsets = word_hashes(batch["text"])
            for mask in seeds.masks:
                hashes = window_hashes(words, mask)
                seed_idx = select_indices(hashes)
                text_idx = np.searchsorted(offsets, seed_idx, "right") - 1
                fits_in_text = seed_idx + len(mask) <= offsets[text_idx + 1]
                seed_idx = seed_idx[fits_in_text]
                text_idx = text_idx[fits_in_text]
                context_idx = seed_idx[:, None] + context_offsets
                in_bounds = (context_idx >= offsets[text_idx, None]) & (
                    context_idx < offsets[text_idx + 1, None]
                )
                context = np.where(
                    in_bounds,
                    words.take(context_idx, mode="clip").astype(np.int32),
                    edge,
                )
                yield {
                    key_col: batch[key_col].take(text_idx),
                    "seed": hashes[seed_idx].view(np.int64),
                    "word": seed_idx - offsets[text_idx],
                    "context": pa.FixedSizeListArray.from_arrays(
                        context.ravel(), len(context_offsets)
                    ),
                    "n_words": np.diff(offsets)[text_idx],
                }

    key_type = texts.schema[key_col].dataType.simpleString()
    schema = (
        f"{key_col} {key_type}, seed long, word long, context array<int>, n_words long"
    )
    return map_batches(texts, extract, schema)


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter as a byte array (at most 32 MiB), aggregating 64-bit words in Spark."""
    n_words = min(1 << item_seeds.count().bit_length(), MAX_FILTER_WORDS)
    probes = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(64 * n_words - 1)
        for shift in PROBE_SHIFTS
    ]
    nonzero_words = (
        item_seeds.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    for shift in PROBE_SHIFTS:
        bits = ((hashes >> shift) & (8 * len(bloom_filter) - 1)).view(np.int64)
        hits = np.flatnonzero(
            (bloom_filter[bits >> 3] >> (bits.astype(np.uint8) & 7)) & 1 > 0
        )
        indices, hashes = indices[hits], hashes[hits]
    return indices


def _word_match_mask(seeds: SpacedSeeds) -> Column:
    """Return a bitmask of the context positions where the document and benchmark item match."""
    positions = range(seeds.reach + seeds.window)
    return F.expr(
        " + ".join(
            f"if(context[{i}] = item_context[{i}], {1 << i}L, 0)" for i in positions
        )
    )


def _matching_window_mask(match_mask: Column, seeds: SpacedSeeds) -> Column:
    """Keep only the bits of `match_mask` that fall in a window meeting the match threshold."""
    min_matches = F.least(
        F.lit(seeds.window - seeds.substitutions), F.col("item_words")
    )
    windows = [
        match_mask.bitwiseAND((2**seeds.window - 1) << shift)
        for shift in range(seeds.reach + 1)
    ]
    matching_windows = [
        F.when(F.bit_count(bits) >= min_matches, bits).otherwise(0) for bits in windows
    ]
    return reduce(lambda acc, bits: acc.bitwiseOR(bits), matching_windows)
