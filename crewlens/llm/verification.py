"""Exact verification of candidates in bounded-size tiles, emitting spanning links, not all pairs.

A cell is a bucket of candidate texts. Its probes are compared with every other text in the cell;
non-probes are not compared with each other. A cell that is too large for one task is split into
blocks, and each pair of blocks that includes probes forms a tile. Candidates are therefore never
capped, and the way a cell is split does not affect the connected components.

A passage shared by many texts can cause a skewed cell. Such cells are first pruned, in linear
time, of texts with too much unique content to be similar to any other.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.probminhash import (
    TOLERANCE,
    Shingles,
    SimilarityBounds,
    probability_jaccard,
    shingle,
)
from crewlens.llm.words import SLICE_BYTES
from crewlens.llm.workers import MIB, Batches, Columns, map_batches, sliced
from crewlens.operators.joins import Lookup
from crewlens.session import shuffle_partitions
from crewlens.sources.scratch import materialize

# The target block size is the average bytes per shuffle partition, clamped to these limits.
MIN_BLOCK_BYTES = MIB // 16
MAX_BLOCK_BYTES = 4 * MIB
BYTES_PER_ROW = 256

# With at least this many probes, counting a cell's shingles is cheaper than comparing its texts.
CROWD = 500


def verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return links `a`, `b` that connect the labels of all similar pairs within each cell.

    `a` is always a probe's label. `candidates` has the columns `cell`, `node`, `label`, `is_probe`
    and `n_bytes`, and `texts` has one `text` per `node`. Texts with the same label are already
    connected and are not compared.
    """

    def iter_shingled_rows(batches: Batches) -> Iterator[tuple]:
        for batch in sliced(batches, SLICE_BYTES):
            cells, lows, highs, blocks, labels = (
                batch.drop_columns("text").to_pydict().values()
            )
            tiles = zip(cells, lows, highs, strict=True)
            shingled = shingle(batch["text"], shingle_words)
            yield from zip(tiles, blocks, labels, shingled, strict=True)

    def find_links(batches: Batches) -> Iterator[Columns]:
        links: list[tuple[bytes, bytes]] = []
        for (_, low, high), rows in groupby(iter_shingled_rows(batches), itemgetter(0)):
            _, blocks, labels, shingles = zip(*rows, strict=True)
            links += _find_spanning_links(
                labels, shingles, blocks.count(low), low == high, threshold
            )
            if len(links) >= 10_000:
                yield _links_to_columns(links)
                links = []
        yield _links_to_columns(links)

    tile_keys = ("cell", "low", "high")
    n_partitions = shuffle_partitions(candidates.sparkSession)
    candidates = materialize(candidates)
    cell_sizes = _compute_cell_sizes(candidates)
    total_bytes, max_probes = (
        cell_sizes.select(F.sum("n_bytes"), F.max("probes")).fillna(0).first()
    )
    if max_probes >= CROWD:
        skewed_cells = Lookup(
            cell_sizes.filter(F.col("probes") >= CROWD).select("cell")
        )
        candidates = materialize(
            _prune_unmatchable_texts(
                candidates, skewed_cells, texts, shingle_words, threshold
            )
        )
        cell_sizes = _compute_cell_sizes(candidates)
    tiled = (
        _assign_blocks(
            candidates,
            cell_sizes,
            min(max(total_bytes // n_partitions, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES),
        )
        .join(texts, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*tile_keys, "block", "label", "text")
        .repartition(n_partitions, *tile_keys)
        .sortWithinPartitions(*tile_keys, "block")
    )
    return map_batches(tiled, find_links, "a binary, b binary")


def _compute_cell_sizes(candidates: DataFrame) -> DataFrame:
    row_bytes = F.col("n_bytes") + BYTES_PER_ROW
    cell_sizes = candidates.groupBy("cell").agg(
        F.count_if("is_probe").alias("probes"),
        F.sum(F.when(F.col("is_probe"), row_bytes)).alias("probe_bytes"),
        F.sum(row_bytes).alias("n_bytes"),
    )
    return materialize(cell_sizes.filter("probes > 0"))


def _prune_unmatchable_texts(
    candidates: DataFrame,
    skewed_cells: Lookup,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Drop texts from skewed cells if they cannot reach the threshold with any text in those cells.

    The total weight of a text's shared shingles is an upper bound on its similarity.
    """

    def explode_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in sliced(batches, SLICE_BYTES):
            shingled = shingle(batch["text"], shingle_words)
            row_indices = np.repeat(
                np.arange(len(batch)), [len(text.hashes) for text in shingled]
            )
            yield {
                "node": batch["node"].take(row_indices),
                "shingle": np.concatenate([text.hashes for text in shingled]).view(
                    np.int64
                ),
                "weight": np.concatenate([text.weights for text in shingled]),
            }

    skewed_candidates = materialize(
        skewed_cells.attach(candidates, ["cell"], "left_semi")
    )
    skewed_texts = texts.join(skewed_candidates, "node", "left_semi")
    unmatchable = (
        map_batches(
            skewed_texts, explode_shingles, "node binary, shingle long, weight double"
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            *(F.first(c).alias(c) for c in ("node", "weight")),
        )
        .filter("texts = 1")
        .groupBy("node")
        .agg(F.sum("weight").alias("own_weight"))
        .filter(F.col("own_weight") > 1 - threshold + TOLERANCE)
    )
    other_candidates = skewed_cells.attach(candidates, ["cell"], "left_anti")
    return skewed_candidates.join(unmatchable, "node", "left_anti").unionByName(
        other_candidates
    )


def _assign_blocks(
    candidates: DataFrame, cell_sizes: DataFrame, block_bytes: int
) -> DataFrame:
    """Hash each candidate to a `block`, numbering probe blocks first.

    `partners` is the number of blocks that the block is compared with.
    """
    block_counts = cell_sizes.select(
        "cell",
        F.ceil(F.col("probe_bytes") / block_bytes).alias("probe_blocks"),
        F.ceil((F.col("n_bytes") - F.col("probe_bytes")) / block_bytes).alias(
            "other_blocks"
        ),
    )
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    is_probe = F.col("is_probe")
    block = F.when(is_probe, F.pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(node_hash, other_blocks)
    )
    partners = F.when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks)
    joined = Lookup(block_counts).attach(candidates, ["cell"], "inner")
    return joined.select(
        "cell", "node", "label", block.alias("block"), partners.alias("partners")
    )


def _find_spanning_links(
    labels: tuple[bytes, ...],
    shingles: tuple[Shingles, ...],
    n_probes: int,
    is_same_block: bool,
    threshold: float,
) -> Iterator[tuple[bytes, bytes]]:
    """Yield links between similar texts in a tile, skipping pairs that are already connected.

    The first `n_probes` texts are compared with the rest, or with each other if `is_same_block`.
    """
    start = 0 if is_same_block else n_probes
    if not n_probes or start == len(shingles) or len(shingles) == 1:
        return
    label_ids = {label: i for i, label in enumerate(labels)}
    components = np.array([label_ids[label] for label in labels])
    bounds = SimilarityBounds(list(shingles), start)
    min_similarity = threshold - TOLERANCE
    for probe in range(n_probes):
        is_disconnected = components[start:] != components[probe]
        if not is_disconnected.any():
            continue
        for other in start + np.flatnonzero(
            is_disconnected & (bounds.against_block(probe) >= min_similarity)
        ):
            if components[other] == components[probe]:
                continue
            if probability_jaccard(shingles[probe], shingles[other]) >= min_similarity:
                components[components == components[other]] = components[probe]
                yield labels[probe], labels[other]


def _links_to_columns(links: list[tuple[bytes, bytes]]) -> Columns:
    return {"a": [a for a, _ in links], "b": [b for _, b in links]}
