"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

1. Collapse exact duplicates into one node and assign each node to one bucket per band.
2. Compare each node in a shared bucket with one hub, the most central text across its buckets.
   This resolves a group of close duplicates of any size in linear time.
3. Exhaustively search buckets whose texts are not yet all connected. This is the only quadratic
   step, in the number of texts that resemble a group but are not similar enough to its hub.
4. Compute the duplicate classes as the connected components of the verified edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.components import connected_components, relabel
from crewlens.llm.corpus import (
    wrap_in_struct,
    materialize_lookup,
    text_key,
    normalize_text,
)
from crewlens.llm.probminhash import compute_band_keys, shingle, compute_signatures
from crewlens.llm.verification import verify_candidate_pairs
from crewlens.llm.words import SLICE_BYTES
from crewlens.llm.workers import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    sliced,
)
from crewlens.operators.joins import Lookup
from crewlens.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings for near-duplicate detection.

    Two texts match if the probability Jaccard similarity of their shingles is at least `threshold`.
    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands. With the
    defaults, this false negative rate is 6 in 100,000 at 0.8 and 3 in 10 million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6


def assign_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a duplicate class and return `doc_id`, `class_id` and `kept`.

    `class_id` is the smallest id in the class, or null if all its ids are null. `kept` is true for
    rows with that id.

    Full texts are compared, ignoring case, punctuation and whitespace. A text with no words matches
    only its exact duplicates, and null text is treated as empty. Duplicate input rows each produce
    an output row. Other columns are ignored, and empty input returns no rows.
    """
    sketches = _compute_sketches(docs, config)
    class_lookup = _build_class_lookup(docs, sketches, config)
    classified_docs = class_lookup.attach(sketches.select("doc_id", "node"), ["node"])
    class_id = F.coalesce("class_id", "doc_id")
    is_kept = class_id.eqNullSafe(F.col("doc_id"))
    return classified_docs.select(
        "doc_id", class_id.alias("class_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per class from `assign_duplicate_classes`, preserving all columns.

    Keep the row with the smallest id, breaking ties by content hash.
    """
    class_lookup = _build_class_lookup(docs, _compute_sketches(docs, config), config)
    classified_docs = class_lookup.attach(
        wrap_in_struct(docs, "doc_id", text_key().alias("node")), ["node"]
    )
    is_canonical = F.col("is_first") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    unique_docs = classified_docs.filter(
        F.col("is_first").isNull() | (is_canonical & ~F.col("is_repeated"))
    )
    if class_lookup.table.filter("is_first AND is_repeated").isEmpty():
        return unique_docs.select("doc.*")
    ties_by_node = classified_docs.filter(is_canonical & F.col("is_repeated")).groupBy(
        "node"
    )
    deduplicated_docs = ties_by_node.agg(
        F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc")
    )
    return (
        unique_docs.select("doc").union(deduplicated_docs.select("doc")).select("doc.*")
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize `doc_id`, `node` (the text key), `n_bytes` and LSH `buckets` for each row."""

    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        n_bands = config.bands
        for batch in sliced(batches, SLICE_BYTES):
            shingle_sets = shingle(batch["text"], config.shingle_words)
            has_words = np.array(
                [len(shingles.hashes) > 0 for shingles in shingle_sets]
            )
            band_keys = compute_band_keys(
                compute_signatures(shingle_sets, n_bands * config.rows), n_bands
            )[has_words]
            offsets = lengths_to_offsets(has_words * n_bands)
            yield {
                "doc_id": batch["doc_id"],
                "node": batch["text_key"],
                "n_bytes": pc.binary_length(batch["text"]),
                "buckets": pa.LargeListArray.from_arrays(offsets, band_keys.ravel()),
            }

    keyed_texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key(), normalize_text()
    )
    schema = "doc_id long, node binary, n_bytes long, buckets array<long>"
    return materialize(map_batches(keyed_texts, sketch_batches, schema))


def _build_class_lookup(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> Lookup:
    """Map each `node` in a multi-row class to `class_id`, `is_first` and `is_repeated`.

    `is_first` marks the canonical node, which has the smallest id in the class. `is_repeated` is
    true if several of a node's rows share its smallest id.
    """
    nodes = _deduplicate_texts(sketches)
    members = _find_shared_buckets(nodes)
    labels = _label_components(docs, members, config)

    labelled_nodes = labels.attach(nodes.drop("buckets"), ["node"])
    class_nodes = labelled_nodes.filter(
        F.col("label").isNotNull() | (F.col("n_rows") > 1)
    )
    class_nodes = class_nodes.withColumn("label", F.coalesce("label", "node"))
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    canonical_nodes = materialize_lookup(
        class_nodes.groupBy("label").agg(F.min(sort_key).alias("first"))
    )
    return materialize_lookup(
        canonical_nodes.attach(class_nodes, ["label"], "inner").select(
            "node",
            F.col("first.doc_id").alias("class_id"),
            (F.col("first.node") == F.col("node")).alias("is_first"),
            "is_repeated",
        )
    )


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Materialize one row per `node` with its smallest `doc_id`.

    Map-side aggregation combines duplicates before the shuffles.
    """
    node_attributes = [F.first(name).alias(name) for name in ("n_bytes", "buckets")]
    id_counts = sketches.groupBy("node", "doc_id").count()
    min_id_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "count"))
    node_stats = id_counts.groupBy("node").agg(
        min_id_row["doc_id"].alias("doc_id"),
        (min_id_row["count"] > 1).alias("is_repeated"),
        F.sum("count").alias("n_rows"),
    )
    return materialize(
        node_stats.join(sketches.groupBy("node").agg(*node_attributes), "node")
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Materialize the members of multi-node buckets, each with its bucket's `hub`.

    A text's centrality is the total size of its buckets, which is highest for the original that
    the others were copied from. A bucket's hub is its most central member.
    """
    node_buckets = nodes.select("node", "n_bytes", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize_lookup(
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = materialize(
        shared_buckets.attach(node_buckets, ["bucket"], "inner")
        .groupBy("node", "n_bytes")
        .agg(
            F.sum("count").alias("centrality"),
            F.collect_list("bucket").alias("buckets"),
        )
    ).select("node", "n_bytes", "centrality", F.explode("buckets").alias("bucket"))
    most_central = F.max(F.struct("centrality", "node", "n_bytes")).alias("hub")
    hubs = materialize_lookup(members.groupBy("bucket").agg(most_central))
    return materialize(hubs.attach(members.drop("centrality"), ["bucket"], "inner"))


def _label_components(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> Lookup:
    """Assign a connected component `label` to each `node` in a shared bucket."""
    candidates = materialize_lookup(members.select("node").distinct())
    texts = docs.select(text_key().alias("node"), normalize_text())
    texts = materialize(
        candidates.attach(texts, ["node"], "left_semi").dropDuplicates(["node"])
    )

    def find_edges(cells: DataFrame) -> DataFrame:
        return verify_candidate_pairs(
            cells, texts, config.shingle_words, config.threshold
        )

    hub_labels = materialize_lookup(
        find_edges(_build_hub_cells(members)).toDF("label", "node")
    )
    labelled_members = relabel(
        members.withColumn("label", F.col("node")), "label", hub_labels
    )
    components = Lookup(
        connected_components(find_edges(_build_unresolved_cells(labelled_members)))
    )
    initial_labels = candidates.table.withColumn("label", F.col("node"))
    return materialize_lookup(
        relabel(relabel(initial_labels, "label", hub_labels), "label", components)
    )


def _build_hub_cells(members: DataFrame) -> DataFrame:
    """Group nodes into comparison cells by their most central hub, which is the only probe."""
    best_hubs = members.groupBy("node", "n_bytes").agg(F.max("hub").alias("hub"))
    node_and_hub = F.array(
        F.struct("node", "n_bytes"), F.struct("hub.node", "hub.n_bytes")
    )
    return (
        best_hubs.filter(F.col("node") != F.col("hub.node"))
        .select(F.col("hub.node").alias("cell"), F.inline(node_and_hub))
        .distinct()
        .withColumns(
            {"label": F.col("node"), "is_probe": F.col("node") == F.col("cell")}
        )
    )


def _build_unresolved_cells(members: DataFrame) -> DataFrame:
    """Merge buckets that still have multiple labels into comparison cells keyed by hub label.

    A group's bands usually share a hub, so each text is shuffled once instead of once per band.
    """
    hub_label = F.max(F.when(F.col("node") == F.col("hub.node"), F.col("label")))
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(
            hub_label.alias("cell"),
            (F.min("label") != F.max("label")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    return (
        materialize_lookup(unresolved_buckets)
        .attach(members, ["bucket"], "inner")
        .select("cell", "node", "n_bytes", "label")
        .distinct()
        .withColumn("is_probe", F.col("label") != F.col("cell"))
    )
