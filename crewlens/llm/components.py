"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.corpus import materialize_lookup
from crewlens.operators.joins import Lookup
from crewlens.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Assign each `node` in `a` or `b` a `label` that uniquely identifies its connected component.

    Each step labels a node with its neighbour of lowest random priority, then merges nodes that
    share a label. Path lengths halve in expectation, so the number of steps is logarithmic. Each
    step is materialized, and the neighbours of high-degree nodes are aggregated map-side before
    the shuffle.
    """
    edges = materialize(input_edges.select("a", "b"))
    steps = []
    while not steps or not edges.isEmpty():
        endpoints = F.explode(F.array("a", "b"))
        neighbours = edges.withColumn("node", endpoints).withColumn("label", endpoints)
        priority = F.struct(F.xxhash64("label", F.lit(len(steps))), "label")
        min_priority_label = F.min(priority)["label"].alias("label")
        steps.append(
            step := materialize_lookup(
                neighbours.groupBy("node").agg(min_priority_label)
            )
        )
        merged = relabel(relabel(edges, "a", step), "b", step).filter(
            F.col("a") != F.col("b")
        )
        canonical = merged.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical.distinct())

    labels = steps.pop().table
    for step in reversed(steps):
        labels = materialize(relabel(step.table, "label", Lookup(labels)))
    return labels


def relabel(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    """Replace each value of `column` that matches a `node` in `labels` with its `label`."""
    keyed = df.select(F.struct("*").alias("row"), F.col(column).alias("node"))
    relabelled_row = F.col("row").withField(column, F.coalesce("label", "node"))
    return (
        labels.attach(keyed, ["node"])
        .select(relabelled_row.alias("row"))
        .select("row.*")
    )
