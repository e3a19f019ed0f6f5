"""Iterative graph jobs over similarity edges: components and shortest paths.

Both repeat a join-and-aggregate pass until nothing changes. Edges outnumber
nodes by far: they are saved once, in columns, and each pass reads them where
they lie, in both directions, while the few values per node go to them. What a
pass finds is checkpointed to the reliable checkpoint folder, so neither the plan
nor the recomputation after a lost executor grows with the number of passes.
The driver only reads one number per pass (how many rows changed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwise.operators.joins import broadcast_if_small
from pairwise.sources.workspace import cut_lineage, saved_table

#: A value per node is sent to all edges only up to this many nodes.
NODES_BROADCAST_ROWS = 2_000_000


def undirected(edges: DataFrame, cols: tuple[str, ...] = ()) -> DataFrame:
    """``(src, dst, *cols)`` with each ``(item, item2)`` edge in both directions."""
    forward = edges.select(F.col("item").alias("src"), F.col("item2").alias("dst"), *cols)
    backward = edges.select(F.col("item2").alias("src"), F.col("item").alias("dst"), *cols)
    return forward.unionByName(backward)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(item, component, component_size)`` for every node of ``(item, item2)`` edges.

    The component is the smallest node key (binary order) reachable from the
    node. Each pass lowers every label to the smallest label among the node
    and its neighbours and then jumps each label to its own label, which
    roughly halves long chains per pass.
    """
    links = undirected(saved_table(edges.select("item", "item2"), "edges"))
    labels = cut_lineage(
        links.groupBy(F.col("src").alias("item")).agg(
            F.least(F.col("src"), F.min("dst")).alias("label")
        ).select("item", "label")
    )
    while True:
        from_neighbors = (
            links.join(broadcast_if_small(labels.withColumnRenamed("item", "dst"), NODES_BROADCAST_ROWS), "dst")
            .groupBy(F.col("src").alias("item"))
            .agg(F.min("label").alias("nbr_label"))
        )
        lowered = labels.join(from_neighbors, "item", "left").select(
            "item", F.least("label", F.coalesce("nbr_label", "label")).alias("label")
        )
        parent = lowered.select(F.col("item").alias("label"), F.col("label").alias("grand"))
        jumped = lowered.join(parent, "label", "left").select(
            "item", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "item")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy(F.col("label").alias("component")).agg(
        F.count(F.lit(1)).alias("component_size")
    )
    return labels.withColumnRenamed("label", "component").join(sizes, "component").select(
        "item", "component", "component_size"
    )


def shortest_distances(edges: DataFrame, source: DataFrame) -> DataFrame:
    """``(item, distance)`` from the one-row ``source`` (column ``item``) to every reachable node.

    ``edges`` holds undirected ``(item, item2, weight)`` with weight >= 0.
    Bellman-Ford over the frontier: only nodes whose distance dropped in the
    last pass relax their edges in the next one.
    """
    links = undirected(saved_table(edges.select("item", "item2", "weight"), "edges"), ("weight",))
    dist = cut_lineage(source.select("item", F.lit(0.0).alias("distance")))
    frontier = dist
    while True:
        offers = (
            links.join(broadcast_if_small(frontier.withColumnRenamed("item", "src"), NODES_BROADCAST_ROWS), "src")
            .groupBy(F.col("dst").alias("item"))
            .agg(F.min(F.col("distance") + F.col("weight")).alias("offer"))
        )
        improved = cut_lineage(
            offers.join(dist, "item", "left")
            .where(F.col("distance").isNull() | (F.col("offer") < F.col("distance")))
            .select("item", F.col("offer").alias("distance"))
        )
        if improved.limit(1).count() == 0:
            break
        dist = cut_lineage(
            dist.join(improved.withColumnRenamed("distance", "better"), "item", "full_outer").select(
                "item", F.coalesce("better", "distance").alias("distance")
            )
        )
        frontier = improved
    return dist
