"""Connected components by contraction.

Every node hooks to its smallest neighbour if that is smaller than itself, pointer
jumping flattens the resulting trees, and the edges are rewritten to the roots. A pass
leaves at most half of the nodes that still have edges, so the number of passes grows
with the logarithm of the graph and a chain of any length converges without a limit on
rounds. Only minimums are aggregated, so a node with a huge degree is reduced on the map
side. Once the edges that are left fit in one task by count, that task finishes them with
a union-find. The driver only learns that count. Intermediate tables are checkpointed to
the shared folder of the session.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import ensure_checkpoint_dir

ONE_TASK_EDGES = 500_000


def connected_components(edges: DataFrame, one_task_edges: int = ONE_TASK_EDGES) -> DataFrame:
    """Components of the undirected graph ``edges(a, b)``: rows ``(node, label)``.

    Nodes are strings or integers; ``label`` is the smallest node of the component. Nodes
    without an edge to another node have no row; NULL ends are ignored. Graphs of at most
    ``one_task_edges`` edges, and what contraction leaves of larger ones, are finished in
    one task.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    left = _distinct_edges(edges)
    labels = None
    while left.count() > one_task_edges:
        parents = _flatten(left.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")))
        labels = parents if labels is None else _relabel(labels, parents).checkpoint()
        for end in ("a", "b"):
            moved = parents.select(F.col("node").alias(end), "label")
            left = left.join(moved, end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
        left = _distinct_edges(left)
    parents = left.coalesce(1).mapInArrow(
        _union_find, f"node {left.schema['a'].dataType.simpleString()}, label {left.schema['a'].dataType.simpleString()}"
    )
    labels = (parents if labels is None else _relabel(labels, parents.checkpoint())).checkpoint()
    return labels.unionByName(labels.select(F.col("label").alias("node"), "label").distinct())


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(node, root)`` of every node that is not the smallest of its component."""
    parent: dict = {}
    kind = None

    def root(x):
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    for batch in batches:
        kind = batch.schema.field("a").type
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    if kind is not None:
        nodes = [x for x in parent if root(x) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, kind), pa.array([root(x) for x in nodes], kind)], ["node", "label"]
        )


def _flatten(parents: DataFrame) -> DataFrame:
    """Point every node of a forest ``(node, label)`` at its root, doubling the reach."""
    parents = parents.checkpoint()
    while True:
        up = parents.select(F.col("node").alias("label"), F.col("label").alias("up"))
        jumped = parents.join(up, "label", "left").select(
            "node", F.coalesce("up", "label").alias("label"), F.col("up").isNotNull().alias("moved")
        ).checkpoint()
        parents = jumped.select("node", "label")
        if jumped.where("moved").isEmpty():
            return parents


def _relabel(labels: DataFrame, parents: DataFrame) -> DataFrame:
    """Carry earlier labels on to the roots of a later pass and add that pass's nodes."""
    up = parents.select(F.col("node").alias("label"), F.col("label").alias("up"))
    return labels.join(up, "label", "left").select(
        "node", F.coalesce("up", "label").alias("label")
    ).unionByName(parents)


def bipartite_components(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Components of the graph with left nodes ``nodes(l)`` and ``edges(l, r)``.

    Returns ``(left_labels(l, label), right_labels(r, label))`` where ``label`` is the
    smallest left node of the component. Every left node appears, linked or not.
    """
    # "0" sorts before "1", so the smallest node of a component is a left one.
    found = connected_components(
        edges.select(F.concat(F.lit("0"), F.col("l")).alias("a"), F.concat(F.lit("1"), F.col("r")).alias("b"))
    )
    bare = found.select(
        F.substring("node", 1, 1).alias("side"),
        F.expr("substring(node, 2)").alias("node"),
        F.expr("substring(label, 2)").alias("label"),
    )
    left = nodes.select("l").distinct().join(
        bare.where("side = '0'").select(F.col("node").alias("l"), "label"), "l", "left"
    ).select("l", F.coalesce("label", "l").alias("label"))
    return left, bare.where("side = '1'").select(F.col("node").alias("r"), "label")
