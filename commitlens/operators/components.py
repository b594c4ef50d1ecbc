"""Connected components of an edge list.

Alternating large-star / small-star rounds (Kiveris et al., "Connected Components
in MapReduce and Beyond", SoCC 2014): each round links every node's neighbours to
the smallest of them, and O(log n) rounds leave one star per component.  No
component is ever gathered in one task; only an edge list that is small as a whole
is finished there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.scratch import stored

#: A node is a hub when it holds more than this share of all neighbour rows, so
#: there are at most 1 / HUB_SHARE hubs.
HUB_SHARE = 0.001
_HUB_ROWS = 50_000
#: Edge lists of up to this many rows are finished in one task.
ONE_TASK_EDGES = 200_000


def _with_smallest(near: DataFrame, rows: int) -> DataFrame:
    """``near`` (a, b) with ``m``, the smallest b of each a.

    The few hubs, whose rows would all meet in one task, are joined through a
    broadcast of at most 1 / HUB_SHARE rows; the others are shuffled by node.
    """
    smallest = near.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    if rows <= _HUB_ROWS:
        return near.join(smallest.select("a", "m"), "a")
    is_hub = F.col("n") > max(_HUB_ROWS, int(rows * HUB_SHARE))
    hubs = F.broadcast(smallest.where(is_hub).select("a", "m"))
    few = near.join(F.broadcast(smallest.where(is_hub).select("a")), "a", "left_anti")
    return few.join(smallest.where(~is_hub).select("a", "m"), "a").unionByName(near.join(hubs, "a"))


def _large_star(edges: DataFrame, rows: int) -> DataFrame:
    near = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    )
    linked = _with_smallest(near, 2 * rows).where(F.col("b") > F.col("a"))
    return linked.select(F.col("b").alias("src"), F.least("a", "m").alias("dst")).distinct()


def _small_star(edges: DataFrame, rows: int) -> DataFrame:
    linked = _with_smallest(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")), rows)
    return (
        linked.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
    return row[0], row[1]


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all edges at once, by union-find."""
    parent: dict = {}

    def root(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kind = None
    for batch in batches:
        kind = batch.column(0).type
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(parent.setdefault(a, a)), root(parent.setdefault(b, b))
            if a != b:
                parent[max(a, b)] = min(a, b)
    if parent:
        nodes = list(parent)
        yield pa.record_batch([pa.array(nodes, kind), pa.array([root(x) for x in nodes], kind)], names=["node", "component"])


def connected_components(edges: DataFrame, one_task_edges: int = ONE_TASK_EDGES) -> DataFrame:
    """node and component, the smallest node of its component.

    ``edges`` has ``src`` and ``dst`` of one sortable type; other columns, null
    ends and loops are ignored, and nodes without edges are not returned.
    """
    current = stored(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(),
        "edges",
    )
    before, state = None, _state(current)
    while state != before and state[0]:
        if state[0] <= one_task_edges:
            kind = current.schema["src"].dataType.simpleString()
            return stored(current.repartition(1).mapInArrow(_finish, f"node {kind}, component {kind}"), "components")
        current = stored(_small_star(_large_star(current, state[0]), state[0]), "edges")
        before, state = state, _state(current)
    labels = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return labels.unionByName(current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
