"""Nearest neighbours by cosine, through a hierarchical k-means tree.

The tree's top is fitted on a bounded sample.  Every leaf that turns out too large is
split further on a sample of its own, in a task of its own.  All vectors are then
filed under their leaf.  A query walks the tree best bin first: it goes down to the
nearest leaf and keeps the branches it passed in a priority queue, nearest first, to
take up later.  How many leaves a query visits is calibrated: for some queries the
true neighbours are found by comparing them with all vectors, and visits are widened
until the walk would have met enough of them.

Queries and vectors then meet leaf by leaf, large leaves in blocks.  Equal vectors
count as one until the end, so a vector that fills the table is compared once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType
from pyspark.sql.window import Window

from commitlens.scratch import stored

NEAREST = 5
#: Share of the calibrating queries' true neighbours that the visited leaves must hold.
RECALL = 0.95
#: Queries that visits are calibrated on, at most about.
CALIBRATED = 400
#: Vectors that one fit of centres uses, at most about, and the bytes they may take.
SAMPLE, SAMPLE_BYTES = 20_000, 64 << 20
#: Leaves are split above this many vectors, while the tree has fewer leaves than this.
LEAF, MOST_LEAVES = 512, 65_536
_BRANCHES = 16
_STORE_BLOCK, _ASK_BLOCK = 4096, 1024


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column, scaled by powers of two so that squares stay in range."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _split(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of plain k-means."""
    centres = rows[np.random.default_rng(0).choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        near = _nearest(rows, centres)
        counts = np.bincount(near, minlength=len(centres))[:, None]
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the rows' own squares."""
    return (centres**2).sum(axis=1) - 2 * (rows @ centres.T)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(_distances(rows, centres), axis=1)


class Tree:
    """Centres with their parents; node 0 is the root, and nodes without children are leaves."""

    def __init__(self, centres: np.ndarray, parents: np.ndarray):
        self.centres, self.parents = centres, parents
        order = np.argsort(parents, kind="stable")
        cuts = np.searchsorted(parents[order], np.arange(len(parents) + 1))
        self.children = [order[a:b] for a, b in zip(cuts, cuts[1:])]

    @classmethod
    def fitted(cls, rows: np.ndarray, leaf: int) -> Tree:
        """Split unit vectors until no leaf holds more than ``leaf`` of them."""
        centres, parents, todo = [rows.mean(axis=0)], [-1], [(0, rows)]
        while todo:
            node, own = todo.pop()
            if len(own) <= leaf:
                continue
            parts = _split(own, _BRANCHES)
            near = _nearest(own, parts)
            used = np.unique(near)
            if len(used) < 2:
                continue
            for part in used:
                centres.append(parts[part])
                parents.append(node)
                todo.append((len(parents) - 1, own[near == part]))
        return cls(np.array(centres), np.array(parents))

    def grafted(self, leaf: int, other: Tree) -> Tree:
        """The tree with ``other`` in place of one of its leaves."""
        moved = np.where(other.parents[1:] == 0, leaf, other.parents[1:] + len(self.parents) - 1)
        return Tree(np.concatenate([self.centres, other.centres[1:]]), np.concatenate([self.parents, moved]))

    def leaves(self) -> int:
        return sum(not len(c) for c in self.children)

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row, going to the nearest child from the root on."""
        found, todo = np.zeros(len(rows), dtype=np.int64), [(0, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            below = self.children[node]
            if not len(below):
                found[own] = node
                continue
            near = _nearest(rows[own], self.centres[below])
            todo += [(below[part], own[near == part]) for part in np.unique(near)]
        return found

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            while len(self.children[node]):
                below = self.children[node]
                distances = _distances(query[None], self.centres[below])[0]
                best = int(np.argmin(distances))
                for i, (distance, child) in enumerate(zip(distances.tolist(), below.tolist())):
                    if i != best:
                        heapq.heappush(queue, (distance, child))
                node = int(below[best])
            yield node


def _part(rows: DataFrame, total: int, most: int) -> DataFrame:
    """About ``most`` of ``total`` rows, by their hashes."""
    return rows.where(F.col("h1") <= F.lit(min(-(1 << 63) + int(most / total * 2.0**64), (1 << 63) - 1))) if total > most else rows


def _filed(vectors: DataFrame, tree: Tree) -> DataFrame:
    """``vectors`` with their leaf."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = pa.array(tree.file(_unit(_matrix(batch.column("embedding")))))
                yield pa.record_batch([*batch.columns, leaf], names=[*batch.schema.names, "leaf"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return stored(
        vectors.select("key", "first", "asked", "h1", "embedding").mapInArrow(
            file, f"key long, first long, asked boolean, h1 long, embedding {kind}, leaf long"
        ),
        "leaves",
    )


def _index(vectors: DataFrame, total: int, dims: int, leaf: int, sample: int) -> tuple[Tree, DataFrame, dict[int, int]]:
    """The tree, all vectors with their leaf, and the number of vectors in each leaf."""
    sample = max(1, min(sample, SAMPLE_BYTES // (8 * dims)))
    rows = _part(vectors, total, sample).orderBy("key").select("embedding").toArrow().column(0)
    if not len(rows):
        rows = vectors.orderBy("key").select("embedding").limit(1).toArrow().column(0)
    # A fit needs a few vectors per leaf to be worth more than chance.
    tree = Tree.fitted(_unit(_matrix(rows)), max(8, leaf * len(rows) // total))
    kept = None
    while True:
        filed = _filed(vectors, tree)
        sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # at most MOST_LEAVES, or nearly
        large = {n: size for n, size in sizes.items() if size > 2 * leaf}
        if not large or tree.leaves() >= MOST_LEAVES or len(tree.parents) == kept:
            return tree, filed, sizes
        kept = len(tree.parents)

        def fit(group: pa.Table) -> pa.Table:
            node = group.column("leaf")[0].as_py()
            own = _unit(_matrix(group.sort_by("h1").column("embedding")))
            below = Tree.fitted(own, max(8, leaf * len(own) // large[node]))
            return pa.table(
                {"leaf": pa.array([node] * len(below.parents)), "place": pa.array(range(len(below.parents))),
                 "parent": pa.array(below.parents), "centre": pa.array(list(below.centres), pa.list_(pa.float64()))}
            )

        shares = F.create_map(*[F.lit(x) for n, size in large.items() for x in (n, min(1.0, sample / size))])
        chosen = filed.where(F.pmod(F.xxhash64("h1"), F.lit(1 << 20)) < shares[F.col("leaf")] * (1 << 20)).select("leaf", "h1", "embedding")
        fitted = chosen.groupBy("leaf").applyInArrow(fit, "leaf long, place long, parent long, centre array<double>")
        below = fitted.toArrow().sort_by([("leaf", "ascending"), ("place", "ascending")])
        nodes = below.column("leaf").to_numpy()
        for node in np.unique(nodes):
            own = below.filter(pa.array(nodes == node))
            centres = own.column("centre").combine_chunks().flatten().to_numpy().reshape(len(own), -1)
            tree = tree.grafted(int(node), Tree(centres, own.column("parent").to_numpy()))


def _best(scores: np.ndarray, queries: np.ndarray, rows: np.ndarray, firsts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of each query's k largest cosines, ties to the smaller first id.

    ``scores`` are inner products of the unit vectors; the few that may be among the
    largest are computed again from the vectors themselves."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    q, r = np.nonzero(scores >= least[:, None] - 1e-12)
    exact = np.zeros(len(q))
    for at in range(0, len(q), 65536):
        a, b = queries[q[at : at + 65536]], rows[r[at : at + 65536]]
        exact[at : at + 65536] = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    order = np.lexsort((firsts[r], -exact, q))
    q, r, exact = q[order], r[order], exact[order]
    top = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[top], r[top], exact[top]


def _visits(tree: Tree, filed: DataFrame, total: int, k: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours are met."""
    asked = filed.where("asked")
    some = _part(asked, max(1, asked.count()), CALIBRATED).orderBy("key").select("embedding").toArrow().column(0)
    if not len(some) or total <= k:
        return 1
    queries = _matrix(some)
    units = _unit(queries)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _STORE_BLOCK):
                part = batch.slice(at, _STORE_BLOCK)
                rows, leaves, firsts = _matrix(part.column("embedding")), part.column("leaf").to_numpy(), part.column("first").to_numpy()
                q, r, score = _best(units @ _unit(rows).T, queries, rows, firsts, k)
                yield pa.record_batch([pa.array(q), pa.array(leaves[r]), pa.array(score)], names=["query", "leaf", "score"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for q, leaves in zip(batch.column("query").to_pylist(), batch.column("leaves").to_pylist()):
                left = set(leaves)
                for place, node in enumerate(tree.walk(units[q]), 1):
                    if node in left:
                        found += [place] * leaves.count(node)
                        left.remove(node)
                        if not left:
                            break
            yield pa.record_batch([pa.array(found, pa.int64())], names=["place"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    truth = filed.select("embedding", "leaf", "first").mapInArrow(compare, "query long, leaf long, score double")
    truth = truth.withColumn("rank", rank).where(F.col("rank") <= k).groupBy("query").agg(F.collect_list("leaf").alias("leaves"))
    met = np.sort([r["place"] for r in truth.mapInArrow(places, "place long").collect()])
    return int(met[min(len(met) - 1, int(np.ceil(recall * len(met))) - 1)])


def _search(vectors: DataFrame, total: int, dims: int, k: int, recall: float, leaf: int, sample: int) -> DataFrame:
    """query, key and score of the ``k`` nearest vectors of each asked one, itself included."""
    tree, filed, sizes = _index(vectors, total, dims, leaf, sample)
    visits = _visits(tree, filed, total, k, recall)
    kind = vectors.schema["embedding"].dataType.simpleString()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for query in _unit(_matrix(batch.column("embedding"))) if batch.num_rows else []:
                own, held = [], 0
                for node in tree.walk(query):
                    if len(own) >= visits and held >= k:
                        break
                    own.append(node)
                    held += sizes.get(node, 0)
                chosen.append(own)
            yield pa.record_batch([*batch.columns, pa.array(chosen, pa.list_(pa.int64()))], names=["key", "embedding", "leaves"])

    asks = stored(
        filed.where("asked").select("key", "embedding").mapInArrow(choose, f"key long, embedding {kind}, leaves array<long>"), "queries"
    )
    asks = asks.select("key", "embedding", F.explode("leaves").alias("leaf"))
    loads = filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / _STORE_BLOCK).alias("store_blocks")).join(
        asks.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / _ASK_BLOCK).alias("ask_blocks")), "leaf"
    )
    loads = F.broadcast(stored(loads, "leaf-blocks"))  # one row per leaf

    def dealt(rows: DataFrame, own: str, other: str, first: Column) -> DataFrame:
        return (
            rows.join(loads, "leaf")
            .withColumn(f"{own}_block", F.pmod(F.xxhash64("key"), f"{own}_blocks"))
            .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)))
            .select("leaf", "store_block", "ask_block", "key", first.alias("first"), F.lit(own == "store").alias("stores"), "embedding")
        )

    def meet(unit: pa.Table) -> pa.Table:
        stores = unit.column("stores").to_numpy(zero_copy_only=False)
        vectors, keys, firsts = _matrix(unit.column("embedding")), unit.column("key").to_numpy(), unit.column("first").to_numpy()
        at, ask = np.flatnonzero(stores), np.flatnonzero(~stores)
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        units = _unit(vectors[at]).T if len(at) else None
        for low in range(0, len(ask) if len(at) else 0, 256):
            some = ask[low : low + 256]
            q, r, score = _best(_unit(vectors[some]) @ units, vectors[some], vectors[at], firsts[at], k)
            found.append((some[q], at[r], score))
        q, r, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query": pa.array(keys[q], pa.int64()), "key": pa.array(keys[r], pa.int64()),
                         "first": pa.array(firsts[r], pa.int64()), "score": pa.array(score)})

    units = dealt(filed, "store", "ask", F.col("first")).unionByName(dealt(asks, "ask", "store", F.lit(0).cast("long")))
    found = units.groupBy("leaf", "store_block", "ask_block").applyInArrow(meet, "query long, key long, first long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first", "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "key", "score")


def nearest(
    vectors: DataFrame,
    asked: Column,
    k: int = NEAREST,
    recall: float = RECALL,
    leaf: int = LEAF,
    sample: int = SAMPLE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest rows of each asked one.

    ``asked`` says which rows are queries; each is compared with every row but those of
    its own id, or with all of them where they are fewer than ``k``.  ``score`` is the
    cosine in double precision; ties go to the smaller id.  Vectors that are null, empty,
    zero or hold null or non-finite components take no part, nor do null ids.  Only
    vectors of equal length are compared.  Repeated rows count once; an id with several
    vectors is asked for each of them.  Other columns are ignored.
    """
    float32 = isinstance(getattr(vectors.schema[vector_col].dataType, "elementType", None), FloatType)
    vector = F.col(vector_col) if float32 else F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    read = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("vec_id"), F.coalesce(asked, F.lit(False)).alias("asked"),
        F.xxhash64(vector).alias("h1"), F.hash(vector).alias("h2"), vector.alias("embedding"),
    )
    classes = read.groupBy("h1", "h2").agg(
        F.min("vec_id").alias("first"), F.max("asked").alias("asked"), F.first("embedding").alias("embedding")
    )
    classes = stored(classes.withColumn("key", F.monotonically_increasing_id()), "vectors")
    found = None
    for size in classes.groupBy(F.size("embedding").alias("dims")).count().orderBy("dims").collect():
        same = classes.where(F.size("embedding") == size["dims"])
        part = _search(same, size["count"], size["dims"], k + 1, recall, leaf, sample)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    # The k + 1 smallest ids stand for all rows of a vector: a query drops at most its own.
    few = Window.partitionBy("h1", "h2").orderBy("vec_id")
    members = read.select("h1", "h2", "vec_id").distinct().withColumn("n", F.row_number().over(few)).where(F.col("n") <= k + 1)
    members = members.join(classes.select("h1", "h2", "key"), ["h1", "h2"]).select("key", "vec_id")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    rows = stored(found, "nearest").join(members, "key").withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    lists = rows.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near"))
    lists = lists.join(classes.select("h1", "h2", F.col("key").alias("query")), "query").select("h1", "h2", "near")
    queries = read.where("asked").select("h1", "h2", F.col("vec_id").alias("query_id")).distinct().join(lists, ["h1", "h2"])
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return queries.select("query_id", F.posexplode(others).alias("place", "one")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", "one.score"
    )
