"""Link embeddings whose cosine is 0.9 or more, with a product-quantised index.

Coarse centroids deal the vectors into lists.  Each vector is stored in its nearest
list as a short code: its residual, cut into subspaces, each replaced by the number
of a codeword.  Every vector also searches the lists almost as near as its own.  There
a table of inner products with the codewords gives approximate cosines; the length of
the coding error bounds how far off they are, so the exact cosines, in double
precision, are computed only where a link is possible.

Centroids and codewords come from a bounded sample; all vectors are indexed and all
search.  Equal vectors count as one until the end.  Large lists are compared in blocks,
and tasks return counts and spanning links, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.operators.components import connected_components
from commitlens.scratch import stored

COSINE = 0.9
#: Vectors that centroids and codewords are fitted on, at most about.
SAMPLE = 20_000
#: A list is searched when its centroid is this close to the nearest one's cosine.
MARGIN = 0.15
_MOST_LISTS = 1024
_PARTS, _WORDS = 8, 64
_BLOCK = 1024


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _centres(rows: np.ndarray, k: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Plain k-means."""
    centres = rows[np.random.default_rng(seed).choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        near = np.argmax(rows @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        counts = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


class Quantiser:
    """Coarse centroids, and codewords for each subspace of the residuals."""

    def __init__(self, sample: np.ndarray, lists: int):
        sample = _unit(sample)
        centres = _centres(sample, lists)
        size = np.linalg.norm(centres, axis=1, keepdims=True)
        self.centres = centres[size[:, 0] > 1e-9] / size[size[:, 0] > 1e-9]
        if not len(self.centres):
            self.centres = sample[:1]
        residual = sample - self.centres[np.argmax(sample @ self.centres.T, axis=1)]
        self.cuts = np.linspace(0, sample.shape[1], min(_PARTS, sample.shape[1]) + 1).astype(int)
        self.codewords = [_centres(residual[:, a:b], _WORDS) for a, b in zip(self.cuts, self.cuts[1:])]

    def encode(self, rows: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of unit vectors, and the length of what each code leaves out."""
        residual = rows - self.centres[home]
        codes = np.zeros((len(rows), len(self.codewords)), dtype=np.uint8)
        for i, (words, a, b) in enumerate(zip(self.codewords, self.cuts, self.cuts[1:])):
            part = residual[:, a:b]
            codes[:, i] = np.argmax(part @ words.T - (words**2).sum(axis=1) / 2, axis=1)
            residual[:, a:b] = part - words[codes[:, i]]
        return codes, np.linalg.norm(residual, axis=1)

    def approximate(self, queries: np.ndarray, place: int, codes: np.ndarray) -> np.ndarray:
        """Inner products of queries with the coded vectors of one list."""
        total = np.repeat((queries @ self.centres[place])[:, None], len(codes), axis=1)
        for i, (words, a, b) in enumerate(zip(self.codewords, self.cuts, self.cuts[1:])):
            total += (queries[:, a:b] @ words.T)[:, codes[:, i]]
        return total


def _placer(index: Quantiser, margin: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _unit(_matrix(batch.column("embedding")))
            near = rows @ index.centres.T
            home = np.argmax(near, axis=1)
            lists = [np.flatnonzero(x >= x[h] - margin).astype(np.int32) for x, h in zip(near, home)]
            codes, errors = index.encode(rows, home)
            yield pa.record_batch(
                [
                    batch.column("class"),
                    batch.column("members"),
                    batch.column("embedding"),
                    pa.array(home.astype(np.int32)),
                    pa.array(lists, pa.list_(pa.int32())),
                    pa.array([c.tobytes() for c in codes], pa.binary()),
                    pa.array(errors),
                ],
                names=["class", "members", "embedding", "home", "lists", "code", "error"],
            )

    return place


def _forest(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The smallest node connected to each of ``n`` nodes."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _searcher(index: Quantiser, cosine: float):
    def search(unit: pa.Table) -> pa.Table:
        """Links between the stored and the searching vectors of one block."""
        unit = unit.combine_chunks()
        place = unit.column("list")[0].as_py()
        rows = _unit(_matrix(unit.column("embedding")))
        ids, members = unit.column("class").to_numpy(), unit.column("members").to_numpy()
        home, stores = unit.column("home").to_numpy(), unit.column("stores").to_numpy(zero_copy_only=False)
        at, ask = np.flatnonzero(stores), np.flatnonzero(~stores)
        codes = np.frombuffer(b"".join(unit.column("code").take(pa.array(at)).to_pylist()), np.uint8).reshape(len(at), -1)
        errors, lists = unit.column("error").to_numpy()[at], unit.column("lists").take(pa.array(at)).to_pylist()
        left, right = [np.zeros(0, int)], [np.zeros(0, int)]
        for low in range(0, len(ask), 256):
            some = ask[low : low + 256]
            # A hair below the limit, for rounding in the approximate sums.
            q, s = np.nonzero(index.approximate(rows[some], place, codes) + errors >= cosine - 1e-9)
            for start in range(0, len(q), 65536):
                a, b = some[q[start : start + 65536]], at[s[start : start + 65536]]
                linked = (np.einsum("ij,ij->i", rows[a], rows[b]) >= cosine) & (ids[a] != ids[b])
                left.append(a[linked])
                right.append(b[linked])
        a, b = np.concatenate(left), np.concatenate(right)
        links = np.bincount(a, weights=members[b], minlength=len(ids))
        # The stored vector counts the link itself if it searches the other's list.
        reach = np.zeros((len(ids), len(index.centres)), dtype=bool)
        for i, own in zip(at, lists):
            reach[i, own] = True
        unseen = ~reach[b, home[a]]
        links += np.bincount(b[unseen], weights=members[a[unseen]], minlength=len(ids))
        touched = np.flatnonzero(links)
        other = ids[_forest(a, b, len(ids))]
        return pa.table(
            {"class": pa.array(ids[touched]), "links": pa.array(links[touched].astype(np.int64)), "other": pa.array(other[touched])}
        )

    return search


def _links(vectors: DataFrame, cosine: float, margin: float) -> DataFrame:
    """class, links and other of the ``vectors`` (class, members, h1, embedding), all of one length."""
    total = vectors.count()
    sample = vectors.select("h1", "embedding")
    if total > SAMPLE:
        sample = sample.where(F.col("h1") < F.lit(-(1 << 63) + int(SAMPLE / total * 2.0**64)))
    rows = np.array([r["embedding"] for r in sample.orderBy("h1").collect()])
    index = Quantiser(rows, min(_MOST_LISTS, max(1, int(math.sqrt(total)))))

    placed = stored(
        vectors.select("class", "members", "embedding").mapInArrow(
            _placer(index, margin),
            "class long, members long, embedding array<double>, home int, lists array<int>, code binary, error double",
        ),
        "vector-codes",
    )
    asks = placed.withColumn("list", F.explode("lists"))
    loads = (
        asks.groupBy("list")
        .agg(F.sum((F.col("list") == F.col("home")).cast("int")).alias("stored"), F.count(F.lit(1)).alias("asking"))
        .select(
            "list",
            F.ceil(F.greatest("stored", F.lit(1)) / _BLOCK).alias("store_blocks"),
            F.ceil(F.col("asking") / (4 * _BLOCK)).alias("ask_blocks"),
        )
    )
    loads = F.broadcast(stored(loads, "vector-lists"))  # one row per list, at most _MOST_LISTS

    def blocks(rows: DataFrame, own: str, other: str, stores: bool) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1))
        return (
            rows.join(loads, "list")
            .withColumn(f"{own}_block", F.pmod(F.xxhash64("class"), f"{own}_blocks"))
            .withColumn(f"{other}_block", spread)
            .withColumn("stores", F.lit(stores))
            .select("list", "store_block", "ask_block", "stores", "class", "members", "embedding", "home", "lists", "code", "error")
        )

    units = blocks(placed.withColumn("list", F.col("home")), "store", "ask", True).unionByName(blocks(asks, "ask", "store", False))
    return stored(
        units.groupBy("list", "store_block", "ask_block").applyInArrow(_searcher(index, cosine), "class long, links long, other long"),
        "vector-links",
    )


def link_vectors(
    vectors: DataFrame, cosine: float = COSINE, margin: float = MARGIN, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks it.  Vectors link only with
    others of their length; each length has an index of its own.  Vectors that are null,
    empty, zero, or hold null or non-finite components link with nothing.  Repeated rows
    link with each other, different vectors under one id are told apart, an empty table
    gives an empty result, and other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    read = vectors.select(F.col(id_col).alias("vec_id"), vector.alias("embedding"), usable.alias("usable")).select(
        "vec_id", "embedding", "usable", F.xxhash64("embedding").alias("h1"), F.hash("embedding").alias("h2")
    )
    classes = read.where("usable").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("members"), F.first("embedding").alias("embedding")
    )
    # Numbered as they are written, so that the numbers stay.
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()).withColumn("n", F.size("embedding")), "vector-classes")
    found = None
    for row in classes.select("n").distinct().orderBy("n").collect():
        own = _links(classes.where(F.col("n") == row["n"]), cosine, margin)
        found = own if found is None else found.unionByName(own)
    if found is None:
        return read.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    labels = connected_components(found.select(F.col("class").alias("src"), F.col("other").alias("dst")))
    counted = stored(
        classes.select("h1", "h2", "class", "first", "members")
        .join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
        .join(labels.withColumnRenamed("node", "class"), "class", "left")
        .select(
            "h1", "h2", "first", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("links"), F.coalesce("component", "class").alias("label")
        ),
        "vector-groups",
    )
    smallest = counted.groupBy("label").agg(F.min("first").alias("component"))
    known = counted.join(smallest, "label").select("h1", "h2", "links", "component", F.lit(True).alias("usable"))
    component = F.coalesce("component", "vec_id")
    return read.join(known, ["h1", "h2", "usable"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
