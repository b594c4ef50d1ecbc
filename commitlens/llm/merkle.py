"""A Merkle tree over a table: one digest for all rows, and a short proof for each.

Rows are leaves.  The leaves of each source, in order of their ids, form a tree, and
the roots of these trees, in order of source, form another one on top.  Anyone who
knows the top root can check a single row with the digests beside its path.

Every node has a place in its tree, so its siblings' places follow from its own.  Each
level joins the first node of every run with its siblings by place, and those rows
become the next level.  Proofs are then handed down, from the root to the leaves.  Each
level is written once, a third of the size of the one below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commitlens.scratch import stored

#: Consecutive nodes that share a parent.
ARITY = 3
#: Tables of up to this many rows are small enough to send to every executor.
_BROADCAST_ROWS = 1_000_000
_PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values as text, each behind its length in bytes; null is ``-``."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 in the whole order, found without
    bringing a group together: places within ranges, plus the sizes of earlier ranges."""
    placed = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ranges"
    )
    before = F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    at_range = F.shiftright("at", 33)
    ranges = placed.groupBy(at_range.alias("range")).agg(F.count(F.lit(1)).alias("size"))
    starts = F.broadcast(ranges.select("range", F.coalesce(before, F.lit(0)).alias("begin")))  # one row per partition
    rank = F.col("begin") + F.col("at").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("range", at_range).join(starts, "range").withColumn("rank", rank).drop("at", "range", "begin")


def _levels(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """All levels over ``nodes`` (tree, place, size, digest), where ``size`` counts the
    nodes of a tree; parents also have ``children``.  A tree ends where its size is 1."""
    levels, most = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        open_trees = levels[-1].where("size > 1").withColumn("slot", F.col("place") % arity)
        runs = open_trees.where("slot = 0").select("tree", "place", "size", F.col("digest").alias("child0"))
        for slot in range(1, arity):
            siblings = open_trees.where(F.col("slot") == slot)
            shifted = siblings.select("tree", (F.col("place") - slot).alias("place"), F.col("digest").alias(f"child{slot}"))
            runs = runs.join(shifted, ["tree", "place"], "left")
        children = F.array_compact(F.array(*[f"child{slot}" for slot in range(arity)]))
        parents = runs.select(
            "tree",
            F.floor(F.col("place") / arity).alias("place"),
            F.ceil(F.col("size") / arity).alias("size"),
            F.sha2(F.array_join(children, ""), 256).alias("digest"),
            children.alias("children"),
        )
        levels.append(stored(parents, "merkle-level"))
        most = -(-most // arity)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """tree and digest of the last node of every tree."""
    ends = [level.where("size = 1").select("tree", "digest") for level in levels]
    roots = ends[0]
    for end in ends[1:]:
        roots = roots.unionByName(end)
    return roots


def _with_paths(levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The lowest level with ``path``: the siblings before and after each node on the
    way up, and then those of its tree's root in ``above`` (tree, path, roots).  The
    column ``roots`` is handed down as it is."""
    parents = None
    for level in reversed(levels):
        ended = level.where("size = 1").join(above, "tree")
        if parents is not None:
            slot = (F.col("place") % arity).cast("int")
            beside = F.struct(
                F.array_join(F.slice("siblings", F.lit(1), slot), "").alias("before"),
                F.array_join(F.slice("siblings", slot + 2, F.lit(arity)), "").alias("after"),
            )
            over = parents.select("tree", F.col("place").alias("parent"), F.col("children").alias("siblings"), F.col("path").alias("upper"), "roots")
            under = level.where("size > 1").withColumn("parent", F.floor(F.col("place") / arity)).join(over, ["tree", "parent"])
            ended = ended.unionByName(
                under.withColumn("path", F.concat(F.array(beside), "upper")).drop("parent", "siblings", "upper")
            )
        parents = ended if level is levels[0] else stored(ended, "merkle-paths")
    return parents


def proof_digest(path: Column) -> Column:
    """One digest over all siblings of a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def build(leaves: DataFrame, arity: int = ARITY) -> DataFrame:
    """``leaves`` (``id``, ``source``, ``leaf`` and any other columns) with ``subroot``,
    ``root`` and ``path``, the siblings on the way from the leaf to the root.

    Leaves are ordered by id, then digest; ids and sources may be null (null first) and
    repeat, and equal rows are leaves of their own.  A source with one row has that leaf
    as its root.  Without rows the result is empty.
    """
    others = F.struct(F.lit(True), *[c for c in leaves.columns if c not in ("id", "source", "leaf")])
    held = stored(leaves.select("id", "source", "leaf", others.alias("others"), F.monotonically_increasing_id().alias("entry")), "leaves")
    ranked = _ranked(held, ["source", "id", "leaf", "entry"])
    # The first rank names a source's tree, and puts the trees in order of source.
    trees = ranked.groupBy("source").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size"))
    trees = stored(trees.withColumnRenamed("source", "named"), "merkle-trees")
    n_trees = trees.count()
    near = F.broadcast(trees) if n_trees <= _BROADCAST_ROWS else trees
    nodes = ranked.join(near, F.col("source").eqNullSafe(F.col("named"))).withColumn("place", F.col("rank") - F.col("tree"))
    nodes = stored(nodes.withColumnRenamed("leaf", "digest").drop("named", "rank", "entry"), "merkle-leaves")

    levels = _levels(nodes, arity)
    subroots = _ranked(_roots(levels), ["tree"]).select(
        F.lit(0).cast("long").alias("tree"), F.col("rank").alias("place"), F.lit(n_trees).cast("long").alias("size"), "digest",
        F.col("tree").alias("named"),
    )
    top = _levels(stored(subroots, "merkle-subroots"), arity)
    root = F.broadcast(_roots(top).select("tree", F.array().cast(_PATH).alias("path"), F.col("digest").alias("roots")))  # one row
    both = F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root"))
    above = _with_paths(top, root, arity).select(F.col("named").alias("tree"), both.alias("roots"), "path")
    proven = _with_paths(levels, stored(above, "merkle-top"), arity)
    own = [F.col(c) if c in ("id", "source") else F.col("digest" if c == "leaf" else f"others.`{c}`").alias(c) for c in leaves.columns]
    return proven.select(*own, "roots.*", "path")


def verify_copies(
    rows: DataFrame, fields: Sequence[str], changed: str, received: str, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Whether each row, as it was received, belongs to the tree of the rows as sent.

    A leaf is the :func:`row_digest` of ``fields``.  The column ``received`` holds what
    arrived in place of the field ``changed``.  Per row: ``id_col``, leaf, subroot, root,
    proof_sha256 (of the siblings), folded_root (from the received row and the proof)
    and verified.  Nulls are values like others; repeated rows are leaves of their own;
    other columns are ignored; an empty table gives no rows.
    """
    sent = row_digest(*[F.col(f"`{c}`") for c in fields])
    copy = row_digest(*[F.col(f"`{received if c == changed else c}`") for c in fields])
    differs = ~F.col(f"`{changed}`").eqNullSafe(F.col(f"`{received}`"))
    leaves = rows.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), sent.alias("leaf"), F.when(differs, copy).alias("copy")
    )
    folded = build(leaves).withColumn("folded_root", fold(F.coalesce("copy", "leaf"), F.col("path")))
    return folded.select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
