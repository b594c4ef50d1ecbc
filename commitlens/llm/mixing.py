"""Mix documents of several, possibly overlapping, sources to target sizes.

A document may belong to more than one source.  Documents with the same set of
sources form one pattern, and a minimum-cost flow routes words from patterns to
source targets: the first use of a pattern's words is free, each repetition costs
more than the last, so text repeats only where a target cannot be met otherwise.
Spark aggregates the patterns and selects the documents; only one row per pattern
and source reaches the driver.

Selection follows a seeded hash of the document id.  Hash ranges are summed
first, so the cut inside a pattern needs running sums over one narrow range only,
whatever share of all rows the pattern holds.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commitlens.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
_RANGE_BITS = 16
_TOP_UPS = 3


def weighted_targets(
    sizes: Mapping[str | None, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5, limit: float = 2.0
) -> dict[str | None, float]:
    """Split ``share`` times all words over the sources by weight.

    Sources sorted by code point (null last) take the weights in turn.  A target
    stops at ``limit`` times its source's size; what is cut off is shared out
    again by weight until no target is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, free = share * sum(sizes.values()), list(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > limit * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        for s in full:
            targets[s] = limit * sizes[s]
            left -= targets[s]
        free = [s for s in free if s not in targets]
    return targets


def route(
    patterns: Sequence[tuple[frozenset, int]], quotas: Mapping[str | None, int], max_uses: int
) -> list[dict[str | None, int]]:
    """Words that each pattern gives each source, by successive cheapest paths.

    Every pattern offers its words ``max_uses`` times at costs 0, 1, 2, ...
    """
    routed: list[dict[str | None, int]] = [{s: 0 for s in members} for members, _ in patterns]
    used, open_quota = [0] * len(patterns), dict(quotas)
    holders: dict[str | None, list[int]] = {}
    for p, (members, _) in enumerate(patterns):
        for s in members:
            holders.setdefault(s, []).append(p)
    for use in range(1, max_uses + 1):
        # With all cheaper words spent, a path costs the level of its first
        # pattern; rerouting other patterns on the way is free.
        while True:
            came: dict[tuple, tuple | None] = {
                ("p", p): None for p, (_, size) in enumerate(patterns) if used[p] < use * size
            }
            queue, end = deque(came), None
            while queue and end is None:
                kind, node = here = queue.popleft()
                if kind == "p":
                    following = [("s", s) for s in patterns[node][0] if s in open_quota]
                elif open_quota[node] > 0:
                    end = here
                    break
                else:
                    following = [("p", p) for p in holders[node] if routed[p][node] > 0]
                for nxt in following:
                    if nxt not in came:
                        came[nxt] = here
                        queue.append(nxt)
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            first = path[0][1]
            amount = min(use * patterns[first][1] - used[first], open_quota[end[1]])
            for a, b in zip(path, path[1:]):
                if a[0] == "s":
                    amount = min(amount, routed[b[1]][a[1]])
            for a, b in zip(path, path[1:]):
                if a[0] == "p":
                    routed[a[1]][b[1]] += amount
                else:
                    routed[b[1]][a[1]] -= amount
            used[first] += amount
            open_quota[end[1]] -= amount
    return routed


def mix(
    docs: DataFrame, quotas: Mapping[str | None, float] | None = None, max_uses: int = 2, seed: int = 0
) -> DataFrame:
    """doc_id, sources, size, copies and taken for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``sources`` (an array; null or empty
    means the one source null); other columns are ignored.  ``quotas`` gives words
    per source; without it, :func:`weighted_targets` of the sources' sizes.
    ``copies`` (0 to ``max_uses``) is how often the mix holds the document and
    ``taken`` the words this makes.  Null and empty texts have size 0.  Repeated
    rows count as separate documents.  The same input and seed give the same mix.
    """
    spark = docs.sparkSession
    members = F.when(F.size("sources") > 0, F.array_sort(F.array_distinct("sources"))).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    sized = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.to_json(members).alias("pattern"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            place.alias("place"),
            F.shiftright(place, 63 - _RANGE_BITS).alias("range"),
        ),
        "mix-sizes",
    )
    found = sorted((r["pattern"], r["size"]) for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect())
    patterns = [(frozenset(json.loads(p)), size) for p, size in found]
    if quotas is None:
        quotas = weighted_targets(source_sizes(patterns))
    routed = route(patterns, {s: round(q) for s, q in quotas.items()}, max_uses)
    uses = [divmod(sum(r.values()), size) if size else (0, 0) for r, (_, size) in zip(routed, found)]
    plan = spark.createDataFrame(
        [(p, whole, rest) for (p, _), (whole, rest) in zip(found, uses)], "pattern string, whole long, rest long"
    )

    # Whole hash ranges below the cut are in; running sums settle the range it falls in.
    before = F.sum("words").over(Window.partitionBy("pattern").orderBy("range")) - F.col("words")
    cuts = (
        sized.groupBy("pattern", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", before)
        .join(plan, "pattern")
        .where("before <= rest and rest < before + words")
        .select("pattern", F.col("range").alias("cut"), "before")
    )
    planned = sized.join(stored(plan.join(cuts, "pattern", "left"), "mix-cuts"), "pattern")
    running = F.sum("size").over(Window.partitionBy("pattern").orderBy("place", "size", "row"))
    columns = ["row", "doc_id", "pattern", "size", "whole", "rest"]
    picked = stored(
        planned.where("range <=> cut")
        .withColumn("more", F.col("before") + running <= F.col("rest"))
        .select(*columns, "more")
        .unionByName(
            planned.where("not range <=> cut").select(*columns, F.coalesce(F.expr("range < cut"), F.lit(False)).alias("more"))
        ),
        "mix-picks",
    )
    added = _top_up(picked)
    copies = F.col("whole") + (F.col("more") | F.col("row").isin(added)).cast("long")
    return picked.select(
        "doc_id",
        F.from_json("pattern", "array<string>").alias("sources"),
        "size",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def _top_up(picked: DataFrame) -> list[int]:
    """Rows that bring each pattern still closer to its words: at most a few."""
    spark = picked.sparkSession
    chosen = F.sum(F.when(F.col("more"), F.col("size")).otherwise(0))
    gaps = {r["pattern"]: r["gap"] for r in picked.groupBy("pattern").agg((F.max("rest") - chosen).alias("gap")).collect()}
    added: list[int] = []
    for _ in range(_TOP_UPS):
        wanted = [(p, gap) for p, gap in gaps.items() if gap > 0]
        if not wanted:
            break
        best = (
            picked.where(~F.col("more") & (F.col("size") > 0) & ~F.col("row").isin(added))
            .join(spark.createDataFrame(wanted, "pattern string, gap long"), "pattern")
            .where("size < 2 * gap")
            .groupBy("pattern")
            .agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "doc_id", "row", "size")).alias("best"))
            .collect()
        )
        if not best:
            break
        for r in best:
            added.append(r["best"]["row"])
            gaps[r["pattern"]] -= r["best"]["size"]
    return added


def source_sizes(patterns: Sequence[tuple[frozenset, int]]) -> dict[str | None, int]:
    sizes: dict[str | None, int] = {}
    for members, size in patterns:
        for s in members:
            sizes[s] = sizes.get(s, 0) + size
    return sizes
