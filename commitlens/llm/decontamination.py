"""Find benchmark items quoted in documents.

Each item is compared with document windows of its own length.  A window can only
resemble an item if they share a word shingle, so shared shingles tell where windows
are worth a fingerprint; all others have a similarity of 0.  Windows and items get
64-bit SimHash fingerprints.  Cut into one block more than the allowed number of
differing bits, any two close fingerprints agree on a whole block, and a join on
blocks finds them all.  What it finds is checked by the exact similarity of the
shingle sets, plain or weighted, whichever is higher.  Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commitlens.scratch import stored

SHINGLE = 5
SIMILARITY = 0.8
#: Sets with a similarity of 0.8 differ in about 10 of 64 bits, hardly ever in over 20.
RADIUS = 20
#: Lists of up to this many rows are small enough to send to every executor.
_BROADCAST_ROWS = 1_000_000
_BLANK = " \t\n\x0b\f\r"


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= _BROADCAST_ROWS else df


def _words(text: Column) -> Column:
    return F.split(F.lower(F.trim(text, F.lit(_BLANK))), r"[ \t-\r]+")


def _shingles(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order."""
    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(width)])
    )
    return F.when(F.size(words) >= width, hashed).otherwise(F.array().cast("array<bigint>"))


def _fingerprint(shingles: Column) -> Column:
    """SimHash: each bit follows the majority of the shingles."""

    def bit(i: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda h: F.getbit(h, i) == 1))
        return F.when(2 * ones > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(
            F.lit(0).cast("long")
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda acc, i: acc.bitwiseOR(bit(i)))


def _blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint's radius + 1 blocks, each with its number."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(
        *[
            F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) * 64 + i
            for i, (low, high) in enumerate(zip(cuts, cuts[1:]))
        ]
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS, id_col: str = "doc_id"
) -> DataFrame:
    """doc_id, item_id, start, n_words and similarity of every benchmark item found.

    ``start`` counts the words before the best window.  Shingles have five words, or
    all words of a shorter item.  ``similarity`` is the higher of two: with all shingles
    alike, and with those held by several items weighing less, so neither a changed
    passage of the item's own nor one it shares with others hides a quote.  Case is ignored.  Null and blank texts match nothing, repeated rows count once, and other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    wide = (
        benchmark.where(F.length(F.trim("text", F.lit(_BLANK))) > 0)
        .select("item_id", _words(F.col("text")).alias("words"))
        .distinct()
        .withColumn("n_words", F.size("words"))
        .withColumn("width", F.least("n_words", F.lit(SHINGLE)))
    )
    widths = sorted(r["width"] for r in wide.select("width").distinct().collect())
    if not widths:
        return docs.select(F.col(id_col).alias("doc_id")).where("false").selectExpr(
            "doc_id", "0L item_id", "0 start", "0 n_words", "0D similarity"
        )

    def shingled(rows: DataFrame) -> DataFrame:
        by_width = F.lit(None).cast("array<bigint>")
        for w in widths:
            by_width = F.when(F.col("width") == w, _shingles(F.col("words"), w)).otherwise(by_width)
        return rows.withColumn("shingles", by_width)

    items = stored(shingled(wide), "benchmark")
    places = items.select("item_id", "n_words", "width", F.posexplode("shingles").alias("place", "shingle"))
    held = places.groupBy("shingle").agg(F.countDistinct("item_id").alias("items"))
    places = _small(places)

    found, split = None, texts.select("doc_id", _words(F.col("text")).alias("words"))
    for w in widths:
        own = split.select("doc_id", F.posexplode(_shingles(F.col("words"), w)).alias("at", "shingle"))
        hits = own.join(places, "shingle").where(F.col("width") == w)
        found = hits if found is None else found.unionByName(hits)
    starts = stored(
        found.select("doc_id", "item_id", "n_words", "width", (F.col("at") - F.col("place")).alias("start")).distinct(),
        "leak-windows",
    )

    first = F.greatest(F.col("start"), F.lit(0))
    window = F.slice("words", first + 1, F.col("n_words") + F.least(F.col("start"), F.lit(0)))
    # Only documents with a hit are split again, once for all their windows.
    spans = starts.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "n_words", "width", "start")).alias("spans"))
    hit = texts.join(_small(stored(spans, "leak-spans")), "doc_id").select("doc_id", _words(F.col("text")).alias("words"), "spans")
    opened = hit.select("doc_id", "words", F.explode("spans").alias("span")).select("doc_id", "words", "span.*")
    # Each step is stored before the next uses it many times over: Spark would otherwise
    # put the expressions into one another and compute them anew for every use.
    windows = shingled(stored(opened.withColumn("words", window), "leak-words")).select(
        "doc_id", "item_id", "start", "n_words", F.array_distinct("shingles").alias("window")
    )
    weighted = (
        places.select("item_id", "shingle")
        .distinct()
        .join(held, "shingle")
        .groupBy("item_id")
        .agg(F.collect_list(F.struct("shingle", (1 / F.col("items")).alias("weight"))).alias("item"))
    )
    marked = stored(stored(windows, "leak-shingles").withColumn("mark", _fingerprint(F.col("window"))), "leak-marks")
    known = stored(weighted.withColumn("item_mark", _fingerprint(F.col("item.shingle"))), "benchmark-marks")
    close = (
        marked.withColumn("block", F.explode(_blocks(F.col("mark"), radius)))
        .join(known.withColumn("block", F.explode(_blocks(F.col("item_mark"), radius))), ["item_id", "block"])
        .where(F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= radius)
        .dropDuplicates(["doc_id", "item_id", "start"])
    )

    def total(shingles: Column) -> Column:
        return F.aggregate(shingles, F.lit(0.0), lambda acc, s: acc + s["weight"])

    common = F.filter("item", lambda s: F.array_contains("window", s["shingle"]))
    foreign = F.size(F.array_except("window", F.col("item.shingle")))
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("similarity"), "start")
    return (
        close.withColumn(
            "similarity",
            F.greatest(total(common) / (total(F.col("item")) + foreign), F.size(common) / (F.size("item") + foreign)),
        )
        .where(F.col("similarity") >= similarity)
        .withColumn("rank", F.row_number().over(best))
        .where("rank = 1")
        .select("doc_id", "item_id", first.alias("start"), "n_words", "similarity")
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that quote a benchmark item."""
    leaked = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaked")
    return docs.join(_small(leaked), "doc_id", "left_anti").select(docs.columns)
