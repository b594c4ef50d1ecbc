"""The phrases of each language whose words belong together most closely.

A phrase of two to four words scores by how often it occurs against its parts, cut
where that is least.  Phrases grow word by word, best first.  A phrase can't occur more
often than its beginning, so counts of beginnings bound the scores of all that may grow
from them; only beginnings whose bound reaches the score that is still open are grown.
Should too few phrases survive above it, that score is lowered and the next beginnings
are grown, until the last place of every language is settled, ties included.

Each step reads the texts and counts only the phrases that may matter.  Which ones
those are is sent to the tasks as a bit per hash, in arrays of bounded size: where hashes
meet, a few phrases too many are counted, and none too few.  Counts themselves are kept
by the 64-bit hashes of all words of a phrase.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commitlens.llm.wordhash import mix, placed_hashes, text_buffer
from commitlens.scratch import stored

LONGEST, LEAST, TOP = 4, 30, 2000
#: A phrase gives way to a longer one that has this many percent of its occurrences.
COVERED = 80
SCALE = 2_000_000
#: Bits of the arrays of phrases that may matter.
_FEWEST_BITS, _MOST_BITS = 20, 26
_SLICE = 1 << 16
#: Bytes of text that are worked on at once; a longer text is taken whole.
_PIECE = 1 << 22
_JOIN = np.uint64(0xD6E8FEB86659FD93)
_BREAK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
_SEPARATOR = _BREAK | np.isin(np.arange(256), [9, 32])


def _language(name: str) -> np.uint64:
    return np.uint64(zlib.crc32(name.encode()) + 1)


def _marks(language: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase of a language."""
    return mix(reduce(lambda h, w: h * _JOIN + w, words, language))


class _Words:
    """The words of some texts in order, and which of them follow each other directly."""

    def __init__(self, languages: pa.Array, texts: pa.Array):
        self.data, _ = text_buffer(texts)
        self.hashes, first, self.starts, self.ends = placed_hashes(texts, _SEPARATOR)
        names = languages.dictionary_encode()
        self.names = names.dictionary.to_pylist()
        self.language = np.repeat(names.indices.to_numpy(), np.diff(first))
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        low = int(self.starts[0]) if len(row) else 0
        breaks = np.flatnonzero(_BREAK[self.data[low : int(self.ends[-1])]]) + low if len(row) else row
        piece = np.searchsorted(breaks, self.starts)
        self.follows = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])

    def marks(self, size: int) -> np.ndarray:
        """The hash of the phrase of ``size`` words that starts at each word."""
        n = max(0, len(self.hashes) - size + 1)
        seeds = np.array([_language(name) for name in self.names], dtype=np.uint64)
        return _marks(seeds[self.language[:n]] if n else np.zeros(0, np.uint64), [self.hashes[i : i + n] for i in range(size)])

    def phrases(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each word on lie in one piece of text."""
        n = max(0, len(self.hashes) - size + 1)
        return reduce(np.logical_and, [self.follows[i : i + n] for i in range(size - 1)], np.ones(n, dtype=bool))

    def counted(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A start of each different phrase among those at ``at``, and their numbers."""
        at = at[np.argsort(self.marks(size)[at], kind="stable")]
        parts = [self.language[at]] + [self.hashes[at + i] for i in range(size)]
        new = np.append(True, reduce(np.logical_or, [p[1:] != p[:-1] for p in parts])) if len(at) else np.zeros(0, bool)
        begins = np.flatnonzero(new)
        return at[begins], np.diff(np.append(begins, len(at)))

    def keys(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases at ``at`` as the bytes of their words' hashes."""
        data = np.stack([self.hashes[at + i] for i in range(size)], axis=1).astype(">u8") if len(at) else np.zeros(0, ">u8")
        ends = np.arange(len(at) + 1, dtype=np.int32) * (8 * size)
        return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes())])

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The words at ``at``, with A-Z lower-cased."""
        sizes = self.ends[at] - self.starts[at]
        ends = np.append(0, np.cumsum(sizes))
        data = self.data[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.tobytes())])

    def named(self, at: np.ndarray) -> pa.Array:
        return pa.array(self.names, pa.string()).take(pa.array(self.language[at]))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _PIECE, side="right")))
            part = batch.slice(low, high - low)
            yield _Words(part.column("lang"), part.column("text"))
            low = high


def _vocabulary(texts: DataFrame) -> DataFrame:
    """lang, phrase, word and n of every single word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _read(batches):
            at, n = words.counted(np.arange(len(words.hashes)), 1)
            yield pa.record_batch([words.named(at), words.keys(at, 1), words.spelled(at), pa.array(n)], names=["lang", "phrase", "word", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase binary, word string, n long")
    return stored(counted.groupBy("lang", "phrase", "word").agg(F.sum("n").alias("n")), "vocabulary")


class _Bits:
    """A set of hashes, by their leading bits."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.shift = bits, np.uint64(64 - (8 * len(bits)).bit_length() + 1)

    def has(self, marks: np.ndarray) -> np.ndarray:
        at = marks >> self.shift
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _width(rows: int) -> int:
    return min(_MOST_BITS, max(_FEWEST_BITS, int(rows).bit_length()))


def _frequent_pairs(texts: DataFrame, n_words: int, least: int) -> _Bits:
    """Pairs of words that may occur ``least`` times: hashed into counters, which can't
    hold less than any of their pairs."""
    width = _width(2 * n_words)
    shift, kind = np.uint64(64 - width), np.min_scalar_type(least)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << width, dtype=kind)
        for words in _read(batches):
            at = np.sort(words.marks(2)[words.phrases(2)] >> shift)
            begins = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else np.zeros(0, int)
            own = at[begins]
            counters[own] = np.minimum(counters[own].astype(int) + np.diff(np.append(begins, len(at))), least)
        slices = counters.reshape(-1, _SLICE)
        used = np.flatnonzero(slices.any(axis=1))
        packed = [zlib.compress(slices[i].tobytes(), 1) for i in used]
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(packed, pa.binary())], names=["slice", "counters"])

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(_SLICE, dtype=np.int64)
        for packed in group.column("counters"):
            total += np.frombuffer(zlib.decompress(packed.as_py()), dtype=kind)
        bits = np.packbits(total >= least, bitorder="little").tobytes()
        return pa.table({"slice": group.column("slice").slice(0, 1), "bits": pa.array([bits], pa.binary())})

    bits = np.zeros((1 << width) // _SLICE * (_SLICE // 8), dtype=np.uint8).reshape(-1, _SLICE // 8)
    summed = texts.mapInArrow(tally, "slice long, counters binary").groupBy("slice").applyInArrow(add, "slice long, bits binary")
    for row in summed.toLocalIterator():
        bits[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return _Bits(bits.reshape(-1))


def _set(phrases: DataFrame) -> _Bits:
    """The given (lang, phrase), all of one length."""
    width = _width(32 * phrases.count())
    shift = np.uint64(64 - width)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = np.array([_language(name) for name in batch.column("lang").to_pylist()], dtype=np.uint64)
            words = np.frombuffer(b"".join(batch.column("phrase").to_pylist()), dtype=">u8").astype(np.uint64)
            marks = _marks(seeds, list(words.reshape(len(seeds), -1).T)) if len(seeds) else seeds
            yield pa.record_batch([pa.array((marks >> shift).astype(np.int64))], names=["at"])

    octets = phrases.select("lang", "phrase").mapInArrow(mark, "at long").groupBy(F.shiftright("at", 6).alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))).alias("bits")
    )
    found = octets.toArrow()  # at most 2**26 / 64 rows
    bits = np.zeros((1 << width) // 64, dtype="<i8")
    bits[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return _Bits(bits.view(np.uint8))


def _counts(texts: DataFrame, size: int, wanted: Callable[[_Words], np.ndarray], least: int) -> DataFrame:
    """lang, phrase and n of the phrases of ``size`` words that occur ``least`` times,
    among those that ``wanted`` marks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _read(batches):
            at, n = words.counted(np.flatnonzero(words.phrases(size) & wanted(words)), size)
            yield pa.record_batch([words.named(at), words.keys(at, size), pa.array(n)], names=["lang", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(counted.where(F.col("n") >= least), "phrases")


def _ratio(a: str, whole: Column) -> Column:
    return F.call_function("div", F.col(a).cast("decimal(20,0)") * SCALE, whole.cast("decimal(21,0)"))


def _scored(phrases: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """``phrases`` (lang, phrase, n) of ``size`` words with l, r and score at the lowest
    cut, and ``bound``, which no phrase that begins with this one can exceed.

    Cuts whose parts are not in ``counts`` are left out.
    """
    cuts = phrases.withColumn("k", F.explode(F.array(*[F.lit(k) for k in range(1, size)])))
    left, right = F.expr("substring(phrase, 1, 8 * k)"), F.expr("substring(phrase, 8 * k + 1)")
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", left.alias("left"), right.alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"], "left")
    lowest = F.min(F.when(F.col("r").isNotNull(), F.struct(_ratio("a", F.col("l") + F.col("r")).alias("score"), "k", "l", "r")))
    bound = F.min(_ratio("a", F.col("l") + F.col("a")))
    best = cuts.groupBy("lang", "phrase", "a").agg(lowest.alias("cut"), bound.alias("bound"))
    return best.select("lang", "phrase", F.col("a").alias("n"), "cut.l", "cut.r", "cut.score", "bound")


def _open_score(scored: DataFrame, place: int) -> DataFrame:
    """lang and ``open``: the score at a place of the ranking, or 0 where it is shorter."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    ranked = scored.select("lang", "score").withColumn("place", rank).where(F.col("place") <= place)
    last = F.when(F.max("place") == place, F.min("score")).otherwise(0)
    return ranked.groupBy("lang").agg(last.cast("long").alias("open"))


def collocations(
    docs: DataFrame, top: int = TOP, least: int = LEAST, covered: int = COVERED, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """lang, rank (from 1), phrase, a, l, r, n and score of each language's ``top`` phrases.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the
    language; score is 2,000,000 a / (l + r), rounded down, at the cut where that is
    lowest.  Phrases have two to four words, occur ``least`` times or more, and don't
    cross punctuation or line ends.  A phrase is left out if a longer one holds it in
    ``covered`` percent of its occurrences.  Ties go to the larger ``a``, then by text.
    A-Z count as lower case.  Null languages are ``und``; null and empty texts have no
    words; repeated rows count each; other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    vocabulary = _vocabulary(texts)
    totals = stored(vocabulary.groupBy("lang").agg(F.sum("n").alias("total")), "languages")
    n_words = totals.agg(F.sum("total")).first()[0] or 0

    maybe = _frequent_pairs(texts, n_words, least)
    pairs = _counts(texts, 2, lambda w: maybe.has(w.marks(2)), least)
    counts = stored(vocabulary.where(F.col("n") >= least).select("lang", "phrase", "n").unionByName(pairs), "counts")
    scored_pairs = stored(_scored(pairs, counts, 2), "scored")
    frequent = _set(pairs)

    def grown(size: int, below: DataFrame, limits: DataFrame) -> DataFrame:
        """Phrases one word longer than ``below`` that may reach the open score, or that
        may hold one that does."""
        near = below.join(F.broadcast(limits), "lang")  # one row per language
        begins = _set(near.where(F.col("bound") >= F.col("open")))
        ends = _set(near.where(F.col("score") >= F.col("open")))

        def wanted(words: _Words) -> np.ndarray:
            shorter, both = words.marks(size - 1), frequent.has(words.marks(2))
            n = max(0, len(shorter) - 1)
            known = reduce(np.logical_and, [both[i : i + n] for i in range(size - 1)])
            return known & (begins.has(shorter[:n]) | ends.has(shorter[1:]))

        return _counts(texts, size, wanted, least)

    settled, place = None, 2 * top
    limits = stored(_open_score(scored_pairs, place), "limits")
    while not limits.isEmpty():
        known, levels, level = counts, [scored_pairs], scored_pairs
        for size in range(3, LONGEST + 1):
            phrases = grown(size, level, limits)
            rest = phrases.select("lang", F.expr("substring(phrase, 9)").alias("phrase")).distinct()
            missing = stored(rest.join(known, ["lang", "phrase"], "left_anti"), "missing")
            if not missing.isEmpty():
                ends = _set(missing)
                more = _counts(texts, size - 1, lambda w, ends=ends, size=size: ends.has(w.marks(size - 1)), least)
                known = known.unionByName(more.join(known, ["lang", "phrase"], "left_anti"))
            known = stored(known.unionByName(phrases), "counts")
            level = stored(_scored(phrases, known, size), "scored")
            levels.append(level)
        candidates = reduce(DataFrame.unionByName, levels).join(F.broadcast(limits), "lang").where(F.col("score") >= F.col("open"))
        # Whatever covers a phrase also holds one that is a single word longer.
        longer = known.where(F.length("phrase") > 16)
        shorter = F.explode(F.array(F.expr("substring(phrase, 1, length(phrase) - 8)"), F.expr("substring(phrase, 9)")))
        over = longer.select("lang", shorter.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
        left = candidates.join(over, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("n").cast("decimal(20,0)") * covered)
        )
        left = stored(left, "survivors")
        enough = left.groupBy("lang").count().where(F.col("count") >= top).select("lang")
        ended = stored(limits.where("open = 0").select("lang").unionByName(enough).distinct(), "settled")
        done = left.join(F.broadcast(ended), "lang")
        settled = done if settled is None else settled.unionByName(done)
        place *= 8
        lower = _open_score(reduce(DataFrame.unionByName, levels), place)
        limits = stored(limits.select("lang").join(ended, "lang", "left_anti").join(lower, "lang"), "limits")
    if settled is None:
        return docs.sparkSession.createDataFrame([], "lang string, rank int, phrase string, a long, l long, r long, n long, score long")

    # Ties in score and count are kept until their texts decide.
    tied = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n")))
    best = stored(settled.withColumn("place", tied).where(F.col("place") <= top), "best")
    place_of = F.posexplode(F.expr("transform(sequence(0, length(phrase) div 8 - 1), i -> substring(phrase, 8 * i + 1, 8))"))
    words = best.select("lang", F.col("phrase").alias("whole"), place_of.alias("at", "phrase")).join(vocabulary, ["lang", "phrase"])
    spelled = words.groupBy("lang", F.col("whole").alias("phrase")).agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = best.join(spelled, ["lang", "phrase"]).withColumn("text", F.array_join("words.word", " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "text"))
    return named.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(totals), "lang").select(
        "lang", "rank", F.col("text").alias("phrase"), F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"
    )
