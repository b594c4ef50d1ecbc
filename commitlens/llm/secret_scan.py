"""Find credentials in text: known patterns, and strings of high entropy.

Three patterns give the base findings: values assigned to a password-like name,
access keys, and long hexadecimal strings.  Further candidates are runs of token
characters with both letters and digits.  A window slides over each; Shannon
entropy per character class follows from counts that change by one character in
and one out per step.  Candidates that match the allow-list (placeholders,
alphabets) or overlap a base finding add nothing.  All of it is built-in Spark
expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind, pattern, group that holds the value, least characters of the value
BASE = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
ENTROPY = "entropy"
#: ``=`` pads the end of a string; before one it parts a name from its value.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
ALLOWED = (r"(?i)example|placeholder|changeme|dummy", r"(.)\1{5}", r"(?i)0123456789|abcdefghij")
WINDOW = 20
#: Bits per character that a window must reach: hexadecimal digits, all token characters.
HEX_BITS, TOKEN_BITS = 3.1, 3.8


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """array<struct<start, rank, end, kind>>: code points, end exclusive.

    The text between matches and the matches alternate, so running lengths of
    both give each match's place.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.transform(F.split(text, pattern, -1), lambda s: F.length(s))
    parts = F.arrays_zip(gaps.alias("gap"), F.transform(found, lambda s: F.length(s)).alias("size"), value.alias("value"))
    span = "struct<start:int,rank:int,end:int,kind:string>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        new = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = F.length(part["value"]) >= least
        return F.struct(
            end.alias("at"), F.when(kept, F.concat(acc["spans"], F.array(new))).otherwise(acc["spans"]).alias("spans")
        )

    spans = F.aggregate(parts, empty, step)["spans"]
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(f"array<{span}>"))


def window_entropy(word: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of ``word``.

    With counts c in a window of w characters it is log2(w) - sum(c log2 c) / w;
    a step changes two counts and so two terms of that sum.  Each step sees only the
    window before it, so the work grows with the word's length.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def count(text: Column, char: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, char, F.lit("")))

    def step(acc: Column, char: Column) -> Column:
        old = acc["recent"]
        full = F.length(old) == window
        came = count(old, char)
        total = acc["total"] + F.get(terms, came + 1) - F.get(terms, came)
        first = F.substring(old, 1, 1)
        left = count(old, first) + (first == char).cast("int")
        total = F.when(full, total - F.get(terms, left) + F.get(terms, left - 1)).otherwise(total)
        bits = F.when(F.length(old) >= window - 1, F.lit(math.log2(window)) - total / window).otherwise(F.lit(0.0))
        recent = F.concat(F.when(full, F.substring(old, 2, window)).otherwise(old), char)
        return F.struct(recent.alias("recent"), total.alias("total"), F.greatest(acc["best"], bits).alias("best"))

    start = F.struct(F.lit("").alias("recent"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.split(word, ""), start, step)["best"]


def scan(docs: DataFrame, allowed: Sequence[str] = ALLOWED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``found``: array<struct<start, rank, end, kind>> in order of start.

    ``start`` and ``end`` count code points, ``end`` exclusive; ranks follow the
    order of :data:`BASE`, then entropy.  Null and empty texts have no findings;
    repeated rows are scanned one by one; other columns are ignored.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    base = F.concat(*[_spans(text, kind, i, pattern, group, least) for i, (kind, pattern, group, least) in enumerate(BASE)])
    strings = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    found = strings.select(
        "doc_id", "_text", base.alias("base"), _spans(text, ENTROPY, len(BASE), CANDIDATE, 0, WINDOW).alias("more")
    )

    # Candidates have the least length already, so spans and strings pair up.
    words = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    candidates = F.arrays_zip(F.col("more").alias("span"), words.alias("word"))

    def secret(candidate: Column) -> Column:
        span, word = candidate["span"], candidate["word"]
        suspect = ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        for pattern in allowed:
            suspect = suspect & ~F.regexp_like(word, F.lit(pattern))
        least = F.when(F.regexp_like(word, F.lit("^[0-9a-fA-F-]+$")), HEX_BITS).otherwise(TOKEN_BITS)
        return suspect & (window_entropy(word) >= least)

    secrets = F.transform(F.filter(candidates, secret), lambda candidate: candidate["span"])
    return found.select("doc_id", F.array_sort(F.concat("base", secrets)).alias("found"))
