"""Score texts for toxicity with a sparse linear model.

Features are hashed word n-grams and skip-grams of the whole text: single words and
their first letters (which inflected forms share), pairs, and pairs with one word
between.  FTRL-proximal logistic regression learns
one weight per hash slot, with a learning rate of its own per coordinate; its L1
term leaves few weights other than zero, so the model is small enough to send to
every task.  Training runs in one task on a bounded sample of labelled texts;
scoring runs over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens.llm.wordhash import mix, stemmed_hashes
from commitlens.scratch import stored

BITS = 20
#: Bytes of a word that count as its stem.
STEM = 4
#: At most about this many labelled texts train the model.
SAMPLE = 12_000
EPOCHS = 4
#: Texts whose words are held in memory together.
_AT_ONCE = 500
_SKIP = np.uint64(0xA0761D6478BD642F)


def features(words: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """Distinct slots of a text's words, their stems, word pairs and skip-grams."""
    parts = [words, stems ^ _SKIP, words[:-1] * _SKIP + words[1:], (words[:-2] + np.uint64(1)) * _SKIP + words[2:]]
    slots = np.sort(mix(np.concatenate(parts), 31) >> np.uint64(64 - BITS)).astype(np.int64)
    return slots[np.append(True, slots[1:] != slots[:-1])] if len(slots) else slots


@dataclass
class Ftrl:
    """FTRL-proximal logistic regression over sets of slots."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> tuple[np.ndarray, float]:
        """Weights per slot, and the intercept."""
        z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        bias, bias_n = 0.0, 0.0
        for epoch in range(epochs):
            for i in np.random.default_rng(seed + epoch).permutation(len(texts)):
                at = texts[i]
                zi, ni = z[at], n[at]
                w = self.weights(zi, ni)
                p = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35)))
                g = p - labels[i]
                z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / self.alpha * w
                n[at] = ni + g * g
                bias_n += g * g
                bias -= self.alpha * g / (self.beta + np.sqrt(bias_n))
        return self.weights(z, n), bias

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def _slots(texts: pa.Array) -> Iterator[np.ndarray]:
    for low in range(0, len(texts), _AT_ONCE):
        words, stems, first = stemmed_hashes(texts.slice(low, _AT_ONCE), STEM)
        for begin, end in zip(first, first[1:]):
            yield features(words[begin:end], stems[begin:end])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [slots.astype(np.int32).tobytes() for slots in _slots(batch.column("text"))]
        yield pa.record_batch([batch.column("place"), batch.column("label"), pa.array(sets, pa.binary())], names=["place", "label", "slots"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((p, y, s) for b in batches for p, y, s in zip(*(c.to_pylist() for c in b.columns)))
    if len({y for _, y, _ in rows}) < 2:
        return
    texts = [np.frombuffer(s, np.int32) for _, _, s in rows]
    weights, bias = Ftrl().fit(texts, np.array([y for _, y, _ in rows], dtype=float))
    used = np.flatnonzero(weights)
    yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(weights[used], bias))], names=["slot", "weight"])


def sampled(texts: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """place, label and text of the labelled rows, at most about ``sample`` of them.

    Of more rows, those with the smallest hashes of text and ``doc_id`` are used, so a
    group of copies is thinned like all others; repeated rows then count once.
    """
    row = F.xxhash64("text", "label", *[c for c in texts.columns if c == "doc_id"])
    known = texts.where(F.col("label").isin(0, 1)).select(
        F.xxhash64("text").alias("place"), F.col("label").cast("double").alias("label"), "text", row.alias("row")
    )
    if known.count() > sample:
        total = known.select("row").distinct().count()
        cut = min(-(1 << 63) + int(sample / total * 2.0**64), (1 << 63) - 1)
        known = known.where(F.col("row") <= F.lit(cut)).dropDuplicates(["row"])
    return known.select("place", "label", "text")


def train(texts: DataFrame, sample: int = SAMPLE) -> list[tuple[int, float]]:
    """(slot, weight) of a model for rows of ``text`` and ``label`` (0 or 1), slot -1
    being the intercept.  Rows without a label are ignored; without rows of both
    labels there is nothing to tell them apart by, and the model is empty.

    Of more than ``sample`` rows, :func:`sampled` takes a part.
    """
    slots = sampled(texts, sample).mapInArrow(_features, "place long, label double, slots binary")
    model = slots.repartition(1).mapInArrow(_train, "slot long, weight double").collect()
    return [(r["slot"], r["weight"]) for r in model]


def score(docs: DataFrame, model: list[tuple[int, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``score`` (0 to 1) for every row; null and empty texts get the
    score of a text without features.  An empty model scores 0, so nothing is rejected
    for want of labels.  Repeated rows stay, other columns are ignored."""
    weights = np.zeros(1 << BITS, dtype=np.float32)
    held = np.array([s for s, _ in model if s >= 0], dtype=np.int64)
    values = np.array([w for s, w in model if s >= 0], dtype=np.float32)
    bias = sum(w for s, w in model if s < 0) if model else -np.inf

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights[held] = values
        for batch in batches:
            total = [weights[slots].sum() for slots in _slots(batch.column(1))]
            scores = np.exp(-np.logaddexp(0, -(np.array(total, dtype=float) + bias)))
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(judge, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, never used to learn."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of documents to learn from.

    Of more than ``sample`` labelled ones, those whose ids have the smallest hashes are
    taken.  That is settled by ids alone; only the chosen texts are moved.
    """
    known = labels.select("doc_id", F.col("toxic").alias("label")).where(F.col("label").isin(0, 1) & ~held_out()).distinct()
    chosen = stored(docs.select("doc_id").distinct().join(known, "doc_id"), "labelled")
    total = chosen.count()
    if total > sample:
        cut = -(1 << 63) + int(sample / total * 2.0**64)
        chosen = chosen.where(F.xxhash64("doc_id") <= F.lit(cut))
    # About ``sample`` rows.
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"), "labelled-texts")
