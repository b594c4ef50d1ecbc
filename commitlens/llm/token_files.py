"""Write the token ids of a corpus to compressed files, and read them back.

Files are in order of document id.  Each row of a file holds the ids of some
consecutive documents as blocks of the adaptive range coder
(:mod:`commitlens.llm.rangecoder`), with the documents' ids and lengths, so any row
can be read alone.  The folder is an ordinary Spark table of such rows.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm.rangecoder import compress, expand

VOCABULARY = "word_bpe_49k.json"
END = 1
#: A row closes once it has this many ids.
ROW_IDS = 2_000_000
_HELD_WORDS = 1_000_000
#: Texts are encoded in runs of about this many bytes.
_RUN_BYTES = 16_000_000
#: Letters that have one code point in either case, and the marks that may end a word.
_LETTERS, _MARKS = "A-Za-z\u00c0-\u00d6\u00d8-\u00de\u00e0-\u00f6\u00f8-\u00fe", ".,;:!?"


class _Known:
    """The ids of distinct strings, each encoded once."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.strings, self.ids, self.ends = pa.array([], pa.string()), np.zeros(0, np.uint16), np.zeros(1, np.int64)

    def places(self, strings: pa.Array) -> np.ndarray:
        """Where the ids of ``strings`` are; new ones are encoded first."""
        coded = strings.dictionary_encode()
        if len(self.strings) > _HELD_WORDS:
            self.clear()
        found = pc.index_in(coded.dictionary, value_set=self.strings)
        new, at = found.is_null().to_numpy(zero_copy_only=False), pc.fill_null(found, 0).to_numpy().astype(np.int64)
        at[new] = len(self.strings) + np.arange(new.sum())
        self._add(coded.dictionary.filter(pa.array(new)))
        return at[coded.indices.to_numpy()]

    def _add(self, strings: pa.Array) -> None:
        ids, sizes = [self.ids], [np.diff(self.ends)]
        for start in range(0, len(strings), 10_000):
            some = strings.slice(start, 10_000).to_pylist()
            found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint16, int(sizes[-1].sum())))
        self.strings, self.ids = pa.concat_arrays([self.strings, strings]), np.concatenate(ids)
        self.ends = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))


class _Encoder:
    """Encodes texts by their distinct words.

    If the vocabulary ignores case and parts letters from marks, words of plain letters
    with marks at their end are looked up as lower-case letters and as marks.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        plain = Tokenizer(self.tokenizer.model)
        plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters, self.others = _Known(plain), _Known(self.tokenizer)
        letters = re.findall(f"[{_LETTERS}]", "".join(map(chr, range(256))))
        probes = [(a + b, _MARKS[i % len(_MARKS) :]) for i, a in enumerate(letters) for b in ("", "e", "ING")]

        def ids(tokenizer, text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        parted = all(ids(self.tokenizer, a + b) == ids(plain, a.lower()) + ids(self.tokenizer, b) for a, b in probes)
        self.pattern = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[{_MARKS}]*)$" if parted else "^(?P<letters>)(?P<marks>)$"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``texts``, and where each text begins and the last ends."""
        # This vocabulary never joins characters across white space.
        words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.string()))
        coded = words.flatten().dictionary_encode()
        split = pc.extract_regex(coded.dictionary, self.pattern)
        plain = split.is_valid()
        letters = self.letters.places(pc.utf8_lower(pc.struct_field(split, "letters").filter(plain)))
        others = self.others.places(pc.if_else(plain, pc.struct_field(split, "marks"), coded.dictionary))
        # Two parts a word; the letters of other words are the empty run between both lists.
        parts = np.full((len(plain), 2), len(self.letters.strings))
        parts[plain.to_numpy(zero_copy_only=False), 0] = letters
        parts[:, 1] = others + len(self.letters.strings) + 1
        ends = np.concatenate((self.letters.ends, self.letters.ends[-1] + self.others.ends))
        ids, ends = _gather(np.concatenate((self.letters.ids, self.others.ids)), ends, parts.reshape(-1))
        ids, ends = _gather(ids, ends[::2], coded.indices.to_numpy())
        return ids, ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


@cache
def _encoder(path: str) -> _Encoder:
    """The encoder that a worker keeps across its tasks."""
    return _Encoder(path)


def _gather(ids: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the ``chosen`` runs one after the other; run i is ``ids[ends[i] : ends[i + 1]]``."""
    starts, sizes = ends[chosen], np.diff(ends)[chosen]
    new_ends = np.concatenate(([0], np.cumsum(sizes)))
    return ids[np.repeat(starts - new_ends[:-1], sizes) + np.arange(new_ends[-1])], new_ends


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about :data:`_RUN_BYTES` of text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(size // _RUN_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every document's ids, each closed by :data:`END`, below ``path``.

    Null texts are empty.  Documents without an id come first, repeated rows one
    after the other; other columns are ignored.  ``vocabulary`` is the tokenizer's
    file, which every executor must see.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, row = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        owners, lengths, held, total = [], [], [], 0

        def close() -> pa.RecordBatch:
            blocks = compress(np.concatenate(held))
            values = [[part], [row], [owners], [lengths], [blocks]]
            kinds = [pa.int32(), pa.int32(), pa.list_(id_kind), pa.list_(pa.int64()), pa.list_(pa.binary())]
            arrays = [pa.array(v, k) for v, k in zip(values, kinds)]
            return pa.record_batch(arrays, names=["part", "row", "doc_ids", "lengths", "blocks"])

        for batch in batches:
            id_kind = batch.column(0).type
            for some in _runs(batch):
                ids, first = encoder.encode(some.column(1))
                for i, owner in enumerate(some.column(0).to_pylist()):
                    own = np.append(ids[first[i] : first[i + 1]], np.uint16(END))
                    owners.append(owner)
                    lengths.append(len(own))
                    held.append(own)
                    total += len(own)
                    if total >= ROW_IDS:
                        yield close()
                        row, total = row + 1, 0
                        owners, lengths, held = [], [], []
        if owners:
            yield close()

    schema = f"part int, row int, doc_ids array<{kind}>, lengths array<long>, blocks array<binary>"
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files.

    ``start`` counts the ids of all documents before it.  The checksum is that of the
    ids as little-endian unsigned 32-bit integers.  Damaged blocks raise an error.
    """
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda acc, n: acc + n)
    sizes = sorted((r["part"], r["row"], r["size"]) for r in files.select("part", "row", size.alias("size")).collect())
    ends = np.cumsum([n for *_, n in sizes], dtype=np.int64)
    starts = spark.createDataFrame(
        [(p, r, int(end) - n) for (p, r, n), end in zip(sizes, ends)], "part int, row int, begin long"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = batch.column("lengths")[i].values.to_numpy()
                ids = expand(batch.column("blocks")[i].as_py(), int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths)
                checks = [zlib.crc32(ids[end - n : end].tobytes()) for end, n in zip(ends, lengths)]
                arrays = [
                    batch.column("doc_ids")[i].values,
                    pa.array(ends - lengths + batch.column("begin")[i].as_py()),
                    pa.array(lengths),
                    pa.array(checks, pa.int64()),
                ]
                yield pa.record_batch(arrays, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(starts, ["part", "row"]).mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
