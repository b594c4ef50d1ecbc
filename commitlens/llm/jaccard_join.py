"""Exact join of documents whose word-shingle sets have a Jaccard similarity of 0.8.

Two sets of sizes a and b that similar differ in at most (a + b) / 9 shingles.
Per band of sizes, hashing deals the universe of shingles into segments; if sets
differ in H shingles, all but H segments hold equal subsets.  So ranking segments
in an order that both documents share and indexing the first H + 1 makes any
similar pair meet in at least one.  The order is set by cost: subsets without a
rare shingle, such as those inside a passage that many documents quote, rank last.
Sets of up to eight shingles differ in one at most: they are a single segment,
indexed whole and with each shingle left out in turn.

Equal sets are one class from the start.  Documents of one index entry are
compared with a member chosen by hash; what this leaves unconnected is compared
in full, the members of large entries in blocks within tasks, so no similar pair is
lost and none of a large group's pairs becomes a row.  Every link is checked on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commitlens.llm.wordhash import mix, shingle_hashes, word_hashes
from commitlens.operators.components import connected_components
from commitlens.scratch import stored

_SMALL = 8
_SLOT_BITS = 16
#: A list of this many ids is small enough to send to every executor.
_BROADCAST_IDS = 1_000_000
#: Entries of up to this many members are compared as pairs of rows, larger ones in
#: blocks of about this many by as many.
_FEW = 8
_BLOCK = 256
_COLUMNS = 2048
#: Rows worked on at once; what is made of them takes many times the room of the rows.
_AT_ONCE = 512
#: Fewest and most bins of an outline; in between it has a bin for two to four shingles.
_BINS = (64, 4096)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, _AT_ONCE):
            yield batch.slice(low, _AT_ONCE)


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    words, first = word_hashes(texts)
    for i in range(len(texts)):
        yield distinct(shingle_hashes(words[first[i] : first[i + 1]]))


def _class_of(shingles: np.ndarray) -> int:
    """One number per set; 0 for the empty set."""
    if not len(shingles):
        return 0
    total = mix(shingles, 11).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]), 12).view(np.int64)[0]) or 1


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, then this task's shingle counts by hash slot."""
    slots = np.zeros(1 << _SLOT_BITS, dtype=np.int64)
    seen: set[int] = set()
    kind = pa.int64()
    for batch in _parts(batches):
        kind = batch.column(0).type
        sizes, classes = [], []
        for shingles in _sets(batch.column(1)):
            sizes.append(len(shingles))
            classes.append(_class_of(shingles))
            if classes[-1] not in seen:
                seen.add(classes[-1])
                slots += np.bincount((shingles >> np.uint64(64 - _SLOT_BITS)).astype(np.int64), minlength=len(slots))
        none = pa.nulls(len(sizes), pa.int64())
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), none, none],
            names=["doc_id", "n_shingles", "class", "slot", "count"],
        )
    used = np.flatnonzero(slots)
    none = pa.nulls(len(used), pa.int64())
    yield pa.record_batch(
        [pa.nulls(len(used), kind), none, none, pa.array(used), pa.array(slots[used])],
        names=["doc_id", "n_shingles", "class", "slot", "count"],
    )


def index_keys(shingles: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Index entries of a set; ``cost`` has a small number per hash slot."""
    n = len(shingles)
    spread = mix(shingles, 21)
    keys = []
    if n <= _SMALL:
        whole = spread.sum(dtype=np.uint64)
        keys.append(mix(np.append(whole - spread, whole), 22))
    band = max(_SMALL, 1 << int(n - 1).bit_length())
    largest = n * 5 // 4
    levels = cost[(shingles >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
    for top in (band, 2 * band):
        if top == _SMALL or (top > band and largest <= band):
            continue
        differ = (n + min(largest, top)) // 9
        count = top // 2
        segment = (mix(shingles, top) % np.uint64(count)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        held, start = np.unique(segment[order], return_index=True)
        subset = np.zeros(count, dtype=np.uint64)
        subset[held] = np.add.reduceat(spread[order], start)
        rank = np.full(count, 255, dtype=np.uint64)
        rank[held] = np.minimum.reduceat(levels[order], start)
        key = mix(subset + np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), top + 1)
        ranked = (rank << np.uint64(56)) | (key >> np.uint64(8))
        keys.append(key[np.argpartition(ranked, differ)[: differ + 1]])
    return np.concatenate(keys)


def _indexer(cost: np.ndarray):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _parts(batches):
            keys, classes = [np.zeros(0, np.uint64)], []
            for shingles in _sets(batch.column(1)):
                own = _class_of(shingles)
                if own and own not in seen:
                    seen.add(own)
                    keys.append(index_keys(shingles, cost))
                    classes.append((own, len(keys[-1])))
            owners = np.repeat(np.array([c for c, _ in classes], np.int64), [n for _, n in classes])
            yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(owners)], names=["key", "class"])

    return index


def _outline(shingles: np.ndarray) -> bytes:
    """Shingles per hash bin.  Two sets differ in at least as many shingles as
    their outlines do, which rules most pairs out before their sets are read."""
    bits = min(max((len(shingles) - 1) // 4, _BINS[0] - 1), _BINS[1] - 1).bit_length()
    counts = np.bincount((mix(shingles, 51) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _widths(outlines: pa.Array) -> np.ndarray:
    return pc.binary_length(outlines).to_numpy(zero_copy_only=False)


def _folded(outlines: pa.Array, bins: int) -> np.ndarray:
    """A row per outline, all with ``bins`` bins; none has fewer."""
    widths = _widths(outlines)
    rows = np.empty((len(widths), bins), dtype=np.int16)
    for width in np.unique(widths):
        same = np.flatnonzero(widths == width)
        data = np.frombuffer(b"".join(outlines.take(pa.array(same)).to_pylist()), np.uint8)
        rows[same] = np.minimum(data.reshape(len(same), bins, -1).sum(axis=2), 255)
    return rows


def _outlines_differ(left: pa.Array, right: pa.Array) -> np.ndarray:
    """In how many shingles the outlines of each pair differ."""
    common = np.minimum(_widths(left), _widths(right))
    differ = np.zeros(len(common), dtype=np.int64)
    for bins in np.unique(common):
        at = np.flatnonzero(common == bins)
        a, b = (_folded(side.take(pa.array(at)), int(bins)) for side in (left, right))
        differ[at] = np.abs(a - b).sum(axis=1)
    return differ


def _describer(whole: bool):
    """class, size and data of each text: its outline, or the ``whole`` set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = list(_sets(batch.column(1)))
            columns = [
                pa.array([_class_of(s) for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([s.tobytes() if whole else _outline(s) for s in sets], pa.binary()),
            ]
            yield pa.record_batch(columns, names=["class", "size", "data"])

    return describe


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose outlines differ in no more shingles than similar sets may."""
    for batch in _parts(batches):
        differ = _outlines_differ(batch.column("left"), batch.column("right"))
        keep = pa.array(9 * differ <= batch.column("sizes").to_numpy())
        yield pa.record_batch([batch.column("src").filter(keep), batch.column("dst").filter(keep)], names=["src", "dst"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs with 100 * intersection >= 80 * union."""
    for batch in _parts(batches):
        linked = []
        for a, b in zip(batch.column("left"), batch.column("right")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.sort(np.concatenate((a, b)))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            linked.append(100 * shared >= 80 * (len(both) - shared))
        keep = pa.array(linked, pa.bool_())
        yield pa.record_batch([batch.column("src").filter(keep), batch.column("dst").filter(keep)], names=["src", "dst"])


def _links(pairs: DataFrame, described: Callable[..., DataFrame]) -> DataFrame:
    """The pairs that link; ``described`` gives outlines or sets of chosen classes."""

    def joined(pairs: DataFrame, whole: bool) -> DataFrame:
        classes = pairs.select(F.col("src").alias("class")).unionByName(pairs.select(F.col("dst").alias("class")))
        data = described(classes, whole)
        left = data.select(F.col("class").alias("src"), F.col("size").alias("a"), F.col("data").alias("left"))
        right = data.select(F.col("class").alias("dst"), F.col("size").alias("b"), F.col("data").alias("right"))
        fits = 5 * F.least("a", "b") >= 4 * F.greatest("a", "b")
        both = pairs.join(left, "src").join(right, "dst").where(fits)
        return both.select("src", "dst", (F.col("a") + F.col("b")).alias("sizes"), "left", "right")

    possible = stored(joined(pairs, False).mapInArrow(_possible, "src long, dst long"), "shingle-possible")
    return joined(possible, True).mapInArrow(_similar, "src long, dst long")


def _spanning(left: np.ndarray, right: np.ndarray, nodes: np.ndarray, classes: np.ndarray) -> pa.Table:
    """Those of the pairs that join ``nodes`` not joined before, as classes."""
    parent = {int(x): int(x) for x in nodes}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    src, dst = [], []
    for i, j in zip(left, right):
        a, b = root(int(nodes[i])), root(int(nodes[j]))
        if a != b:
            parent[a] = b
            src.append(classes[i])
            dst.append(classes[j])
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def _possible_in_block(block: pa.Table) -> pa.Table:
    """Pairs that connect the members which may, by outline, link with another label."""
    block = block.sort_by("size")
    sizes, data = block.column("size").to_numpy(), block.column("data").combine_chunks()
    classes, labels = block.column("class").to_numpy(), block.column("label").to_numpy()
    widths = _widths(data)
    left, right = [], []
    for bins in np.unique(widths):
        # Similar sets have as many bins, or one twice as many as the other.
        low, high = np.searchsorted(widths, bins), np.searchsorted(widths, 2 * bins, side="right")
        outlines = _folded(data.slice(low, high - low), int(bins))
        for i in range(low, np.searchsorted(widths, bins, side="right")):
            end = np.searchsorted(sizes, sizes[i] * 5 // 4, side="right")
            others = np.flatnonzero(labels[i + 1 : end] != labels[i]) + i + 1
            differ = np.abs(outlines[others - low] - outlines[i - low]).sum(axis=1)
            near = others[9 * differ <= sizes[others] + sizes[i]]
            left.append(np.full(len(near), i))
            right.append(near)
    return _spanning(np.concatenate(left), np.concatenate(right), classes, classes)


def _linked_in_block(block: pa.Table) -> pa.Table:
    """Links between the two sides of a block, or within it, that join labels.

    Intersections come from a product of membership matrices, some columns at a
    time; of the links found, those of a spanning forest are returned.
    """
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("data").combine_chunks()]
    classes, labels = block.column("class").to_numpy(), block.column("label").to_numpy()
    sizes = np.array([len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    place = np.cumsum(times > 1) - 1
    common = times[column] > 1
    owner, column = owner[common], place[column[common]]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, (low, low + _COLUMNS)))
        held = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        held[owner[part], column[part] - low] = 1
        shared += held @ held.T
    union = sizes[:, None] + sizes[None, :] - shared
    left, right = np.nonzero(np.triu((100 * shared >= 80 * union) & (labels[:, None] != labels[None, :])))
    return _spanning(left, right, labels, classes)


def _in_blocks(entries: DataFrame, data: DataFrame) -> GroupedData:
    """Members of each key with their data, grouped so that any two of different labels meet.

    Members of the key's most frequent label needn't meet each other: each of their blocks
    only meets the blocks of the other members, which come first.
    """
    labels = entries.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    blocks = labels.groupBy("key").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n")).select(
        "key",
        F.col("main.label").alias("main"),
        F.ceil((F.col("n") - F.col("main.n")) / _BLOCK).alias("rest_blocks"),
        F.ceil(F.col("main.n") / _BLOCK).alias("main_blocks"),
    )
    is_main, hashed = F.col("label") == F.col("main"), F.xxhash64("class", "key")
    own = F.when(is_main, F.col("rest_blocks") + F.pmod(hashed, "main_blocks")).otherwise(F.pmod(hashed, "rest_blocks"))
    met = F.when(is_main, F.col("rest_blocks")).otherwise(F.col("rest_blocks") + F.col("main_blocks"))
    placed = entries.join(blocks, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
    units = placed.select(
        "key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "class", "label"
    )
    return units.join(data, "class").groupBy("key", "first", "second")


def _block_links(entries: DataFrame, described: Callable[..., DataFrame]) -> DataFrame:
    """Links within entries of many members, compared block by block in numpy.

    A group of similar texts shares many entries.  Outlines show, entry by entry,
    which members could link; each set connected that way is then compared once.
    """
    edge = "src long, dst long"
    outlines = described(entries.select("class"), False)
    groups = connected_components(_in_blocks(entries, outlines).applyInArrow(_possible_in_block, edge))
    members = stored(
        groups.select(F.col("component").alias("key"), F.col("node").alias("class"))
        .join(entries.select("class", "label").distinct(), "class"),
        "shingle-blocks",
    )
    return _in_blocks(members, described(members.select("class"), True)).applyInArrow(_linked_in_block, edge)


def _shared(entries: DataFrame, label: str, *more: str) -> DataFrame:
    """Entries of keys that hold more than one ``label``."""
    held = Window.partitionBy("key")
    return (
        entries.withColumn("low", F.min(label).over(held))
        .withColumn("high", F.max(label).over(held))
        .withColumn("members", F.count(F.lit(1)).over(held))
        .where("low < high")
        .select("key", "class", "low", *more)
    )


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Null, empty and blank texts have no shingles and link with nothing;
    texts under five words are one shingle.  Equal texts always link.  Repeated rows
    stay, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    first = stored(
        texts.mapInArrow(_classes, f"doc_id {id_type}, n_shingles long, class long, slot long, count long"), "shingle-classes"
    )
    documents = first.where("slot is null").select("doc_id", "n_shingles", "class")
    counts = np.zeros(1 << _SLOT_BITS)
    for row in first.where("slot is not null").groupBy("slot").agg(F.sum("count").alias("count")).collect():
        counts[row["slot"]] = row["count"]
    common = np.log2(np.maximum(counts / max(counts.mean(), 1), 1))
    cost = np.floor(2 * common).astype(np.uint64)

    index = texts.mapInArrow(_indexer(cost), "key long, class long")
    # Members of an entry meet the one with the smallest class ^ key, so each
    # entry of a large group picks another.
    mixed = index.withColumn("class", F.col("class").bitwiseXOR(F.col("key")))
    entries = stored(_shared(mixed, "class"), "shingle-index")
    plain = {c: F.col(c).bitwiseXOR(F.col("key")) for c in ("class", "low")}
    pairs = stored(
        _pairs(entries.where("class != low").select(plain["class"].alias("a"), plain["low"].alias("b"))), "shingle-pairs"
    )

    chosen = stored(documents.where("class != 0").groupBy("class").agg(F.min("doc_id").alias("doc_id")), "shingle-texts")
    outlines = None

    def described(classes: DataFrame, whole: bool) -> DataFrame:
        """Outlines, or whole sets, of the texts of ``classes``."""
        if not whole and outlines is not None:
            return outlines
        ids = stored(chosen.join(classes.distinct(), "class").select("doc_id"), "shingle-ids")
        ids = F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids
        found = texts.join(ids, "doc_id", "left_semi").mapInArrow(_describer(whole), "class long, size long, data binary")
        return stored(found, "shingle-sets" if whole else "shingle-outlines")

    outlines = described(entries.select(plain["class"].alias("class")), False)
    links = stored(_links(pairs, described), "shingle-links")
    labels = connected_components(links)

    # Members of an entry that are still apart.
    open_entries = entries.select("key", plain["class"].alias("class")).distinct().join(
        labels.withColumnRenamed("node", "class"), "class", "left"
    )
    apart = stored(
        _shared(open_entries.withColumn("label", F.coalesce("component", "class")), "label", "label", "members"),
        "shingle-apart",
    )
    few = apart.where(F.col("members") <= _FEW)
    a, b = (few.select("key", F.col("class").alias(x), F.col("label").alias(f"{x}_label")) for x in ("a", "b"))
    rest = _pairs(a.join(b, "key").where("a_label < b_label")).join(pairs, ["src", "dst"], "left_anti")
    found = _links(rest, described).unionByName(_block_links(apart.where(F.col("members") > _FEW), described))
    links = stored(found, "shingle-links").unionByName(links)
    labels = connected_components(links)

    labelled = documents.join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "group", F.coalesce("component", "class")
    )
    smallest = stored(
        labelled.where("class != 0").groupBy("group").agg(F.min("doc_id").alias("component_id")), "shingle-groups"
    )
    return labelled.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
