"""Allow or block URLs by a list of hosts and path prefixes.

The rules become one index file: 64-bit xxhash digests in ascending order, and the
rules themselves in the same order.  The file lies in the shared checkpoint folder;
Spark copies it to each executor, where tasks memory-map it, look up every host
suffix and path prefix of a batch by binary search, and compare the stored rule
with the URL so that a digest collision cannot decide.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.config import scratch_path

ALLOW, BLOCK = "allow", "block"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digest(rule: str) -> int:
    return xxhash.xxh64_intdigest(rule.encode("utf-8", "surrogatepass"))


def index_bytes(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The index of (verdict, host, path) rules.

    Layout: number of rules, sorted digests, end of each rule's JSON text, then the
    texts.  Of rules for the same host and path the last one counts.
    """
    held = {host.lower() + path: (verdict, host.lower(), path) for verdict, host, path in rules}
    order = sorted(held, key=lambda rule: (_digest(rule), rule))
    texts = [json.dumps(held[rule]).encode() for rule in order]
    head = np.array([len(order)], dtype="<u8").tobytes()
    digests = np.array([_digest(rule) for rule in order], dtype="<u8").tobytes()
    return head + digests + np.cumsum([len(t) for t in texts], dtype="<u8").tobytes() + b"".join(texts)


class Index:
    """A memory-mapped index file."""

    def __init__(self, path: str):
        self.data = np.memmap(path, dtype=np.uint8, mode="r")
        n = int(self.data[:8].view("<u8")[0])
        self.digests = self.data[8 : 8 + 8 * n].view("<u8")
        self.ends = self.data[8 + 8 * n : 8 + 16 * n].view("<u8")
        self.texts = self.data[8 + 16 * n :]
        self.lengths = sorted({len(self.rule(i)[2]) for i in range(n)})

    def rule(self, i: int) -> tuple[str, str, str]:
        start = int(self.ends[i - 1]) if i else 0
        return tuple(json.loads(self.texts[start : int(self.ends[i])].tobytes()))

    def longest(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str, str] | None]:
        """The longest rule that fits each URL."""
        best: list[tuple[str, str, str] | None] = [None] * len(hosts)
        if not len(self.digests):
            return best
        keys, of = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            suffix = host
            while suffix:
                for n in self.lengths:
                    if n <= len(path):
                        keys.append(suffix + path[:n])
                        of.append((i, suffix, path[:n]))
                suffix = suffix.partition(".")[2]
        wanted = np.array([_digest(k) for k in keys], dtype=np.uint64)
        place = np.searchsorted(self.digests, wanted)
        hits = np.flatnonzero(self.digests[np.minimum(place, len(self.digests) - 1)] == wanted)
        for k in hits:
            i, host, path = of[k]
            at = int(place[k])
            while at < len(self.digests) and self.digests[at] == wanted[k]:
                rule = self.rule(at)
                if rule[1:] == (host, path) and (best[i] is None or len(host + path) > len("".join(best[i][1:]))):
                    best[i] = rule
                at += 1
        return best


def _share(spark, content: bytes) -> str:
    """Write a file below the checkpoint folder and have Spark copy it to executors."""
    path = scratch_path(spark, "url-rules")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(content)
    out.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


def filter_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = ALLOW, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages``.

    ``rules`` are (verdict, host, path).  A rule fits its host and all subdomains if
    the URL's path starts with the rule's; the longest wins, and URLs that none fits
    get ``default`` and a null rule.  Host and path are empty when the URL is null or
    has no ``://``.  Repeated rows stay and other columns are ignored.
    """
    name = _share(pages.sparkSession, index_bytes(rules))
    rest = F.expr("substring(_url, locate('://', _url) + 3)")
    known = F.coalesce(F.locate("://", "_url") > 0, F.lit(False))
    split = (
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("_url"))
        .withColumn("_rest", F.when(known, rest).otherwise(""))
        .select(
            "page_id",
            F.translate(F.regexp_extract("_rest", r"^([^/?#]*)", 1), _UPPER, _UPPER.lower()).alias("host"),
            F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
        )
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(SparkFiles.get(name))
        for batch in batches:
            found = index.longest(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            more = [
                pa.array([r and r[1] + r[2] for r in found], pa.string()),
                pa.array([r[0] if r else default for r in found], pa.string()),
            ]
            yield pa.record_batch([*batch.columns, *more], names=["page_id", "host", "path", "rule", "verdict"])

    id_type = split.schema["page_id"].dataType.simpleString()
    return split.mapInArrow(judge, f"page_id {id_type}, host string, path string, rule string, verdict string")
