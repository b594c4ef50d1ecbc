"""Write-once folders: the first committed attempt wins and nothing is deleted."""

import os
import tempfile

from commitlens.plans import ingest as G


def test_first_committed_attempt_wins(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    first = G.write_once(spark, spark.range(3), base)
    second = G.write_once(spark, spark.range(10), base)
    assert first == second
    assert G.read_once(spark, base).count() == 3
    assert len(os.listdir(base)) == 1


def test_uncommitted_attempt_is_ignored(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    # An attempt that died before its job commit leaves only a temporary folder.
    os.makedirs(f"{base}/attempt=0000/_temporary/0")
    assert G.committed_attempt(spark, base) is None
    path = G.write_once(spark, spark.range(2), base)
    assert path != f"{base}/attempt=0000"
    assert G.read_once(spark, base).count() == 2
    assert os.path.isdir(f"{base}/attempt=0000")


def test_markers(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/done.ok"
    assert not G.marker_set(spark, path)
    G.set_marker(spark, path)
    G.set_marker(spark, path)
    assert G.marker_set(spark, path)
    assert len(os.listdir(path)) == 1
