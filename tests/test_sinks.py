"""Stored-table sinks and sources: JDBC (embedded, in-memory database) and
saved page files.  All rows are made up for the test."""

import json
import os
import tempfile
import uuid

from commitlens.plans import store as S
from commitlens.sources.pages import read_saved_pages
from tests.fixtures import commits_frame


def test_jdbc_append_and_partitioned_read(spark):
    url = f"jdbc:derby:memory:c{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = commits_frame(spark)
    S.append_commits_jdbc(rows, url, "commits", batch_size=4, properties=props)
    back = S.read_commits_jdbc(spark, url, "commits", num_partitions=3, properties=props)
    assert back.columns == S.STORED_COLUMNS
    assert back.rdd.getNumPartitions() == 3
    assert sorted(back.collect()) == sorted(rows.collect())


def test_saved_page_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = [
        [{"sha": "a" * 40, "commit": {"author": {"name": "Ada", "email": "ada@example.com", "date": "2024-01-01T00:00:00Z"}}}],
        [{"sha": "b" * 40, "commit": {"author": None}}, {"sha": "c" * 40}],
    ]
    for i, body in enumerate(pages):
        with open(os.path.join(folder, f"page-{i}.json"), "w") as fh:
            json.dump(body, fh)
    rows = {r["sha"]: r for r in read_saved_pages(spark, folder).collect()}
    assert set(rows) == {"a" * 40, "b" * 40, "c" * 40}
    assert rows["a" * 40]["commit"]["author"]["name"] == "Ada"
    assert rows["b" * 40]["commit"]["author"] is None
