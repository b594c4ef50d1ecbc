"""Schemas of the commit tables.

``commits`` is the stored table: five columns keyed by ``commit_id``.  The
others are the inputs of ingestion: extraction requests, replayed pages of the
paged commit service, saved nested commit records, and flat record batches.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMMITS = T.StructType(
    [
        T.StructField("commit_id", T.StringType()),
        T.StructField("committer_name", T.StringType()),
        T.StructField("committer_email", T.StringType()),
        T.StructField("committer_date", T.TimestampType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

COMMIT_FIELDS = ["commit_id", "committer_name", "committer_email", "committer_date"]

COMMIT_RECORDS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("commit_id", T.StringType()),
        T.StructField("committer_name", T.StringType()),
        T.StructField("committer_email", T.StringType()),
        T.StructField("committer_date", T.StringType()),
    ]
)

REPOS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("repo_url", T.StringType()),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

API_PAGES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("repo_url", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

_PERSON = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

# One commit object of the paged service, as decoded from a page body.
COMMIT_OBJECT = T.StructType(
    [
        T.StructField("sha", T.StringType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField(
            "commit",
            T.StructType(
                [
                    T.StructField("author", _PERSON),
                    T.StructField("committer", _PERSON),
                    T.StructField("message", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "author",
            T.StructType(
                [
                    T.StructField("login", T.StringType()),
                    T.StructField("id", T.LongType()),
                    T.StructField("type", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "committer",
            T.StructType(
                [
                    T.StructField("login", T.StringType()),
                    T.StructField("id", T.LongType()),
                    T.StructField("type", T.StringType()),
                    T.StructField("site_admin", T.BooleanType()),
                ]
            ),
        ),
    ]
)

RAW_COMMITS = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("repo_url", T.StringType())]
    + [f for f in COMMIT_OBJECT.fields]
)

PAGE_BODY = T.ArrayType(COMMIT_OBJECT)

TABLES = {
    "commits": COMMITS,
    "commit_records": COMMIT_RECORDS,
    "repos": REPOS,
    "api_pages": API_PAGES,
    "raw_commits": RAW_COMMITS,
}
