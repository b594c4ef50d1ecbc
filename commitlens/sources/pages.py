"""Replayed pages of the paged commit service.

A page row holds one response: a status and a body that is either a JSON
array of commit objects or an error.  Bodies are classified and decoded with
Spark's JSON functions, inside the JVM, one page per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens.functions.dates import parse_iso_instant
from commitlens.schema import COMMIT_OBJECT


def is_good_page(status: Column | None = None, body: Column | None = None) -> Column:
    """Status 200 and a body that is one JSON array (possibly empty), nothing else.

    Spark's parser stops at the end of the array.  Inside an outer array, text
    after it is a syntax error or a further element.
    """
    status = F.col("status") if status is None else status
    body = F.col("body") if body is None else body
    whole = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]")))
    return (status == 200) & F.json_array_length(body).isNotNull() & F.coalesce(whole == 2, F.lit(False))


def error_message(body: Column | None = None) -> Column:
    """The top-level "message" of a JSON-object body, else null."""
    body = F.col("body") if body is None else body
    return F.when(F.ltrim(body).startswith("{"), F.get_json_object(body, "$.message"))


def failed_pages(pages: DataFrame) -> DataFrame:
    """Distinct failed fetches with the service's reason."""
    return (
        pages.where(~is_good_page())
        .select("request_id", "repo_url", "page_no", "status", error_message().alias("message"))
        .distinct()
    )


def failed_requests(pages: DataFrame) -> DataFrame:
    """request_id of every request with at least one failed page."""
    return pages.where(~is_good_page()).select("request_id").distinct()


def page_elements(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per array element of the good pages, with ``keep`` page columns.

    Adds ``c`` (the decoded commit) and ``pos`` (its place on the page).  Each
    element is decoded on its own: one that is no object has null fields and leaves
    the others of its page alone.
    """
    keep = keep or ["request_id", "repo_url", "page_no"]
    good = pages.where(is_good_page())
    elements = good.select(*keep, F.posexplode(F.from_json("body", "array<string>")).alias("pos", "element"))
    return elements.select(*keep, "pos", F.from_json("element", COMMIT_OBJECT).alias("c"))


def flat_elements(elements: DataFrame) -> DataFrame:
    """Page elements as flat commit fields (author identity as "committer")."""
    return elements.withColumns(
        {
            "commit_id": F.col("c.sha"),
            "committer_name": F.col("c.commit.author.name"),
            "committer_email": F.col("c.commit.author.email"),
            "date_text": F.col("c.commit.author.date"),
            "author_present": F.col("c.commit.author").isNotNull(),
        }
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Good page bodies as flat records; a page fetched twice with the same
    body counts once, a sha on two pages gives two rows.

    Bodies are decoded where they are read and repeats are removed on the
    narrow decoded rows, keyed by a SHA-256 of the body and the element's
    place on the page, so no raw JSON crosses a shuffle.
    """
    good = pages.where(is_good_page()).withColumn("body_key", F.sha2("body", 256))
    flat = flat_elements(page_elements(good, ["request_id", "page_no", "body_key"]))
    unique = flat.select(
        "request_id", "page_no", "body_key", "pos", "commit_id", "committer_name", "committer_email", "date_text"
    ).dropDuplicates(["request_id", "page_no", "body_key", "pos"])
    return unique.select(
        "request_id",
        "page_no",
        "commit_id",
        "committer_name",
        "committer_email",
        "date_text",
        parse_iso_instant(F.col("date_text")).alias("committer_date"),
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of every (request_id, page_no); ties by smallest body."""
    key = F.struct(
        (-F.unix_micros("fetched_at")).alias("neg"),
        F.col("body"),
        F.col("repo_url"),
        F.col("status"),
        F.col("fetched_at"),
    )
    best = pages.groupBy("request_id", "page_no").agg(F.min(key).alias("b"))
    return best.select(
        "request_id",
        F.col("b.repo_url").alias("repo_url"),
        "page_no",
        F.col("b.status").alias("status"),
        F.col("b.body").alias("body"),
        F.col("b.fetched_at").alias("fetched_at"),
    )


def page_overlap_report(pages: DataFrame) -> DataFrame:
    """(request_id, sha) pairs found on two or more distinct pages of a request."""
    el = page_elements(pages, ["request_id", "page_no"]).select("request_id", "page_no", F.col("c.sha").alias("sha"))
    return (
        el.groupBy("request_id", "sha")
        .agg(F.count_distinct("page_no").alias("num_pages"))
        .where(F.col("num_pages") >= 2)
    )


def read_saved_pages(spark, path: str) -> "DataFrame":
    """Commit objects from saved page files, one JSON array per file.

    Spark's JSON reader in multi-line mode turns each array element into a
    row; the fixed schema means no inference pass over the files.
    """
    return spark.read.schema(COMMIT_OBJECT).option("multiLine", True).json(path)
