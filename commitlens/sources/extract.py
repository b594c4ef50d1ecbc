"""Extraction from the paged commit service, distributed over requests.

``request_plan`` turns requests into endpoint and cutoff.  ``fetch_pages``
walks the pages of many repositories at once: requests are spread over
executors and each task follows the ``next`` links of its requests, emitting
one row per page.  ``visit_pages`` is the walk itself, with an account of every
page; it also takes services that only answer for some requests, such as replays.
Pages should be saved before any further use, because a re-run of the fetching
stage calls the service again.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from functools import partial
from typing import Any, Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens.functions.dates import days_before, utc_wall_clock
from commitlens.schema import API_PAGES

# Web prefix of repository URLs and the service prefix that replaces it.
WEB_PREFIX = "https://code.example.com"
API_PREFIX = "https://api.code.example.com/repos"
# Lookback applied when a request does not name one, and commits per page.
DEFAULT_LOOKBACK_DAYS = 180
PAGE_SIZE = 100


def endpoint(repo_url: Column, web_prefix: str = WEB_PREFIX, api_prefix: str = API_PREFIX) -> Column:
    """The commits endpoint of a repository URL.

    A leading ``web_prefix`` (case-sensitive) becomes ``api_prefix``, then
    '/commits' is appended; trailing '/' or '.git' are kept as given.
    """
    swapped = F.when(
        repo_url.startswith(web_prefix),
        F.concat(F.lit(api_prefix), F.substring(repo_url, len(web_prefix) + 1, 1 << 30)),
    ).otherwise(repo_url)
    return F.concat(swapped, F.lit("/commits"))


def request_plan(repos: DataFrame) -> DataFrame:
    """request_id, repo_url, lookback_days (default filled), endpoint, since."""
    days = F.coalesce(F.col("lookback_days"), F.lit(DEFAULT_LOOKBACK_DAYS)).cast("int")
    return repos.select(
        "request_id",
        "repo_url",
        days.alias("lookback_days"),
        endpoint(F.col("repo_url")).alias("endpoint"),
        days_before(F.col("requested_at"), days).alias("since"),
    )


def observe_total(summary: DataFrame):
    """``summary`` with an observed metric of the total commits fetched.

    Returns the DataFrame and its ``Observation``; the metric is collected
    in the same pass that computes the summary, and ``Observation.get``
    returns ``{"total_commits": n}`` once an action has run.
    """
    from pyspark.sql import Observation

    obs = Observation("fetched_commits")
    return summary.observe(obs, F.sum("num_commits").alias("total_commits")), obs


#: (endpoint, cutoff as ISO text, marker) to (status, body, next marker or None).
FetchPage = Callable[[str, str, Any], tuple[int, str, Any]]
#: A task's requests, each with what fetches its pages: (marker) to the same answer.
Connect = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[dict, Callable[[Any], tuple[int, str, Any]]]]]

VISITS = (
    "request_id bigint, repo_url string, visit_no int, marker string, since string, status int, body string, "
    "fetched_at timestamp, failed boolean, num_commits bigint, message string"
)


def _read_body(status: int, body: str) -> tuple[bool, int, str | None]:
    """Whether a page failed, the commits on it, and the service's reason."""
    try:
        content = json.loads(body)
    except (TypeError, ValueError):
        content = None
    if status == 200 and isinstance(content, list):
        return False, len(content), None
    message = content.get("message") if isinstance(content, dict) else None
    return True, 0, message if isinstance(message, str) else None


def _walk(fetch: Callable[[Any], tuple[int, str, Any]]) -> Iterator[dict]:
    """Follow the next markers of one request up to its last or first failed page."""
    visit_no, marker, failed = 0, 1, False
    while marker is not None and not failed:
        visit_no, asked = visit_no + 1, str(marker)
        try:
            status, body, marker = fetch(marker)
            failed, num_commits, message = _read_body(status, body)
        except Exception as error:
            failed, num_commits, message = True, 0, str(error)
            status, body = 0, json.dumps({"message": message})
        yield {
            "visit_no": visit_no, "marker": asked, "status": status, "body": body, "fetched_at": datetime.now(timezone.utc),
            "failed": failed, "num_commits": num_commits, "message": message,
        }


def visit_pages(requests: DataFrame, connect: Connect) -> DataFrame:
    """One row per page that the walks of ``requests`` visit (:data:`VISITS`).

    ``requests`` has the columns of :func:`request_plan`, and any that ``connect`` needs
    to answer for them; ``since`` reaches it as ISO text.  The first marker is 1; each
    later one is the ``next`` of the page before, whatever the service uses (a number, a
    cursor, a URL), and None ends the walk.  So does a page that failed: another status
    than 200, a body that is no JSON array, or an exception, whose text becomes the
    message.  Other requests go on.
    """
    names = [part.split()[0] for part in VISITS.split(", ")]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"visit_no": pa.int32(), "status": pa.int32(), "request_id": pa.int64(), "num_commits": pa.int64(),
                 "failed": pa.bool_(), "fetched_at": pa.timestamp("us", tz="UTC")}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])
        for request, fetch in connect(batches):
            known = {name: request[name] for name in ("request_id", "repo_url", "since")}
            for visit in _walk(fetch):
                yield pa.RecordBatch.from_pylist([known | visit], schema=schema)

    since = F.date_format(utc_wall_clock("since"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return requests.withColumn("since", since).mapInArrow(walk, VISITS)


def fetch_pages(plan: DataFrame, fetch: FetchPage, max_parallel: int = 32) -> DataFrame:
    """Walk every request's pages with ``fetch`` on the executors, to be saved as pages.

    ``fetch(endpoint, since, marker)`` returns ``(status, body, next)``; see
    :func:`visit_pages` for markers and failures.  An exception becomes a page of status
    0 with the message.  ``max_parallel`` caps concurrent tasks so the service's rate
    limit is respected.
    """

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Callable]]:
        for batch in batches:
            for request in batch.to_pylist():
                yield request, partial(fetch, request["endpoint"], request["since"])

    visits = visit_pages(plan.repartition(max_parallel, "request_id"), connect)
    return visits.withColumnRenamed("visit_no", "page_no").select(*API_PAGES.fieldNames())
