"""Loading commits into the stored table, from replayed pages or flat batches.

Both loads validate, quarantine refused rows with a reason, keep one copy per
commit id, skip ids already stored, stamp the load time and append.  The
rows to append are first staged under ``<store>/_loads/<load key>/`` and a
marker records each finished step, so a load stopped at any point can be run
again with the same input and ``loaded_at``: it reuses the staged rows, appends only ids
the table still lacks, and a run after completion adds nothing.  Folders whose
names start with '_' are invisible to Parquet readers of the table.

Keeping ids unique relies on one writer per table at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.config import matching_paths
from commitlens.functions.dates import days_before, newest_instant, utc_timestamp_ntz
from commitlens.operators import validation as V
from commitlens.plans import store as S
from commitlens.schema import COMMIT_FIELDS
from commitlens.sources import pages as P
from commitlens.sources.extract import DEFAULT_LOOKBACK_DAYS
from commitlens.sources.tables import read_table



def as_utc(value) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def load_key(loaded_at) -> str:
    return as_utc(loaded_at).strftime("%Y%m%dT%H%M%S%fZ")


def committed_attempt(spark: SparkSession, base: str) -> str | None:
    """The first committed ``<base>/attempt=<id>`` folder, or None.

    A job commit moves files one by one and writes ``_SUCCESS`` last, so only a
    folder with that file is complete.
    """
    done = matching_paths(spark, f"{base}/attempt=*/_SUCCESS")
    return f"{base}/{done[0].split('/')[-2]}" if done else None


def write_once(spark: SparkSession, df: DataFrame, base: str) -> str:
    """Write ``df`` below ``base`` unless an earlier attempt already committed.

    Each attempt gets a new folder and nothing is ever overwritten or
    deleted; readers use the first committed attempt.
    """
    found = committed_attempt(spark, base)
    if found is not None:
        return found
    path = f"{base}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_once(spark: SparkSession, base: str) -> DataFrame:
    """What ``write_once`` stored below ``base``."""
    found = committed_attempt(spark, base)
    if found is None:
        raise FileNotFoundError(f"nothing committed below {base}")
    return spark.read.parquet(found)


def marker_set(spark: SparkSession, path: str) -> bool:
    return committed_attempt(spark, path) is not None


def set_marker(spark: SparkSession, path: str) -> None:
    write_once(spark, spark.createDataFrame([(True,)], "done boolean").coalesce(1), path)


def load_folder(store_path: str, loaded_at, job: str, *inputs: DataFrame) -> str:
    """Work folder of one load: staged rows, side reports and step markers.

    Named by job, load time and a fingerprint of the input rows: the same load run
    again resumes there, and any other load has a folder of its own.
    """
    marks = []
    for rows in inputs:
        row = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(rows.columns)])
        found = rows.select(row.alias("h")).agg(F.count("h"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
        marks.append(f"{found[0]}:{found[1]}")
    mark = hashlib.sha256("/".join(marks).encode()).hexdigest()[:16]
    return f"{store_path.rstrip('/')}/_loads/{job}-{load_key(loaded_at)}-{mark}"


def stage_load(
    spark: SparkSession,
    store_path: str,
    work: str,
    compute: Callable[[DataFrame], DataFrame],
    reports: Callable[[str], None] | None = None,
) -> DataFrame:
    """Compute once and save the rows one load appends; later calls reuse them.

    ``compute`` receives the stored table and returns the rows to append
    (five stored columns, possibly more).  ``reports(work)`` writes side
    reports once, with the staging, into the load's folder ``work``.
    """
    S.create_commits_table(spark, store_path)
    # The staged rows are written last, so their committed files are the
    # marker that the reports before them are complete too.
    if not marker_set(spark, f"{work}/staged"):
        rows = compute(S.read_store(spark, store_path))
        if reports is not None:
            reports(work)
        write_once(spark, rows, f"{work}/staged")
    return read_once(spark, f"{work}/staged")


def finish_load(spark: SparkSession, store_path: str, work: str) -> None:
    """Append the staged rows the table still lacks, then mark the load done."""
    if marker_set(spark, f"{work}/appended.ok"):
        return
    staged = read_once(spark, f"{work}/staged")
    # Rows a stopped earlier run already appended are skipped here.
    S.append_commits(V.without_stored(staged, S.read_store(spark, store_path)), store_path)
    set_marker(spark, f"{work}/appended.ok")


def run_staged_load(
    spark: SparkSession,
    store_path: str,
    work: str,
    compute: Callable[[DataFrame], DataFrame],
    reports: Callable[[str], None] | None = None,
) -> DataFrame:
    """Stage, then append; safe to run again after a stop at any point."""
    staged = stage_load(spark, store_path, work, compute, reports)
    finish_load(spark, store_path, work)
    return staged


# ---------------------------------------------------------------- pages


def page_commits(repos: DataFrame, pages: DataFrame) -> DataFrame:
    """Validated commits of the good pages of requests that did not fail.

    Adds ``cutoff`` (requested_at minus the lookback) and ``reason``.
    """
    # Decode where the pages are read; joins then move narrow decoded rows,
    # never raw bodies.
    flat = P.flat_elements(P.page_elements(pages, ["request_id", "repo_url", "page_no"])).select(
        "request_id", "repo_url", "page_no", "commit_id", "committer_name", "committer_email", "date_text", "author_present"
    )
    ok = flat.join(P.failed_requests(pages), "request_id", "left_anti")
    checked = V.with_validation(ok, author_present=F.col("author_present"))
    cutoff = days_before(F.col("requested_at"), F.coalesce("lookback_days", F.lit(DEFAULT_LOOKBACK_DAYS)))
    return checked.join(repos.select("request_id", "lookback_days", "requested_at"), "request_id", "left").withColumn(
        "cutoff", cutoff
    )


def ingest_new_rows(repos: DataFrame, pages: DataFrame, stored: DataFrame, loaded_at) -> DataFrame:
    """The rows a page ingest appends: valid, inside each lookback, new, one per id."""
    return new_rows_from_checked(page_commits(repos, pages), stored, loaded_at)


def new_rows_from_checked(checked: DataFrame, stored: DataFrame, loaded_at) -> DataFrame:
    valid = V.accepted(checked)
    in_window = valid.where(F.col("committer_date") >= F.col("cutoff"))
    return V.new_commits(in_window, stored).withColumn("created_at", utc_timestamp_ntz(loaded_at))


def default_page_clock(pages: DataFrame) -> datetime:
    """Replays are stamped with the time their last page was fetched."""
    value = newest_instant(pages, "fetched_at")
    return value if value is not None else datetime.now(timezone.utc)


def ingest_pages(
    spark: SparkSession, repos: DataFrame, pages: DataFrame, store_path: str, loaded_at=None, work: str | None = None
) -> DataFrame:
    """Ingest replayed pages into the stored table; returns the appended rows.

    Side reports under the load's work folder: ``failed_requests`` (status and
    message of failed fetches), ``quarantine`` (refused commits with a reason)
    and ``fetched_per_request`` (commits fetched per request, with the total).
    """
    loaded_at = default_page_clock(pages) if loaded_at is None else loaded_at
    # Pages are decoded and validated once for the new rows and the quarantine.
    checked = page_commits(repos, pages).persist()

    def compute(stored: DataFrame) -> DataFrame:
        return new_rows_from_checked(checked, stored, loaded_at)

    def reports(work: str) -> None:
        write_once(spark, P.failed_pages(pages), f"{work}/failed_requests")
        write_once(spark, V.rejected(checked).select("request_id", "page_no", "commit_id", "reason"), f"{work}/quarantine")
        write_once(spark, fetched_per_request(repos, pages), f"{work}/fetched_per_request")
        total = read_once(spark, f"{work}/fetched_per_request").agg(
            F.coalesce(F.sum("num_commits"), F.lit(0)).alias("total_commits")
        )
        write_once(spark, total, f"{work}/fetched_total")

    try:
        work = work or load_folder(store_path, loaded_at, "pages", repos, pages)
        return run_staged_load(spark, store_path, work, compute, reports).select(*S.STORED_COLUMNS)
    finally:
        checked.unpersist()


def stage_pages(
    spark: SparkSession, repos: DataFrame, pages: DataFrame, store_path: str, loaded_at=None
) -> DataFrame:
    """Only the staging step of ``ingest_pages`` (nothing is appended)."""
    loaded_at = default_page_clock(pages) if loaded_at is None else loaded_at
    work = load_folder(store_path, loaded_at, "pages", repos, pages)
    return stage_load(spark, store_path, work, lambda stored: ingest_new_rows(repos, pages, stored, loaded_at))


def fetched_per_request(repos: DataFrame, pages: DataFrame) -> DataFrame:
    """Per request: pages, distinct commits on good pages, whether any page failed."""
    per_page = pages.groupBy("request_id").agg(
        F.count_distinct("page_no").alias("num_pages"),
        F.max((~P.is_good_page()).cast("int")).alias("any_failed"),
    )
    shas = (
        P.page_elements(pages, ["request_id"])
        .select("request_id", F.col("c.sha").alias("sha"))
        .groupBy("request_id")
        .agg(F.count_distinct("sha").alias("num_commits"))
    )
    return (
        repos.select("request_id", "repo_url")
        .join(per_page, "request_id", "left")
        .join(shas, "request_id", "left")
        .select(
            "request_id",
            "repo_url",
            F.coalesce("num_pages", F.lit(0)).cast("bigint").alias("num_pages"),
            F.coalesce("num_commits", F.lit(0)).cast("bigint").alias("num_commits"),
            F.coalesce(F.col("any_failed") == 1, F.lit(False)).alias("failed"),
        )
    )


# ---------------------------------------------------------------- flat batches


def flat_records(records: DataFrame) -> DataFrame:
    return records.withColumnRenamed("committer_date", "date_text")


def batch_new_rows(records: DataFrame, stored: DataFrame, loaded_at) -> DataFrame:
    """Rows a batch-by-batch load appends, in one pass.

    Loading batches in ascending order and skipping ids seen before is the
    same as giving each id to the first batch with a valid copy of it, then
    choosing among that batch's copies; one aggregate does both.
    """
    return batch_rows_from_checked(V.with_validation(flat_records(records)), stored, loaded_at)


def batch_rows_from_checked(checked: DataFrame, stored: DataFrame, loaded_at) -> DataFrame:
    valid = V.accepted(checked)
    chosen = V.choose_copies(valid, leading=["batch_id"])
    new = V.without_stored(chosen, stored)
    return new.select("batch_id", *COMMIT_FIELDS).withColumn("created_at", utc_timestamp_ntz(loaded_at))


def default_batch_clock(stored: DataFrame) -> datetime:
    """Replays of batches are stamped one day after the newest stored load."""
    from datetime import timedelta

    value = stored.agg(F.max("created_at")).first()[0]
    if value is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    return as_utc(value).replace(hour=0, minute=0, second=0, microsecond=0) + timedelta(days=1)


def load_records(
    spark: SparkSession, records: DataFrame, store_path: str, loaded_at=None
) -> DataFrame:
    """Load flat record batches; returns the appended rows with their batch_id.

    Side reports under the load's work folder: ``quarantine`` (refused records
    with a reason) and ``repeated_ids`` (ids sent more than once in a batch).
    """
    S.create_commits_table(spark, store_path)
    if loaded_at is None:
        loaded_at = default_batch_clock(S.read_store(spark, store_path))

    # Records are validated once for the new rows and the quarantine.
    checked = V.with_validation(flat_records(records)).persist()

    def compute(stored: DataFrame) -> DataFrame:
        return batch_rows_from_checked(checked, stored, loaded_at)

    def reports(work: str) -> None:
        write_once(spark, V.rejected(checked).select("batch_id", "commit_id", "reason"), f"{work}/quarantine")
        write_once(spark, V.duplicate_commit_ids(checked), f"{work}/repeated_ids")

    try:
        work = load_folder(store_path, loaded_at, "records", records)
        staged = run_staged_load(spark, store_path, work, compute, reports)
    finally:
        checked.unpersist()
    return staged.select("batch_id", *S.STORED_COLUMNS)


# ---------------------------------------------------------------- jobs over a data folder


def ingest_commits(spark: SparkSession, data_dir: str, store_path: str, loaded_at=None) -> DataFrame:
    """Ingest ``data_dir``'s repos and api_pages into the table at ``store_path``."""
    return ingest_pages(
        spark, read_table(spark, data_dir, "repos"), read_table(spark, data_dir, "api_pages"), store_path, loaded_at
    )


def load_commit_records(spark: SparkSession, data_dir: str, store_path: str, loaded_at=None) -> DataFrame:
    """Load ``data_dir``'s commit_records into the table at ``store_path``."""
    return load_records(spark, read_table(spark, data_dir, "commit_records"), store_path, loaded_at)
