"""Validation, copy selection and key checks for flat commit records.

A flat record has ``commit_id``, ``committer_name``, ``committer_email`` and
``date_text``.  The stored table requires an id, an email and a valid ISO-8601
date, and holds at most 100 characters per text column (trailing spaces
beyond that are cut).  Key checks are joins and hash aggregates on
``commit_id``; an id with many copies is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens.functions.dates import parse_iso_instant
from commitlens.functions.text import cut_to_stored_length, too_long

# Reasons a record is refused, in the order they are checked.
REASONS = [
    "missing_id",
    "missing_author",
    "missing_email",
    "missing_date",
    "bad_date",
    "long_id",
    "long_name",
    "long_email",
]


def with_validation(records: DataFrame, author_present: Column | None = None) -> DataFrame:
    """Add ``committer_date`` (the parsed instant) and ``reason`` (null if valid).

    ``author_present`` marks records whose author object exists; flat records
    have no such object and skip that check.
    """
    date = parse_iso_instant(F.col("date_text"))
    checks = [(F.col("commit_id").isNull(), "missing_id")]
    if author_present is not None:
        checks.append((~author_present, "missing_author"))
    checks += [
        (F.col("committer_email").isNull(), "missing_email"),
        (F.col("date_text").isNull(), "missing_date"),
        (date.isNull(), "bad_date"),
        (too_long(F.col("commit_id")), "long_id"),
        (F.coalesce(too_long(F.col("committer_name")), F.lit(False)), "long_name"),
        (too_long(F.col("committer_email")), "long_email"),
    ]
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, label in checks[1:]:
        reason = reason.when(cond, F.lit(label))
    return records.withColumns({"committer_date": date, "reason": reason})


def accepted(validated: DataFrame) -> DataFrame:
    """Valid records with their text cut to the stored length."""
    return validated.where(F.col("reason").isNull()).withColumns(
        {c: cut_to_stored_length(F.col(c)) for c in ("commit_id", "committer_name", "committer_email")}
    )


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull())


def copy_order(*leading: Column) -> Column:
    """Sort key of competing copies of one id: ``leading`` columns first, then
    the lowest (committer_date, committer_email, committer_name), null name first."""
    return F.struct(
        *leading,
        F.col("committer_date").alias("d"),
        F.col("committer_email").alias("e"),
        F.col("committer_name").isNotNull().alias("has_name"),
        F.col("committer_name").alias("n"),
    )


def choose_copies(valid: DataFrame, extra: list[str] | None = None, leading: list[str] | None = None) -> DataFrame:
    """One row per commit_id: the copy with the smallest ``copy_order``.

    The minimum has a partial step, so an id sent a million times is reduced
    inside each task before the shuffle.
    """
    extra = extra or []
    leading = leading or []
    key = copy_order(*[F.col(c).alias(c) for c in leading])
    payload = F.struct(key.alias("k"), *[F.col(c) for c in leading + extra + ["committer_name"]])
    best = valid.groupBy("commit_id").agg(F.min(payload).alias("best"))
    return best.select(
        "commit_id",
        *[F.col(f"best.{c}").alias(c) for c in leading + extra],
        F.col("best.committer_name").alias("committer_name"),
        F.col("best.k.e").alias("committer_email"),
        F.col("best.k.d").alias("committer_date"),
    )


def duplicate_commit_ids(records: DataFrame) -> DataFrame:
    """(batch_id, commit_id) pairs that occur more than once in a batch."""
    return (
        records.where(F.col("commit_id").isNotNull())
        .groupBy("batch_id", "commit_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def without_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` whose commit_id is not stored yet.

    The stored ids are first reduced to those that ``rows`` holds too.  Spark sends
    a small batch's ids to where the stored ones are read, so only hits move.
    """
    known = stored.select("commit_id").join(rows.select("commit_id"), "commit_id", "left_semi")
    return rows.join(known, "commit_id", "left_anti")


def new_commits(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """One chosen copy per id that is not yet stored."""
    return without_stored(choose_copies(valid), stored).select(
        "commit_id", "committer_name", "committer_email", "committer_date"
    )


def conflicting_commits(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids already stored: how many valid copies arrived and the stored date."""
    arrived = valid.groupBy("commit_id").agg(F.count(F.lit(1)).alias("num_records"))
    return arrived.join(
        stored.select("commit_id", F.col("committer_date").alias("stored_date")), "commit_id"
    )
