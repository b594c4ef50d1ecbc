"""What became of every commit that the service returned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions.dates import days_before
from commitlens.operators.validation import with_validation
from commitlens.schema import COMMIT_OBJECT
from commitlens.scratch import stored
from commitlens.sources.extract import DEFAULT_LOOKBACK_DAYS
from commitlens.sources.pages import flat_elements, is_good_page

#: States in the order in which they apply.
STATES = ("stored", "failed_request", "invalid", "too_old", "missing")


def audit_commits(repos: DataFrame, pages: DataFrame, commits: DataFrame) -> DataFrame:
    """request_id, commit_id and ``state`` of every commit on the good pages of ``repos``.

    ``stored``: the table has it; ``failed_request``: the request had a failed page, so
    none of its commits were loaded; ``invalid``: no copy passes validation; ``too_old``:
    no valid copy lies within the lookback; ``missing``: it should be stored but isn't.

    Page bodies are read once.  Each copy carries its flags, one aggregate keeps the
    best of each commit, and only commit ids meet the stored table.
    """
    cutoff = days_before(F.col("requested_at"), F.coalesce("lookback_days", F.lit(DEFAULT_LOOKBACK_DAYS)))
    known = pages.join(repos.select("request_id", cutoff.alias("cutoff")), "request_id")
    # In a step of its own: next to the explode, Spark would check the whole body again for every element.
    judged = known.select("request_id", "cutoff", "body", F.coalesce(is_good_page(), F.lit(False)).alias("good"))
    elements = judged.select("request_id", "cutoff", "good", F.explode_outer(F.when(F.col("good"), F.from_json("body", "array<string>"))).alias("element"))
    flat = flat_elements(elements.select("request_id", "cutoff", "good", F.from_json("element", COMMIT_OBJECT).alias("c")))
    checked = with_validation(flat, F.col("author_present"))
    valid = F.col("reason").isNull()
    marks = stored(
        checked.groupBy("request_id", "commit_id").agg(
            F.max(~F.col("good")).alias("failed"),
            F.max(valid).alias("valid"),
            F.max(valid & (F.col("committer_date") >= F.col("cutoff"))).alias("recent"),
        ),
        "fetched-commits",
    )
    # A failed page has no commits, so it shows as a row without an id.
    failed = marks.where(F.col("commit_id").isNull() & F.col("failed")).select("request_id", F.lit(True).alias("request_failed"))
    fetched = marks.where(F.col("commit_id").isNotNull()).select("request_id", "commit_id", "valid", "recent")
    held = commits.select("commit_id").join(fetched.select("commit_id"), "commit_id", "left_semi").distinct()
    reasons = (F.col("held").isNotNull(), F.col("request_failed").isNotNull(), ~F.col("valid"), ~F.coalesce("recent", F.lit(False)))
    state = F.coalesce(*[F.when(applies, name) for applies, name in zip(reasons, STATES)], F.lit(STATES[-1]))
    return (
        fetched.join(failed, "request_id", "left")
        .join(held.withColumn("held", F.lit(True)), "commit_id", "left")
        .select("request_id", "commit_id", state.alias("state"))
    )
