"""How activity unfolds over time: daily series, runs of days, gaps, sessions.

Per-name sequence logic (gaps, sessions) never sorts all commits of one name
in a single task.  Commits are cut into (name, UTC hour) buckets, keyed by
integer epoch microseconds; neighbours are found inside a bucket with a
window, and across buckets from one summary row per bucket.  A name holding a third of all commits is therefore spread
over as many tasks as it has active hours, and the per-name summary windows
see at most 24 rows per day of history.  Runs of days first reduce commits to
distinct (name, date) pairs, which bounds every window by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlens.scratch import stored
from commitlens.functions.dates import US_PER_HOUR, local_date

_US = 1_000_000


def daily_counts(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """commit_date, num_commits for dates that have commits."""
    return commits.groupBy(local_date("committer_date", tz).alias("commit_date")).agg(
        F.count(F.lit(1)).alias("num_commits")
    )


def _date_spine(daily: DataFrame) -> DataFrame:
    """Every date from the first to the last date of a daily series.

    The spine has one row per calendar day in the range, so its size is
    bounded by the span of time, not by the number of commits.
    """
    bounds = daily.agg(F.min("commit_date").alias("lo"), F.max("commit_date").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("commit_date")
    )


def filled_daily_counts(commits: DataFrame) -> DataFrame:
    """Daily counts with zero for the days in range that have none."""
    daily = daily_counts(commits)
    return (
        _date_spine(daily)
        .join(daily, "commit_date", "left")
        .select("commit_date", F.coalesce("num_commits", F.lit(0)).cast("bigint").alias("num_commits"))
    )


def rolling_7day_commits(commits: DataFrame) -> DataFrame:
    """Daily counts and the trailing seven-day total, zero days included.

    Each day's count is sent to itself and the six following days, then summed
    per target day: a distributed aggregate instead of one ordered window.
    """
    daily = daily_counts(commits)
    spine = _date_spine(daily)
    spread = daily.select(
        F.explode(F.sequence("commit_date", F.date_add("commit_date", 6))).alias("commit_date"),
        F.col("num_commits").alias("n"),
    ).groupBy("commit_date").agg(F.sum("n").alias("rolling_7d"))
    return (
        spine.join(daily, "commit_date", "left")
        .join(spread, "commit_date", "left")
        .select(
            "commit_date",
            F.coalesce("num_commits", F.lit(0)).cast("bigint").alias("num_commits"),
            F.coalesce("rolling_7d", F.lit(0)).cast("bigint").alias("rolling_7d"),
        )
    )


def commit_spike_days(commits: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Days whose count exceeds mean + ``sigmas`` x population std of the series."""
    # One row per calendar day: kept so the statistics and the filter share one scan.
    series = stored(filled_daily_counts(commits), "daily-counts")
    stats = series.agg(F.avg("num_commits").alias("m"), F.stddev_pop("num_commits").alias("s")).first()
    if stats is None or stats["m"] is None:
        return series.where(F.lit(False))
    threshold = stats["m"] + sigmas * (stats["s"] or 0.0)
    return series.where(F.col("num_commits") > F.lit(threshold))


def day_runs(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Maximal runs of consecutive commit dates per name.

    committer_name, run_start, run_end, run_days.  Dates minus their rank
    within a name are constant along a run (the gaps-and-islands rule).
    """
    days = (
        commits.where(F.col("committer_name").isNotNull())
        .select("committer_name", local_date("committer_date", tz).alias("d"))
        .distinct()
    )
    w = Window.partitionBy("committer_name").orderBy("d")
    islands = days.withColumn("island", F.date_sub(F.col("d"), F.row_number().over(w)))
    return islands.groupBy("committer_name", "island").agg(
        F.min("d").alias("run_start"), F.max("d").alias("run_end"), F.count(F.lit(1)).alias("run_days")
    )


def longest_day_run(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per name, the longest run of consecutive days and its earliest start."""
    best = day_runs(commits, tz).groupBy("committer_name").agg(
        F.min(F.struct((-F.col("run_days")).alias("neg"), F.col("run_start"))).alias("b")
    )
    return best.select(
        "committer_name", (-F.col("b.neg")).cast("bigint").alias("run_days"), F.col("b.run_start").alias("run_start")
    )


def current_day_streaks(commits: DataFrame, as_of_date) -> DataFrame:
    """Names whose run of commit days reaches ``as_of_date`` or the day before.

    ``as_of_date`` is a date column or literal.  Dates after it are ignored,
    so a run is measured as it stood on that day.
    """
    upto = commits.where(local_date("committer_date") <= as_of_date)
    runs = day_runs(upto)
    return runs.where(F.col("run_end") >= F.date_sub(as_of_date, 1)).select(
        "committer_name", F.col("run_days").cast("bigint").alias("streak_days")
    )


def _named_micros(commits: DataFrame) -> DataFrame:
    """committer_name, us (epoch microseconds) and bucket (UTC hour number)."""
    return commits.where(F.col("committer_name").isNotNull()).select(
        "committer_name",
        F.unix_micros("committer_date").alias("us"),
        F.floor(F.unix_micros("committer_date") / F.lit(US_PER_HOUR)).alias("bucket"),
    )


def activity_gaps(commits: DataFrame) -> DataFrame:
    """Per name with two or more commits, the longest quiet period.

    max_gap_seconds is in whole seconds; gap_start is the earlier time of the
    first (earliest) of the largest gaps.  One summary row per (name, hour) gives
    the gaps between hours.  Gaps inside an hour are shorter than an hour, so
    single commits are compared only for names without a gap of that length, hour
    by hour: no task orders all commits of a name that never rests.
    """
    rows = _named_micros(commits)
    seconds = F.floor(F.col("gap") / _US).cast("bigint")
    longest = F.min(F.struct((-seconds).alias("neg"), F.col("start"))).alias("b")
    across = Window.partitionBy("committer_name").orderBy("bucket")
    hours = rows.groupBy("committer_name", "bucket").agg(F.min("us").alias("lo"), F.max("us").alias("hi"))
    between = hours.withColumn("start", F.lag("hi").over(across)).withColumn("gap", F.col("lo") - F.col("start"))
    best = between.groupBy("committer_name").agg(
        F.min(F.when(F.col("start").isNotNull(), F.struct((-seconds).alias("neg"), F.col("start")))).alias("b")
    )
    busy = best.where(F.coalesce(F.col("b.neg") > -3600, F.lit(True))).select("committer_name")
    in_order = Window.partitionBy("committer_name", "bucket").orderBy("us")
    inside = (
        rows.join(busy, "committer_name", "left_semi")
        .withColumn("start", F.lag("us").over(in_order))
        .where(F.col("start").isNotNull())
        .withColumn("gap", F.col("us") - F.col("start"))
        .groupBy("committer_name", "bucket")
        .agg(longest)
        .select("committer_name", "b")
    )
    largest = best.where(F.col("b").isNotNull()).unionByName(inside).groupBy("committer_name").agg(F.min("b").alias("b"))
    return largest.select(
        "committer_name",
        (-F.col("b.neg")).cast("bigint").alias("max_gap_seconds"),
        F.timestamp_micros(F.col("b.start")).alias("gap_start"),
    )


def commit_sessions(commits: DataFrame, gap_minutes: int = 120) -> DataFrame:
    """Work sessions per name: commits at most ``gap_minutes`` apart.

    Commits within one stretch of time as long as the gap always share a session,
    so they first reduce to one row per name and stretch; sessions are runs of
    those rows.
    """
    gap = int(gap_minutes) * 60 * _US
    stretches = (
        _named_micros(commits)
        .groupBy("committer_name", F.floor(F.col("us") / max(gap, 1)).alias("stretch"))
        .agg(F.min("us").alias("lo"), F.max("us").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("committer_name").orderBy("stretch")
    starts = F.coalesce(F.col("lo") - F.lag("hi").over(in_order) > gap, F.lit(True))
    sessions = (
        stretches.withColumn("starts", starts.cast("int"))
        .withColumn("session", F.sum("starts").over(in_order))
        .groupBy("committer_name", "session")
        .agg(F.min("lo").alias("start"), F.max("hi").alias("end"), F.sum("n").alias("num_commits"))
    )
    return sessions.select(
        "committer_name",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "num_commits",
    )


def daily_active_committers(commits: DataFrame) -> DataFrame:
    """commit_date, active_committers (distinct non-null names) and num_commits."""
    return commits.groupBy(local_date("committer_date").alias("commit_date")).agg(
        F.count_distinct("committer_name").alias("active_committers"), F.count(F.lit(1)).alias("num_commits")
    )
