"""Analyses of the stored commit table (``<data_dir>/commits``).

Time parameters that are left out default to the newest commit in the
table, so a rerun over the same data gives the same answer.
"""

from __future__ import annotations



from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.config import scratch_path
from commitlens.functions.dates import days_before, local_date, newest_instant, utc_timestamp
from commitlens.operators import activity as A
from commitlens.operators import contributors as C
from commitlens.operators import heatmap as H
from commitlens.operators import identity as I
from commitlens.operators import sketches as K
from commitlens.plans import store as S
from commitlens.schema import COMMIT_FIELDS
from commitlens.sources.tables import read_table


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commits")


def _newest_commit(commits: DataFrame):
    return newest_instant(commits, "committer_date")


def commits_per_committer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit count of every non-null committer name."""
    return C.commits_per_committer(_commits(spark, data_dir))


def top_committers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most active committer names (ties by name)."""
    return C.top_committers(_commits(spark, data_dir), k)


def activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last commit time and elapsed seconds per committer name."""
    return C.activity_spans(_commits(spark, data_dir))


def longest_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committer with the longest first-to-last span (the "streak")."""
    return C.longest_span(_commits(spark, data_dir))


def committer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the committers who started in a month, how many are active in each later one."""
    return C.committer_retention(_commits(spark, data_dir))


def heatmap_counts(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Commits per weekday and uneven three-hour block, calendar order."""
    return H.heatmap_counts(_commits(spark, data_dir), tz)


def heatmap_matrix(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """The heatmap as weekday rows by eight block columns."""
    return H.heatmap_matrix(_commits(spark, data_dir), tz)


def commit_time_parts(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Weekday, hour and hour block of every commit in zone ``tz``."""
    return H.commit_time_parts(_commits(spark, data_dir), tz)


def even_block_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap counts with even three-hour blocks."""
    return H.even_block_heatmap(_commits(spark, data_dir))


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per weekday and single hour."""
    return H.hourly_heatmap(_commits(spark, data_dir))


def committer_heatmap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each committer's share of commits per weekday and hour block."""
    return H.committer_heatmap_profile(_commits(spark, data_dir))


def commits_in_lookback(spark: SparkSession, data_dir: str, as_of=None, days: int = 180) -> DataFrame:
    """Commits at or after ``as_of - days``; no upper bound.

    ``as_of`` defaults to the newest commit time.  When the table is stored
    partitioned by month, the cutoff also prunes whole months.
    """
    commits = _commits(spark, data_dir)
    as_of = _newest_commit(commits) if as_of is None else as_of
    if as_of is None:
        return commits.select(*COMMIT_FIELDS).where(F.lit(False))
    cutoff = days_before(utc_timestamp(as_of), F.lit(days))
    kept = commits.where(F.col("committer_date") >= cutoff)
    if S.PARTITION_COLUMN in commits.columns:
        kept = kept.where(F.col(S.PARTITION_COLUMN) >= S.commit_month(cutoff))
    return kept.select(*COMMIT_FIELDS)


def preview_commits(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` commits with the smallest ids, all five stored columns."""
    return _commits(spark, data_dir).select(*S.STORED_COLUMNS).orderBy("commit_id").limit(n)


def commits_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per UTC calendar date that has any."""
    return A.daily_counts(_commits(spark, data_dir))


def weekly_commits_per_committer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per committer name per Monday-start week."""
    return C.weekly_commits_per_committer(_commits(spark, data_dir))


def monthly_commit_counts(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Commits and distinct committers per month of the month-partitioned table.

    A table already partitioned by ``commit_month`` is read as it is;
    otherwise the commits are first written once in that layout (at
    ``store_path``, or a fresh folder below the checkpoint folder) and the
    counts are read from it.
    """
    commits = _commits(spark, data_dir)
    if S.PARTITION_COLUMN in commits.columns:
        stored = commits
    else:
        path = store_path or scratch_path(spark, "commits-by-month")
        S.write_partitioned_copy(commits, path)
        stored = S.read_store(spark, path)
    return stored.groupBy(S.PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("num_commits"), F.count_distinct("committer_name").alias("num_committers")
    )


def new_committers_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names making their first commit, per Monday-start week."""
    return C.new_committers_per_week(_commits(spark, data_dir))


def inactive_committers(spark: SparkSession, data_dir: str, as_of=None, days: int = 90) -> DataFrame:
    """Names with no commit in the ``days`` before ``as_of`` (default: newest commit)."""
    commits = _commits(spark, data_dir)
    as_of = _newest_commit(commits) if as_of is None else as_of
    if as_of is None:
        return C.inactive_committers(commits, F.lit(None).cast("timestamp"))
    return C.inactive_committers(commits, days_before(utc_timestamp(as_of), F.lit(days)))


def weekend_commit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, the share of commits on Saturday and Sunday."""
    return C.weekend_commit_share(_commits(spark, data_dir))


def names_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails used under more than one committer name."""
    return C.names_per_email(_commits(spark, data_dir))


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and distinct addresses per email domain."""
    return C.email_domain_counts(_commits(spark, data_dir))


def case_variant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names written differently by case, spaces or Unicode form."""
    return C.case_variant_names(_commits(spark, data_dir))


def rolling_7day_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily commits with a trailing seven-day total, zero days included."""
    return A.rolling_7day_commits(_commits(spark, data_dir))


def commit_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with more commits than mean + 3 standard deviations of the series."""
    return A.commit_spike_days(_commits(spark, data_dir))


def activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, the longest quiet period between consecutive commits."""
    return A.activity_gaps(_commits(spark, data_dir))


def commit_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 120) -> DataFrame:
    """Work sessions per committer name, split by quiet gaps."""
    return A.commit_sessions(_commits(spark, data_dir), gap_minutes)


def longest_day_run(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Per name, the longest run of consecutive commit days."""
    return A.longest_day_run(_commits(spark, data_dir), tz)


def current_day_streaks(spark: SparkSession, data_dir: str, as_of_date=None) -> DataFrame:
    """Names on a run of commit days reaching ``as_of_date`` (default: newest date)."""
    commits = _commits(spark, data_dir)
    if as_of_date is None:
        newest = _newest_commit(commits)
        if newest is None:
            return A.current_day_streaks(commits, F.lit(None).cast("date"))
        as_of_date = commits.sparkSession.range(1).select(local_date(utc_timestamp(newest))).first()[0]
    return A.current_day_streaks(commits, F.lit(as_of_date).cast("date"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and emails linked into identity clusters."""
    return I.identity_clusters(_commits(spark, data_dir))


def top_committers_by_identity(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The most active people after merging identity variants."""
    return I.top_committers_by_identity(_commits(spark, data_dir), k)


def approx_commit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of commits per committer name."""
    return K.approx_commit_quantiles(_commits(spark, data_dir))


def approx_heavy_committers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names holding more than one percent of named commits."""
    return K.heavy_committers(_commits(spark, data_dir))


def activity_report(spark: SparkSession, data_dir: str, k: int = 5, tz: str = "UTC") -> DataFrame:
    """The three answers of the analysis job in one long table.

    section 'top_committers' (rank, committer_name, value = commits),
    'longest_span' (committer_name, value = seconds) and 'heatmap' (day,
    hour_block, value = commits).  The table is scanned once into counts and
    first/last times per (name, heatmap cell); all three answers are small
    aggregates of that reduction, whose size is bounded by names x 56.
    """
    return H.activity_report(_commits(spark, data_dir), k, tz)


def committer_activity_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Committers grouped by their weekday and hour-block profile (k-means)."""
    from commitlens.operators import models as M

    return M.committer_activity_clusters(_commits(spark, data_dir), k)


def commit_volume_forecast(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Daily commit forecast for the days after the newest commit."""
    from commitlens.operators import models as M

    return M.commit_volume_forecast(_commits(spark, data_dir), horizon)


def daily_active_committers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct committer names and commits per UTC day."""
    return A.daily_active_committers(_commits(spark, data_dir))
