"""Queries over saved nested commit records (``<data_dir>/raw_commits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitlens.operators import heatmap as H
from commitlens.operators import identity as I
from commitlens.operators import repos as R
from commitlens.operators import sketches as K
from commitlens.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_commits")


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.raw_commits(_raw(spark, data_dir))


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per leaf field of the nested records."""
    return R.flatten_payload(_raw(spark, data_dir))


def distinct_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct author and committer (name, email) pairs with record counts."""
    return R.distinct_identities(_raw(spark, data_dir))


def author_committer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committer identities that applied commits written by others."""
    return R.author_committer_mismatch(_raw(spark, data_dir))


def top_committers_per_repo(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most active author names of each repository."""
    return R.top_committers_per_repo(_commits(spark, data_dir), k)


def repo_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: commits, authors, first and last commit, span."""
    return R.repo_activity_summary(_commits(spark, data_dir))


def cross_repo_committers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author names committing to more than one repository."""
    return R.cross_repo_committers(_commits(spark, data_dir))


def shared_commits_across_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shas found under more than one repository."""
    return R.shared_commits_across_repos(_raw(spark, data_dir))


def heatmap_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday by hour-block heatmap per repository."""
    return H.heatmap_per_repo(_commits(spark, data_dir))


def repo_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, the fewest authors holding half of its named commits."""
    return R.repo_bus_factor(_commits(spark, data_dir))


def fork_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of repositories linked by shared commit ids."""
    return I.fork_clusters(_raw(spark, data_dir))


def approx_distinct_committers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct author names per repository."""
    return K.approx_distinct_committers(_commits(spark, data_dir))


def approx_distinct_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commit ids across all saved records."""
    return K.approx_distinct_commits(_raw(spark, data_dir))


def bot_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and unlinked identities that behave like automation."""
    from commitlens.operators import models as M

    return M.bot_account_detection(_raw(spark, data_dir))


def repo_new_authors_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """New authors per repository and week, an onboarding trend."""
    return R.repo_new_authors_per_week(_commits(spark, data_dir))


def repo_weekly_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and active authors per repository and week."""
    return R.repo_weekly_commits(_commits(spark, data_dir))


def repo_apply_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long written changes wait to be applied, per repository."""
    return R.repo_apply_delay(_raw(spark, data_dir))


def fork_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that two related repositories share, and those only one of them has."""
    return R.fork_divergence(_raw(spark, data_dir))


def commit_message_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each repository's work is fixes, features, docs, chores and releases."""
    return R.commit_message_kinds(_raw(spark, data_dir))
