"""Connected groups: identity clusters of names and emails, fork families."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.operators.components import connected_components
from commitlens.scratch import stored

# Node-id prefixes: emails sort before names, so the smallest node of a
# cluster is always its smallest email.
_EMAIL = "0"
_NAME = "1"


def _identity_pairs(commits: DataFrame) -> DataFrame:
    """Rows per (lower-cased email, exact name): the only input the identity
    queries need, one scan of the commits, bounded by distinct identities."""
    return (
        commits.where(F.col("committer_email").isNotNull())
        .groupBy(F.lower("committer_email").alias("email_lc"), "committer_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _clusters_from_pairs(pairs: DataFrame) -> DataFrame:
    email_id = F.concat(F.lit(_EMAIL), F.col("email_lc"))
    name_id = F.concat(F.lit(_NAME), F.col("committer_name"))
    named = pairs.where(F.col("committer_name").isNotNull())
    edges = named.select(name_id.alias("src"), email_id.alias("dst")).distinct()
    nodes = pairs.select(email_id.alias("node")).unionByName(named.select(name_id.alias("node"))).distinct()
    comps = connected_components(edges)
    labelled = nodes.join(comps, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return labelled.select(
        F.when(F.col("node").startswith(_EMAIL), F.lit("email")).otherwise(F.lit("name")).alias("kind"),
        F.substring("node", 2, 1 << 30).alias("value"),
        F.substring("component", 2, 1 << 30).alias("cluster_key"),
    )


def identity_clusters(commits: DataFrame) -> DataFrame:
    """kind ('name' | 'email'), value, cluster_key (smallest email of the cluster)."""
    return _clusters_from_pairs(stored(_identity_pairs(commits), "identities"))


def top_committers_by_identity(commits: DataFrame, k: int = 5) -> DataFrame:
    """The k clusters with the most commits and the most frequent name of each."""
    pairs = stored(_identity_pairs(commits), "identities")
    clusters = _clusters_from_pairs(pairs).where(F.col("kind") == "email").select(
        F.col("value").alias("email_lc"), "cluster_key"
    )
    per_name = pairs.join(clusters, "email_lc").groupBy("cluster_key", "committer_name").agg(F.sum("n").alias("n"))
    named_best = F.min(
        F.when(F.col("committer_name").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("committer_name")))
    )
    per_cluster = per_name.groupBy("cluster_key").agg(
        F.sum("n").cast("bigint").alias("num_commits"), named_best.alias("best")
    )
    return (
        per_cluster.select("cluster_key", "num_commits", F.col("best.committer_name").alias("display_name"))
        .orderBy(F.desc("num_commits"), F.asc("cluster_key"))
        .limit(k)
    )


def fork_clusters(raw: DataFrame) -> DataFrame:
    """repo_url, family_key (smallest repo_url of its family), family_size.

    Each sha links its repositories to the smallest of them (a star, not all
    pairs), so the edge list grows linearly with the records.
    """
    pairs = raw.select("sha", "repo_url").distinct()
    hub = pairs.groupBy("sha").agg(F.min("repo_url").alias("hub"))
    edges = pairs.join(hub, "sha").where(F.col("repo_url") != F.col("hub")).select(
        F.col("repo_url").alias("src"), F.col("hub").alias("dst")
    ).distinct()
    repos = raw.select(F.col("repo_url").alias("node")).distinct()
    comps = connected_components(edges)
    labelled = repos.join(comps, "node", "left").withColumn("family_key", F.coalesce("component", "node"))
    sizes = labelled.groupBy("family_key").agg(F.count(F.lit(1)).alias("family_size"))
    return labelled.join(sizes, "family_key").select(F.col("node").alias("repo_url"), "family_key", "family_size")
