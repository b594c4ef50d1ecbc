"""When commits happen: weekday by hour-block heatmaps and their variants.

Counts are aggregated per cell (at most 7 x 24 keys), so every heatmap is a
pruned scan, a partial aggregate, one tiny exchange and a final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlens.functions.dates import hour_of_day, wall_micros, weekday_index, written_wall_clock
from commitlens.functions.timeparts import (
    BLOCK_COLUMNS,
    BLOCKS,
    day_label,
    even_hour_block,
    hour_block,
    time_parts,
)


def with_time_parts(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """``commits`` plus day, hour and the uneven hour_block in zone ``tz``."""
    parts = time_parts("committer_date", tz)
    return commits.withColumns({"day": parts["day"], "hour": parts["hour"], "hour_block": parts["hour_block"]})


def commit_time_parts(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    return with_time_parts(commits.select("commit_id", "committer_date"), tz).select(
        "commit_id", "day", "hour", "hour_block"
    )


def _hour_cells(frame: DataFrame, keys: list[str], micros: Column) -> DataFrame:
    """Rows per (keys, weekday index, hour): integer keys, so the per-row work
    is arithmetic; labels are attached to the aggregated cells afterwards."""
    return frame.groupBy(
        *keys, weekday_index(micros).alias("d"), hour_of_day(micros).alias("h")
    ).agg(F.count(F.lit(1)).alias("n"))


def _labelled(cells: DataFrame, keys: list[str], block=hour_block) -> DataFrame:
    """Sum hour cells into (keys, day_pos, day, hour_block) cells."""
    return cells.groupBy(
        *keys,
        (F.col("d") + 1).cast("int").alias("day_pos"),
        day_label(F.col("d")).alias("day"),
        block(F.col("h")).alias("hour_block"),
    ).agg(F.sum("n").cast("bigint").alias("num_commits"))


def _calendar_order(cells: DataFrame, *keys: str) -> DataFrame:
    """Sort a result of at most 7 x 24 cells inside one partition.

    The cell count is fixed by the calendar, so one partition is bounded and
    the sort needs no range-partitioning pass.
    """
    return cells.coalesce(1).sortWithinPartitions(*keys)


def heatmap_counts(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """day_pos, day, hour_block, num_commits for observed cells, calendar order."""
    cells = _hour_cells(commits, [], wall_micros("committer_date", tz))
    return _calendar_order(_labelled(cells, []), "day_pos", "hour_block")


def heatmap_matrix(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Weekdays as rows and the eight blocks as columns; empty cells are null.

    The block labels are given to ``pivot`` so no extra job discovers them and
    the schema is the same whatever the data holds.
    """
    cells = _labelled(_hour_cells(commits, [], wall_micros("committer_date", tz)), [])
    wide = cells.groupBy("day_pos", "day").pivot("hour_block", BLOCKS).agg(F.first("num_commits"))
    renamed = [F.col(f"`{b}`").cast("bigint").alias(c) for b, c in zip(BLOCKS, BLOCK_COLUMNS)]
    return _calendar_order(wide, "day_pos").select("day", *renamed)


def even_block_heatmap(commits: DataFrame) -> DataFrame:
    """Heatmap counts with even blocks (0-2 is '00-03'), UTC."""
    cells = _hour_cells(commits, [], wall_micros("committer_date"))
    return _calendar_order(_labelled(cells, [], even_hour_block), "day_pos", "hour_block")


def hourly_heatmap(commits: DataFrame) -> DataFrame:
    """Counts per weekday and single UTC hour."""
    cells = _hour_cells(commits, [], wall_micros("committer_date"))
    out = cells.select(
        (F.col("d") + 1).cast("int").alias("day_pos"),
        day_label(F.col("d")).alias("day"),
        F.col("h").alias("hour"),
        F.col("n").alias("num_commits"),
    )
    return _calendar_order(out, "day_pos", "hour")


def local_time_heatmap(records: DataFrame) -> DataFrame:
    """Heatmap in each author's own local time, read from the written offset.

    ``records`` holds one row per commit with ``date_text``; the wall clock is
    the one written in the text, before its offset is applied.
    """
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    micros = F.timestamp_diff("MICROSECOND", epoch, written_wall_clock(F.col("date_text")))
    cells = _hour_cells(records, [], micros)
    return _calendar_order(_labelled(cells, []), "day_pos", "hour_block")


def committer_heatmap_profile(commits: DataFrame) -> DataFrame:
    """Each name's share of its commits in every observed (day, hour_block)."""
    named = commits.where(F.col("committer_name").isNotNull())
    cells = _labelled(_hour_cells(named, ["committer_name"], wall_micros("committer_date")), ["committer_name"])
    # The per-name total is a second aggregate over at most 56 cells per
    # name, joined back on the name; no window buffers a whole name.
    totals = cells.groupBy("committer_name").agg(F.sum("num_commits").alias("total"))
    return cells.join(totals, "committer_name").select(
        "committer_name", "day", "hour_block", "num_commits", (F.col("num_commits") / F.col("total")).alias("share")
    )


def heatmap_per_repo(raw: DataFrame) -> DataFrame:
    """Heatmap cells per repository over deduplicated raw commits (UTC)."""
    cells = _labelled(_hour_cells(raw, ["repo_url"], wall_micros("committer_date")), ["repo_url"])
    return cells.select("repo_url", "day", "hour_block", "num_commits")


def heatmap_per_month(stored: DataFrame) -> DataFrame:
    """Heatmap cells per ``commit_month`` of the stored table (UTC)."""
    cells = _labelled(_hour_cells(stored, ["commit_month"], wall_micros("committer_date")), ["commit_month"])
    return cells.select("commit_month", "day", "hour_block", "num_commits")


def activity_report(commits: DataFrame, k: int = 5, tz: str = "UTC") -> DataFrame:
    """Top names, longest span and heatmap from one pass over ``commits``."""
    micros = wall_micros("committer_date", tz)
    base = (
        commits.groupBy("committer_name", weekday_index(micros).alias("d"), hour_of_day(micros).alias("h"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("committer_date").alias("lo"), F.max("committer_date").alias("hi"))
        .persist()
    )
    per_name = (
        base.where(F.col("committer_name").isNotNull())
        .groupBy("committer_name")
        .agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    )
    empty = F.lit(None).cast("string")
    top = per_name.orderBy(F.desc("n"), F.asc("committer_name")).limit(k)
    top = top.select(
        F.lit("top_committers").alias("section"),
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("committer_name"))).alias("rank"),
        "committer_name",
        empty.alias("day"),
        empty.alias("hour_block"),
        F.col("n").cast("bigint").alias("value"),
    )
    seconds = F.floor((F.unix_micros("hi") - F.unix_micros("lo")) / 1_000_000).cast("bigint")
    span = per_name.select("committer_name", seconds.alias("s")).orderBy(F.desc("s"), F.asc("committer_name")).limit(1)
    span = span.select(
        F.lit("longest_span").alias("section"),
        F.lit(1).alias("rank"),
        "committer_name",
        empty.alias("day"),
        empty.alias("hour_block"),
        F.col("s").alias("value"),
    )
    heat = _labelled(base.groupBy("d", "h").agg(F.sum("n").alias("n")), [])
    heat = _calendar_order(heat, "day_pos", "hour_block").select(
        F.lit("heatmap").alias("section"),
        F.lit(None).cast("int").alias("rank"),
        empty.alias("committer_name"),
        "day",
        "hour_block",
        F.col("num_commits").alias("value"),
    )
    return top.unionByName(span).unionByName(heat)
