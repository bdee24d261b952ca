"""Account profiles and keyed status tables built from status lines.

Keyed tables are Parquet snapshots. Merging a batch into a snapshot keeps, per key, the row
that landed last (ties to the larger line id): the merged snapshot is the grouped
``max_by`` over the old snapshot and the batch, written as the next snapshot. The rule is
order-independent, so merging the same batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.context import checkpointed
from feedflow.operators import ordered, records

SEGMENT_SECONDS = 3600


def merge_newest(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``snapshot`` by ``status_id``: matched ids take the newer row
    (by ``landed_at``, then ``line_id``), new ids are inserted."""
    columns = snapshot.columns
    return records.current_versions(snapshot.unionByName(batch.select(*columns))).select(*columns)


def merge_profiles(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert profiles by ``user_id``: the row from the later status line wins, whichever run
    brought it, so loading an older part of the feed again changes no newer profile.

    ``statuses`` of the updates counts only what earlier runs had not counted, and is added."""
    profile = F.struct("screen_name", "followers_count", "as_of")
    merged = table.unionByName(updates).groupBy("user_id").agg(
        F.max_by(profile, "as_of").alias("p"), F.sum("statuses").alias("statuses")
    )
    return merged.select("user_id", "p.*", "statuses").select(*table.columns)


def posted(lines: DataFrame) -> DataFrame:
    """Status lines with what a profile takes from them."""
    return records.status_lines(
        lines, ["created_at", "user_id", "screen_name", "followers_count"], require_user_id=True
    )


def latest_profiles(statuses: DataFrame, new_posts: DataFrame) -> DataFrame:
    """Per account of :func:`posted` lines: screen name and follower count of the latest one (by
    created_at, then landed_at, then line_id), its place in this order (``as_of``), and the
    number of the account's ``new_posts`` (distinct ``user_id``, ``status_id``)."""
    order = F.struct("created_at", "landed_at", "line_id")
    latest = F.max_by(F.struct("screen_name", "followers_count", order.alias("as_of")), order)
    counts = new_posts.groupBy("user_id").agg(F.count("*").alias("new"))
    newest = statuses.groupBy("user_id").agg(latest.alias("p"))
    return newest.join(counts, "user_id", "left").select(
        "user_id",
        F.col("p.screen_name").alias("screen_name"),
        F.col("p.followers_count").alias("followers_count"),
        F.coalesce("new", F.lit(0)).alias("statuses"),
        F.col("p.as_of").alias("as_of"),
    )


def follower_history(lines: DataFrame) -> DataFrame:
    """Validity intervals of each account's follower count.

    Of an account's lines with the same created_at, the one with the latest landed_at (ties to
    the larger line_id) counts. Each run of consecutive equal counts becomes one interval from
    its first line's created_at to the next run's start. A busy account's timeline is split
    into hourly segments (see :mod:`feedflow.operators.ordered`), so no task holds a whole
    timeline.
    """
    statuses = records.status_lines(
        lines, ["created_at", "user_id", "followers_count"], require_user_id=True
    ).filter(F.col("followers_count").isNotNull() & F.col("created_at").isNotNull())
    # Parsed once; the ordered scans below read these narrow rows several times.
    rows = checkpointed(
        statuses.groupBy("user_id", "created_at").agg(
            F.max_by("followers_count", F.struct("landed_at", "line_id")).alias("followers_count")
        )
    )
    segment = F.floor(F.unix_seconds("created_at") / SEGMENT_SECONDS)
    with_prev = ordered.previous_value(
        rows, ["user_id"], segment, ["created_at"], "followers_count", "prev_count"
    )
    starts = with_prev.filter(
        F.col("prev_count").isNull() | (F.col("prev_count") != F.col("followers_count"))
    ).select("user_id", "created_at", "followers_count")
    # The next run's start: the previous start in reverse order.
    reverse = starts.select(
        "user_id",
        "created_at",
        "followers_count",
        (-F.unix_micros("created_at")).alias("r_created"),
    )
    with_next = ordered.previous_value(
        reverse,
        ["user_id"],
        F.floor(F.col("r_created") / F.lit(SEGMENT_SECONDS * 1_000_000)),
        ["r_created"],
        "created_at",
        "valid_to",
    )
    return with_next.select(
        "user_id", "followers_count", F.col("created_at").alias("valid_from"), "valid_to"
    )
