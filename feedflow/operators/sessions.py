"""Time-ordered analytics over first-arriving statuses: posting sessions and sliding windows.

Sessions are split where the gap between an account's consecutive statuses exceeds the gap.
A busy account may post a large share of the feed, so its timeline is never sorted in one
task: it is cut into time segments (one hour by default), gaps are found inside each
(account, segment) and carried across segment borders from one summary row per segment (see
:mod:`feedflow.operators.ordered`). Session starts are then propagated the same way, and the
sessions are one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.operators import ordered

SEGMENT_SECONDS = 3600


def sessions(statuses: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per posting session: ``user_id``, ``session_start``, ``session_end`` and
    ``statuses``. ``statuses`` holds one row per status with ``user_id`` and ``created_at``."""
    events = statuses.filter(
        F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    ).select("user_id", "status_id", "created_at")
    segment = F.floor(F.unix_seconds("created_at") / SEGMENT_SECONDS)
    with_prev = ordered.previous_value(
        events, ["user_id"], segment, ["created_at", "status_id"], "created_at", "prev_at"
    )
    gap = F.unix_micros("created_at") - F.unix_micros("prev_at")
    starts = with_prev.withColumn(
        "start_at",
        F.when(
            F.col("prev_at").isNull() | (gap > F.lit(gap_minutes * 60 * 1_000_000)),
            F.col("created_at"),
        ),
    )
    with_session = ordered.running_max_upto(
        starts, ["user_id"], segment, ["created_at", "status_id"], "start_at", "session_start"
    )
    return with_session.groupBy("user_id", "session_start").agg(
        F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("statuses")
    ).select("user_id", "session_start", "session_end", "statuses")


def sliding_hashtag_counts(
    statuses: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Distinct statuses per hashtag in sliding windows of ``created_at``.

    Hashtags are lower-cased and counted once per status (``statuses`` holds one row per
    status id); a status falls into every window holding its creation time.
    """
    tagged = statuses.filter(F.col("created_at").isNotNull()).select(
        "status_id",
        "created_at",
        F.explode(F.array_distinct(F.transform("hashtags", F.lower))).alias("hashtag"),
    )
    windowed = tagged.groupBy(F.window("created_at", length, slide).alias("w"), "hashtag").agg(
        F.count(F.lit(1)).alias("statuses")
    )
    return windowed.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "hashtag",
        "statuses",
    )
