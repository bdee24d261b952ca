"""Feed quality reports over landed lines: parse outcomes, files, repeats, lateness, notices.

Each report is one pass over the lines followed by at most one grouped aggregation, so the only
shuffle is on the report's key, after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.timefmt import (
    seconds_between,
    utc_date,
    utc_hour,
    whole_seconds_between,
)
from feedflow.operators import records


def classified_for_quarantine(lines: DataFrame) -> DataFrame:
    """``line_id``, ``status`` and, for lines that are not ``ok`` only, ``raw``."""
    classified = records.classify_lines(lines.select("line_id", "raw"))
    keep_raw = F.when(F.col("status") != records.OK, F.col("raw"))
    return classified.select("line_id", "status", keep_raw.alias("raw"))


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Write rejected lines as JSON Lines (all columns) to a fresh quarantine folder."""
    rejects.write.mode("errorifexists").json(path)


def reject_counts(lines: DataFrame) -> DataFrame:
    """Per landed file and reject reason: number of such lines. Files without rejects have no row."""
    classified = records.classify_lines(lines.select("line_id", "source_file", "raw"))
    return (
        classified.filter(F.col("status") != records.OK)
        .groupBy("source_file", "status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def reject_trend(lines: DataFrame) -> DataFrame:
    """Per UTC landing hour and reject reason: rejected lines and the files they came from,
    so a drop in feed quality shows up as a spike at the hour it landed."""
    classified = records.classify_lines(lines.select("line_id", "source_file", "landed_at", "raw"))
    return (
        classified.filter(F.col("status") != records.OK)
        .groupBy(utc_hour(F.col("landed_at")).alias("hour"), F.col("status").alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("source_file").alias("files"))
    )


def file_manifest(lines: DataFrame) -> DataFrame:
    """Per landed file: line counts by parse outcome and the landing time range."""
    classified = records.classify_lines(lines.select("line_id", "source_file", "landed_at", "raw"))
    status = F.col("status")
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == records.OK).alias("ok_lines"),
        F.count_if(status == records.MALFORMED_JSON).alias("malformed_lines"),
        F.count_if(status == records.MISSING_TEXT).alias("missing_text_lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def preview(lines: DataFrame, rows: int = 20, width: int = 20) -> DataFrame:
    """The ``rows`` lines with the smallest ``line_id``, ``raw`` cut like ``show()`` cuts cells:
    longer than ``width`` characters becomes the first ``width - 3`` and ``...``.

    ``orderBy().limit()`` plans as a top-k: each task keeps ``rows`` candidates, so only
    ``rows x tasks`` rows reach the final merge.
    """
    raw = F.col("raw")
    cut = F.when(F.length(raw) <= width, raw).otherwise(
        F.concat(F.substring(raw, 1, width - 3), F.lit("..."))
    )
    return lines.select("line_id", cut.alias("raw_preview")).orderBy("line_id").limit(rows)


def distinct_raw_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct ``raw``: the first landed copy's ``line_id`` (ties to the smaller
    id), ``raw`` and ``copies``. Grouping by the text itself; partial aggregation collapses
    repeats before the shuffle."""
    return lines.groupBy("raw").agg(
        F.min(F.struct("landed_at", "line_id")).getField("line_id").alias("line_id"),
        F.count(F.lit(1)).alias("copies"),
    ).select("line_id", "raw", "copies")


def late_arrivals(lines: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Status lines that landed more than ``threshold_seconds`` after their ``created_at``."""
    statuses = records.status_lines(lines, ["created_at"])
    delay = whole_seconds_between(F.col("landed_at"), F.col("created_at"))
    exact = seconds_between(F.col("landed_at"), F.col("created_at"))
    return statuses.filter(exact > F.lit(float(threshold_seconds))).select(
        "line_id", "status_id", "created_at", "landed_at", delay.alias("delay_seconds")
    )


def limit_notice_summary(lines: DataFrame) -> DataFrame:
    """Per UTC landing hour with a rate-limit notice: notice count and largest ``limit.track``."""
    notices = records.limit_notices(lines)
    return notices.groupBy(utc_hour(F.col("landed_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("notices"), F.max("track").alias("max_track")
    )


def landing_delay_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC landing day: status line count, approximate p50 and p99 landing delay, and the
    exact largest delay (seconds, microseconds kept).

    ``percentile_approx`` is a mergeable sketch (rank error about 1/accuracy of the count),
    built per task and merged after the shuffle, so memory per group stays bounded.
    """
    statuses = records.status_lines(lines, ["created_at"]).filter(
        F.col("created_at").isNotNull()
    )
    delay = seconds_between(F.col("landed_at"), F.col("created_at"))
    with_delay = statuses.select(utc_date(F.col("landed_at")).alias("day"), delay.alias("delay"))
    quantiles = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    return with_delay.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        quantiles.alias("q"),
        F.max("delay").alias("max_delay"),
    ).select(
        "day",
        "lines",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p99"),
        "max_delay",
    )


def distinct_accounts_per_day(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC day of ``created_at``: HyperLogLog++ estimate of distinct posting accounts.

    The sketch is built per task and merged, a few kilobytes per day whatever the volume.
    """
    statuses = records.status_lines(lines, ["created_at", "user_id"], require_user_id=True)
    dated = statuses.filter(F.col("created_at").isNotNull()).select(
        utc_date(F.col("created_at")).alias("day"), "user_id"
    )
    return dated.groupBy("day").agg(
        F.approx_count_distinct("user_id", rsd=relative_sd).cast("bigint").alias("accounts")
    )
