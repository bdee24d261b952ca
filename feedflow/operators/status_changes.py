"""Change data capture for the status table: what differs between the ends of successive days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.json_parse import json_int
from feedflow.functions.timefmt import utc_date
from feedflow.operators import records


def daily_changes(lines: DataFrame) -> DataFrame:
    """``day``, ``status_id``, ``change`` (insert, update or delete) and ``line_id``.

    A status exists from the day its first line lands until the day of the first delete notice that
    names it, and its version is the line landed last. Repeats of the same text are no update. An
    insert or update names the day's last line, a delete the last line before that day.

    The feed is parsed once and shrinks to one row per status and day in the shuffle's map side, so
    a status that many notices name is no hot key."""
    parsed = records.with_document(lines.select("line_id", "landed_at", "raw"))
    doc = F.col("doc")
    line = F.struct("line_id", F.sha2(F.col("raw").cast("binary"), 256).alias("digest"))
    no_line = F.lit(None).cast("struct<line_id: bigint, digest: string>")
    posted = F.when(records.is_status_line(doc), json_int(doc, "$.id"))
    events = parsed.select(
        utc_date(F.col("landed_at")).alias("day"), "landed_at", "line_id",
        F.explode(
            F.array(
                F.struct(posted.alias("status_id"), line.alias("line")),
                F.struct(json_int(doc, "$.delete.status.id").alias("status_id"), no_line.alias("line")),
            )
        ).alias("event"),
    ).select("day", "landed_at", "line_id", "event.*").filter(F.col("status_id").isNotNull())
    landed = F.when(F.col("line").isNotNull(), F.struct("landed_at", "line_id"))
    days = events.groupBy("status_id", "day").agg(
        F.max_by("line", landed).alias("now"), F.max(F.col("line").isNull()).alias("noticed")
    )
    earlier = (
        Window.partitionBy("status_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    )
    compared = days.select(
        "day", "status_id", "now", "noticed",
        F.last("now", ignorenulls=True).over(earlier).alias("before"),
        F.coalesce(F.max("noticed").over(earlier), F.lit(False)).alias("gone"),
    )
    change = (
        F.when(F.col("noticed"), F.when(F.col("before").isNotNull(), "delete"))
        .when(F.col("before").isNull(), "insert")
        .when(F.col("now.digest") != F.col("before.digest"), "update")
    )
    line_id = F.when(F.col("noticed"), F.col("before.line_id")).otherwise(F.col("now.line_id"))
    return (
        compared.filter(~F.col("gone"))
        .select("day", "status_id", change.alias("change"), line_id.alias("line_id"))
        .filter(F.col("change").isNotNull())
    )
