"""Landed feed lines: parse once, classify, pick out statuses and feed notices.

Every feed job starts from the same parse: each line's ``raw`` is read as exactly one JSON
document (:func:`feedflow.functions.json_parse.with_json_document`). From it:

- a line's *status* is ``ok`` (an object with the case-sensitive key ``text``, whatever its
  value), ``missing_text`` (valid JSON that is not an object or lacks ``text``, as feed
  notices, ``{"Text": ...}`` and arrays are) or ``malformed_json``;
- a *status line* is an object with an integer ``id`` and an object ``user``;
- a *delete notice* names ``delete.status.id``; a *limit notice* carries ``limit.track``.

All of this is narrow (row-by-row) work: no shuffle until a job groups the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.json_parse import (
    has_key,
    is_object,
    json_array,
    json_int,
    json_string,
    with_json_document,
)
from feedflow.functions.timefmt import parse_status_time

OK = "ok"
MISSING_TEXT = "missing_text"
MALFORMED_JSON = "malformed_json"


def with_document(lines: DataFrame, raw: str = "raw", mark: str | None = None) -> DataFrame:
    """Add ``doc``, the line parsed as one JSON document (VARIANT, NULL if malformed), and
    with ``mark`` a flag for lines parsed by the permissive helper."""
    return with_json_document(lines, raw, "doc", mark)


def record_status(doc: Column) -> Column:
    """``ok``, ``missing_text`` or ``malformed_json`` for a parsed document column."""
    return (
        F.when(doc.isNull(), F.lit(MALFORMED_JSON))
        .when(has_key(doc, "$.text"), F.lit(OK))
        .otherwise(F.lit(MISSING_TEXT))
    )


def classify_lines(lines: DataFrame, raw: str = "raw") -> DataFrame:
    """Add ``doc`` and ``status`` to feed lines; every input row keeps its own row."""
    parsed = with_document(lines, raw)
    return parsed.withColumn("status", record_status(F.col("doc")))


def is_status_line(doc: Column, require_user_id: bool = False) -> Column:
    """An object with an integer ``id`` and an object ``user`` (with an integer ``user.id``
    when ``require_user_id``)."""
    cond = json_int(doc, "$.id").isNotNull() & is_object(doc, "$.user")
    if require_user_id:
        cond = cond & json_int(doc, "$.user.id").isNotNull()
    return F.coalesce(cond, F.lit(False))


def hashtag_texts(doc: Column) -> Column:
    """``entities.hashtags[].text`` values in order, as strings; empty when there are none."""
    tags = json_array(doc, "$.entities.hashtags")
    texts = F.transform(tags, lambda t: F.try_variant_get(t, "$.text", "string"))
    return F.coalesce(F.filter(texts, lambda t: t.isNotNull()), F.array().cast("array<string>"))


def status_fields(doc: Column) -> dict[str, Column]:
    """Typed status fields read from a parsed status document. Values are kept as given."""
    return {
        "status_id": json_int(doc, "$.id"),
        "created_at": parse_status_time(json_string(doc, "$.created_at")),
        "user_id": json_int(doc, "$.user.id"),
        "screen_name": json_string(doc, "$.user.screen_name"),
        "followers_count": json_int(doc, "$.user.followers_count"),
        "text": json_string(doc, "$.text"),
        "text_value": F.try_variant_get(doc, "$.text", "variant"),
        "lang": json_string(doc, "$.lang"),
        "reply_to": json_int(doc, "$.in_reply_to_status_id"),
        "retweet_of": json_int(doc, "$.retweeted_status.id"),
        "hashtags": hashtag_texts(doc),
    }


def status_lines(
    lines: DataFrame, fields: list[str], require_user_id: bool = False
) -> DataFrame:
    """Status lines of the feed with the chosen typed fields.

    Output: ``line_id``, ``landed_at`` and the requested fields from :func:`status_fields`
    (``status_id`` always). Every status line counts, repeated deliveries included.
    """
    lenient = "text_raw" in fields
    parsed = with_document(
        lines.select("line_id", "landed_at", "raw"), mark="lenient" if lenient else None
    )
    statuses = parsed.filter(is_status_line(F.col("doc"), require_user_id))
    available = status_fields(F.col("doc"))
    if lenient:
        # The raw line, kept only where the text is re-encoded from it: texts of rare kinds,
        # and lines read by the permissive helper (whose NaN reads as null in the VARIANT).
        text_kind = F.schema_of_variant(available["text_value"])
        rare = ~text_kind.isin("STRING", "VOID", "BIGINT") | F.col("lenient")
        available["text_raw"] = F.when(rare, F.col("raw"))
    wanted = ["status_id"] + [f for f in fields if f != "status_id"]
    return statuses.select("line_id", "landed_at", *[available[f].alias(f) for f in wanted])


def current_versions(status_rows: DataFrame) -> DataFrame:
    """One row per ``status_id``: its current version, the line with the latest
    ``landed_at``, ties to the larger ``line_id``.

    A grouped ``max_by`` keeps this a single shuffle on ``status_id`` with map-side partial
    aggregation; status ids are close to unique, so no key is hot.
    """
    others = [c for c in status_rows.columns if c != "status_id"]
    picked = status_rows.groupBy("status_id").agg(
        F.max_by(F.struct(*others), F.struct("landed_at", "line_id")).alias("v")
    )
    return picked.select("status_id", *[F.col(f"v.{c}").alias(c) for c in others])


def current_statuses(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Current version of every status, with the chosen fields plus line_id and landed_at."""
    return current_versions(status_lines(lines, fields))


def delete_notices(lines: DataFrame) -> DataFrame:
    """Delete notices: ``line_id``, ``landed_at`` and ``deleted_id`` (``delete.status.id``)."""
    parsed = with_document(lines.select("line_id", "landed_at", "raw"))
    deleted = json_int(F.col("doc"), "$.delete.status.id")
    return parsed.select("line_id", "landed_at", deleted.alias("deleted_id")).filter(
        F.col("deleted_id").isNotNull()
    )


def limit_notices(lines: DataFrame) -> DataFrame:
    """Rate-limit notices: ``line_id``, ``landed_at`` and ``track`` (``limit.track``)."""
    parsed = with_document(lines.select("line_id", "landed_at", "raw"))
    track = json_int(F.col("doc"), "$.limit.track")
    return parsed.select("line_id", "landed_at", track.alias("track")).filter(
        F.col("track").isNotNull()
    )
