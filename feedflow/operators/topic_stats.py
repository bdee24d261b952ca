"""Operators over topic records in the topic source's fixed seven-column schema.

``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP,
timestampType INT``; ``(topic, partition, offset)`` identifies a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.json_parse import with_json_document
from feedflow.functions.json_text import enrich_payload, row_to_json, utf8_text
from feedflow.functions.timefmt import seconds_between, utc_date, utc_hour
from feedflow.operators import ordered

# Offsets per segment for ordered scans inside one topic partition.
OFFSET_SEGMENT = 1 << 20

NULL_VALUE = "null_value"
INVALID_UTF8 = "invalid_utf8"
MALFORMED = "malformed"
JSON_NULL = "json_null"
NOT_STRING = "not_string"
STRING = "string"


def decode_payloads(records: DataFrame) -> DataFrame:
    """Classify each payload and decode JSON string literals back to text.

    Adds ``kind`` (null_value, invalid_utf8, malformed, json_null, not_string or string) and
    ``text`` (the decoded string for kind string, escapes resolved; else NULL).
    """
    as_text = F.col("value").cast("string")
    with_text = records.withColumn("_text", F.when(F.is_valid_utf8(as_text), as_text))
    with_doc = with_json_document(with_text, "_text", "_doc")
    kind = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(~F.is_valid_utf8(as_text), F.lit(INVALID_UTF8))
        .when(F.col("_doc").isNull(), F.lit(MALFORMED))
        .when(F.schema_of_variant("_doc") == "VOID", F.lit(JSON_NULL))
        .when(F.schema_of_variant("_doc") != "STRING", F.lit(NOT_STRING))
        .otherwise(F.lit(STRING))
    )
    text = F.when(kind == STRING, F.try_variant_get("_doc", "$", "string"))
    return with_doc.select(*records.columns, kind.alias("kind"), text.alias("text"))


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets and time range."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Each maximal run of missing offsets inside a topic partition's offset range."""
    offsets = records.select("topic", "partition", "offset")
    with_prev = ordered.previous_value(
        offsets,
        ["topic", "partition"],
        F.floor(F.col("offset") / OFFSET_SEGMENT),
        ["offset"],
        "offset",
        "prev_offset",
    )
    gaps = with_prev.filter(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("size"),
    )


def out_of_order(records: DataFrame) -> DataFrame:
    """Records whose timestamp is earlier than the latest timestamp of any record before
    them (by offset) in the same topic partition."""
    rows = records.select("topic", "partition", "offset", "timestamp")
    with_max = ordered.running_max_before(
        rows,
        ["topic", "partition"],
        F.floor(F.col("offset") / OFFSET_SEGMENT),
        ["offset"],
        "timestamp",
        "latest_before",
    )
    late = with_max.filter(F.col("timestamp") < F.col("latest_before"))
    return late.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        seconds_between(F.col("latest_before"), F.col("timestamp")).alias("behind_seconds"),
    )


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payload bytes seen at least twice on a topic: copies, first time and partitions."""
    return (
        records.filter(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.countDistinct("partition").alias("partitions"),
        )
        .filter(F.col("copies") >= 2)
    )


def records_by_key(records: DataFrame) -> DataFrame:
    """Per topic and decoded key text (NULL its own group): records and distinct values."""
    return records.groupBy("topic", utf8_text("key").alias("key")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("value").alias("distinct_values")
    )


def enriched(records: DataFrame) -> DataFrame:
    """Record identity plus the archive columns: payload length and quote-stripped payload.

    The payload is the value decoded as UTF-8 (never JSON-decoded); NULL stays NULL.
    """
    cols = enrich_payload(utf8_text("value"))
    return records.select(
        "topic", "partition", "offset", cols["word_length"].alias("word_length"),
        cols["replaced"].alias("replaced"),
    )


def enriched_json(records: DataFrame) -> DataFrame:
    """Record identity plus ``value``: the enriched columns as a JSON object text."""
    return enriched(records).select(
        "topic", "partition", "offset", row_to_json("word_length", "replaced").alias("value")
    )


def length_by_hour(records: DataFrame) -> DataFrame:
    """Per UTC hour of record time: records, mean and largest payload length."""
    with_len = records.filter(F.col("value").isNotNull()).select(
        utc_hour(F.col("timestamp")).alias("hour"),
        F.length(utf8_text("value")).alias("word_length"),
    )
    return with_len.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("word_length").alias("avg_length"),
        F.max("word_length").cast("int").alias("max_length"),
    )


def with_day(records: DataFrame) -> DataFrame:
    """All seven columns plus ``day``, the UTC date of the record time."""
    return records.withColumn("day", utc_date(F.col("timestamp")))


def key_value_strings(records: DataFrame) -> DataFrame:
    """Record identity plus key and value decoded as UTF-8 text (never JSON-decoded)."""
    return records.select(
        "topic", "partition", "offset", utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )


def compacted_snapshot(records: DataFrame) -> DataFrame:
    """Current value of every key: its record with the largest offset in the topic partition.

    Keyless records do not count. A newest record without a value deletes its key."""
    newest = F.max_by(F.struct("offset", "timestamp", "value"), "offset")
    return (
        records.filter(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(newest.alias("r"))
        .filter(F.col("r.value").isNotNull())
        .select("topic", "partition", "key", "r.offset", "r.timestamp", "r.value")
    )


def delivery_differences(sent: DataFrame, arrived: DataFrame, content: list[str]) -> DataFrame:
    """Contents that arrived more or fewer times than they were sent: ``content``, ``sent`` and
    ``arrived``. Messages carry no id of their own, so equal ones are counted."""
    both = sent.select(*content, F.lit(1).alias("_sent"), F.lit(0).alias("_arrived")).union(
        arrived.select(*content, F.lit(0), F.lit(1))
    )
    counts = both.groupBy(*content).agg(
        F.sum("_sent").alias("sent"), F.sum("_arrived").alias("arrived")
    )
    return counts.filter(F.col("sent") != F.col("arrived"))


def delivered(sent: DataFrame, arrived: DataFrame, content: list[str]) -> DataFrame:
    """Rows of ``sent`` whose content arrived at least as often as it was sent.

    Where copies of a content are missing, nothing tells which of its rows they belong to, so none
    of these rows is returned."""
    def digests(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"_a": F.xxhash64(*content), "_b": F.hash(*content)})

    # Digests are never NULL and far shorter than payloads.
    marked = digests(sent)
    lost = delivery_differences(marked, digests(arrived), ["_a", "_b"]).filter("arrived < sent")
    return marked.join(lost, ["_a", "_b"], "left_anti").select(*sent.columns)


def numbered(records: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Records with ``source_offset`` and a new ``offset`` that counts without gaps, in the order
    of the old ones, from 0 or from where ``ends`` (topic, partition, next_offset) stops.

    A partition is numbered in segments, each from the number of records in those before it."""
    group = ["topic", "partition"]
    placed = records.withColumnRenamed("offset", "source_offset").withColumn(
        "_segment", F.floor(F.col("source_offset") / OFFSET_SEGMENT)
    )
    sizes = placed.groupBy(*group, "_segment").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *group, "_segment", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    if ends is not None:
        starts = starts.join(ends, group, "left").withColumn(
            "_start", F.col("_start") + F.coalesce("next_offset", F.lit(0))
        )
    place = F.row_number().over(Window.partitionBy(*group, "_segment").orderBy("source_offset"))
    return (
        placed.withColumn("_place", place)
        .join(starts.select(*group, "_segment", "_start"), [*group, "_segment"])
        .select(
            *group, (F.col("_start") + F.col("_place") - 1).alias("offset"), "source_offset",
            "key", "value", "timestamp",
        )
    )


# Up to this many topic partitions, their positions are sent to every task.
MAX_BROADCAST_PARTITIONS = 100_000


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Records per topic partition that the archive has not reached yet.

    The archive stands at the largest ``next_offset`` of its committed batches; batches without
    ``committed_at`` were only planned. ``lag`` counts the records from there on, so missing offsets
    do not count, or all records if nothing was ever committed."""
    partition = ["topic", "partition"]
    positions = (
        commits.filter(F.col("committed_at").isNotNull())
        .groupBy(*partition)
        .agg(F.max("next_offset").alias("archived_to"))
    )
    known = positions.limit(MAX_BROADCAST_PARTITIONS + 1).count()
    if known <= MAX_BROADCAST_PARTITIONS:
        positions = F.broadcast(positions)
    waiting = F.coalesce(F.col("offset") >= F.col("archived_to"), F.lit(True))
    return (
        records.select(*partition, "offset")
        .join(positions, partition, "left")
        .groupBy(*partition)
        .agg(
            (F.max("offset") + 1).alias("end_offset"),
            F.max("archived_to").alias("archived_to"),
            F.count_if(waiting).alias("lag"),
        )
    )
