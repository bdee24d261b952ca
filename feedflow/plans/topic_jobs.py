"""Jobs over the message topics (``topic_records``), batch and streaming.

The topic store is the ``topic_records`` table of the tables folder, read through the
directory topic transport; with a Kafka cluster the same jobs take a ``KafkaTopics``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.context import new_run_dir, read_table, stream_path
from feedflow.functions.json_text import utf8_text
from feedflow.operators import topic_stats as S
from feedflow.sources.topic import EARLIEST, LATEST, TOPIC_SCHEMA, DirectoryTopics, table_topics
from feedflow.streaming import topic_streams
from feedflow.streaming.runner import drain, read_batches, start, write_batch

DEFAULT_TOPIC = "iot_topic"
OUTPUT_TOPIC = "topic_output"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def topic_payload_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every payload to text; records that are not JSON string literals are set aside.

    One pass writes the decoded records partitioned by kind; every kind other than
    ``string`` is a set-aside folder named for its reason.
    """
    decoded = S.decode_payloads(_records(spark, tables_dir)).select(
        "topic", "partition", "offset", "kind", "text"
    )
    run = new_run_dir(spark, "decoded_payloads")
    decoded.write.partitionBy("kind").parquet(run)
    return spark.read.schema(
        "topic string, partition int, offset bigint, text string, kind string"
    ).parquet(run).select("topic", "partition", "offset", "kind", "text")


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, counts, missing offsets and time range per topic partition."""
    return S.partition_offsets(_records(spark, tables_dir))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets per topic partition."""
    return S.offset_gaps(_records(spark, tables_dir))


def topic_duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads sent more than once on a topic."""
    return S.duplicate_payloads(_records(spark, tables_dir))


def topic_out_of_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a timestamp earlier than an earlier-offset record of their partition."""
    return S.out_of_order(_records(spark, tables_dir))


def topic_records_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct values per topic and key text."""
    return S.records_by_key(_records(spark, tables_dir))


def topic_length_by_hour(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Payload length statistics per hour of record time for one topic."""
    return S.length_by_hour(table_topics(tables_dir).read(spark, topic))


def topic_offset_range_read(
    spark: SparkSession,
    tables_dir: str,
    topic: str = DEFAULT_TOPIC,
    ranges: dict[int, tuple[int, int]] | None = None,
) -> DataFrame:
    """A bounded slice of a topic between offsets per partition, as a batch.

    ``ranges`` maps partition to (start inclusive, end exclusive); -2 is earliest and -1
    latest. By default partitions 0 to 5 are read from earliest to latest.
    """
    if ranges is None:
        ranges = {p: (EARLIEST, LATEST) for p in range(6)}
    return table_topics(tables_dir).read(spark, topic, ranges)


def topic_consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the archive is behind each topic partition, from its commit log."""
    commits = read_table(spark, tables_dir, "archive_commits")
    return S.consumer_lag(_records(spark, tables_dir), commits)


def topic_compacted_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value per message key; deleted keys are gone."""
    return S.compacted_snapshot(_records(spark, tables_dir))


# -- streams ---------------------------------------------------------------------------------


def _sent(spark: SparkSession, run: str, rows: DataFrame, deliver) -> DataFrame:
    """Run a stream over all available rows and return those it sent to their destination."""
    drain(topic_streams.recorded(rows, f"{run}/sent", deliver), f"{run}/checkpoint")
    return read_batches(spark, f"{run}/sent", rows.schema).drop("batch_id")


def _published(spark: SparkSession, target: DirectoryTopics, columns: list[str]) -> DataFrame:
    """Messages of the output topic as text; none if nothing was ever published."""
    try:
        messages = target.read(spark, OUTPUT_TOPIC)
    except AnalysisException:
        messages = spark.createDataFrame([], TOPIC_SCHEMA)
    return messages.select(*[utf8_text(c).alias(c) for c in columns])


def topic_enrich_to_archive(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Stream one topic into the enriched JSON Lines archive (checkpointed); the result is
    the rows found in the archive, identified by topic, partition and offset."""
    run = new_run_dir(spark, "enrich_archive")
    rows = S.enriched(table_topics(tables_dir).read_stream(spark, topic))
    sent = _sent(spark, run, rows, lambda batch, number: write_batch(
        batch.select("word_length", "replaced"), f"{run}/archive", number, "json"))
    archived = read_batches(spark, f"{run}/archive", topic_streams.ARCHIVE_SCHEMA, "json")
    return S.delivered(sent, archived, ["word_length", "replaced"])


def enriched_republish_to_topic(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Republish enriched records as JSON objects to the output topic (checkpointed); the
    result is the rows found in the output topic, with the record each came from."""
    run = new_run_dir(spark, "republish")
    target = DirectoryTopics(f"{run}/topics")
    rows = S.enriched_json(table_topics(tables_dir).read_stream(spark, topic))
    sent = _sent(spark, run, rows, lambda batch, number: target.publish_batch(
        batch.select(F.lit(None).cast("binary").alias("key"), "value"), OUTPUT_TOPIC, number))
    return S.delivered(sent, _published(spark, target, ["value"]), ["value"])


def enriched_console_stream(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Print enriched records as JSON, untruncated, one micro-batch every five seconds, until
    everything available is printed; the result is the rows the stream printed."""
    run = new_run_dir(spark, "console")
    rows = S.enriched_json(table_topics(tables_dir).read_stream(spark, topic)).select("value")
    writer = topic_streams.recorded(rows, f"{run}/printed", topic_streams.print_batch)
    query = start(writer, f"{run}/checkpoint", processing_time="5 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return read_batches(spark, f"{run}/printed", rows.schema).drop("batch_id")


def topic_relay_key_value(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Relay records to the output topic with string key and value (checkpointed); the result
    is the rows found in the output topic, with the record each came from."""
    run = new_run_dir(spark, "relay")
    target = DirectoryTopics(f"{run}/topics")
    rows = S.key_value_strings(table_topics(tables_dir).read_stream(spark, topic))
    sent = _sent(spark, run, rows, lambda batch, number: target.publish_batch(
        batch.select("key", "value"), OUTPUT_TOPIC, number))
    return S.delivered(sent, _published(spark, target, ["key", "value"]), ["key", "value"])


def topic_mirror_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All topics copied into a second store with offsets that start at 0 and have no gaps; each
    record keeps the offset it had, so that consumers can move over."""
    run = new_run_dir(spark, "mirror")
    records = spark.readStream.schema(TOPIC_SCHEMA).parquet(stream_path(tables_dir, "topic_records"))
    drain(topic_streams.mirror_topics(records, f"{run}/mirror"), f"{run}/checkpoint")
    return topic_streams.read_mirror(spark, f"{run}/mirror")


def topic_archive_parquet(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Land one topic as a day-partitioned Parquet table, exactly once; read the table back."""
    run = new_run_dir(spark, "topic_archive")
    stream = table_topics(tables_dir).read_stream(spark, topic)
    drain(topic_streams.archive_by_day(stream, f"{run}/table"), f"{run}/checkpoint")
    landed = spark.read.parquet(f"{run}/table")
    return landed.select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType",
        F.col("day").cast("date").alias("day"),
    )


# -- reference SQL: the same results stated over the raw table ---------------------------------

PARTITION_OFFSETS_SQL = """
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM topic_records GROUP BY topic, partition
"""

OFFSET_GAPS_SQL = """
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS size
FROM (SELECT topic, partition, "offset",
             lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
      FROM topic_records)
WHERE "offset" - prev > 1
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT topic, value, count(*) AS copies, min("timestamp") AS first_timestamp,
       count(DISTINCT partition) AS partitions
FROM topic_records WHERE value IS NOT NULL
GROUP BY topic, value HAVING count(*) >= 2
"""

OUT_OF_ORDER_RECORDS_SQL = """
SELECT topic, partition, "offset", "timestamp",
       (epoch_us(latest) - epoch_us("timestamp")) / 1e6 AS behind_seconds
FROM (SELECT topic, partition, "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM topic_records)
WHERE "timestamp" < latest
"""

OFFSET_RANGE_DEFAULT_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp", "timestampType"
FROM topic_records WHERE topic = 'iot_topic' AND partition BETWEEN 0 AND 5
"""

ARCHIVE_BY_DAY_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp", "timestampType",
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day
FROM topic_records WHERE topic = 'iot_topic'
"""

CONSUMER_LAG_SQL = """
SELECT topic, partition, max("offset") + 1 AS end_offset, max(next_offset) AS archived_to,
       count(*) FILTER (next_offset IS NULL OR "offset" >= next_offset) AS lag
FROM topic_records LEFT JOIN (
    SELECT topic, partition, max(next_offset) AS next_offset
    FROM archive_commits WHERE committed_at IS NOT NULL GROUP BY topic, partition
) USING (topic, partition)
GROUP BY topic, partition
"""

COMPACTED_SNAPSHOT_SQL = """
SELECT topic, partition, key, "offset", "timestamp", value
FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS age
      FROM topic_records WHERE key IS NOT NULL)
WHERE age = 1 AND value IS NOT NULL
"""

MIRROR_OFFSETS_SQL = """
SELECT topic, partition,
       row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") - 1 AS "offset",
       "offset" AS source_offset, key, value, "timestamp"
FROM topic_records
"""
