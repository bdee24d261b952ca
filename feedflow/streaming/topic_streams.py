"""Structured Streaming jobs over message topics.

Each job reads one topic through a topic transport (:mod:`feedflow.sources.topic`) and writes
with a checkpoint. File sinks commit every micro-batch in their ``_spark_metadata`` log, so
their folders hold each record exactly once across stops and restarts, and readers that go
through the log never see files of unfinished batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from feedflow.operators import topic_stats
from feedflow.streaming.runner import read_batches, record_batch, write_batch

ARCHIVE_SCHEMA = StructType(
    [StructField("word_length", IntegerType(), True), StructField("replaced", StringType(), True)]
)

# Printing fetches about this much text at a time.
PRINT_BYTES = 16 << 20


def enrich_to_archive(records: DataFrame, archive_dir: str) -> DataStreamWriter:
    """Topic records to an append-only JSON Lines archive of ``word_length`` and ``replaced``.

    A NULL value gives NULL for both, which the JSON sink writes as ``{}``.
    """
    archived = topic_stats.enriched(records).select("word_length", "replaced")
    return archived.writeStream.format("json").outputMode("append").option("path", archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive folder back with its explicit schema (``word_length`` stays INT).

    Reading the folder itself (not a glob) goes through the sink's commit log, so stray files
    and files of aborted batches are skipped.
    """
    return spark.read.schema(ARCHIVE_SCHEMA).json(archive_dir)


def republish_enriched(records: DataFrame, topics, topic: str) -> DataStreamWriter:
    """Enriched records as JSON object messages, keyless, to another topic."""
    messages = topic_stats.enriched_json(records).select(
        F.lit(None).cast("binary").alias("key"), F.col("value")
    )
    return topics.publish_stream(messages, topic)


def relay_key_value(records: DataFrame, topics, topic: str) -> DataStreamWriter:
    """Records relayed to another topic with key and value as UTF-8 strings."""
    return topics.publish_stream(topic_stats.key_value_strings(records).select("key", "value"), topic)


def console_enriched(records: DataFrame) -> DataStreamWriter:
    """Print enriched records as one JSON column, untruncated; start it with a trigger
    interval (``runner.start(writer, checkpoint, processing_time="5 seconds")``)."""
    values = topic_stats.enriched_json(records).select("value")
    return values.writeStream.outputMode("append").foreachBatch(print_batch)


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Print the ``value`` of every row of a micro-batch, whole, one to a line.

    Spark's console sink lays out all rows as one table in the driver's memory. Here the driver
    holds one part of about ``PRINT_BYTES`` at a time, however large the micro-batch is."""
    size = batch.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    print(f"Batch: {batch_id}")
    for row in batch.select("value").repartition(1 + size // PRINT_BYTES).toLocalIterator():
        print(row.value)


def archive_by_day(records: DataFrame, table_dir: str) -> DataStreamWriter:
    """Land records as a Parquet table partitioned by the UTC day of the record time."""
    return (
        topic_stats.with_day(records)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("day")
        .option("path", table_dir)
    )


def recorded(rows: DataFrame, manifest_dir: str, deliver) -> DataStreamWriter:
    """Record every micro-batch of ``rows``, then hand the recorded rows to ``deliver``.

    ``deliver(batch, batch_id)`` writes them to their destination. The record holds what was sent,
    each batch once across restarts; ``topic_stats.delivered`` holds it against what arrived."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        deliver(record_batch(batch, manifest_dir, batch_id), batch_id)

    return rows.writeStream.foreachBatch(each_batch)


_PARTITION = [StructField("topic", StringType()), StructField("partition", IntegerType())]
MIRROR_SCHEMA = (
    StructType(list(_PARTITION)).add("offset", "long").add("source_offset", "long")
    .add("key", "binary").add("value", "binary").add("timestamp", "timestamp")
)
ENDS_SCHEMA = StructType(list(_PARTITION)).add("next_offset", "long")


def mirror_topics(records: DataFrame, mirror_dir: str) -> DataStreamWriter:
    """Copy topic records into a store of its own, numbered anew without gaps.

    Every micro-batch goes on where the one before it ended in each topic partition, so a later run
    adds only new records. ``ends`` keeps these places, one row per topic partition and batch, and
    a replayed batch starts from the same place and replaces its own records."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark, ends_dir = batch.sparkSession, f"{mirror_dir}/ends"
        ends = None
        if batch_id:
            ends = spark.read.schema(ENDS_SCHEMA).parquet(f"{ends_dir}/batch_id={batch_id - 1}")
        write_batch(topic_stats.numbered(batch, ends), f"{mirror_dir}/records", batch_id)
        written = spark.read.schema(MIRROR_SCHEMA).parquet(f"{mirror_dir}/records/batch_id={batch_id}")
        reached = written.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        if ends is not None:
            reached = reached.union(ends).groupBy("topic", "partition").agg(
                F.max("next_offset").alias("next_offset")
            )
        write_batch(reached, ends_dir, batch_id)

    return records.writeStream.foreachBatch(each_batch)


def read_mirror(spark: SparkSession, mirror_dir: str) -> DataFrame:
    """All mirrored records, to be filtered by ``topic``, ``partition`` and ``offset``."""
    return read_batches(spark, f"{mirror_dir}/records", MIRROR_SCHEMA).drop("batch_id")
