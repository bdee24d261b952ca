"""Running streams and writing micro-batches exactly once.

Stream starters in this package return a ``StreamingQuery`` and never block. ``drain`` runs
a query over everything available now and waits for it, which is how backfills and tests use
the same code as a long-running job.

Jobs that write more than one output per micro-batch do it in ``foreachBatch`` into
``<folder>/batch_id=<n>`` subfolders, overwriting the subfolder. A micro-batch replayed after
a failure rewrites exactly its own subfolder, so outputs hold every batch once.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream with a checkpoint; optionally drain-once or on a fixed interval."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over all input available now, then stop. Raises the stream's error."""
    query = start(writer, checkpoint, available_now=True)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<n>``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{folder}/batch_id={batch_id}")


def record_batch(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows as :func:`write_batch` does; the result reads them back, so
    that further outputs don't compute them again."""
    write_batch(df, folder, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/batch_id={batch_id}")


def read_batches(
    spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read the micro-batch subfolders written by :func:`write_batch`, with their ``batch_id``.
    A folder with no batch yet reads as empty."""
    full = StructType(schema.fields + [StructField("batch_id", LongType(), True)])
    try:
        return spark.read.format(fmt).schema(full).load(folder)
    except AnalysisException:
        return spark.createDataFrame([], full)


def last_batch(written: DataFrame, before: int | None = None) -> int:
    """The last micro-batch (of those ``before`` one) that a :func:`read_batches` result holds,
    told from file paths alone; -1 if there is none."""
    numbers = {int(re.search(r"batch_id=(\d+)", path)[1]) for path in written.inputFiles()}
    return max((n for n in numbers if before is None or n < before), default=-1)
