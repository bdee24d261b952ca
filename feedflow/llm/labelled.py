"""Labelled documents: all of them, dealt into blocks that Spark tasks learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.context import checkpointed

# Text that a task learns from on average while there are no more than ``MOST_TASKS``, and the text
# after which a task begins another block; it holds one block at a time.
TASK_BYTES = 8_000_000
BLOCK_BYTES = 2 * TASK_BYTES
MOST_TASKS = 512
# Labelled keys are marked in this many words of 64 bits.
KEY_WORDS = 1 << 19


def for_threshold(key: str) -> Column:
    """Whether a key is in the fifth of labels that sets thresholds and is kept from training."""
    return F.pmod(F.xxhash64(F.lit("threshold"), F.col(key)), F.lit(5)) == 0


def likely_labelled(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """The texts whose key shares its bit with a key of ``marks``.

    This leaves out nearly all texts without a label before any text moves between tasks. The bits
    take the same room however many labels there are."""
    if texts.schema["_key"].dataType != marks.schema["_key"].dataType:
        # Equal keys of different types have different hashes.
        return texts
    word = F.pmod(F.xxhash64("_key"), F.lit(KEY_WORDS)).alias("_word")
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(_key) div {KEY_WORDS}, 64) as int))")
    marked = marks.groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    likely = texts.withColumn("_word", word).join(F.broadcast(marked), "_word")
    return likely.filter(F.col("_bits").bitwiseAND(bit) != 0).select("_key", "_text")


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, key: str, text: str,
    tasks: int | None = None,
) -> DataFrame:
    """``_key``, ``_text`` and 0/1 ``_label`` of every labelled document.

    Null keys and labels are left out. A key labelled more than once counts as 1 if any of its
    labels is; rows that repeat a key count once each. With ``tasks``, the rows are dealt to that
    many partitions by a hash of their key.
    """
    texts = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    marks = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    marks = marks.dropna()
    texts = likely_labelled(texts, marks)
    marks = marks.groupBy("_key").agg(F.max("_label").alias("_label"))
    if tasks:
        # The join keeps this partitioning, so the texts are shuffled once.
        texts, marks = texts.repartition(tasks, "_key"), marks.repartition(tasks, "_key")
    return texts.join(marks, "_key")


@dataclass
class Blocks:
    """Labelled texts dealt to tasks, with the number of texts and of positive ones."""

    texts: DataFrame | None
    rows: int
    positive: int

    @property
    def rate(self) -> float:
        return (self.positive + 0.5) / (self.rows + 1)

    @property
    def one_class(self) -> bool:
        return self.texts is None

    def map(self, learn: Callable[[Iterator], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        """Rows that ``learn`` makes from a task's blocks, each a list of texts and their labels."""
        return self.texts.mapInArrow(lambda batches: learn(_blocks(batches)), schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    texts, labels, size = [], [], 0
    for batch in batches:
        for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            texts.append(text or b"")
            labels.append(label)
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield texts, np.array(labels, np.float32)
                texts, labels, size = [], [], 0
    if texts:
        yield texts, np.array(labels, np.float32)


def in_blocks(documents: DataFrame, labels: DataFrame, label: str, key: str, text: str) -> Blocks:
    """Deal all labelled texts to tasks by a hash of their key, so that every block is a fair mix
    and the same on every run and cluster."""
    sizes = documents.select(key, F.coalesce(F.octet_length(text), F.lit(0)).alias("_size"))
    rows, positive, size = labelled_texts(sizes, labels, label, key, "_size").agg(
        F.count("*"), F.sum("_label"), F.sum("_text")
    ).first()
    if not 0 < (positive or 0) < rows:
        return Blocks(None, rows, positive or 0)
    tasks = max(1, min(-(-size // TASK_BYTES), MOST_TASKS))
    dealt = labelled_texts(documents, labels, label, key, text, tasks).select(
        "_key", F.col("_text").cast("binary").alias("_text"), "_label"
    )
    dealt = dealt.sortWithinPartitions(F.xxhash64("_key"), "_key", F.crc32("_text"), "_text")
    return Blocks(checkpointed(dealt.select("_text", "_label")), rows, positive)
