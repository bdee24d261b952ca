"""Merging the small files of a live archive into few large ones.

The archive stream adds files with every micro-batch and lists them in its commit log. Compaction
never touches that folder: it copies committed files that no earlier compaction covered into large
files of its own, then records which files these stand for. Readers take the large files and,
of the archive, only what is not covered yet. A reader thus sees the old files or the new one,
never both, and a compaction that stops halfway leaves large files that nothing refers to.

Covered files stay in the archive until the storage's own retention removes them; readers and
later compactions do not need them.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.streaming.topic_streams import ARCHIVE_SCHEMA, read_archive

COVERED_SCHEMA = "file string, compaction string"


def _covered(spark: SparkSession, compacted_dir: str) -> DataFrame:
    """Archive files that compactions stand for; each compaction's list appears as a whole."""
    try:
        return spark.read.schema(COVERED_SCHEMA).parquet(f"{compacted_dir}/covered")
    except AnalysisException:
        return spark.createDataFrame([], COVERED_SCHEMA)


def _files(spark: SparkSession, archive_dir: str, compacted_dir: str) -> tuple[list[str], set[str]]:
    """Committed archive files not covered yet, and the names of finished compactions."""
    covered, done = set(), set()
    for row in _covered(spark, compacted_dir).select("file", "compaction").toLocalIterator():
        covered.add(row.file)
        done.add(row.compaction)
    committed = [unquote(path) for path in read_archive(spark, archive_dir).inputFiles()]
    return sorted(path for path in committed if path not in covered), done


def compact_archive(
    spark: SparkSession, archive_dir: str, compacted_dir: str, file_bytes: int = 256 << 20
) -> int:
    """Merge the archive's new files into files of about ``file_bytes``; returns how many files
    were merged (0 if fewer than two are new). The archive stream may go on meanwhile, but only one
    compaction may run at a time. Every row is copied once, however often this runs."""
    fresh, _ = _files(spark, archive_dir, compacted_dir)
    if len(fresh) < 2:
        return 0
    name = uuid.uuid4().hex
    total = spark.read.format("binaryFile").load(fresh).agg(F.sum("length")).first()[0]
    rows = spark.read.schema(ARCHIVE_SCHEMA).json(fresh)
    rows.repartition(max(1, -(-total // file_bytes))).write.json(f"{compacted_dir}/rows/{name}")
    # One file, renamed into place when complete: from then on readers use the large files.
    listed = spark.createDataFrame([(path,) for path in fresh], "file string").coalesce(1)
    listed.write.parquet(f"{compacted_dir}/covered/compaction={name}")
    return len(fresh)


def read_compacted(spark: SparkSession, archive_dir: str, compacted_dir: str) -> DataFrame:
    """All archived rows: large files for what was compacted, the archive's own for the rest."""
    fresh, done = _files(spark, archive_dir, compacted_dir)
    paths = [f"{compacted_dir}/rows/{name}" for name in sorted(done)] + fresh
    if not paths:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).json(paths)
