"""Line numbers for text files that Spark reads in parallel.

A large file is read in blocks by different tasks, and no task knows how many lines the blocks
before its own hold. Lines keep their order within a block. So lines are counted per block, and the
totals of the blocks before are added: one small row per block, while the lines stay where they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the text files below ``folder``: ``source_file`` (path below the folder),
    ``block`` (where in the file the line's block starts) and ``raw``."""
    root = re.sub(r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    below = F.substring(path, F.locate(root, path) + F.lit(len(root)), F.length(path))
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            below.alias("source_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("raw"),
        )
    )


def with_line_numbers(
    lines: DataFrame, pick: Callable[[DataFrame], DataFrame] = lambda lines: lines
) -> DataFrame:
    """Add ``line_number``, from 1 in every ``source_file``; empty lines count.

    ``lines`` come straight from files, as :func:`read_text_lines` gives them, not shuffled.
    ``pick`` may drop lines and add columns before the numbers are joined, so that only lines that
    are wanted move. ``block`` is dropped."""
    placed = lines.withColumn("_row", F.monotonically_increasing_id())
    blocks = placed.groupBy("source_file", "block").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_lines")
    )
    before = (
        Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    shifts = blocks.select(
        "source_file", "block",
        (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    return (
        pick(placed)
        .join(shifts, ["source_file", "block"])
        .withColumn("line_number", F.col("_row") + F.col("_shift"))
        .drop("block", "_row", "_shift")
    )
