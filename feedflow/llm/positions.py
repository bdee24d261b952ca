"""Running totals inside groups of any size.

A window over a whole group would put the group into one task. Here consecutive rows of a group
form segments, windows run within segments, and the totals of the segments before are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_ROWS = 20_000


def hash_segments(order: str, rows: int) -> Column:
    """Segments along a 64-bit hash, so that about ``SEGMENT_ROWS`` of all rows share one."""
    bits = max(0, (max(1, rows) // SEGMENT_ROWS).bit_length())
    return F.shiftright(order, 64 - bits) if bits else F.lit(0).cast("long")


def with_total_before(
    rows: DataFrame, group: str, segment: Column, order: list[str], value: Column, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows that stand before a row in its group.

    ``segment`` must not fall along ``order``; ``group`` holds no nulls. The rows are read
    twice, so they should be a checkpoint or a plain scan."""
    marked = rows.withColumn("_segment", segment).withColumn("_value", value)
    inner = Window.partitionBy(group, "_segment").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    across = Window.partitionBy(group).orderBy("_segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = (
        marked.groupBy(group, "_segment")
        .agg(F.sum("_value").alias("_sum"))
        .select(group, "_segment", F.coalesce(F.sum("_sum").over(across), F.lit(0)).alias("_base"))
    )
    within = F.coalesce(F.sum("_value").over(inner), F.lit(0))
    return (
        marked.withColumn("_within", within)
        .join(before, [group, "_segment"])
        .withColumn(out, F.col("_base") + F.col("_within"))
        .drop("_segment", "_value", "_within", "_base")
    )
