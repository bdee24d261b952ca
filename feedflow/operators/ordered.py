"""Ordered scans within huge groups, split so that no group lands whole in one task.

A topic partition or a busy account's timeline can hold a large share of all rows. A window
``partitionBy(group).orderBy(position)`` would put all of it into one task. Instead each group
is cut into *segments* of consecutive positions (``segment = position div width``): row-level
windows run per (group, segment), whose size is bounded by the segment width, and a second,
much smaller window over one summary row per segment carries values across segment borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(
    df: DataFrame,
    group: list[str],
    segment: Column,
    order: list[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the row just before each row in ``order`` within ``group``.

    Rows are ordered by ``order``; ``segment`` must be non-decreasing along that order.
    """
    seg_df = df.withColumn("_seg", segment)
    inner = Window.partitionBy(*group, "_seg").orderBy(*order)
    with_inner = seg_df.withColumn("_prev_in", F.lag(value).over(inner)).withColumn(
        "_rn", F.row_number().over(inner)
    )
    last_of_segment = (
        seg_df.groupBy(*group, "_seg")
        .agg(F.max_by(F.col(value), F.struct(*order)).alias("_seg_last"))
    )
    across = Window.partitionBy(*group).orderBy("_seg")
    carried = last_of_segment.select(
        *group, "_seg", F.lag("_seg_last").over(across).alias("_carry")
    )
    joined = with_inner.join(carried, [*group, "_seg"], "left")
    return joined.select(
        *df.columns,
        F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev_in")).alias(out),
    )


def running_max_before(
    df: DataFrame,
    group: list[str],
    segment: Column,
    order: list[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly before each row within ``group``."""
    seg_df = df.withColumn("_seg", segment)
    inner = Window.partitionBy(*group, "_seg").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_inner = seg_df.withColumn("_max_in", F.max(value).over(inner))
    seg_max = seg_df.groupBy(*group, "_seg").agg(F.max(value).alias("_seg_max"))
    across = Window.partitionBy(*group).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carried = seg_max.select(*group, "_seg", F.max("_seg_max").over(across).alias("_carry"))
    joined = with_inner.join(carried, [*group, "_seg"], "left")
    return joined.select(
        *df.columns, F.greatest(F.col("_max_in"), F.col("_carry")).alias(out)
    )


def running_max_upto(
    df: DataFrame,
    group: list[str],
    segment: Column,
    order: list[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows up to and including each row."""
    before = running_max_before(df, group, segment, order, value, "_before")
    return before.select(
        *df.columns, F.greatest(F.col(value), F.col("_before")).alias(out)
    )
