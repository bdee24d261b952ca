"""Bounded-memory summaries of the feed: heavy hitters from mergeable item sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(
    items: DataFrame, column: str, report_share: float = 0.0075, tracked: int = 10_000
) -> DataFrame:
    """Items estimated to make up at least ``report_share`` of all rows, with estimates.

    Every task fills one sketch of at most ``tracked`` items, and only sketches are shuffled. An
    estimate is off by less than 4 in ``tracked`` rows, 0.04% by default; reporting at 0.75%
    therefore finds every item of 1% or more and none under 0.5%.
    """
    summary = items.filter(F.col(column).isNotNull()).agg(
        # All tracked items, so that the share alone decides which are reported.
        F.call_function("approx_top_k", F.col(column), F.lit(tracked), F.lit(tracked)).alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    found = summary.select("total", F.inline("top").alias("item", "est_count"))
    return found.filter(F.col("est_count") >= F.lit(report_share) * F.col("total")).select(
        F.col("item").alias(column), "est_count"
    )
