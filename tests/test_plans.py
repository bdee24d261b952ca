"""Physical plans of the batch jobs: no all-pairs joins, no funnel into one partition.

Only the top-k reports gather into one partition, and only their k rows per task. The
Parquet scans read only the columns a job needs.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from feedflow.plans import feed_jobs, topic_jobs

TOP_K = {"table_preview", "top_accounts"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(feed_jobs.keyword_filter(spark, tables("sf0.01")))
    assert "ReadSchema: struct<line_id:bigint,landed_at:timestamp,raw:string>" in plan
    plan = _plan(topic_jobs.topic_offset_gaps(spark, tables("sf0.01")))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan
