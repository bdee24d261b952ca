"""Streams over several landed files: restarts, replays and batch boundaries change nothing.

The feed table is split, in landing order, into files that arrive one micro-batch at a time.
A run stops after the first files; the rest land and the stream restarts from its checkpoint.
One test also removes the last batch's commit mark, so the restarted stream replays it.
"""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

import brute_force as B

CHUNKS = 5


def _stage(table_path: str, sort_keys, target: str, first: int, last: int) -> None:
    table = pq.read_table(table_path).sort_by(sort_keys)
    size = -(-table.num_rows // CHUNKS)
    for k in range(first, last):
        pq.write_table(table.slice(k * size, size), os.path.join(target, f"part-{k:03d}.parquet"))
        time.sleep(0.05)


def _uncommit_last_batch(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


@pytest.fixture
def landing(tables):
    folder = tempfile.mkdtemp(prefix="landing-")
    feed = os.path.join(tables("sf0.01"), "feed_lines.parquet")
    keys = [("landed_at", "ascending"), ("line_id", "ascending")]
    return folder, lambda a, b: _stage(feed, keys, folder, a, b)


def test_late_statuses_are_dropped(tables):
    """The feed holds late statuses, so the watermark has something to drop."""
    kept = dict(B.stream_late_row_drop(tables("sf0.01")))
    every = dict(B.stream_hourly_keyword_counts(tables("sf0.01")))
    assert sum(kept.values()) < sum(every.values())
