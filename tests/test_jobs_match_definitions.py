"""Every deterministic job equals a plain-Python version of its definition, on the
sf0.01 tables and on the small tables with nulls, repeats and odd rows."""

from __future__ import annotations

import pytest

import brute_force as B
from compare import assert_same
from feedflow.plans import feed_jobs, topic_jobs


def test_pagerank_matches_power_iteration(spark, tables):
    folder = tables("sf0.01")
    got = feed_jobs.mention_pagerank(spark, folder).collect()
    assert_same(got, B.mention_pagerank(folder), digits=8)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_republished_json_objects(spark, tables, table_set):
    import json

    folder = tables(table_set)
    got = [
        (r.topic, r.partition, r.offset, json.dumps(json.loads(r.value), sort_keys=True))
        for r in topic_jobs.enriched_republish_to_topic(spark, folder).collect()
    ]
    want = []
    for topic, part, off, n, s in B.topic_enrich_to_archive(folder):
        obj = {k: v for k, v in (("word_length", n), ("replaced", s)) if v is not None}
        want.append((topic, part, off, json.dumps(obj, sort_keys=True)))
    assert_same(got, want)
