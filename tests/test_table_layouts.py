"""Tables stored as folders of part files, as large tables are, and safe topic folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from feedflow.functions.text import clean_text
from feedflow.functions.timefmt import utc_hour
from feedflow.operators import learn
from feedflow.operators.status_analytics import rule_matches


@pytest.fixture(scope="module")
def part_files(spark, tables):
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("feed_lines", "topic_records", "track_rules"):
        table = spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet")
        table.repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_utc_hours_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = [1793509200 + 1800 * k for k in range(6)]  # 2026-11-01 05:00 UTC onwards
        rows = spark.createDataFrame([(s,) for s in seconds], "s long")
        hours = rows.select(F.unix_seconds(utc_hour(F.timestamp_seconds("s")))).collect()
        assert [h[0] for h in hours] == [s - s % 3600 for s in seconds]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_link_ends_at_wide_space(spark):
    row = spark.createDataFrame([("see http://x/a　foo",)], "text string")
    assert row.select(clean_text("text")).first()[0] == "see foo"


def test_a_rule_of_signs_matches(spark):
    texts = spark.createDataFrame(
        [(1, "go 🚀 now iot", "en"), (2, "go now", "en")], "status_id long, text string, lang string"
    )
    rules = spark.createDataFrame(
        [(7, "🚀", None, True)], "rule_id long, keyword string, languages array<string>, active boolean"
    )
    assert [(r.status_id, r.rule_id) for r in rule_matches(texts, rules).collect()] == [(1, 7)]


def test_relevance_agrees_with_four_fifths_of_held_out_labels(spark, tables):
    from feedflow.plans.feed_jobs import _current

    labels = spark.read.parquet(f"{tables('sf0.1')}/relevance_labels.parquet")
    current = _current(spark, tables("sf0.1"), ["text"])
    _, accuracy, held = learn.score_relevance(current, labels, tempfile.mkdtemp(prefix="model-"))
    assert held >= 200
    assert accuracy >= 0.8
