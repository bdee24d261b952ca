"""Operators on small hand-made tables, checked against brute force or known answers."""

from __future__ import annotations

import random
import uuid
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedflow.context import new_run_dir
from feedflow.operators import (
    learn,
    ordered,
    profiles,
    sessions,
    sketches,
    status_analytics,
)
from feedflow.operators import tables as TB

UTC = timezone.utc


def test_previous_value_and_running_max_cross_segments(spark):
    rng = random.Random(3)
    rows = []
    for group in ("a", "b"):
        for pos in rng.sample(range(200), 80):
            rows.append((group, pos, rng.randrange(1000)))
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    seg = F.floor(F.col("pos") / 7)
    prev = ordered.previous_value(df, ["g"], seg, ["pos"], "v", "prev")
    runmax = ordered.running_max_before(df, ["g"], seg, ["pos"], "v", "m")
    got_prev = {(r.g, r.pos): r.prev for r in prev.collect()}
    got_max = {(r.g, r.pos): r.m for r in runmax.collect()}
    for group in ("a", "b"):
        items = sorted((p, v) for g, p, v in rows if g == group)
        best = None
        for i, (pos, v) in enumerate(items):
            assert got_prev[(group, pos)] == (items[i - 1][1] if i else None)
            assert got_max[(group, pos)] == best
            best = v if best is None else max(best, v)


def test_sessions_split_on_gaps_longer_than_limit(spark):
    t0 = datetime(2026, 11, 1, 0, 50, tzinfo=UTC)
    # A busy account whose sessions cross hourly segment borders, and a quiet one.
    times = [0, 20, 50, 80, 110, 140, 171, 201, 231, 600]
    rows = [(i, 7, t0 + timedelta(minutes=m)) for i, m in enumerate(times)]
    rows.append((100, 8, t0))
    df = spark.createDataFrame(rows, "status_id long, user_id long, created_at timestamp")
    got = sorted(
        (r.user_id, r.statuses, r.session_start.astimezone(UTC))
        for r in sessions.sessions(df, 30).collect()
    )
    # 30 minutes exactly stays in the session; 31 starts a new one.
    assert got == sorted(
        [
            (7, 6, t0),
            (7, 3, t0 + timedelta(minutes=171)),
            (7, 1, t0 + timedelta(minutes=600)),
            (8, 1, t0),
        ]
    )


def test_heavy_hitters_reports_every_item_over_a_small_share(spark):
    df = spark.range(3000).selectExpr("concat('tag', id % 300) AS hashtag")
    got = dict(sketches.heavy_hitters(df, "hashtag", report_share=0.003).collect())
    assert got == {f"tag{k}": 10 for k in range(300)}


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    items = ["hot"] * 3000 + ["warm"] * 400 + ["edge"] * 150
    items += [f"rare{rng.randrange(20000)}" for _ in range(26450)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "hashtag string").repartition(8)
    got = dict(sketches.heavy_hitters(df, "hashtag", tracked=10_000).collect())
    total = len(items)
    true = Counter(items)
    for tag, est in got.items():
        assert true[tag] >= 0.005 * total
        assert abs(true[tag] - est) <= 0.001 * total
    for tag, n in true.items():
        if n >= 0.01 * total:
            assert tag in got


def test_catalog_create_append_overwrite(spark):
    name = f"t_{uuid.uuid4().hex[:10]}"
    TB.create_table(spark, name, new_run_dir(spark, "t"))
    with pytest.raises(AnalysisException):
        TB.create_table(spark, name, new_run_dir(spark, "t"))
    rows = spark.createDataFrame(
        [("analyst", "Ada"), ("clerk", "Bo"), ("clerk", "Cy")], "second string, first string"
    )
    assert spark.table(name).count() == 0
    TB.append_by_name(rows, name)
    assert sorted(tuple(r) for r in spark.table(name).collect())[0] == ("Ada", "analyst")
    TB.append_by_name(rows, name)
    assert spark.table(name).count() == 6
    TB.overwrite_by_position(rows.select("first", "second"), name)
    assert spark.table(name).count() == 3


def test_profile_table_is_upserted_on_each_run(spark, tables):
    import brute_force as B
    from compare import assert_same
    from feedflow.plans import feed_jobs

    folder = tables("sf0.001")
    table_dir = new_run_dir(spark, "profiles_test")
    first = feed_jobs.account_latest_profile(spark, folder, table_dir).collect()
    second = feed_jobs.account_latest_profile(spark, folder, table_dir).collect()
    assert_same(first, B.account_latest_profile(folder))
    assert_same(second, B.account_latest_profile(folder))


def test_an_older_line_never_replaces_a_newer_profile(spark):
    schema = (
        "user_id bigint, screen_name string, followers_count bigint, statuses bigint, "
        "as_of struct<created_at: int, landed_at: int, line_id: int>"
    )
    table = spark.createDataFrame([(1, "new", 5, 3, (9, 9, 9)), (2, "two", 1, 1, (1, 1, 1))], schema)
    run = spark.createDataFrame([(1, "old", 4, 2, (3, 3, 3)), (2, "later", None, 2, (2, 2, 2))], schema)
    got = profiles.merge_profiles(table, run).select("user_id", "screen_name", "followers_count", "statuses")
    assert sorted(map(tuple, got.collect())) == [(1, "new", 5, 5), (2, "later", None, 3)]


def test_profiles_of_a_feed_loaded_in_parts_equal_those_of_one_load(spark, tables):
    import brute_force as B
    from compare import assert_same
    from feedflow.plans import feed_jobs

    feed = spark.read.parquet(f"{tables('sf0.01')}/feed_lines.parquet")
    table_dir = new_run_dir(spark, "profiles_in_parts")
    for part in (1, 0):
        folder = new_run_dir(spark, "feed_part")
        feed.filter(F.col("line_id") % 2 == part).write.parquet(f"{folder}/feed_lines.parquet")
        got = feed_jobs.account_latest_profile(spark, folder, table_dir)
    assert_same(got.collect(), B.account_latest_profile(tables("sf0.01")))


def test_many_rules_match_as_few_do(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "IoT and 🚀 now", "en"), (2, "patriot", "en")], "status_id int, text string, lang string")
    rules = spark.createDataFrame(
        [(7, "iot", None, True), (8, "🚀", ["en"], True), (9, "now iot", ["fr"], True)],
        "rule_id int, keyword string, languages array<string>, active boolean",
    )
    few = status_analytics.rule_matches(texts, rules).collect()
    monkeypatch.setattr(status_analytics, "MAX_BROADCAST_RULES", 0)
    many = status_analytics.rule_matches(texts, rules).collect()
    assert sorted(few) == sorted(many) == [(1, 7, "iot"), (1, 8, "🚀")]


def test_languages_are_scored_once(spark, tmp_path):
    """Made-up statuses in two languages."""
    texts = {"en": "the weather is nice today", "de": "das Wetter ist heute sch\u00f6n"}
    rows = [(n, f"{texts[lang]} {n}", lang) for n in range(40) for lang in [("en", "de")[n % 2]]]
    statuses = spark.createDataFrame(rows, "status_id long, text string, lang string")
    scored, accuracy = learn.identify_languages(statuses, str(tmp_path / "model"))
    assert accuracy == 1.0 and scored.count() == 40
    assert "UDF" not in scored._jdf.queryExecution().toString()
