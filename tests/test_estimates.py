"""Estimating jobs stay within their stated error; learned models reach their quality bar."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest

import brute_force as B
from feedflow.context import new_run_dir, read_table
from feedflow.operators import learn as L
from feedflow.plans import feed_jobs


@pytest.fixture(scope="module")
def folder(tables):
    return tables("sf0.01")


def _rank_ok(values, estimate, q, tolerance=0.01):
    values = sorted(values)
    n = len(values)
    below = sum(1 for v in values if v < estimate - 1e-9)
    at_most = sum(1 for v in values if v <= estimate + 1e-9)
    target = q * n
    return below - tolerance * n <= target <= at_most + tolerance * n


def test_distinct_accounts_within_five_percent(spark, folder):
    exact = defaultdict(set)
    for row, doc in B.status_lines(B.load(folder, "feed_lines"), require_user_id=True):
        c = B.created(doc)
        if c is not None:
            exact[c.date()].add(doc["user"]["id"])
    got = {r.day: r.accounts for r in feed_jobs.distinct_accounts_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day] - len(ids)) <= 0.05 * len(ids)


def test_landing_delay_quantiles(spark, folder):
    delays = defaultdict(list)
    for row, doc in B.status_lines(B.load(folder, "feed_lines")):
        c = B.created(doc)
        if c is not None:
            delays[row["landed_at"].date()].append((row["landed_at"] - c).total_seconds())
    for r in feed_jobs.landing_delay_quantiles_approx(spark, folder).collect():
        values = delays[r.day]
        assert r.lines == len(values)
        assert math.isclose(r.max_delay, max(values), abs_tol=1e-6)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p99, 0.99)


def test_payload_length_quantiles(spark, folder):
    lengths = defaultdict(list)
    for sid, (row, doc) in B.current(B.load(folder, "feed_lines")).items():
        if B.text_of(doc) is not None:
            lengths[B.str_or_none(doc.get("lang"))].append(len(json.dumps(doc["text"])))
    got = feed_jobs.payload_length_quantiles_approx(spark, folder).collect()
    assert {r.lang for r in got} == set(lengths)
    for r in got:
        values = lengths[r.lang]
        assert r.statuses == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, est, q)


def test_heavy_hitters_on_feed(spark, folder):
    uses = Counter()
    for sid, (row, doc) in B.current(B.load(folder, "feed_lines")).items():
        uses.update(h.lower() for h in B.hashtags(doc))
    total = sum(uses.values())
    got = dict(feed_jobs.hashtag_heavy_hitters_approx(spark, folder).collect())
    for tag, n in uses.items():
        if n >= 0.01 * total:
            assert tag in got
    for tag, est in got.items():
        assert uses[tag] >= 0.005 * total
        assert abs(uses[tag] - est) <= 0.001 * total


def test_stratified_sample_rate_and_repeatability(spark, folder):
    groups = Counter(
        B.str_or_none(doc.get("lang"))
        for sid, (row, doc) in B.current(B.load(folder, "feed_lines")).items()
    )
    fraction = 0.2
    first = feed_jobs.status_sample_by_language(spark, folder, fraction=fraction, seed=5).collect()
    second = feed_jobs.status_sample_by_language(spark, folder, fraction=fraction, seed=5).collect()
    assert sorted(first) == sorted(second)
    kept = Counter(r.lang for r in first)
    assert len({r.status_id for r in first}) == len(first)
    for lang, n in groups.items():
        sd = math.sqrt(n * fraction * (1 - fraction))
        assert abs(kept[lang] - n * fraction) <= 4 * sd + 1e-9


def test_language_model_held_out_accuracy(spark, folder):
    current = feed_jobs._current(spark, folder, ["text", "lang"])
    scored, accuracy = L.identify_languages(current, new_run_dir(spark, "lang_model_test"))
    assert accuracy >= 0.9
    rows = scored.collect()
    assert all(r.predicted_lang in L.LANGUAGES and 0.0 <= r.confidence <= 1.0 for r in rows)


def test_relevance_model_scores_every_status(spark, folder):
    current = feed_jobs._current(spark, folder, ["text"])
    labels = read_table(spark, folder, "relevance_labels")
    scored, accuracy, held = L.score_relevance(current, labels, new_run_dir(spark, "rel_test"))
    rows = scored.collect()
    expected = {
        sid for sid, (row, doc) in B.current(B.load(folder, "feed_lines")).items()
        if B.text_of(doc) is not None
    }
    assert {r.status_id for r in rows} == expected
    assert all(0.0 <= r.relevant_prob <= 1.0 for r in rows)
    if held >= 200:
        assert accuracy >= 0.8


def _walk(value, path, out):
    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "integer"
        if isinstance(v, float):
            return "number"
        if isinstance(v, str):
            return "string"
        return "array" if isinstance(v, list) else "object"

    if isinstance(value, dict):
        for k, v in value.items():
            p = k if path is None else f"{path}.{k}"
            out.add((p, kind(v)))
            _walk(v, p, out)
    elif isinstance(value, list):
        for v in value:
            out.add((f"{path}[]", kind(v)))
            _walk(v, f"{path}[]", out)
