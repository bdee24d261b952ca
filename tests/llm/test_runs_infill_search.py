"""Word runs, fill-in-the-middle examples and vector search against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedflow.llm import impact_search, infill, jobs, word_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, runs string, n string, output string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Random texts over few words, loops of all periods, white space, marks, odd characters."""
    rng = np.random.default_rng(3)
    made = [" ".join(rng.choice(["a", "b", "é"][: 2 + k % 2], 40 + k)) for k in range(60)]
    for period in range(1, 12):
        loop = [f"w{x}" for x in rng.integers(0, 5, period)]
        made.append(" ".join(["x", *loop * 4, *loop[: period // 2], "y", *loop * 3]) + " \n")
    made += [None, "", " \t\n", "one", "日本語 " * 30, "holds <P> a mark", "a< P>\x0b b\x1fc <", "same " * 3000]
    return made + made[:2] + [" ".join(map(str, rng.integers(0, 9999, 40_000)))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k if k != 5 else None, t, "clash", "clash", "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


def brute_runs(words, least=12):
    """All stretches, by trying every period from the smallest."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_equal_brute_force(docs, texts):
    rows = word_runs.with_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    some = 0
    for row in rows:
        words = WORD.findall(row.text or "")
        assert row.n_words == len(words)
        if len(words) > 10_000:
            assert not row.runs
            continue
        if len(set(words)) == 1 and len(words) > 12:
            expected = [(0, len(words), 1)]
        else:
            expected = brute_runs(words)
        assert [tuple(r) for r in row.runs] == sorted(expected, key=lambda r: (r[0], r[2]))
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        some += len(expected)
    assert some > 30


def test_run_summary(spark):
    text = "start " + "one two three four " * 4 + "end"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    looped, none = sorted(jobs.word_run_summary(docs).collect())
    assert looped[:6] == (1, 1, 1, 16, 4, 4000)
    assert looped[6:] == (sha("1,16,4\n"), sha("start one two three four end"))
    assert none == (2, 0, None, None, None, None, sha(""), sha(""))


def brute_example(key, text):
    """The example of a text by its definition."""
    units = UNIT.findall(text)
    digest = sha(f"42:{key}")
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    before, middle, after = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        form, example = "spm", f"<S>{after}<P>{before}<M>{middle}"
    else:
        form, example = "psm", f"<P>{before}<S>{after}<M>{middle}"
    return len(units), form, len(before), len(middle), example


@pytest.mark.parametrize("frame", [1, 7, 1 << 16])
def test_frames_read_and_restore(frame, texts, monkeypatch):
    monkeypatch.setattr(infill, "FRAME_BYTES", frame)
    for text in (t for t in texts if t and len(t) < 5000 and "<P>" not in t):
        units = UNIT.findall(text)
        framed = infill.FramedText(text.encode())
        assert len(framed) == len(units)
        low, high = len(units) // 3, len(units) // 2
        assert b"".join(framed.read(low, high)).decode() == "".join(units[low:high])
        for form in ("psm", "spm"):
            frames = infill._arranged(text.encode(), low, high, form)[-1]
            assert b"".join(infill.restored(frames, form)).decode() == text


def test_examples_equal_definition(docs):
    examples = infill.rearrange(docs).withColumns(
        {"example": infill.plain_text(), "digests": infill.digests()}
    )
    forms = set()
    for row in examples.collect():
        text = row.text or ""
        expected = brute_example("" if row.doc_id is None else row.doc_id, text)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.example) == expected
        assert tuple(row.digests) == (sha(row.example), sha(text))
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}


@pytest.mark.parametrize("block", [40, 8192])
def test_nearest_equals_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(impact_search, "BLOCK_ROWS", block)
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(0, 8, (500, 16))).tolist()
    vectors[100:140] = [vectors[0]] * 40
    vectors[7] = [0.0] * 16
    vectors[9] = vectors[9][:5]
    rows = [(k, v, "clash") for k, v in enumerate(vectors)]
    odd = [None, [1.0, None], [float("nan")] * 16, [float("inf")] * 16]
    rows += [(600 + 20 * k, v, "clash") for k, v in enumerate(odd)] + [(None, vectors[1], "x"), rows[20]]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, score string")
    found = impact_search.nearest(table, F.col("vec_id") % 20 == 0, 10).collect()
    full = np.array([v + [0.0] * (16 - len(v)) for v in vectors])
    expected = []
    for query in range(0, 500, 20):
        scores = full @ full[query]
        others = sorted((-scores[k], k) for k in range(500) if k != query)[:10]
        expected += [(query, rank, k, -s) for rank, (s, k) in enumerate(others, 1)]
    assert sorted(map(tuple, found)) == expected


def test_few_and_no_rows(spark, docs):
    schema = "vec_id long, vector array<double>"
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], schema)
    found = impact_search.nearest(few, F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2), (0, 2, 2, 2)]
    assert impact_search.nearest(few.limit(0), F.col("vec_id") == 0).count() == 0
    assert word_runs.with_runs(docs.limit(0)).count() == 0
    assert infill.rearrange(docs.limit(0)).count() == 0
