"""Column functions on hand-made rows: encoding, parsing, matching, decoding."""

from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedflow.functions.json_text import ascii_json_string, enrich_payload, strip_symbols, utf8_text
from feedflow.functions.text import clean_text, link_hosts, matches_keywords, mentions
from feedflow.operators import records

# Status texts and the payload, length and quote-stripped payload each must give.
GOLDEN = [
    ("iot rocks", '"iot rocks"', 11, "iot rocks"),
    ('say "iot"', '"say \\"iot\\""', 13, "say \\iot\\"),
    ("a\nb", '"a\\nb"', 6, "a\\nb"),
    ("a\\b", '"a\\\\b"', 6, "a\\\\b"),
    ("café", '"caf\\u00e9"', 11, "caf\\u00e9"),
    ("iot \U0001F600", '"iot \\ud83d\\ude00"', 18, "iot \\ud83d\\ude00"),
    ("\x1f\x7f", '"\\u001f\\u007f"', 14, "\\u001f\\u007f"),
    ("http://x/y", '"http://x/y"', 12, "http://x/y"),
    ("$5, #iot", '"$5, #iot"', 10, "$5, #iot"),
    ("", '""', 2, ""),
]


def test_golden_payloads(spark):
    df = spark.createDataFrame([(t,) for t, *_ in GOLDEN], "text string")
    enc = df.select("text", ascii_json_string("text").alias("payload"))
    cols = enrich_payload("payload")
    got = {
        r.text: (r.payload, r.word_length, r.replaced)
        for r in enc.select("text", "payload", cols["word_length"].alias("word_length"),
                            cols["replaced"].alias("replaced")).collect()
    }
    for text, payload, length, replaced in GOLDEN:
        assert got[text] == (payload, length, replaced)


def test_null_text_stays_null(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert df.select(ascii_json_string("text")).first()[0] is None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=40),
                min_size=50, max_size=200))
def test_encoding_equals_json_dumps(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = dict(df.select("i", ascii_json_string("text").alias("p")).collect())
    for i, t in enumerate(texts):
        assert got[i] == json.dumps(t), t


# Raw lines and the parse status each must get (some invented to be malformed).
PARSE_CASES = [
    ('{"text":"a"}', "ok"),
    ('{"text":""}', "ok"),
    ('{"text":null}', "ok"),
    ('{"limit":{"track":1}}', "missing_text"),
    ('{"Text":"a"}', "missing_text"),
    ('[{"text":"a"}]', "missing_text"),
    ('{"text":"a"', "malformed_json"),
    ("{'text':'a'}", "malformed_json"),
    ('{"text":12}', "ok"),
    ('{"text":"a","text":"b"}', "ok"),
    ('{"text":"a","n":NaN}', "ok"),
    ('{"text":"a"} x', "malformed_json"),
    ('  {"text":"a"}\t', "ok"),
    ("", "malformed_json"),
    ("   ", "malformed_json"),
    ('\x00{"text":"a"}', "malformed_json"),
    ('{"text":"a"},0]', "malformed_json"),
    ('{"text":"a"}]', "malformed_json"),
    ('{"text":"a", "n": [0, 0]}', "ok"),
    ('{"text":"a"} {"b":1}', "malformed_json"),
    ('"just a string"', "missing_text"),
    ("null", "missing_text"),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(PARSE_CASES)], "i int, raw string")
    got = dict(records.classify_lines(df).select("i", "status").collect())
    for i, (raw, want) in enumerate(PARSE_CASES):
        assert got[i] == want, raw


def test_repeated_key_keeps_last_value(spark):
    df = spark.createDataFrame([('{"text":"a","text":"b","id":1,"user":{}}',)], "raw string")
    parsed = records.with_document(df)
    assert parsed.select(F.try_variant_get("doc", "$.text", "string")).first()[0] == "b"


# Texts with lang, and whether the keyword iot keeps them.
FILTER_CASES = [
    ("iot rocks", True),
    ("New #IoT hub", True),
    ("what is IOT?", True),
    ("IoT's future", True),
    ("a patriot", False),
    ("iot_hub", False),
    ("éiot", False),
    ("iot2", False),
]


def test_keyword_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in FILTER_CASES], "text string")
    got = dict(df.select("text", matches_keywords("text", ["iot", ""]).alias("m")).collect())
    for text, want in FILTER_CASES:
        assert got[text] == want, text


def test_no_keywords_keep_everything(spark):
    df = spark.createDataFrame([("anything",)], "text string")
    assert df.select(matches_keywords("text", ["", None])).first()[0] is True


def test_symbols_and_cleaning(spark):
    df = spark.createDataFrame(
        [("$5, #iot", "  Hello\u200b  WORLD\thttps://t.example/x?y  @Bob #Tag  ")], "a string, b string"
    )
    row = df.select(strip_symbols("a").alias("s"), clean_text("b").alias("c")).first()
    assert row.s == "5 iot"
    assert row.c == "hello world @bob #tag"


def test_mentions_and_hosts(spark):
    df = spark.createDataFrame(
        [("RT @Ann_1: hi a@b @c @c https://Ex.COM:8080/p?q http://x.org#f",)], "t string"
    )
    row = df.select(mentions("t").alias("m"), link_hosts("t").alias("h")).first()
    assert row.m == ["ann_1", "c", "c"]
    assert row.h == ["ex.com", "x.org"]


def test_lenient_utf8_matches_python(spark):
    rng = random.Random(7)
    blobs = [bytes(rng.randrange(256) for _ in range(rng.randrange(12))) for _ in range(300)]
    blobs += ["ok é 😀".encode(), b"\xff\xfe", b"\xe2\x82", b"a\xc3"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, v binary")
    got = dict(df.select("i", utf8_text("v")).collect())
    for i, b in enumerate(blobs):
        assert got[i] == b.decode("utf-8", errors="replace"), b


def test_payload_of_rare_text_kinds(spark):
    from feedflow.operators import records as R
    from feedflow.operators import status_analytics as A

    # Status lines made up for the test, one per kind of text value.
    texts = ['["a", 1.0, true]', "1.5", "NaN", "12", "null", '"caf\\u00e9"', '{"k": [2.0]}']
    lines = spark.createDataFrame(
        [(i, i, f'{{"id": {i}, "user": {{}}, "text": {t}}}') for i, t in enumerate(texts)],
        "line_id long, landed_at long, raw string",
    ).selectExpr("line_id", "timestamp_seconds(landed_at) AS landed_at", "raw")
    current = R.current_statuses(lines, ["text_value", "text_raw"])
    got = dict(A.payloads(current).collect())
    for i, t in enumerate(texts):
        assert got[i] == json.dumps(json.loads(t)), t
