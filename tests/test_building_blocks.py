"""Building blocks without a named job of their own: caller UDFs, JSON rows, sinks."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from feedflow.functions.json_text import enrich_payload, row_to_json, utf8_text
from feedflow.functions.udfs import scalar_int_udf, scalar_string_udf
from feedflow.streaming import topic_streams as TS
from feedflow.streaming.runner import start


def test_caller_udfs_equal_built_in_enrichment(spark, tables):
    records = spark.read.parquet(os.path.join(tables("sf0.01"), "topic_records.parquet"))
    message = records.filter(F.col("value").isNotNull()).select(utf8_text("value").alias("message"))
    length = scalar_int_udf(lambda s: len(s))
    clean = scalar_string_udf(lambda s: s.replace('"', ""))
    built_in = enrich_payload("message")
    rows = message.select(
        length("message").alias("a"), clean("message").alias("b"),
        built_in["word_length"].alias("c"), built_in["replaced"].alias("d"),
    ).collect()
    assert rows and all(r.a == r.c and r.b == r.d for r in rows)


def test_row_to_json_leaves_out_nulls(spark):
    df = spark.createDataFrame([(11, "iot rocks"), (None, None)], "word_length int, replaced string")
    got = [r[0] for r in df.select(row_to_json("word_length", "replaced")).collect()]
    assert got == ['{"word_length":11,"replaced":"iot rocks"}', "{}"]


def test_printing_fetches_a_batch_in_parts(spark, monkeypatch):
    monkeypatch.setattr(TS, "PRINT_BYTES", 1000)
    fetched = []
    iterate = type(spark.range(0)).toLocalIterator
    monkeypatch.setattr(
        type(spark.range(0)), "toLocalIterator",
        lambda df: fetched.append(df.rdd.getNumPartitions()) or iterate(df),
    )
    values = [f"{n} " + "x" * 90 for n in range(300)]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        TS.print_batch(spark.createDataFrame([(v,) for v in values], "value string"), 7)
    first, *lines = out.getvalue().splitlines()
    assert first == "Batch: 7" and sorted(lines) == sorted(values)
    assert fetched[0] >= 28
