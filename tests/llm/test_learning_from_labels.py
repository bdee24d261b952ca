"""What tasks send each other while a classifier learns from labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from feedflow.llm.labelled import labelled_texts, likely_labelled
from feedflow.llm.row_sums import PACKED, STRETCH, pack_rows, sum_rows


def test_row_sums_are_exact_and_short(spark):
    rng = np.random.default_rng(5)
    n_rows, records, sizes = 3 * STRETCH, [], []
    weights, sums = np.zeros(n_rows, np.int64), np.zeros((n_rows, 2), np.int64)
    for weight in (1, 7, 300):
        rows = np.flatnonzero(rng.random(n_rows) < 0.3)
        numbers = rng.integers(-(1 << 20), 1 << 20, (len(rows), 2))
        weights[rows] += weight
        sums[rows] += weight * numbers
        records += pack_rows(rows, numbers, weight).to_pylist()
        sizes.append(sum(len(r["steps"]) + len(r["numbers"]) for r in records) / len(rows))
    # A step of one byte and two numbers of three bytes.
    assert sizes[0] <= 7
    packed = spark.createDataFrame([tuple(r.values()) for r in records], PACKED)
    got = sum_rows(packed, ["a", "b"]).orderBy("row").collect()
    held = np.flatnonzero(weights)
    assert np.array_equal(got, np.column_stack([held, weights[held], sums[held]]))
    nothing = pack_rows(np.zeros(0, np.int64), np.zeros((0, 2), np.int64))
    assert nothing.num_rows == 0


def test_texts_without_a_label_stay_where_they_are(spark):
    """Only labelled texts, and hardly any others, move to the tasks that learn from them."""
    documents = spark.range(-20_000, 20_000).select("id", F.lit("made-up text").alias("text"))
    labels = documents.filter("id % 10 = 0").select("id", F.lit(1).alias("label"))
    texts, marks = (d.toDF("_key", c) for d, c in ((documents, "_text"), (labels, "_label")))
    likely = likely_labelled(texts, marks)
    assert likely.join(marks, "_key").count() == 4000
    assert likely.count() < 4100
    # Keys of another type still find their labels.
    short = labels.withColumn("id", F.col("id").cast("int"))
    assert labelled_texts(documents, short, "label", "id", "text").count() == 4000
