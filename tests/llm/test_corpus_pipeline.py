"""The corpus pipeline, stage by stage and whole."""

from __future__ import annotations

import corpus_pipeline
import pytest


def test_whole_pipeline(spark, tables):
    documents = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    result = corpus_pipeline.run(spark, tables("sf0.01"))
    assert result.columns == [*documents.columns, "shard"]
    assert result.select(*documents.columns).exceptAll(documents).groupBy(
        "doc_id").count().filter("count > 2").isEmpty()
    assert documents.count() / 2 < result.count() < 2 * documents.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_documents(spark, tables, name, stage):
    text = "some words that are plain enough to stay in the corpus."
    rows = [(1, text, "a", 5, "x"), (1, text, "a", 5, "x"), (None, None, None, None, None), (2, "", "b", 0, "y")]
    schema = "doc_id long, text string, source string, size long, score string"
    documents = spark.createDataFrame(rows, schema)
    kept = stage(spark, documents, tables("sf0.01"))
    assert kept.columns[:5] == documents.columns
    assert kept.select(*documents.columns).distinct().exceptAll(documents.distinct()).isEmpty()
    assert stage(spark, documents.limit(0), tables("sf0.01")).isEmpty()
