"""feedflow: Spark jobs that ingest, clean, track and archive a keyword-tracked status feed.

The package is organised the way a Spark job is written:

- ``functions``: column expressions (JSON parsing, ASCII JSON encoding, text cleaning,
  keyword matching, time parsing, caller UDFs).
- ``sources``: readers for landed feed lines, topic records and landed JSON files, in batch
  and as streams.
- ``operators``: DataFrame -> DataFrame building blocks (record classification, current
  status versions, filters, graph walks, sketches, text statistics, learning, tables).
- ``streaming``: Structured Streaming jobs with checkpoints and exactly-once sinks.
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
