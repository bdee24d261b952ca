"""Line numbers of text files that are read in several blocks."""

from __future__ import annotations

from feedflow.plans import feed_jobs
from feedflow.sources.text_lines import read_text_lines, with_line_numbers


def test_numbers_go_on_from_block_to_block(spark, tmp_path):
    files = {
        "one.jsonl": [f"line {k} " + "x" * (k % 90) for k in range(3000)],
        "dt=2026-11-01/two.jsonl": ["", "first", "", '{"text": 1}', ""],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = read_text_lines(spark, str(tmp_path))
        assert read.select("source_file", "block").distinct().count() > 5
        got = {(r.source_file, r.line_number): r.raw for r in with_line_numbers(read).collect()}
        rejected = feed_jobs.text_reject_trace(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(f, n): line for f, lines in files.items() for n, line in enumerate(lines, 1)}
    assert got == want
    del want["dt=2026-11-01/two.jsonl", 4]
    assert {(r.source_file, r.line_number): r.raw for r in rejected} == want
