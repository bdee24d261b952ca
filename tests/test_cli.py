"""The command-line entry points run the streaming jobs over landed JSON Lines files."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import brute_force as B
from feedflow.cli import main
from feedflow.streaming.runner import read_batches
from feedflow.streaming.topic_streams import ARCHIVE_SCHEMA


def _land_text(folder: str, tables_dir: str) -> None:
    rows = sorted(B.load(tables_dir, "feed_lines"), key=lambda r: (r["landed_at"], r["line_id"]))
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r["raw"])
    for path, lines in by_file.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")


def test_track_command_archives_and_quarantines(spark, tables):
    t = tables("sf0.01")
    landing = tempfile.mkdtemp(prefix="landing-")
    _land_text(landing, t)
    work = tempfile.mkdtemp(prefix="track-")
    args = [
        "track", "--landing", landing, "--text",
        "--archive", f"{work}/archive", "--quarantine", f"{work}/quarantine",
        "--checkpoint", f"{work}/cp", "--once",
    ]
    main(args)
    main(args)  # a second run finds nothing new and adds nothing
    archived = read_batches(spark, f"{work}/archive", ARCHIVE_SCHEMA, fmt="json")
    got = Counter((r.word_length, r.replaced) for r in archived.collect())
    want = Counter((n, s) for _, n, s in B.tracked_feed_to_archive(t))
    assert got == want
    quarantined = spark.read.json(f"{work}/quarantine").count()
    lines = B.load(t, "feed_lines")
    assert quarantined == len(lines) - sum(want.values())


def test_load_json_command_replaces_the_rows(spark):
    work = tempfile.mkdtemp(prefix="json-")
    os.makedirs(f"{work}/in/deeper")
    for path, line in (("a", '{"surname": "KING", "title": "PRESIDENT"}'),
                       ("deeper/b", '{"surname": "ADAMS", "title": "CLERK"}')):
        with open(f"{work}/in/{path}.json", "w") as out:
            out.write(line + "\n")  # made up for the test
    table = "two_columns_from_json"
    for _ in range(2):
        main(["load-json", "--json", f"{work}/in", "--table", table, "--path", f"{work}/table"])
    rows = sorted(tuple(r) for r in spark.table(table).collect())
    assert rows == [("ADAMS", "CLERK"), ("KING", "PRESIDENT")]


def test_load_readings_command_unfolds_arrays_and_keeps_rejects(spark):
    work = tempfile.mkdtemp(prefix="readings-")
    os.makedirs(f"{work}/in/deeper")
    with open(f"{work}/in/deeper/a.jsonl", "w") as out:  # made up for the test
        out.write('{"device_id": "d1", "reading": {"temp": 3}, "ok": "yes"}\n\n[{"ts": "t"}, {}]\n[1]\n{bad\n')
    args = ["--json", f"{work}/in", "--table", "typed_readings", "--path", f"{work}/t", "--rejects", f"{work}/r"]
    for _ in range(2):
        main(["load-readings", *args])
    rows = Counter(tuple(r) for r in spark.table("typed_readings").collect())
    assert rows == Counter([("d1", None, 3.0, None), (None, "t", None, None), (None,) * 4])
    rejects = spark.read.option("recursiveFileLookup", "true").json(f"{work}/r").distinct().collect()
    assert sorted((r.source_file, r.line) for r in rejects) == [("deeper/a.jsonl", "[1]"), ("deeper/a.jsonl", "{bad")]
