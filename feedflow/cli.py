"""Command-line entry points for the long-running and batch jobs.

    python -m feedflow ingest    --landing DIR --topics DIR|--kafka HOSTS --quarantine DIR --checkpoint DIR
    python -m feedflow enrich    --topics DIR|--kafka HOSTS --archive DIR --checkpoint DIR
    python -m feedflow track     --landing DIR --archive DIR --quarantine DIR --checkpoint DIR
    python -m feedflow backfill  --tables DIR --archive DIR --from-date D --to-date D
    python -m feedflow track-rules --landing DIR --rules TABLE --archive DIR --manifest DIR --checkpoint DIR
    python -m feedflow load-table --tables DIR --table NAME --path DIR
    python -m feedflow load-json  --json DIR --table NAME --path DIR
    python -m feedflow load-readings --json DIR --table NAME --path DIR --rejects DIR
    python -m feedflow compact    --archive DIR --compacted DIR

Every literal of the jobs (keywords, languages, topic names, folders, trigger interval) is a
parameter. Streams run until stopped, or with ``--once`` over what is available and exit.
The Spark session comes from the environment (``spark-submit`` settings).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedflow.operators import tables as TB
from feedflow.sources.json_files import read_json_lines
from feedflow.sources.topic import DirectoryTopics, KafkaTopics
from feedflow.streaming import feed_streams as FS
from feedflow.streaming import topic_streams as TS
from feedflow.streaming.archive_files import compact_archive
from feedflow.streaming.runner import start


def _topics(args):
    if args.kafka:
        return KafkaTopics(args.kafka)
    return DirectoryTopics(args.topics)


def _feed_stream(spark: SparkSession, args):
    if args.text:
        return FS.read_landed_text_stream(spark, args.landing)
    return FS.read_feed_stream(spark, args.landing, max_files_per_trigger=args.max_files)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise SystemExit(f"stream failed: {error}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedflow")
    sub = parser.add_subparsers(dest="command", required=True)

    def stream_options(p):
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true", help="drain what is available and exit")
        p.add_argument("--interval", default=None, help="trigger interval, e.g. '5 seconds'")

    def topic_options(p):
        p.add_argument("--topics", help="topic folder (directory transport)")
        p.add_argument("--kafka", help="Kafka bootstrap servers")

    def feed_options(p):
        p.add_argument("--landing", required=True)
        p.add_argument("--text", action="store_true", help="landed files are JSON Lines text")
        p.add_argument("--max-files", type=int, default=None)
        p.add_argument("--keywords", nargs="*", default=["iot"])
        p.add_argument("--languages", nargs="*", default=["en"])

    ingest = sub.add_parser("ingest", help="landed feed to keyless topic messages")
    feed_options(ingest)
    topic_options(ingest)
    ingest.add_argument("--topic", default="iot_topic")
    ingest.add_argument("--quarantine", required=True)
    stream_options(ingest)

    enrich = sub.add_parser("enrich", help="topic to the enriched JSON Lines archive")
    topic_options(enrich)
    enrich.add_argument("--topic", default="iot_topic")
    enrich.add_argument("--starting", default="latest", help="latest, or earliest to backfill")
    enrich.add_argument("--archive", required=True)
    stream_options(enrich)

    for command, does in (
        ("console", "print enriched topic records as JSON"),
        ("relay", "copy a topic's records to another topic, key and value as text"),
        ("republish", "publish enriched records as JSON objects to another topic"),
    ):
        live = sub.add_parser(command, help=does)
        topic_options(live)
        live.add_argument("--topic", default="iot_topic")
        live.add_argument("--starting", default="latest", help="latest, or earliest to backfill")
        if command != "console":
            live.add_argument("--to-topic", default="topic_output")
        stream_options(live)

    track = sub.add_parser("track", help="landed feed straight to the archive (fused)")
    feed_options(track)
    track.add_argument("--archive", required=True)
    track.add_argument("--quarantine", required=True)
    stream_options(track)

    rules = sub.add_parser("track-rules", help="landed feed to one archive per tracking rule")
    rules.add_argument("--landing", required=True)
    rules.add_argument("--text", action="store_true", help="landed files are JSON Lines text")
    rules.add_argument("--max-files", type=int, default=None)
    rules.add_argument("--rules", required=True, help="Parquet table of tracking rules")
    rules.add_argument("--live", action="store_true",
                       help="read the rules anew for every micro-batch, with added_at and withdrawn_at")
    rules.add_argument("--archive", required=True)
    rules.add_argument("--manifest", required=True, help="folder for the rule and line of each row")
    stream_options(rules)

    backfill = sub.add_parser("backfill", help="rerun the end-to-end job for landing dates")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--archive", required=True)
    backfill.add_argument("--from-date", required=True)
    backfill.add_argument("--to-date", required=True)
    backfill.add_argument("--keywords", nargs="*", default=["iot"])
    backfill.add_argument("--languages", nargs="*", default=["en"])

    load = sub.add_parser("load-table", help="create the two-column table and load the roster")
    load.add_argument("--tables", required=True)
    load.add_argument("--table", required=True)
    load.add_argument("--path", required=True)

    load_json = sub.add_parser("load-json", help="replace the table's rows with those of JSON files")
    load_json.add_argument("--json", required=True, help="folder of JSON Lines files")
    load_json.add_argument("--table", required=True)
    load_json.add_argument("--path", help="where to create the table if it does not exist")

    readings = sub.add_parser("load-readings", help="replace an ORC table's rows with JSON readings")
    readings.add_argument("--json", required=True, help="folder of JSON Lines files")
    readings.add_argument("--table", required=True)
    readings.add_argument("--path", required=True, help="where the first load creates the table")
    readings.add_argument("--rejects", required=True, help="folder for lines that add no row")

    compact = sub.add_parser("compact", help="merge the live archive's new files into large ones")
    compact.add_argument("--archive", required=True)
    compact.add_argument("--compacted", required=True, help="folder of the large files")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"feedflow-{args.command}").getOrCreate()

    if args.command == "ingest":
        writer = FS.ingest_to_topic(
            _feed_stream(spark, args), _topics(args), args.topic, args.quarantine,
            args.keywords, args.languages,
        )
        _run(start(writer, args.checkpoint, args.once, args.interval))
    elif args.command == "enrich":
        stream = _topics(args).read_stream(spark, args.topic, starting=args.starting)
        writer = TS.enrich_to_archive(stream, args.archive)
        _run(start(writer, args.checkpoint, args.once, args.interval))
    elif args.command in ("console", "relay", "republish"):
        stream = _topics(args).read_stream(spark, args.topic, starting=args.starting)
        if args.command == "console":
            writer = TS.console_enriched(stream)
        else:
            copy = TS.relay_key_value if args.command == "relay" else TS.republish_enriched
            writer = copy(stream, _topics(args), args.to_topic)
        _run(start(writer, args.checkpoint, args.once, args.interval))
    elif args.command == "track":
        writer = FS.tracked_to_archive(
            _feed_stream(spark, args), args.archive, args.quarantine, args.keywords, args.languages
        )
        _run(start(writer, args.checkpoint, args.once, args.interval))
    elif args.command == "track-rules":
        lines = _feed_stream(spark, args)
        if args.live:
            writer = FS.live_rules_to_archives(lines, args.rules, args.archive, args.manifest)
        else:
            rules = spark.read.parquet(args.rules)
            writer = FS.rules_to_archives(lines, rules, args.archive, args.manifest)
        _run(start(writer, args.checkpoint, args.once, args.interval))
    elif args.command == "backfill":
        from feedflow.plans.stream_jobs import feed_backfill_to_archive

        feed_backfill_to_archive(
            spark, args.tables, args.from_date, args.to_date, args.keywords, args.languages,
            archive_dir=args.archive,
        )
    elif args.command == "load-table":
        from feedflow.context import read_table

        TB.create_table(spark, args.table, args.path)
        TB.append_by_name(read_table(spark, args.tables, "roster_rows"), args.table)
        TB.print_preview_and_schema(spark.table(args.table))
    elif args.command == "load-json":
        rows = read_json_lines(spark, args.json, recursive=True)
        TB.print_preview_and_schema(rows)
        if not spark.catalog.tableExists(args.table):
            TB.create_table(spark, args.table, args.path, source="orc")
        TB.overwrite_by_position(rows.select(*sorted(rows.columns)), args.table)
    elif args.command == "load-readings":
        from feedflow.plans.table_jobs import load_readings

        load_readings(spark, args.json, args.table, args.path, args.rejects)
    elif args.command == "compact":
        merged = compact_archive(spark, args.archive, args.compacted)
        print(f"{merged} files merged")


if __name__ == "__main__":
    main(sys.argv[1:])
