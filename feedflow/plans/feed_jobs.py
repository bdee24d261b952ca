"""Batch jobs over the landed feed (``feed_lines``), each a function of the tables folder.

Every job reads whole tables and returns a lazy DataFrame; the caller decides whether to
collect, write or count it. Jobs that must leave something behind (a quarantine folder, a
table) write it into a fresh folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.context import checkpointed, new_run_dir, read_table
from feedflow.operators import feed_quality as Q
from feedflow.operators import graph
from feedflow.operators import ingest
from feedflow.operators import records
from feedflow.operators import learn as L
from feedflow.operators import near_duplicates as ND
from feedflow.operators import profiles as P
from feedflow.operators import sketches as SK
from feedflow.operators import status_changes
from feedflow.operators import status_analytics as A
from feedflow.operators import topic_stats
from feedflow.functions import text as T
from feedflow.sources import text_lines

DEFAULT_KEYWORDS = ("iot",)
DEFAULT_LANGUAGES = ("en",)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def _current(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    return records.current_statuses(_feed(spark, tables_dir), fields)


# -- parse outcomes and file quality -------------------------------------------------------


def feed_record_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse status of every landed line; rejected lines go to a quarantine folder.

    Lines are parsed once: the classification is written with the raw text kept only for
    rejected lines, and the quarantine folder is cut from that small table.
    """
    run = new_run_dir(spark, "classified")
    Q.classified_for_quarantine(_feed(spark, tables_dir)).write.parquet(f"{run}/lines")
    classified = spark.read.parquet(f"{run}/lines")
    Q.write_quarantine(
        classified.filter(F.col("status") != records.OK).select("line_id", "raw", "status"),
        f"{run}/quarantine",
    )
    return classified.select("line_id", "status")


def feed_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per landed file and reason."""
    return Q.reject_counts(_feed(spark, tables_dir))


def feed_quarantine_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per landing hour and reason, with the number of files they came from."""
    return Q.reject_trend(_feed(spark, tables_dir))


def feed_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines by parse outcome and landing time range."""
    return Q.file_manifest(_feed(spark, tables_dir))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty feed lines by line id, long cells cut."""
    return Q.preview(_feed(spark, tables_dir))


def feed_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct delivered line, keeping the first landed copy."""
    return Q.distinct_raw_lines(_feed(spark, tables_dir))


def late_arrival_report(
    spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600
) -> DataFrame:
    """Status lines that landed more than ``threshold_seconds`` after creation."""
    return Q.late_arrivals(_feed(spark, tables_dir), threshold_seconds)


def limit_notice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate-limit notices per landing hour."""
    return Q.limit_notice_summary(_feed(spark, tables_dir))


def landing_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate landing delay percentiles per landing day."""
    return Q.landing_delay_quantiles(_feed(spark, tables_dir))


def distinct_accounts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct posting accounts per creation day."""
    return Q.distinct_accounts_per_day(_feed(spark, tables_dir))


# -- current statuses ------------------------------------------------------------------------


FLAT_FIELDS = [
    "created_at",
    "user_id",
    "screen_name",
    "text",
    "lang",
    "reply_to",
    "retweet_of",
    "hashtags",
]


def statuses_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per status from its current version, also written as a table."""
    flat = A.flatten(_current(spark, tables_dir, FLAT_FIELDS))
    path = new_run_dir(spark, "statuses")
    flat.write.parquet(path)
    return spark.read.parquet(path)


def status_payload_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ASCII JSON payload of every current status text."""
    return A.payloads(_current(spark, tables_dir, ["text_value", "text_raw"]))


def keyword_filter(
    spark: SparkSession, tables_dir: str, keywords: list[str] = list(DEFAULT_KEYWORDS)
) -> DataFrame:
    """Current statuses whose text holds a tracked keyword as a whole word."""
    return A.keyword_matches(_current(spark, tables_dir, ["text"]), keywords)


def language_filter(
    spark: SparkSession, tables_dir: str, languages: list[str] = list(DEFAULT_LANGUAGES)
) -> DataFrame:
    """Current statuses whose declared language is listed."""
    return A.language_matches(_current(spark, tables_dir, ["lang"]), languages)


def track_rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (status, active rule) match."""
    rules = read_table(spark, tables_dir, "track_rules")
    return A.rule_matches(_current(spark, tables_dir, ["text", "lang"]), rules)


def keyword_rule_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many statuses each active rule catches."""
    rules = read_table(spark, tables_dir, "track_rules")
    # Parsed once; the statuses are counted and then matched.
    return A.rule_hit_rates(checkpointed(_current(spark, tables_dir, ["text", "lang"])), rules)


def symbol_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status text beside the text with ``$``, ``#`` and ``,`` removed."""
    return A.symbols_stripped(_current(spark, tables_dir, ["text"]))


def status_text_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned comparable text of every status."""
    return A.cleaned(_current(spark, tables_dir, ["text"]))


def retweet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retweets and retweeting accounts per retweeted status."""
    return A.retweet_counts(_current(spark, tables_dir, ["user_id", "retweet_of"]))


def mention_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mention graph: author account to mentioned name, with status counts."""
    return A.mention_edges(_current(spark, tables_dir, ["user_id", "text"]))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of hashtags used together, with status counts."""
    return A.hashtag_pairs(_current(spark, tables_dir, ["hashtags"]))


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per language over cleaned text."""
    return A.word_frequencies(_current(spark, tables_dir, ["text", "lang"]))


def url_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link hosts shared in statuses."""
    return A.url_host_counts(_current(spark, tables_dir, ["text"]))


def exact_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned texts posted as more than one status."""
    return A.exact_duplicate_texts(_current(spark, tables_dir, ["user_id", "text"]))


def top_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty accounts with the most statuses."""
    return A.top_accounts(_current(spark, tables_dir, ["user_id"]))


def top_hashtags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags of each creation day."""
    return A.top_hashtags_daily(_current(spark, tables_dir, ["created_at", "hashtags"]))


def hourly_tracked_volume(
    spark: SparkSession, tables_dir: str, keywords: list[str] = list(DEFAULT_KEYWORDS)
) -> DataFrame:
    """Tracked statuses per creation hour and language."""
    current = _current(spark, tables_dir, ["created_at", "text", "lang"])
    return A.hourly_tracked_volume(current, keywords)


def tracked_volume_spikes(
    spark: SparkSession,
    tables_dir: str,
    keywords: list[str] = list(DEFAULT_KEYWORDS),
    languages: list[str] = list(DEFAULT_LANGUAGES),
    factor: float = 3,
) -> DataFrame:
    """Hours in which tracked statuses outnumber the day before by ``factor``, among all hours."""
    current = _current(spark, tables_dir, ["created_at", "text", "lang"])
    return A.volume_spikes(current, keywords, languages, factor)


def track_keyword_suggestions(
    spark: SparkSession,
    tables_dir: str,
    keywords: list[str] = list(DEFAULT_KEYWORDS),
    languages: list[str] = list(DEFAULT_LANGUAGES),
) -> DataFrame:
    """Further words worth tracking: those that tracked statuses use more than the rest."""
    return A.keyword_suggestions(_current(spark, tables_dir, ["text", "lang"]), keywords, languages)


def reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from each status to its replies within the feed."""
    # Parsed once; replies and parents are both taken from these narrow rows.
    return A.reply_latency(checkpointed(_current(spark, tables_dir, ["created_at", "reply_to"])))


def status_sample_by_language(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A repeatable sample of statuses, the same fraction from every language."""
    return A.stratified_sample(_current(spark, tables_dir, ["lang"]), fraction, seed)


def payload_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate payload length percentiles per language."""
    return A.payload_length_quantiles(_current(spark, tables_dir, ["text", "lang"]))


def delivery_audit(
    spark: SparkSession,
    tables_dir: str,
    topics,
    topic: str,
    keywords: list[str] = list(DEFAULT_KEYWORDS),
    languages: list[str] = list(DEFAULT_LANGUAGES),
) -> DataFrame:
    """Payloads that reached the topic more or fewer times than feed lines were accepted."""
    decided = ingest.with_decision(_feed(spark, tables_dir), keywords, languages)
    sent = ingest.messages(decided).select(F.col("value").cast("string").alias("payload"))
    arrived = topics.read(spark, topic).select(F.col("value").cast("string").alias("payload"))
    return topic_stats.delivery_differences(sent, arrived, ["payload"]).select(
        "payload", F.col("sent").alias("accepted"), F.col("arrived").alias("delivered")
    )


# -- status graphs -------------------------------------------------------------------------


def reply_thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root and depth of every status's reply thread."""
    return graph.thread_roots(_current(spark, tables_dir, ["reply_to"]))


def reply_thread_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and depth of every reply thread."""
    return graph.thread_sizes(graph.thread_roots(_current(spark, tables_dir, ["reply_to"])))


def status_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations: connected components of reply and retweet links."""
    current = _current(spark, tables_dir, ["reply_to", "retweet_of"])
    links = current.select(
        F.col("status_id").alias("src"),
        F.explode(F.array_compact(F.array("reply_to", "retweet_of"))).alias("dst"),
    )
    named = links.select(F.col("dst").alias("node"))
    nodes = current.select(F.col("status_id").alias("node")).union(named).distinct()
    components = graph.connected_components(links, nodes)
    in_feed = current.select(F.col("status_id").alias("node"), F.lit(True).alias("in_feed"))
    return components.join(in_feed, "node", "left").select(
        F.col("node").alias("status_id"),
        F.col("label").alias("component"),
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
    )


def mention_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of screen names over the mention graph."""
    current = _current(spark, tables_dir, ["screen_name", "text"])
    authors = current.select("status_id", F.lower("screen_name").alias("src"), "text")
    mentioned = authors.filter(F.col("text").isNotNull()).select(
        "status_id", "src", F.explode(F.array_distinct(T.mentions("text"))).alias("dst")
    )
    # Written once: the ranks need the edges twice, and a status names each account once.
    edges = checkpointed(
        mentioned.filter(F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    nodes = (
        authors.filter(F.col("src").isNotNull())
        .select(F.col("src").alias("name"))
        .union(mentioned.select(F.col("dst").alias("name")))
        .distinct()
    )
    return graph.pagerank(edges, nodes)


# -- notices, upserts and profiles ---------------------------------------------------------


def status_daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status table's inserts, updates and deletes of every day, written by day, so that a
    copy elsewhere follows by applying one folder a day."""
    run = new_run_dir(spark, "status_changes")
    changes = status_changes.daily_changes(_feed(spark, tables_dir))
    # A few files a day, more for a day that outgrows one task.
    changes.hint("rebalance", "day").write.partitionBy("day").parquet(run)
    schema = "status_id bigint, change string, line_id bigint, day date"
    return spark.read.schema(schema).parquet(run).select("day", "status_id", "change", "line_id")


def text_reject_trace(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every unusable line of the landed text files with its file, line number and reason."""

    def rejected(lines: DataFrame) -> DataFrame:
        classified = records.classify_lines(lines)
        unusable = classified.filter(F.col("status") != records.OK)
        return unusable.withColumnRenamed("status", "reason").drop("doc")

    lines = text_lines.read_text_lines(spark, landing_dir)
    return text_lines.with_line_numbers(lines, rejected).select(
        "source_file", "line_number", "reason", "raw"
    )


def delete_notice_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses left after applying the feed's delete notices.

    One pass writes the status table partitioned by whether a notice deleted the status: the
    ``deleted=false`` part is the surviving table, ``deleted=true`` lists applied deletions.
    """
    lines = _feed(spark, tables_dir)
    current = records.current_statuses(lines, [])
    deleted = (
        records.delete_notices(lines)
        .select(F.col("deleted_id").alias("status_id"), F.lit(True).alias("deleted"))
        .distinct()
    )
    marked = current.join(deleted, "status_id", "left").select(
        "status_id", "line_id", F.coalesce("deleted", F.lit(False)).alias("deleted")
    )
    run = new_run_dir(spark, "statuses_after_deletes")
    marked.write.partitionBy("deleted").parquet(run)
    table = spark.read.schema("status_id bigint, line_id bigint, deleted boolean").parquet(run)
    return table.filter(~F.col("deleted")).select("status_id", "line_id")


def status_upsert_merge(
    spark: SparkSession, tables_dir: str, cutoff: str = "2026-11-16 00:00:00"
) -> DataFrame:
    """Load statuses landed before ``cutoff`` (UTC) as a table keyed by status id, then merge
    those landed at or after it. The merge keeps each id's newest line, so merging the later
    batch a second time would change nothing."""
    rows = records.status_lines(_feed(spark, tables_dir), ["followers_count"])
    rows = rows.select("status_id", "line_id", "landed_at", "followers_count")
    boundary = F.lit(f"{cutoff}Z").cast("timestamp")
    first = records.current_versions(rows.filter(F.col("landed_at") < boundary))
    later = rows.filter(F.col("landed_at") >= boundary)
    run = new_run_dir(spark, "status_table")
    first.write.parquet(f"{run}/v0")
    merged = P.merge_newest(spark.read.parquet(f"{run}/v0"), later)
    merged.write.parquet(f"{run}/v1")
    return spark.read.parquet(f"{run}/v1")


def account_latest_profile(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None
) -> DataFrame:
    """One current profile per account, upserted by user id into the profile table.

    The table is a folder of versions (``profiles/v=<n>``); each run reads the newest version,
    upserts this run's profiles into it and writes the next version, so readers never see a
    half-written table. An older status line never replaces a newer profile. ``posts`` keeps
    which statuses are counted, so one that comes in several runs counts once. Without
    ``table_dir`` a fresh table is started.
    """
    table_dir = table_dir or new_run_dir(spark, "account_profiles")
    # Parsed once; profiles and counts are both taken from these narrow rows.
    statuses = checkpointed(P.posted(_feed(spark, tables_dir)))
    posts = statuses.select("user_id", "status_id").distinct()
    try:
        versions = spark.read.parquet(f"{table_dir}/profiles")
        latest = versions.agg(F.max("v")).first()[0]
    except AnalysisException:
        latest = None
    version = 0 if latest is None else latest + 1
    if latest is not None:
        # Posts beyond the newest version come from a run that was stopped before its end.
        counted = spark.read.parquet(f"{table_dir}/posts").filter(F.col("v") <= latest)
        posts = posts.join(counted, ["user_id", "status_id"], "left_anti")
    posts.write.mode("overwrite").parquet(f"{table_dir}/posts/v={version}")
    new_posts = spark.read.schema(posts.schema).parquet(f"{table_dir}/posts/v={version}")
    merged = P.latest_profiles(statuses, new_posts)
    if latest is not None:
        merged = P.merge_profiles(versions.filter(F.col("v") == latest).drop("v"), merged)
    merged.write.mode("overwrite").parquet(f"{table_dir}/profiles/v={version}")
    return spark.read.parquet(f"{table_dir}/profiles/v={version}").drop("as_of")


def account_profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every account's follower count."""
    return P.follower_history(_feed(spark, tables_dir))


def hashtag_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags making up at least about 1% of all hashtag uses, from bounded summaries."""
    uses = A.hashtag_counts(_current(spark, tables_dir, ["hashtags"]))
    return SK.heavy_hitters(uses, "hashtag")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of statuses whose cleaned texts nearly match."""
    return ND.near_duplicate_groups(_current(spark, tables_dir, ["text"]))


def language_identify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language and confidence for every status with text; the model is kept."""
    current = _current(spark, tables_dir, ["text", "lang"])
    scored, _accuracy = L.identify_languages(current, new_run_dir(spark, "language_model"))
    return scored


def relevance_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each status with text is on topic; the model is kept."""
    current = _current(spark, tables_dir, ["text"])
    labels = read_table(spark, tables_dir, "relevance_labels")
    scored, _accuracy, _held = L.score_relevance(
        current, labels, new_run_dir(spark, "relevance_model")
    )
    return scored


# -- reference SQL: the same results stated over the raw table ---------------------------------

FIRST_LINES_PREVIEW_SQL = """
SELECT line_id, CASE WHEN length(raw) <= 20 THEN raw ELSE left(raw, 17) || '...' END AS raw_preview
FROM feed_lines ORDER BY line_id LIMIT 20
"""

DISTINCT_LINES_SQL = """
SELECT first(line_id ORDER BY landed_at, line_id) AS line_id, raw, count(*) AS copies
FROM feed_lines GROUP BY raw
"""
