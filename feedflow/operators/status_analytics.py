"""Analytics over the current version of every status.

Inputs are DataFrames from :func:`feedflow.operators.records.current_statuses`: one row per
status id, so a status contributes at most one row to a key once its values are made
distinct, and plain counts are distinct-status counts (no distinct-aggregation expansion).
Each function adds narrow column work and one grouped aggregation on its own key. Hot keys (one account posts a tenth of the feed, one status collects many retweets) only ever
meet grouped aggregations with map-side partial aggregation, never a collect of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.context import checkpointed
from feedflow.functions import text as T
from feedflow.functions.json_text import ascii_json_string, field_payload, strip_symbols
from feedflow.functions.timefmt import utc_date, utc_hour, whole_seconds_between

# Tracking rules are configuration; more than this many would not be broadcast.
MAX_BROADCAST_RULES = 100_000


def flatten(current: DataFrame) -> DataFrame:
    """Typed status rows in the published column order."""
    return current.select(
        "status_id",
        "created_at",
        "user_id",
        "screen_name",
        "text",
        "lang",
        "reply_to",
        "retweet_of",
        "hashtags",
        "line_id",
        "landed_at",
    )


def payloads(current: DataFrame) -> DataFrame:
    """``status_id`` and the ASCII JSON payload of its text (``text_value``, a VARIANT, with
    ``text_raw``, the raw line for texts of rare kinds)."""
    payload = field_payload(F.col("text_value"), F.col("text_raw"), "text")
    return current.select("status_id", payload.alias("payload"))


def keyword_matches(current: DataFrame, keywords: list[str]) -> DataFrame:
    """Statuses whose string text holds any keyword as a whole word (all, for no keywords)."""
    if not T.usable_keywords(keywords):
        return current.select("status_id", "text")
    return current.filter(T.matches_keywords(F.col("text"), keywords)).select("status_id", "text")


def language_matches(current: DataFrame, languages: list[str]) -> DataFrame:
    """Statuses whose declared language is one of ``languages`` (exact, case-sensitive)."""
    return current.filter(F.col("lang").isin(list(languages))).select("status_id", "lang")


def active_rules(rules: DataFrame) -> DataFrame:
    """Active tracking rules with trimmed, non-empty keywords split into words, and their
    language lists lower-cased (NULL or empty meaning any language)."""
    keyword = F.trim(F.col("keyword"))
    langs = F.filter(F.transform("languages", lambda l: F.lower(l)), lambda l: l.isNotNull())
    return (
        rules.filter(F.col("active") == F.lit(True))
        .filter(F.length(F.regexp_replace(keyword, r"(?U)\s+", "")) > 0)
        .select(
            "rule_id",
            "keyword",
            F.filter(F.split(keyword, r"(?U)\s+"), lambda w: w != "").alias("words"),
            F.when(F.coalesce(F.size("languages"), F.lit(0)) > 0, langs).alias("langs"),
        )
    )


def rule_matches(
    current: DataFrame, rules: DataFrame, key: str = "status_id", keep: list[str] | None = None
) -> DataFrame:
    """Every pair of a row of ``current`` (named by ``key``) and an active rule where the rule's words all match the text as
    whole words and the language passes the rule's list.

    A whole-word match of a word needs each letter/digit run of the word (the first is used)
    to be one of the text's maximal letter/digit runs (case ignored). Statuses are exploded into their distinct
    lower-cased runs and equi-joined with the rules on that run, so only real candidates are
    formed; each candidate is then checked with the exact whole-word expressions. The rule
    table is normally a small configuration table and is broadcast after its row count is
    checked; beyond the bound it is joined by a shuffle of ids and anchor words, and only
    candidates fetch their text.
    """
    prepared = active_rules(rules).withColumn(
        "anchor", F.lower(F.regexp_extract(F.col("words")[0], rf"{T.WORD_CHAR}+", 0))
    )
    n_rules, n_signs = prepared.agg(F.count("*"), F.count_if(F.col("anchor") == "")).first()
    small = n_rules <= MAX_BROADCAST_RULES
    # Rules that begin with a sign or emoji have no such run; every text is held against them.
    runs = F.regexp_extract_all("text", F.lit(rf"{T.WORD_CHAR}+"), 0)
    runs = F.array_append(runs, F.lit("")) if n_signs else runs
    texts = current.filter(F.col("text").isNotNull()).select(key, "text", "lang")
    anchors = F.explode(F.array_distinct(F.transform(runs, F.lower))).alias("anchor")
    if small:
        candidates = texts.select("*", anchors).join(F.broadcast(prepared), "anchor")
    else:
        candidates = texts.select(key, anchors).join(prepared, "anchor").join(texts, key)
    all_words = F.forall(
        "words", lambda w: F.regexp_like(F.col("text"), T.whole_word_pattern_column(w))
    )
    lang_ok = F.col("langs").isNull() | F.coalesce(
        F.array_contains("langs", F.lower("lang")), F.lit(False)
    )
    return candidates.filter(lang_ok & all_words).select(key, "rule_id", "keyword", *(keep or []))


def rule_hit_rates(current: DataFrame, rules: DataFrame) -> DataFrame:
    """Per active rule: distinct matching statuses and their share of statuses with text."""
    total = current.filter(F.col("text").isNotNull()).count()
    matched = rule_matches(current, rules).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("matched")
    )
    every_rule = active_rules(rules).select("rule_id", "keyword")
    hits = F.coalesce("matched", F.lit(0)).cast("bigint")
    share = hits / F.lit(float(total)) if total else F.lit(None)
    return every_rule.join(matched, "rule_id", "left").select(
        "rule_id", "keyword", hits.alias("matched"), share.cast("double").alias("share")
    )


def symbols_stripped(current: DataFrame) -> DataFrame:
    """String texts beside the text with ``$``, ``#`` and ``,`` removed."""
    return current.filter(F.col("text").isNotNull()).select(
        "status_id", "text", strip_symbols(F.col("text")).alias("replaced")
    )


def cleaned(current: DataFrame) -> DataFrame:
    """``status_id`` and the cleaned text of every status with string text."""
    return current.filter(F.col("text").isNotNull()).select(
        "status_id", T.clean_text(F.col("text")).alias("clean")
    )


def retweet_counts(current: DataFrame) -> DataFrame:
    """Per retweeted id: distinct retweeting statuses and distinct retweeting accounts."""
    return (
        current.filter(F.col("retweet_of").isNotNull())
        .groupBy(F.col("retweet_of").alias("status_id"))
        .agg(
            F.count(F.lit(1)).alias("retweets"),
            F.countDistinct("user_id").alias("accounts"),
        )
    )


def mention_edges(current: DataFrame) -> DataFrame:
    """Per (author account, mentioned lower-cased name): distinct statuses with that mention."""
    mentioned = current.filter(F.col("text").isNotNull()).select(
        "status_id", "user_id", F.explode(F.array_distinct(T.mentions("text"))).alias("mentioned")
    )
    return mentioned.groupBy("user_id", "mentioned").agg(F.count(F.lit(1)).alias("statuses"))


def hashtag_pairs(current: DataFrame) -> DataFrame:
    """Per unordered pair of different lower-cased hashtags: statuses holding both.

    Pairs are formed within one status, whose hashtags are few; no pairs across statuses.
    """
    tags = current.select(
        "status_id", F.array_sort(F.array_distinct(F.transform("hashtags", F.lower))).alias("tags")
    ).filter(F.size("tags") >= 2)
    indexed = tags.select("status_id", "tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = indexed.select(
        "status_id",
        "tag_a",
        F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b"),
    )
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("statuses"))


def _uses(statuses: DataFrame, items: Column, name: str, *keep: str) -> DataFrame:
    """Each status's items: a row with ``uses`` 1 for every occurrence and one with
    ``statuses`` 1 for every different item.

    Distinct statuses are then a plain sum with partial aggregation, without a shuffle of every
    (item, status) pair."""

    def counted(values: Column, uses: int, in_status: int) -> Column:
        return F.transform(
            values,
            lambda v: F.struct(
                v.alias(name), F.lit(uses).alias("uses"), F.lit(in_status).alias("statuses")
            ),
        )

    # The outer explode keeps the items from being worked out twice.
    listed = statuses.select(*keep, F.explode(F.array(items)).alias("_items"))
    both = F.concat(counted(F.col("_items"), 1, 0), counted(F.array_distinct("_items"), 0, 1))
    return listed.select(*keep, F.inline(both))


def word_frequencies(current: DataFrame) -> DataFrame:
    """Per language and word of cleaned text: occurrences and distinct statuses."""
    texts = current.filter(F.col("text").isNotNull())
    words = _uses(texts, T.words(T.clean_text("text")), "word", "lang")
    return words.groupBy("lang", "word").agg(
        F.sum("uses").alias("occurrences"), F.sum("statuses").alias("statuses")
    )


def url_host_counts(current: DataFrame) -> DataFrame:
    """Per link host: link occurrences and distinct statuses linking to it."""
    hosts = _uses(current.filter(F.col("text").isNotNull()), T.link_hosts("text"), "host")
    return hosts.groupBy("host").agg(
        F.sum("uses").alias("links"), F.sum("statuses").alias("statuses")
    )


def exact_duplicate_texts(current: DataFrame) -> DataFrame:
    """Cleaned texts held by two or more statuses: counts, accounts and the smallest id."""
    clean = current.filter(F.col("text").isNotNull()).select(
        "status_id", "user_id", T.clean_text("text").alias("clean")
    ).filter(F.col("clean") != "")
    return (
        clean.groupBy("clean")
        .agg(
            F.count(F.lit(1)).alias("statuses"),
            F.countDistinct("user_id").alias("accounts"),
            F.min("status_id").alias("first_status_id"),
        )
        .filter(F.col("statuses") >= 2)
    )


def top_accounts(current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with most distinct statuses (ties by smaller user id), ranked."""
    counts = current.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("statuses")
    )
    top = counts.orderBy(F.col("statuses").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("statuses").desc(), F.col("user_id").asc())),
    )
    return ranked.select(F.col("rank").cast("int"), "user_id", "statuses")


def top_hashtags_daily(current: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day of creation, the ``k`` hashtags on most statuses (ties by hashtag)."""
    tagged = current.filter(F.col("created_at").isNotNull()).select(
        "status_id",
        utc_date(F.col("created_at")).alias("day"),
        F.explode(F.array_distinct(F.transform("hashtags", F.lower))).alias("hashtag"),
    )
    counts = tagged.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("statuses"))
    order = Window.partitionBy("day").orderBy(F.col("statuses").desc(), F.col("hashtag").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "hashtag", "statuses")
    )


def hourly_tracked_volume(current: DataFrame, keywords: list[str]) -> DataFrame:
    """Per UTC hour of creation and language: distinct statuses whose text matches."""
    matched = current.filter(
        F.col("text").isNotNull()
        & F.col("created_at").isNotNull()
        & T.matches_keywords(F.col("text"), keywords)
    )
    return matched.groupBy(utc_hour(F.col("created_at")).alias("hour"), "lang").agg(
        F.count(F.lit(1)).alias("statuses")
    )


def volume_spikes(
    current: DataFrame, keywords: list[str], languages: list[str], factor: float
) -> DataFrame:
    """Tracked statuses per UTC hour, empty hours included, against the mean of the 24 hours
    before (``baseline``, NULL for the first 24); ``spike`` where they exceed ``factor`` times it.

    After the count, the table has one row an hour, so one task can look back over all of it."""
    tracked = current.filter(F.col("lang").isin(list(languages)) & F.col("text").isNotNull())
    counts = hourly_tracked_volume(tracked, keywords).groupBy("hour").agg(
        F.sum("statuses").alias("statuses")
    )
    step = F.expr("INTERVAL 1 HOUR")
    hours = counts.agg(F.explode(F.sequence(F.min("hour"), F.max("hour"), step)).alias("hour"))
    day_before = Window.orderBy("hour").rowsBetween(-24, -1)
    mean = F.when(F.count("*").over(day_before) == 24, F.avg("statuses").over(day_before))
    return (
        hours.join(counts, "hour", "left")
        .fillna(0, ["statuses"])
        .withColumn("baseline", mean)
        .withColumn("spike", F.col("statuses") > F.col("baseline") * F.lit(float(factor)))
    )


def keyword_suggestions(current: DataFrame, keywords: list[str], languages: list[str]) -> DataFrame:
    """Words of tracked statuses with their ``lift``: how many times more often they occur in
    statuses with a keyword than in all statuses of these languages."""
    tracked_words = [k.lower() for k in T.usable_keywords(keywords)]
    text = F.regexp_replace("text", T.LINK, " ")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(rf"({T.WORD_CHAR}+)")), F.lower))
    statuses = current.filter(F.col("lang").isin(list(languages)) & F.col("text").isNotNull()).select(
        F.explode(F.array(words)).alias("words")
    )
    is_tracked = F.arrays_overlap("words", F.array(*map(F.lit, tracked_words)).cast("array<string>"))
    # The empty word stands for the whole status, so its counts are the totals.
    counts = checkpointed(
        statuses.select(
            is_tracked.cast("int").alias("tracked"),
            F.explode(F.array_append("words", F.lit(""))).alias("word"),
        ).groupBy("word").agg(F.sum("tracked").alias("tracked"), F.count("*").alias("statuses"))
    )
    totals = counts.filter(F.col("word") == "").first()
    if totals is None or not totals.tracked:
        return counts.limit(0).withColumn("lift", F.lit(0.0))
    share = F.col("tracked") / F.lit(float(totals.tracked))
    return counts.filter(
        (F.col("tracked") > 0) & ~F.col("word").isin("", *tracked_words)
    ).withColumn("lift", share / (F.col("statuses") / F.lit(float(totals.statuses))))


def reply_latency(current: DataFrame) -> DataFrame:
    """Replies whose parent is a status in the feed, with the creation-time difference."""
    replies = current.filter(F.col("reply_to").isNotNull()).select(
        F.col("status_id").alias("reply_id"),
        F.col("reply_to").alias("parent_id"),
        F.col("created_at").alias("reply_at"),
    )
    parents = current.select(
        F.col("status_id").alias("parent_id"), F.col("created_at").alias("parent_at")
    )
    return replies.join(parents, "parent_id").select(
        "reply_id",
        "parent_id",
        whole_seconds_between(F.col("reply_at"), F.col("parent_at")).alias("latency_seconds"),
    )


def hashtag_counts(current: DataFrame) -> DataFrame:
    """Lower-cased hashtag occurrences of current statuses: ``hashtag`` per occurrence."""
    return current.select(F.explode(F.transform("hashtags", F.lower)).alias("hashtag"))


def stratified_sample(current: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each status independently with probability ``fraction``, in every language.

    The draw is a hash of (seed, status id) mapped to [0, 1): the same seed and input keep
    the same rows whatever the partitioning, and every language group gets the same rate.
    """
    draw = F.xxhash64(F.lit(seed), F.col("status_id")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(
        float(1 << 53)
    )
    return current.filter(draw < F.lit(fraction)).select("status_id", "lang")


def payload_length_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per language: statuses with string text and approximate p50/p90/p99 payload length."""
    lengths = current.filter(F.col("text").isNotNull()).select(
        "lang", F.length(ascii_json_string(F.col("text"))).alias("length")
    )
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("lang").agg(F.count(F.lit(1)).alias("statuses"), q.alias("q")).select(
        "lang",
        "statuses",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
