"""The named text jobs: each reads the tables folder and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.context import checkpointed, table_path
from feedflow.llm import (
    decontaminate,
    host_trust,
    impact_search,
    infill,
    kd_shards,
    language_model,
    licences,
    line_quality,
    passage_quality,
    simhash,
    source_mix,
    toxicity,
    word_runs,
)
from feedflow.llm.texts import in_fold


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _learned_scores(spark: SparkSession, tables_dir: str, method, label: str) -> DataFrame:
    """Scores of a classifier that learns from the labelled rows outside the held-out fold."""
    documents = _table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    net = method.fit(documents, _table(spark, tables_dir, "labels").filter(~held_out), label)
    scored = method.score(documents.select("doc_id", "text"), net)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= method.DECISION).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from labels; a quarter of the labels is held out."""
    return _learned_scores(spark, tables_dir, toxicity, "toxic")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document is, learned from labels; a quarter of the labels is held out."""
    return _learned_scores(spark, tables_dir, passage_quality, "quality")


def line_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether it survives line-first cleaning."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_quality.judge(documents).drop("text")


def licence_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and identifier tags in every document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return licences.scan(documents).drop("text")


def source_mix_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 takes from every document."""
    documents = _table(spark, tables_dir, "documents")
    sized = source_mix.sized(documents).select("doc_id", "source", "size", "shuffle")
    return source_mix.mix(sized).select("doc_id", "size", "source_size", "target", "taken")


def byte_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard of every document, with nearly equal bytes in all shards and equal texts together."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = checkpointed(
        kd_shards.text_coordinates(documents)
        .withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
        .drop("text")
    )
    plan = kd_shards.plan_shards(rows, "_cells", "size", "_text_group", "doc_id", shards)
    placed = kd_shards.place(rows, plan, "_cells", "_text_group", "doc_id")
    return kd_shards.with_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    prints = simhash.with_fingerprints(documents).select("doc_id", "fingerprint")
    return simhash.near_duplicates(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under two models that leave a fifth of them out."""
    held_out = in_fold("doc_id", 5, 1)
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", (~held_out).alias("learn")
    )
    return language_model.score(documents, "learn").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score",
    )


URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, by the longest rule or else by its host's trust."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return host_trust.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where: one row for each document and item."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(documents, _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", F.inline(F.arrays_zip("leak_items", "leak_edits", "leak_words"))
    ).toDF("doc_id", "item_id", "edits", "first_word")


def word_run_summary(documents: DataFrame) -> DataFrame:
    """Number of repeating stretches in every document, the longest one, and digests of all of them
    and of the text without its repeats."""
    found = word_runs.with_runs(documents.select("doc_id", "text"))
    longest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter")
            ),
        )
    )
    line = lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period)
    lines = F.transform("runs", line)
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.shorter")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, over components in whole 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return impact_search.nearest(vectors, F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", F.col("found_id").alias("vec_id"), "score"
    )


def infill_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document's fill-in-the-middle example, with digests of the example
    and of the text rebuilt from it."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    examples = infill.rearrange(documents).withColumn("_digests", infill.digests())
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "_digests.output_sha256",
        "_digests.restored_sha256",
    )
