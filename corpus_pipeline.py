"""From raw documents to training shards: five stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.context import checkpointed, new_run_dir, table_path
from feedflow.llm import decontaminate, kd_shards, simhash, source_mix, toxicity

SHARDS = 16


def _set_aside(docs: DataFrame) -> DataFrame:
    """Number the columns that no stage reads, so that none clashes with what a stage adds."""
    used = ("doc_id", "text", "source")
    return docs.toDF(*[c if c in used else f"_column{k}" for k, c in enumerate(docs.columns)])


def _back(done: DataFrame, held: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return done.select(*held.columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier, learned from ``labels``, rejects."""
    held = _set_aside(docs)
    net = toxicity.fit(held, spark.read.parquet(table_path(sf_dir, "labels")), "toxic")
    clean = toxicity.score(held, net).filter(F.col("score") < toxicity.DECISION)
    return _back(clean, held, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: a row with the smallest id."""
    held = _set_aside(docs)
    return _back(simhash.one_of_each(held), held, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    held = _set_aside(docs)
    found = decontaminate.find_leaks(held, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _back(found.filter(F.size("leak_items") == 0), held, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources stand at their target weights."""
    held = _set_aside(docs)
    sized = source_mix.sized(held)
    mixed = source_mix.mix(sized.select("source", "size", "shuffle"))
    return _back(source_mix.repeat_documents(sized, mixed), held, docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` of every document; shards hold nearly equal bytes."""
    held = _set_aside(docs)
    placed = kd_shards.text_coordinates(held)
    rows = checkpointed(placed.select("doc_id", "size", "_text_group", "_cells"))
    plan = kd_shards.plan_shards(rows, "_cells", "size", "_text_group", "doc_id", SHARDS)
    sharded = kd_shards.place(placed, plan, "_cells", "_text_group", "doc_id")
    names = [c for c in docs.columns if c != "shard"]
    kept = [h for h, c in zip(held.columns, docs.columns, strict=True) if c != "shard"]
    return sharded.select(*kept, "shard").toDF(*names, "shard")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written once."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
