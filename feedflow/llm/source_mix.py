"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end; equal blocks of words are cut from
that line. Slot i of the mix draws the fractional part of i times the golden ratio and falls to
the source whose stretch of the cumulative weights holds it, so any run of slots is close to the
weights. The slots of a source, ranked, take its blocks in turn and begin again after the last,
up to ``MOST_PASSES`` times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.context import checkpointed
from feedflow.llm.positions import hash_segments, with_total_before
from feedflow.llm.texts import WORD_PATTERN

MOST_PASSES = 3
BLOCK_WORDS = 4096
LEAST_BLOCKS = 1024
# Golden ratio's fractional part as a fraction of 2**32.
GOLDEN = 2654435769


def source_plan(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Target words of every source.

    ``sizes`` has ``source`` and ``size``, one row per source. Sources in code-point order, null
    last, take the weights in turn and share the words of all sources. A target stops at
    ``MOST_PASSES`` times its source's size; the others share the excess by weight. Sorted by
    how soon they fill up, the sources before one are full, which gives the level of the rest in
    one pass. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    caps_before = F.coalesce(
        F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("size").over(everything) - caps_before) / weight_left
    full = F.col("cap") <= F.col("level") * F.col("weight")
    block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.expr(f"size div {LEAST_BLOCKS}")))
    return (
        sizes.withColumn("number", number.cast("long"))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("size") * MOST_PASSES)
        .withColumn("level", level)
        .withColumn("open_level", F.max(F.when(~full, F.col("level"))).over(everything))
        .withColumn(
            "target",
            F.when(full, F.col("cap")).otherwise(F.col("open_level") * F.col("weight")).cast("double"),
        )
        .withColumn("block_words", block.cast("long"))
        .withColumn("blocks", F.ceil(F.col("size") / F.col("block_words")))
        .select("number", "source", F.col("size").alias("source_size"), "target", "block_words",
                "blocks")
    )


def schedule(plan: DataFrame) -> DataFrame:
    """The mix: ``slot``, source ``number``, ``pass`` and ``block`` that the slot reads.

    One slot in 64 is planned on top of the targets, and a source takes none beyond its own, so
    the last slots go to sources that are still short."""
    spark = plan.sparkSession
    wanted = plan.filter("source_size > 0").withColumn("slots", F.col("target") / F.col("block_words"))
    total, sources = wanted.agg(F.sum("slots"), F.count("*")).first()
    n_slots = int((total or 0) * 65 / 64) + 2 * sources
    # Each source's stretch of [0, 1), entered in all cells of a grid that it touches, so that
    # slots meet it by an equality.
    grid = 4 * sources + 1
    upto = F.sum("slots").over(Window.orderBy("number")) / F.lit(total or 1.0)
    stretches = (
        wanted.withColumn("high", upto)
        .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
        .withColumn("cell", F.explode(F.sequence(
            F.floor(F.col("low") * grid), F.floor(F.col("high") * grid))))
    )
    # 31 bits of the slot times 32 bits of the ratio fit a long.
    point = ((F.col("slot") % (1 << 31)) * GOLDEN % (1 << 32)) / F.lit(float(1 << 32))
    slots = spark.range(n_slots).withColumnRenamed("id", "slot").withColumn("point", point)
    drawn = (
        slots.withColumn("cell", F.floor(F.col("point") * grid))
        .join(stretches, "cell")
        .filter((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("slot", "number", "slots", "blocks")
    )
    segment = F.expr("slot div 65536")
    ranked = with_total_before(drawn, "number", segment, ["slot"], F.lit(1), "rank")
    return ranked.filter(
        (F.col("rank") < F.ceil("slots")) & (F.col("rank") < MOST_PASSES * F.col("blocks"))
    ).select(
        "slot", "number", F.expr("rank div blocks").alias("pass"),
        (F.col("rank") % F.col("blocks")).alias("block"),
    )


def pieces(placed: DataFrame) -> DataFrame:
    """Cut documents at block borders: adds ``block`` and the ``words`` that lie in it.

    ``placed`` has a document's ``start`` on its source's line, its ``size`` and the source's
    ``block_words``; documents without words have no pieces."""
    last = F.expr("(start + size - 1) div block_words")
    cut = placed.filter("size > 0").withColumn(
        "block", F.explode(F.sequence(F.expr("start div block_words"), last))
    )
    ends = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("block_words"))
    starts = F.greatest("start", F.col("block") * F.col("block_words"))
    return cut.withColumn("words", ends - starts)


def mix(documents: DataFrame, order: str = "shuffle") -> DataFrame:
    """Words that the mix takes from every document, repeats counted.

    ``documents`` has ``source``, ``size`` (words, no nulls) and ``order``, a 64-bit hash that
    shuffles them; further columns stay. Adds ``source_size``, ``target`` (both of the source)
    and ``taken``. An empty table gives an empty result, an empty document takes nothing."""
    documents = checkpointed(documents)
    sizes = documents.groupBy("source").agg(F.sum("size").alias("size"))
    plan = checkpointed(source_plan(sizes))
    named = documents.withColumnRenamed("source", "_source")
    known = named.join(
        plan, F.col("_source").eqNullSafe(F.col("source")), "inner"
    ).drop("_source")
    segment = hash_segments(order, documents.count())
    ties = [order, *[c for c in documents.columns if c not in (order, "source")]]
    placed = with_total_before(known, "number", segment, ties, F.col("size"), "start")
    times = schedule(plan).groupBy("number", "block").agg(F.count("*").alias("times"))
    # Documents with words never share a start, so it names them within their source.
    kept = [*documents.columns, "source_size", "target", "number", "start"]
    taken = (
        pieces(placed)
        .join(times, ["number", "block"], "left")
        .groupBy(*kept)
        .agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).alias("taken"))
    )
    empty = placed.filter("size = 0").select(*kept, F.lit(0).cast("long").alias("taken"))
    return taken.unionByName(empty).drop("number", "start")


def repeat_documents(documents: DataFrame, mixed: DataFrame, order: str = "shuffle") -> DataFrame:
    """Whole documents, each as often as the mix takes it, rounded.

    ``documents`` has ``source`` and ``order`` as in :func:`mix`. The blocks of a source are
    taken from the start of its line, so its documents up to a cut come once more than those
    after it; only that cut is joined to the texts. Documents without words come once."""
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    cuts = (
        mixed.filter("size > 0").withColumn("_copies", copies)
        .groupBy(F.col("source").alias("_source"))
        .agg(F.min("_copies").alias("_least"), F.max("_copies").alias("_most"),
             F.max_by(order, F.struct("_copies", order)).alias("_cut"))
    )
    joined = documents.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
    times = F.when(F.col(order) <= F.col("_cut"), F.col("_most")).otherwise(F.col("_least"))
    times = F.when(F.col("size") > 0, times).otherwise(1)
    return joined.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), times))
    ).drop("_source", "_least", "_most", "_cut", "_copy")


def sized(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``size``, the words of the text (null: 0), and ``shuffle``, a hash of the document."""
    return documents.withColumns({
        "size": F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"), F.lit(0)),
        "shuffle": F.xxhash64(key, text),
    })
