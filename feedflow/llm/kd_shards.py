"""Sharding by a k-d tree over document metadata.

The tree splits the documents at weighted medians, each time along the dimension in which a node
is widest, until every leaf holds its share of the bytes. Medians come from distributed
histograms: bytes per cell of the dimension, then per cell of the text hash inside the cell that
holds the median. Equal texts share all coordinates, so a cut never parts them.

A text with so many copies that it would tip a split is placed first, on the emptiest shard, and
the tree shares out the rest around it. Only a text whose copies outweigh a whole shard is split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.context import checkpointed
from feedflow.llm.positions import hash_segments, with_total_before

CELLS = 4096
HASH_CELLS = 1 << 16
# A text is placed by itself when its copies hold over this share of a shard.
HEAVY_SHARE = 0.01


@dataclass
class ShardPlan:
    """At most ``shards`` cuts and ``shards / HEAVY_SHARE`` placed texts, so both can be broadcast."""

    shards: int
    placed: DataFrame  # _group, _home: shard of a heavy text, null if its copies are split
    levels: list[DataFrame]  # per level: _node, _dimension, _cell, _hash_cell, _left, _right


def _coordinates(rows: DataFrame, plan_placed: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``_home`` and ``_tie``: the hash that orders rows of the same cell."""
    joined = rows.join(F.broadcast(plan_placed), rows[group] == plan_placed["_group"], "left")
    split = F.col("_group").isNotNull() & F.col("_home").isNull()
    tie = F.when(split, F.xxhash64(key)).otherwise(F.col(group))
    return joined.withColumn("_tie", F.pmod(tie, F.lit(HASH_CELLS))).drop("_group")


def _descend(rows: DataFrame, cells: str, levels: list[DataFrame]) -> DataFrame:
    """Follow the cuts from the root; ``_node`` is the first shard below the node reached."""
    out = rows.withColumn("_node", F.lit(0))
    for cuts in levels:
        out = out.join(F.broadcast(cuts), "_node", "left")
        cell = F.element_at(cells, F.col("_dimension") + 1)
        left = (cell < F.col("_cell")) | (
            (cell == F.col("_cell")) & (F.col("_tie") <= F.col("_hash_cell"))
        )
        node = F.when(left, F.col("_left")).otherwise(F.col("_right"))
        out = out.withColumn("_node", F.coalesce(node, "_node")).drop(*cuts.columns[1:])
    return out


def _crossing(weights: DataFrame, by: str, wanted: Column) -> DataFrame:
    """Per node, the cell in which the running weight comes nearest to ``wanted``, and the
    weight before it. ``weights`` has at most one row per node and cell."""
    run = Window.partitionBy("_node").orderBy(by)
    summed = weights.withColumn("_upto", F.sum("_w").over(run))
    reached = summed.filter(F.col("_upto") >= wanted)
    return reached.groupBy("_node").agg(
        F.min(by).alias(by), F.min_by(F.col("_upto") - F.col("_w"), by).alias("_before")
    )


def plan_shards(
    rows: DataFrame, cells: str, weight: str, group: str, key: str, shards: int
) -> ShardPlan:
    """Grow the tree.

    ``cells`` is an array of dimensions, each cut into cells 0 to ``CELLS - 1``; ``group`` is a
    hash of what must stay together; ``key`` tells rows of a split group apart. The rows are read
    several times, so they should be a checkpoint."""
    spark = rows.sparkSession
    total = rows.agg(F.sum(weight)).first()[0] or 0
    share = total / shards
    heavy = (
        rows.groupBy(group).agg(F.sum(weight).alias("_w")).filter(F.col("_w") > HEAVY_SHARE * share)
        .orderBy(F.desc("_w"), group).collect()
    )
    room = [float(share)] * shards
    placed = []
    for text, size in heavy:
        home = max(range(shards), key=room.__getitem__)
        fits = size <= room[home]
        placed.append((text, home if fits else None))
        room[home] -= size if fits else 0
    plan = ShardPlan(shards, spark.createDataFrame(placed, "_group long, _home int"), [])
    free = _coordinates(rows, plan.placed, group, key).filter("_home is null")
    n_dimensions = (free.select(F.size(cells)).first() or [1])[0]
    nodes = {0: shards}
    while any(n > 1 for n in nodes.values()):
        at = _descend(free, cells, plan.levels)
        spreads = [F.coalesce(F.stddev(F.element_at(cells, d + 1)), F.lit(0.0)) for d in
                   range(n_dimensions)]
        facts = at.groupBy("_node").agg(F.array(*spreads).alias("s"), F.sum(weight).alias("w"))
        cuts = []
        for node, spread, held in facts.collect():
            if (n := nodes[node]) > 1:
                room_left, room_all = sum(room[node : node + n // 2]), sum(room[node : node + n])
                part = room_left / room_all if room_all > 0 else 0.5
                cuts.append((node, spread.index(max(spread)), float(held * part)))
        chosen = F.broadcast(spark.createDataFrame(cuts, "_node int, _dimension int, _goal double"))
        inside = at.join(chosen, "_node").withColumn(
            "_cell", F.element_at(cells, F.col("_dimension") + 1)
        )
        by_cell = inside.groupBy("_node", "_goal", "_cell").agg(F.sum(weight).alias("_w"))
        coarse = F.broadcast(
            _crossing(by_cell, "_cell", F.col("_goal")).withColumnRenamed("_before", "_base")
        )
        by_hash = (
            inside.join(coarse, ["_node", "_cell"])
            .groupBy("_node", "_dimension", "_cell", (F.col("_goal") - F.col("_base")).alias("_rest"),
                     F.col("_tie").alias("_hash_cell"))
            .agg(F.sum(weight).alias("_w"))
        )
        run = Window.partitionBy("_node").orderBy("_hash_cell")
        # The border nearest to the goal: rows up to it go left.
        borders = by_hash.withColumn("_upto", F.sum("_w").over(run)).groupBy(
            "_node", "_dimension", "_cell"
        ).agg(F.min_by("_hash_cell", F.abs(F.col("_upto") - F.col("_rest"))).alias("_hash_cell"))
        level = [
            (r["_node"], r["_dimension"], r["_cell"], r["_hash_cell"], r["_node"],
             r["_node"] + nodes[r["_node"]] // 2)
            for r in borders.collect()
        ]
        plan.levels.append(spark.createDataFrame(
            level, "_node int, _dimension int, _cell int, _hash_cell long, _left int, _right int"
        ))
        nodes = {
            child: size
            for node, n in nodes.items()
            for child, size in ((node, n // 2), (node + n // 2, n - n // 2))
            if size and any(node == cut[0] for cut in level)
        }
    return plan


def place(rows: DataFrame, plan: ShardPlan, cells: str, group: str, key: str) -> DataFrame:
    """Add ``shard``. Needs the columns that :func:`plan_shards` had; texts are not shuffled."""
    found = _descend(_coordinates(rows, plan.placed, group, key), cells, plan.levels)
    return found.withColumn("shard", F.coalesce("_home", "_node")).drop("_home", "_tie", "_node")


def text_coordinates(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add what places a text: ``size`` (UTF-8 bytes and one), ``_group`` (hash of the text) and
    ``_cells``: its length on a logarithmic scale and its bytes per character. Null is empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    size = F.octet_length(content).cast("long") + 1
    length = F.least(F.lit(CELLS - 1), F.floor(F.log2(size) * 128))
    width = F.octet_length(content) / F.greatest(F.lit(1), F.char_length(content)) - 1
    script = F.least(F.lit(CELLS - 1), F.floor(width * CELLS / 3))
    return documents.withColumns({
        "size": size,
        "_text_group": F.xxhash64(content),
        "_cells": F.array(length.cast("int"), script.cast("int")),
    })


def with_slots(rows: DataFrame, key: str) -> DataFrame:
    """Number the rows of every ``shard`` from 0 without gaps, in the order of a hash of the key."""
    rows = checkpointed(rows.withColumn("_order", F.xxhash64(key, "_text_group")))
    segment = hash_segments("_order", rows.count())
    return with_total_before(
        rows, "shard", segment, ["_order", key], F.lit(1), "slot"
    ).drop("_order")
