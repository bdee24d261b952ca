"""Graph walks over status links and mentions, as iterated DataFrame joins.

Each algorithm is a loop of joins and grouped aggregations whose number of rounds grows with
the logarithm of the path lengths (pointer jumping) or with the convergence of a fixed point
(PageRank). Every round's result is reliably checkpointed to the shared checkpoint folder, so
the lineage stays short and a lost executor recomputes at most one round. The only values that
reach the driver are one counter or one sum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.context import checkpointed


def _materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a round's result to the shared checkpoint folder."""
    return checkpointed(df)


def thread_roots(current: DataFrame) -> DataFrame:
    """Root and depth of every status's reply thread.

    ``current`` holds ``status_id`` and ``reply_to``. A link is followed while its target is a
    status in the feed. Pointer jumping: every status keeps a pointer to an ancestor and the
    number of links to it; each round replaces the pointer by the ancestor's pointer, so path
    lengths halve and ``log2(depth)`` rounds reach the roots. Links point to earlier statuses,
    so chains end.
    """
    statuses = current.select("status_id", "reply_to")
    ids = statuses.select(F.col("status_id").alias("target"))
    # Keep only links whose target is in the feed.
    links = statuses.join(ids, statuses.reply_to == ids.target, "left").select(
        "status_id", F.col("target").alias("ptr")
    )
    state = _materialise(
        links.select(
            "status_id", "ptr", F.when(F.col("ptr").isNotNull(), 1).otherwise(0).alias("dist")
        )
    )
    while True:
        ahead = state.select(
            F.col("status_id").alias("ptr"),
            F.col("ptr").alias("next_ptr"),
            F.col("dist").alias("next_dist"),
        )
        stepped = state.join(ahead, "ptr", "left")
        jump = F.col("next_ptr").isNotNull()
        new_state = _materialise(
            stepped.select(
                "status_id",
                F.when(jump, F.col("next_ptr")).otherwise(F.col("ptr")).alias("ptr"),
                F.when(jump, F.col("dist") + F.col("next_dist")).otherwise(F.col("dist")).alias(
                    "dist"
                ),
                jump.alias("moved"),
            )
        )
        moved = new_state.filter("moved").limit(1).count()
        state = new_state.drop("moved")
        if moved == 0:
            break
    return state.select(
        "status_id",
        F.coalesce("ptr", "status_id").alias("root_id"),
        F.col("dist").cast("int").alias("depth"),
    )


def thread_sizes(roots: DataFrame) -> DataFrame:
    """Per thread root: statuses in the thread and the greatest depth."""
    return roots.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("statuses"), F.max("depth").cast("int").alias("max_depth")
    )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node id of every node's connected component.

    ``edges`` has ``src`` and ``dst`` (undirected); ``nodes`` has ``node``. Min-label
    propagation with shortcutting: each round a node takes the smallest label among itself
    and its neighbours, then jumps to its label's label. Hot nodes with many edges are met
    only by grouped ``min`` aggregations with partial aggregation.
    """
    both = (
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    both = _materialise(both)
    labels = _materialise(nodes.select("node", F.col("node").alias("label")).distinct())
    while True:
        neighbour_min = (
            both.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("label").alias("nbr_label"))
        )
        proposed = labels.join(neighbour_min, "node", "left").select(
            "node", F.least("label", F.coalesce("nbr_label", "label")).alias("label")
        )
        # All members of a large component share a label, so each label is resolved once first.
        hop = (
            proposed.select("label").distinct()
            .join(proposed.select(F.col("node").alias("label"), F.col("label").alias("label_label")),
                  "label")
        )
        shortcut = proposed.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("label_label", "label")).alias("label")
        )
        previous = labels.withColumnRenamed("label", "old")
        new_labels = _materialise(shortcut)
        changed = (
            new_labels.join(previous, "node").filter(F.col("label") != F.col("old")).limit(1).count()
        )
        labels = new_labels
        if changed == 0:
            return labels


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Weighted PageRank to its fixed point: ``name`` and ``rank`` (ranks sum to 1).

    ``edges`` has ``src``, ``dst`` and ``weight``; ``nodes`` has ``name``. A node passes its
    rank along out-edges in proportion to weight; the rank of nodes without out-edges is
    spread evenly over all nodes. Rounds stop when the total absolute change falls below
    ``tolerance``.
    """
    # Each round reads the previous ranks twice, so rounds must be checkpointed: a cached
    # round would leave a plan tree that doubles with every round.
    spark = edges.sparkSession
    nodes = _materialise(nodes.select("name").distinct())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "name string, rank double")
    out_weight = edges.groupBy(F.col("src").alias("name")).agg(F.sum("weight").alias("out_w"))
    shares = _materialise(
        edges.join(out_weight.withColumnRenamed("name", "src"), "src").select(
            "src", "dst", (F.col("weight") / F.col("out_w")).alias("share")
        )
    )
    with_out = _materialise(
        nodes.join(out_weight, "name", "left").select(
            "name", F.col("out_w").isNotNull().alias("has_out")
        )
    )
    ranks = _materialise(with_out.select("name", "has_out", F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        incoming = (
            shares.join(ranks.select(F.col("name").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("name"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("incoming"))
        )
        updated = ranks.join(incoming, "name", "left").select(
            "name",
            "has_out",
            (
                F.lit(base)
                + F.lit(damping)
                * (F.coalesce("incoming", F.lit(0.0)) + F.lit(dangling / n))
            ).alias("rank"),
            F.col("rank").alias("previous"),
        )
        updated = _materialise(updated)
        # One pass gives this round's change and the next round's dangling mass.
        change, dangling = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("previous"))),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(F.lit(0.0))),
        ).first()
        ranks = updated.drop("previous")
        if change < tolerance:
            break
    return ranks.select("name", "rank")
