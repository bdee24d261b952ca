"""Near duplicates by SimHash, with pivot distance tables.

Each text gets a 64-bit fingerprint of its word shingles. Two fingerprints within ``distance``
bits must agree on whole parts of their bits, so only fingerprints that share such parts meet. In
a meeting, every fingerprint's Hamming distances to reference fingerprints (pivots) are looked
up in a table: a pair whose distances to any pivot differ by more than ``distance`` cannot be
close and is discarded. The exact bit distance is taken of the survivors only.

A meeting hands on one link per fingerprint at most, never all its pairs. Equal fingerprints are
one from the start. Meetings with many fingerprints are cut into parts that meet pair by pair,
so no task ever holds a whole crowd.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.context import checkpointed
from feedflow.operators.graph import connected_components
from feedflow.llm.texts import LOWER, with_text_columns

HASH_SEED = 42
PIVOTS = np.random.default_rng(3).integers(0, 1 << 64, 12, np.uint64)
# Bits agree on PARTS - distance parts at least; fewer parts give fewer but larger meetings.
EXTRA_PARTS = 2
MEETING = 1024


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is set if it is in over half the hashes of the text's shingles, repeats included."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    last = max(1, len(words) - shingle + 1)
    ends = (starts[min(shingle, len(words)) :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:last].tolist(), ends, strict=True)),
        np.uint64, last,
    )
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, last // 50_000 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    set_bits = np.packbits(2 * ones > last, bitorder="little")
    return int(set_bits.view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """Add ``fingerprint`` as a long with the 64 bits; null and empty texts give zero."""

    def fingerprints(texts: list[bytes]) -> dict:
        found = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return {"fingerprint": found.view(np.int64)}

    return with_text_columns(documents, text, fingerprints, "fingerprint long")


def part_masks(distance: int) -> list[int]:
    """Masks over the 64 bits: fingerprints within ``distance`` agree under one of them."""
    parts = distance + EXTRA_PARTS
    borders = [64 * k // parts for k in range(parts + 1)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(borders, borders[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(ranges, EXTRA_PARTS)]


def close_pairs(prints: np.ndarray, counts: np.ndarray, distance: int):
    """Positions of all pairs within ``distance`` bits inside each meeting.

    ``prints`` holds the meetings end to end. Step by step, every fingerprint is held against
    the one ``gap`` places on."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(prints))
    here = np.arange(len(prints))
    for gap in range(1, int(counts.max(initial=0))):
        here = here[left[here] > gap]
        a = here
        for pivot in range(len(PIVOTS)):
            a = a[np.abs(table[a, pivot] - table[a + gap, pivot]) <= distance]
        yield (a := a[np.bitwise_count(prints[a] ^ prints[a + gap]) <= distance]), a + gap


def spanning_links(prints: np.ndarray, counts: np.ndarray, distance: int):
    """One link from each fingerprint to the first of its group within the meeting."""
    label = np.arange(len(prints))
    pairs = [p for p in close_pairs(prints, counts, distance) if len(p[0])]
    if not pairs:
        return prints[:0], prints[:0]
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return prints[moved], prints[label[moved]]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``src``, ``dst`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has distinct values of ``fingerprint`` and is read twice."""
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in part_masks(distance)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("_part", "_mask")).select(
        "fingerprint",
        F.xxhash64("_part", F.col("fingerprint").bitwiseAND(F.col("_mask"))).alias("_key"),
    )
    crowded = (
        keyed.groupBy("_key").count().filter(F.col("count") > MEETING)
        .select("_key", F.ceil(F.col("count") / MEETING).cast("int").alias("_parts"))
    )
    # A fingerprint of part p joins the meetings (p, q) for all parts q.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_parts")).cast("int")
    meetings = F.when(F.col("_parts").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.col("_parts") - 1),
            lambda q: F.least(own, q) * F.col("_parts") + F.greatest(own, q),
        )
    )
    met = (
        keyed.join(crowded, "_key", "left")
        .select("fingerprint", "_key", F.explode(meetings).alias("_meeting"))
        .groupBy("_key", "_meeting")
        .agg(F.collect_list("fingerprint").alias("prints"))
        .filter(F.size("prints") > 1)
        .select("prints")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few thousand fingerprints at a time bound the pairs in memory.
            lists = batch.column(0)
            sizes = np.diff(lists.offsets.to_numpy())
            turn = np.cumsum(sizes) // (4 * MEETING)
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(turn)) + 1):
                if len(rows):
                    part = lists.slice(rows[0], len(rows)).flatten().to_numpy().view(np.uint64)
                    src, dst = spanning_links(part, sizes[rows], distance)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"]
                    )

    return met.mapInArrow(link, "src long, dst long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", distance: int = 4) -> DataFrame:
    """Add ``component_id``: the smallest key reachable over links of close fingerprints.

    ``documents`` has ``fingerprint``. A null key never names a component; one of null keys
    only has a null name. Repeated rows stay and share their component."""
    documents = checkpointed(documents)
    prints = checkpointed(
        documents.groupBy("fingerprint").agg(F.min(key).alias("_smallest"))
    )
    links = checkpointed(fingerprint_links(prints.select("fingerprint"), distance).distinct())
    ends = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(links, ends)
    named = prints.join(groups, prints["fingerprint"] == groups["node"], "left").withColumn(
        "_label", F.coalesce("label", "fingerprint")
    )
    smallest = named.groupBy("_label").agg(F.min("_smallest").alias("component_id"))
    of_print = named.select("fingerprint", "_label").join(smallest, "_label").drop("_label")
    return documents.join(of_print, "fingerprint")


def one_of_each(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
    distance: int = 4,
) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest key, null last.

    Rows to keep are named by a hash of key and text. The texts meet these names in one join,
    after which rows of one name lie together, so that repeated rows are reduced to one."""
    name = F.xxhash64(key, text)
    ranked = with_fingerprints(documents, text, shingle).select(
        F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), name.alias("name"))
        .alias("_rank"),
        "fingerprint",
    )
    kept = near_duplicates(ranked, "_rank", distance).select(F.col("component_id.name").alias("_name"))
    return (
        documents.withColumn("_name", name)
        .join(kept.distinct(), "_name", "left_semi")
        .dropDuplicates(["_name"])
        .drop("_name")
    )
