"""Exact nearest rows by inner product, from an index ordered by impact.

A component's impact is its magnitude. An index block splits the components of its vectors into
segments of equal binary magnitude, and a search adds up the segments from the largest impact down,
for many queries at once. What the segments still to come can add to a score is at most the length
of the query times the length of the vector's remaining components. Once this bound leaves few
vectors that may belong to the best, the rest of the index is skipped and these few are scored
exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.context import checkpointed

BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 256
# Share of the vectors that may still belong to the best when exact scoring takes over.
FEW = 0.02


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


class ImpactIndex:
    """Vectors of one block, split into segments of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        _, magnitude = np.frexp(np.abs(self.vectors))
        magnitude[self.vectors == 0] = np.iinfo(magnitude.dtype).min
        self.segments = []
        rest = self.vectors.copy()
        for impact in np.unique(magnitude[self.vectors != 0])[::-1]:
            segment = np.where(magnitude == impact, self.vectors, 0.0)
            rest -= segment
            self.segments.append((segment, np.linalg.norm(rest, axis=1)))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Query number, row number and score of the ``k`` best rows of every query."""
        scores = np.zeros((len(queries), len(self.ids)))
        # No query finds its own row.
        own = np.searchsorted(self.ids, ids)
        here = np.flatnonzero(self.ids[np.minimum(own, len(self.ids) - 1)] == ids)
        scores[here, own[here]] = -np.inf
        lengths = np.linalg.norm(queries, axis=1)
        possible = np.isfinite(scores)
        kth = len(self.ids) - k
        for segment, rest in self.segments:
            scores += queries @ segment.T
            if kth <= 0:
                break
            # A little slack covers the rounding of the lengths.
            slack = np.outer(lengths, rest) * (1 + 1e-9) + 1e-6
            sure = np.partition(scores - slack, kth, axis=1)[:, kth]
            possible = scores + slack >= sure[:, None]
            if possible.mean() <= FEW:
                break
        query, row = np.nonzero(possible & np.isfinite(scores))
        exact = np.empty(len(query))
        for start in range(0, len(query), 1 << 16):
            part = slice(start, start + (1 << 16))
            exact[part] = np.einsum("ij,ij->i", queries[query[part]], self.vectors[row[part]])
        order = np.lexsort((row, -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        first = np.searchsorted(query, query)
        best = np.arange(len(query)) - first < k
        return query[best], row[best], exact[best]


def _search_block(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] * 3]
        if len(queries) and len(rows):
            asked, held = (t["_vector"].combine_chunks() for t in (queries, rows))
            width = max(int(np.diff(v.offsets.to_numpy()).max()) for v in (asked, held))
            index = ImpactIndex(rows["_id"].to_numpy(), _matrix(held, width))
            ids, vectors = queries["_id"].to_numpy(), _matrix(asked, width)
            for start in range(0, len(ids), QUERIES_AT_ONCE):
                part = slice(start, start + QUERIES_AT_ONCE)
                query, row, score = index.search(ids[part], vectors[part], k)
                found.append([ids[part][query], index.ids[row], score.astype(np.int64)])
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.table(columns, names=["query_id", "found_id", "score"])

    return search


def nearest(
    rows: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """The ``k`` rows of highest inner product for every row that ``is_query`` selects.

    ``vector`` holds whole numbers; scores are exact while they stay below 2^53. Returns
    ``query_id``, ``rank`` (from 1), ``found_id`` and ``score``; equal scores rank by smaller id,
    and a query never finds itself. Queries with fewer than ``k`` other rows get them all.

    Rows without an id take no part, nor do vectors that are null or hold a null, an infinity or
    NaN. Shorter vectors count as filled up with zeros. Of rows that share an id the largest vector
    counts. An empty table gives an empty result; other columns are ignored.

    Queries meet rows block by block: every block of rows is sent the queries, every block of
    queries the rows, and a task holds one block of each."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    values = F.col(vector).cast("array<double>")
    usable = checkpointed(
        rows.withColumn("_asks", is_query)
        .filter(F.col(key).isNotNull() & sound)
        .groupBy(F.col(key).cast("long").alias("_id"))
        .agg(F.max(F.struct(values.alias("_vector"), "_asks")).alias("_row"))
        .select("_id", "_row._vector", "_row._asks")
    )
    asking = usable.filter("_asks")
    row_blocks = 1 + usable.count() // BLOCK_ROWS
    query_blocks = 1 + asking.count() // BLOCK_ROWS

    def block(of: int):
        return F.pmod(F.xxhash64("_id"), F.lit(of)).cast("int")

    def every(of: int):
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    queries = asking.select("_id", "_vector", block(query_blocks).alias("_queries"),
                            every(row_blocks).alias("_rows"))
    held = usable.select("_id", "_vector", every(query_blocks).alias("_queries"),
                         block(row_blocks).alias("_rows"))
    found = (
        queries.groupBy("_queries", "_rows")
        .cogroup(held.groupBy("_queries", "_rows"))
        .applyInArrow(_search_block(k), "query_id long, found_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "found_id", "score")
    )
