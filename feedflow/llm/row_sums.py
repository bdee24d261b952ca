"""Sums, over all tasks, of whole numbers that belong to the rows of a long table.

Each task has numbers for many rows, and other tasks have numbers for the same ones. They travel as
one record for each stretch of the table, with small numbers in few bytes, which takes far less
room than a record for every row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Rows of the table in one stretch.
STRETCH = 1 << 12
PACKED = "stretch long, weight long, rows long, steps binary, numbers binary"
_FIELDS = pa.schema(
    [*((n, pa.int64()) for n in ("stretch", "weight", "rows")),
     *((n, pa.binary()) for n in ("steps", "numbers"))]
)


def _pack(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then the next ones, up to the last that is not zero. The sign is the lowest
    bit, so that negative numbers are short too."""
    signed = (numbers << 1) ^ (numbers >> 63)
    return signed.view(np.uint8).reshape(-1, 8).T.tobytes().rstrip(b"\0")


def _unpack(packed: bytes, size: int) -> np.ndarray:
    places = np.frombuffer(packed.ljust(8 * size, b"\0"), np.uint8).reshape(8, size)
    signed = np.ascontiguousarray(places.T).view(np.int64).ravel()
    return (signed >> 1) ^ -(signed & 1)


def pack_rows(rows: np.ndarray, numbers: np.ndarray, weight: int = 1) -> pa.RecordBatch:
    """Records of the schema ``PACKED`` for ascending ``rows``; ``numbers`` has a line for each."""
    stretches, starts = np.unique(rows // STRETCH, return_index=True)
    found = []
    for stretch, start, end in zip(stretches, starts, [*starts, len(rows)][1:], strict=True):
        own = rows[start:end] % STRETCH
        found.append({
            "stretch": int(stretch), "weight": weight, "rows": len(own),
            "steps": _pack(np.diff(own, prepend=0)), "numbers": _pack(numbers[start:end].T.ravel()),
        })
    return pa.RecordBatch.from_pylist(found, schema=_FIELDS)


def sum_rows(packed: DataFrame, names: list[str]) -> DataFrame:
    """``row``, the ``weight`` of all records that have it, and the weighted sum of each number."""
    columns = ["row", "weight", *names]

    def add(records: pa.Table) -> pa.Table:
        totals = np.zeros((len(names) + 1, STRETCH), np.int64)
        for r in records.to_pylist():
            at = np.cumsum(_unpack(r["steps"], r["rows"]))
            numbers = _unpack(r["numbers"], r["rows"] * len(names)).reshape(len(names), -1)
            totals[0, at] += r["weight"]
            totals[1:, at] += r["weight"] * numbers
        held = np.flatnonzero(totals[0])
        rows = records["stretch"][0].as_py() * STRETCH + held
        sums = [rows, *map(np.ascontiguousarray, totals[:, held])]
        return pa.table(dict(zip(columns, sums, strict=True)))

    return packed.groupBy("stretch").applyInArrow(add, ", ".join(f"{c} long" for c in columns))
