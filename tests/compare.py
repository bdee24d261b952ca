"""Order-insensitive comparison of Spark rows with plain Python tuples."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.astimezone()
        return value.astimezone(timezone.utc)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, bytearray):
        return bytes(value)
    if isinstance(value, date):
        return value
    return value


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same(spark_rows, expected_rows, digits: int = 9) -> None:
    got = normalise([tuple(r) for r in spark_rows], digits)
    want = normalise(expected_rows, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
