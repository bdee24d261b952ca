"""Lift a caller's Python function to a column function.

Built-in column functions (:mod:`feedflow.functions.json_text`) are the fast path; these
wrappers keep the ability to plug in a caller's own ``str -> int`` or ``str -> str`` logic.
They run Arrow-batched (``useArrow=True``), so rows cross to Python in columnar batches
instead of one at a time. NULL input gives NULL output without calling the function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import functions as F


def _null_safe(fn: Callable):
    def call(value):
        return None if value is None else fn(value)

    return call


def scalar_int_udf(fn: Callable[[str], int]):
    """A column function applying ``fn`` to each non-NULL string, returning INT."""
    return F.udf(_null_safe(fn), "int", useArrow=True)


def scalar_string_udf(fn: Callable[[str], str]):
    """A column function applying ``fn`` to each non-NULL string, returning STRING."""
    return F.udf(_null_safe(fn), "string", useArrow=True)
