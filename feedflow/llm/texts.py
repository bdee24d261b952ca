"""Shared ways to look at document texts inside Spark tasks.

Texts cross into Python as UTF-8 bytes, one Arrow batch at a time; all other columns stay in the
JVM. ``bytes.split()`` cuts at space and tab to carriage return, which is the word boundary that
the operators use throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper-case ASCII letters to lower case; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Texts that a column function holds at a time; Spark sends up to ten times as many.
TEXTS_AT_ONCE = 1000


def text_udf(function: Callable[[list[bytes]], dict], schema: str):
    """A column function: ``function`` gets some texts as bytes (null as empty) and returns one
    sequence per field of ``schema``, which comes back as a struct column."""

    @F.arrow_udf(schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in (b[i : i + TEXTS_AT_ONCE] for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            fields = function([t or b"" for t in part.to_pylist()])
            yield pa.StructArray.from_arrays(
                [v if isinstance(v, pa.Array) else pa.array(v) for v in fields.values()],
                names=list(fields),
            )

    return lambda column: apply(F.col(column).cast("binary"))


def with_text_columns(df: DataFrame, text: str, function, schema: str) -> DataFrame:
    """Add the fields that :func:`text_udf` returns, replacing columns of the same names."""
    taken = text_udf(function, schema)(text)
    held = df.withColumn("_of_text", taken)
    names = [part.split()[0] for part in schema.split(",")]
    return held.withColumns({n: F.col("_of_text")[n] for n in names}).drop("_of_text")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key, written as text, leaves ``fold``; false for a null key."""
    rest = F.crc32(F.col(key).cast("string").cast("binary")) % folds
    return F.coalesce(rest == fold, F.lit(False))


# ASCII letters to lower case, other ASCII characters to spaces; longer characters stay.
LETTERS = bytes(
    b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)

# ASCII letters in lower case, digits and longer characters stay; all else parts words.
PLAIN = bytes(LETTERS[b] if not 48 <= b <= 57 else b for b in range(256))


class _Numbering(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def numbered_words(split: Iterable[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of the split texts, the number of every word end to end, words per text.

    Given an iterator, it holds the words of one text at a time, besides the distinct ones."""
    rows = _Numbering()
    texts = [np.fromiter(map(rows.__getitem__, words), np.int32, len(words)) for words in split]
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    return list(rows), np.concatenate([np.zeros(0, np.int32), *texts]), counts


def slices_by_size(texts: list[bytes], most: int = 2_000_000) -> Iterator[slice]:
    """Consecutive slices of the batch that hold about ``most`` bytes, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
