"""Parse text as exactly one JSON document and read typed fields from it.

The rules are those of a permissive line-oriented JSON reader:

- white space (space, tab, line feed, carriage return) is allowed around the document;
- ``NaN``, ``Infinity`` and ``-Infinity`` are accepted as numbers;
- a repeated object key keeps its last value;
- anything after the document (``{"a": 1} x``), single quotes, cut-off text, empty or blank
  text and leading control characters make the text malformed.

Spark's own parser (``try_parse_json``) is strict about non-finite numbers and repeated keys
but stops reading after the first document, so trailing junk would pass. We therefore parse
``[text,0]``: it yields a two-element array ending in the sentinel ``0`` exactly when the
text is one complete document. A text that itself ends in ``,0]...`` could imitate the
sentinel; for texts holding a comma before a zero we also parse ``[text]``, which must then
hold one element. Both checks together admit nothing but white space after the document.

Texts the JVM parser rejects are handed, one Arrow batch at a time, to a small Python helper
that applies the permissive rules (non-finite numbers, repeated keys) and returns a strict
re-encoding, or NULL when the text is malformed. Every other row passes NULL to the helper, so
the Python side only ever works on the rare dirty lines. Non-finite numbers become JSON null
in the re-encoding, since no Spark column type downstream can carry them.

The parsed document is a ``VARIANT`` column; the accessors below read fields with JSON type
checks (an integer is a JSON number written without fraction or exponent).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _lenient_reencode_udf():
    """Build the Arrow UDF that re-encodes permissive JSON as strict JSON (NULL if malformed)."""

    @pandas_udf("string")
    def lenient_json(texts: pd.Series) -> pd.Series:
        import json
        import math

        def finite(value):
            if isinstance(value, float) and not math.isfinite(value):
                return None
            if isinstance(value, dict):
                return {k: finite(v) for k, v in value.items()}
            if isinstance(value, list):
                return [finite(v) for v in value]
            return value

        def one(text):
            if text is None:
                return None
            try:
                return json.dumps(finite(json.loads(text)))
            except (ValueError, RecursionError):
                return None

        out = pd.Series([None] * len(texts), index=texts.index, dtype=object)
        present = texts.notna()
        if present.any():
            out[present] = texts[present].map(one)
        return out

    return lenient_json


def _array_size(variant: Column) -> Column:
    return F.array_size(F.try_variant_get(variant, "$", "array<variant>"))


def _once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, computed exactly once per row.

    The value goes through a one-element ``explode``: a generator's output cannot be inlined
    into later filters and projections, so Catalyst cannot copy the expensive parse into every
    expression that reads it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_json_document(
    df: DataFrame, text: str, name: str = "doc", mark: str | None = None
) -> DataFrame:
    """Add ``name``: the VARIANT of column ``text`` parsed as exactly one JSON document, NULL
    when malformed. Each row's text is parsed once by the JVM (and, for the rare rows the JVM
    rejects, once more by the permissive helper). With ``mark``, also add a boolean column of
    that name, true for rows parsed by the permissive helper (their non-finite numbers read
    as null in the VARIANT)."""
    raw = F.col(text)
    staged = _once(df, F.try_parse_json(F.concat(F.lit("["), raw, F.lit(",0]"))), "_wrapped")
    wrapped = F.col("_wrapped")
    single = (
        (_array_size(wrapped) == 2)
        & (F.schema_of_variant(F.try_variant_get(wrapped, "$[1]", "variant")) == F.lit("BIGINT"))
        & (F.try_variant_get(wrapped, "$[1]", "bigint") == 0)
    )
    # Only texts with a comma before a zero could imitate the sentinel; check those again.
    plain_wrapped = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    exact = F.when(
        raw.rlike(r",\s*-?0"), F.coalesce(_array_size(plain_wrapped) == 1, F.lit(False))
    ).otherwise(F.lit(True))
    strict_doc = F.when(single & exact, F.try_variant_get(wrapped, "$[0]", "variant"))
    # Text Spark rejects outright may still be valid under the permissive rules.
    rejected = wrapped.isNull()
    lenient = _lenient_reencode_udf()(F.when(rejected, raw))
    doc = F.when(rejected, F.try_parse_json(lenient)).otherwise(strict_doc)
    parsed = _once(staged, doc, name)
    if mark:
        parsed = parsed.withColumn(mark, rejected & F.col(name).isNotNull())
    return parsed.drop("_wrapped")


def json_type(doc: Column, path: str) -> Column:
    """Spark's type name of the value at ``path`` (``BIGINT``, ``STRING``, ``VOID``, ...).

    NULL when the path is absent. Containers report ``OBJECT<...>`` / ``ARRAY<...>``.
    """
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def has_key(doc: Column, path: str) -> Column:
    """True when ``path`` exists in the document, also when its value is JSON null."""
    return F.try_variant_get(doc, path, "variant").isNotNull()


def json_int(doc: Column, path: str) -> Column:
    """BIGINT at ``path`` when it is a JSON integer that fits, else NULL."""
    return F.when(json_type(doc, path) == "BIGINT", F.try_variant_get(doc, path, "bigint"))


def json_string(doc: Column, path: str) -> Column:
    """STRING at ``path`` when it is a JSON string, else NULL."""
    return F.when(json_type(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def json_bool(doc: Column, path: str) -> Column:
    """BOOLEAN at ``path`` when it is a JSON boolean, else NULL."""
    return F.when(json_type(doc, path) == "BOOLEAN", F.try_variant_get(doc, path, "boolean"))


def json_number(doc: Column, path: str) -> Column:
    """DOUBLE at ``path`` when it is a JSON number (integer or not), else NULL."""
    kind = json_type(doc, path)
    numeric = (kind == "BIGINT") | (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(doc, path, "double"))


def is_object(doc: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object."""
    return F.coalesce(
        F.try_variant_get(doc, path, "map<string,variant>").isNotNull(), F.lit(False)
    )


def json_array(doc: Column, path: str) -> Column:
    """ARRAY<VARIANT> at ``path`` when it is a JSON array, else NULL."""
    return F.try_variant_get(doc, path, "array<variant>")
