"""Column functions for message payloads: ASCII JSON encoding, UTF-8, length, cleaning.

A published payload is the JSON encoding of a status text in pure ASCII, as a default
``json.dumps`` produces it: non-ASCII characters become lower-case ``\\uXXXX`` escapes (a
surrogate pair above U+FFFF), ``"`` and ``\\`` are escaped, control characters become ``\\n``,
``\\r``, ``\\t``, ``\\b``, ``\\f`` or ``\\u00xx`` and DEL becomes ``\\u007f``. So ``café``
encodes to ``"caf\\u00e9"``, eleven characters.

Everything for string texts runs in the JVM: Spark's ``to_json`` produces a correct JSON string
literal (but leaves non-ASCII alone and writes upper-case hex), and a token rewrite fixes both.
Texts made only of printable ASCII without quote or backslash take a fast path.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Printable ASCII other than '"' and '\': such a text encodes as itself between quotes.
_PLAIN_ASCII = r"^[ !#-\[\]-~]*\z"

# Tokens of a JSON string body as Spark renders it: an escape with hex digits, any other
# two-character escape, a run of printable ASCII, or one other character.
_TOKENS = r"\\u[0-9A-F]{4}|\\.|[ -\[\]-~]+|[^ -~]"


def ascii_json_string(text: Column | str) -> Column:
    """The quoted ASCII JSON literal of a string column; NULL stays NULL."""
    text = F.col(text) if isinstance(text, str) else text
    spark_literal = F.to_json(F.array(text))
    body = F.substring(spark_literal, 3, F.length(spark_literal) - 4)
    rewritten = F.array_join(
        F.transform(F.regexp_extract_all(body, F.lit(_TOKENS), 0), _rewrite), ""
    )
    slow = F.concat(F.lit('"'), rewritten, F.lit('"'))
    fast = F.concat(F.lit('"'), text, F.lit('"'))
    return F.when(text.isNull(), F.lit(None).cast("string")).when(
        text.rlike(_PLAIN_ASCII), fast
    ).otherwise(slow)


def _rewrite(token: Column) -> Column:
    """Rewrite one token of a Spark JSON string body into its ASCII JSON form."""
    utf16_hex = F.lower(F.hex(F.encode(token, "UTF-16BE")))
    return (
        F.when(token.startswith("\\u"), F.lower(token))
        .when(F.ascii(token) < 127, token)
        .otherwise(F.regexp_replace(utf16_hex, "(.{4})", r"\\u$1"))
    )


def _field_dumps_udf(field: str):
    @pandas_udf("string")
    def field_json_dumps(lines: pd.Series) -> pd.Series:
        import json

        def one(line):
            if line is None:
                return None
            try:
                return json.dumps(json.loads(line)[field])
            except (ValueError, KeyError, TypeError, RecursionError):
                return None

        out = pd.Series([None] * len(lines), index=lines.index, dtype=object)
        present = lines.notna()
        if present.any():
            out[present] = lines[present].map(one)
        return out

    return field_json_dumps


def field_payload(value: Column, raw: Column, field: str) -> Column:
    """ASCII JSON text of a top-level ``field`` of a parsed line, with ``json.dumps``'s form.

    Strings, JSON null and integers are rendered in the JVM from the parsed VARIANT
    ``value``. Where ``raw`` is given (the caller passes it only for rare rows: arrays,
    objects, booleans, fractions, lines with non-finite numbers) the value is re-encoded from
    the raw line by a small Python helper, so that ``1.0`` stays ``1.0`` and ``NaN`` stays
    ``NaN``; all other rows pass NULL to it.
    """
    kind = F.schema_of_variant(value)
    return (
        F.when(raw.isNotNull(), _field_dumps_udf(field)(raw))
        .when(kind == "STRING", ascii_json_string(F.try_variant_get(value, "$", "string")))
        .when(kind == "VOID", F.lit("null"))
        .when(kind == "BIGINT", F.try_variant_get(value, "$", "string"))
    )


def utf8_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a string column."""
    text = F.col(text) if isinstance(text, str) else text
    return F.encode(text, "UTF-8")


def utf8_text(value: Column | str) -> Column:
    """Decode bytes as UTF-8, each invalid byte sequence becoming U+FFFD; NULL stays NULL."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def char_length(text: Column | str) -> Column:
    """Number of characters (code points) as INT."""
    text = F.col(text) if isinstance(text, str) else text
    return F.length(text).cast("int")


def strip_quotes(text: Column | str) -> Column:
    """Remove every double quote and nothing else."""
    text = F.col(text) if isinstance(text, str) else text
    return F.replace(text, F.lit('"'), F.lit(""))


def strip_symbols(text: Column | str) -> Column:
    """Remove every ``$``, ``#`` and ``,`` and nothing else (quotes kept)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, r"[$#,]", "")


def enrich_payload(payload: Column | str) -> dict[str, Column]:
    """The two archive columns of a payload: its length and its quote-stripped text."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return {"word_length": char_length(payload), "replaced": strip_quotes(payload)}


def row_to_json(*columns: str) -> Column:
    """Pack columns into a struct and render it as JSON text; NULL fields are left out."""
    return F.to_json(F.struct(*columns))
