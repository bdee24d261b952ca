"""Column functions over status text: keyword matching, cleaning, mentions, links.

All are JVM regular expressions or built-in string functions, so they stay inside Spark's
generated code and run wherever the rows are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character for whole-word matching: a letter, a digit (any Unicode number) or '_'.
WORD_CHAR = r"[\p{L}\p{N}_]"

# White space for cleaning: Unicode white space plus the four ASCII separator controls,
# which a Unicode-aware ``str.isspace`` also treats as space.
WHITE_SPACE = r"[\s\x1c-\x1f]"

# A link ends at any white space, that outside ASCII included.
LINK = r"https?://[^\p{IsWhite_Space}\x1c-\x1f]*"
ZERO_WIDTH_SPACE = "\u200b"


def _as_col(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def usable_keywords(keywords: Iterable[str] | None) -> list[str]:
    """Keywords with empty entries dropped, in the given order."""
    return [k for k in (keywords or []) if k is not None and k != ""]


def keyword_pattern(keywords: Iterable[str]) -> str | None:
    """Java regex matching any keyword as a whole word, ignoring case; None if no keyword.

    A keyword matches where it occurs with no letter, digit or underscore directly before or
    after it: ``#IoT`` and ``IoT's`` match ``iot``; ``iot_hub``, ``patriot`` and ``éiot`` do not.
    """
    words = usable_keywords(keywords)
    if not words:
        return None
    alternatives = "|".join(re.escape(w) for w in words)
    return rf"(?iu)(?<!{WORD_CHAR})(?:{alternatives})(?!{WORD_CHAR})"


def matches_keywords(text: Column | str, keywords: Iterable[str]) -> Column:
    """True when the text holds any keyword as a whole word; always true for no keywords."""
    pattern = keyword_pattern(keywords)
    if pattern is None:
        return F.lit(True)
    return F.coalesce(_as_col(text).rlike(pattern), F.lit(False))


def whole_word_pattern_column(word: Column) -> Column:
    """Java regex (as a column) matching one keyword column as a whole word, ignoring case."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(word, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(
        F.lit(rf"(?iu)(?<!{WORD_CHAR})"), quoted, F.lit(rf"(?!{WORD_CHAR})")
    )


def clean_text(text: Column | str) -> Column:
    """Comparable text: links dropped, zero-width spaces removed, white space squeezed to one
    space, trimmed and lower-cased by Unicode rules. Mentions, hashtags and emoji stay."""
    text = _as_col(text)
    no_links = F.regexp_replace(text, LINK, "")
    no_zw = F.replace(no_links, F.lit(ZERO_WIDTH_SPACE), F.lit(""))
    squeezed = F.regexp_replace(no_zw, rf"(?U){WHITE_SPACE}+", " ")
    return F.lower(F.trim(squeezed))


def words(clean: Column | str) -> Column:
    """Words of a cleaned text: split on spaces, empty pieces dropped."""
    return F.filter(F.split(_as_col(clean), " "), lambda w: w != "")


def mentions(text: Column | str) -> Column:
    """Lower-cased names mentioned as ``@name`` (ASCII letters, digits, underscore), with no
    letter, digit or underscore right before the ``@``; in order, repeats kept."""
    found = F.regexp_extract_all(
        _as_col(text), F.lit(r"(?<![\p{L}\p{N}_])@([A-Za-z0-9_]+)"), 1
    )
    return F.transform(found, lambda m: F.lower(m))


def link_hosts(text: Column | str) -> Column:
    """Hosts of the http(s) links in a text: after ``://`` up to ``/``, ``?``, ``#`` or the end,
    lower-cased, port dropped; one entry per link occurrence."""
    links = F.regexp_extract_all(_as_col(text), F.lit(LINK), 0)
    return F.transform(
        links,
        lambda link: F.lower(
            F.regexp_extract(link, r"^https?://([^/?#:]*)", 1)
        ),
    )
