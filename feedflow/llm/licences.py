"""Licence scan: notice phrases and identifier tags in texts, and what they permit together.

One Aho-Corasick automaton finds all phrases in a single pass over the words, another finds
identifier tags in the text as written. The longest expression that follows a tag (``MIT OR
Apache-2.0``) is put into postfix order by a shunting yard and evaluated against the licences that
permit reuse; what follows it, such as the end of a comment, does not matter.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame

from feedflow.llm.texts import PLAIN, with_text_columns

BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Further notices and the label that each stands for.
NOTICES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "all rights reserved": "reserved",
}
PERMISSIVE = {"mit", "apache", "bsd", "isc", "bsl", "cc-by", "cc0", "0bsd", "unlicense", "zlib"}
TAGS = ["spdx-license-identifier"]
COLON = re.compile(r"\s*:[ \t]*")
NEXT_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)")
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
FIELDS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string,"
    " labels string, score double, expression string, permitted boolean"
)


def family(identifier: str) -> str:
    """Label of a licence identifier: lower case without its version (``Apache-2.0``: apache)."""
    return re.sub(r"-v?\d[\d.]*(?:-(?:only|or-later|clause))?\+?$", "", identifier.lower())


def expression_end(text: str, start: int) -> int:
    """Where the longest well-formed expression that begins at ``start`` ends; ``start`` if none.

    Small ``or``, ``and`` and ``with`` may be prose, so no small word counts as a licence there. An
    expression that breaks off behind a capital operator is not well formed."""
    end, depth, operand_next, prose = start, 0, True, False
    at = start
    while found := NEXT_TOKEN.match(text, at):
        token = found[1]
        operator = token.lower() in PRECEDENCE
        if (operator or token == ")") == operand_next or (prose and token.islower()):
            break
        if token == ")" and not depth:
            break
        depth += (token == "(") - (token == ")")
        operand_next = operator or token == "("
        prose = operator and token.islower()
        at = found.end()
        if not operand_next and not depth:
            end = at
    return start if operand_next and not prose else end


def postfix(expression: str) -> list[str] | None:
    """Shunting yard: the expression's tokens in postfix order; None if it is malformed.

    ``with`` binds closest, then ``and``, then ``or``."""
    out: list[str] = []
    held: list[str] = []
    operand_next = True
    for token in TOKEN.findall(expression):
        word = token.lower()
        if (word in PRECEDENCE or token == ")") == operand_next:
            return None
        if word in PRECEDENCE:
            while held and held[-1] != "(" and PRECEDENCE[held[-1]] >= PRECEDENCE[word]:
                out.append(held.pop())
            held.append(word)
            operand_next = True
        elif token == "(":
            held.append(token)
        elif token == ")":
            while held and held[-1] != "(":
                out.append(held.pop())
            if not held:
                return None
            held.pop()
        else:
            out.append(token)
            operand_next = False
    if operand_next or "(" in held:
        return None
    return out + held[::-1]


def permits(tokens: list[str], permissive: set[str]) -> tuple[bool, set[str]]:
    """Whether a postfix expression allows reuse, and its licence labels. ``or`` needs one side,
    ``and`` both; an exception after ``with`` changes nothing about its licence."""
    stack: list[tuple[bool, set[str]]] = []
    for token in tokens:
        if token not in PRECEDENCE:
            label = family(token)
            stack.append((label in permissive, {label}))
            continue
        (right, right_labels), (left, left_labels) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, left_labels))
        else:
            allowed = left or right if token == "or" else left and right
            stack.append((allowed, left_labels | right_labels))
    return stack[0]


def tag_finder() -> ahocorasick.Automaton:
    """Finds identifier tags in lower-case text."""
    found = ahocorasick.Automaton()
    for tag in TAGS:
        found.add_word(tag, tag)
    found.make_automaton()
    return found


def tagged_expressions(text: bytes, tags: ahocorasick.Automaton) -> list[str]:
    """The licence expressions behind the text's identifier tags, in order."""
    written = text.decode("latin-1")
    expressions = []
    for end, _ in tags.iter(text.lower().decode("latin-1")):
        if colon := COLON.match(written, end + 1):
            expressions.append(written[colon.end() : expression_end(written, colon.end())].strip())
    return [e for e in expressions if e]


def automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    """Finds the phrases where their words stand consecutively in space-joined words."""
    found = ahocorasick.Automaton()
    for phrase, label in phrases.items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def word_numbers(joined: str, places: list[int]) -> list[int]:
    """How many words of the joined text begin before each place, in rising order."""
    numbers, number, before = [], 0, 0
    for place in sorted(places):
        number += joined.count(" ", before, place)
        before = place
        numbers.append(number)
    return numbers


def scan_text(text: bytes, finder: ahocorasick.Automaton, tags: ahocorasick.Automaton) -> tuple:
    """Values of :data:`FIELDS` for one text."""
    words = text.translate(PLAIN).split()
    joined = (b" " + b" ".join(words) + b" ").decode("latin-1")
    places, base_labels, labels = [], set(), set()
    for end, (length, label, base) in finder.iter(joined):
        labels.add(label)
        if base:
            base_labels.add(label)
            places.append(end - length)
    starts = word_numbers(joined, places)
    expressions = tagged_expressions(text, tags)
    verdicts = [label in PERMISSIVE for label in labels]
    certain = 0.0 if not labels else 0.8
    for expression in expressions:
        tokens = postfix(expression)
        if tokens:
            allowed, named = permits(tokens, PERMISSIVE)
            labels |= named
            verdicts.append(allowed)
            certain = 1.0
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base_labels)), ",".join(sorted(labels)), certain,
        "; ".join(expressions) or None, all(verdicts) if verdicts else None,
    )


def scan(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add what the scan finds to every document.

    ``n_base``, ``first_word`` and ``last_word`` place the base phrases; ``labels`` adds those of
    further notices and of tagged expressions. ``score``: 1 with a well-formed tag, 0.8 with
    notices alone, else 0. ``permitted``: whether all that was found allows reuse, null without
    a licence. Null texts count as empty."""

    def scanned(texts: list[bytes]) -> dict:
        finder, tags = automaton(BASE_PHRASES | NOTICES), tag_finder()
        names = [part.split()[0] for part in FIELDS.split(",")]
        columns = list(zip(*(scan_text(t, finder, tags) for t in texts), strict=True))
        return dict(zip(names, columns or [[] for _ in names], strict=True))

    return with_text_columns(documents, text, scanned, FIELDS)
