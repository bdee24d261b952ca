"""Stretches of text that repeat themselves: ``a b c a b c a b c``.

A run is a stretch of words with a smallest period, at least two periods long, that no neighbouring
word extends. Two places of a text that read the same for ``depth`` words, and differ in the word
before and the word after, are a maximal pair. Where their distance is at most ``depth``, the two
readings overlap or touch, and together they are a run whose period is the distance.

The maximal pairs come from the suffixes of the words in sorted order. Suffixes that share a
beginning form an interval of that order, and intervals nest as a tree, which is walked from the
longest beginnings up. Every interval keeps its places sorted, each with the word to its left as its
class. The smaller of two joined intervals is inserted into the larger. Only neighbouring places
can be one smallest period apart, so a text that is one long run costs no more than any other.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.texts import numbered_words, slices_by_size, text_udf

LEAST_WORDS = 12


def _group_starts(new: np.ndarray) -> np.ndarray:
    """For every entry, the index at which its group starts; ``new`` marks first entries."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _changes(*columns: np.ndarray) -> np.ndarray:
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    Every text must end in a word of its own."""
    places = np.argsort(words, kind="stable")
    new = _changes(words[places])
    rank = np.empty(len(words), np.int32)
    rank[places] = _group_starts(new)
    levels = [rank]
    step = 1
    while True:
        alone = new & np.append(new[1:], True)
        places = places[~alone]
        if not len(places):
            return levels
        group, then = rank[places], rank[places + step]
        order = np.argsort(group.astype(np.int64) * len(words) + then)
        places, group, then = places[order], group[order], then[order]
        new = _changes(group, then)
        rank = rank.copy()
        rank[places] = group + _group_starts(new) - _group_starts(_changes(group))
        levels.append(rank)
        step *= 2


def _shared_beginnings(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the suffixes in sorted order, and how many words each shares with the next one.

    Suffixes that share fewer than ``least`` words with both neighbours are left out; a 0 parts
    those that are not neighbours."""
    levels = _ranks(words)
    places = np.empty(len(words), np.int64)
    places[levels[-1]] = np.arange(len(words))
    near = np.flatnonzero(levels[0][places[1:]] == levels[0][places[:-1]])
    one, other = places[near], places[near + 1]
    depth = np.zeros(len(near), np.int64)
    for level in reversed(range(len(levels))):
        same = levels[level][one + depth] == levels[level][other + depth]
        depth += same.astype(np.int64) << level
    shared = np.zeros(len(words), np.int64)
    shared[near] = np.where(depth >= least, depth, 0)
    used = (shared > 0) | (np.append(0, shared[:-1]) > 0)
    return places[used], shared[used]


class _Runs(dict):
    """Runs as (start, end) to period, gathered while intervals are joined."""

    def __init__(self, words: list[int], least: int):
        super().__init__()
        self.words, self.least = words, least

    def _pair(self, first: int, second: int, depth: int) -> None:
        period, words = second - first, self.words
        if (
            period <= depth
            and period + depth >= self.least
            and words[first - 1] != words[second - 1]
            and words[first + depth] != words[second + depth]
        ):
            # A multiple of the smallest period gives the same stretch.
            stretch = (first, second + depth)
            self[stretch] = min(period, self.get(stretch, period))

    def join(self, one: list[int], other: list[int], depth: int) -> list[int]:
        """Unite the places of two intervals that share ``depth`` words."""
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for place in few:
            at = bisect_left(many, place)
            if at:
                self._pair(many[at - 1], place, depth)
            if at < len(many):
                self._pair(place, many[at], depth)
            many.insert(at, place)
        return many


def runs_of(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Runs of at least ``least`` words as rows of start, length and period, by start and period.

    ``words`` holds numbers; every text in it ends in a number that stands nowhere else."""
    if not len(words):
        return np.empty((0, 3), np.int64)
    places, shared = _shared_beginnings(words, max(1, -(-least // 2)))
    runs = _Runs(words.tolist() if len(places) else [], least)
    waiting: list[tuple[list[int], int]] = []
    for place, depth in zip(places.tolist(), shared.tolist(), strict=True):
        interval = [place]
        while waiting and waiting[-1][1] >= depth:
            before, common = waiting.pop()
            interval = runs.join(before, interval, common)
        if depth:
            waiting.append((interval, depth))
    rows = sorted((start, period, end - start) for (start, end), period in runs.items())
    return np.array(rows, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _search(texts: list[bytes], least: int) -> dict:
    found, ends, collapsed = [np.empty((0, 3), np.int64)], [0], []
    n_words: list[int] = []
    for part in slices_by_size(texts):
        split = [t.split() for t in texts[part]]
        distinct, flat, counts = numbered_words(split)
        n_words.extend(counts.tolist())
        # Words of different texts never match: each text has numbers of its own, and an end.
        stops = np.cumsum(counts + 1) - 1
        words = np.zeros(len(flat) + len(split), np.int64)
        inside = np.ones(len(words), bool)
        inside[stops] = False
        words[inside] = flat + 1
        words += np.repeat(np.arange(len(split)), counts + 1) * (len(distinct) + 1)
        runs = runs_of(words, least)
        text = np.searchsorted(stops, runs[:, 0])
        repeated = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
        keep = np.cumsum(repeated) == 0
        starts = stops - counts
        with_runs = set(text.tolist())
        for k, of_text in enumerate(split):
            if k in with_runs:
                kept = keep[starts[k] : stops[k]].tolist()
                of_text = [w for w, stays in zip(of_text, kept, strict=True) if stays]
            collapsed.append(b" ".join(of_text))
        runs[:, 0] -= starts[text]
        found.append(runs)
        ends.extend((ends[-1] + np.cumsum(np.bincount(text, minlength=len(split)))).tolist())
    fields = [pa.array(column) for column in np.concatenate(found).T.copy()]
    rows = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
    return {
        "n_words": pa.array(n_words, pa.int64()),
        "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows),
        "collapsed": pa.array(collapsed, pa.binary()),
    }


def with_runs(docs: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Add the runs of every text, and the text with each run cut to its first period.

    - ``n_words``: words, parted by white space;
    - ``runs``: array of start (word number from 0), length and period, by start, then period;
    - ``collapsed``: the words that no run repeats, joined by one space.

    A null text counts as empty and has no runs. Rows are handled one by one, so repeated rows and
    keys stay, and an empty table gives an empty one. Columns of the three names are replaced. A
    text is searched whole; memory grows with the longest one."""
    schema = (
        "n_words long, runs array<struct<start: long, length: long, period: long>>, "
        "collapsed binary"
    )
    found = docs.withColumn("_found", text_udf(lambda texts: _search(texts, least), schema)(text))
    return found.withColumns(
        {
            "n_words": F.col("_found.n_words"),
            "runs": F.col("_found.runs"),
            "collapsed": F.col("_found.collapsed").cast("string"),
        }
    ).drop("_found")
