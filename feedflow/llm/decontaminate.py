"""Benchmark leaks in documents, found despite edits.

Texts are compared word by word. A random walk embeds a run of words so that few edits change few
of the embedded symbols: each step writes the current word, then moves on or stays, as a random
bit drawn for that step and word says. A hash is a random sample of the written symbols. Runs
start at every word of a document and at every word of a benchmark item; where the samples agree,
the item-sized window around the run is checked by exact edit distance.

Sampled symbols are compared as the walk writes them, so most runs end after a word or two. The
sampling is repeated with new random bits until items edited at random, as heavily as allowed,
are found at the target recall.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.texts import PLAIN, slices_by_size, with_text_columns

STEPS = 9
SAMPLED = 5
MOST_REPEATS = 12
RECALL = 0.98
ITEMS_AT_ONCE = 20_000
HASH_BITS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def edit_distance(item: list, window: list) -> tuple[int, int]:
    """Fewest word edits that turn the item into some part of the window, and that part's end."""
    places = np.arange(len(window) + 1)
    numbers = {w: k for k, w in enumerate(dict.fromkeys(item))}
    found = np.array([numbers.get(w, -1) for w in window])
    row = np.zeros(len(window) + 1, np.int64)
    for k, word in enumerate(item, 1):
        changed = row[:-1] + (found != numbers[word])
        row = np.concatenate([[k], np.minimum(row[1:] + 1, changed)])
        row = np.minimum.accumulate(row - places) + places
    return int(row.min()), int(row.argmin())


class LeakIndex:
    """Sampled hashes of all runs of the items' words, for every repetition."""

    def __init__(self, items: list[tuple[object, bytes]], similarity: float):
        split = [(name, (text or b"").translate(PLAIN).split()) for name, text in items]
        self.items = [(name, words) for name, words in split if words]
        self.distinct = [set(words) for _, words in self.items]
        self.counted = [Counter(words) for _, words in self.items]
        self.allowed = [int((1 - similarity) * len(words) + 1e-9) for _, words in self.items]
        self.symbols = {w: 0 for _, words in self.items for w in words}
        for number, word in enumerate(self.symbols, 1):
            self.symbols[word] = number
        self.repeats: list[tuple] = []
        rng = np.random.default_rng(5)
        trial = [self._edited(k, rng) for k in range(len(self.items))]
        missing = set(range(len(self.items)))
        while len(missing) > (1 - RECALL) * len(self.items) and len(self.repeats) < MOST_REPEATS:
            self._repeat(rng)
            found = self.candidates([trial[k] for k in sorted(missing)], self.repeats[-1:])
            missing -= {k for t, k, _ in found if sorted(missing)[t] == k}

    def _edited(self, item: int, rng) -> list[bytes]:
        """The item's words with as many random edits as are allowed."""
        words = list(self.items[item][1])
        for kind in rng.integers(0, 3, self.allowed[item]):
            at = int(rng.integers(0, len(words)))
            words[at : at + int(kind != 0)] = [b"?"] * int(kind != 1)
        return words

    def _laid_out(self, split: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts, each followed by blanks that end every run; texts' starts."""
        counts = np.fromiter(map(len, split), np.int64, len(split))
        starts = np.cumsum(counts + STEPS) - counts - STEPS
        found = map(self.symbols.get, chain.from_iterable(split), repeat(0))
        laid = np.zeros(int((counts + STEPS).sum()), np.int32)
        laid[np.arange(counts.sum()) + np.repeat(np.arange(len(split)) * STEPS, counts)] = (
            np.fromiter(found, np.int32, int(counts.sum()))
        )
        return laid, starts

    def _repeat(self, rng) -> None:
        """Draw bits and sampled steps, and hash all runs of the items."""
        bits = rng.integers(0, 2, (STEPS, len(self.symbols) + 1)).astype(np.int8)
        sampled = np.zeros(STEPS, bool)
        sampled[0] = True
        sampled[1 + rng.permutation(STEPS - 1)[: SAMPLED - 1]] = True
        laid, starts = self._laid_out([words for _, words in self.items])
        sizes = np.array([len(words) for _, words in self.items])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
        at = starts[owner] + place
        ends = (starts + sizes)[owner]
        key = np.zeros(len(at), np.uint64)
        going, complete = [], []
        for step in range(STEPS):
            if sampled[step]:
                # A run that has left its item is complete with the symbols so far. Only whole
                # items shorter than a run are kept in that way.
                over = at >= ends
                short = over & (place == 0)
                complete.append((key[short], owner[short], place[short]))
                key, owner, place, at, ends = (x[~over] for x in (key, owner, place, at, ends))
                key = (key + laid[at].astype(np.uint64)) * MIX
                key ^= key >> np.uint64(31)
                seen = np.zeros(1 << HASH_BITS, bool)
                seen[key >> np.uint64(64 - HASH_BITS)] = True
                going.append(seen)
            at = at + bits[step, laid[at]] if len(at) else at
        complete.append((key, owner, place))
        self.repeats.append((bits, sampled, going, [self._sorted(*c) for c in complete]))

    @staticmethod
    def _sorted(key, owner, place):
        order = np.argsort(key, kind="stable")
        return key[order], owner[order], place[order]

    def candidates(self, split: list[list[bytes]], repeats=None) -> set[tuple[int, int, int]]:
        """``(text, item, place)``: the item may begin near that word of the text."""
        laid, starts = self._laid_out(split)
        out: set[tuple[int, int, int]] = set()

        def report(keys, at, complete):
            known, owner, place = complete
            low, high = (np.searchsorted(known, keys, side) for side in ("left", "right"))
            which = np.repeat(np.arange(len(keys)), high - low)
            entry = np.arange(len(which)) + np.repeat(low - np.cumsum(high - low) + (high - low),
                                                      high - low)
            text = np.searchsorted(starts, at[which], "right") - 1
            begins = at[which] - starts[text] - place[entry]
            out.update(zip(text.tolist(), owner[entry].tolist(), begins.tolist(), strict=True))

        everywhere = np.flatnonzero(laid)
        for bits, sampled, going, complete in self.repeats if repeats is None else repeats:
            first = at = everywhere
            key = np.zeros(len(at), np.uint64)
            level = 0
            for step in range(STEPS):
                if sampled[step]:
                    if len(complete[level][0]):
                        report(key, first, complete[level])
                    key = (key + laid[at].astype(np.uint64)) * MIX
                    key ^= key >> np.uint64(31)
                    # Blanks and words of no item end a run; most others end by the hash table.
                    kept = going[level][key >> np.uint64(64 - HASH_BITS)] & (laid[at] > 0)
                    key, first, at = key[kept], first[kept], at[kept]
                    level += 1
                at = at + bits[step, laid[at]]
            report(key, first, complete[-1])
        return out

    def leaks(self, split: list[list[bytes]]) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, edits, first word)`` of the closest place of every leaked item."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        checked: set[tuple[int, int, int]] = set()
        for text, item, begins in sorted(self.candidates(split)):
            words, allowed = self.items[item][1], self.allowed[item]
            if (text, item, begins // (allowed + 1)) in checked:
                continue
            checked.add((text, item, begins // (allowed + 1)))
            # Wide enough for all begins that share this check.
            start = max(0, begins // (allowed + 1) * (allowed + 1) - allowed)
            window = split[text][start : start + len(words) + 4 * allowed + 1]
            # Every word that the window lacks takes an edit; so does every missing repeat.
            if len(self.distinct[item].difference(window)) > allowed:
                continue
            shared = self.counted[item] & Counter(window)
            if shared.total() < len(words) - allowed:
                continue
            edits, end = edit_distance(words, window)
            if edits <= allowed:
                found = edits, max(start, start + end - len(words))
                best[text, item] = min(best.get((text, item), found), found)
        for (text, item), (edits, first) in best.items():
            yield text, item, edits, first


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text",
    similarity: float = 0.8,
) -> DataFrame:
    """Add ``leak_items``, ``leak_edits`` and ``leak_words``: three arrays with an entry for each
    item that the document holds with at most ``1 - similarity`` of its words edited.

    Signs and case do not count. Null and empty items match nothing, null texts hold nothing. A
    large benchmark is searched in blocks of about ``ITEMS_AT_ONCE`` items, each against all
    documents."""
    kind = benchmark.schema[item].dataType.simpleString()
    names = ["leak_items", "leak_edits", "leak_words"]
    schema = f"leak_items array<{kind}>, leak_edits array<int>, leak_words array<long>"
    blocks = -(-benchmark.count() // ITEMS_AT_ONCE)
    out = documents.withColumns(
        {n: F.array().cast(part.split(None, 1)[1]) for n, part in zip(names, schema.split(", "),
                                                                    strict=True)}
    )
    for block in range(blocks):
        rows = (
            benchmark.select(item, F.col(text).cast("binary"))
            .filter(F.pmod(F.xxhash64(item, text), F.lit(blocks)) == block)
            .collect()
        )
        index = LeakIndex([(r[0], bytes(r[1] or b"")) for r in sorted(rows, key=repr)], similarity)

        def search(texts: list[bytes], index: LeakIndex = index) -> dict:
            found: list[tuple[list, list, list]] = [([], [], []) for _ in texts]
            for part in slices_by_size(texts):
                split = [t.translate(PLAIN).split() for t in texts[part]]
                for number, leaked, edits, first in sorted(index.leaks(split)):
                    own = found[part.start + number]
                    own[0].append(index.items[leaked][0])
                    own[1].append(edits)
                    own[2].append(first)
            kinds = (pa.list_(pa.from_numpy_dtype(t)) for t in (np.int64, np.int32, np.int64))
            columns = zip(*found, strict=True) if found else ([], [], [])
            return {
                n: pa.array(list(c), k if n != "leak_items" or kind == "bigint" else None)
                for n, c, k in zip(names, columns, kinds, strict=True)
            }

        before = {f"_{n}": F.col(n) for n in names}
        out = with_text_columns(out.withColumns(before), text, search, schema)
        out = out.withColumns({n: F.concat(f"_{n}", n) for n in names}).drop(*before)
    return out
