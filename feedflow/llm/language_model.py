"""Language-model scores from a weighted backoff automaton.

The model is an n-gram model over the bytes of lower-cased texts whose words are joined by single
spaces and closed by an end mark. Every context seen is a state. A state has arcs for the bytes
seen after it and a failure arc, weighted by what smoothing leaves, to the same context without its
first byte. A text's log-probability is the sum over the arcs that it walks from left to right.

Beside it stands a word model without context, for comparison.

N-grams and words grow with the corpus without bound and all of them count, so neither is ever
broadcast: documents form blocks, and each block asks for the arcs and words of its own texts. The
counts of all blocks are added up where they meet, and the answers are brought to the block's texts.
Both stand as sorted numbers throughout, since sorting millions of them is far faster than looking
each up in a hash table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.context import new_run_dir
from feedflow.llm.texts import LOWER, slices_by_size

ORDER = 6
DISCOUNT = 0.6
END = 10  # newline, which never stands inside a word
BLOCK_BITS = 12  # rows of a block: 4096
GROUP_BITS = 9  # groups of arcs and of words: 512
WORD_BITS = 62  # of the hash that stands for a word
SLICE = 700_000  # bytes of text whose n-grams or words are held at a time


def stream(split: list[list[bytes]]) -> np.ndarray:
    """All texts as one run of bytes: an end mark, then every text with its own end mark."""
    ends = bytes([END])
    return np.frombuffer(ends + b"".join(b" ".join(w) + ends for w in split), np.uint8)


def ngram_codes(data: np.ndarray) -> np.ndarray:
    """For every byte after the first, itself and up to ORDER - 1 bytes before it, as a number.

    The byte is the lowest digit. Nothing before the last end mark counts; it is left zero."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    # Eight bytes from every place on, read as one number.
    codes = np.ndarray(len(data), ">i8", padded, strides=(1,)).astype(np.int64)
    codes &= (1 << 8 * ORDER) - 1
    ends = np.flatnonzero(data == END)
    for after in range(1, ORDER - 1):
        codes[ends[ends < len(data) - after] + after] &= (1 << 8 * (after + 1)) - 1
    return codes[1:]


def streams(texts: list[bytes]) -> Iterator[tuple[slice, np.ndarray]]:
    """Slices of the texts, each with its stream."""
    for part in slices_by_size(texts, SLICE):
        yield part, stream([t.translate(LOWER).split() for t in texts[part]])


def text_numbers(data: np.ndarray) -> np.ndarray:
    """For every byte of a stream after the first, the number of its text."""
    ends = np.flatnonzero(data == END)
    return np.repeat(np.arange(len(ends) - 1), np.diff(ends))


def word_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a stream, and the number of its text.

    Each byte is hashed with its place in the word; the word's hash is the sum."""
    gaps = np.flatnonzero((data == END) | (data == 32))
    lengths, gaps = np.diff(gaps), gaps[:-1]
    place = np.arange(len(data) - 1) - np.repeat(gaps, lengths)
    mixed = (place << 8 | data[:-1]).view(np.uint64)
    for shift, factor in ((32, 0x9E3779B97F4A7C15), (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    mixed[gaps] = 0
    keys = (np.add.reduceat(mixed, gaps) >> np.uint64(64 - WORD_BITS)).view(np.int64)
    words = lengths > 1
    return keys[words], (np.cumsum(data[gaps] == END) - 1)[words]


def starts_of_runs(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of the sorted array begins."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return np.flatnonzero(new)


def distinct(parts: list[np.ndarray]) -> np.ndarray:
    """The distinct numbers of all parts, ascending."""
    ordered = np.sort(np.concatenate([np.zeros(0, np.int64), *parts]))
    return ordered[starts_of_runs(ordered)]


def count_uses(numbers: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers, ascending, and how often each stands where ``learn`` is 1."""
    ordered = np.sort(numbers << 1 | learn)
    if not len(ordered):
        return ordered, ordered.astype(np.int32)
    uses, ordered = (ordered & 1).astype(np.int32), ordered >> 1
    starts = starts_of_runs(ordered)
    return ordered[starts], np.add.reduceat(uses, starts)


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers of all parts, ascending, and the sum of their uses."""
    known = distinct([numbers for numbers, _ in parts])
    total = np.zeros(len(known), np.int64)
    for numbers, uses in parts:
        total[np.searchsorted(known, numbers)] += uses
    return known, total


def count_pairs(texts: DataFrame) -> np.ndarray:
    """How often each byte (column) follows each other byte (row) in ``texts``, a column of bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            found = [t or b"" for t in batch.column(0).to_pylist()]
            for _, data in streams(found):
                data = data.astype(np.int64)
                total += np.bincount(data[:-1] << 8 | data[1:], minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    rows = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    rows = rows.toPandas()  # at most 65,536
    counts = np.zeros(1 << 16, np.int64)
    counts[rows["pair"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts.reshape(256, 256)


def back_off(n: np.ndarray, lower: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Chance of each arc from its count ``n``, its chance in the shorter context and the number
    of its context. All arcs seen in a context must be given.

    Absolute discounting; what the seen arcs leave goes to the bytes without one, in the
    proportions of the shorter context: the weight of the failure arc."""
    seen = n > 0
    uses = np.bincount(context, n)
    left = DISCOUNT * np.bincount(context, seen)
    rest = uses * (1 - np.bincount(context, np.where(seen, lower, 0)))
    failure = np.divide(left, rest, out=np.ones(len(uses)), where=rest > 0)
    return np.where(seen, (n - DISCOUNT) / np.maximum(uses, 1)[context], failure[context] * lower)


def pair_chances(counts: np.ndarray) -> np.ndarray:
    """Chance of each byte (column) after each other byte (row)."""
    # The root: half a count for each of the 256 bytes.
    single = (counts.sum(0) + 0.5) / (counts.sum() + 128)
    context = np.repeat(np.arange(256), 256)
    return back_off(counts.ravel(), np.tile(single, 256), context).reshape(256, 256)


def arc_chances(codes: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Chance of the last byte of each distinct code after the bytes before it.

    ``n`` are the codes' counts, 0 for those to be judged alone, and ``pairs`` the chances after
    one byte. Codes that share the two bytes before the last must be given together."""
    chance = pairs[codes >> 8 & 255, codes & 255]
    for order in range(3, ORDER + 1):
        arcs, at = np.unique(codes & ((1 << 8 * order) - 1), return_inverse=True)
        lower = np.zeros(len(arcs))
        lower[at] = chance
        contexts, context = np.unique(arcs >> 8, return_inverse=True)
        longer = back_off(np.bincount(at, n, len(arcs)), lower, context)
        # A context that begins with zero is a shorter one, at the start of a text.
        chance = np.where(contexts[context] >> 8 * (order - 2) > 0, longer, lower)[at]
    return chance


def code_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by group and code, in which answers come back, and the groups in this order.

    Codes that share the two bytes before the last are in one group."""
    group = ((codes >> 8 & 0xFFFF) * 40503 & 0xFFFF) >> (16 - GROUP_BITS)
    order = np.argsort(group << 8 * ORDER | codes)
    return order, group[order]


def block_counts(texts: DataFrame) -> DataFrame:
    """A row for every ``_block`` and ``group`` with packed ascending numbers: the ``codes`` of all
    n-grams in the block's texts, its ``words``, and the uses of both in its training texts."""

    def packed(block: int, arcs: list, words: list) -> pa.RecordBatch:
        groups = np.arange(1 << GROUP_BITS)
        codes, n = add_up(arcs)
        order, group = code_order(codes)
        keys, uses = add_up(words)
        of_codes = np.searchsorted(group, groups[1:])
        of_words = np.searchsorted(keys >> (WORD_BITS - GROUP_BITS), groups[1:])
        split = lambda values, at: pa.array([v.tobytes() for v in np.split(values, at)])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(groups), block)), pa.array(groups),
             split(codes[order], of_codes), split(n[order].astype(np.int32), of_codes),
             split(keys, of_words), split(uses.astype(np.int32), of_words)],
            ["_block", "group", "codes", "n", "words", "uses"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, arcs, words = None, [], []
        for batch in batches:
            blocks, learn = batch.column(0).to_numpy(), batch.column(1).to_numpy(False)
            for rows in np.split(np.arange(len(blocks)), np.flatnonzero(np.diff(blocks)) + 1):
                if not len(rows):
                    continue
                if arcs and blocks[rows[0]] != held:
                    yield packed(held, arcs, words)
                    arcs, words = [], []
                held = blocks[rows[0]]
                own = [t or b"" for t in batch.column(2).take(pa.array(rows)).to_pylist()]
                for part, data in streams(own):
                    use = learn[rows[part]].astype(np.int64)
                    arcs.append(count_uses(ngram_codes(data), use[text_numbers(data)]))
                    keys, owner = word_keys(data)
                    words.append(count_uses(keys, use[owner]))
        if arcs:
            yield packed(held, arcs, words)

    return texts.select("_block", "_learn", "_text").mapInArrow(
        count, "_block long, group long, codes binary, n binary, words binary, uses binary"
    )


def answer_blocks(counts: DataFrame, pairs: np.ndarray) -> DataFrame:
    """For every ``_block`` and ``group``, from all blocks' counts: ``logs``, the log10 chances of
    the block's codes, ``uses`` of its words, and how many ``distinct`` words training texts have in
    the group. Codes and words stay behind, as the block can tell them from its texts."""

    def answer(asked: pa.Table) -> pa.Table:
        numbers = lambda name, kind: [np.frombuffer(v.as_buffer(), kind) for v in asked[name]]
        codes, words = numbers("codes", np.int64), numbers("words", np.int64)
        known, n = add_up([*zip(codes, numbers("n", np.int32), strict=True)])
        logs = np.log10(arc_chances(known, n, pairs)).astype(np.float32)
        known_words, uses = add_up([*zip(words, numbers("uses", np.int32), strict=True)])
        # A block that two tasks read has asked twice and gets one answer.
        asking: dict[int, list[int]] = {}
        for row, block in enumerate(asked["_block"].to_pylist()):
            asking.setdefault(block, []).append(row)
        answers = {"logs": [], "uses": []}
        for rows in asking.values():
            for name, values, all_known, own in (
                ("logs", logs, known, codes), ("uses", uses, known_words, words)
            ):
                own = own[rows[0]] if len(rows) == 1 else distinct([own[r] for r in rows])
                answers[name].append(values[np.searchsorted(all_known, own)].tobytes())
        return pa.table({
            "_block": list(asking), "group": [asked["group"][0].as_py()] * len(asking), **answers,
            "distinct": [int(np.count_nonzero(uses))] * len(asking),
        })

    return counts.groupBy("group").applyInArrow(
        answer, "_block long, group long, logs binary, uses binary, distinct long"
    )


def score(documents: DataFrame, learn: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document with both models, learned from the rows where ``learn`` is true.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (tokens that training texts
    hold), ``train_tokens``, ``base_score`` (the word model) and ``score`` (the automaton), both
    as log10 probabilities of the whole text. Null texts count as empty. The documents are
    written once, so that rows keep their blocks.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "language_model")
    documents.select(
        F.col(key).alias("_key"), F.coalesce(learn, F.lit(False)).alias("_learn"),
        F.col(text).cast("binary").alias("_text"),
        F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("_block"),
    ).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    counts = count_pairs(texts.filter("_learn").select("_text"))
    # Every text has one end, and a space or an end after each word; an empty text's end follows
    # another end.
    n_texts = int(counts[:, END].sum())
    train_tokens = n_texts + int(counts[:, [32, END]].sum() - counts[END, END])
    answers = answer_blocks(block_counts(texts), pair_chances(counts))

    def score_block(own: pa.Table, asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("group")
        answered = lambda name, kind: np.frombuffer(b"".join(asked[name].to_pylist()), kind)
        held = [t or b"" for t in own["_text"].to_pylist()]
        codes, words = [], []
        for _, data in streams(held):
            codes.append(distinct([ngram_codes(data)]))
            words.append(distinct([word_keys(data)[0]]))
        codes, words = distinct(codes), distinct(words)
        logs = np.empty(len(codes), np.float32)
        logs[code_order(codes)[0]] = answered("logs", np.float32)
        uses = answered("uses", np.int64)
        n_distinct = sum(asked["distinct"].to_pylist()) + bool(n_texts)
        divisor = np.log10(train_tokens + 0.5 * (n_distinct + 1))
        end = np.log10(n_texts + 0.5)
        n_tokens, n_known = np.ones((2, len(held)), np.int64)
        n_known[:] = bool(n_texts)
        base, model = np.zeros((2, len(held)))
        for part, data in streams(held):
            size = part.stop - part.start
            keys, owner = word_keys(data)
            order = np.argsort(keys)
            found, owner = uses[np.searchsorted(words, keys[order])], owner[order]
            n_tokens[part] += np.bincount(owner, minlength=size)
            n_known[part] += np.bincount(owner[found > 0], minlength=size)
            base[part] = np.bincount(owner, np.log10(found + 0.5), size) + end
            # Sorted with their texts' numbers, equal codes stand together and are looked up once.
            placed = np.sort(ngram_codes(data) << BLOCK_BITS | text_numbers(data))
            walked = placed >> BLOCK_BITS
            starts = starts_of_runs(walked)
            chance = logs[np.searchsorted(codes, walked[starts])]
            chance = np.repeat(chance, np.diff(starts, append=len(walked)))
            model[part] = np.bincount(placed & ((1 << BLOCK_BITS) - 1), chance, size)
        return pa.table({
            "_key": own["_key"], "n_tokens": n_tokens, "n_known": n_known,
            "base_score": base - n_tokens * divisor, "score": model,
        })

    kind = documents.schema[key].dataType.simpleString()
    scored = (
        texts.groupBy("_block")
        .cogroup(answers.groupBy("_block"))
        .applyInArrow(
            score_block,
            f"_key {kind}, n_tokens long, n_known long, base_score double, score double",
        )
    )
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("long")).withColumnRenamed(
        "_key", key
    )
