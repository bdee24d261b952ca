"""Toxicity: a convolutional text classifier over hashed word embeddings.

A word is looked up by the hashes of itself and of its first letters, so inflected forms share
what is learned of their stem. Filters one, two and three words wide slide over the text, each
keeps its highest response, and a logistic layer weighs these. The net is trained on all labelled
documents, block by block in Spark tasks. Scoring needs one pass over the texts.

Each language gets its own decision threshold, found on a fifth of all labelled rows, which the
training leaves out. The language is told from common words in the text, never from a column. Scores are then
shifted so that every language's threshold lies at ``DECISION``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.labelled import Blocks, for_threshold, in_blocks, labelled_texts
from feedflow.llm.row_sums import PACKED, pack_rows, sum_rows
from feedflow.llm.texts import LETTERS, numbered_words, slices_by_size, with_text_columns

DECISION = 0.3
WIDTHS = (1, 2, 3)
BUCKET_BITS = 20
PREFIXES = (5, 6, 7, 8, 9, 10)
# A language with this many positive texts lies halfway between its own threshold and that of all.
SHRINKAGE = 10
# Weights are added up as whole multiples of 1 / WHOLE.
WHOLE = 1 << 24
# Frequent short words that tell the languages apart.
COMMON_WORDS = {
    "en": "the of and to in is that it was for on with",
    "fr": "le les des et une du est que qui dans pour au",
    "de": "der die das und ist den von zu mit sich ein auf",
    "es": "el los las del y que una por con para es lo",
}
LANGUAGE_OF = {
    word.encode(): number
    for number, words in enumerate(COMMON_WORDS.values())
    for word in words.split()
}


# Runs of Thai, Lao, Chinese and Japanese characters (UTF-8), which are written without spaces.
UNSPACED = re.compile(rb"(?:\xe0[\xb8-\xbb][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2})+")
WORD_BYTES = 16


def _character_pairs(run: re.Match) -> bytes:
    characters = run[0].decode()
    pairs = [characters[i : i + 2] for i in range(max(1, len(characters) - 1))]
    return f" {' '.join(pairs)} ".encode()


def split_words(text: bytes) -> list[bytes]:
    """All words of a text, none longer than ``WORD_BYTES``: scripts without spaces are read as
    overlapping pairs of characters, and other long words as one part after another."""
    words = UNSPACED.sub(_character_pairs, text.translate(LETTERS)).split()
    if max(map(len, words), default=0) > WORD_BYTES:
        words = [w[i : i + WORD_BYTES] for w in words for i in range(0, len(w), WORD_BYTES)]
    return words


def piece_buckets(words: list[bytes]) -> np.ndarray:
    """Hash buckets of every word (16 bytes at most) and of its shorter beginnings.

    One row for each word; -1 stands for a beginning longer than the word."""
    low, high = np.array(words, "S16").view(np.uint64).reshape(-1, 2).T
    columns = [(low, high, np.ones(len(low), bool))]
    for n in PREFIXES:
        if n <= 8:
            last = low >> np.uint64(8 * n - 8)
            head = low & np.uint64((1 << 8 * n) - 1), np.zeros_like(high)
        else:
            last = high >> np.uint64(8 * n - 72)
            head = low, high & np.uint64((1 << 8 * n - 64) - 1)
        columns.append((*head, (last & np.uint64(255)) > 0))
    out = np.full((len(low), len(columns)), -1, np.int64)
    for k, (a, b, long_enough) in enumerate(columns):
        mixed = (a ^ (b * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(k)) * np.uint64(
            0xD6E8FEB86659FD93
        )
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        out[long_enough, k] = (mixed >> np.uint64(64 - BUCKET_BITS))[long_enough]
    return out


@dataclass
class ConvNet:
    """Weights of the classifier. ``rows`` leads from a bucket to its row in ``embedding``;
    row 0 is all zero and stands for buckets too rare to learn from."""

    rows: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]  # for each width: width x dimensions x filters
    filter_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    shift: np.ndarray = field(default_factory=lambda: np.zeros(len(COMMON_WORDS) + 1))

    def piece_rows(self, words: list[bytes]) -> np.ndarray:
        buckets = piece_buckets(words)
        return np.where(buckets < 0, 0, self.rows[buckets])

    def word_vectors(self, words: list[bytes]) -> np.ndarray:
        return self.summed(self.piece_rows(words))

    def summed(self, piece_rows: np.ndarray) -> np.ndarray:
        """Sum of the embeddings in every row; adding column by column avoids a large array."""
        return sum(self.embedding[column] for column in np.ascontiguousarray(piece_rows.T))

    def pooled(self, vectors: np.ndarray, flat: np.ndarray, counts: np.ndarray):
        """Highest response of every filter in every text, and where it was."""
        n_filters = self.filters[0].shape[2]
        best = np.zeros((len(counts), n_filters * len(WIDTHS)), np.float32)
        ends = np.cumsum(counts)
        owner = np.repeat(np.arange(len(counts)), counts)
        for k, (width, weights) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            if len(flat) < width:
                continue
            response = (vectors @ weights[0])[flat[: len(flat) - width + 1]]
            for offset in range(1, width):
                tail = flat[offset : len(flat) - width + 1 + offset]
                response = response + (vectors @ weights[offset])[tail]
            # A window that runs past its text's end belongs to no text.
            inside = np.arange(len(response)) + width <= ends[owner[: len(response)]]
            response[~inside] = -np.inf
            own = slice(k * n_filters, (k + 1) * n_filters)
            filled = np.flatnonzero(counts >= width)
            if len(filled):
                starts = (ends - counts)[filled]
                best[filled, own] = np.maximum.reduceat(response, starts, axis=0)
        return np.maximum(best + self.filter_bias, 0)

    def logits(self, vectors, flat, counts) -> np.ndarray:
        return self.pooled(vectors, flat, counts) @ self.out + self.out_bias


def languages(words: list[bytes], flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Number of the language whose common words are most frequent; the last number if none."""
    n = len(COMMON_WORDS)
    known = np.array([LANGUAGE_OF.get(w, n) for w in words], np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    hits = np.bincount(owner * (n + 1) + known[flat], minlength=len(counts) * (n + 1))
    hits = hits.reshape(-1, n + 1)[:, :n]
    return np.where(hits.max(1) > 0, hits.argmax(1), n)


def _numbered(texts: list[bytes]):
    return numbered_words(map(split_words, texts))


def train(
    blocks: Blocks, dims: int = 8, n_filters: int = 6, rounds: int = 3, epochs: int = 2
) -> ConvNet:
    """Fit the net to all texts of the blocks.

    Embeddings start from how much more frequent a piece is in positive texts, so the filters
    need not find rare words by chance. In every round each block trains the common net for some
    epochs on its own texts. The mean of the results, weighed by texts, is the next common net; a
    piece's embedding is the mean over the blocks that hold it. With one class only, the net gives
    its rate.
    """
    rng = np.random.default_rng(7)
    odds_of_all = float(np.log(blocks.rate / (1 - blocks.rate)))
    rows = np.zeros(1 << BUCKET_BITS, np.int32)
    active, odds = (np.zeros(0, np.int64), np.zeros(0)) if blocks.one_class else _piece_odds(blocks)
    rows[active] = np.arange(1, len(active) + 1)
    embedding = rng.normal(0, 0.02, (len(active) + 1, dims)).astype(np.float32)
    embedding[1:, 0] = np.log(odds) - odds_of_all
    embedding[0] = 0
    net = ConvNet(
        rows=rows,
        embedding=embedding,
        filters=[rng.normal(0, 0.1, (w, dims, n_filters)).astype(np.float32) for w in WIDTHS],
        filter_bias=np.zeros(n_filters * len(WIDTHS), np.float32),
        out=rng.uniform(0.05, 0.3, n_filters * len(WIDTHS)).astype(np.float32),
        out_bias=odds_of_all,
    )
    for weights in net.filters:
        weights[:, 0, :] += 0.5 / len(weights)
    if not blocks.one_class:
        for number in range(rounds):
            net = _next_net(net, blocks, epochs, number)
    return net


def _piece_odds(blocks: Blocks) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that at least four texts hold, and the odds that a text with them is positive."""

    def count(held):
        holding, positive = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for texts, labels in held:
            words, flat, counts = _numbered(texts)
            buckets = piece_buckets(words) if words else np.zeros((0, 1), np.int64)
            ends = np.cumsum(counts)
            for i in np.flatnonzero(counts):
                found = np.unique(buckets[np.unique(flat[ends[i] - counts[i] : ends[i]])])
                found = found[found >= 0]
                holding[found] += 1
                positive[found] += int(labels[i])
        seen = np.flatnonzero(holding)
        yield pack_rows(seen, np.column_stack([holding[seen], positive[seen]]))

    counted = sum_rows(blocks.map(count, PACKED), ["holding", "positive"]).drop("weight")
    # One row for each bucket at most, however many texts there are.
    found = counted.filter("holding >= 4").toArrow().sort_by("row")
    bucket, holding, positive = (c.to_numpy() for c in found.columns)
    rate = blocks.rate
    return bucket, (positive + 4 * rate) / (holding - positive + 4 * (1 - rate))


def _next_net(net: ConvNet, blocks: Blocks, epochs: int, number: int) -> ConvNet:
    """The mean of what the blocks make of the net."""
    n_rows, dims = net.embedding.shape
    names = [f"w{d}" for d in range(dims)]

    def learn(held):
        for texts, labels in held:
            found, held_rows = _improve(net, texts, labels, epochs, number)
            changed = np.flatnonzero((found.embedding != net.embedding[held_rows]).any(1))
            # The weights that all blocks share follow the embeddings, as rows of equal width.
            shared = _shared_rows(found)
            values = np.concatenate([found.embedding[changed], shared]).astype(np.float64)
            whole = np.rint(values * WHOLE).astype(np.int64)
            row = np.concatenate([held_rows[changed], n_rows + np.arange(len(shared))])
            yield pack_rows(row, whole, weight=len(texts))

    # Sums of whole numbers do not depend on the order in which tasks end.
    means = [(F.col(w) / F.col("weight") / WHOLE).cast("float").alias(w) for w in names]
    mean = sum_rows(blocks.map(learn, PACKED), names).select("row", *means).toArrow()
    weights = np.concatenate([net.embedding, _shared_rows(net)])
    reached = mean["row"].to_numpy()
    # A piece that no filter picked anywhere tells nothing about the texts.
    weights[np.setdiff1d(np.arange(n_rows), reached)] = 0
    weights[reached] = np.column_stack([mean[w].to_numpy() for w in names])
    flat = weights[n_rows:].ravel()
    parts = [*net.filters, net.filter_bias, net.out]
    cuts = np.cumsum([p.size for p in parts])
    *filters, filter_bias, out = (
        f.reshape(p.shape) for f, p in zip(np.split(flat, cuts)[:-1], parts, strict=True)
    )
    return ConvNet(net.rows, weights[:n_rows], filters, filter_bias, out, float(flat[cuts[-1]]))


def _shared_rows(net: ConvNet) -> np.ndarray:
    """Filters, biases and output weights end to end, in rows as wide as an embedding."""
    flat = np.concatenate([*(f.ravel() for f in net.filters), net.filter_bias, net.out,
                           [net.out_bias]])
    dims = net.embedding.shape[1]
    return np.pad(flat, (0, -len(flat) % dims)).reshape(-1, dims).astype(np.float32)


def _improve(
    net: ConvNet, texts: list[bytes], labels: np.ndarray, epochs: int, seed: int
) -> tuple[ConvNet, np.ndarray]:
    """A copy of the net after some epochs over these texts. It has only the embeddings of pieces
    in these texts; their rows in the whole net's embedding come second."""
    words, flat, counts = _numbered(texts)
    piece_rows = net.piece_rows(words) if words else np.zeros((0, 1), np.int32)
    held_rows = np.unique(np.append(piece_rows, 0))
    piece_rows = np.searchsorted(held_rows, piece_rows).astype(np.int32)
    net = ConvNet(net.rows, net.embedding[held_rows], [f.copy() for f in net.filters],
                  net.filter_bias.copy(), net.out.copy(), net.out_bias)
    del words
    if len(flat):
        ends = np.cumsum(counts)
        examples = []
        for i in np.flatnonzero(counts):
            distinct, at = np.unique(flat[ends[i] - counts[i] : ends[i]], return_inverse=True)
            examples.append((distinct, at.astype(np.int32), labels[i]))
        _fit(net, piece_rows, examples, epochs, np.random.default_rng(seed))
    return net, held_rows


def _fit(
    net: ConvNet, piece_rows: np.ndarray, examples: list, epochs: int, rng, batch: int = 32,
    rate: float = 0.01,
):
    """Adam steps over examples: a text's distinct words, its words as places among these, and its
    label. The loss reaches only the windows that the pooling picked, and a step changes only
    the embeddings in these."""
    n_filters = net.filters[0].shape[2]
    weights = [*net.filters, net.filter_bias, net.out]
    spread = np.zeros_like(net.embedding)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(examples)), -(-len(examples) // batch)):
            gradients = [np.zeros_like(w) for w in weights]
            reached_rows, to_rows = [], []
            distinct, places, labels = zip(*(examples[i] for i in part), strict=True)
            rows = piece_rows[np.concatenate(distinct)]
            before = np.cumsum([0, *map(len, distinct)])
            at = np.concatenate([p + b for p, b in zip(places, before[:-1], strict=True)])
            counts = np.array([len(p) for p in places])
            starts = np.cumsum(counts) - counts
            vectors = net.summed(rows)
            hidden = np.zeros((len(part), len(net.out)), np.float32)
            where = np.zeros(hidden.shape, np.int64)
            for k, (width, w) in enumerate(zip(WIDTHS, net.filters, strict=True)):
                n = len(at) - width + 1
                if n < 1:
                    continue
                response = sum((vectors @ w[o])[at[o : o + n]] for o in range(width))
                own = slice(k * n_filters, (k + 1) * n_filters)
                for i in np.flatnonzero(counts >= width):
                    inside = response[starts[i] : starts[i] + counts[i] - width + 1]
                    best = inside.argmax(0)
                    where[i, own] = starts[i] + best
                    hidden[i, own] = inside[best, np.arange(n_filters)]
            hidden = np.maximum(hidden + net.filter_bias, 0)
            error = 1 / (1 + np.exp(-(hidden @ net.out + net.out_bias))) - np.array(labels)
            gradients[-1] += error @ hidden
            back = error[:, None] * net.out * (hidden > 0)
            gradients[-2] += back.sum(0)
            for k, (width, w) in enumerate(zip(WIDTHS, net.filters, strict=True)):
                own = slice(k * n_filters, (k + 1) * n_filters)
                reached = back[counts >= width, own]
                for o in range(width if len(reached) else 0):
                    picked = at[where[counts >= width, own] + o]
                    gradients[k][o] += np.einsum("tfd,tf->df", vectors[picked], reached)
                    to_words = (reached[:, :, None] * w[o].T).reshape(-1, len(w[o]))
                    reached_rows.append(rows[picked].ravel())
                    to_rows.append(np.repeat(to_words, rows.shape[1], axis=0))
            touched, place = np.unique(np.concatenate(reached_rows), return_inverse=True)
            to_embedding = np.zeros((len(touched), net.embedding.shape[1]), np.float32)
            np.add.at(to_embedding, place, np.concatenate(to_rows))
            step += 1
            # Few steps reach a piece, so its embedding follows each gradient, not a running mean.
            g = to_embedding / len(part) + 1e-4 * net.embedding[touched]
            spread[touched] += 0.01 * (g * g - spread[touched])
            unbiased = np.sqrt(spread[touched] / (1 - 0.99**step)) + 1e-6
            net.embedding[touched] -= rate * g / unbiased
            for w, g, (first, second) in zip(weights, gradients, moments, strict=True):
                g = g / len(part) + 1e-4 * w
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                unbiased = np.sqrt(second / (1 - 0.99**step)) + 1e-6
                w -= rate * first / (1 - 0.9**step) / unbiased
            net.embedding[0] = 0
            net.out_bias -= rate * float(error.sum()) / len(part)


def responses(net: ConvNet, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of every text before its language's shift, and the number of its language. An empty
    text has no response from any filter."""
    logits = np.full(len(texts), net.out_bias, np.float64)
    spoken = np.full(len(texts), len(COMMON_WORDS), np.int32)
    for part in slices_by_size(texts):
        words, flat, counts = _numbered(texts[part])
        if words:
            logits[part] = net.logits(net.word_vectors(words), flat, counts)
            spoken[part] = languages(words, flat, counts)
    return logits, spoken


def score_texts(net: ConvNet, texts: list[bytes]) -> np.ndarray:
    """Score between 0 and 1 for every text."""
    logits, spoken = responses(net, texts)
    return 1 / (1 + np.exp(-(logits + net.shift[spoken])))


def _best_threshold(logits: np.ndarray, rows: np.ndarray, positive: np.ndarray) -> float:
    """Log-odds from which on calling texts positive gives the highest F1."""
    values, place = np.unique(-logits, return_inverse=True)
    hits = np.cumsum(np.bincount(place, positive))
    f1 = 2 * hits / (np.cumsum(np.bincount(place, rows)) + hits[-1])
    best = int(f1.argmax())
    return -float(values[best] + values[min(best + 1, len(values) - 1)]) / 2


def set_thresholds(
    net: ConvNet, documents: DataFrame, labels: DataFrame, label: str, key: str, text: str
) -> None:
    """Shift every language so that its best threshold over all these labels lies at ``DECISION``.

    Spark counts the rows by language, label and rounded log-odds; only these counts are fetched.
    The fewer positive texts a language has, the closer it stays to the threshold of all."""
    judged = with_text_columns(
        labelled_texts(documents, labels, label, key, text), "_text",
        lambda texts: dict(zip(("logit", "language"), responses(net, texts), strict=True)),
        "logit double, language int",
    )
    counted = judged.groupBy("language", F.round("logit", 2).alias("logit")).agg(
        F.count("*").alias("rows"), F.sum("_label").alias("positive")
    ).collect()
    if not sum(r.positive for r in counted):
        return
    spoken, logits, rows, positive = np.array(counted, float).T
    of_all = _best_threshold(logits, rows, positive)
    net.shift[:] = np.log(DECISION / (1 - DECISION)) - of_all
    for language in range(len(COMMON_WORDS)):
        own = spoken == language
        seen = positive[own].sum()
        if seen:
            difference = _best_threshold(logits[own], rows[own], positive[own]) - of_all
            net.shift[language] -= difference * seen / (seen + SHRINKAGE)


def fit(
    documents: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text"
) -> ConvNet:
    """Learn from all labelled documents: a fifth sets the thresholds, the others train the net."""
    net = train(in_blocks(documents, labels.filter(~for_threshold(key)), label, key, text))
    set_thresholds(net, documents, labels.filter(for_threshold(key)), label, key, text)
    return net


def score(documents: DataFrame, net: ConvNet, text: str = "text") -> DataFrame:
    """Add ``score`` (higher: more likely toxic) to every row; null texts count as empty."""
    return with_text_columns(
        documents, text, lambda texts: {"score": score_texts(net, texts)}, "score double"
    )
