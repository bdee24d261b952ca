"""Document quality by attention over passages.

A text is cut into passages of ``PASSAGE`` bytes. Each is encoded from how often one class of
character follows another (so shouting, symbol noise and table debris show), a gated attention
layer weighs the passages, and the weighted passage representation is scored. Only documents
carry labels; the net learns from them which passages matter. It is trained on all labelled
documents, block by block in Spark tasks, and scores the whole of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.labelled import Blocks, for_threshold, in_blocks, labelled_texts
from feedflow.llm.texts import slices_by_size, with_text_columns

DECISION = 0.7
PASSAGE = 512


def _byte_classes() -> tuple[np.ndarray, int]:
    """Class of every byte: letters by case, digits, white space and groups of signs."""
    groups = ["\n\r", " \t\x0b\x0c", ".,;:", "!?", "'\"()-", "|", "<>/=\\{}[]", "#*$%&@^~_`+"]
    classes = np.zeros(256, np.int64)
    for number, signs in enumerate(groups, 1):
        classes[list(signs.encode())] = number
    n = len(groups)
    classes[ord("0") : ord("9") + 1] = n + 1
    classes[ord("A") : ord("Z") + 1] = n + 2
    classes[ord("a") : ord("z") + 1] = n + 3
    classes[128:] = n + 4
    return classes, n + 5


CLASSES, N_CLASSES = _byte_classes()
N_FEATURES = N_CLASSES * N_CLASSES


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, text after text, and the number of passages in each text.

    An empty text has one passage without any features."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = np.maximum(1, -(-sizes // PASSAGE))
    first = np.cumsum(counts) - counts
    classes = CLASSES[np.frombuffer(b"".join(texts), np.uint8)]
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(classes)) - (np.cumsum(sizes) - sizes)[owner]
    follower = np.zeros_like(classes)
    follower[:-1] = classes[1:]
    follower[np.cumsum(sizes)[sizes > 0] - 1] = 0
    cell = ((first[owner] + place // PASSAGE) * N_CLASSES + classes) * N_CLASSES + follower
    found = np.bincount(cell, minlength=int(counts.sum()) * N_FEATURES)
    found = found.reshape(-1, N_FEATURES).astype(np.float32)
    return np.sqrt(found / np.maximum(1, found.sum(1, keepdims=True))), counts


@dataclass
class PassageNet:
    """Encoder, attention (value and gate) and output weights."""

    weights: dict[str, np.ndarray]
    shift: float = 0.0

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        starts = np.cumsum(counts) - counts
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        attention = (value * gate) @ w["attend"]
        attention = np.exp(attention - np.repeat(np.maximum.reduceat(attention, starts), counts))
        attention /= np.repeat(np.add.reduceat(attention, starts), counts)
        text = np.add.reduceat(h * attention[:, None], starts, axis=0)
        logit = text @ w["out"] + w["out_bias"][0]
        return {"h": h, "value": value, "gate": gate, "attention": attention, "text": text,
                "logit": logit}

    def gradients(self, x, counts, labels) -> dict[str, np.ndarray]:
        """Gradients of the logistic loss, averaged over the texts."""
        w, f = self.weights, self.forward(x, counts)
        starts = np.cumsum(counts) - counts
        error = (1 / (1 + np.exp(-f["logit"])) - labels) / len(labels)
        to_text = np.repeat(error[:, None] * w["out"], counts, axis=0)
        to_weight = (to_text * f["h"]).sum(1)
        mean = np.add.reduceat(to_weight * f["attention"], starts)
        to_attention = f["attention"] * (to_weight - np.repeat(mean, counts))
        product = to_attention[:, None] * w["attend"]
        to_value = product * f["gate"] * (1 - f["value"] ** 2)
        to_gate = product * f["value"] * f["gate"] * (1 - f["gate"])
        to_h = to_text * f["attention"][:, None] + to_value @ w["value"].T + to_gate @ w["gate"].T
        to_h *= 1 - f["h"] ** 2
        return {
            "encode": x.T @ to_h,
            "encode_bias": to_h.sum(0),
            "value": f["h"].T @ to_value,
            "gate": f["h"].T @ to_gate,
            "attend": (f["value"] * f["gate"]).T @ to_attention,
            "out": f["text"].T @ error,
            "out_bias": np.array([error.sum()]),
        }


def improve(
    net: PassageNet, texts: list[bytes], labels: np.ndarray, epochs: int, seed: int
) -> PassageNet:
    """A copy of the net after some epochs of Adam over these texts."""
    rng = np.random.default_rng(seed)
    weights = {k: w.copy() for k, w in net.weights.items()}
    net = PassageNet(weights)
    x, counts = passages(texts)
    ends = np.cumsum(counts)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(texts)), -(-len(texts) // 64)):
            step += 1
            rows = np.concatenate([np.arange(ends[i] - counts[i], ends[i]) for i in part])
            found = net.gradients(x[rows], counts[part], labels[part])
            for k, g in found.items():
                first, second = moments[k]
                first += 0.1 * (g + 1e-5 * weights[k] - first)
                second += 0.01 * (g * g - second)
                scale = np.sqrt(second / (1 - 0.99**step)) + 1e-7
                weights[k] -= 0.01 * first / (1 - 0.9**step) / scale
    return net


def train(
    blocks: Blocks, hidden: int = 16, gates: int = 8, rounds: int = 5, epochs: int = 5
) -> PassageNet:
    """Fit the net to all texts of the blocks.

    In every round each block trains the common net for some epochs on its own texts; the mean of
    the results, weighed by texts, is the next common net. With one class only, the net gives its
    rate."""
    rng = np.random.default_rng(11)
    shapes = {"encode": (N_FEATURES, hidden), "encode_bias": (hidden,), "value": (hidden, gates),
              "gate": (hidden, gates), "attend": (gates,), "out": (hidden,), "out_bias": (1,)}
    weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
    weights["out_bias"][:] = np.log(blocks.rate / (1 - blocks.rate))
    net = PassageNet(weights)
    if blocks.one_class:
        weights["out"][:] = 0
        return net
    ends = np.cumsum([w.size for w in weights.values()])
    for number in range(rounds):

        def learn(held, net=net, number=number):
            total = np.zeros(ends[-1])
            for texts, labels in held:
                found = improve(net, texts, labels, epochs, number)
                total += len(texts) * np.concatenate([w.ravel() for w in found.weights.values()])
            yield pa.record_batch({"weights": pa.array([total.tolist()])})

        # One row for each task, of a few thousand numbers.
        sums = blocks.map(learn, "weights array<double>").collect()
        mean = np.sum([r.weights for r in sums], axis=0) / blocks.rows
        parts = np.split(mean.astype(np.float32), ends[:-1])
        net = PassageNet({k: p.reshape(shapes[k]) for k, p in zip(shapes, parts, strict=True)})
    return net


def set_threshold(net: PassageNet, texts: DataFrame) -> None:
    """Shift the scores so that the threshold that judges most of these labelled texts rightly lies
    at ``DECISION``. Spark counts the texts by label and rounded log-odds."""
    judged = with_text_columns(
        texts, "_text", lambda texts: {"logit": logits(net, texts)}, "logit double"
    )
    counted = judged.groupBy(F.round("logit", 2).alias("logit")).agg(
        F.count("*").alias("rows"), F.sum("_label").alias("positive")
    ).collect()
    values, rows, positive = np.array(sorted(counted), float).reshape(-1, 3).T
    if not 0 < positive.sum() < rows.sum():
        return
    # Texts judged rightly if the threshold lies just above each value.
    right = np.cumsum(rows - positive) + positive.sum() - np.cumsum(positive)
    best = np.flatnonzero(right == right.max())
    threshold = (values[best[0]] + np.append(values, values[-1])[best[-1] + 1]) / 2
    net.shift = float(np.log(DECISION / (1 - DECISION)) - threshold)


def logits(net: PassageNet, texts: list[bytes]) -> np.ndarray:
    """Log-odds of every text before the shift."""
    found = np.zeros(len(texts))
    for part in slices_by_size(texts):
        found[part] = net.forward(*passages(texts[part]))["logit"]
    return found


def score_texts(net: PassageNet, texts: list[bytes]) -> np.ndarray:
    """Score between 0 and 1 for every text, the empty text included."""
    return 1 / (1 + np.exp(-(logits(net, texts) + net.shift)))


def fit(
    documents: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text"
) -> PassageNet:
    """Learn from all labelled documents: a fifth sets the threshold, the others train the net."""
    net = train(in_blocks(documents, labels.filter(~for_threshold(key)), label, key, text))
    kept = labels.filter(for_threshold(key))
    set_threshold(net, labelled_texts(documents, kept, label, key, text))
    return net


def score(documents: DataFrame, net: PassageNet, text: str = "text") -> DataFrame:
    """Add ``score`` (higher: better) to every row; null texts count as empty."""
    return with_text_columns(
        documents, text, lambda texts: {"score": score_texts(net, texts)}, "score double"
    )
