"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

A model trained on such examples learns to write what belongs between two given pieces. Texts are
held as independent zstandard frames of whole units with the number of units before each frame, so
that a cut opens only the frame that it falls into, and all else streams one frame at a time.

A unit is a word with the white space before it; white space that ends a text is one more.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 16
UNIT = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = re.compile(rb"(<[PSM]>)")
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
CONTINUATION = bytes(range(0x80, 0xC0))

_pack = zstandard.ZstdCompressor(level=1).compress
_unpack = zstandard.ZstdDecompressor().decompress


def packed(chunks: Iterable[bytes]) -> list[bytes]:
    """Compressed frames of about ``FRAME_BYTES`` that together hold the chunks."""
    frames, held, size = [], [], 0
    for chunk in chunks:
        held.append(chunk)
        size += len(chunk)
        if size >= FRAME_BYTES:
            frames.append(_pack(b"".join(held)))
            held, size = [], 0
    if size:
        frames.append(_pack(b"".join(held)))
    return frames


class FramedText:
    """A text in frames of whole units; ``before[k]`` units precede frame ``k``."""

    def __init__(self, text: bytes):
        self.frames: list[bytes] = []
        self.before = [0]
        start = 0
        while start < len(text):
            unit = UNIT.match(text, start + FRAME_BYTES)
            data = text[start : unit.end() if unit else len(text)]
            self.frames.append(_pack(data))
            self.before.append(self.before[-1] + len(data.split()) + data[-1:].isspace())
            start += len(data)

    def __len__(self) -> int:
        return self.before[-1]

    def read(self, start: int, stop: int) -> Iterator[bytes]:
        """The text from unit ``start`` up to unit ``stop``, frame by frame."""
        frame = bisect_right(self.before, start) - 1
        while start < stop:
            first, after = self.before[frame], self.before[frame + 1]
            data = _unpack(self.frames[frame])
            end = len(data) if stop >= after else _unit_end(data, stop - first)
            yield data[_unit_end(data, start - first) : end]
            start, frame = after, frame + 1


def _unit_end(data: bytes, units: int) -> int:
    """Where the first ``units`` units of the data end."""
    return next(islice(UNIT.finditer(data), units - 1, None)).end() if units else 0


def _section(frames: list[bytes], wanted: bytes) -> Iterator[bytes]:
    """What stands between the mark ``wanted`` and the next one."""
    inside = held = b""
    for frame in frames:
        *parts, held = MARKS.split(held + _unpack(frame))
        for piece, mark in zip(parts[::2], parts[1::2], strict=True):
            if inside == wanted:
                yield piece
            inside = mark
        # A mark may go on in the next frame.
        if inside == wanted:
            yield held[:-2]
        held = held[-2:]
    if inside == wanted:
        yield held


def restored(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The original text of an example, piece by piece."""
    if form not in ORDERS:
        yield from map(_unpack, frames)
        return
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from _section(frames, mark)


def _arranged(text: bytes, one: int, other: int, form: str) -> tuple:
    """Units, form, characters of prefix and middle, and the example in frames."""
    framed = FramedText(text)
    n = len(framed)
    if not text or form not in ORDERS or MARKS.search(text):
        return n, "plain", None, None, framed.frames
    low, high = sorted((one % (n + 1), other % (n + 1)))
    spans = {PREFIX: (0, low), MIDDLE: (low, high), SUFFIX: (high, n)}
    characters = dict.fromkeys(spans, 0)

    def chunks() -> Iterator[bytes]:
        for mark in ORDERS[form]:
            yield mark
            for chunk in framed.read(*spans[mark]):
                characters[mark] += len(chunk.translate(None, CONTINUATION))
                yield chunk

    frames = packed(chunks())
    return n, form, characters[PREFIX], characters[MIDDLE], frames


EXAMPLE = "n long, form string, prefix_chars long, middle_chars long, output array<binary>"


def _arrange(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]
    for texts, one, other, form in batches:
        draws = zip(one.to_pylist(), other.to_pylist(), form.to_pylist(), strict=True)
        rows = [_arranged(t.as_py() or b"", *d) for t, d in zip(texts, draws, strict=True)]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        fields = [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)]
        yield pa.StructArray.from_arrays(fields, names=names)


def rearrange(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    seed: int = 42,
    percent: int = 50,
    suffix_first_percent: int = 80,
) -> DataFrame:
    """Turn ``percent`` of the texts into fill-in-the-middle examples; the rest stay plain.

    Two cuts, the choice and the order follow from a hash of ``seed`` and the key, so reruns agree
    and repeated rows get the same example; a null key counts as an empty one. Adds:

    - ``n``: units of the text; a null text counts as empty;
    - ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``. Texts that
      are empty or hold one of the marks ``<P>``, ``<S>``, ``<M>`` are always plain;
    - ``prefix_chars``, ``middle_chars``: characters of these parts; null for plain texts;
    - ``output``: the example in compressed frames, see :func:`plain_text` and :func:`digests`.

    Columns of these names are replaced. An empty table gives an empty one."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    digest = F.sha2(name.cast("binary"), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    form = (
        F.when(draw[2] % 100 >= percent, "plain")
        .when(draw[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    arrange = F.arrow_udf(_arrange, EXAMPLE)
    example = arrange(F.col(text).cast("binary"), draw[0], draw[1], form)
    names = [field.split()[0] for field in EXAMPLE.split(", ")]
    held = docs.withColumn("_example", example)
    return held.withColumns({n: F.col("_example")[n] for n in names}).drop("_example")


def _joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([b"".join(map(_unpack, f or [])) for f in batch.to_pylist()], pa.binary())


def plain_text(frames: str = "output") -> Column:
    """The text that a column of frames holds."""
    return F.arrow_udf(_joined, "binary")(frames).cast("string")


def _sha256(chunks: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()


def _digests(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for outputs, forms in batches:
        pairs = [(o.as_py() or [], f.as_py()) for o, f in zip(outputs, forms, strict=True)]
        whole = pa.array([_sha256(map(_unpack, frames)) for frames, _ in pairs], pa.string())
        back = pa.array([_sha256(restored(*pair)) for pair in pairs], pa.string())
        yield pa.StructArray.from_arrays([whole, back], names=["output_sha256", "restored_sha256"])


def digests(output: str = "output", form: str = "form") -> Column:
    """SHA-256 of the example and of the text rebuilt from it, as a struct."""
    return F.arrow_udf(_digests, "output_sha256 string, restored_sha256 string")(output, form)
