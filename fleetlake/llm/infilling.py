"""Rearranging texts so that a model learns to fill in their middle.

A text is cut in three at two places counted in characters.  UTF-8 characters
differ in length, so a set of the byte offsets at which characters start turns
the two counts into offsets.  The set keeps 65,536 offsets to a container, in
the smallest of three forms: an array, a bitmap, or runs of adjacent offsets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlake.llm.documents import whole_text

CONTAINER = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Boundaries:
    """The byte offsets at which the characters of a UTF-8 text start, in order."""

    def __init__(self, text: bytes) -> None:
        self.end = len(text)
        self.before = [0]  # characters that start before each container
        self.containers: list[tuple] = []
        starts = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
        for begin in range(0, len(text), CONTAINER):
            held = starts[begin:begin + CONTAINER]
            edges = np.flatnonzero(np.diff(held, prepend=False, append=False)).reshape(-1, 2)
            size = int((edges[:, 1] - edges[:, 0]).sum())
            cost = {"run": 4 * len(edges), "array": 2 * size, "bitmap": CONTAINER // 8}
            form = min(cost, key=cost.get)
            if form == "run":
                lengths = edges[:, 1] - edges[:, 0]
                data = (edges[:, 0].astype(np.uint16), np.cumsum(lengths) - lengths)
            elif form == "array":
                data = np.flatnonzero(held).astype(np.uint16)
            else:
                words = np.packbits(held)
                counts = np.bitwise_count(words)
                data = (words, np.cumsum(counts, dtype=np.int64) - counts)
            self.containers.append((form, data))
            self.before.append(self.before[-1] + size)

    def __len__(self) -> int:
        return self.before[-1]

    def select(self, n: int) -> int:
        """Offset of the ``n``-th character, from 0; the end of the text for ``n = len(self)``."""
        if n == len(self):
            return self.end
        k = bisect_right(self.before, n) - 1
        form, data = self.containers[k]
        n -= self.before[k]
        if form == "array":
            at = int(data[n])
        else:
            first, before = data
            i = int(np.searchsorted(before, n, "right")) - 1
            n -= int(before[i])
            at = int(first[i]) + n if form == "run" else 8 * i + int(np.flatnonzero(np.unpackbits(first[i:i + 1]))[n])
        return k * CONTAINER + at


def rearrange(text: bytes, draws: list[int], percent: int, suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Length in characters, form, characters of prefix and middle, and the new text."""
    bounds = Boundaries(text)
    n = len(bounds)
    if not n or draws[2] % 100 >= percent or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in draws[:2])
    i, j = bounds.select(a), bounds.select(b)
    prefix, middle, suffix = text[:i], text[i:j], text[j:]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if draws[3] % 100 < suffix_first:
        return n, "spm", a, b - a, s + suffix + p + prefix + m + middle
    return n, "psm", a, b - a, p + prefix + s + suffix + m + middle


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut ``percent`` of the texts in three and put the middle last.

    Returns ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  Forms: ``psm`` has prefix, suffix, middle,
    each behind its mark; ``spm``, for ``suffix_first`` percent of those cut, has
    the suffix first; ``plain`` is the text as it was, without lengths.  Cuts and
    forms are drawn from a hash of the seed and the id, so reruns agree and rows
    with equal ids are cut alike; a NULL id counts as an empty one.

    Empty texts and texts that contain a mark stay plain.  NULL counts as the
    empty text; bytes that are no UTF-8 become U+FFFD.  An empty table gives no
    rows.  Only the two named columns are read, so others cannot clash.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    source = docs.select(F.col(id_col).alias("doc_id"), F.sha2(key, 256).alias("draws"),
                         F.make_valid_utf8(whole_text(text_col)).cast("binary").alias("text"))
    out = T.StructType([T.StructField("doc_id", source.schema["doc_id"].dataType)] + T.StructType.fromDDL(
        "n long, form string, prefix_chars long, middle_chars long, output string").fields)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                made = [rearrange(text, [int(draws[k:k + 8], 16) for k in (0, 8, 16, 24)], percent, suffix_first)
                        for draws, text in zip(batch["draws"].to_pylist(), batch["text"].to_pylist())]
                columns = [pa.array(c, f.type) for c, f in zip(list(zip(*made))[:4], list(arrow)[1:5])]
                output = pa.array([row[4] for row in made], pa.binary()).cast(arrow.field(5).type)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(arrow.field(0).type), *columns, output], schema=arrow)

    return source.mapInArrow(run, out)


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text as it was before ``fill_in_middle``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])) \
        .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
