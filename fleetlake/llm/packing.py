"""Packing documents into training sequences of several permitted lengths.

Pieces are placed longest first, each into the open sequence that it fills
best.  When none has room, a sequence of the length that promises the least
cost per word is opened, judged by the pieces still to come.  At the end every
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlake.llm.documents import count_words, map_texts, whole_text

LENGTHS = (512, 1024, 2048, 4096)
#: Words packed together in one task; more pieces to choose from waste less room.
BLOCK_WORDS = 2_000_000


def pieces(text: bytes, longest: int) -> Iterable[tuple[int, int, str]]:
    """Cut a text before every ``longest``-th word; joined, the pieces are the text."""
    n = len(text.split())
    if n <= longest:
        yield 0, n, text.decode("utf-8", "replace")
        return
    starts = [m.start() for i, m in enumerate(re.finditer(rb"[^\x20\x09-\x0D]+", text)) if i % longest == 0]
    cuts = [0, *starts[1:], len(text)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        yield i, min(longest, n - i * longest), text[a:b].decode("utf-8", "replace")


def best_fit(sizes: list[int], lengths: tuple[int, ...], overhead: int) -> list[list[int]]:
    """Deal ``sizes``, sorted from large to small, to sequences; returns the members of each."""
    left = Counter(sizes)
    values = sorted(left)

    def filled(room: int) -> int:
        """Words of the pieces to come that would go into ``room``, largest first."""
        rest, at = room, bisect_right(values, room) - 1
        while at >= 0 and rest > 0 and values[at] > 0:
            rest -= values[at] * min(left[values[at]], rest // values[at])
            at = min(at, bisect_right(values, rest)) - 1
        return room - rest

    members: list[list[int]] = []
    room: list[tuple[int, int]] = []  # free words and sequence, in order
    for i, size in enumerate(sizes):
        left[size] -= 1
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            free = min((n for n in lengths if n >= size),
                       key=lambda n: ((n + overhead) / max(1, size + filled(n - size)), n))
            k = len(members)
            members.append([])
        members[k].append(i)
        insort(room, (free - size, k))
    return members


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, overhead: int = 16, id_col: str = "doc_id",
                   text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per training sequence.

    Returns ``sequence_id``, ``capacity`` (one of ``lengths``), ``n_words``,
    ``doc_ids`` and ``texts`` (the pieces in order) and ``pieces`` (the number of
    each piece within its document).  Longer documents are cut into pieces
    that together are the whole text.  ``overhead`` is the fixed cost of a
    sequence in words.  Texts without words take no room; a NULL text counts
    as empty.  An empty table gives no rows.

    Pieces are dealt by hash to blocks of about ``block_words`` words, each
    packed in one task, so memory is bounded at every size of input.
    """
    lengths = tuple(sorted(lengths))
    text = whole_text(text_col)
    # Texts without spaces and empty ones take up memory too.
    total = docs.agg(F.sum(F.greatest(F.lit(1), count_words(text), F.floor(F.octet_length(text) / 8)))).first()[0] or 0
    blocks = total // block_words + 1
    cut = map_texts(docs, {"doc_id": id_col}, text_col, lambda: lambda text: pieces(text, lengths[-1]),
                    "piece int, n_words int, text string")

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("n_words", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("text", "ascending")])
        ids, numbers, texts, sizes = (rows[c].to_pylist() for c in ("doc_id", "piece", "text", "n_words"))
        out = []
        for k, members in enumerate(best_fit(sizes, lengths, overhead)):
            n = sum(sizes[i] for i in members)
            out.append((key[0].as_py() << 32 | k, next(x for x in lengths if x >= n), n, [ids[i] for i in members],
                        [numbers[i] for i in members], [texts[i] for i in members]))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    out_schema = T.StructType.fromDDL("sequence_id long, capacity int, n_words int").add("doc_ids", T.ArrayType(cut.schema["doc_id"].dataType)) \
        .add("pieces", T.ArrayType(T.IntegerType())).add("texts", T.ArrayType(T.StringType()))
    arrow = to_arrow_schema(out_schema)
    block = F.pmod(F.xxhash64("doc_id", "piece", "text"), F.lit(blocks)).cast("long")
    return cut.withColumn("block", block).groupBy("block").applyInArrow(pack, out_schema)
