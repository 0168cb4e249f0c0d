"""Passages that occur more than once anywhere in a corpus.

Sorting every suffix of a corpus would ship each byte hundreds of times.
Instead, every string of the searched length gets one *place* inside it that
depends on its bytes alone: the 16-byte gram with the smallest hash.  Equal
strings have their place at the same distance, so only texts around equal
places are compared, about one place in a hundred bytes:

1. The *core*, the bytes that all strings of a place share, is counted.  A core
   that occurs once cannot lie in a repeated string.
2. Places whose strings cover equal bytes are copies of each other; nothing
   has to be sorted for them.
3. What is left around one core is sorted in one task (``suffix_sort``).  Where
   a passage stands in so many different texts that this would be too much, its
   strings are cut by distance from the place into ever narrower cells, whose
   cores are longer and rarer; at width one a core is the string itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from fleetlake.llm.documents import whole_text
from fleetlake.llm.suffix_sort import repeats
from fleetlake.sources.staging import stage

GRAM = 16
#: Starts of strings that are looked at together, so that positions fit beside the hashes.
CHUNK = 1 << 23
#: Different texts around one core that one task sorts.
GROUP = 300

PLACE = pa.schema({"text_id": pa.binary(), "at": pa.int64(), "low": pa.int32(), "high": pa.int32(), "core": pa.int64(), "cover": pa.binary()})
PIECE = PLACE.append(pa.field("piece", pa.binary()))
SPAN = pa.schema({"text_id": pa.binary(), "start": pa.int64(), "end": pa.int64()})


def _margin(length: int) -> int:
    """Bytes at either end of a string that its place keeps away from."""
    return length // 8


def _widest(length: int) -> int:
    """Number of distances at which a place can lie in its strings."""
    return length - 2 * _margin(length) - GRAM + 1


def _hash(data: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(data), "big", signed=True)


def places(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Each place with the smallest and largest distance of the strings it belongs to."""
    margin, width = _margin(length), _widest(length)
    for begin in range(0, len(text) - length + 1, CHUNK):
        part = text[begin:begin + CHUNK + length - 1]
        n = len(part) - GRAM + 1
        words = np.ndarray((n + 8,), "<u8", part + bytes(8), 0, (1,))
        mixed = words[:n] * np.uint64(0x9E3779B97F4A7C15) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
        low = np.uint64((1 << 24) - 1)
        keys = ((mixed & ~low) | np.arange(n, dtype=np.uint64))[margin:n - margin]
        starts = len(part) - length + 1
        # Smallest key of each window: the end of one block and the beginning of the next.
        blocks = np.pad(keys, (0, -len(keys) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
        tail = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[:starts]
        head = np.minimum.accumulate(blocks, 1).ravel()[width - 1:width - 1 + starts]
        place = (np.minimum(tail, head) & low).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], starts) - 1
        at = place[first]
        yield from zip((at + begin).tolist(), (at - last).tolist(), (at - first).tolist())


def cells(text: bytes, at: int, low: int, high: int, width: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """The strings that start ``low`` to ``high`` bytes before ``at``, in cells of ``width`` distances.

    Yields the distances of each cell's strings and the span that all strings of
    the cell would share.
    """
    base = _margin(length)
    for cell in range((low - base) // width, (high - base) // width + 1):
        near = base + cell * width
        far = near + width - 1
        yield max(low, near), min(high, far), at - near, at - far + length


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    def batch(part: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == most:
            yield batch(part)
            part = []
    if part:
        yield batch(part)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(i, 1000).columns))


def _find_places(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for text_id, text in _rows(batches):
                for at, low, high in places(text, length):
                    for a, b, start, end in cells(text, at, low, high, _widest(length), length):
                        yield text_id, at, a, b, _hash(text[start:end]), xxhash.xxh3_128_digest(text[at - b:at - a + length])
        return _batches(rows(), PLACE)
    return run


def _cut_pieces(length: int):
    """The bytes around the wanted places of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((text_id, p["at"], p["low"], p["high"], p["core"], p["cover"], text[p["at"] - p["high"]:p["at"] - p["low"] + length])
                for text_id, text, wanted in _rows(batches) for p in wanted)
        return _batches(rows, PIECE, 5000)
    return run


def _split_pieces(width: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for text_id, at, low, high, _, _, piece in _rows(batches):
                for a, b, start, end in cells(piece, high, low, high, width, length):
                    part = piece[high - b:high - a + length]
                    # The distance belongs to the core: strings at other distances are never equal.
                    yield text_id, at, a, b, _hash(piece[start:end] + (high - start).to_bytes(4, "big")), xxhash.xxh3_128_digest(part), part
        return _batches(rows(), PIECE, 5000)
    return run


def _sort_pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for _, group in groupby(_rows(batches), key=lambda r: r[0]):
                found = list(group)
                for i, start, end in repeats([(piece, high) for _, _, _, high, piece in found], length):
                    _, text_id, at, high, _ = found[i]
                    yield text_id, at - high + start, at - high + end
        return _batches(rows(), SPAN)
    return run


def _survey(rows: DataFrame) -> DataFrame:
    """The different covers of each core that occurs more than once.

    ``copies`` counts the places with that cover, ``kinds`` the covers of the
    core; ``first`` is one of the places.
    """
    covers = stage(rows.groupBy("core", "cover").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_id", "at", "low", "high")).alias("first")), "covers")
    cores = covers.groupBy("core").agg(F.count("*").alias("kinds"), F.max("copies").alias("most"))
    repeated = stage(cores.where("kinds > 1 OR most > 1").select("core", "kinds"), "cores")
    return stage(covers.join(repeated, "core"), "repeated-covers")


def _whole(rows: DataFrame, survey: DataFrame, length: int) -> DataFrame:
    """What places with copies cover."""
    return rows.join(survey.where("copies > 1").select("core", "cover"), ["core", "cover"], "left_semi").select(
        "text_id", (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + length).alias("end"))


def _repeated_spans(texts: DataFrame, length: int, group: int) -> DataFrame:
    """``text_id, start, end``: bytes that repeated strings cover; spans may overlap."""
    rows = stage(texts.where(F.length("text") >= length).mapInArrow(_find_places(length), from_arrow_schema(PLACE)), "places")
    survey = _survey(rows)
    found = [_whole(rows, survey, length)]
    wanted = survey.where("kinds > 1").select("first.*", "core", "cover", "kinds")
    by_text = wanted.groupBy("text_id").agg(F.collect_list(F.struct("at", "low", "high", "core", "cover")).alias("places"))
    pieces = stage(texts.join(by_text, "text_id").mapInArrow(_cut_pieces(length), from_arrow_schema(PIECE)), "pieces")
    width = _widest(length)
    while True:
        kinds = survey.where("kinds > 1").groupBy("core").agg(F.max("kinds").alias("kinds"))
        crowded = stage(kinds.where(F.col("kinds") > group).select("core"), "crowded")
        few = pieces.join(crowded, "core", "left_anti").select("core", "text_id", "at", "high", "piece")
        found.append(few.repartition("core").sortWithinPartitions("core").mapInArrow(
            _sort_pieces(length), from_arrow_schema(SPAN)))
        if crowded.isEmpty():
            return stage(reduce(DataFrame.unionAll, found), "repeated-spans")
        width = -(-width // 8)
        rows = stage(pieces.join(crowded, "core", "left_semi").select(*pieces.columns)
                     .mapInArrow(_split_pieces(width, length), from_arrow_schema(PIECE)), "cells")
        survey = _survey(rows)
        found.append(_whole(rows, survey, length))
        one_each = survey.where("kinds > 1").select("first.*", "core")
        pieces = stage(rows.join(one_each, one_each.columns, "left_semi").select(*rows.columns), "pieces")


def _cut_out(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for i in range(0, whole.num_rows, 1000):
            batch = whole.slice(i, 1000)
            merged, kept = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                runs: list[dict] = []
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], end)
                    else:
                        runs.append({"start": start, "end": end})
                cuts = [0, *(x for r in runs for x in r.values()), len(text)]
                merged.append(runs)
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(schema.field(0).type), pa.array(map(len, batch["text"].to_pylist()), pa.int64()),
                 pa.array(merged, schema.field(2).type), pa.array(kept, schema.field(3).type)], schema=schema)


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   group: int = GROUP) -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes found anywhere else too.

    Texts count as UTF-8 bytes; strings never reach over the end of a text, may
    overlap, and are judged on the input.  Returns one row per document:
    ``doc_id``, ``n_bytes``, ``spans`` (what was removed: start and end, in
    order, apart from each other) and ``kept`` (the remaining bytes, joined; as
    binary, because a cut may fall inside a character).

    NULL counts as the empty text; texts shorter than ``length`` stay whole.
    Of equal texts none is spared, repeated rows included.  An empty table gives
    no rows.  ``length`` must be at least 32.  Only the two named columns are
    read, so others cannot clash.  ``group`` bounds what one task sorts at a
    time, not what is found.
    """
    if length < 32:
        raise ValueError("length must be at least 32 bytes")
    text = whole_text(text_col)
    texts = docs.select(F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("-")), F.lit(":"), text))).alias("text_id"),
                        F.col(id_col).alias("doc_id"), text.cast("binary").alias("text"))
    spans = _repeated_spans(texts.select("text_id", "text"), length, group)
    by_text = spans.distinct().groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    out = T.StructType([T.StructField("doc_id", texts.schema["doc_id"].dataType)] + T.StructType.fromDDL(
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary").fields)
    arrow = to_arrow_schema(out)
    return texts.join(by_text, "text_id", "left").select("doc_id", "text", "spans").mapInArrow(lambda b: _cut_out(b, arrow), out)
