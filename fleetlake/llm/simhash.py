"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits must agree
to within ``max_bits // PARTS`` bits in one of three parts.  Each part has a
covering code of anchor points (joined Hamming codes), so every value lies
close to an anchor, its home.  A fingerprint is sent to its home and to every
anchor that a value within the allowed distance could have as home.  Two near
fingerprints therefore always meet at an anchor, where whole fingerprints are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.components import connected_components
from fleetlake.llm.documents import map_texts, numbered_columns, whole_text
from fleetlake.sources.staging import stage

SEED = 42
#: First bit of each part and the lengths of the Hamming codes that cover it.
PARTS = ((0, (15, 7)), (22, (15, 3, 3)), (43, (15, 3, 3)))
#: An anchor with more fingerprints than this is split over several tasks.
MAX_AT_ANCHOR = 65_536


def fingerprint(text: bytes, words_per_shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    shingles = zip(*(words[i:] for i in range(width)))
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), "<u8", len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``bits`` for every row; texts without words have bits 0."""
    return map_texts(docs, {"doc_id": id_col}, text_col,
                     lambda: lambda text: [(fingerprint(text, words_per_shingle),)], "bits long")


def homes(values: np.ndarray, first: int, lengths: tuple[int, ...]) -> np.ndarray:
    """The anchor nearest to each fingerprint in the part that starts at bit ``first``."""
    out = np.zeros_like(values)
    at = first
    for n in lengths:
        wrong = np.zeros_like(values)
        for i in range(n):
            wrong ^= ((values >> np.uint64(at + i)) & np.uint64(1)) * np.uint64(i + 1)
        block = (values >> np.uint64(at)) & np.uint64((1 << n) - 1)
        fix = np.where(wrong > 0, np.uint64(1) << (np.maximum(wrong, np.uint64(1)) - np.uint64(1)), np.uint64(0))
        out |= (block ^ fix) << np.uint64(at - first)
        at += n
    return out


def anchors(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, fingerprint and whether it is the home, for all anchors to visit."""
    found = []
    for k, (first, lengths) in enumerate(PARTS):
        bits = range(first, first + sum(lengths))
        flips = [sum(1 << b for b in some) for n in range(1, max_bits // len(PARTS) + 1) for some in combinations(bits, n)]
        home = homes(values, first, lengths)
        near = np.stack([home, *(homes(values ^ np.uint64(f), first, lengths) for f in flips)], axis=1)
        near.sort(axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, _ = np.nonzero(new)
        mark = np.uint64(k << 60)
        found += [(near[new] | mark, values[row], np.zeros(len(row), bool)), (home | mark, values, np.ones(len(values), bool))]
    return tuple(np.concatenate(x) for x in zip(*found))


def _spread(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(values), 4096):
                anchor, bits, home = anchors(values[i:i + 4096], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(bits.view(np.int64)),
                                                  pa.array(home)], names=["anchor", "bits", "home"])
    return run


def near_pairs(home: np.ndarray, there: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links between near fingerprints at one anchor, enough to connect all of them.

    Few links are returned as they are.  In a dense group only a spanning tree
    is: a fingerprint once reached is not compared again as a target, so the
    work stays near the size of the group.
    """
    if len(home) * len(there) <= 1 << 20:
        a, b = np.nonzero(np.bitwise_count(home[:, None] ^ there[None, :]) <= max_bits)
        if len(a) <= 4 * (len(home) + len(there)):
            other = home[a] != there[b]
            return [np.stack([home[a][other], there[b][other]])]
    nodes = np.concatenate([home, there])
    is_home = np.arange(len(nodes)) < len(home)
    left = {True: np.arange(len(home)), False: np.arange(len(home), len(nodes))}
    reached = np.zeros(len(nodes), bool)
    links = []
    for seed in range(len(home)):
        if reached[seed]:
            continue
        reached[seed] = True
        waiting = [seed]
        while waiting:
            x = waiting.pop()
            side = not is_home[x]  # links run between a home and any fingerprint
            rest = left[side]
            rest = rest[~reached[rest]] if reached[rest].any() else rest
            near = np.bitwise_count(nodes[rest] ^ nodes[x]) <= max_bits
            hit = rest[near]
            left[side] = rest[~near]
            reached[hit] = True
            links.append(np.stack([np.full(len(hit), nodes[x]), nodes[hit]]))
            waiting.extend(hit.tolist())
    return links


def _compare(max_bits: int):
    def close(cells: list[np.ndarray], bits: list[np.ndarray], home: list[np.ndarray]) -> pa.RecordBatch:
        cell, value, at_home = np.concatenate(cells), np.concatenate(bits).view(np.uint64), np.concatenate(home)
        edges = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]).any(axis=1), True])
        links = [np.zeros((2, 0), np.uint64)]
        for i, j in zip(edges[:-1], edges[1:]):
            links += near_pairs(value[i:j][at_home[i:j]], value[i:j][~at_home[i:j]], max_bits)
        pairs = np.concatenate(links, axis=1)
        pairs = np.unique(np.sort(pairs[:, pairs[0] != pairs[1]], axis=0), axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
            bits, home = batch.column(3).to_numpy(zero_copy_only=False), batch.column(4).to_numpy(zero_copy_only=False)
            last = int(np.flatnonzero((cell != cell[-1]).any(axis=1))[-1]) + 1 if (cell != cell[-1]).any() else 0
            if held[0] and (last or (held[0][-1][-1] != cell[0]).any()):
                for part, x in zip(held, (cell, bits, home)):
                    part.append(x[:last])
                yield close(*held)
                held = ([], [], [])
            elif last:
                yield close([cell[:last]], [bits[:last]], [home[:last]])
            for part, x in zip(held, (cell, bits, home)):
                part.append(x[last:])
        if held[0]:
            yield close(*held)
    return run


def near_links(values: DataFrame, max_bits: int = 4, max_at_anchor: int = MAX_AT_ANCHOR) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``bits`` within ``max_bits`` of each other.

    An anchor with more than ``max_at_anchor`` fingerprints becomes a square of
    cells: homes are dealt to rows, the others to columns, and each cell
    compares one row with one column, so every pair still meets once.
    """
    spread = values.mapInArrow(_spread(max_bits), "anchor long, bits long, home boolean")
    full = (spread.groupBy("anchor").count().where(F.col("count") > max_at_anchor)
            .select("anchor", F.ceil(F.col("count") / max_at_anchor).cast("int").alias("n")))
    lot = F.pmod(F.xxhash64("bits"), F.coalesce("n", F.lit(1))).cast("int")
    every = F.sequence(F.lit(0), F.coalesce("n", F.lit(1)) - 1)
    cells = (spread.join(full, "anchor", "left")
             .select("anchor", "bits", "home", lot.alias("lot"), F.explode(every).alias("other"))
             .select("anchor", F.when(F.col("home"), F.col("lot")).otherwise(F.col("other")).alias("r"),
                     F.when(F.col("home"), F.col("other")).otherwise(F.col("lot")).alias("c"), "bits", "home"))
    return (cells.repartition("anchor", "r", "c").sortWithinPartitions("anchor", "r", "c")
            .mapInArrow(_compare(max_bits), "a long, b long"))


def _rooted(marked: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """``bits``, their aggregate ``first`` and ``root``, which near fingerprints share."""
    if max_bits // len(PARTS) > 2:
        raise ValueError("anchors are laid out for at most 8 differing bits")
    values = marked.groupBy("bits").agg(first.alias("first"))
    roots = connected_components(near_links(values.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    return values.join(roots, "bits", "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document with its fingerprint and near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that a chain of links reaches.  A NULL
    text counts as empty; texts without words have fingerprint zero and link
    like any other.  Repeated rows each keep their row; a NULL id is never the
    smallest unless a group has no other.  An empty table gives no rows.
    """
    marked = stage(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    rooted = _rooted(marked, F.min("doc_id"), max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("bits", "component_id")
    return marked.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Rows without an id cannot be named and stay, one of each text.  Different
    texts under one id are told apart by their hashes.  An empty table gives no rows.
    """
    names = docs.columns
    docs, (id_col, text_col) = numbered_columns(docs, id_col, text_col)
    keyed = docs.withColumn("_key", F.xxhash64(whole_text(text_col)))
    marked = stage(map_texts(keyed, {"doc_id": id_col, "text_key": "_key"}, text_col,
                             lambda: lambda text: [(fingerprint(text, words_per_shingle),)], "bits long"), "fingerprints")
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    keep = (_rooted(marked, F.min(named), max_bits).groupBy("root").agg(F.min("first").alias("first"))
            .where("first is not null").select("first.doc_id", "first.text_key")
            .union(marked.where("doc_id is null").select("doc_id", "text_key"))
            .withColumnsRenamed({"doc_id": "_keep_id", "text_key": "_keep_key"}))
    return (keyed.join(keep, keyed[id_col].eqNullSafe(keep["_keep_id"]) & (keyed["_key"] == keep["_keep_key"]), "left_semi")
            .dropDuplicates([id_col, "_key"]).select(*docs.columns).toDF(*names))
