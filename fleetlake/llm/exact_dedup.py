"""Exact duplicates through an extendible-hash index of texts.

Every text has a 64-bit key.  A directory over the first bits of the key says
which bucket holds it: it starts with one bucket, and while a bucket has too
many texts that bucket splits in two, doubling the directory when needed.
Each bucket covers one range of keys and has one owner task, which gets the
texts of its range in key order, chains those whose keys are equal, compares
their bytes and writes one entry per text to the index in the shared folder.

Every task first chains the texts it reads itself, so a text that stands in a
third of all rows reaches its owner as one entry per task, not per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlake.llm.documents import numbered_columns, one_spaced, whole_text
from fleetlake.sources.staging import stage

#: The directory doubles at most this often, so it never exceeds 65,536 entries.
DEPTH = 16


def directory(texts_per_cell: dict[int, int], bucket_size: int, depth: int = DEPTH) -> list[int]:
    """The bucket of each of the ``2**depth`` ranges of keys, numbered in key order.

    A bucket that is still too full at full depth stays whole; that costs its
    owner time, not correctness.
    """
    cells = [texts_per_cell.get(i, 0) for i in range(1 << depth)]
    todo, buckets = [(0, 1 << depth)], []
    while todo:
        start, width = todo.pop()
        if width > 1 and sum(cells[start:start + width]) > bucket_size:
            half = width // 2
            todo += [(start + half, half), (start, half)]
        else:
            buckets.append((start, width))
    return [n for n, (_, width) in enumerate(buckets) for _ in range(width)]


def chain_texts(entries: DataFrame) -> DataFrame:
    """Merge the entries of equal texts within each partition.

    Entries have ``key``, ``text`` (binary), ``keep_id`` and ``group_size``.
    They are read in key order, so only the different texts of one key are
    in memory.
    """
    schema = to_arrow_schema(entries.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, chain = None, {}
        for batch in batches:
            done = []
            for key, text, keep, size in zip(*(column.to_pylist() for column in batch.columns)):
                if key != current:
                    done += [(current, t, *entry) for t, entry in chain.items()]
                    current, chain = key, {}
                least, total = chain.get(text, (None, 0))
                chain[text] = (min((i for i in (least, keep) if i is not None), default=None), total + size)
            if done:
                yield table(done)
        if chain:
            yield table([(current, t, *entry) for t, entry in chain.items()])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return entries.sortWithinPartitions("key").mapInArrow(run, entries.schema)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 bucket_size: int = 10_000, key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal when they are identical after every run of white space
    becomes one space.  Returns ``doc_id``, ``keep_id`` (the smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the spaced text.
    NULL counts as the empty text.  Rows repeated with the same id all say the
    same; a group whose ids are all NULL keeps NULL.  An empty table gives no
    rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), one_spaced(whole_text(text_col)).alias("text")) \
        .withColumn("key", key(F.col("text")).cast("long"))
    keyed = stage(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "text-keys")
    cell = F.shiftrightunsigned("key", 64 - DEPTH).cast("int")
    full = {r.cell: r["count"] for r in keyed.select("key").distinct().groupBy(cell.alias("cell")).count().collect()}
    bucket_of = directory(full, bucket_size)
    owners = F.broadcast(docs.sparkSession.createDataFrame(pa.table({"cell": range(len(bucket_of)), "bucket": bucket_of})))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("cell", cell).join(owners, "cell").drop("cell")

    entries = chain_texts(texts.select("key", F.col("text").cast("binary").alias("text"), F.col("doc_id").alias("keep_id"),
                                       F.lit(1).cast("long").alias("group_size")))
    owned = chain_texts(placed(entries).repartitionById(bucket_of[-1] + 1, F.col("bucket").cast("int")).drop("bucket"))
    index = stage(placed(owned.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")), "text-index")
    return placed(keyed).join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without exact copies: one row of each text, with all its columns.

    The row with the smallest id stays; of rows that repeat its id and text,
    any one.  An empty table gives no rows.
    """
    names = docs.columns
    docs, (id_col, text_col) = numbered_columns(docs, id_col, text_col)
    keep = exact_groups(docs, id_col, text_col, **options).where("kept") \
        .select(F.col("keep_id").alias("_keep_id"), F.col("text_sha256").alias("_kept_sha256")).distinct()
    marked = docs.withColumn("_text_sha256", F.sha2(one_spaced(whole_text(text_col)), 256))
    return (marked.join(keep, marked[id_col].eqNullSafe(keep["_keep_id"]) & (marked["_text_sha256"] == keep["_kept_sha256"]), "left_semi")
            .dropDuplicates([id_col, "_text_sha256"]).select(*docs.columns).toDF(*names))
