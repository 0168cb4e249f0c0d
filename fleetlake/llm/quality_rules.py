"""Quality rules: text repetition, and lines that many documents of a host share.

A line that more than the share ``max_share`` of a host's different texts
contain is taken for boilerplate (menus, notices, footers) everywhere but in the
first document that has it.  The share makes the rule act alike on small and
large hosts; up to ``max_documents`` texts may always have a line in common.
A document left with fewer than ``min_words`` words is rejected, as any text of
that length is.  Exact copies of a text count once, so that being copied does not
condemn a text, and its first holder always keeps it.
``clean_documents`` applies both decisions: boilerplate lines leave the texts
and rejected documents leave the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.documents import lower_ascii, map_texts, numbered_columns, one_spaced, whole_text
from fleetlake.sources.staging import stage

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
#: The seed of Spark's ``xxhash64``, so that keys of texts and lines agree with it.
SEED = 42


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found at least twice."""
    windows = list(zip(*(words[i:] for i in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, upto = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + width - max(i, upto)
            upto = i + width
    return covered


def measures(text: bytes) -> Iterable[tuple]:
    """Counts for the rules, and hash and length of each normalised line."""
    words = text.split()
    lines, seen, repeated = [], set(), 0
    for line in text.split(b"\n"):
        inside = line.split()
        if inside:
            repeated += line in seen
            seen.add(line)
            lines.append((_signed(xxhash.xxh64_intdigest(b" ".join(inside).lower(), SEED)), len(inside)))
    letters = b"".join(words).decode("utf-8", "replace")
    yield (len(words), len(letters), sum(text.count(SYMBOLS[i:i + 1]) for i in range(len(SYMBOLS))), repeated,
           repeated_words(words), _signed(xxhash.xxh64_intdigest(text, SEED)), lines)


def host_key(host: Column) -> Column:
    """The host as text that is never NULL; NULL is a host of its own."""
    return F.coalesce(F.concat(F.lit("="), host.cast("string")), F.lit(""))


def without_lines(text: Column, keys: Column) -> Column:
    """The text without the lines that have one of the keys."""
    key = lambda line: F.xxhash64(F.trim(lower_ascii(one_spaced(line))))
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(keys, key(line))), "\n")


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  max_documents: int = 5, max_share: float = 0.06, min_words: int = 20,
                  max_repeated: float = 0.3) -> DataFrame:
    """One row per document with its measures and whether it is kept.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than
    ``min_words`` words, or more than the share ``max_repeated`` of them in
    repeated windows), ``kept``, ``n_shared_words`` (words in lines above the
    limit), ``shared_lines`` (their keys), ``host_key`` and ``text_key``.  A NULL text has no words and fails; a NULL host
    is a host of its own.  Repeated rows each get the same answer.
    """
    measured = stage(map_texts(
        docs, {"doc_id": id_col, "host": host_col}, text_col, lambda: measures,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, text_key long, "
        "lines array<struct<line: long, words: int>>")
        .withColumn("host", host_key(F.col("host"))), "measures")
    texts = measured.groupBy("host", "text_key").agg(F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines"))
    lines = (texts.select("host", "text_key", "doc_id", F.inline("lines"))
             .groupBy("host", "line", "text_key", "doc_id").agg(F.sum("words").alias("words")))
    hosts = measured.select("host", "text_key").distinct().groupBy("host").agg(F.count("*").alias("n_texts"))
    shared = (lines.groupBy("host", "line").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key")).alias("first"))
              .where(F.col("n") > max_documents).join(hosts, "host").where(F.col("n") > F.col("n_texts") * F.lit(max_share))
              .select("host", "line", F.col("first.text_key").alias("first_key")))
    removed = (lines.join(shared, ["host", "line"]).where("text_key <> first_key")
               .groupBy("host", "text_key").agg(F.sum("words").alias("n_shared_words"), F.collect_set("line").alias("shared_lines")))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(max_repeated))
    judged = measured.join(removed, ["host", "text_key"], "left").withColumns(
        {"n_shared_words": F.coalesce("n_shared_words", F.lit(0).cast("long")), "base_failed": failed})
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("n_words") - F.col("n_shared_words") >= min_words)).alias("kept"),
        "n_shared_words", F.coalesce("shared_lines", F.array().cast("array<long>")).alias("shared_lines"),
        F.col("host").alias("host_key"), "text_key")


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    **options) -> DataFrame:
    """The documents that the quality rules keep, without boilerplate lines, with all their columns.

    Texts without such lines stay as they are, to the byte.  A NULL text has no
    words and goes; a NULL host is a host of its own.  An empty table gives no rows.
    """
    names = docs.columns
    docs, (id_col, text_col, host_col) = numbered_columns(docs, id_col, text_col, host_col)
    judged = quality_rules(docs, id_col, text_col, host_col, **options)
    # Most documents need no change, so only the others take part in the join.
    changed = (judged.where(~F.col("kept") | (F.size("shared_lines") > 0)).dropDuplicates(["doc_id", "host_key", "text_key"])
               .select(F.col("doc_id").alias("_id"), F.col("host_key").alias("_host"), F.col("text_key").alias("_key"),
                       F.col("kept").alias("_kept"), F.col("shared_lines").alias("_lines")))
    same = (docs[id_col].eqNullSafe(changed["_id"]) & (host_key(docs[host_col]) == changed["_host"])
            & (F.xxhash64(whole_text(docs[text_col])) == changed["_key"]))
    text = F.when(F.size("_lines") > 0, without_lines(docs[text_col], F.col("_lines"))).otherwise(docs[text_col])
    return (docs.join(changed, same, "left").where(F.coalesce("_kept", F.lit(True)))
            .select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns]).toDF(*names))
