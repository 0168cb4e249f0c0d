"""Mixing sources to target weights along a curriculum.

Each source has a weight that moves in a straight line from the start of
training to its end.  The mean weight sets how many words the source gives in
all.  Its documents are laid end to end, again and again until those words
are reached; the word at which a document begins is found on the source's
integrated schedule, and the point in time where that many words are due is
the document's position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.documents import count_words, numbered_columns, whole_text
from fleetlake.sources.staging import stage

#: Documents of one source are summed in this many lots, so no task holds a whole source.
LOTS = 4096


def _source_key(source: str) -> Column:
    """The source as text that is never NULL; NULL is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def cycling_weights(docs: DataFrame, schedules: list[tuple[float, float]], source_col: str = "source") -> DataFrame:
    """Give the sources, in order of their names and NULL last, the schedules in turn.

    Only the distinct source names are numbered in one task.
    """
    names = docs.select(F.col(source_col).alias("source")).distinct()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    pick = lambda i: F.element_at(F.array(*[F.lit(float(s[i])) for s in schedules]), turn + 1)
    return names.select("source", pick(0).alias("start_weight"), pick(1).alias("end_weight"))


def source_targets(sizes: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target``: the words that each source gives.

    The words of all sources are shared out by weight; what goes beyond
    ``max_repeats`` times a source's size is shared again among the others.
    ``sizes`` has one row per source with ``source_size`` and ``weight``.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        row = sizes.agg(F.sum("source_size").alias("all"), F.count_if(full).alias("n"),
                        F.sum(F.when(full, cap)).alias("used"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if row.n == capped or not row.weight:
            break
        capped, level = row.n, (row.all - (row.used or 0.0)) / row.weight
    return sizes.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def mixing_plan(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often and when each document is used, ordered by first position.

    ``weights`` has ``source``, ``start_weight`` and ``end_weight``; a source it
    does not name gets no words.  Returns one row per document: ``doc_id``,
    ``size`` in words, ``source_size``, ``target``, ``taken`` (words used,
    repeats counted), ``uses``, an array of ``position`` (0 to 1) and ``words``,
    and ``text_key``, the text's hash.  The last document of a source's share gives only the words
    still due.  Documents without words, or beyond their source's share, have
    no uses and come last.  Equal rows may swap their uses, nothing else
    depends on the order of rows.
    """
    sized = stage(docs.select(F.col(id_col).alias("doc_id"), _source_key(source_col).alias("source"),
                              count_words(whole_text(text_col)).alias("size"), F.xxhash64(whole_text(text_col)).alias("text_key"))
                  .withColumn("turn", F.xxhash64("doc_id", "text_key"))
                  .withColumn("lot", F.pmod("turn", F.lit(LOTS)).cast("int")), "sizes")
    lots = stage(sized.groupBy("source", "lot").agg(F.sum("size").alias("words")), "source-lots")
    given = weights.select(_source_key("source").alias("source"), F.col("start_weight").cast("double").alias("a"),
                           F.col("end_weight").cast("double").alias("b"))
    sources = (lots.groupBy("source").agg(F.sum("words").alias("source_size")).join(given, "source", "left")
               .withColumns({"weight": F.coalesce((F.col("a") + F.col("b")) / 2, F.lit(0.0)),
                             "tilt": F.coalesce((F.col("a") - F.col("b")) / F.nullif(F.col("a") + F.col("b"), F.lit(0.0)), F.lit(0.0))}))
    sources = source_targets(stage(sources, "sources"), max_repeats)

    by_lot = Window.partitionBy("source").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    before = (lots.withColumn("before", F.coalesce(F.sum("words").over(by_lot), F.lit(0))).drop("words")
              .join(sources.select("source", "source_size", "target", "tilt"), "source"))
    inside = Window.partitionBy("source", "lot").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    laid = (sized.withColumn("upto", F.sum("size").over(inside)).join(before, ["source", "lot"])
            .withColumns({"start": F.col("before") + F.col("upto") - F.col("size"), "due": F.round("target").cast("long")}))

    def use(n: Column) -> Column:
        begin = F.col("start") + n * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.col("due") - begin))
        # A source without words, or a text without words at its start, has no position.
        part = (begin + words / 2) / F.nullif(F.col("due"), F.lit(0))
        ahead = 1 + F.col("tilt")
        pace = ahead + F.sqrt(F.greatest(F.lit(0.0), ahead * ahead - 4 * F.col("tilt") * part))
        position = 2 * part / F.nullif(pace, F.lit(0.0))
        return F.struct(position.alias("position"), words.cast("long").alias("words"))

    uses = F.filter(F.array(*[use(F.lit(n)) for n in range(max_repeats)]), lambda u: u["words"] > 0)
    return (laid.withColumn("uses", uses)
            .select("doc_id", "size", "source_size", "target",
                    F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + u["words"]).alias("taken"), "uses", "text_key")
            .orderBy(F.get("uses", F.lit(0))["position"].asc_nulls_last(), "doc_id"))


def mix_documents(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents in training order, with all their columns and repeated as planned.

    Texts are used whole: the document at the end of a source's share stays if
    at least half of it is still due, and goes otherwise, whichever is nearer to
    the target.  Rows that repeat both id and text are used as one document.  An
    empty table gives no rows.
    """
    names = docs.columns
    docs, (id_col, text_col, source_col) = numbered_columns(docs, id_col, text_col, source_col)
    plan = (mixing_plan(docs, weights, max_repeats, id_col, text_col, source_col).where("taken > 0")
            .groupBy("text_key", "doc_id").agg(F.first("size").alias("_size"), F.first("uses").alias("_uses"))
            .withColumnsRenamed({"text_key": "_plan_key", "doc_id": "_plan_id"}))
    once = docs.withColumn("_key", F.xxhash64(whole_text(text_col))).dropDuplicates([id_col, "_key"])
    used = (once.join(plan, once[id_col].eqNullSafe(plan["_plan_id"]) & (once["_key"] == plan["_plan_key"]))
            .select(*docs.columns, "_size", F.inline("_uses").alias("_position", "_words")))
    return used.where(2 * F.col("_words") >= F.col("_size")).orderBy("_position", id_col).select(*docs.columns).toDF(*names)
