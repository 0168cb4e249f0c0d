"""Secrets in every version of every file, scanning each content only once.

A text is addressed by its SHA-256.  A ledger in shared storage records which
rule versions have scanned which content and what they found.  A run scans
only pairs of content and rule version that the ledger lacks, appends them,
and joins the findings of each content to all rows that hold it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.documents import whole_text
from fleetlake.sources.staging import stage


class Rule(NamedTuple):
    """Leftmost, non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return f"{self.kind}:{self.group}:{self.least}:{self.pattern}"


BASE_RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULES = BASE_RULES + (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
)

SPANS = "array<struct<start: long, end: long, version: string>>"
FINDINGS = "array<struct<start: long, rank: int, kind: string, end: long>>"


def find_spans(text: Column, rule: Rule) -> Column:
    """The rule's matches with their places in characters.

    The texts between matches and the matches themselves, in turn, make up the
    whole text, so their lengths give every place.
    """
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    steps = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(hits)).alias("gap"), hits.alias("hit"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.version).alias("version"))
        keep = F.length(part["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(steps, begin, step)["spans"]).otherwise(F.array().cast(SPANS))


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger so far; one without rows if nothing was written yet."""
    try:
        return spark.read.parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], f"blob string, versions array<string>, spans {SPANS}")


def scan_secrets(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, ``blob`` and ``spans``, ordered by start and then by rule.

    ``ledger`` is a folder in shared storage; give the same one on each run to
    scan only what is new.  A NULL text counts as empty.  Repeated rows each
    get the findings.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text")).withColumn("blob", F.sha2("text", 256))
    paths = stage(texts.select("doc_id", "blob"), "secret-paths")
    versions = F.array(*[F.lit(r.version) for r in rules])
    seen = _read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("versions")).alias("seen"))
    missing = F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>")))
    todo = (paths.groupBy("blob").agg(F.min("doc_id").alias("first_id")).join(seen, "blob", "left")
            .select(F.col("blob").alias("new_blob"), "first_id", missing.alias("versions")).where(F.size("versions") > 0))
    # Only the first document of each new content is scanned.
    fresh = texts.join(todo, texts["doc_id"].eqNullSafe(todo["first_id"]) & (texts["blob"] == todo["new_blob"]))
    found = [F.when(F.array_contains("versions", r.version), find_spans(F.col("text"), r)).otherwise(F.array().cast(SPANS))
             for r in rules]
    fresh.select("blob", "versions", F.concat(*found).alias("spans")).write.mode("append").parquet(ledger)

    # The order and names of rules are those of this run, whoever wrote the ledger.
    rank = lambda s: (F.array_position(versions, s["version"]) - 1).cast("int")
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    current = F.transform(F.filter("spans", lambda s: F.array_contains(versions, s["version"])), lambda s: F.struct(
        s["start"].alias("start"), rank(s).alias("rank"), F.get(kinds, rank(s)).alias("kind"), s["end"].alias("end")))
    findings = (_read_ledger(spark, ledger).where(F.size("spans") > 0).groupBy("blob")
                .agg(F.array_distinct(F.flatten(F.collect_set(current))).alias("spans")))
    return paths.join(findings, "blob", "left").select(
        "doc_id", "blob", F.array_sort(F.coalesce("spans", F.array().cast(FINDINGS))).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarize_secrets(found: DataFrame) -> DataFrame:
    """Count the findings of the base rules and write all spans as text."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"), "blob")
