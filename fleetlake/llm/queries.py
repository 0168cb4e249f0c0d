"""The operators applied to the tables of one folder, with production settings.

Every function takes a session and the folder that holds ``documents.parquet``
(and ``labels.parquet`` where labels are learnt) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.documents import documents
from fleetlake.llm.exact_dedup import exact_groups
from fleetlake.llm.infilling import fill_in_middle, restored
from fleetlake.llm.licenses import scan_licenses
from fleetlake.llm.lm_scoring import score_texts
from fleetlake.llm.merkle import fold_proof, merkle_manifest, row_digest
from fleetlake.llm.mixing import cycling_weights, mixing_plan
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.quality_classifier import classify_quality
from fleetlake.llm.quality_rules import quality_rules
from fleetlake.llm.secrets import scan_secrets, summarize_secrets
from fleetlake.llm.simhash import simhash_groups
from fleetlake.llm.suffix_dedup import remove_repeats
from fleetlake.llm.toxicity import score_toxicity
from fleetlake.session import new_run_dir
from fleetlake.sources.tables import read_table

#: Start and end weight of the sources in turn; their means are 5, 2 and 1.
SCHEDULES = [(6.0, 4.0), (2.0, 2.0), (0.5, 1.5)]


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(documents(spark, root), words_per_shingle=4, max_bits=4)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures, shared boilerplate and the verdict for every document."""
    return quality_rules(documents(spark, root))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 4096 words."""
    return pack_documents(documents(spark, root))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_groups(documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words every document gives to a mix with weights 5, 2, 1 in turn."""
    docs = documents(spark, root)
    return mixing_plan(docs, cycling_weights(docs, SCHEDULES), max_repeats=3)


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    return summarize_secrets(scan_secrets(documents(spark, root), new_run_dir(spark, "secret-ledger")))


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(documents(spark, root))


def _labels(spark: SparkSession, root: str, folds: int, held_out: int) -> tuple[DataFrame, Column]:
    """Labels outside the held-out fold, and the test for that fold."""
    in_fold = F.crc32(F.col("doc_id").cast("string")) % folds == held_out
    return read_table(spark, root, "labels").where(~in_fold), in_fold


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    labels, held_out = _labels(spark, root, 4, 2)
    return classify_quality(documents(spark, root), labels.select("doc_id", "quality")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    labels, held_out = _labels(spark, root, 5, 0)
    return score_toxicity(documents(spark, root), labels.select("doc_id", "toxic")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is not learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(documents(spark, root), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice."""
    spans = F.col("spans")
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(documents(spark, root), length=400).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle proof for every document, tried on a copy in which half the texts lost their line breaks."""
    columns = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = row_digest(columns | {"text": F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))})
    manifest = merkle_manifest(documents(spark, root), row_digest(columns), keep={"found": found})
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                           fold_proof(F.col("found"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored again."""
    return fill_in_middle(documents(spark, root)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"))
