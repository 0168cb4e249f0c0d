"""From raw documents to packed training sequences.

``run`` filters the table ``documents`` by quality rules, drops exact and near
copies, mixes the sources to their weights and packs what is left.  Each
stage writes its result as Parquet under ``spark.checkpoint.dir`` before the
next one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm.documents import documents
from fleetlake.llm.exact_dedup import drop_copies
from fleetlake.llm.mixing import cycling_weights, mix_documents
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.quality_rules import clean_documents
from fleetlake.llm.queries import SCHEDULES
from fleetlake.llm.simhash import drop_near_copies
from fleetlake.sources.staging import stage


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove boilerplate lines and reject short, repetitive and depleted documents."""
    return clean_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_copies(docs, words_per_shingle=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and order documents so that sources reach their weights."""
    return mix_documents(docs, cycling_weights(docs, SCHEDULES), max_repeats=3)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [("quality rules", quality), ("exact copies", exact_copies), ("near copies", near_copies),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of one folder."""
    docs = documents(spark, root)
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), name.replace(" ", "-"))
    return docs
