"""The broker log: reading feed topics and publishing messages.

In production the log is Kafka: ``format("kafka")`` with ``subscribe`` and
``startingOffsets``.  Offline, and in tests, the log is a folder of Parquet
files with the same envelope columns (topic, partition, offset, timestamp,
key, value); the readers give both the same shape so the jobs don't care
which one they read.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
ENVELOPE_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


def is_kafka(source: str) -> bool:
    return source.startswith("kafka://")


def _kafka_servers(source: str) -> str:
    return source[len("kafka://"):]


def kafka_options(source: str, topics: list[str] | None = None, starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """The options under which Spark's Kafka source reads the topics."""
    options = {"kafka.bootstrap.servers": _kafka_servers(source), "startingOffsets": starting_offsets}
    if topics:
        options["subscribe"] = ",".join(topics)
    else:
        options["subscribePattern"] = ".*_topic"
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def session_kafka_options(spark: SparkSession) -> dict[str, str]:
    """Further source options, as set by ``spark.fleetlake.kafka.<option>``."""
    prefix = "spark.fleetlake.kafka."
    return {k[len(prefix):]: v for k, v in spark.conf.getAll.items() if k.startswith(prefix)}


def replay_offsets(topic: str, starts: dict[int, int], partitions: int) -> str:
    """Starting offsets of a topic as Kafka takes them: every partition listed.

    -2 stands for the earliest offset.
    """
    unknown = [p for p in starts if not 0 <= p < partitions]
    if unknown:
        raise ValueError(f"{topic} has partitions 0 to {partitions - 1}, not {unknown}")
    return json.dumps({topic: {str(p): starts.get(p, -2) for p in range(partitions)}})


def read_log_stream(spark: SparkSession, source: str, topics: list[str] | None = None,
                    starting_offsets: str = "earliest",
                    max_files_per_trigger: int | None = None,
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of broker messages with the full envelope.

    ``source`` is ``kafka://host:port,...`` or a path to Parquet log files (a
    folder, a file glob or a single file).  Without a rate limit
    (``max_offsets_per_trigger`` for Kafka, ``max_files_per_trigger`` for
    files), the first micro-batch takes the whole backlog.
    """
    if is_kafka(source):
        df = spark.readStream.format("kafka").options(
            **session_kafka_options(spark),
            **kafka_options(source, topics, starting_offsets, max_offsets_per_trigger)).load()
    else:
        r = spark.readStream.schema(ENVELOPE).format("parquet")
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = r.load(_stream_path(source))
        if topics:
            df = df.where(F.col("topic").isin(topics))
    return df.select(*ENVELOPE_COLUMNS)


def _stream_path(source: str) -> str:
    """A file stream needs a folder or a glob; a single file is read via a glob."""
    if source.endswith(".parquet"):
        return source[:-len(".parquet")] + ".parq*"
    return source


def publish_messages(messages: DataFrame, target: str) -> None:
    """Publish (topic, key, value) messages, at least once.

    To Kafka with ``kafka://servers``; otherwise appended as Parquet files
    partitioned by topic under ``target``.
    """
    if is_kafka(target):
        (messages.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", _kafka_servers(target)).save())
        return
    messages.select("topic", "key", "value").write.mode("append").partitionBy("topic") \
        .parquet(target)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Messages published to a Parquet target, as (topic, key, value)."""
    return spark.read.parquet(target).select("topic", "key", "value")
