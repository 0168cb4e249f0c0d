"""Landing feed topics as append-only Parquet lake tables, exactly once.

Layout under a lake root (local path, HDFS or object store URI):

* ``data/<feed>_data``         the feed's Parquet table (file sink);
* ``checkpoints/<feed>_data``  the query's offsets and commit log;
* ``tables/<feed>_data``       what maintenance made of the table, if any ran:
  its manifest and the files that replace landed ones.

The file sink commits each micro-batch's files to ``_spark_metadata`` after
writing them, and the checkpoint records which offsets each batch read, so
a stop at any point followed by a restart lands every message exactly once.
A sink folder paired with a fresh checkpoint would silently skip batch
numbers it has already seen, so that pairing is refused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetlake.feeds import FEEDS, Feed
from fleetlake.operators.ingest import parse_records
from fleetlake.session import use_utc
from fleetlake.sources.broker import read_log_stream
from fleetlake.sources.file_table import FileTable
from fleetlake.streaming.runner import run_to_end, stop_all, with_trigger


@dataclass(frozen=True)
class LakeLayout:
    root: str

    def data(self, feed: Feed | str) -> str:
        return f"{self.root}/data/{_table(feed)}"

    def checkpoint(self, feed: Feed | str) -> str:
        return f"{self.root}/checkpoints/{_table(feed)}"

    def table(self, spark: SparkSession, feed: Feed) -> FileTable:
        """The feed's table as files that maintenance can replace while the landing goes on."""
        complete = StructType(feed.schema("complete").fields + [
            StructField(c, DoubleType()) for c in feed.columns("complete") if c in ("latitude", "longitude")])
        return FileTable(spark, f"{self.root}/tables/{feed.table}",
                         {"declared": feed.schema("declared"), "complete": complete}, self.data(feed))


def _table(feed: Feed | str) -> str:
    return feed.table if isinstance(feed, Feed) else feed


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file system that Spark would use for ``path`` has it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def check_pairing(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Refuse to append to a landed table with a checkpoint it was not landed with."""
    if (path_exists(spark, f"{sink}/_spark_metadata")
            and not path_exists(spark, f"{checkpoint}/offsets")):
        raise ValueError(f"{sink} was landed with another checkpoint; use a new lake path "
                         f"or its own checkpoint, not {checkpoint}")


def feed_stream(spark: SparkSession, source: str, feed: Feed, profile: str = "declared",
                keep: tuple[str, ...] = (), max_files_per_trigger: int | None = None,
                max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A feed's topic as a stream of parsed records.

    ``keep`` names envelope columns to carry along; the broker time then
    comes along as ``broker_timestamp``.
    """
    use_utc(spark)
    msgs = read_log_stream(spark, source, [feed.topic],
                           max_files_per_trigger=max_files_per_trigger,
                           max_offsets_per_trigger=max_offsets_per_trigger)
    if keep:
        msgs = msgs.withColumnRenamed("timestamp", "broker_timestamp")
        keep = tuple(dict.fromkeys((*keep, "broker_timestamp")))
    # Named after the feed, so columns can be qualified as <feed>.<column>.
    return parse_records(msgs, feed, profile, keep=keep).alias(feed.name)


def start_landing(spark: SparkSession, source: str, layout: LakeLayout, feed: Feed,
                  trigger: str | None = None, partition_by: tuple[str, ...] = (),
                  records: DataFrame | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start landing one feed's records into its lake table, under the columns it has by now."""
    sink, ckpt = layout.data(feed), layout.checkpoint(feed)
    check_pairing(spark, sink, ckpt)
    if records is None:
        records = feed_stream(spark, source, feed, layout.table(spark, feed).profile,
                              max_files_per_trigger=max_files_per_trigger)
    records = records.withWatermark("timestamp", feed.watermark_delay)
    w = (records.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", ckpt).option("path", sink)
         .queryName(f"land_{feed.name}_{abs(hash(layout.root)) % 10**8}"))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return with_trigger(w, trigger).start()


def land_feeds(spark: SparkSession, source: str, layout: LakeLayout,
               feeds: tuple[Feed, ...] = FEEDS, trigger: str | None = None,
               max_files_per_trigger: int | None = None) -> None:
    """Land every feed with one query each; a failure of any query fails the job."""
    queries: list[StreamingQuery] = []
    try:
        for f in feeds:
            queries.append(start_landing(spark, source, layout, f, trigger,
                                         max_files_per_trigger=max_files_per_trigger))
        run_to_end(queries)
    finally:
        stop_all(queries)  # also when a later feed could not start


def read_landed(spark: SparkSession, layout: LakeLayout, feed: Feed) -> DataFrame:
    """A landed table as committed by the sink (files of failed batches are ignored)."""
    if path_exists(spark, f"{layout.root}/tables/{feed.table}/manifest"):
        return layout.table(spark, feed).read()
    return spark.read.schema(feed.schema("declared")).parquet(layout.data(feed))


def landed_counts(spark: SparkSession, layout: LakeLayout,
                  feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    parts = [read_landed(spark, layout, f).agg(F.count(F.lit(1)).alias("landed_rows"))
             .select(F.lit(f.name).alias("feed"), "landed_rows") for f in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
