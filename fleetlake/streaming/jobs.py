"""Streaming jobs over the broker log.

Each job reads the log as a stream (Kafka in production, Parquet log files
offline), keeps its progress in a checkpoint and writes to a sink that
commits atomically with that progress, so a stop at any point followed by
a restart neither loses nor repeats output.  Bounded runs use the
``availableNow`` trigger; jobs whose results wait on the watermark finish
with the end-of-input markers of ``fleetlake.streaming.closing``.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.feeds import EMERGENCY, FEEDS, VEHICLE, WEATHER
from fleetlake.operators.audit import audit_feed_contract
from fleetlake.operators.ingest import COMMON, ingest_common, parse_records
from fleetlake.operators.incidents import weather_window_aggregates
from fleetlake.operators.joins import join_feeds
from fleetlake.operators.pings import pings
from fleetlake.operators.tracking import arrived
from fleetlake.session import use_utc
from fleetlake.sources.broker import ENVELOPE, read_log_stream, replay_offsets
from fleetlake.streaming.closing import END_FLAG, InputEnd, real_rows
from fleetlake.streaming.lake import LakeLayout, feed_stream, path_exists, start_landing
from fleetlake.streaming.runner import run_to_end, state_partitions, with_trigger
from fleetlake.streaming.tables import (list_dirs, read_batches, read_latest, write_batch,
                                       write_version)

# Watermark delay of the stateful jobs: readings may arrive hours late.
DEFAULT_DELAY = "6 hours"


def _sink(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
          mode: str = "append", partition_by: tuple[str, ...] = ()):
    w = (df.writeStream.format("parquet").outputMode(mode)
         .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return with_trigger(w, trigger).start()


def _run(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Run to the end of the input."""
    with state_partitions(df.sparkSession):
        query = _sink(df, path, checkpoint, trigger)
        run_to_end([query])
    return query


def _interval(spark: SparkSession, text: str) -> dt.timedelta:
    return spark.sql(f"SELECT CAST(INTERVAL {text} AS INTERVAL DAY TO SECOND)").first()[0]


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _newest_event_time(query: StreamingQuery, wait: dt.timedelta) -> dt.datetime | None:
    """The newest event time that the query has read in any run; None if it had nothing to do.

    Progress is kept for some batches only, but the watermark follows the newest
    time of all earlier ones, also over restarts.
    """
    seen = [p.eventTime for p in query.recentProgress if p.eventTime]
    return max([dt.datetime.fromisoformat(t["max"]) for t in seen if "max" in t]
               + [dt.datetime.fromisoformat(t["watermark"]) + wait for t in seen if "watermark" in t], default=None)


def _window_end(length: dt.timedelta):
    """When the window that holds an event time ends."""
    return lambda at: at + length - (at - EPOCH) % length


def _run_and_finish(run, end: InputEnd, delay: str, closes, finish: bool) -> None:
    """Run to the end of the data; with ``finish``, close what waits for more.

    ``finish`` says that the input has ended.  Without it, windows that later
    messages may still reach stay in the query's state for the next run.
    ``closes`` gives the time at which everything up to the newest event time is
    complete.  The first marker raises the watermark to that time; the second
    makes sure a batch runs under it, so every window is emitted.
    """
    query = run()
    if not finish:
        return
    wait = _interval(end.spark, delay)
    newest = _newest_event_time(query, wait)
    if newest is None:  # nothing new, but an earlier run may have been stopped before its markers
        end.mark(EPOCH)
        newest = _newest_event_time(run(), wait)
    if newest is None or newest <= EPOCH + wait:
        return
    for _ in range(2):
        end.mark(closes(newest) + wait)
        run()


# ---------------------------------------------------------------- raw topics

def read_topic(spark: SparkSession, source: str, topic: str, out_root: str,
               trigger: str | None = None) -> DataFrame:
    """Read one topic from the earliest offset into a Parquet copy of its envelope.

    The checkpoint makes a restart resume from the saved offsets.
    """
    use_utc(spark)
    msgs = read_log_stream(spark, source, [topic])
    _run(msgs, f"{out_root}/data", f"{out_root}/checkpoint", trigger)
    return spark.read.schema(ENVELOPE).parquet(f"{out_root}/data")


def replay_topic(spark: SparkSession, source: str, topic: str, starting_offsets: dict[int, int],
                 out_root: str, partitions: int | None = None) -> DataFrame:
    """Reprocess a topic from chosen offsets per partition into a fresh table.

    ``out_root`` must be new: the replay gets its own checkpoint and output.
    Partitions without a starting offset start at their earliest offset.
    With ``partitions``, the topic's partition count, Kafka skips what lies
    before the starts; otherwise those messages are read and dropped.
    """
    use_utc(spark)
    if path_exists(spark, out_root):
        raise ValueError(f"replay output {out_root} exists; a replay needs a new path")
    offsets = "earliest" if partitions is None else replay_offsets(topic, starting_offsets, partitions)
    msgs = read_log_stream(spark, source, [topic], starting_offsets=offsets)
    for partition, start in starting_offsets.items():
        msgs = msgs.where((F.col("partition") != partition) | (F.col("offset") >= start))
    _run(msgs, f"{out_root}/data", f"{out_root}/checkpoint")
    return spark.read.schema(ENVELOPE).parquet(f"{out_root}/data")


# ---------------------------------------------------------------- lake tables

def land_partitioned_by_date(spark: SparkSession, source: str, layout: LakeLayout,
                             trigger: str | None = None) -> DataFrame:
    """Land the vehicle feed partitioned by the UTC date of its event time."""
    rows = feed_stream(spark, source, VEHICLE)
    rows = rows.withColumn("event_date", F.to_date("timestamp"))
    run_to_end([start_landing(spark, source, layout, VEHICLE, trigger,
                              partition_by=("event_date",), records=rows)])
    return spark.read.schema(VEHICLE.declared + ", event_date date").parquet(
        layout.data(VEHICLE))


QUARANTINE = f"{ENVELOPE}, status string, problems array<string>"


def land_valid_messages(spark: SparkSession, source: str, layout: LakeLayout,
                        trigger: str | None = None) -> DataFrame:
    """Land messages that keep the record contract; the table of all others.

    Every table has its own query and checkpoint, so each message lands once
    in exactly one of the six tables, also over restarts.
    """
    use_utc(spark)
    topics = [f.topic for f in FEEDS]
    bad = audit_feed_contract(read_log_stream(spark, source, topics)).where("status != 'valid'")
    table = f"{layout.root}/quarantine"
    queries = [_sink(bad, table, f"{layout.root}/checkpoints/quarantine", trigger)]
    for f in FEEDS:
        valid = audit_feed_contract(read_log_stream(spark, source, [f.topic]), (f,)).where("status = 'valid'")
        queries.append(start_landing(spark, source, layout, f, trigger,
                                     records=parse_records(valid, f, "complete")))
    run_to_end(queries)
    return spark.read.schema(QUARANTINE).parquet(table)


# ---------------------------------------------------------------- stateful jobs

def dedup_within_watermark(spark: SparkSession, source: str, out_root: str,
                           delay: str = DEFAULT_DELAY, trigger: str | None = None) -> DataFrame:
    """Drop re-sent vehicle records: one row per record id within the watermark.

    Rows without id or event time cannot be matched and pass through.  State
    for an id is dropped once the watermark passes its event time.
    """
    rows = feed_stream(spark, source, VEHICLE)
    keyed = (rows.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
             .withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["id"]))
    loose = rows.where(F.col("id").isNull() | F.col("timestamp").isNull())
    _run(keyed.unionByName(loose), f"{out_root}/data", f"{out_root}/checkpoint", trigger)
    return spark.read.schema(VEHICLE.declared).parquet(f"{out_root}/data")


def weather_windows(spark: SparkSession, source: str, out_root: str,
                    delay: str = DEFAULT_DELAY, finish: bool = False) -> DataFrame:
    """Hourly weather windows per condition, each appended once when it closes."""
    rows = feed_stream(spark, source, WEATHER, "complete")
    end = InputEnd(spark, f"{out_root}/control", rows.schema)
    end.prepare()
    s = end.attach(rows).withWatermark("timestamp", delay)
    agg = s.groupBy(F.window("timestamp", "1 hour").alias("w"), "condition").agg(
        real_rows().alias("readings"), *weather_window_aggregates()[1:])
    out = agg.where("readings > 0").select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "condition", "readings", "avg_temperature", "avg_humidity",
                     "total_precipitation", "max_air_quality")

    def run():
        return _run(out, f"{out_root}/data", f"{out_root}/checkpoint")

    _run_and_finish(run, end, delay, _window_end(dt.timedelta(hours=1)), finish)
    return spark.read.parquet(f"{out_root}/data")


def join_feed_streams(spark: SparkSession, source: str, out_root: str,
                      delay: str = DEFAULT_DELAY, trigger: str | None = None) -> DataFrame:
    """The five feeds joined per device tick as they arrive.

    Every stream has a watermark on its event time and the join keys include
    it, so join state for a tick is evicted once the watermark passes it.
    """
    frames = {}
    for f in FEEDS:
        rows = feed_stream(spark, source, f, "complete")
        frames[f.name] = rows.withWatermark("timestamp", delay)
    out = join_feeds(frames)
    _run(out, f"{out_root}/data", f"{out_root}/checkpoint", trigger)
    return spark.read.parquet(f"{out_root}/data")


def _latest_ping(rows: DataFrame) -> DataFrame:
    """Newest ping per device; equal times prefer the smallest id, NULL ids last."""
    order = F.struct((-F.unix_micros("timestamp")).alias("t"), F.col("id").isNull().alias("n"),
                     F.col("id").alias("i"))
    value = F.struct("timestamp", "latitude", "longitude", "speed")
    return rows.groupBy("device_id").agg(F.min_by(value, order).alias("_p")).select(
        "device_id", "_p.timestamp", "_p.latitude", "_p.longitude", "_p.speed")


def device_sessions_stream(spark: SparkSession, source: str, out_root: str,
                           gap_s: int = 600, delay: str = DEFAULT_DELAY,
                           finish: bool = False) -> DataFrame:
    """Driving sessions per device from the live vehicle stream.

    Repeated readings of one device and event time are dropped within the
    watermark, then Spark's session windows group each device's pings; a
    session closes once the watermark passes its last ping plus the gap and
    is appended once.  The window gap is the allowed silence plus one
    microsecond, so pings exactly ``gap_s`` apart stay in one session.
    """
    rows = feed_stream(spark, source, VEHICLE, "complete")
    rows = rows.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()) \
        .select("device_id", "timestamp")
    end = InputEnd(spark, f"{out_root}/control", rows.schema)
    end.prepare()
    s = end.attach(rows).withWatermark("timestamp", delay)
    single = s.dropDuplicatesWithinWatermark(["device_id", "timestamp"])
    gap = f"{gap_s * 1_000_000 + 1} microseconds"
    sessions = single.groupBy("device_id", F.session_window("timestamp", gap).alias("w")).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        real_rows().alias("pings"))
    out = sessions.where("pings > 0").select(
        "device_id", "session_start", "session_end", "pings")

    def run():
        return _run(out, f"{out_root}/data", f"{out_root}/checkpoint")

    _run_and_finish(run, end, delay, lambda at: at + dt.timedelta(seconds=gap_s, milliseconds=2), finish)
    return spark.read.schema(SESSION_SCHEMA).parquet(f"{out_root}/data")


SESSION_SCHEMA = ("device_id string, session_start timestamp, session_end timestamp, "
                  "pings bigint")


LATEST_STATE_SCHEMA = ("device_id string, timestamp timestamp, latitude double, "
                       "longitude double, speed float")


def latest_device_state(spark: SparkSession, source: str, out_root: str,
                        trigger: str | None = None) -> DataFrame:
    """Keep a table of each device's latest position, upserted every micro-batch.

    The newest ping per device is a streaming aggregate kept in the state
    store; every micro-batch writes the complete table as a new version.
    """
    rows = feed_stream(spark, source, VEHICLE, "complete")
    rows = rows.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    latest = _latest_ping(rows)
    table = f"{out_root}/state"
    with state_partitions(spark):
        q = (with_trigger(latest.writeStream.outputMode("complete")
                          .option("checkpointLocation", f"{out_root}/checkpoint")
                          .foreachBatch(lambda df, bid: write_version(df, table, bid)), trigger)
             .start())
        run_to_end([q])
    return read_latest(spark, table, LATEST_STATE_SCHEMA)


INCIDENT_COUNT_SCHEMA = "type string, status string, incidents bigint"


def incident_counts(spark: SparkSession, source: str, out_root: str,
                    trigger: str | None = None) -> DataFrame:
    """Running incident counts per (type, status), a new table version per micro-batch."""
    rows = feed_stream(spark, source, EMERGENCY, "complete")
    counts = rows.groupBy("type", "status").agg(F.count(F.lit(1)).alias("incidents"))
    table = f"{out_root}/counts"
    with state_partitions(spark):
        q = (with_trigger(counts.writeStream.outputMode("complete")
                          .option("checkpointLocation", f"{out_root}/checkpoint")
                          .foreachBatch(lambda df, bid: write_version(df, table, bid)), trigger)
             .start())
        run_to_end([q])
    return read_latest(spark, table, INCIDENT_COUNT_SCHEMA)


def feed_health(spark: SparkSession, source: str, out_root: str, window: str = "5 minutes",
                delay: str = DEFAULT_DELAY, finish: bool = False) -> DataFrame:
    """Messages and contract failures per topic in windows of broker time."""
    use_utc(spark)
    msgs = read_log_stream(spark, source, [f.topic for f in FEEDS])
    audited = audit_feed_contract(msgs).select("topic", "timestamp", "status")
    end = InputEnd(spark, f"{out_root}/control", audited.schema)
    end.prepare()
    s = end.attach(audited).withWatermark("timestamp", delay)
    agg = s.groupBy("topic", F.window("timestamp", window).alias("w")).agg(
        real_rows().alias("messages"),
        F.count(F.when(F.col("status") != "valid", True)).alias("invalid"))
    out = agg.where("messages > 0").select(
        "topic", F.col("w.start").alias("window_start"), "messages", "invalid")

    def run():
        return _run(out, f"{out_root}/data", f"{out_root}/checkpoint")

    _run_and_finish(run, end, delay, _window_end(_interval(spark, window)), finish)
    return spark.read.parquet(f"{out_root}/data")


# ---------------------------------------------------------------- trips

TRIP_OUTPUT = "device_id string, timestamp timestamp, latitude double, longitude double, speed float"
FIRST_ARRIVALS = "device_id string, first_arrival timestamp"


def _before_arrival(out_root: str):
    """foreachBatch: keep closed pings before their device's first arrival.

    Pings close in event-time order over the batches, so the first arrived
    ping that closes is the device's first arrival.  It is written to a table
    of one row per arrived device, which cuts this batch and all later ones.
    A retried batch replaces its own output.
    """
    arrivals, trips = f"{out_root}/arrivals", f"{out_root}/data"

    def known(spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{FIRST_ARRIVALS}, batch_id long").parquet(arrivals)

    def process(closed: DataFrame, batch_id: int) -> None:
        spark = closed.sparkSession
        closed = closed.persist()
        try:
            new = (closed.where("arrived").groupBy("device_id")
                   .agg(F.min("timestamp").alias("first_arrival")))
            if any(n.startswith("batch_id=") for n, _ in list_dirs(spark, arrivals)):
                earlier = known(spark).where(F.col("batch_id") < batch_id)
                new = new.join(earlier.select("device_id"), "device_id", "left_anti")
            write_batch(new, arrivals, batch_id)
            first = known(spark).where(F.col("batch_id") <= batch_id).drop("batch_id")
            kept = closed.join(first, "device_id", "left").where(
                F.col("first_arrival").isNull() | (F.col("timestamp") < F.col("first_arrival")))
            write_batch(kept.select("device_id", "timestamp", "latitude", "longitude", "speed"),
                        trips, batch_id)
        finally:
            closed.unpersist()

    return process


def trip_until_arrival_stream(spark: SparkSession, source: str, routes: DataFrame,
                              out_root: str, delay: str = DEFAULT_DELAY,
                              finish: bool = False,
                              max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Each routed device's pings strictly before its first arrival, from the live feed.

    Readings of one device and event time form one ping, which takes the
    values of the smallest id; it closes once the watermark passes it.  Only
    closed pings are tested for arrival (the route's quadrant rule) and
    emitted, so nothing is withdrawn later.  State is keyed by device and
    time: a device with very many readings is spread over all tasks.
    """
    rows = feed_stream(spark, source, VEHICLE, "complete",
                       max_offsets_per_trigger=max_offsets_per_trigger)
    rows = rows.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "device_id", "timestamp", "id", "speed", "latitude", "longitude")
    end = InputEnd(spark, f"{out_root}/control", rows.schema)
    end.prepare()
    # Markers have no device; a name keeps them past the filters on device_id.
    marked = end.attach(rows).withColumn("device_id", F.coalesce("device_id", F.lit("")))
    closed = pings(marked.withWatermark("timestamp", delay),
                   ("speed", "latitude", "longitude", END_FLAG)).where(~F.col(END_FLAG))
    r = routes.select("device_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon")
    # A plain copy of the time: batches cannot be joined on a column that has a watermark.
    at = F.timestamp_micros(F.unix_micros("timestamp")).alias("timestamp")
    closed = closed.join(r, "device_id").select(
        "device_id", at, "latitude", "longitude", "speed",
        arrived(*[F.col(c) for c in ("latitude", "longitude", "origin_lat", "origin_lon",
                                     "dest_lat", "dest_lon")]).alias("arrived"))

    def run():
        with state_partitions(spark):
            query = (closed.writeStream.option("checkpointLocation", f"{out_root}/checkpoint")
                     .foreachBatch(_before_arrival(out_root)).trigger(availableNow=True).start())
            run_to_end([query])
        return query

    _run_and_finish(run, end, delay, lambda at: at + dt.timedelta(milliseconds=3), finish)
    return read_batches(spark, f"{out_root}/data", TRIP_OUTPUT)


# ---------------------------------------------------------------- late rows

LATE_COLUMNS = ("feed string, topic string, partition int, offset bigint, "
                "broker_timestamp timestamp, id string, device_id string, timestamp timestamp, "
                "watermark timestamp, behind_s double")


def _late_split(spark: SparkSession, lake: LakeLayout, delay_s: float):
    """foreachBatch: land on-time rows per feed, divert rows behind the watermark.

    A feed's watermark for a batch is the largest event time of its earlier
    batches minus the delay, as Spark's own watermark.  It is read from a
    per-batch progress table (one small row per topic), so a retried batch
    recomputes the same split and overwrites its own output.
    """
    progress = f"{lake.root}/progress"
    late = f"{lake.root}/late"

    def process(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        # Which rows are late shows in the few columns that all feeds share.
        shared = ingest_common(df, COMMON, keep=("topic", "partition", "offset", "broker_timestamp")).persist()
        try:
            marks = {}
            if batch_id > 0 and _has_batches(spark, progress):
                # At most one row per topic reaches the driver.
                marks = {r.topic: r.wm for r in (
                    spark.read.schema("topic string, max_event_time timestamp, batch_id long")
                    .parquet(progress).where(F.col("batch_id") < batch_id)
                    .groupBy("topic").agg(F.max("max_event_time").alias("wm")).collect())}
            name, wm = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
            writes = []
            for f in FEEDS:
                rows = parse_records(df.where(F.col("topic") == f.topic), f, "declared")
                name = F.when(F.col("topic") == f.topic, F.lit(f.name)).otherwise(name)
                if marks.get(f.topic) is not None:
                    mark = F.lit(marks[f.topic]) - F.expr(f"INTERVAL {int(delay_s)} SECONDS")
                    wm = F.when(F.col("topic") == f.topic, mark).otherwise(wm)
                    rows = rows.where(F.col("timestamp").isNull() | (F.col("timestamp") >= mark))
                writes.append((rows, lake.data(f)))
            behind = shared.withColumn("watermark", wm).where(F.col("timestamp") < F.col("watermark"))
            writes.append((behind.select(
                name.alias("feed"), "topic", "partition", "offset", "broker_timestamp", "id", "device_id",
                "timestamp", "watermark",
                ((F.unix_micros("watermark") - F.unix_micros("timestamp")) / 1e6).alias("behind_s")), late))
            writes.append((shared.groupBy("topic").agg(F.max("timestamp").alias("max_event_time")), progress))
            # The seven writes are independent Spark jobs; run them side by side.
            with ThreadPoolExecutor(max_workers=len(writes)) as pool:
                for fut in [pool.submit(write_batch, out, table, batch_id)
                            for out, table in writes]:
                    fut.result()
        finally:
            shared.unpersist()
            df.unpersist()

    return process


def land_with_late_side_output(spark: SparkSession, source: str, lake: LakeLayout,
                               delay_s: float = 120.0, max_files_per_trigger: int | None = None,
                               trigger: str | None = None) -> DataFrame:
    """Land the five feeds; rows behind the two-minute watermark go to a side table.

    One query reads all five topics and splits each micro-batch by feed.
    """
    use_utc(spark)
    msgs = read_log_stream(spark, source, [f.topic for f in FEEDS],
                           max_files_per_trigger=max_files_per_trigger)
    msgs = msgs.withColumnRenamed("timestamp", "broker_timestamp")
    w = (msgs.writeStream.option("checkpointLocation", f"{lake.root}/checkpoints/all_feeds")
         .foreachBatch(_late_split(spark, lake, delay_s)))
    run_to_end([with_trigger(w, trigger).start()])
    return read_late_rows(spark, lake)


def read_late_rows(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """The side table: every row that arrived behind its feed's watermark."""
    return read_batches(spark, f"{lake.root}/late", LATE_COLUMNS)


def _has_batches(spark: SparkSession, table: str) -> bool:
    return any(n.startswith("batch_id=") for n, _ in list_dirs(spark, table))
