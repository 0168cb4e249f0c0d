"""Hourly weather figures that late readings correct.

A window closes for a reading once the watermark of the messages before it has
reached the window's end.  Readings that come later than that are not dropped:
they make a new version of the window.  What is kept of a window are counts
and sums, so later readings are added without the earlier ones, and the table
of all windows stays small however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.feeds import WEATHER
from fleetlake.streaming.lake import feed_stream
from fleetlake.streaming.runner import run_to_end, with_trigger
from fleetlake.streaming.tables import read_before, read_latest, write_version

HOUR = 3_600_000_000

#: Per hour, the broker time of the first message that closed all windows ending by then.
CLOSED = "hour long, closed_at long"
#: Counts and sums of each window's readings, and of those in its first version.
WINDOWS = ("hour long, condition string, first_readings long, first_temperatures long, first_temperature double, readings long, "
           "temperatures long, temperature double, humidities long, humidity double, precipitation double, air_quality double")


def _batch_sums(rows: DataFrame) -> DataFrame:
    """The figures of one batch's readings; ``late`` ones do not count for the first version."""
    temperature, on_time = F.col("temperature_celsius").cast("double"), ~F.col("late")
    return rows.groupBy("hour", "condition").agg(
        F.count_if(on_time).alias("first_readings"), F.count(F.when(on_time, temperature)).alias("first_temperatures"),
        F.sum(F.when(on_time, temperature)).alias("first_temperature"), F.count("*").alias("readings"),
        F.count(temperature).alias("temperatures"), F.sum(temperature).alias("temperature"),
        F.count("humidity_percent").alias("humidities"), F.sum(F.col("humidity_percent").cast("double")).alias("humidity"),
        F.sum(F.col("precipitation_mm").cast("double")).alias("precipitation"),
        F.max(F.col("air_quality_index").cast("double")).alias("air_quality"))


def _merged(windows: DataFrame) -> DataFrame:
    figures = [c for c in windows.columns if c not in ("hour", "condition", "air_quality")]
    return windows.groupBy("hour", "condition").agg(*[F.sum(c).alias(c) for c in figures], F.max("air_quality").alias("air_quality"))


def _closing_times(closed: DataFrame, hours: DataFrame) -> DataFrame:
    """When each of ``hours`` was closed: by the first message that closed it or any later hour.

    One row per hour of the stream's history, so one task is enough.
    """
    later = Window.orderBy(F.desc("hour")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = closed.unionByName(hours.select("hour", F.lit(None).cast("long").alias("closed_at")))
    return both.select("hour", F.min("closed_at").over(later).alias("closed_at")).distinct()


def _correct(out_root: str, delay_s: float):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        at = F.unix_micros("timestamp")
        rows = batch.where("timestamp IS NOT NULL").withColumn("hour", F.floor(at / HOUR) + 1).persist()
        try:
            reach = F.floor((at - int(delay_s * 1_000_000)) / HOUR).alias("hour")
            new = rows.groupBy(reach).agg(F.min(F.unix_micros("broker_timestamp")).alias("closed_at"))
            closed = read_before(spark, f"{out_root}/closed", batch_id, CLOSED).unionByName(new).groupBy("hour").agg(
                F.min("closed_at").alias("closed_at"))
            write_version(closed.coalesce(1), f"{out_root}/closed", batch_id)
            closed = read_before(spark, f"{out_root}/closed", batch_id + 1, CLOSED)
            times = _closing_times(closed, rows.select("hour").distinct())
            late = F.coalesce(F.unix_micros("broker_timestamp") > F.col("closed_at"), F.lit(False))
            sums = _batch_sums(rows.join(times, "hour").withColumn("late", late))
            old = read_before(spark, f"{out_root}/windows", batch_id, WINDOWS)
            write_version(_merged(old.unionByName(sums)).coalesce(1), f"{out_root}/windows", batch_id)
        finally:
            rows.unpersist()
    return process


def corrected_windows(spark: SparkSession, source: str, out_root: str, delay_s: float = 120.0, finish: bool = False,
                      trigger: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the hourly weather figures up to date, late readings included; the published windows.

    Messages must be read in order of broker time; how they are cut into
    batches makes no difference.  A retried batch starts from the version before it.
    """
    columns = ("condition", "temperature_celsius", "humidity_percent", "precipitation_mm", "air_quality_index")
    rows = feed_stream(spark, source, WEATHER, "complete", keep=("broker_timestamp",),
                       max_files_per_trigger=max_files_per_trigger).select("broker_timestamp", "timestamp", *columns)
    writer = rows.writeStream.option("checkpointLocation", f"{out_root}/checkpoint").foreachBatch(_correct(out_root, delay_s))
    run_to_end([with_trigger(writer, trigger).start()])
    return published_windows(spark, out_root, finish)


def published_windows(spark: SparkSession, out_root: str, finish: bool = False) -> DataFrame:
    """The newest version of every closed window; with ``finish``, when the input has ended, of all."""
    windows = read_latest(spark, f"{out_root}/windows", WINDOWS)
    if not finish:
        closed = _closing_times(read_latest(spark, f"{out_root}/closed", CLOSED), windows.select("hour").distinct())
        windows = windows.join(closed.where("closed_at IS NOT NULL"), "hour", "left_semi")

    def mean(total: str, count: str) -> Column:
        return F.col(total) / F.nullif(F.col(count), F.lit(0))

    return windows.select(
        F.timestamp_micros((F.col("hour") - 1) * HOUR).alias("window_start"), F.timestamp_micros(F.col("hour") * HOUR).alias("window_end"),
        "condition", "first_readings", mean("first_temperature", "first_temperatures").alias("first_avg_temperature"), "readings",
        mean("temperature", "temperatures").alias("avg_temperature"), mean("humidity", "humidities").alias("avg_humidity"),
        F.col("precipitation").alias("total_precipitation"), F.col("air_quality").alias("max_air_quality"))
