"""Vehicles that travel together: convoys, and pursuers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import ground_cell, ground_cells_near, haversine_km
from fleetlake.operators.tracking import device_sessions


def meetings(pings: DataFrame, within_s: int, within_km: float) -> DataFrame:
    """``device_a, device_b, timestamp``: when two devices were near each other.

    A ping waits in one cell of place and time; the other device's ping looks
    into all cells within reach.  Cells are several times as large as the
    limits, so most pings look into few of them.
    """
    size, slot = 8 * within_km, 10 * within_s * 1_000_000
    lat, lon, at = F.col("latitude"), F.col("longitude"), F.unix_micros("timestamp")
    near = within_s * 1_000_000
    here = pings.select(ground_cell(lat, lon, size, within_km).alias("cell"), F.floor(at / slot).alias("slot"),
                        F.struct("device_id", "timestamp", "latitude", "longitude").alias("b"))
    looks = (pings.withColumn("cell", F.explode(ground_cells_near(lat, lon, size, within_km)))
             .withColumn("slot", F.explode(F.sequence(F.floor((at - near) / slot), F.floor((at + near) / slot))))
             .select("cell", "slot", F.struct("device_id", "timestamp", "latitude", "longitude").alias("a")))
    apart = F.abs(F.unix_micros("a.timestamp") - F.unix_micros("b.timestamp"))
    km = haversine_km(*[F.col(f"{p}.{axis}") for p in "ab" for axis in ("latitude", "longitude")])
    met = looks.join(here, ["cell", "slot"]).where(
        (F.col("a.device_id") < F.col("b.device_id")) & (apart <= near) & (km <= within_km))
    # Both pings of a pair are meetings with the other device.
    return met.select(F.col("a.device_id").alias("device_a"), F.col("b.device_id").alias("device_b"),
                      F.explode(F.array("a.timestamp", "b.timestamp")).alias("timestamp")).distinct()


def vehicles_travelling_together(pings: DataFrame, within_s: int = 60, within_km: float = 0.5, gap_s: float = 600,
                                 least_s: float = 600) -> DataFrame:
    """Pairs of devices and the stretches of time over which they kept meeting.

    ``pings`` has device_id, timestamp and position, one row per device and
    time.  Meetings more than ``gap_s`` apart belong to different stretches;
    stretches shorter than ``least_s`` are left out.
    """
    pairs = meetings(pings, within_s, within_km).select(F.struct("device_a", "device_b").alias("device_id"), "timestamp")
    return device_sessions(pairs, gap_s).where(
        F.unix_micros("session_end") - F.unix_micros("session_start") >= least_s * 1_000_000).select(
        "device_id.*", F.col("session_start").alias("together_from"), F.col("session_end").alias("together_until"))
