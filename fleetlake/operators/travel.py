"""How long vehicles take from one area to another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.quantiles import percentiles_from_counts, summary_from_counts, value_counts
from fleetlake.operators.tracking import session_pings
from fleetlake.sources.staging import stage

#: Just above a half: for an even number of values, the rank after the middle.
UPPER_MIDDLE = 0.5 + 1e-12


def area_entries(pings: DataFrame, degrees: float, gap_s: float) -> DataFrame:
    """``trip, lat, lon, entered``: when each driving session first came to each area."""
    here = session_pings(pings, gap_s).where("abs(latitude) <= 90 AND abs(longitude) <= 180")
    return here.groupBy(F.struct("device_id", "session_no").alias("trip"), F.floor(F.col("latitude") / degrees).alias("lat"),
                        F.floor(F.col("longitude") / degrees).alias("lon")).agg(F.min("timestamp").alias("entered"))


def area_travel_times(pings: DataFrame, degrees: float = 0.25, gap_s: float = 600) -> DataFrame:
    """Trips, shortest and median minutes from each area to each one entered later on the same trip.

    ``pings`` has device_id, timestamp and position, one row per device and
    time.  Areas are squares of ``degrees``, numbered from the equator and the
    prime meridian.  Coming back to an area does not count.  Medians are found
    from counts of equal travel times, so no task holds all trips of a busy pair.
    """
    entries = stage(area_entries(pings, degrees, gap_s), "area-entries")
    a, b = (entries.select("trip", *[F.col(c).alias(f"{end}_{c}") for c in ("lat", "lon", "entered")]) for end in ("from", "to"))
    areas = ["from_lat", "from_lon", "to_lat", "to_lon"]
    took = F.unix_micros("to_entered") - F.unix_micros("from_entered")
    times = a.join(b, "trip").where("from_entered < to_entered").select(*areas, took.alias("took"))
    counts = stage(value_counts(times, areas, "took"), "travel-times")
    middle = percentiles_from_counts(counts, areas, {"lower": 0.5, "upper": UPPER_MIDDLE})
    return summary_from_counts(counts, areas).join(middle, areas).select(
        *areas, F.col("n").alias("trips"), (F.col("min") / 60e6).alias("fastest_minutes"),
        ((F.col("lower") + F.col("upper")) / 120e6).alias("median_minutes"))
