"""Vehicle pings: one reading per device and event time.

Re-sent and repeated readings share ``(device_id, timestamp)``; they count
as one ping that takes the values of the row with the smallest id (NULL ids
last, remaining ties broken by the row's values so the choice is stable).
The choice is an aggregate over ``(device_id, timestamp)``, a key with no
hot value, so partial aggregation keeps the shuffle small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PING_VALUES = ("id", "location", "speed", "direction", "make", "model", "year",
               "fuel_type", "latitude", "longitude")


def pings(vehicle: DataFrame, values: tuple[str, ...] = PING_VALUES) -> DataFrame:
    """Deduplicate complete-profile vehicle rows into pings.

    ``values`` names the columns to keep besides device_id and timestamp;
    ``id`` always takes part in the choice.
    """
    values = tuple(v for v in values if v != "id")
    rows = vehicle.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    # Structs order field by field; isnull(id) first puts NULL ids last.
    chooser = F.struct(F.col("id").isNull().alias("_id_null"), F.col("id").alias("id"),
                       *[F.col(v).alias(v) for v in values])
    chosen = rows.groupBy("device_id", "timestamp").agg(F.min(chooser).alias("_p"))
    return chosen.select("device_id", "timestamp", "_p.id",
                         *[F.col(f"_p.{v}").alias(v) for v in values])
