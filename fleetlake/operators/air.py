"""Air quality for every place and hour, estimated from the nearest readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import ground_cell, ground_cells_near, grid_cell, haversine_km
from fleetlake.functions.times import hour_start
from fleetlake.sources.staging import stage

#: How far around a place to look for readings, in turn; the last covers the earth.
RINGS_KM = (15.0, 60.0, 240.0, 960.0, 20_100.0)
CELLS_PER_DEGREE = 10


def air_quality_map(readings: DataFrame, nearest: int = 8, rings_km: tuple[float, ...] = RINGS_KM) -> DataFrame:
    """The weighted mean of the hour's ``nearest`` readings, for each cell with readings and each hour.

    ``readings`` has timestamp, latitude, longitude and value.  A place is done
    once a ring holds enough readings of the hour; only the others go on to the
    next, wider ring, so dense places never look far.  Readings exactly as near
    as the last one count too.
    """
    cells = [grid_cell(F.col(c), CELLS_PER_DEGREE).alias(n) for c, n in (("latitude", "cell_lat"), ("longitude", "cell_lon"))]
    readings = stage(readings.select(hour_start(F.col("timestamp")).alias("hour_start"), "latitude", "longitude", "value", *cells), "air-readings")
    # One per hour of the log: few, whatever its size.
    hours = [r[0] for r in readings.select(F.unix_seconds("hour_start")).distinct().collect()]
    if not hours:
        hours = [0]
    places = readings.select("cell_lat", "cell_lon").distinct()
    hours = F.transform(F.array(*map(F.lit, sorted(hours))), F.timestamp_seconds)
    open_places = stage(places.select(F.explode(hours).alias("hour_start"), "*"), "air-places")
    key = ["hour_start", "cell_lat", "cell_lon"]
    done = []
    for ring in rings_km:
        lat, lon = ((F.col(c) + 0.5) / CELLS_PER_DEGREE for c in ("cell_lat", "cell_lon"))
        # Where a place looks is the same in every hour.
        around = stage(open_places.select("cell_lat", "cell_lon").distinct().select(
            "*", F.explode(ground_cells_near(lat, lon, ring, ring)).alias("cell")), "air-looks")
        looks = open_places.join(around, ["cell_lat", "cell_lon"])
        here = readings.select("hour_start", ground_cell(F.col("latitude"), F.col("longitude"), ring, ring).alias("cell"),
                               "latitude", "longitude", "value")
        km = haversine_km(lat, lon, F.col("latitude"), F.col("longitude"))
        found = looks.join(here, ["hour_start", "cell"]).select(*key, km.alias("km"), "value").where(F.col("km") <= ring)
        near = found.withColumn("rank", F.rank().over(Window.partitionBy(*key).orderBy("km"))).where(F.col("rank") <= nearest)
        weight = 1 / (1 + F.col("km") * F.col("km"))
        means = stage(near.groupBy(*key).agg((F.sum(F.col("value") * weight) / F.sum(weight)).alias("air_quality"),
                                             F.min("km").alias("nearest_km"), F.count("*").alias("n")), "air-ring")
        enough = means if ring == rings_km[-1] else means.where(F.col("n") >= nearest)
        done.append(enough.drop("n"))
        open_places = stage(open_places.join(enough, key, "left_anti").select(*key), "air-places")
        if open_places.isEmpty():
            break
    return reduce(DataFrame.unionAll, done)
