"""Geographic helpers as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    # Clamp rounding overshoot; a NULL position must stay NULL (least() would skip it).
    root = F.when(root > F.lit(1.0), F.lit(1.0)).otherwise(root)
    return F.lit(2 * radius_km) * F.asin(root)


def grid_cell(deg: Column, cells_per_degree: int = 100) -> Column:
    """Grid cell index of a coordinate: floor(deg * cells_per_degree)."""
    return F.floor(deg * F.lit(cells_per_degree)).cast("long")


def _degrees(km: float) -> float:
    """Latitude that a distance spans, rounded up."""
    return math.degrees(km / EARTH_RADIUS_KM) * 1.000001


def _cells_around(band: Column, size_km: float, km: float) -> tuple[Column, Column]:
    """How many cells a band of latitude is cut into, and the longitude that ``km`` can span there."""
    far = F.radians(F.greatest(F.abs(band), F.abs(band + 1)) * _degrees(size_km) + _degrees(km))
    cos = F.when(far < math.pi / 2, F.cos(far)).otherwise(0.0)
    reach = math.sin(math.radians(_degrees(km)) / 2) / cos  # of the sine of half the longitude
    return (F.greatest(F.lit(1), F.floor(360 / _degrees(size_km) * cos)).cast("long"),
            F.when((cos == 0) | (reach >= 1), 360.0).otherwise(F.degrees(2 * F.asin(reach)) * 1.000001))


def ground_cell(lat: Column, lon: Column, size_km: float, km: float) -> Column:
    """The cell of about ``size_km`` that holds a position; it meets ``ground_cells_near`` of equal sizes."""
    band = F.floor(lat / _degrees(size_km))
    cells, _ = _cells_around(band, size_km, km)
    return F.struct(band.alias("band"), F.pmod(F.floor(lon / 360 * cells), cells).alias("cell"))


def ground_cells_near(lat: Column, lon: Column, size_km: float, km: float) -> Column:
    """Every cell that may hold a position at most ``km`` away, also across the date line."""
    size, reach = _degrees(size_km), _degrees(km)

    def in_band(band: Column) -> Column:
        cells, wide = _cells_around(band, size_km, km)
        first, last = F.floor((lon - wide) / 360 * cells), F.floor((lon + wide) / 360 * cells)
        last = F.least(last, first + cells - 1)
        return F.transform(F.sequence(first, last), lambda c: F.struct(band.alias("band"), F.pmod(c, cells).alias("cell")))

    return F.flatten(F.transform(F.sequence(F.floor((lat - reach) / size), F.floor((lat + reach) / size)), in_band))
