"""Positions on the globe."""

from pyspark.sql import Column, functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(start: Column, end: Column) -> Column:
    """Great-circle distance between two (``latitude``, ``longitude``) structs; null if one is."""
    lat1, lat2 = F.radians(start["latitude"]), F.radians(end["latitude"])
    half_lat, half_lon = (lat2 - lat1) / 2, F.radians(end["longitude"] - start["longitude"]) / 2
    chord = F.sin(half_lat) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin(half_lon) ** 2
    # Rounding can lift the chord above 1; ``least`` would turn a null one into 1.
    return F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord))) * (2 * EARTH_RADIUS_KM)


def located() -> Column:
    """The ping's position, or null where it cannot be one (NaN exceeds every bound)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    real = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ~((lat == 0) & (lon == 0))
    return F.when(real, F.struct("latitude", "longitude"))
