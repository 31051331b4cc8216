"""Planar geometry expressions over WKT text and degree coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One number as written in WKT: sign, digits, optional fraction and exponent.
_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
# A coordinate pair ``lon lat``.
_PAIR = rf"({_NUMBER})\s+({_NUMBER})"


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Euclidean distance in raw degrees, with no latitude correction."""
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)


def vertex_lons(wkt: Column) -> Column:
    """Every longitude written in a WKT shape, over all parts and rings."""
    return F.transform(F.regexp_extract_all(wkt, F.lit(_PAIR), 1), lambda v: v.cast("double"))


def vertex_lats(wkt: Column) -> Column:
    """Every latitude written in a WKT shape, over all parts and rings."""
    return F.transform(F.regexp_extract_all(wkt, F.lit(_PAIR), 2), lambda v: v.cast("double"))


def shape_vertices(wkt: Column) -> Column:
    """A shape's coordinates as ``array<struct<lon, lat>>`` in written order."""
    return F.arrays_zip(vertex_lons(wkt).alias("lon"), vertex_lats(wkt).alias("lat"))


def box_midpoint(values: Column) -> Column:
    """Midpoint of the smallest and largest value of an array; NULL when empty."""
    return F.when(F.size(values) > 0, (F.array_min(values) + F.array_max(values)) / 2)


def polygon_count(wkt: Column) -> Column:
    """Number of top-level polygons of a WKT MULTIPOLYGON; 0 when empty.

    With blanks removed each polygon opens with two parentheses followed by a
    coordinate, while holes open with one.
    """
    squeezed = F.regexp_replace(wkt, r"\s+", "")
    return F.coalesce(F.regexp_count(squeezed, F.lit(r"\(\([^()]")), F.lit(0))


def vertex_count(wkt: Column) -> Column:
    """Number of coordinate pairs written, closing points and holes included."""
    return F.coalesce(F.size(F.regexp_extract_all(wkt, F.lit(_PAIR), 1)), F.lit(0))


def is_empty_shape(wkt: Column) -> Column:
    """True for a NULL geometry or an explicit ``MULTIPOLYGON EMPTY``."""
    return wkt.isNull() | (F.upper(F.trim(wkt)) == "MULTIPOLYGON EMPTY")
