"""Zone outlines as edges: which zone a position lies in.

A shape's text is split into polygons, rings and edges.  The edges are indexed by
the bands of latitude they cross, and a position meets only those of its own band:
it lies in a ring if a line from it to the east crosses the ring's edges an odd
number of times.  All of it is done in decimals as they are written, so a position
on an edge is found to be on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincab.functions.geo import shape_vertices

BAND = 0.002  # degrees of latitude
# Enough places for a product of two differences to be exact.
DEGREES = "decimal(17,14)"
_RING = r"\([^()]*\)"


def _polygons(wkt: Column) -> Column:
    """The texts of a multipolygon's members; each is a list of rings in parentheses."""
    return F.regexp_extract_all(wkt, F.lit(rf"\(\s*({_RING}(?:\s*,\s*{_RING})*)\s*\)"), F.lit(1))


def outline_edges(shapes: DataFrame) -> DataFrame:
    """One row per edge: zone, polygon, ring (0 is the outline, others are holes), x1, y1, x2, y2.

    All shape records of a location_id make up its zone.  Rings are closed where
    the text leaves them open; empty shapes have no edges.
    """
    polygons = shapes.select(
        F.col("location_id").cast("int").alias("zone"), "object_id", F.posexplode(_polygons(F.col("geometry_wkt"))).alias("part", "text")
    )
    rings = polygons.select(
        "zone", F.struct("object_id", "part").alias("polygon"), F.posexplode(F.regexp_extract_all("text", F.lit(f"({_RING})"), F.lit(1))).alias("ring", "text")
    )
    points = rings.select("zone", "polygon", "ring", shape_vertices(F.col("text")).alias("points")).filter(F.size("points") > 0)
    ends = F.concat(F.slice("points", F.lit(2), F.size("points")), F.slice("points", F.lit(1), F.lit(1)))
    edges = points.select("zone", "polygon", "ring", F.inline(F.arrays_zip(F.col("points").alias("a"), ends.alias("b"))))
    corners = {"x1": "a.lon", "y1": "a.lat", "x2": "b.lon", "y2": "b.lat"}
    return edges.select("zone", "polygon", "ring", *[F.col(c).cast(DEGREES).alias(name) for name, c in corners.items()])


def _band(lat: Column) -> Column:
    return F.floor(lat / BAND)


def containing_zones(positions: DataFrame, edges: DataFrame) -> DataFrame:
    """(station, zones): the zones whose area holds each position (station, lat, lon), ascending.

    Edges and corners belong to the area, those of holes too.  Positions in no zone
    get an empty list, and one in several zones has all of them.
    """
    spots = positions.select("station", F.col("lon").cast(DEGREES).alias("x"), F.col("lat").cast(DEGREES).alias("y"))
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    banded = edges.withColumn("band", F.explode(F.sequence(_band(low), _band(high))))
    near = spots.withColumn("band", _band(F.col("y"))).join(banded, "band")
    near = near.filter(F.col("y").between(low, high) & (F.col("x") <= F.greatest("x1", "x2")))
    side = (F.col("x2") - F.col("x1")) * (F.col("y") - F.col("y1")) - (F.col("y2") - F.col("y1")) * (F.col("x") - F.col("x1"))
    crossed = ((F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y"))) & ((side > 0) == (F.col("y2") > F.col("y1"))) & (side != 0)
    rings = near.groupBy("station", "zone", "polygon", "ring").agg(
        (F.count_if(crossed) % 2 == 1).alias("inside"),
        F.bool_or((side == 0) & (F.col("x") >= F.least("x1", "x2"))).alias("on_edge"),
    )
    polygons = rings.groupBy("station", "zone", "polygon").agg(
        F.bool_or("on_edge").alias("on_edge"),
        F.bool_or(F.col("inside") & (F.col("ring") == 0)).alias("inside"),
        F.bool_or(F.col("inside") & (F.col("ring") > 0)).alias("in_hole"),
    )
    holding = polygons.filter("on_edge OR (inside AND NOT in_hole)")
    found = holding.groupBy("station").agg(F.sort_array(F.collect_set("zone")).alias("zones"))
    every = positions.select("station").join(found, "station", "left")
    return every.select("station", F.coalesce("zones", F.array().cast("array<int>")).alias("zones"))


def matched_zones(containment: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``matched``: those of a station's zones for which the lookup names the station."""
    picks = lookup.select("zone", F.explode(F.array("w1", "w2", "w3")).alias("station")).groupBy("station").agg(
        F.collect_set("zone").alias("picked_by")
    )
    both = containment.join(picks, "station", "left")
    matched = F.array_intersect("zones", F.coalesce("picked_by", F.array().cast("array<int>")))
    return both.select("station", "zones", F.sort_array(matched).alias("matched"))
