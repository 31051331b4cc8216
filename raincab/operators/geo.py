"""Zone centres and nearest-station matching.

Zone centres come from the zone outline table (a few hundred records).  The
nearest stations are found with an exact grid search: stations are bucketed
into square cells, each zone looks only at the cells around its own, and the
search ring doubles for the zones whose k-th candidate is not yet provably
nearer than every station outside the ring.  No zone is ever paired with
every station, so the work follows the station density, not the product of
the two tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincab.functions.geo import (
    box_midpoint,
    is_empty_shape,
    planar_distance,
    polygon_count,
    vertex_count,
    vertex_lats,
    vertex_lons,
)
from raincab.functions.text import evaluate_once
from raincab.sources.stages import stage_root

# Average number of stations per grid cell the search aims for.
STATIONS_PER_CELL = 4
# Relative slack on the ring bound, far above double rounding error.
_BOUND_SLACK = 1e-9


def zone_centres(shapes: DataFrame) -> DataFrame:
    """Midpoint of each shape record's bounding box over all its coordinates.

    One row per record: zone (the record id), location_id, lat, lon.  An
    empty or NULL geometry gives NULL lat and lon.  Runs row by row, no shuffle,
    and reads each outline's text once.
    """
    wkt = F.col("geometry_wkt")
    vertices = evaluate_once(shapes, _lats=vertex_lats(wkt), _lons=vertex_lons(wkt))
    return vertices.select(
        F.col("object_id").cast("int").alias("zone"),
        F.col("location_id").cast("int").alias("location_id"),
        box_midpoint(F.col("_lats")).alias("lat"),
        box_midpoint(F.col("_lons")).alias("lon"),
    )


def located_centres(centres: DataFrame) -> DataFrame:
    """Centres with a position."""
    return centres.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("zone", "lat", "lon")


def located_stations(inventory: DataFrame) -> DataFrame:
    """Inventory stations with both coordinates, as station, lat, lon."""
    return inventory.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("station_id").alias("station"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )


def zone_station_distances(centres: DataFrame, stations: DataFrame) -> DataFrame:
    """Every (zone centre, station) pair with their planar distance in degrees.

    The full product is the requested output here.  The centres side is the
    zone table (one row per outline record, which does not grow with the
    trip or weather volume), so it is the broadcast side and the stations
    stream through in parallel.
    """
    c = located_centres(centres).select(F.col("zone"), F.col("lat").alias("zlat"), F.col("lon").alias("zlon"))
    s = stations.select("station", F.col("lat").alias("slat"), F.col("lon").alias("slon"))
    pairs = s.join(F.broadcast(c), how="inner", on=F.lit(True))
    return pairs.select(
        "zone", "station", planar_distance(F.col("zlat"), F.col("zlon"), F.col("slat"), F.col("slon")).alias("distance")
    )


def _cell(v, size: float):
    return F.floor(v / F.lit(size)).cast("bigint")


def nearest_stations(centres: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest stations of each located zone centre, ranked (1 = nearest).

    Distance is planar in degrees; ties go to the smaller station id.  A zone
    gets fewer than ``k`` rows only when fewer than ``k`` stations exist.

    Exactness: a station outside the ring of cells within Chebyshev distance
    ``r`` of the zone's cell lies at least ``r * cell`` away, so once the k-th
    candidate inside the ring is strictly nearer than that, no outside station
    can displace or tie it.  Zones not yet settled retry with ``r`` doubled;
    when the ring covers every occupied cell the answer is exact by
    construction.  The loop runs a handful of small distributed jobs and
    brings back only counts.
    """
    located = located_centres(centres)
    stats = stations.agg(
        F.count(F.lit(1)).alias("n"), F.min("lat").alias("lat0"), F.max("lat").alias("lat1"),
        F.min("lon").alias("lon0"), F.max("lon").alias("lon1"),
    ).first()
    if stats is None or not stats["n"]:
        none = [F.lit(None).cast(t).alias(c) for c, t in (("rank", "int"), ("station", "string"), ("distance", "double"))]
        return located.select("zone", *none).limit(0)
    n = int(stats["n"])
    span = max(stats["lat1"] - stats["lat0"], stats["lon1"] - stats["lon0"])
    per_side = max(1, math.ceil(math.sqrt(n / STATIONS_PER_CELL)))
    size = span / per_side if span > 0 else 1.0

    cells = stations.select(
        "station", "lat", "lon", _cell(F.col("lon"), size).alias("cx"), _cell(F.col("lat"), size).alias("cy")
    )
    cx0, cx1 = math.floor(stats["lon0"] / size), math.floor(stats["lon1"] / size)
    cy0, cy1 = math.floor(stats["lat0"] / size), math.floor(stats["lat1"] / size)

    zones = located.select(
        "zone", F.col("lat").alias("zlat"), F.col("lon").alias("zlon"),
        _cell(F.col("lon"), size).alias("zx"), _cell(F.col("lat"), size).alias("zy"),
    ).withColumn(
        # Ring radius at which every occupied cell is inside the ring.
        "r_full",
        F.greatest(F.col("zx") - cx0, cx1 - F.col("zx"), F.col("zy") - cy0, cy1 - F.col("zy"), F.lit(0)),
    )
    stage_root(centres.sparkSession)  # names a checkpoint folder in local sessions without one
    zones = zones.checkpoint()  # every search below starts from here, not from the outlines

    settled_parts = []
    pending = zones
    r = 1
    while True:
        ring = pending.select(
            "zone", "zlat", "zlon", "r_full",
            F.explode(F.sequence(F.greatest(F.col("zx") - r, F.lit(cx0)), F.least(F.col("zx") + r, F.lit(cx1)))).alias("cx"),
            "zy",
        ).select(
            "zone", "zlat", "zlon", "r_full", "cx",
            F.explode(F.sequence(F.greatest(F.col("zy") - r, F.lit(cy0)), F.least(F.col("zy") + r, F.lit(cy1)))).alias("cy"),
        )
        cand = ring.join(cells, ["cx", "cy"]).select(
            "zone", "r_full", "station",
            planar_distance(F.col("zlat"), F.col("zlon"), F.col("lat"), F.col("lon")).alias("distance"),
        )
        order = Window.partitionBy("zone").orderBy(F.col("distance").asc(), F.col("station").asc())
        top = cand.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        judged = top.withColumn("_found", F.count(F.lit(1)).over(Window.partitionBy("zone"))).withColumn(
            "_kth", F.max("distance").over(Window.partitionBy("zone"))
        )
        done_cond = (F.col("r_full") <= r) | (
            (F.col("_found") >= k) & (F.col("_kth") < F.lit(r * size * (1 - _BOUND_SLACK)))
        )
        judged = judged.withColumn("_done", done_cond).checkpoint()
        settled_parts.append(judged.filter("_done").select(
            "zone", F.col("rank").cast("int"), "station", "distance"
        ))
        settled_zones = judged.filter("_done").select("zone").distinct()
        pending = pending.join(settled_zones, "zone", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        r *= 2
    out = settled_parts[0]
    for part in settled_parts[1:]:
        out = out.unionByName(part)
    return out


def station_lookup(nearest: DataFrame, centres: DataFrame | None = None, k: int = 3) -> DataFrame:
    """One row per zone: its ``k`` nearest stations in order, as w1, w2, w3 ...

    With ``centres`` given, every located centre gets a row even when it has
    no station at all (all NULL).
    """
    lookup = nearest.groupBy("zone").agg(
        *[F.max(F.when(F.col("rank") == i, F.col("station"))).alias(f"w{i}") for i in range(1, k + 1)]
    )
    if centres is not None:
        lookup = located_centres(centres).select("zone").join(lookup, "zone", "left")
    return lookup


def station_usage(nearest: DataFrame) -> DataFrame:
    """How many (zone, rank) picks name each station."""
    return nearest.groupBy("station").agg(F.count(F.lit(1)).alias("zones"))


def station_coverage(inventory: DataFrame, usage: DataFrame) -> DataFrame:
    """Counts of distinct inventory station ids used by some zone and never picked."""
    ids = inventory.select(F.col("station_id").alias("station")).distinct()
    flagged = ids.join(usage.select("station", F.lit(True).alias("_used")), "station", "left")
    return flagged.agg(
        F.count_if(F.col("_used").isNotNull()).cast("bigint").alias("used"),
        F.count_if(F.col("_used").isNull()).cast("bigint").alias("unused"),
    )


def unused_stations(inventory: DataFrame, usage: DataFrame) -> DataFrame:
    """Distinct inventory station ids that no zone picked."""
    ids = inventory.select(F.col("station_id").alias("station")).distinct()
    return ids.join(usage.select("station"), "station", "left_anti")


def lookup_lines(lookup: DataFrame) -> DataFrame:
    """The lookup as ``zone,w1,w2,w3`` text in the zones' text order, with 1-based positions.

    A NULL station is written as an empty field.  The lookup has one row per
    zone record, so a single ordered window over it is bounded.
    """
    line = F.concat_ws(",", F.col("zone").cast("string"), *[F.coalesce(F.col(f"w{i}"), F.lit("")) for i in (1, 2, 3)])
    order = Window.orderBy(F.col("zone").cast("string"))
    return lookup.select(F.row_number().over(order).cast("bigint").alias("position"), line.alias("line"))


def zone_boroughs(shapes: DataFrame) -> DataFrame:
    """Borough per location_id, from its record with the smallest object_id; NULL reads 'Unknown'."""
    first = shapes.groupBy("location_id").agg(F.min(F.struct("object_id", "borough")).alias("_r"))
    return first.select(
        F.col("location_id").cast("int").alias("zone"), F.coalesce(F.col("_r.borough"), F.lit("Unknown")).alias("borough")
    )


def zone_shape_audit(shapes: DataFrame) -> DataFrame:
    """Per location_id: records, empty records, polygons and written vertices."""
    wkt = F.col("geometry_wkt")
    return shapes.groupBy(F.col("location_id").cast("int").alias("location_id")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_empty_shape(wkt)).cast("bigint").alias("empty"),
        F.sum(polygon_count(wkt)).cast("bigint").alias("polygons"),
        F.sum(vertex_count(wkt)).cast("bigint").alias("vertices"),
    )


def station_position_drift(parsed_reports: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per station in both sources: reports with a position and the largest shift from the inventory.

    Report positions are first reduced to distinct positions per station with
    their counts, so a station that reports every day contributes a handful
    of rows to the join instead of one per report.
    """
    positions = (
        parsed_reports.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("station", "lat", "lon").agg(F.count(F.lit(1)).alias("_n"))
    )
    inv = located_stations(inventory).select("station", F.col("lat").alias("ilat"), F.col("lon").alias("ilon"))
    joined = positions.join(inv, "station")
    return joined.groupBy("station").agg(
        F.sum("_n").cast("bigint").alias("reports"),
        F.max(planar_distance(F.col("lat"), F.col("lon"), F.col("ilat"), F.col("ilon"))).alias("max_shift"),
    )
