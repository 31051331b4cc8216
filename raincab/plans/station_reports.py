"""Zone and station matching reports: each function takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raincab.operators import geo, outlines, station_shares
from raincab.plans import building_blocks as B
from raincab.sources import tables
from raincab.sources.sinks import read_stage, write_lines, write_stage
from raincab.sources.stages import join_path, new_run_dir


def zone_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding-box midpoint of every zone shape record."""
    return B.centres(spark, base_dir)


def zone_station_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every zone centre paired with every located station, with their planar distance."""
    return geo.zone_station_distances(B.centres(spark, base_dir), B.stations(spark, base_dir))


def nearest_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three nearest stations of each zone centre, ranked."""
    return B.nearest(spark, base_dir)


def station_lookup(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Zone to nearest, second and third station; written as headerless zone,w1,w2,w3 text.

    Earlier output in the folder ``out`` is replaced; without one, a fresh folder is taken.
    """
    lookup = B.lookup(spark, base_dir)
    out = out or join_path(new_run_dir(spark, "station_lookup"), "lookup")
    write_stage(lookup.select("zone", "w1", "w2", "w3"), out)
    return read_stage(spark, out, "zone int, w1 string, w2 string, w3 string")


def station_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of zone picks of each used station; its keys are the weather allow-list."""
    return B.usage(spark, base_dir)


def station_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of inventory stations used and never picked."""
    return geo.station_coverage(tables.station_inventory(spark, base_dir), B.usage(spark, base_dir))


def unused_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory stations no zone picked."""
    return geo.unused_stations(tables.station_inventory(spark, base_dir), B.usage(spark, base_dir))


def export_lookup_csv(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The lookup as ordered text lines, written as one text output.

    Earlier output in the folder ``out`` is replaced; without one, a fresh folder is taken.
    """
    lines = geo.lookup_lines(B.lookup(spark, base_dir))
    out = out or join_path(new_run_dir(spark, "export_lookup_csv"), "lookup_text")
    write_lines(lines.orderBy("position").select("line"), out, mode="overwrite", single_file=True)
    return lines


def zone_shape_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone id: records, empty records, polygons and vertices of its outline."""
    return geo.zone_shape_audit(tables.zone_shapes(spark, base_dir))


def station_zone_containment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which zones each station lies in, and which of them the matching by zone centres gives that station."""
    edges = outlines.outline_edges(tables.zone_shapes(spark, base_dir))
    return outlines.matched_zones(outlines.containing_zones(B.stations(spark, base_dir), edges), B.lookup(spark, base_dir))


def zone_station_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """One station for every zone, so that no station serves too many and the total distance is least."""
    return station_shares.share_stations(B.centres(spark, base_dir), B.stations(spark, base_dir))


# The zone and station matching in plain SQL over the raw tables, as an
# independent statement of the same rules: bounding-box centres from every
# coordinate pair written in the WKT, then the three nearest located
# stations by flat distance in degrees, ties to the smaller station id.
GEO_CTES = r"""
centres AS (
  SELECT object_id::INTEGER AS zone, location_id::INTEGER AS location_id,
    (list_min(list_transform(regexp_extract_all(geometry_wkt,
        '([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)', 2), lambda x: x::DOUBLE))
   + list_max(list_transform(regexp_extract_all(geometry_wkt,
        '([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)', 2), lambda x: x::DOUBLE))) / 2 AS lat,
    (list_min(list_transform(regexp_extract_all(geometry_wkt,
        '([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)', 1), lambda x: x::DOUBLE))
   + list_max(list_transform(regexp_extract_all(geometry_wkt,
        '([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)', 1), lambda x: x::DOUBLE))) / 2 AS lon
  FROM zone_shapes),
located AS (SELECT zone, lat, lon FROM centres WHERE lat IS NOT NULL AND lon IS NOT NULL),
stations AS (
  SELECT station_id AS station, latitude AS lat, longitude AS lon
  FROM station_inventory WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
distances AS (
  SELECT c.zone, s.station,
         sqrt((c.lat - s.lat) * (c.lat - s.lat) + (c.lon - s.lon) * (c.lon - s.lon)) AS distance
  FROM located c CROSS JOIN stations s),
nearest AS (
  SELECT zone, rank, station, distance FROM (
    SELECT zone, station, distance,
           row_number() OVER (PARTITION BY zone ORDER BY distance, station)::INTEGER AS rank
    FROM distances) WHERE rank <= 3),
lookup AS (
  SELECT l.zone,
         max(CASE WHEN n.rank = 1 THEN n.station END) AS w1,
         max(CASE WHEN n.rank = 2 THEN n.station END) AS w2,
         max(CASE WHEN n.rank = 3 THEN n.station END) AS w3
  FROM located l LEFT JOIN nearest n ON l.zone = n.zone GROUP BY l.zone),
usage AS (SELECT station, count(*)::BIGINT AS zones FROM nearest GROUP BY station)
"""

ZONE_CENTRES_SQL = "WITH " + GEO_CTES + "SELECT zone, location_id, lat, lon FROM centres"
NEAREST_STATIONS_SQL = "WITH " + GEO_CTES + "SELECT zone, rank, station, distance FROM nearest"
STATION_LOOKUP_SQL = "WITH " + GEO_CTES + "SELECT zone, w1, w2, w3 FROM lookup"
STATION_USAGE_SQL = "WITH " + GEO_CTES + "SELECT station, zones FROM usage"

STATION_COVERAGE_SQL = "WITH " + GEO_CTES + """
SELECT count(*) FILTER (WHERE u.station IS NOT NULL)::BIGINT AS used,
       count(*) FILTER (WHERE u.station IS NULL)::BIGINT AS unused
FROM (SELECT DISTINCT station_id AS station FROM station_inventory) i LEFT JOIN usage u ON i.station = u.station
"""
UNUSED_STATIONS_SQL = "WITH " + GEO_CTES + """
SELECT DISTINCT station_id AS station FROM station_inventory
WHERE station_id NOT IN (SELECT station FROM usage)
"""

ZONE_STATION_DISTANCES_SQL = "WITH " + GEO_CTES + "SELECT zone, station, distance FROM distances"


# Zones ordered by their decimal text, a NULL station written as an empty field.
EXPORT_LOOKUP_CSV_SQL = "WITH " + GEO_CTES + """
SELECT row_number() OVER (ORDER BY zone::VARCHAR)::BIGINT AS position,
       zone::VARCHAR || ',' || coalesce(w1, '') || ',' || coalesce(w2, '') || ',' || coalesce(w3, '') AS line
FROM lookup
"""

# Members of a MULTIPOLYGON are separated by ')),((' once blanks are removed,
# so a non-empty record holds one polygon more than separators.
ZONE_SHAPE_AUDIT_SQL = r"""
WITH shapes AS (
  SELECT location_id::INTEGER AS location_id, geometry_wkt AS wkt,
         geometry_wkt IS NULL OR geometry_wkt = 'MULTIPOLYGON EMPTY' AS is_empty
  FROM zone_shapes)
SELECT location_id, count(*)::BIGINT AS records, count(*) FILTER (WHERE is_empty)::BIGINT AS empty,
  coalesce(sum(CASE WHEN is_empty THEN 0 ELSE
    1 + len(regexp_extract_all(regexp_replace(wkt, '\s+', '', 'g'), '\)\),\(\(')) END), 0)::BIGINT AS polygons,
  coalesce(sum(CASE WHEN is_empty THEN 0 ELSE len(regexp_extract_all(wkt,
    '[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\s+[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?')) END), 0)::BIGINT
    AS vertices
FROM shapes GROUP BY location_id
"""
