"""Stations in zones against a plain test of every pair, in exact fractions. Shapes are made up for the test."""

from __future__ import annotations

import random
import re
from decimal import Decimal
from fractions import Fraction

from raincab.operators import outlines
from raincab.plans import station_reports
from raincab.sources.tables import station_inventory, zone_shapes

SHAPES = "object_id int, geometry_wkt string, location_id int"


def _rings(polygon):
    return [[tuple(map(Fraction, p.split())) for p in ring.split(",")] for ring in re.findall(r"\(([^()]+)\)", polygon)]


def _in_ring(x, y, ring):
    """True, False, or None on an edge."""
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return None
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def _plain(stations, shapes):
    polygons = [(zone, _rings(p)) for _, wkt, zone in shapes for p in re.split(r"(?<=\))\s*\)\s*,", wkt or "") if "(" in p]
    found = {}
    for name, lat, lon in stations:
        x, y, zones = Fraction(Decimal(repr(lon))), Fraction(Decimal(repr(lat))), set()
        for zone, (outline, *holes) in polygons:
            sides = [_in_ring(x, y, ring) for ring in (outline, *holes)]
            if None in sides or (sides[0] and not any(sides[1:])):
                zones.add(zone)
        found[name] = sorted(zones)
    return found


def _found(spark, stations, shapes):
    positions = spark.createDataFrame(stations, "station string, lat double, lon double")
    edges = outlines.outline_edges(spark.createDataFrame(shapes, SHAPES))
    return {r.station: r.zones for r in outlines.containing_zones(positions, edges).collect()}


def test_edges_corners_holes_and_islands(spark):
    square = "(0.1 0.1, 0.5 0.1, 0.5 0.5, 0.1 0.5, 0.1 0.1)"
    hole = "(0.2 0.2, 0.2 0.4, 0.4 0.4, 0.4 0.2, 0.2 0.2)"
    shapes = [
        (1, f"MULTIPOLYGON (({square}, {hole}), ((0.28 0.28, 0.32 0.28, 0.3 0.32)))", 7),
        (2, "MULTIPOLYGON(((-1 -1,0 -1,0.3 0.6,-1 1)))", 8), (3, "MULTIPOLYGON (((2 2, 3 2, 3 3, 2 2)))", 7),
        (4, "MULTIPOLYGON EMPTY", 9), (5, None, 10),
    ]
    steps = [round(i * 0.05, 2) for i in range(-2, 13)] + [0.15, 0.3, 2.5]
    stations = [(f"{x} {y}", y, x) for x in set(steps) for y in set(steps)]
    found = _found(spark, stations, shapes)
    assert found == _plain(stations, shapes)
    assert found["0.3 0.3"] == [7] and 7 in found["0.2 0.3"]
    assert found["0.35 0.35"] == [] and found["0.5 0.5"] == [7] and found["2.5 2.5"] == [7]


def test_random_outlines_whatever_their_order(spark):
    rng = random.Random(6)

    def ring(points):
        return f"({', '.join(f'{x} {y}' for x, y in points)})"

    rings = [[(rng.randint(-40, 40) / 100, rng.randint(-40, 40) / 100) for _ in range(rng.randint(3, 9))] for _ in range(12)]
    shapes = [(i, f"MULTIPOLYGON (({ring(r)}))", i % 8) for i, r in enumerate(rings)]
    turned = [(i, f"MULTIPOLYGON (({ring((r[2:] + r[:2])[::-1])}))", i % 8) for i, r in enumerate(rings)]
    stations = [(str(i), rng.randint(-45, 45) / 100, rng.randint(-45, 45) / 100) for i in range(400)]
    assert _found(spark, stations, shapes) == _found(spark, stations, turned[::-1]) == _plain(stations, shapes)


def test_stations_of_the_inventory(spark, odd):
    shapes = [(r.object_id, r.geometry_wkt, r.location_id) for r in zone_shapes(spark, odd).collect()]
    stations = {(r.station_id, r.latitude, r.longitude) for r in station_inventory(spark, odd).collect() if r.latitude and r.longitude}
    lookup = {r.zone: {r.w1, r.w2, r.w3} for r in station_reports.station_lookup(spark, odd).collect()}
    found = station_reports.station_zone_containment(spark, odd).collect()
    assert {r.station: r.zones for r in found} == _plain(stations, shapes) and len(found) == len(stations)
    assert all(r.matched == [z for z in r.zones if r.station in lookup.get(z, ())] for r in found)
