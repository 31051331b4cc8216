"""Adjoining zones against a comparison of every two outlines. The shapes are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from raincab.operators import neighbours, outlines
from raincab.plans import rain_reports
from raincab.sources.stages import join_path, new_run_dir


def _apart(a, b):
    """Distance of two rectangles (x1, y1, x2, y2)."""
    dx, dy = max(a[0] - b[2], b[0] - a[2], 0), max(a[1] - b[3], b[1] - a[3], 0)
    return (dx * dx + dy * dy) ** 0.5


def _edges(spark, rings):
    text = "MULTIPOLYGON ((({})))"
    rows = [(i, text.format(", ".join(f"{x:.4f} {y:.4f}" for x, y in ring)), zone) for i, (zone, ring) in enumerate(rings)]
    return outlines.outline_edges(spark.createDataFrame(rows, "object_id int, geometry_wkt string, location_id int"))


def test_adjoining_rectangles(spark):
    rng = random.Random(2)
    boxes = []
    for _ in range(60):
        x, y = rng.randint(-300, 300) * 0.0003, rng.randint(-300, 300) * 0.0003
        boxes.append((x, y, x + rng.randint(1, 60) * 0.0007, y + rng.randint(1, 60) * 0.0007))
    boxes += [(5, 5, 6, 6), (5.4, 5.4, 5.5, 5.5)]  # one within the other, far from its edges
    boxes = [tuple(round(v, 4) for v in b) for b in boxes]
    rings = [(i, [(a, b), (c, b), (c, d), (a, d), (a, b)]) for i, (a, b, c, d) in enumerate(boxes)]
    found = {tuple(r) for r in neighbours.adjoining_zones(_edges(spark, rings)).collect()}
    unclear = {(i, j) for i, a in enumerate(boxes) for j, b in enumerate(boxes) if abs(_apart(a, b) - neighbours.GAP) < 1e-9}
    want = {(i, j) for i, a in enumerate(boxes) for j, b in enumerate(boxes) if i != j and _apart(a, b) <= neighbours.GAP}
    assert found - unclear == want - unclear and (60, 61) in found and all((b, a) in found for a, b in found)


def test_likeness_and_its_chance_level(spark):
    side = 8
    near = [(a, b) for a in range(side**2) for b in range(side**2) if abs(a // side - b // side) + abs(a % side - b % side) == 1]
    adjoining = spark.createDataFrame(near, "zone int, neighbour int")
    smooth = [(z, 10, float(z // side + 0.1 * (z % side))) for z in range(side**2)] + [(99, 3, 0.5), (98, 1, None)]
    noise = [(z, 10, float(v)) for z, v in enumerate(np.random.default_rng(0).normal(size=side**2))]
    zones = spark.createDataFrame([(z,) for z in [*range(side**2), 98, 99]], "zone int")
    for rows, alike in ((smooth, True), (noise, False)):
        effects = neighbours.neighbour_effect(spark.createDataFrame(rows, "zone int, n bigint, r double"), adjoining, zones)
        by_zone = {r.zone: r for r in effects.collect()}
        r = {z: v for z, _, v in rows}
        assert by_zone[0].neighbour_r == pytest.approx((r[1] + r[side]) / 2) and by_zone[0].neighbours == 2
        city = neighbours.citywide_likeness(effects, adjoining).first()
        have = [x for x in by_zone.values() if x.neighbours]
        assert city.likeness == pytest.approx(np.corrcoef([x.r for x in have], [x.neighbour_r for x in have])[0, 1])
        assert (city.chance < 0.01) == alike
    assert 98 not in by_zone


def _outlines_apart(a, b):
    """Smallest distance of two sets of edges (x1, y1, x2, y2), each compared with each; 0 where they cross."""

    def ends(edges):
        return edges[:, 0] + 1j * edges[:, 1], edges[:, 2] + 1j * edges[:, 3]

    def side(p, start, end):
        return np.sign(((end - start).conj() * (p - start)).imag)

    def to_edges(p, start, end):
        step = np.where(start == end, 1, end - start)
        return np.abs(p - start - np.clip(((p - start) / step).real, 0, 1) * (end - start)).min()

    (a1, a2), (b1, b2) = ends(a), ends(b)
    a1, a2 = a1[:, None], a2[:, None]
    crosses = (side(a1, b1, b2) * side(a2, b1, b2) < 0) & (side(b1, a1, a2) * side(b2, a1, a2) < 0)
    return 0 if crosses.any() else min(to_edges(a1, b1, b2), to_edges(b1, a1, a2))


def test_zones_of_the_city(spark, sf001):
    run_dir = new_run_dir(spark, "neighbours_test")
    found = rain_reports.zone_neighbour_effect(spark, sf001, run_dir).collect()
    pairs = {tuple(r) for r in spark.read.parquet(join_path(run_dir, "adjoining")).collect()}
    edges = spark.read.parquet(join_path(run_dir, "edges")).toPandas()
    shapes = {zone: rows[["x1", "y1", "x2", "y2"]].to_numpy(float) for zone, rows in edges.groupby("zone")}
    boxes = {zone: (*e[:, :2].min(0), *e[:, :2].max(0)) for zone, e in shapes.items()}
    close = [(a, b) for a in shapes for b in shapes if a < b and _apart(boxes[a], boxes[b]) <= neighbours.GAP]
    want = {(a, b) for a, b in close if _outlines_apart(shapes[a], shapes[b]) <= neighbours.GAP}
    assert {(a, b) for a, b in pairs if a < b} == want and len(pairs) == 2 * len(want)
    with_r = {x.zone for x in found}
    assert all(x.neighbours == sum(a == x.zone and b in with_r for a, b in pairs) for x in found)
    assert spark.read.parquet(join_path(run_dir, "likeness")).count() == 1
