"""Which zones adjoin, and whether adjoining zones react alike to rain.

Two zones adjoin if their areas are at most ``GAP`` apart, since outlines drawn one by
one rarely touch exactly.  Outline edges are indexed by the cells of a grid around
them, so an edge is compared with those close to it only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincab.operators.outlines import containing_zones

GAP = 0.001  # degrees
CELL = 0.004
REASSIGNMENTS = 999


def _square(x: Column) -> Column:
    return x * x


def _to_segment(p: tuple[Column, Column], a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Squared distance from a point to the segment from a to b."""
    length = _square(b[0] - a[0]) + _square(b[1] - a[1])
    along = F.coalesce(F.try_divide((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1]), length), F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return _square(p[0] - a[0] - t * (b[0] - a[0])) + _square(p[1] - a[1] - t * (b[1] - a[1]))


def _side(p: tuple[Column, Column], a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    return F.signum((b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]))


def adjoining_zones(edges: DataFrame) -> DataFrame:
    """(zone, neighbour): every two zones whose areas are at most ``GAP`` apart, both ways round.

    ``edges`` is from ``outline_edges``.  A zone within another has no edge near it
    perhaps, so one corner of each polygon is looked up in the other zones too.
    """
    corners = ["x1", "y1", "x2", "y2"]
    plain = edges.select("zone", *[F.col(c).cast("double").alias(c) for c in corners]).distinct()

    def cells(a: str, b: str, around: float) -> Column:
        return F.sequence(F.floor((F.least(a, b) - around) / CELL), F.floor((F.greatest(a, b) + around) / CELL))

    def indexed(around: float) -> DataFrame:
        return plain.withColumn("cx", F.explode(cells("x1", "x2", around))).withColumn("cy", F.explode(cells("y1", "y2", around)))

    other = indexed(0.0).select("cx", "cy", F.col("zone").alias("neighbour"), *[F.col(c).alias(f"o{c}") for c in corners])
    near = indexed(GAP).join(other, ["cx", "cy"]).filter("zone < neighbour")
    a, b, c, d = [(F.col(f"{o}x{i}"), F.col(f"{o}y{i}")) for o in ("", "o") for i in (1, 2)]
    crossing = (_side(a, c, d) * _side(b, c, d) < 0) & (_side(c, a, b) * _side(d, a, b) < 0)
    apart = F.least(_to_segment(a, c, d), _to_segment(b, c, d), _to_segment(c, a, b), _to_segment(d, a, b))
    close = near.filter(crossing | (apart <= GAP * GAP)).select("zone", "neighbour")

    first = edges.groupBy("zone", "polygon").agg(F.min(F.struct("x1", "y1")).alias("p"))
    spots = first.select(F.struct("zone", "polygon").alias("station"), F.col("p.y1").alias("lat"), F.col("p.x1").alias("lon"))
    within = containing_zones(spots, edges).select(F.col("station.zone").alias("zone"), F.explode("zones").alias("neighbour"))
    found = close.unionByName(within.filter("zone != neighbour"))
    return found.unionByName(found.select(F.col("neighbour").alias("zone"), F.col("zone").alias("neighbour"))).distinct()


def neighbour_effect(correlations: DataFrame, adjoining: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone with an area and a correlation: r, neighbours, neighbour_r (their mean; NULL without any)."""
    known = correlations.filter("r IS NOT NULL").join(zones.select("zone").distinct(), "zone", "left_semi").select("zone", "r")
    others = known.select(F.col("zone").alias("neighbour"), F.col("r").alias("other"))
    means = adjoining.join(others, "neighbour").groupBy("zone").agg(F.count(F.lit(1)).alias("n"), F.avg("other").alias("neighbour_r"))
    both = known.join(means, "zone", "left")
    return both.select("zone", "r", F.coalesce("n", F.lit(0)).cast("int").alias("neighbours"), "neighbour_r")


def likeness(r: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Correlation of each row of ``r`` with the mean over the linked zones, over zones that have links."""
    linked = links.sum(1) > 0
    own, means = r[:, linked], (r @ links.T)[:, linked] / links.sum(1)[linked]
    own, means = own - own.mean(1, keepdims=True), means - means.mean(1, keepdims=True)
    return (own * means).sum(1) / np.sqrt((own**2).sum(1) * (means**2).sum(1))


def citywide_likeness(effects: DataFrame, adjoining: DataFrame) -> DataFrame:
    """One row (likeness, chance): how alike adjoining zones are, and how often a random map is as much so.

    Both tables are bounded by the zone table, and are judged in one task.
    """
    pairs = effects.select("zone", "r").join(adjoining, "zone", "left").withColumn("city", F.lit(0))

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        r = rows.groupby("zone")["r"].first().sort_index()
        place = {zone: i for i, zone in enumerate(r.index)}
        links = np.zeros((len(r), len(r)))
        for zone, other in rows[["zone", "neighbour"]].dropna().itertuples(index=False):
            if other in place:
                links[place[zone], place[other]] = 1
        if np.count_nonzero(links.sum(1)) < 2:
            return pd.DataFrame({"likeness": [None], "chance": [None]}, dtype=float)
        rng = np.random.default_rng(1)
        values = r.to_numpy()
        shuffled = np.stack([rng.permutation(values) for _ in range(REASSIGNMENTS)])
        found = likeness(values[None], links)[0]
        return pd.DataFrame({"likeness": [found], "chance": [float((likeness(shuffled, links) >= found - 1e-12).mean())]})

    return pairs.groupBy("city").applyInPandas(judge, "likeness double, chance double")
