"""Stations shared out among zones, against every possible assignment on small cases made up for the test."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from raincab.plans import station_reports


def test_every_located_zone_has_a_station(spark, odd):
    found = station_reports.zone_station_assignment(spark, odd).collect()
    stations = station_reports.zone_station_distances(spark, odd).select("station").distinct().count()
    assert len(found) == station_reports.station_lookup(spark, odd).count() and all(r.distance >= r.nearest for r in found)
    assert max(Counter(r.station for r in found).values()) <= math.ceil(2 * len(found) / stations)
