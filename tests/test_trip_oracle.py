"""Trip cleaning against an independent SQL statement of the same rules, run in DuckDB."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from raincab.operators import trips as T
from raincab.plans import trip_reports
from raincab.sources import tables


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_zone_day_matches_sql(spark, which, request):
    base = request.getfixturevalue(which)
    ours = trip_reports.clean_trips_zone_day(spark, base)
    theirs = duck(base).execute(trip_reports.ZONE_DAY_TOTALS_SQL).fetchall()
    assert_same_rows(ours, theirs, ["day", "zone", "rides", "minutes", "passengers", "distance", "fare", "tips"])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_city_day_matches_sql(spark, which, request):
    base = request.getfixturevalue(which)
    ours = trip_reports.clean_trips_city_day(spark, base)
    theirs = duck(base).execute(trip_reports.CITY_DAY_TOTALS_SQL).fetchall()
    assert_same_rows(ours, theirs, ["day", "rides", "minutes", "passengers", "distance", "fare", "tips"])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_rejects_match_sql(spark, which, request):
    base = request.getfixturevalue(which)
    ours = trip_reports.trip_rejects(spark, base)
    theirs = duck(base).execute(trip_reports.TRIP_REJECTS_SQL).fetchall()
    assert_same_rows(ours, theirs, ["source_file", "line_no", "line", "reason"])


def test_city_day_is_resummed_zone_day(spark, sf001):
    lines = tables.trip_lines(spark, sf001)
    zone_day = T.zone_day_totals(T.narrow_clean_trips(lines))
    direct = T.city_day_totals(T.narrow_clean_trips(lines))
    resummed = T.city_day_from_zone_day(zone_day)
    assert direct.exceptAll(resummed).count() == 0
    assert resummed.exceptAll(direct).count() == 0


def test_audit_classes_add_up(spark, sf001):
    audit = trip_reports.trip_line_audit(spark, sf001).collect()
    for row in audit:
        parts = sum(row[c] for c in ["headers", "short", "rejected", "out_of_years", "bad_duration", "no_zone", "kept"])
        assert parts == row["lines"]
