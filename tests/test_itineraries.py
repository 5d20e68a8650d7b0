"""Performers' itineraries: stored listings against SQL, and distances at the edges of the map."""

from __future__ import annotations

import math
import os

import pytest
from oracle_compare import assert_same, duck

from marquee.plans import itineraries
from marquee.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_itineraries_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = itineraries.attraction_itineraries(tables.read_landed_events(spark, root))
    assert_same(got, duck(root), itineraries.ATTRACTION_ITINERARIES_SQL)
    assert itineraries.attraction_itineraries(tables.read_landed_events(spark, root).limit(0)).count() == 0


def test_distances(spark):
    half = math.pi * 6371
    cases = [((0, 0, 0, 0), 0), ((90, 10, -90, 50), half), ((0, 180, 0, -180), 0), ((0, 0, 0, 180), half), ((45, 3, 45, 3), 0),
             ((91, 0, 0, 0), None), ((0, 0, 0, -181), None), ((None, 0, 0, 0), None), ((float("nan"), 0, 0, 0), None)]
    rows = [(k, *(None if v is None else float(v) for v in place)) for k, (place, _) in enumerate(cases)]
    table = spark.createDataFrame(rows, "k int, a double, b double, c double, d double")
    got = [r[0] for r in table.orderBy("k").select(itineraries.great_circle_km("a", "b", "c", "d")).collect()]
    assert all(g is None if w is None else abs(g - w) < 1e-6 for g, (_, w) in zip(got, cases, strict=True))
