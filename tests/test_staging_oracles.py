"""Staging tables against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from marquee.plans import staging
from marquee.sources import tables

from oracle_compare import assert_same, duck

CASES = {
    "stg_event": (lambda raw, regions: staging.stg_event(raw, regions), staging.STG_EVENT_SQL),
    "stg_event_prices": (lambda raw, regions: staging.stg_event_prices(raw), staging.STG_EVENT_PRICES_SQL),
    "stg_event_classifications": (lambda raw, regions: staging.stg_event_classifications(raw),
                                  staging.STG_EVENT_CLASSIFICATIONS_SQL),
    "stg_event_presales": (lambda raw, regions: staging.stg_event_presales(raw), staging.STG_EVENT_PRESALES_SQL),
    "stg_event_venues": (lambda raw, regions: staging.stg_event_venues(raw), staging.STG_EVENT_VENUES_SQL),
    "stg_event_attractions": (lambda raw, regions: staging.stg_event_attractions(raw),
                              staging.STG_EVENT_ATTRACTIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_staging_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    raw = tables.read_landed_events(spark, root)
    build, sql = CASES[name]
    assert_same(build(raw, tables.read_state_regions(spark, root)), duck(root), sql)
