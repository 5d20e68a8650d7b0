"""Marts and the presale summary against reference SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from marquee.plans import marts, staging
from marquee.sources import tables

from oracle_compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marts_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw = tables.read_landed_events(spark, root)
    st = staging.build_staging(raw, tables.read_state_regions(spark, root))
    built = marts.build_marts(st)
    con = duck(root)
    assert_same(built["prod_event_details"], con, marts.PROD_EVENT_DETAILS_SQL)
    assert_same(built["prod_event_attractions"], con, marts.PROD_EVENT_ATTRACTIONS_SQL)
    assert_same(marts.presale_summary(st["stg_event_presales"]), con, marts.PRESALE_SUMMARY_SQL)
