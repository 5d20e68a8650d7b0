"""Properties of the staging tables and marts over the stored tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import marts, staging
from marquee.sources import tables

FOLDERS = ["sf0.01", "odd"]


def _ms(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_repeated_input_changes_no_staging_table(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw = tables.read_landed_events(spark, root)
    regions = tables.read_state_regions(spark, root)
    once = staging.build_staging(raw, regions)
    twice = staging.build_staging(raw.unionByName(raw).repartition(5), regions)
    for name in once:
        assert _ms(once[name]) == _ms(twice[name]), name


@pytest.mark.parametrize("folder", FOLDERS)
def test_detail_rows_follow_fanout(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw = tables.read_landed_events(spark, root)
    st = staging.build_staging(raw, tables.read_state_regions(spark, root))
    details = marts.build_marts(st)["prod_event_details"]
    audit = jobs.event_fanout_audit(spark, root)
    assert audit.agg(F.sum("detail_rows")).first()[0] == details.count()
    assert details.select("event_id").distinct().count() == st["stg_event"].select("event_id").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_attraction_mart_key_is_unique(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    mart = marts.prod_event_attractions(staging.stg_event_attractions(tables.read_landed_events(spark, root)))
    assert mart.count() == mart.select("event_id", "attraction_id").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_prices_are_positive_and_converted(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    prices = staging.stg_event_prices(tables.read_landed_events(spark, root))
    assert prices.where(~((F.col("event_price_min") + F.col("event_price_max")) > 0)).count() == 0
    assert prices.where(F.isnan("event_price_min") | F.isnan("event_price_max")).count() == 0


def test_cursor_never_moves_back(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = jobs.bookmark_history(spark, root).orderBy("first_fetched_at", "crawl_id").collect()
    cursors = [r["cursor_after"] for r in rows if r["cursor_after"] is not None]
    assert cursors == sorted(cursors)
