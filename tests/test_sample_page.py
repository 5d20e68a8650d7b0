"""The sample page through scan, normalization, staging and marts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.operators import normalize
from marquee.plans import marts, staging
from marquee.sources import bookmarks, pages

from sample_feed import PAGES_DDL, SAMPLE_PAGE, page_row, with_page_number

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def raw(spark):
    feed = spark.createDataFrame([page_row()], PAGES_DDL)
    recs = pages.scan_page_records(feed).select("record.*")
    return normalize.raw_events(recs).withColumn("landed_file", F.lit("f1")) \
        .withColumn("year", F.lit(2024)).withColumn("month", F.lit(6)) \
        .withColumn("day", F.lit(1)).withColumn("hour", F.lit(12))


@pytest.fixture(scope="module")
def tables(raw):
    st = staging.build_staging(raw)
    st.update(marts.build_marts(st))
    return st


def test_raw_layout(raw):
    row = {r["id"]: r for r in raw.collect()}
    assert set(row) == {"E1", "E2", "E3"}
    assert row["E1"]["place_location_latitude"] == 43.6
    assert "place_postalCode" not in raw.columns
    assert row["E1"]["_embedded_venues"][0]["postalcode"] == "02134"
    assert row["E1"]["_embedded_attractions"][0]["classifications"][1]["subgenre"]["name"] == "Swing"


def test_row_counts(tables):
    counts = {name: df.count() for name, df in tables.items()}
    assert counts == {
        "stg_event": 3, "stg_event_prices": 2, "stg_event_classifications": 1, "stg_event_presales": 2,
        "stg_event_venues": 2, "stg_event_attractions": 5, "prod_event_details": 6,
        "prod_event_attractions": 3,
    }


def test_event_details(tables):
    rows = tables["prod_event_details"].collect()
    e1 = [r for r in rows if r["event_id"] == "E1"]
    assert len(e1) == 4
    assert {(r["event_price_min"], r["event_price_max"], r["event_price_avg_midpoint_price"]) for r in e1} == {
        (100 * 0.73, 200 * 0.73, (100 * 0.73 + 200 * 0.73) / 2), (0.0, 50.0, 25.0)}
    first = e1[0]
    assert (first["event_year"], first["event_season"], first["event_part_of_day"]) == (2024, "Summer", "Evening")
    assert first["event_place_country_region"] == "Canada - East"
    assert (first["presale_total_presales"], first["presale_total_presale_window_days"]) == (2, 4)
    (e2,) = [r for r in rows if r["event_id"] == "E2"]
    assert e2["event_start_datetime"] == dt.datetime(2024, 1, 15)
    assert (e2["event_season"], e2["event_part_of_day"], e2["presale_total_presales"]) == ("Winter", "Evening", None)
    (e3,) = [r for r in rows if r["event_id"] == "E3"]
    assert (e3["event_year"], e3["event_season"], e3["event_part_of_day"]) == (None, None, "Night")


def test_event_attractions(tables):
    rows = {(r["event_id"], r["attraction_id"]): r for r in tables["prod_event_attractions"].collect()}
    a = rows[("E1", "A1")]
    assert (a["attraction_segments"], a["attraction_genre"], a["attraction_sub_genre"]) == ("Music,Music", "Rock", "Swing")
    assert a["attraction_artist"] == "The Tides"
    assert rows[("E2", "A1")]["attraction_sub_genre"] == "Swing"
    b = rows[("E2", "A2")]
    assert (b["attraction_segments"], b["attraction_genre"]) == (None, None)


def test_manifest_and_cursor(spark):
    feed = spark.createDataFrame([page_row(1), page_row(2, body=with_page_number(5), page=4)], PAGES_DDL)
    (m,) = pages.page_manifest(feed.where("page_id = 1")).collect()
    assert (m["record_count"], m["end_of_stream"], m["bookmark"]) == (3, False, None)
    cur = {r["page_id"]: r for r in pages.page_next_cursor(feed).collect()}
    assert (cur[1]["next_start"], cur[1]["next_page"], cur[1]["stalled"]) == ("2024-01-01T00:00:00Z", 1, False)
    assert (cur[2]["next_start"], cur[2]["next_page"], cur[2]["stalled"]) == ("2024-07-05T01:00:00Z", 0, False)


def test_stalled_cursor(spark):
    page = json.loads(with_page_number(5))
    for rec in page["_embedded"]["events"]:
        rec.pop("dates", None)
    feed = spark.createDataFrame([page_row(1, body=json.dumps(page), page=4)], PAGES_DDL)
    (r,) = pages.page_next_cursor(feed).collect()
    assert (r["stalled"], r["next_start"], r["followed"]) == (True, None, None)


def test_bookmark_never_moves_back(spark):
    feed = spark.createDataFrame([page_row()], PAGES_DDL)
    state = spark.createDataFrame([("events", dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 1, tzinfo=UTC))],
                                  "feed string, cursor timestamp, updated_at timestamp")
    (r,) = bookmarks.advance_bookmark(feed, state).collect()
    assert (r["cursor"], r["changed"]) == (dt.datetime(2024, 7, 5, 1), True)
    later = state.withColumn("cursor", F.lit(dt.datetime(2025, 1, 1, tzinfo=UTC)))
    (r,) = bookmarks.advance_bookmark(feed, later).collect()
    assert (r["cursor"], r["changed"]) == (dt.datetime(2025, 1, 1), False)
    empty = spark.createDataFrame([page_row(body=json.dumps({"_links": {}}))], PAGES_DDL)
    (r,) = bookmarks.advance_bookmark(empty, later).collect()
    assert (r["cursor"], r["changed"]) == (dt.datetime(2025, 1, 1), False)


def test_sample_is_valid_json():
    assert json.loads(json.dumps(SAMPLE_PAGE))["_embedded"]["events"][0]["id"] == "E1"


def test_bookmark_added_for_a_missing_feed(spark):
    feed = spark.createDataFrame([page_row()], PAGES_DDL)
    state = spark.createDataFrame([("venues", None, dt.datetime(2024, 1, 1, tzinfo=UTC))],
                                  "feed string, cursor timestamp, updated_at timestamp")
    got = {r["feed"]: (r["cursor"], r["changed"]) for r in bookmarks.advance_bookmark(feed, state).collect()}
    assert got == {"venues": (None, False), "events": (dt.datetime(2024, 7, 5, 1), True)}
