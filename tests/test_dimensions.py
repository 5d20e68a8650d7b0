"""Venue and performer dimensions against brute force over the raw rows."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import duckdb
import pytest

from marquee import jobs

FOLDERS = ["sf0.01", "odd"]
NUMBER = re.compile(r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$")


def _raw_rows(root):
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{root}/landed_events.parquet')")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def _num(text):
    return float(text) if isinstance(text, str) and NUMBER.match(text) else None


def _max(values):
    values = [v for v in values if v is not None]
    return max(values) if values else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_venue_catalog(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    by_venue = defaultdict(lambda: defaultdict(list))
    order = {}
    for r in _raw_rows(root):
        order[r["landed_file"]] = (r["year"], r["month"], r["day"], r["hour"], r["landed_file"])
        for v in r["_embedded_venues"] or []:
            if v["id"] is not None:
                by_venue[v["id"]][r["landed_file"]].append(v)
    want = {}
    for vid, files in by_venue.items():
        f = max(files, key=lambda x: order[x])
        items = files[f]
        want[vid] = (
            _max(i["name"] for i in items), _max((i["city"] or {}).get("name") for i in items),
            _max((i["state"] or {}).get("name") for i in items),
            _max((i["country"] or {}).get("countrycode") for i in items),
            _max(_num((i["location"] or {}).get("latitude")) for i in items),
            _max(_num((i["location"] or {}).get("longitude")) for i in items), f,
        )
    got = {r["venue_id"]: tuple(r)[1:] for r in jobs.venue_catalog(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_attractions_per_segment(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    segments, events = defaultdict(set), defaultdict(set)
    for r in _raw_rows(root):
        for a in r["_embedded_attractions"] or []:
            if a["id"] is None:
                continue
            events[a["id"]].add(r["id"])
            for c in a["classifications"] or []:
                if c["primary"] and (c["segment"] or {}).get("name") is not None:
                    segments[c["segment"]["name"]].add(a["id"])
    want = set()
    for seg, ids in segments.items():
        ranked = sorted(ids, key=lambda x: (-len(events[x]), x))[:5]
        want |= {(seg, a, len(events[a]), i + 1) for i, a in enumerate(ranked)}
    got = {tuple(r) for r in jobs.top_attractions_per_segment(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciliations_are_consistent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rec = jobs.venue_feed_reconciliation(spark, root).collect()
    assert all(r["status"] in ("events_only", "feed_only", "name_differs") for r in rec)
    for r in rec:
        if r["status"] == "events_only":
            assert r["name_in_feed"] is None
        if r["status"] == "name_differs":
            assert r["name_in_events"] != r["name_in_feed"]
    ids = [r["venue_id"] for r in rec]
    assert len(ids) == len(set(ids))
    rec = jobs.attraction_feed_reconciliation(spark, root).collect()
    ids = [r["attraction_id"] for r in rec]
    assert len(ids) == len(set(ids))


def test_reconciliation_statuses(spark):
    from marquee.plans import reports

    # Made-up venue rows on both sides.
    listed = spark.createDataFrame(
        [("E1", "V1", "Arena"), ("E2", "V2", "Hall"), ("E3", "V3", None), ("E4", None, "Nowhere")],
        "event_id string, venue_id string, venue_name string")
    feed = spark.createDataFrame(
        [("V1", "Arena"), ("V2", "Hall "), ("V3", "Club"), ("V4", "Dome"), (None, "Ghost")],
        "id string, name string")
    got = {r["venue_id"]: (r["status"], r["name_in_events"], r["name_in_feed"])
           for r in reports.venue_feed_reconciliation(listed, feed).collect()}
    assert got == {"V2": ("name_differs", "Hall", "Hall "), "V3": ("name_differs", None, "Club"),
                   "V4": ("feed_only", None, "Dome")}
