"""Stored-response scans and audits against plain-Python answers."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.operators import digests
from marquee.sources import pages, tables

import pages_reference as ref
from sample_feed import NO_BODY, PAGES_DDL, page_row

FOLDERS = ["sf0.01", "odd"]


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r))
    return Counter(out)


def _ref(rows):
    return Counter(tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_records(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = pages.page_records(tables.read_feed_pages(spark, root))
    assert _rows(got) == _ref(ref.page_records(ref.load(root)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_manifest(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = pages.page_manifest(tables.read_feed_pages(spark, root))
    assert _rows(got) == _ref(ref.page_manifest(ref.load(root)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_next_cursor(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = pages.page_next_cursor(tables.read_feed_pages(spark, root))
    assert _rows(got) == _ref(ref.next_cursor(ref.load(root)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_crawl_summary(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = pages.crawl_summary(tables.read_feed_pages(spark, root))
    assert _rows(got) == _ref(ref.crawl_summary(ref.load(root)))


def test_quarantine_reasons(spark):
    # Made-up responses covering each reason.
    rows = [
        page_row(1), page_row(2, status=503, body='{"fault": "busy"}'), page_row(3, body="   "),
        page_row(4, body=NO_BODY), page_row(5, body='{"_embedded": {"events": [{"id": "E1"}'),
        page_row(6, body="<html>oops</html>"), page_row(7, body='[{"id": 1}]'), page_row(8, body='"x"'),
        page_row(9, body='{"a": 1} trailing'), page_row(10, body='{"_links": {}}'),
    ]
    feed = spark.createDataFrame(rows, PAGES_DDL)
    got = {r["page_id"]: r["reason"] for r in pages.quarantine_bad_pages(feed).collect()}
    assert got == {2: "http_error", 3: "no_body", 4: "no_body", 5: "unparsable", 6: "unparsable",
                   7: "unparsable", 8: "unparsable", 9: "unparsable"}


def test_duplicate_pages_content_rules(spark):
    base = json.loads(json.dumps({"_embedded": {"events": [{"id": "E1", "n": 1.5}, {"id": "E2"}]}}))
    respelled = '{ "_embedded" : {"events": [{"n": 15e-1, "id": "E1"}, {"id": "E2"}]}, "_links": {"x": 1} }'
    swapped = json.dumps({"_embedded": {"events": [{"id": "E2"}, {"id": "E1", "n": 1.5}]}})
    changed = json.dumps({"_embedded": {"events": [{"id": "E1", "n": 1.6}, {"id": "E2"}]}})
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [page_row(1, body=json.dumps(base), fetched=t0),
            page_row(2, body=respelled, fetched=t0 + dt.timedelta(hours=1)),
            page_row(3, body=swapped, fetched=t0 + dt.timedelta(hours=2)),
            page_row(4, body=changed, fetched=t0 + dt.timedelta(hours=3)),
            page_row(5, body=json.dumps({"_embedded": {"events": []}}), fetched=t0)]
    feed = spark.createDataFrame(rows, PAGES_DDL)
    got = {r["page_id"]: (r["first_page_id"], r["is_repeat"]) for r in digests.duplicate_pages(spark, feed).collect()}
    assert got == {1: (1, False), 2: (1, True), 3: (3, False), 4: (4, False)}


def test_large_pages_reach_python_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_bytes(body: pa.Array) -> pa.Array:
        return pa.array([body.nbytes] * len(body))

    large = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("body"))
    assert large.select(batch_bytes("body").alias("n")).agg(F.max("n")).first()[0] < 8 << 20


def test_page_chains_follow_cursors(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def body(n, nxt):
        links = {"next": {"href": f"/e?startDateTime=S&page={nxt}"}} if nxt is not None else {}
        return json.dumps({"_embedded": {"events": [{"id": f"E{n}"}]}, "_links": links})

    rows = [
        page_row(1, crawl_id=7, body=body(1, 1), start="S", page=0, fetched=t0),
        page_row(2, crawl_id=7, body=body(2, 2), start="S", page=1, fetched=t0 + dt.timedelta(seconds=1)),
        page_row(3, crawl_id=7, body=body(3, None), start="S", page=2, fetched=t0 + dt.timedelta(seconds=2)),
        page_row(4, crawl_id=7, body=body(4, 1), start="S", page=0, fetched=t0 + dt.timedelta(seconds=3)),
        page_row(5, crawl_id=8, body=body(5, None), start="S", page=1, fetched=t0),
    ]
    feed = spark.createDataFrame(rows, PAGES_DDL)
    got = {r["page_id"]: (r["chain_head"], r["chain_position"], r["chain_length"])
           for r in pages.page_chains(spark, feed).collect()}
    assert got == {1: (1, 0, 3), 2: (1, 1, 3), 3: (1, 2, 3), 4: (4, 0, 1), 5: (5, 0, 1)}
