"""Odd but legal page content, strict text ends, and bookmarks after a crash. All pages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee import session
from marquee.functions import parsing
from marquee.operators import digests, normalize
from marquee.plans import refresh
from marquee.sinks import content_ledger, landing
from marquee.sources import pages as page_src

PAGES = "page_id long, crawl_id long, feed string, request_start string, request_page int, fetched_at timestamp, http_status int, body string"


def _page(number: int, records: list, day: int = 1):
    body = json.dumps({"_embedded": {"events": records}, "_links": {}, "page": {}})
    return (number, 1, "events", "2025-01-01T00:00:00Z", 0, dt.datetime(2026, 7, day), 200, body)


def _record(name: str, start: dict) -> dict:
    return {"id": name, "name": name, "dates": {"start": start}}


def test_digest_accepts_cut_off_emoji_and_huge_numbers():
    body = '{"_embedded": {"events": [{"name": "Rock \\ud83d", "n": %s}]}}'
    same = [digests.canonical_items_digest(body % n, "events") for n in ("1e5000", "10e4999", "1" + "0" * 5000)]
    assert same[0] and len(set(same)) == 1
    assert digests.canonical_items_digest(body % "1e5001", "events") != same[0]
    around = [digests.canonical_items_digest(body % n, "events") for n in ("1e300", "1" + "0" * 300)]
    assert around[0] == around[1]


def test_pages_whose_digests_start_alike_get_files_of_their_own(spark):
    rows = spark.createDataFrame([("ab" * 4 + "0" * 56,), ("ab" * 4 + "1" * 56,)], "content_digest string")
    assert rows.select(landing.landed_file_name("events", dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))).distinct().count() == 2


def test_text_that_ends_in_a_line_feed_is_no_value(spark):
    rows = spark.createDataFrame([("2024-05-01\n", "41.5\n", "true\n")], "t string, n string, b string")
    cast = parsing.safe_cast_columns(rows, {"t": "timestamp", "n": "double", "b": "boolean"})
    assert tuple(cast.first()) == (None, None, None)
    assert rows.select(parsing.parse_date("t")).first()[0] is None


def test_columns_without_a_type_stay_text_and_long_integers_stay_exact(spark, scratch):
    long = ["12345678901234567890123", "12345678901234567890124"]
    rows = spark.createDataFrame([("null", "[]", "{}", n) for n in long], "a string, b string, c string, n string")
    out = normalize.decode_json_columns(rows)
    assert [t for _, t in out.dtypes][:3] == ["string"] * 3
    assert sorted(str(r.n) for r in out.collect()) == long
    out.write.parquet(f"{scratch}/decoded")


@pytest.mark.parametrize("step", ["landing.sink_hourly_parquet", "content_ledger.record", "landing.commit_batch"])
def test_rows_and_bookmark_count_together(spark, scratch, monkeypatch, step):
    session.prepare(spark)
    pages = spark.createDataFrame([
        _page(1, [_record("a", {"dateTime": "2026-05-01T00:00:00Z"})]),
        _page(2, [_record("b", {"localDate": "2031-01-01"})], 2),
    ], PAGES)
    state = spark.createDataFrame([("events", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1))], "feed string, cursor timestamp, updated_at timestamp")
    run = lambda part: refresh.ingest_event_pages(spark, part, state, f"{scratch}/landing", f"{scratch}/bad")
    cursor = lambda: landing.saved_state(spark, f"{scratch}/landing").select(F.col("cursor").cast("string")).first()[0]
    run(pages.where("page_id = 2"))
    assert cursor() == "2025-01-01 00:00:00"  # local dates do not move it

    module, name = step.split(".")
    whole = getattr(getattr(refresh, module), name)

    def stops(*args, **kwargs):
        if name != "commit_batch":
            whole(*args, **kwargs)
        raise RuntimeError("stopped here")

    with monkeypatch.context() as patch:
        patch.setattr(getattr(refresh, module), name, stops)
        with pytest.raises(RuntimeError, match="stopped here"):
            run(pages)
    assert landing.read_landed(spark, f"{scratch}/landing").count() == 1 and cursor() == "2025-01-01 00:00:00"
    for _ in range(2):
        run(pages)
        assert landing.read_landed(spark, f"{scratch}/landing").count() == 2 and cursor() == "2026-05-01 00:00:00"


def test_ledger_finds_exactly_the_landed_digests(spark, scratch):
    digest = lambda n: F.sha2(F.col("id").cast("string"), 256).alias("content_digest")
    landed, asked = spark.range(3000).select("id", digest(0)), spark.range(2000, 6000).select("id", digest(0))
    for batch, part in (("1", "id < 1500"), ("2", "id >= 1500"), ("stopped", "id < 0")):
        content_ledger.record(landed.where(part), scratch, batch)
    content_ledger.record(asked, scratch, "not committed")
    new = content_ledger.unseen(asked, scratch, ["1", "2", "stopped"])
    assert sorted(r.id for r in new.collect()) == list(range(3000, 6000))
    blocks = spark.read.parquet(f"{scratch}/filter/batch=1", f"{scratch}/filter/batch=2")
    assert 1000 <= content_ledger.maybe_landed(asked, blocks).count() < 1020
    assert content_ledger.unseen(asked, scratch, []).count() == 4000


def test_next_links_that_break_url_rules_are_read(spark):
    hrefs = {"/e?page=1&size=200{&sort}&startDateTime=2025-01-01T00%3A00%3A00Z": ("2025-01-01T00:00:00Z", 1),
             "/e?startDateTime=2025-01-01 00:00&page=2#page=9": ("2025-01-01 00:00", 2),
             "/e?startDateTime=100%&xpage=3": ("100%", None), "/page=4": (None, None), "": (None, None)}
    pages = [_page(k, []) for k in range(len(hrefs))]
    bodies = [json.dumps({"_links": {"next": {"href": h}}}) for h in hrefs]
    got = page_src.page_next_cursor(spark.createDataFrame([(*p[:-1], b) for p, b in zip(pages, bodies, strict=True)], PAGES))
    assert [(r.next_start, r.next_page) for r in got.orderBy("page_id").collect()] == list(hrefs.values())
