"""The paged-feed connector: paging rules, and slices that agree with one cursor."""

from __future__ import annotations

import json
import os

import pytest

from marquee.sources import pages, tables


def test_feed_stream_lands_like_stored_ingest(spark, data_dir, scratch):
    from marquee.streaming import feeds

    root = os.path.join(data_dir, "sf0.01")
    stored = tables.read_feed_pages(spark, root)
    starts = sorted(r[0] for r in stored.where("feed = 'events' and request_page = 0 and request_start is not null")
                    .select("request_start").distinct().collect())
    state = tables.read_feed_state(spark, root)
    options = dict(transport="replay", replay_path=tables.table_path(root, "feed_pages"))
    # A first run over the first window, then a restart that sees all windows.
    feeds.stream_feed_ingest(spark, f"{scratch}/ckpt", f"{scratch}/w", state, bounds=starts[:2], **options)
    landed = feeds.stream_feed_ingest(spark, f"{scratch}/ckpt", f"{scratch}/w", state,
                                      bounds=starts + ["9999-12-31T00:00:00Z"], **options)
    ids = {r[0] for r in landed.select("id").distinct().collect()}
    want = {r[0] for r in pages.page_records(stored).select("event_id").distinct().collect()}
    assert ids == want
    import datetime as dt

    from marquee.plans import refresh
    from marquee.sinks import landing

    refresh.ingest_event_pages(spark, stored, state, f"{scratch}/batch", f"{scratch}/bq",
                               dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc))
    assert landed.count() == landing.read_landed(spark, f"{scratch}/batch").count()
