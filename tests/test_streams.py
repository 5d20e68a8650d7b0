"""Streams over stored responses equal their batch answers, across restarts."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq

from marquee import schemas
from marquee.sources import pages as page_src
from marquee.sources import tables
from marquee.streaming import feeds


def _split_into_files(src: str, dst: str, parts: int) -> None:
    """Copy the stored responses into several files, newest first, so they arrive out of order."""
    table = pq.read_table(src).sort_by([("fetched_at", "descending")])
    os.makedirs(dst)
    step = max(1, -(-table.num_rows // parts))
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), f"{dst}/part-{i:05d}.parquet")


def test_landing_counts_stream_equals_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    incoming = f"{scratch}/incoming"
    _split_into_files(f"{root}/feed_pages.parquet", incoming, 4)
    got = feeds.stream_landing_counts(spark, incoming, f"{scratch}/ckpt", f"{scratch}/table", max_files_per_trigger=1)
    batch = feeds.landing_counts(tables.read_feed_pages(spark, root))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in batch.collect())


def test_status_stream_survives_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    incoming = f"{scratch}/incoming"
    staged = f"{scratch}/staged"
    _split_into_files(f"{root}/feed_pages.parquet", staged, 4)
    os.makedirs(incoming)
    files = sorted(os.listdir(staged))
    for name in files[:2]:
        shutil.copy(f"{staged}/{name}", incoming)
    feeds.stream_current_event_status(spark, incoming, f"{scratch}/ckpt", f"{scratch}/table", 1)
    for name in files[2:]:
        shutil.copy(f"{staged}/{name}", incoming)
    got = feeds.stream_current_event_status(spark, incoming, f"{scratch}/ckpt", f"{scratch}/table", 1)
    batch = feeds.latest_status(tables.read_feed_pages(spark, root)).drop("position")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in batch.collect())
    recs = page_src.page_records(tables.read_feed_pages(spark, root)).where("event_id is not null")
    assert got.count() == recs.select("event_id").distinct().count()


def test_stream_ingest_lands_each_content_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    incoming = f"{scratch}/incoming"
    _split_into_files(f"{root}/feed_pages.parquet", incoming, 4)
    state = tables.read_feed_state(spark, root)
    landed = feeds.stream_ingest(spark, incoming, f"{scratch}/ckpt", f"{scratch}/work", state, 1)
    first = landed.count()
    again = feeds.stream_ingest(spark, incoming, f"{scratch}/ckpt2", f"{scratch}/work", state, 1)
    assert again.count() == first
    assert set(again.columns) >= set(schemas.column_names(schemas.RAW_EVENTS))


def test_landing_counts_survive_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    incoming, staged = f"{scratch}/incoming", f"{scratch}/staged"
    _split_into_files(f"{root}/feed_pages.parquet", staged, 4)
    os.makedirs(incoming)
    files = sorted(os.listdir(staged))
    shutil.copy(f"{staged}/{files[0]}", incoming)
    feeds.stream_landing_counts(spark, incoming, f"{scratch}/ckpt", f"{scratch}/table", 1)
    for name in files[1:]:
        shutil.copy(f"{staged}/{name}", incoming)
    got = feeds.stream_landing_counts(spark, incoming, f"{scratch}/ckpt", f"{scratch}/table", 1)
    batch = feeds.landing_counts(tables.read_feed_pages(spark, root))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in batch.collect())
