"""Merging into stored tables: current events, and the history of all versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from oracle_compare import assert_same, duck, multiset
from pyspark.sql import functions as F

from marquee.functions import derive
from marquee.plans import event_history, reports
from marquee.sinks import keyed, publish
from marquee.sources import tables

UTC = dt.timezone.utc


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_merge_rewrites_only_changed_buckets(spark, scratch):
    row = "id string, turn int, value string"
    merge = lambda rows: set(keyed.merge_latest(spark.createDataFrame(rows, row), scratch, "t", "id", ["turn"], buckets=16))
    first = merge([(f"k{i}", 5, "first") for i in range(200)] + [("k1", 4, "older in one batch"), (None, 1, "no key")])
    small = merge([("k7", 6, "newer"), ("k8", 4, "older"), ("k9", 5, "tie")])
    assert len(first) == len(small) == 16 and len(first & small) == 15
    assert merge([("k7", 6, "newer"), ("k8", 4, "older")]) == small
    got = {r.id: r.value for r in keyed.read_keyed(spark, scratch, "t", spark.createDataFrame([], row).schema).collect()}
    assert len(got) == 200 and got.pop("k7") == "newer" and set(got.values()) == {"first"}
    assert merge([("added", 1, "new key")]) != small
    assert merge([]) and publish.read_committed(spark, scratch, "t").count() == 201


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_batches_equal_one_pass(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    raw, regions = tables.read_landed_events(spark, root), tables.read_state_regions(spark, root)
    months = [r[0] for r in raw.select("month").distinct().orderBy("month").collect()]
    for at in (months[::2], months[1::2], months[:2]):
        reports.merge_current_events(raw.where(F.col("month").isin(at)), regions, scratch)
    got = reports.merge_current_events(raw.limit(0), regions, scratch)
    assert_same(got.drop("landing_order"), duck(root), reports.CURRENT_EVENTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_in_batches_equals_one_pass(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    raw, regions = tables.read_landed_events(spark, root), tables.read_state_regions(spark, root)
    hours = sorted(r[0] for r in raw.select(derive.landing_hour()).distinct().collect())
    cuts = [hours[len(hours) * k // 4].replace(tzinfo=UTC) for k in (1, 2, 3)]
    hour = derive.landing_hour()
    parts = [raw.where(hour < cuts[0]), *(raw.where((hour >= a) & (hour < b)) for a, b in zip(cuts, cuts[1:])), raw.where(hour >= cuts[-1])]
    for part in parts:
        event_history.extend_history(part, regions, scratch)
        before = publish.committed_versions(spark, scratch)
        event_history.extend_history(part, regions, scratch)
        assert publish.committed_versions(spark, scratch) == before
    got = event_history.read_history(spark, scratch)
    assert_same(got, duck(root), event_history.EVENT_HISTORY_SQL)
    now = event_history.events_as_of(spark, scratch, dt.datetime(2100, 1, 1, tzinfo=UTC))
    assert now.count() == raw.select("id").distinct().count()
    assert multiset(tuple(r) for r in event_history.events_as_of(spark, scratch, dt.datetime(2000, 1, 1, tzinfo=UTC)).collect()) == Counter()


def test_a_listing_that_changes_back_begins_a_new_version(spark, data_dir, scratch):
    raw = tables.read_landed_events(spark, os.path.join(data_dir, "sf0.001"))
    one = raw.limit(1).drop("id", "name", "year", "month", "day", "hour", "landed_file")
    # A made-up event in five files: its name changes, changes back within the hour, and then stays.
    files = spark.createDataFrame([("e", n, 2025, 1, 1, h, f"f{k}") for k, (n, h) in enumerate(
        [("A", 1), ("B", 2), ("A", 2), ("A", 3), (None, 4)])], "id string, name string, year int, month int, day int, hour int, landed_file string")
    landed = files.join(F.broadcast(one)).select(*raw.columns)
    for file in ("f0", "f1", "f2", "f3", "f4"):
        event_history.extend_history(landed.where(F.col("landed_file") == file), None, scratch)
    at = lambda h: dt.datetime(2025, 1, 1, h)
    got = event_history.read_history(spark, scratch).orderBy("version").select("event_name", "version", "first_landed_file", "valid_from", "valid_to")
    assert [tuple(r) for r in got.collect()] == [
        ("A", 1, "f0", at(1), at(2)), ("B", 2, "f1", at(2), at(2)), ("A", 3, "f2", at(2), at(4)), (None, 4, "f4", at(4), None)]
