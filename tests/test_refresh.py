"""Publishing, full refresh, incremental refresh and the page-to-mart chain."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import derive
from marquee.plans import incremental, refresh
from marquee.sinks import publish
from marquee.sources import tables

UTC = dt.timezone.utc


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_failed_refresh_keeps_previous_version(spark, scratch):
    table = f"{scratch}/t"
    first = publish.publish_table(spark.range(3).withColumnRenamed("id", "x"), table)
    assert publish.read_current(spark, table).count() == 3

    def boom(x):
        raise RuntimeError("failure while writing")

    from pyspark.sql.functions import udf
    failing = spark.range(5).withColumnRenamed("id", "x").withColumn("x", udf(boom, "long")(F.col("x")))
    with pytest.raises(Exception):
        publish.publish_table(failing, table)
    assert publish.current_version(spark, table) == first.rsplit("/", 1)[1]
    assert sorted(r.x for r in publish.read_current(spark, table).collect()) == [0, 1, 2]


def test_fixed_schema_is_enforced(spark, scratch):
    with pytest.raises(ValueError):
        publish.publish_table(spark.range(1), f"{scratch}/t", ddl=schemas.STG_EVENT_PRICES)


def test_refresh_all_tables_is_repeatable(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    raw = tables.read_landed_events(spark, root)
    regions = tables.read_state_regions(spark, root)
    first = refresh.refresh_all_tables(spark, raw, regions, f"{scratch}/tables")
    second = refresh.refresh_all_tables(spark, raw.repartition(7), regions, f"{scratch}/tables")
    for name in schemas.TABLE_SCHEMAS:
        a = spark.read.parquet(first[name])
        b = spark.read.parquet(second[name])
        assert a.schema == b.schema
        assert _multiset(a) == _multiset(b), name


def test_venues_stored_in_id_order(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    written = refresh.refresh_one(spark, "stg_event_venues", tables.read_landed_events(spark, root),
                                  None, f"{scratch}/tables")
    ids = [r.venue_id for r in spark.read.parquet(written).collect()]
    assert ids == sorted(ids, key=lambda v: (v is not None, v))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_equals_full_rebuild(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    raw = tables.read_landed_events(spark, root)
    regions = tables.read_state_regions(spark, root)
    hours = sorted(r[0] for r in raw.select(derive.landing_hour()).distinct().collect())
    split = hours[len(hours) // 2].replace(tzinfo=UTC)
    h = derive.landing_hour()
    state = incremental.full_state(spark, raw.where(h < F.lit(split)), regions, f"{scratch}/inc")
    after = incremental.incremental_refresh(spark, state, raw.where(h >= F.lit(split)), regions, f"{scratch}/inc")
    full = refresh.refresh_all_tables(spark, raw, regions, f"{scratch}/full")
    for name in schemas.TABLE_SCHEMAS:
        assert _multiset(publish.read_parts(spark, after[name])) == _multiset(spark.read.parquet(full[name])), name
        assert _multiset(publish.read_committed(spark, f"{scratch}/inc", name)) == \
            _multiset(spark.read.parquet(full[name])), name
    # Tables that only gain rows keep their earlier folder and add one for the new rows.
    for name in incremental.APPENDED:
        assert len(after[name]) == 2 and after[name][0] == state[name], name


def test_pages_to_marts_rerun_lands_nothing(spark, data_dir, scratch):
    from marquee.sinks import landing as land

    root = os.path.join(data_dir, "sf0.01")
    pages = tables.read_feed_pages(spark, root)
    state = tables.read_feed_state(spark, root)
    landing = f"{scratch}/landing"
    t = dt.datetime(2026, 9, 1, 10, tzinfo=UTC)
    refresh.ingest_event_pages(spark, pages, state, landing, f"{scratch}/q", t)
    first = spark.read.schema(schemas.RAW_EVENTS).parquet(landing).count()
    refresh.ingest_event_pages(spark, pages, state, landing, f"{scratch}/q",
                               t + dt.timedelta(hours=1))
    assert spark.read.schema(schemas.RAW_EVENTS).parquet(landing).count() == first
    landed = spark.read.schema(schemas.RAW_EVENTS).parquet(landing)
    assert landed.select("year", "month", "day", "hour").distinct().collect()[0] == (2026, 9, 1, 10)
    saved = land.saved_state(spark, landing).where("feed = 'events'").first()
    assert saved["cursor"] is not None


def test_skip_duplicate_batches(spark):
    import json as _json

    from marquee.operators import digests
    from marquee.sinks import landing

    from sample_feed import PAGES_DDL, SAMPLE_PAGE, page_row

    base = _json.dumps(SAMPLE_PAGE)
    changed = _json.loads(base)
    changed["_embedded"]["events"][0]["name"] = "Harbour Lights II"
    reordered = _json.loads(base)
    reordered["_embedded"]["events"].reverse()
    t0 = dt.datetime(2024, 6, 1, 12, tzinfo=UTC)
    first = spark.createDataFrame([page_row(1, body=base, fetched=t0)], PAGES_DDL) \
        .withColumn("content_digest", digests.page_content_digest())
    ledger = first.select("content_digest")
    later = spark.createDataFrame([
        page_row(2, body=base, fetched=t0 + dt.timedelta(hours=1)),
        page_row(3, body=_json.dumps(changed), fetched=t0 + dt.timedelta(hours=1)),
        page_row(4, body=_json.dumps(reordered), fetched=t0 + dt.timedelta(hours=1)),
    ], PAGES_DDL).withColumn("content_digest", digests.page_content_digest())
    kept = sorted(r.page_id for r in landing.sink_skip_duplicate_batches(later, ledger).collect())
    assert kept == [3, 4]


def test_safe_cast_columns(spark):
    from marquee.functions import parsing

    df = spark.createDataFrame([("2024-01-01T00:00:00Z", "TBA", "n/a", "yes")],
                               "a string, b string, c string, d string")
    out = parsing.safe_cast_columns(df, {"a": "timestamp", "b": "timestamp", "c": "double", "d": "boolean"})
    row = out.first()
    assert row.a == dt.datetime(2024, 1, 1) and row.b is None and row.c is None and row.d is None


def test_table_set_commits_together(spark, scratch):
    from pyspark.sql.functions import udf

    root = f"{scratch}/set"
    good = {"a": spark.range(2).withColumnRenamed("id", "x"), "b": spark.range(3).withColumnRenamed("id", "x")}
    publish.publish_tables(spark, root, good, parallel=False)

    def boom(x):
        raise RuntimeError("failure while writing")

    bad = {"a": spark.range(5).withColumnRenamed("id", "x"),
           "b": spark.range(5).withColumn("x", udf(boom, "long")(F.col("id"))).select("x")}
    with pytest.raises(Exception):
        publish.publish_tables(spark, root, bad, parallel=False)
    assert publish.read_committed(spark, root, "a").count() == 2
    assert publish.read_committed(spark, root, "b").count() == 3
    publish.register_current_views(spark, root, ["a", "b"])
    assert spark.table("a").count() == 2


def test_pages_to_marts_rerun_changes_no_table(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    args = (tables.read_feed_pages(spark, root), tables.read_landed_events(spark, root),
            tables.read_feed_state(spark, root), tables.read_state_regions(spark, root), f"{scratch}/w")
    t = dt.datetime(2026, 9, 1, 10, tzinfo=UTC)
    first = {r.table_name: r.row_count for r in refresh.pages_to_marts(spark, *args, ingested_at=t).collect()}
    snapshot = {n: _multiset(publish.read_committed(spark, f"{scratch}/w/tables", n)) for n in schemas.TABLE_SCHEMAS}
    second = {r.table_name: r.row_count for r in
              refresh.pages_to_marts(spark, *args, ingested_at=t + dt.timedelta(hours=1)).collect()}
    assert first == second
    for n in schemas.TABLE_SCHEMAS:
        assert _multiset(publish.read_committed(spark, f"{scratch}/w/tables", n)) == snapshot[n], n


def test_landed_before_matches_landing_hour(spark, data_dir):
    from marquee.functions import derive as d

    raw = tables.read_landed_events(spark, os.path.join(data_dir, "sf0.01"))
    for split in [dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2025, 6, 15, 13, 30, tzinfo=UTC),
                  dt.datetime(2024, 2, 29, 0, 0, 1, tzinfo=UTC)]:
        by_hour = raw.where(d.landing_hour() < F.lit(split)).count()
        assert raw.where(d.landed_before(split)).count() == by_hour


def test_raw_scan_prunes_landing_partitions(spark, data_dir, scratch):
    from marquee.sinks import landing as land

    root = os.path.join(data_dir, "sf0.01")
    pages = tables.read_feed_pages(spark, root)
    state = tables.read_feed_state(spark, root)
    path = f"{scratch}/landing"
    for hour in (9, 10):
        refresh.ingest_event_pages(spark, pages.where(F.col("crawl_id") == (5000 if hour == 9 else 5074)), state,
                                   path, f"{scratch}/q{hour}",
                                   dt.datetime(2026, 9, 1, hour, tzinfo=UTC))
    late = tables.scan_raw_table(spark, path, landed_from=dt.datetime(2026, 9, 1, 10, tzinfo=UTC))
    assert late.select("hour").distinct().collect() == [(10,)]
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert late.count() + tables.scan_raw_table(
        spark, path, landed_until=dt.datetime(2026, 9, 1, 10, tzinfo=UTC)).count() == land.read_landed(spark, path).count()
