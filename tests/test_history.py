"""Version histories, the current-state table and file duplicates against brute force."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.functions import derive
from marquee.operators import digests, history
from marquee.plans import reports
from marquee.sources import tables

FOLDERS = ["sf0.01", "odd"]


def _raw_rows(root):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM read_parquet('{root}/landed_events.parquet')")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def _order(r):
    return (r["year"], r["month"], r["day"], r["hour"], r["landed_file"])


def _nan_key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_changes_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    per_event = defaultdict(dict)
    for r in _raw_rows(root):
        items = sorted(
            (tuple(_nan_key(p[k]) for k in ("type", "currency", "min", "max")) for p in (r["priceRanges"] or [])),
            key=repr)
        per_event[r["id"]][r["landed_file"]] = (_order(r), items)

    def top(items):
        vals = [i[3] for i in items if i[3] is not None and i[3] != "NaN"]
        return max(vals) if vals else None

    want = Counter()
    for eid, files in per_event.items():
        seq = sorted(files.values(), key=lambda x: x[0])
        for prev, cur in zip(seq, seq[1:]):
            if Counter(prev[1]) != Counter(cur[1]):
                want[(eid, cur[0][4], top(prev[1]), top(cur[1]))] += 1
    got = Counter(tuple(r) for r in history.price_changes(tables.read_landed_events(spark, root)).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_events_is_latest_version(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    latest = {}
    for r in _raw_rows(root):
        if r["id"] not in latest or _order(r) > _order(latest[r["id"]]):
            latest[r["id"]] = r
    got = {r["event_id"]: r for r in jobs.current_events(spark, root).collect()}
    assert set(got) == set(latest)
    for eid, r in latest.items():
        assert got[eid]["last_landed_file"] == r["landed_file"]
        assert got[eid]["event_status_code"] == r["dates_status_code"]
        assert got[eid]["event_name"] == r["name"]


def test_current_events_batches_equal_one_pass(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    raw = tables.read_landed_events(spark, root)
    regions = tables.read_state_regions(spark, root)
    one_pass = reports.current_events(raw, regions)
    hours = [r[0] for r in raw.select(derive.landing_hour().alias("h")).distinct().orderBy("h").collect()]
    cuts = [hours[len(hours) // 3], hours[2 * len(hours) // 3]]
    h = derive.landing_hour()
    batches = [raw.where(h < F.lit(cuts[0])), raw.where((h >= F.lit(cuts[0])) & (h < F.lit(cuts[1]))),
               raw.where(h >= F.lit(cuts[1]))]
    current = None
    for batch in batches:
        current = reports.current_events(batch, regions, current)
    # Merging in the reverse order must not let older rows replace newer ones.
    backwards = None
    for batch in reversed(batches):
        backwards = reports.current_events(batch, regions, backwards)
    expect = Counter(tuple(r) for r in one_pass.collect())
    assert Counter(tuple(r) for r in current.select(*one_pass.columns).collect()) == expect
    assert Counter(tuple(r) for r in backwards.select(*one_pass.columns).collect()) == expect


@pytest.mark.parametrize("folder", FOLDERS)
def test_landed_file_duplicates_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    files = defaultdict(list)
    order = {}
    for r in _raw_rows(root):
        content = {k: v for k, v in r.items() if k not in ("landed_file", "year", "month", "day", "hour")}
        files[r["landed_file"]].append(json.dumps(content, sort_keys=True, default=str))
        order[r["landed_file"]] = _order(r)
    first = {}
    want = {}
    for f in sorted(files, key=lambda x: order[x]):
        key = tuple(sorted(files[f]))
        first.setdefault(key, f)
        want[f] = (len(files[f]), first[key], first[key] != f)
    got = {r["landed_file"]: (r["rows"], r["first_file"], r["is_repeat"])
           for r in digests.landed_file_duplicates(tables.read_landed_events(spark, root)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_column_profile_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)

    def is_json(text):
        try:
            json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            return True
        except ValueError:
            return False

    raw = tables.read_landed_events(spark, root)
    cols = [f.name for f in raw.schema.fields if f.dataType.typeName() == "string" and f.name != "landed_file"]
    rows = _raw_rows(root)
    want = {}
    for c in cols:
        vals = [r[c] for r in rows if r[c] is not None]
        n_json = sum(is_json(v) for v in vals)
        want[c] = (len(vals), n_json, n_json == len(vals))
    got = {r["column_name"]: (r["non_null"], r["json_values"], r["decodable"])
           for r in jobs.json_column_profile(spark, root).collect()}
    assert got == want


def test_lag_by_key_splits_a_hot_key(spark):
    from pyspark.sql import Window

    hot = spark.range(0, 20000).select(F.lit("hot").alias("k"), F.col("id").alias("o"),
                                       (F.col("id") % 7).cast("string").alias("v"))
    cold = spark.range(0, 50).select((F.col("id") % 5).cast("string").alias("k"), F.col("id").alias("o"),
                                     F.when(F.col("id") % 3 == 0, None).otherwise(F.lit("x")).alias("v"))
    df = hot.unionByName(cold)
    chunk = F.floor(F.col("o") / 3000)
    got = Counter(tuple(r) for r in history.lag_by_key(df, "k", ["o"], ["v"], chunk).collect())
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("k", "o", "v", F.lag("v").over(w).alias("prev_v"),
                     (F.row_number().over(w) > 1).alias("has_prev"))
    assert got == Counter(tuple(r) for r in want.collect())


def test_running_max_over_chunks(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000).select(F.col("id").alias("o"),
                                     F.when(F.col("id") % 97 == 0, None).otherwise((F.col("id") * 7919) % 1000).alias("v"))
    got = {r.o: r.m for r in history.running_max(df, ["o"], "v", "m", F.floor(F.col("o") / 700)).collect()}
    w = Window.orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = {r.o: r.m for r in df.select("o", F.max("v").over(w).alias("m")).collect()}
    assert got == want


def test_bookmark_history_brute_force(spark, data_dir):
    import pages_reference as ref
    from marquee.functions import parsing as p
    from marquee.sources import bookmarks

    root = os.path.join(data_dir, "sf0.1")
    resps = ref.load(root)
    runs = {}
    for r in resps:
        if r["feed"] == "events":
            runs.setdefault(r["crawl_id"], []).append(r)
    starts = {}
    for crawl, rs in runs.items():
        vals = []
        for r in rs:
            page = ref.parse(r)
            for rec in ref.items(page, "events") if page else []:
                t = ref.get(rec, "dates", "start", "dateTime")
                vals.append(t)
        starts[crawl] = vals
    spark_starts = spark.createDataFrame([(c, t) for c, ts in starts.items() for t in ts] or [(0, None)],
                                         "crawl_id bigint, t string") \
        .select("crawl_id", p.parse_timestamp("t").alias("s")).groupBy("crawl_id").agg(F.max("s").alias("m"))
    max_start = {r.crawl_id: r.m for r in spark_starts.collect()}
    state = tables.read_feed_state(spark, root)
    cursor = state.where("feed = 'events'").first()["cursor"]
    order = sorted(runs, key=lambda c: (min(r["fetched_at"] for r in runs[c]), c))
    want = {}
    for c in order:
        m = max_start.get(c)
        cursor = max(x for x in (cursor, m) if x is not None) if (cursor or m) else None
        want[c] = (m, cursor)
    got = {r.crawl_id: (r.max_start, r.cursor_after) for r in
           bookmarks.bookmark_history(tables.read_feed_pages(spark, root), state).collect()}
    assert got == want
