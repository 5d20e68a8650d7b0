"""Approximate reports within their bounds, and the shape of the physical plans."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators import relational as rel
from marquee.plans import staging
from marquee.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    stg = staging.stg_event(tables.read_landed_events(spark, root), tables.read_state_regions(spark, root))
    exact = {r[0]: r[1] for r in stg.groupBy("event_place_region").agg(F.count_distinct("event_id")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_distinct_events_by_region(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_sketch_bounds_on_larger_groups(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 3).alias("g"), F.col("id").cast("string").alias("v"))
    from marquee.operators import sketches
    for g, est in df.groupBy("g").agg(sketches.approx_distinct("v").alias("e")).collect():
        n = len(range(g, 200_000, 3))
        assert abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    prices = staging.stg_event_prices(tables.read_landed_events(spark, root))
    groups = {}
    for t, v in prices.where(F.col("event_price_max").isNotNull() & ~F.isnan("event_price_max")) \
            .select("event_price_type", "event_price_max").collect():
        groups.setdefault(t, []).append(v)
    for r in jobs.approx_price_quantiles(spark, root).collect():
        vals = sorted(groups[r["event_price_type"]])
        n = len(vals)
        assert r["rows"] == n
        tol = max(1, 0.01 * n)
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(k - target) <= tol for k in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw = tables.read_landed_events(spark, root)
    items = raw.select(F.explode("_embedded_venues").alias("v")).where("v.id is not null")
    counts = {r[0]: r[1] for r in items.groupBy("v.id").count().collect()}
    n = sum(counts.values())
    got = {r["venue_id"]: r["est"] for r in jobs.approx_venue_heavy_hitters(spark, root).collect()}
    for v, f in counts.items():
        if f >= 0.01 * n:
            assert v in got
        if f < 0.005 * n:
            assert v not in got
    for v, est in got.items():
        assert counts[v] - 0.005 * n <= est <= counts[v]


def test_top_k_per_group_splits_hot_groups(spark):
    df = spark.range(0, 5000).select(F.lit("hot").alias("g"), F.col("id").alias("x"))
    df = df.unionByName(spark.range(0, 3).select(F.lit("cold").alias("g"), F.col("id").alias("x")))
    ranked = rel.top_k_per_group(df, ["g"], [F.col("x").desc()], 3, salt_col="x")
    got = sorted((r.g, r.x, r["rank"]) for r in ranked.collect())
    assert got == [("cold", 0, 3), ("cold", 1, 2), ("cold", 2, 1), ("hot", 4997, 3), ("hot", 4998, 2), ("hot", 4999, 1)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["stg_event", "stg_event_prices", "stg_event_venues", "stg_event_attractions"])
def test_staging_plans_stay_in_the_jvm(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    table = staging.build_staging(tables.read_landed_events(spark, root), tables.read_state_regions(spark, root))[name]
    plan = _plan(table)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_price_scan_reads_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = _plan(staging.stg_event_prices(tables.read_landed_events(spark, root)))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "priceRanges" in read and "description" not in read and "_embedded_venues" not in read


def test_mart_plans_join_on_the_event_key(spark, data_dir):
    from marquee.plans import marts

    root = os.path.join(data_dir, "sf0.01")
    st = staging.build_staging(tables.read_landed_events(spark, root), tables.read_state_regions(spark, root))
    for name, df in marts.build_marts(st).items():
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_page_scan_parses_each_body_once(spark, data_dir):
    from marquee.sources import pages

    root = os.path.join(data_dir, "sf0.01")
    plan = _plan(pages.page_records(tables.read_feed_pages(spark, root)))
    assert plan.count("parseJson") == 1 and plan.count("from_json(") == 1
