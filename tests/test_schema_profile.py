"""The schema profile of feed records against a plain recursive walk."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from marquee.operators import schema_profile as schema_profiles
from marquee.operators.schema_profile import schema_profile
from marquee.sources import tables
from marquee.sources.pages import classify_responses

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _walk(value, path, found):
    inner = ([(k if path is None else f"{path}.{k}", v) for k, v in value.items()] if isinstance(value, dict)
             else [(f"{path}[]", v) for v in value] if isinstance(value, list) else [])
    for name, child in inner:
        found.setdefault(name, set()).add(KINDS[type(child)])
        _walk(child, name, found)
    return found


def _by_hand(pages):
    out = {}
    for feed, body, at in pages:
        embedded = json.loads(body).get("_embedded")
        records = embedded.get(feed) if isinstance(embedded, dict) else None
        for record in records if isinstance(records, list) else []:
            for path, kinds in _walk(record, None, {}).items() if isinstance(record, dict) else []:
                row = out.setdefault((feed, path), [set(), 0, at, at])
                row[0] |= kinds
                row[1:] = row[1] + 1, min(row[2], at), max(row[3], at)
    return {key: (sorted(k), len(k - {"null"}) > 1, n, a, b) for key, (k, n, a, b) in out.items()}


def _check(pages):
    usable = classify_responses(pages).where("is_valid").select("feed", "body", "fetched_at").collect()
    got = {(r.feed, r.path): tuple(r)[2:] for r in schema_profile(pages).collect()}
    assert got == _by_hand([tuple(r) for r in usable])
    return got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_of_stored_pages(spark, data_dir, folder):
    assert len(_check(tables.read_feed_pages(spark, os.path.join(data_dir, folder)))) > 50


def test_odd_records(spark):
    deep = 1
    for k in range(20):
        deep = {f"k{k}": deep} if k % 3 else [deep, None]
    # Made-up records: mixed kinds, arrays in arrays, keys that look like paths, empty keys, items that are no objects.
    records = [{"a": [1, [2, "x"], {"b": None}], "a.b": 1, "e": {}, "f": [], "": {"": True}},
               {"a": {"b": "text"}, "e": [[[]]], "f": None, "é A": 1e400}, {"deep": deep}, 5, [1], None, {}]
    body = json.dumps({"_embedded": {"events": records, "venues": [{"other": 1}]}}).replace("Infinity", "1e30")
    when = [dt.datetime(2026, 7, day) for day in (3, 1, 2, 4, 5)]
    rows = [(200, "events", body, when[0]), (200, "events", body, when[1]), (200, "venues", body, when[2]),
            (200, "events", '{"_embedded": {"events": {"a": 1}}}', when[3]), (200, "events", '{"_embedded": []}', when[4])]
    pages = spark.createDataFrame(rows, "http_status int, feed string, body string, fetched_at timestamp")
    got = _check(pages)
    assert got["events", "a"][:3] == (["array", "object"], True, 4)
    assert schema_profile(pages.limit(0)).count() == 0


def test_large_tables_are_dealt_out_over_more_tasks(spark, data_dir, monkeypatch):
    pages = tables.read_feed_pages(spark, os.path.join(data_dir, "sf0.001"))
    dealt = []
    repartition = type(pages).repartition
    monkeypatch.setattr(type(pages), "repartition", lambda self, n, *by: dealt.append(n) or repartition(self, n, *by))
    monkeypatch.setattr(schema_profiles, "TASK_BYTES", schema_profiles.input_bytes(spark, pages.inputFiles()) // 9)
    assert schema_profile(pages).count() > 50 and dealt[0] >= 9 > spark.sparkContext.defaultParallelism
