"""Normalization steps and whole-data-set JSON decoding."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marquee.operators import normalize
from marquee.sources import tables


def test_decode_decides_per_column(spark):
    # Made-up column values: numbers, a zero-padded postal code, a title, JSON arrays.
    df = spark.createDataFrame(
        [("1", "1", "1989", '[{"id": "7", "n": 1.5}]', None),
         ("2", "02134", "1989 Tour", '[{"id": "8", "n": 2}]', None)],
        "a string, b string, c string, d string, e string")
    out = normalize.decode_json_columns(df)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["a"] == "bigint"
    assert types["b"] == "string" and types["c"] == "string" and types["e"] == "string"
    assert types["d"] == "array<struct<id:string,n:double>>"
    assert sorted(r.a for r in out.collect()) == [1, 2]


def test_decode_landed_json_text(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = normalize.decode_json_columns(tables.read_landed_events(spark, root))
    types = {f.name: f.dataType.typeName() for f in out.schema.fields}
    assert types["promoters"] == "array" and types["products"] == "array"
    assert types["id"] == "string" and types["description"] == "string"
    assert out.count() == tables.read_landed_events(spark, root).count()


def test_flatten_and_lowercase(spark):
    df = spark.createDataFrame(
        [({"x": {"y": 1}}, [{"subGenre": {"name": "Alt"}}])],
        "a struct<x:struct<y:int>>, arr array<struct<subGenre:struct<name:string>>>")
    flat = normalize.lowercase_nested_keys(normalize.flatten_structs(df))
    assert flat.columns == ["a_x_y", "arr"]
    assert flat.schema["arr"].dataType.elementType.names == ["subgenre"]
    assert flat.select(F.col("arr")[0]["subgenre"]["name"]).first()[0] == "Alt"


def test_sanitize_and_keep(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a.b` int, name int, junk int")
    assert normalize.sanitize_column_names(df).columns == ["a_b", "name", "junk"]
    assert normalize.keep_fields(df).columns == ["name"]


def test_command_line_lists_the_jobs(capsys):
    from marquee.__main__ import available_jobs, main

    registry = available_jobs()
    assert {"refresh_all_tables", "page_records", "stream_ingest", "presales_open_at"} <= set(registry)
    main(["--list"])
    assert "refresh_prod_event_details" in capsys.readouterr().out


def test_decoded_values_round_trip(spark, data_dir):
    import json

    root = os.path.join(data_dir, "odd")
    raw = tables.read_landed_events(spark, root)
    out = normalize.decode_json_columns(raw)
    decoded = [f.name for f in out.schema.fields if f.name in ("promoters", "products")
               and f.dataType.typeName() == "array"]
    assert decoded
    pairs = raw.select("id", "landed_file", *decoded).join(
        out.select("id", "landed_file", *[F.to_json(F.col(c)).alias(f"j_{c}") for c in decoded]),
        ["id", "landed_file"]).distinct().collect()
    for r in pairs:
        for c in decoded:
            if r[c] is None:
                assert r[f"j_{c}"] is None
            else:
                assert json.loads(r[f"j_{c}"]) == json.loads(r[c])
