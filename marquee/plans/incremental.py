"""Incremental refresh: fold newly landed raw rows into existing tables.

Only the new raw rows are parsed and unnested. Their staging rows are merged
into the existing tables (rows already present are dropped by a null-safe
anti-join); tables that only gain rows store just the added rows in a new
folder, their version being the list of folders recorded at commit. Mart rows
are rebuilt only for events that gained staging rows; other mart rows are
carried over. The performer table needs two side
tables kept with the staging tables: the distinct performer items and the
distinct performer classes, because a class first seen on a new row reaches
old events that list the same performer. All new versions share one version
name and are written before any is read as current.

The result equals, as a multiset, a full rebuild over all raw rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import derive
from marquee.operators.relational import broadcast_if_small
from marquee.plans import marts, refresh, staging
from marquee.session import materialize
from marquee.sinks import publish

SIDE_TABLES = {
    "attraction_items": "event_id string, attraction_id string, attraction_locale string, "
                        "attraction_test string, attraction_type string, attraction_url string",
    "attraction_classes": "attraction_id string, attraction_segment string, attraction_genre string, "
                          "attraction_sub_genre string, attraction_type_name string, attraction_subtype string",
}
SIMPLE_STAGING = ["stg_event", "stg_event_prices", "stg_event_classifications", "stg_event_presales",
                  "stg_event_venues"]
# Tables that only ever gain rows: a refresh writes just the added rows and the
# table's version becomes its earlier folders plus that one. The venue table is
# rewritten because it is stored in venue order; the performer table and the
# marts because rows are replaced.
APPENDED = ["stg_event", "stg_event_prices", "stg_event_classifications", "stg_event_presales",
            "attraction_items", "attraction_classes"]


# Largest key set that is broadcast to narrow the existing rows before a comparison.
MAX_BROADCAST_KEYS = 1_000_000


def _null_safe_anti(new: DataFrame, existing: DataFrame, key: str | None = None) -> DataFrame:
    """Rows of ``new`` (distinct) that are not in ``existing``, comparing all columns NULL-safely.

    With ``key``, the existing rows are first narrowed to the keys present in
    ``new`` (a semi-join, broadcast when the key set is proven small), so only
    those rows take part in the all-column comparison.
    """
    cols = new.columns
    new = new.distinct()
    if key is not None:
        keys = new.select(key).where(F.col(key).isNotNull()).distinct()
        existing = existing.join(broadcast_if_small(keys, MAX_BROADCAST_KEYS), key, "left_semi")
    other = existing.select(*[F.col(c).alias(f"__o_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__o_{c}")) for c in cols])
    return new.join(other, cond, "left_anti")


def full_state(spark: SparkSession, raw: DataFrame, regions: DataFrame | None, root: str) -> dict[str, str]:
    """Build every table and the performer side tables over ``raw``; table -> version path."""
    version = publish.new_version_name()
    tables = staging.build_staging(raw, regions)
    tables["attraction_items"] = staging.attraction_items(raw).distinct()
    tables["attraction_classes"] = staging.attraction_classes(raw)
    ddls = {**{n: schemas.TABLE_SCHEMAS[n] for n in refresh.STAGING_TABLES}, **SIDE_TABLES}
    written = publish.publish_tables(spark, root, tables, ddls, version=version, commit=False)
    written.update(refresh.publish_marts(spark, {n: written[n] for n in refresh.STAGING_TABLES}, root, version,
                                         commit=False))
    publish.commit_version(spark, root, version)
    return written


def _ddl(name: str) -> str:
    return schemas.TABLE_SCHEMAS.get(name) or SIDE_TABLES[name]


def _read(spark: SparkSession, paths: dict, name: str) -> DataFrame:
    return publish.read_parts(spark, paths[name], _ddl(name))


def _as_list(paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def incremental_refresh(spark: SparkSession, current: dict, new_raw: DataFrame,
                        regions: DataFrame | None, root: str) -> dict[str, list[str]]:
    """Fold ``new_raw`` into the tables at ``current`` (table -> folder or folders);
    returns table -> the folders of its new version, as recorded in the commit."""
    version = publish.new_version_name()
    cur = {name: _read(spark, current, name) for name in current}
    built = staging.build_staging(new_raw, regions)

    # What is new is compared once and kept; tables, side tables and marts all build on it.
    added = {name: materialize(spark, _null_safe_anti(built[name] if name != "stg_event_venues"
                                                      else staging.stg_event_venues(new_raw, sort=False), cur[name], "event_id"))
             for name in SIMPLE_STAGING}
    merged = {name: cur[name].unionByName(added[name]) for name in SIMPLE_STAGING}
    merged["stg_event_venues"] = merged["stg_event_venues"].orderBy(
        F.col("venue_id").asc_nulls_first(), F.col("event_id").asc_nulls_first())

    # Performers: new items and classes. New items join all classes; old items
    # of performers that gained classes join the new classes; a performer's
    # first class replaces its class-less rows.
    new_items = materialize(spark, _null_safe_anti(staging.attraction_items(new_raw), cur["attraction_items"], "event_id"))
    new_classes = materialize(
        spark, _null_safe_anti(staging.attraction_classes(new_raw), cur["attraction_classes"], "attraction_id"))
    all_classes = cur["attraction_classes"].unionByName(new_classes)
    gained = new_classes.select("attraction_id").distinct()
    first_time = gained.join(cur["attraction_classes"].select("attraction_id").distinct(), "attraction_id",
                             "left_anti")
    rows_new_items = staging.join_attraction_classes(new_items, all_classes)
    rows_old_items = staging.join_attraction_classes(
        cur["attraction_items"].join(gained, "attraction_id", "left_semi"), new_classes)
    attr_rows = materialize(
        spark, staging.to_schema(rows_new_items.unionByName(rows_old_items), schemas.STG_EVENT_ATTRACTIONS))
    replaced = cur["stg_event_attractions"].join(first_time, "attraction_id", "left_semi")
    kept_attr = cur["stg_event_attractions"].join(first_time, "attraction_id", "left_anti")
    merged["stg_event_attractions"] = kept_attr.unionByName(_null_safe_anti(attr_rows, kept_attr, "event_id"))

    merged["attraction_items"] = cur["attraction_items"].unionByName(new_items)
    merged["attraction_classes"] = all_classes

    # Appended tables get only their new rows written; the rest are rewritten.
    deltas = {"attraction_items": new_items, "attraction_classes": new_classes,
              **{n: added[n] for n in APPENDED if n in added}}
    to_write = {n: (deltas[n] if n in APPENDED else df) for n, df in merged.items()}
    ddls = {n: _ddl(n) for n in to_write}
    new_folders = publish.publish_tables(spark, root, to_write, ddls, version=version, commit=False)
    written = {n: (_as_list(current[n]) + [p] if n in APPENDED else [p]) for n, p in new_folders.items()}

    # Marts: rebuild rows only for events that gained staging rows.
    staged = {n: _read(spark, written, n) for n in refresh.STAGING_TABLES}
    touched_events = reduce(DataFrame.unionByName, [added[n].select("event_id") for n in SIMPLE_STAGING]).distinct()
    details_new = marts.prod_event_details(*[
        staged[n].join(touched_events, "event_id", "left_semi") for n in SIMPLE_STAGING
    ])
    details = cur["prod_event_details"].join(touched_events, "event_id", "left_anti").unionByName(details_new)

    touched_attr = attr_rows.select("event_id").unionByName(replaced.select("event_id")).distinct()
    attractions_new = marts.prod_event_attractions(
        staged["stg_event_attractions"].join(touched_attr, "event_id", "left_semi"))
    attractions = cur["prod_event_attractions"].join(touched_attr, "event_id", "left_anti") \
        .unionByName(attractions_new)
    marts_written = publish.publish_tables(spark, root, {
        "prod_event_details": details, "prod_event_attractions": attractions,
    }, {n: schemas.TABLE_SCHEMAS[n] for n in refresh.MART_TABLES}, version=version, commit=False)
    written.update({n: [p] for n, p in marts_written.items()})
    publish.commit_version(spark, root, version, written)
    return written


def split_and_refresh(spark: SparkSession, raw: DataFrame, regions: DataFrame | None, work: str,
                      split: dt.datetime) -> DataFrame:
    """Build tables from files landed before ``split``, fold in the rest, and
    return (table_name, row_count) of the eight tables after the run."""
    # Filters on the partition columns themselves, so each side reads only its
    # own landing partitions.
    before = raw.where(derive.landed_before(split))
    after = raw.where(~derive.landed_before(split))
    state = full_state(spark, before, regions, f"{work}/tables")
    written = incremental_refresh(spark, state, after, regions, f"{work}/tables")
    return refresh.table_counts(spark, {n: written[n] for n in schemas.TABLE_SCHEMAS})
