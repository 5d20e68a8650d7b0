"""Whole-pipeline runs: land stored pages, rebuild staging, publish marts.

Every table is written as a new version (see ``sinks.publish``) and the marts
are built from the staging versions written by the same run, read back from
storage, which also cuts the lineage between the two layers.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import digests, normalize
from marquee.plans import marts, staging
from marquee.session import materialize
from marquee.sinks import content_ledger, landing, publish
from marquee.sources import bookmarks
from marquee.sources import pages as page_src

STAGING_TABLES = [
    "stg_event", "stg_event_prices", "stg_event_classifications", "stg_event_presales",
    "stg_event_venues", "stg_event_attractions",
]
MART_TABLES = ["prod_event_details", "prod_event_attractions"]


def table_counts(spark: SparkSession, paths: dict) -> DataFrame:
    """(table_name, row_count) of written tables (one folder or several each),
    counted from the stored files."""
    parts = [
        publish.read_parts(spark, path).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_staging(spark: SparkSession, raw: DataFrame, regions: DataFrame | None, root: str,
                    version: str | None = None, commit: bool = True) -> dict[str, str]:
    """Write the six staging tables with their fixed schemas; returns table -> version path."""
    tables = staging.build_staging(raw, regions)
    return publish.publish_tables(
        spark, root, tables, {n: schemas.TABLE_SCHEMAS[n] for n in tables}, version=version, commit=commit
    )


def publish_marts(spark: SparkSession, staging_paths: dict[str, str], root: str,
                  version: str | None = None, commit: bool = True) -> dict[str, str]:
    """Build both marts from the given staging versions and publish them."""
    staged = {n: spark.read.schema(schemas.TABLE_SCHEMAS[n]).parquet(p) for n, p in staging_paths.items()}
    tables = marts.build_marts(staged)
    return publish.publish_tables(
        spark, root, tables, {n: schemas.TABLE_SCHEMAS[n] for n in tables}, version=version, commit=commit
    )


def refresh_all_tables(spark: SparkSession, raw: DataFrame, regions: DataFrame | None, root: str) -> dict[str, str]:
    """Rebuild all six staging tables from the raw table and publish both marts.

    One version name is shared by the eight tables of the run.
    """
    version = publish.new_version_name()
    written = publish_staging(spark, raw, regions, root, version, commit=False)
    written.update(publish_marts(spark, written, root, version, commit=False))
    publish.commit_version(spark, root, version)
    return written


def refresh_one(spark: SparkSession, name: str, raw: DataFrame, regions: DataFrame | None, root: str) -> str:
    """Rebuild one staging table or mart; a mart rebuilds the staging tables it reads."""
    version = publish.new_version_name()
    if name in STAGING_TABLES:
        table = staging.build_staging(raw, regions)[name]
        path = publish.publish_table(table, f"{root}/{name}", version, ddl=schemas.TABLE_SCHEMAS[name])
        publish.commit_version(spark, root, version)
        return path
    if name == "prod_event_attractions":
        stg = publish.publish_table(staging.stg_event_attractions(raw), f"{root}/stg_event_attractions",
                                    version, ddl=schemas.STG_EVENT_ATTRACTIONS)
        table = marts.prod_event_attractions(spark.read.schema(schemas.STG_EVENT_ATTRACTIONS).parquet(stg))
        path = publish.publish_table(table, f"{root}/{name}", version, ddl=schemas.PROD_EVENT_ATTRACTIONS)
        publish.commit_version(spark, root, version)
        return path
    if name == "prod_event_details":
        children = [n for n in STAGING_TABLES if n != "stg_event_attractions"]
        built = staging.build_staging(raw, regions)
        written = publish.publish_tables(spark, root, {n: built[n] for n in children},
                                         {n: schemas.TABLE_SCHEMAS[n] for n in children}, version=version,
                                         commit=False)
        staged = {n: spark.read.schema(schemas.TABLE_SCHEMAS[n]).parquet(p) for n, p in written.items()}
        table = marts.prod_event_details(*[staged[n] for n in children])
        path = publish.publish_table(table, f"{root}/{name}", version, ddl=schemas.PROD_EVENT_DETAILS)
        publish.commit_version(spark, root, version)
        return path
    raise ValueError(f"unknown table {name!r}")


def ingest_event_pages(spark: SparkSession, pages: DataFrame, state: DataFrame, landing_path: str,
                       quarantine_path: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Land the stored events pages that carry new content, with the bookmark they lead to; returns the bookmarks.

    Unusable responses are written apart to ``quarantine_path``. Usable pages
    with records are digested; a page repeating an earlier page of the batch
    or content already landed is skipped. Records are normalized to the raw
    layout and written under the ingestion hour. Rows, digests and bookmarks
    then count from one commit on. ``state`` gives the bookmarks for a first run;
    later ones go on from those that the landing folder holds.
    """
    ingested_at = ingested_at or dt.datetime.now(dt.timezone.utc)
    events = pages.where(F.col("feed") == "events")
    batches = publish.committed_versions(spark, landing_path)
    batch, ledger = landing.new_batch_name(), landing.ledger_path(landing_path)

    # One pass over the bodies classifies every response and digests the usable
    # ones; the small result is materialized and serves both the quarantine and
    # the choice of pages to land.
    keys = materialize(spark, page_src.classify_responses(events).select(
        "page_id", "crawl_id", "feed", "http_status", "fetched_at", "reason", "is_valid",
        F.when(F.col("is_valid"), digests.page_content_digest()).alias("content_digest"),
    ))
    quarantined = keys.where(~F.col("is_valid")).select(
        "page_id", "crawl_id", "feed", "http_status", "fetched_at", "reason")
    publish.publish_table(quarantined, quarantine_path)
    usable = keys.where(F.col("is_valid") & F.col("content_digest").isNotNull()) \
        .select("page_id", "fetched_at", "content_digest")
    winners = materialize(spark, content_ledger.unseen(landing.skip_landed_content(usable, None), ledger, batches))
    new_pages = events.join(winners.select("page_id", "content_digest"), "page_id")
    parsed = new_pages.withColumn("page", F.from_json("body", page_src.page_schema())).select(
        "page_id", "content_digest", F.explode_outer(F.col("page")["_embedded"]["events"]).alias("record")
    ).where(F.col("record").isNotNull())
    records = parsed.select("page_id", "content_digest", "record.*")
    raw = normalize.raw_events(records, extra=("page_id", "content_digest"))
    rows = raw.withColumn("landed_file", landing.landed_file_name("events", ingested_at))
    landing.sink_hourly_parquet(rows.drop("page_id"), f"{landing_path.rstrip('/')}/batch={batch}", ingested_at)
    content_ledger.record(winners, ledger, batch)

    # The bookmark covers every usable page of the batch, repeats included.
    known = landing.saved_state(spark, landing_path) if batches else state
    new_state = bookmarks.bookmark_advance(bookmarks.page_starts(events), known, "events", updated_at=ingested_at)
    landing.commit_batch(spark, landing_path, batch, new_state)
    return landing.saved_state(spark, landing_path)


def pages_to_marts(spark: SparkSession, pages: DataFrame, landed_events: DataFrame, state: DataFrame,
                   regions: DataFrame | None, work: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Ingest stored event responses, rebuild the staging tables and publish both marts.

    Returns (table_name, row_count) of the raw table after ingest and of the
    eight written tables.
    """
    landing_path = f"{work}/landing"
    ingest_event_pages(spark, pages, state, landing_path, f"{work}/quarantine", ingested_at)
    raw = landed_events.select(*schemas.column_names(schemas.RAW_EVENTS)).unionByName(
        landing.read_landed(spark, landing_path)
    )
    written = refresh_all_tables(spark, raw, regions, f"{work}/tables")
    raw_count = raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("landed_events").alias("table_name"), "row_count"
    )
    return raw_count.unionByName(table_counts(spark, written))


def _table_row_counts_sql() -> str:
    from marquee.plans import marts

    statements = [
        ("stg_event", staging.STG_EVENT_SQL), ("stg_event_prices", staging.STG_EVENT_PRICES_SQL),
        ("stg_event_classifications", staging.STG_EVENT_CLASSIFICATIONS_SQL),
        ("stg_event_presales", staging.STG_EVENT_PRESALES_SQL), ("stg_event_venues", staging.STG_EVENT_VENUES_SQL),
        ("stg_event_attractions", staging.STG_EVENT_ATTRACTIONS_SQL),
        ("prod_event_details", marts.PROD_EVENT_DETAILS_SQL),
        ("prod_event_attractions", marts.PROD_EVENT_ATTRACTIONS_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in statements
    )

# Row counts of the eight tables a full (or equivalent incremental) refresh writes.

TABLE_ROW_COUNTS_SQL = _table_row_counts_sql()
