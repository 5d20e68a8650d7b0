"""Runnable jobs: each takes a session and a table folder and returns a DataFrame.

A table folder holds ``<name>.parquet`` for the stored feed responses
(``feed_pages``), the landed raw table (``landed_events``), the bookmarks
(``feed_state``) and the region lookup (``state_regions``). Jobs that publish
tables or keep streaming state write under a fresh folder inside the session's
shared checkpoint folder and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import derive
from marquee.operators import digests, history, normalize, schema_profile, sketches
from marquee.plans import event_history as event_versions_table
from marquee.plans import mart_changes as changes
from marquee.plans import compaction, incremental, itineraries, marts, refresh, reports, shows, staging, table_profile
from marquee.session import prepare, size_shuffles, work_dir
from marquee.sinks import publish
from marquee.sources import bookmarks, pages, tables
from marquee.streaming import feeds

PRESALES_OPEN_AT = dt.datetime(2025, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
INCREMENTAL_SPLIT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    size_shuffles(spark, tables.table_path(root, "landed_events"))
    return tables.read_landed_events(spark, root)


def _regions(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_state_regions(spark, root)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    size_shuffles(spark, tables.table_path(root, "feed_pages"))
    return tables.read_feed_pages(spark, root)


def _stg_event(spark, root):
    return staging.stg_event(_raw(spark, root), _regions(spark, root))


# ---- raw-table profiles ---------------------------------------------------------

def event_versions(spark: SparkSession, root: str) -> DataFrame:
    """How often each event landed, in how many files and distinct typed versions."""
    return reports.event_versions(_raw(spark, root), _stg_event(spark, root))


def current_events(spark: SparkSession, root: str) -> DataFrame:
    """Current-state event table, kept by merging: each event's most recently landed version."""
    work = work_dir(spark, "current_events")
    return reports.merge_current_events(_raw(spark, root), _regions(spark, root), work).drop("landing_order")


def event_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every event and how long it held; files landed from the
    split on extend the history of those before it."""
    work = work_dir(spark, "event_history")
    raw = _raw(spark, root)
    earlier = derive.landed_before(INCREMENTAL_SPLIT)
    for part in (raw.where(earlier), raw.where(~earlier)):
        event_versions_table.extend_history(part, _regions(spark, root), work)
    return event_versions_table.read_history(spark, work)


def compact_raw_table(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the raw table with only the listings that changed; these, and the raw rows each stands for."""
    raw = _raw(spark, root)
    size_shuffles(spark, tables.table_path(root, "landed_events"), compaction.TASK_BYTES)
    return compaction.compact_raw_table(raw, work_dir(spark, "compact_raw_table"))


def status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every switch of an event's status between consecutive landed versions."""
    return history.status_changes(_raw(spark, root))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an event's price list between consecutive landed versions."""
    return history.price_changes(_raw(spark, root))


def start_time_quality(spark: SparkSession, root: str) -> DataFrame:
    """Usable, date-only, missing and invalid raw start times."""
    return reports.start_time_quality(_raw(spark, root))


def unmapped_states(spark: SparkSession, root: str) -> DataFrame:
    """Place state names that map to no region, with a cleaned-name suggestion."""
    return reports.unmapped_states(_raw(spark, root), _regions(spark, root))


def landing_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and distinct events per ingestion hour."""
    return reports.landing_hour_counts(_raw(spark, root))


def landed_file_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Landed files repeating an earlier file's rows exactly."""
    return digests.landed_file_duplicates(_raw(spark, root))


def json_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Whether every value of each raw text column is JSON."""
    return normalize.json_column_profile(_raw(spark, root))


def decode_json_columns(spark: SparkSession, root: str) -> DataFrame:
    """The raw table with every all-JSON text column decoded to typed values."""
    return normalize.decode_json_columns(_raw(spark, root))


def records_since_bookmark(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows at or after the saved events bookmark, or with an unknown start."""
    return bookmarks.records_since_bookmark(_raw(spark, root), tables.read_feed_state(spark, root))


def currency_mix(spark: SparkSession, root: str) -> DataFrame:
    """Raw price items per currency code and whether conversion applies."""
    return reports.currency_mix(_raw(spark, root))


def price_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw price items per outcome of the positive-price rule."""
    return reports.price_filter_audit(_raw(spark, root))


def approx_venue_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Venues listed in at least 1% of all (row, venue) pairs, with their counts."""
    raw = _raw(spark, root)
    items = raw.select(F.explode("_embedded_venues").alias("v")).select(F.col("v.id").alias("venue_id"))
    return sketches.heavy_hitters(items, "venue_id", 0.01)


def venue_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Venue dimension with each venue's most recently landed attributes."""
    return reports.venue_catalog(_raw(spark, root))


def attraction_class_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every performer's distinct primary classifications across all events."""
    return reports.attraction_class_catalog(_raw(spark, root))


# ---- staging-based reports -------------------------------------------------------

def events_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per region and UTC start year."""
    return reports.events_by_region(_stg_event(spark, root))


def events_by_season_part_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per season and part of day."""
    return reports.events_by_season_part_of_day(_stg_event(spark, root))


def event_time_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Start year, season and part of day of every event version."""
    return reports.event_time_attributes(_stg_event(spark, root))


def onsale_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean on-sale-to-start lead time per region."""
    return reports.onsale_lead_time(_stg_event(spark, root))


def promoter_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Top ten promoters by distinct events."""
    return reports.promoter_event_counts(_stg_event(spark, root))


def approx_distinct_events_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-estimated distinct events per region."""
    return reports.approx_distinct_events_by_region(_stg_event(spark, root))


def price_stats_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Price levels per region and price type."""
    raw = _raw(spark, root)
    return reports.price_stats_by_region(staging.stg_event(raw, _regions(spark, root)),
                                         staging.stg_event_prices(raw))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of top prices per price type."""
    return reports.approx_price_quantiles(staging.stg_event_prices(_raw(spark, root)))


def price_by_genre_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean price midpoint per primary genre and start year."""
    raw = _raw(spark, root)
    return reports.price_by_genre_year(staging.stg_event(raw, _regions(spark, root)),
                                       staging.stg_event_classifications(raw), staging.stg_event_prices(raw))


def genre_mix_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per start year and primary genre."""
    raw = _raw(spark, root)
    return reports.genre_mix_by_year(staging.stg_event(raw, _regions(spark, root)),
                                     staging.stg_event_classifications(raw))


def presale_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per event: presale count, first opening, last closing, window in days."""
    return marts.presale_summary(staging.stg_event_presales(_raw(spark, root)))


def presale_window_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Events per presale window length and their share."""
    return reports.presale_window_distribution(marts.presale_summary(staging.stg_event_presales(_raw(spark, root))))


def presales_open_at(spark: SparkSession, root: str, at: dt.datetime = PRESALES_OPEN_AT) -> DataFrame:
    """Presales open at an instant."""
    return reports.presales_open_at(staging.stg_event_presales(_raw(spark, root)), at)


def event_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per event, the detail-mart rows its versions and children produce."""
    raw = _raw(spark, root)
    return reports.event_fanout_audit(
        staging.stg_event(raw, _regions(spark, root)), staging.stg_event_prices(raw),
        staging.stg_event_classifications(raw), staging.stg_event_venues(raw, sort=False),
    )


def venue_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: distinct events and names, first and last start."""
    raw = _raw(spark, root)
    return reports.venue_event_counts(staging.stg_event_venues(raw, sort=False),
                                      staging.stg_event(raw, _regions(spark, root)))


def venue_price_levels(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: priced events, price range and mean midpoint."""
    raw = _raw(spark, root)
    return reports.venue_price_levels(staging.stg_event_venues(raw, sort=False), staging.stg_event_prices(raw))


def top_venues(spark: SparkSession, root: str) -> DataFrame:
    """Top ten venues by distinct events."""
    return reports.top_venues(staging.stg_event_venues(_raw(spark, root), sort=False))


def attraction_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per performer: distinct events, name and segments."""
    return reports.attraction_event_counts(staging.stg_event_attractions(_raw(spark, root)))


def attraction_itineraries(spark: SparkSession, root: str) -> DataFrame:
    """Each performer's shows in order, with hours and km between them."""
    return itineraries.attraction_itineraries(_raw(spark, root))


def same_shows(spark: SparkSession, root: str) -> DataFrame:
    """Events that list one show under several ids, each with its show."""
    return shows.same_shows(_raw(spark, root))


def top_attractions_per_segment(spark: SparkSession, root: str) -> DataFrame:
    """Top five performers per segment by distinct events."""
    raw = _raw(spark, root)
    return reports.top_attractions_per_segment(reports.attraction_class_catalog(raw),
                                               staging.stg_event_attractions(raw))


# ---- stored pages ------------------------------------------------------------------------

def page_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of each stored events page."""
    return pages.page_records(_pages(spark, root))


def ingest_venue_feed(spark: SparkSession, root: str) -> DataFrame:
    """Flat venue records from the stored venues feed."""
    return pages.scan_venue_feed(_pages(spark, root))


def ingest_attraction_feed(spark: SparkSession, root: str) -> DataFrame:
    """Performer records from the stored attractions feed."""
    return pages.scan_attraction_feed(_pages(spark, root))


def quarantine_bad_pages(spark: SparkSession, root: str) -> DataFrame:
    """Unusable stored responses with the reason, written apart from landed data."""
    target = work_dir(spark, "quarantine")
    written = publish.publish_table(pages.quarantine_bad_pages(_pages(spark, root)), target)
    return spark.read.parquet(written)


def page_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Record count, end flag and bookmark of every usable page."""
    return pages.page_manifest(_pages(spark, root))


def page_next_cursor(spark: SparkSession, root: str) -> DataFrame:
    """The request that should follow each events page, and whether it was made."""
    return pages.page_next_cursor(_pages(spark, root))


def page_chains(spark: SparkSession, root: str) -> DataFrame:
    """Chains of events pages linked by their next cursors."""
    return pages.page_chains(spark, _pages(spark, root))


def feed_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """The fields that the records of each feed carry, with their JSON kinds."""
    return schema_profile.schema_profile(_pages(spark, root))


def crawl_summary(spark: SparkSession, root: str) -> DataFrame:
    """Responses, errors, retries and records per extractor run."""
    return pages.crawl_summary(_pages(spark, root))


def duplicate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages repeating an earlier page's records."""
    return digests.duplicate_pages(spark, _pages(spark, root))


def advance_bookmark(spark: SparkSession, root: str) -> DataFrame:
    """Land the stored events pages; the bookmarks committed with them, and which of them moved."""
    work = work_dir(spark, "advance_bookmark")
    state = tables.read_feed_state(spark, root)
    saved = refresh.ingest_event_pages(spark, _pages(spark, root), state, f"{work}/landing", f"{work}/quarantine")
    return bookmarks.bookmark_changes(state, saved)


def bookmark_history(spark: SparkSession, root: str) -> DataFrame:
    """The bookmark replayed over the stored runs in order."""
    return bookmarks.bookmark_history(_pages(spark, root), tables.read_feed_state(spark, root))


def venue_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Venues in listings versus the venues feed."""
    raw = _raw(spark, root)
    return reports.venue_feed_reconciliation(staging.stg_event_venues(raw, sort=False),
                                             pages.scan_venue_feed(_pages(spark, root)))


def attraction_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Performers in listings versus the attractions feed."""
    raw = _raw(spark, root)
    return reports.attraction_feed_reconciliation(staging.stg_event_attractions(raw),
                                                  pages.scan_attraction_feed(_pages(spark, root)))


# ---- streams ------------------------------------------------------------------------------

def _pages_glob(root: str) -> str:
    # A glob naming exactly the stored responses file, as file streams read folders or globs.
    return f"{root.rstrip('/')}/feed_pages.parque[t]"


def stream_landing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running per-hour, per-feed response counts, maintained by a stream."""
    prepare(spark)
    work = work_dir(spark, "stream_landing_counts")
    return feeds.stream_landing_counts(spark, _pages_glob(root), f"{work}/checkpoint", f"{work}/table")


def stream_current_event_status(spark: SparkSession, root: str) -> DataFrame:
    """Each event's latest status, upserted from the response stream."""
    prepare(spark)
    work = work_dir(spark, "stream_current_event_status")
    return feeds.stream_current_event_status(spark, _pages_glob(root), f"{work}/checkpoint", f"{work}/table")


# ---- table refreshes ----------------------------------------------------------------------

def _refresh(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        work = work_dir(spark, "tables")
        written = refresh.refresh_one(spark, name, _raw(spark, root), _regions(spark, root), work)
        return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(written)
    job.__name__ = f"refresh_{name}"
    job.__doc__ = f"Rebuild and publish {name}; returns the published version."
    return job


refresh_stg_event = _refresh("stg_event")
refresh_stg_event_prices = _refresh("stg_event_prices")
refresh_stg_event_classifications = _refresh("stg_event_classifications")
refresh_stg_event_presales = _refresh("stg_event_presales")
refresh_stg_event_venues = _refresh("stg_event_venues")
refresh_stg_event_attractions = _refresh("stg_event_attractions")
refresh_prod_event_details = _refresh("prod_event_details")
refresh_prod_event_attractions = _refresh("prod_event_attractions")


def refresh_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the six staging tables and both marts; row count per written table."""
    work = work_dir(spark, "tables")
    written = refresh.refresh_all_tables(spark, _raw(spark, root), _regions(spark, root), work)
    return refresh.table_counts(spark, written)


def publish_named_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all tables, make them readable under their names, and profile every column."""
    work = work_dir(spark, "tables")
    refresh.refresh_all_tables(spark, _raw(spark, root), _regions(spark, root), work)
    publish.register_current_views(spark, work, schemas.TABLE_SCHEMAS)
    return table_profile.profile_tables(spark, schemas.TABLE_SCHEMAS)


def pages_to_marts(spark: SparkSession, root: str) -> DataFrame:
    """Land the stored events pages, rebuild staging and marts; row counts."""
    work = work_dir(spark, "pages_to_marts")
    return refresh.pages_to_marts(spark, _pages(spark, root), _raw(spark, root),
                                  tables.read_feed_state(spark, root), _regions(spark, root), work)


def mart_changes(spark: SparkSession, root: str, since: dt.datetime = INCREMENTAL_SPLIT) -> DataFrame:
    """Rows that files landed from an instant on add to and remove from the event mart, as a stored table."""
    target = work_dir(spark, "mart_changes")
    return spark.read.parquet(publish.publish_table(changes.mart_changes(_raw(spark, root), _regions(spark, root), since), target))


def incremental_refresh_staging(spark: SparkSession, root: str) -> DataFrame:
    """Process raw rows landed from the split on top of tables built before it; row counts."""
    work = work_dir(spark, "incremental")
    return incremental.split_and_refresh(spark, _raw(spark, root), _regions(spark, root), work,
                                         INCREMENTAL_SPLIT)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the stored events responses through the resumable stream; the landed raw rows."""
    prepare(spark)
    work = work_dir(spark, "stream_ingest")
    return feeds.stream_ingest(spark, _pages_glob(root), f"{work}/checkpoint", work,
                               tables.read_feed_state(spark, root))


def ingest_event_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land the stored events pages with new content under the ingestion hour,
    with the bookmark, and quarantine unusable responses; the landed raw rows."""
    from marquee.sinks import landing

    work = work_dir(spark, "ingest_event_pages")
    refresh.ingest_event_pages(spark, _pages(spark, root), tables.read_feed_state(spark, root),
                               f"{work}/landing", f"{work}/quarantine")
    return landing.read_landed(spark, f"{work}/landing")
