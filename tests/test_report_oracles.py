"""Reports against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from marquee import jobs
from marquee.operators import digests, history, normalize
from marquee.plans import refresh, reports
from marquee.sources import bookmarks, pages
from marquee.streaming import feeds

from oracle_compare import assert_same, duck

CASES = {
    "events_by_region": reports.EVENTS_BY_REGION_SQL,
    "events_by_season_part_of_day": reports.EVENTS_BY_SEASON_PART_OF_DAY_SQL,
    "event_time_attributes": reports.EVENT_TIME_ATTRIBUTES_SQL,
    "onsale_lead_time": reports.ONSALE_LEAD_TIME_SQL,
    "promoter_event_counts": reports.PROMOTER_EVENT_COUNTS_SQL,
    "start_time_quality": reports.START_TIME_QUALITY_SQL,
    "unmapped_states": reports.UNMAPPED_STATES_SQL,
    "landing_hour_counts": reports.LANDING_HOUR_COUNTS_SQL,
    "currency_mix": reports.CURRENCY_MIX_SQL,
    "price_filter_audit": reports.PRICE_FILTER_AUDIT_SQL,
    "price_stats_by_region": reports.PRICE_STATS_BY_REGION_SQL,
    "price_by_genre_year": reports.PRICE_BY_GENRE_YEAR_SQL,
    "genre_mix_by_year": reports.GENRE_MIX_BY_YEAR_SQL,
    "presales_open_at": reports.PRESALES_OPEN_AT_SQL,
    "presale_window_distribution": reports.PRESALE_WINDOW_DISTRIBUTION_SQL,
    "event_fanout_audit": reports.EVENT_FANOUT_AUDIT_SQL,
    "venue_event_counts": reports.VENUE_EVENT_COUNTS_SQL,
    "top_venues": reports.TOP_VENUES_SQL,
    "attraction_event_counts": reports.ATTRACTION_EVENT_COUNTS_SQL,
    "attraction_class_catalog": reports.ATTRACTION_CLASS_CATALOG_SQL,
    "event_versions": reports.EVENT_VERSIONS_SQL,
    "status_changes": history.STATUS_CHANGES_SQL,
    "records_since_bookmark": bookmarks.RECORDS_SINCE_BOOKMARK_SQL,
    "venue_price_levels": reports.VENUE_PRICE_LEVELS_SQL,
    "current_events": reports.CURRENT_EVENTS_SQL,
    "venue_catalog": reports.VENUE_CATALOG_SQL,
    "price_changes": history.PRICE_CHANGES_SQL,
    "landed_file_duplicates": digests.LANDED_FILE_DUPLICATES_SQL,
    "quarantine_bad_pages": pages.QUARANTINE_BAD_PAGES_SQL,
    "page_manifest": pages.PAGE_MANIFEST_SQL,
    "page_records": pages.PAGE_RECORDS_SQL,
    "ingest_venue_feed": pages.INGEST_VENUE_FEED_SQL,
    "crawl_summary": pages.CRAWL_SUMMARY_SQL,
    "page_next_cursor": pages.PAGE_NEXT_CURSOR_SQL,
    "advance_bookmark": bookmarks.ADVANCE_BOOKMARK_SQL,
    "bookmark_history": bookmarks.BOOKMARK_HISTORY_SQL,
    "stream_landing_counts": feeds.STREAM_LANDING_COUNTS_SQL,
    "stream_current_event_status": feeds.STREAM_CURRENT_EVENT_STATUS_SQL,
    "refresh_all_tables": refresh.TABLE_ROW_COUNTS_SQL,
    "incremental_refresh_staging": refresh.TABLE_ROW_COUNTS_SQL,
    "venue_feed_reconciliation": reports.VENUE_FEED_RECONCILIATION_SQL,
    "top_attractions_per_segment": reports.TOP_ATTRACTIONS_PER_SEGMENT_SQL,
    "attraction_feed_reconciliation": reports.ATTRACTION_FEED_RECONCILIATION_SQL,
    "json_column_profile": normalize.JSON_COLUMN_PROFILE_SQL,
    "ingest_attraction_feed": pages.INGEST_ATTRACTION_FEED_SQL,
    "page_chains": pages.PAGE_CHAINS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_report_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(jobs, name)(spark, root), duck(root), CASES[name])


def test_quarantine_sql_on_made_up_responses(spark, scratch):
    from sample_feed import NO_BODY, PAGES_DDL, page_row

    from marquee.sources import pages

    # Made-up responses covering each reason, plus usable pages.
    rows = [page_row(1), page_row(2, status=503, body='{"fault": "busy"}'), page_row(3, body="  \n "),
            page_row(4, body=NO_BODY), page_row(5, body='{"_embedded": {"events": [{"id": "E1"}'),
            page_row(6, body="<html>oops</html>"), page_row(7, body='[{"id": 1}]'), page_row(8, body='"x"'),
            page_row(9, body='{"a": 1} trailing'), page_row(10, body='{"_links": {}}')]
    df = spark.createDataFrame(rows, PAGES_DDL)
    df.write.parquet(f"{scratch}/feed_pages.parquet")
    for name in ("landed_events", "feed_state", "state_regions"):
        spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/{name}.parquet")
    con = duck(scratch)
    assert_same(pages.quarantine_bad_pages(df), con, pages.QUARANTINE_BAD_PAGES_SQL)
    assert_same(pages.page_manifest(df), con, pages.PAGE_MANIFEST_SQL)


def test_next_cursor_sql_with_rollovers(spark, data_dir):
    from marquee.sources import pages, tables

    root = os.path.join(data_dir, "sf0.1")
    got = pages.page_next_cursor(tables.read_feed_pages(spark, root))
    assert got.where("next_page = 0").count() > 0
    assert_same(got, duck(root), pages.PAGE_NEXT_CURSOR_SQL)
    assert_same(pages.page_chains(spark, tables.read_feed_pages(spark, root)), duck(root), pages.PAGE_CHAINS_SQL)
