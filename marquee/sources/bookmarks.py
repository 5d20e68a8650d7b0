"""Feed bookmarks: reading from, advancing and replaying the saved start cursor.

The bookmark table holds one row per feed (feed, cursor, updated_at). A run
reads records at or after the cursor, and afterwards the cursor moves to the
latest start it saw; it never moves back, NULL starts are ignored, and the new
cursor is committed together with the data it covers (see ``sinks.landing``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import parsing
from marquee.operators import history
from marquee.sources import pages as page_src

DEFAULT_START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def saved_cursor(state: DataFrame, feed: str = "events") -> dt.datetime | None:
    """The saved cursor of a feed as one aware instant, or None when missing or NULL."""
    row = state.where(F.col("feed") == feed).select(
        F.date_format(F.col("cursor"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("c")
    ).first()
    if row is None or row["c"] is None:
        return None
    return dt.datetime.fromisoformat(row["c"])


def read_bookmark(state: DataFrame, feed: str = "events", default: dt.datetime = DEFAULT_START) -> dt.datetime:
    """The saved cursor of a feed (one value), or ``default`` when missing or NULL."""
    saved = saved_cursor(state, feed)
    return default if saved is None else saved


def scan_incremental(df: DataFrame, cursor, bookmark, feed: str = "events",
                     default: dt.datetime = DEFAULT_START) -> DataFrame:
    """Rows whose cursor is at or after the bookmark (inclusive), plus rows with a NULL cursor.

    ``bookmark`` is an instant, or a bookmark table whose ``feed`` row gives it
    (``default`` when that row or its cursor is missing). On a stored cursor
    column the comparison is pushed into the scan.
    """
    if isinstance(bookmark, DataFrame):
        bookmark = read_bookmark(bookmark, feed, default)
    c = F.col(cursor) if isinstance(cursor, str) else cursor
    return df.where(c.isNull() | (c >= F.lit(bookmark)))


def records_since_bookmark(raw: DataFrame, state: DataFrame, feed: str = "events",
                           default: dt.datetime = DEFAULT_START) -> DataFrame:
    """Landed rows whose start is at or after the saved bookmark, or unknown."""
    from marquee.plans.staging import event_start

    bookmark = read_bookmark(state, feed, default)
    rows = raw.select("id", "landed_file", event_start().alias("start"), "dates_start_dateTime")
    return scan_incremental(rows, "start", bookmark)


def page_starts(pages: DataFrame) -> DataFrame:
    """Valid start instants of every record of usable events pages, with the page's run."""
    recs = page_src.scan_page_records(pages, "events", page_src.RECORD_HEAD,
                                      keep=("page_id", "crawl_id", "fetched_at"))
    return recs.select(
        "page_id", "crawl_id", "fetched_at",
        parsing.parse_timestamp(F.col("record")["dates"]["start"]["dateTime"]).alias("start"),
    )


def bookmark_advance(starts: DataFrame, state: DataFrame, feed: str = "events",
                     horizon: dt.datetime | None = None, updated_at=None, cursor_col: str = "start") -> DataFrame:
    """The new bookmark table: the feed's cursor becomes the greater of its old
    value and the latest ``cursor_col`` value (NULLs ignored, values past
    ``horizon`` ignored). Other feeds keep their row. ``changed`` tells whether
    the cursor moved."""
    usable = starts.where(F.col(cursor_col).isNotNull())
    if horizon is not None:
        usable = usable.where(F.col(cursor_col) <= F.lit(horizon))
    # The old rows and the one-row latest start meet in a single aggregate by
    # feed (no join), so a feed missing from the state still gets its row.
    latest = usable.agg(F.max(cursor_col).alias("c")).select(
        F.lit(feed).alias("feed"), F.lit(None).cast("timestamp").alias("old"), F.col("c").alias("new"),
        F.lit(None).cast("timestamp").alias("at"))
    old = state.select("feed", F.col("cursor").alias("old"), F.lit(None).cast("timestamp").alias("new"),
                       F.col("updated_at").alias("at"))
    merged = old.unionByName(latest).groupBy("feed").agg(
        F.max("old").alias("old_cursor"), F.max("new").alias("latest"), F.max("at").alias("updated_at"))
    new_cursor = F.when(
        F.col("feed") == feed, F.greatest(F.col("old_cursor"), F.col("latest"))
    ).otherwise(F.col("old_cursor"))
    stamp = F.current_timestamp() if updated_at is None else F.lit(updated_at)
    return merged.select(
        "feed", new_cursor.alias("cursor"),
        (~new_cursor.eqNullSafe(F.col("old_cursor"))).alias("changed"),
        F.when(~new_cursor.eqNullSafe(F.col("old_cursor")), stamp)
        .otherwise(F.col("updated_at")).alias("updated_at"),
    )


def advance_bookmark(pages: DataFrame, state: DataFrame, feed: str = "events",
                     horizon: dt.datetime | None = None) -> DataFrame:
    """New bookmarks after ingesting the stored events pages."""
    return bookmark_advance(page_starts(pages), state, feed, horizon).select("feed", "cursor", "changed")


def bookmark_history(pages: DataFrame, state: DataFrame, feed: str = "events") -> DataFrame:
    """Replay the cursor over the stored runs in order of their first response.

    Runs are reduced to one row each (first response, latest valid start) by a
    partial aggregate before the running maximum, so the ordered step sees one
    row per run, not per record.
    """
    runs = pages.where(F.col("feed") == feed).groupBy("crawl_id").agg(
        F.min("fetched_at").alias("first_fetched_at")
    )
    starts = page_starts(pages).groupBy("crawl_id").agg(F.max("start").alias("max_start"))
    per_run = runs.join(starts, "crawl_id", "left")
    # The saved cursor is one value (feed names are unique).
    saved = F.lit(saved_cursor(state, feed)).cast("timestamp")
    # The running maximum over runs in order, computed chunk-wise in parallel.
    running = history.running_max(per_run, ["first_fetched_at", "crawl_id"], "max_start", "__run",
                                  F.to_date("first_fetched_at"))
    after = F.greatest(saved, F.col("__run"))
    return running.select("crawl_id", "first_fetched_at", "max_start", after.alias("cursor_after"))


def bookmark_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each feed's saved cursor, and whether it differs from the one before."""
    old = before.select("feed", F.col("cursor").alias("old"))
    return after.join(old, "feed", "left").select("feed", "cursor", (~F.col("cursor").eqNullSafe(F.col("old"))).alias("changed"))


# Reference SQL (DuckDB) for the bookmark steps.
def _ts_sql(expr: str) -> str:
    from marquee.plans.staging import timestamp_text_sql

    return timestamp_text_sql(expr)


RECORDS_SINCE_BOOKMARK_SQL = f"""
WITH b AS (SELECT coalesce((SELECT cursor FROM feed_state WHERE feed = 'events'),
                           TIMESTAMPTZ '2020-01-01 00:00:00+00') AS bookmark),
r AS (SELECT id, landed_file,
        coalesce(CASE WHEN regexp_full_match(dates_start_dateTime,
                   '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?)?$')
                   THEN try_cast(dates_start_dateTime AS TIMESTAMPTZ) END,
                 CASE WHEN regexp_full_match(dates_start_localDate, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                   THEN CAST(try_cast(dates_start_localDate AS DATE) AS TIMESTAMPTZ) END) AS start,
        dates_start_dateTime
      FROM landed_events)
SELECT r.* FROM r, b WHERE r.start IS NULL OR r.start >= b.bookmark
"""

_RECORD_STARTS_SQL = f"""
  SELECT crawl_id, unnest(json_extract_string(body, '$._embedded.events[*].dates.start.dateTime')) AS t
  FROM feed_pages WHERE feed = 'events' AND {page_src.USABLE_PAGE_SQL}
"""

ADVANCE_BOOKMARK_SQL = f"""
WITH s AS ({_RECORD_STARTS_SQL}),
latest AS (SELECT max({_ts_sql('t')}) AS m FROM s),
st AS (
  SELECT feed, cursor FROM feed_state
  UNION ALL SELECT 'events', CAST(NULL AS TIMESTAMPTZ) WHERE NOT EXISTS (SELECT 1 FROM feed_state WHERE feed = 'events')
), n AS (
  SELECT feed, cursor AS old,
    CASE WHEN feed = 'events' THEN coalesce(greatest(cursor, (SELECT m FROM latest)), cursor, (SELECT m FROM latest))
         ELSE cursor END AS cursor
  FROM st
)
SELECT feed, cursor, old IS DISTINCT FROM cursor AS changed FROM n
"""

BOOKMARK_HISTORY_SQL = f"""
WITH runs AS (
  SELECT crawl_id, min(fetched_at) AS first_fetched_at FROM feed_pages WHERE feed = 'events' GROUP BY crawl_id
), s AS ({_RECORD_STARTS_SQL}),
m AS (SELECT crawl_id, max({_ts_sql('t')}) AS max_start FROM s GROUP BY crawl_id),
saved AS (SELECT max(cursor) AS c FROM feed_state WHERE feed = 'events'),
o AS (
  SELECT runs.crawl_id, first_fetched_at, max_start,
    max(max_start) OVER (ORDER BY first_fetched_at, runs.crawl_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS run_max
  FROM runs LEFT JOIN m ON m.crawl_id = runs.crawl_id
)
SELECT crawl_id, first_fetched_at, max_start,
  CASE WHEN (SELECT c FROM saved) IS NULL THEN run_max WHEN run_max IS NULL THEN (SELECT c FROM saved)
       ELSE greatest((SELECT c FROM saved), run_max) END AS cursor_after
FROM o
"""
