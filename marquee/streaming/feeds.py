"""Structured Streaming over stored feed responses.

Responses arrive as Parquet files in a folder (or a glob). Each query keeps
its state in a checkpoint folder, so a restart resumes without loss, and is
driven to completion with ``availableNow`` triggers for scheduled runs.

* ``stream_landing_counts``: running per-(fetch hour, feed) counts. No
  watermark: a response that arrives after later hours still counts in its
  own hour. The state holds one row per hour and feed.
* ``stream_current_event_status``: the latest status of every event, upserted
  into a stored table of which each batch rewrites only the buckets it changes;
  an older record never replaces a newer one, whatever the arrival order.
* ``stream_ingest``: lands new usable events pages batch by batch, skipping
  repeated content; each batch's rows and bookmark count from one commit on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.sinks import keyed, publish
from marquee.sources import pages as page_src


def batch_version_prefix(batch_id: int) -> str:
    return f"v=batch-{batch_id:012d}"


def batch_version(batch_id: int) -> str:
    """A table version name for one micro-batch attempt.

    A retried batch writes a fresh folder instead of replacing one: attempts of
    one batch hold the same rows, so whichever complete attempt sorts last is
    read, and nothing is ever deleted.
    """
    import uuid

    return f"{batch_version_prefix(batch_id)}-{uuid.uuid4().hex[:8]}"


def _run(writer, checkpoint: str, every: str | None):
    """Start a query: to the end of the available input (scheduled runs), or
    continuously with a processing-time trigger when ``every`` is given."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def read_pages_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored responses as a stream, with the declared response schema."""
    reader = spark.readStream.schema(schemas.FEED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def landing_counts(pages: DataFrame) -> DataFrame:
    """Per (fetch hour, feed): responses, usable pages, records and error responses."""
    schema = page_src.page_schema(events_record="struct<id:string>", venue="struct<id:string>",
                                  attraction="struct<id:string>")
    classified = page_src.classify_responses(pages)
    per_response = classified.select(
        F.date_trunc("hour", F.col("fetched_at")).alias("fetch_hour"), "feed", "is_valid", "http_status",
        F.when(F.col("is_valid"), page_src.item_count(F.from_json("body", schema), F.col("feed"))).alias("n"),
    )
    return per_response.groupBy("fetch_hour", "feed").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid_pages"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
        F.count(F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), 1)).alias("errors"),
    )


def stream_landing_counts(spark: SparkSession, pages_path: str, checkpoint: str, table_path: str,
                          max_files_per_trigger: int | None = None, every: str | None = None):
    """Run the running counts to the end of the available input and return the
    current table; with ``every`` (e.g. '1 minute') keep running and return the query."""
    counts = landing_counts(read_pages_stream(spark, pages_path, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        publish.publish_table(batch, table_path, version=batch_version(batch_id))

    query = _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, every)
    if every:
        return query
    query.awaitTermination()
    return publish.read_current(spark, table_path)


STATUS_TABLE = "event_id string, status_code string, as_of timestamp, page_id bigint, position int"


def latest_status(pages: DataFrame) -> DataFrame:
    """Per event id, the status of its latest record by (fetched_at, page_id, position)."""
    recs = page_src.scan_page_records(pages, "events", page_src.RECORD_HEAD,
                                      keep=("page_id", "fetched_at"))
    rows = recs.where(F.col("record.id").isNotNull()).select(
        F.col("record.id").alias("event_id"), "page_id", "fetched_at", "position",
        F.col("record.dates.status.code").alias("status_code"),
    )
    latest = rows.groupBy("event_id").agg(
        F.max(F.struct("fetched_at", "page_id", "position", "status_code")).alias("l")
    )
    return latest.select("event_id", F.col("l.status_code").alias("status_code"),
                         F.col("l.fetched_at").alias("as_of"), F.col("l.page_id").alias("page_id"),
                         F.col("l.position").alias("position"))


def stream_current_event_status(spark: SparkSession, pages_path: str, checkpoint: str, table_path: str,
                                max_files_per_trigger: int | None = None, every: str | None = None):
    """Keep the current-status table up to date from the response stream; returns
    it (or, with ``every``, the running query)."""
    latest = latest_status(read_pages_stream(spark, pages_path, max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed.merge_latest(batch.select(*schemas.column_names(STATUS_TABLE)), table_path, "event_status", "event_id",
                           ["as_of", "page_id", "position"])

    query = _run(latest.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, every)
    if every:
        return query
    query.awaitTermination()
    stored = keyed.read_keyed(spark, table_path, "event_status", schemas.struct_type(STATUS_TABLE))
    return stored.select("event_id", "status_code", "as_of", "page_id")


def ingest_stream(spark: SparkSession, responses: DataFrame, checkpoint: str, work: str, state: DataFrame,
                  every: str | None = None):
    """Land a stream of responses (stored-response layout) batch by batch: each
    micro-batch is landed with repeats skipped, together with the bookmark.
    Returns the landed raw rows, or the running query with ``every``."""
    from marquee.plans.refresh import ingest_event_pages
    from marquee.sinks import landing

    landing_path = f"{work}/landing"

    def land(batch: DataFrame, batch_id: int) -> None:
        ingest_event_pages(spark, batch, state, landing_path, f"{work}/quarantine")

    query = _run(responses.writeStream.foreachBatch(land), checkpoint, every)
    if every:
        return query
    query.awaitTermination()
    return landing.read_landed(spark, landing_path)


def stream_ingest(spark: SparkSession, pages_path: str, checkpoint: str, work: str, state: DataFrame,
                  max_files_per_trigger: int | None = None, every: str | None = None):
    """Resumable ingest of stored responses as files arrive under ``pages_path``."""
    return ingest_stream(spark, read_pages_stream(spark, pages_path, max_files_per_trigger), checkpoint, work,
                         state, every)


def stream_feed_ingest(spark: SparkSession, checkpoint: str, work: str, state: DataFrame,
                       every: str | None = None, **feed_options):
    """Resumable ingest straight from the paged feed, read by time slices on
    executors (``sources.paged_feed.stream_paged_feed`` options)."""
    from marquee.sources import paged_feed

    responses = paged_feed.as_stored_responses(paged_feed.stream_paged_feed(spark, "events", **feed_options))
    return ingest_stream(spark, responses, checkpoint, work, state, every)


__all__ = [
    "read_pages_stream", "landing_counts", "stream_landing_counts", "latest_status",
    "stream_current_event_status", "ingest_stream", "stream_ingest", "stream_feed_ingest",
]


# Reference SQL (DuckDB) for the batch answers of the two streams.
STREAM_LANDING_COUNTS_SQL = f"""
WITH c AS (
  SELECT *, ({page_src.USABLE_PAGE_SQL}) AS ok,
    CASE WHEN {page_src.USABLE_PAGE_SQL} THEN coalesce(json_array_length(body, '$._embedded.' || feed), 0) END AS n
  FROM feed_pages
)
SELECT date_trunc('hour', fetched_at) AS fetch_hour, feed, count(*) AS responses,
  count(*) FILTER (WHERE ok) AS valid_pages, CAST(coalesce(sum(n), 0) AS BIGINT) AS records,
  count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS errors
FROM c GROUP BY ALL
"""

STREAM_CURRENT_EVENT_STATUS_SQL = f"""
WITH p AS (
  SELECT page_id, fetched_at, json_extract(body, '$._embedded.events[*]') AS recs
  FROM feed_pages WHERE feed = 'events' AND {page_src.USABLE_PAGE_SQL}
), r AS (
  SELECT page_id, fetched_at, unnest(recs) AS rec, generate_subscripts(recs, 1) AS i FROM p
)
SELECT json_extract_string(rec, '$.id') AS event_id, json_extract_string(rec, '$.dates.status.code') AS status_code,
  fetched_at AS as_of, page_id
FROM r WHERE json_extract_string(rec, '$.id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY json_extract_string(rec, '$.id')
                           ORDER BY fetched_at DESC, page_id DESC, i DESC) = 1
"""
