"""Stored feed responses: validation, record scans and page-level audits.

A response is a usable page when its HTTP status is 200 and its body is
exactly one JSON object. Usable bodies are parsed once with a declared schema
(``from_json``), and their records are the items of ``_embedded.<feed>`` in
order. Everything runs as built-in expressions on executors; a page never
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import parsing

FEEDS = ("events", "venues", "attractions")

# Narrow record schemas for scans that only need a record's identity and dates:
# the JSON parser skips everything else.
RECORD_HEAD = (
    "struct<id:string, dates:struct<start:struct<dateTime:string, localDate:string>, "
    "status:struct<code:string>>>"
)


def page_schema(events_record: str = schemas.RECORD, venue: str = schemas.VENUE_CAMEL,
                attraction: str = schemas.ATTRACTION_CAMEL) -> str:
    """The page schema with the given record types under each feed key."""
    return (
        f"`_embedded` struct<events:array<{events_record}>, venues:array<{venue}>, "
        f"attractions:array<{attraction}>>, `_links` {schemas.LINKS}"
    )


def classify_responses(pages: DataFrame, marker: str | None = None) -> DataFrame:
    """Adds ``is_valid`` and ``reason`` (NULL for valid pages).

    The reason is the first that applies: 'http_error' (status not 200),
    'no_body' (NULL or only white space), 'unparsable' (not exactly one JSON
    object: cut-off text, HTML, trailing text, an array or a scalar).
    """
    marker = marker or parsing.new_marker()
    body = F.col("body")
    http_error = F.coalesce(F.col("http_status") != 200, F.lit(True))
    blank = body.isNull() | ~body.rlike(r"[^\s\p{Z}]")
    # Each body is parsed once, held in a generator column, and only when it
    # could be a usable page at all.
    candidate = F.when(~http_error & ~blank, parsing.json_candidate(body, marker, r"\{"))
    held = parsing.hold(pages, candidate, "__parsed")
    reason = (
        F.when(http_error, F.lit("http_error"))
        .when(blank, F.lit("no_body"))
        .when(~parsing.single_json_value(F.col("__parsed"), marker), F.lit("unparsable"))
    )
    return held.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull()).drop("__parsed")


def parse_valid_pages(pages: DataFrame, schema: str | None = None, marker: str | None = None) -> DataFrame:
    """Usable pages only, with the parsed body in column ``page``."""
    schema = schema or page_schema()
    classified = classify_responses(pages, marker)
    return (
        classified.where("is_valid")
        .withColumn("page", F.from_json(F.col("body"), schema))
        .drop("reason", "is_valid")
    )


def item_count(page: Column, feed: Column) -> Column:
    """Number of records under ``_embedded.<feed>``; 0 when absent, NULL or empty."""
    n = (
        F.when(feed == "events", F.array_size(page["_embedded"]["events"]))
        .when(feed == "venues", F.array_size(page["_embedded"]["venues"]))
        .when(feed == "attractions", F.array_size(page["_embedded"]["attractions"]))
    )
    return F.coalesce(n, F.lit(0)).cast("int")


def scan_page_records(pages: DataFrame, feed: str = "events", record_schema: str | None = None,
                      keep=("page_id", "crawl_id", "fetched_at")) -> DataFrame:
    """One row per record of each usable page of ``feed``: the kept page columns,
    the 0-based ``position`` and the record struct ``record``.

    A missing, NULL or empty array gives no rows; records repeated across pages
    give one row each.
    """
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}")
    if record_schema is None:
        record_schema = {"events": schemas.RECORD, "venues": schemas.VENUE_CAMEL,
                         "attractions": schemas.ATTRACTION_CAMEL}[feed]
    schema = page_schema(**{{"events": "events_record", "venues": "venue",
                             "attractions": "attraction"}[feed]: record_schema})
    parsed = parse_valid_pages(pages.where(F.col("feed") == feed), schema)
    # The outer form keeps the optimizer from adding a non-empty-array filter,
    # which would parse each body a second time; empty pages drop out below.
    exploded = parsed.select(
        *keep, F.posexplode_outer(F.col("page")["_embedded"][feed]).alias("position", "record")
    )
    return exploded.where(F.col("position").isNotNull()).withColumn("position", F.col("position").cast("int"))


def page_records(pages: DataFrame) -> DataFrame:
    """Events-feed records with their page, position, id, raw start texts and status."""
    recs = scan_page_records(pages, "events", RECORD_HEAD)
    r = F.col("record")
    return recs.select(
        "page_id", "position",
        r["id"].alias("event_id"),
        r["dates"]["start"]["dateTime"].alias("start_datetime_text"),
        r["dates"]["start"]["localDate"].alias("start_local_date_text"),
        r["dates"]["status"]["code"].alias("status_code"),
        "fetched_at",
    )


def scan_venue_feed(pages: DataFrame) -> DataFrame:
    """Venues-feed records as flat text rows, one per record, as given."""
    recs = scan_page_records(pages, "venues")
    r = F.col("record")
    return recs.select(
        "page_id", "position",
        r["id"].alias("id"), r["name"].alias("name"), r["type"].alias("type"),
        r["locale"].alias("locale"), r["timezone"].alias("timezone"),
        r["postalCode"].alias("postalCode"), r["city"]["name"].alias("city_name"),
        r["state"]["name"].alias("state_name"), r["state"]["stateCode"].alias("state_stateCode"),
        r["country"]["name"].alias("country_name"),
        r["country"]["countryCode"].alias("country_countryCode"),
        r["location"]["latitude"].alias("location_latitude"),
        r["location"]["longitude"].alias("location_longitude"),
        r["url"].alias("url"), r["address"]["line1"].alias("address_line1"),
    )


def scan_attraction_feed(pages: DataFrame) -> DataFrame:
    """Attractions-feed records, one per record, classifications with lower-cased names."""
    recs = scan_page_records(pages, "attractions")
    r = F.col("record")
    return recs.select(
        "page_id", "position",
        r["id"].alias("id"), r["name"].alias("name"), r["type"].alias("type"),
        r["locale"].alias("locale"), r["url"].alias("url"),
        r["classifications"].cast(f"array<{schemas.CLASS_LOWER}>").alias("classifications"),
    )


def scan_entity_feeds(pages: DataFrame, entity: str) -> DataFrame:
    """The record scan of the venue or attraction feed."""
    if entity == "venues":
        return scan_venue_feed(pages)
    if entity == "attractions":
        return scan_attraction_feed(pages)
    raise ValueError(f"unknown entity feed {entity!r}")


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """Responses that are not usable pages, with the first reason that applies."""
    return (
        classify_responses(pages)
        .where(~F.col("is_valid"))
        .select("page_id", "crawl_id", "feed", "http_status", "fetched_at", "reason")
    )


def page_manifest(pages: DataFrame) -> DataFrame:
    """Per usable page: record count, end-of-stream flag and the bookmark it would leave.

    The bookmark is the start text of the last record (events feed only), as
    given, so 'TBA' or an empty string can be one.
    """
    parsed = parse_valid_pages(pages, page_schema(events_record=RECORD_HEAD, venue="struct<id:string>",
                                                  attraction="struct<id:string>"))
    page = F.col("page")
    events = page["_embedded"]["events"]
    last = F.try_element_at(events, F.lit(-1))
    return parsed.select(
        "page_id", "feed",
        item_count(page, F.col("feed")).alias("record_count"),
        page["_links"]["next"]["href"].isNull().alias("end_of_stream"),
        F.when(F.col("feed") == "events", last["dates"]["start"]["dateTime"]).alias("bookmark"),
    )


def _query_value(link: Column, name: str) -> Column:
    """The text of a link's query value, also where the link breaks URL rules (a brace or a space in it); NULL without one."""
    pattern = rf"(?s)^[^?#]*\?(?:[^#]*&)?{name}=([^&#]*)"
    return F.when(link.rlike(pattern), F.regexp_extract(link, pattern, 1))


def next_request(page: Column, max_pages: int = 5, lookback: int = 20) -> Column:
    """The (start, page) request that should follow an events page, as a struct
    (next_start, next_page, stalled, has_next).

    The next link's startDateTime (URL-decoded) and page are read. When that
    page number equals ``max_pages``, the request restarts at page 0 from the
    last non-empty start text among the final ``lookback`` records; with none,
    the cursor is stalled.
    """
    href = page["_links"]["next"]["href"]
    given = _query_value(href, "startDateTime")
    start = F.coalesce(F.try_url_decode(given), given)
    number = _query_value(href, "page").try_cast("int")
    starts = F.transform(page["_embedded"]["events"], lambda r: r["dates"]["start"]["dateTime"])
    tail = F.slice(F.reverse(F.coalesce(starts, F.array().cast("array<string>"))), 1, lookback)
    anchor = F.try_element_at(F.filter(tail, lambda s: s.isNotNull() & (s != "")), F.lit(1))
    rollover = number == max_pages
    return F.struct(
        F.when(href.isNull(), None).when(rollover, anchor).otherwise(start).alias("next_start"),
        F.when(href.isNull(), None).when(rollover, F.lit(0)).otherwise(number).alias("next_page"),
        (href.isNotNull() & F.coalesce(rollover, F.lit(False)) & anchor.isNull()).alias("stalled"),
        href.isNotNull().alias("has_next"),
    )


def _next_cursors(pages: DataFrame, max_pages: int, lookback: int) -> DataFrame:
    parsed = parse_valid_pages(pages.where(F.col("feed") == "events"), page_schema(events_record=RECORD_HEAD))
    return parsed.select(
        "page_id", "crawl_id", "fetched_at", "request_start", "request_page",
        next_request(F.col("page"), max_pages, lookback).alias("n"),
    ).select("page_id", "crawl_id", "fetched_at", "request_start", "request_page", "n.*")


def page_next_cursor(pages: DataFrame, max_pages: int = 5, lookback: int = 20) -> DataFrame:
    """Per usable events page: the request that should follow it, whether the
    cursor stalled, and whether a later response of the same run made that request."""
    cursors = _next_cursors(pages, max_pages, lookback)
    # Latest response per (run, request); a page was followed when that latest
    # response comes after it. One aggregate, then an equi-join without fan-out.
    latest = pages.groupBy(
        F.col("crawl_id").alias("l_crawl"), F.col("request_start").alias("l_start"),
        F.col("request_page").alias("l_page"),
    ).agg(F.max(F.struct("fetched_at", "page_id")).alias("l_last"))
    joined = cursors.join(
        latest,
        (F.col("crawl_id") == F.col("l_crawl")) & (F.col("next_start") == F.col("l_start"))
        & (F.col("next_page") == F.col("l_page")),
        "left",
    )
    later = F.coalesce(F.col("l_last") > F.struct("fetched_at", "page_id"), F.lit(False))
    followed = F.when(~F.col("has_next") | F.col("stalled"), None).otherwise(later)
    return joined.select(
        "page_id", "crawl_id", "next_start", F.col("next_page").cast("int").alias("next_page"),
        "stalled", followed.alias("followed"),
    )


def page_chains(spark: SparkSession, pages: DataFrame, max_pages: int = 5, lookback: int = 20) -> DataFrame:
    """Link each run's events pages into chains by their next cursors.

    A page's successor is the earliest later usable events page of the same run
    that made the page's next request; a page claimed by several predecessors
    belongs to the earliest one. Chain heads and positions come from pointer
    jumping over the page table (one join per doubling step, lineage cut by
    checkpoints), so no run is gathered into one task.
    """
    from marquee.operators.graph import rank_linked_lists

    from marquee.session import materialize

    # One small row per page, parsed once and shared by the node and link sides.
    cursors = materialize(spark, _next_cursors(pages, max_pages, lookback))
    nodes = cursors.select("page_id", "crawl_id", "fetched_at", "request_start", "request_page")
    wants = cursors.where(F.col("has_next") & ~F.col("stalled")).select(
        F.col("page_id").alias("p_id"), F.col("crawl_id").alias("p_crawl"),
        F.struct("fetched_at", "page_id").alias("p_order"), "next_start", "next_page",
    )
    candidates = wants.join(
        nodes.select(
            F.col("page_id").alias("q_id"), F.col("crawl_id").alias("q_crawl"),
            F.struct("fetched_at", "page_id").alias("q_order"),
            F.col("request_start").alias("q_start"), F.col("request_page").alias("q_page"),
        ),
        (F.col("p_crawl") == F.col("q_crawl")) & (F.col("next_start") == F.col("q_start"))
        & (F.col("next_page") == F.col("q_page")),
    ).where(F.col("q_order") > F.col("p_order"))
    successor = candidates.groupBy("p_id", "p_order").agg(F.min_by("q_id", "q_order").alias("succ"))
    claimed = successor.groupBy("succ").agg(F.min_by("p_id", "p_order").alias("pred"))
    linked = nodes.join(claimed, nodes["page_id"] == claimed["succ"], "left").select(
        "page_id", "crawl_id", "pred"
    )
    ranked = rank_linked_lists(spark, linked, "page_id", "pred")
    return ranked.select(
        "page_id", "crawl_id", F.col("head").alias("chain_head"),
        F.col("position").cast("int").alias("chain_position"),
        F.col("length").cast("int").alias("chain_length"),
    )


def crawl_summary(pages: DataFrame) -> DataFrame:
    """Per extractor run: responses, usable pages, errors, unparsable bodies,
    records, retried requests and whether the feed end was reached."""
    schema = page_schema(events_record="struct<id:string>", venue="struct<id:string>",
                         attraction="struct<id:string>")
    classified = classify_responses(pages)
    parsed = classified.withColumn(
        "page", F.when(F.col("is_valid"), F.from_json(F.col("body"), schema))
    )
    per_response = parsed.select(
        "crawl_id", "feed", "fetched_at", "http_status", "is_valid", "request_start", "request_page",
        F.when(F.col("is_valid"), item_count(F.col("page"), F.col("feed"))).alias("records"),
        (F.col("is_valid") & F.col("page")["_links"]["next"]["href"].isNull()).alias("ends"),
    )
    totals = per_response.groupBy("crawl_id").agg(
        F.min("feed").alias("feed"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid_pages"),
        F.count(F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), 1)).alias("error_responses"),
        F.count(F.when((F.col("http_status") == 200) & ~F.col("is_valid"), 1)).alias("unparsable"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.max(F.col("ends").cast("int")) == 1, F.lit(False)).alias("reached_end"),
    )
    # Requests per run, NULL-safe (grouping treats NULLs as equal); every
    # response beyond the first of a request is a retry.
    distinct_requests = pages.groupBy("crawl_id", "request_start", "request_page").count() \
        .groupBy("crawl_id").agg(F.count(F.lit(1)).alias("requests"))
    return totals.join(distinct_requests, "crawl_id").select(
        "crawl_id", "feed", "first_fetched_at", "last_fetched_at", "responses", "valid_pages",
        "error_responses", "unparsable", "records",
        (F.col("responses") - F.col("requests")).cast("bigint").alias("retries"), "reached_end",
    )


# Reference SQL (DuckDB) for the stored-response scans; tests compare the
# functions above with these statements.

# A usable page has status 200 and a body that is one JSON object.
USABLE_PAGE_SQL = ("http_status = 200 AND body IS NOT NULL AND NOT regexp_full_match(body, '[\\s\\p{Z}]*') "
               "AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END")

QUARANTINE_BAD_PAGES_SQL = f"""
SELECT page_id, crawl_id, feed, http_status, fetched_at,
  CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
       WHEN body IS NULL OR regexp_full_match(body, '[\\s\\p{{Z}}]*') THEN 'no_body'
       ELSE 'unparsable' END AS reason
FROM feed_pages WHERE NOT ({USABLE_PAGE_SQL})
"""

PAGE_MANIFEST_SQL = f"""
SELECT page_id, feed,
  CAST(coalesce(json_array_length(body, '$._embedded.' || feed), 0) AS INTEGER) AS record_count,
  json_extract_string(body, '$._links.next.href') IS NULL AS end_of_stream,
  CASE WHEN feed = 'events' THEN json_extract_string(body, '$._embedded.events[#-1].dates.start.dateTime') END
    AS bookmark
FROM feed_pages WHERE {USABLE_PAGE_SQL}
"""

PAGE_RECORDS_SQL = f"""
WITH p AS (
  SELECT page_id, fetched_at, json_extract(body, '$._embedded.events[*]') AS recs
  FROM feed_pages WHERE feed = 'events' AND {USABLE_PAGE_SQL}
), r AS (
  SELECT page_id, fetched_at, unnest(recs) AS rec, generate_subscripts(recs, 1) AS i FROM p
)
SELECT page_id, CAST(i - 1 AS INTEGER) AS position, json_extract_string(rec, '$.id') AS event_id,
  json_extract_string(rec, '$.dates.start.dateTime') AS start_datetime_text,
  json_extract_string(rec, '$.dates.start.localDate') AS start_local_date_text,
  json_extract_string(rec, '$.dates.status.code') AS status_code, fetched_at
FROM r
"""

_VENUE_FIELDS = [("id", "$.id"), ("name", "$.name"), ("type", "$.type"), ("locale", "$.locale"),
                 ("timezone", "$.timezone"), ("postalCode", "$.postalCode"), ("city_name", "$.city.name"),
                 ("state_name", "$.state.name"), ("state_stateCode", "$.state.stateCode"),
                 ("country_name", "$.country.name"), ("country_countryCode", "$.country.countryCode"),
                 ("location_latitude", "$.location.latitude"), ("location_longitude", "$.location.longitude"),
                 ("url", "$.url"), ("address_line1", "$.address.line1")]

INGEST_VENUE_FEED_SQL = f"""
WITH p AS (
  SELECT page_id, json_extract(body, '$._embedded.venues[*]') AS recs
  FROM feed_pages WHERE feed = 'venues' AND {USABLE_PAGE_SQL}
), r AS (
  SELECT page_id, unnest(recs) AS rec, generate_subscripts(recs, 1) AS i FROM p
)
SELECT page_id, CAST(i - 1 AS INTEGER) AS position,
  {", ".join(f"json_extract_string(rec, '{path}') AS {name}" for name, path in _VENUE_FIELDS)}
FROM r
"""

CRAWL_SUMMARY_SQL = f"""
WITH c AS (
  SELECT *, ({USABLE_PAGE_SQL}) AS ok,
    CASE WHEN {USABLE_PAGE_SQL} THEN coalesce(json_array_length(body, '$._embedded.' || feed), 0) END AS n,
    CASE WHEN {USABLE_PAGE_SQL} THEN json_extract_string(body, '$._links.next.href') IS NULL END AS ends
  FROM feed_pages
), req AS (
  SELECT crawl_id, count(*) AS requests
  FROM (SELECT DISTINCT crawl_id, request_start, request_page FROM feed_pages) GROUP BY crawl_id
)
SELECT c.crawl_id, min(feed) AS feed, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  count(*) AS responses, count(*) FILTER (WHERE ok) AS valid_pages,
  count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS error_responses,
  count(*) FILTER (WHERE http_status = 200 AND NOT ok) AS unparsable,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS records, count(*) - max(requests) AS retries,
  coalesce(bool_or(ends), false) AS reached_end
FROM c JOIN req ON req.crawl_id = c.crawl_id GROUP BY c.crawl_id
"""

_NEXT_CURSOR_CTES = f"""
WITH p AS (
  SELECT page_id, crawl_id, fetched_at, json_extract_string(body, '$._links.next.href') AS href,
    json_extract_string(body, '$._embedded.events[*].dates.start.dateTime') AS starts
  FROM feed_pages WHERE feed = 'events' AND {USABLE_PAGE_SQL}
), q AS (
  SELECT *,
    CASE WHEN regexp_matches(href, '[?&]startDateTime=')
         THEN url_decode(regexp_extract(href, '[?&]startDateTime=([^&#]*)', 1)) END AS link_start,
    CASE WHEN regexp_matches(href, '[?&]page=')
         THEN try_cast(regexp_extract(href, '[?&]page=([^&#]*)', 1) AS INTEGER) END AS link_page,
    list_filter(list_reverse(coalesce(starts, []))[1:20], lambda s: s IS NOT NULL AND s <> '')[1] AS anchor
  FROM p
), n AS (
  SELECT page_id, crawl_id, fetched_at, href IS NOT NULL AS has_next,
    CASE WHEN href IS NULL THEN NULL WHEN link_page = 5 THEN anchor ELSE link_start END AS next_start,
    CASE WHEN href IS NULL THEN NULL WHEN link_page = 5 THEN 0 ELSE link_page END AS next_page,
    href IS NOT NULL AND coalesce(link_page = 5, false) AND anchor IS NULL AS stalled
  FROM q
)
"""

PAGE_NEXT_CURSOR_SQL = _NEXT_CURSOR_CTES + """
SELECT page_id, crawl_id, next_start, CAST(next_page AS INTEGER) AS next_page, stalled,
  CASE WHEN NOT has_next OR stalled THEN NULL ELSE EXISTS (
    SELECT 1 FROM feed_pages o WHERE o.crawl_id = n.crawl_id AND o.request_start = n.next_start
      AND o.request_page = n.next_page
      AND (o.fetched_at > n.fetched_at OR (o.fetched_at = n.fetched_at AND o.page_id > n.page_id))) END AS followed
FROM n
"""

_CLASS_JSON = ('{"primary": "BOOLEAN", "family": "BOOLEAN", "segment": {"name": "VARCHAR"}, '
               '"genre": {"name": "VARCHAR"}, "subGenre": {"name": "VARCHAR"}, "type": {"name": "VARCHAR"}, '
               '"subType": {"name": "VARCHAR"}}')

INGEST_ATTRACTION_FEED_SQL = f"""
WITH p AS (
  SELECT page_id, json_extract(body, '$._embedded.attractions[*]') AS recs
  FROM feed_pages WHERE feed = 'attractions' AND {USABLE_PAGE_SQL}
), r AS (
  SELECT page_id, unnest(recs) AS rec, generate_subscripts(recs, 1) AS i FROM p
)
SELECT page_id, CAST(i - 1 AS INTEGER) AS position,
  json_extract_string(rec, '$.id') AS id, json_extract_string(rec, '$.name') AS name,
  json_extract_string(rec, '$.type') AS type, json_extract_string(rec, '$.locale') AS locale,
  json_extract_string(rec, '$.url') AS url,
  list_transform(json_transform(json_extract(rec, '$.classifications'), '[{_CLASS_JSON}]'),
    lambda c: {{'primary': c."primary", 'family': c.family, 'segment': c.segment, 'genre': c.genre,
               'subgenre': c.subGenre, 'type': c."type", 'subtype': c.subType}}) AS classifications
FROM r
"""

PAGE_CHAINS_SQL = _NEXT_CURSOR_CTES.replace("WITH p AS (", "WITH RECURSIVE p AS (", 1) + f"""
, nodes AS (
  SELECT page_id, crawl_id, fetched_at, request_start, request_page
  FROM feed_pages WHERE feed = 'events' AND {USABLE_PAGE_SQL}
), cand AS (
  SELECT n.page_id AS p_id, n.fetched_at AS pf, q.page_id AS q_id, q.fetched_at AS qf
  FROM n JOIN nodes q ON q.crawl_id = n.crawl_id AND q.request_start = n.next_start AND q.request_page = n.next_page
   AND (q.fetched_at > n.fetched_at OR (q.fetched_at = n.fetched_at AND q.page_id > n.page_id))
  WHERE n.has_next AND NOT n.stalled
), succ AS (
  SELECT p_id, min(pf) AS pf, arg_min(q_id, {{'f': qf, 'i': q_id}}) AS s_id FROM cand GROUP BY p_id
), claim AS (
  SELECT s_id, arg_min(p_id, {{'f': pf, 'i': p_id}}) AS pred FROM succ GROUP BY s_id
), linked AS (
  SELECT nodes.page_id, nodes.crawl_id, claim.pred FROM nodes LEFT JOIN claim ON claim.s_id = nodes.page_id
), walk(page_id, crawl_id, head, pos) AS (
  SELECT page_id, crawl_id, page_id, 0 FROM linked WHERE pred IS NULL
  UNION ALL
  SELECT l.page_id, l.crawl_id, w.head, w.pos + 1 FROM walk w JOIN linked l ON l.pred = w.page_id
)
SELECT page_id, crawl_id, head AS chain_head, CAST(pos AS INTEGER) AS chain_position,
  CAST(count(*) OVER (PARTITION BY head) AS INTEGER) AS chain_length
FROM walk
"""
