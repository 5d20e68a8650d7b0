"""Reports over the raw table and the staging tables.

Each report is a DataFrame transformation. Distinct-event counts pre-reduce to
distinct (group, event) pairs with map-side partial aggregation; per-event
child rows are aggregated before they are joined, so joins never multiply
price or classification rows; top-k reports rank in two passes so one hot
group is ranked by many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import derive, parsing
from marquee.operators import relational as rel
from marquee.operators import sketches
from marquee.plans import staging
from marquee.sources import pages as page_src


def _count_events(df: DataFrame, keys, alias: str = "events") -> DataFrame:
    """Distinct event ids per group; NULL keys form groups of their own."""
    return df.select(*keys, "event_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


# ---- event attributes -------------------------------------------------------

def event_time_attributes(stg_event: DataFrame) -> DataFrame:
    """Per event version: its start, UTC year and season, and reporting-zone part of day."""
    s = F.col("event_start_datetime")
    return stg_event.select(
        "event_id", "event_start_datetime", derive.event_year(s).alias("event_year"),
        derive.event_season(s).alias("event_season"), derive.event_part_of_day(s).alias("event_part_of_day"),
    )


def events_by_region(stg_event: DataFrame) -> DataFrame:
    """Distinct events per (region, UTC start year)."""
    keyed = stg_event.select("event_id", "event_place_region",
                             derive.event_year("event_start_datetime").alias("event_year"))
    return _count_events(keyed, ["event_place_region", "event_year"])


def events_by_season_part_of_day(stg_event: DataFrame) -> DataFrame:
    """Distinct events per (season, part of day) of their start versions."""
    s = F.col("event_start_datetime")
    keyed = stg_event.select("event_id", derive.event_season(s).alias("event_season"),
                             derive.event_part_of_day(s).alias("event_part_of_day"))
    return _count_events(keyed, ["event_season", "event_part_of_day"])


def start_time_quality(raw: DataFrame) -> DataFrame:
    """Rows and distinct events per start-time category: datetime, date_only, missing, invalid."""
    ts, d = F.col("dates_start_dateTime"), F.col("dates_start_localDate")
    blank_ts = ts.isNull() | (ts == "")
    blank_d = d.isNull() | (d == "")
    category = (
        F.when(parsing.parse_timestamp(ts).isNotNull(), "datetime")
        .when(parsing.parse_date(d).isNotNull(), "date_only")
        .when(blank_ts & blank_d, "missing")
        .otherwise("invalid")
    )
    return raw.select(category.alias("category"), "id").groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("events")
    )


def unmapped_states(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """Place state names with no exact region match, their frequency, and the
    region a trimmed, lower-cased name would reach (accents are not folded)."""
    lookup = rel.broadcast_if_small(regions.select("state_name", "region"), 100_000)
    names = raw.where(F.col("place_state_name").isNotNull()).groupBy("place_state_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("events")
    )
    unmatched = names.join(lookup, names["place_state_name"] == lookup["state_name"], "left_anti")

    def clean(c):
        return F.lower(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))

    cleaned = lookup.select(clean(F.col("state_name")).alias("__clean"), "region") \
        .groupBy("__clean").agg(F.min("region").alias("suggested_region"))
    joined = unmatched.join(rel.broadcast_if_small(cleaned, 100_000),
                            clean(F.col("place_state_name")) == F.col("__clean"), "left")
    return joined.select(F.col("place_state_name").alias("state_name"), "rows", "events", "suggested_region")


def onsale_lead_time(stg_event: DataFrame) -> DataFrame:
    """Mean days from public on-sale to start, per region, over versions with both times."""
    both = stg_event.where(F.col("event_sales_start_datetime").isNotNull()
                           & F.col("event_start_datetime").isNotNull())
    lead = (F.unix_micros("event_start_datetime") - F.unix_micros("event_sales_start_datetime")) / F.lit(86_400e6)
    return both.groupBy("event_place_region").agg(
        F.count(F.lit(1)).alias("versions"), F.avg(lead).alias("avg_lead_days")
    )


def promoter_event_counts(stg_event: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` promoters listing the most distinct events (ties by name), ranked."""
    counts = _count_events(stg_event.where(F.col("event_promoter").isNotNull())
                           .select("event_id", F.col("event_promoter").alias("promoter")), ["promoter"])
    ranked = rel.top_k(counts, [F.col("events").desc(), F.col("promoter").asc()], k)
    return ranked.select("promoter", "events", F.col("rank").cast("int"))


def landing_hour_counts(raw: DataFrame) -> DataFrame:
    """Files, rows and distinct events per ingestion hour."""
    return raw.groupBy(derive.landing_hour().alias("landing_hour")).agg(
        F.count_distinct("landed_file").alias("files"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("events"),
    )


def event_versions(raw: DataFrame, stg_event: DataFrame) -> DataFrame:
    """Per event id: raw rows, files, distinct typed versions, first and last landing
    hour, and the sorted distinct status codes."""
    hour = derive.landing_hour()
    landed = raw.groupBy(F.col("id").alias("event_id")).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("landed_file").alias("files"),
        F.min(hour).alias("first_landed"),
        F.max(hour).alias("last_landed"),
        F.array_sort(F.collect_set("dates_status_code")).alias("statuses"),
    )
    versions = stg_event.groupBy("event_id").agg(F.count(F.lit(1)).alias("versions"))
    return landed.join(versions, "event_id", "left").select(
        "event_id", "landed_rows", "files", F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
        "first_landed", "last_landed", "statuses",
    )


def current_events(raw: DataFrame, regions: DataFrame | None = None,
                   current: DataFrame | None = None) -> DataFrame:
    """The current-state event table: per event id, the typed columns of its most
    recently landed row (landing hour, then file), plus ``last_landed_file``.

    ``current`` is a previous result (with its ``landing_order`` column); the
    raw rows are merged into it by event id, a newer landing replacing an older
    one and never the reverse, so merging files batch by batch in landing order
    equals one pass. Rows are reduced to one per event before typing.
    """
    from marquee.operators import history

    # Lists are no part of an event's own columns; they stay out of the aggregate.
    content = [f.name for f in raw.schema.fields
               if f.dataType.typeName() != "array" and f.name not in ("year", "month", "day", "hour")]
    latest = history.latest_by_key(raw, "id", derive.landing_order(), content).withColumnRenamed(
        "__order", "landing_order")
    typed = staging.stg_event_rows(latest, regions, keep=["landed_file", "landing_order"]) \
        .withColumnRenamed("landed_file", "last_landed_file")
    if current is None:
        return typed
    return history.upsert_latest(current, typed, "event_id", "landing_order")


def merge_current_events(raw: DataFrame, regions: DataFrame | None, root: str) -> DataFrame:
    """Merge newly landed rows into the stored current-event table under ``root`` and read it.

    Only buckets of events with a newer landing are rewritten; files may be merged
    in any order and more than once.
    """
    from marquee.sinks import keyed

    updates = current_events(raw, regions)
    keyed.merge_latest(updates, root, "current_events", "event_id", ["landing_order"])
    return keyed.read_keyed(raw.sparkSession, root, "current_events", updates.schema)


# ---- prices -------------------------------------------------------------------

def currency_mix(raw: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Raw price items per currency text as given, distinct events, and whether converted."""
    rates = derive.DEFAULT_RATES if rates is None else rates
    items = staging.price_items(raw)
    return items.groupBy(F.col("currency")).agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("event_id").alias("events")
    ).withColumn("converted", F.coalesce(F.col("currency").isin(list(rates)), F.lit(False)))


def price_filter_audit(raw: DataFrame) -> DataFrame:
    """Raw price items per outcome of the positive-price rule."""
    lo, hi = F.col("min"), F.col("max")
    outcome = (
        F.when(lo.isNull() | hi.isNull(), "null_value")
        .when(F.isnan(lo) | F.isnan(hi), "nan_value")
        .when(~rel.positive_price(lo, hi), "not_positive")
        .otherwise("kept")
    )
    return staging.price_items(raw).select(outcome.alias("outcome"), "event_id").groupBy("outcome").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("event_id").alias("events")
    )


def price_stats_by_region(stg_event: DataFrame, prices: DataFrame) -> DataFrame:
    """Price levels per (region, price type); each price row counts once per region of its event."""
    # Price rows reduced per (event, type) before the join: counts, extremes and
    # midpoint sums, so regions never multiply individual price rows.
    per_event = prices.groupBy("event_id", "event_price_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_price_min").alias("lo"),
        F.max("event_price_max").alias("hi"),
        F.sum(derive.price_midpoint("event_price_min", "event_price_max")).alias("mid_sum"),
        F.count(derive.price_midpoint("event_price_min", "event_price_max")).alias("mid_n"),
    )
    regions = stg_event.where(F.col("event_place_region").isNotNull()) \
        .select("event_id", F.col("event_place_region").alias("region")).distinct()
    joined = per_event.join(regions, "event_id", "left")
    return joined.groupBy("region", "event_price_type").agg(
        F.count_distinct("event_id").alias("events"),
        F.sum("n").cast("bigint").alias("price_rows"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
        F.try_divide(F.sum("mid_sum"), F.sum("mid_n")).alias("avg_midpoint"),
    )


def approx_price_quantiles(prices: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of top prices per price type."""
    usable = prices.where(F.col("event_price_max").isNotNull() & ~F.isnan("event_price_max"))
    q = sketches.approx_quantiles("event_price_max", [0.5, 0.9])
    return usable.groupBy("event_price_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "event_price_type", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def price_by_genre_year(stg_event: DataFrame, classes: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct events and mean price midpoint per (primary genre, UTC start year)."""
    genres = classes.where(F.col("event_classification_genre").isNotNull()) \
        .select("event_id", F.col("event_classification_genre").alias("genre")).distinct()
    years = stg_event.select("event_id", derive.event_year("event_start_datetime").alias("event_year")).distinct()
    # Prices reduced to one row per event before the three-way join.
    per_event = prices.where(F.col("event_price_min").isNotNull() & F.col("event_price_max").isNotNull()) \
        .groupBy("event_id").agg(
            F.sum(derive.price_midpoint("event_price_min", "event_price_max")).alias("mid_sum"),
            F.count(F.lit(1)).alias("mid_n"),
        )
    joined = per_event.join(genres, "event_id").join(years, "event_id")
    return joined.groupBy("genre", "event_year").agg(
        F.count(F.lit(1)).alias("events"), F.try_divide(F.sum("mid_sum"), F.sum("mid_n")).alias("avg_midpoint")
    )


# ---- presales -------------------------------------------------------------------

def presale_window_distribution(summary: DataFrame) -> DataFrame:
    """Events per presale window length, with their share of all events with presales."""
    per_value = summary.groupBy("window_days").agg(F.count(F.lit(1)).alias("events"))
    # The share needs one number, the count of all events with presales.
    total = summary.count()
    return per_value.select("window_days", "events", F.try_divide(F.col("events"), F.lit(float(total))).alias("share"))


def presales_open_at(presales: DataFrame, at: dt.datetime) -> DataFrame:
    """Presale rows open at instant ``at`` (start <= at < end)."""
    t = F.lit(at)
    return presales.where((F.col("event_presale_startdatetime") <= t)
                          & (F.col("event_presale_enddatetime") > t)).distinct()


# ---- the event mart -----------------------------------------------------------------

def event_fanout_audit(stg_event: DataFrame, prices: DataFrame, classes: DataFrame,
                       venues: DataFrame) -> DataFrame:
    """Per event: versions, children per table, and the detail rows they produce."""
    def per_event(df, alias):
        return df.groupBy("event_id").agg(F.count(F.lit(1)).alias(alias))

    out = rel.join_event_children(per_event(stg_event, "versions"), [
        per_event(prices, "prices"), per_event(classes, "classifications"), per_event(venues, "venues"),
    ])
    out = out.fillna(0, ["prices", "classifications", "venues"])
    detail = F.col("versions") * F.greatest(F.lit(1), "prices") * F.greatest(F.lit(1), "classifications") \
        * F.greatest(F.lit(1), "venues")
    return out.select("event_id", "versions", "prices", "classifications", "venues",
                      detail.cast("bigint").alias("detail_rows"))


def approx_distinct_events_by_region(stg_event: DataFrame) -> DataFrame:
    """Estimated distinct events per region from mergeable sketches."""
    return stg_event.groupBy("event_place_region").agg(sketches.approx_distinct("event_id").alias("approx_events"))


def genre_mix_by_year(stg_event: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct events per (UTC start year, primary genre)."""
    years = stg_event.select("event_id", derive.event_year("event_start_datetime").alias("event_year")).distinct()
    genres = classes.select("event_id", "event_classification_genre").distinct()
    joined = years.join(genres, "event_id")
    return joined.groupBy("event_year", "event_classification_genre").agg(F.count(F.lit(1)).alias("events"))


# ---- venues ---------------------------------------------------------------------------

def venue_event_counts(venues: DataFrame, stg_event: DataFrame) -> DataFrame:
    """Per venue: distinct events, distinct names, and the earliest and latest event start."""
    listed = venues.where(F.col("venue_id").isNotNull())
    per_venue = listed.groupBy("venue_id").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("venue_name").alias("names")
    )
    starts = stg_event.groupBy("event_id").agg(
        F.min("event_start_datetime").alias("lo"), F.max("event_start_datetime").alias("hi")
    )
    pairs = listed.select("venue_id", "event_id").distinct().join(starts, "event_id", "left")
    span = pairs.groupBy("venue_id").agg(F.min("lo").alias("first_start"), F.max("hi").alias("last_start"))
    return per_venue.join(span, "venue_id").select("venue_id", "events", "names", "first_start", "last_start")


def top_venues(venues: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` venues hosting the most distinct events (ties by id), ranked."""
    per_venue = venues.where(F.col("venue_id").isNotNull()).groupBy("venue_id").agg(
        F.count_distinct("event_id").alias("events"), F.max("venue_name").alias("venue_name")
    )
    ranked = rel.top_k(per_venue, [F.col("events").desc(), F.col("venue_id").asc()], k)
    return ranked.select("venue_id", "venue_name", "events", F.col("rank").cast("int"))


def venue_catalog(raw: DataFrame) -> DataFrame:
    """One row per venue with its attributes from the latest landed file listing it."""
    items = raw.select("landed_file", "year", "month", "day", "hour",
                       F.explode("_embedded_venues").alias("v")).where(F.col("v.id").isNotNull())
    per_file = items.groupBy(F.col("v.id").alias("venue_id"), "landed_file").agg(
        F.min(derive.landing_order()).alias("__order"),
        F.max("v.name").alias("name"), F.max("v.city.name").alias("city"),
        F.max("v.state.name").alias("state"), F.max("v.country.countrycode").alias("country_code"),
        F.max(parsing.parse_double(F.col("v.location.latitude"))).alias("latitude"),
        F.max(parsing.parse_double(F.col("v.location.longitude"))).alias("longitude"),
    )
    payload = F.struct("name", "city", "state", "country_code", "latitude", "longitude",
                       F.col("landed_file").alias("last_landed_file"))
    latest = per_file.groupBy("venue_id").agg(F.max_by(payload, "__order").alias("p"))
    return latest.select("venue_id", "p.*")


def venue_price_levels(venues: DataFrame, prices: DataFrame) -> DataFrame:
    """Per venue: distinct priced events, lowest and highest converted price, and the
    mean price midpoint over the price rows of the events it hosts.

    Prices are reduced to one row per event before joining the distinct
    (venue, event) pairs, so a venue's many listings never multiply price rows.
    """
    per_event = prices.groupBy("event_id").agg(
        F.min("event_price_min").alias("lo"), F.max("event_price_max").alias("hi"),
        F.sum(derive.price_midpoint("event_price_min", "event_price_max")).alias("mid_sum"),
        F.count(derive.price_midpoint("event_price_min", "event_price_max")).alias("mid_n"),
    )
    pairs = venues.where(F.col("venue_id").isNotNull()).select("venue_id", "event_id").distinct()
    joined = pairs.join(per_event, "event_id")
    return joined.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("priced_events"), F.min("lo").alias("min_price"), F.max("hi").alias("max_price"),
        F.try_divide(F.sum("mid_sum"), F.sum("mid_n")).alias("avg_midpoint"),
    )


def _reconcile(events_side: DataFrame, feed_side: DataFrame, key: str) -> DataFrame:
    joined = events_side.withColumn("__e", F.lit(True)).join(
        feed_side.withColumn("__f", F.lit(True)), key, "full"
    )
    status = (
        F.when(F.col("__f").isNull(), "events_only")
        .when(F.col("__e").isNull(), "feed_only")
        .when(~F.col("name_in_events").eqNullSafe(F.col("name_in_feed")), "name_differs")
    )
    return joined.select(key, status.alias("status"), "name_in_events", "name_in_feed") \
        .where(F.col("status").isNotNull())


def venue_feed_reconciliation(venues: DataFrame, venue_feed: DataFrame) -> DataFrame:
    """Venues missing on either side, or named differently, between listings and the venue feed."""
    events_side = venues.where(F.col("venue_id").isNotNull()).groupBy("venue_id") \
        .agg(F.max("venue_name").alias("name_in_events"))
    feed_side = venue_feed.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("venue_id")) \
        .agg(F.max("name").alias("name_in_feed"))
    return _reconcile(events_side, feed_side, "venue_id")


# ---- performers ------------------------------------------------------------------------

def attraction_feed_reconciliation(attractions: DataFrame, attraction_feed: DataFrame) -> DataFrame:
    """Performers missing on either side, or named differently, between listings and the feed."""
    events_side = attractions.where(F.col("attraction_id").isNotNull()).groupBy("attraction_id") \
        .agg(F.max("attraction_test").alias("name_in_events"))
    feed_side = attraction_feed.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("attraction_id")) \
        .agg(F.max("name").alias("name_in_feed"))
    return _reconcile(events_side, feed_side, "attraction_id")


def attraction_event_counts(attractions: DataFrame) -> DataFrame:
    """Per performer: distinct events, greatest name, sorted distinct segments."""
    return attractions.where(F.col("attraction_id").isNotNull()).groupBy("attraction_id").agg(
        F.count_distinct("event_id").alias("events"),
        F.max("attraction_test").alias("name"),
        F.array_sort(F.collect_set("attraction_segment")).alias("segments"),
    )


def attraction_class_catalog(raw: DataFrame) -> DataFrame:
    """Distinct primary classifications of every performer across all events."""
    classes = staging.attraction_classes(raw)
    return classes.select(
        "attraction_id", F.col("attraction_segment").alias("segment"), F.col("attraction_genre").alias("genre"),
        F.col("attraction_sub_genre").alias("subgenre"), F.col("attraction_type_name").alias("type_name"),
        F.col("attraction_subtype").alias("subtype"),
    )


def top_attractions_per_segment(catalog: DataFrame, attractions: DataFrame, k: int = 5) -> DataFrame:
    """Per segment, the ``k`` performers with the most distinct events (ties by id), ranked."""
    segments = catalog.where(F.col("segment").isNotNull()).select("segment", "attraction_id").distinct()
    events = attractions.where(F.col("attraction_id").isNotNull()).groupBy("attraction_id") \
        .agg(F.count_distinct("event_id").alias("events"))
    scored = segments.join(events, "attraction_id")
    ranked = rel.top_k_per_group(scored, ["segment"], [F.col("events").desc(), F.col("attraction_id").asc()],
                                 k, salt_col="attraction_id")
    return ranked.select("segment", "attraction_id", "events", F.col("rank").cast("int"))


# ---- reference SQL (DuckDB) --------------------------------------------------------------
# Statements over the tables registered by name; ``e``, ``p``, ``c``, ``s``, ``v``
# and ``a`` are the staging tables as common table expressions. Tests compare
# the reports above with these.

def _with_staging(body: str) -> str:
    from marquee.plans.marts import staging_ctes_sql

    return staging_ctes_sql() + body


_UTC_YEAR = "CAST(year(timezone('UTC', event_start_datetime)) AS BIGINT)"
_SEASON = ("CASE WHEN month(timezone('UTC', event_start_datetime)) IN (12, 1, 2) THEN 'Winter' "
           "WHEN month(timezone('UTC', event_start_datetime)) IN (3, 4, 5) THEN 'Spring' "
           "WHEN month(timezone('UTC', event_start_datetime)) IN (6, 7, 8) THEN 'Summer' "
           "WHEN month(timezone('UTC', event_start_datetime)) IN (9, 10, 11) THEN 'Fall' END")
_PART = ("CASE WHEN hour(timezone('America/Chicago', event_start_datetime)) BETWEEN 5 AND 11 THEN 'Morning' "
         "WHEN hour(timezone('America/Chicago', event_start_datetime)) BETWEEN 12 AND 16 THEN 'Afternoon' "
         "WHEN hour(timezone('America/Chicago', event_start_datetime)) BETWEEN 17 AND 20 THEN 'Evening' "
         "ELSE 'Night' END")
_LANDING_HOUR = "make_timestamptz(year, month, day, hour, 0, 0, 'UTC')"

EVENTS_BY_REGION_SQL = _with_staging(f"""
SELECT event_place_region, {_UTC_YEAR} AS event_year, count(DISTINCT event_id) AS events
FROM e GROUP BY ALL
""")

EVENTS_BY_SEASON_PART_OF_DAY_SQL = _with_staging(f"""
SELECT {_SEASON} AS event_season, {_PART} AS event_part_of_day, count(DISTINCT event_id) AS events
FROM e GROUP BY ALL
""")

EVENT_TIME_ATTRIBUTES_SQL = _with_staging(f"""
SELECT event_id, event_start_datetime, {_UTC_YEAR} AS event_year, {_SEASON} AS event_season,
  {_PART} AS event_part_of_day FROM e
""")

ONSALE_LEAD_TIME_SQL = _with_staging("""
SELECT event_place_region, count(*) AS versions,
  avg((epoch_us(event_start_datetime) - epoch_us(event_sales_start_datetime)) / 86400e6) AS avg_lead_days
FROM e WHERE event_sales_start_datetime IS NOT NULL AND event_start_datetime IS NOT NULL
GROUP BY event_place_region
""")

PROMOTER_EVENT_COUNTS_SQL = _with_staging("""
SELECT promoter, events, CAST(row_number() OVER (ORDER BY events DESC, promoter) AS INTEGER) AS rank
FROM (SELECT event_promoter AS promoter, count(DISTINCT event_id) AS events FROM e
      WHERE event_promoter IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
""")

START_TIME_QUALITY_SQL = _with_staging("""
SELECT category, count(*) AS rows, count(DISTINCT id) AS events FROM (
  SELECT id, CASE
    WHEN regexp_full_match(dates_start_dateTime, '^\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?)?$')
         AND try_cast(dates_start_dateTime AS TIMESTAMPTZ) IS NOT NULL THEN 'datetime'
    WHEN regexp_full_match(dates_start_localDate, '^\\d{4}-\\d{2}-\\d{2}$')
         AND try_cast(dates_start_localDate AS DATE) IS NOT NULL THEN 'date_only'
    WHEN coalesce(dates_start_dateTime, '') = '' AND coalesce(dates_start_localDate, '') = '' THEN 'missing'
    ELSE 'invalid' END AS category
  FROM landed_events)
GROUP BY category
""")

UNMAPPED_STATES_SQL = """
SELECT n.state_name, n.rows, n.events, k.region AS suggested_region FROM (
  SELECT place_state_name AS state_name, count(*) AS rows, count(DISTINCT id) AS events FROM landed_events
  WHERE place_state_name IS NOT NULL AND place_state_name NOT IN (SELECT state_name FROM state_regions)
  GROUP BY 1) n
LEFT JOIN (SELECT lower(trim(state_name)) AS k, min(region) AS region FROM state_regions GROUP BY 1) k
  ON k.k = lower(trim(n.state_name))
"""

LANDING_HOUR_COUNTS_SQL = f"""
SELECT {_LANDING_HOUR} AS landing_hour, count(DISTINCT landed_file) AS files, count(*) AS rows,
  count(DISTINCT id) AS events
FROM landed_events GROUP BY ALL
"""

CURRENCY_MIX_SQL = """
SELECT p.currency AS currency, count(*) AS items, count(DISTINCT id) AS events,
  coalesce(p.currency = 'CAD', false) AS converted
FROM (SELECT id, unnest(priceRanges) AS p FROM landed_events) GROUP BY p.currency
"""

PRICE_FILTER_AUDIT_SQL = """
SELECT outcome, count(*) AS items, count(DISTINCT id) AS events FROM (
  SELECT id, CASE WHEN p.min IS NULL OR p.max IS NULL THEN 'null_value'
    WHEN isnan(p.min) OR isnan(p.max) THEN 'nan_value'
    WHEN NOT (p.min + p.max > 0) OR isnan(p.min + p.max) THEN 'not_positive' ELSE 'kept' END AS outcome
  FROM (SELECT id, unnest(priceRanges) AS p FROM landed_events))
GROUP BY outcome
"""

PRICE_STATS_BY_REGION_SQL = _with_staging("""
, r AS (SELECT DISTINCT event_id, event_place_region AS region FROM e WHERE event_place_region IS NOT NULL)
SELECT r.region, p.event_price_type, count(DISTINCT p.event_id) AS events, count(*) AS price_rows,
  min(event_price_min) AS min_price, max(event_price_max) AS max_price,
  avg((event_price_min + event_price_max) / 2) AS avg_midpoint
FROM p LEFT JOIN r ON r.event_id = p.event_id GROUP BY ALL
""")

PRICE_BY_GENRE_YEAR_SQL = _with_staging(f"""
, g AS (SELECT DISTINCT event_id, event_classification_genre AS genre FROM c
        WHERE event_classification_genre IS NOT NULL),
  y AS (SELECT DISTINCT event_id, {_UTC_YEAR} AS event_year FROM e)
SELECT genre, event_year, count(DISTINCT p.event_id) AS events,
  avg((event_price_min + event_price_max) / 2) AS avg_midpoint
FROM p JOIN g ON g.event_id = p.event_id JOIN y ON y.event_id = p.event_id
WHERE event_price_min IS NOT NULL AND event_price_max IS NOT NULL
GROUP BY ALL
""")

GENRE_MIX_BY_YEAR_SQL = _with_staging(f"""
SELECT {_UTC_YEAR} AS event_year, c.event_classification_genre, count(DISTINCT e.event_id) AS events
FROM e JOIN c ON c.event_id = e.event_id GROUP BY ALL
""")

PRESALES_OPEN_AT_SQL = _with_staging("""
SELECT DISTINCT * FROM s
WHERE event_presale_startdatetime <= TIMESTAMPTZ '2025-06-01 12:00:00+00'
  AND event_presale_enddatetime > TIMESTAMPTZ '2025-06-01 12:00:00+00'
""")

PRESALE_WINDOW_DISTRIBUTION_SQL = _with_staging("""
, w AS (SELECT event_id, date_diff('day', CAST(timezone('UTC', min(event_presale_startdatetime)) AS DATE),
                 CAST(timezone('UTC', max(event_presale_enddatetime)) AS DATE)) AS window_days
        FROM s GROUP BY event_id)
SELECT window_days, count(*) AS events, count(*) / sum(count(*)) OVER () AS share FROM w GROUP BY window_days
""")

EVENT_FANOUT_AUDIT_SQL = _with_staging("""
, ev AS (SELECT event_id, count(*) AS versions FROM e GROUP BY 1),
  pc AS (SELECT event_id, count(*) AS n FROM p GROUP BY 1),
  cc AS (SELECT event_id, count(*) AS n FROM c GROUP BY 1),
  vc AS (SELECT event_id, count(*) AS n FROM v GROUP BY 1)
SELECT ev.event_id, versions, coalesce(pc.n, 0) AS prices, coalesce(cc.n, 0) AS classifications,
  coalesce(vc.n, 0) AS venues,
  versions * greatest(1, coalesce(pc.n, 0)) * greatest(1, coalesce(cc.n, 0)) * greatest(1, coalesce(vc.n, 0))
    AS detail_rows
FROM ev LEFT JOIN pc USING (event_id) LEFT JOIN cc USING (event_id) LEFT JOIN vc USING (event_id)
""")

VENUE_EVENT_COUNTS_SQL = _with_staging("""
, st AS (SELECT event_id, min(event_start_datetime) AS lo, max(event_start_datetime) AS hi FROM e GROUP BY 1)
SELECT venue_id, count(DISTINCT v.event_id) AS events, count(DISTINCT venue_name) AS names,
  min(lo) AS first_start, max(hi) AS last_start
FROM v LEFT JOIN st ON st.event_id = v.event_id WHERE venue_id IS NOT NULL GROUP BY venue_id
""")

TOP_VENUES_SQL = _with_staging("""
SELECT venue_id, venue_name, events, CAST(row_number() OVER (ORDER BY events DESC, venue_id) AS INTEGER) AS rank
FROM (SELECT venue_id, max(venue_name) AS venue_name, count(DISTINCT event_id) AS events FROM v
      WHERE venue_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
""")

ATTRACTION_EVENT_COUNTS_SQL = _with_staging("""
SELECT attraction_id, count(DISTINCT event_id) AS events, max(attraction_test) AS name,
  coalesce(list_sort(list_distinct(list(attraction_segment) FILTER (WHERE attraction_segment IS NOT NULL))),
           CAST([] AS VARCHAR[])) AS segments
FROM a WHERE attraction_id IS NOT NULL GROUP BY 1
""")

ATTRACTION_CLASS_CATALOG_SQL = """
SELECT DISTINCT i.a.id AS attraction_id, c.segment.name AS segment, c.genre.name AS genre,
  c.subgenre.name AS subgenre, c.type.name AS type_name, c.subtype.name AS subtype
FROM (SELECT a, unnest(a.classifications) AS c FROM (SELECT unnest(_embedded_attractions) AS a FROM landed_events)) i
WHERE i.a.id IS NOT NULL AND c."primary"
"""

EVENT_VERSIONS_SQL = _with_staging(f"""
, vs AS (SELECT event_id, count(*) AS n FROM e GROUP BY 1)
SELECT id AS event_id, count(*) AS landed_rows, count(DISTINCT landed_file) AS files, coalesce(max(vs.n), 0) AS versions,
  min({_LANDING_HOUR}) AS first_landed, max({_LANDING_HOUR}) AS last_landed,
  coalesce(list_sort(list_distinct(list(dates_status_code) FILTER (WHERE dates_status_code IS NOT NULL))),
           CAST([] AS VARCHAR[])) AS statuses
FROM landed_events LEFT JOIN vs ON vs.event_id = id GROUP BY id
""")

VENUE_PRICE_LEVELS_SQL = _with_staging("""
, vp AS (SELECT DISTINCT venue_id, event_id FROM v WHERE venue_id IS NOT NULL)
SELECT venue_id, count(DISTINCT vp.event_id) AS priced_events, min(event_price_min) AS min_price,
  max(event_price_max) AS max_price, avg((event_price_min + event_price_max) / 2) AS avg_midpoint
FROM vp JOIN p ON p.event_id = vp.event_id GROUP BY venue_id
""")

# The typed event columns of each event's most recently landed row.
CURRENT_EVENTS_SQL = staging.STG_EVENT_SQL.replace(
    "  r.region AS event_place_region\nFROM landed_events LEFT JOIN",
    "  r.region AS event_place_region, landed_file AS last_landed_file\n"
    "FROM (SELECT * FROM landed_events QUALIFY row_number() OVER (PARTITION BY id\n"
    "      ORDER BY year DESC, month DESC, day DESC, hour DESC, landed_file DESC) = 1) landed_events LEFT JOIN",
)

VENUE_CATALOG_SQL = f"""
WITH items AS (
  SELECT v.id AS venue_id, landed_file, year, month, day, hour, v.name AS name, v.city.name AS city,
    v.state.name AS state, v.country.countrycode AS country_code,
    {staging.number_text_sql('v.location.latitude')} AS latitude, {staging.number_text_sql('v.location.longitude')} AS longitude
  FROM (SELECT landed_file, year, month, day, hour, unnest(_embedded_venues) AS v FROM landed_events)
  WHERE v.id IS NOT NULL
), per_file AS (
  SELECT venue_id, landed_file, min(year) AS y, min(month) AS mo, min(day) AS d, min(hour) AS h,
    max(name) AS name, max(city) AS city, max(state) AS state, max(country_code) AS country_code,
    max(latitude) AS latitude, max(longitude) AS longitude
  FROM items GROUP BY venue_id, landed_file
)
SELECT venue_id, name, city, state, country_code, latitude, longitude, landed_file AS last_landed_file
FROM per_file
QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY y DESC, mo DESC, d DESC, h DESC, landed_file DESC) = 1
"""

VENUE_FEED_RECONCILIATION_SQL = _with_staging(f"""
, ev AS (SELECT venue_id, max(venue_name) AS name_in_events FROM v WHERE venue_id IS NOT NULL GROUP BY venue_id),
  fv AS (SELECT id AS venue_id, max(name) AS name_in_feed FROM ({page_src.INGEST_VENUE_FEED_SQL}) WHERE id IS NOT NULL
         GROUP BY id),
  j AS (
    SELECT coalesce(ev.venue_id, fv.venue_id) AS venue_id,
      CASE WHEN fv.venue_id IS NULL THEN 'events_only' WHEN ev.venue_id IS NULL THEN 'feed_only'
           WHEN name_in_events IS DISTINCT FROM name_in_feed THEN 'name_differs' END AS status,
      name_in_events, name_in_feed
    FROM ev FULL OUTER JOIN fv ON fv.venue_id = ev.venue_id
  )
SELECT * FROM j WHERE status IS NOT NULL
""")

TOP_ATTRACTIONS_PER_SEGMENT_SQL = _with_staging(f"""
, seg AS (SELECT DISTINCT attraction_id, segment FROM ({ATTRACTION_CLASS_CATALOG_SQL}) WHERE segment IS NOT NULL),
  ev AS (SELECT attraction_id, count(DISTINCT event_id) AS events FROM a WHERE attraction_id IS NOT NULL
         GROUP BY attraction_id),
  r AS (
    SELECT segment, seg.attraction_id, events,
      CAST(row_number() OVER (PARTITION BY segment ORDER BY events DESC, seg.attraction_id) AS INTEGER) AS rank
    FROM seg JOIN ev ON ev.attraction_id = seg.attraction_id
  )
SELECT * FROM r WHERE rank <= 5
""")

ATTRACTION_FEED_RECONCILIATION_SQL = _with_staging(f"""
, ev AS (SELECT attraction_id, max(attraction_test) AS name_in_events FROM a WHERE attraction_id IS NOT NULL
         GROUP BY attraction_id),
  pa AS (SELECT json_extract(body, '$._embedded.attractions[*]') AS recs FROM feed_pages
         WHERE feed = 'attractions' AND {page_src.USABLE_PAGE_SQL}),
  fa AS (SELECT json_extract_string(rec, '$.id') AS attraction_id, max(json_extract_string(rec, '$.name')) AS name_in_feed
         FROM (SELECT unnest(recs) AS rec FROM pa) WHERE json_extract_string(rec, '$.id') IS NOT NULL GROUP BY 1),
  j AS (
    SELECT coalesce(ev.attraction_id, fa.attraction_id) AS attraction_id,
      CASE WHEN fa.attraction_id IS NULL THEN 'events_only' WHEN ev.attraction_id IS NULL THEN 'feed_only'
           WHEN name_in_events IS DISTINCT FROM name_in_feed THEN 'name_differs' END AS status,
      name_in_events, name_in_feed
    FROM ev FULL OUTER JOIN fa ON fa.attraction_id = ev.attraction_id
  )
SELECT * FROM j WHERE status IS NOT NULL
""")

