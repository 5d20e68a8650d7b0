"""The six staging tables, built from the landed raw table.

Each builder is one pruned scan of the raw table, built-in casts and unnests,
and a whole-row dedup. Two versions of one event that differ anywhere both
stay; children are keyed by event id only, not by version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import derive, parsing
from marquee.operators import relational as rel


def _to_schema(df: DataFrame, ddl: str, keep=()) -> DataFrame:
    """Select the table's columns in their fixed order and types (names must all exist)."""
    target = schemas.struct_type(ddl)
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields],
                     *[F.col(c) for c in keep])


def event_start(raw_ts: str = "dates_start_dateTime", raw_date: str = "dates_start_localDate"):
    """The event start: the parsed date-time, else the local date at 00:00 UTC, else NULL."""
    return derive.start_time_fallback(raw_ts, raw_date)


def stg_event_rows(raw: DataFrame, regions: DataFrame | None = None, keep=()) -> DataFrame:
    """The typed event columns of every raw row, before dedup; ``keep`` columns follow."""
    typed = raw.select(
        F.col("id").alias("event_id"),
        F.col("name").alias("event_name"),
        F.col("type").alias("event_type"),
        F.col("locale").alias("event_locale"),
        F.col("ticketing_id").alias("event_ticketing_id"),
        F.col("info").alias("event_info"),
        F.col("description").alias("event_description"),
        event_start().alias("event_start_datetime"),
        parsing.parse_date("dates_end_localDate").alias("event_end_local_date"),
        parsing.parse_timestamp("dates_end_dateTime").alias("event_end_datetime"),
        F.col("dates_timezone").alias("event_timezone"),
        F.col("dates_status_code").alias("event_status_code"),
        F.col("dates_spanMultipleDays").alias("event_span_multiple_days"),
        F.col("ageRestrictions_legalAgeEnforced").alias("event_legal_age_enforced"),
        F.col("ticketing_safeTix_enabled").alias("event_safeTix_enabled"),
        parsing.parse_timestamp("sales_public_startDateTime").alias("event_sales_start_datetime"),
        parsing.parse_timestamp("sales_public_endDateTime").alias("event_sales_end_datetime"),
        parsing.parse_date("dates_start_localDate").alias("event_start_local_date"),
        F.col("promoter_name").alias("event_promoter"),
        F.col("place_city_name").alias("event_place_city_name"),
        F.col("place_country_name").alias("event_place_country_name"),
        F.col("place_state_name").alias("event_place_state_name"),
        F.col("place_location_longitude").alias("event_place_location_longitude"),
        F.col("place_location_latitude").alias("event_place_location_latitude"),
        *[F.col(c) for c in keep],
    )
    with_region = derive.state_to_region(typed, "event_place_state_name", "event_place_region", regions)
    return _to_schema(with_region, schemas.STG_EVENT, keep)


def stg_event(raw: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """One row per distinct typed version of each listed event (25 columns)."""
    return rel.distinct_rows(stg_event_rows(raw, regions))


def price_items(raw: DataFrame) -> DataFrame:
    """Every price item of every raw row (repeats counted)."""
    return rel.explode_children(raw, "id", "priceRanges", {
        "type": "type", "currency": "currency", "min": "min", "max": "max",
    })


def stg_event_prices(raw: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Distinct positive price ranges per event; listed currencies converted, currency dropped."""
    items = rel.filter_positive_price(price_items(raw), "min", "max")
    converted = items.select(
        "event_id",
        derive.convert_currency("min", "currency", rates).alias("event_price_min"),
        derive.convert_currency("max", "currency", rates).alias("event_price_max"),
        F.col("type").alias("event_price_type"),
    )
    return rel.distinct_rows(_to_schema(converted, schemas.STG_EVENT_PRICES))


def stg_event_classifications(raw: DataFrame) -> DataFrame:
    """Distinct primary classifications of each event."""
    items = rel.explode_children(raw, "id", "classifications", {
        "event_classification_family": "family",
        "event_classification_genre": "genre.name",
        "event_classification_primary": "primary",
    })
    kept = rel.filter_primary(items, "event_classification_primary")
    return rel.distinct_rows(_to_schema(kept, schemas.STG_EVENT_CLASSIFICATIONS))


def stg_event_presales(raw: DataFrame) -> DataFrame:
    """Distinct presale windows of each event, times cast (bad text becomes NULL, the row stays)."""
    items = rel.explode_children(raw, "id", "sales_presales", {
        "start": "startdatetime", "end": "enddatetime", "event_presale_name": "name",
    })
    typed = items.select(
        "event_id",
        parsing.parse_timestamp("start").alias("event_presale_startdatetime"),
        parsing.parse_timestamp("end").alias("event_presale_enddatetime"),
        "event_presale_name",
    )
    return rel.distinct_rows(_to_schema(typed, schemas.STG_EVENT_PRESALES))


def venue_items(raw: DataFrame) -> DataFrame:
    """Every venue item of every raw row with its text fields."""
    return rel.explode_children(raw, "id", "_embedded_venues", {
        "venue_id": "id", "venue_name": "name", "venue_postal_code": "postalcode",
        "venue_city": "city.name", "venue_state": "state.name", "venue_state_code": "state.statecode",
        "venue_country": "country.name", "venue_country_code": "country.countrycode",
        "lat_text": "location.latitude", "lon_text": "location.longitude",
        "venue_locale": "locale", "venue_timezone": "timezone", "venue_type": "type",
    })


def stg_event_venues(raw: DataFrame, sort: bool = True) -> DataFrame:
    """Distinct venue listings of each event with address and coordinates,
    in ascending venue id order when ``sort`` is set."""
    items = venue_items(raw).withColumn("venue_latitude", parsing.parse_double("lat_text")) \
        .withColumn("venue_longitude", parsing.parse_double("lon_text"))
    table = rel.distinct_rows(_to_schema(items, schemas.STG_EVENT_VENUES))
    if sort:
        table = rel.sort_venues(table)
    return table


CLASS_FIELDS = {
    "attraction_segment": "segment.name",
    "attraction_genre": "genre.name",
    "attraction_sub_genre": "subgenre.name",
    "attraction_type_name": "type.name",
    "attraction_subtype": "subtype.name",
}


def attraction_classes(raw: DataFrame) -> DataFrame:
    """Distinct primary classifications of every performer across all events (non-NULL ids)."""
    nested = rel.explode_nested_outer(raw, "id", "_embedded_attractions", "classifications")
    primary = nested.where(F.col("__outer.id").isNotNull()).where(
        F.coalesce(F.col("__inner.primary"), F.lit(False))
    )
    return primary.select(
        F.col("__outer.id").alias("attraction_id"),
        *[F.col(f"__inner.{path}").alias(name) for name, path in CLASS_FIELDS.items()],
    ).distinct()


def attraction_items(raw: DataFrame) -> DataFrame:
    """Every performer item of every raw row: event, performer identity and text fields."""
    return rel.explode_children(raw, "id", "_embedded_attractions", {
        "attraction_id": "id", "attraction_locale": "locale", "attraction_test": "name",
        "attraction_type": "type", "attraction_url": "url",
    })


def join_attraction_classes(items: DataFrame, classes: DataFrame) -> DataFrame:
    """Left join on performer id alone: an event inherits classes seen on other events.
    A NULL id never matches."""
    c = classes.withColumnRenamed("attraction_id", "__class_id")
    return items.join(c, items["attraction_id"] == c["__class_id"], "left").drop("__class_id")


def stg_event_attractions(raw: DataFrame) -> DataFrame:
    """Each event's performers with every primary classification that performer carries anywhere."""
    items = attraction_items(raw).distinct()
    joined = join_attraction_classes(items, attraction_classes(raw))
    return rel.distinct_rows(_to_schema(joined, schemas.STG_EVENT_ATTRACTIONS))


def build_staging(raw: DataFrame, regions: DataFrame | None = None) -> dict[str, DataFrame]:
    """All six staging tables over one raw table, by name."""
    return {
        "stg_event": stg_event(raw, regions),
        "stg_event_prices": stg_event_prices(raw),
        "stg_event_classifications": stg_event_classifications(raw),
        "stg_event_presales": stg_event_presales(raw),
        "stg_event_venues": stg_event_venues(raw),
        "stg_event_attractions": stg_event_attractions(raw),
    }


def to_schema(df: DataFrame, ddl: str, keep=()) -> DataFrame:
    """Select a table's fixed columns in order and type, then ``keep`` columns."""
    return _to_schema(df, ddl, keep)


# Reference SQL (DuckDB dialect) for the staging tables, over the raw table
# registered as ``landed_events`` and the lookup as ``state_regions``. Tests
# compare the builders above with these statements.
TIMESTAMP_TEXT_SQL = r"'^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$'"
NUMBER_TEXT_SQL = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"


def timestamp_text_sql(expr: str) -> str:
    """DuckDB expression: the timestamp rule applied to ``expr``."""
    return (f"CASE WHEN regexp_full_match({expr}, {TIMESTAMP_TEXT_SQL}) "
            f"THEN try_cast({expr} AS TIMESTAMPTZ) END")


def date_text_sql(expr: str) -> str:
    """DuckDB expression: the date rule applied to ``expr``."""
    return f"CASE WHEN regexp_full_match({expr}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast({expr} AS DATE) END"


def number_text_sql(expr: str) -> str:
    """DuckDB expression: the number rule applied to ``expr``."""
    return f"CASE WHEN regexp_full_match({expr}, {NUMBER_TEXT_SQL}) THEN try_cast({expr} AS DOUBLE) END"


STG_EVENT_SQL = f"""
SELECT DISTINCT id AS event_id, name AS event_name, type AS event_type, locale AS event_locale,
  ticketing_id AS event_ticketing_id, info AS event_info, description AS event_description,
  coalesce({timestamp_text_sql('dates_start_dateTime')},
           CAST({date_text_sql('dates_start_localDate')} AS TIMESTAMPTZ)) AS event_start_datetime,
  {date_text_sql('dates_end_localDate')} AS event_end_local_date,
  {timestamp_text_sql('dates_end_dateTime')} AS event_end_datetime,
  dates_timezone AS event_timezone, dates_status_code AS event_status_code,
  dates_spanMultipleDays AS event_span_multiple_days,
  ageRestrictions_legalAgeEnforced AS event_legal_age_enforced,
  ticketing_safeTix_enabled AS event_safeTix_enabled,
  {timestamp_text_sql('sales_public_startDateTime')} AS event_sales_start_datetime,
  {timestamp_text_sql('sales_public_endDateTime')} AS event_sales_end_datetime,
  {date_text_sql('dates_start_localDate')} AS event_start_local_date,
  promoter_name AS event_promoter, place_city_name AS event_place_city_name,
  place_country_name AS event_place_country_name, place_state_name AS event_place_state_name,
  place_location_longitude AS event_place_location_longitude,
  place_location_latitude AS event_place_location_latitude,
  r.region AS event_place_region
FROM landed_events LEFT JOIN state_regions r ON r.state_name = place_state_name
"""

STG_EVENT_PRICES_SQL = """
SELECT DISTINCT event_id,
  CASE WHEN p.currency = 'CAD' THEN p.min * CAST(0.73 AS DOUBLE) ELSE p.min END AS event_price_min,
  CASE WHEN p.currency = 'CAD' THEN p.max * CAST(0.73 AS DOUBLE) ELSE p.max END AS event_price_max,
  p.type AS event_price_type
FROM (SELECT id AS event_id, unnest(priceRanges) AS p FROM landed_events)
WHERE p.min IS NOT NULL AND p.max IS NOT NULL AND NOT isnan(p.min) AND NOT isnan(p.max)
  AND p.min + p.max > 0
"""

STG_EVENT_CLASSIFICATIONS_SQL = """
SELECT DISTINCT event_id, c.family AS event_classification_family,
  c.genre.name AS event_classification_genre, c."primary" AS event_classification_primary
FROM (SELECT id AS event_id, unnest(classifications) AS c FROM landed_events)
WHERE c."primary"
"""

STG_EVENT_PRESALES_SQL = f"""
SELECT DISTINCT event_id, {timestamp_text_sql('p.startdatetime')} AS event_presale_startdatetime,
  {timestamp_text_sql('p.enddatetime')} AS event_presale_enddatetime, p.name AS event_presale_name
FROM (SELECT id AS event_id, unnest(sales_presales) AS p FROM landed_events)
"""

STG_EVENT_VENUES_SQL = f"""
SELECT DISTINCT event_id, v.id AS venue_id, v.name AS venue_name, v.postalcode AS venue_postal_code,
  v.city.name AS venue_city, v.state.name AS venue_state, v.state.statecode AS venue_state_code,
  v.country.name AS venue_country, v.country.countrycode AS venue_country_code,
  {number_text_sql('v.location.latitude')} AS venue_latitude, {number_text_sql('v.location.longitude')} AS venue_longitude,
  v.locale AS venue_locale, v.timezone AS venue_timezone, v.type AS venue_type
FROM (SELECT id AS event_id, unnest(_embedded_venues) AS v FROM landed_events)
"""

STG_EVENT_ATTRACTIONS_SQL = """
WITH items AS (
  SELECT id AS event_id, unnest(_embedded_attractions) AS a FROM landed_events
), classes AS (
  SELECT DISTINCT a.id AS attraction_id, c.segment.name AS attraction_segment, c.genre.name AS attraction_genre,
    c.subgenre.name AS attraction_sub_genre, c.type.name AS attraction_type_name,
    c.subtype.name AS attraction_subtype
  FROM (SELECT a, unnest(a.classifications) AS c FROM items)
  WHERE a.id IS NOT NULL AND c."primary"
)
SELECT DISTINCT i.event_id, i.a.id AS attraction_id, i.a.locale AS attraction_locale,
  i.a.name AS attraction_test, i.a.type AS attraction_type, i.a.url AS attraction_url,
  k.attraction_segment, k.attraction_genre, k.attraction_sub_genre, k.attraction_type_name, k.attraction_subtype
FROM items i LEFT JOIN classes k ON k.attraction_id = i.a.id
"""
