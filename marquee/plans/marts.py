"""The two marts: wide event details and the event-performer bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import derive
from marquee.operators import relational as rel


def presale_summary(presales: DataFrame) -> DataFrame:
    """Per event with presales: count (NULL times included), first start, last end, window days."""
    return rel.presale_summary(presales).select(
        "event_id", "presales", "first_start", "last_end", "window_days"
    )


def prod_event_details(events: DataFrame, prices: DataFrame, classes: DataFrame, presales: DataFrame,
                       venues: DataFrame, zone: str = derive.PART_OF_DAY_ZONE) -> DataFrame:
    """Every event version left-joined to its prices, classifications, presale
    summary and venues, with year, season, part of day, region and midpoint.

    Each event row gives max(1, prices) x max(1, classes) x max(1, venues) rows;
    there is no final dedup. With no presales every presale column is NULL.
    """
    summary = presale_summary(presales).select(
        "event_id",
        F.col("presales").alias("presale_total_presales"),
        F.col("first_start").alias("presale_first_presale_start"),
        F.col("last_end").alias("presale_last_presale_end"),
        F.col("window_days").alias("presale_total_presale_window_days"),
    )
    start = F.col("event_start_datetime")
    base = events.select(
        "*",
        derive.event_year(start).alias("event_year"),
        derive.event_season(start).alias("event_season"),
        derive.event_part_of_day(start, zone).alias("event_part_of_day"),
        F.col("event_place_region").alias("event_place_country_region"),
    ).drop("event_place_region")
    # The one-row-per-event summary joins first so it adds no rows; the
    # fan-out children follow, all on the same key.
    joined = rel.join_event_children(base, [summary, prices, classes, venues])
    joined = joined.withColumn(
        "event_price_avg_midpoint_price", derive.price_midpoint("event_price_min", "event_price_max")
    )
    target = schemas.struct_type(schemas.PROD_EVENT_DETAILS)
    return joined.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def prod_event_attractions(attractions: DataFrame) -> DataFrame:
    """One row per (event, performer): each classification column's maximum on its
    own, the name as the artist, and the sorted, comma-joined segments."""
    collapsed = rel.collapse_max(
        attractions, ["event_id", "attraction_id"],
        {
            "attraction_artist": "attraction_test",
            "attraction_sub_genre": "attraction_sub_genre",
            "attraction_genre": "attraction_genre",
            "attraction_subtype": "attraction_subtype",
            "attraction_type": "attraction_type",
            "attraction_type_name": "attraction_type_name",
        },
        extra_aggs=[rel.concat_sorted("attraction_segment").alias("attraction_segments")],
    )
    target = schemas.struct_type(schemas.PROD_EVENT_ATTRACTIONS)
    return collapsed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def build_marts(staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Both marts from the staging tables of the same run."""
    return {
        "prod_event_details": prod_event_details(
            staging["stg_event"], staging["stg_event_prices"], staging["stg_event_classifications"],
            staging["stg_event_presales"], staging["stg_event_venues"],
        ),
        "prod_event_attractions": prod_event_attractions(staging["stg_event_attractions"]),
    }


def staging_ctes_sql() -> str:
    """The six staging statements as common table expressions e, p, c, s, v and a."""
    from marquee.plans import staging as stg

    return (f"WITH e AS ({stg.STG_EVENT_SQL}), p AS ({stg.STG_EVENT_PRICES_SQL}), "
            f"c AS ({stg.STG_EVENT_CLASSIFICATIONS_SQL}), s AS ({stg.STG_EVENT_PRESALES_SQL}), "
            f"v AS ({stg.STG_EVENT_VENUES_SQL}), a AS ({stg.STG_EVENT_ATTRACTIONS_SQL})")


# Reference SQL (DuckDB) for the presale summary and both marts, built on the
# staging statements; tests compare the builders above with them.
PRESALE_SUMMARY_SQL = staging_ctes_sql() + """
SELECT event_id, count(*) AS presales, min(event_presale_startdatetime) AS first_start,
  max(event_presale_enddatetime) AS last_end,
  date_diff('day', CAST(timezone('UTC', min(event_presale_startdatetime)) AS DATE),
                   CAST(timezone('UTC', max(event_presale_enddatetime)) AS DATE)) AS window_days
FROM s GROUP BY event_id
"""

PROD_EVENT_DETAILS_SQL = staging_ctes_sql() + """
, ps AS (
  SELECT event_id, count(*) AS n, min(event_presale_startdatetime) AS fs, max(event_presale_enddatetime) AS le
  FROM s GROUP BY event_id
), h AS (
  SELECT *, hour(timezone('America/Chicago', event_start_datetime)) AS chicago_hour,
    month(timezone('UTC', event_start_datetime)) AS m
  FROM e
)
SELECT h.event_id, event_name, event_type, event_locale, event_ticketing_id, event_info, event_description,
  event_start_datetime, event_end_local_date, event_end_datetime, event_timezone, event_status_code,
  event_span_multiple_days, event_legal_age_enforced, event_safeTix_enabled, event_sales_start_datetime,
  event_sales_end_datetime, event_start_local_date, event_promoter, event_place_city_name,
  event_place_country_name, event_place_state_name, event_place_location_longitude,
  event_place_location_latitude,
  CAST(year(timezone('UTC', event_start_datetime)) AS BIGINT) AS event_year,
  CASE WHEN m IN (12, 1, 2) THEN 'Winter' WHEN m IN (3, 4, 5) THEN 'Spring'
       WHEN m IN (6, 7, 8) THEN 'Summer' WHEN m IN (9, 10, 11) THEN 'Fall' END AS event_season,
  CASE WHEN chicago_hour BETWEEN 5 AND 11 THEN 'Morning' WHEN chicago_hour BETWEEN 12 AND 16 THEN 'Afternoon'
       WHEN chicago_hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS event_part_of_day,
  event_place_region AS event_place_country_region,
  c.event_classification_family, c.event_classification_genre, c.event_classification_primary,
  p.event_price_min, p.event_price_max, p.event_price_type,
  (p.event_price_min + p.event_price_max) / 2 AS event_price_avg_midpoint_price,
  ps.n AS presale_total_presales, ps.fs AS presale_first_presale_start, ps.le AS presale_last_presale_end,
  date_diff('day', CAST(timezone('UTC', ps.fs) AS DATE), CAST(timezone('UTC', ps.le) AS DATE))
    AS presale_total_presale_window_days,
  v.venue_id, v.venue_name, v.venue_postal_code, v.venue_city, v.venue_state, v.venue_state_code,
  v.venue_country, v.venue_country_code, v.venue_latitude, v.venue_longitude, v.venue_locale,
  v.venue_timezone, v.venue_type
FROM h LEFT JOIN p ON p.event_id = h.event_id LEFT JOIN c ON c.event_id = h.event_id
  LEFT JOIN ps ON ps.event_id = h.event_id LEFT JOIN v ON v.event_id = h.event_id
"""

PROD_EVENT_ATTRACTIONS_SQL = staging_ctes_sql() + """
SELECT event_id, attraction_id, max(attraction_test) AS attraction_artist,
  string_agg(attraction_segment, ',' ORDER BY attraction_segment) AS attraction_segments,
  max(attraction_sub_genre) AS attraction_sub_genre, max(attraction_genre) AS attraction_genre,
  max(attraction_subtype) AS attraction_subtype, max(attraction_type) AS attraction_type,
  max(attraction_type_name) AS attraction_type_name
FROM a GROUP BY event_id, attraction_id
"""
