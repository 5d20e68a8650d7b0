"""Performers' shows in order, with the time and distance between stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import parsing
from marquee.operators import history
from marquee.plans import staging

EARTH_KM = 6371.0


def great_circle_km(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Distance on a sphere in km; 0 for equal coordinates, NULL if one is missing or out of range."""
    a, b, x, y = (F.col(c) if isinstance(c, str) else c for c in (lat_a, lat_b, lon_a, lon_b))
    # NULL fails the check as NaN does.
    valid = (F.abs(a) <= 90) & (F.abs(b) <= 90) & (F.abs(x) <= 180) & (F.abs(y) <= 180)
    half = lambda d: F.pow(F.sin(F.radians(d) / 2), 2)
    share = half(b - a) + F.cos(F.radians(a)) * F.cos(F.radians(b)) * half(y - x)
    return F.when(valid, 2 * EARTH_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0)))))


def current_shows(raw: DataFrame) -> DataFrame:
    """Each event's last landed listing, unless cancelled or without a start: event_id, start,
    the first venue with its coordinates, and the performers' distinct ids."""
    from marquee.functions import derive

    venue = F.get("_embedded_venues", F.lit(0))
    ids = F.array_distinct(F.filter(F.transform("_embedded_attractions", lambda a: a["id"]), lambda i: i.isNotNull()))
    small = raw.select(
        "id", derive.landing_order().alias("landing"), F.col("dates_status_code").alias("status"), staging.event_start().alias("start"),
        venue["id"].alias("venue_id"), parsing.parse_double(venue["location"]["latitude"]).alias("latitude"),
        parsing.parse_double(venue["location"]["longitude"]).alias("longitude"), ids.alias("attraction_ids"))
    latest = history.latest_by_key(small, "id", F.col("landing"), [c for c in small.columns if c != "landing"])
    return latest.where("start is not null and status is distinct from 'cancelled'").drop("__order", "status").withColumnRenamed("id", "event_id")


def attraction_itineraries(raw: DataFrame) -> DataFrame:
    """One row per performer and show: its number, and hours and km from the performer's previous one.

    Shows are numbered and compared day by day, so a performer with a large share
    of all shows is spread over many tasks.
    """
    stops = current_shows(raw).withColumn("attraction_id", F.explode("attraction_ids")).drop("attraction_ids")
    order, day = ["start", "event_id"], F.to_date("start")
    numbered = history.number_by_key(stops, "attraction_id", order, day, "stop")
    linked = history.lag_by_key(numbered, "attraction_id", order, ["event_id", "start", "latitude", "longitude"], day)
    hours = (F.unix_micros("start") - F.unix_micros("prev_start")) / 3_600_000_000
    return linked.select(
        "attraction_id", "stop", "event_id", "start", "venue_id", F.col("prev_event_id").alias("previous_event_id"),
        hours.alias("hours_from_previous"),
        great_circle_km("prev_latitude", "prev_longitude", "latitude", "longitude").alias("km_from_previous"))


# Reference SQL (DuckDB).
ATTRACTION_ITINERARIES_SQL = f"""
WITH current AS (
  SELECT * FROM landed_events QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY year DESC, month DESC, day DESC, hour DESC, landed_file DESC) = 1
), shows AS (
  SELECT id AS event_id, coalesce({staging.timestamp_text_sql('dates_start_dateTime')},
      CAST({staging.date_text_sql('dates_start_localDate')} AS TIMESTAMPTZ)) AS start, _embedded_venues[1].id AS venue_id,
    {staging.number_text_sql('_embedded_venues[1].location.latitude')} AS la,
    {staging.number_text_sql('_embedded_venues[1].location.longitude')} AS lo,
    unnest(list_distinct(list_transform(_embedded_attractions, lambda a: a.id))) AS attraction_id
  FROM current WHERE dates_status_code IS DISTINCT FROM 'cancelled'
), stops AS (
  SELECT *, row_number() OVER w AS stop, lag(event_id) OVER w AS p, lag(start) OVER w AS ps, lag(la) OVER w AS pla, lag(lo) OVER w AS plo
  FROM shows WHERE start IS NOT NULL AND attraction_id IS NOT NULL
  WINDOW w AS (PARTITION BY attraction_id ORDER BY start, event_id)
)
SELECT attraction_id, stop, event_id, start, venue_id, p AS previous_event_id,
  (epoch_us(start) - epoch_us(ps)) / 3600000000 AS hours_from_previous,
  CASE WHEN abs(la) <= 90 AND abs(pla) <= 90 AND abs(lo) <= 180 AND abs(plo) <= 180 THEN 2 * {EARTH_KM} * asin(sqrt(least(1,
    sin(radians(la - pla) / 2) ** 2 + cos(radians(la)) * cos(radians(pla)) * sin(radians(lo - plo) / 2) ** 2))) END AS km_from_previous
FROM stops
"""
