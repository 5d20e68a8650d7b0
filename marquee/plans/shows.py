"""Shows that are listed several times under different event ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import derive
from marquee.operators import graph, history
from marquee.plans import staging


def same_shows(raw: DataFrame) -> DataFrame:
    """One row per event: show_id, the least event id of its show, and how many events list that show.

    Events list the same show if their last landed listings share the start, a
    venue and a performer, directly or through other events. Each event is linked
    to the first one with the same start, venue and performer, not to all of them.
    """
    ids = lambda items: F.array_distinct(F.filter(F.transform(items, lambda x: x["id"]), lambda i: i.isNotNull()))
    small = raw.select("id", derive.landing_order().alias("landing"), staging.event_start().alias("start"),
                       ids("_embedded_venues").alias("venue_ids"), ids("_embedded_attractions").alias("attraction_ids"))
    graph.checkpoint_dir(raw.sparkSession)
    events = history.latest_by_key(small, "id", F.col("landing"), ["id", "start", "venue_ids", "attraction_ids"]).drop("__order").checkpoint()
    place = ["start", "venue_id", "attraction_id"]
    listed = events.where("start is not null").withColumn("venue_id", F.explode("venue_ids")).withColumn("attraction_id", F.explode("attraction_ids"))
    firsts = listed.groupBy(place).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    groups = graph.connected_components(listed.join(firsts, place).select("id", "first"))
    shows = events.select("id").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("event_id"), F.coalesce("component", "id").alias("show_id"))
    return shows.join(shows.groupBy("show_id").agg(F.count("*").alias("listings")), "show_id").select("event_id", "show_id", "listings")


# Reference SQL (DuckDB).
SAME_SHOWS_SQL = f"""
WITH RECURSIVE latest AS (
  SELECT id, _embedded_venues AS venues, _embedded_attractions AS performers,
    coalesce({staging.timestamp_text_sql('dates_start_dateTime')}, CAST({staging.date_text_sql('dates_start_localDate')} AS TIMESTAMPTZ)) AS start
  FROM landed_events QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY year DESC, month DESC, day DESC, hour DESC, landed_file DESC) = 1
), at_venue AS (
  SELECT id, start, performers, unnest(list_transform(venues, lambda v: v.id)) AS venue_id FROM latest
), listed AS (
  SELECT id, start, venue_id, unnest(list_transform(performers, lambda a: a.id)) AS attraction_id FROM at_venue
), matches AS (
  SELECT DISTINCT a.id, b.id AS other FROM listed a JOIN listed b USING (start, venue_id, attraction_id)
), reached AS (
  SELECT id, id AS other FROM latest
  UNION
  SELECT r.id, m.other FROM reached r JOIN matches m ON r.other = m.id
)
SELECT id AS event_id, min(other) AS show_id, count(*) AS listings FROM reached GROUP BY id
"""
