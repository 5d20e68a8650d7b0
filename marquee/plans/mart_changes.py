"""What newly landed files change in the event-details mart, as signed rows.

All rows of an event in the mart come from that event's own landed rows. So only
events with newly landed rows are built, once as they were and once as they are;
rows that exist equally often in both cancel out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import derive
from marquee.operators.relational import broadcast_if_small
from marquee.plans import marts, staging

MAX_BROADCAST_EVENTS = 1_000_000
CHANGE = "change"


def _details(raw: DataFrame, regions: DataFrame | None) -> DataFrame:
    return marts.prod_event_details(
        staging.stg_event(raw, regions), staging.stg_event_prices(raw), staging.stg_event_classifications(raw),
        staging.stg_event_presales(raw), staging.stg_event_venues(raw, sort=False))


def _added_up(signed: DataFrame) -> DataFrame:
    return signed.groupBy(*schemas.column_names(schemas.PROD_EVENT_DETAILS)).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)


def mart_changes(raw: DataFrame, regions: DataFrame | None, since: dt.datetime) -> DataFrame:
    """One row per distinct mart row that files landed from ``since`` on add or remove, with the copies more (or less, below 0)."""
    touched = raw.where(~derive.landed_before(since)).select("id").distinct()
    rows = raw.join(broadcast_if_small(touched, MAX_BROADCAST_EVENTS), "id", "left_semi")
    before = _details(rows.where(derive.landed_before(since)), regions).withColumn(CHANGE, F.lit(-1).cast("bigint"))
    return _added_up(before.unionByName(_details(rows, regions).withColumn(CHANGE, F.lit(1).cast("bigint"))))


def apply_changes(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """The mart after ``changes``: only rows of changed events are counted anew."""
    events = changes.select("event_id").distinct()
    columns = schemas.column_names(schemas.PROD_EVENT_DETAILS)
    counted = _added_up(mart.join(events, "event_id", "left_semi").withColumn(CHANGE, F.lit(1).cast("bigint")).unionByName(changes))
    copies = counted.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(CHANGE)))).select(*columns)
    return mart.join(events, "event_id", "left_anti").select(*columns).unionByName(copies)


# Reference SQL (DuckDB): both marts built whole, for files landed from 2026 on.
MART_CHANGES_SQL = f"""
WITH landed_before AS (SELECT * FROM landed_events WHERE year < 2026),
signed AS (
  SELECT *, 1 AS change FROM ({marts.PROD_EVENT_DETAILS_SQL})
  UNION ALL BY NAME
  SELECT *, -1 AS change FROM ({marts.PROD_EVENT_DETAILS_SQL.replace("landed_events", "landed_before")})
)
SELECT * FROM (SELECT * EXCLUDE (change), CAST(sum(signed.change) AS BIGINT) AS change FROM signed GROUP BY ALL) WHERE change <> 0
"""
