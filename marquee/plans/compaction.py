"""The raw table without listings that repeat the one before, in fewer and larger files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import history
from marquee.session import materialize
from marquee.sinks import publish

LANDING = ["year", "month", "day", "hour", "landed_file"]
#: Stored bytes of the raw table per task, few enough for a task to sort its whole rows in memory.
TASK_BYTES = 16 << 20


def _content(raw: DataFrame) -> Column:
    """A digest of all that a row lists. JSON text tells nulls from empty arrays; adding zero gives -0 and 0 one spelling."""
    zero = F.lit(0.0)
    prices = F.transform("priceRanges", lambda p: F.struct(p["type"], p["currency"], p["min"] + zero, p["max"] + zero))
    listed = [(name, kind) for name, kind in raw.dtypes if name not in LANDING]
    values = [prices if name == "priceRanges" else F.col(name) + zero if kind == "double" else F.col(name) for name, kind in listed]
    named = [value.alias(name) for value, (name, _) in zip(values, listed, strict=True)]
    return F.sha2(F.to_json(F.struct(*named), {"ignoreNullFields": "false"}), 256)


def _kept_with_landing(raw: DataFrame) -> DataFrame:
    """The kept listings as (id, raw_rows) with their landing columns.

    Listings are dealt out once by event and month of landing; within a month they are
    compared and counted in place, and only one short row per month is exchanged between months.
    """
    month = (F.col("year") * 100 + F.col("month")).alias("period")
    content = F.unhex(_content(raw)).alias("content")
    listings = raw.select("id", *LANDING, month, content).repartition("id", "period").groupBy("id", "period", "landed_file").agg(
        *(F.first(c).alias(c) for c in [*LANDING[:-1], "content"]), F.count("*").alias("copies"))
    inside = Window.partitionBy("id", "period").orderBy(*LANDING)
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    compared = listings.select("*", F.lag("content").over(inside).alias("previous"), F.sum("copies").over(earlier(inside)).alias("month_before"))
    event = Window.partitionBy("id")
    months = listings.groupBy("id", "period").agg(F.max_by("content", F.struct(*LANDING)).alias("last"), F.sum("copies").alias("n")).select(
        "id", "period", F.lag("last").over(event.orderBy("period")).alias("last_before"),
        F.sum("n").over(earlier(event.orderBy("period"))).alias("months_before"), F.sum("n").over(event).alias("all"))
    # The first listing of a month has none before it there, so it is compared with the last one of the month before.
    changed = ~F.col("content").eqNullSafe(F.coalesce("previous", "last_before"))
    kept = materialize(raw.sparkSession, compared.join(months, ["id", "period"]).where(changed).select(
        "id", "period", *LANDING, "all", (F.coalesce("months_before", F.lit(0)) + F.coalesce("month_before", F.lit(0))).alias("before")))
    ended = history.lag_by_key(kept, "id", LANDING, ["before"], F.col("period"), prefix="next_", following=True)
    return ended.select("id", *LANDING, (F.coalesce("next_before", "all") - F.col("before")).alias("raw_rows"))


def kept_listings(raw: DataFrame) -> DataFrame:
    """(id, landed_file, raw_rows): the listings that differ from the same event's one
    before, and the raw rows each stands for: its own and those of unchanged ones after it.

    An event with a large share of all listings is spread over many tasks, month by month.
    """
    return _kept_with_landing(raw).select("id", "landed_file", "raw_rows")


def rows_of(kept: DataFrame, raw: DataFrame) -> DataFrame:
    """One whole raw row per kept listing, in landing order.

    Whole rows are exchanged once: each kept listing joins them as a row without
    content, and both are dealt out in landing order, where they meet.
    """
    place = [*LANDING, "id"]
    listed = [c for c in raw.columns if c not in place]
    rows = raw.select(*place, F.struct(*listed).alias("listing"))
    marks = kept.select(*place, F.lit(None).cast(rows.schema["listing"].dataType).alias("listing"))
    met = rows.unionByName(marks).repartitionByRange(*place).groupBy(*place).agg(
        F.first("listing", ignorenulls=True).alias("listing"), F.bool_or(F.col("listing").isNull()).alias("kept"))
    return met.where("kept").select(*(c if c in place else F.col("listing")[c].alias(c) for c in raw.columns))


def compact_raw_table(raw: DataFrame, root: str) -> DataFrame:
    """Publishes ``landed_events``, the kept listings with all their columns in landing order, and
    ``kept_listings`` as one new version of the tables under ``root``; returns the latter.

    Readers see the version before until both tables are complete.
    """
    spark = raw.sparkSession
    kept = materialize(spark, _kept_with_landing(raw))
    publish.publish_tables(spark, root, {"landed_events": rows_of(kept, raw), "kept_listings": kept.select("id", "landed_file", "raw_rows")})
    return publish.read_committed(spark, root, "kept_listings")


# Reference SQL (DuckDB).
KEPT_LISTINGS_SQL = """
WITH listings AS (
  SELECT id, landed_file, any_value(year) AS year, any_value(month) AS month, any_value(day) AS day, any_value(hour) AS hour,
    any_value(row(*COLUMNS(* EXCLUDE (year, month, day, hour, landed_file)))) AS content, count(*) AS copies
  FROM landed_events GROUP BY id, landed_file
), compared AS (
  SELECT *, (content IS DISTINCT FROM lag(content) OVER landing)::INT AS changed
  FROM listings WINDOW landing AS (PARTITION BY id ORDER BY year, month, day, hour, landed_file)
), numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY id ORDER BY year, month, day, hour, landed_file) AS version FROM compared
)
SELECT id, max(CASE WHEN changed = 1 THEN landed_file END) AS landed_file, sum(copies)::BIGINT AS raw_rows
FROM numbered GROUP BY id, version
"""
