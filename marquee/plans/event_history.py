"""The history table of event listings: every version with the time it held.

Two stored tables make up the history. ``open_versions`` holds each event's latest
version, merged by event id; ``closed_versions`` only gains rows. When files
land, their listings follow the event's open version in landing order, and each
listing that differs from the one before begins a new version. The open version
of a changed event ends with the next one's beginning and moves to the closed
table. One commit names both tables, so a reader never meets a version twice.

Listings are compared by digests; only the rows that begin a version carry their
text through a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import derive
from marquee.operators import history
from marquee.plans import staging
from marquee.session import materialize
from marquee.sinks import keyed, publish

OPEN, CLOSED = "open_versions", "closed_versions"
LANDING = ["year", "month", "day", "hour", "landed_file"]
VERSION = (f"{schemas.STG_EVENT}, version bigint, year int, month int, day int, hour int, landed_file string, "
           "listing_digest string")
ENDED = f"{VERSION}, valid_to timestamp"


def listing_digest() -> Column:
    """Equal for typed listings that are equal in every column, NULLs and NaN included."""
    plain = {"timestamp": F.unix_micros, "double": lambda c: c + F.lit(0.0)}
    fields = schemas.struct_type(schemas.STG_EVENT).fields
    values = [plain.get(f.dataType.simpleString(), lambda c: c)(F.col(f.name)).alias(f.name) for f in fields]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def extend_history(raw: DataFrame, regions: DataFrame | None, root: str) -> None:
    """Add newly landed rows to the history under ``root``.

    Files must be added in landing order, in batches of any size; each listing is
    compared with the event's open version or the listing before it. Listings
    that landed before the open version began are known and change nothing, so a
    batch can be added again after a failure.
    """
    spark = raw.sparkSession
    day = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    listings = staging.stg_event_rows(raw, regions, keep=LANDING).withColumn("listing_digest", listing_digest())
    seen = listings.select("event_id", *LANDING, "listing_digest").distinct()

    current = keyed.read_keyed(spark, root, OPEN, schemas.struct_type(VERSION))
    heads = current.select("event_id", *LANDING, "listing_digest", F.col("version").alias("held"))
    since = heads.select("event_id", F.struct(*LANDING).alias("since"))
    seen = seen.join(since, "event_id", "left").where(F.col("since").isNull() | (F.struct(*LANDING) > F.col("since"))).drop("since")
    followed = heads.join(seen.select("event_id").distinct(), "event_id", "left_semi")
    compared = history.lag_by_key(seen.withColumn("held", F.lit(None).cast("bigint")).unionByName(followed),
                                  "event_id", LANDING, ["listing_digest"], day)
    differs = ~F.col("has_prev") | ~F.col("listing_digest").eqNullSafe(F.col("prev_listing_digest"))
    begun = materialize(spark, compared.where(F.col("held").isNotNull() | differs).drop("prev_listing_digest", "has_prev"))
    if begun.where("held is null").isEmpty():
        return

    numbered = history.number_by_key(begun, "event_id", LANDING, day, "turn").withColumn("valid_from", derive.landing_hour())
    ended = history.lag_by_key(numbered, "event_id", LANDING, ["valid_from"], day, "next_", following=True)
    earlier = followed.select("event_id", F.col("held").alias("base"))
    spans = materialize(spark, ended.join(earlier, "event_id", "left").select(
        "event_id", "landed_file", F.col("held").isNotNull().alias("was_open"),
        (F.coalesce(F.col("base") - 1, F.lit(0)) + F.col("turn")).alias("version"), F.col("next_valid_from").alias("valid_to")))

    new = listings.join(spans.where("not was_open").drop("was_open"), ["event_id", "landed_file"]) \
        .dropDuplicates(["event_id", "landed_file"])
    new = materialize(spark, new.select(*schemas.column_names(ENDED)))
    closing = current.join(spans.where("was_open and valid_to is not null").select("event_id", "valid_to"), "event_id")
    closed = new.where("valid_to is not null").unionByName(closing.select(*schemas.column_names(ENDED)))

    version = publish.new_version_name()
    written = publish.publish_table(closed, f"{root.rstrip('/')}/{CLOSED}", version, ENDED)
    opened = keyed.merge_latest(new.where("valid_to is null").drop("valid_to"), root, OPEN, "event_id", ["version"],
                                version=version, commit=False)
    publish.commit_version(spark, root, version, {
        OPEN: opened, CLOSED: [*(publish.committed_folders(spark, root, CLOSED) or []), written]})


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every event: its typed columns, number, first file and the hours from and to which it held."""
    open_now = keyed.read_keyed(spark, root, OPEN, schemas.struct_type(VERSION))
    versions = open_now.withColumn("valid_to", F.lit(None).cast("timestamp"))
    closed = publish.committed_folders(spark, root, CLOSED)
    if closed:
        versions = versions.unionByName(publish.read_parts(spark, closed, ENDED))
    return versions.select(*schemas.column_names(schemas.STG_EVENT), "version", F.col("landed_file").alias("first_landed_file"),
                           derive.landing_hour().alias("valid_from"), "valid_to")


def events_as_of(spark: SparkSession, root: str, at: dt.datetime) -> DataFrame:
    """Each event's listing as it was known at an instant."""
    versions = read_history(spark, root)
    return versions.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))


# Reference SQL (DuckDB): the history of all landed rows in one pass.
_VERSION_FIELDS = ", ".join(f"'{c}': {c}" for c in schemas.column_names(schemas.STG_EVENT))

EVENT_HISTORY_SQL = f"""
WITH listings AS ({staging.STG_EVENT_SQL.replace("AS event_place_region", "AS event_place_region, landed_file, year, month, day, hour")}),
packed AS (SELECT *, {{{_VERSION_FIELDS}}} AS v FROM listings),
compared AS (
  SELECT *, row_number() OVER w AS n, lag(v) OVER w AS before FROM packed
  WINDOW w AS (PARTITION BY event_id ORDER BY year, month, day, hour, landed_file)
), begun AS (
  SELECT *, make_timestamptz(year, month, day, hour, 0, 0, 'UTC') AS valid_from FROM compared
  WHERE n = 1 OR v IS DISTINCT FROM before
)
SELECT {", ".join(schemas.column_names(schemas.STG_EVENT))}, row_number() OVER w AS version,
  landed_file AS first_landed_file, valid_from, lead(valid_from) OVER w AS valid_to
FROM begun WINDOW w AS (PARTITION BY event_id ORDER BY year, month, day, hour, landed_file)
"""
