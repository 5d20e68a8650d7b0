"""Readers for the tables a deployment keeps as Parquet.

A table folder holds one ``<name>.parquet`` per table (a file or a folder of
files). Reads go through ``spark.read.parquet`` so column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table by name."""
    return spark.read.parquet(table_path(root, name))


def read_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored feed responses (one row per HTTP response)."""
    return read_table(spark, root, "feed_pages")


def read_feed_state(spark: SparkSession, root: str) -> DataFrame:
    """Saved feed bookmarks."""
    return read_table(spark, root, "feed_state")


def read_state_regions(spark: SparkSession, root: str) -> DataFrame:
    """State or province name -> region lookup."""
    return read_table(spark, root, "state_regions")


def scan_raw_table(spark: SparkSession, paths, schema: str | None = schemas.RAW_EVENTS,
                   landed_from=None, landed_until=None) -> DataFrame:
    """All landed files as one raw table.

    With a declared schema a column missing from a file reads as NULL; without
    one the file schemas are merged. Hive-style landing partitions
    (year=/month=/day=/hour=) become columns. ``landed_from`` / ``landed_until``
    (aware datetimes) keep landing hours in [from, until), as filters on the
    partition columns, so only those partitions are listed and read.
    """
    from marquee.functions.derive import landed_before

    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read
    if schema is None:
        reader = reader.option("mergeSchema", "true")
    else:
        reader = reader.schema(schema)
    df = reader.parquet(*paths)
    if landed_from is not None:
        df = df.where(~landed_before(landed_from))
    if landed_until is not None:
        df = df.where(landed_before(landed_until))
    return df


def read_landed_events(spark: SparkSession, root: str) -> DataFrame:
    """The landed raw event table of a table folder."""
    return read_table(spark, root, "landed_events")
