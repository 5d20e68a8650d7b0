"""Landing normalized page records as hourly-partitioned Parquet, without repeats.

Every run lands a batch: its rows go under ``batch=.../year=YYYY/month=MM/day=DD/hour=HH``
of the ingestion time (zero-padded folder names; the values read back as integers),
and the digests of its pages join the content ledger. The batch then counts from one
small commit file on, which also holds the bookmarks that the run reached. A run
that stops before leaves the earlier rows, ledger and bookmarks as they were. A page
whose content has landed, or that repeats an earlier page of its batch, is skipped.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.sinks import publish

PARTITIONS = ["year", "month", "day", "hour"]


def hourly_columns(ingested_at: dt.datetime) -> dict[str, str]:
    """Zero-padded partition values of an ingestion instant, in UTC."""
    t = ingested_at.astimezone(dt.timezone.utc)
    return {"year": f"{t.year:04d}", "month": f"{t.month:02d}", "day": f"{t.day:02d}", "hour": f"{t.hour:02d}"}


def landed_file_name(feed: str, ingested_at: dt.datetime, digest_col: str = "content_digest"):
    """The logical landed-file name of each page: its partition path, time and content digest."""
    t = ingested_at.astimezone(dt.timezone.utc)
    parts = hourly_columns(t)
    prefix = (f"{feed}/year={parts['year']}/month={parts['month']}/day={parts['day']}/hour={parts['hour']}/"
              f"data_{t.strftime('%Y%m%d_%H%M%S')}_")
    return F.concat(F.lit(prefix), F.col(digest_col), F.lit(".parquet"))


def sink_hourly_parquet(df: DataFrame, path: str, ingested_at: dt.datetime) -> str:
    """Append rows under the hourly partitions of ``ingested_at``; returns ``path``."""
    parts = hourly_columns(ingested_at)
    out = df.drop(*[c for c in PARTITIONS if c in df.columns])
    for name, value in parts.items():
        out = out.withColumn(name, F.lit(value))
    out.write.mode("append").partitionBy(*PARTITIONS).parquet(path)
    return path


def skip_landed_content(pages: DataFrame, ledger: DataFrame | None, digest_col: str = "content_digest",
                        order_cols=("fetched_at", "page_id")) -> DataFrame:
    """Keep the first page of each content in the batch, minus contents already landed."""
    first = pages.groupBy(F.col(digest_col).alias("__d")).agg(
        F.min_by("page_id", F.struct(*order_cols)).alias("__first")
    )
    kept = pages.join(first, (F.col(digest_col) == F.col("__d")) & (F.col("page_id") == F.col("__first")),
                      "left_semi")
    if ledger is not None:
        kept = kept.join(ledger, digest_col, "left_anti")
    return kept


def ledger_path(landing_path: str) -> str:
    """Where the content ledger of a landing folder lies; Parquet readers of the landing folder pass it over."""
    return f"{landing_path.rstrip('/')}/_ledger"


def new_batch_name() -> str:
    """A batch name that sorts by creation time."""
    return publish.new_version_name().removeprefix(publish.VERSION_PREFIX)


def commit_batch(spark: SparkSession, landing_path: str, batch: str, state: DataFrame) -> None:
    """Make a landed batch and the bookmarks it reached (feed, cursor, updated_at) count, both at once.

    The commit file gets its name only when it is complete. Bookmarks are a row per feed.
    """
    rows = state.select("feed", F.unix_micros("cursor"), F.unix_micros("updated_at")).collect()
    publish.write_whole(spark, f"{landing_path.rstrip('/')}/{publish.COMMITS}/{batch}", json.dumps({"state": [list(r) for r in rows]}))


def saved_state(spark: SparkSession, landing_path: str) -> DataFrame | None:
    """The bookmarks of the last committed batch, or None before the first one."""
    batches = publish.committed_versions(spark, landing_path)
    if not batches:
        return None
    rows = json.loads(publish.read_whole(spark, f"{landing_path.rstrip('/')}/{publish.COMMITS}/{batches[-1]}"))["state"]
    table = spark.createDataFrame([tuple(r) for r in rows], "feed string, cursor bigint, updated_at bigint")
    return table.select("feed", F.timestamp_micros("cursor").alias("cursor"), F.timestamp_micros("updated_at").alias("updated_at"))


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """Rows of the committed batches in the raw layout (partitions as integers)."""
    committed = publish.committed_versions(spark, landing_path)
    if not committed:
        return spark.createDataFrame([], schemas.struct_type(schemas.RAW_EVENTS))
    stopped = publish.folder_values(spark, landing_path, "batch") - set(committed)
    rows = spark.read.schema(f"{schemas.RAW_EVENTS}, batch string").parquet(landing_path)
    return (rows.where(~F.col("batch").isin(*stopped)) if stopped else rows).drop("batch")


def sink_skip_duplicate_batches(df: DataFrame, ledger: DataFrame | None, batch_col: str = "content_digest",
                                id_col: str = "page_id", order_cols=("fetched_at", "page_id")) -> DataFrame:
    """Rows of the batches (pages) whose content is new: the first batch of each
    content in ``df``, minus contents already in ``ledger``."""
    winners = skip_landed_content(df.select(id_col, batch_col, *[c for c in order_cols if c != id_col]).distinct(),
                                  ledger, batch_col, order_cols)
    return df.join(winners.select(id_col), id_col, "left_semi")
