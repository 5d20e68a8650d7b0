"""Stored tables with one row per key, merged in place.

A hash of its key puts each row into one of a fixed number of buckets. A merge
reads the buckets that its rows fall into, and rewrites those in which a row is new
or later than the stored one. All other buckets keep their files: the commit
names the folder of every bucket, old or new. Readers see the table before or
after a merge, never between, and merging the same rows again writes nothing.
One writer at a time is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import history
from marquee.session import materialize
from marquee.sinks import publish

BUCKET = "key_bucket"
#: A new table gets so many buckets that its first rows fill this many each, and LEAST_BUCKETS at least.
ROWS_PER_BUCKET = 250_000
LEAST_BUCKETS = 8
_FOLDER = re.compile(rf"/buckets=(\d+)/{BUCKET}=(\d+)$")


def stored_buckets(spark: SparkSession, root: str, name: str) -> tuple[int | None, dict[int, str]]:
    """The table's number of buckets (None before its first merge) and the folder of each one that has rows."""
    found = [(_FOLDER.search(f), f) for f in publish.committed_folders(spark, root, name) or []]
    return (int(found[0][0][1]) if found else None), {int(m[2]): f for m, f in found}


def read_keyed(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """The table as of its last merge; without rows before the first one."""
    folders = publish.committed_folders(spark, root, name)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_latest(updates: DataFrame, root: str, name: str, key: str, order: list[str], buckets: int | None = None,
                 version: str | None = None, commit: bool = True) -> list[str]:
    """Merge ``updates`` into the table ``name`` under ``root`` by ``key``; returns its folders.

    The row that is greatest by the ``order`` columns wins, stored or new; of
    equals the stored one stays. Rows without a key are left out. With ``commit``
    off the caller commits the returned folders, together with other tables.
    """
    spark = updates.sparkSession
    count, stored = stored_buckets(spark, root, name)
    rank = F.struct(*order)
    latest = history.latest_by_key(updates.where(F.col(key).isNotNull()), key, rank, updates.columns).drop("__order")
    latest = materialize(spark, latest.select(*updates.columns))
    count = count or buckets or max(LEAST_BUCKETS, -(-latest.count() // ROWS_PER_BUCKET))
    in_bucket = lambda df: df.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(count)).cast("int"))
    buckets_of = lambda df: [r[0] for r in in_bucket(df.select(key)).select(BUCKET).distinct().collect()]

    met = [stored[b] for b in buckets_of(latest) if b in stored]
    if met:
        known = spark.read.schema(updates.schema).parquet(*met).select(F.col(key).alias("__key"), rank.alias("__rank"))
        latest = materialize(spark, latest.join(known, F.col(key) == F.col("__key"), "left")
                             .where(F.col("__key").isNull() | (rank > F.col("__rank"))).select(*updates.columns))
    changed = buckets_of(latest)
    if not changed:
        return list(stored.values())
    kept = [stored[b] for b in changed if b in stored]
    merged = latest
    if kept:
        merged = latest.unionByName(spark.read.schema(updates.schema).parquet(*kept).join(latest.select(key), key, "left_anti"))
    version = version or publish.new_version_name()
    target = f"{root.rstrip('/')}/{name}/{version}/buckets={count}"
    in_bucket(merged).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(target)
    folders = list({**stored, **{b: f"{target}/{BUCKET}={b}" for b in changed}}.values())
    if commit:
        publish.commit_version(spark, root, version, {name: folders})
    return folders
