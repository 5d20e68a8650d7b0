"""Materialized steps of long jobs."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

#: Rows of two or three numbers that are broadcast at most; longer tables are shuffled.
BROADCAST_ROWS = 1_000_000


def release(spark: SparkSession, last_too: bool = False) -> None:
    """Lets Spark delete the shuffle files of finished steps.

    They stay on the executors' disks until the driver's garbage collector finds
    that nothing refers to them. Spark's event queue holds the step that ended last
    for about a second more; ``last_too`` waits for it, which pays after large shuffles.
    """
    for turn in range(1 + 2 * last_too):
        time.sleep(turn and 1)
        gc.collect()
        spark.sparkContext._jvm.System.gc()


def settle(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, once the steps before have been released."""
    checkpoint_dir(df.sparkSession)
    release(df.sparkSession)
    return df.checkpoint()


def bounded(rows: DataFrame) -> DataFrame:
    """``rows``, of a few numbers each, marked for broadcasting if a count proves them few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` of ids a and b with text_a and text_b, reading only the ``texts`` (id, text) that they name."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    needed = texts.join(bounded(ids), "id", "left_semi")
    side = lambda s: needed.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}"))
    return pairs.join(side("b"), "b").join(side("a"), "a")
