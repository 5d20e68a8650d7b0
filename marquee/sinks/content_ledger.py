"""The digests of all landed pages, and a Bloom filter in front of them.

Landing asks for each new page whether its content has landed before. The filter
answers for nearly all new content: a digest names one block of bits, and four bits
in it, that are all set if the digest was ever recorded. Only digests that pass are
looked up, and only in the ledger's folders that share their first characters. The
landed rows themselves are never read for it.

Every landed batch adds a folder of its own to both tables; which of them count is
decided by the commits of the landing folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST = "content_digest"
#: Hex digits of a digest that name its ledger folder, and its filter block.
PREFIX_DIGITS, BLOCK_DIGITS = 2, 4
#: Bits set per digest, out of the 32768 of a block.
BITS = 4


def _positions(digest: Column) -> list[Column]:
    start = lambda k: 1 + BLOCK_DIGITS + 4 * k
    return [F.conv(F.substring(digest, start(k), 4), 16, 10).cast("int") % 32768 for k in range(BITS)]


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, position % 8) == 1


def record(digests: DataFrame, path: str, batch: str) -> None:
    """Add the digests of a landed batch to the ledger and the filter under ``path``."""
    found = digests.select(DIGEST).distinct()
    found.withColumn("prefix", F.substring(DIGEST, 1, PREFIX_DIGITS)).hint("rebalance", "prefix") \
        .write.partitionBy("prefix").parquet(f"{path}/entries/batch={batch}")
    bits = found.select(F.substring(DIGEST, 1, BLOCK_DIGITS).alias("block"), F.explode(F.array(*_positions(F.col(DIGEST)))).alias("at"))
    bits.groupBy("block").agg(F.bitmap_construct_agg("at").alias("bits")).write.parquet(f"{path}/filter/batch={batch}")


def maybe_landed(digests: DataFrame, blocks: DataFrame) -> DataFrame:
    """The digests that the filter cannot rule out."""
    asked = digests.select(DIGEST, F.substring(DIGEST, 1, BLOCK_DIGITS).alias("block")).distinct()
    merged = blocks.join(asked.select("block").distinct(), "block", "left_semi").groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits"))
    passes = _is_set(F.col("bits"), _positions(F.col(DIGEST))[0])
    for position in _positions(F.col(DIGEST))[1:]:
        passes &= _is_set(F.col("bits"), position)
    return asked.join(merged, "block").where(passes).select(DIGEST)


def unseen(pages: DataFrame, path: str, batches: list[str]) -> DataFrame:
    """The ``pages`` whose digest no committed batch has recorded."""
    if not batches:
        return pages
    spark = pages.sparkSession
    folders = lambda kind: [f"{path}/{kind}/batch={b}" for b in batches]
    blocks = spark.read.schema("block string, bits binary").parquet(*folders("filter"))
    suspects = maybe_landed(pages, blocks)
    # One value per ledger folder at most.
    prefixes = [r[0] for r in suspects.select(F.substring(DIGEST, 1, PREFIX_DIGITS)).distinct().collect()]
    if not prefixes:
        return pages
    entries = spark.read.schema(f"{DIGEST} string, prefix string").option("basePath", f"{path}/entries").parquet(*folders("entries"))
    return pages.join(entries.where(F.col("prefix").isin(prefixes)).select(DIGEST), DIGEST, "left_anti")
