"""Builds reply-ordered conversations from messages that quote each other.

Lines that start with ``>`` are quoted, one level per mark. A message replies to
the latest earlier message whose own text equals its first quoted level and
whose first quoted level equals its second; if there is none, the own text
alone decides. Replies that quote only parts, or several messages, are matched
line by line: the latest earlier message with each quoted line is a candidate,
and the one that shares most lines with the quote is the parent. Passages are
compared by a hash of their words. Each message is
matched within a block of ids, or with the latest match of all blocks before,
so that a text that many messages repeat spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.graph import rank_linked_lists

BLOCK_IDS = 1 << 14
_MARK = "> ?+"


def _level(lines: Column, level: int) -> Column:
    """The lines quoted exactly ``level`` times, without their marks; null if there are none."""
    found = F.filter(lines, lambda line: line.rlike(f"^({_MARK}){{{level}}}(?!>)"))
    text = F.array_join(F.transform(found, lambda line: F.regexp_replace(line, f"^({_MARK}){{{level}}}", "")), "\n")
    return F.when(F.size(found) > 0, text)


def _key(*passages: str) -> Column:
    """A hash of the passages' words, whatever their case and white space."""
    words = [F.coalesce(F.btrim(F.regexp_replace(F.lower(F.col(p)), r"\s+", " ")), F.lit("")) for p in passages]
    return F.xxhash64(*words)


def _line_keys(text: str, level: int) -> Column:
    """Hashes of the distinct lines of ``text`` that have words, each with its level."""
    lines = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.btrim(F.regexp_replace(F.lower(x), r"\s+", " ")))
    return F.array_distinct(F.transform(F.filter(lines, lambda x: x != ""), lambda x: F.xxhash64(F.lit(level), x)))


def _most_shared(keys: DataFrame, replies: DataFrame) -> DataFrame:
    """(id, parent): of the latest messages with a line that the reply quotes, the one that shares most lines with it."""
    found = _latest(keys.select(F.explode("lines").alias("key"), "id"), replies.select(F.explode("quoted_lines").alias("key"), "id")).distinct()
    theirs = keys.select(F.col("id").alias("parent"), F.concat("lines", "lines_below").alias("theirs"))
    ours = replies.select("id", F.concat("quoted_lines", "quoted_below").alias("ours"))
    shared = F.size(F.array_intersect("theirs", "ours"))
    return found.join(theirs, "parent").join(ours, "id").groupBy("id").agg(F.max(F.struct(shared.alias("n"), "parent")).alias("best")).select("id", "best.parent")


def _latest(originals: DataFrame, replies: DataFrame) -> DataFrame:
    """(id, parent): the greatest id below each reply's among the originals with its key."""
    both = originals.select("key", "id", F.col("id").alias("original"), F.lit(False).alias("asks")).unionByName(
        replies.select("key", "id", F.lit(None).cast("long").alias("original"), F.lit(True).alias("asks")))
    both = both.withColumn("block", F.floor(F.col("id") / BLOCK_IDS))
    blocks = both.groupBy("key", "block").agg(F.max("original").alias("top"), F.max("asks").alias("asked"))
    before = F.max("top").over(Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    carried = blocks.withColumn("carried", before).where("asked").select("key", "block", "carried")
    inside = F.max("original").over(Window.partitionBy("key", "block").orderBy("id", F.col("asks").desc()).rowsBetween(Window.unboundedPreceding, -1))
    return (
        both.withColumn("inside", inside).where("asks").join(carried, ["key", "block"])
        .select("id", F.coalesce("inside", "carried").alias("parent")).where("parent is not null")
    )


def link_quotes(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """``messages`` without quotes, with conversation_id, parent_id and position.

    parent_id is the message replied to, null if there is none. conversation_id
    is the first message of the conversation and position the number of replies
    between, so conversation_id, position and id order a conversation. Null
    texts stay null; a message of quotes alone becomes empty. Ids must be unique
    integers that grow with time. An empty table gives an empty result.
    """
    spark = messages.sparkSession
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    parts = messages.select(F.col(id_col).cast("long").alias("id"), *(_level(lines, k).alias(f"p{k}") for k in range(3)))
    keys = parts.select("id", _key("p0", "p1").alias("own"), _key("p0").alias("own_text"), _key("p1", "p2").alias("quoted"),
                        _key("p1").alias("quoted_text"), F.col("p1").isNotNull().alias("replies"), _line_keys("p0", 0).alias("lines"), _line_keys("p1", 1).alias("lines_below"),
                        _line_keys("p1", 0).alias("quoted_lines"), _line_keys("p2", 1).alias("quoted_below")).checkpoint()
    asks = keys.where("replies")
    exact = _latest(keys.select(F.col("own").alias("key"), "id"), asks.select(F.col("quoted").alias("key"), "id")).checkpoint()
    rest = asks.join(exact, "id", "left_anti")
    loose = _latest(keys.select(F.col("own_text").alias("key"), "id"), rest.select(F.col("quoted_text").alias("key"), "id")).checkpoint()
    parents = exact.unionByName(loose).unionByName(_most_shared(keys, rest.join(loose, "id", "left_anti")))
    ranked = rank_linked_lists(spark, keys.select("id").join(parents, "id", "left"), "id", "parent")
    places = ranked.select(F.col("id").alias("__id"), F.col("head").alias("conversation_id"), F.col("parent").alias("parent_id"), "position")
    own = F.when(F.col(text_col).isNotNull(), F.btrim(F.coalesce(_level(lines, 0), F.lit("")), F.lit("\n")))
    return (
        messages.withColumn(text_col, own).join(places, F.col(id_col) == F.col("__id"))
        .select(*messages.columns, "conversation_id", "parent_id", "position")
    )

