"""Joins documents whose word-shingle sets are similar, by groups and their token unions.

Documents that hold the same texts collapse first. The rest are gathered into
groups of similar documents: each is compared with the first document that
shares one of its minimum hashes, and linked documents form a group. The
token-group matrix then holds, for each token, the groups whose union has it.

A set of n tokens can only reach the similarity with a partner that holds one
of its n - ceil(share * n) + 1 rarest tokens, whatever fixed order defines
rarest. So rows and columns of the matrix are limited to these leading tokens
without losing a link; a document opens only the groups of other links whose
union it meets there, and every pair opened is compared on whole texts. The first
token that two sets share bounds their overlap by what follows it in either, which
rules out most pairs. Tokens are ordered by how often they repeat, which
keeps passages that many documents share out of the leading part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import sliced
from marquee.llm.components import connected_components
from marquee.llm.steps import bounded, settle, with_texts
from marquee.llm.words import WordHasher, shingle_sets

WORDS = 5
PERCENT = 75
KEYS = 3
FREQUENCY_SLOTS = 1 << 20


def _profiles(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    turns = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 62, KEYS, np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in sliced(batches, "text"):
        sets = shingle_sets(batch["text"], n, hasher)
        keys = [(s[None, :] * turns[:, None]).min(1).view(np.int64).tolist() if len(s) else [] for s in sets]
        yield pa.record_batch({
            "id": batch["id"],
            "size": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            "keys": pa.array(keys, pa.list_(pa.int64())),
        })


def _repeats(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """How often each slot's tokens repeat within a batch; tokens met once say nothing and are left out."""
    hasher = WordHasher()
    for batch in sliced(batches, "text"):
        sets = shingle_sets(batch["text"], n, hasher)
        tokens = np.sort(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
        again = tokens[1:][tokens[1:] == tokens[:-1]] % np.uint64(FREQUENCY_SLOTS)
        slots, counts = np.unique(again.astype(np.int32), return_counts=True)
        yield pa.record_batch({"slot": slots, "n": counts.astype(np.int64)})


def _leading(batches: Iterator[pa.RecordBatch], n: int, percent: int, level) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    levels = level.value
    for batch in sliced(batches, "text"):
        sets = shingle_sets(batch["text"], n, hasher)
        kept = []
        for s in sets:
            lead = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
            rarity = levels[(s % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)]
            kept.append(s[np.argsort(rarity, kind="stable")[:lead]])
        lengths = np.array([len(k) for k in kept], np.int64)
        rows = np.repeat(np.arange(len(kept)), lengths)
        yield pa.record_batch({
            "token": np.concatenate([*kept, np.zeros(0, np.uint64)]).view(np.int64),
            "id": batch["id"].take(pa.array(rows)),
            "grp": batch["grp"].take(pa.array(rows)),
            "size": np.array([len(s) for s in sets], np.int64)[rows],
            "place": np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths),
        })


def _similar(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in sliced(batches, "text_a", "text_b"):
        left = shingle_sets(batch["text_a"], n, hasher)
        right = shingle_sets(batch["text_b"], n, hasher)
        linked = []
        for x, y in zip(left, right, strict=True):
            both = np.concatenate((x, y))
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            linked.append(shared > 0 and 100 * shared >= percent * (len(both) - shared))
        yield pa.record_batch({"a": batch["a"], "b": batch["b"]}).filter(pa.array(linked, pa.bool_()))


def _compare(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole texts reach the similarity."""
    both = with_texts(settle(pairs), texts)
    return both.select("a", "b", "text_a", "text_b").mapInArrow(lambda it: _similar(it, n, percent), "a long, b long")


def _rarity(spark, texts: DataFrame, n: int):
    """A broadcast table of FREQUENCY_SLOTS bytes that orders tokens from rare to common."""
    rows = (
        texts.select("text").mapInArrow(lambda it: _repeats(it, n), "slot int, n long")
        .groupBy("slot").agg(F.ceil(F.log2(F.sum("n") + 1)).cast("int").alias("level")).toArrow()
    )
    level = np.zeros(FREQUENCY_SLOTS, np.uint8)
    level[rows["slot"].to_numpy()] = rows["level"].to_numpy()
    return spark.sparkContext.broadcast(level)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, n_shingles and component_id.

    Documents link when their sets of distinct ``words``-word shingles reach a
    Jaccard similarity of ``percent`` hundredths; component_id is the smallest id
    reachable by links, the document's own included. Fewer words than ``words``
    form one shingle. Null or blank texts have no shingles and link with
    nothing. Repeated ids keep one row each, with the union of their links.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = settle(texts.mapInArrow(lambda it: _profiles(it, words), "id long, size long, digest binary, keys array<long>"))

    same = settle(profiles.where("size > 0").groupBy("digest").agg(F.min("id").alias("first"), F.min_by("keys", "id").alias("keys")))

    keyed = same.select("first", F.posexplode("keys").alias("turn", "key"))
    heads = keyed.groupBy("turn", "key").agg(F.min("first").alias("head"), F.max("first").alias("last")).where("head < last")
    near = keyed.join(heads, ["turn", "key"]).where("first > head").select(F.col("first").alias("a"), F.col("head").alias("b"))
    links = settle(_compare(near.distinct(), texts, words, percent))
    groups = connected_components(links, "a", "b").withColumnsRenamed({"node": "id", "component": "grp"})

    group_of = same.select(F.col("first").alias("id")).join(groups, "id", "left").select("id", F.coalesce("grp", "id").alias("grp"))
    grouped = texts.join(bounded(group_of), "id")
    level = _rarity(spark, texts, words)
    matrix = grouped.mapInArrow(lambda it: _leading(it, words, percent, level), "token long, id long, grp long, size long, place long")
    holders = Window.partitionBy("token")
    met = settle(matrix.withColumns({"low": F.min("grp").over(holders), "high": F.max("grp").over(holders)})
                 .where("low < high").drop("low", "high"))
    other = met.select("token", F.col("id").alias("b"), F.col("grp").alias("grp_b"), F.col("size").alias("size_b"), F.col("place").alias("place_b"))
    opened = (
        met.withColumnsRenamed({"id": "a"}).join(other, "token")
        .where("grp > grp_b")
        .where(f"{100 + percent} * least(size - place, size_b - place_b) >= {percent} * (size + size_b)").select("a", "b").distinct()
    )
    found = settle(_compare(opened, texts, words, percent))
    copies = profiles.join(same.select("digest", F.col("first").alias("b")), "digest").select(F.col("id").alias("a"), "b")
    joined = connected_components(links.unionByName(found).unionByName(copies), "a", "b")
    return (
        profiles.groupBy("id").agg(F.max("size").alias("n_shingles"))
        .join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )
