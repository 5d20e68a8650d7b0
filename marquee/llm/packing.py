"""Packs token ids into sequences of fixed length by concatenating and cutting.

The first pass tokenizes every text and keeps its ids with the number of tokens
before it in its partition. A prefix sum over the partitions' totals, one row
each, turns these into positions in one long stream. The second pass cuts the
stream at every multiple of the sequence length. Each piece records where it
lies in its document and in its sequence; only the last sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.spans import Spans, gather
from marquee.llm.steps import settle

SEQUENCE = 2048
END_ID = 1
#: Words are remembered up to this many per task, then forgotten together.
MEMORY = 600_000
#: Words are encoded this many at a time, as one text.
JOINED = 2000
#: Marks that the tokenizer always splits from the letters before them.
MARKS = b".,;:!?%$#*&()[]\"|"


def _ends_in_letter(stem: str) -> bool:
    """Whether letters alone are left when the tokenizer has lowered their case; ``İ`` leaves a combining dot."""
    return stem.isalpha() and normalize("NFC", stem.lower())[-1].isalpha()


class _WordTokenizer:
    """Ids of whole texts, for a tokenizer that drops white space and ignores the case of A-Z."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.words, self.parts = Spans(), Spans()
        self.word_ids, self.word_start = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.part_ids, self.part_start = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch(texts, add_special_tokens=False)

    def encode_parts(self, parts: list[bytes]) -> None:
        """Runs of letters are encoded together, all else part by part."""
        texts = [p.decode() for p in parts]
        letters = np.array([t.isalpha() for t in texts], bool)
        runs, rest = np.flatnonzero(letters), np.flatnonzero(~letters)
        whose, ids = [], []
        groups = [runs[at:at + JOINED] for at in range(0, len(runs), JOINED)]
        for group, found in zip(groups, self.encode([" ".join(texts[i] for i in g) for g in groups]), strict=True):
            word = np.array(found.word_ids, np.int64)
            if len(group) == word[-1] + 1:
                whose.append(group[word])
                ids.append(np.array(found.ids, np.uint32))
            else:
                rest = np.concatenate((rest, group))
        for i, found in zip(rest, self.encode([texts[i] for i in rest]), strict=True):
            whose.append(np.full(len(found.ids), i))
            ids.append(np.array(found.ids, np.uint32))
        whose = np.concatenate([*whose, np.zeros(0, np.int64)])
        order = np.argsort(whose, kind="stable")
        ends = np.searchsorted(whose[order], np.arange(1, len(parts) + 1))
        self.part_ids = np.concatenate([self.part_ids, np.concatenate([*ids, np.zeros(0, np.uint32)])[order]])
        self.part_start = np.concatenate((self.part_start, self.part_start[-1] + ends))

    def learn(self, words: list[bytes]) -> None:
        codes, counts = [], []
        for word in words:
            stem = word.rstrip(MARKS)
            if stem and len(stem) < len(word) and _ends_in_letter(stem.decode()):
                codes += self.parts[stem.lower()], self.parts[word[len(stem):]]
                counts.append(2)
            else:
                codes.append(self.parts[word])
                counts.append(1)
        self.encode_parts(self.parts.new)
        self.parts.new.clear()
        ids, ends = gather(self.part_ids, self.part_start, np.array(codes, np.int64))
        self.word_ids = np.concatenate((self.word_ids, ids))
        self.word_start = np.concatenate((self.word_start, self.word_start[-1] + ends[np.cumsum(counts)]))

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 offsets of the texts."""
        if len(self.words) > MEMORY:
            self.forget()
        number, codes, counts = self.words.__getitem__, [np.zeros(0, np.int64)], [0]
        for text in texts:
            words = (text or "").encode().split()
            codes.append(np.fromiter(map(number, words), np.int64, len(words)))
            counts.append(len(words))
        if self.words.new:
            self.learn(self.words.new)
            self.words.new.clear()
        ids, ends = gather(self.word_ids, self.word_start, np.concatenate(codes))
        return ids, ends[np.cumsum(counts)]


def _tokenize(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, before, part = _WordTokenizer(definition.value), 0, TaskContext.get().partitionId()
    for whole in batches:
        for at in range(0, len(whole), 1000):
            batch = whole.slice(at, 1000)
            ids, start = tokenizer(batch["text"].to_pylist())
            ids = np.insert(ids, start[1:], END_ID)
            ends = start + np.arange(len(start))
            yield pa.record_batch({
                "id": batch["id"],
                "part": np.full(len(batch), part, np.int64),
                "before": before + ends[:-1],
                "tokens": np.diff(ends),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
            })
            before += int(ends[-1])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, tokens = batch["at"].to_numpy(), batch["tokens"].to_numpy()
        pieces = (at + tokens - 1) // length - at // length + 1
        row = np.repeat(np.arange(len(batch)), pieces)
        sequence = at[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.maximum(at[row], sequence * length)
        end = np.minimum(at[row] + tokens[row], (sequence + 1) * length)
        start = begin - at[row]
        ids = batch["ids"]
        texts = [memoryview(ids[i].as_buffer()) for i in range(len(batch))]
        yield pa.record_batch({
            "id": batch["id"].take(pa.array(row)), "start": start, "length": end - begin, "doc_tokens": tokens[row],
            "sequence_id": sequence, "offset": begin - sequence * length,
            "ids": pa.array([bytes(texts[r][4 * a:4 * (a + n)]) for r, a, n in zip(row, start, end - begin, strict=True)], pa.binary()),
        })


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document: its id, start, length, doc_tokens, sequence_id, offset and ids.

    A document's ids are those of its whole text and END_ID; null and empty
    texts have END_ID alone. ``start`` counts the document's ids before the
    piece, ``offset`` those before it in its sequence of ``length``. ``ids``
    holds little-endian unsigned 32-bit integers. Repeated ids are packed row by
    row. Other columns are ignored; an empty table gives an empty result.
    ``tokenizer_path`` names a word-level tokenizer file that drops white space.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    tokens = settle(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda it: _tokenize(it, definition),
        f"id {dict(docs.dtypes)[id_col]}, part long, before long, tokens long, ids binary"))
    totals = tokens.groupBy("part").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(offsets), "part").select("id", (F.col("base") + F.col("before")).alias("at"), "tokens", "ids")
    return placed.mapInArrow(
        lambda it: _cut(it, length),
        f"id {dict(docs.dtypes)[id_col]}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    ).withColumnRenamed("id", id_col)
