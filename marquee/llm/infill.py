"""Rewrites documents so that a model learns to fill in their middle.

A document is cut at two of its token boundaries into prefix, middle and suffix,
and these are put in another order, each behind its mark. A token is a run of
letters A-Z and a-z or any other single character.

Finding the k-th token needs the number of tokens before every place of a text.
A rolling hash cuts texts into chunks where their content says so, which makes
texts that share passages share chunks. Each chunk is summed up once per task: how
many tokens start in it, how many characters it has, and whether it begins and ends
inside a run of letters. Adding up the summaries of a text's chunks gives its
token count and the chunks that hold the two cuts; only these are scanned.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import sliced
from marquee.llm.words import utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred documents, so many are rewritten, and so many of these put the suffix first.
REWRITTEN, SUFFIX_FIRST = 90, 20

#: The rolling hash spans 2 ** WINDOW_DOUBLINGS bytes; one place in CHUNK_BYTES ends a chunk.
WINDOW_DOUBLINGS = 4
CHUNK_BYTES = 256
LONGEST_CHUNK = 4096
#: Bytes of chunks remembered per task; beyond that all are forgotten together.
MEMORY = 1 << 26

_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Letters become x, other first bytes of characters a space; later bytes are dropped.
_KINDS = bytes(120 if b in _LETTERS else 32 for b in range(256))
_LATER = bytes(range(0x80, 0xC0))
_TOKEN = re.compile(b"x+| ")


class _Summaries:
    """(tokens, characters, begins with a letter, ends with a letter) of chunks, looked up by their whole content."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, int, bool, bool]] = {}
        self.held = 0

    def __getitem__(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        found = self.known.get(chunk)
        if found is None:
            kinds = chunk.translate(_KINDS, _LATER)
            tokens = kinds.count(b" ") + len(kinds.split())
            found = tokens, len(kinds), kinds[0] == 120, kinds[-1] == 120
            if self.held > MEMORY:
                self.known.clear()
                self.held = 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found


def _chunk_ends(data: np.ndarray, rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The sorted ends of the chunks of all texts, those of the texts included."""
    rolling = weight[data]
    for k in range(WINDOW_DOUBLINGS):
        factor = np.uint32(pow(0x01000193, 1 << k, 1 << 32))
        rolling = rolling[1 << k:] + rolling[:-(1 << k)] * factor if len(rolling) > 1 << k else rolling[:0]
    low = rolling >> np.uint32(16) & np.uint32(CHUNK_BYTES - 1) == 0
    low[1:] &= ~low[:-1]
    ends = np.union1d(np.flatnonzero(low) + (1 << WINDOW_DOUBLINGS), rows)
    gaps = np.diff(ends, append=ends[-1:])
    more = np.maximum(gaps - 1, 0) // LONGEST_CHUNK
    ends = np.repeat(ends, more + 1) + LONGEST_CHUNK * (np.arange(len(ends) + more.sum()) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1))
    kinds = np.append(data, 0)
    for _ in range(3):
        ends -= kinds[ends] & 0xC0 == 0x80
    return np.unique(ends)


def _place(token: int, starts: list[int], chars: list[int], chunks: list[bytes], open_run: list[bool]) -> int:
    """The number of characters before the token with this number."""
    if token >= starts[-1]:
        return chars[-1]
    at = bisect_right(starts, token) - 1
    inside = _TOKEN.finditer(chunks[at].translate(_KINDS, _LATER))
    return chars[at] + next(islice(inside, token - starts[at] + open_run[at], None)).start()


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weight = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 32, 256, np.uint32)
    known = _Summaries()
    for batch in sliced(batches, "text"):
        data, rows = utf8(batch["text"])
        ends = _chunk_ends(data, rows, weight)
        data = data.tobytes()
        out = []
        for low, high, *turns in zip(rows[:-1].tolist(), rows[1:].tolist(), batch["h1"].to_pylist(), batch["h2"].to_pylist(), strict=True):
            starts, chars, chunks, open_run, letter = [0], [0], [], [], False
            begin = low
            for end in ends[np.searchsorted(ends, low, "right"):np.searchsorted(ends, high, "right")].tolist():
                chunk = data[begin:end]
                tokens, length, first, last = known[chunk]
                open_run.append(letter and first)
                starts.append(starts[-1] + tokens - open_run[-1])
                chars.append(chars[-1] + length)
                chunks.append(chunk)
                begin, letter = end, last
            n = starts[-1]
            left, right = (_place(t, starts, chars, chunks, open_run) for t in sorted(h % (n + 1) for h in turns))
            out.append((n, left, right - left))
        n, left, middle = np.array(out, np.int64).reshape(-1, 3).T
        rest = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name not in ("h1", "h2")]
        names = [name for name in batch.schema.names if name not in ("h1", "h2")]
        yield pa.record_batch([*rest, pa.array(n), pa.array(left), pa.array(middle)], names=[*names, "n", "left", "middle"])


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """One row per document: its id, n, form, prefix_chars, middle_chars and output.

    n counts the tokens of the whole text. form is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``: texts that are empty or hold a
    mark, and a tenth of the others, stay as they are and have no lengths. The
    cuts and the form depend on ``seed`` and the id, so equal ids are cut alike.
    Null texts are empty; a null id counts as an empty one. Other columns are
    ignored; an empty table gives an empty result.
    """
    h1, h2, h3, h4 = _draws("id", seed)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    cut = texts.select("id", "text", h1.alias("h1"), h2.alias("h2")).mapInArrow(
        _cuts, f"id {dict(docs.dtypes)[id_col]}, text string, n long, left long, middle long")
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (h3 % 100 >= REWRITTEN), "plain")
            .when(h4 % 100 < SUFFIX_FIRST, "spm").otherwise("psm"))
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), F.col("left")))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, F.col("left") + 1, F.col("middle")))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, F.col("left") + F.col("middle") + 1, F.length(text)))
    is_plain = F.col("form") == "plain"
    return cut.withColumn("form", form).select(
        F.col("id").alias(id_col), "n", "form",
        F.when(~is_plain, F.col("left")).alias("prefix_chars"), F.when(~is_plain, F.col("middle")).alias("middle_chars"),
        F.when(is_plain, text).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle)).alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``, from its form and marks alone."""
    part = lambda mark, before: F.split_part(F.split_part(output, F.lit(mark), F.lit(2)), F.lit(before), F.lit(1))
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
            .otherwise(F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX))))
