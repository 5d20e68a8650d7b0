"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

Every task splits its texts into pieces and keeps the pieces it has met. New
pieces enter a DuckDB table with one row per token position, first one token
per byte. A recursive query joins neighbouring tokens to the merge table and
contracts each piece's leftmost pair of minimum rank until no pair merges. For
long pieces one step also contracts the pair's repeats that do not overlap, so
runs of thousands of equal characters take few steps. Decoding joins ids to the
vocabulary and concatenates their bytes in order.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.llm.spans import Spans, gather

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Spans are remembered up to this many per task, then forgotten together.
MEMORY = 600_000
LONG_BYTES = 128
BATCH_ROWS = 1000
#: Single spaces between other characters always start a piece.
_GAP = re.compile(r"(?<=\S) (?=\S)")
_WIDE = re.compile(r"\s\s|\A\s|\s\Z")

_MERGES = """
CREATE TABLE merges AS
SELECT a.id::BIGINT * 4294967296 + b.id AS pair, v.id AS merged
FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) v
JOIN vocabulary a ON a.hex = v.hex[:v.cut]
JOIN vocabulary b ON b.hex = v.hex[v.cut + 1:]
"""

_ENCODE = """
WITH RECURSIVE steps AS (
    SELECT piece, pos, token, false AS done FROM start
    UNION ALL (
        WITH pairs AS (
            SELECT piece, pos, token, lag(pos, 1, -1) OVER w AS before, lead(piece) OVER w AS beside, lead(token) OVER w AS next
            FROM steps WHERE NOT done WINDOW w AS (ORDER BY pos)
        ), best AS (
            SELECT piece, min(merged::BIGINT * 4294967296 + pos) AS first
            FROM pairs JOIN merges ON pair = token::BIGINT * 4294967296 + next
            WHERE beside = piece GROUP BY piece
        )
        SELECT p.piece, p.pos, CASE WHEN first % 4294967296 = p.pos THEN (first // 4294967296)::INTEGER ELSE token END, first IS NULL
        FROM pairs p LEFT JOIN best USING (piece) WHERE first % 4294967296 IS DISTINCT FROM before
    )
)
SELECT piece, token FROM steps WHERE done ORDER BY pos
"""

_ENCODE_LONG = """
WITH RECURSIVE steps AS (
    SELECT piece, pos, token, false AS done FROM start
    UNION ALL
    SELECT piece, pos, CASE WHEN contract THEN merged ELSE token END, best IS NULL
    FROM (
        SELECT *, coalesce(lag(contract) OVER (PARTITION BY piece ORDER BY pos), false) AS swallowed
        FROM (
            SELECT *, coalesce(merged = best, false) AND (turn - coalesce(max(CASE WHEN merged = best THEN NULL ELSE turn END)
                OVER (PARTITION BY piece ORDER BY pos), 0)) % 2 = 1 AS contract
            FROM (
                SELECT p.*, m.merged, min(m.merged) OVER (PARTITION BY piece) AS best
                FROM (
                    SELECT piece, pos, token, lead(token) OVER w AS next, row_number() OVER w AS turn
                    FROM steps WHERE NOT done WINDOW w AS (PARTITION BY piece ORDER BY pos)
                ) p LEFT JOIN merges m ON m.pair = p.token::BIGINT * 4294967296 + p.next
            )
        )
    ) WHERE NOT swallowed
)
SELECT piece, token FROM steps WHERE done ORDER BY pos
"""

_DECODE = """
SELECT doc, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes
FROM (SELECT doc, pos, id FROM tokens) JOIN vocabulary USING (id) GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (one base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _database(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB"})
    vocabulary = pa.table({"id": pa.array(ranks.values(), pa.int32()), "hex": [t.hex().upper() for t in ranks]})
    db.register("given", vocabulary)
    db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
    return db


class _Encoder:
    """Ids of texts, by the spans between single spaces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self.db = _database(ranks)
        self.db.execute(_MERGES)
        self.ranks, self.pieces = ranks, regex.compile(pattern).findall
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.forget()

    def forget(self) -> None:
        self.spans = Spans()
        self.ids, self.start = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and the n + 1 offsets of the pieces."""
        rank = np.array([self.ranks.get(p, -1) for p in pieces], np.int32)
        whole, lengths = rank >= 0, np.array([len(p) for p in pieces], np.int64)
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), np.where(whole, 0, lengths))
        token = self.byte[np.frombuffer(b"".join(p for p, w in zip(pieces, whole, strict=True) if not w), np.uint8)]
        long = lengths[piece] >= LONG_BYTES
        whose, ids = [np.flatnonzero(whole)], [rank[whole]]
        for query, part in ((_ENCODE, ~long), (_ENCODE_LONG, long)):
            if part.any():
                self.db.register("start", pa.table({"piece": piece[part], "pos": np.arange(part.sum(), dtype=np.int32), "token": token[part]}))
                out = self.db.sql(query).to_arrow_table()
                self.db.unregister("start")
                whose.append(out["piece"].to_numpy())
                ids.append(out["token"].to_numpy())
        whose, ids = np.concatenate(whose), np.concatenate(ids)
        order = np.argsort(whose, kind="stable")
        return ids[order], np.searchsorted(whose[order], np.arange(len(pieces) + 1))

    def learn(self, spans: list[str]) -> None:
        """Spans that open a text are marked by a leading space; the others follow one in the text."""
        pieces, counts, found = Spans(), [], []
        for span in spans:
            split = self.pieces(span[1:] if span[:1] == " " else " " + span)
            found.extend(map(pieces.__getitem__, split))
            counts.append(len(split))
        ids, start = self.merge([p.encode() for p in pieces.new])
        ids, ends = gather(ids, start, np.array(found, np.int64))
        ends = ends[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
        self.ids = np.concatenate((self.ids, ids))
        self.start = np.concatenate((self.start, self.start[-1] + ends[1:]))

    def __call__(self, texts: list[str | None]) -> pa.ListArray:
        if len(self.spans) > MEMORY:
            self.forget()
        number, words = self.spans.__getitem__, [0]
        codes = []
        for text in texts:
            text = text or ""
            spans = _GAP.split(text) if _WIDE.search(text) else text.split(" ")
            spans[0] = " " + spans[0]
            codes.append(np.fromiter(map(number, spans), np.int64, len(spans)))
            words.append(words[-1] + len(spans))
        if self.spans.new:
            self.learn(self.spans.new)
            self.spans.new.clear()
        ids, ends = gather(self.ids, self.start, np.concatenate(codes))
        return pa.ListArray.from_arrays(pa.array(ends[words], pa.int32()), pa.array(ids))


def _batches(batch: pa.RecordBatch, rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids", pattern: str = SPLIT) -> DataFrame:
    """``docs`` with the token ids of every whole text in ``ids_col`` in place of the text.

    Each match of ``pattern`` is encoded separately; there are no special
    tokens. Null and empty texts give an empty list. An empty table stays empty.
    ``ids_col`` must not name another column of ``docs``.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    at = docs.columns.index(text_col)
    kept = [f for f in docs.schema.fields if f.name != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(ranks.value, pattern)
        for batch in batches:
            for part in _batches(batch):
                ids = encoder(part.column(at).to_pylist())
                rest = [c for k, c in enumerate(part.columns) if k != at]
                yield pa.record_batch([*rest, ids], names=[*(f.name for f in kept), ids_col])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode(table: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``table`` with the bytes that its token ids stand for in ``bytes_col``.

    Null and empty lists give no bytes. Ids outside the vocabulary, and null
    ids, raise an error.
    """
    ranks = table.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    at = table.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        db = _database(ranks.value)
        size = len(ranks.value)
        for batch in batches:
            for part in _batches(batch):
                lists = part.column(at)
                lengths = lists.value_lengths().fill_null(0).to_numpy()
                ids = lists.flatten()
                if ids.null_count or (len(ids) and not 0 <= pc.min(ids).as_py() <= pc.max(ids).as_py() < size):
                    raise ValueError("token ids outside the vocabulary")
                db.register("tokens", pa.table({"doc": np.repeat(np.arange(len(part)), lengths), "pos": np.arange(len(ids)), "id": ids}))
                found = db.sql(_DECODE).to_arrow_table()
                db.unregister("tokens")
                out = [b""] * len(part)
                for doc, text in zip(found["doc"].to_pylist(), found["bytes"].to_pylist(), strict=True):
                    out[doc] = text
                yield pa.record_batch([*part.columns, pa.array(out, pa.binary())], names=[*part.schema.names, bytes_col])

    return table.mapInArrow(run, T.StructType([*table.schema.fields, T.StructField(bytes_col, T.BinaryType())]))
