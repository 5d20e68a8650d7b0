"""Encodes texts into sentence pieces, each tied to its bytes in the original text.

A piece model first rewrites a text by its compiled character map: at every place
the longest entry that fits is replaced. The map is a double-array trie, which is
walked for all places of many texts at once. Blanks become visible marks, and one
mark may open the text. For each byte written, the place of the character it came
from is kept, so that a piece of the rewritten text leads back to the original bytes.
The rewritten text is then split by the model's own merges, with its rewriting
switched off; words met before are looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.llm.batches import sliced
from marquee.llm.spans import Spans, gather
from marquee.llm.words import utf8

BLANK = 0x20
#: The mark that stands for a blank.
MARK = "▁"
_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Bytes of words remembered per task; beyond that all are forgotten together.
MEMORY = 1 << 25
#: Words are encoded this many at a time.
JOINED = 2000
#: Token ids decoded together, at most.
SLICE_IDS = 1 << 20


class Rewritten(NamedTuple):
    data: np.ndarray
    #: The n + 1 offsets of the texts in ``data``.
    rows: np.ndarray
    #: For each byte, where the character it came from begins in the original bytes of all texts.
    origin: np.ndarray


class CharacterMap:
    """A compiled character map: a trie of keys, and their replacements."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4")
        self.replacements = compiled[4 + size:]

    @staticmethod
    def _child_base(unit: np.ndarray) -> np.ndarray:
        return (unit >> np.uint32(10)) << ((unit & np.uint32(1 << 9)) >> np.uint32(6))

    def longest(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and value of the entries that apply, left to right, none overlapping."""
        at = np.flatnonzero(data & 0xC0 != 0x80)
        stop = rows[np.searchsorted(rows, at, "right")]
        first, node = at, np.full(len(at), self._child_base(self.units[:1])[0] if len(self.units) else 0, np.uint32)
        end, value = np.zeros(len(data), np.int64), np.zeros(len(data), np.uint32)
        while len(at) and len(self.units):
            byte = data[at].astype(np.uint32)
            node = node ^ byte
            inside = node < len(self.units)
            unit = self.units[np.where(inside, node, 0)]
            fits = inside & (unit & np.uint32(0x800000FF) == byte)
            first, at, stop, node, unit = first[fits], at[fits] + 1, stop[fits], node[fits], unit[fits]
            node = node ^ self._child_base(unit)
            leaf = unit >> np.uint32(8) & np.uint32(1) == 1
            end[first[leaf]] = at[leaf]
            value[first[leaf]] = self.units[node[leaf]] & np.uint32(0x7FFFFFFF)
            more = at < stop
            first, at, stop, node = first[more], at[more], stop[more], node[more]
        begin = np.flatnonzero(end)
        end = end[begin]
        if (begin[1:] < end[:-1]).any():
            kept, free = [], 0
            for k, (a, b) in enumerate(zip(begin.tolist(), end.tolist(), strict=True)):
                if a >= free:
                    kept.append(k)
                    free = b
            begin, end = begin[kept], end[kept]
        return begin, end, value[begin]

    def __call__(self, data: np.ndarray, rows: np.ndarray) -> Rewritten:
        later = data & 0xC0 == 0x80
        origin = np.maximum.accumulate(np.where(later, 0, np.arange(len(data))))
        begin, end, value = self.longest(data, rows)
        if not len(begin):
            return Rewritten(data, rows, origin)
        texts = [self.replacements[v:self.replacements.index(b"\0", v)] for v in value.tolist()]
        written = np.ones(len(data) + 1, np.int64)
        covered = np.zeros(len(data) + 1, np.int64)
        covered[begin], covered[end] = 1, covered[end] - 1
        covered[begin] = 1 - np.isin(begin, end)
        written[np.cumsum(covered) > 0] = 0
        written[begin] = [len(t) for t in texts]
        written = written[:-1]
        out = np.repeat(data, written)
        replaced = np.zeros(len(data), bool)
        replaced[begin] = True
        out[np.repeat(replaced, written)] = np.frombuffer(b"".join(texts), np.uint8)
        return Rewritten(out, np.concatenate(([0], np.cumsum(written)))[rows], np.repeat(origin, written))


def _without_extra_blanks(text: Rewritten) -> Rewritten:
    """Drops blanks at the beginning of texts and those that follow a blank."""
    data, rows, origin = text
    blank = data == BLANK
    after = np.append(True, blank)
    after[rows] = True
    kept = ~(blank & after[:-1])
    return Rewritten(data[kept], np.concatenate(([0], np.cumsum(kept)))[rows], origin[kept])


def _with_marks(text: Rewritten, opening: bool) -> Rewritten:
    """Blanks as marks, and a mark before every text that is not empty if ``opening``."""
    data, rows, origin = text
    mark = MARK.encode()
    blank, extra = data == BLANK, np.zeros(len(data), np.int64)
    if opening:
        extra[rows[:-1][np.diff(rows) > 0]] = len(mark)
    width = np.where(blank, len(mark), 1) + extra
    end = np.concatenate(([0], np.cumsum(width)))
    out = np.empty(end[-1], np.uint8)
    place = end[:-1] + extra
    out[place] = data
    for k, byte in enumerate(mark):
        out[place[blank] + k] = byte
        out[place[extra > 0] - len(mark) + k] = byte
    return Rewritten(out, end[rows], np.repeat(origin, width))


class PieceEncoder:
    """Splits texts into the pieces of a serialized model, which must encode unknown characters byte by byte."""

    def __init__(self, serialized: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto.FromString(serialized)
        kind = ModelProto.SentencePiece
        if not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must encode unknown characters by bytes and put blanks before words")
        if any(p.type == kind.USER_DEFINED for p in model.pieces):
            raise ValueError("models with pieces defined by hand are not supported")
        self.spec = type(model.normalizer_spec)()
        self.spec.CopyFrom(model.normalizer_spec)
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        self.width = np.array([1 if p.type == kind.BYTE else len(p.piece.encode()) for p in model.pieces], np.int64)
        spec = model.normalizer_spec
        spec.name, spec.precompiled_charsmap = "identity", b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.splitter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.end = self.splitter.eos_id()
        #: If no piece goes on after a word's end, nothing is merged across it, and words can be split one by one.
        self.by_words = all(len(_WORD.findall(p.piece)) < 2 for p in model.pieces)
        self.forget()

    def rewrite(self, data: np.ndarray, rows: np.ndarray) -> Rewritten:
        text = self.map(data, rows)
        if self.spec.remove_extra_whitespaces:
            text = _without_extra_blanks(text)
        return _with_marks(text, self.spec.add_dummy_prefix) if self.spec.escape_whitespaces else text

    def forget(self) -> None:
        self.words, self.held = Spans(), 0
        self.word_ids, self.word_start = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Words between marks are encoded many at a time, as one text."""
        lengths = np.array([len(w.encode()) for w in words], np.int64)
        alone = [k for k, w in enumerate(words) if w[0] != MARK or w[-1] == MARK or not self.by_words]
        groups = [[k] for k in alone]
        joined = np.delete(np.arange(len(words)), alone)
        groups += np.split(joined, range(JOINED, len(joined), JOINED)) if len(joined) else []
        lists = self.splitter.encode(["".join(words[k] for k in g) for g in groups], num_threads=1, return_type="numpy")
        order, ids = np.concatenate([*groups]).astype(np.int64), np.concatenate(lists)
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(lengths[order])) + 1
        found, start = gather(ids, np.concatenate(([0], ends)), np.argsort(order))
        self.word_ids = np.concatenate((self.word_ids, found))
        self.word_start = np.concatenate((self.word_start, self.word_start[-1] + start[1:]))
        self.held += int(lengths.sum())

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of rewritten texts in a row, and the n + 1 offsets of the texts."""
        if self.held > MEMORY:
            self.forget()
        codes, counts = [np.zeros(0, np.int64)], [0]
        for text in texts:
            words = _WORD.findall(text) if self.by_words else [text] * bool(text)
            codes.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
            counts.append(len(words))
        if self.words.new:
            self.learn(self.words.new)
            self.words.new.clear()
        ids, ends = gather(self.word_ids, self.word_start, np.concatenate(codes))
        return ids, ends[np.cumsum(counts)]

    def __call__(self, column: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Per text, the ids of its pieces and the end id; and the first original byte of each."""
        data, rows = utf8(column)
        text = self.rewrite(data, rows)
        whole = text.data.tobytes()
        texts = [whole[a:b].decode() for a, b in zip(text.rows[:-1].tolist(), text.rows[1:].tolist(), strict=True)]
        ids, ends = self.split([t.rstrip(MARK) for t in texts] if self.spec.remove_extra_whitespaces else texts)
        counts, ends = np.diff(ends), ends[1:]
        written = np.concatenate(([0], np.cumsum(self.width[ids])))
        begin = written[:-1] + np.repeat(text.rows[:-1] - written[ends - counts], counts)
        begin = text.origin[begin] - np.repeat(rows[:-1], counts)
        offsets = pa.array(np.concatenate(([0], ends + np.arange(1, len(ends) + 1))), pa.int32())
        return (pa.ListArray.from_arrays(offsets, pa.array(np.insert(ids, ends, self.end), pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(np.insert(begin, ends, np.diff(rows)), pa.int32())))


def read_model(path: str) -> bytes:
    """A serialized piece model, read where this is called; tasks get its content, not its path."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ids and starts.

    ids holds the pieces of the whole text and the model's end id; starts, for each
    of them, its first byte in the original text in UTF-8, so that piece k spans
    the bytes from starts[k] to starts[k + 1]. The bytes of a character outside the
    vocabulary share its beginning. Null and empty texts have the end id alone.
    Repeated ids keep their rows. Other columns are ignored; an empty table gives
    an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        for batch in sliced(batches, "text"):
            ids, starts = encoder(batch["text"])
            yield pa.record_batch({"id": batch["id"], "ids": ids, "starts": starts})

    return docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text").mapInArrow(
        run, f"id {dict(docs.dtypes)[id_col]}, ids array<int>, starts array<int>").withColumnRenamed("id", id_col)


def decode(table: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``table`` with the text that its ids stand for in ``text_col``, in place of a column of that name.

    Null and empty lists give an empty text; null ids and ids outside the vocabulary are errors.
    """
    shared = table.sparkSession.sparkContext.broadcast(model)
    table = table.drop(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        decoder = SentencePieceProcessor(model_proto=shared.value)
        for batch in sliced(batches, ids_col, limit=SLICE_IDS):
            lists = batch[ids_col]
            ids = lists.flatten().to_numpy(zero_copy_only=False).tolist()
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            texts = decoder.decode([ids[a:b] for a, b in zip([0, *ends], ends, strict=False)], num_threads=1)
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text_col])

    return table.mapInArrow(run, T.StructType([*table.schema.fields, T.StructField(text_col, T.StringType())]))
