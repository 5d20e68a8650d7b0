"""Tags toxic words with a linear-chain conditional random field.

Only whole documents are labelled, so token labels are derived first: the word
beginnings that explain the most toxic training documents and hardly occur in
clean ones mark the toxic tokens. The field then learns weights for words, their
beginnings and the changes between toxic and ordinary tokens. Forward and
backward passes give each token's probability; together, and calibrated on
the training documents, they score the document, and likely tokens form the spans.
Every word of every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import sliced
from marquee.llm.words import WordHasher, character_offsets, utf8

#: At most so many labelled documents of each class are learned from, chosen by a hash of their id.
TRAINING_TOXIC, TRAINING_CLEAN = 1000, 2000
#: Bytes of the word beginnings used besides the whole word.
PREFIXES = (3, 4, 5, 6, 7, 8, 10)
SLOT_BITS = 20
#: A chain ends with a sentence or a line, or after so many words.
CHAIN_WORDS = 64
TRAINING_SLICE = 1 << 19
STEPS, RATE, DECAY = 80, 0.3, 1e-4


class Tagger(NamedTuple):
    weights: np.ndarray
    bias: float
    change: np.ndarray
    scale: tuple[float, float]


class Tokens(NamedTuple):
    slots: np.ndarray
    chain: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray


def _read(column: pa.Array, hasher: WordHasher) -> Tokens:
    """Feature slots of every word (one row per kind of feature), the n + 1 offsets of the chains, and the words' places."""
    words, start, end, rows, heads = hasher(column, PREFIXES)
    data, _ = utf8(column)
    slots = np.empty((1 + len(heads), len(words)), np.int32)
    for row, hashes in zip(slots, (words, *heads), strict=True):
        row[:] = np.where(hashes == 0, 0, (hashes >> np.uint64(64 - SLOT_BITS)) | np.uint64(1))
    stops = np.isin(data, list(b".!?"))[end - 1] | (np.append(data, 10)[end] == 10) if len(end) else np.zeros(0, bool)
    first = np.zeros(len(words) + 1, bool)
    first[rows] = first[0] = first[-1] = True
    first[1:] |= stops
    begins = np.flatnonzero(first)
    pieces = -(-np.diff(begins) // CHAIN_WORDS)
    chain = np.repeat(begins[:-1], pieces) + CHAIN_WORDS * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return Tokens(slots, np.append(chain, len(words)), start, end, rows)


def _read_slices(table: pa.Table) -> Tokens:
    """The tokens of many texts, read slice by slice: only their features are held, not what finding them takes."""
    hasher = WordHasher()
    parts = [_read(batch["text"], hasher) for batch in sliced(table.to_batches(), "text", limit=TRAINING_SLICE)]
    sizes = np.cumsum([0, *(p.slots.shape[1] for p in parts)])
    joined = lambda lists: np.concatenate([*(x[:-1] + at for x, at in zip(lists, sizes[:-1], strict=True)), sizes[-1:]])
    place = lambda k: np.concatenate([p[k] for p in parts])
    return Tokens(np.concatenate([p.slots for p in parts], axis=1), joined([p.chain for p in parts]), place(2), place(3), joined([p.rows for p in parts]))


def _passes(emission: np.ndarray, chain: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of toxic against ordinary from the tokens up to each one, and from those after it."""
    e = np.exp(change)
    before, after = emission.copy(), np.zeros_like(emission)
    lengths = np.diff(chain)
    order = np.argsort(-lengths, kind="stable")
    first, last, lengths = chain[:-1][order], chain[1:][order] - 1, lengths[order]
    for t in range(1, int(lengths[0]) if len(lengths) else 0):
        n = np.searchsorted(-lengths, -t)
        at = first[:n] + t
        odds = np.exp(np.clip(before[at - 1], -30, 30))
        before[at] += np.log((odds * e[1, 1] + e[0, 1]) / (odds * e[1, 0] + e[0, 0]))
        at = last[:n] - t
        odds = np.exp(np.clip(emission[at + 1] + after[at + 1], -30, 30))
        after[at] = np.log((odds * e[1, 1] + e[1, 0]) / (odds * e[0, 1] + e[0, 0]))
    return before, after


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _emission(slots: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    total = np.full(slots.shape[1], bias)
    for row in slots:
        total += weights[row]
    return total


def _marks(tokens: Tokens, toxic: np.ndarray) -> np.ndarray:
    """Which tokens of toxic documents are toxic: those with a feature that these
    documents share by more than chance, then those that explain most of the documents left."""
    kind = np.uint32 if len(toxic) < 1 << 32 - SLOT_BITS else np.int64
    doc = np.repeat(np.arange(len(toxic), dtype=kind), np.diff(tokens.rows))
    pairs = np.zeros(0, kind)
    for row in tokens.slots:
        pairs = np.union1d(pairs, doc << kind(SLOT_BITS) | row.astype(kind))
    doc_of, slot = pairs >> kind(SLOT_BITS), pairs & kind((1 << SLOT_BITS) - 1)
    clean = np.bincount(slot[~toxic[doc_of]], minlength=1 << SLOT_BITS)
    clean[0] = len(pairs)
    doc_of, slot = doc_of[toxic[doc_of]], slot[toxic[doc_of]]
    gain = np.bincount(slot, minlength=1 << SLOT_BITS) - 10 * clean
    chance = np.log(len(np.unique(slot)) + 1) + 3
    chosen = [*np.flatnonzero(gain * -np.log(max(0.05, toxic.mean())) > chance)]
    while True:
        left = ~np.isin(doc_of, doc_of[np.isin(slot, chosen)])
        doc_of, slot = doc_of[left], slot[left]
        gain = np.bincount(slot, minlength=1 << SLOT_BITS) - 10 * clean
        if gain.max() < 4:
            break
        chosen.append(int(gain.argmax()))
    return np.isin(tokens.slots, chosen).any(0) & toxic[doc]


def _fit(tokens: Tokens, toxic: np.ndarray) -> Tagger:
    marks = _marks(tokens, toxic).astype(float)
    chains = np.add.reduceat(marks, tokens.chain[:-1]) > 0 if len(marks) else np.zeros(0, bool)
    chains |= np.arange(len(chains)) % 20 == 0
    lengths = np.diff(tokens.chain)
    used = np.repeat(chains, lengths)
    slots, y = tokens.slots[:, used], marks[used]
    chain = np.concatenate(([0], np.cumsum(lengths[chains])))
    inner = np.ones(len(y), bool)
    inner[chain[:-1][chain[:-1] < len(y)]] = False
    right = np.flatnonzero(inner)
    known, ids = np.unique(slots, return_inverse=True)
    ids = ids.reshape(slots.shape)
    theta = np.zeros(len(known) + 5)
    theta[-5] = -3.0
    square = np.full(len(theta), 1e-8)
    for _ in range(STEPS if len(y) else 0):
        weights, change = np.where(known == 0, 0, theta[:-5]), theta[-4:].reshape(2, 2)
        emission = _emission(ids, weights, theta[-5])
        before, after = _passes(emission, chain, change)
        error = y - _sigmoid(before + after)
        step = np.append(sum(np.bincount(row, error, len(known)) for row in ids), [error.sum(), 0, 0, 0, 0])
        follow = emission[right] + after[right]
        joint = np.exp(np.clip(np.stack([i * before[right - 1] + change[i, j] + j * follow for i in (0, 1) for j in (0, 1)]), -60, 60))
        pair = 2 * y[right - 1] + y[right]
        step[-4:] = np.bincount(pair.astype(int), minlength=4) - (joint / joint.sum(0)).sum(1)
        step -= DECAY * len(y) * theta / 10
        square += step * step
        theta += RATE * step / np.sqrt(square)
    weights = np.zeros(1 << SLOT_BITS)
    weights[known] = theta[:-5]
    weights[0] = 0
    return Tagger(weights.astype(np.float32), float(theta[-5]), theta[-4:].reshape(2, 2), (1.0, 0.0))


def _tag(tokens: Tokens, tagger: Tagger) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and the log of the sum of their fourth powers per document.

    The power keeps thousands of ordinary words from adding up to a toxic one."""
    before, after = _passes(_emission(tokens.slots, tagger.weights, tagger.bias), tokens.chain, tagger.change)
    toxic = _sigmoid(before + after)
    total = np.concatenate(([0.0], np.cumsum(toxic**4)))[tokens.rows]
    return toxic, np.log(np.maximum(np.diff(total), 0) + 1e-3)


def learn_tagger(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Tagger:
    """A tagger from the documents that ``labels`` names (1 toxic, 0 clean; other labels and documents without text are left out).

    It learns from TRAINING_TOXIC and TRAINING_CLEAN documents at most. They are
    chosen by id, so that only their texts are fetched. One task learns from them;
    only the weights reach the driver. Without toxic examples every document scores low.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label in (0, 1)")
    present = known.join(texts.select("id"), "id", "left_semi")
    part = lambda label, n: present.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(n)
    chosen = part(1, TRAINING_TOXIC).unionByName(part(0, TRAINING_CLEAN))
    sample = texts.join(F.broadcast(chosen), "id").select("text", "label", F.monotonically_increasing_id().alias("place"))
    learned = sample.repartition(1).sortWithinPartitions("place").mapInArrow(_learn, "weights binary, numbers array<double>").first()
    if learned is None:
        return Tagger(np.zeros(1 << SLOT_BITS, np.float32), -9.0, np.zeros((2, 2)), (1.0, 0.0))
    bias, *change, slope, level = learned["numbers"]
    return Tagger(np.frombuffer(learned["weights"], np.float32), bias, np.reshape(change, (2, 2)), (slope, level))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the weights and the other numbers of a tagger learned from all rows; none without toxic examples."""
    rows = list(batches)
    sample = pa.Table.from_batches(rows) if rows else None
    toxic = sample["label"].to_numpy().astype(bool) if rows else np.zeros(0, bool)
    if not toxic.any():
        return
    tokens = _read_slices(sample)
    tagger = _fit(tokens, toxic)
    _, evidence = _tag(tokens, tagger)
    scale = np.array([1.0, 0.0])
    x = np.stack((evidence, np.ones(len(evidence))))
    for _ in range(30):
        p = _sigmoid(scale @ x)
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.1 * np.eye(2), x @ (toxic - p) - 0.1 * scale)
        scale = scale + np.clip(step, -0.5, 0.5)
    numbers = [tagger.bias, *tagger.change.ravel().tolist(), *scale.tolist()]
    yield pa.record_batch({"weights": pa.array([tagger.weights.tobytes()], pa.binary()), "numbers": pa.array([numbers])})


def _score(batches: Iterator[pa.RecordBatch], tagger) -> Iterator[pa.RecordBatch]:
    hasher, model = WordHasher(), Tagger(*tagger.value)
    for batch in sliced(batches, "text"):
        tokens = _read(batch["text"], hasher)
        toxic, evidence = _tag(tokens, model)
        chars, base = character_offsets(batch["text"])
        hit = np.flatnonzero(toxic >= 0.5)
        doc = np.searchsorted(tokens.rows, hit, "right") - 1
        origin = base[doc]
        spans = pa.StructArray.from_arrays(
            [pa.array(chars[tokens.start[hit]] - origin), pa.array(chars[tokens.end[hit]] - origin)], ["start", "end"])
        ends = np.searchsorted(hit, tokens.rows).astype(np.int32)
        yield pa.record_batch({
            "id": batch["id"], "score": _sigmoid(model.scale[0] * evidence + model.scale[1]),
            "spans": pa.ListArray.from_arrays(pa.array(ends), spans),
        })


def tag_documents(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, score and spans.

    score is the probability that the document is toxic. spans lists start and
    end, in characters, of each toxic word. Null and empty texts have no spans
    and a low score. Repeated ids keep their rows. Other columns are ignored; an
    empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(tuple(tagger))
    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda it: _score(it, model), f"id {kind}, score double, spans array<struct<start: long, end: long>>"
    ).withColumnRenamed("id", id_col)
