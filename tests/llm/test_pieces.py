"""Sentence pieces: the library's ids and offsets, with and without a character map."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from marquee.llm import pieces

# Made-up fragments: combining and compatibility characters, blanks of several kinds, marks, control names.
FRAGMENTS = ["a", "B", "é", "é", "İ", "\n", " ", "  ", "😀", "ﬁ", "①", "　", "hello", " the", "中", "\0", "ﾊﾞ", "▁", "<s>", "가", "½", "\t"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts() -> list[str]:
    draw = random.Random(4)
    return ["", " ", "▁", "   ", "x" * 5000, *("".join(draw.choices(FRAGMENTS, k=draw.choice([1, 3, 30, 300]))) for _ in range(500))]


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [False, True])
def test_ids_and_places_equal_the_library(model, texts, rule, squeeze):
    proto = ModelProto.FromString(model)
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    if rule:
        given = ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = given.normalizer_spec.precompiled_charsmap
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    ids, starts = pieces.PieceEncoder(proto.SerializeToString())(pa.array(texts))
    for text, got, begins in zip(texts, ids.to_pylist(), starts.to_pylist(), strict=True):
        want = library.encode(text, return_type="offset_mapping", return_bytes=True)
        assert got == [*want["ids"], library.eos_id()], text
        assert begins == [*(a for a, _ in want["offsets"]), len(text.encode())], text


def test_documents_come_back(spark, model, texts):
    rows = [(1, None, "x"), (1, "same id", "y"), (None, "no id", "z"), *((k, t, "") for k, t in enumerate(texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    library = SentencePieceProcessor(model_proto=model)
    got = pieces.decode(pieces.encode(docs, model), model)
    assert got.columns == ["doc_id", "ids", "starts", "decoded"]
    want = sorted(repr((k, library.encode(t or "", add_eos=True))) for k, t, _ in rows)
    found = got.collect()
    assert sorted(repr((r.doc_id, r.ids)) for r in found) == want
    assert all(r.decoded == library.decode(r.ids) for r in found)
    assert pieces.decode(pieces.encode(docs.limit(0), model), model).count() == 0
