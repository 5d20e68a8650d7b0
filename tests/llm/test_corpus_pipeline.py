"""Each pipeline stage on small documents, with null and empty texts, a row without id and a repeated row. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as stages

SYLLABLES = ["ka", "to", "mi", "ren", "sol", "ve", "dar", "lu", "pex", "ti"]


def text(seed: int, n: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n))


GOOD = [(k, text(k)) for k in range(30)]
ODD = [(None, text(900)), (5, text(5)), (40, None), (41, "")]


def run(spark, stage, rows, folder="") -> list:
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_quality_keeps_good_documents(spark):
    junk = [(50, "\n".join(["buy this now today"] * 40)), (51, "too short")]
    assert run(spark, stages.keep_good, GOOD + ODD + junk) == sorted(GOOD + ODD[:2], key=str)


def test_toxic_documents_go(spark, scratch):
    toxic = [(k, text(k, 40) + " grumblefoot " + text(k + 500, 40)) for k in range(100, 180)]
    clean = [(k, text(k)) for k in range(200, 360)]
    labels = [(k, 1, int(k < 200)) for k, _ in toxic + clean]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert run(spark, stages.keep_civil, toxic + clean + ODD, scratch) == sorted(clean + ODD, key=str)


def test_one_of_similar_documents_stays(spark):
    copies = [(60, text(3)), (61, text(4) + " more")]
    assert run(spark, stages.keep_one_of_similar, GOOD + ODD + copies) == sorted(GOOD + ODD, key=str)


def test_repeats_are_cut_from_later_documents(spark):
    shared = text(700, 70)
    first, later = (70, text(701) + " " + shared), (71, shared + " " + text(702))
    odd = [row for row in ODD if row[0] != 5]
    got = run(spark, stages.cut_repeats, [*GOOD, *odd, first, later])
    assert got == sorted([*GOOD, *odd, first, (71, " " + text(702))], key=str)


@pytest.mark.parametrize("rows", [GOOD + [row for row in ODD if row[0] not in (None, 5)], []])
def test_every_document_is_packed(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in stages.pack(spark, docs, "").collect()} == {k for k, _ in rows}
