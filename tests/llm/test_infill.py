"""Fill-in-the-middle documents against a plain regular expression."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from marquee.llm import infill

# Made-up fragments: letters, characters of several bytes, and parts of marks.
FRAGMENTS = ["a", "B", "é", "İ", "\n", " ", "😀", "x" * 9, "<", "P>", "<P", "hello", "中", "\0", "."]
TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def by_hand(key, text):
    tokens = TOKEN.findall(text)
    n = len(tokens)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_a_plain_scan(spark):
    draw = random.Random(3)
    texts = [None, "", "<P>a", "x" * 100_000, "é" * 50_001, "ab" * 30_000 + " " + "é" * 9999]
    texts += ["".join(draw.choices(FRAGMENTS, k=draw.choice([1, 2, 30, 500, 5000]))) for _ in range(400)]
    rows = [(k % 390, t, "other") for k, t in enumerate(texts)] + [(None, "no id", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = infill.fill_in_middle(docs).withColumn("again", infill.restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(repr(tuple(r)) for r in got) == sorted(repr((k, *by_hand(k, t or ""), t or "")) for k, t, _ in rows)
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
