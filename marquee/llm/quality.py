"""Keeps documents that are probably of good quality, by rules that vote or abstain.

Each rule looks at counts of the whole text. Rules for a fault vote against the
documents that show it and abstain on the others; one rule votes for documents
that are clean by every count. No labels are needed: expectation-maximisation
over the table of vote patterns estimates how accurate each rule's votes are, and
Bayes' rule turns a document's votes into the probability that it is good.
Everything is built from column functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

BLANKS = " \t\n\x0b\f\r"
ROUNDS = 25
#: fault: the largest share in a clean document, and the smallest that a rule votes against.
FAULTS = {
    "symbols": (0.05, 0.25),
    "duplicate_lines": (0.1, 0.4),
    "repeated_words": (0.2, 0.5),
    "shouting": (0.05, 0.3),
    "separators": (0.05, 0.25),
    "odd_word_length": (0.0, 1.0),
}
RULES = (*FAULTS, "clean")
#: Before any document is seen: the share of good documents, and how often a rule votes on good and on bad ones.
GOOD_SHARE = 0.9
FAULT_RATES, CLEAN_RATES = (0.005, 0.25), (0.9, 0.05)
#: Good and bad documents, each, that the first guess counts for.
WEIGHT = 20
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""

    def covered(windows: Column) -> Column:
        bits = F.length(F.bin(F.size(windows)))
        shift = lambda name, value: F.call_function(name, value, bits)
        keyed = F.sort_array(F.transform(windows, lambda x, i: shift("shiftleft", x).bitwiseOR(i.cast("long"))))
        place = lambda x: x.bitwiseAND(shift("shiftleft", F.lit(1).cast("long")) - 1)
        again = lambda s: F.filter(s, lambda x, i: F.coalesce(shift("shiftright", F.get(s, i - 1)) == shift("shiftright", x), F.lit(False))
                                   | F.coalesce(shift("shiftright", F.get(s, i + 1)) == shift("shiftright", x), F.lit(False)))
        at = _let(keyed, lambda s: F.sort_array(F.transform(again(s), place)))
        width = lambda p: F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3).cast("long"))))
        return _let(at, lambda p: F.aggregate(width(p), F.lit(0).cast("long"), lambda a, x: a + x))

    def windows(h: Column) -> Column:
        runs = F.transform(F.slice(h, 1, F.size(h) - 2), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)))
        return _let(runs, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(_let(hashes, windows))


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every whole text, one row per document.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in three-word windows that occur twice or more), n_lines, n_shouts
    (exclamation marks) and n_separators (words that are a bar). A null text
    counts as empty.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(body, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = docs.select(
        F.col(id_col),
        _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                       (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("x"),
        F.regexp_count(body, F.lit("!")).cast("long").alias("n_shouts"),
        F.regexp_count(body, F.lit(r"\|")).cast("long").alias("n_separators"),
    )
    return counted.select(id_col, "w.n_words", "w.word_chars", "n_symbols", "x.n_dup_lines", "w.n_repeat_words",
                          "x.n_lines", "n_shouts", "n_separators")


def _votes() -> list[Column]:
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    length = share("word_chars", "n_words")
    signals = {
        "symbols": share("n_symbols", "n_words"),
        "duplicate_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "shouting": share("n_shouts", "n_words"),
        "separators": share("n_separators", "n_words"),
        "odd_word_length": F.when(length.between(3, 12), 0.0).when(length.between(2, 20), 0.5).otherwise(1.0),
    }
    against = [F.when(signals[r] >= bad, 0).alias(r) for r, (_, bad) in FAULTS.items()]
    clean = reduce(Column.__and__, (signals[r] <= most for r, (most, _) in FAULTS.items()))
    return [*against, F.when(clean, 1).alias("clean")]


def _probability(share: float, rates: dict[str, tuple[float, float]]) -> Column:
    """Probability that a document is good, given the share of good ones and how often each rule
    votes on good and on bad documents. A rule that abstains says nothing."""
    odds = F.lit(math.log(share / (1 - share)))
    for rule, (good, bad) in rates.items():
        odds = odds + F.when(F.col(rule).isNotNull(), math.log(good / bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def rule_rates(votes: DataFrame, rounds: int = ROUNDS) -> tuple[float, dict[str, tuple[float, float]]]:
    """The share of good documents, and how often each rule votes on good and on bad ones.

    ``votes`` has one column per rule, null where it abstains. Its patterns, at
    most 2 to the number of rules, are all that expectation-maximisation reads.
    """
    patterns = votes.groupBy(*RULES).agg(F.count(F.lit(1)).alias("n")).coalesce(1).checkpoint()
    first = {r: CLEAN_RATES if r == "clean" else FAULT_RATES for r in RULES}
    share, rates = GOOD_SHARE, first
    for _ in range(rounds):
        good = F.col("n") * _probability(share, rates)
        sides = {"good": good, "bad": F.col("n") - good}
        total = lambda value, name: F.coalesce(F.sum(value), F.lit(0.0)).alias(name)
        sums = patterns.agg(*(total(v, k) for k, v in sides.items()),
                            *(total(F.when(F.col(r).isNotNull(), v), f"{r}_{k}") for r in RULES for k, v in sides.items())).first()
        new = {r: tuple((sums[f"{r}_{k}"] + WEIGHT * guess) / (sums[k] + WEIGHT) for k, guess in zip(sides, first[r], strict=True)) for r in RULES}
        moved = max(abs(a - b) for r in RULES for a, b in zip(new[r], rates[r], strict=True))
        share = (sums["good"] + WEIGHT * GOOD_SHARE) / (sums["good"] + sums["bad"] + WEIGHT)
        rates = new
        if moved < 1e-4:
            break
    return share, rates


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the counts of ``text_counts``, base_failed, quality and kept.

    base_failed marks fewer than MIN_WORDS words, or over MAX_REPEATED_PERCENT
    hundredths of words in repeated windows. quality is the probability that the
    document is good; kept is true from a half on unless base_failed. Null and
    empty texts fail. Repeated ids keep their rows. Other columns are ignored;
    an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    counts = text_counts(docs, id_col, text_col).checkpoint()
    share, rates = rule_rates(counts.where(F.col("n_words") >= MIN_WORDS).select(*_votes()))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        counts.select("*", *_votes()).withColumn("quality", _probability(share, rates)).withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).select(*counts.columns, "base_failed", "quality", "kept")
    )
