"""Judges URLs by a list of host and path rules held in a sorted digest array.

The rules' 64-bit xxhash keys are written in order to one file, with the full
strings beside them, and sent to every executor. Tasks map the file into memory
and look up all candidate keys of a batch, the host's suffixes with the path's
beginnings, by one vectorised binary search. The stored string confirms a hit,
so colliding keys never decide.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

_PARTS = re.compile(r"([^/?#]*)([^?#]*)", re.DOTALL)


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    host, path = _PARTS.match(rest).groups() if found else ("", "")
    return host.encode().lower().decode(), path


def _write_rules(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> str:
    """Sends the sorted keys and their rules to the executors; returns the file's name."""
    keyed = sorted((xxh64_intdigest(rule), rule, verdict) for verdict, rule in dict((r, (v, r)) for v, r in rules).values())
    name = f"url-rules-{uuid.uuid4().hex}.npy"
    path = f"{tempfile.mkdtemp(prefix='url-rules-')}/{name}"
    width = max((len(f"{v} {r}".encode()) for _, r, v in keyed), default=1)
    table = np.array([(k, f"{v} {r}".encode()) for k, r, v in keyed], [("key", "<u8"), ("rule", f"S{width}")])
    np.save(path, table)
    spark.sparkContext.addFile(path)
    return name


def _judge(batches: Iterator[pa.RecordBatch], name: str, lengths: list[int], labels: int, default: str) -> Iterator[pa.RecordBatch]:
    table = np.load(SparkFiles.get(name), mmap_mode="r")
    keys = table["key"]
    for batch in batches:
        hosts, paths, row, tries = [], [], [], []
        for i, url in enumerate(batch["url"].to_pylist()):
            host, path = split_url(url)
            hosts.append(host)
            paths.append(path)
            parts = host.split(".") if host else []
            for k in range(max(0, len(parts) - labels), len(parts)):
                suffix = ".".join(parts[k:])
                found = [suffix + path[:n] for n in lengths if n <= len(path)]
                tries += found
                row += [i] * len(found)
        digests = np.array([xxh64_intdigest(t) for t in tries], np.uint64)
        at = np.searchsorted(keys, digests)
        rules: list[str | None] = [None] * len(batch)
        verdicts = [default] * len(batch)
        for k in np.flatnonzero(at < len(keys)):
            here = at[k]
            while here < len(keys) and keys[here] == digests[k]:
                verdict, rule = bytes(table["rule"][here]).decode().split(" ", 1)
                if rule == tries[k] and len(rule) > len(rules[row[k]] or ""):
                    rules[row[k]], verdicts[row[k]] = rule, verdict
                here += 1
        yield pa.record_batch({"id": batch["id"], "host": pa.array(hosts, pa.string()), "path": pa.array(paths, pa.string()),
                               "rule": pa.array(rules, pa.string()), "verdict": pa.array(verdicts, pa.string())})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per URL: its id, host, path, rule and verdict.

    ``rules`` holds (verdict, host and path) pairs such as ("block",
    "example.com/en/"); the last of two equal rules counts. A rule fits its host
    and all subdomains if the URL's path starts with the rule's; the longest
    that fits decides. Without one, rule is null and verdict ``default``. A null
    URL, or one without ``://``, has an empty host and path, which no rule fits.
    Other columns are ignored; an empty table gives an empty result.
    """
    lengths = sorted({len(rule) - len(split_url(f"://{rule}")[0]) for _, rule in rules})
    labels = max((split_url(f"://{rule}")[0].count(".") + 1 for _, rule in rules), default=0)
    name = _write_rules(pages.sparkSession, rules)
    return pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).mapInArrow(
        lambda it: _judge(it, name, lengths, labels, default),
        f"id {dict(pages.dtypes)[id_col]}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)
