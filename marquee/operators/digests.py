"""Content digests and repeated-content detection.

Two notions of "same content":

* Pages: the feed and the ordered list of records, each compared as a JSON
  value (object key order, white space and number spelling do not matter; text
  does). A small Arrow-batched helper canonicalizes each page's record list and
  hashes it, since no built-in expression normalizes number spellings.
* Landed files: the multiset of their rows over the content columns. Each row
  is hashed from its JSON form (NULLs and NaN compare equal, field names keep
  ('a', NULL) apart from (NULL, 'a')), and the hashes are summed per file, an
  order-insensitive fingerprint that partial aggregation computes map-side.

The first occurrence of each content is found with one aggregate per content
key and an equi-join back, so a content repeated many times is never gathered
into one task.
"""

from __future__ import annotations

import hashlib
import json
import sys
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from marquee.functions import derive

# Code of this module runs in executor Python workers; ship it with the task
# by value so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Integers with more digits than this are compared as decimals, digit by digit.
LONGEST_INTEGER = 300


def canonical_json(value) -> str:
    """One text per JSON value: sorted keys, no white space, one spelling per number."""
    if isinstance(value, dict):
        return "{" + ",".join(
            json.dumps(k, ensure_ascii=False) + ":" + canonical_json(value[k]) for k in sorted(value)
        ) + "}"
    if isinstance(value, list):
        return "[" + ",".join(canonical_json(v) for v in value) + "]"
    if isinstance(value, Decimal):
        sign, digits, exponent = value.as_tuple()
        text = "".join(map(str, digits)).lstrip("0")
        kept = text.rstrip("0")
        return f"{'-' * sign}{kept}e{exponent + len(text) - len(kept)}" if kept else "0"
    return json.dumps(value, ensure_ascii=False)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


class _NotExact(ValueError):
    """A number that has no exact int or float twin; the page takes the slow path."""


def _short_integer(text: str) -> int:
    if len(text.lstrip("-")) > LONGEST_INTEGER:
        raise _NotExact(text)
    return int(text)


def _exact_number(text: str):
    # One Python value per JSON number: integral values become ints, others the
    # float whose shortest repr is that number; anything else is not exact.
    d = Decimal(text)
    if d.is_zero():
        return 0
    if abs(d.adjusted()) >= LONGEST_INTEGER:
        raise _NotExact(text)
    if d == d.to_integral_value():
        return int(d)
    f = float(d)
    if Decimal(repr(f)) != d:
        raise _NotExact(text)
    return f


def canonical_items_digest(body: str | None, feed: str | None) -> str | None:
    """SHA-256 of the canonical JSON of a page's record list, or None without records.

    The common path parses numbers straight to exact ints and floats and lets
    the C encoder sort keys; a page with a number no float can hold exactly is
    canonicalized by the exact (slower) path.
    """
    if body is None or feed is None:
        return None
    try:
        try:
            page = json.loads(body, parse_constant=_reject_constant, parse_float=_exact_number,
                              parse_int=_short_integer)
            exact = None
        except _NotExact:
            page = json.loads(body, parse_constant=_reject_constant, parse_float=Decimal, parse_int=Decimal)
            exact = True
    except ValueError:
        return None
    if not isinstance(page, dict):
        return None
    embedded = page.get("_embedded")
    items = embedded.get(feed) if isinstance(embedded, dict) else None
    if not isinstance(items, list) or not items:
        return None
    if exact:
        text = canonical_json([feed, items])
    else:
        text = json.dumps([feed, items], sort_keys=True, ensure_ascii=False, separators=(",", ":"))
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


@arrow_udf(StringType())
def _page_digest_udf(body: pa.Array, feed: pa.Array) -> pa.Array:
    # One page at a time becomes Python text; the others stay in their batch.
    return pa.array([canonical_items_digest(b.as_py(), f.as_py()) for b, f in zip(body, feed)], pa.string())


def page_content_digest(body="body", feed="feed") -> Column:
    """Digest of a page's feed and ordered record list (NULL without records)."""
    b = F.col(body) if isinstance(body, str) else body
    f = F.col(feed) if isinstance(feed, str) else feed
    return _page_digest_udf(b, f)


def first_of_content(df: DataFrame, id_col: str, content_col: str, order_col: Column,
                     first_alias: str) -> DataFrame:
    """Adds ``first_alias``: the id of the earliest row (by ``order_col``) with the same content."""
    firsts = df.groupBy(F.col(content_col).alias("__content")).agg(
        F.min_by(F.col(id_col), order_col).alias(first_alias)
    )
    return df.join(firsts, F.col(content_col) == F.col("__content")).drop("__content")


def page_digests(pages: DataFrame) -> DataFrame:
    """(page_id, crawl_id, feed, fetched_at, digest) of usable pages with records."""
    from marquee.sources.pages import classify_responses

    valid = classify_responses(pages).where("is_valid")
    return valid.select(
        "page_id", "crawl_id", "feed", "fetched_at", page_content_digest().alias("digest")
    ).where(F.col("digest").isNotNull())


def duplicate_pages(spark, pages: DataFrame) -> DataFrame:
    """Per usable page with records: the earliest page with the same content and a repeat flag.

    The digests are materialized once (bodies are read and hashed one time),
    then the first page per content is an aggregate joined back.
    """
    from marquee.session import materialize

    digested = materialize(spark, page_digests(pages))
    flagged = first_of_content(
        digested, "page_id", "digest", F.struct("fetched_at", "page_id"), "first_page_id"
    )
    return flagged.select(
        "page_id", "first_page_id", (F.col("first_page_id") != F.col("page_id")).alias("is_repeat")
    )


def row_hash(columns) -> Column:
    """A 256-bit hash of a row's JSON form as four non-negative 64-bit parts (decimal)."""
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]))
    h = F.sha2(text, 256)
    parts = [F.conv(F.substring(h, 1 + 16 * i, 16), 16, 10).cast("decimal(20,0)") for i in range(4)]
    return F.struct(*[p.alias(f"h{i}") for i, p in enumerate(parts)])


def landed_file_digests(raw: DataFrame, content_columns=None,
                        landing_columns=("landed_file", "year", "month", "day", "hour")) -> DataFrame:
    """Per landed file: its landing order, row count and a multiset fingerprint of its rows."""
    content_columns = content_columns or [c for c in raw.columns if c not in landing_columns]
    hashed = raw.select(
        "landed_file", "year", "month", "day", "hour", row_hash(content_columns).alias("__h")
    )
    return hashed.groupBy("landed_file").agg(
        F.min(derive.landing_order()).alias("landing_order"),
        F.count(F.lit(1)).alias("rows"),
        F.struct(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(F.col(f"__h.h{i}")).cast("decimal(38,0)").alias(f"s{i}") for i in range(4)],
        ).alias("fingerprint"),
    )


def landed_file_duplicates(raw: DataFrame) -> DataFrame:
    """Per landed file: the first file in landing order with the same row multiset."""
    files = landed_file_digests(raw)
    flagged = first_of_content(
        files, "landed_file", "fingerprint", F.col("landing_order"), "first_file"
    )
    return flagged.select(
        "landed_file", "rows", "first_file", (F.col("first_file") != F.col("landed_file")).alias("is_repeat")
    )


# Reference SQL (DuckDB) for landed-file duplicates.
def _content_struct_sql() -> str:
    from marquee import schemas

    cols = schemas.column_names(schemas.RAW_EVENT_COLUMNS)
    return "{" + ", ".join("'" + c + "': \"" + c + "\"" for c in cols) + "}"

LANDED_FILE_DUPLICATES_SQL = f"""
WITH r AS (
  SELECT landed_file, year, month, day, hour, md5(CAST(to_json({_content_struct_sql()}) AS VARCHAR)) AS rh
  FROM landed_events
), f AS (
  SELECT landed_file, min(year) AS y, min(month) AS mo, min(day) AS d, min(hour) AS h, count(*) AS rows,
    array_to_string(list_sort(list(rh)), ',') AS content
  FROM r GROUP BY landed_file
)
SELECT landed_file, rows,
  first_value(landed_file) OVER (PARTITION BY content ORDER BY y, mo, d, h, landed_file) AS first_file,
  first_value(landed_file) OVER (PARTITION BY content ORDER BY y, mo, d, h, landed_file) <> landed_file AS is_repeat
FROM f
"""
