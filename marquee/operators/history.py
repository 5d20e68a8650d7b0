"""Version history of events across landed files.

Landing order is the landing hour, then the file path. Rows of one file with
one event id are copies, so each history first reduces the raw table to one row
per (event, file) with a map-side partial aggregate; the ordered comparison
then runs per landing day (``lag_by_key``), so an event listed in
a large share of all files is still split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import derive

_ORDER = ["year", "month", "day", "hour", "landed_file"]


def _landing_day() -> Column:
    return F.col("year") * 10000 + F.col("month") * 100 + F.col("day")


def _per_event_file(raw: DataFrame, value: Column, value_alias: str) -> DataFrame:
    """One row per (event id, landed file) with the file's landing columns and a value."""
    return raw.groupBy(F.col("id").alias("event_id"), "landed_file").agg(
        F.first("year").alias("year"), F.first("month").alias("month"),
        F.first("day").alias("day"), F.first("hour").alias("hour"),
        F.first(value, ignorenulls=False).alias(value_alias),
    )


def lag_by_key(df: DataFrame, key: str, order_cols, value_cols, chunk: Column, prefix: str = "prev_",
               following: bool = False) -> DataFrame:
    """Adds, per row, the values of the previous row of the same key in ``order_cols``
    order (``prefix`` + name) and ``has_prev``; with ``following``, those of the next
    row and ``has_next``.

    ``chunk`` must be computed from the row and never fall in ``order_cols`` order
    (a landing day, say). A hot key is not gathered into one task: each (key,
    chunk) is ordered on its own, and the first row of a chunk takes its predecessor from the last row
    of the key's previous chunk (one small row per chunk).
    """
    order_cols = list(order_cols)
    value_cols = list(value_cols)
    order = F.struct(*[F.col(c) for c in order_cols])
    turn = F.desc if following else F.asc
    chunked = df.withColumn("__chunk", chunk)
    w = Window.partitionBy(key, "__chunk").orderBy(*[turn(c) for c in order_cols])
    within = chunked.select(
        "*", *[F.lag(v).over(w).alias(f"__lag_{v}") for v in value_cols], F.row_number().over(w).alias("__pos"),
    )
    lasts = within.groupBy(key, "__chunk").agg(
        (F.min_by if following else F.max_by)(F.struct(*[F.col(v) for v in value_cols]), order).alias("__last"))
    carry = lasts.select(key, "__chunk", F.lag("__last").over(Window.partitionBy(key).orderBy(turn("__chunk")))
                         .alias("__carry"))
    joined = within.join(carry, [key, "__chunk"], "left")
    first = F.col("__pos") == 1
    return joined.select(
        *df.columns,
        *[F.when(first, F.col("__carry")[v]).otherwise(F.col(f"__lag_{v}")).alias(prefix + v) for v in value_cols],
        (~first | F.col("__carry").isNotNull()).alias("has_next" if following else "has_prev"),
    )


def number_by_key(df: DataFrame, key: str, order_cols, chunk: Column, out_col: str) -> DataFrame:
    """Adds ``out_col``: 1, 2, ... for the rows of each key in ``order_cols`` order.

    ``chunk`` must be computed from the row and never fall in ``order_cols`` order.
    Each (key, chunk) is numbered on its own and starts after the rows of the
    key's earlier chunks, so a hot key is spread over many tasks.
    """
    chunked = df.withColumn("__chunk", chunk)
    within = chunked.withColumn("__pos", F.row_number().over(Window.partitionBy(key, "__chunk").orderBy(*order_cols)))
    earlier = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = within.groupBy(key, "__chunk").agg(F.count(F.lit(1)).alias("__n")) \
        .select(key, "__chunk", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    return within.join(before, [key, "__chunk"]).select(*df.columns, (F.col("__before") + F.col("__pos")).alias(out_col))


def running_max(df: DataFrame, order_cols, value_col: str, out_col: str, chunk: Column) -> DataFrame:
    """Adds ``out_col``: the maximum of ``value_col`` over all rows up to this one in
    ``order_cols`` order (NULLs ignored).

    ``chunk`` must be computed from the row and never fall in ``order_cols`` order.
    Chunks are scanned in parallel; each then adds the maximum carried from all earlier chunks
    (a table of one row per chunk), so no single task sees every row.
    """
    order_cols = list(order_cols)
    chunked = df.withColumn("__chunk", chunk)
    w = Window.partitionBy("__chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    within = chunked.withColumn("__run", F.max(value_col).over(w))
    per_chunk = within.groupBy("__chunk").agg(F.max(value_col).alias("__chunk_max"))
    before = Window.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select("__chunk", F.max("__chunk_max").over(before).alias("__carry"))
    return within.join(carry, "__chunk", "left").select(
        *df.columns, F.greatest(F.col("__run"), F.col("__carry")).alias(out_col)
    )


def status_changes(raw: DataFrame) -> DataFrame:
    """Every switch of an event's status code between consecutive landed versions."""
    per_file = _per_event_file(raw, F.col("dates_status_code"), "status")
    lagged = lag_by_key(per_file, "event_id", _ORDER, ["status"], _landing_day())
    return lagged.where(F.col("has_prev") & ~F.col("status").eqNullSafe(F.col("prev_status"))).select(
        "event_id", "landed_file", derive.landing_hour().alias("landed_hour"),
        F.col("prev_status").alias("previous_status"), F.col("status").alias("new_status"),
    )


def sorted_price_list(prices: Column) -> Column:
    """A row's price items as sorted (type, currency, min, max) structs; NULL means none."""
    items = F.transform(
        F.coalesce(prices, F.array().cast("array<struct<type:string,currency:string,min:double,max:double>>")),
        lambda p: F.struct(p["type"].alias("type"), p["currency"].alias("currency"),
                           p["min"].alias("min"), p["max"].alias("max")),
    )
    return F.array_sort(items)


def top_price(items: Column) -> Column:
    """Greatest non-NULL, non-NaN max of a price list, NULL when none."""
    return F.array_max(F.filter(F.transform(items, lambda p: p["max"]),
                                lambda m: m.isNotNull() & ~F.isnan(m)))


def price_changes(raw: DataFrame) -> DataFrame:
    """Every change of an event's price list between consecutive landed versions,
    with the top price before and after."""
    per_file = _per_event_file(raw, sorted_price_list(F.col("priceRanges")), "prices")
    lagged = lag_by_key(per_file, "event_id", _ORDER, ["prices"], _landing_day())
    # Array equality treats NULL fields and NaN as equal to themselves.
    return lagged.where(F.col("has_prev") & ~F.col("prices").eqNullSafe(F.col("prev_prices"))).select(
        "event_id", "landed_file",
        top_price(F.col("prev_prices")).alias("old_top"), top_price(F.col("prices")).alias("new_top"),
    )


def latest_by_key(df: DataFrame, key: str, order: Column, payload_cols) -> DataFrame:
    """Per key, the payload of the row with the greatest ``order`` (one partial aggregate)."""
    payload = F.struct(*[F.col(f"`{c}`") for c in payload_cols if c != key])
    return df.groupBy(key).agg(F.max_by(payload, order).alias("__p"), F.max(order).alias("__order")) \
        .select(key, "__order", "__p.*")


def upsert_latest(current: DataFrame | None, updates: DataFrame, key: str, order_col: str) -> DataFrame:
    """Merge ``updates`` into ``current`` by key: a newer ``order_col`` replaces an
    older one, an older never replaces a newer. Both sides share one schema."""
    combined = updates if current is None else current.unionByName(updates)
    payload = [c for c in combined.columns if c not in (key, order_col)]
    merged = latest_by_key(combined, key, F.col(order_col), payload)
    return merged.withColumnRenamed("__order", order_col).select(*combined.columns)



# Reference SQL (DuckDB) for the version histories.
_LANDING_HOUR = "make_timestamptz(year, month, day, hour, 0, 0, 'UTC')"

STATUS_CHANGES_SQL = f"""
WITH f AS (SELECT DISTINCT id, landed_file, year, month, day, hour, dates_status_code FROM landed_events),
o AS (SELECT *, lag(dates_status_code) OVER w AS prev, row_number() OVER w AS n FROM f
      WINDOW w AS (PARTITION BY id ORDER BY year, month, day, hour, landed_file))
SELECT id AS event_id, landed_file, {_LANDING_HOUR} AS landed_hour, prev AS previous_status,
  dates_status_code AS new_status
FROM o WHERE n > 1 AND dates_status_code IS DISTINCT FROM prev
"""

PRICE_CHANGES_SQL = """
WITH f AS (
  SELECT DISTINCT ON (id, landed_file) id, landed_file, year, month, day, hour,
    list_sort(coalesce(list_transform(priceRanges,
      lambda p: {'type': p.type, 'currency': p.currency, 'min': p.min, 'max': p.max}), [])) AS prices
  FROM landed_events
), o AS (
  SELECT *, lag(prices) OVER w AS prev, row_number() OVER w AS n FROM f
  WINDOW w AS (PARTITION BY id ORDER BY year, month, day, hour, landed_file)
)
SELECT id AS event_id, landed_file,
  list_max(list_filter(list_transform(prev, lambda p: p.max), lambda m: m IS NOT NULL AND NOT isnan(m))) AS old_top,
  list_max(list_filter(list_transform(prices, lambda p: p.max), lambda m: m IS NOT NULL AND NOT isnan(m))) AS new_top
FROM o WHERE n > 1 AND prices IS DISTINCT FROM prev
"""
