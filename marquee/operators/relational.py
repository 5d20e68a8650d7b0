"""Relational operators shared by the table builders.

Unnesting, the row filters of the staging rules, whole-row dedup, the
one-row-per-event presale summary, per-group collapsing, the event joins, and
top-k per group. All are DataFrame transformations; the only driver-side work
is a bounded row count before a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import derive


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after proving the side has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unhinted, so the planner joins it by a shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def keep_columns(df: DataFrame, names) -> DataFrame:
    """Select the named columns that are present, in the given order."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{n}`") for n in names if n in present])


def project_except(df: DataFrame, names) -> DataFrame:
    """All columns but the named ones."""
    return df.drop(*names)


def explode_children(df: DataFrame, key: str, array_col: str, fields: dict[str, str],
                     key_alias: str = "event_id") -> DataFrame:
    """One row per array item with the parent key and the named item fields.

    ``fields`` maps output names to paths inside the item. Parents with a NULL
    or empty array give no rows.
    """
    item = F.explode(F.col(f"`{array_col}`")).alias("__item")
    exploded = df.select(F.col(key).alias(key_alias), item)
    return exploded.select(
        key_alias, *[F.col(f"__item.{path}").alias(name) for name, path in fields.items()]
    )


def explode_nested_outer(df: DataFrame, key: str, outer: str, inner: str, key_alias: str = "event_id",
                         outer_alias: str = "__outer", inner_alias: str = "__inner") -> DataFrame:
    """Two-level unnest: items of ``outer``, then their ``inner`` items, keeping items without any."""
    first = df.select(F.col(key).alias(key_alias), F.explode(F.col(f"`{outer}`")).alias(outer_alias))
    return first.select(key_alias, outer_alias,
                        F.explode_outer(F.col(f"{outer_alias}.{inner}")).alias(inner_alias))


def filter_primary(df: DataFrame, flag_col) -> DataFrame:
    """Keep rows whose flag is true; false and NULL are dropped."""
    return df.where(F.coalesce(_col(flag_col), F.lit(False)))


def positive_price(lo, hi) -> Column:
    """min + max > 0 with both sides present and not NaN."""
    lo, hi = _col(lo), _col(hi)
    total = lo + hi
    return (
        lo.isNotNull() & hi.isNotNull() & ~F.isnan(lo) & ~F.isnan(hi) & ~F.isnan(total) & (total > 0)
    )


def filter_positive_price(df: DataFrame, lo, hi) -> DataFrame:
    """Keep price rows with min + max > 0, tested on the given values."""
    return df.where(positive_price(lo, hi))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row dedup; NULLs and NaNs compare equal. Partial aggregation runs map-side."""
    return df.distinct()


def presale_summary(presales: DataFrame) -> DataFrame:
    """Per event: presale rows (NULL times included), first start, last end, window in UTC days."""
    return (
        presales.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("presales"),
            F.min("event_presale_startdatetime").alias("first_start"),
            F.max("event_presale_enddatetime").alias("last_end"),
        )
        .withColumn("window_days", derive.window_days("first_start", "last_end"))
    )


def collapse_max(df: DataFrame, keys, columns: dict[str, str], extra_aggs=()) -> DataFrame:
    """Per group, the maximum of each column on its own (rows may mix); NULLs ignored."""
    aggs = [F.max(src).alias(out) for out, src in columns.items()]
    return df.groupBy(*keys).agg(*aggs, *extra_aggs)


def concat_sorted(column: str, sep: str = ",") -> Column:
    """Aggregate: the group's non-NULL values in ascending order joined by ``sep``,
    repeats kept, NULL when there are none."""
    values = F.array_sort(F.collect_list(column))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def sort_by_key(df: DataFrame, key: str, tiebreak=()) -> DataFrame:
    """Global ascending order on ``key``.

    Tie-break columns let the range partitioner split one hot key over
    several partitions while the key order across partitions is kept.
    """
    return df.orderBy(F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak])


def join_event_children(events: DataFrame, children: list[DataFrame], key: str = "event_id") -> DataFrame:
    """Left equi-joins of each child on the event key.

    Every event row gives max(1, n) rows per child, so children multiply.
    All joins share one key, so one hash partitioning on it serves them all.
    """
    out = events
    for child in children:
        out = out.join(child, on=key, how="left")
    return out


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, rank_col: str = "rank",
                    salt_buckets: int = 64, salt_col: str | None = None) -> DataFrame:
    """Top ``k`` rows per group with ranks 1..k, by ``order_cols``.

    A first pass ranks within (group, salt) sub-groups, where the salt is a hash
    of ``salt_col``, so one hot group is ranked by many tasks; only k candidates
    per sub-group reach the final per-group ranking.
    """
    group_cols = list(group_cols)
    salt_src = F.col(salt_col) if salt_col else F.lit(0)
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)))
    first = Window.partitionBy(*group_cols, "__salt").orderBy(*order_cols)
    candidates = salted.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        candidates.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
        .drop("__salt", "__r")
    )


def top_k(df: DataFrame, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` with ranks 1..k (per-partition top-k, then a merge of k rows each)."""
    best = df.orderBy(*order_cols).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def join_presale_summary(events: DataFrame, presales: DataFrame) -> DataFrame:
    """Left join of the one-row-per-event presale summary; presales add no rows and an
    event without presales gets NULL summary columns (the count too)."""
    return events.join(presale_summary(presales), "event_id", "left")


def concat_segments(df: DataFrame, keys, column: str, sep: str = ",", alias: str | None = None) -> DataFrame:
    """Per group, the non-NULL values of ``column`` sorted and joined by ``sep``."""
    return df.groupBy(*keys).agg(concat_sorted(column, sep).alias(alias or column))


def sort_venues(df: DataFrame) -> DataFrame:
    """Venue rows in ascending venue id order (event id breaks ties and splits hot venues)."""
    return sort_by_key(df, "venue_id", tiebreak=["event_id"])
