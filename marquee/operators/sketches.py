"""Approximate aggregates with stated error bounds, all mergeable map-side.

* Distinct counts: HyperLogLog sketches (``hll_sketch_agg``) with 2^16 buckets,
  a relative standard error near 0.4%; below a few thousand items the sketch
  keeps exact coupons, so small groups come out exact.
* Quantiles: ``percentile_approx`` with a rank error of at most n / accuracy;
  it returns values that occur in the group.
* Heavy hitters: exact per-item counts from a partially aggregated group-by
  (the number of distinct items, not rows, is shuffled), filtered at the
  support threshold. Exact counts satisfy any approximate error bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 16
QUANTILE_ACCURACY = 100_000


def approx_distinct(column, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-NULL values."""
    c = F.col(column) if isinstance(column, str) else column
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")


def approx_quantiles(column, probabilities, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Aggregate: values at the given probabilities, rank error at most n / accuracy."""
    c = F.col(column) if isinstance(column, str) else column
    return F.percentile_approx(c, list(probabilities), accuracy)


def heavy_hitters(items: DataFrame, item_col: str, support: float) -> DataFrame:
    """Items whose share of all (non-NULL) occurrences is at least ``support``,
    with their occurrence counts as the estimate ``est``."""
    present = items.where(F.col(item_col).isNotNull())
    counts = present.groupBy(item_col).agg(F.count(F.lit(1)).alias("est"))
    # The support threshold needs one number, the total count.
    n = present.count()
    return counts.where(F.col("est") >= F.lit(support * n)).select(item_col, "est")
