"""The compacted raw table: against SQL, and reports over it against those over the whole table."""

from __future__ import annotations

import os

import pytest
from oracle_compare import assert_same, duck, multiset

from marquee.operators import history
from marquee.plans import compaction
from marquee.sinks import publish
from marquee.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compacted_table(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    raw = tables.read_landed_events(spark, root)
    kept = compaction.compact_raw_table(raw, scratch)
    assert_same(kept, duck(root), compaction.KEPT_LISTINGS_SQL)
    assert kept.agg({"raw_rows": "sum"}).first()[0] == raw.count()
    compact = publish.read_committed(spark, scratch, "landed_events")
    assert compact.columns == raw.columns and compact.count() == kept.count() < raw.count()
    assert len(compact.inputFiles()) < raw.select("landed_file").distinct().count()
    for report in (history.status_changes, history.price_changes):
        assert multiset(report(compact).collect()) == multiset(report(raw).collect())
    assert compaction.kept_listings(compact).where("raw_rows = 1").count() == compact.count()


def test_whole_rows_are_exchanged_once(spark, small):
    raw = tables.read_landed_events(spark, small)
    kept = compaction.kept_listings(raw).join(raw.select("id", *compaction.LANDING).distinct(), ["id", "landed_file"])
    rows = compaction.rows_of(kept.checkpoint(), raw)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning") == 1 and "Join" not in plan
    assert rows.count() == kept.count() and rows.columns == raw.columns
