"""Signed changes of the event mart: against two whole marts, and applied to the old one."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from oracle_compare import assert_same, duck

from marquee.functions import derive
from marquee.plans import mart_changes
from marquee.sources import tables

SINCE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_turn_the_old_mart_into_the_new_one(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw, regions = tables.read_landed_events(spark, root), tables.read_state_regions(spark, root)
    changes = mart_changes.mart_changes(raw, regions, SINCE)
    assert_same(changes, duck(root), mart_changes.MART_CHANGES_SQL)
    rows = lambda df: Counter(map(repr, df.collect()))
    old = mart_changes._details(raw.where(derive.landed_before(SINCE)), regions)
    assert rows(mart_changes.apply_changes(old, changes)) == rows(mart_changes._details(raw, regions))
    assert mart_changes.mart_changes(raw, regions, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).count() == 0
