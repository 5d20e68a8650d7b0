"""Tables published under their names, and the profile of their columns against SQL."""

from __future__ import annotations

import os

import pytest
from oracle_compare import assert_same, duck

from marquee import jobs
from marquee.plans import table_profile


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(jobs.publish_named_tables(spark, root), duck(root), table_profile.TABLE_PROFILE_SQL)
    assert spark.sql("SELECT event_year, event_season FROM prod_event_details").count() > 0


def test_columns_of_empty_tables_count_zero(spark):
    spark.createDataFrame([], "a string, b double").createOrReplaceTempView("nothing_yet")
    rows = table_profile.profile_tables(spark, ["nothing_yet"]).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [("nothing_yet", "a", 1, "string", 0, 0, 0), ("nothing_yet", "b", 2, "double", 0, 0, 0)]
