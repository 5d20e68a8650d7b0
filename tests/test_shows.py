"""Shows listed under several ids, against SQL, and connected groups against a walk."""

from __future__ import annotations

import os
import random

import pytest
from oracle_compare import assert_same, duck
from pyspark.sql import functions as F

from marquee.operators.graph import connected_components
from marquee.plans import shows
from marquee.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_shows_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(shows.same_shows(tables.read_landed_events(spark, root)), duck(root), shows.SAME_SHOWS_SQL)


def test_second_listings_join_their_show(spark, small):
    """Every event gets a second, made-up id."""
    con = duck(small)
    con.execute(f"CREATE OR REPLACE VIEW landed_events AS SELECT * REPLACE (unnest([id, id || '-b']) AS id) FROM read_parquet('{small}/landed_events.parquet')")
    raw = tables.read_landed_events(spark, small).withColumn("id", F.explode(F.array("id", F.concat("id", F.lit("-b")))))
    got = shows.same_shows(raw)
    assert_same(got, con, shows.SAME_SHOWS_SQL)
    assert got.where("listings > 1").count() > 0


def test_groups_equal_a_walk(spark):
    draw = random.Random(4)
    names = draw.sample(range(1000), 300)
    links = list(zip(names[:99], names[1:100])) + [(names[100], n) for n in names[101:150]]
    links += [(draw.choice(names[150:]), draw.choice(names[150:])) for _ in range(90)] + [(None, 5), (names[0], names[1])]
    group = {n: n for pair in links if None not in pair and pair[0] != pair[1] for n in pair}
    for _ in group:
        for a, b in links:
            if a in group and b in group:
                group[a] = group[b] = min(group[a], group[b])
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len(group) and dict(rows) == group
