"""Executor-side Python code runs without the package on the workers' path."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = r"""
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
spark.sparkContext.setCheckpointDir({ckpt!r})
from marquee.operators import digests
from marquee.sources import paged_feed, tables
pages = tables.read_feed_pages(spark, {root!r})
print("DUPLICATES", digests.duplicate_pages(spark, pages).count())
first = pages.where("feed = 'events' and request_page = 0").agg({{"request_start": "min"}}).first()[0]
rows = paged_feed.source_paged_feed(spark, [(first, None)], "events", transport="replay",
                                    replay_path=tables.table_path({root!r}, "feed_pages")).count()
print("RESPONSES", rows)
"""


def test_udf_and_data_source_ship_by_value(data_dir):
    work = tempfile.mkdtemp(prefix="marquee-workers-")
    script = SCRIPT.format(repo=REPO, ckpt=f"{work}/ckpt", root=os.path.join(data_dir, "sf0.01"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=work, env=env, capture_output=True, text=True,
                         timeout=600)
    assert "DUPLICATES" in out.stdout, out.stderr[-2000:]
    counts = dict(line.split() for line in out.stdout.splitlines() if line.split()[0] in ("DUPLICATES", "RESPONSES"))
    assert int(counts["DUPLICATES"]) > 0 and int(counts["RESPONSES"]) > 0
