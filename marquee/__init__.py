"""marquee: a Spark-native pipeline for paged live-event listing feeds.

Stored feed responses are validated and exploded into records, landed as
hourly-partitioned Parquet without repeating content, and rebuilt into typed
staging tables and two analysis marts (event details and event performers).
Every step is a DataFrame transformation, so Catalyst prunes columns, pushes
filters into the Parquet scans and plans the shuffles.

Subpackages:

* ``functions``  column expressions: strict text parsing, JSON checks, derived attributes
* ``sources``    readers: tables, stored pages, bookmarks, the live paged feed connector
* ``operators``  reusable DataFrame operators: normalization, relational helpers,
                 content digests, version history, sketches, top-k
* ``plans``      table builders (staging, marts) and reports
* ``sinks``      hourly landing, duplicate-skipping, versioned publishing
* ``streaming``  Structured Streaming ingest and running counts
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
