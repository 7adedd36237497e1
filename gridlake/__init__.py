"""gridlake: electricity-meter telemetry on Spark.

Ingests JSON meter messages and bulk CSV files into time-partitioned Parquet
tables, keeps 15-minute, hourly and daily per-meter rollups current, and answers
consumption, layout and storage questions with DataFrame and Spark SQL plans.

Subpackages:

- ``functions``: column expressions (time buckets, intervals, regions, sizes).
- ``operators``: DataFrame-to-DataFrame transforms (filters, consumption
  queries, rollups, reports).
- ``sources``: message and CSV decoding, readings and rollup tables.
- ``streaming``: Structured Streaming jobs for ingest and rollup upkeep.
- ``plans``: end-to-end jobs that take ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
