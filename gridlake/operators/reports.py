"""Reports over run logs, file listings and declared table layouts.

These inputs are small catalogs (one row per file, per run or per table), so
the joins here are equi-joins that adaptive execution turns into broadcasts at
run time when a side is small; ``table_layouts`` (one row per declared table)
is the only side hinted for broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.text import pretty_size
from gridlake.functions.time import epoch_seconds_to_ts

LAYOUTS = ["3-hour", "1-day", "1-week"]
SNAPSHOTS = ["before", "after"]


def timing_stats(runs: DataFrame, config: str = "rollups") -> DataFrame:
    """Mean, fastest and slowest time per query of one configuration, slowest first."""
    return (
        runs.filter(F.col("config") == F.lit(config))
        .groupBy("query_id")
        .agg(
            F.avg("execution_ms").alias("avg_ms"),
            F.min("execution_ms").alias("min_ms"),
            F.max("execution_ms").alias("max_ms"),
        )
        .orderBy(F.desc_nulls_first("avg_ms"), F.asc("query_id"))
    )


TIMING_STATS_SQL = """
SELECT query_id, avg(execution_ms) AS avg_ms, min(execution_ms) AS min_ms, max(execution_ms) AS max_ms
FROM run_log WHERE config = 'rollups' GROUP BY 1 ORDER BY avg_ms DESC NULLS FIRST, query_id
"""


# By rollup width, the queries that answer a profile from raw readings and from the stored rollup.
PROFILE_QUERIES = {"15 minutes": ("RAW_15M", "CAGG_15M"), "1 hour": ("RAW_1H", "CAGG_1H"), "1 day": ("RAW_1D", "CAGG_1D")}


def rollup_speedup(runs: DataFrame, config: str = "rollups") -> DataFrame:
    """Mean time of each width's profile from raw readings and from the rollup, and how many times faster the rollup is.

    Widths that neither query ran for are left out; ``speedup`` is null where a time is missing or the rollup took none.
    """
    width, mean = None, {}
    for name, queries in PROFILE_QUERIES.items():
        own = F.col("query_id").isin(*queries)
        width = F.when(own, name) if width is None else width.when(own, name)
    for place, column in enumerate(["raw_ms", "rollup_ms"]):
        mean[column] = F.avg(F.when(F.col("query_id").isin([q[place] for q in PROFILE_QUERIES.values()]), F.col("execution_ms")))
    times = runs.filter(F.col("config") == config).groupBy(width.alias("width")).agg(*[m.alias(c) for c, m in mean.items()])
    return times.filter(F.col("width").isNotNull()).withColumn("speedup", F.try_divide("raw_ms", "rollup_ms"))


ROLLUP_SPEEDUP_SQL = """
WITH m AS (SELECT CASE query_id[-3:] WHEN '15M' THEN '15 minutes' WHEN '_1H' THEN '1 hour' ELSE '1 day' END AS width,
                  avg(execution_ms) FILTER (WHERE query_id[1:3] = 'RAW') AS raw_ms,
                  avg(execution_ms) FILTER (WHERE query_id[1:3] <> 'RAW') AS rollup_ms
           FROM run_log WHERE config = 'rollups' AND query_id IN ('RAW_15M', 'CAGG_15M', 'RAW_1H', 'CAGG_1H', 'RAW_1D', 'CAGG_1D')
           GROUP BY 1)
SELECT *, CASE WHEN rollup_ms <> 0 THEN raw_ms / rollup_ms END AS speedup FROM m
"""


def timing_median(runs: DataFrame) -> DataFrame:
    """Exact median time and number of runs per query and configuration."""
    return runs.groupBy("query_id", "config").agg(
        F.median("execution_ms").alias("median_ms"),
        F.count(F.lit(1)).alias("runs"),
    )


TIMING_MEDIAN_SQL = """
SELECT query_id, config, median(execution_ms) AS median_ms, CAST(count(*) AS BIGINT) AS runs
FROM run_log GROUP BY 1, 2
"""


def timing_pivot(runs: DataFrame, configs: list[str] | None = None) -> DataFrame:
    """Mean time per query (rows, sorted) and configuration (columns).

    A query missing from a configuration has a NULL cell; queries that none of
    the configurations ran are left out.
    """
    configs = configs or ["1-day", "3-hour", "1-week"]
    return runs.where(F.col("config").isin(configs)).groupBy("query_id").pivot("config", configs).avg("execution_ms").orderBy("query_id")


TIMING_PIVOT_SQL = """
SELECT query_id,
       avg(execution_ms) FILTER (WHERE config = '1-day') AS "1-day",
       avg(execution_ms) FILTER (WHERE config = '3-hour') AS "3-hour",
       avg(execution_ms) FILTER (WHERE config = '1-week') AS "1-week"
FROM run_log WHERE config IN ('1-day', '3-hour', '1-week') GROUP BY 1 ORDER BY 1
"""


def compression_timing_change(runs: DataFrame, layouts: list[str] = LAYOUTS) -> DataFrame:
    """Percent change of mean time after compression per query and layout."""
    layout = F.regexp_replace("config", "-compressed$", "")
    tagged = runs.withColumn("layout", layout).filter(F.col("layout").isin(layouts))
    after = F.col("config").endswith("-compressed")
    out = tagged.groupBy("query_id", "layout").agg(
        F.avg(F.when(~after, F.col("execution_ms"))).alias("before_ms"),
        F.avg(F.when(after, F.col("execution_ms"))).alias("after_ms"),
    )
    pct = F.when(
        F.col("before_ms").isNotNull() & F.col("after_ms").isNotNull() & (F.col("before_ms") != 0),
        (F.col("after_ms") - F.col("before_ms")) / F.col("before_ms") * 100.0,
    )
    return out.withColumn("pct_change", pct)


COMPRESSION_TIMING_CHANGE_SQL = """
WITH t AS (
  SELECT query_id, regexp_replace(config, '-compressed$', '') AS layout,
         config LIKE '%-compressed' AS after, execution_ms
  FROM run_log WHERE regexp_replace(config, '-compressed$', '') IN ('3-hour', '1-day', '1-week'))
SELECT query_id, layout, avg(execution_ms) FILTER (WHERE NOT after) AS before_ms,
       avg(execution_ms) FILTER (WHERE after) AS after_ms,
       CASE WHEN avg(execution_ms) FILTER (WHERE NOT after) = 0 THEN NULL
            ELSE (avg(execution_ms) FILTER (WHERE after) - avg(execution_ms) FILTER (WHERE NOT after))
                 / avg(execution_ms) FILTER (WHERE NOT after) * 100 END AS pct_change
FROM t GROUP BY 1, 2
"""


def compression_report(files: DataFrame) -> DataFrame:
    """Bytes before and after compression and their ratio per table with files in both snapshots."""
    before = F.col("snapshot") == "before"
    after = F.col("snapshot") == "after"
    return (
        files.groupBy("table_name")
        .agg(
            F.sum(F.when(before, F.col("bytes"))).cast("long").alias("bytes_before"),
            F.sum(F.when(after, F.col("bytes"))).cast("long").alias("bytes_after"),
            F.count(F.when(before, 1)).alias("_nb"),
            F.count(F.when(after, 1)).alias("_na"),
        )
        .filter((F.col("_nb") > 0) & (F.col("_na") > 0))
        .select(
            "table_name",
            "bytes_before",
            "bytes_after",
            F.when(F.col("bytes_after") != 0, F.col("bytes_before") / F.col("bytes_after")).alias("ratio"),
        )
    )


COMPRESSION_REPORT_SQL = """
SELECT table_name,
       CAST(sum(bytes) FILTER (WHERE snapshot = 'before') AS BIGINT) AS bytes_before,
       CAST(sum(bytes) FILTER (WHERE snapshot = 'after') AS BIGINT) AS bytes_after,
       CASE WHEN sum(bytes) FILTER (WHERE snapshot = 'after') = 0 THEN NULL
            ELSE sum(bytes) FILTER (WHERE snapshot = 'before') / sum(bytes) FILTER (WHERE snapshot = 'after') END AS ratio
FROM storage_files GROUP BY 1
HAVING count(*) FILTER (WHERE snapshot = 'before') > 0 AND count(*) FILTER (WHERE snapshot = 'after') > 0
"""


def list_partitions(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Each table's time partitions per snapshot: name, range and bytes."""
    parts = (
        files.filter(F.col("chunk_start").isNotNull())
        .groupBy("snapshot", "table_name", "chunk_start")
        .agg(F.sum("bytes").cast("long").alias("chunk_size"))
    )
    intervals = F.broadcast(layouts.select("table_name", "chunk_interval"))
    return (
        parts.join(intervals, "table_name", "left")
        .select(
            "snapshot",
            "table_name",
            F.concat_ws("_", "table_name", F.lit("chunk"), F.unix_seconds("chunk_start").cast("string")).alias("chunk_name"),
            F.col("chunk_start").alias("range_start"),
            (F.col("chunk_start") + F.expr("cast(chunk_interval as interval)")).alias("range_end"),
            "chunk_size",
        )
        .orderBy("snapshot", "table_name", "range_start")
    )


LIST_PARTITIONS_SQL = """
SELECT f.snapshot, f.table_name, f.table_name || '_chunk_' || CAST(epoch(f.chunk_start) AS BIGINT) AS chunk_name,
       f.chunk_start AS range_start,
       to_timestamp(epoch(f.chunk_start) + epoch(CAST(l.chunk_interval AS INTERVAL))) AS range_end,
       CAST(sum(f.bytes) AS BIGINT) AS chunk_size
FROM storage_files f LEFT JOIN table_layouts l USING (table_name)
WHERE f.chunk_start IS NOT NULL
GROUP BY f.snapshot, f.table_name, f.chunk_start, l.chunk_interval
ORDER BY 1, 2, 4
"""


def _readings_tables(layouts: DataFrame) -> DataFrame:
    return layouts.filter(F.col("kind") == "readings").select("table_name")


def storage_stats(files: DataFrame, layouts: DataFrame, snapshot: str = "after") -> DataFrame:
    """Each readings table with its readable size and partition count.

    A table without files has size '0 bytes' and a NULL partition count.
    """
    sized = (
        files.filter(F.col("snapshot") == F.lit(snapshot))
        .groupBy("table_name")
        .agg(F.sum("bytes").cast("long").alias("_bytes"), F.count_distinct("chunk_start").alias("chunk_count"))
    )
    return (
        F.broadcast(_readings_tables(layouts))
        .join(sized, "table_name", "left")
        .select("table_name", pretty_size(F.coalesce("_bytes", F.lit(0))).alias("size"), "chunk_count")
    )


def table_bytes(files: DataFrame, layouts: DataFrame, snapshots: list[str] = SNAPSHOTS) -> DataFrame:
    """Bytes of each readings table alone and with the rollups built from it, per snapshot."""
    per_table = files.groupBy("snapshot", "table_name").agg(F.sum("bytes").cast("long").alias("_b"))
    rollups = F.broadcast(layouts.filter(F.col("kind") == "rollup").select("table_name", "source_table"))
    rollup_bytes = (
        per_table.join(rollups, "table_name")
        .groupBy("snapshot", F.col("source_table").alias("table_name"))
        .agg(F.sum("_b").cast("long").alias("_rb"))
    )
    grid = _readings_tables(layouts).withColumn("snapshot", F.explode(F.array(*[F.lit(s) for s in snapshots])))
    out = grid.join(per_table, ["snapshot", "table_name"], "left").join(rollup_bytes, ["snapshot", "table_name"], "left")
    bt = F.coalesce("_b", F.lit(0)).cast("long")
    return out.select(
        "snapshot", "table_name", (bt + F.coalesce("_rb", F.lit(0))).cast("long").alias("bytes_total"), bt.alias("bytes_table")
    )


TABLE_BYTES_SQL = """
WITH grid AS (SELECT s.snapshot, l.table_name FROM table_layouts l, (VALUES ('before'), ('after')) s(snapshot)
              WHERE l.kind = 'readings'),
     per AS (SELECT snapshot, table_name, sum(bytes) AS b FROM storage_files GROUP BY 1, 2),
     rb AS (SELECT p.snapshot, l.source_table AS table_name, sum(p.b) AS b FROM per p
            JOIN table_layouts l ON l.table_name = p.table_name AND l.kind = 'rollup' GROUP BY 1, 2)
SELECT g.snapshot, g.table_name, CAST(coalesce(p.b, 0) + coalesce(r.b, 0) AS BIGINT) AS bytes_total,
       CAST(coalesce(p.b, 0) AS BIGINT) AS bytes_table
FROM grid g LEFT JOIN per p USING (snapshot, table_name) LEFT JOIN rb r USING (snapshot, table_name)
"""


def file_listing(spark: SparkSession, tables: dict[str, str], snapshot: str) -> DataFrame:
    """Data files of gridlake tables in the shape of a storage listing:
    ``(table_name, path, chunk_start, bytes, modified_at, snapshot)``.

    Only file metadata is read (``binaryFile`` skips the content column when
    it is not selected); files and folders starting with ``_`` or ``.`` are
    left out, as Parquet readers leave them out.
    """
    out = None
    for name, path in tables.items():
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("basePath", path)
            .load(path)
        )
        has_chunk = "chunk_start" in listing.columns
        df = listing.select(
            F.lit(name).alias("table_name"),
            F.col("path"),
            (epoch_seconds_to_ts(F.col("chunk_start").cast("long")) if has_chunk else F.lit(None).cast("timestamp")).alias("chunk_start"),
            F.col("length").alias("bytes"),
            F.col("modificationTime").alias("modified_at"),
            F.lit(snapshot).alias("snapshot"),
        )
        out = df if out is None else out.unionByName(df)
    return out


def _pretty_sql(b: str) -> str:
    h = f"({b} // 512)"
    return f"""CASE WHEN {b} < 10240 THEN CAST({b} AS VARCHAR) || ' bytes'
            WHEN {h} < 20480 THEN CAST(({h} + 1) // 2 AS VARCHAR) || ' kB'
            WHEN {h} // 1024 < 20480 THEN CAST(({h} // 1024 + 1) // 2 AS VARCHAR) || ' MB'
            WHEN {h} // 1048576 < 20480 THEN CAST(({h} // 1048576 + 1) // 2 AS VARCHAR) || ' GB'
            ELSE CAST(({h} // 1073741824 + 1) // 2 AS VARCHAR) || ' TB' END"""


STORAGE_STATS_SQL = f"""
WITH f AS (SELECT table_name, sum(bytes) AS b, count(DISTINCT chunk_start) AS n
           FROM storage_files WHERE snapshot = 'after' GROUP BY 1)
SELECT l.table_name, {_pretty_sql('CAST(coalesce(f.b, 0) AS BIGINT)')} AS size, CAST(f.n AS BIGINT) AS chunk_count
FROM table_layouts l LEFT JOIN f USING (table_name) WHERE l.kind = 'readings'
"""
