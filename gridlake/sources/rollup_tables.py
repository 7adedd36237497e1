"""Stored rollup tables and their refresh.

A rollup table at ``path`` holds ``(meter_id, bucket, avg_power, max_power,
total_energy)`` partitioned by ``chunk_start``, the bucket floored to ten days
(epoch seconds), with a ``_table`` metadata folder naming its width.

A windowed refresh recomputes the buckets inside ``[start, end)`` from raw
readings (a pruned scan of that range only). Each partition that the window
touches gets its stored rows outside the window plus the recomputed rows inside
it, and is rewritten only if that changes its rows. The new content stands in
the shared work folder before partitions are overwritten, so the job never
overwrites files it is still reading. A stored partition left without rows is
overwritten with nothing, so that no file of it stays.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.session import stored_copy
from gridlake.functions.time import as_utc, ceil_instant, chunk_start, epoch_seconds, floor_instant, floor_ts, parse_interval
from gridlake.operators.rollups import POLICIES, rollup
from gridlake.schema import ROLLUP, ROLLUP_COLUMNS
from gridlake.sources.files import exists
from gridlake.sources.tables import _write_meta, read_stored, table_meta

ROLLUP_CHUNK = "10 days"
TOUCHED_DIR = "_touched"
STORED_ROLLUP = T.StructType(ROLLUP.fields + [T.StructField("chunk_start", T.LongType(), True)])


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a stored rollup: a gridlake rollup table or plain Parquet with the rollup columns."""
    if table_meta(spark, path) is not None:
        return spark.read.schema(STORED_ROLLUP).option("basePath", path).parquet(path).select(*ROLLUP_COLUMNS)
    return spark.read.schema(ROLLUP).parquet(path).select(*ROLLUP_COLUMNS)


def _partitioned(df: DataFrame) -> DataFrame:
    keyed = df.select(*ROLLUP_COLUMNS).withColumn("chunk_start", chunk_start("bucket", ROLLUP_CHUNK))
    return keyed.repartitionByRange("chunk_start", "meter_id", "bucket").sortWithinPartitions(
        "chunk_start", "meter_id", "bucket"
    )


def write_rollup_table(df: DataFrame, path: str, width: str) -> None:
    """Replace the whole rollup table at ``path`` with ``df``."""
    _partitioned(df).write.mode("overwrite").partitionBy("chunk_start").parquet(path)
    _write_meta(df.sparkSession, path, "rollup:" + width, ROLLUP_CHUNK, ROLLUP)


def _checksums(df: DataFrame) -> dict[int, tuple]:
    """Row count and checksum of each partition's rows."""
    total = F.sum(F.xxhash64(*ROLLUP_COLUMNS).cast("decimal(38,0)"))
    return {r[0]: (r[1], r[2]) for r in df.groupBy("chunk_start").agg(F.count("*"), total).collect()}


def _touched_chunks(start: datetime, end: datetime) -> list[int]:
    step = parse_interval(ROLLUP_CHUNK).timedelta()
    out, cur = [], floor_instant(start, ROLLUP_CHUNK)
    while cur < end:
        out.append(epoch_seconds(cur))
        cur += step
    return out


def refresh_rollup(
    spark: SparkSession,
    readings: DataFrame,
    path: str,
    width: str,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> dict:
    """Recompute the stored buckets of ``width`` that lie wholly in ``[start, end)``.

    ``readings`` is the raw readings DataFrame (ideally a partition-pruned
    table read); two None bounds rebuild all history and replace the table.
    Returns a summary with the window and the partitions rewritten.
    """
    if start is None and end is None:
        write_rollup_table(rollup(readings, width), path, width)
        return {"width": width, "start": None, "end": None, "chunks": None}
    meta = table_meta(spark, path)
    if meta is None:
        raise ValueError(f"{path} is not a gridlake rollup table")
    w = parse_interval(width)
    lo = ceil_instant(as_utc(start), width) if start is not None else datetime(1, 1, 2, tzinfo=timezone.utc)
    hi = floor_instant(as_utc(end), width) if end is not None else datetime(9999, 1, 1, tzinfo=timezone.utc)
    if hi <= lo:
        return {"width": width, "start": lo, "end": hi, "chunks": []}
    if end is None:
        stored_top = read_rollup(spark, path).agg(F.max("bucket")).collect()[0][0]
        raw_top = readings.filter(F.col("timestamp") >= F.lit(lo)).agg(F.max("timestamp")).collect()[0][0]
        tops = [as_utc(t) for t in (stored_top, raw_top) if t is not None]
        hi = min(hi, floor_instant(max(tops), width) + w.timedelta()) if tops else lo
    if start is None:
        stored_low = read_rollup(spark, path).agg(F.min("bucket")).collect()[0][0]
        raw_low = readings.filter(F.col("timestamp") < F.lit(hi)).agg(F.min("timestamp")).collect()[0][0]
        lows = [as_utc(t) for t in (stored_low, raw_low) if t is not None]
        lo = max(lo, floor_instant(min(lows), width)) if lows else hi
    chunks = _touched_chunks(lo, hi)
    if not chunks:
        return {"width": width, "start": lo, "end": hi, "chunks": []}
    fresh = rollup(
        readings.filter((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi))), width
    )
    inside = (F.col("bucket") >= F.lit(lo)) & (F.col("bucket") < F.lit(hi))
    changed = replace_buckets(spark, path, fresh, lambda stored: stored.filter(~inside), chunks)
    return {"width": width, "start": lo, "end": hi, "chunks": changed}


def replace_buckets(spark: SparkSession, path: str, fresh: DataFrame, keep: Callable[[DataFrame], DataFrame], chunks: list[int]) -> list[int]:
    """Put ``fresh`` rows in the place of all stored rows of some partitions but those that ``keep`` returns.

    Only partitions whose rows change are written; they are returned.
    """
    stored = spark.read.schema(STORED_ROLLUP).option("basePath", path).parquet(path).filter(F.col("chunk_start").isin(chunks))
    with stored_copy(_partitioned(keep(stored).select(*ROLLUP_COLUMNS).unionByName(fresh.select(*ROLLUP_COLUMNS))), "rollup-refresh") as content:
        before, after = _checksums(stored), _checksums(content)
        changed = sorted(c for c in before.keys() | after.keys() if before.get(c) != after.get(c))
        filled = [c for c in changed if c in after]
        if filled:
            rows = content.filter(F.col("chunk_start").isin(filled)).sortWithinPartitions("chunk_start", "meter_id", "bucket")
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("chunk_start").parquet(path)
    nothing = spark.createDataFrame([], STORED_ROLLUP)
    for c in changed:
        if c not in after:
            # Written by partitions, an empty result has no file at all.
            writer = nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("chunk_start")
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/chunk_start={c}")
    spark.catalog.refreshByPath(path)
    return changed


def refresh_changed(spark: SparkSession, table: str, rollups: dict[str, str], load_ids: list[str]) -> dict[str, list[int]]:
    """Bring the buckets up to date into which readings of some loads of ``table`` fall, however old they are.

    Which buckets a load touched is recorded beside the table the first time.
    Returns the rollup partitions rewritten, by width.
    """
    stored = read_stored(spark, table)
    for load_id in load_ids:
        place = f"{table}/{TOUCHED_DIR}/{load_id}"
        if not exists(spark, place):
            rows = stored.filter(F.col("load") == load_id)
            rows.select("meter_id", floor_ts("timestamp", "15 minutes").alias("touched"), "chunk_start").distinct().write.mode("overwrite").parquet(place)
    if not load_ids:
        return {width: [] for width in rollups}
    touched = spark.read.parquet(*[f"{table}/{TOUCHED_DIR}/{load_id}" for load_id in load_ids])
    return refresh_buckets(stored.filter(whole_days(touched)), rollups, touched)


def whole_days(touched: DataFrame) -> Column:
    """A condition on ``chunk_start`` for all partitions that share a day with ``touched`` (touched: a time, chunk_start).

    Partitions may be shorter than a day or longer.
    """
    day = lambda seconds: seconds - F.pmod(seconds, F.lit(86_400))
    parts = touched.select("chunk_start", day(F.unix_seconds("touched")).alias("day")).distinct().collect()
    return F.col("chunk_start").isin([r[0] for r in parts]) | day(F.col("chunk_start")).isin([r[1] for r in parts])


def refresh_buckets(readings: DataFrame, rollups: dict[str, str], touched: DataFrame) -> dict[str, list[int]]:
    """Replace the stored buckets in which ``touched`` (meter_id, touched: a time) lie by those of ``readings``; returns the rollup partitions rewritten, by width."""
    spark, out = readings.sparkSession, {}
    for width, path in rollups.items():
        buckets = touched.select("meter_id", floor_ts("touched", width).alias("bucket")).distinct()
        chunks = [r[0] for r in buckets.select(chunk_start("bucket", ROLLUP_CHUNK)).distinct().collect()]
        own = readings.withColumn("bucket", floor_ts("timestamp", width)).join(buckets, ["meter_id", "bucket"], "left_semi")
        out[width] = replace_buckets(spark, path, rollup(own, width), lambda rows: rows.join(buckets, ["meter_id", "bucket"], "left_anti"), chunks) if chunks else []
    return out


def policy_tick(spark: SparkSession, readings: DataFrame, path: str, width: str, as_of=None) -> dict:
    """One tick of the width's refresh policy at ``as_of``."""
    lo, hi = POLICIES[width].window(as_of)
    return refresh_rollup(spark, readings, path, width, lo, hi)


def open_rollup_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The rollups at ``paths`` (width to path), tagged with their width."""
    out = None
    for width, p in paths.items():
        df = read_rollup(spark, p).select(F.lit(width).alias("width"), *ROLLUP_COLUMNS)
        out = df if out is None else out.unionByName(df)
    return out
