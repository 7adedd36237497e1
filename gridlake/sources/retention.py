"""Expiry of old readings, by whole partitions, once their history is safe in the rollups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.time import chunk_start, epoch_seconds, floor_ts, parse_interval
from gridlake.operators.filters import resolve_as_of
from gridlake.operators.rollups import all_rollups
from gridlake.session import stored_copy
from gridlake.sources.rollup_tables import ROLLUP_CHUNK, replace_buckets
from gridlake.sources.tables import list_chunks, read_stored, remove_folders, removed_folders, table_meta


def expired_partitions(spark: SparkSession, table: str) -> list[int]:
    """Starts of the partitions of which readings have expired."""
    return sorted({r["chunk_start"] for r in removed_folders(spark, table) if r["by"] is None})


def expire_readings(spark: SparkSession, table: str, rollups: dict[str, str], keep: str = "28 days", as_of: datetime | str | None = None) -> list[int]:
    """Take partitions that end at or before ``as_of - keep`` out of the readings table; returns their starts.

    First all their buckets in the ``rollups`` (width to path) are replaced by
    those of the readings. The readings then leave the table in one step, so a
    run that breaks off can be repeated, and a second run changes nothing.
    Readings that arrive for a partition after it expired go with the next run
    and leave its rollups alone, as these can no longer be computed.
    """
    seconds = parse_interval(table_meta(spark, table)["chunk_interval"]).micros // 1_000_000
    for width in rollups:
        if seconds * 1_000_000 % parse_interval(width).micros:
            raise ValueError(f"partitions of {table} don't hold whole buckets of {width}")
    end = epoch_seconds(parse_interval(keep).before(resolve_as_of(as_of)))
    old = list_chunks(spark, table).filter(F.col("chunk_start") + seconds <= end).collect()
    first_time = sorted({r["chunk_start"] for r in old} - set(expired_partitions(spark, table)))
    if first_time:
        _secure(spark, read_stored(spark, table).filter(F.col("chunk_start").isin(first_time)), rollups, first_time, seconds)
    remove_folders(spark, table, [(r["chunk_start"], r["load"]) for r in old])
    return sorted({r["chunk_start"] for r in old})


def _secure(spark: SparkSession, readings: DataFrame, rollups: dict[str, str], partitions: list[int], seconds: int) -> None:
    """Replace all stored buckets of some partitions by those of their readings."""
    partition = F.unix_seconds(floor_ts("bucket", f"{seconds} seconds"))
    starts = spark.createDataFrame([(p + k,) for p in partitions for k in range(0, seconds, 86_400)], "start long")
    chunks = [r[0] for r in starts.select(chunk_start(F.timestamp_seconds("start"), ROLLUP_CHUNK)).distinct().collect()]
    with stored_copy(all_rollups(readings, list(rollups)), "secured") as fresh:
        for width, path in rollups.items():
            replace_buckets(spark, path, fresh.filter(F.col("width") == width), lambda stored: stored.filter(~partition.isin(partitions)), chunks)
