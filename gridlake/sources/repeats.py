"""Removal of readings that were delivered and stored more than once."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.schema import READING_COLUMNS
from gridlake.session import stored_copy
from gridlake.sources.retention import expired_partitions
from gridlake.sources.rollup_tables import refresh_buckets, whole_days
from gridlake.sources.tables import MAX_RECORDS_PER_FILE, MERGED, STORED, read_stored, remove_folders, removed_folders

#: Readings are repeats when they agree in all of these; null equals null, NaN equals NaN and -0.0 equals 0.0.
SAME = [c for c in READING_COLUMNS if c != "id"]


def remove_repeats(spark: SparkSession, table: str, rollups: dict[str, str], removed: str) -> list[int]:
    """Keep the smallest id of readings that are equal but for their id; returns the partitions that lost readings.

    The readings that go are written to ``removed`` with the id that stays (see
    ``removed_repeats``), and the buckets of ``rollups`` (width to path) that they
    counted in are computed anew. Only then do they leave the table, in one step:
    a run that breaks off can be repeated, and a second run changes nothing.
    Folders without repeats are left alone, and so are the rollups of expired days.
    """
    stored = read_stored(spark, table)
    # Equal readings meet in the partial aggregation, so a reading sent without end is no hot key here.
    groups = stored.groupBy("chunk_start", *SAME).agg(F.min("id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    with stored_copy(groups, "repeat-groups") as groups:
        chunks = [r[0] for r in groups.select("chunk_start").distinct().collect()]
        if not chunks:
            return []
        keys = groups.select("kept_id", *[F.col(c).alias(f"own_{c}") for c in ["chunk_start", *SAME]])
        equal = [F.col("chunk_start") == F.col("own_chunk_start"), *[F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in SAME]]
        marked = stored.filter(F.col("chunk_start").isin(chunks)).join(keys, equal, "left").select(*STORED.fieldNames(), "kept_id")
        with stored_copy(marked, "repeats") as marked:
            return _replace(spark, table, rollups, removed, marked)


def _replace(spark: SparkSession, table: str, rollups: dict[str, str], removed: str, marked: DataFrame) -> list[int]:
    """Put the folders of ``marked`` that hold repeats in the table anew, without them."""
    run = MERGED + uuid.uuid4().hex[:16]
    stays = F.col("kept_id").isNull() | (F.col("id") == F.col("kept_id"))
    marked.filter(~stays).write.parquet(f"{removed}/removal={run}")
    gone = spark.read.schema(marked.schema).parquet(f"{removed}/removal={run}")
    folders = gone.select("chunk_start", "load").distinct()
    touched = gone.filter(~F.col("chunk_start").isin(expired_partitions(spark, table))).select("meter_id", F.col("timestamp").alias("touched"), "chunk_start")
    left = read_stored(spark, table).filter(whole_days(touched)).join(gone.select("chunk_start", "id"), ["chunk_start", "id"], "left_anti")
    refresh_buckets(left, rollups, touched)
    order = ["chunk_start", "meter_id", F.desc("timestamp")]
    (
        marked.filter(stays)
        .join(folders, ["chunk_start", "load"], "left_semi")
        .withColumn("load", F.lit(run))
        .select(*STORED.fieldNames())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("chunk_start", "load")
        .parquet(table)
    )
    out = [(r[0], r[1]) for r in folders.collect()]
    remove_folders(spark, table, out, by=run)
    spark.catalog.refreshByPath(table)
    return sorted({chunk for chunk, _ in out})


def removed_repeats(spark: SparkSession, table: str, removed: str) -> DataFrame:
    """The readings that ``remove_repeats`` took out of ``table``, each with ``kept_id``, the id of its equal that stays."""
    runs = sorted({r["by"] for r in removed_folders(spark, table) if r["by"]})
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED.fields) + ", kept_id long, removal string"
    try:
        found = spark.read.schema(schema).parquet(removed)
    except AnalysisException:
        found = spark.createDataFrame([], schema)
    # A run that broke off has removed nothing.
    return found.filter(F.col("removal").isin(runs)).select(*READING_COLUMNS, "kept_id")


REMOVE_REPEATED_READINGS_SQL = """
SELECT id, meter_id, timestamp, power, voltage, current, frequency, energy FROM energy_readings
QUALIFY id = min(id) OVER (PARTITION BY meter_id, timestamp, power + 0.0, voltage + 0.0, current + 0.0, frequency + 0.0, energy + 0.0)
"""
