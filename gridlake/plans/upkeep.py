"""Upkeep of the readings store: expiry, audits, merged files and refreshes after a backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.time import epoch_seconds_to_ts
from gridlake.operators import audits
from gridlake.operators.reports import file_listing
from gridlake.plans import REPORT_AS_OF, read_source, table_path
from gridlake.plans.ingest import load_csv_into, seed_readings_table
from gridlake.plans.layouts import EXPERIMENT_TABLES, build_layouts
from gridlake.plans.rollup_jobs import STORED_ROLLUPS, seed_rollups
from gridlake.session import configure, materialize, work_dir
from gridlake.sources.messages import read_messages, read_meter_topics, validate_readings
from gridlake.sources.repeats import remove_repeats
from gridlake.sources.retention import expire_readings, expired_partitions
from gridlake.sources.rollup_tables import open_rollup_tables, read_rollup, refresh_changed
from gridlake.sources.tables import append_readings, compact_cold, create_table, list_files, merge_loads, partition_loads, read_stored, read_table


def meter_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.reporting_gaps(read_source(spark, data_dir, "energy_readings"))


def stale_rollup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    stored = open_rollup_tables(spark, {w: table_path(data_dir, t) for w, t in STORED_ROLLUPS.items()})
    return audits.stale_rollups(read_source(spark, data_dir, "energy_readings"), stored, REPORT_AS_OF)


def expire_old_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire readings older than four weeks, then report each day's readings that are left and its energy."""
    configure(spark)
    base = work_dir(spark, "expiry")
    table = seed_readings_table(spark, data_dir, f"{base}/energy_readings")
    rollups = seed_rollups(spark, data_dir, base)
    expire_readings(spark, table, rollups, "28 days", REPORT_AS_OF)
    return history_report(spark, table, rollups["1 day"])


def history_report(spark: SparkSession, table: str, daily_rollup: str) -> DataFrame:
    """Each day of a readings table in daily partitions: ``(day, expired, readings_left, total_energy)``, expired days from the rollup."""
    left = read_stored(spark, table).groupBy("chunk_start").agg(F.count("*").alias("readings_left"), F.sum("energy").alias("total_energy"))
    gone = spark.createDataFrame([(c,) for c in expired_partitions(spark, table)], "chunk_start long")
    energy = read_rollup(spark, daily_rollup).groupBy(F.unix_seconds("bucket").alias("chunk_start")).agg(F.sum("total_energy").alias("total_energy"))
    expired = gone.join(energy, "chunk_start", "left").join(left.select("chunk_start", "readings_left"), "chunk_start", "left")
    rows = left.join(gone, "chunk_start", "left_anti").select("chunk_start", F.lit(False).alias("expired"), "readings_left", "total_energy")
    rows = rows.union(expired.select("chunk_start", F.lit(True), F.coalesce("readings_left", F.lit(0)), "total_energy"))
    return rows.select(epoch_seconds_to_ts("chunk_start").alias("day"), "expired", "readings_left", "total_energy")


def refresh_changed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files, then refresh exactly the stored buckets that they touched."""
    configure(spark)
    base = work_dir(spark, "changed")
    table = seed_readings_table(spark, data_dir, f"{base}/energy_readings")
    rollups = seed_rollups(spark, data_dir, base)
    load_id, _ = load_csv_into(spark, read_source(spark, data_dir, "csv_lines"), table)
    refresh_changed(spark, table, rollups, [load_id])
    return open_rollup_tables(spark, rollups)


def remove_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove readings that were stored more than once, correct the rollups, and return the readings that stay."""
    configure(spark)
    base = work_dir(spark, "repeats")
    table = seed_readings_table(spark, data_dir, f"{base}/energy_readings")
    remove_repeats(spark, table, seed_rollups(spark, data_dir, base), f"{base}/removed_readings")
    return read_table(spark, table)


def merge_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the messages of each day as a load of its own, merge the files of each partition, and count both."""
    configure(spark)
    table = f"{work_dir(spark, 'merge')}/energy_readings"
    create_table(spark, table)
    accepted = materialize(validate_readings(read_meter_topics(read_messages(spark, table_path(data_dir, "meter_messages")))))
    received = F.to_date("received_at")
    days = [r[0] for r in accepted.select(received.alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        append_readings(accepted.filter(received == F.lit(day)).drop("topic", "received_at"), table, load_id=f"day-{day}")
    before = materialize(list_files(spark, table))
    merge_loads(spark, table)
    if days:
        append_readings(accepted.filter(received == F.lit(days[-1])).drop("topic", "received_at"), table, load_id=f"day-{days[-1]}")
    loads = spark.createDataFrame([(c, len(own)) for c, own in partition_loads(spark, table).items()], "chunk_start long, load_count long")
    count = lambda files, name: files.groupBy("chunk_start").agg(F.count("*").alias(name))
    rows = count(read_stored(spark, table), "row_count").join(loads, "chunk_start")
    rows = rows.join(count(before, "files_before"), "chunk_start").join(count(list_files(spark, table), "files_after"), "chunk_start")
    return rows.select(epoch_seconds_to_ts("chunk_start").alias("day"), "row_count", "load_count", "files_before", "files_after")


def stored_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, rows and size of every partition of three layouts, before and after cold ones are compressed."""
    configure(spark)
    report = None
    for name, path in build_layouts(spark, data_dir, work_dir(spark, "partitions")).items():
        size = lambda column: list_files(spark, path).groupBy("chunk_start").agg(F.sum("bytes").alias(column))
        before = materialize(size("bytes_before"))
        compressed = compact_cold(spark, path, "24 hours", REPORT_AS_OF)
        # Without other columns, the count comes from the files' footers.
        rows = read_stored(spark, path).groupBy("chunk_start").agg(F.count("*").alias("row_count"))
        rows = rows.join(before, "chunk_start").join(size("bytes_after"), "chunk_start").select(
            F.lit(name).alias("table_name"),
            epoch_seconds_to_ts("chunk_start").alias("range_start"),
            (epoch_seconds_to_ts("chunk_start") + F.expr(f"INTERVAL {EXPERIMENT_TABLES[name]}")).alias("range_end"),
            "row_count",
            F.col("chunk_start").isin(compressed).alias("compressed"),
            "bytes_before",
            "bytes_after",
        )
        report = rows if report is None else report.union(rows)
    return report


def storage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data files of the three layouts before and after cold partitions are compressed."""
    configure(spark)
    paths = build_layouts(spark, data_dir, work_dir(spark, "listing"))
    before = materialize(file_listing(spark, paths, "before"))
    for path in paths.values():
        compact_cold(spark, path, "24 hours", REPORT_AS_OF)
    return before.union(file_listing(spark, paths, "after"))
