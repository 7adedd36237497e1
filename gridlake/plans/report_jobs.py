"""Report jobs over the benchmark run log and the storage listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import reports
from gridlake.plans import read_source
from gridlake.session import work_dir
from gridlake.sources.runlog import read_run_log, write_report, write_run_log


def timing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timing_stats(read_source(spark, data_dir, "run_log"))


def timing_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timing_median(read_source(spark, data_dir, "run_log"))


def timing_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timing_pivot(read_source(spark, data_dir, "run_log"))


def compression_timing_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compression_timing_change(read_source(spark, data_dir, "run_log"))


def compression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compression_report(read_source(spark, data_dir, "storage_files"))


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.list_partitions(read_source(spark, data_dir, "storage_files"), read_source(spark, data_dir, "table_layouts"))


def table_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_bytes(read_source(spark, data_dir, "storage_files"), read_source(spark, data_dir, "table_layouts"))


def storage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.storage_stats(read_source(spark, data_dir, "storage_files"), read_source(spark, data_dir, "table_layouts"))


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the run log as a CSV file for each configuration, and report from these files how much faster rollups answer."""
    runs, base = read_source(spark, data_dir, "run_log"), work_dir(spark, "benchmark-report")
    paths = {}
    for number, row in enumerate(runs.select("config").distinct().collect()):
        paths[row["config"]] = f"{base}/runs_{number}"
        write_run_log(runs.filter(F.col("config") == row["config"]), paths[row["config"]])
    saved = read_run_log(spark, paths)
    write_report(saved.groupBy("query_id", "config").agg(F.avg("execution_ms").alias("mean_ms")), f"{base}/summary")
    return reports.rollup_speedup(saved)
