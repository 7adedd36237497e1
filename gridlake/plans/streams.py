"""Streaming jobs run to completion over the stored messages and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.plans import REPORT_AS_OF, read_source, table_path
from gridlake.plans.ingest import load_csv_into, seed_readings_table
from gridlake.plans.rollup_jobs import STORED_ROLLUPS, seed_rollups
from gridlake.schema import READINGS, ROLLUP
from gridlake.session import configure, work_dir
from gridlake.sources.files import stream_location
from gridlake.sources.messages import read_messages
from gridlake.sources.rollup_tables import open_rollup_tables, write_rollup_table
from gridlake.sources.runlog import write_report
from gridlake.sources.tables import create_table, read_table
from gridlake.streaming.ingest import ingest_stream, read_quarantine
from gridlake.streaming.live import start_live_service
from gridlake.streaming.rollups import maintain_rollups
from gridlake.streaming.scheduled import start_scheduled_service


def ingest_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every stored message through ingest into a new readings table."""
    configure(spark)
    base = work_dir(spark, "ingest-stream")
    table = f"{base}/energy_readings"
    create_table(spark, table)
    stream = read_messages(spark, table_path(data_dir, "meter_messages"), stream=True)
    q = ingest_stream(stream, table, f"{base}/quarantine", f"{base}/_checkpoint", available_now=True)
    q.awaitTermination()
    return read_table(spark, table)


def maintain_rollups_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and keep the three stored rollups current at the report clock."""
    configure(spark)
    base = work_dir(spark, "maintain")
    rollups = seed_rollups(spark, data_dir, base)
    source = table_path(data_dir, "energy_readings")
    reader, location = stream_location(spark, spark.readStream.schema(READINGS), source)
    stream = reader.parquet(location)
    q = maintain_rollups(stream, source, rollups, f"{base}/_checkpoint", clock=lambda: REPORT_AS_OF, available_now=True)
    q.awaitTermination()
    return open_rollup_tables(spark, rollups)


def live_ingest_and_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream and tick the rollup policies after every batch."""
    configure(spark)
    base = work_dir(spark, "live")
    table = f"{base}/energy_readings"
    create_table(spark, table)
    rollups = seed_rollups(spark, data_dir, base)
    stream = read_messages(spark, table_path(data_dir, "meter_messages"), stream=True)
    q = start_live_service(
        stream, table, f"{base}/quarantine", rollups, f"{base}/_checkpoint", clock=lambda: REPORT_AS_OF, available_now=True
    )
    q.awaitTermination()
    return open_rollup_tables(spark, rollups)


def _all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages of meters and of relays as one stream."""
    meters, relays = (read_messages(spark, table_path(data_dir, t), stream=True) for t in ("meter_messages", "relay_messages"))
    return meters.union(relays)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages through ingest and return those that it rejected, with the reason and the load that brought them."""
    configure(spark)
    base = work_dir(spark, "quarantine")
    create_table(spark, f"{base}/energy_readings")
    ingest_stream(_all_messages(spark, data_dir), f"{base}/energy_readings", f"{base}/quarantine", f"{base}/_checkpoint", available_now=True).awaitTermination()
    return read_quarantine(spark, f"{base}/quarantine")


def scheduled_rollup_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages into readings and into rollups, each refreshed on its own schedule up to the report clock."""
    configure(spark)
    base = work_dir(spark, "scheduled")
    create_table(spark, f"{base}/energy_readings")
    rollups = {width: f"{base}/{table}" for width, table in STORED_ROLLUPS.items()}
    for width, path in rollups.items():
        write_rollup_table(spark.createDataFrame([], ROLLUP), path, width)
    start_scheduled_service(
        _all_messages(spark, data_dir),
        f"{base}/energy_readings",
        f"{base}/quarantine",
        f"{base}/arrivals",
        rollups,
        f"{base}/_checkpoint",
        clock=lambda: REPORT_AS_OF,
        available_now=True,
    ).awaitTermination()
    return open_rollup_tables(spark, rollups)


def backfill_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files into the readings table while the message ingest writes to it."""
    configure(spark)
    base = work_dir(spark, "both-loads")
    table = seed_readings_table(spark, data_dir, f"{base}/energy_readings")
    stream = read_messages(spark, table_path(data_dir, "meter_messages"), stream=True)
    ingest = ingest_stream(stream, table, f"{base}/quarantine", f"{base}/_checkpoint", available_now=True)
    _, report = load_csv_into(spark, read_source(spark, data_dir, "csv_lines"), table)
    write_report(report, f"{base}/file_report")
    ingest.awaitTermination()
    return read_table(spark, table)
