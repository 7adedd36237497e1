"""Ingest jobs: topic selection, payload decoding, validation, appends, CSV and replay."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators.rollups import WIDTHS
from gridlake.plans import read_source, table_path
from gridlake.schema import MEASURES, READING_COLUMNS
from gridlake.session import configure, stored_copy, work_dir
from gridlake.sources import csvfiles, messages
from gridlake.sources.rollup_tables import open_rollup_tables, write_rollup_table
from gridlake.operators.rollups import all_rollups
from gridlake.sources.tables import append_readings, copy_table, read_stored, read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return messages.read_messages(spark, table_path(data_dir, "meter_messages"))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, table_path(data_dir, "energy_readings"))


def seed_readings_table(spark: SparkSession, data_dir: str, target: str, chunk_interval: str = "1 day") -> str:
    """Copy the stored readings, ids included, into a gridlake table at ``target``."""
    copy_table(spark, table_path(data_dir, "energy_readings"), target, chunk_interval)
    return target


def read_meter_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.read_meter_topics(_messages(spark, data_dir))


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_payloads(_messages(spark, data_dir))


def resolve_meter_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.resolve_meter_id(_messages(spark, data_dir))


def resolve_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.resolve_timestamp(_messages(spark, data_dir))


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.validate_readings(_messages(spark, data_dir))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.rejected_messages(_messages(spark, data_dir))


def append_readings_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted subscribed messages to a copy of the readings table."""
    table = seed_readings_table(spark, data_dir, f"{work_dir(spark, 'append')}/energy_readings")
    new = messages.validate_readings(messages.read_meter_topics(_messages(spark, data_dir)))
    append_readings(new.drop("topic", "received_at"), table)
    return read_table(spark, table)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.encode_messages(_readings(spark, data_dir))


def export_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings as bulk CSV files and return the written fields."""
    return csvfiles.export_csv(_readings(spark, data_dir), f"{work_dir(spark, 'export')}/csv")


def load_csv_into(spark: SparkSession, lines: DataFrame, table: str) -> tuple[str, DataFrame]:
    """Load CSV lines into ``table`` (each file all or nothing). Returns the load id and the file report."""
    good, report = csvfiles.judge_files(lines)
    load_id, _ = append_readings(good, table)
    return load_id, report


def load_csv_files(spark: SparkSession, paths: str | list[str], table: str) -> tuple[str, DataFrame]:
    """Bulk-load CSV files from storage into the readings table at ``table``,
    each file all or nothing. Returns the load id and the per-file report."""
    configure(spark)
    return load_csv_into(spark, csvfiles.read_csv_lines(spark, paths), table)


def bulk_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV lines into a copy of the readings table; return the loaded rows."""
    table = seed_readings_table(spark, data_dir, f"{work_dir(spark, 'bulk')}/energy_readings")
    load_id, _ = load_csv_into(spark, read_source(spark, data_dir, "csv_lines"), table)
    return read_stored(spark, table).filter(F.col("load") == F.lit(load_id)).select(*READING_COLUMNS)


def bulk_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file outcome of the bulk load: loaded or failed, rows, first bad line."""
    configure(spark)
    _, report = csvfiles.judge_files(read_source(spark, data_dir, "csv_lines"))
    return report


def replay_readings_through_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the readings as messages, then ingest them again."""
    wire = messages.encode_messages(_readings(spark, data_dir)).select(
        "topic",
        F.col("payload").cast("binary").alias("payload"),
        F.lit(datetime.now(timezone.utc)).alias("received_at"),
    )
    got = messages.validate_readings(messages.read_meter_topics(wire))
    return got.select("meter_id", "timestamp", *MEASURES)


def backfill_then_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the CSV lines, then rebuild the three rollups over all readings."""
    base = work_dir(spark, "backfill")
    table = seed_readings_table(spark, data_dir, f"{base}/energy_readings")
    load_csv_into(spark, read_source(spark, data_dir, "csv_lines"), table)
    paths = {w: f"{base}/rollup_{w.replace(' ', '_')}" for w in WIDTHS}
    rebuild_rollups(spark, read_table(spark, table), paths)
    return open_rollup_tables(spark, paths)


def rebuild_rollups(spark: SparkSession, r: DataFrame, paths: dict[str, str]) -> None:
    """Replace all content of the rollup tables at ``paths`` (width to path) from one scan of ``r``."""
    with stored_copy(all_rollups(r, list(paths)), "rollups") as every:
        for w, path in paths.items():
            write_rollup_table(every.filter(F.col("width") == F.lit(w)).drop("width"), path, w)


READ_METER_TOPICS_SQL = """
SELECT topic, payload, received_at FROM meter_messages
WHERE topic = 'energy/meters' OR starts_with(topic, 'energy/meters/')
"""


def _fixed_sql(col: str, decimals: int) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE printf('%.{decimals}f', {col}) END AS {col}"


EXPORT_READINGS_CSV_SQL = f"""
SELECT meter_id, strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp",
       {_fixed_sql('power', 4)}, {_fixed_sql('voltage', 2)}, {_fixed_sql('current', 3)},
       {_fixed_sql('frequency', 3)}, {_fixed_sql('energy', 6)}
FROM energy_readings
"""

REPLAY_READINGS_THROUGH_INGEST_SQL = """
SELECT meter_id, "timestamp", round(power, 4) AS power, round(voltage, 2) AS voltage, round(current, 3) AS current,
       round(frequency, 3) AS frequency, round(energy, 6) AS energy
FROM energy_readings WHERE meter_id <> ''
"""
