"""Layout jobs: table creation, partitioned copies, pruned scans and compaction."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.time import epoch_seconds_to_ts
from gridlake.operators import consumption as q
from gridlake.operators.layouts import LAYOUT_INTERVALS, agreement, layout_summary as summarize, table_summary
from gridlake.plans import REPORT_AS_OF, table_path
from gridlake.schema import READING_COLUMNS
from gridlake.session import configure, materialize, work_dir
from gridlake.sources.tables import (
    compact_cold,
    copy_table,
    create_table,
    read_readings,
    read_stored,
    read_table,
    scan,
    write_partitioned,
)

SCAN_START = datetime(2026, 12, 24, tzinfo=timezone.utc)
SCAN_END = datetime(2026, 12, 31, tzinfo=timezone.utc)
# Layout tables of the interval experiment: name and partition interval.
EXPERIMENT_TABLES = {"energy_readings_3h": "3 hours", "energy_readings": "1 day", "energy_readings_week": "1 week"}


def _source(data_dir: str) -> str:
    return table_path(data_dir, "energy_readings")


def create_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    target = f"{work_dir(spark, 'create')}/energy_readings_3h"
    return create_table(spark, target, "3 hours", like=_source(data_dir), recreate=True)


def scan_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the readings out in daily partitions, then read one week of them."""
    configure(spark)
    target = f"{work_dir(spark, 'scan')}/energy_readings"
    write_partitioned(read_table(spark, _source(data_dir)), target, "1 day", replace=True)
    return scan(spark, target, SCAN_START, SCAN_END)


def _with_chunk_ts(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path).select(*READING_COLUMNS, epoch_seconds_to_ts("chunk_start").alias("chunk_start"))


def write_partitioned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    target = f"{work_dir(spark, 'layout')}/energy_readings"
    write_partitioned(read_table(spark, _source(data_dir)), target, "1 day", replace=True)
    return _with_chunk_ts(spark, target)


def copy_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    target = f"{work_dir(spark, 'copy')}/energy_readings_week"
    copy_table(spark, _source(data_dir), target, "1 week")
    return _with_chunk_ts(spark, target)


def build_layouts(spark: SparkSession, data_dir: str, base: str) -> dict[str, str]:
    """Create the three layout tables under ``base`` and copy every reading into each."""
    paths = {}
    for name, interval in EXPERIMENT_TABLES.items():
        path = f"{base}/{name}"
        create_table(spark, path, interval, like=_source(data_dir), recreate=True)
        copy_table(spark, _source(data_dir), path, interval)
        paths[name] = path
    return paths


def chunk_interval_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    paths = build_layouts(spark, data_dir, work_dir(spark, "chunks"))
    return table_summary(spark, {n: (p, EXPERIMENT_TABLES[n]) for n, p in paths.items()})


def layout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return summarize(read_table(spark, _source(data_dir)), LAYOUT_INTERVALS)


def compress_cold_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    target = f"{work_dir(spark, 'compress')}/energy_readings"
    copy_table(spark, _source(data_dir), target, "1 day")
    compact_cold(spark, target, "24 hours", REPORT_AS_OF)
    return read_table(spark, target)


BASELINE_QUERIES = {
    "Q1": (lambda r: q.hourly_power_today(r, REPORT_AS_OF), ["hour"]),
    "Q2": (lambda r: q.peak_periods(r, REPORT_AS_OF), ["period"]),
    "Q3": (lambda r: q.monthly_energy_by_meter(r), ["meter_id", "month"]),
    "Q4": (lambda r: q.power_summary(r), []),
}


def layout_query_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Q1 to Q4 on the three layouts and compare each with the daily layout."""
    configure(spark)
    paths = build_layouts(spark, data_dir, work_dir(spark, "agree"))
    labels = {"energy_readings_3h": "3 hours", "energy_readings": "1 day", "energy_readings_week": "1 week"}
    rows = []
    for qid, (query, keys) in BASELINE_QUERIES.items():
        baseline = materialize(query(read_readings(spark, paths["energy_readings"])))
        for name, path in paths.items():
            result = query(read_readings(spark, path))
            rows.append(agreement(qid, labels[name], result, baseline, keys))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.orderBy("query_id", "layout")




def _week_sql() -> str:
    w = 604_800_000_000
    return q.bucket_sql(w)


CREATE_READINGS_TABLE_SQL = "SELECT id, meter_id, \"timestamp\", power, voltage, current, frequency, energy FROM energy_readings WHERE false"
SCAN_TIME_RANGE_SQL = """
SELECT id, meter_id, "timestamp", power, voltage, current, frequency, energy FROM energy_readings
WHERE "timestamp" >= TIMESTAMPTZ '2026-12-24 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-12-31 00:00:00+00'
"""
WRITE_PARTITIONED_LAYOUT_SQL = f"""
SELECT id, meter_id, "timestamp", power, voltage, current, frequency, energy, {q.BUCKET_1D_SQL} AS chunk_start FROM energy_readings
"""
COPY_TABLE_LAYOUT_SQL = f"""
SELECT id, meter_id, "timestamp", power, voltage, current, frequency, energy, {_week_sql()} AS chunk_start FROM energy_readings
"""
COMPRESS_COLD_PARTITIONS_SQL = "SELECT id, meter_id, \"timestamp\", power, voltage, current, frequency, energy FROM energy_readings"
LAYOUT_QUERY_AGREEMENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{qid}' AS query_id, '{layout}' AS layout, (SELECT CAST(count(*) AS BIGINT) FROM ({sql})) AS row_count, true AS agrees"
    for qid, sql in [
        ("Q1", q.HOURLY_POWER_TODAY_SQL),
        ("Q2", q.PEAK_PERIODS_SQL),
        ("Q3", q.MONTHLY_ENERGY_BY_METER_SQL),
        ("Q4", q.POWER_SUMMARY_SQL),
    ]
    for layout in ["1 day", "1 week", "3 hours"]
)
