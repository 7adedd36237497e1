"""Rollup maintenance jobs: full refresh, windowed refresh and policy ticks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators.rollups import WIDTHS
from gridlake.plans import REPORT_AS_OF, table_path
from gridlake.plans.ingest import rebuild_rollups
from gridlake.session import configure, work_dir
from gridlake.sources.rollup_tables import open_rollup_tables, policy_tick, read_rollup, refresh_rollup, write_rollup_table
from gridlake.sources.tables import read_table

# Stored rollup tables by width.
STORED_ROLLUPS = {"15 minutes": "stored_rollup_15m", "1 hour": "stored_rollup_1h", "1 day": "stored_rollup_1d"}
WINDOW_START = datetime(2026, 12, 20, tzinfo=timezone.utc)
WINDOW_END = datetime(2026, 12, 27, tzinfo=timezone.utc)


def seed_rollups(spark: SparkSession, data_dir: str, base: str, widths: list[str] = WIDTHS) -> dict[str, str]:
    """Copy the stored rollups into gridlake rollup tables under ``base``."""
    paths = {}
    for w in widths:
        p = f"{base}/{STORED_ROLLUPS[w]}"
        write_rollup_table(read_rollup(spark, table_path(data_dir, STORED_ROLLUPS[w])), p, w)
        paths[w] = p
    return paths


def full_refresh_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    paths = seed_rollups(spark, data_dir, work_dir(spark, "full-refresh"))
    rebuild_rollups(spark, read_table(spark, table_path(data_dir, "energy_readings")), paths)
    return open_rollup_tables(spark, paths)


def refresh_rollup_window(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    paths = seed_rollups(spark, data_dir, work_dir(spark, "window"), ["1 hour"])
    readings = read_table(spark, table_path(data_dir, "energy_readings"))
    refresh_rollup(spark, readings, paths["1 hour"], "1 hour", WINDOW_START, WINDOW_END)
    return read_rollup(spark, paths["1 hour"])


def rollup_policy_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    paths = seed_rollups(spark, data_dir, work_dir(spark, "tick"))
    readings = read_table(spark, table_path(data_dir, "energy_readings"))
    for w, p in paths.items():
        policy_tick(spark, readings, p, w, REPORT_AS_OF)
    return open_rollup_tables(spark, paths)


def _window_sql(table: str, bucket_sql: str, lo: datetime, hi: datetime, width: str | None = None) -> str:
    tag = f"'{width}' AS width, " if width else ""
    lo_s, hi_s = lo.strftime("%Y-%m-%d %H:%M:%S+00"), hi.strftime("%Y-%m-%d %H:%M:%S+00")
    return f"""
SELECT {tag}meter_id, bucket, avg_power, max_power, total_energy FROM {table}
WHERE NOT (bucket >= TIMESTAMPTZ '{lo_s}' AND bucket < TIMESTAMPTZ '{hi_s}')
UNION ALL
SELECT {tag}meter_id, {bucket_sql} AS bucket, avg(power) AS avg_power, max(power) AS max_power, sum(energy) AS total_energy
FROM energy_readings
WHERE "timestamp" >= TIMESTAMPTZ '{lo_s}' AND "timestamp" < TIMESTAMPTZ '{hi_s}'
GROUP BY ALL
"""


def _bucket_sql(width: str) -> str:
    from gridlake.operators.consumption import BUCKET_1D_SQL, BUCKET_1H_SQL, BUCKET_15M_SQL

    return {"15 minutes": BUCKET_15M_SQL, "1 hour": BUCKET_1H_SQL, "1 day": BUCKET_1D_SQL}[width]


REFRESH_ROLLUP_WINDOW_SQL = _window_sql("stored_rollup_1h", _bucket_sql("1 hour"), WINDOW_START, WINDOW_END)


def _tick_sql() -> str:
    from gridlake.operators.rollups import POLICIES

    return "\nUNION ALL\n".join(
        f"SELECT * FROM ({_window_sql(STORED_ROLLUPS[w], _bucket_sql(w), *POLICIES[w].window(REPORT_AS_OF), width=w)})"
        for w in WIDTHS
    )


ROLLUP_POLICY_TICK_SQL = _tick_sql()
