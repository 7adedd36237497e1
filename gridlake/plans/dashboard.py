"""Consumption jobs: the baseline queries, dashboard panels, profiles and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators import consumption as q
from gridlake.operators import measures, rollups
from gridlake.plans import LIVE_METER, PROFILE_METER, REPORT_AS_OF, table_path
from gridlake.session import configure
from gridlake.sources.rollup_tables import read_rollup
from gridlake.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, table_path(data_dir, "energy_readings"))


def hourly_power_today(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.hourly_power_today(readings(spark, data_dir), REPORT_AS_OF)


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.peak_periods(readings(spark, data_dir), REPORT_AS_OF)


def monthly_energy_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.monthly_energy_by_meter(readings(spark, data_dir))


def power_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.power_summary(readings(spark, data_dir))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.daily_energy(readings(spark, data_dir), REPORT_AS_OF)


def daily_energy_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.daily_energy_range(readings(spark, data_dir), as_of=REPORT_AS_OF)


def daily_power_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.daily_power_trend(readings(spark, data_dir), REPORT_AS_OF)


def daily_power_trend_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.daily_power_trend_range(readings(spark, data_dir), as_of=REPORT_AS_OF)


def monthly_energy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.monthly_energy_by_region(readings(spark, data_dir), REPORT_AS_OF)


def monthly_energy_by_region_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.monthly_energy_by_region_range(readings(spark, data_dir), as_of=REPORT_AS_OF)


def _profile(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    width, lookback = q.PROFILE_PRESETS[preset]
    return q.meter_profile(readings(spark, data_dir), PROFILE_METER, width, lookback, REPORT_AS_OF)


def meter_profile_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, "15min")


def meter_profile_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, "1h")


def meter_profile_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, "1d")


def _stored_profile(spark: SparkSession, data_dir: str, preset: str, table: str) -> DataFrame:
    configure(spark)
    _, lookback = q.PROFILE_PRESETS[preset]
    stored = read_rollup(spark, table_path(data_dir, table))
    return rollups.rollup_profile(stored, PROFILE_METER, lookback, REPORT_AS_OF)


def rollup_profile_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_profile(spark, data_dir, "15min", "stored_rollup_15m")


def rollup_profile_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_profile(spark, data_dir, "1h", "stored_rollup_1h")


def rollup_profile_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_profile(spark, data_dir, "1d", "stored_rollup_1d")


def rollup_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.rollup_15min(readings(spark, data_dir))


def rollup_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.rollup_1h(readings(spark, data_dir))


def rollup_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.rollup_1d(readings(spark, data_dir))


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.recent_readings(readings(spark, data_dir), None, "1 hour", REPORT_AS_OF)


def recent_readings_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.recent_readings(readings(spark, data_dir), LIVE_METER, "1 hour", REPORT_AS_OF)


def meter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.meter_series(readings(spark, data_dir), PROFILE_METER, as_of=REPORT_AS_OF)


def fleet_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.fleet_series(readings(spark, data_dir), as_of=REPORT_AS_OF)


def meter_or_fleet_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.meter_or_fleet_series(readings(spark, data_dir), "", as_of=REPORT_AS_OF)


def derive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.derive_measures(readings(spark, data_dir))
