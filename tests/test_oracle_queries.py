"""Read-only queries against equivalent DuckDB SQL over the same tables, on sf0.01 and on odd data."""

from __future__ import annotations

import pytest

from gridlake.operators import consumption, measures, reports, rollups
from gridlake.plans import dashboard, report_jobs
from tests.conftest import assert_same_rows, data_dir, duck

# name: (job, equivalent DuckDB SQL, ordered)
CASES = {
    "hourly_power_today": (dashboard.hourly_power_today, consumption.HOURLY_POWER_TODAY_SQL, True),
    "peak_periods": (dashboard.peak_periods, consumption.PEAK_PERIODS_SQL, True),
    "monthly_energy_by_meter": (dashboard.monthly_energy_by_meter, consumption.MONTHLY_ENERGY_BY_METER_SQL, False),
    "power_summary": (dashboard.power_summary, consumption.POWER_SUMMARY_SQL, True),
    "daily_energy": (dashboard.daily_energy, consumption.DAILY_ENERGY_SQL, True),
    "daily_energy_range": (dashboard.daily_energy_range, consumption.DAILY_ENERGY_RANGE_SQL, True),
    "daily_power_trend": (dashboard.daily_power_trend, consumption.DAILY_POWER_TREND_SQL, True),
    "daily_power_trend_range": (dashboard.daily_power_trend_range, consumption.DAILY_POWER_TREND_RANGE_SQL, True),
    "monthly_energy_by_region": (dashboard.monthly_energy_by_region, consumption.MONTHLY_ENERGY_BY_REGION_SQL, True),
    "monthly_energy_by_region_range": (
        dashboard.monthly_energy_by_region_range,
        consumption.MONTHLY_ENERGY_BY_REGION_RANGE_SQL,
        True,
    ),
    "meter_profile_15min": (dashboard.meter_profile_15min, consumption.METER_PROFILE_15MIN_SQL, True),
    "meter_profile_1h": (dashboard.meter_profile_1h, consumption.METER_PROFILE_1H_SQL, True),
    "meter_profile_1d": (dashboard.meter_profile_1d, consumption.METER_PROFILE_1D_SQL, True),
    "rollup_profile_15min": (dashboard.rollup_profile_15min, rollups.ROLLUP_PROFILE_15MIN_SQL, True),
    "rollup_profile_1h": (dashboard.rollup_profile_1h, rollups.ROLLUP_PROFILE_1H_SQL, True),
    "rollup_profile_1d": (dashboard.rollup_profile_1d, rollups.ROLLUP_PROFILE_1D_SQL, True),
    "rollup_15min": (dashboard.rollup_15min, rollups.ROLLUP_15MIN_SQL, False),
    "rollup_1h": (dashboard.rollup_1h, rollups.ROLLUP_1H_SQL, False),
    "rollup_1d": (dashboard.rollup_1d, rollups.ROLLUP_1D_SQL, False),
    "recent_readings": (dashboard.recent_readings, consumption.RECENT_READINGS_SQL, False),
    "recent_readings_meter": (dashboard.recent_readings_meter, consumption.RECENT_READINGS_METER_SQL, False),
    "meter_series": (dashboard.meter_series, consumption.METER_SERIES_SQL, False),
    "fleet_series": (dashboard.fleet_series, consumption.FLEET_SERIES_SQL, True),
    "meter_or_fleet_series": (dashboard.meter_or_fleet_series, consumption.FLEET_SERIES_SQL, True),
    "derive_measures": (dashboard.derive_measures, measures.DERIVE_MEASURES_SQL, False),
    "timing_stats": (report_jobs.timing_stats, reports.TIMING_STATS_SQL, True),
    "timing_median": (report_jobs.timing_median, reports.TIMING_MEDIAN_SQL, False),
    "timing_pivot": (report_jobs.timing_pivot, reports.TIMING_PIVOT_SQL, True),
    "compression_timing_change": (report_jobs.compression_timing_change, reports.COMPRESSION_TIMING_CHANGE_SQL, False),
    "compression_report": (report_jobs.compression_report, reports.COMPRESSION_REPORT_SQL, False),
    "list_partitions": (report_jobs.list_partitions, reports.LIST_PARTITIONS_SQL, False),
    "table_bytes": (report_jobs.table_bytes, reports.TABLE_BYTES_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, scale):
    job, sql, ordered = CASES[name]
    folder = data_dir(scale)
    actual = job(spark, folder)
    expected = duck(folder).sql(sql).fetchall()
    assert_same_rows(actual, expected, ordered=ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_plans_stay_in_the_jvm(spark, name):
    job = CASES[name][0]
    plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
