"""Hand-built edge cases of the queries, on small made-up readings."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from gridlake.functions.text import pretty_size
from gridlake.operators import consumption as q
from gridlake.operators import measures, reports, rollups
from gridlake.schema import READINGS, RUN_LOG
from tests.conftest import assert_same_rows

UTC = timezone.utc
AS_OF = datetime(2024, 1, 30, 23, 7, tzinfo=UTC)


def readings(spark, rows):
    """Made-up readings: (meter_id, timestamp, power, energy) with other measures fixed."""
    data = [(i + 1, m, t, p, 230.0, 1.0, 50.0, e) for i, (m, t, p, e) in enumerate(rows)]
    return spark.createDataFrame(data, READINGS)


def ts(*a):
    return datetime(*a, tzinfo=UTC)


def test_bucket_edges(spark):
    r = readings(spark, [("1", ts(2024, 1, 1, 0, 14, 59, 999999), 1.0, 0.1), ("1", ts(2024, 1, 1, 0, 15), 2.0, 0.2)])
    got = sorted(row["bucket"] for row in rollups.rollup_15min(r).collect())
    assert got == [datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, 0, 15)]


def test_month_edges(spark):
    r = readings(spark, [("1", ts(2024, 1, 31, 23, 59, 59), 1.0, 0.1), ("1", ts(2024, 2, 1), 2.0, 0.2)])
    assert q.monthly_energy_by_meter(r).count() == 2
    region = q.monthly_energy_by_region(r, as_of=ts(2024, 2, 2), lookback="12 months").collect()
    assert [(x["region"], x["month"]) for x in region] == [("1", datetime(2024, 1, 1)), ("1", datetime(2024, 2, 1))]


def test_hourly_mean_is_over_readings_not_buckets(spark):
    rows = [("1", ts(2024, 1, 30, 10, m), 1.0, 0.1) for m in (0, 5, 10)] + [("1", ts(2024, 1, 30, 10, 20), 5.0, 0.1)]
    got = q.hourly_power_today(readings(spark, rows), AS_OF).collect()
    assert [(x["hour"], x["avg_power"]) for x in got] == [(datetime(2024, 1, 30, 10), 2.0)]


def test_null_period_ranks_first_and_counts(spark):
    rows = [("1", ts(2024, 1, 29, 1, 0), None, None), ("1", ts(2024, 1, 29, 2, 0), 9.0, 0.1), ("1", ts(2024, 1, 29, 3, 0), 1.0, 0.1)]
    r = readings(spark, rows)
    top = q.peak_periods(r, AS_OF).collect()
    assert top[0]["avg_power"] is None and top[1]["avg_power"] == 9.0
    summary = q.power_summary(r).collect()[0]
    assert (summary["row_count"], summary["max_power"], summary["min_power"]) == (3, 9.0, 1.0)


def test_empty_table_summary(spark):
    empty = spark.createDataFrame([], READINGS)
    assert tuple(q.power_summary(empty).collect()[0]) == (0, None, None, None)


def test_future_rows_are_kept(spark):
    rows = [("1", ts(2024, 1, 30, 22, 0), 1.0, 0.1), ("1", ts(2027, 7, 1), 3.0, 0.3)]
    r = readings(spark, rows)
    assert q.hourly_power_today(r, AS_OF).count() == 2
    assert q.daily_energy(r, AS_OF).count() == 2
    assert q.recent_readings(r, None, "1 hour", AS_OF).count() == 1


def test_partial_first_bucket_raw_versus_rollup(spark):
    rows = [("2000000001", ts(2024, 1, 29, 23, 5), 4.0, 0.1), ("2000000001", ts(2024, 1, 29, 23, 10), 2.0, 0.1)]
    r = readings(spark, rows)
    raw = q.meter_profile(r, "2000000001", "15 minutes", "1 day", AS_OF).collect()
    assert [(x["bucket"], x["avg_power"]) for x in raw] == [(datetime(2024, 1, 29, 23, 0), 2.0)]
    stored = rollups.rollup(r, "15 minutes")
    assert rollups.rollup_profile(stored, "2000000001", "1 day", AS_OF).count() == 0


def test_regions_are_first_code_point(spark):
    rows = [(m, ts(2024, 1, 30), 1.0, 0.1) for m in ["", " 1000000001", "ab1", "１000"]]
    got = {x["region"] for x in q.monthly_energy_by_region(readings(spark, rows), AS_OF).collect()}
    assert got == {"", " ", "a", "１"}


def test_missing_timing_is_null_cell(spark):
    t = ts(2024, 1, 1)
    # Made-up run records: Q1 in two configurations, Q2 in one with no time.
    runs = spark.createDataFrame(
        [("Q1", "d", 1, 10.0, "f", t, "1-day"), ("Q1", "d", 1, 30.0, "f", t, "3-hour"), ("Q2", "d", 1, None, "f", t, "1-day")],
        RUN_LOG,
    )
    rows = {x["query_id"]: tuple(x)[1:] for x in reports.timing_pivot(runs).collect()}
    assert rows == {"Q1": (10.0, 30.0, None), "Q2": (None, None, None)}
    median = {(x["query_id"], x["config"]): (x["median_ms"], x["runs"]) for x in reports.timing_median(runs).collect()}
    assert median[("Q2", "1-day")] == (None, 1)


def _pretty(b: int) -> str:
    if b < 10240:
        return f"{b} bytes"
    h, units, i = b // 512, ["kB", "MB", "GB", "TB"], 0
    while h >= 20480 and i < 3:
        h //= 1024
        i += 1
    return f"{(h + 1) // 2} {units[i]}"


def test_pretty_size_rule(spark):
    values = [0, 1, 10239, 10240, 10751, 10752, 20480 * 512 - 1, 20480 * 512, 10 * 2**20, 10 * 2**30 + 5, 3 * 2**40, 2**62]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "b long").select(pretty_size("b")).collect()]
    assert got == [_pretty(v) for v in values]


def test_storage_stats_table_without_files(spark):
    # Made-up layouts and file listing: t2 has no files.
    layouts = spark.createDataFrame(
        [("t1", "readings", "1 day"), ("t2", "readings", "1 day"), ("r", "rollup", "10 days")],
        "table_name string, kind string, chunk_interval string",
    )
    files = spark.createDataFrame(
        [("t1", "p1", ts(2024, 1, 1), 20000, "after"), ("t1", "p2", None, 100, "after")],
        "table_name string, path string, chunk_start timestamp, bytes long, snapshot string",
    )
    got = {x["table_name"]: (x["size"], x["chunk_count"]) for x in reports.storage_stats(files, layouts).collect()}
    assert got == {"t1": ("20 kB", 1), "t2": ("0 bytes", None)}


@pytest.mark.parametrize("voltage,power,current", [(0.0, 2.0, 2000.0), (None, 2.0, None), (230.0, None, None)])
def test_derive_measures_guards(spark, voltage, power, current):
    r = spark.createDataFrame([(1, "1", ts(2024, 1, 1), power, voltage, None, None, None)], READINGS)
    row = measures.derive_measures(r).collect()[0]
    assert row["current"] == current
    assert row["energy"] == (None if power is None else power * 300 / 3600)


def test_fleet_series_and_union_agree(spark):
    rows = [(m, ts(2024, 1, 30) + timedelta(minutes=7 * i), float(i), 0.1) for i, m in enumerate(["1", "2", "1", "3"])]
    r = readings(spark, rows)
    assert_same_rows(q.meter_or_fleet_series(r, "", as_of=AS_OF), q.fleet_series(r, as_of=AS_OF), ordered=True)
    assert_same_rows(q.meter_or_fleet_series(r, "1", as_of=AS_OF), q.meter_series(r, "1", as_of=AS_OF), ordered=True)
    plan = q.meter_or_fleet_series(r, "1", as_of=AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan
