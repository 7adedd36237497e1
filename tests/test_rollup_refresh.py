"""Rollup refresh: windows, policy ticks, idempotence and late rows."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from gridlake.operators.rollups import FULL_REFRESH_ROLLUPS_SQL, POLICIES, rollup
from gridlake.plans import REPORT_AS_OF, rollup_jobs
from gridlake.schema import READING_COLUMNS, READINGS
from gridlake.sources import rollup_tables as R
from gridlake.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck

UTC = timezone.utc


def test_policy_windows():
    lo, hi = POLICIES["15 minutes"].window(REPORT_AS_OF)
    assert (lo, hi) == (datetime(2027, 1, 1, 21, 15, tzinfo=UTC), datetime(2027, 1, 4, 20, 0, tzinfo=UTC))
    lo, hi = POLICIES["1 day"].window(REPORT_AS_OF)
    assert (lo, hi) == (datetime(2026, 12, 6, tzinfo=UTC), datetime(2027, 1, 3, tzinfo=UTC))


def test_window_refresh_matches_sql(spark):
    folder = data_dir("odd")
    assert_same_rows(rollup_jobs.refresh_rollup_window(spark, folder), duck(folder).sql(rollup_jobs.REFRESH_ROLLUP_WINDOW_SQL).fetchall())


def test_policy_tick_matches_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(rollup_jobs.rollup_policy_tick(spark, folder), duck(folder).sql(rollup_jobs.ROLLUP_POLICY_TICK_SQL).fetchall())


def test_full_refresh_matches_sql(spark):
    folder = data_dir("odd")
    assert_same_rows(rollup_jobs.full_refresh_rollups(spark, folder), duck(folder).sql(FULL_REFRESH_ROLLUPS_SQL).fetchall())


def test_repeated_tick_changes_nothing_and_late_rows_fold_in(spark, scratch_dir):
    folder = data_dir("odd")
    base = os.path.join(scratch_dir, "ticks")
    paths = rollup_jobs.seed_rollups(spark, folder, base)
    readings = read_table(spark, f"{folder}/energy_readings.parquet")
    R.policy_tick(spark, readings, paths["15 minutes"], "15 minutes", REPORT_AS_OF)
    first = R.read_rollup(spark, paths["15 minutes"]).collect()
    R.policy_tick(spark, readings, paths["15 minutes"], "15 minutes", REPORT_AS_OF)
    assert_same_rows(R.read_rollup(spark, paths["15 minutes"]), first)
    # A made-up late reading inside the 15-minute window and one outside it.
    late = spark.createDataFrame(
        [
            (10**9, "9999999999", datetime(2027, 1, 2, 10, 1, tzinfo=UTC), 5.0, 230.0, 1.0, 50.0, 0.4),
            (10**9 + 1, "9999999999", datetime(2026, 12, 25, 10, 1, tzinfo=UTC), 7.0, 230.0, 1.0, 50.0, 0.6),
        ],
        READINGS,
    )
    more = readings.unionByName(late.select(*READING_COLUMNS))
    for w in paths:
        R.policy_tick(spark, more, paths[w], w, REPORT_AS_OF)
    got = {
        w: {(r["bucket"], r["avg_power"]) for r in R.read_rollup(spark, p).filter(F.col("meter_id") == "9999999999").collect()}
        for w, p in paths.items()
    }
    assert got["15 minutes"] == {(datetime(2027, 1, 2, 10, 0), 5.0)}
    assert (datetime(2026, 12, 25, 10, 0), 7.0) not in got["1 hour"]
    assert (datetime(2026, 12, 25), 7.0) in got["1 day"]


def test_refresh_empties_partitions_without_readings(spark, scratch_dir):
    path = os.path.join(scratch_dir, "emptied")
    # Made-up stored rollup rows in two partitions; the refresh window covers the first only.
    stored = spark.createDataFrame(
        [("1", datetime(2024, 1, 5, 1, tzinfo=UTC), 1.0, 1.0, 1.0), ("1", datetime(2024, 2, 5, 1, tzinfo=UTC), 2.0, 2.0, 2.0)],
        "meter_id string, bucket timestamp, avg_power double, max_power double, total_energy double",
    )
    R.write_rollup_table(stored, path, "1 hour")
    none = spark.createDataFrame([], READINGS)
    R.refresh_rollup(spark, none, path, "1 hour", datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 1, 20, tzinfo=UTC))
    left = R.read_rollup(spark, path).collect()
    assert [(r["bucket"], r["avg_power"]) for r in left] == [(datetime(2024, 2, 5, 1), 2.0)]


def test_full_refresh_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "full")
    readings = read_table(spark, f"{data_dir('odd')}/energy_readings.parquet")
    R.refresh_rollup(spark, readings, path, "1 day")
    first = R.read_rollup(spark, path).collect()
    R.refresh_rollup(spark, readings, path, "1 day")
    assert_same_rows(R.read_rollup(spark, path), first)
    assert_same_rows(first, rollup(readings, "1 day"))


