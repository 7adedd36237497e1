"""Upkeep of the store: expiry, merged files, audits, schedules and loads at the same time."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridlake.operators import audits
from gridlake.operators.rollups import POLICIES, WIDTHS, all_rollups
from gridlake.plans import REPORT_AS_OF, read_source, rollup_jobs, streams, upkeep
from gridlake.plans.benchmarks import plan_text
from gridlake.plans.ingest import seed_readings_table
from gridlake.schema import MESSAGES, READING_COLUMNS, ROLLUP
from gridlake.session import configure
from gridlake.sources import csvfiles, messages as M, repeats, retention, rollup_tables as R, tables as T
from gridlake.streaming.rollups import tick_all
from gridlake.streaming.scheduled import start_scheduled_service
from tests.conftest import assert_same_rows, data_dir, duck
from tests.test_messages import python_classify

UTC = timezone.utc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_and_audit_match_sql(spark, folder):
    con = duck(data_dir(folder))
    assert_same_rows(upkeep.meter_reporting_gaps(spark, data_dir(folder)), con.sql(audits.METER_REPORTING_GAPS_SQL).fetchall())
    assert_same_rows(upkeep.stale_rollup_audit(spark, data_dir(folder)), con.sql(audits.STALE_ROLLUP_AUDIT_SQL).fetchall())


def test_gap_rounding_and_audit_of_fresh_rollups(spark):
    configure(spark)
    start = datetime(2027, 1, 1, 0, 58, tzinfo=UTC)
    # Made-up times of two meters: 7 min 29.999999 s, 7.5 min, 2 h and a repeat.
    steps = [0, 449_999_999, 450_000_000, 7_200_000_000, 0]
    times = [start + timedelta(microseconds=sum(steps[: i + 1])) for i in range(5)]
    rows = spark.createDataFrame([(m, t, None, None) for m in ("a", "A") for t in times[::-1]], "meter_id string, timestamp timestamp, power double, energy double")
    found = sorted(tuple(r) for r in audits.reporting_gaps(rows).select("meter_id", "missed").collect())
    assert found == [("A", 1), ("A", 23), ("a", 1), ("a", 23)]
    assert audits.stale_rollups(rows, all_rollups(rows)).count() == 0


def test_gaps_hold_no_table_of_single_readings(spark):
    plan = plan_text(upkeep.meter_reporting_gaps(spark, data_dir("sf0.001")))
    assert "REPARTITION_BY_NUM" in plan
    assert not re.search(r"Keys \[\d+\]: .*timestamp", plan)


def _simulate(readings, as_of):
    """Every tick of every policy, one after the other, over readings (meter, time, received, power, energy)."""
    epoch, held = datetime(1970, 1, 1), {}
    for width, policy in POLICIES.items():
        w, start, end, pause = (R.parse_interval(x).timedelta() for x in (width, policy.start_offset, policy.end_offset, policy.schedule_interval))
        tick = epoch + (min(r[2] for r in readings) - epoch) // pause * pause
        while tick <= as_of:
            inside = lambda b: tick - start <= b and b + w <= tick - end
            buckets = defaultdict(list)
            for meter, time, received, power, energy in readings:
                bucket = epoch + (time - epoch) // w * w
                if received <= tick and inside(bucket):
                    buckets[width, meter, bucket].append((power, energy))
            held = {k: v for k, v in held.items() if k[0] != width or not inside(k[2])}
            held |= {k: (sum(p for p, _ in v) / len(v), max(p for p, _ in v), sum(e for _, e in v)) for k, v in buckets.items()}
            tick += pause
    return [(*k, *v) for k, v in held.items()]


def test_scheduled_rollups_depend_on_arrival_only(spark, scratch_dir):
    configure(spark)
    first, as_of = datetime(2026, 12, 1, 0, 10), datetime(2026, 12, 9, 5, 7)
    # Made-up readings: some arrive at once, some hours, days or a week late.
    late = [0, 1, 50, 90, 3 * 1440 - 30, 3 * 1440 + 10, 7 * 1440 - 100, 7 * 1440 + 100]
    readings = []
    for i in range(64):
        time = first + timedelta(minutes=97 * i)
        readings.append((str(i % 3), time, time + timedelta(minutes=late[i * 5 % 8]), float(i), 0.5))
    rows = [(f"energy/meters/{m}", f'{{"meter_id":"{m}","timestamp":"{t.isoformat()}","power":{p},"energy":{e}}}'.encode(), r) for m, t, r, p, e in readings]
    expected = _simulate([r for r in readings if r[2] <= as_of], as_of)
    for cut in (1, 3):
        base = os.path.join(scratch_dir, f"scheduled-{cut}")
        rollups = {w: f"{base}/{w.replace(' ', '')}" for w in WIDTHS}
        for w, path in rollups.items():
            R.write_rollup_table(spark.createDataFrame([], ROLLUP), path, w)
        T.create_table(spark, f"{base}/readings")
        for part in range(cut):
            # Messages come in another order than they were received; each part is a restart.
            spark.createDataFrame(rows[part::cut], MESSAGES).coalesce(1).write.mode("append").parquet(f"{base}/inbox")
            stream = M.read_messages(spark, f"{base}/inbox", stream=True)
            start_scheduled_service(stream, f"{base}/readings", f"{base}/bad", f"{base}/arrivals", rollups, f"{base}/_ckpt", lambda: as_of, available_now=True).awaitTermination()
        assert_same_rows(R.open_rollup_tables(spark, rollups), expected)
        assert T.read_table(spark, f"{base}/readings").count() == len(rows)


def test_quarantine_and_readings_are_all_messages(spark):
    folder = data_dir("odd")
    rows = [tuple(r) for t in ("meter_messages", "relay_messages") for r in M.read_meter_topics(read_source(spark, folder, t).select("topic", "payload", "received_at")).collect()]
    expected = [(*row, found[2]) for row, found in zip(rows, python_classify(rows)) if found[2]]
    found = streams.ingest_quarantine(spark, folder)
    assert found.columns == ["topic", "payload", "received_at", "reason", "load_id"] and found.where("load_id IS NULL").isEmpty()
    assert_same_rows(found.drop("load_id"), expected)


def test_expiry_keeps_history_and_runs_twice(spark, scratch_dir):
    configure(spark)
    base = os.path.join(scratch_dir, "expiry")
    table = seed_readings_table(spark, data_dir("sf0.001"), f"{base}/readings")
    rollups = rollup_jobs.seed_rollups(spark, data_dir("sf0.001"), base)
    day = F.unix_seconds(F.date_trunc("day", "timestamp"))
    before = {r[0]: (r[1], r[2]) for r in T.read_table(spark, table).groupBy(day).agg(F.count("*"), F.sum("energy")).collect()}
    end = REPORT_AS_OF - timedelta(days=28)
    for _ in range(2):
        retention.expire_readings(spark, table, rollups, "28 days", REPORT_AS_OF)
        report = upkeep.history_report(spark, table, rollups["1 day"]).collect()
        assert {int(r["day"].replace(tzinfo=UTC).timestamp()) for r in report} == set(before)
        for r in report:
            rows, energy = before[int(r["day"].replace(tzinfo=UTC).timestamp())]
            expired = r["day"].replace(tzinfo=UTC) + timedelta(days=1) <= end
            assert (r["expired"], r["readings_left"]) == (expired, 0 if expired else rows)
            assert energy is None and r["total_energy"] is None or math.isclose(r["total_energy"], energy, abs_tol=1e-9)
    # A later tick of the policies, whose window begins before the readings that are left, keeps that history.
    old = lambda: R.read_rollup(spark, rollups["1 day"]).where(F.col("bucket") < F.lit(end - timedelta(days=1))).collect()
    kept = old()
    tick_all(spark, table, rollups, REPORT_AS_OF)
    assert_same_rows(old(), kept)


def _loads(spark, path, n=3):
    source = T.read_table(spark, f"{data_dir('sf0.001')}/energy_readings.parquet").drop("id")
    T.create_table(spark, path)
    parts = [source.filter(F.pmod(F.xxhash64("timestamp"), F.lit(n)) == i) for i in range(n)]
    for i, part in enumerate(parts):
        T.append_readings(part, path, load_id=f"load-{i}")
    return parts


def test_merged_files_hold_the_same_readings(spark, scratch_dir, monkeypatch):
    configure(spark)
    path = os.path.join(scratch_dir, "merged")
    parts = _loads(spark, path)
    rows, files, loads = T.read_table(spark, path).collect(), T.list_files(spark, path).count(), T.partition_loads(spark, path)

    def crash(*args, **kwargs):
        raise RuntimeError("made up for this test")

    with monkeypatch.context() as broken:
        broken.setattr(T, "remove_folders", crash)
        with pytest.raises(RuntimeError):
            T.merge_loads(spark, path)
    assert_same_rows(T.read_table(spark, path), rows)
    assert T.merge_loads(spark, path)
    T.append_readings(parts[-1], path, load_id="load-2")
    assert_same_rows(T.read_table(spark, path), rows)
    assert T.partition_loads(spark, path) == loads
    assert T.list_files(spark, path).count() == len(loads) < files
    assert T.merge_loads(spark, path) == []


def test_loads_at_the_same_time_share_no_id(spark, scratch_dir):
    configure(spark)
    path = os.path.join(scratch_dir, "together")
    part = T.read_table(spark, f"{data_dir('sf0.001')}/energy_readings.parquet").drop("id").limit(200)
    T.create_table(spark, path)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: T.append_readings(part, path, load_id=f"t{i}"), range(4)))
    ids = [r[0] for r in T.read_table(spark, path).select("id").collect()]
    assert len(ids) == len(set(ids)) == 800


def test_backfill_during_ingest_keeps_every_row(spark):
    folder = data_dir("odd")
    old = read_source(spark, folder, "energy_readings").select(*READING_COLUMNS)
    good, _ = csvfiles.judge_files(read_source(spark, folder, "csv_lines"))
    streamed = M.validate_readings(M.read_meter_topics(read_source(spark, folder, "meter_messages")))
    new = READING_COLUMNS[1:]
    table = streams.backfill_during_ingest(spark, folder).persist()
    assert_same_rows(table.drop("id"), old.select(new).union(good.select(new)).union(streamed.select(new)))
    assert table.select("id").distinct().count() == table.count() and old.exceptAll(table).isEmpty()


def test_only_changed_buckets_are_refreshed(spark, scratch_dir):
    configure(spark)
    folder, base = data_dir("odd"), os.path.join(scratch_dir, "changed")
    table = seed_readings_table(spark, folder, f"{base}/readings")
    rollups = rollup_jobs.seed_rollups(spark, folder, base)
    stored = {tuple(r[:3]): tuple(r) for r in R.open_rollup_tables(spark, rollups).collect()}
    good, _ = csvfiles.judge_files(read_source(spark, folder, "csv_lines"))
    load_id, _ = T.append_readings(good, table)
    fresh = {tuple(r[:3]): tuple(r) for r in all_rollups(T.read_table(spark, table)).collect()}
    changed = {tuple(r) for r in all_rollups(good).select("width", "meter_id", "bucket").collect()}
    assert any(R.refresh_changed(spark, table, rollups, [load_id]).values())
    assert_same_rows(R.open_rollup_tables(spark, rollups), list((stored | {k: fresh[k] for k in changed}).values()))
    assert not any(R.refresh_changed(spark, table, rollups, [load_id]).values())


def test_emptied_rollup_partition_has_no_file(spark, scratch_dir):
    configure(spark)
    path = os.path.join(scratch_dir, "emptied")
    old, new = datetime(2026, 11, 1, tzinfo=UTC), datetime(2026, 12, 1, tzinfo=UTC)
    R.write_rollup_table(spark.createDataFrame([("a", old, 1.0, 1.0, 1.0), ("a", new, 1.0, 1.0, 1.0)], ROLLUP), path, "1 hour")
    nothing = T.read_table(spark, f"{data_dir('sf0.001')}/energy_readings.parquet").limit(0)
    R.refresh_rollup(spark, nothing, path, "1 hour", old, old + timedelta(days=1))
    assert [r["bucket"].month for r in R.read_rollup(spark, path).collect()] == [12]
    folders = [d for d in os.listdir(path) if d.startswith("chunk_start=") and any(f.endswith(".parquet") for f in os.listdir(f"{path}/{d}"))]
    assert len(folders) == 1


def test_partition_report_adds_up(spark):
    report = upkeep.stored_partition_report(spark, data_dir("sf0.001")).collect()
    total = read_source(spark, data_dir("sf0.001"), "energy_readings").count()
    for table in {r["table_name"] for r in report}:
        assert sum(r["row_count"] for r in report if r["table_name"] == table) == total
    for r in report:
        assert r["compressed"] == (r["range_end"].replace(tzinfo=UTC) <= REPORT_AS_OF - timedelta(days=1))
        assert r["bytes_before"] > 0 and r["bytes_after"] > 0 and (r["compressed"] or r["bytes_before"] == r["bytes_after"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_readings_without_repeats_match_sql(spark, folder):
    assert_same_rows(upkeep.remove_repeated_readings(spark, data_dir(folder)), duck(data_dir(folder)).sql(repeats.REMOVE_REPEATED_READINGS_SQL).fetchall())


def test_repeats_go_once_and_rollups_follow(spark, scratch_dir):
    configure(spark)
    time, nan = datetime(2027, 1, 1, 5, 3, tzinfo=UTC), math.nan
    # Made-up readings: repeats over several loads, and others that differ in one measure only.
    first = [("a", time, 1.0, None, nan, 0.0, 2.0), ("a", time, 1.0, None, nan, None, 2.0), ("b", time + timedelta(days=1), 5.0, 1.0, 1.0, 1.0, 7.0)]
    second = [("a", time, 1.0, None, nan, -0.0, 2.0)] * 3 + [("A", time, 1.0, None, nan, 0.0, 2.0)]
    table, removed, columns = f"{scratch_dir}/repeats/readings", f"{scratch_dir}/repeats/removed", "meter_id string, timestamp timestamp, power double, voltage double, current double, frequency double, energy double"
    for load, rows in (("first", first), ("second", second)):
        T.append_readings(spark.createDataFrame(rows, columns), table, load_id=load, chunk_interval="3 hours")
    rollups = {w: f"{scratch_dir}/repeats/{w.replace(' ', '_')}" for w in WIDTHS}
    for width, path in rollups.items():
        R.refresh_rollup(spark, T.read_table(spark, table), path, width)
    assert repeats.removed_repeats(spark, table, removed).count() == 0
    untouched = {r["path"] for r in T.list_files(spark, table).collect() if r["chunk_start"] > time.timestamp()}
    assert len(repeats.remove_repeats(spark, table, rollups, removed)) == 1
    left = T.read_table(spark, table)
    assert left.count() == 4 and untouched <= {r["path"] for r in T.list_files(spark, table).collect()}
    gone = repeats.removed_repeats(spark, table, removed).collect()
    assert len(gone) == 3 and len({r["kept_id"] for r in gone}) == 1 and all(r["id"] > r["kept_id"] for r in gone)
    assert audits.stale_rollups(left, R.open_rollup_tables(spark, rollups)).count() == 0
    assert repeats.remove_repeats(spark, table, rollups, removed) == []
    T.append_readings(spark.createDataFrame(second, columns), table, load_id="second")
    assert T.read_table(spark, table).count() == 4
