"""Readings tables: layouts, pruning, appends, copies and compaction."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridlake.plans import REPORT_AS_OF, ingest, layouts
from gridlake.schema import READING_COLUMNS, READINGS
from gridlake.sources import tables as T
from tests.conftest import assert_same_rows, data_dir, duck


def _src(spark, scale="odd"):
    return spark.read.parquet(f"{data_dir(scale)}/energy_readings.parquet").select(*READING_COLUMNS)


def test_create_table_and_keep_existing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "created")
    empty = T.create_table(spark, path, "3 hours", like=f"{data_dir('odd')}/energy_readings.parquet", recreate=True)
    assert empty.count() == 0 and empty.schema == T.read_table(spark, path).schema
    assert [f.name for f in empty.schema.fields] == READING_COLUMNS
    assert T.table_interval(spark, path) == "3 hours"
    T.append_readings(_src(spark).drop("id").limit(10), path)
    T.create_table(spark, path, "1 day")
    assert T.read_table(spark, path).count() == 10 and T.table_interval(spark, path) == "3 hours"
    T.create_table(spark, path, "1 day", recreate=True)
    assert T.read_table(spark, path).count() == 0 and T.table_interval(spark, path) == "1 day"


def test_weekly_partitions_start_on_thursday(spark, scratch_dir):
    path = os.path.join(scratch_dir, "weekly")
    # A made-up reading on a Wednesday.
    rows = [(1, "7", datetime(2024, 1, 10, 12, tzinfo=timezone.utc), 1.0, 230.0, 4.0, 50.0, 0.1)]
    T.write_partitioned(spark.createDataFrame(rows, READINGS), path, "1 week", replace=True)
    start = T.read_stored(spark, path).select(F.timestamp_seconds("chunk_start")).collect()[0][0]
    assert start == datetime(2024, 1, 4)


def test_layout_keeps_rows_and_prunes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "daily")
    src = _src(spark)
    T.write_partitioned(src, path, "1 day", replace=True)
    assert_same_rows(T.read_table(spark, path), src)
    got = T.scan(spark, path, layouts.SCAN_START, layouts.SCAN_END)
    expected = src.filter((F.col("timestamp") >= F.lit(layouts.SCAN_START)) & (F.col("timestamp") < F.lit(layouts.SCAN_END)))
    assert_same_rows(got, expected)
    plan = got._jdf.queryExecution().executedPlan().toString()
    lo, hi = T.chunk_bounds(layouts.SCAN_START, layouts.SCAN_END, "1 day")
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert f">= {lo}" in partition_filters and f"<= {hi}" in partition_filters
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(timestamp" in plan


def test_rows_clustered_by_meter_then_time_desc(spark, scratch_dir):
    path = os.path.join(scratch_dir, "clustered")
    T.write_partitioned(_src(spark), path, "1 day", replace=True)
    part = sorted(d for d in os.listdir(path) if d.startswith("chunk_start="))[5]
    import pyarrow.parquet as pq

    for root, _, names in os.walk(os.path.join(path, part)):
        for n in names:
            if n.endswith(".parquet"):
                t = pq.read_table(os.path.join(root, n)).to_pylist()
                keys = [(r["meter_id"], -r["timestamp"].timestamp()) for r in t]
                assert keys == sorted(keys)


def test_append_gives_unique_ids_and_replay_adds_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "append")
    src = _src(spark)
    T.copy_table(spark, f"{data_dir('odd')}/energy_readings.parquet", path, "1 day")
    new = src.drop("id").limit(500)
    load, n = T.append_readings(new, path, load_id="batch-1")
    again, n2 = T.append_readings(new, path, load_id="batch-1")
    table = T.read_table(spark, path)
    assert n == n2 == 500 and table.count() == src.count() + 500
    ids = [r[0] for r in table.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert_same_rows(table.filter(F.col("id") <= src.agg(F.max("id")).collect()[0][0]), src)


def test_copy_replaces_target(spark, scratch_dir):
    path = os.path.join(scratch_dir, "copy")
    T.write_partitioned(_src(spark).limit(5), path, "1 day", replace=True)
    T.copy_table(spark, f"{data_dir('odd')}/energy_readings.parquet", path, "1 week")
    assert_same_rows(T.read_table(spark, path), _src(spark))
    assert T.table_interval(spark, path) == "1 week"


def test_compaction_rewrites_only_cold_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "compact")
    T.copy_table(spark, f"{data_dir('odd')}/energy_readings.parquet", path, "1 day")
    def visible(d):
        return sorted(n for n in os.listdir(os.path.join(path, d)) if not n.startswith(("_", ".")))

    warm_before = {d: visible(d) for d in os.listdir(path) if d.startswith("chunk_start=")}
    done = T.compact_cold(spark, path, "24 hours", REPORT_AS_OF)
    limit = int(datetime(2027, 1, 3, tzinfo=timezone.utc).timestamp())
    assert done and all(c + 86400 <= limit for c in done) and max(done) == limit - 86400
    for d, loads in warm_before.items():
        c = int(d.split("=")[1])
        now = visible(d)
        assert now == loads
    assert_same_rows(T.read_table(spark, path), _src(spark))
    assert T.compact_cold(spark, path, "24 hours", REPORT_AS_OF) == []
    one = [os.path.join(r, n) for r, _, ns in os.walk(os.path.join(path, f"chunk_start={done[-1]}")) for n in ns if n.endswith(".parquet")]
    import pyarrow.parquet as pq

    meta = pq.ParquetFile(one[0]).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"


def test_layout_jobs_match_sql(spark):
    folder = data_dir("odd")
    from gridlake.operators import layouts as L

    con = duck(folder)
    assert_same_rows(layouts.layout_summary(spark, folder), con.sql(L.LAYOUT_SUMMARY_SQL).fetchall())
    assert_same_rows(layouts.chunk_interval_experiment(spark, folder), con.sql(L.CHUNK_INTERVAL_EXPERIMENT_SQL).fetchall())
    agreement = layouts.layout_query_agreement(spark, folder).collect()
    assert len(agreement) == 12 and all(r["agrees"] for r in agreement)


def test_append_job_keeps_old_rows(spark):
    folder = data_dir("sf0.01")
    out = ingest.append_readings_ids(spark, folder)
    old = _src(spark, "sf0.01")
    from gridlake.sources.messages import read_messages, read_meter_topics, validate_readings

    accepted = validate_readings(read_meter_topics(read_messages(spark, f"{folder}/meter_messages.parquet"))).count()
    assert out.count() == old.count() + accepted
    assert out.select("id").distinct().count() == out.count()


def test_time_filters_prune_partitions(spark, scratch_dir):
    from gridlake.operators import consumption as q

    path = os.path.join(scratch_dir, "prune")
    T.write_partitioned(_src(spark), path, "1 day", replace=True)
    r = T.read_readings(spark, path)
    q1 = q.hourly_power_today(r, REPORT_AS_OF)
    plan = q1._jdf.queryExecution().executedPlan().toString()
    midnight = int(datetime(2027, 1, 4, tzinfo=timezone.utc).timestamp())
    assert f"chunk_start#" in plan and f">= {midnight}" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert_same_rows(q1, q.hourly_power_today(_src(spark), REPORT_AS_OF), ordered=True)
    weekly = os.path.join(scratch_dir, "prune-week")
    T.write_partitioned(_src(spark), weekly, "1 week", replace=True)
    assert_same_rows(
        q.daily_energy_range(T.read_readings(spark, weekly), as_of=REPORT_AS_OF),
        q.daily_energy_range(_src(spark), as_of=REPORT_AS_OF),
        ordered=True,
    )


def _late(spark, meter="7777777777"):
    """A made-up late reading of one meter."""
    return spark.createDataFrame(
        [(meter, datetime(2026, 12, 20, 6, tzinfo=timezone.utc), 1.0, 230.0, 1.0, 50.0, 0.1)],
        "meter_id string, timestamp timestamp, power double, voltage double, current double, frequency double, energy double",
    )


def test_compaction_keeps_loads_apart(spark, scratch_dir):
    path = os.path.join(scratch_dir, "loads")
    src = _src(spark)
    T.create_table(spark, path, "1 day")
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts):
        T.append_readings(part.drop("id"), path, load_id=f"batch-{i}")
    before = T.read_table(spark, path).collect()
    assert T.compact_cold(spark, path, "24 hours", REPORT_AS_OF)
    assert_same_rows(T.read_table(spark, path), before)
    assert T.compact_cold(spark, path, "24 hours", REPORT_AS_OF) == []
    # A load that is repeated after compaction replaces its own rows.
    T.append_readings(parts[1].drop("id"), path, load_id="batch-1")
    assert_same_rows(T.read_table(spark, path).drop("id"), [r[1:] for r in before])
    T.append_readings(_late(spark), path, load_id="late")
    chunk = int(datetime(2026, 12, 20, tzinfo=timezone.utc).timestamp())
    assert chunk in T.compact_cold(spark, path, "24 hours", REPORT_AS_OF)
    assert T.read_table(spark, path).count() == src.count() + 1


def test_readings_appended_during_compaction_stay(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "busy")
    for i in range(2):
        T.append_readings(_late(spark, f"m{i}"), path, load_id=f"batch-{i}")
    cut, calls = T.materialize, []

    def append_meanwhile(df):
        out = cut(df)
        calls.append(1)
        if len(calls) == 2:
            T.append_readings(_late(spark, "meanwhile"), path, load_id="meanwhile")
        return out

    monkeypatch.setattr(T, "materialize", append_meanwhile)
    T.compact_cold(spark, path, "24 hours", REPORT_AS_OF)
    assert {r["meter_id"] for r in T.read_table(spark, path).collect()} == {"m0", "m1", "meanwhile"}


def test_ids_of_a_failed_append_are_not_used_again(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "failed")
    T.append_readings(_late(spark, "a"), path, load_id="a")
    write = T.write_partitioned

    def write_then_fail(*args, **kwargs):
        write(*args, **kwargs)
        raise OSError("made-up failure after the write")

    monkeypatch.setattr(T, "write_partitioned", write_then_fail)
    with pytest.raises(OSError):
        T.append_readings(_late(spark, "b"), path, load_id="b")
    monkeypatch.setattr(T, "write_partitioned", write)
    T.append_readings(_late(spark, "c"), path, load_id="c")
    ids = [r["id"] for r in T.read_table(spark, path).collect()]
    assert len(ids) == len(set(ids)) == 3


def test_create_table_keeps_plain_parquet_readings(spark, scratch_dir):
    path = os.path.join(scratch_dir, "plain")
    src = _src(spark)
    src.write.parquet(path)
    assert_same_rows(T.create_table(spark, path), src)


def test_scan_skips_the_partition_at_its_exclusive_end(spark):
    start, end = datetime(2026, 12, 1, tzinfo=timezone.utc), datetime(2026, 12, 3, tzinfo=timezone.utc)
    assert T.chunk_bounds(start, end, "1 day") == (1796083200, 1796169600)
