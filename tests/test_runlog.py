"""Run-log CSV round trip and labelling."""

from __future__ import annotations

import os

from gridlake.operators.reports import ROLLUP_SPEEDUP_SQL
from gridlake.plans import benchmarks
from gridlake.plans.benchmarks import baseline_benchmark_by_layout
from gridlake.plans.report_jobs import benchmark_report
from gridlake.sources.runlog import read_run_log, write_report, write_run_log
from tests.conftest import assert_same_rows, data_dir, duck


def test_run_logs_round_trip_with_labels(spark, scratch_dir):
    runs = spark.read.parquet(f"{data_dir('odd')}/run_log.parquet")
    paths = {}
    for config in [r[0] for r in runs.select("config").distinct().collect()]:
        paths[config] = os.path.join(scratch_dir, "runlogs", config)
        write_run_log(runs.filter(runs.config == config), paths[config])
    back = read_run_log(spark, paths)
    assert_same_rows(back.select(*runs.columns), runs)


def test_run_log_texts_come_back_as_they_were(spark, scratch_dir):
    # Made-up descriptions with blanks, quotes, line breaks and nothing.
    runs = spark.read.parquet(f"{data_dir('odd')}/run_log.parquet").limit(6)
    texts = [' a "b", c\\ ', "two\nlines", "", "x,y", '"', "\t tab "]
    rows = [(r["query_id"], text, *r[2:]) for r, text in zip(runs.collect(), texts)]
    odd = spark.createDataFrame(rows, runs.schema).drop("config")
    write_run_log(odd, os.path.join(scratch_dir, "texts"))
    assert_same_rows(read_run_log(spark, {"x": os.path.join(scratch_dir, "texts")}).drop("config"), odd)


def test_speedup_matches_sql(spark):
    for folder in ("sf0.01", "odd"):
        assert_same_rows(benchmark_report(spark, data_dir(folder)), duck(data_dir(folder)).sql(ROLLUP_SPEEDUP_SQL).fetchall())


def test_benchmark_saves_its_log_and_plans(spark):
    runs = baseline_benchmark_by_layout(spark, data_dir("sf0.001"), runs=1).collect()
    assert {(r["config"], r["query_id"]) for r in runs} == {(c, q) for c in ("3-hour", "1-day", "1-week") for q in ("Q1", "Q2", "Q3", "Q4")}
    assert len(runs) == 12 and all(r["execution_ms"] > 0 for r in runs)
    assert "Physical Plan" in "\n".join(r[0] for r in spark.read.text(runs[0]["explain_file"]).collect())


def test_compression_experiment_opens_each_layout_once_per_phase(spark, scratch_dir, monkeypatch):
    folder = os.path.join(scratch_dir, "few-readings")
    # Made-up readings, one every six hours over two cold days.
    times = "timestamp '2026-12-30 00:00:00' + make_interval(0, 0, 0, 0, 6 * cast(id AS int))"
    spark.range(8).selectExpr(
        "id", "'meter-1' AS meter_id", f"{times} AS timestamp", "100D + id AS power", "230D AS voltage", "1D AS current", "50D AS frequency", "1D * id AS energy"
    ).write.parquet(f"{folder}/energy_readings.parquet")
    opened, timed = [], []
    read, time_run = benchmarks.read_readings, benchmarks.time_run
    monkeypatch.setattr(benchmarks, "read_readings", lambda s, path: opened.append(path) or read(s, path))
    monkeypatch.setattr(benchmarks, "time_run", lambda df: timed.append(df) or time_run(df))
    rows = benchmarks.compression_experiment(spark, folder, runs=1).collect()
    assert len(opened) == 6 and len(set(opened)) == 3
    assert len(timed) == 4 * 3 * 2
    assert {(r["layout"], r["query_id"]) for r in rows} == {(c, q) for c in ("3-hour", "1-day", "1-week") for q in ("Q1", "Q2", "Q3", "Q4")}
    assert len(rows) == 12 and all(r["before_ms"] > 0 and r["after_ms"] > 0 and r["bytes_before"] > 0 and r["bytes_after"] > 0 for r in rows)


def test_write_report_keeps_text(spark, scratch_dir):
    # Made-up report rows with a leading blank and a comma.
    df = spark.createDataFrame([(" a", 1), ("b,c", None)], "name string, n int")
    out = os.path.join(scratch_dir, "report")
    write_report(df, out)
    back = spark.read.option("header", "true").option("ignoreLeadingWhiteSpace", "false").schema("name string, n int").csv(out)
    assert_same_rows(back, df)
