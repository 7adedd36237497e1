"""Benchmark jobs: timed runs of the baseline and profile queries, logged as run records.

A run executes the whole plan with the ``noop`` sink (every row is produced,
nothing is collected to the driver) and records the wall time of that action.
The formatted physical plan of every run is written beside the log, and
``explain_file`` points at it. The driver-side loop only issues the runs; all
data work is distributed.
"""

from __future__ import annotations

import contextlib
import io
import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import consumption as q
from gridlake.operators.reports import compression_report, compression_timing_change, file_listing
from gridlake.operators.rollups import rollup_profile
from gridlake.plans import PROFILE_METER, REPORT_AS_OF
from gridlake.plans.layouts import build_layouts
from gridlake.plans.rollup_jobs import seed_rollups
from gridlake.schema import RUN_LOG
from gridlake.session import configure, materialize, work_dir
from gridlake.sources.rollup_tables import read_rollup
from gridlake.sources.runlog import read_run_log, write_run_log
from gridlake.sources.tables import compact_cold, read_readings, scan

# Query id, description and plan of each baseline query over a readings DataFrame.
BASELINE = [
    ("Q1", "Hourly mean power since midnight", lambda r: q.hourly_power_today(r, REPORT_AS_OF)),
    ("Q2", "Ten highest 15-minute mean power periods, last week", lambda r: q.peak_periods(r, REPORT_AS_OF)),
    ("Q3", "Monthly energy per meter", lambda r: q.monthly_energy_by_meter(r)),
    ("Q4", "Full-scan power statistics", lambda r: q.power_summary(r)),
]
LAYOUT_LABELS = {"energy_readings_3h": "3-hour", "energy_readings": "1-day", "energy_readings_week": "1-week"}


def time_run(df: DataFrame) -> float:
    """Milliseconds to execute ``df`` completely without collecting it."""
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return (time.perf_counter() - start) * 1000.0


def plan_text(df: DataFrame) -> str:
    """The formatted physical plan, as ``explain('formatted')`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def run_queries(
    spark: SparkSession,
    plans: list[tuple[str, str, Callable[[], DataFrame]]],
    config: str,
    log_dir: str,
    runs: int = 3,
) -> list[tuple]:
    """Run each plan ``runs`` times; return run-log rows and write the plans under ``log_dir``."""
    session_start = datetime.now(timezone.utc)
    records, explains = [], []
    for qid, desc, make in plans:
        for run in range(1, runs + 1):
            df = make()
            ms = time_run(df)
            ref = f"{log_dir}/plans/config={config}/query_id={qid}/run={run}"
            explains.append((config, qid, run, plan_text(df)))
            records.append((qid, desc, run, ms, ref, session_start, config))
    plan_rows = spark.createDataFrame(explains, "config string, query_id string, run int, plan string")
    plan_rows.coalesce(1).write.mode("append").partitionBy("config", "query_id", "run").text(f"{log_dir}/plans")
    return records


def _log(spark: SparkSession, records: list[tuple], log_dir: str) -> DataFrame:
    """The run records, saved as one CSV log per configuration under ``log_dir`` and read back."""
    runs = spark.createDataFrame(records, RUN_LOG)
    paths = {config: f"{log_dir}/runs/{config}" for config in dict.fromkeys(r[-1] for r in records)}
    for config, path in paths.items():
        write_run_log(runs.filter(F.col("config") == F.lit(config)), path)
    return read_run_log(spark, paths).select(*RUN_LOG.fieldNames())


def _baseline_plans(spark: SparkSession, path: str) -> list[tuple[str, str, Callable[[], DataFrame]]]:
    """Q1 to Q4 on the table at ``path`` as it is now.

    The table is opened once for all runs: listing its folders isn't part of what they time.
    """
    readings = read_readings(spark, path)
    return [(qid, desc, lambda f=f: f(readings)) for qid, desc, f in BASELINE]


def baseline_benchmark_by_layout(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Q1 to Q4, three runs each, on the 3-hour, 1-day and 1-week layouts."""
    configure(spark)
    base = work_dir(spark, "baseline")
    paths = build_layouts(spark, data_dir, base)
    records = []
    for name, path in paths.items():
        records += run_queries(spark, _baseline_plans(spark, path), LAYOUT_LABELS[name], base, runs)
    return _log(spark, records, base)


def raw_vs_rollup_benchmark(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Each meter profile from raw readings against the same profile from its stored rollup."""
    configure(spark)
    base = work_dir(spark, "raw-vs-rollup")
    paths = build_layouts(spark, data_dir, base)
    rollups = seed_rollups(spark, data_dir, base)
    daily = paths["energy_readings"]
    presets = [("15M", "15 minutes", "1 day"), ("1H", "1 hour", "7 days"), ("1D", "1 day", "30 days")]
    plans = []
    for tag, width, lookback in presets:
        plans.append(
            (
                f"RAW_{tag}",
                f"{width} profile of one meter from raw readings",
                lambda w=width, lb=lookback: q.meter_profile(
                    scan(spark, daily, _since(lb), None), PROFILE_METER, w, lb, REPORT_AS_OF
                ),
            )
        )
        plans.append(
            (
                f"CAGG_{tag}",
                f"{width} profile of one meter from the stored rollup",
                lambda w=width, lb=lookback: rollup_profile(read_rollup(spark, rollups[w]), PROFILE_METER, lb, REPORT_AS_OF),
            )
        )
    return _log(spark, run_queries(spark, plans, "rollups", base, runs), base)


def _since(lookback: str) -> datetime:
    from gridlake.operators.filters import cutoff

    return cutoff(lookback, REPORT_AS_OF)


def compression_experiment(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Sizes and baseline timings per layout before and after compressing cold partitions.

    Returns, per query and layout, the mean times before and after, their
    percent change, and the layout's bytes before and after with their ratio.
    """
    configure(spark)
    base = work_dir(spark, "compression")
    paths = build_layouts(spark, data_dir, base)
    before = materialize(file_listing(spark, paths, "before"))
    records = []
    for name, path in paths.items():
        records += run_queries(spark, _baseline_plans(spark, path), LAYOUT_LABELS[name], base, runs)
    for path in paths.values():
        compact_cold(spark, path, "24 hours", REPORT_AS_OF)
    after = materialize(file_listing(spark, paths, "after"))
    for name, path in paths.items():
        records += run_queries(spark, _baseline_plans(spark, path), LAYOUT_LABELS[name] + "-compressed", base, runs)
    sizes = compression_report(before.unionByName(after)).withColumn(
        "layout", F.create_map(*[F.lit(x) for kv in LAYOUT_LABELS.items() for x in kv])[F.col("table_name")]
    )
    timing = compression_timing_change(_log(spark, records, base))
    return timing.join(sizes.drop("table_name"), "layout", "left").orderBy("layout", "query_id")


