"""Streaming ingest: equals batch, survives a restart, and a replayed batch adds nothing."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from gridlake.schema import MEASURES
from gridlake.sources import messages as M
from gridlake.sources.tables import create_table, read_table
from gridlake.streaming.ingest import ingest_batch, ingest_stream
from tests.conftest import assert_same_rows, data_dir

COLS = ["meter_id", "timestamp", *MEASURES]


def _batch_result(df):
    return M.validate_readings(M.read_meter_topics(df)).select(*COLS)


def test_stream_survives_restart_and_equals_batch(spark, scratch_dir):
    src = M.read_messages(spark, f"{data_dir('odd')}/meter_messages.parquet")
    pieces = os.path.join(scratch_dir, "pieces")
    src.repartition(4).write.mode("overwrite").parquet(pieces)
    files = sorted(f for f in os.listdir(pieces) if f.endswith(".parquet"))
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    base = os.path.join(scratch_dir, "stream")
    table, quarantine, ckpt = f"{base}/readings", f"{base}/quarantine", f"{base}/_ckpt"
    create_table(spark, table)
    for f in files[:2]:
        shutil.copy(os.path.join(pieces, f), inbox)
    q = ingest_stream(M.read_messages(spark, inbox, stream=True, max_files_per_trigger=1), table, quarantine, ckpt, available_now=True)
    q.awaitTermination()
    first = read_table(spark, table).count()
    for f in files[2:]:
        shutil.copy(os.path.join(pieces, f), inbox)
    q = ingest_stream(M.read_messages(spark, inbox, stream=True, max_files_per_trigger=1), table, quarantine, ckpt, available_now=True)
    q.awaitTermination()
    out = read_table(spark, table)
    assert 0 < first < out.count()
    assert_same_rows(out.select(*COLS), _batch_result(src))
    assert out.select("id").distinct().count() == out.count()
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() == M.rejected_messages(M.read_meter_topics(src)).count()


def test_replayed_batch_adds_nothing(spark, scratch_dir):
    src = M.read_messages(spark, f"{data_dir('sf0.01')}/meter_messages.parquet").limit(300)
    base = os.path.join(scratch_dir, "replay")
    table, quarantine = f"{base}/readings", f"{base}/quarantine"
    create_table(spark, table)
    batch = M.read_meter_topics(src).persist()
    ingest_batch(batch, 3, table, quarantine)
    once = read_table(spark, table).collect()
    ingest_batch(batch, 3, table, quarantine)
    assert len(once) > 0
    assert_same_rows(read_table(spark, table), once)
    ingest_batch(batch, 4, table, quarantine)
    assert read_table(spark, table).count() == 2 * len(once)
    assert spark.read.parquet(quarantine).filter(F.col("load").endswith("3")).count() == M.rejected(M.classify_messages(batch)).count()


def test_rollup_upkeep_follows_a_growing_table(spark, scratch_dir):
    from datetime import datetime, timezone

    from gridlake.plans import REPORT_AS_OF
    from gridlake.schema import READINGS
    from gridlake.sources.rollup_tables import read_rollup, write_rollup_table
    from gridlake.sources.tables import STORED, append_readings
    from gridlake.streaming.rollups import maintain_rollups

    base = os.path.join(scratch_dir, "upkeep")
    table = f"{base}/readings"
    create_table(spark, table)
    src = spark.read.parquet(f"{data_dir('odd')}/energy_readings.parquet").select(*READINGS.fieldNames())
    append_readings(src.drop("id"), table)
    rollup = f"{base}/rollup_15m"
    write_rollup_table(spark.createDataFrame([], "meter_id string, bucket timestamp, avg_power double, max_power double, total_energy double"), rollup, "15 minutes")

    def run():
        stream = spark.readStream.schema(STORED).parquet(table)
        maintain_rollups(stream, table, {"15 minutes": rollup}, f"{base}/_ckpt", clock=lambda: REPORT_AS_OF, available_now=True).awaitTermination()

    run()
    first = read_rollup(spark, rollup).count()
    assert first > 0
    # A made-up late reading inside the 15-minute policy window.
    late = spark.createDataFrame(
        [("8888888888", datetime(2027, 1, 3, 5, 1, tzinfo=timezone.utc), 3.0, 230.0, 1.0, 50.0, 0.25)],
        "meter_id string, timestamp timestamp, power double, voltage double, current double, frequency double, energy double",
    )
    append_readings(late, table)
    run()
    got = read_rollup(spark, rollup).filter(F.col("meter_id") == "8888888888").collect()
    assert [(r["bucket"], r["avg_power"]) for r in got] == [(datetime(2027, 1, 3, 5, 0), 3.0)]
    assert read_rollup(spark, rollup).count() == first + 1


def test_a_new_checkpoint_keeps_earlier_readings(spark, scratch_dir):
    base = os.path.join(scratch_dir, "second-checkpoint")
    table = os.path.join(base, "readings")
    create_table(spark, table, "1 day")
    row = spark.read.parquet(os.path.join(data_dir("sf0.001"), "meter_messages.parquet"))
    sizes = []
    for k in (1, 2):
        row.write.parquet(f"{base}/in{k}")
        stream = spark.readStream.schema(row.schema).parquet(f"{base}/in{k}")
        ingest_stream(stream, table, f"{base}/bad", f"{base}/checkpoint{k}", available_now=True).awaitTermination()
        sizes.append(read_table(spark, table).count())
    assert sizes[0] > 0 and sizes[1] == 2 * sizes[0]
