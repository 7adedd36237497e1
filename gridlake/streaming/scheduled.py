"""Rollups refreshed on schedule, the same in whatever portions messages come.

Each rollup has its own schedule, counted from the epoch. A tick recomputes the
buckets in its policy's window from the readings that had arrived by then. What
a rollup holds therefore depends only on when messages were received, not on
when a batch happened to bring them: after each batch, the buckets that ticks
since the last refresh cover are computed with the readings known at their last
tick, and so are older buckets for which the batch brought a reading late.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake.functions.time import as_utc, floor_instant, floor_ts, parse_interval
from gridlake.operators.filters import resolve_as_of
from gridlake.operators.rollups import POLICIES, known_readings
from gridlake.sources.files import read_small_text
from gridlake.sources.rollup_tables import refresh_rollup
from gridlake.streaming.ingest import ingest_stream, read_arrivals

TICKS_DIR = "_ticks"


def _last_tick(spark: SparkSession, rollup: str) -> datetime | None:
    """The tick up to which a rollup was refreshed, None for a new one."""
    ticks = [as_utc(line) for text in read_small_text(spark, f"{rollup}/{TICKS_DIR}") for line in text.split()]
    return max(ticks, default=None)


def refresh_on_schedule(spark: SparkSession, arrivals: str, rollups: dict[str, str], load_id: str, as_of: datetime | None = None) -> list[str]:
    """Run the ticks that are due at ``as_of`` after a load; returns the widths refreshed.

    A policy whose schedule isn't due is left alone, unless the load brought
    readings that its last tick should have had.
    """
    clock, done = resolve_as_of(as_of), []
    every = read_arrivals(spark, arrivals)
    own = every.filter(F.col("load") == load_id)
    earliest = {}
    for width in rollups:
        known = known_readings(own, POLICIES[width], clock)
        earliest[width] = known.agg(F.min(floor_ts("timestamp", width)).alias("first"))
    for width, path in rollups.items():
        policy = POLICIES[width]
        tick, last = floor_instant(clock, policy.schedule_interval), _last_tick(spark, path)
        first = earliest[width].first()["first"]
        if first is None and last is not None and tick <= last:
            continue
        start = None
        if last is not None:
            start = parse_interval(policy.start_offset).before(last)
            start = min(start, as_utc(first)) if first is not None else start
        refresh_rollup(spark, known_readings(every, policy, clock), path, width, start, parse_interval(policy.end_offset).before(tick))
        spark.createDataFrame([(tick.isoformat(),)], "tick string").coalesce(1).write.mode("overwrite").text(f"{path}/{TICKS_DIR}")
        done.append(width)
    return done


def start_scheduled_service(
    messages: DataFrame,
    table: str,
    quarantine: str,
    arrivals: str,
    rollups: dict[str, str],
    checkpoint: str,
    clock: Callable[[], datetime | None] = lambda: None,
    processing_time: str | None = "1 minute",
    available_now: bool = False,
    name: str = "scheduled",
) -> StreamingQuery:
    """Ingest ``messages`` into ``table`` and refresh the ``rollups`` (width to path) on schedule.

    ``clock`` gives the time up to which ticks are due (now by default). A
    restart resumes after the last finished batch; a batch that is repeated
    writes the same readings, quarantined messages and rollups.
    """
    spark = messages.sparkSession
    return ingest_stream(
        messages,
        table,
        quarantine,
        checkpoint,
        name=name,
        available_now=available_now,
        processing_time=None if available_now else processing_time,
        after=lambda load_id: refresh_on_schedule(spark, arrivals, rollups, load_id, clock()),
        arrivals=arrivals,
    )
