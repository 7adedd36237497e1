"""Rollup upkeep as readings arrive.

Each trigger runs one tick of every refresh policy that is due by its schedule
against the raw readings table: the buckets inside the policy window are recomputed from raw
rows, so late readings that fall inside a window are folded in, and buckets
outside keep their stored values. No streaming state is kept, because a
watermarked aggregate would drop late rows for good and one watermark cannot
express three windows. The batch itself only signals that new readings exist;
a trigger does not fire without new data, so an idle source needs a scheduled
batch tick (:func:`tick_all`).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridlake.functions.time import parse_interval
from gridlake.operators.filters import resolve_as_of
from gridlake.sources.retention import expired_partitions
from gridlake.sources.rollup_tables import refresh_rollup
from gridlake.sources.tables import scan, table_interval


def tick_all(spark: SparkSession, table: str, rollups: dict[str, str], as_of: datetime | None = None) -> list[dict]:
    """One policy tick of each rollup (width to path) at ``as_of``."""
    from gridlake.operators.rollups import POLICIES

    clock = resolve_as_of(as_of)
    # Buckets of expired readings can't be computed again: a tick begins after them.
    expired = expired_partitions(spark, table)
    kept_from = None
    if expired:
        kept_from = datetime.fromtimestamp(expired[-1], timezone.utc) + parse_interval(table_interval(spark, table)).timedelta()
    out = []
    for width, path in rollups.items():
        lo, hi = POLICIES[width].window(clock)
        if kept_from:
            lo = min(hi, max(lo, kept_from))
        out.append(refresh_rollup(spark, scan(spark, table, lo, hi), path, width, lo, hi))
    return out


def scheduled_ticks(
    spark: SparkSession, table: str, rollups: dict[str, str], clock: Callable[[], datetime | None]
) -> Callable[[], list[dict]]:
    """A function that ticks the policies whose schedule interval has passed since their last tick.

    The first call, also after a restart, ticks all of them.
    """
    from gridlake.operators.rollups import POLICIES

    last: dict[str, datetime] = {}

    def tick() -> list[dict]:
        now = resolve_as_of(clock())
        pause = {width: parse_interval(POLICIES[width].schedule_interval).timedelta() for width in rollups}
        due = {width: path for width, path in rollups.items() if width not in last or now - last[width] >= pause[width]}
        done = tick_all(spark, table, due, now)
        last.update(dict.fromkeys(due, now))
        return done

    return tick


def maintain_rollups(
    readings: DataFrame,
    table: str,
    rollups: dict[str, str],
    checkpoint: str,
    clock: Callable[[], datetime | None] = lambda: None,
    available_now: bool = False,
    processing_time: str | None = "15 minutes",
    name: str = "rollups",
) -> StreamingQuery:
    """Start a query that ticks the policies that are due whenever new readings arrive.

    ``readings`` is a streaming read of the readings table; ``clock`` gives the
    tick's ``as_of`` (now by default). The trigger interval defaults to the
    finest policy's schedule. With ``available_now`` every batch ticks all
    policies, as no later one would make up for it.
    """
    spark = readings.sparkSession
    due = scheduled_ticks(spark, table, rollups, clock)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tick_all(spark, table, rollups, clock()) if available_now else due()

    writer = readings.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
