"""The live service: message ingest with rollup upkeep in one streaming query.

Each micro-batch is validated and appended to the readings table (rejects to
quarantine), then the refresh policies that are due tick against the raw table,
so the rollups follow the stream, late rows inside a policy window included.
One query means one checkpoint: a restart resumes both steps together, and a
replayed batch rewrites its own load folders and recomputes the same windows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridlake.streaming.ingest import ingest_stream
from gridlake.streaming.rollups import scheduled_ticks, tick_all


def start_live_service(
    messages: DataFrame,
    table: str,
    quarantine: str,
    rollups: dict[str, str],
    checkpoint: str,
    clock: Callable[[], datetime | None] = lambda: None,
    processing_time: str | None = "1 minute",
    available_now: bool = False,
    name: str = "live",
) -> StreamingQuery:
    """Start ingest of ``messages`` into ``table``, with a tick of the rollups'
    policies (width to path) after each batch, as often as their schedules say;
    ``clock`` gives the tick's ``as_of`` (now by default). With
    ``available_now`` every batch ticks all policies."""
    spark = messages.sparkSession
    due = scheduled_ticks(spark, table, rollups, clock)
    return ingest_stream(
        messages,
        table,
        quarantine,
        checkpoint,
        name=name,
        available_now=available_now,
        processing_time=None if available_now else processing_time,
        after=lambda _load: tick_all(spark, table, rollups, clock()) if available_now else due(),
    )
