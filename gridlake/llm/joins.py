"""Helpers for jobs that send whole texts to Python and join them with small keyed tables."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def small(table: DataFrame, most: int, size: str = "1") -> DataFrame:
    """``table`` marked for broadcast if the sum of ``size`` over its rows is at most ``most``; else as it is, for a shuffle."""
    return F.broadcast(table) if (table.agg(F.expr(f"sum({size})")).first()[0] or 0) <= most else table


def free_name(name: str, frame: DataFrame) -> str:
    """``name``, made longer until ``frame`` has no such column."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name


def short_batches(frame: DataFrame) -> DataFrame:
    """``frame``, with its session set to send at most 1,000 rows at once to Python: texts are long, and workers hold several copies of a batch."""
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return frame


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on a partition, after which unused memory goes back to the system: workers live on, and would hold it through later stages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)

    return run
