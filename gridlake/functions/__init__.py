"""Column expressions shared by the operators."""

from gridlake.functions.text import pretty_size, region, topic_for
from gridlake.functions.time import (
    Interval,
    as_utc,
    chunk_start,
    epoch_seconds_to_ts,
    floor_ts,
    parse_interval,
    time_bucket,
)

__all__ = [
    "Interval",
    "as_utc",
    "chunk_start",
    "epoch_seconds_to_ts",
    "floor_ts",
    "parse_interval",
    "pretty_size",
    "region",
    "time_bucket",
    "topic_for",
]
