"""Per-meter rollups and their refresh policies.

A rollup row is ``(meter_id, bucket, avg_power, max_power, total_energy)`` for
one epoch-aligned bucket of 15 minutes, 1 hour or 1 day. Every width is computed
from raw readings, never from a finer rollup (a mean of means is wrong when
buckets hold different numbers of readings).

:func:`all_rollups` reads the readings once and fans each row out to its three
buckets with ``explode`` before the partial aggregate, so one scan feeds all
three widths and the shuffle carries partial sums only.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.time import ceil_instant, floor_instant, floor_ts, parse_interval, time_bucket
from gridlake.operators.consumption import AS_OF_SQL, BUCKET_1D_SQL, BUCKET_1H_SQL, BUCKET_15M_SQL
from gridlake.operators.filters import for_meter, resolve_as_of, since

WIDTHS = ["15 minutes", "1 hour", "1 day"]


def rollup_measures() -> list:
    """Mean and maximum of non-null power and the sum of non-null energy."""
    return [
        F.avg("power").alias("avg_power"),
        F.max("power").alias("max_power"),
        F.sum("energy").alias("total_energy"),
    ]


def rollup(r: DataFrame, width: str) -> DataFrame:
    """Mean and maximum power and total energy per meter per bucket of ``width``."""
    return r.groupBy("meter_id", time_bucket(width, "timestamp").alias("bucket")).agg(*rollup_measures())


def rollup_15min(r: DataFrame) -> DataFrame:
    return rollup(r, "15 minutes")


def rollup_1h(r: DataFrame) -> DataFrame:
    return rollup(r, "1 hour")


def rollup_1d(r: DataFrame) -> DataFrame:
    return rollup(r, "1 day")


def all_rollups(r: DataFrame, widths: list[str] = WIDTHS) -> DataFrame:
    """All widths from one scan: ``(width, meter_id, bucket, avg_power, max_power, total_energy)``."""
    fan = F.explode(
        F.array(*[F.struct(F.lit(w).alias("width"), time_bucket(w, "timestamp").alias("bucket")) for w in widths])
    ).alias("b")
    return (
        r.select("meter_id", "power", "energy", fan)
        .groupBy(F.col("b.width").alias("width"), "meter_id", F.col("b.bucket").alias("bucket"))
        .agg(*rollup_measures())
    )


def _rollup_sql(bucket_sql: str) -> str:
    return f"""
SELECT meter_id, {bucket_sql} AS bucket, avg(power) AS avg_power, max(power) AS max_power, sum(energy) AS total_energy
FROM energy_readings GROUP BY 1, 2
"""


ROLLUP_15MIN_SQL = _rollup_sql(BUCKET_15M_SQL)
ROLLUP_1H_SQL = _rollup_sql(BUCKET_1H_SQL)
ROLLUP_1D_SQL = _rollup_sql(BUCKET_1D_SQL)

FULL_REFRESH_ROLLUPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{w}' AS width, * FROM ({_rollup_sql(b)})"
    for w, b in zip(WIDTHS, [BUCKET_15M_SQL, BUCKET_1H_SQL, BUCKET_1D_SQL])
)


def rollup_profile(rollup_df: DataFrame, meter_id: str, lookback: str, as_of=None) -> DataFrame:
    """A meter profile served from a stored rollup: buckets starting at or after
    ``as_of - lookback``, exactly as stored (a partial first bucket is absent)."""
    return (
        for_meter(since(rollup_df, lookback, as_of, col="bucket"), meter_id)
        .select("meter_id", "bucket", "avg_power")
        .orderBy("bucket")
    )


def _rollup_profile_sql(table: str, days: int) -> str:
    return f"""
SELECT meter_id, bucket, avg_power FROM {table}
WHERE meter_id = '1000000001' AND bucket >= {AS_OF_SQL} - INTERVAL {days} DAY ORDER BY bucket
"""


ROLLUP_PROFILE_15MIN_SQL = _rollup_profile_sql("stored_rollup_15m", 1)
ROLLUP_PROFILE_1H_SQL = _rollup_profile_sql("stored_rollup_1h", 7)
ROLLUP_PROFILE_1D_SQL = _rollup_profile_sql("stored_rollup_1d", 30)


@dataclass(frozen=True)
class RefreshPolicy:
    """A continuous-refresh policy: which buckets one tick recomputes, and how often."""

    width: str
    start_offset: str
    end_offset: str
    schedule_interval: str

    def window(self, as_of: datetime | str | None = None) -> tuple[datetime, datetime]:
        """Buckets lying wholly inside ``[as_of - start_offset, as_of - end_offset)``:
        the start rounded up and the end rounded down to bucket boundaries."""
        clock = resolve_as_of(as_of)
        lo = ceil_instant(parse_interval(self.start_offset).before(clock), self.width)
        hi = floor_instant(parse_interval(self.end_offset).before(clock), self.width)
        return lo, max(lo, hi)

    def last_tick(self, bucket: Column, as_of: datetime | str | None = None) -> Column:
        """The last tick up to ``as_of`` that recomputes a bucket; null if none does.

        Ticks fall on the multiples of the schedule interval since the epoch.
        """
        start, end, width = (F.expr(f"INTERVAL {x}") for x in (self.start_offset, self.end_offset, self.width))
        tick = floor_ts(F.least(bucket + start, F.lit(resolve_as_of(as_of))), self.schedule_interval)
        return F.when(tick >= bucket + width + end, tick)


def known_readings(r: DataFrame, policy: RefreshPolicy, as_of: datetime | str | None = None) -> DataFrame:
    """Readings (with ``received_at``) that had arrived by the last tick that recomputes their bucket.

    Rollups of these are what a service that ran on schedule would hold at
    ``as_of``, in whatever portions the readings came.
    """
    return r.filter(F.col("received_at") <= policy.last_tick(floor_ts("timestamp", policy.width), as_of))


# The three policies: rollup width, start offset, end offset, schedule interval.
POLICIES = {
    "15 minutes": RefreshPolicy("15 minutes", "3 days", "1 hour", "15 minutes"),
    "1 hour": RefreshPolicy("1 hour", "7 days", "1 hour", "1 hour"),
    "1 day": RefreshPolicy("1 day", "30 days", "1 day", "1 day"),
}
