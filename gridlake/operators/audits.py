"""Checks of what the store holds: meters that fell silent, and rollups that disagree with the readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.time import chunk_start, parse_interval
from gridlake.operators.filters import resolve_as_of
from gridlake.operators.rollups import FULL_REFRESH_ROLLUPS_SQL, POLICIES, all_rollups
from gridlake.session import spread_out

ROLLUP_MEASURES = ["avg_power", "max_power", "total_energy"]


def reporting_gaps(r: DataFrame, interval: str = "5 minutes", piece: str = "1 hour") -> DataFrame:
    """Stretches in which a meter that should report every ``interval`` sent nothing: ``(meter_id, gap_start, gap_end, missed)``.

    ``missed`` is the number of readings left out, by the distance of two
    neighbouring times in whole intervals (halves round up). Repeated readings
    count once, and nothing is missed before a meter's first time or after its
    last. Neighbours are looked up within ``piece`` of each meter's time, so
    that a meter with very many readings is spread over tasks; from piece to
    piece only the first and the last time go on.
    """
    times = r.select("meter_id", "timestamp", chunk_start("timestamp", piece).alias("piece"))
    # Repeated readings stay: they have no distance from each other, and the last of them meets the next time.
    times = spread_out(times, "meter_id", "piece")
    inside = times.select("meter_id", F.col("timestamp").alias("gap_start"), F.lead("timestamp").over(Window.partitionBy("meter_id", "piece").orderBy("timestamp")).alias("gap_end"))
    ends = times.groupBy("meter_id", "piece").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("gap_start"))
    between = ends.select("meter_id", "gap_start", F.lead("first").over(Window.partitionBy("meter_id").orderBy("piece")).alias("gap_end"))
    width = parse_interval(interval).micros
    distance = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    missed = F.expr(f"(2 * distance + {width}) div {2 * width} - 1")
    gaps = inside.union(between).withColumn("distance", distance).withColumn("missed", missed)
    return gaps.filter(F.col("missed") >= 1).drop("distance")


METER_REPORTING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT meter_id, "timestamp" AS gap_start FROM energy_readings),
     n AS (SELECT *, lead(gap_start) OVER (PARTITION BY meter_id ORDER BY gap_start) AS gap_end FROM t),
     m AS (SELECT *, (2 * (epoch_us(gap_end) - epoch_us(gap_start)) + 300000000) // 600000000 - 1 AS missed FROM n)
SELECT meter_id, gap_start, gap_end, missed FROM m WHERE missed >= 1
"""


def _differ(a: Column, b: Column) -> Column:
    """Whether two measures disagree by more than a millionth of the larger one (of 1, if both are smaller)."""
    odd = a.isNull() | b.isNull() | F.isnan(a) | F.isnan(b)
    far = F.abs(a - b) > 1e-6 * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    # Equal infinities have no distance.
    return F.when(odd, ~a.eqNullSafe(b)).otherwise((a != b) & (far | F.isnan(a - b)))


def stale_rollups(r: DataFrame, stored: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Buckets where ``stored`` rollups (with their ``width``) disagree with the readings: ``(width, meter_id, bucket, status, repair)``.

    ``status`` is 'missing' (not stored), 'extra' (stored without readings) or
    'stale' (other measures). ``repair`` tells what will mend it: the next tick
    of the width's 'policy', a 'later' one, or only a 'manual' refresh.
    """
    clock = F.lit(resolve_as_of(as_of))
    keys = ["width", "meter_id", "bucket"]
    expected = all_rollups(r).select(*keys, F.struct(*ROLLUP_MEASURES).alias("expected"))
    both = expected.join(stored.select(*keys, F.struct(*ROLLUP_MEASURES).alias("stored")), keys, "full_outer")
    stale = F.lit(False)
    for measure in ROLLUP_MEASURES:
        stale = stale | _differ(F.col(f"expected.{measure}"), F.col(f"stored.{measure}"))
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "extra").when(stale, "stale")
    repair = None
    for width, policy in POLICIES.items():
        start, end, length = (F.expr(f"INTERVAL {x}") for x in (policy.start_offset, policy.end_offset, width))
        own = F.when(F.col("bucket") < clock - start, "manual").when(F.col("bucket") + length > clock - end, "later").otherwise("policy")
        repair = F.when(F.col("width") == width, own) if repair is None else repair.when(F.col("width") == width, own)
    return both.select(*keys, status.alias("status"), repair.alias("repair")).filter(F.col("status").isNotNull())


def _stale_sql() -> str:
    differ = " OR ".join(
        f"""(e.{m} IS NULL) <> (s.{m} IS NULL) OR coalesce(isnan(e.{m}) <> isnan(s.{m}), false)
            OR coalesce(NOT isnan(e.{m}) AND abs(e.{m} - s.{m}) > 1e-6 * greatest(1, abs(e.{m}), abs(s.{m})), false)"""
        for m in ROLLUP_MEASURES
    )
    stored = " UNION ALL ".join(
        f"SELECT '{w}' AS width, * FROM {t}" for w, t in {"15 minutes": "stored_rollup_15m", "1 hour": "stored_rollup_1h", "1 day": "stored_rollup_1d"}.items()
    )
    now = "TIMESTAMPTZ '2027-01-04 21:07:00+00'"
    offsets = ", ".join(f"('{w}', INTERVAL '{w}', INTERVAL '{p.start_offset}', INTERVAL '{p.end_offset}')" for w, p in POLICIES.items())
    return f"""
WITH e AS ({FULL_REFRESH_ROLLUPS_SQL}), s AS ({stored}),
     p(width, length, start_offset, end_offset) AS (VALUES {offsets}),
     d AS (SELECT coalesce(e.width, s.width) AS width, coalesce(e.meter_id, s.meter_id) AS meter_id, coalesce(e.bucket, s.bucket) AS bucket,
                  CASE WHEN s.width IS NULL THEN 'missing' WHEN e.width IS NULL THEN 'extra' WHEN {differ} THEN 'stale' END AS status
           FROM e FULL JOIN s ON e.width = s.width AND e.meter_id = s.meter_id AND e.bucket = s.bucket)
SELECT width, meter_id, bucket, status,
       CASE WHEN bucket < {now} - start_offset THEN 'manual' WHEN bucket + length > {now} - end_offset THEN 'later' ELSE 'policy' END AS repair
FROM d JOIN p USING (width) WHERE status IS NOT NULL
"""


STALE_ROLLUP_AUDIT_SQL = _stale_sql()
