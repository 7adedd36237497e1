"""Layout reports: rows and partitions per interval, and cross-layout agreement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.time import chunk_start
from gridlake.sources.tables import read_stored

LAYOUT_INTERVALS = ["3 hours", "1 day", "1 week"]


def layout_summary(r: DataFrame, intervals: list[str] = LAYOUT_INTERVALS) -> DataFrame:
    """Rows and distinct partition starts the readings would occupy per interval.

    One scan computes every interval's count; the distinct counts are exact.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")] + [
        F.count_distinct(chunk_start("timestamp", iv)).alias(f"c{i}") for i, iv in enumerate(intervals)
    ]
    one = r.agg(*aggs)
    per = F.explode(
        F.array(*[F.struct(F.lit(iv).alias("chunk_interval"), F.col(f"c{i}").alias("chunk_count")) for i, iv in enumerate(intervals)])
    ).alias("l")
    return one.select("row_count", per).select(
        F.col("l.chunk_interval").alias("chunk_interval"), "row_count", F.col("l.chunk_count").alias("chunk_count")
    )


def layout_summary_sql(intervals_us: dict[str, int]) -> str:
    parts = [
        f"SELECT '{iv}' AS chunk_interval, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(DISTINCT (epoch_us(\"timestamp\") - (((epoch_us(\"timestamp\") % {w}) + {w}) % {w}))) AS BIGINT) AS chunk_count "
        "FROM energy_readings"
        for iv, w in intervals_us.items()
    ]
    return "\nUNION ALL\n".join(parts)


LAYOUT_SUMMARY_SQL = layout_summary_sql({"3 hours": 10_800_000_000, "1 day": 86_400_000_000, "1 week": 604_800_000_000})


def table_summary(spark: SparkSession, tables: dict[str, tuple[str, str]]) -> DataFrame:
    """``(table_name, chunk_interval, row_count, chunk_count)`` of written tables."""
    out = None
    for name, (path, interval) in tables.items():
        df = read_stored(spark, path).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("chunk_start").alias("chunk_count")
        ).select(F.lit(name).alias("table_name"), F.lit(interval).alias("chunk_interval"), "row_count", "chunk_count")
        out = df if out is None else out.unionByName(df)
    return out


CHUNK_INTERVAL_EXPERIMENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, chunk_interval, row_count, chunk_count FROM ({LAYOUT_SUMMARY_SQL}) WHERE chunk_interval = '{iv}'"
    for name, iv in {"energy_readings_3h": "3 hours", "energy_readings": "1 day", "energy_readings_week": "1 week"}.items()
)


def _close(a: Column, b: Column, rel: float = 1e-9) -> Column:
    both_null = a.isNull() & b.isNull()
    both_nan = F.isnan(a) & F.isnan(b)
    near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)) + F.lit(1e-12)
    return F.coalesce(both_null | both_nan | near, F.lit(False))


def agreement(query_id: str, layout: str, result: DataFrame, baseline: DataFrame, keys: list[str]) -> DataFrame:
    """One row: the result's row count and whether it equals the baseline as a
    multiset (keys exact, numbers within a relative 1e-9)."""
    values = [c for c in result.columns if c not in keys]
    a = result.select(*[F.col(k).alias(f"k_{k}") for k in keys], *[F.col(v).alias(f"a_{v}") for v in values], F.lit(1).alias("_a"))
    b = baseline.select(*[F.col(k).alias(f"r_{k}") for k in keys], *[F.col(v).alias(f"b_{v}") for v in values], F.lit(1).alias("_b"))
    cond = [F.col(f"k_{k}").eqNullSafe(F.col(f"r_{k}")) for k in keys] or [F.lit(True)]
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    j = a.join(b, on, "full_outer")
    ok = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    for v in values:
        ok = ok & _close(F.col(f"a_{v}").cast("double"), F.col(f"b_{v}").cast("double"))
    return j.agg(
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("row_count"),
        (F.sum(F.when(ok, 0).otherwise(1)) == 0).alias("agrees"),
    ).select(F.lit(query_id).alias("query_id"), F.lit(layout).alias("layout"), "row_count", F.coalesce("agrees", F.lit(True)).alias("agrees"))
