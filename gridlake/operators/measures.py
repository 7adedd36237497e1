"""Derived measures of a reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def derive_measures(r: DataFrame, interval_s: int = 300) -> DataFrame:
    """``current = power * 1000 / max(1, voltage)`` and ``energy = power * interval_s / 3600``.

    A voltage below 1 (a sensor fault reads 0) divides by 1. NULL power makes
    both NULL and NULL voltage makes current NULL (``greatest`` alone would
    skip the NULL); NaN propagates. No rounding.
    """
    p, v = F.col("power"), F.col("voltage")
    current = F.when(v.isNull(), F.lit(None).cast("double")).otherwise(p * 1000.0 / F.greatest(F.lit(1.0), v))
    return r.select("id", current.alias("current"), (p * float(interval_s) / 3600.0).alias("energy"))


DERIVE_MEASURES_SQL = """
SELECT id,
       CASE WHEN voltage IS NULL THEN NULL ELSE power * 1000.0 / greatest(1.0, voltage) END AS current,
       power * 300.0 / 3600.0 AS energy
FROM energy_readings
"""
