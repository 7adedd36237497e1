"""Benchmark run logs and report files.

A run log is CSV with a header and the columns ``query_id, description, run,
execution_ms, explain_file, timestamp``; several logs (one per layout
configuration) are read together and each row is labelled with its
configuration. Reports are written as CSV with a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.schema import RUN_LOG

RUN_LOG_CSV = T.StructType([f for f in RUN_LOG.fields if f.name != "config"])
# ISO timestamps with microseconds and offset, so session starts survive a round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Texts come back as they were: quotes doubled, blanks and line breaks kept.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_run_log(spark: SparkSession, paths_by_config: dict[str, str]) -> DataFrame:
    """Run-log CSV files of several configurations as one DataFrame with a ``config`` column."""
    out = None
    for config, path in paths_by_config.items():
        df = (
            spark.read.schema(RUN_LOG_CSV)
            .options(**CSV_OPTIONS)
            # Only a field without quotes is null; an empty text has them.
            .option("nullValue", "\0")
            .option("mode", "FAILFAST")
            .csv(path)
            .withColumn("config", F.lit(config))
        )
        out = df if out is None else out.unionByName(df)
    if out is None:
        return spark.createDataFrame([], RUN_LOG)
    return out


def write_run_log(runs: DataFrame, path: str) -> None:
    """Write run records (without the configuration label) as CSV with a header."""
    runs.select(*RUN_LOG_CSV.fieldNames()).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a result table as CSV with a header, keeping blanks in text values."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
