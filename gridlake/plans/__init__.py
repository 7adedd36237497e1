"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the tables in
``data_dir`` (``<name>.parquet``) and returns the result as a DataFrame.

Jobs that write tables put them in a fresh folder under the session's
``spark.checkpoint.dir``. Jobs that depend on the clock use
:data:`REPORT_AS_OF`, so their results are reproducible.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridlake.schema import SOURCE_TABLES
from gridlake.session import configure

# The clock of "now"-relative reports and the meters of single-meter panels.
REPORT_AS_OF = datetime(2027, 1, 4, 21, 7, 0, tzinfo=timezone.utc)
PROFILE_METER = "1000000001"
LIVE_METER = "6000000000"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir`` with its declared schema (inferred for unknown names)."""
    configure(spark)
    schema = SOURCE_TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))
