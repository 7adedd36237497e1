"""Session settings and the shared work folder.

Every job calls :func:`configure` first. It pins the session to UTC (all meter
times are UTC instants), writes Parquet timestamps as INT64 microseconds so that
row-group min/max statistics stay usable for pushdown, turns on adaptive
query execution so that shuffle partition counts and skewed joins are re-planned
at run time, and lets the last value of a repeated JSON key count.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every gridlake job relies on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared, reliable folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables or cut lineage put their output under it. When a
    session in local mode names none, a folder under its warehouse directory is
    used; on a cluster that could be a folder of one machine, so it is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.match(r"local(\[|$)", spark.sparkContext.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_gridlake_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/gridlake/{name}-{uuid.uuid4().hex[:12]}"


def spread_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over all ``spark.sql.shuffle.partitions``.

    Adaptive execution merges small partitions until each core has one. Before
    steps that hold or sort every row, this keeps them apart, and tasks small.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


@contextmanager
def passing_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder under the checkpoint root for the length of a ``with`` block; then it is removed with all that it holds."""
    folder = work_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """In the ``with`` block, each query's shuffle files are removed when it ends.

    Otherwise they stay until the driver happens to collect its garbage, and
    those of a job's many queries add up on the executors' disks. Meant for
    blocks in which every query's result is stored, not computed again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def stored_copy(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written to the shared work folder and read again, for the length of a ``with`` block; then the copy is removed."""
    spark = df.sparkSession
    with passing_dir(spark, name) as folder:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)


def materialize(df):
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used before a job overwrites files it reads, and for small results reused
    several times. Lost executors cannot lose the data, unlike local checkpoints.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
