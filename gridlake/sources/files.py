"""File-system helpers (metadata and small records only, never deletion)."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (a metadata call, no Spark job)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_small_text(spark: SparkSession, folder: str) -> list[str]:
    """Contents of the data files in a small metadata folder, read through the
    Hadoop file system API without a Spark job. Files starting with '_' or '.'
    are skipped. Only for folders of a few kilobytes."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            stream = fs.open(status.getPath())
            try:
                out.append(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
    return out


def write_small_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a record of a few kilobytes as ``folder/name``. Readers see it whole or not at all."""
    jvm = spark.sparkContext._jvm
    draft, final = (jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}") for n in ("." + name, name))
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(draft, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(draft, final):
        raise OSError(f"could not write {folder}/{name}")


_CLAIMS = Lock()


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file at ``path``; False if somebody else has. Of several claims at once, one succeeds.

    Between clusters this takes a file system that creates files atomically,
    as HDFS does; within one Spark application a lock makes sure of it.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    with _CLAIMS:
        return fs.createNewFile(target)


def stream_location(spark: SparkSession, reader: DataStreamReader | DataFrameReader, path: str) -> tuple:
    """File streams watch folders: a single file is watched as its folder with a name filter."""
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name), folder
    return reader, path
