"""Continuous ingest: meter messages to readings, bad messages to quarantine.

The stream is stateless: each micro-batch is decoded and validated with the
same expressions as the batch path (:mod:`gridlake.sources.messages`), then
``foreachBatch`` appends the accepted rows to the readings table and the
rejected ones, with their reason, to the quarantine table.

Delivery is exactly once into both tables. The query's checkpoint records
which source files each batch covers, so a restart resumes after the last
committed batch. A batch that ran but was not committed is replayed with the
same id and the same rows; every write of batch ``n`` goes to load
``<name>-<query id>-n``, where the query id is kept in the checkpoint, with dynamic partition overwrite and reuses the ids recorded for that load, so
the replay replaces its own output instead of adding to it. Any event time is
accepted, however late: rows land in the partition of their own timestamp.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlake.schema import MESSAGES, READINGS
from gridlake.sources.messages import accepted, classify_messages, read_meter_topics, rejected
from gridlake.sources.tables import DEFAULT_INTERVAL, append_readings, with_chunk


ARRIVALS = T.StructType(
    [f for f in READINGS.fields if f.name in ("meter_id", "timestamp", "power", "energy")]
    + [T.StructField("received_at", T.TimestampType()), T.StructField("chunk_start", T.LongType()), T.StructField("load", T.StringType())]
)


def write_arrivals(readings: DataFrame, path: str, load_id: str) -> None:
    """Keep when the readings of one load arrived; a repeated load replaces itself."""
    rows = with_chunk(readings, DEFAULT_INTERVAL).withColumn("load", F.lit(load_id)).select(*ARRIVALS.fieldNames())
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("chunk_start", "load").parquet(path)


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARRIVALS).option("basePath", path).parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected messages with the reason and ``load_id``, the load that brought each."""
    schema = T.StructType([*MESSAGES.fields, T.StructField("reason", T.StringType()), T.StructField("load", T.StringType())])
    return spark.read.schema(schema).option("basePath", path).parquet(path).withColumnRenamed("load", "load_id")


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    table: str,
    quarantine: str,
    name: str = "ingest",
    after: Callable[[str], None] | None = None,
    arrivals: str | None = None,
) -> None:
    """Write one micro-batch of subscribed messages; safe to run twice for one id.

    With ``arrivals``, what rollups need of the readings is also kept there,
    with the time when each arrived. ``after`` gets the name of the load.
    """
    load_id = f"{name}-{batch_id:012d}"
    classified = classify_messages(batch).persist()
    try:
        append_readings(accepted(classified).drop("topic", "received_at"), table, load_id=load_id)
        (
            rejected(classified)
            .withColumn("load", F.lit(load_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load")
            .parquet(quarantine)
        )
        if arrivals is not None:
            write_arrivals(accepted(classified), arrivals, load_id)
    finally:
        classified.unpersist()
    if after is not None:
        after(load_id)


def ingest_stream(
    messages: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    name: str = "ingest",
    available_now: bool = False,
    processing_time: str | None = None,
    after: Callable[[str], None] | None = None,
    arrivals: str | None = None,
) -> StreamingQuery:
    """Start the ingest query over a streaming DataFrame of messages.

    ``after`` runs at the end of each batch (the live service uses it to tick
    the rollup policies).
    """
    subscribed = read_meter_topics(messages)
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint counts its batches from 0 again, but has another id.
        query_id = spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]
        ingest_batch(batch, batch_id, table, quarantine, f"{name}-{query_id}", after, arrivals)

    writer = (
        subscribed.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
