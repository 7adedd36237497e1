"""Declared schemas. Nothing in gridlake infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

MEASURES = ["power", "voltage", "current", "frequency", "energy"]

# Decimal places of each measure on the wire and in bulk CSV files.
MEASURE_DECIMALS = {"power": 4, "voltage": 2, "current": 3, "frequency": 3, "energy": 6}

READINGS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("meter_id", T.StringType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
    ]
    + [T.StructField(m, T.DoubleType(), True) for m in MEASURES]
)
READING_COLUMNS = [f.name for f in READINGS.fields]

MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("payload", T.BinaryType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

# Keys a payload may carry. Values are parsed as VARIANT so that the JSON type
# of each value stays visible (a string "0" is a meter id, a number 0 is not).
PAYLOAD_KEYS = ["meter_id", "id", "meter", "timestamp", "time"] + MEASURES
PAYLOAD = T.StructType([T.StructField(k, T.VariantType(), True) for k in PAYLOAD_KEYS])

# Bulk CSV: seven positional text fields, typed after validation.
CSV_FIELDS = ["meter_id", "timestamp"] + MEASURES
CSV_TEXT = T.StructType([T.StructField(f, T.StringType(), True) for f in CSV_FIELDS])

ROLLUP = T.StructType(
    [
        T.StructField("meter_id", T.StringType(), False),
        T.StructField("bucket", T.TimestampType(), False),
        T.StructField("avg_power", T.DoubleType(), True),
        T.StructField("max_power", T.DoubleType(), True),
        T.StructField("total_energy", T.DoubleType(), True),
    ]
)
ROLLUP_COLUMNS = [f.name for f in ROLLUP.fields]

RUN_LOG = T.StructType(
    [
        T.StructField("query_id", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("run", T.IntegerType(), True),
        T.StructField("execution_ms", T.DoubleType(), True),
        T.StructField("explain_file", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("config", T.StringType(), True),
    ]
)

CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

STORAGE_FILES = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("chunk_start", T.TimestampType(), True),
        T.StructField("bytes", T.LongType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("snapshot", T.StringType(), True),
    ]
)

TABLE_LAYOUTS = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ["table_name", "kind", "chunk_interval", "source_table", "bucket_width", "compress_after", "compress_orderby"]]
    + [T.StructField("created_at", T.TimestampType(), True)]
)

# Declared schemas of the stored source tables, by table name.
SOURCE_TABLES = {
    "csv_lines": CSV_LINES,
    "storage_files": STORAGE_FILES,
    "table_layouts": TABLE_LAYOUTS,
    "run_log": RUN_LOG,
    "meter_messages": MESSAGES,
    "energy_readings": READINGS,
    "stored_rollup_15m": ROLLUP,
    "stored_rollup_1h": ROLLUP,
    "stored_rollup_1d": ROLLUP,
}
