"""Readings tables: time-partitioned Parquet folders.

Layout of a table at ``path``::

    path/_table/                       one-row JSON: name, interval, columns
    path/_loads/load=<id>/             one row per write: id range and row count
    path/_compactions/                 (chunk_start, load) folders already compacted
    path/_ids/<first id>               id ranges that a load has claimed
    path/_removed/<change>.json        folders that no longer belong to the table
    path/chunk_start=<epoch s>/load=<id>/part-*.parquet

``chunk_start`` is the row's timestamp floored to the table's interval counted
from the epoch. ``load`` names the write that produced the files. Every append
writes new ``(chunk_start, load)`` folders with dynamic partition overwrite, so
an append never rewrites existing data and a retried write with the same load id
(a replayed micro-batch) replaces its own folders instead of adding rows twice.
Folders starting with ``_`` are invisible to Parquet readers.

Removing partitions and merging loads delete no file. One small record names the
folders that no longer belong to the table, and with it the whole change takes
effect: readers leave these folders out, also if a load that wrote one is
repeated. :func:`removed_folders` lists what may be deleted to free the space.

Rows are range-partitioned on ``(chunk_start, meter_id, timestamp)`` before the
write, so each partition's files are clustered by meter and time and a meter
that sends a third of all readings is split across tasks rather than landing in
one. Readers filter on ``timestamp`` and on the derived ``chunk_start``, which
prunes whole folders before any file is opened.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gridlake.session import materialize
from gridlake.sources.files import claim, read_small_text, write_small_text
from gridlake.functions.time import as_utc, chunk_start, epoch_seconds, floor_instant, parse_interval
from gridlake.schema import READING_COLUMNS, READINGS

META_DIR = "_table"
LOADS_DIR = "_loads"
IDS_DIR = "_ids"
REMOVED_DIR = "_removed"
#: Loads of merged files. Their folders count once a record in REMOVED_DIR names what they replace.
MERGED = "merged-"
#: Ids between the ranges of loads that were started at the same moment.
ID_GAP = 1 << 40
DEFAULT_INTERVAL = "1 day"
MAX_RECORDS_PER_FILE = 5_000_000

STORED = T.StructType(
    READINGS.fields
    + [T.StructField("chunk_start", T.LongType(), True), T.StructField("load", T.StringType(), True)]
)
LOADS = T.StructType(
    [
        T.StructField("load", T.StringType(), True),
        T.StructField("first_id", T.LongType(), True),
        T.StructField("last_id", T.LongType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("written_at", T.TimestampType(), True),
    ]
)


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def table_meta(spark: SparkSession, path: str) -> dict | None:
    """The table's declared metadata, or None when ``path`` is not a gridlake table.

    The metadata is one JSON line written by :func:`_write_meta`; it is read
    directly from storage, so opening a table costs no Spark job.
    """
    lines = [ln for text in read_small_text(spark, f"{path}/{META_DIR}") for ln in text.splitlines() if ln.strip()]
    if not lines:
        return None
    meta = json.loads(lines[0])
    if meta.get("created_at"):
        meta["created_at"] = datetime.fromisoformat(meta["created_at"].replace("Z", "+00:00"))
    return meta


def _write_meta(spark: SparkSession, path: str, kind: str, chunk_interval: str, schema: T.StructType) -> None:
    meta = [(_name(path), kind, chunk_interval, schema.json(), datetime.now(timezone.utc))]
    (
        spark.createDataFrame(meta, "name string, kind string, chunk_interval string, columns string, created_at timestamp")
        .coalesce(1)
        .write.mode("overwrite")
        .json(f"{path}/{META_DIR}")
    )


def table_interval(spark: SparkSession, path: str) -> str | None:
    meta = table_meta(spark, path)
    return meta["chunk_interval"] if meta else None


def _has_files(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException:
        return False


def create_table(
    spark: SparkSession,
    path: str,
    chunk_interval: str = DEFAULT_INTERVAL,
    like: str | None = None,
    recreate: bool = False,
) -> DataFrame:
    """Create a readings table if absent and return its content.

    With ``recreate`` the old table is replaced by an empty one. With ``like``
    the columns are taken from that table (which must exist). Without
    ``recreate`` an existing table is left exactly as it is.
    """
    parse_interval(chunk_interval)
    schema = READINGS
    if like is not None:
        other = table_meta(spark, like)
        if other is not None:
            schema = T.StructType.fromJson(json.loads(other["columns"]))
        else:
            schema = T.StructType([f for f in spark.read.parquet(like).schema.fields if f.name in READING_COLUMNS])
        if [f.name for f in schema.fields] != READING_COLUMNS:
            raise ValueError(f"{like} does not have the readings columns")
        schema = READINGS
    if not recreate and (table_meta(spark, path) is not None or _has_files(spark, path)):
        return read_table(spark, path)
    empty = spark.createDataFrame([], STORED)
    empty.write.mode("overwrite").partitionBy("chunk_start", "load").parquet(path)
    _write_meta(spark, path, "readings", chunk_interval, schema)
    return read_table(spark, path)


def removed_folders(spark: SparkSession, path: str) -> list[dict]:
    """Folders that no longer belong to the table: ``chunk_start``, ``load``, and ``by``, the merged load that holds their rows (null if they expired)."""
    return [json.loads(line) for text in read_small_text(spark, f"{path}/{REMOVED_DIR}") for line in text.splitlines()]


def remove_folders(spark: SparkSession, path: str, folders: list[tuple[int, str]], by: str | None = None) -> None:
    """Take ``(chunk_start, load)`` folders out of the table in one step; ``by`` names the merged load that stands in for them."""
    if folders:
        lines = [json.dumps({"chunk_start": c, "load": load, "by": by}) for c, load in sorted(folders)]
        write_small_text(spark, f"{path}/{REMOVED_DIR}", f"{by or 'expired-' + uuid.uuid4().hex[:16]}.json", "\n".join(lines))


def _in_table(df: DataFrame, path: str) -> DataFrame:
    """Rows whose ``chunk_start`` and ``load`` belong to the table; on partition columns this prunes folders."""
    removed = removed_folders(df.sparkSession, path)
    merges = {r["by"] for r in removed if r["by"]}
    kept = ~F.col("load").startswith(MERGED)
    if merges:
        kept = kept | F.col("load").isin(sorted(merges))
    if removed:
        folder = F.concat_ws("/", F.col("chunk_start").cast("string"), F.col("load"))
        kept = kept & ~folder.isin([f"{r['chunk_start']}/{r['load']}" for r in removed])
    return df.filter(kept)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """All stored columns of a gridlake readings table, partition columns included."""
    return _in_table(spark.read.schema(STORED).option("basePath", path).parquet(path), path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """The table's data files from the file listing alone: ``chunk_start``, ``load``, ``path``, ``bytes``."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    part = r"/chunk_start=(-?\d+)/load=([^/]+)/[^/]+$"
    load = F.url_decode(F.replace(F.regexp_extract("path", part, 2), F.lit("+"), F.lit("%2B")))
    files = listing.filter(F.col("path").rlike(part)).select(
        F.regexp_extract("path", part, 1).cast("long").alias("chunk_start"), load.alias("load"), "path", F.col("length").alias("bytes")
    )
    return _in_table(files, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Readings of a gridlake table, or of any Parquet data with the readings columns."""
    if table_meta(spark, path) is not None:
        return read_stored(spark, path).select(*READING_COLUMNS)
    return spark.read.schema(READINGS).parquet(path).select(*READING_COLUMNS)


CHUNK_METADATA_KEY = "chunk_interval_seconds"


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings for queries: on a gridlake table the ``chunk_start`` partition
    column is kept, tagged with the table's interval, so that the time filters
    of :mod:`gridlake.operators.filters` also prune partitions. Other data is
    read as it is."""
    meta = table_meta(spark, path)
    if meta is None:
        return spark.read.schema(READINGS).parquet(path).select(*READING_COLUMNS)
    seconds = parse_interval(meta["chunk_interval"]).micros // 1_000_000
    return read_stored(spark, path).select(
        *READING_COLUMNS, F.col("chunk_start").alias("chunk_start", metadata={CHUNK_METADATA_KEY: seconds})
    )


def with_chunk(r: DataFrame, chunk_interval: str) -> DataFrame:
    return r.withColumn("chunk_start", chunk_start("timestamp", chunk_interval))


def _clustered(df: DataFrame, by_meter: bool = True) -> DataFrame:
    keys = ["chunk_start", "meter_id", F.desc("timestamp")] if by_meter else ["chunk_start", F.desc("timestamp")]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_partitioned(
    r: DataFrame,
    path: str,
    chunk_interval: str = DEFAULT_INTERVAL,
    load_id: str | None = None,
    replace: bool = False,
    compression: str | None = None,
) -> str:
    """Write readings (with ids) into time partitions of ``chunk_interval``.

    With ``replace`` the table's whole content is replaced; otherwise the rows
    are added as a new load. Returns the load id.
    """
    spark = r.sparkSession
    load_id = load_id or f"w-{uuid.uuid4().hex[:16]}"
    staged = _clustered(with_chunk(r.select(*READING_COLUMNS), chunk_interval).withColumn("load", F.lit(load_id)))
    writer = staged.write.partitionBy("chunk_start", "load").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if compression:
        writer = writer.option("compression", compression)
    if replace:
        writer.mode("overwrite").parquet(path)
        _write_meta(spark, path, "readings", chunk_interval, READINGS)
    else:
        if table_meta(spark, path) is None:
            _write_meta(spark, path, "readings", chunk_interval, READINGS)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return load_id


def _loads(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOADS).parquet(f"{path}/{LOADS_DIR}")
    except AnalysisException:
        return None


def _record_load(spark: SparkSession, path: str, load_id: str, first_id: int, rows: int) -> None:
    rec = [(load_id, first_id, first_id + rows - 1, rows, datetime.now(timezone.utc))]
    spark.createDataFrame(rec, LOADS).coalesce(1).write.mode("overwrite").parquet(f"{path}/{LOADS_DIR}/load={load_id}")


def _claim_ids(spark: SparkSession, path: str, load_id: str) -> int:
    """First id of a range that no other load uses, also if several start at the same moment."""
    first, known = _next_id_base(spark, path, load_id)
    while not known and not claim(spark, f"{path}/{IDS_DIR}/{first}"):
        first += ID_GAP
    return first


def _next_id_base(spark: SparkSession, path: str, load_id: str) -> tuple[int, bool]:
    """First id for a load and whether it was recorded before; a new one is one past the highest id.

    The high-water mark comes from the small load log; only a table written by
    something else than gridlake is scanned (its ``id`` column alone) once.
    """
    log = _loads(spark, path)
    if log is not None:
        mine = log.filter(F.col("load") == load_id).select("first_id").collect()
        if mine:
            return mine[0][0], True
        top = log.agg(F.max("last_id")).collect()[0][0]
        if top is not None:
            return top + 1, False
    if table_meta(spark, path) is None:
        return 1, False
    top = read_stored(spark, path).agg(F.max("id")).collect()[0][0]
    return (top or 0) + 1, False


def assign_ids(df: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """Give each row a distinct id ``>= first_id`` without a single-task step.

    Rows are numbered within their partition; the offsets of the partitions come
    from one small count per partition (a few rows on the driver), joined back
    by broadcast. ``df`` should be persisted so that both passes see the same
    partitions; if a block is recomputed, rows of a partition may be permuted
    but ids stay distinct and dense.
    """
    pid = F.spark_partition_id().cast("long")
    numbered = df.withColumn("_pid", pid).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(pid, 33)
    )
    counts = sorted((r[0], r[1]) for r in numbered.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for p, c in counts:
        offsets.append((p, total))
        total += c
    spark = df.sparkSession
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid long, _off long")
    out = numbered.join(F.broadcast(off), "_pid").withColumn(
        "id", F.lit(first_id) + F.col("_off") + F.col("_pos")
    )
    return out.drop("_pid", "_pos", "_off"), total


def append_readings(
    df: DataFrame,
    path: str,
    load_id: str | None = None,
    chunk_interval: str | None = None,
) -> tuple[str, int]:
    """Append readings (without ids) to the table at ``path``, giving each a new id.

    Existing files are never rewritten. With a repeated ``load_id`` the same ids
    are handed out again and the load's folders are replaced, so a retried
    append adds nothing. Returns ``(load_id, rows appended)``.
    """
    spark = df.sparkSession
    meta = table_meta(spark, path)
    interval = chunk_interval or (meta["chunk_interval"] if meta else DEFAULT_INTERVAL)
    load_id = load_id or f"a-{uuid.uuid4().hex[:16]}"
    base = _claim_ids(spark, path, load_id)
    rows = df.select(*[c for c in READING_COLUMNS if c != "id"]).persist()
    try:
        with_ids, total = assign_ids(rows, base)
        # The ids are reserved first: if the write fails, they stay unused.
        _record_load(spark, path, load_id, base, total)
        if total:
            write_partitioned(with_ids.select(*READING_COLUMNS), path, interval, load_id=load_id)
        elif meta is None:
            _write_meta(spark, path, "readings", interval, READINGS)
    finally:
        rows.unpersist()
    return load_id, total


def chunk_bounds(start, end, interval: str) -> tuple[int | None, int | None]:
    """Epoch-second partition values that can hold ``[start, end)``."""
    lo = epoch_seconds(floor_instant(as_utc(start), interval)) if start is not None else None
    hi = epoch_seconds(floor_instant(as_utc(end) - timedelta(microseconds=1), interval)) if end is not None else None
    return lo, hi


def scan(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Readings with ``start <= timestamp < end``; None bounds are open.

    On a gridlake table the bounds also become predicates on ``chunk_start``, so
    only overlapping partition folders are listed and read.
    """
    meta = table_meta(spark, path)
    if meta is None:
        df = spark.read.schema(READINGS).parquet(path).select(*READING_COLUMNS)
    else:
        df = read_stored(spark, path)
        lo, hi = chunk_bounds(start, end, meta["chunk_interval"])
        if lo is not None:
            df = df.filter(F.col("chunk_start") >= F.lit(lo))
        if hi is not None:
            df = df.filter(F.col("chunk_start") <= F.lit(hi))
    if start is not None:
        df = df.filter(F.col("timestamp") >= F.lit(as_utc(start)))
    if end is not None:
        df = df.filter(F.col("timestamp") < F.lit(as_utc(end)))
    return df.select(*READING_COLUMNS)


def analyze(spark: SparkSession, path: str, name: str | None = None) -> None:
    """Refresh cached file listings and compute table statistics for the optimizer."""
    spark.catalog.refreshByPath(path)
    ident = name or ("gridlake_" + uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:12])
    spark.sql(f"DROP TABLE IF EXISTS {ident}")
    spark.catalog.createTable(ident, path=path, source="parquet", schema=STORED)
    spark.sql(f"ANALYZE TABLE {ident} COMPUTE STATISTICS")


def copy_table(spark: SparkSession, source: str, target: str, chunk_interval: str) -> DataFrame:
    """Replace ``target`` with every row of ``source``, ids included, under another interval."""
    rows = read_table(spark, source)
    staged = materialize(rows) if _same_path(source, target) else rows
    load_id = write_partitioned(staged, target, chunk_interval, replace=True)
    top = read_stored(spark, target).agg(F.min("id"), F.max("id"), F.count(F.lit(1))).collect()[0]
    if top[2]:
        _record_load(spark, target, load_id, top[0], top[1] - top[0] + 1)
    analyze(spark, target)
    return read_table(spark, target)


def _same_path(a: str, b: str) -> bool:
    return a.rstrip("/") == b.rstrip("/")


def list_chunks(spark: SparkSession, path: str) -> DataFrame:
    """``(chunk_start, load)`` pairs present in the table, from the file listing."""
    return list_files(spark, path).select("chunk_start", "load").distinct()


def merge_loads(spark: SparkSession, path: str, most_bytes: int = 128 << 20) -> list[int]:
    """Merge the files of each partition into one, or into several of at most about ``most_bytes``.

    Returns the partitions merged; those that have no more files than they need
    are left alone. Merged files are written beside the old ones and take their
    place in one step, so a crash leaves the table as it was. Loads that arrive
    meanwhile stay as they are, and a merged load that is repeated adds nothing.
    """
    files = list_files(spark, path)
    needed = F.ceil(F.sum("bytes") / F.lit(most_bytes)).cast("int")
    crowded = files.groupBy("chunk_start").agg(F.count("*").alias("n"), needed.alias("files"), F.collect_set("load").alias("loads")).where("n > files").collect()
    if not crowded:
        return []
    chunks = [r["chunk_start"] for r in crowded]
    merged = MERGED + uuid.uuid4().hex[:16]
    folders = [(r["chunk_start"], load) for r in crowded for load in r["loads"]]
    rows = read_stored(spark, path).filter(F.col("chunk_start").isin(chunks))
    rows = rows.filter(F.concat_ws("/", F.col("chunk_start").cast("string"), "load").isin([f"{c}/{load}" for c, load in folders]))
    parts = spark.createDataFrame([(r["chunk_start"], r["files"]) for r in crowded], "chunk_start long, files int")
    order = ["chunk_start", "meter_id", F.desc("timestamp")]
    (
        rows.join(F.broadcast(parts), "chunk_start")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("files")))
        .withColumn("load", F.lit(merged))
        .repartition("chunk_start", "part")
        .sortWithinPartitions(*order)
        .select(*STORED.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("chunk_start", "load")
        .parquet(path)
    )
    remove_folders(spark, path, folders, by=merged)
    spark.catalog.refreshByPath(path)
    return sorted(chunks)


def partition_loads(spark: SparkSession, path: str) -> dict[int, set[str]]:
    """The loads that brought the readings of each partition, those in merged files included."""
    own = {(r[0], r[1]) for r in list_chunks(spark, path).collect()}
    own |= {(r["chunk_start"], r["load"]) for r in removed_folders(spark, path) if r["by"]}
    found: dict[int, set[str]] = {}
    for chunk, load in own:
        if not load.startswith(MERGED):
            found.setdefault(chunk, set()).add(load)
    return found


COMPACTIONS_DIR = "_compactions"


def compact_cold(
    spark: SparkSession,
    path: str,
    older_than: str = "24 hours",
    as_of: datetime | str | None = None,
    compression: str = "zstd",
) -> list[int]:
    """Rewrite cold partitions compressed and ordered by time, newest first.

    A partition is cold when its end is at or before ``as_of - older_than``.
    Every load folder of a cold partition is rewritten under its own name, and
    only folders that were read are replaced: readings appended meanwhile stay,
    and a load that is repeated later still replaces its own rows. Folders
    compacted before are recorded in a small log and skipped, so a rerun changes
    nothing. The rows are first materialised in the checkpoint folder (the job
    overwrites files it reads).

    Rows are neither added, dropped nor changed. Returns the partition starts
    rewritten.
    """
    from gridlake.operators.filters import resolve_as_of

    meta = table_meta(spark, path)
    if meta is None:
        raise ValueError(f"{path} is not a gridlake readings table")
    width_s = parse_interval(meta["chunk_interval"]).micros // 1_000_000
    cutoff_s = epoch_seconds(resolve_as_of(as_of) - parse_interval(older_than).timedelta())
    cold = list_chunks(spark, path).filter(F.col("chunk_start") + F.lit(width_s) <= F.lit(cutoff_s))
    try:
        done = spark.read.schema("chunk_start long, load string, compacted_at timestamp").parquet(f"{path}/{COMPACTIONS_DIR}")
        pending = cold.join(done.select("chunk_start", "load"), ["chunk_start", "load"], "left_anti")
    except AnalysisException:
        pending = cold
    pending = materialize(pending)
    chunks = sorted(r[0] for r in pending.select("chunk_start").distinct().collect())
    if not chunks:
        return []
    stored = read_stored(spark, path).filter(F.col("chunk_start").isin(chunks))
    staged = materialize(stored.join(pending, ["chunk_start", "load"], "left_semi").select(*STORED.fieldNames()))
    order = ["chunk_start", "load", F.desc("timestamp")]
    (
        staged.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("chunk_start", "load")
        .parquet(path)
    )
    spark.catalog.refreshByPath(path)
    pending.withColumn("compacted_at", F.lit(datetime.now(timezone.utc))).coalesce(1).write.mode("append").parquet(f"{path}/{COMPACTIONS_DIR}")
    return chunks
