"""Bulk CSV files of readings: load (all or nothing per file) and export.

The format is a header line ``meter_id,timestamp,power,voltage,current,
frequency,energy`` and then seven positional fields per line: ISO timestamps and
measures with 4, 2, 3, 3 and 6 decimals. A field in double quotes is unquoted
(a doubled quote stands for one); an unquoted empty field is NULL.

Loading works on lines ``(file_name, line_no, line)``, so the same code serves
files read from storage (:func:`read_csv_lines`) and lines already landed in a
table. Each line is split by one regular expression; a line whose fields do not
rejoin to the line exactly is malformed. Files are judged with one grouped
aggregate (partial per task, one small row per file after the shuffle), and the
rows of failed files are removed with an anti-join against the failed names,
which adaptive execution broadcasts when that list is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.schema import CSV_FIELDS, MEASURE_DECIMALS, MEASURES
from gridlake.sources.messages import ISO_DATETIME

HEADER = ",".join(CSV_FIELDS)
# Possessive throughout, so that long fields need no stack.
_FIELD = r'(?:^|,)("[^"]*+"(?:"[^"]*+")*+|[^,"]*+)'
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of CSV files as ``(file_name, line_no, line)`` with exact 1-based numbers.

    Files are read as splittable text, so a large file is spread over many
    tasks. Rows of one split are read in order and get consecutive
    ``monotonically_increasing_id`` values; one small aggregate per split
    (first id and row count) and a running sum over each file's splits give
    every line its number without moving the lines themselves to one task.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    in_file = Window.partitionBy("file_name").orderBy("_block")
    splits = splits.withColumn("_offset", F.sum("_n").over(in_file) - F.col("_n"))
    return raw.join(splits, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1).cast("long").alias("line_no"),
        "line",
    )


def _unquote(raw: Column) -> Column:
    """A raw field without its surrounding quotes; an unquoted empty field is NULL."""
    inner = F.regexp_replace(F.regexp_extract(raw, r'^"([\s\S]*)"$', 1), '""', '"')
    return F.when(raw.startswith('"'), inner).when(raw == "", F.lit(None).cast("string")).otherwise(raw)


# Problems a data line can have, in the order they are checked.
PROBLEMS = ["field_count", "missing_meter_id", "bad_timestamp"] + [f"bad_{m}" for m in MEASURES]


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Data lines (header skipped) with typed fields and a ``problem`` code per
    line: 0 when the line is good (seven fields, a meter id, an ISO date-time
    and each measure empty or a finite decimal number), else the 1-based
    position of the first failed check in :data:`PROBLEMS`."""
    data = lines.filter(F.col("line_no") > 1)
    fields = data.select(
        "file_name", "line_no", "line", F.regexp_extract_all(F.col("line"), F.lit(_FIELD), 1).alias("_f")
    )
    texts = fields.select(
        "file_name",
        "line_no",
        ((F.array_join("_f", ",") == F.col("line")) & (F.size("_f") == len(CSV_FIELDS))).alias("_ok"),
        *[_unquote(F.get("_f", i)).alias(name) for i, name in enumerate(CSV_FIELDS)],
    )
    ts = F.when(F.col("timestamp").rlike(ISO_DATETIME), F.col("timestamp").try_cast("timestamp"))
    typed = texts.select(
        "file_name",
        "line_no",
        "_ok",
        "meter_id",
        ts.alias("timestamp"),
        *[F.col(m).alias(f"_{m}") for m in MEASURES],
        *[F.col(m).try_cast("double").alias(m) for m in MEASURES],
    )
    code = F.when(~F.col("_ok"), 1).when(F.col("meter_id").isNull(), 2).when(F.col("timestamp").isNull(), 3)
    for i, m in enumerate(MEASURES):
        text, v = F.col(f"_{m}"), F.col(m)
        code = code.when(text.isNotNull() & ~(text.rlike(_DECIMAL) & (F.abs(v) < F.lit(float("inf")))), 4 + i)
    return typed.select(
        "file_name", "line_no", "meter_id", "timestamp", *MEASURES, code.otherwise(0).alias("problem")
    )


def judge_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into loadable readings and a per-file report.

    Returns ``(readings without id, report)``; the report has one row per file:
    ``file_name, status ('loaded' or 'failed'), rows, first_bad_line, problem``.
    A file with only a header loads zero rows. The verdict is one grouped
    aggregate over the parsed lines (the first bad line is the minimum of
    ``line_no * 16 + problem`` over bad lines, a plain long), and rows of failed
    files are dropped with an anti-join on the failed names.
    """
    parsed = parse_csv_lines(lines)
    first = F.min(F.when(F.col("problem") > 0, F.col("line_no") * 16 + F.col("problem")))
    verdict = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"), first.alias("_first"))
    headers = lines.filter(F.col("line_no") == 1).select("file_name").distinct()
    labels = F.array(*[F.lit(p) for p in PROBLEMS])
    report = headers.join(verdict, "file_name", "full_outer").select(
        "file_name",
        F.when(F.col("_first").isNull(), "loaded").otherwise("failed").alias("status"),
        F.when(F.col("_first").isNull(), F.coalesce("data_lines", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows"),
        F.floor(F.col("_first") / 16).cast("long").alias("first_bad_line"),
        F.get(labels, (F.col("_first") % 16 - 1).cast("int")).alias("problem"),
    )
    failed = verdict.filter(F.col("_first").isNotNull()).select("file_name")
    good = parsed.join(failed, "file_name", "left_anti").select("meter_id", "timestamp", *MEASURES)
    return good, report


def _fixed(col: str, decimals: int) -> Column:
    c = F.col(col)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.format_string(f"%.{decimals}f", c))


def format_csv_rows(r: DataFrame) -> DataFrame:
    """Readings as the seven text fields of the bulk format (no id)."""
    return r.select(
        F.col("meter_id"),
        F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        *[_fixed(m, MEASURE_DECIMALS[m]).alias(m) for m in MEASURES],
    )


def export_csv(r: DataFrame, path: str) -> DataFrame:
    """Write readings as bulk CSV files with a header under ``path``.

    Values keep their leading and trailing blanks; fields holding a comma or a
    quote are quoted and an empty meter id is written as ``""``. Returns the
    written rows as text.
    """
    rows = format_csv_rows(r)
    (
        rows.write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
    return rows
