"""Bulk CSV loading against a plain-Python rendering of the rules, and export round trips."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridlake.schema import MEASURES
from gridlake.sources import csvfiles
from gridlake.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$")
DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def _split(line: str):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j] if j > i else None)
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append(None)
            return fields


def _parse(line: str):
    f = _split(line)
    if f is None or len(f) != 7 or f[0] is None:
        return None
    ts = f[1]
    if ts is None or not ISO.match(ts):
        return None
    try:
        t = datetime.fromisoformat(ts)
    except ValueError:
        return None
    t = (t if t.tzinfo else t.replace(tzinfo=timezone.utc)).astimezone(timezone.utc).replace(tzinfo=None)
    vals = []
    for v in f[2:]:
        if v is None:
            vals.append(None)
        elif DEC.match(v) and abs(float(v)) != float("inf"):
            vals.append(float(v))
        else:
            return None
    return (f[0], t, *vals)


def python_load(lines):
    files = defaultdict(list)
    for name, no, line in lines:
        files[name].append((no, line))
    rows, status = [], {}
    for name, ls in files.items():
        parsed = [_parse(line) for no, line in sorted(ls) if no > 1]
        if all(p is not None for p in parsed):
            rows.extend(parsed)
            status[name] = "loaded"
        else:
            status[name] = "failed"
    return rows, status


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_matches_python(spark, scale):
    lines = spark.read.parquet(f"{data_dir(scale)}/csv_lines.parquet")
    good, report = csvfiles.judge_files(lines)
    rows, status = python_load([tuple(r) for r in lines.collect()])
    assert_same_rows(good, rows)
    assert {r["file_name"]: r["status"] for r in report.collect()} == status


def test_file_fails_as_a_whole(spark):
    # Made-up files: one good, one with a bad power value, one with only a header.
    lines = [
        ("a.csv", 1, csvfiles.HEADER),
        ("a.csv", 2, "7,2024-01-01T00:00:00,1.0000,230.00,4.000,50.000,0.100000"),
        ("a.csv", 3, '"7,x",2024-01-01 00:05:00,,,,,'),
        ("b.csv", 1, csvfiles.HEADER),
        ("b.csv", 2, "8,2024-01-01T00:00:00,1.0000,230.00,4.000,50.000,0.100000"),
        ("b.csv", 3, "8,2024-01-01T00:05:00,abc,230.00,4.000,50.000,0.100000"),
        ("c.csv", 1, csvfiles.HEADER),
        ("d.csv", 1, "anything"),
        ("d.csv", 2, "9,2024-01-01T00:00:00,1,2,3"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    good, report = csvfiles.judge_files(df)
    got = sorted((r["meter_id"], r["power"]) for r in good.collect())
    assert got == [("7", 1.0), ("7,x", None)]
    rep = {r["file_name"]: (r["status"], r["rows"], r["first_bad_line"], r["problem"]) for r in report.collect()}
    assert rep["a.csv"] == ("loaded", 2, None, None)
    assert rep["b.csv"] == ("failed", 0, 3, "bad_power")
    assert rep["c.csv"] == ("loaded", 0, None, None)
    assert rep["d.csv"] == ("failed", 0, 2, "field_count")


def test_long_fields_load(spark):
    # A made-up meter id of 100,000 characters with quotes and commas.
    meter = 'ab",' * 25_000
    quoted = meter.replace('"', '""')
    lines = [("a.csv", 1, csvfiles.HEADER), ("a.csv", 2, f'"{quoted}",2024-01-01T00:00:00,1,,,,')]
    good, _ = csvfiles.judge_files(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [(r["meter_id"], r["power"]) for r in good.collect()] == [(meter, 1.0)]


def test_export_then_load_round_trip(spark, scratch_dir):
    r = spark.read.parquet(f"{data_dir('odd')}/energy_readings.parquet")
    out = os.path.join(scratch_dir, "export-roundtrip")
    csvfiles.export_csv(r, out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert files and all(open(os.path.join(out, f)).readline().strip() == csvfiles.HEADER for f in files)
    lines = csvfiles.read_csv_lines(spark, out)
    good, report = csvfiles.judge_files(lines)
    assert {x["status"] for x in report.collect()} == {"loaded"}
    expected = r.select("meter_id", "timestamp", *[F.round(m, d).alias(m) for m, d in zip(MEASURES, [4, 2, 3, 3, 6])])
    assert_same_rows(good, expected)


def test_read_csv_lines_numbers_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "x.csv"), "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(1, 2001)))
    got = csvfiles.read_csv_lines(spark, path).collect()
    assert sorted((r["line_no"], r["line"]) for r in got) == [(i, f"line {i}") for i in range(1, 2001)]


def test_bulk_load_appends_with_new_ids(spark):
    from gridlake.plans import ingest

    folder = data_dir("sf0.01")
    loaded = ingest.bulk_load_csv(spark, folder)
    old = read_table(spark, f"{folder}/energy_readings.parquet")
    ids = [r[0] for r in loaded.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert not set(ids) & {r[0] for r in old.select("id").collect()}
    rows, _ = python_load([tuple(r) for r in spark.read.parquet(f"{folder}/csv_lines.parquet").collect()])
    assert len(ids) == len(rows)


def test_load_csv_files_into_table(spark, scratch_dir):
    from gridlake.plans import ingest
    from gridlake.sources.tables import create_table

    src = spark.read.parquet(f"{data_dir('odd')}/energy_readings.parquet")
    files = os.path.join(scratch_dir, "csv-in")
    csvfiles.export_csv(src, files)
    table = os.path.join(scratch_dir, "csv-table")
    create_table(spark, table)
    load_id, report = ingest.load_csv_files(spark, files, table)
    assert {r["status"] for r in report.collect()} == {"loaded"}
    got = read_table(spark, table)
    assert got.count() == src.count() and got.select("id").distinct().count() == src.count()
