"""Landed zip archives: find the single CSV member and parse it into typed trip rows.

Each archive is opened inside a Python task (Spark has no zip reader): the
member is streamed through PyArrow's CSV reader in bounded batches, with every
field kept as text.  Typing and validation happen back in Spark, and a file
with any value that does not convert contributes no rows.  Archives are
spread one per task, so many archives parse in parallel.
"""

from __future__ import annotations

import csv
import zipfile

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.schemas import TRIP_COLUMNS, TRIP_DOUBLE_COLUMNS, TRIP_STRING_COLUMNS, TRIP_TIME_COLUMNS

MACOS_METADATA = "__MACOSX/"
CSV_SUFFIX = ".csv"
BATCH_BYTES = 8 << 20
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

MEMBER_SCHEMA = "source_key string, candidates int, csv_member string, csv_bytes bigint, status string"
TEXT_ROWS_SCHEMA = (
    "source_key string, line bigint, "
    + ", ".join(f"{c} string" for c in TRIP_COLUMNS)
    + ", missing_columns string, error string"
)


def csv_candidates(names: list[str]) -> list[str]:
    """Members ending in '.csv' (case-sensitive) outside macOS metadata."""
    return [n for n in names if n.endswith(CSV_SUFFIX) and not n.startswith(MACOS_METADATA)]


def _inspect(key: str, content: pa.BinaryScalar) -> dict:
    try:
        zf = zipfile.ZipFile(pa.BufferReader(content.as_buffer()))
    except (zipfile.BadZipFile, ValueError):
        return {"source_key": key, "candidates": None, "csv_member": None, "csv_bytes": None, "status": "bad_zip"}
    found = csv_candidates(zf.namelist())
    one = found[0] if len(found) == 1 else None
    status = "ok" if len(found) == 1 else ("no_csv" if not found else "several_csv")
    size = zf.getinfo(one).file_size if one else None
    return {"source_key": key, "candidates": len(found), "csv_member": one, "csv_bytes": size, "status": status}


def _members(batches):
    for batch in batches:
        rows = [_inspect(k.as_py(), c) for k, c in zip(batch.column("source_key"), batch.column("content"))]
        yield pa.RecordBatch.from_pylist(rows, schema=_MEMBER_ARROW)


_MEMBER_ARROW = pa.schema(
    [("source_key", pa.string()), ("candidates", pa.int32()), ("csv_member", pa.string()), ("csv_bytes", pa.int64()), ("status", pa.string())]
)
_TEXT_ARROW = pa.schema(
    [("source_key", pa.string()), ("line", pa.int64())]
    + [(c, pa.string()) for c in TRIP_COLUMNS]
    + [("missing_columns", pa.string()), ("error", pa.string())]
)


def zip_members(archives: DataFrame) -> DataFrame:
    """Per archive: CSV candidates, the single member and its size, and a status."""
    return archives.select("source_key", "content").repartition("source_key").mapInArrow(_members, MEMBER_SCHEMA)


def _problem(key: str, missing: str | None, error: str | None) -> pa.RecordBatch:
    row = {"source_key": key, "line": None, **{c: None for c in TRIP_COLUMNS}, "missing_columns": missing, "error": error}
    return pa.RecordBatch.from_pylist([row], schema=_TEXT_ARROW)


def _read_member(key: str, content: pa.BinaryScalar):
    """Yield text batches of one archive's single CSV member, or one problem row."""
    try:
        zf = zipfile.ZipFile(pa.BufferReader(content.as_buffer()))
    except (zipfile.BadZipFile, ValueError):
        yield _problem(key, None, "bad_zip")
        return
    found = csv_candidates(zf.namelist())
    if len(found) != 1:
        yield _problem(key, None, "no_csv" if not found else "several_csv")
        return
    with zf.open(found[0]) as raw:
        header_line = raw.readline().decode("utf-8-sig")
        empty = not raw.read(1)
    header = next(csv.reader([header_line]), [])
    missing = [c for c in TRIP_COLUMNS if c not in header]
    if missing:
        yield _problem(key, ",".join(missing), "missing_columns")
        return
    if empty:
        return
    types = {name: pa.string() for name in header}
    options = pacsv.ConvertOptions(
        column_types=types, strings_can_be_null=False, quoted_strings_can_be_null=False, include_columns=TRIP_COLUMNS
    )
    line = 0
    try:
        with zf.open(found[0]) as raw:
            reader = pacsv.open_csv(
                raw, read_options=pacsv.ReadOptions(block_size=BATCH_BYTES, use_threads=False), convert_options=options
            )
            for batch in reader:
                n = batch.num_rows
                cols = [pa.array([key] * n, pa.string()), pa.array(range(line + 1, line + n + 1), pa.int64())]
                cols += [batch.column(c) for c in TRIP_COLUMNS]
                cols += [pa.nulls(n, pa.string()), pa.nulls(n, pa.string())]
                line += n
                yield pa.RecordBatch.from_arrays(cols, schema=_TEXT_ARROW)
    except (pa.ArrowInvalid, UnicodeDecodeError) as exc:
        yield _problem(key, None, f"unreadable_csv: {exc}"[:200])


def _text_rows(batches):
    for batch in batches:
        for key, content in zip(batch.column("source_key"), batch.column("content")):
            yield from _read_member(key.as_py(), content)


def csv_text_rows(archives: DataFrame) -> DataFrame:
    """Every CSV data row of every archive as text, bound to the 13 columns by header name.

    Archives that cannot be read give one row with ``error`` set instead.
    """
    return archives.select("source_key", "content").repartition("source_key").mapInArrow(_text_rows, TEXT_ROWS_SCHEMA)


def _converted(c: str) -> F.Column:
    v = F.col(c)
    if c in TRIP_DOUBLE_COLUMNS:
        return F.when(v == "", F.lit(None).cast("double")).otherwise(F.expr(f"try_cast({c} AS DOUBLE)"))
    return F.when(v == "", F.lit(None).cast("timestamp_ntz")).otherwise(
        F.when(v.rlike(TIME_PATTERN), F.expr(f"try_cast({c} AS TIMESTAMP_NTZ)"))
    )


def typed_trip_rows(text_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of clean files, and one report row per failed file.

    Empty string fields stay '' and empty numeric or time fields become NULL.
    A non-empty value that does not convert fails its whole file; the report
    names the first such column in archive column order.
    """
    rows = text_rows.filter(F.col("error").isNull())
    typed = rows.select(
        "source_key",
        "line",
        *[F.col(c) for c in TRIP_STRING_COLUMNS],
        *[_converted(c).alias(c) for c in TRIP_DOUBLE_COLUMNS + TRIP_TIME_COLUMNS],
        *[((F.col(c) != "") & _converted(c).isNull()).alias(f"_bad_{c}") for c in TRIP_DOUBLE_COLUMNS + TRIP_TIME_COLUMNS],
    )
    checked = [c for c in TRIP_COLUMNS if c in TRIP_DOUBLE_COLUMNS + TRIP_TIME_COLUMNS]
    per_file = typed.groupBy("source_key").agg(*[F.max(f"_bad_{c}").alias(c) for c in checked])
    first_bad = F.coalesce(*[F.when(F.col(c), F.lit(c)) for c in checked])
    bad_values = per_file.filter(first_bad.isNotNull()).select(
        "source_key", F.lit("unconvertible_value").alias("reason"), first_bad.alias("column_name")
    )
    unreadable = text_rows.filter(F.col("error").isNotNull()).select(
        "source_key", F.col("error").alias("reason"), F.col("missing_columns").alias("column_name")
    )
    failures = bad_values.unionByName(unreadable)
    good = typed.join(bad_values.select("source_key"), "source_key", "left_anti").select("source_key", "line", *TRIP_COLUMNS)
    return good, failures
