"""Object-store listing pages to entries, and monthly archive resolution."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "Contents array<struct<Key:string,ETag:string,Size:bigint>>"
ARCHIVE_STEM = "-tripdata"
ARCHIVE_SUFFIXES = (".zip", ".csv.zip")


def listing_entries(pages: DataFrame) -> DataFrame:
    """One row per ``<Contents>`` entry with a non-empty key: page_key, key, etag, size, position.

    XML entities are decoded by the parser; the ETag loses its surrounding
    quotes ('' when absent) and a missing size is 0.  Element text is kept as
    written.
    """
    parsed = pages.select(
        "page_key",
        F.posexplode(
            F.from_xml("body", LISTING_SCHEMA, {"ignoreSurroundingSpaces": "false"}).getField("Contents")
        ).alias("position", "entry"),
    )
    return parsed.filter(F.col("entry.Key").isNotNull() & (F.col("entry.Key") != "")).select(
        "page_key",
        F.col("entry.Key").alias("key"),
        F.coalesce(F.btrim(F.col("entry.ETag"), F.lit('"')), F.lit("")).alias("etag"),
        F.coalesce(F.col("entry.Size"), F.lit(0)).cast("bigint").alias("size"),
        "position",
    )


def archive_key(group: str, year: int, month: int, suffix: str) -> str:
    """Archive name of a group's month: optional 'GROUP-' prefix, YYYYMM, stem and suffix."""
    prefix = f"{group}-" if group else ""
    return f"{prefix}{year:04d}{month:02d}{ARCHIVE_STEM}{suffix}"


def month_range(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """Months from ``first`` to ``last`` inclusive, as (year, month)."""
    out = []
    y, m = first
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def period_requests(spark: SparkSession, groups: Iterable[str], months: Iterable[tuple[int, int]]) -> DataFrame:
    """Requested (group, year, month) rows with the keys that would satisfy each."""
    rows = [
        (g, y, m, archive_key(g, y, m, suffix)) for g in groups for (y, m) in months for suffix in ARCHIVE_SUFFIXES
    ]
    return spark.createDataFrame(rows, "grp string, yr int, mon int, candidate string")


def resolve_periods(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Per request: 'found' with the single matching key, or 'missing' / 'ambiguous'.

    Matching is exact equality with a candidate name, so yearly files, other
    groups and temporary keys never match.  A key listed more than once takes
    its first listed entry (by page, then position).
    """
    first = entries.groupBy("key").agg(F.min(F.struct("page_key", "position", "etag", "size")).alias("_e"))
    hits = requests.join(F.broadcast(first), F.col("candidate") == F.col("key"), "left")
    per = hits.groupBy("grp", "yr", "mon").agg(
        F.count("key").alias("_n"), F.first("key", ignorenulls=True).alias("_key"), F.first("_e", ignorenulls=True).alias("_e")
    )
    found = F.col("_n") == 1
    return per.select(
        "grp",
        "yr",
        "mon",
        F.when(found, "found").when(F.col("_n") == 0, "missing").otherwise("ambiguous").alias("status"),
        F.when(found, F.col("_key")).alias("key"),
        F.when(found, F.col("_e.etag")).alias("etag"),
        F.when(found, F.col("_e.size")).alias("size"),
    )
