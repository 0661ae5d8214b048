"""Landed raw tables, one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "trip_rows",
    "trip_archives",
    "listing_pages",
    "ingest_manifest",
    "station_info",
    "status_rows",
    "feed_docs",
    "status_messages",
    "check_results",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder``; Parquet keeps its declared types."""
    return spark.read.parquet(table_path(folder, name))
