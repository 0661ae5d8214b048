"""Trip archive ingestion: manifest bookkeeping, bronze appends and replays.

The manifest is keyed by ``source_key`` and every change to it is a whole new
version, published atomically.  Bronze trips grow by atomic appends; a replay
publishes a version without the replayed files' old rows plus their new rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.schemas import BRONZE_TRIP_COLUMNS, MANIFEST_COLUMNS, TRIP_COLUMNS

DONE_STATUSES = ("downloaded", "loaded")


def pending_downloads(entries: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed (key, etag, size) not yet in the manifest at that ETag with a done status, and why."""
    listed = entries.select("key", "etag", "size").distinct()
    done = manifest.filter(F.col("status").isin(*DONE_STATUSES)).select(
        F.col("source_key").alias("key"), F.col("etag").alias("etag")
    )
    pending = listed.join(done, ["key", "etag"], "left_anti")
    known = manifest.select(F.col("source_key").alias("key"), F.col("etag").alias("_m_etag"))
    joined = pending.join(known, "key", "left")
    reason = (
        F.when(F.col("_m_etag").isNull(), "new").when(F.col("_m_etag") != F.col("etag"), "changed").otherwise("unfinished")
    )
    return joined.select("key", "etag", "size", reason.alias("reason"))


def downloaded_records(archives: DataFrame, base_url: str) -> DataFrame:
    """Manifest records for landed archives: URL, unquoted ETag, byte size, status 'downloaded'."""
    return archives.select(
        "source_key",
        F.concat(F.lit(base_url), F.col("source_key")).alias("source_url"),
        F.btrim("etag", F.lit('"')).alias("etag"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.lit("downloaded").alias("status"),
    )


def upsert_manifest(manifest: DataFrame, records: DataFrame, batch_id: str, now: dt.datetime) -> DataFrame:
    """Upsert records by source_key: refresh URL, ETag, size, status, batch and time; keep row_count."""
    m = manifest.alias("m")
    r = records.alias("r")
    joined = m.join(r, F.col("m.source_key") == F.col("r.source_key"), "full_outer")
    incoming = F.col("r.source_key").isNotNull()

    def pick(name, new):
        return F.when(incoming, new).otherwise(F.col(f"m.{name}")).alias(name)

    return joined.select(
        F.coalesce(F.col("r.source_key"), F.col("m.source_key")).alias("source_key"),
        pick("source_url", F.col("r.source_url")),
        pick("etag", F.col("r.etag")),
        pick("size_bytes", F.col("r.size_bytes")),
        F.col("m.row_count").alias("row_count"),
        pick("status", F.col("r.status")),
        pick("batch_id", F.lit(batch_id)),
        pick("ingested_at", F.lit(now).cast("timestamp_ntz")),
    )


def loaded_counts(bronze: DataFrame) -> DataFrame:
    """Per source file: rows of its latest batch (greatest max ingestion time, then greatest id)."""
    per_batch = bronze.groupBy("_source_file", "_batch_id").agg(
        F.max("_ingested_at").alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    latest = per_batch.groupBy("_source_file").agg(F.max(F.struct("_last", "_batch_id", "_rows")).alias("_b"))
    return latest.select(F.col("_source_file").alias("source_key"), F.col("_b._rows").alias("loaded_rows"))


def mark_loaded(manifest: DataFrame, counts: DataFrame) -> DataFrame:
    """Set row_count and status 'loaded' for manifest keys with a count; others are unchanged."""
    joined = manifest.join(counts, "source_key", "left")
    hit = F.col("loaded_rows").isNotNull()
    return joined.select(
        "source_key",
        "source_url",
        "etag",
        "size_bytes",
        F.when(hit, F.col("loaded_rows")).otherwise(F.col("row_count")).cast("bigint").alias("row_count"),
        F.when(hit, F.lit("loaded")).otherwise(F.col("status")).alias("status"),
        "batch_id",
        "ingested_at",
    ).select(*MANIFEST_COLUMNS)


def with_lineage(typed: DataFrame, batch_id: str, now: dt.datetime | None = None) -> DataFrame:
    """Typed archive rows with ``_source_file`` (the archive key), ``_batch_id`` and optionally ``_ingested_at``."""
    out = typed.withColumns({"_source_file": F.col("source_key"), "_batch_id": F.lit(batch_id)})
    if now is None:
        return out.select(*TRIP_COLUMNS, "_source_file", "_batch_id")
    return out.withColumn("_ingested_at", F.lit(now).cast("timestamp_ntz")).select(*BRONZE_TRIP_COLUMNS)
