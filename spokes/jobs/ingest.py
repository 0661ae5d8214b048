"""Source jobs: listings, manifest, archives, bronze loads, feed documents and queue messages."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions import hour_start
from spokes.operators.publish import VersionedTable
from spokes.plans import dead_letters as letters
from spokes.plans import ingest
from spokes.plans.lakehouse import Lakehouse, run_root, state_root
from spokes.schemas import BRONZE_TRIP_COLUMNS, BRONZE_TRIP_SCHEMA, MANIFEST_COLUMNS, MANIFEST_SCHEMA, TRIP_COLUMNS
from spokes.sources import archives as zips
from spokes.sources import feeds, listing

log = logging.getLogger(__name__)

BASE_URL = "https://tripdata.example.invalid/"
LOAD_BATCH_ID = "archive-load"
LOAD_NOW = dt.datetime(2025, 4, 1, 6, 0, 0)
DEFAULT_GROUP = "JC"
DEFAULT_PERIODS = ((2024, 9), (2025, 3))
RESOLVE_GROUPS = ("", "JC")
RESOLVE_MONTHS = [*listing.month_range((2024, 7), (2025, 4)), (2023, 1), (2030, 1)]
DEAD_LETTER_PEEK = 10


def _lake(spark: SparkSession, folder: str) -> Lakehouse:
    return Lakehouse.open(spark, folder)


def _run_folder(lake: Lakehouse, name: str) -> str:
    """A fresh folder for one run of a job that writes tables."""
    return lake.path(f"runs/{name}-{uuid.uuid4().hex[:12]}")


def listing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed object of the stored listing pages."""
    return listing.listing_entries(_lake(spark, folder).raw("listing_pages")).drop("position")


def resolve_period_files(spark: SparkSession, folder: str) -> DataFrame:
    """The archive key of each requested group and month, or why there is none."""
    lake = _lake(spark, folder)
    requests = listing.period_requests(lake.spark, RESOLVE_GROUPS, RESOLVE_MONTHS)
    return listing.resolve_periods(requests, listing.listing_entries(lake.raw("listing_pages")))


def manifest_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Listed archives that still need downloading."""
    lake = _lake(spark, folder)
    return ingest.pending_downloads(listing.listing_entries(lake.raw("listing_pages")), lake.raw("ingest_manifest"))


def _manifest_table(lake: Lakehouse, root: str) -> VersionedTable:
    table = VersionedTable(lake.spark, f"{root}/manifest")
    if not table.exists():
        table.publish(lake.raw("ingest_manifest").select(*MANIFEST_COLUMNS))
    return table


def manifest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest after recording every landed archive as downloaded."""
    lake = _lake(spark, folder)
    table = _manifest_table(lake, _run_folder(lake, "manifest_upsert"))
    records = ingest.downloaded_records(lake.raw("trip_archives"), BASE_URL)
    table.publish(ingest.upsert_manifest(table.read(), records, LOAD_BATCH_ID, LOAD_NOW))
    return table.read()


def manifest_mark_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest after marking files that reached bronze as loaded."""
    lake = _lake(spark, folder)
    table = _manifest_table(lake, _run_folder(lake, "manifest_mark_loaded"))
    table.publish(ingest.mark_loaded(table.read(), ingest.loaded_counts(lake.raw("trip_rows"))))
    return table.read()


def zip_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The single CSV member of each landed archive, or why there is none."""
    return zips.zip_members(_lake(spark, folder).raw("trip_archives"))


def _typed(lake: Lakehouse, archives: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the archives that convert, and the others with the reason, which is also logged.

    Each archive is opened and parsed once: its rows are kept as text until all are judged.
    """
    path = f"{_run_folder(lake, 'archive_text')}/rows"
    zips.csv_text_rows(archives if archives is not None else lake.raw("trip_archives")).write.parquet(path)
    good, failures = zips.typed_trip_rows(lake.spark.read.parquet(path))
    for row in failures.toLocalIterator():
        log.warning("archive %s rejected: %s %s", row["source_key"], row["reason"], row["column_name"] or "")
    return good, failures


def typed_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trip rows of every archive whose CSV converts; failed files are reported."""
    lake = _lake(spark, folder)
    good, _ = _typed(lake)
    return good.select("source_key", *TRIP_COLUMNS)


def lineage_parquet_sink(spark: SparkSession, folder: str, batch_id: str = LOAD_BATCH_ID) -> DataFrame:
    """Write one staging Parquet output per parsed archive and return its row count."""
    lake = _lake(spark, folder)
    root = run_root(lake, "trips")
    good, failures = _typed(lake)
    staged = ingest.with_lineage(good, batch_id)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_source_file")
        .parquet(f"{root}/staging")
    )
    ok = zips.zip_members(lake.raw("trip_archives")).filter(F.col("status") == "ok").select("source_key")
    contributing = ok.join(failures.select("source_key"), "source_key", "left_anti")
    counts = good.groupBy("source_key").agg(F.count(F.lit(1)).alias("row_count"))
    return contributing.join(counts, "source_key", "left").select(
        "source_key", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def bronze_trips(lake: Lakehouse, root: str) -> VersionedTable:
    """The bronze trip table under ``root``; it begins with the landed rows."""
    table = VersionedTable(lake.spark, f"{root}/bronze_trips")
    if not table.exists():
        table.adopt(f"{lake.raw_dir.rstrip('/')}/trip_rows.parquet", BRONZE_TRIP_SCHEMA)
    return table


def bronze_append(spark: SparkSession, folder: str, batch_id: str = LOAD_BATCH_ID, now: dt.datetime = LOAD_NOW) -> DataFrame:
    """The bronze trip table after appending every parsed archive's rows."""
    lake = _lake(spark, folder)
    table = bronze_trips(lake, _run_folder(lake, "bronze_append"))
    good, _ = _typed(lake)
    table.append(ingest.with_lineage(good, batch_id, now))
    return table.read().select(*BRONZE_TRIP_COLUMNS)


def load_month_files(
    lake: Lakehouse,
    root: str,
    group: str = DEFAULT_GROUP,
    periods: tuple[tuple[int, int], tuple[int, int]] = DEFAULT_PERIODS,
    batch_id: str = LOAD_BATCH_ID,
    now: dt.datetime = LOAD_NOW,
) -> DataFrame:
    """Resolve, skip, parse, append and record a group's monthly archives; return the appended rows.

    Tables live under ``root`` (manifest, bronze trips, reports), so a rerun
    with the same ``root`` sees the updated manifest and appends nothing.
    """
    spark = lake.spark
    entries = listing.listing_entries(lake.raw("listing_pages"))
    requests = listing.period_requests(spark, [group], listing.month_range(*periods))
    resolved = listing.resolve_periods(requests, entries)
    resolved.filter(F.col("status") != "found").write.mode("overwrite").parquet(f"{root}/unresolved")
    for row in spark.read.parquet(f"{root}/unresolved").collect():
        log.warning("period %s-%04d-%02d: %s", row["grp"], row["yr"], row["mon"], row["status"])
    manifest = _manifest_table(lake, root)
    done = manifest.read().filter(F.col("status") == "loaded").select(
        F.col("source_key").alias("key"), F.col("etag").alias("etag")
    )
    wanted = resolved.filter(F.col("status") == "found").join(done, ["key", "etag"], "left_anti")
    archives = lake.raw("trip_archives").join(
        wanted.select(F.col("key").alias("source_key")), "source_key", "left_semi"
    )
    records = ingest.downloaded_records(archives, BASE_URL)
    manifest.publish(ingest.upsert_manifest(manifest.read(), records, batch_id, now))
    good, _ = _typed(lake, archives)
    rows = ingest.with_lineage(good, batch_id, now)
    bronze = bronze_trips(lake, root)
    version = bronze.append(rows)
    appended = spark.read.schema(BRONZE_TRIP_SCHEMA).parquet(f"{bronze.root}/v-{version:08d}")
    counts = appended.groupBy(F.col("_source_file").alias("source_key")).agg(F.count(F.lit(1)).alias("loaded_rows"))
    manifest.publish(ingest.mark_loaded(manifest.read(), counts))
    return appended


def ingest_trip_month_files(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the second group's months from the listing, the manifest and the landed archives."""
    lake = _lake(spark, folder)
    return load_month_files(lake, run_root(lake, "trips"))


def replay_archives(lake: Lakehouse, root: str, batch_id: str = LOAD_BATCH_ID, now: dt.datetime = LOAD_NOW) -> DataFrame:
    """Replace the bronze rows of every readable archive with a fresh parse; return those rows."""
    bronze = bronze_trips(lake, root)
    good, _ = _typed(lake)
    rows = ingest.with_lineage(good, batch_id, now)
    replay_root = f"{root}/replayed-{uuid.uuid4().hex[:6]}"
    rows.write.parquet(replay_root)
    fresh = lake.spark.read.schema(BRONZE_TRIP_SCHEMA).parquet(replay_root)
    files = fresh.select(F.col("_source_file").alias("_f")).distinct()
    kept = bronze.read().join(files, F.col("_source_file") == F.col("_f"), "left_anti")
    bronze.publish(kept.unionByName(fresh).select(*BRONZE_TRIP_COLUMNS))
    return fresh


def replay_landed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild bronze rows from every landed archive, replacing their earlier rows."""
    lake = _lake(spark, folder)
    return replay_archives(lake, run_root(lake, "trips"))


def feed_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per station entry of the stored feed documents."""
    return feeds.feed_stations(_lake(spark, folder).raw("feed_docs")).select(*feeds.FEED_STATION_COLUMNS)


def message_validate(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every raw status message delivery."""
    checked = feeds.validate_messages(_lake(spark, folder).raw("status_messages"))
    return checked.select("message_id", "delivery_attempt", "valid", "reason")


def _letters(lake: Lakehouse, queue: str) -> tuple[DataFrame, VersionedTable]:
    """Dead letters of the landed messages, and what has been drained from one queue of them."""
    return letters.dead_letters(lake.raw("status_messages")), VersionedTable(lake.spark, f"{state_root(lake, 'dead_letters')}/{queue}")


def dead_letter_inspect(spark: SparkSession, folder: str, n: int = DEAD_LETTER_PEEK) -> DataFrame:
    """Peek at the oldest dead letters that wait, and raise an alert when there are any."""
    peeked = letters.peek(letters.waiting_letters(*_letters(_lake(spark, folder), "status")), n)
    first = peeked.select("waiting").limit(1).collect()
    if first:
        log.warning("dead-letter alert: %d status messages waiting", first[0]["waiting"])
    return peeked


def dead_letter_drain(spark: SparkSession, folder: str) -> DataFrame:
    """Drain every waiting dead letter into the archive of an incident; return the archive."""
    return letters.drain(*_letters(_lake(spark, folder), "incident"))


def invalid_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected deliveries per publishing hour and reason."""
    rejected = letters.dead_letters(_lake(spark, folder).raw("status_messages"))
    return rejected.groupBy(hour_start("publish_time").alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("message_id").alias("messages")
    )
