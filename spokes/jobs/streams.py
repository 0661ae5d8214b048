"""Streaming jobs over the stored feed documents and queue messages."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from spokes.operators.publish import VersionedTable
from spokes.plans import dead_letters, health
from spokes.plans.facts import FCT_STATUS_COLUMNS
from spokes.plans.lakehouse import Lakehouse, run_root, state_root
from spokes.schemas import BRONZE_STATUS_SCHEMA
from spokes.sources.tables import table_path
from spokes.streaming import alerts, runner
from spokes.streaming.status_fact import apply_readings

log = logging.getLogger(__name__)

CYCLE_NOW = dt.datetime(2025, 4, 1, 6, 0, 0)


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def run_poll_publish(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Drain the stored feed polls through the change filter; return the published messages."""
    docs = runner.table_stream(spark, f"{folder}/feed_docs.parquet", runner.FEED_DOC_SCHEMA)
    query = runner.publish_changes(docs, root, f"{root}/_checkpoint_poll")
    query.awaitTermination()
    if not _exists(spark, f"{root}/messages"):
        return spark.createDataFrame([], "doc_id bigint, station_id string, last_reported bigint, payload string")
    return runner.read_published(spark, root)


def status_poll_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Station entries of the feed polls whose last_reported changed, one message each.

    State and output stay in one place, so another run publishes only what new polls change.
    """
    lake = Lakehouse.open(spark, folder)
    return run_poll_publish(lake.spark, folder, state_root(lake, "status_poll_publish"))


def station_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One alert each time a station becomes nearly empty or full, or recovers; another run adds those of new polls."""
    lake = Lakehouse.open(spark, folder)
    root = state_root(lake, "station_alerts")
    docs = runner.table_stream(lake.spark, f"{folder}/feed_docs.parquet", runner.FEED_DOC_SCHEMA)
    statuses = alerts.poll_statuses(docs, lake.dim_station(), lake.rows("dim_station"))
    alerts.raise_alerts(statuses, root, f"{root}/_checkpoint").awaitTermination()
    if not _exists(lake.spark, f"{root}/alerts"):
        return lake.spark.createDataFrame([], alerts.ALERT_SCHEMA)
    return alerts.read_alerts(lake.spark, root)


def bronze_status(lake: Lakehouse, root: str) -> VersionedTable:
    """The bronze status table under ``root``: the landed rows, and what the consumer has added."""
    table = VersionedTable(lake.spark, f"{root}/bronze")
    if not table.exists():
        table.adopt(table_path(lake.raw_dir, "status_rows"), BRONZE_STATUS_SCHEMA)
    return table


def run_consume(lake: Lakehouse, messages: DataFrame, root: str, fact: VersionedTable | None = None) -> tuple[DataFrame, DataFrame]:
    """Consume all new messages into bronze status and, if given, the status fact; return valid readings and dead letters.

    Both tables record the number of the micro-batch with its rows, so a batch that is replayed is added once.
    """
    bronze = bronze_status(lake, root)

    def add(folder: str, epoch: int) -> None:
        if not bronze.has_batch("messages", epoch):
            bronze.add_folder(folder, BRONZE_STATUS_SCHEMA, ("messages", epoch))
        if fact is not None:
            readings = lake.spark.read.schema(BRONZE_STATUS_SCHEMA).parquet(folder)
            days = apply_readings(fact, readings, lake.dim_station(), lake.rows("dim_station"), ("messages", epoch))
            log.info("micro-batch %d: status fact rewritten on %d dates", epoch, len(days))

    runner.consume_messages(messages, root, f"{root}/_checkpoint_consume", then=add).awaitTermination()
    return runner.read_consumed(lake.spark, root)


def status_consume(spark: SparkSession, folder: str) -> DataFrame:
    """Valid status readings appended to bronze by the message consumer; another run consumes only new messages."""
    lake = Lakehouse.open(spark, folder)
    messages = runner.table_stream(lake.spark, table_path(folder, "status_messages"), runner.MESSAGE_SCHEMA)
    return run_consume(lake, messages, state_root(lake, "status_consume"))[0]


def status_refresh_cycle(spark: SparkSession, folder: str, now: dt.datetime = CYCLE_NOW) -> DataFrame:
    """One refresh cycle: publish feed changes, consume them into bronze and the status fact, raise alerts.

    The fact starts as the one built from the landed readings; each micro-batch then changes only the stations it
    has readings of.  Returns one row per measure of the cycle.
    """
    lake = Lakehouse.open(spark, folder)
    root = run_root(lake, "status_cycle")
    fact = VersionedTable(lake.spark, f"{root}/fct_station_status", "date_key")
    if not fact.exists():
        fact.publish(lake.fct_station_status().select(*FCT_STATUS_COLUMNS))
    published = run_poll_publish(lake.spark, folder, root)
    if published.isEmpty():
        valid = dead = None
    else:
        valid, dead = run_consume(lake, runner.published_messages(lake.spark, root), root, fact)
    fresh = health.source_freshness(bronze_status(lake, root).read(), now).collect()[0]
    waiting = 0 if dead is None else dead_letters.waiting_letters(dead, VersionedTable(lake.spark, f"{root}/drained")).count()
    if waiting:
        log.warning("dead-letter alert: %d messages waiting", waiting)
    if fresh["status"] != "pass":
        log.warning("freshness %s: newest status row %.1f minutes old", fresh["status"], fresh["age_minutes"] or -1)
    rows = [
        ("published_messages", float(published.count()), None),
        ("consumed_readings", float(valid.count() if valid is not None else 0), None),
        ("dead_letters", float(waiting), "alert" if waiting else "ok"),
        ("fact_rows", float(fact.read().count()), None),
        ("freshness_minutes", fresh["age_minutes"], fresh["status"]),
    ]
    return lake.spark.createDataFrame(rows, "measure string, value double, status string")
