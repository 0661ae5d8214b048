"""Running the feed streams over stored files, with checkpoints and idempotent sinks.

Every micro-batch is written by ``foreachBatch`` into a folder named after
its batch id, overwriting it, so a batch replayed after a failure replaces
its own output instead of adding to it; the checkpoint then records the
batch (and any state) as done.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.sources import feeds
from spokes.streaming.change_filter import OUTPUT_COLUMNS, PUBLISHED_SCHEMA, changed_entries, poll_entries

log = logging.getLogger(__name__)

FEED_DOC_SCHEMA = "doc_id bigint, fetched_at timestamp_ntz, body string"
MESSAGE_SCHEMA = "message_id string, publish_time timestamp_ntz, delivery_attempt int, data string"
BRONZE_STATUS_COLUMNS = ["message_id", *feeds.STATUS_FIELDS, "_ingested_at", "_batch_id"]


def table_stream(spark: SparkSession, path: str, schema: str):
    """A stream of the Parquet table at ``path``, be it one file or a folder of files.

    All files not seen before form one micro-batch: the rows of a table are in no
    particular order across its files, and the change filter needs its polls in order.
    """
    path = path.rstrip("/")
    # Spark streams a single file only if the path is a pattern; this one matches the path itself.
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def _write_batch(df: DataFrame, path: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch:010d}")


def publish_changes(docs: DataFrame, out: str, checkpoint: str, available_now: bool = True, interval: str = "2 minutes"):
    """Run the change filter over a stream of feed documents; one message row per passing entry."""
    changed = changed_entries(poll_entries(docs))

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        _write_batch(batch, f"{out}/messages", epoch)
        for row in batch.groupBy("doc_id").count().collect():
            log.info("poll %s: %d stations published", row["doc_id"], row["count"])
        batch.unpersist()

    writer = changed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_published(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{out}/messages").select(*OUTPUT_COLUMNS)


def published_messages(spark: SparkSession, out: str) -> DataFrame:
    """The messages of ``publish_changes`` as a stream for ``consume_messages``, published when their poll was fetched."""
    rows = spark.readStream.schema(PUBLISHED_SCHEMA).parquet(f"{out}/messages")
    message_id = F.concat_ws("-", F.col("doc_id").cast("string"), F.col("entry_index").cast("string"), "station_id")
    return rows.select(message_id.alias("message_id"), F.col("fetched_at").alias("publish_time"), F.lit(1).alias("delivery_attempt"), F.col("payload").alias("data"))


def consume_messages(
    messages: DataFrame, out: str, checkpoint: str, available_now: bool = True, interval: str = "2 minutes",
    then: Callable[[str, int], None] | None = None,
):
    """Validate a stream of queue messages: valid readings to bronze, failures to dead letters.

    Both outputs of a micro-batch carry ``_batch_id`` = the micro-batch id, and
    valid plus dead-letter rows equal the batch's input rows.  ``then`` gets the folder
    of the valid readings and the number of each micro-batch before it counts as done;
    after a failure it may get the same batch again.
    """
    checked = feeds.validate_messages(messages)

    def sink(batch: DataFrame, epoch: int) -> None:
        batch_id = f"consume-{epoch:010d}"
        batch.persist()
        valid = batch.filter("valid").select(
            "message_id",
            *feeds.STATUS_FIELDS,
            F.col("publish_time").alias("_ingested_at"),
            F.lit(batch_id).alias("_batch_id"),
        )
        dead = batch.filter(~F.col("valid")).select(
            "message_id", "publish_time", "delivery_attempt", "data", "reason", F.lit(batch_id).alias("_batch_id")
        )
        _write_batch(valid, f"{out}/bronze_status", epoch)
        _write_batch(dead, f"{out}/dead_letters", epoch)
        log.info("micro-batch %d: %d readings appended", epoch, batch.filter("valid").count())
        batch.unpersist()
        if then is not None:
            then(f"{out}/bronze_status/epoch={epoch:010d}", epoch)

    writer = checked.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_consumed(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """Bronze status rows and dead letters written by ``consume_messages``."""
    valid_schema = (
        "message_id string, station_id string, num_bikes_available bigint, num_bikes_disabled bigint, "
        "num_docks_available bigint, num_docks_disabled bigint, is_installed int, is_renting int, "
        "is_returning int, last_reported bigint, num_ebikes_available bigint, _ingested_at timestamp_ntz, _batch_id string"
    )
    dead_schema = "message_id string, publish_time timestamp_ntz, delivery_attempt int, data string, reason string, _batch_id string"
    valid = spark.read.schema(valid_schema).parquet(f"{out}/bronze_status")
    dead = spark.read.schema(dead_schema).parquet(f"{out}/dead_letters")
    return valid.select(*BRONZE_STATUS_COLUMNS), dead.select(
        "message_id", "publish_time", "delivery_attempt", "data", "reason", "_batch_id"
    )
