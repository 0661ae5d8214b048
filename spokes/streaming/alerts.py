"""Alerts from feed polls: one when a station's status changes, none while it stays.

The last status and the newest counted report of each station are Structured Streaming
state, checkpointed together with the output, so a restart neither loses nor repeats alerts.
State never expires.  A station is ``NORMAL`` before its first reading.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spokes.operators.joins import small_side
from spokes.plans.availability import classify, current_capacity, fill_ratio
from spokes.sources.feeds import feed_stations

ALERT_SCHEMA = "station_id string, doc_id bigint, alerted_at timestamp_ntz, old_status string, new_status string"
STATE_SCHEMA = "last_reported bigint, status string"


def poll_statuses(docs: DataFrame, dim_station: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Feed entries with the status that their bikes and the station's current capacity give; NULL without a capacity."""
    entries = feed_stations(docs).select("station_id", "doc_id", "fetched_at", "last_reported", F.col("num_bikes_available").alias("bikes")).dropna(
        subset=["station_id", "last_reported", "bikes"]
    )
    capacity = small_side(current_capacity(dim_station), station_rows)
    return entries.join(capacity, F.col("station_id") == F.col("_sid"), "left").select(
        *entries.columns, classify(fill_ratio(F.col("bikes"), F.col("capacity"))).alias("status")
    )


def status_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One station's entries of a micro-batch in poll order, the newest of each poll, against its stored status."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["fetched_at", "doc_id", "last_reported", "bikes"], kind="stable")
    rows = rows.drop_duplicates("doc_id", keep="last")
    newest, status = state.get if state.exists else (None, "NORMAL")
    if newest is not None:
        rows = rows[rows["last_reported"] >= newest]
    rows = rows[rows["last_reported"] == rows["last_reported"].cummax()]
    if len(rows):
        newest = int(rows["last_reported"].iloc[-1])
    rows = rows[rows["status"].notna()]
    before = rows["status"].shift(fill_value=status)
    if len(rows):
        status = rows["status"].iloc[-1]
    if newest is not None:
        state.update((newest, status))
    alerts = rows.assign(alerted_at=rows["fetched_at"], old_status=before, new_status=rows["status"])[rows["status"] != before]
    if len(alerts):
        yield alerts[["station_id", "doc_id", "alerted_at", "old_status", "new_status"]]


def raise_alerts(statuses: DataFrame, out: str, checkpoint: str):
    """Run the alerts over a stream of ``poll_statuses`` until it is drained; a replayed micro-batch overwrites its own folder."""
    alerts = statuses.groupBy("station_id").applyInPandasWithState(status_changes, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/alerts/epoch={epoch:010d}")

    return alerts.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    columns = [c.split()[0] for c in ALERT_SCHEMA.split(", ")]
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts").select(*columns)
