"""Publish a station only when its ``last_reported`` differs from the last value seen.

The last value per station is Structured Streaming state, keyed by station
and checkpointed together with the output, so a restart neither loses nor
repeats messages.  State is read once per poll: several entries of a station
in one poll all pass when they differ from the stored value, and the station
then stores its last passing value.  Different, not newer: 100, 100, 200, 100
passes three times.  State never expires.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spokes.sources.feeds import feed_stations

PUBLISHED_SCHEMA = "doc_id bigint, fetched_at timestamp_ntz, entry_index int, station_id string, last_reported bigint, payload string"
STATE_SCHEMA = "last_reported bigint"
OUTPUT_COLUMNS = ["doc_id", "station_id", "last_reported", "payload"]


def poll_entries(docs: DataFrame) -> DataFrame:
    """Feed entries with a station id and a reported time, each with its JSON payload."""
    entries = feed_stations(docs).filter(F.col("station_id").isNotNull() & F.col("last_reported").isNotNull())
    return entries.select(
        "doc_id",
        "fetched_at",
        F.col("entry_index").cast("int").alias("entry_index"),
        "station_id",
        "last_reported",
        F.to_json("entry").alias("payload"),
    )


def filter_station_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One station's entries of a micro-batch, in poll order, against its stored value."""
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.sort_values(["fetched_at", "doc_id", "entry_index"], kind="stable")
    stored = state.get[0] if state.exists else None
    passed = []
    for _, poll in rows.groupby(["fetched_at", "doc_id"], sort=False):
        keep = poll if stored is None else poll[poll["last_reported"] != stored]
        if len(keep):
            stored = int(keep["last_reported"].iloc[-1])
            passed.append(keep)
    state.update((stored,))
    if passed:
        yield pd.concat(passed, ignore_index=True)


def changed_entries(entries: DataFrame) -> DataFrame:
    """Streaming (or batch) entries that pass the change filter."""
    return entries.groupBy("station_id").applyInPandasWithState(
        filter_station_changes, PUBLISHED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
