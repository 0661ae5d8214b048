"""Joins by time: the reading that was current at an event, and months that an interval covers.

An event meets its reading inside a bin of time.  Rows are dealt by key and bin, so a key with
a large share of all rows is spread over its bins, and no bin holds more than its own stretch of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import epoch_seconds

BIN_SECONDS = 6 * 3600


def with_reading_at(
    events: DataFrame, readings: DataFrame, key: str, at: str, read_at: str, max_age_seconds: int, bin_seconds: int = BIN_SECONDS
) -> DataFrame:
    """``events`` with the struct ``reading``: the latest row of ``readings`` of the same ``key`` at or before ``at``.

    Readings of ``max_age_seconds`` or more are too old and count as none, as do missing keys and times.
    ``bin_seconds`` must be at least as long.  Times of readings are unique for each key.
    """
    if bin_seconds < max_age_seconds:
        raise ValueError("a bin must be as long as a reading may last")
    second, slot = epoch_seconds(F.col("_at")), F.col("_bin")
    known = readings.filter(F.col(key).isNotNull() & F.col(read_at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(read_at).alias("_at"), F.struct(*readings.columns).alias("_read")
    )
    own = F.floor(second / bin_seconds)
    known = known.withColumn("_bin", own).union(
        # Late readings of a bin may still be current early in the next one.
        known.filter(F.floor((second + max_age_seconds) / bin_seconds) > own).withColumn("_bin", own + 1)
    )
    asked = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*events.columns).alias("_event"))
    findable = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    both = known.unionByName(asked.filter(findable).withColumn("_bin", own), allowMissingColumns=True)
    in_time = Window.partitionBy("_key", slot).orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("reading", F.last("_read", ignorenulls=True).over(in_time)).filter(F.col("_event").isNotNull())
    fresh = F.timestamp_diff("MICROSECOND", F.col(f"reading.{read_at}"), F.col("_at")) < max_age_seconds * 1_000_000
    found = found.select("_event.*", F.when(fresh, F.col("reading")).alias("reading"))
    return found.unionByName(asked.filter(~findable).select("_event.*"), allowMissingColumns=True)
