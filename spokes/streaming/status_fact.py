"""The station-status fact, kept up to date by micro-batches of new readings.

A batch changes only what its readings touch: their own rows, and the gap of the next reading
of the same station.  It opens the date partitions from its earliest reading on, looks further
back only for a station's reading before that, and rewrites only dates that change.  The
batch's number goes into the same commit as its rows, so a replayed batch changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import date_key, minutes_between
from spokes.operators.latest import latest_per_key
from spokes.operators.publish import VersionedTable
from spokes.plans import facts, staging

log = logging.getLogger(__name__)

AT = "observed_at_utc"


def _days(df: DataFrame) -> set[str | None]:
    """Partition values of the rows, one for each day."""
    return {r[0] for r in df.select(date_key(F.to_date(AT)).cast("string")).distinct().collect()}


def _same_station(a: DataFrame, b: DataFrame):
    return a["station_id"].eqNullSafe(b["station_id"])


def readings_before(fact: VersionedTable, stations: DataFrame, day: str) -> DataFrame:
    """``station_id, before``: the last reading of each of ``stations`` in partitions before ``day``.

    Partitions are read backwards, twice as many each time, until every station has a reading.
    """
    older = [d for d in fact.partitions() if d is not None and d < day][::-1]
    found, missing, step = None, stations, 1
    while older and not missing.isEmpty():
        look, older, step = set(older[:step]), older[step:], step * 2
        rows = fact.read_partitions(look.__contains__).select("station_id", AT)
        last = rows.join(missing, _same_station(rows, missing), "left_semi").groupBy("station_id").agg(F.max(AT).alias("before"))
        found = last if found is None else found.union(last)
        missing = missing.join(last, _same_station(missing, last), "left_anti")
    return found if found is not None else stations.withColumn("before", F.lit(None).cast("timestamp_ntz")).limit(0)


def apply_readings(
    fact: VersionedTable, readings: DataFrame, dim_station: DataFrame, station_rows: int | None, batch: tuple[str, int] | None = None
) -> set[str | None]:
    """Add bronze ``readings`` to ``fact``; return the dates (``date_key`` as text) that were rewritten.

    The result equals a rebuild from all readings, but for station keys: rows that aren't touched keep
    the station version they were written with.  A redelivered reading replaces the earlier copy.
    """
    if batch is not None and fact.has_batch(*batch):
        log.info("batch %s of %s was applied before", batch[1], batch[0])
        return set()
    fresh = staging.stage_station_status(readings).persist()
    try:
        days = _days(fresh)
        if not fact.exists():
            fact.publish(facts.fct_station_status(fresh, dim_station, station_rows), batch=batch)
            return days
        first = min((d for d in days if d is not None), default="9")
        stations = fresh.select("station_id").distinct()
        here = fact.read_partitions(lambda d: (None in days) if d is None else d >= first)
        known = here.join(stations, _same_station(here, stations), "left_semi")
        columns = staging.STAGED_STATUS_COLUMNS
        both = known.select(*columns, F.lit(False).alias("new"), F.col("gap_minutes").alias("old_gap")).unionByName(
            fresh.select(*columns, F.lit(True).alias("new"), F.lit(None).cast("double").alias("old_gap"))
        )
        rows = latest_per_key(both, ["station_id", AT], ["_ingested_at", "_batch_id", *columns[2:10]])
        timed = fresh.where(F.col(AT).isNotNull()).select("station_id").distinct()
        before = readings_before(fact, timed, first).select(F.col("station_id").alias("of_station"), "before")
        in_order = Window.partitionBy("station_id").orderBy(AT)
        previous = F.when(F.col(AT).isNotNull(), F.coalesce(F.lag(AT).over(in_order), "before"))
        gaps = rows.join(before, F.col("station_id").eqNullSafe(F.col("of_station")), "left").withColumn("gap_minutes", minutes_between(previous, AT)).persist()
        changed = _days(gaps.where(F.col("new") | ~F.col("gap_minutes").eqNullSafe(F.col("old_gap"))))
        if changed:
            day = date_key(F.to_date(AT)).cast("string")
            rewritten = day.isin(*[d for d in changed if d is not None]) | (day.isNull() & F.lit(None in changed))
            updated = facts.status_fact_rows(gaps.where(F.coalesce(rewritten, F.lit(None in changed))), dim_station, station_rows)
            there = fact.read_partitions(changed.__contains__)
            others = there.join(stations, _same_station(there, stations), "left_anti")
            fact.publish(others.select(*facts.FCT_STATUS_COLUMNS).unionByName(updated), replace=changed, batch=batch)
        gaps.unpersist()
        return changed
    finally:
        fresh.unpersist()
