"""Incremental refreshes of the facts that rewrite only the date partitions they touch.

Both publish through ``VersionedTable``: the new files of the affected
partitions are written first and one commit switches them, so a failed run
leaves the previous fact readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import minutes_between
from spokes.operators.publish import VersionedTable
from spokes.plans import facts, staging
from spokes.plans.facts import FCT_STATUS_COLUMNS, FCT_TRIP_COLUMNS


def _dates(df: DataFrame, column: str) -> set:
    """Distinct partition values; one per day, so the set stays small."""
    return {r[0] for r in df.select(column).distinct().collect()}


def merge_trip_fact(
    target: VersionedTable, staged: DataFrame, dim_station: DataFrame, station_rows: int | None, batch: tuple[str, int] | None = None
) -> int:
    """Merge trips starting strictly after the target's latest start, keyed by ride_id.

    An empty or missing target is a first run and loads everything.  Replaced
    rides leave their old date partition, which is rewritten too.  Late
    corrections starting at or before the mark are not applied.  The mark is in the
    newest partition; of the others, only ride ids are read unless they change.
    """
    current = target.read()
    if current is None:
        return target.publish(facts.fct_trip(staged, dim_station, station_rows, by_date=True), batch=batch)
    newest = target.partitions()[-1:]
    mark = target.read_partitions(newest.__contains__).agg(F.max("started_at_utc").alias("m")).collect()[0]["m"]
    delta_trips = staged if mark is None else staged.filter(F.col("started_at_utc") > F.lit(mark))
    delta = facts.fct_trip(delta_trips, dim_station, station_rows).persist()
    rides = delta.select("ride_id").distinct()
    replaced = current.join(rides, "ride_id", "left_semi")
    affected = _dates(delta, "trip_date") | _dates(replaced, "trip_date")
    if not affected:
        delta.unpersist()
        return target.versions()[-1] if batch is None else target.publish(delta, replace=set(), batch=batch)
    days = {d and str(d) for d in affected}
    kept = target.read_partitions(days.__contains__).join(rides, "ride_id", "left_anti")
    version = target.publish(kept.unionByName(delta).select(*FCT_TRIP_COLUMNS), replace=affected, batch=batch)
    delta.unpersist()
    return version


def refresh_status_fact(
    target: VersionedTable,
    old_bronze: DataFrame,
    new_bronze: DataFrame,
    dim_station: DataFrame,
    station_rows: int | None,
) -> int:
    """Add newly ingested status rows, recomputing each touched station from the observation before its earliest new row.

    Touched readings are restaged from all their bronze copies, so a later
    redelivery replaces the earlier winner.  Rows of a touched station from
    its earliest new time onwards get fresh gaps (the predecessor supplies the
    first one); its other rows, and untouched stations, keep their rows.
    """
    current = target.read()
    keys = new_bronze.select("station_id", "last_reported").distinct()
    copies = old_bronze.join(keys, [old_bronze.station_id.eqNullSafe(keys.station_id), old_bronze.last_reported.eqNullSafe(keys.last_reported)], "left_semi")
    fresh = staging.stage_station_status(copies.unionByName(new_bronze)).persist()
    firsts = fresh.groupBy("station_id").agg(F.min("observed_at_utc").alias("_t0"), F.count_if(F.col("observed_at_utc").isNull()).alias("_nulls"))
    cur = current.join(firsts, current.station_id.eqNullSafe(firsts.station_id), "left").select(
        *[current[c] for c in current.columns], "_t0", "_nulls"
    )
    touched = F.col("_nulls").isNotNull()
    at = F.col("observed_at_utc")
    # Rows of touched stations that are recomputed: timed rows from t0 on, and the NULL-time row if restaged.
    redo = touched & ((at >= F.col("_t0")) | (at.isNull() & (F.col("_nulls") > 0)))
    before = cur.filter(touched & (at < F.col("_t0")))
    pred = before.groupBy("station_id").agg(F.max("observed_at_utc").alias("_pred"))
    # Readings of unknown stations (NULL id) are replaced like all others.
    again = fresh.select(F.col("station_id").alias("_station"), F.col("observed_at_utc").alias("_at"))
    same = F.col("station_id").eqNullSafe(F.col("_station")) & (at == F.col("_at"))
    old_tail = cur.filter(redo & at.isNotNull()).join(again, same, "left_anti")
    tail_cols = staging.STAGED_STATUS_COLUMNS
    recompute = old_tail.select(*tail_cols).unionByName(fresh.select(*tail_cols))
    recompute = recompute.join(pred, recompute.station_id.eqNullSafe(pred.station_id), "left").select(
        *[recompute[c] for c in tail_cols], "_pred"
    )
    w = Window.partitionBy("station_id").orderBy("observed_at_utc")
    prev = F.coalesce(F.lag("observed_at_utc").over(w), F.col("_pred"))
    with_gaps = recompute.withColumn(
        "gap_minutes", F.when(at.isNotNull(), minutes_between(F.when(at.isNotNull(), prev), at))
    ).drop("_pred")
    updated = facts.status_fact_rows(with_gaps, dim_station, station_rows).persist()
    removed = cur.filter(redo)
    affected = _dates(updated, "date_key") | _dates(removed, "date_key")
    in_affected = F.col("date_key").isin(*[d for d in affected if d is not None]) | (
        F.col("date_key").isNull() if None in affected else F.lit(False)
    )
    kept = cur.filter(~F.coalesce(redo, F.lit(False)) & in_affected).select(*FCT_STATUS_COLUMNS)
    version = target.publish(kept.unionByName(updated.select(*FCT_STATUS_COLUMNS)), replace=affected)
    fresh.unpersist()
    updated.unpersist()
    return version
