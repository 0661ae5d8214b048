"""Station information: the latest snapshot and the type-2 station history.

A load is every ``station_info`` row sharing one ``_batch_id``; its time is the
greatest ``_ingested_at`` among them, and loads apply in order of
(time, ``_batch_id``).  Within a load a repeated station counts once.  A new
station opens a version; a change of any tracked field closes the open version
and opens another at the load time; an unchanged or absent station keeps its
open version.  NULL equals NULL, and NULL against a value is a change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators.latest import latest_per_key
from spokes.schemas import STATION_FIELDS, STATION_TRACKED

SNAPSHOT_COLUMNS = STATION_FIELDS + ["_ingested_at", "_batch_id"]
HISTORY_COLUMNS = SNAPSHOT_COLUMNS + ["valid_from", "valid_to"]
DIM_STATION_COLUMNS = [
    "station_key",
    "station_id",
    "short_name",
    "station_name",
    "lat",
    "lng",
    "capacity",
    "valid_from",
    "valid_to",
    "is_current",
]


def load_times(info: DataFrame) -> DataFrame:
    """One row per load: ``_batch_id`` and its time ``load_time``."""
    return info.groupBy("_batch_id").agg(F.max("_ingested_at").alias("load_time"))


def load_rows(info: DataFrame) -> DataFrame:
    """Station rows of every load, one per (load, station), with the load time.

    A station repeated inside a load takes its copy with the greatest
    ``_ingested_at`` and then the greatest other values in column order.
    """
    rows = info.select(*SNAPSHOT_COLUMNS).filter(F.col("station_id").isNotNull())
    once = latest_per_key(rows, ["_batch_id", "station_id"], ["_ingested_at"] + STATION_TRACKED)
    return once.join(load_times(info), "_batch_id")


def latest_snapshot(info: DataFrame) -> DataFrame:
    """The station table after the latest load: its stations only, values as loaded."""
    loads = load_times(info)
    latest = loads.select(F.max(F.struct("load_time", "_batch_id")).alias("m")).select(
        F.col("m._batch_id").alias("_batch_id")
    )
    rows = info.join(latest, "_batch_id").select(*SNAPSHOT_COLUMNS).filter(F.col("station_id").isNotNull())
    return latest_per_key(rows, ["station_id"], ["_ingested_at"] + STATION_TRACKED + ["_batch_id"]).select(
        *SNAPSHOT_COLUMNS
    )


def _same(a: list[Column], b: list[Column]) -> Column:
    return reduce(lambda x, y: x & y, [x.eqNullSafe(y) for x, y in zip(a, b)])


def history_from_loads(loads: DataFrame) -> DataFrame:
    """Replay station rows of all loads (from ``load_rows``) into version rows.

    Equal to applying the loads one by one: a station's open version always
    holds the values of its latest appearance, so a version starts wherever a
    station's values differ from its previous appearance.  Each station's
    window holds one row per load it appears in.
    """
    by_station = Window.partitionBy("station_id").orderBy("load_time", "_batch_id")
    prev = [F.lag(c).over(by_station) for c in STATION_TRACKED]
    first = F.lag("load_time").over(by_station).isNull()
    marked = loads.withColumn("_opens", first | ~_same([F.col(c) for c in STATION_TRACKED], prev))
    versions = marked.filter("_opens")
    next_open = Window.partitionBy("station_id").orderBy("load_time", "_batch_id")
    return versions.select(
        *SNAPSHOT_COLUMNS,
        F.col("load_time").alias("valid_from"),
        F.lead("load_time").over(next_open).alias("valid_to"),
    )


def build_history(info: DataFrame) -> DataFrame:
    """Type-2 history of all ``station_info`` loads, in one pass."""
    return history_from_loads(load_rows(info))


def apply_load(history: DataFrame | None, load: DataFrame, load_time) -> DataFrame:
    """Merge one load (station rows with lineage) into a persisted history.

    Changed stations get their open version closed at ``load_time`` and a new
    one opened; new stations open one; everything else is kept.  Re-applying a
    load that is already in the history changes nothing.
    """
    t = F.lit(load_time).cast("timestamp_ntz")
    load = latest_per_key(
        load.select(*SNAPSHOT_COLUMNS).filter(F.col("station_id").isNotNull()),
        ["station_id"],
        ["_ingested_at"] + STATION_TRACKED + ["_batch_id"],
    )
    if history is None:
        return load.select(*SNAPSHOT_COLUMNS, t.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    h = history.alias("h")
    n = load.alias("n")
    open_rows = h.filter(F.col("valid_to").isNull())
    cmp = open_rows.join(n, "station_id", "full_outer")
    unchanged = _same([F.col(f"h.{c}") for c in STATION_TRACKED], [F.col(f"n.{c}") for c in STATION_TRACKED])
    changed_or_new = cmp.filter(F.col("n._batch_id").isNotNull() & (F.col("h._batch_id").isNull() | ~unchanged))
    closing = changed_or_new.filter(F.col("h._batch_id").isNotNull()).select("station_id")
    opened = changed_or_new.select(
        "station_id",
        *[F.col(f"n.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "station_id"],
        t.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    closing_keys = closing.withColumn("_closing", F.lit(True))
    kept = (
        history.join(closing_keys, "station_id", "left")
        .withColumn(
            "valid_to",
            F.when(F.col("valid_to").isNull() & F.col("_closing"), t).otherwise(F.col("valid_to")),
        )
        .select(*HISTORY_COLUMNS)
    )
    return kept.unionByName(opened.select(*HISTORY_COLUMNS))


def station_key(station_id: Column, valid_from: Column) -> Column:
    """Version key: hex MD5 of ``station_id|valid_from``.

    ``valid_from`` is written 'YYYY-MM-DD HH:MM:SS' with '.fraction' only when
    the fraction is nonzero and without trailing zeros, which is Spark's text
    form of a timestamp.
    """
    return F.md5(F.concat(station_id, F.lit("|"), valid_from.cast("string")))


def dim_station(history: DataFrame) -> DataFrame:
    """Station dimension: per-version key, renamed columns and the current flag."""
    return history.select(
        station_key(F.col("station_id"), F.col("valid_from")).alias("station_key"),
        "station_id",
        "short_name",
        F.col("name").alias("station_name"),
        "lat",
        F.col("lon").alias("lng"),
        "capacity",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def replay_loads(spark, info: DataFrame, history_root: str, snapshot_root: str) -> DataFrame:
    """Apply every station-information load in order to a persisted history.

    After each load the station table is replaced by that load and the
    history is published as a new version that records the applied load, so
    a rerun skips loads already applied and changes nothing.  Loads are few
    (one per information snapshot), so the loop runs one small job per load.
    Returns the final history; it equals ``build_history(info)``.
    """
    from spokes.operators.publish import VersionedTable

    history_table = VersionedTable(spark, history_root)
    snapshot_table = VersionedTable(spark, snapshot_root)
    meta = history_table.commit()
    applied = set(meta.get("applied", [])) if meta else set()
    order = load_times(info).orderBy("load_time", "_batch_id").collect()
    rows = info.select(*SNAPSHOT_COLUMNS)
    for load in order:
        if load["_batch_id"] in applied:
            continue
        this_load = rows.filter(F.col("_batch_id") == load["_batch_id"])
        snapshot_table.publish(
            latest_per_key(this_load.filter(F.col("station_id").isNotNull()), ["station_id"], ["_ingested_at"] + STATION_TRACKED).select(*SNAPSHOT_COLUMNS)
        )
        merged = apply_load(history_table.read(), snapshot_table.read(), load["load_time"])
        applied.add(load["_batch_id"])
        history_table.publish(merged, note={"applied": sorted(applied)})
    return history_table.read()
