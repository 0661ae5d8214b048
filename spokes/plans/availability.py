"""Station availability: current status, occupancy, empty and full time, flows and rebalancing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import hour_start, micros_between
from spokes.operators.dealing import tasks_for
from spokes.operators.joins import small_side
from spokes.operators.latest import latest_per_key
from spokes.operators.sequence import with_neighbour_time

CRITICAL_RATIO = 0.10
LOW_RATIO = 0.25
NEAR_CAPACITY_RATIO = 0.90
MAX_HOLD_MINUTES = 30
REBALANCE_MIN_BIKES = 5
TARGET_RATIO = 0.5
REDISTRIBUTE_BELOW = 0.2
REMOVE_ABOVE = 0.8
HOUR_WEIGHT = 1.0

CURRENT_STATUS_COLUMNS = [
    "station_id",
    "observed_at_utc",
    "num_bikes_available",
    "num_docks_available",
    "capacity",
    "fill_ratio",
    "status",
]


def fill_ratio(bikes: F.Column, capacity: F.Column) -> F.Column:
    """Bikes over capacity as a double; NULL for a NULL input or zero capacity."""
    return F.when(capacity != 0, bikes.cast("double") / capacity.cast("double"))


def classify(ratio: F.Column) -> F.Column:
    return (
        F.when(ratio <= CRITICAL_RATIO, "CRITICAL_EMPTY")
        .when(ratio <= LOW_RATIO, "LOW_AVAILABILITY")
        .when(ratio >= NEAR_CAPACITY_RATIO, "NEAR_CAPACITY")
        .when(ratio.isNotNull(), "NORMAL")
    )


def current_capacity(dim_station: DataFrame) -> DataFrame:
    return dim_station.filter("is_current").select(F.col("station_id").alias("_sid"), "capacity")


def current_station_status(staged_status: DataFrame, dim_station: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Each station's latest timed reading, classified by fill ratio against current capacity."""
    timed = staged_status.filter(F.col("observed_at_utc").isNotNull()).select(
        "station_id", "observed_at_utc", "num_bikes_available", "num_docks_available", "num_ebikes_available"
    )
    latest = latest_per_key(timed, ["station_id"], ["observed_at_utc"])
    caps = small_side(current_capacity(dim_station), station_rows)
    joined = latest.join(caps, F.col("station_id").eqNullSafe(F.col("_sid")), "left")
    ratio = fill_ratio(F.col("num_bikes_available"), F.col("capacity"))
    return joined.select(
        "station_id",
        "observed_at_utc",
        "num_bikes_available",
        "num_docks_available",
        "capacity",
        ratio.alias("fill_ratio"),
        classify(ratio).alias("status"),
        "num_ebikes_available",
    )


def system_availability(current: DataFrame) -> DataFrame:
    """One row over the latest reading of every station."""
    return current.agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum("num_bikes_available"), F.lit(0)).cast("bigint").alias("bikes_available"),
        F.coalesce(F.sum("num_ebikes_available"), F.lit(0)).cast("bigint").alias("ebikes_available"),
        F.coalesce(F.sum("num_docks_available"), F.lit(0)).cast("bigint").alias("docks_available"),
        F.count_if(F.col("num_bikes_available") == 0).alias("empty_stations"),
        F.count_if(F.col("num_docks_available") == 0).alias("full_stations"),
        F.count_if(F.col("status") == "CRITICAL_EMPTY").alias("critical_stations"),
    )


def station_occupancy(fct_status: DataFrame, dim_station: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Per station over all observations: mean fill ratio and empty and full shares."""
    current = small_side(
        dim_station.filter("is_current").select(F.col("station_key").alias("_key"), "capacity"), station_rows
    )
    rows = fct_status.filter(F.col("num_bikes_available").isNotNull()).join(
        current, F.col("station_key") == F.col("_key")
    )
    n = F.count(F.lit(1))
    ratio = F.when(F.col("capacity") > 0, F.col("num_bikes_available") / F.col("capacity"))
    return rows.groupBy("station_id").agg(
        n.alias("observations"),
        F.avg(ratio).alias("mean_fill_ratio"),
        (F.count_if(F.col("num_bikes_available") == 0) / n).alias("empty_share"),
        (F.count_if(F.col("num_docks_available") == 0) / n).alias("full_share"),
    )


def reading_spans(staged_status: DataFrame, max_hold_minutes: int = MAX_HOLD_MINUTES) -> DataFrame:
    """Readings with the time ``_until`` which they hold.

    A reading holds from its time until the next reading, for at most
    ``max_hold_minutes``; the rest of a longer gap is unobserved and the last
    reading holds nothing.
    """
    rows = staged_status.filter(F.col("observed_at_utc").isNotNull() & F.col("num_bikes_available").isNotNull()).select(
        "station_id", "observed_at_utc", "num_bikes_available", "num_docks_available"
    )
    nxt = with_neighbour_time(rows, "station_id", "observed_at_utc", "_next", "next").filter(F.col("_next").isNotNull())
    cap = F.col("observed_at_utc") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(max_hold_minutes))
    return nxt.withColumn("_until", F.least(F.col("_next"), cap))


def station_empty_full_time(staged_status: DataFrame, max_hold_minutes: int = MAX_HOLD_MINUTES) -> DataFrame:
    """Minutes observed, empty and full per station and UTC day; see ``reading_spans``.  Spans are split at UTC midnight."""
    nxt = reading_spans(staged_status, max_hold_minutes)
    start, end = F.col("observed_at_utc"), F.col("_until")
    midnight = F.to_date(start).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    pieces = nxt.select(
        "station_id",
        (F.col("num_bikes_available") == 0).alias("_empty"),
        (F.col("num_docks_available") == 0).alias("_full"),
        F.inline(
            F.array(
                F.struct(F.to_date(start).alias("day"), start.alias("s"), F.least(end, midnight).alias("e")),
                F.struct(F.to_date(midnight).alias("day"), midnight.alias("s"), end.alias("e")),
            )
        ),
    ).filter(F.col("e") > F.col("s"))
    minutes = micros_between("s", "e").cast("double") / F.lit(60_000_000.0)
    return pieces.groupBy("station_id", "day").agg(
        F.sum(minutes).alias("observed_minutes"),
        F.coalesce(F.sum(F.when(F.col("_empty"), minutes)), F.lit(0.0)).alias("empty_minutes"),
        F.coalesce(F.sum(F.when(F.col("_full"), minutes)), F.lit(0.0)).alias("full_minutes"),
    )


def unique_code_stations(dim_station: DataFrame) -> DataFrame:
    """Short names held by exactly one current station, with that station's id."""
    return (
        dim_station.filter(F.col("is_current") & F.col("short_name").isNotNull())
        .groupBy(F.col("short_name").alias("_code"))
        .agg(F.count(F.lit(1)).alias("_n"), F.first("station_id").alias("_sid"))
        .filter(F.col("_n") == 1)
        .select("_code", "_sid")
    )


def _code_flows(staged_trips: DataFrame, dim_station: DataFrame, station_rows: int | None, tasks: int) -> DataFrame:
    """Departures and arrivals per trip code and UTC hour, with the code's station.

    Most codes see few trips an hour, so grouping before the shuffle gains little and fills the memory of tasks
    that read many trips.  Trip ends are dealt by code and hour first; the short codes are replaced by station ids after that.
    """
    codes = small_side(unique_code_stations(dim_station), station_rows)
    trip_ends = staged_trips.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("code"),
                    hour_start("started_at_utc").alias("hour_start"),
                    F.lit(1).alias("out"),
                    F.lit(0).alias("in_"),
                ),
                F.struct(
                    F.col("end_station_id").alias("code"),
                    hour_start("ended_at_utc").alias("hour_start"),
                    F.lit(0).alias("out"),
                    F.lit(1).alias("in_"),
                ),
            )
        )
    ).filter(F.col("code").isNotNull() & F.col("hour_start").isNotNull())
    by_code = (
        trip_ends.repartition(tasks, "code", "hour_start")
        .groupBy("code", "hour_start")
        .agg(F.sum("out").alias("trips_out"), F.sum("in_").alias("trips_in"))
    )
    return by_code.join(codes, F.col("code") == F.col("_code")).select(
        F.col("_sid").alias("station_id"), "hour_start", "trips_out", "trips_in"
    )


def _flow_tasks(staged_trips: DataFrame) -> int:
    """Tasks for both ends of every trip."""
    return tasks_for(staged_trips, 2 * staged_trips.count())


def trip_flows(staged_trips: DataFrame, dim_station: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Departures and arrivals per current station and UTC hour (codes held by one current station)."""
    tasks = _flow_tasks(staged_trips)
    return (
        _code_flows(staged_trips, dim_station, station_rows, tasks)
        .repartition(tasks, "station_id", "hour_start")
        .groupBy("station_id", "hour_start")
        .agg(F.sum("trips_out").alias("trips_out"), F.sum("trips_in").alias("trips_in"))
    )


def station_flow_hourly(
    staged_trips: DataFrame, staged_status: DataFrame, dim_station: DataFrame, station_rows: int | None = None
) -> DataFrame:
    """Per current station and UTC hour: trip flow, observed change in bikes, and the unexplained rest.

    Trips map to a station through codes held by exactly one current station.
    ``bikes_end`` is the last reading in the hour and ``bikes_start`` the last
    reading before it, found with a per-station window over hour rows (one
    row per station and hour, never one per reading).  Flows and readings are
    dealt by station once, which serves both their grouping and the window.
    """
    current_ids = small_side(dim_station.filter("is_current").select(F.col("station_id").alias("_cur")).distinct(), station_rows)
    tasks = _flow_tasks(staged_trips)
    flows = _code_flows(staged_trips, dim_station, station_rows, tasks)
    obs = (
        staged_status.filter(F.col("observed_at_utc").isNotNull() & F.col("num_bikes_available").isNotNull())
        .join(current_ids, F.col("station_id") == F.col("_cur"), "left_semi")
        .groupBy("station_id", hour_start("observed_at_utc").alias("hour_start"))
        .agg(F.max_by("num_bikes_available", "observed_at_utc").alias("bikes_end"))
    )
    hours = (
        flows.unionByName(obs, allowMissingColumns=True)
        .repartition(tasks, "station_id")
        .groupBy("station_id", "hour_start")
        # Readings have one row for each station and hour.
        .agg(F.sum("trips_out").alias("trips_out"), F.sum("trips_in").alias("trips_in"), F.max("bikes_end").alias("bikes_end"))
    )
    before = F.last("bikes_end", ignorenulls=True).over(
        Window.partitionBy("station_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    )
    out = F.coalesce("trips_out", F.lit(0)).cast("bigint")
    inn = F.coalesce("trips_in", F.lit(0)).cast("bigint")
    framed = hours.select(
        "station_id",
        "hour_start",
        out.alias("trips_out"),
        inn.alias("trips_in"),
        (inn - out).alias("net_flow_trips"),
        before.alias("bikes_start"),
        "bikes_end",
    )
    observed = F.col("bikes_end") - F.col("bikes_start")
    return framed.select(
        "*",
        observed.alias("net_flow_observed"),
        (observed - F.col("net_flow_trips")).alias("unexplained_delta"),
    ).select(
        "station_id",
        "hour_start",
        "trips_out",
        "trips_in",
        "net_flow_trips",
        "bikes_start",
        "bikes_end",
        "net_flow_observed",
        "unexplained_delta",
    )


def rebalancing_inference(flow: DataFrame, k: int = REBALANCE_MIN_BIKES) -> DataFrame:
    """Station-hours whose observed change departs from trip flow by at least ``k`` bikes."""
    d = F.col("unexplained_delta")
    return flow.filter(d.isNotNull() & (F.abs(d) >= k)).select(
        "station_id",
        "hour_start",
        "unexplained_delta",
        F.when(d > 0, "bikes_added").otherwise("bikes_removed").alias("direction"),
        F.abs(d).alias("bikes_moved"),
    )


def expected_demand(flow: DataFrame, staged_trips: DataFrame, now: dt.datetime) -> DataFrame:
    """Mean net trip flow per station at ``now``'s UTC hour on dates of ``now``'s UTC weekday.

    The dates run from the first to the last staged trip start date; dates
    without a flow row count as 0, so the mean is the sum over those dates
    divided by their number.
    """
    weekday = (now.isoweekday() % 7) + 1
    span = staged_trips.agg(F.min(F.to_date("started_at_utc")).alias("lo"), F.max(F.to_date("started_at_utc")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d")).filter(
        F.dayofweek("d") == weekday
    )
    n_days = days.agg(F.count(F.lit(1)).alias("_days")).withColumn("_one", F.lit(0))
    at_hour = flow.filter((F.hour("hour_start") == now.hour) & (F.dayofweek("hour_start") == weekday)).join(
        days, F.to_date("hour_start") == F.col("d"), "left_semi"
    )
    sums = at_hour.groupBy("station_id").agg(F.sum("net_flow_trips").alias("_sum")).withColumn("_one", F.lit(0))
    return sums.join(F.broadcast(n_days), "_one").select(
        "station_id", (F.col("_sum").cast("double") / F.col("_days")).alias("expected_demand")
    )


def rebalancing_recommendation(current: DataFrame, demand: DataFrame) -> DataFrame:
    """Bring or remove bikes per station from current fill and expected net flow, with a priority."""
    rows = current.filter(F.col("fill_ratio").isNotNull()).join(demand, "station_id", "left")
    expected = F.coalesce(F.col("expected_demand"), F.lit(0.0))
    projected = (F.col("num_bikes_available") + expected) / F.col("capacity")
    return rows.select(
        "station_id",
        "fill_ratio",
        expected.alias("expected_demand"),
        projected.alias("projected_ratio"),
        (F.abs(projected - TARGET_RATIO) * F.col("capacity") * HOUR_WEIGHT).alias("priority_score"),
        F.when(projected < REDISTRIBUTE_BELOW, "REDISTRIBUTE_BIKES")
        .when(projected > REMOVE_ABOVE, "REMOVE_BIKES")
        .otherwise("NONE")
        .alias("action"),
    )
