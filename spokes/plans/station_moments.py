"""Trips seen with their stations as they were at the time: dock turnover, availability at start and end, and lost departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import hour_start, micros_between
from spokes.operators.intervals import with_reading_at
from spokes.plans.availability import reading_spans, unique_code_stations

READING_SECONDS = 30 * 60
DAY_MICROS = 86_400_000_000


def month_of(c: str) -> F.Column:
    return F.trunc(F.to_date(c), "month")


def code_stretches(dim_station: DataFrame) -> DataFrame:
    """``code, station_id, from, until``: stretches of time in which exactly one station had a short name.

    ``until`` is NULL while it still has it.
    """
    versions = dim_station.filter(F.col("short_name").isNotNull()).select(F.col("short_name").alias("code"), "station_id", "valid_from", "valid_to")
    edges = versions.select("code", F.explode(F.array("valid_from", "valid_to")).alias("from")).filter(F.col("from").isNotNull()).distinct()
    stretches = edges.withColumn("until", F.lead("from").over(Window.partitionBy("code").orderBy("from")))
    held = stretches.join(versions, "code").filter((F.col("valid_from") <= F.col("from")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("from"))))
    return held.groupBy("code", "from", "until").agg(F.count_distinct("station_id").alias("stations"), F.min("station_id").alias("station_id")).filter("stations = 1").drop("stations")


def station_dock_turnover(staged_trips: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Departures per dock and day, by station and UTC month.

    A trip departs from the station whose version valid at its start has its start code; if several have it, from none.
    ``dock_days`` adds up capacity times the days that each version was valid in the month.
    """
    starts = staged_trips.select(F.col("start_station_id").alias("code"), "started_at_utc", month_of("started_at_utc").alias("month"))
    months = starts.filter(F.col("month").isNotNull()).select("month").distinct()
    # A stretch is dealt out by month, so a busy code's trips meet it in many tasks.
    stretches = code_stretches(dim_station).join(
        F.broadcast(months),  # one row for each month of the history
        (F.add_months("month", 1) > F.to_date("from")) & (F.col("until").isNull() | (F.col("month").cast("timestamp_ntz") < F.col("until"))),
    )
    within = (F.col("started_at_utc") >= F.col("from")) & (F.col("until").isNull() | (F.col("started_at_utc") < F.col("until")))
    departures = starts.join(stretches, ["code", "month"]).filter(within).groupBy("station_id", "month").agg(F.count("*").alias("departures"))
    begins, ends = F.col("month").cast("timestamp_ntz"), F.add_months("month", 1).cast("timestamp_ntz")
    open_until = F.least(F.coalesce("valid_to", ends), ends)
    days = micros_between(F.greatest(F.col("valid_from"), begins), open_until) / F.lit(DAY_MICROS)
    docks = (
        dim_station.filter(F.col("capacity").isNotNull()).join(F.broadcast(months), (F.col("valid_from") < ends) & (F.col("valid_to").isNull() | (F.col("valid_to") > begins)))
        .groupBy("station_id", "month").agg(F.sum(F.col("capacity") * days).alias("dock_days"))
    )
    both = departures.join(docks, ["station_id", "month"], "full_outer").select(
        "station_id", "month", F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"), F.coalesce("dock_days", F.lit(0.0)).alias("dock_days")
    )
    turnover = F.when(F.col("dock_days") > 0, F.col("departures") / F.col("dock_days"))
    return both.filter("departures > 0 or dock_days > 0").withColumn("turnover", turnover)


def trip_availability(staged_trips: DataFrame, staged_status: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Bikes at each trip's start station when it began, and free docks at its end station when it ended.

    The station's latest reading counts if it is less than 30 minutes old.
    """
    trip = staged_trips.select("ride_id", F.inline(F.array(
        F.struct(F.lit(True).alias("starts"), F.col("start_station_id").alias("_c"), F.col("started_at_utc").alias("at")),
        F.struct(F.lit(False).alias("starts"), F.col("end_station_id").alias("_c"), F.col("ended_at_utc").alias("at")),
    )))
    codes = unique_code_stations(dim_station).filter("_code <> ''")
    events = trip.join(codes, F.col("_c") == F.col("_code"), "left").select("ride_id", "starts", "at", F.col("_sid").alias("station_id"))
    readings = staged_status.select("station_id", "observed_at_utc", "num_bikes_available", "num_docks_available")
    seen = with_reading_at(events, readings, "station_id", "at", "observed_at_utc", READING_SECONDS)

    def of(starts: bool, column: str) -> F.Column:
        return F.max(F.when(F.col("starts") == starts, F.col(f"reading.{column}")))

    return seen.groupBy("ride_id").agg(
        of(True, "observed_at_utc").alias("start_observed_at"), of(True, "num_bikes_available").alias("start_bikes"),
        of(False, "observed_at_utc").alias("end_observed_at"), of(False, "num_docks_available").alias("end_docks"),
    )


def unserved_departures(staged_trips: DataFrame, staged_status: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Departures that each station lost while it was empty, by UTC hour of the day.

    The rate is that of the same hour of the day while the station had bikes; without such time it is unknown.
    Time counts as long as a reading holds, and trips that start outside it count nowhere.
    """
    codes = unique_code_stations(dim_station).filter("_code <> ''")
    spans = reading_spans(staged_status).filter("num_bikes_available >= 0").join(codes.select(F.col("_sid").alias("station_id")), "station_id", "left_semi")
    start, end = F.col("observed_at_utc"), F.col("_until")
    full_hour = hour_start(start) + F.expr("INTERVAL 1 HOUR")  # a span is shorter than an hour
    pieces = spans.select("station_id", (F.col("num_bikes_available") == 0).alias("empty"), F.inline(F.array(
        F.struct(F.hour(start).alias("hour_of_day"), start.alias("s"), F.least(end, full_hour).alias("e")),
        F.struct(F.hour(full_hour).alias("hour_of_day"), full_hour.alias("s"), end.alias("e")),
    ))).filter("e > s")

    def minutes(kind: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(kind, micros_between("s", "e"))), F.lit(0)) / F.lit(60_000_000.0)

    hours = pieces.groupBy("station_id", "hour_of_day").agg(minutes(F.col("empty")).alias("empty_minutes"), minutes(~F.col("empty")).alias("stocked_minutes"))
    events = staged_trips.join(codes, F.col("start_station_id") == F.col("_code")).select(F.col("_sid").alias("station_id"), "started_at_utc")
    seen = with_reading_at(events, spans.drop("_next"), "station_id", "started_at_utc", "observed_at_utc", READING_SECONDS)
    stocked = (F.col("reading.num_bikes_available") > 0) & (F.col("started_at_utc") < F.col("reading._until"))
    departures = seen.filter(stocked).groupBy("station_id", F.hour("started_at_utc").alias("hour_of_day")).agg(F.count("*").alias("departures"))
    rate = F.when(F.col("stocked_minutes") > 0, F.col("empty_minutes") * F.col("departures") / F.col("stocked_minutes"))
    return (
        hours.join(departures, ["station_id", "hour_of_day"], "left").withColumn("departures", F.coalesce("departures", F.lit(0)).cast("bigint"))
        .withColumn("unserved_departures", rate)
    )
