"""Trip usage reports in the riders' local (New York) time.

Trip ``started_at``/``ended_at`` are New York wall clock, so local dates and
hours are read from them directly; durations come from the UTC times.  Every
report is a grouped aggregate with partial aggregation; rankings keep only
their top rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import haversine_km, seconds_diff
from spokes.operators.shares import top_k, with_share

TOP_K = 10
DURATION_BUCKET_SECONDS = 300
LONG_TRIP_SECONDS = 7200


def _duration() -> F.Column:
    return seconds_diff("started_at_utc", "ended_at_utc")


def _distance() -> F.Column:
    return haversine_km("start_lat", "start_lng", "end_lat", "end_lng")


def _is_code(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def trips_by_local_hour(trips: DataFrame) -> DataFrame:
    """Trips per local start hour, weekday versus weekend, with mean duration and share."""
    dow = F.dayofweek("started_at") - 1
    hourly = (
        trips.filter(F.col("started_at").isNotNull())
        .groupBy(F.hour("started_at").cast("int").alias("local_hour"), dow.isin(0, 6).alias("is_weekend"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(_duration().cast("double")).alias("avg_duration_sec"))
    )
    return with_share(hourly, "trips", "share")


def station_departures_arrivals(trips: DataFrame) -> DataFrame:
    """One row per trip end with a code: code and direction ('departures' or 'arrivals')."""
    ends = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("code"), F.lit("departures").alias("direction")),
                F.struct(F.col("end_station_id").alias("code"), F.lit("arrivals").alias("direction")),
            )
        )
    )
    return ends.filter(_is_code("code"))


def unique_current_names(dim_station: DataFrame) -> DataFrame:
    """Current station name per short name, NULL when several current stations share it."""
    return (
        dim_station.filter("is_current")
        .groupBy(F.col("short_name").alias("code"))
        .agg(F.count(F.lit(1)).alias("_n"), F.first("station_name").alias("_name"))
        .select("code", F.when(F.col("_n") == 1, F.col("_name")).alias("station_name"))
    )


def top_stations(trips: DataFrame, dim_station: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k busiest codes by departures and by arrivals, with their current station name."""
    counts = station_departures_arrivals(trips).groupBy("direction", "code").agg(F.count(F.lit(1)).alias("trips"))
    ranked = top_k(counts, k, [F.desc("trips"), F.asc("code")], by=["direction"])
    named = ranked.join(unique_current_names(dim_station), "code", "left")
    return named.select("direction", "rank", "code", "trips", "station_name")


def top_routes(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent start-to-end code routes with mean duration and distance."""
    routes = (
        trips.filter(_is_code("start_station_id") & _is_code("end_station_id"))
        .groupBy(F.col("start_station_id").alias("start_code"), F.col("end_station_id").alias("end_code"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(_duration().cast("double")).alias("avg_duration_sec"),
            F.avg(_distance()).alias("avg_distance_km"),
        )
    )
    ranked = top_k(routes, k, [F.desc("trips"), F.asc("start_code"), F.asc("end_code")])
    return ranked.select("rank", "start_code", "end_code", "trips", "avg_duration_sec", "avg_distance_km")


def rider_bike_mix(trips: DataFrame) -> DataFrame:
    """Monthly trips per rider and bike type, share of the month and mean duration."""
    mix = (
        trips.filter(F.col("started_at").isNotNull())
        .groupBy(
            F.trunc(F.to_date("started_at"), "month").alias("month"),
            F.col("member_casual").alias("member_type"),
            "rideable_type",
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(_duration().cast("double")).alias("avg_duration_sec"))
    )
    return with_share(mix, "trips", "share_of_month", by=["month"]).select(
        "month", "member_type", "rideable_type", "trips", "share_of_month", "avg_duration_sec"
    )


def trip_growth(trips: DataFrame) -> DataFrame:
    """Trips per local month (empty months included) and growth over the previous month."""
    monthly = (
        trips.filter(F.col("started_at").isNotNull())
        .groupBy(F.trunc(F.to_date("started_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(monthly, "month", "left").select("month", F.coalesce("trips", F.lit(0)).alias("trips"))
    prev = filled.select(F.add_months("month", 1).alias("month"), F.col("trips").alias("prev_trips"))
    grown = filled.join(prev, "month", "left")
    growth = F.when(
        F.col("prev_trips") != 0, F.lit(100.0) * (F.col("trips") - F.col("prev_trips")) / F.col("prev_trips")
    )
    return grown.select("month", F.col("trips").cast("bigint"), F.col("prev_trips").cast("bigint"), growth.alias("growth_pct"))


def busiest_days(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k local dates with most trips, ties to the earlier date."""
    daily = (
        trips.filter(F.col("started_at").isNotNull())
        .groupBy(F.to_date("started_at").alias("local_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    ranked = top_k(daily, k, [F.desc("trips"), F.asc("local_date")])
    return ranked.select("rank", "local_date", "trips", F.date_format("local_date", "EEEE").alias("day_name"))


def daily_trip_kpis(trips: DataFrame) -> DataFrame:
    """Per local start date: trips, mean duration, member and e-bike shares, start stations, distance."""
    n = F.count(F.lit(1))
    return (
        trips.filter(F.col("started_at").isNotNull())
        .groupBy(F.to_date("started_at").alias("local_date"))
        .agg(
            n.alias("trips"),
            F.avg(_duration().cast("double")).alias("avg_duration_sec"),
            (F.count_if(F.col("member_casual") == "member") / n).alias("member_share"),
            (F.count_if(F.col("rideable_type") == "electric_bike") / n).alias("electric_share"),
            F.count_distinct(F.when(_is_code("start_station_id"), F.col("start_station_id"))).alias("start_stations"),
            F.coalesce(F.sum(_distance()), F.lit(0.0)).alias("total_distance_km"),
        )
    )


def station_daily_usage(trips: DataFrame) -> DataFrame:
    """Departures (local start date) and arrivals (local end date) per code and day, and net flow."""
    ends = trips.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("code"),
                    F.to_date("started_at").alias("local_date"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_id").alias("code"),
                    F.to_date("ended_at").alias("local_date"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        )
    ).filter(_is_code("code") & F.col("local_date").isNotNull())
    usage = ends.groupBy("code", "local_date").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    return usage.withColumn("net", F.col("arrivals") - F.col("departures"))


def duration_distribution(trips: DataFrame) -> DataFrame:
    """Trips per rider type and five-minute duration bucket (24 = two hours or more, -1 = negative)."""
    d = _duration()
    bucket = (
        F.when(d < 0, F.lit(-1))
        .when(d >= LONG_TRIP_SECONDS, F.lit(LONG_TRIP_SECONDS // DURATION_BUCKET_SECONDS))
        .otherwise(F.floor(d / DURATION_BUCKET_SECONDS))
        .cast("int")
    )
    return (
        trips.filter(d.isNotNull())
        .groupBy(F.col("member_casual").alias("member_type"), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("member_type", "bucket", (F.col("bucket") * 5).cast("int").alias("bucket_start_min"), "trips")
    )


def approx_daily_distinct_rides(bronze: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Bronze rows and approximate distinct rides per local start date.

    HyperLogLog++ sketches merge across tasks, so a date's repeated loads never
    meet in one task; at this relative standard deviation small dates are
    counted exactly by the sketch's sparse form.
    """
    return (
        bronze.filter(F.col("started_at").isNotNull())
        .groupBy(F.to_date("started_at").alias("local_date"))
        .agg(F.count(F.lit(1)).alias("bronze_rows"), F.approx_count_distinct("ride_id", rsd).alias("est_rides"))
    )


def route_heavy_hitters(trips: DataFrame, phi: float = 0.001) -> DataFrame:
    """Routes with at least ``phi`` of all staged trips.

    Route counts are combined on the map side, so the shuffle carries one row
    per route and task; the counts are exact, which satisfies any recall and
    count-error bound.
    """
    routes = trips.filter(_is_code("start_station_id") & _is_code("end_station_id"))
    counts = routes.groupBy(F.col("start_station_id").alias("start_code"), F.col("end_station_id").alias("end_code")).agg(
        F.count(F.lit(1)).alias("est_trips")
    )
    total = trips.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(0))
    kept = counts.withColumn("_one", F.lit(0)).join(F.broadcast(total), "_one")
    return kept.filter(F.col("est_trips") >= F.lit(phi) * F.col("_n")).select("start_code", "end_code", "est_trips")


def approx_station_duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and p90 duration per start code."""
    d = _duration()
    q = F.percentile_approx(d, [0.5, 0.9], accuracy)
    return (
        trips.filter(d.isNotNull() & _is_code("start_station_id"))
        .groupBy(F.col("start_station_id").alias("code"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("code", "n", F.col("q")[0].alias("p50_sec"), F.col("q")[1].alias("p90_sec"))
    )


# Reference SQL (DuckDB, raw tables as views) for per-code daily usage; it stages trips first.
STATION_DAILY_USAGE_SQL = """
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ride_id
      ORDER BY _ingested_at DESC, _batch_id DESC NULLS LAST, rideable_type DESC NULLS LAST,
        started_at DESC NULLS LAST, ended_at DESC NULLS LAST, start_station_name DESC NULLS LAST,
        start_station_id DESC NULLS LAST, end_station_name DESC NULLS LAST, end_station_id DESC NULLS LAST,
        start_lat DESC NULLS LAST, start_lng DESC NULLS LAST, end_lat DESC NULLS LAST, end_lng DESC NULLS LAST,
        member_casual DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
    FROM trip_rows) WHERE rn = 1
), ends AS (
  SELECT start_station_id AS code, CAST(started_at AS DATE) AS local_date, 1 AS dep, 0 AS arr FROM staged
  UNION ALL
  SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM staged
)
SELECT code, local_date, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net
FROM ends WHERE code IS NOT NULL AND code <> '' AND local_date IS NOT NULL
GROUP BY code, local_date
"""
