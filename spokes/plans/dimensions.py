"""Calendar, hour and degenerate dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions import date_key

DIM_DATE_COLUMNS = ["date_key", "date_day", "year", "month", "day", "day_of_week", "day_name", "is_weekend"]

# Period labels of the hour dimension, as (label, first hour, last hour);
# every other hour is 'madrugada'.
DAY_PERIODS = [("manha", 5, 11), ("tarde", 12, 17), ("noite", 18, 22)]
NIGHT_PERIOD = "madrugada"


def date_bounds(staged_trips: DataFrame, staged_status: DataFrame) -> DataFrame:
    """One row: the earliest and latest UTC date of trip starts, trip ends and observations."""
    trips = staged_trips.select(
        F.least(F.to_date("started_at_utc"), F.to_date("ended_at_utc")).alias("lo"),
        F.greatest(F.to_date("started_at_utc"), F.to_date("ended_at_utc")).alias("hi"),
    )
    obs = staged_status.select(F.to_date("observed_at_utc").alias("lo"), F.to_date("observed_at_utc").alias("hi"))
    return trips.unionByName(obs).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def calendar(days: DataFrame, day: str = "date_day") -> DataFrame:
    """Calendar attributes of a column of dates; Sunday is 0 and Saturday 6."""
    dow = (F.dayofweek(day) - 1).cast("int")
    return days.select(
        date_key(day).alias("date_key"),
        F.col(day).alias("date_day"),
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        F.dayofmonth(day).cast("int").alias("day"),
        dow.alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def dim_date(staged_trips: DataFrame, staged_status: DataFrame) -> DataFrame:
    """One row per UTC day from the earliest to the latest trip or observation date.

    Bounds are a single aggregate row; ``sequence`` fills the gaps.  No dates
    give a NULL sequence and so an empty calendar.
    """
    bounds = date_bounds(staged_trips, staged_status)
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_day"))
    return calendar(days)


def dim_time(spark: SparkSession) -> DataFrame:
    """Hours 0 to 23 with their period of day (UTC hours)."""
    hour = F.col("id").cast("int")
    label = F.lit(NIGHT_PERIOD)
    for name, lo, hi in reversed(DAY_PERIODS):
        label = F.when(hour.between(lo, hi), F.lit(name)).otherwise(label)
    return spark.range(24).select(hour.alias("time_key"), hour.alias("hour_of_day"), label.alias("period_of_day"))


def dim_member_type(staged_trips: DataFrame) -> DataFrame:
    """Distinct rider types, compared exactly; NULL is one row."""
    return staged_trips.select(F.col("member_casual").alias("member_type")).distinct()


def dim_rideable_type(staged_trips: DataFrame) -> DataFrame:
    """Distinct bike types, compared exactly; NULL is one row."""
    return staged_trips.select("rideable_type").distinct()
