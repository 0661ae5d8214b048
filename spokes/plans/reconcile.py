"""Station code cross-reference, fallback matching, quarantine and load reconciliation."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from spokes.functions import haversine_km, truncate_seconds
from spokes.operators.joins import small_side
from spokes.plans.quality import ACCEPTED_VALUES

FALLBACK_RADIUS_KM = 0.5
_SPACES = re.compile(r"\s+")


def normalize_name(name: str | None) -> str | None:
    """Unicode NFKC, lower case, trimmed, runs of white space as one space."""
    if name is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFKC", name).lower().strip())


@pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """Vectorised ``normalize_name`` for a column of station names."""
    return names.map(normalize_name, na_action="ignore")


def code_usage(trips: DataFrame) -> DataFrame:
    """Per non-NULL, non-empty code: trips starting and ending there."""
    ends = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("code"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                F.struct(F.col("end_station_id").alias("code"), F.lit(0).alias("s"), F.lit(1).alias("e")),
            )
        )
    ).filter(F.col("code").isNotNull() & (F.col("code") != ""))
    return ends.groupBy("code").agg(
        F.sum("s").cast("bigint").alias("start_trips"), F.sum("e").cast("bigint").alias("end_trips")
    )


def station_xref(trips: DataFrame, dim_station: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Every trip code with its number of current short-name matches and trip volumes."""
    matches = small_side(
        dim_station.filter("is_current")
        .groupBy(F.col("short_name").alias("_code"))
        .agg(F.count(F.lit(1)).alias("_matches")),
        station_rows,
    )
    joined = code_usage(trips).join(matches, F.col("code") == F.col("_code"), "left")
    n = F.coalesce(F.col("_matches"), F.lit(0)).cast("bigint")
    return joined.select("code", n.alias("current_matches"), (n > 0).alias("is_matched"), "start_trips", "end_trips")


def fallback_station_match(
    trips: DataFrame, xref: DataFrame, dim_station: DataFrame, radius_km: float = FALLBACK_RADIUS_KM
) -> DataFrame:
    """For unmatched codes, the nearest current station with the same normalised name within the radius.

    A code's name is its most frequent trip station name (ties to the smallest)
    and its position the mean of the non-NULL trip coordinates at that end.
    Names are normalised only for the unmatched codes and the current
    stations, both small, and candidates meet through an equi-join on the
    normalised name.
    """
    unmatched = xref.filter(~F.col("is_matched")).select(F.col("code").alias("_code"))
    ends = trips.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("code"),
                    F.col("start_station_name").alias("name"),
                    F.col("start_lat").alias("lat"),
                    F.col("start_lng").alias("lng"),
                ),
                F.struct(
                    F.col("end_station_id").alias("code"),
                    F.col("end_station_name").alias("name"),
                    F.col("end_lat").alias("lat"),
                    F.col("end_lng").alias("lng"),
                ),
            )
        )
    ).join(F.broadcast(unmatched), F.col("code") == F.col("_code"), "left_semi")
    position = ends.groupBy("code").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    name_counts = (
        ends.filter(F.col("name").isNotNull())
        .groupBy("code", "name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top_name = name_counts.groupBy("code").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("name").alias("name"))).alias("_b")
    ).select("code", F.col("_b.name").alias("trip_name"))
    codes = top_name.join(position, "code").filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    codes = codes.withColumn("_norm", normalized_name("trip_name"))
    stations = dim_station.filter("is_current").select(
        "station_id", "station_key", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"),
        normalized_name("station_name").alias("_norm"),
    )
    cand = codes.join(stations, "_norm").withColumn(
        "distance_km", haversine_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))
    ).filter(F.col("distance_km") <= radius_km)
    best = cand.groupBy("code").agg(F.min(F.struct("distance_km", "station_id", "station_key")).alias("_b"))
    return best.select("code", "_b.station_id", "_b.station_key", "_b.distance_km")


def trip_quarantine(trips: DataFrame) -> DataFrame:
    """One row per staged trip and failed silver rule; trips passing every rule are absent."""
    allowed = {column: values for _, column, values in ACCEPTED_VALUES}
    both = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    reasons = F.array(
        F.when(F.col("started_at").isNull(), F.lit("missing_started_at")),
        F.when(F.col("ended_at").isNull(), F.lit("missing_ended_at")),
        F.when(both & (F.col("ended_at") <= F.col("started_at")), F.lit("not_after_start")),
        F.when(
            F.col("rideable_type").isNotNull() & ~F.col("rideable_type").isin(*allowed["rideable_type"]),
            F.lit("bad_rideable_type"),
        ),
        F.when(
            F.col("member_casual").isNotNull() & ~F.col("member_casual").isin(*allowed["member_casual"]),
            F.lit("bad_member_type"),
        ),
    )
    return trips.select("ride_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


def bronze_silver_reconciliation(bronze: DataFrame, staged: DataFrame) -> DataFrame:
    """Per source file: bronze rows and rides, staged winners, and rows removed by deduplication."""
    b = bronze.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_distinct("ride_id").alias("bronze_rides")
    )
    s = staged.groupBy(F.col("_source_file").alias("source_file")).agg(F.count(F.lit(1)).alias("silver_rows"))
    joined = b.join(s, "source_file", "left")
    silver = F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint")
    return joined.select("source_file", "bronze_rows", "bronze_rides", silver.alias("silver_rows"), (F.col("bronze_rows") - silver).alias("dropped"))


def ingest_rate_per_minute(bronze_status: DataFrame) -> DataFrame:
    """Bronze status rows, distinct stations and batches per minute of ingestion."""
    return bronze_status.groupBy(truncate_seconds("_ingested_at", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("rows_delivered"),
        F.count_distinct("station_id").alias("stations"),
        F.count_distinct("_batch_id").alias("batches"),
    )


def duplicate_delivery_report(bronze_status: DataFrame, staged: DataFrame) -> DataFrame:
    """Per UTC ingestion day: rows delivered, redundant copies and exact repeats.

    Winners are the staged rows, each counted on the day of its own
    ``_ingested_at``; every other delivered row is redundant.
    """
    day = F.to_date("_ingested_at").alias("ingest_date")
    delivered = bronze_status.groupBy(day).agg(F.count(F.lit(1)).alias("delivered"))
    distinct_rows = bronze_status.distinct().groupBy(day).agg(F.count(F.lit(1)).alias("_distinct"))
    winners = staged.groupBy(day).agg(F.count(F.lit(1)).alias("_winners"))
    joined = delivered.join(distinct_rows, "ingest_date").join(winners, "ingest_date", "left")
    return joined.select(
        "ingest_date",
        "delivered",
        (F.col("delivered") - F.coalesce("_winners", F.lit(0))).alias("redundant"),
        (F.col("delivered") - F.col("_distinct")).alias("exact_repeats"),
    )


# Reference SQL (DuckDB, raw tables as views) for bronze status rows per ingestion minute.
INGEST_RATE_SQL = """
SELECT date_trunc('minute', _ingested_at) AS minute_start, count(*) AS rows_delivered,
  count(DISTINCT station_id) AS stations, count(DISTINCT _batch_id) AS batches
FROM status_rows GROUP BY 1
"""
