"""Column lists and schemas of the raw and modelled tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 trip columns of a monthly archive, in archive order.
TRIP_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]
TRIP_STRING_COLUMNS = [
    "ride_id",
    "rideable_type",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "member_casual",
]
TRIP_TIME_COLUMNS = ["started_at", "ended_at"]
TRIP_DOUBLE_COLUMNS = ["start_lat", "start_lng", "end_lat", "end_lng"]
LINEAGE_COLUMNS = ["_source_file", "_ingested_at", "_batch_id"]
BRONZE_TRIP_COLUMNS = TRIP_COLUMNS + LINEAGE_COLUMNS

TRIP_TYPES = {
    **{c: T.StringType() for c in TRIP_STRING_COLUMNS},
    **{c: T.TimestampNTZType() for c in TRIP_TIME_COLUMNS},
    **{c: T.DoubleType() for c in TRIP_DOUBLE_COLUMNS},
}
BRONZE_TRIP_SCHEMA = T.StructType(
    [T.StructField(c, TRIP_TYPES[c]) for c in TRIP_COLUMNS]
    + [
        T.StructField("_source_file", T.StringType()),
        T.StructField("_ingested_at", T.TimestampNTZType()),
        T.StructField("_batch_id", T.StringType()),
    ]
)

# The ten fields of one station-status reading, in feed order.
STATUS_FIELDS = [
    "station_id",
    "num_bikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
    "is_installed",
    "is_renting",
    "is_returning",
    "last_reported",
    "num_ebikes_available",
]
STATUS_FLAG_FIELDS = ["is_installed", "is_renting", "is_returning"]
STATUS_TYPES = {
    "station_id": T.StringType(),
    "num_bikes_available": T.LongType(),
    "num_bikes_disabled": T.LongType(),
    "num_docks_available": T.LongType(),
    "num_docks_disabled": T.LongType(),
    "is_installed": T.IntegerType(),
    "is_renting": T.IntegerType(),
    "is_returning": T.IntegerType(),
    "last_reported": T.LongType(),
    "num_ebikes_available": T.LongType(),
}
BRONZE_STATUS_SCHEMA = T.StructType(
    [T.StructField(c, STATUS_TYPES[c]) for c in STATUS_FIELDS]
    + [T.StructField("_ingested_at", T.TimestampNTZType()), T.StructField("_batch_id", T.StringType())]
)

STATION_FIELDS = ["station_id", "short_name", "name", "lat", "lon", "capacity"]
STATION_TRACKED = ["short_name", "name", "lat", "lon", "capacity"]
STATION_INFO_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("_ingested_at", T.TimestampNTZType()),
        T.StructField("_batch_id", T.StringType()),
    ]
)

MANIFEST_COLUMNS = [
    "source_key",
    "source_url",
    "etag",
    "size_bytes",
    "row_count",
    "status",
    "batch_id",
    "ingested_at",
]
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_key", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("invocation_id", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("execution_time", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)
