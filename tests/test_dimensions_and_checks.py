"""Calendar, type dimensions, relational checks, batch lag and the trip merge on small made-up rows."""

import datetime as dt

from spokes.operators.publish import VersionedTable
from spokes.plans import dimensions, health, quality
from spokes.plans.incremental import merge_trip_fact
from spokes.plans.staging import STAGED_TRIP_COLUMNS

DAY = dt.datetime(2025, 2, 27, 23)


def at(**span):
    return DAY + dt.timedelta(**span)


def test_calendar_spans_trips_and_readings(spark):
    trips = spark.createDataFrame([(at(days=1), at(days=1, hours=2)), (at(days=2), None)], "started_at_utc timestamp_ntz, ended_at_utc timestamp_ntz")
    status = spark.createDataFrame([(DAY,), (None,)], "observed_at_utc timestamp_ntz")
    got = [(r["date_key"], r["day_of_week"], r["day_name"], r["is_weekend"]) for r in dimensions.dim_date(trips, status).orderBy("date_key").collect()]
    assert got == [(20250227, 4, "Thursday", False), (20250228, 5, "Friday", False), (20250301, 6, "Saturday", True)]
    assert dimensions.dim_date(trips.limit(0), status.limit(0)).count() == 0


def test_type_dimensions_keep_null_and_spelling(spark):
    trips = spark.createDataFrame([("member", None), ("Member", "bike"), (None, "bike"), ("member", "bike ")], "member_casual string, rideable_type string")
    assert {r[0] for r in dimensions.dim_member_type(trips).collect()} == {"member", "Member", None}
    assert sorted(str(r[0]) for r in dimensions.dim_rideable_type(trips).collect()) == ["None", "bike", "bike "]


def test_relational_checks(spark):
    dim = spark.createDataFrame(
        [("k1", "pier", 10, True), ("k2", "pier", 10, True), ("k3", "mill", None, True), ("k4", "mill", 5, False)], "station_key string, station_id string, capacity long, is_current boolean"
    )
    trips = spark.createDataFrame([("a", "k1", "gone"), ("b", None, "k4"), ("c", "lost", None)], "ride_id string, start_station_key string, end_station_key string")
    assert {(r["column_name"], r["ride_id"]) for r in quality.orphan_station_keys(trips, dim).collect()} == {("end_station_key", "a"), ("start_station_key", "c")}
    assert [tuple(r) for r in quality.several_current_versions(dim).collect()] == [("pier", 2)]
    readings = [("k1", "pier", 10), ("k1", "pier", 11), ("k1", "pier", -1), ("k3", "mill", 99), ("k3", "mill", -2), (None, "dome", -3), ("k1", "pier", None)]
    status = spark.createDataFrame([(*r, DAY) for r in readings], "station_key string, station_id string, num_bikes_available long, observed_at_utc timestamp_ntz")
    assert sorted(r["num_bikes_available"] for r in quality.over_capacity(status, dim).collect()) == [-2, -1, 11]


def test_batch_lag_against_its_target(spark):
    lags = [("slow", x) for x in (1.0, 2.0, 3.0, 10.0)] + [("fast", 1.0), ("fast", None), ("none", None)]
    got = {r["batch_id"]: r for r in health.batch_lag_slo(spark.createDataFrame(lags, "_batch_id string, ingestion_lag_minutes double")).collect()}
    assert abs(got["slow"]["p95_lag_minutes"] - 8.95) < 1e-9 and got["slow"]["mean_lag_minutes"] == 4.0 and not got["slow"]["meets_slo"]
    assert got["fast"]["observations"] == 2 and got["fast"]["meets_slo"] and got["none"]["p95_lag_minutes"] is None


def test_merge_takes_only_trips_after_the_mark(spark, scratch):
    kinds = {c: "timestamp_ntz" for c in ("started_at", "started_at_utc", "ended_at", "ended_at_utc", "_ingested_at")} | {c: "double" for c in ("start_lat", "start_lng", "end_lat", "end_lng")}

    def staged(*trips):
        rows = [{"ride_id": r, "started_at_utc": start, "ended_at_utc": start + dt.timedelta(minutes=m)} for r, start, m in trips]
        return spark.createDataFrame([tuple(r.get(c) for c in STAGED_TRIP_COLUMNS) for r in rows], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in STAGED_TRIP_COLUMNS))

    dim = spark.createDataFrame([], "station_key string, short_name string, is_current boolean")
    fact = VersionedTable(spark, f"{scratch}/fact", "trip_date")
    merge_trip_fact(fact, staged(("kept", DAY, 5), ("moved", at(minutes=-9), 5), ("mark", at(days=2), 5)), dim, 0)
    before = fact.commit()["folders"]
    later = staged(("kept", DAY, 60), ("moved", at(days=3), 7), ("late", at(days=1), 5), ("mark", at(days=2), 9), ("new", at(days=3), 5))
    merge_trip_fact(fact, later, dim, 0)
    got = {(r["ride_id"], r["trip_date"].day, r["trip_duration_sec"] // 60) for r in fact.read().collect()}
    assert got == {("kept", 27, 5), ("mark", 1, 5), ("moved", 2, 7), ("new", 2, 5)}
    after = fact.commit()["folders"]
    assert {k for k in before if after.get(k) != before[k]} == {"_part=2025-02-27"}
