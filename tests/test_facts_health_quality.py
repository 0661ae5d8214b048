import datetime as dt

from pyspark.sql import functions as F

from spokes.plans import health, quality
from spokes.plans.builds import build_gold
from spokes.plans.facts import fct_trip
from spokes.plans.lakehouse import Lakehouse
from spokes.plans.stations import build_history, dim_station
from spokes.plans.staging import stage_trips
from spokes.schemas import BRONZE_STATUS_SCHEMA, BRONZE_TRIP_SCHEMA, CHECK_RESULT_SCHEMA, STATION_INFO_SCHEMA

T = dt.datetime(2024, 1, 1, 0, 0, 0)


def stations(spark):
    rows = [
        ("s1", "A1", "One", 40.7, -74.0, 10, T, "b1"),
        ("s2", "DUP", "Two", 40.7, -74.0, 10, T, "b1"),
        ("s3", "DUP", "Three", 40.7, -74.0, 10, T, "b1"),
        ("s4", "", "Empty code", 40.7, -74.0, 10, T, "b1"),
    ]
    return dim_station(build_history(spark.createDataFrame(rows, STATION_INFO_SCHEMA)))


def trips(spark):
    start = dt.datetime(2024, 1, 7, 20, 0, 0)  # a Sunday evening in New York
    rows = [
        ("R1", "classic_bike", start, start + dt.timedelta(minutes=5), "a", "A1", "b", "ZZZ", 40.7, -74.0, None, None, "member", "f", T, "b"),
        ("R2", "classic_bike", start, start + dt.timedelta(minutes=5), "a", "DUP", "b", "", 40.7, -74.0, 40.7, -74.0, "member", "f", T, "b"),
    ]
    return stage_trips(spark.createDataFrame(rows, BRONZE_TRIP_SCHEMA))


def test_trip_fact_keys(spark):
    dim = stations(spark)
    fact = fct_trip(trips(spark), dim, 4)
    r1 = fact.filter(F.col("ride_id") == "R1").collect()
    assert len(r1) == 1 and r1[0]["start_station_key"] is not None and r1[0]["end_station_key"] is None
    assert r1[0]["start_date_key"] == 20240108 and r1[0]["start_time_key"] == 1
    assert r1[0]["distance_km"] is None and r1[0]["trip_duration_sec"] == 300
    r2 = fact.filter(F.col("ride_id") == "R2").collect()
    assert len(r2) == 2 and all(r["end_station_key"] is None for r in r2)
    dup = quality.duplicate_values({**{m: fact for m in ["fct_trip"]}, **_other_models(spark, dim)})
    assert dup.filter(F.col("model") == "fct_trip").collect()[0]["value"] == "R2"


def _other_models(spark, dim):
    empty = spark.createDataFrame([], "x int")
    t = trips(spark)
    return {
        "stage_trips": t,
        "dim_date": spark.createDataFrame([], "date_key int, date_day date"),
        "dim_station": dim,
        "dim_time": spark.range(24).select(F.col("id").cast("int").alias("time_key")),
        "dim_member_type": t.select(F.col("member_casual").alias("member_type")).distinct(),
        "dim_rideable_type": t.select("rideable_type").distinct(),
        "unused": empty,
    }


def test_percentile_interpolates(spark):
    now = dt.datetime(2025, 3, 31, 4, 0, 0)
    obs = now - dt.timedelta(minutes=10)
    rows = [(obs, float(v)) for v in (1, 2, 3, 10)] + [(now - dt.timedelta(hours=2), 99.0), (now + dt.timedelta(hours=1), None)]
    fact = spark.createDataFrame(rows, "observed_at_utc timestamp_ntz, ingestion_lag_minutes double")
    r = health.trailing_lag_stats(fact, now).collect()[0]
    assert abs(r["p95_ingestion_lag_minutes"] - 8.95) < 1e-9
    assert r["max_ingestion_lag_minutes"] == 10.0 and r["station_observations_last_hour"] == 5


def test_cold_start_summary(spark):
    empty = spark.createDataFrame([], CHECK_RESULT_SCHEMA)
    r = health.latest_run_summary(empty).collect()
    assert len(r) == 1 and r[0]["invocation_id"] is None and r[0]["tests_total"] == 0 and r[0]["test_error_rate"] is None


def test_latest_run_counts(spark):
    t1, t2 = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)
    rows = [
        ("old", "a", "fail", 1, "", 0.1, t1),
        ("new", "a", "pass", 0, "", 0.1, t2),
        ("new", "b", "warn", 1, "", 0.1, t2),
        ("new", "c", "error", 1, "", 0.1, t2),
        ("new", "d", "skipped", 0, "", 0.1, t2),
        ("new", "e", "fail", 2, "", 0.1, t2),
        ("new", "f", "pass", 0, "", 0.1, t2),
    ]
    r = health.latest_run_summary(spark.createDataFrame(rows, CHECK_RESULT_SCHEMA)).collect()[0]
    assert (r["invocation_id"], r["tests_total"], r["tests_passed"], r["tests_warned"], r["tests_failed"]) == ("new", 6, 2, 1, 2)
    assert r["test_error_rate"] == 0.3333


def test_freshness_grades(spark):
    now = dt.datetime(2025, 3, 31, 9, 0, 0)
    for minutes, status in ((10, "pass"), (20, "warn"), (61, "error"), (-5, "pass")):
        df = spark.createDataFrame([(now - dt.timedelta(minutes=minutes),)], "_ingested_at timestamp_ntz")
        assert health.source_freshness(df, now).collect()[0]["status"] == status
    empty = spark.createDataFrame([], "_ingested_at timestamp_ntz")
    assert health.source_freshness(empty, now).collect()[0]["status"] == "error"


def test_null_passes_all_but_not_null(spark):
    df = spark.createDataFrame([(None, None)], "num_bikes_available bigint, station_id string")
    checks = [c for c in quality.NOT_NULL_CHECKS + quality.EXPRESSION_CHECKS if c.model == "stage_station_status" and c.name != "observed_at_utc"]
    counts = {r["name"]: r["failures"] for r in quality.row_check_counts({"stage_station_status": df}, checks).collect()}
    assert counts == {"station_id": 1, "bikes_nonnegative": 0}


def test_match_rate_threshold(spark):
    dim = stations(spark)
    for matched, status in ((19, "pass"), (18, "fail")):
        codes = ["A1"] * 0 + [f"U{i}" for i in range(20 - matched)]
        dim_rows = spark.createDataFrame(
            [(f"k{i}", f"s{i}", f"C{i}", "n", 0.0, 0.0, 1, T, None, True) for i in range(matched)],
            dim.schema,
        )
        trips_df = spark.createDataFrame([(f"C{i}", "") for i in range(matched)] + [(c, None) for c in codes], "start_station_id string, end_station_id string")
        r = quality.xref_match_rate(trips_df, dim_rows, matched).collect()[0]
        assert r["codes"] == 20 and r["matched"] == matched and r["status"] == status


def test_gold_build_runs_each_check_once(spark, scratch, monkeypatch):
    trip = ("R1", "Odd bike", T, T + dt.timedelta(minutes=5), "a", "A1", "b", "A1", 40.7, -74.0, 40.8, -74.0, "member", "f", T, "b")
    tables = {  # rows made up for the test
        "trip_rows": ([trip], BRONZE_TRIP_SCHEMA),
        "status_rows": ([("s1", 3, 0, 7, 0, 1, 1, 1, 1704067200, 1, T, "b")], BRONZE_STATUS_SCHEMA),
        "station_info": ([("s1", "A1", "One", 40.7, -74.0, 10, T, "b1")], STATION_INFO_SCHEMA),
        "check_results": ([], CHECK_RESULT_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    lake = Lakehouse.open(spark, scratch)
    expected = quality.outcome_rows(quality.check_outcomes(lake.models())).select("test_name", "status").collect()
    passes, count = [], quality.accepted_value_violations
    monkeypatch.setattr(quality, "accepted_value_violations", lambda trips: passes.append(trips) or count(trips))
    built = build_gold(lake).collect()
    assert len(passes) == 1
    assert sorted(built) == sorted([*expected, ("silver_gate", "closed")]) and len(built) == 38
