import datetime as dt

from spokes.operators.latest import IS_EARLIER, IS_LATEST, latest_per_id, latest_per_key
from spokes.plans.staging import observation_gaps, stage_station_status, stage_trips, stage_trips_twice
from spokes.schemas import BRONZE_STATUS_SCHEMA, BRONZE_TRIP_SCHEMA


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def trip(ride, ended, ingested, batch, rideable="classic_bike", source="f1"):
    return (
        ride, rideable, ts("2024-09-01 08:00:00"), ts(ended), "A", "S1", "B", "S2",
        40.7, -74.0, 40.71, -74.01, "member", source, ts(ingested), batch,
    )


def test_latest_copy_wins_and_ties_are_stable(spark):
    rows = [
        trip("R1", "2024-09-01 08:10:00", "2024-10-01 00:00:00", "b1"),
        trip("R1", "2024-09-01 08:20:00", "2024-10-02 00:00:00", "b2"),
        trip("R2", "2024-09-01 08:10:00", "2024-10-01 00:00:00", "b1", rideable="electric_bike"),
        trip("R2", "2024-09-01 08:10:00", "2024-10-01 00:00:00", "b1", rideable="classic_bike"),
        trip("R2", "2024-09-01 08:10:00", "2024-10-01 00:00:00", "b1", rideable=None),
    ]
    staged = {r["ride_id"]: r for r in stage_trips(spark.createDataFrame(rows, BRONZE_TRIP_SCHEMA)).collect()}
    assert staged["R1"]["ended_at"] == ts("2024-09-01 08:20:00") and staged["R1"]["_batch_id"] == "b2"
    # Equal ingestion time and batch: the greatest remaining column decides.
    assert staged["R2"]["rideable_type"] == "electric_bike"
    assert staged["R1"]["started_at_utc"] == ts("2024-09-01 12:00:00")


def test_latest_per_key_keeps_null_key_as_one_group(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), ("k", 1, "c")], "k string, o int, v string")
    out = sorted((r["k"] or "", r["v"]) for r in latest_per_key(df, ["k"], ["o"]).collect())
    assert out == [("", "b"), ("k", "c")]


def test_latest_per_id_equals_latest_per_key_for_large_small_and_null_keys(spark):
    rows = [("large", i % 700, str(i)) for i in range(3000)] + [(None, i, "n") for i in range(9)]
    rows += [(f"k{i % 2000}", i % 7, str(i)) for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = latest_per_id(df, "k", ["o"], task_rows=500)
    assert sorted(map(str, got.collect())) == sorted(map(str, latest_per_key(df, ["k"], ["o"]).collect()))


def test_rides_are_dealt_before_they_are_sorted(spark, capsys):
    rows = [trip(f"R{i}", "2024-09-01 08:10:00", "2024-10-01 00:00:00", "b1") for i in range(20)]
    stage_trips(spark.createDataFrame(rows, BRONZE_TRIP_SCHEMA)).explain()
    plan = capsys.readouterr().out.splitlines()
    dealt = [i for i, line in enumerate(plan) if "REPARTITION_BY_NUM" in line]
    assert dealt and "Sort" not in plan[dealt[0] + 1]


def status(station, reported, ingested, batch, bikes=5, installed=1):
    return (station, bikes, 0, 10, 0, installed, 1, 1, reported, None, ts(ingested), batch)


def test_redelivery_wins_and_flags_type(spark):
    rows = [
        status("s", 100, "2025-03-01 00:01:00", "b1", bikes=5),
        status("s", 100, "2025-03-01 05:00:00", "b9", bikes=7, installed=2),
        status("s", None, "2025-03-01 00:02:00", "b1"),
        status("s", None, "2025-03-01 00:03:00", "b2"),
    ]
    staged = stage_station_status(spark.createDataFrame(rows, BRONZE_STATUS_SCHEMA)).collect()
    assert len(staged) == 2
    timed = [r for r in staged if r["observed_at_utc"] is not None][0]
    assert timed["num_bikes_available"] == 7 and timed["is_installed"] is False
    untimed = [r for r in staged if r["observed_at_utc"] is None][0]
    assert untimed["_batch_id"] == "b2"


def test_gaps_with_late_row(spark):
    base = 1_700_000_000
    rows = [
        status("s", base, "2025-03-01 00:00:00", "b1"),
        status("s", base + 600, "2025-03-01 00:10:00", "b1"),
        status("s", base + 240, "2025-03-01 03:00:00", "b2"),
        status("s", None, "2025-03-01 00:00:00", "b1"),
        status("t", base + 86400, "2025-03-02 00:00:00", "b1"),
        status("t", base + 86400 + 90, "2025-03-02 00:00:00", "b1"),
    ]
    staged = stage_station_status(spark.createDataFrame(rows, BRONZE_STATUS_SCHEMA))
    gaps = {(r[0], r[1]): r[2] for r in observation_gaps(staged).collect()}
    s0 = dt.datetime(2023, 11, 14, 22, 13, 20)
    assert gaps[("s", s0)] is None
    assert gaps[("s", s0 + dt.timedelta(seconds=240))] == 4.0
    assert gaps[("s", s0 + dt.timedelta(seconds=600))] == 6.0
    assert gaps[("s", None)] is None
    assert gaps[("t", s0 + dt.timedelta(days=1, seconds=90))] == 1.5


def test_gaps_cross_midnight(spark):
    midnight = 1_700_006_400  # 2023-11-15 00:00:00 UTC
    rows = [status("s", midnight - 60, "2025-03-01 00:00:00", "b1"), status("s", midnight + 60, "2025-03-01 00:00:00", "b1")]
    staged = stage_station_status(spark.createDataFrame(rows, BRONZE_STATUS_SCHEMA))
    gaps = sorted((r[1], r[2]) for r in observation_gaps(staged).collect())
    assert gaps[0][1] is None and gaps[1][1] == 2.0


def test_one_pass_stages_trips_as_of_a_cutoff_and_as_of_now(spark, capsys):
    old, new = "2024-10-01 00:00:00", "2024-11-01 00:00:00"
    rows = [
        trip("only_old", "2024-09-01 08:10:00", old, "b1"),
        trip("only_new", "2024-09-01 08:10:00", new, "b2"),
        trip("corrected", "2024-09-01 08:10:00", old, "b1"),
        trip("corrected", "2024-09-01 08:20:00", old, "b1"),
        trip("corrected", "2024-09-01 08:15:00", new, "b2"),
        trip("repeated", None, old, "b1"),
        trip("repeated", None, old, "b1"),
    ]
    rows += [trip("large", f"2024-09-01 08:10:{i % 60:02d}", (old, new)[i % 2], "b1") for i in range(500)]
    bronze = spark.createDataFrame(rows, BRONZE_TRIP_SCHEMA)
    both = stage_trips_twice(bronze, ts("2024-10-15 00:00:00"))
    for flag, copies in ((IS_EARLIER, bronze.filter("_batch_id = 'b1' and _ingested_at < '2024-10-15'")), (IS_LATEST, bronze)):
        assert sorted(map(str, both.filter(flag).drop(IS_EARLIER, IS_LATEST).collect())) == sorted(map(str, stage_trips(copies).collect()))
    assert both.count() == 7  # the corrected and the large ride have two states
    capsys.readouterr()
    both.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 1
