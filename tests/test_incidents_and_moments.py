"""Incidents, the ingestion audit, dead letters, repairs and time joins on small rows against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokes.operators.intervals import with_reading_at
from spokes.operators.publish import Release, VersionedTable
from spokes.operators.quantiles import exact_percentile
from spokes.plans import dead_letters, station_moments, trip_repair
from spokes.plans.audits import check_incidents, ingest_audit
from spokes.plans.facts import FCT_TRIP_COLUMNS
from spokes.streaming.runner import MESSAGE_SCHEMA

DAY = dt.datetime(2025, 1, 1)


def at(**span):
    return DAY + dt.timedelta(**span)


def test_incidents_equal_a_plain_walk(spark):
    pick = random.Random(1)
    rows = [(f"run{k:03}", f"check{pick.randrange(4)}", pick.choice(["pass", "warn", "fail", "error", "skipped", "Fail"]), pick.randrange(9), at(hours=k // 2)) for k in range(300)]
    want, open_now = [], {}
    for run, name, status, failures, time in sorted(rows, key=lambda r: (r[4], r[0])):
        if status in ("fail", "error"):
            if name not in open_now:
                open_now[name] = [name, run, time, time, 0, 0, None]
                want.append(open_now[name])
            found = open_now[name]
            found[3], found[4], found[5] = time, found[4] + 1, max(found[5], failures)
        elif status in ("pass", "warn") and name in open_now:
            open_now.pop(name)[6] = time
    table = spark.createDataFrame(rows, "invocation_id string, test_name string, status string, failures long, recorded_at timestamp_ntz")
    assert sorted(map(tuple, check_incidents(table).collect()), key=str) == sorted(map(tuple, want), key=str)


def test_audit_names_the_first_fault(spark):
    manifest = [("ok", "loaded", 2), ("none", "loaded", 5), ("late", "downloaded", None), ("half", "downloaded", 1), ("twice", "loaded", 1), ("short", "loaded", 3), ("blank", "loaded", None)]
    bronze = [("ok", "a")] * 2 + [("half", "a"), ("twice", "a"), ("twice", "b"), ("short", "a"), ("blank", "a"), ("stray", "a")]
    got = ingest_audit(
        spark.createDataFrame(manifest, "source_key string, status string, row_count long"),
        spark.createDataFrame([(f, b, DAY) for f, b in bronze], "_source_file string, _batch_id string, _ingested_at timestamp_ntz"),
    ).collect()
    assert {r["source_file"]: r["finding"] for r in got} == {
        "ok": "ok", "none": "lost", "late": "pending", "half": "unfinished", "twice": "repeated", "short": "miscounted", "blank": "miscounted", "stray": "unrecorded"
    }
    assert sum(r["bronze_rows"] for r in got) == len(bronze)


def test_drained_letters_leave_the_queue_once(spark, scratch):
    # Made-up deliveries; one id has a valid and an unusable payload, one letter came twice.
    rows = [("a", DAY, 1, ""), ("a", DAY, 1, '{"station_id": "x", "last_reported": 1}'), ("b", DAY, 1, "[]"), ("b", DAY, 1, "[]"), ("c", at(days=1), 1, "x")]
    letters = dead_letters.dead_letters(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    archive = VersionedTable(spark, f"{scratch}/archive")
    shown = dead_letters.peek(dead_letters.waiting_letters(letters, archive), 2).collect()
    assert [(r["message_id"], r["waiting"]) for r in shown] == [("a", 4), ("b", 4)]
    for _ in range(2):
        drained = dead_letters.drain(letters, archive).collect()
        assert Counter(r["data"] for r in drained) == {"": 1, "[]": 2, "x": 1}
        assert dead_letters.peek(dead_letters.waiting_letters(letters, archive), 2).count() == 0
    more = dead_letters.dead_letters(spark.createDataFrame([*rows, rows[2]], MESSAGE_SCHEMA))
    assert [r["data"] for r in dead_letters.waiting_letters(more, archive).collect()] == ["[]"]


def test_repaired_fact_equals_the_truth(spark, scratch):
    schema = ", ".join(f"{c} {'date' if c == 'trip_date' else 'string'}" for c in FCT_TRIP_COLUMNS)

    def trips(*rows):
        return spark.createDataFrame([(r, d and (DAY + dt.timedelta(days=d)).date(), *[None] * 2, a, b, *[None] * 8) for r, d, a, b in rows], schema)

    same = [("same", 1, "k", None), ("two", 2, "k", "k"), ("two", 2, "k", "m")]
    old = VersionedTable(spark, f"{scratch}/old", "trip_date")
    new = VersionedTable(spark, f"{scratch}/new", "trip_date")
    old.publish(trips(*same, ("swap", 3, "k", None), ("moved", 4, "k", "k"), ("fewer", 5, "k", "k"), ("kept", 9, None, None)))
    new.publish(trips(*same[::-1], ("swap", 3, None, "k"), ("moved", 6, "k", "k"), ("fewer", 5, "k", "k"), ("fewer", 5, "k", "k"), ("late", 7, "k", "k"), ("kept", 9, None, None)))
    found = trip_repair.differing_trips(old.read(), new.read())
    day = {r["ride_id"]: (r["problem"], r["old_trip_date"] and r["old_trip_date"].day, r["new_trip_date"].day) for r in found.collect()}
    assert day == {"swap": ("outdated", 4, 4), "moved": ("outdated", 5, 7), "fewer": ("outdated", 6, 6), "late": ("missing", None, 8)}
    copy = VersionedTable(spark, f"{scratch}/copy", "trip_date")
    copy.start_from(old)
    trip_repair.repair_trip_fact(copy, new, found)
    assert trip_repair.differing_trips(copy.read(), new.read()).count() == 0
    assert copy.read().exceptAll(new.read()).count() == 0 and old.read().count() == 7
    assert "old" in copy.commit()["folders"]["_part=2025-01-10"]  # an untouched date keeps its files


@pytest.mark.parametrize("bin_seconds", [1800, 21600])
def test_reading_at_an_event_equals_a_plain_search(spark, bin_seconds):
    pick = random.Random(2)
    readings = list({(pick.choice(["a", "b", None]), at(minutes=pick.randrange(2000))): None for _ in range(200)})
    events = [(k, pick.choice(["a", "b", "c", None]), pick.choice([None, *[at(minutes=pick.randrange(2000), seconds=pick.randrange(2))] * 9])) for k in range(300)]
    got = with_reading_at(
        spark.createDataFrame(events, "id long, s string, t timestamp_ntz"), spark.createDataFrame(readings, "s string, r timestamp_ntz"), "s", "t", "r", 1800, bin_seconds
    )

    def plain(station, time):
        known = [r for s, r in readings if time and station and s == station and r <= time]
        return max(known) if known and time - max(known) < dt.timedelta(minutes=30) else None

    assert {r["id"]: r["reading"] and r["reading"]["r"] for r in got.collect()} == {i: plain(s, t) for i, s, t in events}


def test_turnover_uses_the_code_and_capacity_of_the_time(spark):
    versions = [("pier", "A", 10, at(days=0), at(days=41)), ("pier", "B", 20, at(days=41), None), ("mill", "A", 5, at(days=50), None), ("dome", "A", None, at(days=70), None)]
    dim = spark.createDataFrame(versions, "station_id string, short_name string, capacity long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    starts = [("A", -1), ("A", 0), ("A", 40), ("B", 40), ("A", 45), ("B", 41), ("B", 60), ("A", 55), ("A", 75), (None, 5), ("", 5)]
    trips = spark.createDataFrame([(c, at(days=d)) for c, d in starts], "start_station_id string, started_at_utc timestamp_ntz")
    got = {(r["station_id"], r["month"].month): (r["departures"], round(r["dock_days"], 6)) for r in station_moments.station_dock_turnover(trips, dim).collect()}
    # January has 31 days, February 28; from day 70 two stations share code A.
    want = defaultdict(lambda: (0, 0.0)) | {
        ("pier", 1): (1, 310.0), ("pier", 2): (2, 10 * 10.0 + 20 * 18.0), ("pier", 3): (1, 620.0), ("mill", 2): (1, 45.0), ("mill", 3): (0, 155.0),
    }
    assert got == dict(want)


def test_lost_departures_by_hour(spark):
    stations = [("s", "S", True), ("twin1", "T", True), ("twin2", "T", True), ("blank", "", True)]
    # Station s has bikes until 10:50, is empty until 11:10, unknown until 11:20 and then stocked for the 30 minutes a reading may hold.
    status = [(n, at(hours=10, minutes=m), bikes, 5) for n in ("s", "twin1", "blank") for m, bikes in ((30, 2), (50, 0), (70, -1), (80, 4), (170, 4))]
    trips = [("S", at(hours=10, minutes=m)) for m in (29, 30, 49, 50, 75, 80, 109, 110, 170, 180)] + [("T", at(hours=10, minutes=31)), ("", at(hours=10, minutes=31)), (None, None)]
    got = station_moments.unserved_departures(
        spark.createDataFrame(trips, "start_station_id string, started_at_utc timestamp_ntz"),
        spark.createDataFrame(status, "station_id string, observed_at_utc timestamp_ntz, num_bikes_available long, num_docks_available long"),
        spark.createDataFrame(stations, "station_id string, short_name string, is_current boolean"),
    ).collect()
    want = [("s", 10, 10.0, 20.0, 2, 1.0), ("s", 11, 10.0, 30.0, 2, 10.0 * 2 / 30)]
    assert sorted(tuple(r[c] for c in ("station_id", "hour_of_day", "empty_minutes", "stocked_minutes", "departures", "unserved_departures")) for r in got) == want


def test_percentiles_equal_sorted_values(spark):
    pick = random.Random(3)
    rows = [(key, pick.choice([None, -0.5, 3.0, pick.uniform(-2, 9)])) for key in ("a", "b", None) for _ in range(200)] + [("one", 7.25), ("none", None)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key] += [] if value is None else [value]
    for share in (0.0, 0.5, 0.95, 1.0):
        got = {r["k"]: r["percentile"] for r in exact_percentile(spark.createDataFrame(rows, "k string, v double"), "k", "v", share).collect()}
        assert got == pytest.approx({k: np.percentile(v, 100 * share) for k, v in groups.items() if v})


def test_gold_release_points_to_written_tables(spark, scratch):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "n long, day string, extra string")
    table = VersionedTable(spark, f"{scratch}/fact", "day")
    table.publish(rows)
    release = Release(spark, f"{scratch}/gold")
    release.publish({"fact": table.pointer(rows.drop("extra").schema)})
    table.publish(rows.limit(0))  # later versions leave the release alone
    assert sorted(map(tuple, release.read("fact", "day").collect())) == [(1, "a"), (2, "b")]
