"""Hourly flows of stations: which rows count, and how trip ends are dealt to tasks."""

import datetime as dt

from spokes.plans.availability import station_flow_hourly, trip_flows

EIGHT = dt.datetime(2025, 3, 1, 8)


def at(minutes):
    return EIGHT + dt.timedelta(minutes=minutes)


def tables(spark):
    trips = [("A1", at(5), "B", at(20)), ("A2", at(10), "A1", at(70)), (None, at(1), "", at(2)), ("twice", at(1), "B", None)]
    # Station a is listed under two codes; two stations share the code "twice".
    stations = [("a", "A1", True), ("a", "A2", True), ("b", "B", True), ("b", "old", False), ("c", "twice", True), ("d", "twice", True)]
    readings = [("a", at(-30), 9), ("a", at(15), 4), ("a", at(50), 7), ("gone", at(5), 1)]
    return (
        spark.createDataFrame(trips, "start_station_id string, started_at_utc timestamp_ntz, end_station_id string, ended_at_utc timestamp_ntz"),
        spark.createDataFrame(readings, "station_id string, observed_at_utc timestamp_ntz, num_bikes_available bigint"),
        spark.createDataFrame(stations, "station_id string, short_name string, is_current boolean"),
    )


def test_flows_of_a_station_add_up_over_its_codes(spark):
    trips, readings, stations = tables(spark)
    rows = station_flow_hourly(trips, readings, stations, 6).collect()
    got = {(r.station_id, r.hour_start): (r.trips_out, r.trips_in, r.bikes_start, r.bikes_end, r.unexplained_delta) for r in rows}
    assert len(rows) == len(got)
    assert got == {
        ("a", at(-60)): (0, 0, None, 9, None),
        ("a", at(0)): (2, 0, 9, 7, 0),
        ("a", at(60)): (0, 1, 7, None, None),
        ("b", at(0)): (0, 1, None, None, None),
    }
    flows = {(r.station_id, r.hour_start): (r.trips_out, r.trips_in) for r in trip_flows(trips, stations, 6).collect()}
    assert flows == {("a", at(0)): (2, 0), ("a", at(60)): (0, 1), ("b", at(0)): (0, 1)}


def test_trip_ends_are_dealt_before_they_are_grouped(spark, capsys):
    trips, readings, stations = tables(spark)
    station_flow_hourly(trips, readings, stations, 6).explain()
    plan = capsys.readouterr().out.splitlines()
    dealt = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(code" in line and "REPARTITION_BY_NUM" in line]
    assert dealt and "Aggregate" not in plan[dealt[0] + 1]
