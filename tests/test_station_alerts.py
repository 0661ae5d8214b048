"""Alerts over polls made up for the test, in two runs of the stream, against a plain walk through the polls."""

import datetime as dt
import json
import random

from spokes.streaming import alerts, runner

CAPACITY = {"pier": 20, "mill": 10, "dome": None}


def status(bikes, capacity):
    ratio = bikes / capacity
    return "CRITICAL_EMPTY" if ratio <= 0.1 else "LOW_AVAILABILITY" if ratio <= 0.25 else "NEAR_CAPACITY" if ratio >= 0.9 else "NORMAL"


def walk(polls):
    last, newest, out = {}, {}, set()
    for doc_id, fetched_at, entries in sorted(polls, key=lambda p: (p[1], p[0])):
        best = {}
        for name, reported, bikes in entries:
            if None not in (name, reported, bikes):
                best[name] = max(best.get(name, (reported, bikes)), (reported, bikes))
        for name, (reported, bikes) in best.items():
            if reported < newest.get(name, reported):
                continue
            newest[name] = reported
            if CAPACITY.get(name):
                new, old = status(bikes, CAPACITY[name]), last.get(name, "NORMAL")
                last[name] = new
                if new != old:
                    out.add((name, doc_id, fetched_at, old, new))
    return out


def test_alerts_equal_a_plain_walk_across_a_restart(spark, scratch):
    pick = random.Random(5)
    polls = [
        (k, dt.datetime(2025, 4, 1, 0, k // 2), [
            (pick.choice([*CAPACITY, "gone", None]), pick.choice([None, k, k, k - 2]), pick.choice([None, 0, 1, 2, 5, 9, 10, 19])) for _ in range(5)
        ])
        for k in range(60)
    ]
    dim = spark.createDataFrame([(n, c, True) for n, c in CAPACITY.items()] + [("mill", 99, False)], "station_id string, capacity long, is_current boolean")
    names = ("station_id", "last_reported", "num_bikes_available")
    for part in (polls[:30], polls[30:]):
        rows = [(k, at, json.dumps({"data": {"stations": [dict(zip(names, e, strict=True)) for e in entries]}})) for k, at, entries in part]
        spark.createDataFrame(rows, runner.FEED_DOC_SCHEMA).write.mode("append").parquet(f"{scratch}/polls")
        docs = runner.table_stream(spark, f"{scratch}/polls", runner.FEED_DOC_SCHEMA)
        alerts.raise_alerts(alerts.poll_statuses(docs, dim), f"{scratch}/out", f"{scratch}/state").awaitTermination()
    got = [tuple(r) for r in alerts.read_alerts(spark, f"{scratch}/out").collect()]
    assert len(got) == len(set(got)) and set(got) == walk(polls)
