import datetime as dt
import glob
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokes.operators.publish import Release, VersionedTable
from spokes.plans.facts import fct_trip
from spokes.streaming import runner


def poll(doc_id, minute, entries):
    body = json.dumps({"last_updated": 1, "data": {"stations": entries}})
    return (doc_id, dt.datetime(2025, 4, 1, 0, minute), body)


# Feed polls and queue messages made up for the tests.
POLLS = [
    poll(11, 0, [{"station_id": "pier", "last_reported": 5000}, {"station_id": "mill", "last_reported": 5010}]),
    (12, dt.datetime(2025, 4, 1, 0, 1), '{"data": {"stations": [{"station_id": "pier", "last_re'),
    poll(13, 2, [{"station_id": "mill", "last_reported": 5010, "is_renting": 0}, {"station_id": "dome", "last_reported": 5020}]),
    poll(14, 3, []),
    poll(15, 4, [{"station_id": "pier", "last_reported": 5100}]),
    poll(16, 5, [{"station_id": "pier", "last_reported": 5000}, {"station_id": None, "last_reported": 1}]),
    poll(17, 6, [{"station_id": "pier", "last_reported": 5000}, {"station_id": "dome", "last_reported": 5021}]),
]
PUBLISHED = [(11, "mill", 5010), (11, "pier", 5000), (13, "dome", 5020), (15, "pier", 5100), (16, "pier", 5000), (17, "dome", 5021)]


def published(spark, out):
    return sorted((r["doc_id"], r["station_id"], r["last_reported"]) for r in runner.read_published(spark, out).collect())


def publish(spark, source, out):
    runner.publish_changes(runner.table_stream(spark, source, runner.FEED_DOC_SCHEMA), out, f"{out}-state").awaitTermination()


def test_changes_are_the_same_for_any_layout_of_the_table(spark, scratch):
    whole, parts = f"{scratch}/one.parquet", f"{scratch}/many.parquet"
    table = spark.createDataFrame(POLLS, runner.FEED_DOC_SCHEMA)
    table.coalesce(1).write.parquet(f"{scratch}/single")
    os.link(glob.glob(f"{scratch}/single/part-*.parquet")[0], whole)
    for p in reversed(POLLS):  # later polls in older files
        spark.createDataFrame([p], runner.FEED_DOC_SCHEMA).coalesce(1).write.mode("append").parquet(parts)
    for source in (whole, parts):
        publish(spark, source, f"{source}-out")
        assert published(spark, f"{source}-out") == PUBLISHED


def test_restart_continues_from_the_last_values(spark, scratch):
    source, out = f"{scratch}/feed.parquet", f"{scratch}/out"
    for part in (POLLS[:4], POLLS[4:], []):
        if part:
            spark.createDataFrame(part, runner.FEED_DOC_SCHEMA).write.mode("append").parquet(source)
        publish(spark, source, out)
    assert published(spark, out) == PUBLISHED


def test_consumer_sorts_out_unusable_messages_once(spark, scratch):
    at = dt.datetime(2025, 4, 2, 8)
    usable = [("u1", at, 1, '{"station_id": "pier", "last_reported": 5000, "num_bikes_available": 9}'), ("u2", at, 3, '{"last_reported": 7, "station_id": "dome"}')]
    unusable = [("x1", at, 1, '{"last_reported": 5000}'), ("x2", at, 1, "[1, 2]"), ("x3", at, 1, "")]
    source, out = f"{scratch}/queue.parquet", f"{scratch}/out"
    spark.createDataFrame(usable + unusable, runner.MESSAGE_SCHEMA).repartition(3).write.parquet(source)
    for _ in range(2):  # the second run finds nothing new
        runner.consume_messages(runner.table_stream(spark, source, runner.MESSAGE_SCHEMA), out, f"{scratch}/state").awaitTermination()
        valid, dead = runner.read_consumed(spark, out)
        assert sorted(r["message_id"] for r in valid.collect()) == ["u1", "u2"]
        assert sorted((r["message_id"], r["data"]) for r in dead.collect()) == [(m[0], m[3]) for m in unusable]


def test_half_written_commit_leaves_the_table_readable(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.publish(spark.createDataFrame([(1,)], "v int"))
    with open(f"{scratch}/t/_commits/00000002.json.0.draft", "w") as f:
        f.write('{"vers')
    assert [r["v"] for r in table.read().collect()] == [1]
    table.publish(spark.createDataFrame([(2,)], "v int"))
    assert [r["v"] for r in table.read().collect()] == [2]
    with pytest.raises(Exception, match="(?i)exist"):
        table._fs.create_text("_commits/00000002.json", "{}")


def test_versioned_table_partitions_and_failed_write(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t", "d")
    rows = spark.createDataFrame([(1, "x"), (2, "y"), (3, "y")], "v int, d string")
    t.publish(rows)
    t.publish(spark.createDataFrame([(4, "y")], "v int, d string"), replace={"y"})
    assert sorted(r["v"] for r in t.read().collect()) == [1, 4]
    bad = spark.createDataFrame([(5, "x")], "v int, d string").withColumn("v", F.expr("raise_error('boom')").cast("int"))
    try:
        t.publish(bad)
    except Exception:
        pass
    assert sorted(r["v"] for r in t.read().collect()) == [1, 4]


def test_release_publishes_together(spark, scratch):
    rel = Release(spark, f"{scratch}/gold")
    a = rel.table("a").write_version(spark.createDataFrame(pd.DataFrame({"v": [1]})))
    assert rel.read("a") is None
    rel.publish({"a": a})
    assert rel.read("a").collect()[0]["v"] == 1


def test_trips_are_dealt_by_date_before_they_get_station_keys(spark, scratch, capsys):
    day = dt.datetime(2024, 3, 1, 8)
    cols = "ride_id string, started_at_utc timestamp_ntz, ended_at_utc timestamp_ntz, start_station_id string, end_station_id string, "
    cols += "member_casual string, rideable_type string, start_lat double, start_lng double, end_lat double, end_lng double"
    starts = [day + dt.timedelta(days=i % 3) for i in range(30)] + [None]
    rows = [(f"R{i}", at, at, "A1", "B2" if i % 2 else None, "member", None, 40.7, -74.0, 40.8, -74.0) for i, at in enumerate(starts)]
    trips = spark.createDataFrame(rows, cols)
    dim = spark.createDataFrame([("key-a", "A1", True), ("key-b", "B2", True)], "station_key string, short_name string, is_current boolean")
    plain = fct_trip(trips, dim, 2)
    for station_rows in (2, None):  # stations of unknown number aren't broadcast, so whole rows are dealt
        table = VersionedTable(spark, f"{scratch}/fact-{station_rows}", "trip_date")
        table.publish(fct_trip(trips, dim, station_rows, by_date=True))
        assert table.read().columns == plain.columns
        assert sorted(map(str, table.read().collect())) == sorted(map(str, plain.collect()))
        assert table.partitions() == [None, "2024-03-01", "2024-03-02", "2024-03-03"]
        assert len(glob.glob(f"{table.root}/v-*/_part=*/*.parquet")) == 4
    capsys.readouterr()
    fct_trip(trips, dim, 2, by_date=True).explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line and "Broadcast" not in line]
    assert len(moved) == 1 and "REBALANCE" in moved[0]
    fct_trip(trips, dim, 2, by_date=True).explain("formatted")
    plan = capsys.readouterr().out
    shuffled = plan.split(") Exchange\n")[1].split("\n")[0]
    assert "start_station_id" in shuffled and "station_key" not in shuffled
