import datetime as dt

from pyspark.sql import functions as F

from spokes.plans.stations import apply_load, build_history, dim_station, latest_snapshot
from spokes.schemas import STATION_INFO_SCHEMA

T1 = dt.datetime(2024, 9, 1, 6, 0, 0)
T2 = dt.datetime(2024, 10, 1, 6, 0, 0, 120000)


def info(sid, short, cap, at, batch, name="Main St"):
    return (sid, short, name, 40.7, -74.0, cap, at, batch)


def loads(spark):
    rows = [
        info("same", "A1", 10, T1, "b1"),
        info("changed", "B1", 10, T1, "b1"),
        info("null_to_value", "C1", None, T1, "b1"),
        info("removed", "D1", 10, T1, "b1"),
        info("same", "A1", 10, T2, "b2"),
        info("changed", "B1", 12, T2, "b2"),
        info("null_to_value", "C1", 7, T2, "b2"),
        info("new", "E1", 5, T2, "b2"),
        info("new", "E1", 5, T2 - dt.timedelta(seconds=1), "b2"),
    ]
    return spark.createDataFrame(rows, STATION_INFO_SCHEMA)


def test_scd2_versions(spark):
    history = build_history(loads(spark))
    counts = {r[0]: r[1] for r in history.groupBy("station_id").count().collect()}
    assert counts == {"same": 1, "changed": 2, "null_to_value": 2, "new": 1, "removed": 1}
    changed = sorted(history.filter(F.col("station_id") == "changed").collect(), key=lambda r: r["valid_from"])
    assert changed[0]["valid_to"] == changed[1]["valid_from"] == T2
    assert changed[1]["valid_to"] is None
    removed = history.filter(F.col("station_id") == "removed").collect()[0]
    assert removed["valid_to"] is None


def test_sequential_loads_equal_replay(spark):
    df = loads(spark)
    step = apply_load(None, df.filter(F.col("_batch_id") == "b1"), T1)
    step = apply_load(step, df.filter(F.col("_batch_id") == "b2"), T2)
    again = apply_load(step, df.filter(F.col("_batch_id") == "b2"), T2)
    replay = build_history(df)
    assert step.exceptAll(replay).count() == 0 and replay.exceptAll(step).count() == 0
    assert again.exceptAll(replay).count() == 0 and replay.exceptAll(again).count() == 0


def test_station_key_and_current_flag(spark):
    dim = dim_station(build_history(loads(spark)))
    row = dim.filter((F.col("station_id") == "new")).collect()[0]
    import hashlib

    assert row["station_key"] == hashlib.md5(b"new|2024-10-01 06:00:00.12").hexdigest()
    assert row["is_current"] is True
    assert dim.filter("is_current").groupBy("station_id").count().filter("count > 1").count() == 0


def test_snapshot_has_one_row_per_station_of_tied_loads(spark):
    rows = [
        info("dock", "D7", 31, T1, "early"),
        info("quay", "Q1", 12, T2, "twice-a"), info("quay", "Q1", 12, T2, "twice-a"),
        info("quay", "Q1", 12, T2, "twice-b"), info("yard", "Y2", None, T2, "twice-b"),
    ]
    snapshot = latest_snapshot(spark.createDataFrame(rows, STATION_INFO_SCHEMA)).collect()
    assert sorted((r["station_id"], r["capacity"]) for r in snapshot) == [("quay", 12), ("yard", None)]


def test_replay_persists_and_reruns_idempotently(spark, scratch):
    from spokes.plans.stations import replay_loads

    df = loads(spark)
    first = replay_loads(spark, df, f"{scratch}/h", f"{scratch}/s")
    again = replay_loads(spark, df, f"{scratch}/h", f"{scratch}/s")
    want = build_history(df)
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
