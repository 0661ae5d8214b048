import datetime as dt

from pyspark.sql import functions as F

from spokes.functions import flag_is_one, from_epoch_seconds, haversine_km, local_to_utc, seconds_diff


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_local_to_utc_daylight_saving(spark):
    df = spark.createDataFrame(
        [(ts("2024-11-03 01:30:00"),), (ts("2024-03-10 02:30:00"),), (ts("2024-07-01 12:00:00"),), (ts("2025-03-09 02:30:00"),), (None,)],
        "t timestamp_ntz",
    )
    out = [r[0] for r in df.select(local_to_utc("t")).collect()]
    assert out == [ts("2024-11-03 06:30:00"), ts("2024-03-10 07:30:00"), ts("2024-07-01 16:00:00"), ts("2025-03-09 07:30:00"), None]


def test_local_to_utc_around_repeated_hour(spark):
    df = spark.createDataFrame(
        [(ts("2024-11-03 00:59:59.500000"),), (ts("2024-11-03 01:00:00"),), (ts("2024-11-03 02:00:00"),)], "t timestamp_ntz"
    )
    out = [r[0] for r in df.select(local_to_utc("t")).collect()]
    assert out == [ts("2024-11-03 04:59:59.500000"), ts("2024-11-03 06:00:00"), ts("2024-11-03 07:00:00")]


def test_seconds_diff_counts_boundaries(spark):
    df = spark.createDataFrame(
        [
            (ts("2025-02-22 17:40:16.500"), ts("2025-02-22 17:47:22.479")),
            (ts("2025-02-22 17:47:22.479"), ts("2025-02-22 17:40:16.500")),
            (ts("1969-12-31 23:59:59.900"), ts("1970-01-01 00:00:00.100")),
            (None, ts("2025-02-22 17:47:22")),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(seconds_diff("a", "b")).collect()] == [426, -426, 1, None]


def test_haversine(spark):
    df = spark.createDataFrame(
        [(40.7, -74.0, 40.7, -74.0), (40.7, -74.0, None, -74.0), (0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double"
    )
    out = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert out[0] == 0.0 and out[1] is None
    assert abs(out[2] - 111.19492664455873) < 1e-9


def test_epoch_and_flags(spark):
    df = spark.createDataFrame([(0, 1), (1743393229, 2), (None, None), (5, 0)], "s bigint, f int")
    rows = df.select(from_epoch_seconds("s"), flag_is_one("f")).collect()
    assert rows[0][0] == ts("1970-01-01 00:00:00") and rows[0][1] is True
    assert rows[1][0] == ts("2025-03-31 03:53:49") and rows[1][1] is False
    assert rows[2][0] is None and rows[2][1] is None
    assert rows[3][1] is False
    assert df.select(F.col("s")).count() == 4
