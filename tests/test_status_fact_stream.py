"""The status fact kept by micro-batches against a rebuild from all readings."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from spokes.operators.publish import VersionedTable
from spokes.plans import facts, staging
from spokes.schemas import BRONZE_STATUS_SCHEMA
from spokes.streaming.status_fact import apply_readings

START = dt.datetime(2025, 3, 1)
DIM = "station_key string, station_id string, is_current boolean"


def reading(station, minutes, bikes, ingested, batch="b"):
    last = None if minutes is None else int((START - dt.datetime(1970, 1, 1)).total_seconds()) + 60 * minutes
    return (station, bikes, 0, 5, 0, 1, 1, 1, last, None, START + dt.timedelta(minutes=ingested), batch)


def table(spark, rows):
    return spark.createDataFrame(rows, BRONZE_STATUS_SCHEMA)


@pytest.fixture()
def dim(spark):
    return spark.createDataFrame([("k-pier", "pier", True), ("k-mill", "mill", True), ("old", "mill", False)], DIM)


def rows_of(df):
    return sorted(df.select(*facts.FCT_STATUS_COLUMNS).collect(), key=str)


def test_batches_equal_a_rebuild(spark, scratch, dim):
    # Made-up readings over ten days: late, redelivered, repeated, without station or time.
    pick = random.Random(5)
    day = 24 * 60
    batches = []
    for n in range(5):
        now = (n * 2 + 1) * day
        batches.append([
            reading(pick.choice(["pier", "mill", "dome", None]), pick.choice([None, *[max(0, now - pick.randrange(pick.choice([60, 4 * day])))] * 9]), pick.randrange(9), now, f"b{n}")
            for _ in range(25)
        ])
    batches[3].append(batches[0][0][:10] + (START + dt.timedelta(days=9), "b3"))
    batches.append([reading("ferry", 3 * day, 1, 12 * day, "b5"), *batches[1][:2]])
    fact = VersionedTable(spark, f"{scratch}/fact", "date_key")
    for n, batch in enumerate(batches):
        apply_readings(fact, table(spark, batch), dim, 3, ("feed", n))
        every = table(spark, [r for b in batches[: n + 1] for r in b])
        assert rows_of(fact.read()) == rows_of(facts.fct_station_status(staging.stage_station_status(every), dim, 3))


def test_replayed_batch_changes_nothing(spark, scratch, dim):
    fact = VersionedTable(spark, f"{scratch}/fact", "date_key")
    apply_readings(fact, table(spark, [reading("pier", 0, 1, 0)]), dim, 3, ("feed", 0))
    apply_readings(fact, table(spark, [reading("pier", 9, 2, 9)]), dim, 3, ("feed", 1))
    versions = fact.versions()
    assert apply_readings(fact, table(spark, [reading("pier", 9, 2, 9)]), dim, 3, ("feed", 1)) == set()
    assert fact.versions() == versions and fact.read().count() == 2


def test_only_touched_dates_are_opened_and_rewritten(spark, scratch, dim):
    fact = VersionedTable(spark, f"{scratch}/fact", "date_key")
    days = [reading(s, d * 1440, 1, d * 1440) for d in range(5) for s in ("pier", "mill")]
    apply_readings(fact, table(spark, days), dim, 3)
    before = fact.commit()["folders"]
    assert apply_readings(fact, table(spark, [reading("pier", 4 * 1440 + 5, 1, 4 * 1440 + 6)]), dim, 3) == {"20250305"}
    after = fact.commit()["folders"]
    assert {k for k in after if after[k] != before[k]} == {"_part=20250305"}
    opened = fact.read_partitions(lambda d: d >= "20250305").inputFiles()
    assert opened and all("_part=20250305" in f for f in opened)
    assert fact.read().where(F.col("gap_minutes") == 5).count() == 1
