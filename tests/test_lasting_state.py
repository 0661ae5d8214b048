"""Jobs that keep their state in the configured folder find it again, whatever the application's own folders."""

import pytest

from spokes.jobs import ingest, streams
from spokes.plans.lakehouse import Lakehouse
from spokes.session import STATE_SETTING


@pytest.fixture()
def applications(spark, data_dir, scratch):
    """Opens the smallest tables as if from a new application each time."""
    folder = f"{data_dir}/sf0.001"
    key = (spark.sparkContext.applicationId, folder)
    before = Lakehouse._open.pop(key, None)
    spark.conf.set(STATE_SETTING, f"{scratch}/state")

    def new(n):
        Lakehouse._open[key] = Lakehouse(spark, folder, f"{scratch}/application{n}")
        return folder

    yield new
    spark.conf.unset(STATE_SETTING)
    Lakehouse._open.pop(key, None)
    if before is not None:
        Lakehouse._open[key] = before


def test_second_application_loads_and_publishes_nothing(spark, applications):
    loaded = [ingest.ingest_trip_month_files(spark, applications(n)).count() for n in range(2)]
    assert loaded[0] > 0 and loaded[1] == 0
    published = [streams.status_poll_publish(spark, applications(n)) for n in range(2, 4)]
    assert published[0].count() > 0 and published[1].exceptAll(published[0]).count() == 0
