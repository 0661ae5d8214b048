"""Materialised layers over one folder of raw tables.

Silver and gold tables are written once per application into the shared
checkpoint folder, as atomically published versions, and every later job reads
them back instead of recomputing the deduplication, the history replay or the
gap windows.  Facts are partitioned by UTC date.  Row counts of written
dimensions are known, which is what decides whether a join broadcasts them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators.publish import VersionedTable
from spokes.plans import availability, dimensions, facts, health, staging, stations
from spokes.session import prepare, state_dir, store_root
from spokes.sources.tables import read_table


HEALTH_NOW = dt.datetime(2025, 3, 31, 4, 0, 0)


#: Date column by which each fact is partitioned.
FACT_DATES = {"fct_trip": "trip_date", "fct_station_status": "obs_date"}


def state_root(lake: Lakehouse, name: str) -> str:
    """Folder of a job's state: in the lasting state folder if the session names one, else kept for this application."""
    kept = state_dir(lake.spark)
    return f"{kept}/{name}" if kept else lake.path(f"state/{name}")


def run_root(lake: Lakehouse, name: str) -> str:
    """Like ``state_root``, but without a lasting state folder each run begins afresh."""
    return state_root(lake, name) if state_dir(lake.spark) else lake.path(f"runs/{name}-{uuid.uuid4().hex[:12]}")


class Lakehouse:
    """Silver and gold tables derived from the raw tables in ``raw_dir``."""

    _open: dict[tuple[str, str], "Lakehouse"] = {}

    def __init__(self, spark: SparkSession, raw_dir: str, root: str):
        self.spark = prepare(spark)
        self.raw_dir = raw_dir
        self.root = root.rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}

    @classmethod
    def open(cls, spark: SparkSession, raw_dir: str) -> "Lakehouse":
        """The application's lakehouse over ``raw_dir``, created on first use."""
        prepare(spark)
        key = (spark.sparkContext.applicationId, raw_dir)
        if key not in cls._open:
            digest = hashlib.sha1(raw_dir.encode("utf-8")).hexdigest()[:12]
            cls._open[key] = cls(spark, raw_dir, f"{store_root(spark)}/lake-{digest}")
        return cls._open[key]

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.raw_dir, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _table(self, name: str, build: Callable[[], DataFrame], partition_col: str | None = None) -> DataFrame:
        if name not in self._tables:
            table = VersionedTable(self.spark, self.path(name), partition_col)
            if not table.exists():
                table.publish(build())
            self._tables[name] = table.read()
        return self._tables[name]

    def fact_table(self, name: str) -> VersionedTable:
        """A fact with its partitions by date, for readers that need a few of them."""
        getattr(self, name)()
        return VersionedTable(self.spark, self.path(name), FACT_DATES[name])

    def status_since(self, start: dt.datetime) -> DataFrame:
        """Rows of the status fact from the day of ``start`` on; earlier files stay closed."""
        table = self.fact_table("fct_station_status")
        return table.read_partitions(lambda d: d is not None and d >= str(start.date())).drop("obs_date")

    def materialized(self, name: str, build: Callable[[], DataFrame], partition_col: str | None = None) -> DataFrame:
        """A table written once per application by ``build`` and read back by every later caller."""
        return self._table(name, build, partition_col)

    def rows(self, name: str) -> int:
        """Row count of a materialised table (read from Parquet footers)."""
        if name not in self._rows:
            self._rows[name] = getattr(self, name)().count()
        return self._rows[name]

    # silver
    def stage_trips(self) -> DataFrame:
        return self._table("stage_trips", lambda: staging.stage_trips(self.raw("trip_rows")))

    def stage_station_status(self) -> DataFrame:
        return self._table("stage_station_status", lambda: staging.stage_station_status(self.raw("status_rows")))

    def station_history(self) -> DataFrame:
        return self._table("station_history", lambda: stations.build_history(self.raw("station_info")))

    # gold
    def dim_station(self) -> DataFrame:
        return self._table("dim_station", lambda: stations.dim_station(self.station_history()))

    def dim_date(self) -> DataFrame:
        return self._table("dim_date", lambda: dimensions.dim_date(self.stage_trips(), self.stage_station_status()))

    def fct_trip(self) -> DataFrame:
        return self._table(
            "fct_trip",
            lambda: facts.fct_trip(self.stage_trips(), self.dim_station(), self.rows("dim_station"), by_date=True),
            partition_col=FACT_DATES["fct_trip"],
        )

    def fct_station_status(self) -> DataFrame:
        return self._table(
            "fct_station_status",
            lambda: facts.fct_station_status(
                self.stage_station_status(), self.dim_station(), self.rows("dim_station")
            ).withColumn("obs_date", F.to_date("observed_at_utc")),
            partition_col=FACT_DATES["fct_station_status"],
        ).drop("obs_date")

    def health_mart(self, now: dt.datetime = HEALTH_NOW) -> DataFrame:
        """The one-row health mart as of ``now``, replaced atomically as a new version."""
        table = VersionedTable(self.spark, self.path("health_mart"))
        recent = self.status_since(now - health.LAG_SPAN)
        table.publish(health.health_mart(self.raw("check_results"), self.fct_trip(), self.fct_station_status(), now, recent))
        return table.read()

    def dim_time(self) -> DataFrame:
        return dimensions.dim_time(self.spark)

    def dim_member_type(self) -> DataFrame:
        return dimensions.dim_member_type(self.stage_trips())

    def dim_rideable_type(self) -> DataFrame:
        return dimensions.dim_rideable_type(self.stage_trips())

    def models(self) -> dict[str, DataFrame]:
        """Every checked model by name."""
        return {
            "stage_trips": self.stage_trips(),
            "stage_station_status": self.stage_station_status(),
            "dim_date": self.dim_date(),
            "dim_station": self.dim_station(),
            "dim_time": self.dim_time(),
            "dim_member_type": self.dim_member_type(),
            "dim_rideable_type": self.dim_rideable_type(),
            "fct_trip": self.fct_trip(),
            "fct_station_status": self.fct_station_status(),
            "health_mart": self.health_mart(),
        }

    def station_flow_hourly(self) -> DataFrame:
        """Hourly trip and observed flows per current station, shared by rebalancing and forecasts."""
        return self._table(
            "station_flow_hourly",
            lambda: availability.station_flow_hourly(
                self.stage_trips(), self.stage_station_status(), self.dim_station(), self.rows("dim_station")
            ),
        )
