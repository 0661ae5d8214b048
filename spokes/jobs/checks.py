"""Data checks, the check-results log, the silver gate and the health mart as jobs."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.plans import audits, health, quality
from spokes.plans.lakehouse import HEALTH_NOW, Lakehouse
from spokes.schemas import CHECK_RESULT_SCHEMA

FRESHNESS_NOW = dt.datetime(2025, 3, 31, 9, 0, 0)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the seventeen not-null checks."""
    return quality.not_null_report(Lakehouse.open(spark, folder).models())


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated non-NULL values of the eight uniqueness checks."""
    return quality.duplicate_values(Lakehouse.open(spark, folder).models())


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Trip enum values outside their accepted lists."""
    return quality.accepted_value_violations(Lakehouse.open(spark, folder).stage_trips())


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-fact station keys without a station version."""
    lake = Lakehouse.open(spark, folder)
    return quality.orphan_station_keys(lake.fct_trip(), lake.dim_station(), lake.rows("dim_station"))


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing the five predicate checks."""
    return quality.expression_report(Lakehouse.open(spark, folder).models())


def check_one_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with several current versions."""
    return quality.several_current_versions(Lakehouse.open(spark, folder).dim_station())


def check_within_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Observations with negative bikes or above current capacity."""
    lake = Lakehouse.open(spark, folder)
    return quality.over_capacity(lake.fct_station_status(), lake.dim_station(), lake.rows("dim_station"))


def check_xref_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trip station codes with a current station."""
    lake = Lakehouse.open(spark, folder)
    return quality.xref_match_rate(lake.stage_trips(), lake.dim_station(), lake.rows("dim_station"))


def run_checks(lake: Lakehouse, invocation_id: str, now: dt.datetime) -> DataFrame:
    """Evaluate all checks in one job and append one result row per check to the results table.

    Only the 37 outcome rows reach the driver.  The results table starts as a
    copy of the landed history and grows by one append per run; the appended
    rows are returned.  ``invocation_id`` must be new for each run.
    """
    outcomes = quality.outcome_rows(quality.check_outcomes(lake.models(), lake.rows("dim_station")))
    started = time.perf_counter()
    rows = outcomes.collect()
    elapsed = time.perf_counter() - started
    recorded = [
        (invocation_id, r["test_name"], r["status"], int(r["failures"]), r["message"], float(elapsed), now) for r in rows
    ]
    new_rows = lake.spark.createDataFrame(recorded, CHECK_RESULT_SCHEMA)
    table = lake.path("check_results")
    if not _exists(lake, table):
        lake.raw("check_results").select(*CHECK_RESULT_SCHEMA.fieldNames()).write.parquet(table)
    new_rows.write.mode("append").parquet(table)
    return lake.spark.read.schema(CHECK_RESULT_SCHEMA).parquet(table).filter(
        (F.col("invocation_id") == invocation_id) & (F.col("recorded_at") == F.lit(now).cast("timestamp_ntz"))
    )


def _exists(lake: Lakehouse, path: str) -> bool:
    jvm = lake.spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(lake.spark._jsc.hadoopConfiguration()).exists(p))


def check_results_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run all 37 checks and append their results."""
    return run_checks(Lakehouse.open(spark, folder), f"manual-{uuid.uuid4().hex}", HEALTH_NOW)


def check_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents of failing checks with start, end and length."""
    return audits.check_incidents(Lakehouse.open(spark, folder).raw("check_results"))


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Source files that were lost, unrecorded, loaded twice or miscounted."""
    lake = Lakehouse.open(spark, folder)
    return audits.ingest_audit(lake.raw("ingest_manifest"), lake.raw("trip_rows"))


def latest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the most recent recorded check run."""
    return health.latest_run_summary(Lakehouse.open(spark, folder).raw("check_results"))


def trailing_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion lag over the hour before the health time."""
    recent = Lakehouse.open(spark, folder).status_since(HEALTH_NOW - health.LAG_SPAN)
    return health.trailing_lag_stats(recent, HEALTH_NOW)


def health_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row health mart."""
    return Lakehouse.open(spark, folder).health_mart()


def batch_lag_slo(spark: SparkSession, folder: str) -> DataFrame:
    """Lag statistics and the five-minute target per ingestion batch."""
    return health.batch_lag_slo(Lakehouse.open(spark, folder).fct_station_status())


def approx_batch_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lag quantiles per ingestion batch."""
    return health.approx_batch_lag_quantiles(Lakehouse.open(spark, folder).fct_station_status())


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness of the bronze status table."""
    return health.source_freshness(Lakehouse.open(spark, folder).raw("status_rows"), FRESHNESS_NOW)


def gated_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """The silver gate decision; gold is published only when it is open."""
    from spokes.plans.builds import promote_gold

    return promote_gold(Lakehouse.open(spark, folder))


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver tables and their checks."""
    from spokes.plans.builds import build_silver as run

    return run(Lakehouse.open(spark, folder))


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold tables behind the silver gate, with all checks."""
    from spokes.plans.builds import build_gold as run

    return run(Lakehouse.open(spark, folder))
