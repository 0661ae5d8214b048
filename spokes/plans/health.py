"""Pipeline health: the latest check run, ingestion lag and freshness.

Every aggregate here is global or per batch.  Exact percentiles come from histograms,
so no task holds the lags of a large batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import minutes_between
from spokes.operators.quantiles import exact_percentile

HEALTH_COLUMNS = [
    "invocation_id",
    "recorded_at",
    "tests_total",
    "tests_passed",
    "tests_warned",
    "tests_failed",
    "test_error_rate",
    "p95_ingestion_lag_minutes",
    "max_ingestion_lag_minutes",
    "station_observations_last_hour",
    "trips_total",
    "station_observations_total",
]

#: How far back the ingestion lag is measured.
LAG_SPAN = dt.timedelta(hours=1)
SLO_P95_MINUTES = 5.0
FRESHNESS_WARN_MINUTES = 15.0
FRESHNESS_ERROR_MINUTES = 60.0


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def latest_run_summary(results: DataFrame) -> DataFrame:
    """One row for the run with the greatest ``recorded_at`` (ties: greatest id).

    Counts of passed, warned and failed ('error' or 'fail') checks; other
    statuses count only in the total.  An empty table gives a NULL id, zero
    counts and a NULL rate.
    """
    latest = results.agg(F.max(F.struct("recorded_at", "invocation_id")).alias("m")).select(
        F.col("m.invocation_id").alias("_run")
    )
    runs = results.select("invocation_id", "status")
    joined = F.broadcast(latest).join(runs, F.col("_run") == F.col("invocation_id"), "left")
    total = F.count("invocation_id")
    failed = F.count_if(F.col("status").isin("error", "fail"))
    return joined.groupBy("_run").agg(
        total.alias("tests_total"),
        F.count_if(F.col("status") == "pass").alias("tests_passed"),
        F.count_if(F.col("status") == "warn").alias("tests_warned"),
        failed.alias("tests_failed"),
        F.round(F.try_divide(failed.cast("double"), total.cast("double")), 4).alias("test_error_rate"),
    ).select(F.col("_run").alias("invocation_id"), "tests_total", "tests_passed", "tests_warned", "tests_failed", "test_error_rate")


def trailing_lag_stats(fct_status: DataFrame, now: dt.datetime) -> DataFrame:
    """Exact interpolated p95, maximum and count of lag for observations since ``now`` minus one hour.

    There is no upper bound, so rows observed after ``now`` count too.
    """
    recent = fct_status.filter(F.col("observed_at_utc") >= _ts(now - LAG_SPAN))
    lag = F.col("ingestion_lag_minutes")
    totals = recent.agg(F.max(lag).alias("max_ingestion_lag_minutes"), F.count(F.lit(1)).alias("station_observations_last_hour"))
    p95 = exact_percentile(recent.select(F.lit(0).alias("_one"), lag), "_one", "ingestion_lag_minutes", 0.95)
    return _one_row(totals).join(F.broadcast(p95), "_one", "left").select(
        F.col("percentile").alias("p95_ingestion_lag_minutes"), "max_ingestion_lag_minutes", "station_observations_last_hour"
    )


def _one_row(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(0))


def health_mart(
    results: DataFrame, fct_trip: DataFrame, fct_status: DataFrame, now: dt.datetime, recent_status: DataFrame | None = None
) -> DataFrame:
    """The one-row health mart.

    ``recent_status`` may hold the last dates of ``fct_status``, to measure the lag without reading the rest.

    Every part is a global aggregate of exactly one row, so the parts are
    joined on a constant key with broadcasts of proven size 1.
    """
    summary = _one_row(latest_run_summary(results))
    lag = _one_row(trailing_lag_stats(fct_status if recent_status is None else recent_status, now))
    trips = _one_row(fct_trip.agg(F.count(F.lit(1)).alias("trips_total")))
    obs = _one_row(fct_status.agg(F.count(F.lit(1)).alias("station_observations_total")))
    mart = summary.join(F.broadcast(lag), "_one").join(F.broadcast(trips), "_one").join(F.broadcast(obs), "_one")
    return mart.withColumn("recorded_at", _ts(now)).select(*HEALTH_COLUMNS)


def batch_lag_slo(fct_status: DataFrame) -> DataFrame:
    """Per ingestion batch: count, mean, exact p95 and maximum lag, and the five-minute target."""
    lag = F.col("ingestion_lag_minutes")
    per_batch = fct_status.groupBy(F.col("_batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(lag).alias("mean_lag_minutes"),
        F.max(lag).alias("max_lag_minutes"),
    )
    p95 = exact_percentile(fct_status, "_batch_id", "ingestion_lag_minutes", 0.95)
    return per_batch.join(p95, F.col("batch_id").eqNullSafe(F.col("_batch_id")), "left").select(
        "batch_id", "observations", "mean_lag_minutes", F.col("percentile").alias("p95_lag_minutes"), "max_lag_minutes",
        (F.col("percentile") < F.lit(SLO_P95_MINUTES)).alias("meets_slo"),
    )


def approx_batch_lag_quantiles(fct_status: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per batch: exact count and approximate median and p95 of lag.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with a
    rank error of about n / accuracy, and returns values present in the data.
    """
    lag = F.col("ingestion_lag_minutes")
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return (
        fct_status.groupBy(F.col("_batch_id").alias("batch_id"))
        .agg(F.count(lag).alias("n"), q.alias("q"))
        .select("batch_id", "n", F.col("q")[0].alias("p50_lag_minutes"), F.col("q")[1].alias("p95_lag_minutes"))
    )


def source_freshness(bronze_status: DataFrame, now: dt.datetime) -> DataFrame:
    """Age of the newest bronze status row: 'error' beyond 60 minutes, 'warn' beyond 15.

    An empty table has no age and is an error.
    """
    newest = bronze_status.agg(F.max("_ingested_at").alias("max_loaded_at"))
    age = minutes_between(F.col("max_loaded_at"), _ts(now))
    status = (
        F.when(age.isNull() | (age > FRESHNESS_ERROR_MINUTES), "error")
        .when(age > FRESHNESS_WARN_MINUTES, "warn")
        .otherwise("pass")
    )
    return newest.select("max_loaded_at", age.alias("age_minutes"), status.alias("status"))


# Reference SQL (DuckDB, raw tables as views) for the latest check-run summary.
LATEST_RUN_SUMMARY_SQL = """
WITH latest AS (
  SELECT invocation_id AS run FROM check_results ORDER BY recorded_at DESC, invocation_id DESC LIMIT 1
), one AS (SELECT (SELECT run FROM latest) AS run)
SELECT one.run AS invocation_id,
  count(c.invocation_id) AS tests_total,
  count(*) FILTER (WHERE c.status = 'pass') AS tests_passed,
  count(*) FILTER (WHERE c.status = 'warn') AS tests_warned,
  count(*) FILTER (WHERE c.status IN ('error', 'fail')) AS tests_failed,
  CAST(round(count(*) FILTER (WHERE c.status IN ('error', 'fail')) / nullif(count(c.invocation_id), 0), 4) AS DOUBLE) AS test_error_rate
FROM one LEFT JOIN check_results c ON c.invocation_id = one.run
GROUP BY one.run
"""
