"""What recorded runs and loads add up to: incidents of failing checks, and source files against the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.plans.ingest import loaded_counts


def check_incidents(results: DataFrame) -> DataFrame:
    """Consecutive failures of a check as one incident.

    'fail' and 'error' are failures, 'pass' and 'warn' successes; other statuses don't count.  An incident ends
    with the next success of its check, ``resolved_at``, which is NULL while it is open.
    """
    failed = F.col("status").isin("fail", "error")
    runs = results.filter(failed | F.col("status").isin("pass", "warn"))
    in_order = Window.partitionBy("test_name").orderBy("recorded_at", "invocation_id")
    # Failures with as many successes before them, and the success that ends them, form a group.
    group = F.count_if(~failed).over(in_order) - F.when(failed, 0).otherwise(1)
    failure = F.struct("recorded_at", "invocation_id")
    return (
        runs.withColumn("incident", group)
        .groupBy("test_name", "incident")
        .agg(
            F.min(F.when(failed, failure)).alias("first"),
            F.max(F.when(failed, F.col("recorded_at"))).alias("last_failed_at"),
            F.count_if(failed).alias("failed_runs"),
            F.max(F.when(failed, F.col("failures"))).alias("max_failures"),
            F.max(F.when(~failed, F.col("recorded_at"))).alias("resolved_at"),
        )
        .filter("failed_runs > 0")
        .select(
            "test_name", F.col("first.invocation_id").alias("first_invocation_id"), F.col("first.recorded_at").alias("started_at"),
            "last_failed_at", "failed_runs", "max_failures", "resolved_at",
        )
    )


def ingest_audit(manifest: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every source file of the manifest or the bronze trips, with the first fault that applies to it."""
    loads = bronze.groupBy("_source_file", "_batch_id").count().groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count("*").alias("loads"), F.sum("count").alias("bronze_rows")
    )
    known = manifest.select(F.col("source_key").alias("source_file"), F.col("status").alias("manifest_status"), F.col("row_count").alias("manifest_rows"))
    last = loaded_counts(bronze).withColumnRenamed("source_key", "source_file")
    files = known.join(loads.join(last, "source_file"), "source_file", "full_outer").fillna(0, ["loads", "bronze_rows", "loaded_rows"])
    there, status, rows = F.col("bronze_rows") > 0, F.col("manifest_status"), F.col("manifest_rows")
    finding = (
        F.when(there & status.isNull(), "unrecorded")
        .when(there & (status != "loaded"), "unfinished")
        .when(~there & (status == "loaded"), "lost")
        .when(~there, "pending")
        .when(F.col("loads") > 1, "repeated")
        .when(rows.isNull() | (rows != F.col("loaded_rows")), "miscounted")
        .otherwise("ok")
    )
    return files.select(
        "source_file", "manifest_status", "manifest_rows", "loads", "bronze_rows", F.col("loaded_rows").alias("last_load_rows"), finding.alias("finding")
    )
