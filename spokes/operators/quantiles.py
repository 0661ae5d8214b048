"""Exact interpolated percentiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentile(rows: DataFrame, key: str, value: str, share: float) -> DataFrame:
    """``key, percentile``: for each key the ``share`` percentile of its non-NULL values, interpolated between neighbours.

    A histogram with bins of width one first tells in which bins the two neighbours lie; only the values of
    those bins are put in order.  So the rows of a large group are never sorted or held in one task.  A NULL key is a group.
    """
    values = rows.filter(F.col(value).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(value).cast("double").alias("_value")).agg(F.count("*").alias("_n"))
    values = values.withColumn("_bin", F.floor("_value"))
    whole = Window.partitionBy("_key")
    upto = F.sum("_n").over(whole.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0))
    place = F.lit(share) * (F.sum("_n").over(whole) - 1)
    bins = (
        values.groupBy("_key", "_bin").agg(F.sum("_n").alias("_n"))
        .select(F.col("_key").alias("_k"), F.col("_bin").alias("_b"), (upto - F.col("_n")).alias("_before"), upto.alias("_upto"), place.alias("_place"))
        .filter((F.col("_before") <= F.ceil("_place")) & (F.col("_upto") > F.floor("_place")))
    )
    inside = Window.partitionBy("_key", "_bin").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    near = values.join(bins, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_bin") == F.col("_b"))).withColumn("_last", F.col("_before") + F.sum("_n").over(inside))

    def at(rank: F.Column) -> F.Column:
        return F.max(F.when((F.col("_last") > rank) & (F.col("_last") - F.col("_n") <= rank), F.col("_value")))

    found = near.groupBy("_key").agg(at(F.floor("_place")).alias("_low"), at(F.ceil("_place")).alias("_high"), F.first("_place").alias("_place"))
    between = (F.ceil("_place") - F.col("_place")) * F.col("_low") + (F.col("_place") - F.floor("_place")) * F.col("_high")
    return found.select(F.col("_key").alias(key), F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(between).alias("percentile"))
