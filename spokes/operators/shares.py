"""Shares of a total and top-k rankings without single-partition windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_share(df: DataFrame, count_col: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = ``count_col`` / its total (within ``by`` groups, or overall).

    The totals are a grouped aggregate joined back, so no window ever has to
    gather all rows into one partition.  An overall total is a single row.
    """
    by = list(by)
    if by:
        totals = df.groupBy(*by).agg(F.sum(count_col).alias("_total"))
        joined = df.join(totals, by)
    else:
        totals = df.agg(F.sum(count_col).alias("_total")).withColumn("_one", F.lit(0))
        joined = df.withColumn("_one", F.lit(0)).join(F.broadcast(totals), "_one").drop("_one")
    return joined.withColumn(out, F.col(count_col).cast("double") / F.col("_total").cast("double")).drop("_total")


def top_k(df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k by ``order`` (unique ranks), overall or per ``by`` group.

    The per-group limit is planned as a window group limit, which keeps only k
    rows per group in each task before the shuffle.  An overall top-k is a
    sort with limit, which also keeps k rows per task.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)
    best = df.orderBy(*order).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return best.withColumn(rank, F.row_number().over(w).cast("int"))
