"""Previous and next event time per key, without putting a key's history in one task.

Rows are windowed per (key, UTC day).  The first (or last) row of a day takes
its neighbour from a per-day summary that holds one row per key and day, so
the largest window is one key's single day, and the per-key window runs over
days rather than rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour_time(df: DataFrame, key: str, at: str, out: str, direction: str = "previous") -> DataFrame:
    """Add ``out``: the nearest earlier (``previous``) or later (``next``) ``at`` of the same key.

    NULL ``key`` is one key.  Rows with NULL ``at`` and rows without such a
    neighbour get NULL.  Times must be unique per key.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    earlier = direction == "previous"
    day = "_nb_day"
    dated = df.withColumn(day, F.to_date(F.col(at)))
    in_day = Window.partitionBy(key, day).orderBy(at)
    near = F.lag(at).over(in_day) if earlier else F.lead(at).over(in_day)
    edge = F.max(at) if earlier else F.min(at)
    by_day = Window.partitionBy("_nb_key").orderBy("_nb_d")
    days = (
        dated.filter(F.col(at).isNotNull())
        .groupBy(F.col(key).alias("_nb_key"), F.col(day).alias("_nb_d"))
        .agg(edge.alias("_nb_edge"))
        .withColumn(
            "_nb_other", F.lag("_nb_edge").over(by_day) if earlier else F.lead("_nb_edge").over(by_day)
        )
        .drop("_nb_edge")
    )
    joined = dated.withColumn("_nb_near", near).join(
        days, on=[F.col(key).eqNullSafe(F.col("_nb_key")), F.col(day) == F.col("_nb_d")], how="left"
    )
    value = F.when(F.col(at).isNotNull(), F.coalesce(F.col("_nb_near"), F.col("_nb_other")))
    return joined.select(*df.columns, value.alias(out))
