"""Comparison of two versions of the trip fact, and repair of the older one.

Versions are compared as multisets: each row gets two 64-bit fingerprints, whose sums over a ride's rows
agree whatever their order.  Both versions go through one aggregation that Spark starts on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.operators.publish import VersionedTable
from spokes.plans.facts import FCT_TRIP_COLUMNS


def row_fingerprints(columns: list[str]) -> list[Column]:
    """Two independent hashes of a row.  Spark's hash skips NULLs, so their places are hashed too."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)") for seed in (1, 2)]


def differing_trips(fact: DataFrame, truth: DataFrame) -> DataFrame:
    """``ride_id, problem, old_trip_date, new_trip_date`` of every ride whose rows in ``fact`` aren't those of ``truth``.

    ``problem`` is 'missing' if the fact has no row of the ride, else 'outdated'.  NULLs equal each other and repeated
    rows count.  A ride that only the fact has is outdated and has no new date.
    """
    one, two = row_fingerprints(FCT_TRIP_COLUMNS)
    sides = [
        df.select("ride_id", "trip_date", one.alias("one"), two.alias("two"), F.lit(sign).alias("side")) for df, sign in ((fact, -1), (truth, 1))
    ]
    old = F.col("side") == -1
    rides = sides[0].union(sides[1]).groupBy("ride_id").agg(
        F.sum("side").alias("rows"),
        F.sum(F.col("one") * F.col("side")).alias("one"),
        F.sum(F.col("two") * F.col("side")).alias("two"),
        F.count_if(old).alias("old_rows"),
        F.max(F.when(old, F.col("trip_date"))).alias("old_trip_date"),
        F.max(F.when(~old, F.col("trip_date"))).alias("new_trip_date"),
    )
    problem = F.when(F.col("old_rows") == 0, "missing").otherwise("outdated")
    return rides.filter("rows <> 0 or one <> 0 or two <> 0").select("ride_id", problem.alias("problem"), "old_trip_date", "new_trip_date")


def repair_trip_fact(target: VersionedTable, truth: VersionedTable, differing: DataFrame) -> None:
    """Give ``target`` the rows of ``truth`` on every date on which a ride differs; one commit switches them all."""
    # Rides without a date are in the partition of NULL; a missing ride has no old date.
    dates = F.when(F.col("problem") == "missing", F.array("new_trip_date")).otherwise(F.array("old_trip_date", "new_trip_date"))
    touched = {r["d"] and str(r["d"]) for r in differing.select(F.explode(dates).alias("d")).distinct().collect()}
    if touched:
        target.publish(truth.read_partitions(touched.__contains__).select(*FCT_TRIP_COLUMNS), replace=touched)
