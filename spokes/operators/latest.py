"""Keep one winning row per key.

The winner is the row with the greatest ordering tuple.  It is found with a
``max`` over a struct, which Spark aggregates partially on the map side: a key
that holds a large share of all rows collapses to one row per task before the
shuffle, so no single task ever receives a hot key's whole group (a
``row_number`` window would sort the whole group in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.operators.dealing import TASK_ROWS, tasks_for

WINNER = "_winner"
#: Flags of the rows of ``latest_per_id`` if it is asked for two states.
IS_LATEST, IS_EARLIER = "_is_latest", "_is_earlier"
#: A key with this share of all rows counts as large in ``latest_per_id``.
LARGE_SHARE = 0.001


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], earlier: Column | None = None) -> DataFrame:
    """One row per distinct ``keys`` value (NULL is a value), the greatest by ``order``.

    Ties on ``order`` go to the greatest remaining columns, compared in column
    order.  Struct ordering puts NULL lowest and compares text by UTF-8 bytes,
    which is Unicode code point order.  Identical candidates are
    interchangeable, so the result is deterministic.

    With ``earlier``, a condition on rows, each key also keeps its greatest row
    among those that meet it, which was the latest before the others came.
    ``IS_LATEST`` and ``IS_EARLIER`` tell the two apart; one row may be both.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    if earlier is None:
        best = df.groupBy(*keys).agg(F.max(packed).alias(WINNER))
        flags = []
    else:
        best = df.groupBy(*keys).agg(F.max(packed).alias("_now"), F.max(F.when(earlier, packed)).alias("_then"))
        now, then, flags = F.col("_now"), F.col("_then"), [IS_LATEST, IS_EARLIER]
        same = now.eqNullSafe(then)
        states = F.array(F.struct(now.alias(WINNER), F.lit(True).alias(IS_LATEST), same.alias(IS_EARLIER)))
        old = F.array(F.struct(then.alias(WINNER), F.lit(False).alias(IS_LATEST), F.lit(True).alias(IS_EARLIER)))
        best = best.select(*keys, F.inline(F.when(same | then.isNull(), states).otherwise(F.concat(states, old))))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"{WINNER}.{c}").alias(c) for c in order + rest], *flags).select(
        *df.columns, *flags
    )


def latest_per_id(df: DataFrame, key: str, order: Sequence[str], task_rows: int = TASK_ROWS, earlier: Column | None = None) -> DataFrame:
    """Like ``latest_per_key`` for a large table in which most keys have few rows.

    Combining copies before the shuffle means sorting all rows in the tasks that read them, which gains nothing
    for such keys and spills once a task reads much.  So only keys with a large share of all rows (and NULL) are
    combined there.  The other rows are dealt by key first and sorted once, in tasks of about ``task_rows`` rows.
    """
    # May name a few small keys too, but misses no large one.
    large = df.stat.freqItems([key], LARGE_SHARE).collect()[0][0]
    is_large = F.col(key).isNull() | F.coalesce(F.col(key).isin([k for k in large if k is not None]), F.lit(False))
    small = df.filter(~is_large).repartition(tasks_for(df, df.count(), task_rows), key)
    return latest_per_key(small, [key], order, earlier).unionByName(latest_per_key(df.filter(is_large), [key], order, earlier))
