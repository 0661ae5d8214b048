"""Joins against dimension-sized tables.

A side is broadcast only when its row count is known and below a bound;
otherwise the join is left to the planner, which shuffles both sides (and
adaptive execution may still switch to a broadcast once it has measured the
side at runtime).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor (rows).  Station tables hold a
# few thousand rows per city; the bound keeps a broadcast well under 100 MB.
BROADCAST_MAX_ROWS = 2_000_000


def is_small(rows: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a side's measured ``rows`` is within ``max_rows``."""
    return rows is not None and rows <= max_rows


def small_side(df: DataFrame, rows: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its measured ``rows`` is within ``max_rows``."""
    if is_small(rows, max_rows):
        return F.broadcast(df)
    return df
