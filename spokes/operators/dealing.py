"""How many tasks a large shuffle is dealt to.

A session's number of shuffle partitions is fixed, so its tasks grow with the table until they spill.
Steps that know how many rows they deal ask for as many tasks as keep each one's rows in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task sorts or groups, few enough to stay in memory.
TASK_ROWS = 600_000


def tasks_for(df: DataFrame, rows: int, task_rows: int = TASK_ROWS) -> int:
    """Tasks of about ``task_rows`` rows for ``rows`` rows, at least one for each core of ``df``'s session."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // task_rows))
