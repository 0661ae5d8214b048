"""Intermediate tables in the folder that the cluster shares for checkpoints."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from spokes import session

#: Rows of a table that Spark hands to a Python task at once; texts are long.
BATCH_ROWS = 1_000
#: Bytes of such a batch; a longer row travels alone.
BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """The library's session settings, and small batches so that long texts fit in a task's memory."""
    session.prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def new_path(spark: SparkSession, name: str) -> str:
    """A folder no other run uses."""
    return f"{session.store_root(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor depend on lost executors."""
    path = new_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sum_arrays(rows: DataFrame, kind: type, size: int) -> np.ndarray:
    """Element-wise sum of the arrays of ``size`` numbers that the binary column of ``rows`` holds.

    Each of a few stretches is added up in a task of its own, so the driver gets one array, however many rows there are.
    """

    def stretches(row: tuple) -> list[tuple[int, np.ndarray]]:
        wide = np.float64 if np.issubdtype(kind, np.floating) else np.int64
        return list(enumerate(np.array_split(np.frombuffer(row[0], kind).astype(wide), 16)))

    parts = dict(rows.rdd.flatMap(stretches).reduceByKey(np.add, 16).collect())
    return np.concatenate([parts[k] for k in sorted(parts)]) if parts else np.zeros(size)
