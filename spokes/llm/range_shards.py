"""Shards of near equal size from sampled splitters.

Every row gets a key: a hash of its text, then a hash of the row, so equal texts
lie side by side, yet a text that a third of all rows share still has many keys.
A sample drawn in proportion to row size gives the quantiles that split the keys
into ranges of similar size.  Exact totals per range then tell at which byte each
range starts, and a range that reaches beyond a shard's share is cut there, beside
the copies of a text rather than between them if they are few.

Null texts count as empty.  Repeated rows are separate rows.  Any id may be null.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.llm.storage import prepare, stored

SHARDS = 40
ROW_BYTES = 16
RANGES_PER_SHARD = 16
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 32
#: Keys of one text; 30 bits of its hash and 23 of the row's fill the exact integers of a double.
KEYS_PER_TEXT = 1 << 23
#: Copies of a text stay in one shard if they take at most this part of it.
WHOLE_PART = 0.02


def splitters(rows: DataFrame, ranges: int, total: int) -> list[float]:
    """Boundaries of ``ranges`` key ranges of similar size; ``total`` is the size of all rows.

    A boundary lies at the edge of a text's keys, unless the text fills more than a range.
    """
    # A row of size s is drawn with the chance 1 - exp(-s * rate), in the scan: only the sample travels.
    rate = ranges * SAMPLES_PER_RANGE / max(total, 1)
    chance = (F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1 << 52)) + 1) / float(1 << 52)
    sample = rows.where(-F.log(chance) < F.col("size") * rate).select("key")
    keys = sorted(r.key for r in sample.toLocalIterator())
    cuts = sorted({keys[len(keys) * k // ranges] for k in range(1, ranges)}) if keys else []
    texts = [cut // KEYS_PER_TEXT for cut in cuts]
    shared = {a for a, b in zip(texts, texts[1:], strict=False) if a == b}
    return sorted({cut if text in shared else text * KEYS_PER_TEXT for cut, text in zip(cuts, texts, strict=True)} - {0.0})


def shard_rows(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id``, ``text``)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.monotonically_increasing_id().alias("row"),
        ).select(
            "doc_id", "size", "text_crc32", "row",
            (F.pmod("text_hash", F.lit(1 << 30)) * KEYS_PER_TEXT + F.pmod(F.xxhash64("doc_id", "row"), F.lit(KEYS_PER_TEXT))).cast("double").alias("key"),
        ),
        "shard-rows",
    )
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * RANGES_PER_SHARD, -(-n_rows // ROWS_PER_RANGE))
    splits = [-float("inf"), *splitters(rows, ranges, total), float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    ranged = Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(rows)
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("range").collect()
    starts, at_byte, at_row = [], 0, 0
    for t in totals:  # one row per range
        starts.append((t["range"], at_byte, at_row))
        at_byte, at_row = at_byte + t["bytes"], at_row + t["rows"]
    begins = docs.sparkSession.createDataFrame(starts, "range double, at_byte long, at_row long")
    order = Window.partitionBy("range").orderBy("key", "row")
    copies = Window.partitionBy("range", F.floor(F.col("key") / KEYS_PER_TEXT))
    after = F.col("at_byte") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    ordered = ranged.join(F.broadcast(begins), "range").select(
        "*", after.alias("after"), (F.col("at_row") + F.row_number().over(order)).alias("place")
    ).select("*", F.sum("size").over(copies).alias("copies_size"), F.max("after").over(copies).alias("copies_after"))
    share = max(at_byte, 1) / shards
    middle = F.when(F.col("copies_size") <= WHOLE_PART * share, F.col("copies_after") - F.col("copies_size") / 2).otherwise(F.col("after") - F.col("size") / 2)
    placed = stored(
        ordered.select(
            "doc_id", "size", "text_crc32", F.least(F.floor(middle / share), F.lit(shards - 1)).cast("int").alias("shard"), "place"
        ),
        "shard-places",
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document of the folder."""
    prepare(spark)
    return shard_rows(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
