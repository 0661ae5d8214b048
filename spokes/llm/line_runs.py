"""Line dedup against levelled sorted runs of line hashes.

Documents arrive in batches by ascending id.  The state is a set of runs: tables
of 128-bit line hashes, bucketed and sorted by hash, each with the first document
that held the line.  A batch reduces its own lines to one row per hash, merge-joins
them against every run to drop what is known, and adds the rest as a new run.  When
``FAN_IN`` runs share a level they are merged into one of the next level, so a
hash is rewritten only a logarithmic number of times.

A line stays only in the document that is recorded as its first.  The join that
decides this also uses the document id, so a line that a third of all documents
share is spread over all tasks.

Null and empty texts are one empty line.  A null id counts as the largest id.
Repeated rows (same id and text) get the same result.  Columns other than id and
text pass through :func:`drop_repeated_lines` unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.storage import new_path, prepare, stored

BATCHES = 4
FAN_IN = 2
MIN_CHARS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST_ID = (1 << 63) - 1

#: The same result in DuckDB SQL over ``documents``.
REPEATED_LINES_SQL = r"""
WITH docs AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
lines AS (
  SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS pos FROM docs
),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
),
firsts AS (SELECT key, min(doc_id) AS first_id FROM keyed WHERE length(key) >= 10 GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE first_id < doc_id) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE first_id IS NULL OR first_id >= doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN firsts USING (key) GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z folded."""
    key = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # lower() also folds letters beyond A-Z, so it only serves lines without any; it is much faster there.
    return F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


class LineRuns:
    """Runs of known line hashes by level."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, hashes: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            hashes.repartition(self.buckets, "h1")
            .write.format("parquet")
            .bucketBy(self.buckets, "h1")
            .sortBy("h1", "h2")
            .option("path", new_path(self.spark, "line-run"))
            .saveAsTable(name)
        )
        return name

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """Rows of ``hashes`` whose hash is in no run."""
        for level in self.levels:
            for run in level:
                hashes = hashes.join(self.spark.table(run).select("h1", "h2").hint("merge"), ["h1", "h2"], "left_anti")
        return hashes

    def add(self, hashes: DataFrame) -> DataFrame:
        """Keep ``hashes`` (none of them in a run) as a new run, merge full levels, and return the new run."""
        run = self._write(hashes)
        added = self.spark.table(run)
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FAN_IN:
                return added
            merged = self.spark.table(self.levels[level][0])
            for other in self.levels[level][1:]:
                merged = merged.union(self.spark.table(other))
            run, self.levels[level] = self._write(merged), []
            level += 1


def repeated_positions(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``id_key, text_key, dropped``: sorted positions of the lines each document loses, if any."""
    spark = docs.sparkSession
    shares = [k / batches for k in range(1, batches)]
    cuts = sorted(set(docs.select("id_key").approxQuantile("id_key", shares, 0.01))) if shares else []
    batch = F.lit(0)
    for c in cuts:
        batch = batch + (F.col("id_key") > F.lit(min(int(c), LAST_ID))).cast("int")
    key = line_key(F.col("line"))
    lines = stored(
        docs.select("id_key", "text_key", batch.alias("batch"), F.posexplode(F.split("body", "\n", -1)).alias("pos", "line"))
        .withColumn("key", key)
        .where(F.char_length("key") >= MIN_CHARS)
        .select("id_key", "text_key", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "batch"),
        "lines",
        "batch",
    )
    runs, dropped = LineRuns(spark), None
    for b in range(len(cuts) + 1):
        own = lines.where(F.col("batch") == b)
        added = runs.add(runs.unseen(own.groupBy("h1", "h2").agg(F.min("id_key").alias("id_key"))))
        lost = own.join(added, ["h1", "h2", "id_key"], "left_anti").select("id_key", "text_key", "pos")
        dropped = lost if dropped is None else dropped.union(lost)
    return dropped.groupBy("id_key", "text_key").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))


def without_positions(lines: Column, dropped: Column) -> Column:
    """``lines`` without the sorted positions ``dropped``: the stretches between them, each copied once."""
    cuts = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(cuts) - 1),
            lambda k: F.slice(lines, F.element_at(cuts, k) + 2, F.element_at(cuts, k + 1) - F.element_at(cuts, k) - 1),
        )
    )


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, more) as a struct ``doc`` with ``n_lines``, ``n_dropped`` and the ``kept`` text."""
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id_key"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("body"),
    ).withColumn("text_key", F.xxhash64("body"))
    dropped = repeated_positions(keyed.select("id_key", "text_key", "body"), batches)
    lines = F.split("body", "\n", -1)
    return keyed.join(dropped, ["id_key", "text_key"], "left").select(
        "doc",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("body"))
        .otherwise(F.array_join(without_positions(lines, F.col("dropped")), "\n"))
        .alias("kept"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the remaining text for every document of the folder."""
    prepare(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
