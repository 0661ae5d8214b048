"""URL filter over sorted digest arrays.

A list of rules (host, path, allow or block) becomes sorted 64-bit xxhash keys of
``host + path`` with the full strings beside them.  Spark ships the files to every
executor, where tasks map them into memory instead of loading them.  For a batch of
URLs every host suffix and path prefix that a rule could have is hashed, one binary
search finds all hits, and the stored string confirms each, so a hash collision
never decides.  The longest matching rule wins; a URL without one is allowed.

Lists larger than ``PART_RULES`` are split into several arrays, which are built one
after another and probed in turn.  Null URLs and strings without ``://`` have an
empty host and path and match nothing.  An empty list allows everything.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.storage import prepare


PART_RULES = 2_000_000
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
JUDGED = "page_id long, host string, path string, rule string, verdict string"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z folded) and path."""
    found = URL.search(url or "")
    return (found[1].translate(FOLD), found[2]) if found else ("", "")


def build(rules: DataFrame, part_rules: int = PART_RULES) -> list[str]:
    """Ship ``rules`` (``host, path, verdict``) to all executors; returns the names of the arrays."""
    spark = rules.sparkSession
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    parts = -(-rules.count() // part_rules)
    names = []
    for k in range(parts):
        own = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(parts)) == k).toPandas()
        full = [(h + p).encode() for h, p in zip(own["host"], own["path"], strict=True)]
        keys = np.array([xxhash.xxh64_intdigest(x) for x in full], dtype=np.uint64)
        order = np.argsort(keys)
        full = [full[i] for i in order]
        arrays = {
            "keys": keys[order],
            "ends": np.cumsum([0, *map(len, full)]),
            "text": np.frombuffer(b"".join(full) + b"\0", np.uint8),
            "hosts": np.array([len(own["host"].iloc[i].encode()) for i in order], np.int32),
            "block": (own["verdict"].to_numpy() == "block")[order],
            "shapes": np.unique([(h.count("."), len(p)) for h, p in zip(own["host"], own["path"], strict=True)], axis=0),
        }
        name = f"urls-{uuid.uuid4().hex}"
        folder = tempfile.mkdtemp(prefix="url-digests-")  # read by the driver's file service alone
        for part, array in arrays.items():
            np.save(f"{folder}/{name}.{part}.npy", array)
            spark.sparkContext.addFile(f"{folder}/{name}.{part}.npy")
        names.append(name)
    return names


@lru_cache(maxsize=64)
def mapped(name: str) -> dict[str, np.ndarray]:
    return {
        part: np.load(SparkFiles.get(f"{name}.{part}.npy"), mmap_mode="r")
        for part in ("keys", "ends", "text", "hosts", "block", "shapes")
    }


def best_rules(parsed: list[tuple[str, str]], arrays: dict[str, np.ndarray]) -> dict[int, tuple[int, int, str, str]]:
    """For each URL with a match its longest rule: length, host length, rule, verdict."""
    shapes: dict[int, list[int]] = {}
    for dots, size in arrays["shapes"].tolist():
        shapes.setdefault(dots, []).append(size)
    owner, probes = [], []
    for i, (host, path) in enumerate(parsed):
        labels = host.split(".")
        for dots, sizes in shapes.items():
            if dots < len(labels):
                suffix = ".".join(labels[len(labels) - dots - 1 :])
                for size in sizes:
                    if size <= len(path):
                        owner.append(i)
                        probes.append((suffix, path[:size]))
    if not probes:
        return {}
    keys, ends = arrays["keys"], arrays["ends"]
    hashes = np.array([xxhash.xxh64_intdigest((h + p).encode()) for h, p in probes], dtype=np.uint64)
    at, stop = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, side="right")
    best: dict[int, tuple[int, int, str, str]] = {}
    for k in np.flatnonzero(at < stop).tolist():
        host, path = probes[k]
        full = (host + path).encode()
        for j in range(at[k], stop[k]):
            if arrays["hosts"][j] == len(host.encode()) and arrays["text"][ends[j] : ends[j + 1]].tobytes() == full:
                found = (len(host + path), len(host), host + path, "block" if arrays["block"][j] else "allow")
                best[owner[k]] = max(best.get(owner[k], found), found)
    return best


def judge(pages: DataFrame, names: list[str]) -> DataFrame:
    """Host, path, winning rule and verdict for every row of ``pages`` (``page_id``, ``url``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [split_url(u) for u in batch["url"].to_pylist()]
            best: dict[int, tuple[int, int, str, str]] = {}
            for name in names:
                for i, found in best_rules(parsed, mapped(name)).items():
                    best[i] = max(best.get(i, found), found)
            rows = [best.get(i, (0, 0, None, "allow")) for i in range(len(parsed))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["page_id"],
                    pa.array([h for h, _ in parsed], pa.string()),
                    pa.array([p for _, p in parsed], pa.string()),
                    pa.array([r[2] for r in rows], pa.string()),
                    pa.array([r[3] for r in rows], pa.string()),
                ],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(run, JUDGED)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page of the folder by ``RULES``."""
    prepare(spark)
    names = build(spark.createDataFrame(RULES, "host string, path string, verdict string"))
    return judge(spark.read.parquet(f"{folder}/pages.parquet"), names)
