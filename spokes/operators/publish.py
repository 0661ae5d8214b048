"""Atomic publishing of table versions on any Hadoop-compatible file system.

A table is a folder of immutable version folders plus a ``_commits`` folder.
A version becomes visible only when its complete commit file is renamed into
place, which is atomic and never overwrites; a writer that fails before that leaves the
previous version current and readable.  Partitioned tables record which
version folder holds each partition, so a refresh rewrites only the partitions
it touches, the commit switches all of them at once, and a reader that needs a few
partitions opens no other files.  A commit also keeps the last batch each stream has
applied, so a batch that is replayed after a failure can be told and left out.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_part"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Makes files about a quarter smaller than the default; tables are written once and read often.
COMPRESSION = "zstd"


class _FileSystem:
    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._root = self._jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, rel: str):
        return self._root if rel in ("", ".") else self._jvm.org.apache.hadoop.fs.Path(self._root, rel)

    def exists(self, rel: str) -> bool:
        return bool(self._fs.exists(self.path(rel)))

    def list_names(self, rel: str) -> list[str]:
        p = self.path(rel)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def read_text(self, rel: str) -> str:
        stream = self._fs.open(self.path(rel))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, rel: str, text: str) -> None:
        """Create a new file that is complete once visible; fails if it exists, so two writers cannot both commit a version."""
        draft, final = self.path(f"{rel}.{uuid.uuid4().hex}.draft"), self.path(rel)
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        no_options = self._gateway.new_array(getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        files.rename(self._fs.makeQualified(draft), self._fs.makeQualified(final), no_options)


def _batches(previous: dict | None, batch: tuple[str, int] | None) -> dict[str, int]:
    """Last batch by stream, with ``batch`` added."""
    return {**(previous or {}).get("batches", {}), **dict([batch] if batch else [])}


def partition_dir(value) -> str:
    """Folder name Spark gives a partition value (dates and plain text)."""
    return f"{PART}={NULL_PARTITION if value is None else value}"


def dealt_by(df: DataFrame, value: Column) -> DataFrame:
    """``df`` with the rows of each ``value`` brought together in few tasks, ready to be written partitioned by it.

    Columns that are looked up or derived afterwards need not be moved.  Keep the column ``PART``,
    by which ``VersionedTable`` knows that the rows are dealt; it isn't stored.
    """
    return df.withColumn(PART, value).hint("rebalance", F.col(PART))


class VersionedTable:
    """A Parquet table published in atomic versions, optionally partitioned by one column."""

    def __init__(self, spark: SparkSession, root: str, partition_col: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_col = partition_col
        self._fs = _FileSystem(spark, self.root)

    def versions(self) -> list[int]:
        return sorted(int(n.split(".")[0]) for n in self._fs.list_names("_commits") if n.endswith(".json"))

    def commit(self, version: int | None = None) -> dict | None:
        known = self.versions()
        if not known:
            return None
        v = known[-1] if version is None else version
        return json.loads(self._fs.read_text(f"_commits/{v:08d}.json"))

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self, version: int | None = None) -> DataFrame | None:
        """The current (or a given) version, or None before the first publish."""
        meta = self.commit(version)
        if meta is None:
            return None
        return self.read_meta(meta)

    def _resolve(self, folder: str) -> str:
        return folder if ":/" in folder or folder.startswith("/") else f"{self.root}/{folder}"

    def adopt(self, path: str, schema: T.StructType) -> int:
        """Start the table from existing files at ``path`` without copying them."""
        version = max([0, *self.versions()]) + 1
        meta = {"version": version, "schema": json.loads(schema.json()), "folders": {"adopted": path}}
        return self.commit_version(meta)

    def partitions(self) -> list[str | None]:
        """Partition values of the current version as text, in order, None for NULL."""
        names = [f.removeprefix(f"{PART}=") for f in (self.commit() or {"folders": {}})["folders"]]
        return sorted((None if n == NULL_PARTITION else n for n in names), key=lambda n: (n is not None, n))

    def read_partitions(self, keep: Callable[[str | None], bool]) -> DataFrame | None:
        """The current version's partitions whose value (as text, None for NULL) ``keep`` accepts; other files stay closed."""
        meta = self.commit()
        if meta is None:
            return None
        kept = {partition_dir(v) for v in self.partitions() if keep(v)}
        return self.read_meta(meta | {"folders": {k: v for k, v in meta["folders"].items() if k in kept}})

    def has_batch(self, stream: str, batch: int) -> bool:
        """Whether ``batch`` of ``stream`` (or a later one) is part of the current version."""
        return batch <= (self.commit() or {}).get("batches", {}).get(stream, -1)

    def pointer(self, schema: T.StructType) -> dict:
        """Record of the current version for a release, which then reads these files with the columns of ``schema``."""
        meta = self.commit()
        return meta | {"schema": json.loads(schema.json()), "folders": {k: self._resolve(folder) for k, folder in meta["folders"].items()}}

    def start_from(self, other: VersionedTable) -> int:
        """Start the table with the current files of ``other``, which later changes here leave alone."""
        meta = other.commit()
        folders = {k: other._resolve(folder) for k, folder in meta["folders"].items()}
        return self.commit_version(meta | {"version": max([0, *self.versions()]) + 1, "folders": folders})

    def append(self, df: DataFrame, batch: tuple[str, int] | None = None) -> int:
        """Add ``df``'s rows as a new version holding every earlier folder plus one new folder.

        Nothing is rewritten; readers see either the table before or after the append.
        ``batch`` names the stream and micro-batch that the rows come from.
        """
        if self.partition_col is not None:
            raise ValueError("append is for unpartitioned tables")
        written_before = [int(n[2:]) for n in self._fs.list_names("") if n.startswith("v-")]
        version = max([0, *self.versions(), *written_before]) + 1
        folder = f"v-{version:08d}"
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(f"{self.root}/{folder}")
        return self.add_folder(folder, df.schema, batch, version)

    def add_folder(self, folder: str, schema: T.StructType, batch: tuple[str, int] | None = None, version: int | None = None) -> int:
        """Make Parquet files that lie in ``folder`` part of the table; a table that exists keeps its own schema."""
        previous = self.commit()
        version = version or max([0, *self.versions()]) + 1
        folders = {**(previous["folders"] if previous else {}), folder: folder}
        kept = previous["schema"] if previous else json.loads(schema.json())
        return self.commit_version({"version": version, "schema": kept, "folders": folders, "batches": _batches(previous, batch)})

    def read_meta(self, meta: dict) -> DataFrame:
        """The version described by a commit record."""
        schema = T.StructType.fromJson(meta["schema"])
        paths = [self._resolve(folder) for folder in meta["folders"].values()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if self.partition_col is not None:
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(*paths)

    def publish(self, df: DataFrame, replace: set | None = None, note: dict | None = None, batch: tuple[str, int] | None = None) -> int:
        """Write ``df`` as a new version and commit it at once; see ``write_version`` and ``append``."""
        written = self.write_version(df, replace, note)
        return self.commit_version(written | {"batches": _batches(self.commit(), batch)})

    def write_version(self, df: DataFrame, replace: set | None = None, note: dict | None = None) -> dict:
        """Write ``df`` into a new version folder without making it current.

        Unpartitioned tables are replaced whole.  For a partitioned table,
        ``replace=None`` replaces every partition; otherwise only the partition
        values in ``replace`` are replaced (those left without rows disappear)
        and all other partitions keep their current files.  ``df`` must then
        hold exactly the new rows of those partitions.  Rows that ``dealt_by``
        has dealt aren't moved again.  Returns the commit record for
        ``commit_version``.
        """
        previous = self.commit()
        written_before = [int(n[2:]) for n in self._fs.list_names("") if n.startswith("v-")]
        version = max([0, *self.versions(), *written_before]) + 1
        folder = f"v-{version:08d}"
        target = f"{self.root}/{folder}"
        if self.partition_col is None:
            df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(target)
            folders = {"": folder}
        else:
            # Rows of a partition come together first, so it gets few files; Spark splits the large ones.
            dealt = df if PART in df.columns else dealt_by(df, F.col(self.partition_col).cast("string"))
            (
                dealt.sortWithinPartitions(PART)
                .write.mode("errorifexists")
                .option("compression", COMPRESSION)
                .partitionBy(PART)
                .parquet(target)
            )
            written = {n: f"{folder}/{n}" for n in self._fs.list_names(folder) if n.startswith(f"{PART}=")}
            if replace is None or previous is None:
                folders = written
            else:
                dropped = {partition_dir(v) for v in replace}
                folders = {k: v for k, v in previous["folders"].items() if k not in dropped}
                folders.update(written)
        return {"version": version, "schema": json.loads(df.drop(PART).schema.json()), "folders": folders, **(note or {})}

    def commit_version(self, meta: dict) -> int:
        """Make a written version current; one atomic file creation."""
        self._fs.create_text(f"_commits/{meta['version']:08d}.json", json.dumps(meta, sort_keys=True))
        return meta["version"]


class Release:
    """Several versioned tables published together by one atomic release file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    def table(self, name: str, partition_col: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", partition_col)

    def releases(self) -> list[int]:
        return sorted(int(n.split(".")[0]) for n in self._fs.list_names("_releases") if n.endswith(".json"))

    def current(self) -> dict | None:
        known = self.releases()
        return json.loads(self._fs.read_text(f"_releases/{known[-1]:08d}.json")) if known else None

    def publish(self, written: dict[str, dict], note: dict | None = None) -> int:
        """Make the written versions of all tables current at once."""
        number = (self.releases() or [0])[-1] + 1
        body = {"release": number, "tables": written, **(note or {})}
        self._fs.create_text(f"_releases/{number:08d}.json", json.dumps(body, sort_keys=True))
        return number

    def read(self, name: str, partition_col: str | None = None) -> DataFrame | None:
        """A table as of the current release, or None before the first release."""
        current = self.current()
        if current is None or name not in current["tables"]:
            return None
        return self.table(name, partition_col).read_meta(current["tables"][name])
