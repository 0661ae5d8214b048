"""Size-aware join of word-shingle sets by Jaccard similarity, and its connected groups.

A text's set holds the hashes of its runs of ``n`` words.  Texts with equal sets are
one class, so exact copies cost nothing further.  Two sets that reach the threshold
differ in few members, so their rarest members must meet:

* light sets (few members) enumerate all pairs among their rarest ``m + 2`` members;
* heavy sets put each of their rarest ``m + 1`` members into an inverted list, and
  the lists are scanned;
* sets a little above the boundary do both, so they meet light and heavy partners.

``m`` is the largest number of members a partner may lack.  The boundary is the size
at which both ways cost the same on a sample; it changes the speed, never the result.

Groups need no list of all their links.  Round one compares each list member with two
others only and joins what is linked.  Rounds two and three look at members of a list that are still in different
components, and skip pairs whose member counts per hash range already rule out the
threshold.  Round two takes only the likeliest partner of each member, so large groups
close up at a cost that follows the lists' length; round three takes all that are left.  Every candidate is checked on the full sets.

Null texts and texts without words have no set and stay alone.  Texts with fewer than
``n`` words have one member, their whole word sequence.  Repeated rows are fine.  A row
without an id belongs to the group of rows with the same set, and links nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.llm.components import components
from spokes.llm.storage import prepare, stored, sum_arrays
from spokes.llm.textblocks import as_bytes, mix, slices, words

COUNTERS = 1 << 20
#: Texts the boundary between light and heavy sets is fitted on.
BOUNDARY_SAMPLE = 500
LARGEST_LIGHT = 60
#: Members of one list that a task compares at once; longer lists are dealt out as pairs of blocks.
BLOCK = 1_000
BINS = 512
#: A count of this many or more is stored as this.
FULL = 255


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts end to end, and the offset of each text's set."""
    found = words(*as_bytes(texts), lower=True)
    at, hashes = found.windows(n)
    counts = np.diff(found.first)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            has = counts[short] > k
            whole[has] = mix(whole[has] + found.hashes[found.first[short[has]] + k] + np.uint64(1))
        at = np.concatenate([at, found.first[short]])
        order = np.argsort(at, kind="stable")
        at, hashes = at[order], np.concatenate([hashes, whole])[order]
    ends = np.searchsorted(at, found.first)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    starts = ends[:-1]
    fresh[starts[starts < len(hashes)]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[ends]


def set_keys(members: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    return mix(sums[ends[1:]] - sums[ends[:-1]] + np.diff(ends).astype(np.uint64)).view(np.int64)


def lacking(size: np.ndarray, percent: int) -> np.ndarray:
    """Members of a set of this size that a partner may lack."""
    return size - -(-size * percent // 100)


def by_rarity(members: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each set's members in one order that is the same for all sets, rare ones first."""
    seen = np.minimum(counts[(members & np.uint64(COUNTERS - 1)).astype(np.int64)], (1 << 24) - 1).astype(np.uint64)
    keys = (seen << np.uint64(40)) | (members >> np.uint64(24))
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        keys[a:b].sort()
    return keys


def signatures(members: np.ndarray, ends: np.ndarray, counts: np.ndarray, percent: int, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the set and value of every signature; linked sets share at least one."""
    size = np.diff(ends)
    keys, spare = by_rarity(members, ends, counts), lacking(size, percent)
    owner = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(keys)) - ends[owner]
    single = (place <= spare[owner]) & (size[owner] > boundary)
    owners, values = [owner[single]], [mix(keys[single])]
    light = np.flatnonzero((size > 1) & (size * percent <= 100 * boundary))
    for gap in range(1, int(spare[light].max(initial=-1)) + 2):
        first = np.flatnonzero((place + gap <= spare[owner] + 1) & (place + gap < size[owner]) & np.isin(owner, light))
        owners.append(owner[first])
        values.append(mix(mix(keys[first]) * np.uint64(3) + keys[first + gap]))
    return np.concatenate(owners), np.concatenate(values).view(np.int64)


def choose_boundary(texts: pa.Array, counts: np.ndarray, n: int, percent: int) -> int:
    """Size up to which enumerating pairs costs no more than scanning lists."""
    load = counts.sum() / COUNTERS
    scan, pairs = np.zeros(LARGEST_LIGHT + 1), np.zeros(LARGEST_LIGHT + 1)
    for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])], limit=1 << 16):
        members, ends = shingle_sets(batch["text"], n)
        size = np.diff(ends)
        keys, spare = by_rarity(members, ends, counts), lacking(size, percent)
        for i in np.flatnonzero((size > 0) & (size <= LARGEST_LIGHT)).tolist():
            lists = (keys[ends[i] : ends[i] + spare[i] + 1] >> np.uint64(40)).astype(float) - load
            scan[size[i]] += np.maximum(lists, 1).sum()
            pairs[size[i]] += (spare[i] + 2) * (spare[i] + 1) / 2
    return int(np.argmax(np.cumsum(scan - pairs)))


def summarise(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, size, class, bins`` per row, and per task one row of hashed member ``counts``.

    ``bins`` has the number of members in each of ``BINS`` hash ranges.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, total = ["doc_id", "size", "class", "bins", "counts"], np.zeros(COUNTERS, np.int32)
        for batch in slices(batches):
            members, ends = shingle_sets(batch["text"], n)
            total += np.bincount((members & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS).astype(np.int32)
            texts = len(ends) - 1
            cell = np.repeat(np.arange(texts), np.diff(ends)) * BINS + (members >> np.uint64(55)).astype(np.int64)
            bins = np.minimum(np.bincount(cell, minlength=texts * BINS), FULL).astype(np.uint8).reshape(-1, BINS)
            columns = [
                batch["doc_id"], pa.array(np.diff(ends)), pa.array(set_keys(members, ends)),
                pa.array([b.tobytes() for b in bins], pa.binary()), pa.nulls(texts, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)
        nothing = pa.nulls(1, pa.int64())
        columns = [nothing, nothing, nothing, pa.nulls(1, pa.binary()), pa.array([total.tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, "doc_id long, size long, class long, bins binary, counts binary")


def shared_signatures(docs: DataFrame, counts: np.ndarray, n: int, percent: int, boundary: int) -> DataFrame:
    """``signature, class, size``: the inverted lists, without those of a single row."""
    table = docs.sparkSession.sparkContext.broadcast(counts)  # COUNTERS numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            members, ends = shingle_sets(batch["text"], n)
            owner, value = signatures(members, ends, table.value, percent, boundary)
            columns = [pa.array(value), pa.array(set_keys(members, ends)[owner]), pa.array(np.diff(ends)[owner].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["signature", "class", "size"])

    order = Window.partitionBy("signature").orderBy("size", "class")
    near = docs.mapInArrow(run, "signature long, class long, size int").select(
        "*", F.lag("class").over(order).alias("before"), F.lead("class").over(order).alias("after")
    )
    # Copies of a text repeat its rows; one row for each set stays.
    is_first = F.col("before").isNull() | (F.col("before") != F.col("class"))
    shared = F.coalesce(F.col("before") != F.col("class"), F.lit(False)) | F.coalesce(F.col("after") != F.col("class"), F.lit(False))
    return near.where(is_first & (shared | F.col("after").isNotNull())).select("signature", "class", "size")


def most_alike(a: np.ndarray, b: np.ndarray, m: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Upper bound of the common members of sets of ``m`` and ``n`` members with the counts ``a`` and ``b``, and the union's size then."""
    least = np.minimum(a, b)
    most = least.sum(axis=1, dtype=np.int64)
    most = np.where((least == FULL).any(axis=1), np.minimum(m, n), most)
    return most, m + n - most


def possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (``u``, ``v``) whose member counts per hash range allow the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BINS) for c in ("a", "b"))
            common, union = most_alike(a, b, *(batch[c].to_numpy() for c in ("m", "n")))
            yield batch.select(["u", "v"]).filter(pa.array(100 * common >= percent * union))

    a = classes.select(F.col("class").alias("u"), F.col("bins").alias("a"), F.col("size").alias("m"))
    b = classes.select(F.col("class").alias("v"), F.col("bins").alias("b"), F.col("size").alias("n"))
    return pairs.join(a, "u").join(b, "v").select("u", "v", "a", "b", "m", "n").mapInArrow(run, "u long, v long")


def load_sets(docs: DataFrame, chosen: DataFrame, n: int) -> DataFrame:
    """``class, members`` for the documents in ``chosen`` (``doc_id``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            members, ends = shingle_sets(batch["text"], n)
            raw = [members[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(set_keys(members, ends)), pa.array(raw, pa.binary())], ["class", "members"])

    return docs.join(chosen, "doc_id", "left_semi").mapInArrow(run, "class long, members binary").dropDuplicates(["class"])


def linked(pairs: DataFrame, docs: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (``u``, ``v``) whose sets reach the threshold, compared in full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["a"], batch["b"], strict=True):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "candidates")
    used = pairs.select(F.explode(F.array("u", "v")).alias("class")).distinct()
    sets = stored(load_sets(docs, classes.join(used, "class").select("doc_id"), n), "sets")
    a = sets.select(F.col("class").alias("u"), F.col("members").alias("a"))
    b = sets.select(F.col("class").alias("v"), F.col("members").alias("b"))
    return stored(pairs.join(a, "u").join(b, "v").select("u", "v", "a", "b").mapInArrow(run, "u long, v long"), "links")


def few_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """For each list member the one before it by size, and one before it in an order of the list's own."""
    by_size = Window.partitionBy("signature").orderBy("size", "class")
    at_random = Window.partitionBy("signature").orderBy(F.xxhash64("class", F.pmod("signature", F.lit(4))), "class")
    pairs = None
    for order in (by_size, at_random):
        found = lists.select("class", "size", F.lag("class").over(order).alias("other"), F.lag("size").over(order).alias("other_size"))
        pairs = found if pairs is None else pairs.union(found)
    fits = F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent
    return pairs.where(F.col("other").isNotNull() & fits).select(F.least("class", "other").alias("u"), F.greatest("class", "other").alias("v")).distinct()


def with_components(lists: DataFrame, found: DataFrame) -> DataFrame:
    """``lists`` with the ``component`` of each class; a class without links is its own."""
    groups = found.select(F.col("node").alias("class"), "component")
    return lists.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))


def open_pairs(lists: DataFrame, classes: DataFrame, found: DataFrame, percent: int, likeliest: bool = False) -> DataFrame:
    """Pairs of a list in different components that may still reach the threshold; or only the ``likeliest`` of each member.

    Texts that share a passage share many lists; of lists with the same members only one is compared.
    """
    lists = with_components(lists, found)
    members = [F.bit_xor(F.xxhash64("class", F.lit(k))).alias(f"members{k}") for k in range(2)]
    mixed = (
        lists.groupBy("signature").agg(F.count("*").alias("length"), F.min("component").alias("a"), F.max("component").alias("b"), *members)
        .where("a <> b").groupBy("length", "members0", "members1").agg(F.min("signature").alias("signature"))
    )
    blocks = F.ceil(F.col("length") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class"), blocks).cast("int")
    dealt = (
        lists.join(mixed.select("signature", "length"), "signature")
        .select("signature", "class", "size", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("class", "size", "component", "own", F.xxhash64("signature", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), (F.col("own") == F.col("other")).alias("same"))
        .join(classes.select("class", "bins"), "class")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )

    def compare(rows: pa.Table) -> set[tuple[int, int]]:
        size, component, own, same = (rows[c].to_numpy() for c in ("size", "component", "own", "same"))
        key = rows["class"].to_numpy()
        bins = np.frombuffer(b"".join(rows["bins"].to_pylist()), np.uint8).reshape(-1, BINS)
        out: set[tuple[int, int]] = set()
        for i in range(len(key) - 1):
            rest = slice(i + 1, None)
            ok = (component[rest] != component[i]) & (same[i] | (own[rest] != own[i]))
            ok &= 100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i])
            at = np.flatnonzero(ok) + i + 1
            if len(at):
                common, union = most_alike(bins[at], bins[i], size[at], size[i])
                able = 100 * common >= percent * union
                at = at[able]
                if likeliest and len(at):
                    at = at[[np.argmax(common[able] / union[able])]]
                out.update((min(key[i], k), max(key[i], k)) for k in key[at])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        known: set[tuple[int, int]] = set()

        def emit(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            cells = rows["cell"].to_numpy()
            cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                fresh = compare(rows.slice(a, b - a)) - known
                if fresh:
                    known.update(fresh)
                    u, v = zip(*fresh, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])
                if len(known) > 1_000_000:
                    known.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch["cell"].to_numpy()
            last = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on in the next batch
            if last or (held and held[0]["cell"][0].as_py() != cells[0]):
                yield from emit(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from emit(pa.Table.from_batches(held))

    return dealt.mapInArrow(run, "u long, v long").distinct()


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when ``100 * |A and B| >= percent * |A or B|``; the
    component is the smallest id reachable by links.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = stored(summarise(docs, n), "set-sizes")
    counts = sum_arrays(rows.where("counts IS NOT NULL").select("counts"), np.int32, COUNTERS)
    sizes = rows.where("counts IS NULL").select("doc_id", "size", "class", "bins")
    sample = docs.where("text IS NOT NULL").limit(BOUNDARY_SAMPLE).toPandas()["text"]
    boundary = choose_boundary(pa.array(sample, pa.string()), counts, n, percent)
    lists = stored(shared_signatures(docs, counts, n, percent, boundary), "set-lists")
    classes = stored(
        sizes.where("size > 0 AND doc_id IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("bins").alias("bins"), F.first("size").alias("size")),
        "set-classes",
    )
    links = linked(possible(few_pairs(lists, percent), classes, percent), docs, classes, n, percent)
    links = links.union(linked(open_pairs(lists, classes, components(links), percent, likeliest=True), docs, classes, n, percent))
    more = linked(open_pairs(lists, classes, components(links), percent), docs, classes, n, percent)
    groups = components(links.union(more))
    named = (
        classes.select("class", "doc_id").join(groups.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("class", "component_id")
    return sizes.join(named, "class", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    prepare(spark)
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), n=4, percent=85)
