"""Removal of every byte inside a long string that occurs more than once in the corpus.

A repeated string of ``LENGTH`` bytes is found by sorting suffixes, but only those
that can have a partner.  Each window of ``LENGTH`` bytes names one anchor: the
position in it with the smallest hash of the next ``ANCHOR`` bytes.  Equal windows
name equal anchors at the same place, so windows are compared within the group of one
anchor only.  Neighbouring windows with one anchor form a chunk.

* A chunk that occurs elsewhere as a whole is settled by its hash.
* Of the other chunks with a shared anchor, the suffixes at each window are sorted:
  by multikey partitioning on 8-byte words to a shallow depth, then the groups that
  still agree go through a blind trie, which skips the bytes a group has in common
  and looks only at the word where it branches.  What is still together after
  ``LENGTH`` bytes is repeated.
* An anchor with more than ``GROUP`` different chunks (a passage that countless texts
  quote) isn't gathered in one task; its windows are counted by hash instead.

Texts count as UTF-8 bytes, null as empty; matches never cross texts.  Repeated rows
are repeats of each other.  Strings are judged on the input, not on what is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.llm.storage import prepare, stored
from spokes.llm.textblocks import SpanHasher, as_bytes, slices

LENGTH = 200
ANCHOR = 64
GROUP = 5_000
SHALLOW = 32
#: Chunks whose suffixes a task sorts together.
SORTED_CHUNKS = 4_000
PLACE_BITS = 28


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor hash and chunk hash of every chunk."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    spans = SpanHasher(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = spans(at, at + ANCHOR)
    low = np.uint64((1 << PLACE_BITS) - 1)
    best = (hashes & ~low) | at.astype(np.uint64)
    width, span = LENGTH - ANCHOR + 1, 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    anchor = (best & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= offsets[text + 1]
    start = inside.copy()
    start[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(start)
    count = np.diff(np.concatenate([[0], np.cumsum(inside)])[np.concatenate([first, [len(inside)]])])
    own = text[first]
    whole = spans(first, first + count + LENGTH - 1) + (anchor[first] - first).astype(np.uint64)
    return own, first - offsets[own], count, hashes[anchor[first]].view(np.int64), whole.view(np.int64)


def equal_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which suffixes share ``LENGTH`` bytes with another one of their group."""
    words = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))
    order = np.argsort(group, kind="stable")
    group = group[order]

    def together(new: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number the groups that begin where ``new`` is set and drop those of one suffix."""
        group = np.cumsum(new)
        many = ~new
        many[:-1] |= ~new[1:]
        return group[many], order[many]

    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    group, order = together(new, order)
    for depth in range(0, LENGTH, 8):
        if not len(order):
            break
        word = words[starts[order] + min(depth, LENGTH - 8)].astype(np.uint64)
        new = np.ones(len(group), bool)
        new[1:] = group[1:] != group[:-1]
        if depth < SHALLOW:
            by = np.lexsort((word, group))
        else:
            # Blind trie: a group whose next word agrees descends unsorted; only branching groups are dealt out.
            first = np.flatnonzero(new)
            branch = np.maximum.reduceat(word, first) != np.minimum.reduceat(word, first)
            mine = np.flatnonzero(np.repeat(branch, np.diff(np.append(first, len(word)))))
            by = np.arange(len(word))
            by[mine] = mine[np.lexsort((word[mine], group[mine]))]
        order, word = order[by], word[by]
        new[1:] |= word[1:] != word[:-1]
        group, order = together(new, order)
    out = np.zeros(len(starts), bool)
    out[order] = True
    return out


def find_chunks(docs: DataFrame) -> DataFrame:
    """``row_key, place, windows, anchor, chunk`` for every chunk of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own, place, count, anchor, whole = chunks(*as_bytes(batch["text"]))
            columns = [batch["row_key"].take(pa.array(own)), pa.array(place), pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(whole)]
            yield pa.RecordBatch.from_arrays(columns, ["row_key", "place", "windows", "anchor", "chunk"])

    return docs.select("row_key", "text").mapInArrow(run, "row_key long, place long, windows int, anchor long, chunk long")


def cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (``row_key, place, windows, anchor``) with the bytes of each chunk."""
    lists = wanted.groupBy("row_key").agg(F.collect_list(F.struct("place", "windows", "anchor")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for key, text, parts in zip(batch["row_key"].to_pylist(), batch["text"], batch["parts"].to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes()
                rows += [(key, p["place"], p["windows"], p["anchor"], data[p["place"] : p["place"] + p["windows"] + LENGTH - 1]) for p in parts]
            names = ["row_key", "place", "windows", "anchor", "data"]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    # Repeated rows have the same key and text; one of them serves.
    once = docs.select("row_key", "text").join(lists, "row_key").dropDuplicates(["row_key"])
    return once.mapInArrow(run, "row_key long, place long, windows int, anchor long, data binary")


def window_runs(batch: pa.RecordBatch, hit: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """Runs of repeated windows; ``hit`` has a flag for each window, ``first`` where each chunk's flags begin."""
    edge = hit.copy()
    edge[1:] &= ~hit[:-1]
    edge[first] = hit[first]
    begin = np.flatnonzero(edge)
    chunk = np.searchsorted(first, begin, side="right") - 1
    runs = np.add.reduceat(hit.astype(np.int64), begin) if len(begin) else begin
    place = batch["place"].to_numpy()[chunk] + begin - first[chunk]
    return pa.RecordBatch.from_arrays([batch["row_key"].take(pa.array(chunk)), pa.array(place), pa.array(runs.astype(np.int32))], ["row_key", "place", "windows"])


def sort_groups(parts: DataFrame) -> DataFrame:
    """``row_key, place, windows``: repeated windows among chunks that share an anchor."""

    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        data, offsets = as_bytes(batch["data"])
        count = batch["windows"].to_numpy().astype(np.int64)
        first = np.cumsum(count) - count
        starts = np.arange(count.sum()) + np.repeat(offsets[:-1] - first, count)
        return window_runs(batch, equal_suffixes(data, starts, np.repeat(batch["anchor"].to_numpy(), count)), first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for whole in batches:
            for at in range(0, whole.num_rows, SORTED_CHUNKS):
                batch = whole.slice(at, SORTED_CHUNKS)
                anchors = batch["anchor"].to_numpy()
                last = int(np.searchsorted(anchors, anchors[-1]))  # this group may go on
                if held and (last or held[-1]["anchor"][-1].as_py() != anchors[0]):
                    yield settle([*held, batch.slice(0, last)])
                    held = []
                elif last:
                    yield settle([batch.slice(0, last)])
                held.append(batch.slice(last))
        if held:
            yield settle(held)

    dealt = parts.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "row_key long, place long, windows int")


def count_windows(parts: DataFrame) -> DataFrame:
    """The same as :func:`sort_groups` for anchors with any number of chunks, by counting window hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            data, offsets = as_bytes(batch["data"])
            count = batch["windows"].to_numpy().astype(np.int64)
            own = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
            starts = offsets[own] + place
            columns = [batch["row_key"].take(pa.array(own)), pa.array(batch["place"].to_numpy()[own] + place), pa.array(SpanHasher(data)(starts, starts + LENGTH).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["row_key", "place", "window"])

    windows = parts.select("row_key", "place", "windows", "data").mapInArrow(run, "row_key long, place long, window long")
    many = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    return windows.join(many, "window").select("row_key", "place", F.lit(1).alias("windows"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``row_key, place, windows``: runs of window starts whose ``LENGTH`` bytes occur elsewhere too."""
    by_chunk = Window.partitionBy("anchor").orderBy("chunk")
    before, after = F.lag("chunk").over(by_chunk), F.lead("chunk").over(by_chunk)
    first = F.first("chunk").over(by_chunk.rowsBetween(Window.unboundedPreceding, 0))
    shared = stored(
        find_chunks(docs)
        .select("*", before.alias("before"), after.alias("after"), first.alias("first"))
        .where("before IS NOT NULL OR after IS NOT NULL")
        .select(
            "row_key", "place", "windows", "anchor",
            F.expr("coalesce(before = chunk, false) OR coalesce(after = chunk, false)").alias("whole"),
            # One row for each chunk of an anchor that has several.
            F.expr("coalesce(before <> chunk, false) OR (coalesce(after <> chunk, false) AND first = chunk)").alias("differs"),
        ),
        "shared-chunks",
    )
    partial = shared.where("differs").select("row_key", "place", "windows", "anchor")
    sizes = partial.groupBy("anchor").agg(F.count("*").alias("chunks")).where(F.col("chunks") > GROUP)
    parts = stored(cut_out(docs, partial).join(sizes, "anchor", "left"), "chunk-bytes")
    return (
        shared.where("whole").select("row_key", "place", "windows")
        .union(sort_groups(parts.where("chunks IS NULL")))
        .union(count_windows(parts.where("chunks IS NOT NULL")))
    )


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Sizes and a digest of what is left of each text; ``with_text`` adds the remaining bytes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    spans = repeated_windows(docs).groupBy("row_key").agg(F.collect_set(F.struct("place", "windows")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    found = spans.values
                    place, count = found.field("place").to_numpy(), found.field("windows").to_numpy()
                    np.add.at(edges, place, 1)
                    np.add.at(edges, place + count + LENGTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                left = data[~gone].tobytes()
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), runs, hashlib.sha256(left).hexdigest(), left if with_text else None))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    out = docs.join(spans, "row_key", "left").select("doc_id", "text", "spans")
    out = out.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return out if with_text else out.drop("kept")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of the folder without its repeated strings."""
    prepare(spark)
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
