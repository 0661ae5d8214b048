"""Benchmark items inside documents, found in a latent space and confirmed word by word.

Documents are cut into overlapping passages of two blocks of ``BLOCK`` words.  With
TF-IDF weights over the terms of the benchmark, passages form a sparse matrix; a
randomised SVD, computed where the passages are, gives the directions in which they
vary.  Passages whose cosine with an item reaches ``MIN_COSINE`` in that space are
candidates, also when words were changed, added or left out.  A candidate is a leak if
the longest common subsequence of words covers ``SURE_SHARE`` of the item, or
``MIN_SHARE`` and at least half of the item's most telling words, its answer, are in
that stretch, which is at most ``SPREAD`` times as long as the item.

The benchmark is a stated query set: it is taken in blocks of ``ITEMS`` items, each
compared with all documents.  Null and empty texts have no passages and no leaks, and
items without words match nothing.  Repeated rows each report their leaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.storage import prepare, sum_arrays
from spokes.llm.textblocks import Words, as_bytes, slices, words

BLOCK = 32
ITEMS = 256
RANK = 256
#: Terms in more than this share of all blocks say little about an item; they count only where an item has too few others.
COMMON = 0.01
MIN_COSINE = 0.35
MIN_SHARE = 0.6
SURE_SHARE = 0.8
ANSWER_WORDS = 6
#: A leaked item may be so many times as long as the item itself.
SPREAD = 2
SHORT = 6
LEAKS = "doc_id long, item_id long, share double, first_word long, last_word long"


class Terms:
    """The benchmark's terms in a batch, by block of words."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = np.sort(vocabulary)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.vocabulary >> np.uint64(44)).astype(np.int64)] = True

    def find(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Block and term of each occurrence, once per block, and the number of the first block of each text."""
        blocks = np.concatenate([[0], np.cumsum(-(-np.diff(found.first) // BLOCK))])
        at = np.flatnonzero(self.maybe[(found.hashes >> np.uint64(44)).astype(np.int64)])
        term = np.searchsorted(self.vocabulary, found.hashes[at])
        hit = self.vocabulary[np.minimum(term, len(self.vocabulary) - 1)] == found.hashes[at]
        at, term = at[hit], term[hit]
        text = np.searchsorted(found.first, at, side="right") - 1
        block = blocks[text] + (at - found.first[text]) // BLOCK
        once = np.unique(block * len(self.vocabulary) + term)
        return once // len(self.vocabulary), once % len(self.vocabulary), blocks


def sums(rows: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sum of the ``rows`` of each of ``n`` owners; ``owner`` ascends."""
    out = np.zeros((n, rows.shape[1]), np.float32)
    if len(owner):
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        out[owner[first]] = np.add.reduceat(rows, first, axis=0)
    return out


def block_sums(rows: np.ndarray, term: np.ndarray, block: np.ndarray, n: int) -> np.ndarray:
    """Sum of the ``rows`` of each block's terms; ``block`` ascends.

    The first terms of many blocks are added together, then the second ones, and so on, in stretches that fit a cache.
    """
    out = np.zeros((n, rows.shape[1]), np.float32)
    if not len(block):
        return out
    count = np.bincount(block, minlength=n)
    place = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
    table = np.full((int(count.max()), n), len(rows))
    table[place, block] = term
    rows = np.vstack([rows, np.zeros((1, rows.shape[1]), np.float32)])
    step = 512
    found = np.empty((step, rows.shape[1]), np.float32)
    for a in range(0, n, step):
        part, to = table[:, a : a + step], out[a : a + step]
        for k in range(int(count[a : a + step].max())):
            to += np.take(rows, part[k], axis=0, out=found[: len(to)], mode="clip")
    return out


def passages(by_block: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Each block plus the next of the same text."""
    out = by_block.copy()
    goes_on = np.ones(len(out), bool)
    goes_on[blocks[1:][blocks[1:] > 0] - 1] = False
    at = np.flatnonzero(goes_on)
    out[at] += by_block[at + 1]
    return out


def term_counts(docs: DataFrame, terms: Terms) -> tuple[np.ndarray, int]:
    """Blocks that hold each term, and all blocks."""
    n = len(terms.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n + 1, np.int64)
        for batch in slices(batches):
            _, term, blocks = terms.find(words(*as_bytes(batch["text"]), lower=True))
            total += np.bincount(np.append(term, n), minlength=n + 1)
            total[n] += blocks[-1] - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n + 1)), pa.array(total)], ["term", "blocks"])

    rows = docs.mapInArrow(run, "term long, blocks long").groupBy("term").agg(F.sum("blocks").alias("blocks")).toPandas()
    out = np.zeros(n + 1, np.int64)
    out[rows["term"]] = rows["blocks"]
    return out[:n], int(out[n])


def latent_axes(docs: DataFrame, terms: Terms, weight: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Weighted terms x ``RANK`` axes: right singular vectors of all passages, from one pass.

    With A the passages and R random columns, the passes sum ``A'(A R)`` where the
    passages are; its Nystroem form gives the singular vectors.  The items count as
    passages too, so that each is represented even if it leaked only once.
    """
    n = len(weight)
    draw = np.random.default_rng(7).standard_normal((n, min(RANK + 16, n))).astype(np.float32)
    weighted = draw * weight[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(draw)
        for batch in slices(batches):
            block, term, blocks = terms.find(words(*as_bytes(batch["text"]), lower=True))
            use = weight[term] > 0
            block, term = block[use], term[use]
            if not len(block):
                continue
            images = passages(block_sums(weighted, term, block, int(blocks[-1])), blocks)
            # A term of block b is in the passages that begin at b and at b - 1.
            both = images.copy()
            both[1:] += images[:-1]
            first = blocks[:-1][blocks[:-1] < len(both)]
            both[first] = images[first]
            order = np.argsort(term, kind="stable")
            total += sums(both[block[order]], term[order], n)
        yield pa.RecordBatch.from_arrays([pa.array([(total * weight[:, None]).tobytes()], pa.binary())], ["part"])

    sketch = sum_arrays(docs.mapInArrow(run, "part binary"), np.float32, draw.size).reshape(draw.shape)
    sketch = sketch + items.T @ (items @ draw) * max(1.0, np.abs(sketch).max() / 100)
    core = draw.T @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > values.max() * 1e-7
    axes, _, _ = np.linalg.svd(sketch @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return (axes[:, :RANK] * weight[:, None]).astype(np.float32)


def common_words(item: list[int], stretch: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = open_ = (1 << len(item)) - 1
    for word in stretch:
        match = open_ & places.get(word, 0)
        open_ = (open_ + match | open_ - match) & full
    return len(item) - open_.bit_count()


def matches(item: list[int], stretch: list[int]) -> Iterator[tuple[float, int, int]]:
    """Share of the item's words, in order, and borders of every window with ``MIN_SHARE`` or more of them.

    Windows are ``SPREAD`` times as long as the item, so that words scattered over a long text aren't taken for it.
    An item of up to ``SHORT`` words counts only word for word.
    """
    if len(item) <= SHORT:
        for begin in range(len(stretch) - len(item) + 1):
            if stretch[begin : begin + len(item)] == item:
                yield 1.0, begin, begin + len(item)
        return
    # Each word that the stretch lacks is missing from any common subsequence.
    if len(item) - len(set(item).difference(stretch)) < MIN_SHARE * len(item) or common_words(item, stretch) < MIN_SHARE * len(item):
        return
    wide = SPREAD * len(item)
    for begin in range(0, max(len(stretch) - wide, 0) + 1, max(len(item) // 4, 1)):
        share = common_words(item, stretch[begin : begin + wide]) / len(item)
        if share >= MIN_SHARE:
            yield share, begin, min(begin + wide, len(stretch))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class LeakFinder:
    """Finds the items of one block of the benchmark in any batch of texts."""

    def __init__(self, docs: DataFrame, ids: list[int], texts: list[str]):
        found = words(*as_bytes(pa.array(texts, pa.string())), lower=True)
        self.ids = ids
        self.items = [found.hashes[a:b].tolist() for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        self.terms = Terms(np.unique(found.hashes))
        held, blocks = term_counts(docs, self.terms)
        self.weight = np.log1p((blocks + 1) / (held + 1)).astype(np.float32)
        term = np.searchsorted(self.terms.vocabulary, found.hashes)
        ignored = held > max(COMMON * blocks, 10)
        # The rarer half of each item's terms always counts, so that items which leaked widely or have frequent words only are found.
        for a, b in zip(found.first[:-1], found.first[1:], strict=True):
            own = np.unique(term[a:b])
            ignored[own[np.argsort(held[own], kind="stable")][: -(-len(own) // 2)]] = False
        self.weight[ignored] = 0
        matrix = np.zeros((len(ids), len(self.weight)), np.float32)
        matrix[found.text, term] = self.weight[term]
        self.axes = latent_axes(docs, self.terms, self.weight, matrix)
        self.places = unit((matrix > 0) @ self.axes)
        telling = dict(zip(self.terms.vocabulary.tolist(), self.weight.tolist(), strict=True))
        self.answers = [sorted(set(i), key=lambda w: (-telling[w], w))[:ANSWER_WORDS] for i in self.items]

    def leaks(self, texts: pa.Array) -> list[tuple[int, int, float, int, int]]:
        """Number of the text, item id, share of its words found, first and last word of the stretch."""
        found = words(*as_bytes(texts), lower=True)
        block, term, blocks = self.terms.find(found)
        use = self.weight[term] > 0
        if not use.any():
            return []
        images = unit(passages(block_sums(self.axes, term[use], block[use], int(blocks[-1])), blocks))
        best: dict[tuple[int, int], tuple[int, float, int, int, int]] = {}
        for at, item in np.argwhere(images @ self.places.T >= MIN_COSINE).tolist():
            text = int(np.searchsorted(blocks, at, side="right")) - 1
            words_of = self.items[item]
            middle = int(found.first[text]) + (at - int(blocks[text])) * BLOCK
            first = max(int(found.first[text]), middle - len(words_of))
            last = min(int(found.first[text + 1]), middle + 2 * BLOCK + len(words_of))
            stretch = found.hashes[first:last].tolist()
            for share, begin, end in matches(words_of, stretch):
                answer = self.answers[item]
                answered = 2 * len(set(answer) & set(stretch[begin:end])) >= len(answer)
                if share >= (MIN_SHARE if answered else SURE_SHARE):
                    row = (text, share, -first - begin, item, first + end)
                    best[text, item] = max(best.get((text, item), row), row)
        return [(text, self.ids[item], share, -first - int(found.first[text]), last - int(found.first[text])) for text, share, first, item, last in best.values()]


def finders(docs: DataFrame, benchmark: DataFrame) -> Iterator[LeakFinder]:
    """One finder for every ``ITEMS`` items of ``benchmark`` (``item_id``, ``text``)."""
    ids: list[int] = []
    texts: list[str] = []
    for row in benchmark.where("item_id IS NOT NULL AND text RLIKE '[^ \\\\t-\\\\r]'").select("item_id", "text").distinct().toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        if len(ids) == ITEMS:
            yield LeakFinder(docs.select("text"), ids, texts)
            ids, texts = [], []
    if ids:
        yield LeakFinder(docs.select("text"), ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item it leaks."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    out = docs.sparkSession.createDataFrame([], LEAKS)
    for finder in finders(docs, benchmark):

        def run(batches: Iterator[pa.RecordBatch], finder: LeakFinder = finder) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows = finder.leaks(batch["text"])
                if rows:
                    text, item, share, first, last = zip(*rows, strict=True)
                    columns = [batch["doc_id"].take(pa.array(text)), pa.array(item, pa.int64()), pa.array(share), pa.array(first), pa.array(last)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "share", "first_word", "last_word"])

        out = out.union(docs.mapInArrow(run, LEAKS))
    return out


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a leak, with all their columns."""
    out = docs
    for finder in finders(docs, benchmark):

        def run(batches: Iterator[pa.RecordBatch], finder: LeakFinder = finder) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[row[0] for row in finder.leaks(batch["text"])]] = False
                yield batch.filter(pa.array(clean))

        out = out.mapInArrow(run, docs.schema)
    return out


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of the folder."""
    prepare(spark)
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
