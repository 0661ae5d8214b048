"""Collocations: phrases whose words stand together more often than chance would have it.

Phrases are counted by length, one pass over the texts each.  A phrase can be frequent only if both
phrases one word shorter in it are, so a pass counts few others.  Each task builds an acyclic
automaton from its sorted phrases: a state for each beginning, a weight where a phrase ends.  The
automata are cut by ranges of beginnings; a range's automata are united by adding weights, and what
is too rare goes.  The frequent phrases of all lengths then form automata again, through which the
parts of every candidate run to find their counts.

A phrase counts all its occurrences in the pieces between punctuation marks and line ends, in the
texts of one language.  A-Z count as a-z.  A null text is empty, a null language is ``und``, and
repeated rows count again.  Other columns are ignored.  An empty table has no phrases.

Words are told apart by 64-bit hashes within a language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.llm.storage import prepare, stored
from spokes.llm.textblocks import BASE, LOWER, SpanHasher, as_bytes, mix, slices

LONGEST = 5
LEAST = 100
BEST = 2_000

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[[0x20, 0x09]] = True

#: Text a task looks at together, and phrases it gathers before it passes them on.
SLICE_BYTES = 4 << 20
GATHERED = 4_000_000
#: Bits for each frequent phrase in the filter of the next pass, and its greatest size (64 MB); a fuller one lets more pass.
FILTER_BITS = 16
FILTER_MAX_BITS = 1 << 29


@dataclass
class Automaton:
    """States by depth, in the order of their paths: last word, state before, and weight if a phrase ends there."""

    words: list[np.ndarray]
    before: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def build(cls, paths: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> Automaton:
        """From phrases in any order (rows of words, 0 beyond the end); equal ones add up."""
        order = np.lexsort(paths.T[::-1])
        paths, lengths, weights = paths[order], lengths[order], weights[order]
        new = np.zeros(len(paths), bool)
        new[:1] = True
        state = np.zeros(len(paths), np.int64)
        out = cls([], [], [])
        for depth in range(paths.shape[1]):
            # Each phrase adds the states beyond what it shares with the one before.
            new[1:] |= paths[1:, depth] != paths[:-1, depth]
            reach = lengths > depth
            at = np.flatnonzero(new & reach)
            out.words.append(paths[at, depth])
            out.before.append(state[at])
            state = np.cumsum(new & reach) - 1
            ends = lengths == depth + 1
            out.weights.append(np.zeros(len(at), np.int64))
            np.add.at(out.weights[-1], state[ends], weights[ends])
        return out

    def phrases(self, least: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Paths, lengths and weights of the phrases of a weight of ``least`` or more."""
        paths, lengths, weights = [], [], []
        for depth, found in enumerate(self.weights):
            at = np.flatnonzero(found >= least)
            path = np.zeros((len(at), len(self.words)), np.int64)
            weights.append(found[at])
            lengths.append(np.full(len(at), depth + 1))
            for d in range(depth, -1, -1):
                path[:, d] = self.words[d][at]
                at = self.before[d][at]
            paths.append(path)
        return np.concatenate(paths), np.concatenate(lengths), np.concatenate(weights)

    def counts(self, paths: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Weight of each phrase, 0 if unknown: all run through the states together."""
        found = np.zeros(len(paths), np.int64)
        state = np.zeros(len(paths), np.int64)
        alive = np.arange(len(paths))
        for depth, words in enumerate(self.words):
            alive = alive[lengths[alive] > depth]
            known, asked = _steps(self.before[depth], words), _steps(state[alive], paths[alive, depth])
            at = np.searchsorted(known, asked)
            hit = at < len(known)
            hit[hit] = known[at[hit]] == asked[hit]
            alive, at = alive[hit], at[hit]
            state[alive] = at
            ends = lengths[alive] == depth + 1
            found[alive[ends]] = self.weights[depth][at[ends]]
        return found


def _steps(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    """State and word as one value that sorts like the pair."""
    both = np.empty((len(state), 2), ">i8")
    both[:, 0], both[:, 1] = state, word ^ np.int64(-(1 << 63))
    return both.reshape(-1).view("S16")


@dataclass
class Text:
    """Words of many texts in order: bytes, borders, piece, number of the text, and hash within its language."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    words: np.ndarray


def split_words(batch: pa.RecordBatch) -> Text:
    """The words of ``text`` in the languages ``lang``."""
    texts = pc.fill_null(batch["text"].cast(pa.large_binary()), b"")
    data, offsets = as_bytes(pc.binary_join_element_wise(texts, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary())))
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = ~ENDS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(offsets, starts, side="right") - 1
    names, at = as_bytes(batch["lang"])
    language = SpanHasher(names)(at[:-1], at[1:])
    # Multiplied, so that "en" in texts of "es" differs from "es" in texts of "en".
    words = mix(SpanHasher(data)(starts, ends) * np.uint64(BASE) + language[text]).view(np.int64)
    words[words == 0] = 1
    return Text(data, starts, ends, np.searchsorted(np.flatnonzero(ENDS_PIECE[data]), starts), text, words)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, id, n`` of the words of each stretch of text, and with no word the number of all."""
    for batch in slices(batches, limit=SLICE_BYTES):
        text = split_words(batch)
        ids, first, n = np.unique(text.words, return_index=True, return_counts=True)
        sizes = (text.ends - text.starts)[first]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        spelled = text.data[np.repeat(text.starts[first] - offsets[:-1], sizes) + np.arange(offsets[-1])]
        words = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets), pa.py_buffer(spelled))
        langs = batch["lang"].take(pa.array(text.text[first]))
        yield pa.RecordBatch.from_arrays([langs.cast(pa.string()), words.cast(pa.string()), pa.array(ids), pa.array(n)], ["lang", "word", "id", "n"])
        own = np.bincount(text.text, minlength=batch.num_rows)
        none = pa.nulls(batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch["lang"].cast(pa.string()), none.cast(pa.string()), none.cast(pa.int64()), pa.array(own)], ["lang", "word", "id", "n"])


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words."""
    last = len(words) - length + 1
    found = np.zeros(max(last, 0), np.uint64)
    for k in range(length):
        found = found * np.uint64(BASE) + words[k : k + len(found)].view(np.uint64)
    return mix(found)


def bits_of(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte and bit of each hash in a filter of ``size`` bits, a power of two."""
    at = hashes & np.uint64(size - 1)
    return (at >> np.uint64(3)).astype(np.int64), np.left_shift(1, (at & np.uint64(7)).astype(np.uint8), dtype=np.uint8)


def phrase_filter(frequent: DataFrame, length: int) -> np.ndarray:
    """A set of bits that holds at least the ``frequent`` phrases (``phrase``)."""
    wanted, size = FILTER_BITS * frequent.count(), 1 << 10
    while size < min(wanted, FILTER_MAX_BITS):
        size *= 2

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size // 8, np.uint8)
        for batch in batches:
            words = np.asarray(batch["phrase"].flatten()).reshape(-1, length)
            at, bit = bits_of(run_hashes(words), size)
            np.bitwise_or.at(bits, at, bit)
        yield pa.RecordBatch.from_arrays([pa.array([bits.tobytes()])], ["bits"])

    parts = frequent.select("phrase").repartition(8).mapInArrow(set_bits, "bits binary")
    return parts.rdd.map(lambda r: np.frombuffer(r[0], np.uint8)).treeReduce(np.bitwise_or)


def run_hashes(paths: np.ndarray) -> np.ndarray:
    """Like ``phrase_hashes`` for phrases in rows."""
    found = np.zeros(len(paths), np.uint64)
    for k in range(paths.shape[1]):
        found = found * np.uint64(BASE) + np.ascontiguousarray(paths[:, k]).view(np.uint64)
    return mix(found)


def shard_automata(length: int, known, ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts a task's phrases of ``length`` words whose parts one word shorter are in the filter ``known``."""

    def by_range(gathered: list[np.ndarray], weights: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        paths, n = np.concatenate(gathered), np.concatenate(weights)
        home = (run_hashes(paths[:, :2]) % np.uint64(ranges)).astype(np.int64)
        for part in np.unique(home):
            own = home == part
            found = Automaton.build(paths[own], np.full(own.sum(), length), n[own])
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([pack(found)])], ["home", "automaton"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        gathered, weights, size = [], [], 0
        for batch in slices(batches, limit=SLICE_BYTES):
            text = split_words(batch)
            last = len(text.words) - length + 1
            if last < 1:
                continue
            at, bit = bits_of(phrase_hashes(text.words, length - 1), len(bits) * 8)
            frequent = (bits[at] & bit) != 0
            first = np.flatnonzero(frequent[:last] & frequent[1 : last + 1] & (text.piece[:last] == text.piece[length - 1 :]))
            found = Automaton.build(np.stack([text.words[first + k] for k in range(length)], 1), np.full(len(first), length), np.ones(len(first), np.int64))
            paths, _, n = found.phrases()
            gathered.append(paths)
            weights.append(n)
            size += len(n)
            if size > GATHERED:
                yield from by_range(gathered, weights)
                gathered, weights, size = [], [], 0
        if size:
            yield from by_range(gathered, weights)

    return count


def pack(automaton: Automaton) -> bytes:
    """An automaton as bytes: sizes, then words, states before and weights of each depth."""
    sizes = np.array([len(automaton.words), *map(len, automaton.words)], np.int64)
    parts = [x for level in zip(automaton.words, automaton.before, automaton.weights, strict=True) for x in (level[0], level[1].astype(np.int32), level[2].astype(np.int32))]
    return b"".join([sizes.tobytes(), *(p.tobytes() for p in parts)])


def unpack(data: bytes) -> Automaton:
    depths = int(np.frombuffer(data, np.int64, 1)[0])
    at, out = 8 * (1 + depths), Automaton([], [], [])
    for n in np.frombuffer(data, np.int64, depths, 8).tolist():
        for level, kind in ((out.words, np.int64), (out.before, np.int32), (out.weights, np.int32)):
            level.append(np.frombuffer(data, kind, n, at).astype(np.int64))
            at += n * np.dtype(kind).itemsize
    return out


def phrase_rows(paths: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Phrases as lists of words."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), paths[np.arange(paths.shape[1]) < lengths[:, None]])


def phrase_paths(phrases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lists of words as rows of one width, and their lengths."""
    lengths = np.asarray(pc.list_value_length(phrases), np.int64)
    paths = np.zeros((len(phrases), LONGEST), np.int64)
    paths[np.arange(LONGEST) < lengths[:, None]] = np.asarray(phrases.flatten())
    return paths, lengths


def unite(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up the automata of each range and keeps phrases of a weight of ``least`` or more."""

    def frequent(parts: list[tuple]) -> pa.RecordBatch:
        paths, lengths, n = Automaton.build(*map(np.concatenate, zip(*parts, strict=True))).phrases(least)
        return pa.RecordBatch.from_arrays([phrase_rows(paths, lengths), pa.array(n)], ["phrase", "n"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, parts, size = None, [], 0
        for batch in batches:
            for at, data in zip(batch["home"].to_pylist(), batch["automaton"], strict=True):
                if at != home and parts:
                    yield frequent(parts)
                    parts, size = [], 0
                home = at
                parts.append(unpack(data.as_buffer()).phrases())
                size += len(parts[-1][2])
                if size > GATHERED:
                    parts = [Automaton.build(*map(np.concatenate, zip(*parts, strict=True))).phrases()]
                    size = 0
        if parts:
            yield frequent(parts)

    return add_up


def look_up_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the parts of candidates; a task first gets its frequent phrases (those with ``n``), then the parts."""
    known, automaton = [(np.zeros((0, LONGEST), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))], None
    for batch in batches:
        given = np.asarray(pc.is_valid(batch["n"]))
        own = batch.filter(pa.array(given))
        if own.num_rows:
            known.append((*phrase_paths(own["part"]), np.asarray(own["n"])))
        asked = batch.filter(pa.array(~given))
        if asked.num_rows:
            automaton = automaton or Automaton.build(*map(np.concatenate, zip(*known, strict=True)))
            n = automaton.counts(*phrase_paths(asked["part"]))
            yield pa.RecordBatch.from_arrays([asked["part"], pa.array(n), asked["phrase"], asked["a"], asked["cut"], asked["begins"]], ["part", "n", "phrase", "a", "cut", "begins"])


PARTS = "part array<long>, n long, phrase array<long>, a long, cut int, begins boolean"


def part_counts(phrases: DataFrame) -> DataFrame:
    """Counts of both parts of every cut of the phrases of two words or more."""
    cuts = phrases.where("size(phrase) > 1").select("phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("cut"))
    parts = cuts.select(
        "*", F.inline(F.expr("array(struct(slice(phrase, 1, cut) as part, true as begins), struct(slice(phrase, cut + 1, size(phrase)) as part, false as begins))"))
    )
    both = phrases.select(F.col("phrase").alias("part"), "n").unionByName(parts, allowMissingColumns=True)
    dealt = both.repartition(F.expr("slice(part, 1, 2)")).sortWithinPartitions(F.col("n").isNull())
    return dealt.select("part", "n", "phrase", "a", "cut", "begins").mapInArrow(look_up_parts, PARTS)


def collocations(docs: DataFrame, best: int = BEST, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of the ``best`` phrases of each language of ``docs`` (``text``, ``lang``).

    ``a`` occurrences of the phrase, at least ``least``, are set against chance by its weakest cut: with ``l``
    occurrences of the part before and ``r`` of the part after it, among ``n`` words, the score is 1000 a n / (l r),
    rounded down.  Phrases that stand only inside one longer phrase are left out.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    counted = texts.mapInArrow(count_words, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))
    words = stored(counted.where((F.col("n") >= least) | F.col("word").isNull()), "phrase-words")
    frequent = words.where("word is not null").select(F.array("id").alias("phrase"), "n")
    phrases = [frequent]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for length in range(2, longest + 1):
        known = spark.sparkContext.broadcast(phrase_filter(frequent, length - 1))
        shards = texts.mapInArrow(shard_automata(length, known, ranges), "home long, automaton binary")
        frequent = stored(shards.repartition("home").sortWithinPartitions("home").mapInArrow(unite(least), "phrase array<long>, n long"), "phrases")
        phrases.append(frequent)
    every = phrases[0]
    for more in phrases[1:]:
        every = every.union(more)
    parts = stored(part_counts(every), "phrase-parts")
    # Equally frequent one word longer: each occurrence lies in that phrase.
    inside = parts.where("n = a and size(part) > 1 and size(part) = size(phrase) - 1").select(F.col("part").alias("phrase")).distinct()
    cuts = parts.groupBy("phrase", "a", "cut").agg(F.max(F.when(F.col("begins"), F.col("n"))).alias("l"), F.max(F.when(~F.col("begins"), F.col("n"))).alias("r"))
    cuts = cuts.join(inside, "phrase", "left_anti")
    spelled = (
        cuts.select("phrase").distinct().select("phrase", F.posexplode("phrase").alias("place", "id"))
        .join(words.where("word is not null").select("id", "lang", "word"), "id")
        .groupBy("phrase").agg(F.min("lang").alias("lang"), F.array_join(F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " ").alias("spelled"))
    )
    totals = words.where("word is null").select("lang", F.col("n").alias("total"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "total", "l", "r")}
    score = F.call_function("div", exact["a"] * exact["total"] * 1000, exact["l"] * exact["r"])
    scored = (
        cuts.join(spelled, "phrase").join(F.broadcast(totals), "lang")
        .withColumn("score", score)
        .groupBy("lang", F.col("spelled").alias("phrase"), "a", F.col("total").alias("n"))
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
        .select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")
    )
    # The best of each part of a language first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(ranges))).orderBy(*order)
    fit = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    ranked = fit.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language of the documents of the folder."""
    prepare(spark)
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
