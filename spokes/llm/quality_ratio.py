"""Quality rules: how much more a document looks like trusted text than like the raw corpus.

Two multinomials over hashed words and word pairs are counted, one over every
document and one over the trusted ones.  A document's score is the mean over its
n-grams of ``log(p_trusted / p_raw)``, so length does not matter, and it stays if
the score reaches a fixed threshold: no draws, the same verdict on every run.  Labelled
documents that were not counted set the zero of the scores, so the threshold means the same
at every corpus size.
Plain rules (too few words, too much repetition) come first.

Insults are too few to move that mean, so a document also goes if it holds a word or word
pair that is far more frequent in texts labelled toxic than in texts labelled harmless.

Null and empty texts have no words and fail the plain rules.  Repeated rows get
equal verdicts.  Without trusted rows the two multinomials are taken as equal and only the plain rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.storage import prepare, stored
from spokes.llm.textblocks import IS_SPACE, SpanHasher, Words, as_bytes, mix, repeated, slices, words

BUCKETS = 1 << 16
#: Clean text scores near 0; symbol runs, shouting and tables of fragments score far below.
MIN_SCORE = -0.06
#: This share of the trusted n-grams, spread like the raw corpus, is added to each bucket, so rare n-grams hardly count.
PRIOR = 1e-5
#: One in so many labelled documents is not counted but sets the zero of the scores.
HELD_OUT = 4
#: Bound on the trusted documents the target is counted over; 8 bytes each are broadcast.
MAX_TRUSTED = 200_000
#: An n-gram is toxic if its share of toxic texts is so many times its share of harmless ones, both with chance allowed for.
TOXIC_TIMES = 5
#: Standard deviations of a count that are allowed for.
CHANCE = 2
NO_NGRAMS = np.zeros(0, np.uint64)
MIN_WORDS = 20
WINDOW = 8
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

RATED = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, score double"
)


def ngram_buckets(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every word and every pair of neighbouring words."""
    text = found.text
    first, pairs = found.windows(2)
    hashes = np.concatenate([found.hashes, pairs])
    return np.concatenate([text, text[first]]), (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS


def log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """``log(p_trusted / p_raw)`` per bucket, counted over all rows of ``docs``.

    ``trusted_ids`` has one column of at most ``MAX_TRUSTED`` distinct ids.
    """
    ids = trusted_ids.toDF("trusted_id")
    marked = docs.select(F.col("doc_id"), F.col("text")).join(F.broadcast(ids), F.col("doc_id") == F.col("trusted_id"), "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            text, bucket = ngram_buckets(words(*as_bytes(batch["text"])))
            raw += np.bincount(bucket, minlength=BUCKETS)
            is_trusted = np.asarray(batch["trusted"], dtype=bool)
            trusted += np.bincount(bucket[is_trusted[text]], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(trusted[used])], ["bucket", "raw", "trusted"])

    counts = (
        marked.select("text", F.col("trusted_id").isNotNull().alias("trusted"))
        .mapInArrow(count, "bucket long, raw long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toPandas()  # BUCKETS rows at most
    )
    raw, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], trusted[counts["bucket"]] = counts["raw"], counts["trusted"]
    expected = raw * (trusted.sum() / max(raw.sum(), 1))
    prior = PRIOR * max(trusted.sum(), 1)
    return np.log((trusted + prior) / (expected + prior)).astype(np.float32)


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The score that parts ``good`` from ``bad`` with the fewest errors; the lowest of several."""
    if not len(good):
        return MIN_SCORE
    scores = np.unique(np.concatenate([good, bad]))
    wrong = np.searchsorted(np.sort(good), scores) + len(bad) - np.searchsorted(np.sort(bad), scores)
    at = int(np.argmin(wrong))
    # With nothing below, as much room as the lower half of the good scores takes.
    below = scores[at - 1] if at else 2 * scores[0] - np.median(good)
    return float((below + scores[at]) / 2 if at else below)


def centred(ratios: np.ndarray, held_out: DataFrame) -> np.ndarray:
    """``ratios`` moved so that ``MIN_SCORE`` parts good from bad texts of ``held_out`` (``text``, ``good``).

    N-grams too rare to be in the trusted texts pull every other text down, the more the smaller
    the corpus is.  Texts that were not counted as trusted show by how much.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = rate(batch["text"], ratios)
            use = ~found["base_failed"]
            yield pa.RecordBatch.from_arrays([pa.array(found["score"][use]), batch["good"].filter(pa.array(use))], ["score", "good"])

    rows = held_out.select("text", "good").mapInArrow(run, "score double, good boolean").toPandas()
    good = rows["good"].to_numpy(bool)
    scores = rows["score"].to_numpy(np.float64)
    return ratios + np.float32(MIN_SCORE - best_cut(scores[good], scores[~good]))


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRUSTED) -> DataFrame:
    """``text, toxic`` of the documents with a label, each text once; of either kind at most ``limit``, the first by hash."""
    known = labels.where("doc_id IS NOT NULL AND NOT isnan(toxic)").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    some = [known.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for kind in ("toxic", "NOT toxic")]
    return docs.join(F.broadcast(some[0].union(some[1])), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))


def lower_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word and every pair of neighbouring words, A-Z folded."""
    found = words(*as_bytes(texts), lower=True)
    first, pairs = found.windows(2)
    return np.concatenate([found.text, found.text[first]]), np.concatenate([found.hashes, pairs])


def among(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``hashes`` are in ``known``, which ascends, and the place of each of those."""
    if not len(known):
        return np.zeros(len(hashes), bool), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[place] == hashes
    return hit, place[hit]


def toxic_ngrams(texts: DataFrame) -> np.ndarray:
    """Hashes, ascending, of the n-grams that tell toxic from harmless ``texts`` (``text``, ``toxic``)."""
    texts = stored(texts, "labelled-texts")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_harmless = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_harmless:
        return NO_NGRAMS

    def once_per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, hashes = lower_ngrams(batch["text"])
            order = np.lexsort((text, hashes))
            text, hashes = text[order], hashes[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
            ngram, count = np.unique(hashes[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(ngram.view(np.int64)), pa.array(count)], ["ngram", "texts"])

    # Fewer texts than that are chance; the share bounds the rows, as a text has only so many n-grams.
    least = max(CHANCE**2 + 1, n_toxic // 1000)
    frequent = (
        texts.where("toxic").select("text").mapInArrow(once_per_text, "ngram long, texts long")
        .groupBy("ngram").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least).toPandas()
    )
    ngrams = frequent["ngram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(ngrams)
    ngrams, in_toxic = ngrams[order], frequent["texts"].to_numpy(np.float64)[order]

    def count_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ngrams), np.int64)
        for batch in slices(batches):
            text, hashes = lower_ngrams(batch["text"])
            hit, place = among(hashes, ngrams)
            total += np.bincount(np.unique(text[hit] * len(ngrams) + place) % max(len(ngrams), 1), minlength=len(ngrams))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "texts"])

    rows = texts.where("NOT toxic").select("text").mapInArrow(count_known, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).toPandas()
    in_harmless = np.zeros(len(ngrams))
    in_harmless[rows["place"].to_numpy(np.int64)] = rows["texts"]
    low = (in_toxic - CHANCE * np.sqrt(in_toxic)) / n_toxic
    high = (in_harmless + CHANCE * np.sqrt(in_harmless) + 1) / n_harmless
    return ngrams[low >= TOXIC_TIMES * high]


def line_repeats(data: np.ndarray, offsets: np.ndarray, found: Words) -> np.ndarray:
    """Lines per text that have a word and equal an earlier line of the same text."""
    n = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.argsort(starts, kind="stable")
    text = np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, side="right") - 1])[order]
    starts = starts[order]
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    has_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends, text = starts[has_word], ends[has_word], text[has_word]
    _, earlier = repeated(mix(SpanHasher(data)(starts, ends) + text.astype(np.uint64)))
    return np.bincount(text[earlier], minlength=n)


def word_repeats(found: Words) -> np.ndarray:
    """Words per text inside a run of ``WINDOW`` words that the text holds twice or more."""
    first, hashes = found.windows(WINDOW)
    text = found.text
    elsewhere, _ = repeated(mix(hashes + text[first].astype(np.uint64)))
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, first[elsewhere], 1)
    np.add.at(edges, first[elsewhere] + WINDOW, -1)
    return np.bincount(text[np.cumsum(edges[:-1]) > 0], minlength=len(found.first) - 1)


def rate(texts: pa.Array, ratios: np.ndarray, toxic: np.ndarray = NO_NGRAMS) -> dict[str, np.ndarray]:
    """All measures and the verdict for each text."""
    data, offsets = as_bytes(texts)
    found = words(data, offsets)
    n = len(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    # A character starts at every byte that is no UTF-8 continuation; white space is one byte each.
    out = {
        "n_words": np.diff(found.first),
        "word_chars": per_text(((data & 0xC0) != 0x80) & ~IS_SPACE[data]),
        "n_symbols": per_text(SYMBOLS[data]),
        "n_dup_lines": line_repeats(data, offsets, found),
        "n_repeat_words": word_repeats(found),
    }
    text, bucket = ngram_buckets(found)
    out["score"] = np.bincount(text, ratios[bucket], minlength=n) / np.maximum(1, np.bincount(text, minlength=n))
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > 30 * out["n_words"])
    out["kept"] = ~out["base_failed"] & (out["score"] >= MIN_SCORE)
    if len(toxic):
        text, hashes = lower_ngrams(texts)
        out["kept"][text[among(hashes, toxic)[0]]] = False
    return out


def rate_documents(docs: DataFrame, ratios: np.ndarray, toxic: np.ndarray = NO_NGRAMS) -> DataFrame:
    """One row of measures per row of ``docs`` (``doc_id``, ``text``); other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RATED.split(",")]
        for batch in slices(batches):
            found = rate(batch["text"], ratios, toxic) | {"doc_id": batch["doc_id"]}
            yield pa.RecordBatch.from_arrays([pa.array(found[k]) if k != "doc_id" else found[k] for k in names], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RATED)


def keep_good(docs: DataFrame, ratios: np.ndarray, toxic: np.ndarray = NO_NGRAMS) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(rate(batch["text"], ratios, toxic)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def trusted_ids(labels: DataFrame, limit: int = MAX_TRUSTED) -> DataFrame:
    """Ids labelled good and not toxic in every label they have; over ``limit``, the first by hash."""
    return (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .where("quality = 1 AND toxic = 0")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        .select("doc_id")
    )


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log ratios and toxic n-grams, as :func:`rate` takes them."""
    is_held = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(HELD_OUT)) == 0
    ratios = log_ratios(docs, trusted_ids(labels.where(~is_held)))
    if ratios.any():
        ratios = centred(ratios, held_out_texts(docs, labels.where(is_held)))
    return ratios, toxic_ngrams(labelled_texts(docs, labels))


def held_out_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, good`` of at most ``MAX_TRUSTED`` documents labelled either trusted or of low quality."""
    low = labels.where("quality = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    low = low.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED // 2).withColumn("good", F.lit(False))
    good = trusted_ids(labels, MAX_TRUSTED // 2).withColumn("good", F.lit(True))
    return docs.join(F.broadcast(low.union(good)), "doc_id").select("text", "good")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document of the folder."""
    prepare(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return rate_documents(docs, *learn(docs, spark.read.parquet(f"{folder}/labels.parquet")))
