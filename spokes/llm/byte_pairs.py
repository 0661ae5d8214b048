"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs by priority gives one token sequence per word.  The last token of
every prefix of a word follows from shorter prefixes: among the vocabulary
entries that end there, exactly one may stand after the last token of the rest.
So one left-to-right pass stores a last token per prefix, and the ids are read by
stepping back from the end.  Time is linear in the length of a word, however long.

Vocabulary files have the ``tokenizers`` JSON layout with a byte-level
pre-tokenizer.  Null and empty texts give no tokens and decode to an empty text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.storage import prepare
from spokes.llm.textblocks import slices

VOCABULARY = "byte_bpe_50k.json"
#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words kept with their ids in each worker before it starts anew; only speed depends on it.
REMEMBERED = 200_000
NEVER = 1 << 60

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class Known(dict):
    """Words already encoded: number of tokens, their ids joined by commas, and the bytes they decode to."""

    def __init__(self, coder: BytePairs):
        self.coder = coder

    def __missing__(self, word: str) -> tuple[int, str, bytes]:
        ids = self.coder.word_ids(word.encode())
        found = len(ids), ",".join(map(str, ids)), self.coder.decode_bytes(ids)
        if len(word) < 64:
            self[word] = found
        return found


class BytePairs:
    """Exact ids for any text under one vocabulary."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        #: Pair of ids -> priority and id of the merged token.
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        made: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.merges[pair] = (rank, whole)
            made.setdefault(whole, (rank, *pair))
        self.made = made
        #: Tokens at the right and left edge of a token while it is built, each with the rank at which it is merged away.
        self.right = {i: self._edge(i, 2) for i in self.bytes_of}
        self.left = {i: self._edge(i, 1) for i in self.bytes_of}
        self.automaton = ahocorasick.Automaton()
        for i, token in self.bytes_of.items():
            if i not in made or self._apart(made[i][1], made[i][2], whole=i):
                self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.split = regex.compile(SPLIT)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known = Known(self)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        out, until = [(token, NEVER)], NEVER
        while token in self.made:
            until, token = self.made[token][0], self.made[token][side]
            out.append((token, until))
        return out

    def _apart(self, a: int, b: int, whole: int = -1) -> bool:
        """Whether ``a`` and ``b`` side by side are never merged across their border (but into ``whole``)."""
        for x, x_until in self.right[a]:
            for y, y_until in self.left[b]:
                rank, made = self.merges.get((x, y), (NEVER, -1))
                # Of equal pairs the leftmost merges first: one inside a wins over the border, the border over one inside b.
                if made != whole and rank < x_until and rank <= y_until and rank < NEVER:
                    return False
        return True

    def word_ids(self, word: bytes) -> list[int]:
        """Ids of one pre-split word."""
        last: list[tuple[int, int]] = [(0, -1)] * (len(word) + 1)
        pairs, done = self.pairs, -1
        for end, (size, token) in self.automaton.iter(word.decode("latin-1")):
            if end == done:
                continue
            before = last[end + 1 - size][1]
            if before >= 0:
                fits = pairs.get((before, token))
                if fits is None:
                    fits = pairs[before, token] = self._apart(before, token)
                if not fits:
                    continue
            elif end + 1 != size:
                continue
            last[end + 1], done = (size, token), end
        ids, at = [], len(word)
        while at:
            size, token = last[at]
            ids.append(token)
            at -= size
        return ids[::-1]

    def parts(self, text: str) -> list[tuple[int, str, bytes]]:
        """For each word: number of tokens, their ids joined by commas, and the bytes they decode to."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        out = []
        for k, piece in enumerate(self.special_split.split(text) if self.special_split else [text]):
            if k % 2:
                out.append((1, str(self.special[piece]), piece.encode()))
            else:
                out += [self.known[word] for word in self.split.findall(piece)]
        return out

    def encode(self, text: str) -> list[int]:
        return [int(i) for _, ids, _ in self.parts(text) for i in ids.split(",")]

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.bytes_of[i] for i in ids])

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes that are no UTF-8 become replacement characters."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load(file: str) -> BytePairs:
    return BytePairs(file)


def encode_documents(docs: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Token count and digests of ids and decoded text per row; ``with_ids`` adds the ids themselves.

    ``vocabulary`` is a file the session's application can read; Spark ships it to every executor.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    schema = ENCODED + (", ids array<int>" if with_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(SparkFiles.get(name))
        for batch in slices(batches):
            counts, ids_sha, text_sha, all_ids = [], [], [], []
            for text in batch["text"].to_pylist():
                parts = coder.parts(text or "")
                ids = ",".join([p[1] for p in parts])
                decoded = b"".join([p[2] for p in parts]).decode("utf-8", errors="replace")
                counts.append(sum([p[0] for p in parts]))
                ids_sha.append(hashlib.sha256(ids.encode()).hexdigest())
                text_sha.append(hashlib.sha256(decoded.encode()).hexdigest())
                if with_ids:
                    all_ids.append([int(i) for i in ids.split(",")] if ids else [])
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of the folder."""
    prepare(spark)
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_file())
