"""Text operators with an exact result, against plain Python over small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from spokes.llm import byte_pairs, line_runs, quality_ratio, range_shards, url_digests

SPACE = " \t\n\x0b\x0c\r"
LONG = "word " * 30_000
#: Made up for the tests: nulls, blanks, repeated rows, shared lines, very long and non-ASCII texts.
TEXTS = [
    None,
    "",
    "\n\n",
    "A shared line of text\nonly here one\nA shared line of text",
    " a SHARED line of text\t\nshort\nshort\nÀ la carte menu today",
    "short\nà la carte menu today\nA shared line of text",
    "À la carte menu today\r\nlast line without end",
    LONG,
    "one two three four five six seven eight nine " * 4,
    "#$% a|b <x> & *\n\n#$% a|b <x> & *\n \n",
    "x\x1cy\x85z\xa0w 😀 <|endoftext|> don't  stop\n",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", i) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "kept", 0), (None, TEXTS[4], "kept", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, dropped int")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_line_dedup_equals_plain_rule(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    rows = [(r.doc_id if r.doc_id is not None else 1 << 62, r.text or "") for r in docs.collect()]
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    want = Counter()
    for i, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if not holders[key(x)] or min(holders[key(x)]) == i]
        want[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    for batches in (1, 3, 6):
        out = line_runs.drop_repeated_lines(docs, batches).collect()
        got = Counter((r.doc.doc_id if r.doc.doc_id is not None else 1 << 62, r.n_lines, r.n_dropped, r.kept) for r in out)
        assert got == want
        assert {r.doc.kept for r in out} == {"kept"}


def test_line_dedup_of_no_rows(docs):
    assert line_runs.drop_repeated_lines(docs.limit(0)).count() == 0


def plain_measures(text):
    words = [w.decode() for w in (text or "").encode().split()]
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(SPACE):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(repeated)


def test_quality_measures_equal_plain_rule(docs):
    ratios = quality_ratio.log_ratios(docs, docs.select("doc_id").where("doc_id = 8"))
    for r in quality_ratio.rate_documents(docs, ratios).collect():
        text = TEXTS[4 if r.doc_id is None else r.doc_id]
        want = plain_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_quality_score_separates_junk(spark):
    # Made-up prose and symbol runs; half of the prose is trusted.
    names = ["river", "stone", "green", "walks", "under", "light", "seven", "paper", "under", "north", "table"]
    good = [" ".join(names[(i * k + k * k) % 11] for k in range(2, 60)) for i in range(60)]
    junk = [" ".join(f"{names[(i + k * k) % 11]}%%" for k in range(60)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    ratios = quality_ratio.log_ratios(docs, docs.where("doc_id < 30").select("doc_id"))
    score = {r.doc_id: r.score for r in quality_ratio.rate_documents(docs, ratios).collect()}
    assert min(score[i] for i in range(60)) > quality_ratio.MIN_SCORE > max(score[i] for i in range(60, 80))


def test_quality_without_trusted_or_rows(docs):
    ratios = quality_ratio.log_ratios(docs, docs.select("doc_id").limit(0))
    assert all(r.kept != r.base_failed for r in quality_ratio.rate_documents(docs, ratios).collect())
    assert quality_ratio.keep_good(docs.limit(0), ratios).count() == 0


def test_ids_and_text_equal_the_tokenizer(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    plain = Tokenizer.from_file(file)
    for r in byte_pairs.encode_documents(docs, file, with_ids=True).collect():
        text = TEXTS[4 if r.doc_id is None else r.doc_id] or ""
        want = plain.encode(text, add_special_tokens=False).ids
        assert r.ids == want and r.n_tokens == len(want)
        assert r.ids_sha256 == sha(",".join(map(str, want)))
        assert r.decoded_sha256 == sha(plain.decode(want, skip_special_tokens=False)) == sha(text)


def test_shards_are_even_and_gapless(spark):
    rows = [(i % 400, "same text" if i % 3 else "x" * (i % 700)) for i in range(3000)] + [(None, None)] * 200
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = range_shards.shard_rows(docs, 7).collect()
    want = Counter((i, len(t or "") + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in out) == want
    sizes, slots = Counter(), defaultdict(list)
    for r in out:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 716
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert range_shards.shard_rows(docs.limit(0), 7).count() == 0


def test_few_copies_share_a_shard(spark):
    rows = [(i, f"text {i // 10} " * 5) for i in range(8000)]
    out = range_shards.shard_rows(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    groups, sizes = defaultdict(set), Counter()
    for r in out:
        groups[r.doc_id // 10].add(r.shard)
        sizes[r.shard] += r["size"]
    assert all(len(g) == 1 for g in groups.values())
    assert max(sizes.values()) - min(sizes.values()) <= 0.02 * sum(sizes.values()) / 8


def test_longest_url_rule_wins(spark):
    urls = {
        "http://WWW.Example.com/en/a?x#y": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.net/es/1://b.com/": ("a.net", "/es/1://b.com/", "net/es/", "block"),
        "http://a.net?q=/es/": ("a.net", "", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "a.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([*url_digests.RULES, (None, "/", "block")], "host string, path string, verdict string")
    for part_rules in (100, 2):
        got = url_digests.judge(pages, url_digests.build(rules, part_rules)).collect()
        assert {list(urls)[r.page_id]: tuple(r)[1:] for r in got} == urls
    assert {r.verdict for r in url_digests.judge(pages, url_digests.build(rules.limit(0))).collect()} == {"allow"}
