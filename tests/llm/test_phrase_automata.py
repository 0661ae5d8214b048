"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokes.llm.phrase_automata import Automaton, collocations


def plain_phrases(rows, best, least, longest=5):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        kept = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {p[i : i + k] for p in kept for k in range(2, len(p)) for i in range(len(p) - k + 1) if count[p[i : i + k]] <= kept[p]}
        scored = []
        for p, a in kept.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    # Made-up words, with set phrases, odd white space, nulls, repeated rows and one very long text.
    pick = random.Random(3)
    vocabulary = ["an", "Été", "x\x01", "new york", "as well as", "to be or not to be", "The", "b\x0bc", "d\te", "😀", "né", *"fghijk"]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(0, 60))) + pick.choice([".", "! ", "\n", ""]) for _ in range(150)]
    texts += [None, "", " ", "...", *texts[:20], " ".join(pick.choices(vocabulary, k=6000))]
    return [(pick.choice(["en", "de", None]), t) for t in texts]


@pytest.mark.parametrize("best, least", [(50, 5), (10_000, 3)])
def test_phrases_equal_plain_count(spark, rows, best, least):
    docs = spark.createDataFrame([(lang, t, "extra", 1) for lang, t in rows], "lang string, text string, word string, n int").repartition(3)
    got = sorted(map(tuple, collocations(docs, best, least).collect()))
    assert got == plain_phrases(rows, best, least)


def test_words_that_name_languages(spark):
    # Made-up texts: "es" in texts of "en" isn't "en" in texts of "es".
    rows = [("en", "es la casa. la casa"), ("es", "en la casa! en la"), ("en", "en en es"), ("es", "es en es"), (None, "en und es"), ("en", "und la")] * 3
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(map(tuple, collocations(docs, 100, 3).collect()))
    assert got == plain_phrases(rows, 100, 3)


def test_nothing_to_count(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert collocations(spark.createDataFrame([(None, None), ("en", "rare words")], "lang string, text string")).collect() == []


def test_automaton_adds_and_finds():
    paths = np.array([[5, 7, 0], [5, 7, 9], [-3, 0, 0], [5, 7, 0], [5, 8, 1]])
    lengths = np.array([2, 3, 1, 2, 3])
    automaton = Automaton.build(paths, lengths, np.array([1, 10, 100, 1000, 10_000]))
    asked = np.array([[5, 7, 0], [5, 0, 0], [5, 8, 1], [5, 8, 2], [-3, 0, 0], [4, 0, 0]])
    assert automaton.counts(asked, np.array([2, 1, 3, 3, 1, 1])).tolist() == [1001, 0, 10_000, 0, 100, 0]
    assert sorted(automaton.phrases()[2]) == [10, 100, 1001, 10_000]
