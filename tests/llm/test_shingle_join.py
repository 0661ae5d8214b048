"""Groups of similar texts against a comparison of all pairs, over made-up texts."""

import random

import pytest

from spokes.llm import shingle_join
from spokes.llm.components import components


def plain_groups(rows, n, percent):
    sets = []
    for _, text in rows:
        words = [w.decode().lower() for w in (text or "").encode().split()]
        grams = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[root(i)] = min(doc, smallest.get(root(i), doc))
    return [(doc, len(sets[i]), smallest[root(i)]) for i, (doc, _) in enumerate(rows)]


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, monkeypatch, n, percent):
    monkeypatch.setattr(shingle_join, "BLOCK", 7)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three four five six seven"]
    for size in (8, 12, 20, 45, 90, 300):
        for _ in range(4):
            base = draw.choices(words, k=size)
            for edits in (0, 0, 1, 1, 2, 3, size // 20, size // 12):
                text = list(base)
                for _ in range(edits):
                    text[draw.randrange(len(text))] = draw.choice(words)
                texts.append(" ".join(text[draw.randrange(3) :]))
    # A chain: each text is linked with the next only.
    long = draw.choices(words, k=400)
    texts += [" ".join(long[8 * k : 8 * k + 150]) for k in range(20)]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in shingle_join.similar_groups(docs, n, percent).collect()]
    assert sorted(got) == sorted(plain_groups(rows, n, percent))


def test_no_rows(spark):
    assert shingle_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 499), (7, 7)], "u long, v long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {i: 0 for i in range(301)} | {499: 499, 500: 499}
