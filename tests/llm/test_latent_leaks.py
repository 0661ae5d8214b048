"""Leaked benchmark items, whole and changed, in made-up documents."""

import random

from spokes.llm import latent_leaks


def test_whole_and_changed_items_are_found(spark):
    draw = random.Random(11)
    vocabulary = ["".join(draw.choice("abcdefghij") for _ in range(3 + k % 6)) for k in range(4000)]

    def prose(n):
        return [draw.choice(vocabulary[:40]) if draw.random() < 0.5 else draw.choice(vocabulary) for _ in range(n)]

    items = [prose(20 + k) for k in range(30)]
    docs, want = [(None, None), (900, ""), (901, "word " * 20_000)], set()
    for k in range(300):
        text = prose(draw.randrange(20, 400))
        if k % 5 == 0:
            item = k // 5 % 30
            leak = list(items[item])
            if k % 2:  # a paraphrase: every eighth word differs, one is left out
                leak[::8] = prose(len(leak[::8]))
                del leak[5]
            at = draw.randrange(len(text))
            text[at:at] = leak
            want.add((k, item))
        docs.append((k, " ".join(text).upper() if k % 3 == 0 else "\n".join(text)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in latent_leaks.find_leaks(frame, benchmark).collect()}
    assert got == want
    left = {r.doc_id for r in latent_leaks.drop_leaking(frame, benchmark).collect()}
    assert left == {d for d, _ in docs} - {d for d, _ in want}


def test_widely_leaked_items_and_frequent_words_are_found(spark):
    draw = random.Random(4)
    vocabulary = ["".join(draw.choice("abcdefghij") for _ in range(3 + k % 6)) for k in range(4000)]
    wide, frequent = draw.sample(vocabulary[100:], 30), draw.choices(vocabulary[:40], k=30)
    docs, want = [], set()
    for k in range(400):
        text = [draw.choice(vocabulary[:40] if draw.random() < 0.5 else vocabulary) for _ in range(100)]
        for item, leak, every in ((1, wide, 4), (2, frequent, 50)):
            if k % every == item:
                text[40:40] = leak
                want.add((k, item))
        docs.append((k, " ".join(text)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(wide)), (2, " ".join(frequent))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in latent_leaks.find_leaks(docs, items).collect()} == want


def test_short_items_need_their_exact_words(spark):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choice("abcdefghij") for _ in range(4)) for _ in range(300)]
    items = [draw.sample(vocabulary, n) for n in (3, 4, 5, 6) for _ in range(3)]
    docs = [[draw.choice(vocabulary) for _ in range(200)] for _ in range(300)]
    docs[7][50:50] = items[4]
    docs[9][199:] = items[0]
    got = latent_leaks.find_leaks(
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(7, 4), (9, 0)}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "an item of five words")], "item_id long, text string")
    assert latent_leaks.find_leaks(nothing, items).count() == 0
    assert latent_leaks.find_leaks(nothing, items.limit(0)).count() == 0


def test_common_subsequence():
    assert latent_leaks.common_words([1, 2, 3, 4, 2], [9, 1, 3, 2, 4, 4, 2]) == 4
