"""Quality verdicts learned from labels, on made-up prose and made-up insults."""

import random

from spokes.llm import quality_ratio


def prose(draw, n):
    return [f"w{min(int(draw.paretovariate(0.7)), 3000)}" for _ in range(n)]


def test_few_insults_in_good_prose_are_rejected(spark):
    draw = random.Random(3)
    docs, labels = [], []
    for i in range(400):
        text = prose(draw, 150)
        if i % 5 == 0:
            for _ in range(3):
                text[draw.randrange(150)] = draw.choice(["Blorkhead", "grumwit"])
        docs.append((i, " ".join(text)))
        if i < 300:
            labels.append((i, 1, int(i % 5 == 0)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (None, 1, 1), (1000, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_ratio.keep_good(docs, *quality_ratio.learn(docs, labels)).collect()}
    assert not [i for i in kept if i % 5 == 0]
    assert len([i for i in range(300, 400) if i in kept]) >= 76


def test_junk_is_rejected_in_small_and_large_corpora(spark):
    for size in (120, 1200):
        draw = random.Random(5)
        texts = [" ".join(f"{draw.randrange(300)}##" for _ in range(100)) if i % 6 == 0 else " ".join(prose(draw, 100)) for i in range(size)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        labels = spark.createDataFrame([(i, int(i % 6 > 0), 0) for i in range(size // 2)], "doc_id long, quality int, toxic int")
        kept = {r.doc_id for r in quality_ratio.keep_good(docs, *quality_ratio.learn(docs, labels)).collect()}
        junk = set(range(0, size, 6))
        assert len(kept & junk) <= 0.02 * len(junk)
        assert len(kept - junk) >= 0.97 * (size - len(junk))
