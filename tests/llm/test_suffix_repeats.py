"""Repeated strings against a plain search for all windows, over made-up texts."""

import random
from collections import Counter

import pytest

from spokes.llm import suffix_repeats


def plain_rest(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        out.append((len(t), sum(gone), runs, bytes(c for c, g in zip(t, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("group", [5000, 3])
def test_rest_equals_plain_search(spark, monkeypatch, group):
    monkeypatch.setattr(suffix_repeats, "GROUP", group)
    monkeypatch.setattr(suffix_repeats, "SORTED_CHUNKS", 16)
    draw = random.Random(3)

    def prose(n):
        return "".join(draw.choice("abcdeé \n") for _ in range(n))

    shared = [prose(n) for n in (150, 199, 200, 201, 260, 700, 2500)]
    texts = ["", "short", "x" * 199, "x" * 1500, "ab" * 400, shared[5], shared[5], shared[5][:650] + "!"]
    for k in range(60):
        text = prose(draw.randrange(900))
        for _ in range(k % 4):
            part = draw.choice(shared)
            cut = draw.randrange(40)
            text += part[cut : len(part) - draw.randrange(40)] + prose(draw.randrange(300))
        texts.append(text)
    edited = list(shared[6])
    for at in (300, 520, 1100, 1301):
        edited[at] = "#"
    texts += ["".join(edited), shared[6]]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3]), (None, None)], "doc_id long, text string")
    want = Counter(plain_rest([t.encode() for t in [*texts, texts[3], ""]], 200))
    got = suffix_repeats.remove_repeats(docs, with_text=True).collect()
    assert Counter((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want


def test_no_rows(spark):
    assert suffix_repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
