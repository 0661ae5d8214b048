"""Personal data against plain Python patterns; every address, number and name is made up for the test."""

import re

from spokes.llm import disclosure


def plain_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    out = []
    for k, (kind, pattern) in enumerate({
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or (kind == "ip" and max(map(int, m[0].split("."))) <= 255) or (
                kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)) or (kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_spans_equal_plain_patterns(spark):
    texts = [
        None, "", "ann@b.example", "é😀 a.b+c@x-y.example.org, a@b.c_x@d.e @f.g h@i j@.k", "a@b.c@d.e.f",
        "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.02.3.255 99999999999.1.1.1 1.2.3",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 0 4111  1111 1111 1111",
        "+1 (234) 555-0100. +12 +123456789012345678 +44 20.7946.0958 ) +1-2", "x" * 50_000 + " " + "7" * 5_000,
        "+4111 1111 1111 1111\n10.0.0.1\nbob@example.com" * 40,
    ]
    docs = spark.createDataFrame([*enumerate(texts), (2, texts[2])], "doc_id long, text string")
    for r in disclosure.find_personal(docs).collect():
        assert [(s.start, s.kind, s.end) for s in r.spans] == plain_spans(texts[r.doc_id])


def test_revealing_term_is_masked(spark):
    filler = [f"about the {a} {b} and the" for a in ("river", "stone", "meadow", "harbour") for b in ("north", "south", "east", "west", "below")]
    rows = [(i, f"{t} letter from Quillfeather wrote ann{0}@mail.example to the {t}") for i, t in enumerate(filler[:6])]
    rows += [(100 + i, f"{t} letter from nobody wrote user{i}@mail.example to the {t}") for i, t in enumerate(filler)]
    rows += [(200, "copy of Zanzibarix x@copy.example with text") for _ in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r for r in disclosure.find_personal(docs).withColumn("clean", disclosure.masked(disclosure.F.col("text"), disclosure.F.col("spans"))).collect()}
    for i in range(6):
        assert "from <term> wrote <email> to" in out[i].clean
    assert all("<term>" not in r.clean for k, r in out.items() if k >= 100)


def test_no_rows(spark):
    assert disclosure.find_personal(spark.createDataFrame([], "doc_id long, text string")).count() == 0
