"""The prefix trie of conversations against a plain count over every prefix."""

import hashlib
from collections import defaultdict

import pytest

from spokes.llm.conversation_trie import prefix_nodes

#: Made up for the tests: equal, nested, forking and empty conversations, nulls and a very long one.
TALKS = {
    1: [("system", "be kind"), ("user", "hello"), ("assistant", "hi")],
    2: [("system", "be kind"), ("user", "hello"), ("assistant", "hi")],
    3: [("system", "be kind"), ("user", "hello")],
    10: [("system", "be kind"), ("user", "hello"), ("assistant", "héllo 😀"), ("user", "bye")],
    11: [("system", "be kind"), ("user", None)],
    12: [("system", "be kind"), (None, "")],
    13: [("user", "hello"), ("user", "hello"), ("user", "hello")],
    14: [],
    -5: [("system", "be kind")],
    70_000: [("system", "be kind"), ("user", "hello")],
    200_000: [("system", "be kind"), ("user", "hello")],
    99: [("user", f"turn {k}") for k in range(150)],
    100: [("user", f"turn {k}") for k in range(149)] + [("user", "other")],
}


def plain_nodes(talks):
    members, ends = defaultdict(set), defaultdict(set)
    for conv, said in talks.items():
        said = tuple((r or "", t or "") for r, t in said)
        ends[said].add(conv)
        for d in range(len(said) + 1):
            members[said[:d]].add(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (
            min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n],
            saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest(),
        )
        for n in members
    )


@pytest.mark.parametrize("tasks", [1, 3, 40])
def test_nodes_equal_plain_count(spark, tasks):
    rows = [(c, k if k else None, r, t, "extra") for c, said in TALKS.items() for k, (r, t) in enumerate(said)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "")], "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in TALKS], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        got = sorted(map(tuple, prefix_nodes(turns.repartition(3), ids).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == plain_nodes(TALKS)


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
