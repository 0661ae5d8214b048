"""Prefix trie of conversations: what they share turn by turn, and what sharing it would save.

Every distinct beginning of a conversation is a node, from the root without a turn down to whole
conversations.  The trie is built from its tips by truncation: at the greatest depth, take the
conversations that end there, merge equal ones, note their nodes, strip the last turn, merge with
the conversations that end one turn earlier, and so on up to the root.

Distinct conversations are dealt to tasks in the order of their turns, so each task holds a stretch
of the trie and peels it alone, however many conversations begin alike.  Only beginnings of a
task's first and last conversation can go on in other tasks; these few nodes, two for each task and
depth, are put together at the end.

Turns are compared by role and whole text, through 128-bit fingerprints; a null counts as empty.
They are ordered by ``turn``, null first; turns of one number by fingerprint.  Repeated rows are
repeated turns, rows without ``conv_id`` belong to no conversation, other columns are ignored,
and a table without conversations has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.storage import stored

#: A turn in a path: 16 bytes of fingerprint, 4 of text length.
TURN = np.dtype([("mark", "S16"), ("size", ">u4")])
#: Conversations whose ids are joined at once; a range of ids, so that no group of copies is gathered whole.
ID_BITS = 16
TURNS_PER_TASK = 1_000_000

NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends_sha256 string"
)
#: Nodes that other tasks may share have a ``place``; nodes under one name it in ``parent``.
PIECES = f"{NODES}, size long, place binary, parent binary"
COLUMNS = [c.split()[0] for c in PIECES.split(",")]
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path`` of every conversation; the path is its turns' fingerprints in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    mark = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", mark.alias("mark")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    in_order = F.sort_array(F.collect_list("said"))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(in_order["mark"], "")).alias("path"))


def shared_turns(turns: np.ndarray, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Number of turns each path begins with in common with the one before; -1 for the first."""
    both = np.minimum(depths[1:], depths[:-1])
    first = np.cumsum(both) - both
    step = np.arange(both.sum()) - np.repeat(first, both)
    differ = turns[np.repeat(starts[1:], both) + step] != turns[np.repeat(starts[:-1], both) + step]
    common = both.copy()
    np.minimum.at(common, np.repeat(np.arange(len(both)), both)[differ], step[differ])
    return np.concatenate([[-1], common])


def prefix_digests(path: bytes) -> list[bytes]:
    """Digest of the first 0, 1, 2, ... turns of a path."""
    running, found = hashlib.md5(), [hashlib.md5().digest()]
    for at in range(0, len(path), TURN.itemsize):
        running.update(path[at : at + TURN.itemsize])
        found.append(running.digest())
    return found


def peel(paths: list[bytes], convs: np.ndarray, lowest: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """All nodes of distinct ``paths``, in ascending order, that ``convs`` conversations each have."""
    turns = np.frombuffer(b"".join(paths), TURN)
    depths = np.array([len(p) // TURN.itemsize for p in paths])
    starts = np.cumsum(depths) - depths
    common = shared_turns(turns["mark"], starts, depths)
    edges = {0: prefix_digests(paths[0]), len(paths) - 1: prefix_digests(paths[-1])}
    by_depth = np.argsort(depths, kind="stable")
    cuts = np.searchsorted(depths[by_depth], np.arange(depths.max() + 2))
    level = None  # the nodes one turn deeper, in order
    levels = []
    for depth in range(int(depths.max()), -1, -1):
        ended = by_depth[cuts[depth] : cuts[depth + 1]]
        zero = np.zeros(len(ended), np.int64)
        found = {
            "first": ended, "last": ended, "n_convs": convs[ended], "conv_id": lowest[ended],
            "n_children": zero, "n_leaves": zero, "saved_tokens": zero, "end": ended,
        }
        if level is not None:
            # What other tasks may share is counted when all its parts are together.
            whole = ~level["open"]
            stripped = level | {
                "n_children": whole.astype(np.int64), "n_leaves": level["n_leaves"] * whole,
                "saved_tokens": level["saved_tokens"] * whole, "end": np.full(len(whole), -1),
            }
            found = {k: np.concatenate([found[k], stripped[k]]) for k in found}
        order = np.argsort(found["first"], kind="stable")
        found = {k: v[order] for k, v in found.items()}
        new = np.ones(len(order), bool)
        new[1:] = (found["last"][:-1] + 1 != found["first"][1:]) | (common[found["first"][1:]] < depth)
        at = np.flatnonzero(new)
        node = {k: np.add.reduceat(found[k], at) for k in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
        node |= {"conv_id": np.minimum.reduceat(found["conv_id"], at), "end": np.maximum.reduceat(found["end"], at)}
        node |= {"first": found["first"][at], "last": np.maximum.reduceat(found["last"], at)}
        node["open"] = (node["first"] == 0) | (node["last"] == len(paths) - 1)
        node["size"] = turns["size"][starts[node["first"]] + depth - 1].astype(np.int64) if depth else np.zeros(1, np.int64)
        whole = ~node["open"]
        node["n_leaves"] += whole & (node["n_children"] == 0)
        node["saved_tokens"] += whole * (node["n_convs"] - 1) * node["size"]
        node["depth"] = np.full(len(at), depth)
        node["place"] = np.full(len(at), None, object)
        for k in np.flatnonzero(node["open"]):
            node["place"][k] = edges[0 if node["first"][k] == 0 else len(paths) - 1][depth]
        if level is not None:
            above = np.searchsorted(node["first"], level["first"], side="right") - 1
            level["parent"], level["parent_conv_id"] = node["place"][above], node["conv_id"][above]
        level = node
        levels.append(node)
    level["parent"], level["parent_conv_id"] = np.full(1, None, object), np.zeros(1, np.int64)
    out = {k: np.concatenate([x[k] for x in levels]) for k in (*COLUMNS[:7], "size", "place", "parent", "end")}
    out["ends_sha256"] = np.where(out["end"] >= 0, ends[out["end"]], NO_ENDS)
    return pd.DataFrame(out)[COLUMNS]


def peel_stretch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of one task's stretch of paths; rows of one path follow each other, with rising ids."""
    paths, convs, lowest, ends = [], [], [], []
    for batch in batches:
        for path, ids, n, low in zip(batch["path"], batch["ids"], batch["n"], batch["low"], strict=True):
            if paths and paths[-1] == path:
                ends[-1].update(b"," + ids.encode())
                convs[-1] += n
            else:
                paths.append(path)
                convs.append(n)
                lowest.append(low)
                ends.append(hashlib.sha256(ids.encode()))
    if paths:
        yield peel(paths, np.array(convs), np.array(lowest), np.array([e.hexdigest() for e in ends]))


def join_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete nodes from the parts that several tasks have of them, deepest first."""
    nodes: dict[bytes, dict] = {}
    for batch in batches:
        for part in batch.to_dict("records"):
            node = nodes.setdefault(part["place"], part)
            if node is not part:
                for k in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[k] += part[k]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                node["ends_sha256"] = part["ends_sha256"] if node["ends_sha256"] == NO_ENDS else node["ends_sha256"]
    for node in sorted(nodes.values(), key=lambda x: -x["depth"]):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["depth"]:
            above = nodes[node["parent"]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    for node in nodes.values():
        node["parent_conv_id"] = nodes[node["parent"]]["conv_id"] if node["depth"] else None
    if nodes:
        yield pd.DataFrame(list(nodes.values()))[COLUMNS].astype({"parent_conv_id": "Int64"})


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) may name conversations without any turn, which end at the root.
    A node is named by its smallest member, ``conv_id``, and its ``depth``; ``n_convs`` conversations
    begin with it, ``n_leaves`` nodes without children lie below it (itself included), and keeping each
    shared turn once would save ``saved_tokens`` bytes in its subtree.  ``ends_sha256`` is the digest of
    the comma-joined ids, ascending, of the conversations that end there.
    """
    spark = turns.sparkSession
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    paths = stored(
        conversation_paths(turns, conversations)
        .groupBy("path", F.shiftright("conv_id", ID_BITS).alias("stretch"))
        .agg(ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("low")),
        "conversation-paths",
    )
    total = paths.agg(F.sum(F.length("path"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (TURNS_PER_TASK * TURN.itemsize))
    dealt = paths.repartitionByRange(tasks, "path").sortWithinPartitions("path", "stretch")
    pieces = stored(dealt.mapInPandas(peel_stretch, PIECES), "conversation-nodes")
    shared = stored(pieces.where("place is not null").repartition(1).mapInPandas(join_stretches, PIECES), "conversation-shared-nodes")
    names = [c for c in COLUMNS[:8] if c != "parent_conv_id"]
    inner = pieces.where("place is null")
    # Two rows for each task and depth at most.
    above = F.broadcast(shared.select(F.col("place").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    under_shared = inner.where("parent is not null").drop("parent_conv_id").join(above, "parent").select("parent_conv_id", *names)
    return (
        inner.where("parent is null").select("parent_conv_id", *names).union(under_shared)
        .union(shared.select("parent_conv_id", *names)).select(*COLUMNS[:8])
    )
