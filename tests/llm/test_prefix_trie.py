"""The prefix trie against a plain count of all prefixes, for runs of every size."""

from __future__ import annotations

import hashlib
import random

import pytest

from tickstream.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string"


def made_up_turns():
    """Made-up conversations with shared beginnings, copies, prefixes of each other, nulls, ties and repeated rows."""
    rng = random.Random(3)
    rows = [(7, None, None, None, "x"), (7, 0, "user", "", "x"), (8, 0, "b", "two", "x"), (8, 0, "a", "two", "x"), (8, 0, "a", "one more", "x"), (None, 0, "a", "lost", "x")]
    for c in range(100, 220):
        words = ["hello there", "go on\tplease", "stop", ""][: rng.choice([1, 2, 4])]
        rows += [(c, t, "user", rng.choice(words), "x") for t in range(rng.randrange(7))]
    rows += [(c, t, "user", "the same", "x") for c in range(300, 340) for t in range(3)]
    return rows + rows[:2] + [(400, t, "assistant", f"turn {t}", "x") for t in range(300)]


def expected_nodes(rows, ids):
    turns = {c: [] for c in ids}
    for c, t, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[c].append((role or "", text or ""))
    members = {}
    for c, seq in turns.items():
        for d in range(len(seq) + 1):
            members.setdefault(tuple(seq[:d]), []).append(c)
    children, leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    out = []
    for node, ids_below in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in ids_below if len(turns[c]) == len(node)))
        above = min(members[node[:-1]]) if node else None
        out.append((min(ids_below), len(node), above, len(ids_below), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("run_paths", [1 << 16, 9, 3])
def test_trie_for_runs_of_every_size(spark, monkeypatch, run_paths):
    rows = made_up_turns()
    ids = sorted({r[0] for r in rows if r[0] is not None} | {1, 2})
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    conversations = spark.createDataFrame([(c,) for c in [*ids, 1, None]], "conv_id long")
    monkeypatch.setattr(prefix_trie, "RUN_PATHS", run_paths)
    if run_paths < 100:  # workers import the module anew, so the runs are cut by their own partitions instead
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", str(200 // run_paths))
    try:
        found = prefix_trie.prefix_trie(turns, conversations).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted((tuple(r) for r in found), key=str) == expected_nodes(rows, ids)


def test_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
