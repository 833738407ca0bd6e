"""The prefix trie against one built turn by turn. All conversations are made up."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from rollcall.llm.conversation_trie import conversation_turns, end_digests, prefix_trie, turn_paths


def _plain_trie(turns_of):
    members = defaultdict(list)
    for c, turns in turns_of.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(turns_of[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _trie(paths):
    nodes = prefix_trie(paths).join(end_digests(paths), "path_id", "left").collect()
    none = hashlib.sha256(b"").hexdigest()
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    found = [(*(r[n] for n in names), r["ends_sha256"] or none) for r in nodes]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.mark.parametrize("partitions", [1, 3, 12])
def test_nodes_match_a_trie_built_turn_by_turn(spark, partitions):
    rng = np.random.default_rng(partitions)
    turns_of = {}
    for c in range(-20, 160):
        # Most conversations share their beginning, some are equal, some are beginnings of others.
        words = rng.integers(0, 2, rng.integers(1, 7)) if c % 3 else np.zeros(3, int)
        turns_of[c] = [("user" if i % 2 else "bot", "é" * int(w + 1)) for i, w in enumerate(words)]
    rows = [(c, i, r, t) for c, turns in turns_of.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert _trie(turn_paths(conversation_turns(table))) == _plain_trie(turns_of)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])


def test_odd_turns_have_a_place(spark):
    rows = [(1, 5, "a", "later"), (1, None, None, "first"), (2, 0, "", "first"), (2, 1, "a", None), (None, 1, "a", "x"), (3, 1, "a", "x"), (3, 1, "a", "x")]
    # A column with the name of a result.
    table = spark.createDataFrame([(*r, b"") for r in rows], "conv_id bigint, turn bigint, role string, text string, path binary")
    turns_of = {1: [("", "first"), ("a", "later")], 2: [("", "first"), ("a", "")], 3: [("a", "x"), ("a", "x")]}
    assert _trie(turn_paths(conversation_turns(table))) == _plain_trie(turns_of)
    assert _trie(turn_paths(conversation_turns(table.where("false")))) == set()


def test_conversations_without_turns_end_at_the_root(spark):
    turns = "array<struct<digest:binary,n_chars:int>>"
    table = spark.createDataFrame([(7, []), (4, []), (5, [(b"x" * 16, 3)])], f"conv_id bigint, turns {turns}")
    root = {r["depth"]: r for r in prefix_trie(turn_paths(table)).collect()}[0]
    assert (root["conv_id"], root["n_convs"], root["n_children"], root["n_leaves"], root["saved_chars"]) == (4, 3, 1, 1, 0)


def test_ids_of_a_frequent_path_are_joined_in_order_over_blocks(spark):
    paths = spark.range(60_000, 140_000).selectExpr("id as conv_id", "unhex('00') as path_id").repartition(5)
    expected = hashlib.sha256(",".join(map(str, range(60_000, 140_000))).encode()).hexdigest()
    assert [r["ends_sha256"] for r in end_digests(paths).collect()] == [expected]
