"""The tree of shared beginnings, compared with grouping all of them, over conversations made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from snapshot_lake.llm import prefix_tree


def grouped(conversations):
    """For each beginning: smallest id, depth, parent's smallest id, conversations, children, leaves and characters saved."""
    members = defaultdict(list)
    for id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(id)
    found = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = sum(len(other) == len(node) + 1 for other in below)
        leaves = sum(not any(len(o) == len(leaf) + 1 and o[: len(leaf)] == leaf for o in below) for leaf in below)
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o)
        parent = min(members[node[:-1]]) if node else None
        ended = ",".join(str(i) for i in sorted(i for i in ids if conversations[i] == node))
        found.add((min(ids), len(node), parent, len(ids), children, leaves, saved, hashlib.sha256(ended.encode()).hexdigest()))
    return found


def columns(found, digests):
    digests = {bytes(r.key): r.ids_sha256 for r in digests.collect()}
    nobody = hashlib.sha256(b"").hexdigest()
    return {
        (r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digests.get(bytes(r.key), nobody))
        for r in found.collect()
    }


@pytest.mark.parametrize("held", [7, 1_000_000])
def test_tree_equals_grouping_all_beginnings(spark, monkeypatch, held):
    monkeypatch.setattr(prefix_tree, "HELD", held)
    monkeypatch.setattr(prefix_tree, "SLICE", 3)
    monkeypatch.setattr(prefix_tree, "JOINED", 16)
    random = np.random.default_rng(2)
    conversations = {}
    for id in random.permutation(150).tolist():
        turns = tuple(("user", "ab"[int(random.random() < 0.3)] * (1 + depth % 3)) for depth in range(random.integers(1, 14)))
        conversations[id] = turns if id % 3 else (("user", "hello"),)  # a third are one and the same
    conversations[200] = tuple(("user", str(i)) for i in range(300))
    conversations[201] = conversations[200][:170] + (("user", "é"),)
    rows = [(id, n, role, text, "own") for id, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(3)
    found = prefix_tree.beginnings(prefix_tree.sequences(table)).checkpoint()
    assert columns(prefix_tree.prefix_tree(found), prefix_tree.id_digests(prefix_tree.ends(found))) == grouped(conversations)


def test_order_nulls_and_conversations_without_turns(spark):
    rows = [(1, 2, "a", "later"), (1, None, None, "first"), (1, 1, "a", None), (2, 0, "", "first"), (2, 5, "a", ""), (None, 1, "a", "b")]
    found = prefix_tree.sequences(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    silent = spark.createDataFrame([(0, [])], found.schema)
    found = prefix_tree.beginnings(found.unionByName(silent)).checkpoint()
    wanted = {0: (), 1: (("", "first"), ("a", ""), ("a", "later")), 2: (("", "first"), ("a", ""))}
    assert columns(prefix_tree.prefix_tree(found), prefix_tree.id_digests(prefix_tree.ends(found))) == grouped(wanted)


def test_no_conversations_have_no_tree(spark):
    none = prefix_tree.sequences(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert prefix_tree.prefix_tree(prefix_tree.beginnings(none)).count() == 0


def test_searches_by_halves_find_where_a_conversation_leaves():
    random = np.random.default_rng(9)
    trie, inside = prefix_tree.Trie(), set()
    for id in range(3000):
        keys = [b""]
        for _ in range(random.integers(0, 40)):
            keys.append(keys[-1] + (b"b" if random.random() < 0.1 else b"a"))
        keys = keys[1:]
        _, depth = trie.locate(keys)
        assert depth == sum(k in inside for k in keys)
        trie.insert(keys, [1] * len(keys), id)
        inside.update(keys)
    assert {k for k, *_ in trie.expanded()} == inside | {b""}
