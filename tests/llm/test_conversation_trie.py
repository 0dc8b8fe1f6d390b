"""The tree of conversation beginnings against one built with dictionaries."""

import hashlib
import random
import re

import pytest

from smogline.llm import conversation_trie


def plain(conversations):
    """Node rows of {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[b] for b in below)
    rows = set()
    for node, of in members.items():
        ends = ",".join(map(str, sorted(c for c in of if len(conversations[c]) == len(node))))
        up = min(members[node[:-1]]) if node else None
        rows.add((min(of), len(node), up, len(of), len(children.get(node, [])), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def tree(spark, conversations, repartition=3):
    rows = [(c, k, role, text, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(repartition)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.prefix_tree(turns, ids).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


# The chat turns below are made up for the tests.
def test_equals_plain_tree(spark):
    rng = random.Random(7)
    made = {c: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "yes  no\n", "", "a b c"])) for _ in range(rng.randint(0, 6))] for c in range(0, 900, 3)}
    made |= {c: [("user", "same"), ("assistant", "same answer")] for c in range(10_000, 40_000, 100)}
    assert tree(spark, made) == plain(made)


def test_very_long_conversations_that_part_late(spark):
    long = [("user" if k % 2 else "assistant", f"turn {k // 7}") for k in range(700)]
    made = {5: long, 3: long[:500] + [("user", "other")] * 150, 9: long[:500], 8: long[1:], 1: []}
    assert tree(spark, made, 8) == plain(made)


def test_nulls_repeated_rows_and_ties(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, None, "", ""), (2, 5, "user", "b"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in conversation_trie.prefix_tree(turns).collect()} == plain({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")]})
    tied = [(c, 0, "user", t) for c in (1, 2) for t in (["x", "y"] if c == 1 else ["y", "x"])]
    found = conversation_trie.prefix_tree(spark.createDataFrame(tied, turns.schema)).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(0, 2), (1, 2), (2, 2)]


@pytest.mark.parametrize("turnless", [0, 2])
def test_without_turns(spark, turnless):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = conversation_trie.prefix_tree(turns, spark.range(turnless).withColumnRenamed("id", "conv_id")).collect()
    assert {tuple(r) for r in found} == (plain({0: [], 1: []}) if turnless else set())
