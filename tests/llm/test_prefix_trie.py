"""The conversation trie against one built turn by turn; the conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from churnscope.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def expected_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0) + sum(saved[c] for c in children[node])
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   ",".join(str(k) for k in sorted(m) if len(conversations[k]) == len(n))) for n, m in members.items())


@pytest.mark.parametrize("chunk,parts", [(500_000, 8), (7, 3), (1, 8)])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, chunk, parts):
    monkeypatch.setattr(prefix_trie, "_nodes_of_part", _with_chunks(chunk))
    draw = random.Random(chunk)
    made = {i: tuple((draw.choice("ab"), "word " * draw.randrange(3)) for _ in range(draw.randrange(6))) for i in range(-5, 400)}
    made |= {i: (("a", "the same words"),) * 4 for i in range(1_000, 1_150)}  # a hot group of copies
    rows = [(i, n, role, text, "x") for i, turns in made.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    every = spark.createDataFrame([(i,) for i in made], "conv_id long")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        paths = prefix_trie.conversation_paths(spark.createDataFrame(rows, SCHEMA), every).checkpoint()
        nodes = prefix_trie.prefix_nodes(paths).join(prefix_trie.ending_digests(paths), "node", "left").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    found = [(r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in nodes]
    digests = [(*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else None) for row in expected_nodes(made)]
    assert sorted(found, key=str) == sorted(digests, key=str)


def _with_chunks(turns: int):
    """The task's function with chunks of another size, which workers can't take from a changed module."""
    def nodes(batches):
        from churnscope.llm import prefix_trie as module
        before, module.CHUNK_TURNS = module.CHUNK_TURNS, turns
        try:
            yield from original(batches)
        finally:
            module.CHUNK_TURNS = before
    original = prefix_trie._nodes_of_part
    return nodes


def test_intervals_equal_plain_search():
    draw = np.random.default_rng(2)
    for size in (1, 2, 9, 64, 100):
        shared = draw.integers(0, 4, size)
        shared[0] = -1
        at, depths = draw.integers(0, size, 200), draw.integers(0, 5, 200)
        left, right = prefix_trie.member_intervals(shared, at, depths)
        for i, d, first, last in zip(at, depths, left, right):
            while i > first:
                assert shared[i] >= d
                i -= 1
            assert i == 0 or shared[i] < d
            assert all(shared[i + 1:last + 1] >= d) and (last == size - 1 or shared[last + 1] < d)


def test_unusual_turns(spark):
    rows = [(1, None, None, None, None), (1, 2, "user", "hello", None), (1, 2, "user", "hello", None), (None, 1, "user", "lost", None), (2, None, "", "", None)]
    nodes = prefix_trie.prefix_nodes(prefix_trie.conversation_paths(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_leaves) for r in nodes) == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 1, 1), (3, 1, 1, 1)]
    assert prefix_trie.prefix_nodes(prefix_trie.conversation_paths(spark.createDataFrame([], SCHEMA))).count() == 0
    alone = spark.createDataFrame([(3,), (4,)], "conv_id long")
    root = prefix_trie.prefix_nodes(prefix_trie.conversation_paths(spark.createDataFrame([], SCHEMA), alone)).collect()
    assert [(r.depth, r.conv_id, r.n_convs, r.n_children, r.n_leaves) for r in root] == [(0, 3, 2, 0, 1)]
