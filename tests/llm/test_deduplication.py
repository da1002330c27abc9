"""Near-duplicate groups and components against brute force."""

from __future__ import annotations

import random
import re

import pytest

from churnscope.llm import minhash
from churnscope.llm.components import connected_components


def shingles(text: str | None, words: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def smallest_reachable(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def expected_groups(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    component = smallest_reachable(ids, links)
    return sorted((i, len(sets[i]), component[i], component[i] == i) for i in ids)


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, corpus, words, percent):
    rows = [(r.doc_id, r.text) for r in corpus.select("doc_id", "text").collect()]
    draw = random.Random(3)
    base = [f"w{draw.randrange(10**6)}" for _ in range(120)]
    for i in range(150):  # a large group of near copies, each with some words changed
        words_now = list(base)
        for _ in range(draw.randrange(7)):
            words_now[draw.randrange(120)] = f"x{draw.randrange(10**6)}"
        rows.append((10_000 + i, " ".join(words_now)))
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words, percent)
    assert sorted(map(tuple, found.collect())) == expected_groups(rows, words, percent)


def test_unusual_documents(unusual):
    found = minhash.near_duplicates(unusual, 3, 85).collect()
    assert len(found) == unusual.count()
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    if by_id:
        assert (by_id[6].component_id, by_id[6].kept, by_id[5].kept) == (5, False, True)
        assert [by_id[i].n_shingles for i in (2, 3, 4, -9)] == [0, 0, 0, 1]
        assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)


def test_components_equal_union_find(spark):
    draw = random.Random(1)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(500, 600)] + [(700, i) for i in range(701, 800)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == smallest_reachable(nodes, [x for x in links if x[0] != x[1]])
    assert len(found) == len(nodes)
