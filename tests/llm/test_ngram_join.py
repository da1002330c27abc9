"""The n-gram similarity join against brute force, and clusters of documents that share passages only."""

from __future__ import annotations

import random

import numpy as np
import pytest

from churnscope.llm import minhash, ngram_join, similar_sets
from tests.llm.test_deduplication import expected_groups


def test_join_equals_brute_force(spark, corpus):
    rows = [(r.doc_id, r.text) for r in corpus.select("doc_id", "text").collect()]
    draw = random.Random(7)
    for i in range(400):  # short texts, pairs of which differ in their last words
        words = [f"w{draw.randrange(10**6)}" for _ in range(draw.randrange(1, 60))]
        rows += [(10_000 + 2 * i, " ".join(words)), (10_001 + 2 * i, " ".join(words + [f"x{k}" for k in range(draw.randrange(5))]))]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [row[:3] for row in expected_groups(rows, 5, 80)]


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_similar_sets_share_a_signature(percent):
    draw, scheme, similar = np.random.default_rng(percent), ngram_join.PartEnum(percent), 0
    for _ in range(4_000):
        size = int(2 ** draw.uniform(0, 9))
        a = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
        gone, new = draw.integers(0, size * (100 - percent) // 100 + 2, 2)
        b = np.unique(np.concatenate([a[gone:], draw.integers(0, 2**64, new, dtype=np.uint64)]))
        if len(b) and not np.array_equal(a, b) and similar_sets.similar(a, b, percent):
            similar += 1
            assert len(np.intersect1d(scheme.signatures(a), scheme.signatures(b)))
            assert len(scheme.comparer([scheme.sketch(a), scheme.sketch(b)], np.array([len(a), len(b)]))(0, np.array([1])))
    assert similar > 100


def test_unusual_documents(unusual):
    found = {r.doc_id: r for r in ngram_join.similar_documents(unusual).collect()}
    if unusual.count():
        assert (found[6].component_id, found[2].n_shingles, found[-9].n_shingles, found[None].component_id) == (5, 0, 1, None)


@pytest.mark.parametrize("join", [minhash.near_duplicates, ngram_join.similar_documents])
def test_documents_that_share_half_their_words_form_no_cluster(spark, monkeypatch, join):
    """The shared half is made up, like the boilerplate that pages of one site repeat."""
    draw = random.Random(1)
    common = " ".join(f"c{i}" for i in range(75))
    rows = [(i, common + " " + " ".join(f"w{draw.randrange(10**9)}" for _ in range(75))) for i in range(600)] + [(900, common), (901, common + " end")]
    clustered = []
    confirmed = similar_sets.confirmed_groups

    def counting(documents, clusters, *rest):
        clustered.append(clusters.count())
        return confirmed(documents, clusters, *rest)

    monkeypatch.setattr(minhash, "confirmed_groups", counting)
    monkeypatch.setattr(ngram_join, "confirmed_groups", counting)
    found = {r.doc_id: r.component_id for r in join(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clustered == [2]
    assert {i for i, component in found.items() if i != component} == {901} and found[901] == 900


@pytest.mark.parametrize("join", [minhash.near_duplicates, ngram_join.similar_documents])
def test_blocks_of_large_buckets_and_clusters_lose_no_link(spark, monkeypatch, join):
    monkeypatch.setattr(similar_sets, "BUCKET_ROWS", 10)
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", 3_000)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1:])) for i in range(80)]
    found = join(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r)[:3] for r in found.collect()) == [row[:3] for row in expected_groups(rows, 5, 80)]
