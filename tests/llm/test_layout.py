"""Shards, mixtures, fingerprints and vector search."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import edit_fingerprints, jobs, mixing, sharding, vector_search
from churnscope.llm.hilbert import hilbert_keys


def test_shards_fit_and_hold_every_document_once(spark, corpus, tmp_path):
    limit = 30_000
    sharding.write_shards(corpus, str(tmp_path / "shards"), limit)
    rows = sharding.read_shards(spark, str(tmp_path / "shards")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in corpus.select("doc_id").collect())
    shards = {}
    for r in rows:
        shards.setdefault((r.shard, r.shard_bytes), []).append(r.n_bytes)
    assert all(sum(sizes) == size and (size <= limit or len(sizes) == 1) for (_, size), sizes in shards.items())
    names = sorted(s[1:] for s, _ in shards)
    assert len(names) > 5 and not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_shards_of_unusual_documents(spark, unusual, tmp_path):
    named = unusual.withColumns({"hash": F.lit("h"), "entry": F.lit("e")})
    sharding.write_shards(named, str(tmp_path / "shards"), 1_000)
    rows = sharding.read_shards(spark, str(tmp_path / "shards")).collect()
    assert len(rows) == unusual.count()
    if rows:
        assert len({r.shard for r in rows if r.doc_id == 1}) == 1
        stored = spark.read.parquet(str(tmp_path / "shards"))
        assert {(r.hash, r.entry) for r in stored.collect()} == {("h", "e")} and {"toxic", "score"} <= set(stored.columns)


def fill(total, rooms, weights):
    """Share out by weight in rounds; full children return what they can't take."""
    given = [0.0] * len(rooms)
    while total > 1e-6 and (free := [i for i in range(len(rooms)) if rooms[i] - given[i] > 1e-9]):
        parts, left = sum(weights[i] for i in free), 0.0
        for i in free:
            new = min(rooms[i], given[i] + total * weights[i] / parts)
            left += total * weights[i] / parts - (new - given[i])
            given[i] = new
        total = left
    return given


def test_budgets_equal_rounds_of_sharing(spark):
    tokens = {("a", "x"): 100, ("a", "y"): 900, ("b", "x"): 50, ("b", "z"): 30, ("c", "x"): 5_000}
    leaves = spark.createDataFrame([(*k, v) for k, v in tokens.items()], "top string, leaf string, tokens long")
    for total in (0, 500, 3_000, 10_000, 20_000):
        found = mixing.budgets(leaves, ["top", "leaf"], F.lit(total), {"leaf": {"y": 3.0}}, 2)
        top = dict(zip("abc", fill(total, [2_000, 160, 10_000], [1, 1, 1])))
        expected = {}
        for name in "abc":
            own = [k for k in tokens if k[0] == name]
            expected |= dict(zip(own, fill(top[name], [2 * tokens[k] for k in own], [3 if k[1] == "y" else 1 for k in own])))
        assert {(r.top, r.leaf): r.budget for r in found.collect()} == pytest.approx(expected, abs=1)


def test_mixture_meets_its_budgets(corpus):
    rows = mixing.mix(corpus, ["lang", "source"], share=0.5, epochs=2, seed=4).collect()
    total, largest = sum(r.n_tokens for r in rows), max(r.n_tokens for r in rows)
    leaves = len({(r.lang, r.source) for r in rows})
    drawn = sum(r.n_tokens * r.copies for r in rows)
    assert len(rows) == corpus.count() and 0.5 * total - leaves * largest <= drawn <= 0.5 * total
    assert {r.copies for r in rows} == {0, 1, 2}
    assert all(r.n_tokens == len((r.text or "").split()) for r in rows)


def test_mixture_of_unusual_documents(unusual):
    named = unusual.withColumns({c: F.lit(c) for c in ("rest", "end", "passes", "level_0", "range", "place", "given")})
    mixed = mixing.mix(named, ["lang", "source"], share=1.0)
    rows = mixed.collect()
    assert len(rows) == unusual.count() and all(r.copies == 1 and r.rest == "rest" and r.level_0 == "level_0" for r in rows)
    assert mixed.columns == [c for c in named.columns if c.lower() not in ("n_tokens", "copies")] + ["n_tokens", "copies"]


def test_fingerprints_of_edited_documents(corpus, odd_documents):
    for documents in (corpus, odd_documents.filter("doc_id IS NOT NULL"), odd_documents.limit(1), odd_documents.limit(0)):
        texts = sorted((r.doc_id, r.text or "") for r in documents.select("doc_id", "text").collect())
        found = {(r.doc_id, r.n_chars, r.edited_sha256): r for r in edit_fingerprints.compare_with_edits(documents).collect()}
        following = [t for _, t in texts[1:] + texts[:1]]
        expected = {(i, len(t), hashlib.sha256((t[:len(t) - len(t) // 4] + after[:len(t) // 4]).encode()).hexdigest()): t for (i, t), after in zip(texts, following)}
        assert found.keys() == expected.keys()
        same: dict[str, set] = {}
        for key, text in expected.items():
            same.setdefault(text, set()).add(found[key].fingerprint)
        assert all(len(prints) == 1 for prints in same.values())
    rows = [r for r in edit_fingerprints.compare_with_edits(corpus).collect() if r.n_chars > 400]
    assert min(r.near_edited for r in rows) > 0.5 and np.median([r.near_next for r in rows]) < 0.1


def test_walks_together_equal_walks_alone():
    draw = np.random.default_rng(0)
    texts = ["".join(map(chr, draw.integers(0, 500, n))) for n in draw.integers(0, 900, 80)]
    assert edit_fingerprints.fingerprints(texts) == [edit_fingerprints.fingerprints([t])[0] for t in texts]


def test_similar_documents_are_linked(spark, corpus):
    texts = [r.text for r in corpus.filter("n_chars > 500").limit(30).collect()]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t[:300] + "changed" + t[304:]) for i, t in enumerate(texts)] + [(999, "")]
    prints = edit_fingerprints.fingerprints([t for _, t in rows])
    marked = spark.createDataFrame([(i, p) for (i, _), p in zip(rows, prints)], "doc_id long, fingerprint string")
    found = {(r.doc_id, r.near_id) for r in edit_fingerprints.similar_documents(marked, 0.7).collect()}
    assert sum((100 + i, i) in found for i in range(len(texts))) >= 0.8 * len(texts)


@pytest.mark.parametrize("block", [500_000, 1_000])
def test_similar_documents_are_linked_past_unlike_ones(spark, monkeypatch, block):
    """Made-up fingerprints: each band that the two similar ones share also stands in an unlike one of smaller id."""
    monkeypatch.setattr(edit_fingerprints, "BLOCK_SIGNS", block)
    draw = np.random.default_rng(5)
    base, *others = ("".join("%x" % i for i in draw.integers(0, 16, 160)) for _ in range(21))
    rows = [(i, text[:8 * i] + base[8 * i:8 * i + 8] + text[8 * i + 8:]) for i, text in enumerate(others)]
    rows += [(100, base), (101, others[0][:8] + base[8:]), (102, base), (103, ""), (None, base)]
    marked = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    found = {(r.doc_id, r.near_id): r.likeness for r in edit_fingerprints.similar_documents(marked).collect()}
    assert found == {(101, 100): pytest.approx(edit_fingerprints.likeness(base, rows[21][1])), (102, 100): 1.0}


def test_curve_visits_neighbouring_cells():
    for columns, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * columns, indexing="ij"), -1).reshape(-1, columns)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_against_brute_force(spark, sf001, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vector_search, "EXACT_BLOCK_ROWS", 50)
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    copies = vectors.filter("vec_id = 7").crossJoin(spark.range(10_000, 10_060)).select("id", "embedding")
    odd = spark.createDataFrame([(20_000, None), (20_020, [0.0] * 64), (20_040, [float("nan")] * 64), (20_060, [None] * 64), (20_080, []), (20_100, [float("inf")] * 64), (20_120, [1.0, 2.0]), (20_140, [2.0, 1.0])], "vec_id long, embedding array<float>")
    every = vectors.union(copies).union(odd)
    rows = {r.vec_id: np.array(r.embedding, float) for r in every.collect() if r.embedding and len(r.embedding) == 64 and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    found: dict[int, list] = {}
    for r in vector_search.nearest(every, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.pop(20_120) == [(20_140, 4.0)] and found.pop(20_140) == [(20_120, 4.0)]
    assert found.keys() == {i for i in rows if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        exact = sorted((-float((rows[query] * v).sum()), i) for i, v in rows.items() if i != query)[:20]
        assert [i for i, _ in near] == [i for i, s in sorted(near, key=lambda x: (-x[1], x[0]))] and len(near) == 20
        assert all(s == pytest.approx(float(rows[query] @ rows[i]), abs=1e-12) for i, s in near)
        hits += len({i for _, i in exact} & {i for i, _ in near})
    assert hits >= 0.9 * 20 * len(found)
    assert vector_search.nearest(every.limit(0), F.lit(True)).count() == 0


def test_searches_hold_few_queries_however_many_there_are(spark, sf001, monkeypatch):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vector_search, "EXACT_BLOCK_ROWS", 50)
    expected = sorted(map(tuple, vector_search.nearest(vectors, F.lit(True)).collect()))
    matrix = vector_search._matrix

    def bounded(column, length):
        assert len(column) <= 150, f"{len(column)} vectors at once"
        return matrix(column, length)

    monkeypatch.setattr(vector_search, "_matrix", bounded)
    monkeypatch.setattr(vector_search, "QUERY_VALUES", 50 * 64)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        found = sorted(map(tuple, vector_search.nearest(vectors, F.lit(True)).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected and len({r[0] for r in found}) == vectors.count()


def test_curves_find_clustered_vectors_in_few_blocks(spark, monkeypatch):
    """Made-up clusters of 30 vectors: the curves alone must do, with three of 60 blocks on each."""
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(100, 32))
    points = {i: centres[i % 100] / np.linalg.norm(centres[i % 100]) + draw.normal(size=32) * 0.01 for i in range(3_000)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in points.items()], "vec_id long, embedding array<double>")
    matrix, hits = np.array(list(points.values())), 0
    found = vector_search.nearest(table, F.col("vec_id") % 20 == 0, recall=0).collect()
    for query in range(0, 3_000, 20):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 20 * 150


def test_form_counts_words(spark):
    rows = spark.createDataFrame([(" ".join(["w"] * 1_000),), ("short",), (None,)], "text string")
    assert [r.form for r in jobs.with_form(rows).collect()] == ["long", "short", "short"]
