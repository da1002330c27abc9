"""Nearest vectors by shifted space-filling curves."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.hilbert import hilbert_keys

#: Orderings of the vectors, each by a random projection and shift of its own.
CURVES = 4
#: Directions that vectors are projected to, and bits of a curve's grid in each.
DIRECTIONS, BITS = 4, 12
#: Vectors in a block of a curve, about, and blocks before and after its own that a query visits.
BLOCK_ROWS, REACH = 2_048, 1
#: Vectors in a block of an exact search, about. Each query has k hits from every block, so larger blocks leave fewer to merge.
EXACT_BLOCK_ROWS = 16_384
#: Queries that are also searched exactly to measure the recall.
RECALL_QUERIES = 256
#: Numbers in the query vectors that one search holds at most, about. More queries are dealt into parts, and each part searches a copy of the block.
QUERY_VALUES = 8_000_000


def usable(vector: str) -> Column:
    """True for a vector that is not NULL, empty or zero and holds finite numbers only."""
    return F.expr(f"coalesce(size({vector}) > 0 AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) "
                  f"AND exists({vector}, x -> x <> 0), false)")


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, length)


def _curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Positions of vectors, taken at length 1, along one curve."""
    draw = np.random.default_rng([curve, vectors.shape[1]])
    directions = np.linalg.qr(draw.normal(size=(vectors.shape[1], min(DIRECTIONS, vectors.shape[1]))))[0]
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    spread = np.tanh(unit @ directions * np.sqrt(vectors.shape[1]) / 2)
    places = (spread + 1) / 4 + draw.random(directions.shape[1]) / 2
    return hilbert_keys((places * (2**BITS - 1)).astype(np.int64), BITS)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = np.asarray(batch.column("length"))
    for length in np.unique(lengths):
        yield int(length), batch.filter(pa.array(lengths == length))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.9) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query row, the query's own row left out.

    Needs ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``, the inner product of the original vectors
    in double precision; ties go to the smaller vec_id. Unusable vectors and
    rows without vec_id take no part, and vectors only meet others of their
    length.

    A query visits a fixed number of blocks around its place on each curve,
    so its work doesn't grow with the table. How well that does depends on
    the vectors: clustered ones have their neighbours close by on some curve,
    while those spread evenly in many dimensions don't. So a sample of
    queries is also searched exactly. If the curves found less than
    ``recall`` of its true neighbours, all queries are compared with all
    vectors, block by block; ``recall=0`` rules that out and ``recall=1``
    nearly always asks for it. Of equal vectors only the ``k + 1`` smallest ids can be
    among a query's nearest, so others are left out before the search.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("length"), is_query.alias("asks")).filter(
        usable("embedding") & F.col("vec_id").isNotNull())
    of_copies = Window.partitionBy("embedding").orderBy("vec_id")
    found = rows.withColumn("copy", F.row_number().over(of_copies)).filter(F.col("copy") <= k + 1).drop("copy", "asks").checkpoint()
    queries = rows.filter("asks").drop("asks")
    near = _search(found, queries, k, BLOCK_ROWS, CURVES, REACH).checkpoint()
    if recall <= 0:
        return near
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(RECALL_QUERIES).checkpoint()
    true = _search(found, sample, k, EXACT_BLOCK_ROWS, 1, None).select("query_id", "vec_id").withColumn("true", F.lit(1))
    known = true.join(near.select("query_id", "vec_id", F.lit(1).alias("near")), ["query_id", "vec_id"], "left").agg(F.sum("near"), F.sum("true")).first()
    return near if (known[0] or 0) >= recall * (known[1] or 0) else _search(found, queries, k, EXACT_BLOCK_ROWS, 1, None)


def _search(found: DataFrame, queries: DataFrame, k: int, block_rows: int, curves: int, reach: int | None) -> DataFrame:
    """Compare each query with the blocks up to ``reach`` from its own on each curve, or with all, and keep its best hits.

    Queries are dealt into parts by vec_id, so what one search holds does not
    grow with the table, even if all queries visit the same block.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in _by_length(batch):
                for curve in range(curves):
                    keys = _curve_keys(_matrix(part.column("embedding"), length), curve)
                    yield pa.RecordBatch.from_arrays([part.column("length"), pa.array([curve] * len(keys), pa.int32()), pa.array(keys)], ["length", "curve", "key"])

    blocks = {r.length: max(1, round(r.n / block_rows)) for r in found.groupBy("length").agg(F.count("*").alias("n")).collect()}
    asked = queries.groupBy("length").agg(F.count("*").alias("n")).collect()
    parts = {r.length: math.ceil(r.n * r.length / QUERY_VALUES) for r in asked}
    most = max(blocks.values(), default=1)
    shares = [i / most for i in range(1, most)]
    placed = found.mapInArrow(place, "length int, curve int, key long").groupBy("length", "curve")
    cuts = {(r.length, r.curve): np.array(r.cuts, np.int64)[[round(i * most / blocks[r.length]) - 1 for i in range(1, blocks[r.length])]]
            for r in placed.agg(F.percentile_approx("key", shares, 50 * most).alias("cuts")).collect()} if shares else {}

    def deal(asking: bool):
        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length, alike in _by_length(batch):
                    vectors = _matrix(alike.column("embedding"), length)
                    far = blocks[length] if reach is None else reach
                    mixed = np.asarray(alike.column("vec_id")).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
                    dealt_to = [(mixed % np.uint64(parts[length])).astype(np.int32)] if asking else [np.full(len(mixed), i, np.int32) for i in range(parts.get(length, 0))]
                    for curve in range(curves if blocks[length] > 1 else 1):
                        own = np.searchsorted(cuts.get((length, curve), np.empty(0)), _curve_keys(vectors, curve), side="right")
                        for step, part in product(range(-far, far + 1) if asking else (0,), dealt_to):
                            block = own + step
                            inside = (block >= 0) & (block < blocks[length])
                            kept = alike.filter(pa.array(inside))
                            yield pa.RecordBatch.from_arrays([kept.column("vec_id"), kept.column("embedding"), kept.column("length"), pa.array(np.full(kept.num_rows, curve, np.int32)),
                                                              pa.array(block[inside].astype(np.int32)), pa.array(part[inside]), pa.array([asking] * kept.num_rows, pa.bool_())],
                                                             ["vec_id", "embedding", "length", "curve", "block", "part", "asks"])
        return dealt

    kind = found.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {kind}, length int, curve int, block int, part int, asks boolean"

    def search(group: pa.Table) -> pa.Table:
        asks, ids = np.asarray(group["asks"]), np.asarray(group["vec_id"])
        all_vectors = _matrix(group["embedding"].combine_chunks(), group["length"][0].as_py())
        ids, own, queries, asking = ids[~asks], all_vectors[~asks], all_vectors[asks], ids[asks]
        out = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        for start in range(0, len(asking) if len(ids) else 0, 1000):
            near = queries[start:start + 1000] @ own.T
            near[asking[start:start + 1000, None] == ids] = -np.inf
            least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -1e300)
            for query, vector, scores, bound in zip(asking[start:], queries[start:], near, least):
                # Sums may differ in their last digits by the order of adding up; the kept ones are computed alike everywhere.
                close = np.flatnonzero((scores >= bound - 1e-9 * max(1.0, abs(bound))) & (scores > -np.inf))
                exact = (own[close] * vector).sum(axis=1)
                best = np.lexsort((ids[close], -exact))[:k]
                out[0].append(np.full(len(best), query))
                out[1].append(ids[close][best])
                out[2].append(exact[best])
        return pa.table({name: np.concatenate(parts) for name, parts in zip(("query_id", "vec_id", "score"), out)})

    both = found.mapInArrow(deal(False), schema).union(queries.mapInArrow(deal(True), schema))
    hits = both.groupBy("length", "curve", "block", "part").applyInArrow(search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
