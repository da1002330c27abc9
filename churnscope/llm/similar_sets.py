"""Groups of similar shingle sets: candidates share a bucket, then pass a sketch test, then agree on their full sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components

#: Members of a bucket that one sketch test compares at most, about.
BUCKET_ROWS = 100_000
#: Shingles that one confirming task holds at most, about, unless a single document has more.
BLOCK_SHINGLES = 2_000_000
#: What a document takes in a confirming task besides its shingles, counted in shingles.
DOCUMENT_SHINGLES = 150

#: Finds, among the given members, those that may be similar (or are) to one member.
Near = Callable[[int, np.ndarray], np.ndarray]


class Scheme(Protocol):
    """Sketches of sets and the test on them that no similar pair fails (or only with negligible chance)."""

    percent: int

    def sketch(self, shingles: np.ndarray) -> bytes: ...

    def comparer(self, sketches: Sequence[bytes], sizes: np.ndarray) -> Near: ...


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words.

    Words are what white space (space and the control characters 9 to 13)
    separates, with A-Z in lower case. A shorter text is one shingle of all
    its words; a text without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    weights = np.random.default_rng(words).integers(1, 2**63, words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        mixed += hashes[i:len(hashes) - width + 1 + i] * weights[i]
    mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * np.uint64(0x9E3779B97F4A7C15))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union or more."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    at = np.searchsorted(a, b)
    at[at == len(a)] = 0
    both = int((a[at] == b).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def spanning_links(count: int, near: Near) -> list[tuple[int, int]]:
    """Links that connect exactly what all near pairs of ``count`` members connect.

    Each member reached is compared with those not reached yet. A large
    group of copies is reached after a few comparisons with all, so pairs
    inside it are not enumerated.
    """
    waiting, found, reached = np.arange(count), [], []
    while len(waiting):
        if reached:
            here = reached.pop()
        else:
            here, waiting = int(waiting[0]), waiting[1:]
        new = near(here, waiting)
        if len(new):
            found += [(here, int(i)) for i in new]
            reached += [int(i) for i in new]
            waiting = np.setdiff1d(waiting, new, assume_unique=True)
    return found


def set_links(sets: list[np.ndarray], scheme: Scheme) -> list[tuple[int, int]]:
    """Links that connect exactly the sets that similar pairs connect."""
    may_be = scheme.comparer([scheme.sketch(s) for s in sets], np.array([len(s) for s in sets], np.int64))

    def near(here: int, waiting: np.ndarray) -> np.ndarray:
        return np.array([i for i in may_be(here, waiting) if similar(sets[here], sets[i], scheme.percent)], np.int64)

    return spanning_links(len(sets), near)


def in_pair_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """Deal the rows of a group into blocks and copy them so that every two blocks meet in one (``left``, ``right``)."""
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    return (rows.withColumn("blocks", F.when(blocks <= 2, 1).otherwise(blocks).cast("int")).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")}).drop("blocks", "own", "other"))


def _runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The runs of rows with equal ``keys`` of a sorted stream, each in one piece."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        columns = [np.asarray(batch.column(k)) for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(start, end - start)
            if kept and (start or any(kept[-1].column(k)[0] != part.column(k)[0] for k in keys)):
                yield pa.concat_batches(kept) if len(kept) > 1 else kept[0]
                kept = []
            kept.append(part)
    if kept:
        yield pa.concat_batches(kept) if len(kept) > 1 else kept[0]


def candidate_clusters(members: DataFrame, sketches: DataFrame, scheme: Callable[[], Scheme]) -> DataFrame:
    """Clusters (``doc_id``, ``cluster``) of documents that share a bucket and pass the sketch test, directly or through others.

    ``members`` holds ``bucket`` and ``doc_id``; ``sketches`` has ``doc_id``,
    ``n_shingles`` and ``sketch`` of every document. Buckets with one member
    go first, then buckets with the same members as another, as near copies
    share most of theirs. Unlike documents that share a bucket, because of a
    passage that many hold, are told apart here, before any text is moved.
    Large buckets are cut into blocks that meet in pairs.
    """
    of_bucket = Window.partitionBy("bucket").orderBy("doc_id")
    shared = members.withColumns({"before": F.lag("doc_id").over(of_bucket), "after": F.lead("doc_id").over(of_bucket)}).filter(
        "before <> doc_id OR before IS NULL AND after IS NOT NULL").select("bucket", "doc_id").checkpoint()
    marks = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"mark_{i}") for i in (0, 1)]
    alike = shared.groupBy("bucket").agg(F.count("*").alias("n"), *marks).filter("n > 1")
    buckets = alike.groupBy("n", "mark_0", "mark_1").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    rows = in_pair_blocks(shared.join(buckets, "bucket"), F.ceil(2 * F.col("n") / BUCKET_ROWS)).join(sketches, "doc_id")
    keys = ["bucket", "left", "right"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, found = scheme(), []
        for run in _runs(batches, keys):
            ids = np.asarray(run.column("doc_id"))
            near = own.comparer(run.column("sketch").to_pylist(), np.asarray(run.column("n_shingles")))
            found += [(ids[i], ids[j]) for i, j in spanning_links(len(ids), near)]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    links = (rows.select(*keys, "doc_id", "n_shingles", "sketch").repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(link, "a long, b long"))
    return connected_components(links).toDF("doc_id", "cluster")


def confirmed_groups(documents: DataFrame, clusters: DataFrame, sketches: DataFrame, words: int, scheme: Callable[[], Scheme]) -> DataFrame:
    """Smallest reachable document (``component``) of every ``node`` that is similar to another of its cluster, by full sets.

    Only clustered documents are read again. A cluster that is too large for
    one task is cut into blocks, and every two blocks meet in a task of
    their own, so memory stays bounded while no pair is missed.
    """
    sized = clusters.join(sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id").checkpoint()
    load = F.sum(F.col("n_shingles") + DOCUMENT_SHINGLES)
    blocks = sized.groupBy("cluster").agg(F.ceil(2 * load / BLOCK_SHINGLES).alias("parts"))
    dealt = in_pair_blocks(sized.join(blocks, "cluster"), F.col("parts")).select("doc_id", "cluster", "left", "right")

    def confirm(group: pa.Table) -> pa.Table:
        ids = np.asarray(group.column("doc_id"))
        links = set_links([shingle_set(t.as_py(), words) for t in group.column("text")], scheme())
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return connected_components(documents.join(dealt, "doc_id").groupBy("cluster", "left", "right").applyInArrow(confirm, "a long, b long"))


def keyed_texts(documents: DataFrame) -> DataFrame:
    """The two columns that matter here, in their types."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def first_of_equal(sketches: DataFrame) -> DataFrame:
    """Smallest document (``first_id``) of each distinct ``content``; sets without shingles and rows without id have none."""
    return sketches.filter("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("first_id"))


def with_components(sketches: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``sketches`` with the ``component_id`` of each document's set; a document without one is a group of its own."""
    labels = sets.join(groups.toDF("first_id", "component_id"), "first_id", "left").select(
        "content", F.coalesce("component_id", "first_id").alias("component_id")).checkpoint()
    return sketches.join(labels, "content", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
