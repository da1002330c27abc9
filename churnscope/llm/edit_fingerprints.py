"""Document fingerprints by randomised edit embedding: small edits change few of their signs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components

#: Steps of a walk that are kept from each doubling of its length; of the first steps, so many are all kept.
SAMPLES = 64
#: Walks that are worth stepping together.
TOGETHER = 32
#: Characters that one block of documents holds before it is fingerprinted.
BLOCK_CHARS = 8_000_000
#: Signs that one task compares at most, about.
BLOCK_SIGNS = 500_000
#: Random coins repeat after so many steps.
COINS = 1 << 16
#: Share of unrelated signs that agree by chance.
CHANCE = 1 / 16

_draw = np.random.default_rng(7)
_FACTOR = _draw.integers(0, 2**32, COINS, dtype=np.uint32) | np.uint32(1)
_SHIFT = _draw.integers(0, 2**32, COINS, dtype=np.uint32)
_COINS = list(zip(_FACTOR.tolist(), _SHIFT.tolist()))
_SIGN = np.uint32(0x9E3779B1)


def sampled_steps(doublings: int = 34) -> tuple[np.ndarray, np.ndarray]:
    """The steps that a fingerprint keeps, in order, and how many steps each stands for."""
    draw = np.random.default_rng(11)
    steps, weights = [np.arange(SAMPLES)], [np.ones(SAMPLES)]
    low = SAMPLES
    for _ in range(doublings):
        steps.append(low + (np.arange(SAMPLES) + draw.random(SAMPLES)) * (low / SAMPLES))
        weights.append(np.full(SAMPLES, low / SAMPLES))
        low *= 2
    return np.concatenate(steps).astype(np.int64), np.concatenate(weights)


STEPS, WEIGHTS = sampled_steps()


def fingerprints(texts: list[str]) -> list[str]:
    """One hexadecimal sign for each sampled step of each text's walk.

    A walk reads the whole text: at each step it notes the character it is
    on, and a coin, shared by all walks and fixed by step and character,
    tells whether it moves on. After an edit two walks soon fall into step
    again, so texts a few edits apart differ in a small share of steps. The
    empty text has the empty fingerprint.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    offsets = np.cumsum(np.concatenate([[0], sizes]))[:-1]
    walkers = order[sizes[order] > 0]
    at, ends = offsets[walkers], (offsets + sizes)[walkers]
    signs: list[list[str]] = [[] for _ in texts]
    step = sample = 0
    while len(walkers) >= TOGETHER:
        here = chars[at]
        if step == STEPS[sample]:
            for walker, sign in zip(walkers.tolist(), ((here * _SIGN) >> np.uint32(28)).tolist()):
                signs[walker].append("%x" % sign)
            sample += 1
        coin = step % COINS
        at += (here * _FACTOR[coin] + _SHIFT[coin]) >> np.uint32(31)
        step += 1
        if step % 32 == 0 or sample <= SAMPLES or step == STEPS[sample]:
            on = at < ends
            if not on.all():
                walkers, at, ends = walkers[on], at[on], ends[on]
        else:
            np.minimum(at, ends, out=at)
            at[at == len(chars)] -= 1
    for walker, start, end in zip(walkers.tolist(), at.tolist(), ends.tolist()):
        signs[walker] += _walk(chars[start:end].tolist(), step, sample)
    return ["".join(s) for s in signs]


def _walk(text: list[int], step: int, sample: int) -> Iterator[str]:
    """The rest of one walk, from a step and the next sample on."""
    at, size = 0, len(text)
    while at < size:
        until = int(STEPS[sample])
        while step < until and at < size:
            factor, shift = _COINS[step % COINS]
            at += (text[at] * factor + shift) >> 31 & 1
            step += 1
        if at < size:
            yield "%x" % ((text[at] * 0x9E3779B1 & 0xFFFFFFFF) >> 28)
            sample += 1
            factor, shift = _COINS[step % COINS]
            at += (text[at] * factor + shift) >> 31 & 1
            step += 1


def likeness(a: str, b: str) -> float:
    """Share of steps, 0 to 1, at which two walks agree beyond chance; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    common, longest = min(len(a), len(b)), max(len(a), len(b))
    x, y = (np.frombuffer(s[:common].encode(), np.uint8) for s in (a, b))
    agree = WEIGHTS[:common][x == y].sum() / WEIGHTS[:longest].sum()
    return float(min(1.0, max(0.0, (agree - CHANCE) / (1 - CHANCE))))


def _in_order(documents: DataFrame) -> DataFrame:
    """Documents dealt into ranges of doc_id, each followed by a copy of the next range's first document.

    Only the ranges' first ids pass through the driver. The last range is
    followed by the first document of all.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = rows.withColumn("key", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    cuts = keyed.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = [float("-inf"), *(sorted({c for c in cuts if c > float("-inf")}) or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(keyed).withColumn("range", F.col("range").cast("int"))
    firsts = sorted(ranged.groupBy("range").agg(F.min("key").alias("key")).collect())
    before = documents.sparkSession.createDataFrame(
        [(key, firsts[i - 1][0]) for i, (_, key) in enumerate(firsts)], "key double, before int")
    guests = ranged.join(F.broadcast(before), "key").select("doc_id", "text", F.col("before").alias("range"), F.lit(True).alias("guest"))
    return (ranged.select("doc_id", "text", "range", F.lit(False).alias("guest")).union(guests)
            .repartition(parts, "range").sortWithinPartitions("range", "guest", "doc_id", "text"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited copy, and compare both and the next document.

    The edited text has its last quarter of characters (rounded down)
    replaced by as many from the start of the next document by doc_id, or by
    all of it if that is shorter; the last document is followed by the first.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. NULL text
    counts as empty, rows without doc_id come first, and rows that repeat a
    doc_id follow one another by text.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        texts = [text for _, text, _, _ in rows]
        edited = [text[:len(text) - len(text) // 4] + after[:len(text) // 4] for text, after in zip(texts, texts[1:])]
        marks = fingerprints([*texts, *edited])
        own, changed = marks[:len(texts)], marks[len(texts):]
        out = [(doc_id, len(text), hashlib.sha256(new.encode()).hexdigest(), a, b, likeness(a, b), likeness(a, c))
               for (doc_id, text, _, guest), new, a, b, c in zip(rows, edited, own, changed, own[1:]) if not guest]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], [c.split()[0] for c in schema.split(", ")])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for row in chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches):
            if row[3] and rows and rows[-1][3]:
                continue  # of equal ids at the start of the next range, only the first document follows
            rows.append(row)
            chars += len(row[1])
            if row[3] or chars > BLOCK_CHARS and len(rows) > 1:
                yield compare(rows)
                rows, chars = [row], len(row[1])
        if len(rows) > 1:
            yield compare(rows)

    return _in_order(documents).mapInArrow(blocks, schema)


def _links(ids: list[int], prints: list[str], least: float) -> list[tuple[int, int, float]]:
    """Links that connect exactly the documents that similar pairs connect, each from the larger to the smaller id.

    Each document reached is compared with those not reached yet, so pairs
    inside a large group of like documents are not enumerated.
    """
    sizes = np.array([len(p) for p in prints])
    signs = np.zeros((len(prints), sizes.max()), np.uint8)
    for row, text in zip(signs, prints):
        row[:len(text)] = np.frombuffer(text.encode(), np.uint8)
    weights, total = WEIGHTS[:signs.shape[1]], np.cumsum(WEIGHTS)
    waiting, found, reached = np.arange(len(ids)), [], []
    while len(waiting):
        if reached:
            here = reached.pop()
        else:
            here, waiting = int(waiting[0]), waiting[1:]
        size = sizes[here]
        agree = (signs[waiting, :size] == signs[here, :size]) @ weights[:size] / total[np.maximum(sizes[waiting], size) - 1]
        # Sums may differ in their last digits by the order of adding up; likeness decides.
        near = waiting[(agree - CHANCE) / (1 - CHANCE) >= least - 1e-9]
        new = [(int(i), score) for i in near if (score := likeness(prints[here], prints[i])) >= least]
        found += [(max(ids[here], ids[i]), min(ids[here], ids[i]), score) for i, score in new]
        reached += [i for i, _ in new]
        waiting = np.setdiff1d(waiting, reached, assume_unique=True)
    return found


def similar_documents(marked: DataFrame, least: float = 0.8, width: int = 8) -> DataFrame:
    """Links (``doc_id``, ``near_id``, ``likeness``) that connect the documents with similar fingerprints.

    Signs are banded: a band is ``width`` neighbouring samples. Documents
    that shared bands join, directly or through others, form a cluster, and
    inside it every document is compared until it is linked or unlike all
    others. A group of like documents gets enough links to connect it, not
    one for every pair. Equal fingerprints are compared once. A cluster of
    more than ``BLOCK_SIGNS`` is cut into blocks, and every two blocks meet
    in a task of their own, so memory stays bounded while the work grows with
    the square of the cluster. Empty texts and rows without doc_id have no
    links.
    """
    known = marked.filter("doc_id IS NOT NULL AND fingerprint <> ''").select("doc_id", "fingerprint").distinct()
    prints = known.groupBy("fingerprint").agg(F.min("doc_id").alias("near_id")).checkpoint()
    copies = known.join(prints, "fingerprint").filter("near_id < doc_id").select("doc_id", "near_id", F.lit(1.0).alias("likeness"))
    bands = prints.select("near_id", F.expr(
        f"explode(transform(sequence(0, (length(fingerprint) - 1) div {width}), i -> struct(i AS band, substring(fingerprint, i * {width} + 1, {width}) AS signs)))").alias("b")).select("near_id", "b.*")
    hubs = bands.groupBy("band", "signs").agg(F.min("near_id").alias("hub"), F.max("near_id").alias("last")).filter("hub < last").drop("last")
    clusters = connected_components(bands.join(hubs, ["band", "signs"]).select("near_id", "hub")).toDF("near_id", "cluster")
    members = prints.join(clusters, "near_id").checkpoint()
    blocks = members.groupBy("cluster").agg(F.ceil(2 * F.sum(F.length("fingerprint")) / BLOCK_SIGNS).cast("int").alias("blocks"))
    dealt = members.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("near_id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(group: pa.Table) -> pa.Table:
        links = _links(group["near_id"].to_pylist(), group["fingerprint"].to_pylist(), least)
        return pa.table({name: pa.array([x[i] for x in links], kind) for i, (name, kind) in enumerate([("doc_id", pa.int64()), ("near_id", pa.int64()), ("likeness", pa.float64())])})

    pairs = dealt.select("near_id", "fingerprint", "cluster", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    links = pairs.groupBy("cluster", "left", "right").applyInArrow(compare, "doc_id long, near_id long, likeness double")
    return copies.union(links.filter("near_id < doc_id")).groupBy("doc_id", "near_id").agg(F.max("likeness").alias("likeness"))
