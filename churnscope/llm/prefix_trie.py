"""Prefix trie of conversations: which turns many conversations share, and what storing or computing them once saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.common import bounded_broadcast

#: Bytes of the hash that names a node, which stands for a sequence of turns.
NODE_BYTES = 16
#: Turns that a task looks at together, about.
CHUNK_TURNS = 500_000
#: Words as runs between white space (space and the control characters 9 to 13).
WORD = r"[^\x20\x09-\x0D]+"

NODE_SCHEMA = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")


class RangeMinimum:
    """Sparse table with the minimum of every range whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def minimum(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Minimum of each range, both ends included."""
        level, found = np.frexp(right - left + 1)[1] - 1, np.empty(len(left), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][left[at]], self.levels[k][right[at] + 1 - (1 << k)])
        return found

    def reach(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """First position from each ``start`` on whose value is below the bound, by binary search."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            table = self.levels[k]
            inside = at < len(table)
            at += (inside & (table[np.minimum(at, len(table) - 1)] >= bound)).astype(np.int64) << k
        return at


def member_intervals(shared: np.ndarray, at: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the sorted sequences that start with the first ``depths`` items of the sequences ``at``.

    ``shared[i]`` says how many leading items sequences ``i - 1`` and ``i``
    have in common. Both ends are searched for each prefix by itself.
    """
    right = RangeMinimum(shared).reach(at + 1, depths) - 1
    backwards = np.concatenate([shared[:1], shared[:0:-1]])
    left = len(shared) - RangeMinimum(backwards).reach(len(shared) - at, depths)
    return left, right


def _shared(a: bytes, b: bytes) -> int:
    """Leading turns that two conversations have in common; a node's hash covers all turns before it."""
    n = min(len(a), len(b)) // NODE_BYTES
    return int((np.frombuffer(a, f"V{NODE_BYTES}", n) == np.frombuffer(b, f"V{NODE_BYTES}", n)).sum()) if n else 0


def _chunk_nodes(ids: np.ndarray, keys: list[bytes], words: list[np.ndarray], before: int, after: int) -> pa.RecordBatch:
    """The nodes of neighbouring sorted conversations, with what these contribute to each.

    ``before`` and ``after`` say how many turns the first and the last one
    share with the conversation outside, -1 if there is none. Nodes and
    leaves are counted where they begin and end, so that parts add up.
    """
    lengths = np.array([len(k) // NODE_BYTES for k in keys])
    shared = np.array([before, *map(_shared, keys, keys[1:])])
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    so_far = np.concatenate([np.concatenate([[0], np.cumsum(w)]) for w in words]).astype(np.int64)
    whole = so_far[starts[1:] - 1]
    # Each conversation proposes the prefixes that the one before it lacks; the first one proposes all.
    first = np.concatenate([[0], shared[1:] + 1])
    counts = lengths - first + 1
    at = np.repeat(np.arange(len(keys)), counts)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts) + first[at]
    left, right = member_intervals(shared, at, depth)
    size = right - left + 1

    def total(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end + 1] - sums[start]

    above = so_far[starts[at] + np.maximum(depth - 1, 0)]
    of_members = total(whole, left, right) - size * above
    fresh = whole - so_far[starts[:-1] + np.maximum(shared, 0)]
    of_nodes = total(fresh, left + 1, right) + whole[left] - so_far[starts[left] + np.maximum(np.maximum(shared[left], 0), depth - 1)]
    is_new = depth > shared[at]
    new = np.sort(depth[is_new] * len(keys) + at[is_new])
    children = np.searchsorted(new, (depth + 1) * len(keys) + right, side="right") - np.searchsorted(new, (depth + 1) * len(keys) + left)
    leaves = total(np.append(shared[1:], after) < lengths, left, right)
    nodes = [keys[i][NODE_BYTES * (d - 1):NODE_BYTES * d] if d else b"" for i, d in zip(at, depth)]
    parents = [None if d == 0 else keys[i][NODE_BYTES * (d - 2):NODE_BYTES * (d - 1)] if d > 1 else b"" for i, d in zip(at, depth)]
    columns = [depth, RangeMinimum(ids).minimum(left, right), size, children, leaves, of_members - of_nodes]
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), *(pa.array(c, pa.int64()) for c in columns)],
                                      ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])


def _nodes_of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, keys, words, turns, before = [], [], [], 0, None
    for batch in batches:
        for key, path, counts, shared_before, shared_after in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "words", "before", "after"))):
            if before is None:
                before = shared_before
            if turns >= CHUNK_TURNS:
                common = _shared(keys[-1], path)
                yield _chunk_nodes(np.array(ids), keys, words, before, common)
                ids, keys, words, turns, before = [], [], [], 0, common
            ids.append(key)
            keys.append(path)
            words.append(np.array(counts, np.int64))
            turns += len(counts) + 1
    if ids:
        yield _chunk_nodes(np.array(ids), keys, words, before, shared_after)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (the hashes of the nodes it passes, joined) and ``words`` of each turn.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, and so are rows without conv_id. Turns are ordered by ``turn``, NULL first, and
    equal ones by a hash of their content; NULL role or text counts as empty.
    ``conversations`` may list ``conv_id`` of conversations without turns.
    A conversation is one row of 24 bytes for each turn; texts stay behind.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn"), content.alias("content"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for contents in batch.column("contents").to_pylist():
                node, path = b"", []
                for content in contents:
                    node = hashlib.md5(node + content).digest()
                    path.append(node)
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), batch.column("words")], ["conv_id", "path", "words"])

    return ordered.select("conv_id", F.col("items.content").alias("contents"), F.col("items.words").alias("words")).mapInArrow(
        chain, "conv_id long, path binary, words array<long>")


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """The trie of all conversations, one row per node.

    A node stands for a sequence of first turns, the root for none; its
    members are the conversations that begin so. Returns ``node`` (its
    name), ``parent`` (NULL for the root), ``depth``, ``conv_id`` (smallest
    member), ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included) and
    ``saved_tokens``: words of the subtree that need not be stored or
    computed again if each node is kept once. Without conversations there
    are no nodes.

    Conversations are sorted by path over all tasks. Each task finds the
    intervals of its own nodes from the numbers of turns that neighbours
    share, and nodes that reach over several tasks are added up, so a prefix
    that all conversations share costs one row per task.
    """
    order = ["path", "conv_id"]
    ranged = paths.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    along = Window.orderBy("part")
    ends = ranged.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))

    def common(a: str, b: str):
        steps = f"sequence(1, least(octet_length({a}), octet_length({b})) div {NODE_BYTES})"
        equal = f"i -> substring({a}, (i - 1) * {NODE_BYTES} + 1, {NODE_BYTES}) = substring({b}, (i - 1) * {NODE_BYTES} + 1, {NODE_BYTES})"
        return F.expr(f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN -1 WHEN least(octet_length({a}), octet_length({b})) = 0 THEN 0 "
                      f"ELSE size(filter({steps}, {equal})) END")

    # One row per task, whatever the number of conversations.
    borders = ends.withColumns({"previous": F.lag("high").over(along), "next": F.lead("low").over(along)}).select(
        "part", common("previous", "low").alias("before"), common("high", "next").alias("after"))
    partial = ranged.join(bounded_broadcast(borders), "part").select("conv_id", "path", "words", "before", "after").mapInArrow(_nodes_of_part, NODE_SCHEMA)
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = partial.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                        *(F.sum(c).alias(c) for c in sums)).checkpoint()
    # Only nodes with children are parents, so leaves don't travel on that side.
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select("node", "parent", "depth", "conv_id", "parent_conv_id", *sums)


def ending_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 (``ends_sha256``) of the ids of the conversations that end at each ``node``, ascending and joined by commas.

    Ids are hashed as they stream by in order, so any number of equal
    conversations takes no memory. Nodes where none ends are left out.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            found = []
            for own, key in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if own != node:
                    if hashed:
                        found.append((node, hashed.hexdigest()))
                    node, hashed = own, hashlib.sha256(str(key).encode())
                else:
                    hashed.update(f",{key}".encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.binary()), pa.array([h for _, h in found])], ["node", "ends_sha256"])
        if hashed:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([hashed.hexdigest()])], ["node", "ends_sha256"])

    last = F.expr(f"substring(path, greatest(octet_length(path) - {NODE_BYTES - 1}, 1), {NODE_BYTES})")
    ends = paths.select(last.alias("node"), "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")
