"""Exact similarity join of documents on their n-gram sets, by signatures of feature partitions (PartEnum)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.similar_sets import Near, candidate_clusters, confirmed_groups, first_of_equal, keyed_texts, shingle_set, with_components
from churnscope.operators.common import bounded_broadcast

#: Differences up to which the whole feature domain is one part, cut into cells.
FEW_DIFFERENCES = 5
#: How often such sets are cut anew where cells are empty, before an empty pair of cells is a signature too.
RECUTS = 3


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PartEnum:
    """Signatures of which every two sets with ``percent`` of their union in common share one.

    Sizes are cut into bands so narrow that similar sets lie in the same or
    in neighbouring ones; a set has signatures for its own band and the next.
    Sets that are similar differ in at most k features for a band. The
    feature domain (hashes) is cut into more than k / 2 parts, so that they
    differ in one feature or none of some part. Its three cells are then
    equal but for one, and so is one of the three pairs of cells, whose
    features make a signature. With few differences the domain is one part
    of k + 2 cells, of which two are equal.

    Pairs of cells without features would be shared by unlike sets. A few
    more parts than needed let a set leave these out, unless it has more of
    them than there are spare parts.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.highest = [0]

    def band(self, size: int) -> int:
        """Number of the band that a size is in; ``highest`` has the largest size of each band, and of one more."""
        while self.highest[-2:-1] < [size]:
            self.highest.append((self.highest[-1] + 1) * 100 // self.percent)
        return bisect_left(self.highest, size)

    def differences(self, band: int) -> int:
        """Features, at most, that are in one of two similar sets only, if the larger one is in this band."""
        return 2 * self.highest[band] * (100 - self.percent) // (100 + self.percent)

    @staticmethod
    def _cells(shingles: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and number of the features in each of ``count`` equal ranges of the domain."""
        edges = np.arange(1, count, dtype=np.uint64) * np.uint64(2**64 // count)
        at = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(shingles), dtype=np.uint64)])
        return sums[at[1:]] - sums[at[:-1]], np.diff(at)

    def _few(self, shingles: np.ndarray, k: int, label: int, recuts: int = RECUTS) -> Iterator[int]:
        """Signatures from pairs of k + 2 cells; where a pair is empty, the sets are cut anew under its name."""
        sums, sizes = self._cells(shingles, k + 2)
        for i, (a, b) in enumerate(combinations(range(k + 2), 2)):
            name = xxhash.xxh64_intdigest(label.to_bytes(8, "little"), i)
            if sizes[a] + sizes[b]:
                yield xxhash.xxh64_intdigest((sums[a] + sums[b]).tobytes(), name)
            elif recuts:
                yield from self._few(np.sort(_mixed(shingles ^ np.uint64(name))), k, name, recuts - 1)
            else:
                yield name

    def _many(self, shingles: np.ndarray, k: int, band: int) -> np.ndarray:
        parts = k // 2 + 1
        spare = 1 + parts // 10
        parts += spare
        sums, sizes = (x.reshape(parts, 3) for x in self._cells(shingles, 3 * parts))
        pairs, filled = sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums, sizes.sum(axis=1, keepdims=True) > sizes
        names = _mixed(np.arange(3 * parts, dtype=np.uint64) + np.uint64((band + 1) << 40)).reshape(parts, 3)
        signatures = _mixed(pairs + names)
        return signatures[filled] if (~filled).any(axis=1).sum() <= spare else signatures.ravel()

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Distinct signatures of a set; none in bands where only equal sets are similar."""
        if not len(shingles):
            return np.empty(0, np.int64)
        own, found = self.band(len(shingles)), []
        with np.errstate(over="ignore"):
            for band in (own, own + 1):
                k = self.differences(band)
                if 0 < k <= FEW_DIFFERENCES:
                    found.append(np.fromiter(self._few(shingles, k, band), np.uint64))
                elif k:
                    found.append(self._many(shingles, k, band))
        return np.unique(np.concatenate(found)).view(np.int64) if found else np.empty(0, np.int64)

    def sketch(self, shingles: np.ndarray) -> bytes:
        """Whether an odd number of features falls to each of at least as many bits as there are features."""
        bits = max(256, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 256
        odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        return np.packbits(odd.astype(np.uint8)).tobytes()

    def comparer(self, sketches: Sequence[bytes], sizes: np.ndarray) -> Near:
        """Keeps sets that may be similar: each differing bit of two sketches stands for at least one differing feature."""
        width = min(map(len, sketches))
        bits = np.empty((len(sketches), width), np.uint8)
        for i, sketch in enumerate(sketches):
            bits[i] = np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, width), axis=0)
        words = bits.view(np.uint64)

        def near(here: int, waiting: np.ndarray) -> np.ndarray:
            apart = np.bitwise_count(words[waiting] ^ words[here]).sum(axis=1, dtype=np.int64)
            return waiting[apart * (100 + self.percent) <= (100 - self.percent) * (sizes[waiting] + sizes[here])]

        return near


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Join documents whose ``words``-gram sets share ``percent`` of their union or more, and name their groups.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest doc_id that links lead to, itself included).
    No link is missed. A document without words, or without an id, is linked
    with nothing; rows that repeat an id are one document.

    Equal sets are one row from the start. Signatures, nearly as many as a
    set has features, are shuffled once and only matched; the documents
    behind a match are told apart by their sketches and then by their full sets.
    """
    texts = keyed_texts(documents)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scheme = PartEnum(percent)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sizes, contents, sketches = [], [], []
                for text in part.column("text"):
                    shingles = shingle_set(text.as_py(), words)
                    sizes.append(len(shingles))
                    contents.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                    sketches.append(scheme.sketch(shingles))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(sketches, pa.binary())],
                                                 ["doc_id", "n_shingles", "content", "sketch"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scheme = PartEnum(percent)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                found = [scheme.signatures(shingle_set(text.as_py(), words)) for text in part.column("text")]
                owners = np.repeat(np.asarray(part.column("doc_id")), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(owners)], ["bucket", "doc_id"])

    sketches = texts.mapInArrow(sketch, "doc_id long, n_shingles long, content binary, sketch binary").checkpoint()
    sets = first_of_equal(sketches).checkpoint()
    first = sets.select(F.col("first_id").alias("doc_id")).distinct()
    members = texts.join(bounded_broadcast(first), "doc_id", "left_semi").mapInArrow(sign, "bucket long, doc_id long")
    distinct = sketches.join(first, "doc_id", "left_semi")
    clusters = candidate_clusters(members, distinct.select("doc_id", "n_shingles", "sketch"), lambda: PartEnum(percent))
    groups = confirmed_groups(texts, clusters, distinct, words, lambda: PartEnum(percent))
    return with_components(sketches.select("doc_id", "n_shingles", "content"), sets, groups).select("doc_id", "n_shingles", "component_id")
