"""Near-duplicate groups of documents: MinHash banding, signature verification, then confirmation on the full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.similar_sets import Near, candidate_clusters, confirmed_groups, first_of_equal, keyed_texts, shingle_set, with_components

#: Minima that make up the key of one band.
BAND_ROWS = 5
#: Chance, at most, that two documents exactly at the threshold share no band.
MISS_RATE = 1e-6


class MinHasher:
    """Signatures of universal hash minima, cut into enough bands for a similarity threshold."""

    def __init__(self, percent: int):
        self.percent = percent
        self.bands = math.ceil(math.log(MISS_RATE) / math.log(1 - (percent / 100) ** BAND_ROWS)) if percent < 100 else 1
        draw = np.random.default_rng(20)
        size = self.bands * BAND_ROWS
        self.factor = draw.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.shift = draw.integers(0, 2**63, size, dtype=np.uint64)
        self.mix = draw.integers(0, 2**63, (self.bands, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        lowest = np.full(len(self.factor), 2**32 - 1, np.uint64)
        for i in range(0, len(shingles), 1024):
            part = shingles[i:i + 1024, None] * self.factor
            part += self.shift
            np.minimum(lowest, part.min(axis=0) >> np.uint64(32), out=lowest)
        return lowest

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """One 64-bit key per document and band; keys of different bands don't meet."""
        rows = signatures.reshape(-1, self.bands, BAND_ROWS)
        keys = (rows * self.mix).sum(axis=2, dtype=np.uint64) + np.arange(self.bands, dtype=np.uint64) * self.mix[:, 0]
        return (keys ^ (keys >> np.uint64(29))).view(np.int64)

    def sketch(self, shingles: np.ndarray) -> bytes:
        """The lowest byte of each minimum."""
        return self.signature(shingles).astype(np.uint8).tobytes()

    def comparer(self, sketches: Sequence[bytes], sizes: np.ndarray) -> Near:
        """Keeps sets with nearly as many equal minima as similar ones have: six standard deviations fewer are allowed."""
        minima = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
        share = self.percent / 100
        agree = (share - 6 * math.sqrt(share * (1 - share) / minima.shape[1])) * minima.shape[1]
        return lambda here, waiting: waiting[(minima[waiting] == minima[here]).sum(axis=1) >= agree]


def _sketches(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: number of shingles, a hash of the whole set, the signature's sketch and the band keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(percent)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sizes, contents, signatures = [], [], []
                for text in part.column("text"):
                    shingles = shingle_set(text.as_py(), words)
                    sizes.append(len(shingles))
                    contents.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                    signatures.append(hasher.signature(shingles))
                keys = hasher.band_keys(np.array(signatures))
                bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
                marks = pa.array([s.astype(np.uint8).tobytes() for s in signatures], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), marks, bands],
                                                 ["doc_id", "n_shingles", "content", "sketch", "bands"])

    return keyed_texts(documents).mapInArrow(sketch, "doc_id long, n_shingles long, content binary, sketch binary, bands array<long>")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets overlap by ``percent`` or more, directly or through others.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    doc_id of the group) and ``kept`` (this document is that one). A document
    without words, or without an id, is a group of its own; rows that repeat
    an id are one document.

    Documents with equal sets are folded into their smallest id first, so a
    hot group of exact copies is one row from there on. Documents that share
    a band and have similar signatures form clusters, and only those are
    read again to compare full sets.
    """
    sketches = _sketches(documents, words, percent).checkpoint()
    sets = first_of_equal(sketches).checkpoint()
    distinct = sketches.join(sets.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    members = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    clusters = candidate_clusters(members, distinct.select("doc_id", "n_shingles", "sketch"), lambda: MinHasher(percent))
    groups = confirmed_groups(keyed_texts(documents), clusters, distinct, words, lambda: MinHasher(percent))
    labelled = with_components(sketches.select("doc_id", "n_shingles", "content"), sets, groups)
    return labelled.select("doc_id", "n_shingles", "component_id",
                           F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
