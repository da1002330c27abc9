"""Byte-level BPE as a finite-state transducer that is built while it runs."""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.chunks import ChunkEncoder

#: Split pattern of the public byte-level vocabularies: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States that are remembered before the transducer is built afresh.
MAX_STATES = 200_000
#: Characters of words that are remembered while documents are encoded next to other work.
SMALL_MEMO_CHARS = 1_500_000


@lru_cache(maxsize=1)
def public_classes() -> tuple[str, frozenset[str]]:
    """The split pattern with letters, numbers and white space spelled out as tiktoken knows them, and what ``regex`` judges otherwise.

    The two libraries follow different versions of Unicode. A tiktoken
    encoding whose pattern is one class and whose tokens are single bytes
    gives back exactly the members of that class.
    """
    import tiktoken

    signs = np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    pattern, differing = PATTERN.replace(r"\S", r"[^\s]"), set()
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        encoding = tiktoken.Encoding("class", pat_str=name, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        members = bytes(encoding.encode_ordinary(signs)).decode()
        differing |= set(members) ^ set(regex.findall(name, signs))
        codes = np.array([ord(c) for c in members])
        ends = np.flatnonzero(np.diff(codes) != 1)
        ranges = "".join(f"\\U{codes[a]:08x}-\\U{codes[b]:08x}" for a, b in zip([0, *(ends + 1)], [*ends, len(codes) - 1]))
        # Inside a negated set the ranges stand as they are, elsewhere they need a set of their own.
        pattern = regex.sub(r"\[\^[^]]*\]|" + regex.escape(name), lambda m: m[0].replace(name, ranges) if m[0][0] == "[" else f"[{ranges}]", pattern)
    return pattern, frozenset(differing)


class BytePairTransducer:
    """Turns bytes into the tokens that merging by rank would give.

    A sequence of tokens is the BPE encoding of its bytes exactly if each two
    neighbours are the encoding of theirs. So a state is a pair of neighbours,
    and a step reads the bytes of one more token, which must fit the last one.
    Longer tokens are tried first. Each prefix of the input has one encoding
    at most, so an end from which no step leads on is never visited again, and
    the work grows with the length of the input. States are judged when first
    met.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        sizes: dict[bytes, set[int]] = {}
        for token in ranks:
            sizes.setdefault(token[:2], {1}).add(len(token))
        #: Lengths of the tokens that begin with the same two bytes, longest first.
        self.lengths = {start: tuple(sorted(found, reverse=True)) for start, found in sizes.items()}
        self.ends: dict[bytes, tuple[list, list] | None] = {b"": ([], [])}
        self.states: dict[tuple[bytes, bytes], bool] = {}

    def _last_merge(self, token: bytes) -> list[bytes]:
        """The parts that merging by rank, lowest and leftmost first, leaves of a token before the last merge."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _ends(self, token: bytes) -> tuple[list, list] | None:
        """What a token begins and ends with while it is merged, each with the rank of the merge that takes it up.

        None for a token that merging never makes of its own bytes.
        """
        if token not in self.ends:
            parts, rank = self._last_merge(token), self.ranks[token]
            if len(parts) > 2:
                self.ends[token] = None
            else:
                first, last = ([], []) if len(parts) < 2 else (self._ends(parts[0])[0], self._ends(parts[1])[1])
                self.ends[token] = tuple([(part, min(until, rank)) for part, until in side] + [(token, 1 << 62)] for side in (first, last))
        return self.ends[token]

    def _fits(self, last: bytes, token: bytes) -> bool:
        """Whether the bytes of two tokens are encoded as these two: no merge across the border comes first."""
        before, after = self._ends(last), self._ends(token)
        if after is None:
            return False
        for left, left_until in before[1]:
            for right, right_until in after[0]:
                rank = self.ranks.get(left + right)
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True

    def tokens(self, piece: bytes) -> list[bytes]:
        ranks, states, lengths = self.ranks, self.states, self.lengths
        if piece in ranks:
            return [piece]
        if len(states) > MAX_STATES:
            states.clear()
        found, last, start, size, dead = [], b"", 0, len(piece), set()
        while start < size:
            for length in lengths.get(piece[start:start + 2], (1,)):
                end = start + length
                if end <= size and end not in dead and (token := piece[start:end]) in ranks:
                    fits = states.get((last, token))
                    if fits is None:
                        fits = states[last, token] = self._fits(last, token)
                    if fits:
                        found.append(token)
                        last, start = token, end
                        break
            else:
                dead.add(start)
                start -= len(found.pop())
                last = found[-1] if found else b""
        return found


class ByteBpe:
    """Encoder and decoder for one vocabulary; ``ids`` are little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, memo_chars: int | None = None):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.transducer = BytePairTransducer(ranks)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.id_of = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.pieces = regex.compile(PATTERN)
        pattern, self.differing = public_classes()
        # Slow, as its sets have many ranges, and only needed for signs that the libraries judge differently.
        self.exact_pieces = regex.compile(pattern)
        self.encode = ChunkEncoder(self._encode, memo_chars)

    def _encode(self, text: str) -> bytes:
        pieces = self.pieces if text.isascii() or self.differing.isdisjoint(text) else self.exact_pieces
        return b"".join([self.id_of[t] for piece in pieces.findall(text) for t in self.transducer.tokens(piece.encode())])

    def decode(self, ids: Iterable[int], tokens_at_once: int = 65_536) -> Iterator[str]:
        """Text of a stream of ids, piece by piece.

        Tokens may end inside a character; the UTF-8 decoder keeps its state
        between pieces and gives out whole characters only.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        ids = list(ids)
        for start in range(0, len(ids), tokens_at_once):
            yield utf8.decode(b"".join(map(self.bytes_of.__getitem__, ids[start:start + tokens_at_once])))
        yield utf8.decode(b"", final=True)


@lru_cache(maxsize=2)
def load(path: str, memo_chars: int | None = None) -> ByteBpe:
    return ByteBpe(path, memo_chars)


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers) to documents; NULL text counts as empty.

    Each task remembers few words and frees them and the transducer when it
    ends, because Spark uses its Python workers again for whatever comes next.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks, SMALL_MEMO_CHARS)
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    ids = [bpe.encode(text.as_py() or "") for text in part.column("text")]
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "token_ids"])
        finally:
            bpe = None
            load.cache_clear()
            gc.collect()

    kept = documents.drop("token_ids").withColumn("text", F.col("text").cast("string"))
    return kept.mapInArrow(encode, kept.select("*", F.lit(b"").alias("token_ids")).schema)


def round_trip(documents: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode every text; return ``doc_id``, ``n_tokens`` and digests of the ids and of the decoded text."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks)
        for batch in batches:
            counts, ids, texts = [], [], []
            for text in batch.column("text"):
                encoded, decoded = bpe.encode(text.as_py() or ""), hashlib.sha256()
                for part in bpe.decode(np.frombuffer(encoded, "<u4").tolist()):
                    decoded.update(part.encode())
                counts.append(len(encoded) // 4)
                ids.append(hashlib.sha256(encoded).hexdigest())
                texts.append(decoded.hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
