"""Alignment of two tokenizers on the same texts: which tokens of one cover which tokens of the other."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.token_store import load_encoder
from churnscope.operators.common import bounded_broadcast

#: Documents that are encoded together.
TOGETHER = 200
#: Pairs of ids whose texts a task remembers.
NAMED_PAIRS = 200_000
#: Words whose alignment a task remembers; as many older ones are kept for words that come again.
KNOWN_WORDS = 150_000
#: Characters of a word that is remembered, at most, and links within one of its groups.
WORD_CHARS, WORD_LINKS = 50, 64
#: A space before white space or the end: elsewhere no byte-level token crosses the start of a space.
LOOSE_SPACE = re.compile(r" (?!\S)")
#: Result for texts without tokens.
NO_TOKENS = (0, 0, 0, "", [], [])
#: Stands for groups that are more than one pair of ids.
NO_PAIR = -1


@lru_cache(maxsize=2)
def _byte_lengths(path: str) -> np.ndarray:
    """Bytes that each id of a byte-level ``tokenizers`` file stands for: one for each sign of its entry."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())])


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[object, list[bytes]]:
    """A sentencepiece encoder, and the bytes that each of its ids stands for."""
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_file=path)
    pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    return encoder, [bytes([int(p[3:5], 16)]) if encoder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class PairNames(dict):
    """Texts (``a|b``) of pairs of ids (a * 2^32 + b); all are forgotten once there are ``NAMED_PAIRS``."""

    def __missing__(self, pair: int) -> str:
        if len(self) >= NAMED_PAIRS:
            self.clear()
        name = self[pair] = f"{pair >> 32}|{pair & 0xFFFFFFFF}"
        return name


class SingleGroups(PairNames):
    """Groups of one token of each side by their pair: the text and the only link."""

    def __missing__(self, pair: int) -> tuple[str, tuple[int]]:
        group = self[pair] = super().__missing__(pair), (pair,)
        return group


def slices(a_lengths: np.ndarray, b_lengths: np.ndarray) -> np.ndarray:
    """Cut two lists of tokens that cover the same bytes wherever tokens of both end.

    Takes the tokens' lengths and returns two rows, one for either list: the
    index after the last token of each group.
    """
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    at = np.searchsorted(b_ends, a_ends)
    common = np.flatnonzero(b_ends[at] == a_ends)
    return np.array([common, at[common]]) + 1


def _group_name(a_ids: Sequence[int], b_ids: Sequence[int]) -> str:
    return f"{','.join(map(str, a_ids))}|{','.join(map(str, b_ids))}"


@lru_cache(maxsize=NAMED_PAIRS)
def _small_group(a_ids: tuple[int, ...], b_ids: tuple[int, ...]) -> tuple[str, list[int]]:
    """Text and linked pairs of a group, remembered because most groups come again and again."""
    return _group_name(a_ids, b_ids), [x << 32 | y for x in a_ids for y in b_ids]


def group_tokens(a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray, names: PairNames) -> tuple[list[str], Counter]:
    """The groups of two aligned id lists as texts (``a1,a2|b1``), and how often each pair of ids (a * 2^32 + b) is linked.

    All tokens of a group are linked with each other. Most groups hold one
    token of each side and are handled together. In groups of many tokens,
    equal ids are counted first, so that only different ones are paired.
    """
    ends = slices(a_lengths, b_lengths)
    starts = np.concatenate([[[0], [0]], ends[:, :-1]], axis=1)
    mixed = np.flatnonzero((ends - starts != 1).any(axis=0))
    pairs = (a[starts[0]] << 32) | b[starts[1]]
    pairs[mixed] = NO_PAIR
    pairs = pairs.tolist()
    counts, links = Counter(pairs), []
    counts.pop(NO_PAIR, None)
    groups, a_ids, b_ids = list(map(names.__getitem__, pairs)), a.tolist(), b.tolist()
    for group, i, j, i_end, j_end in zip(mixed.tolist(), *starts[:, mixed].tolist(), *ends[:, mixed].tolist()):
        if (i_end - i) * (j_end - j) <= 64:
            groups[group], linked = _small_group(tuple(a_ids[i:i_end]), tuple(b_ids[j:j_end]))
            links += linked
        else:
            groups[group], b_counts = _group_name(a_ids[i:i_end], b_ids[j:j_end]), Counter(b_ids[j:j_end])
            for x, n in Counter(a_ids[i:i_end]).items():
                for y, m in b_counts.items():
                    counts[x << 32 | y] += n * m
    counts.update(links)
    return groups, counts


class WordAlignments(dict):
    """Alignments of words with a space before them: (tokens of both, groups, their text, linked pairs).

    Words that can't be aligned by themselves are left out. The words of many
    texts are learned together.
    """

    def __init__(self, encode: Callable[[str], np.ndarray], a_lengths: np.ndarray, pieces: object, b_bytes: list[bytes]):
        super().__init__()
        self.encode, self.a_lengths, self.pieces, self.b_bytes = encode, a_lengths, pieces, b_bytes
        self.b_lengths, self.older = np.array(list(map(len, b_bytes))), {}
        self.single = SingleGroups()

    def learn(self, words: Iterable[str]) -> None:
        """Align all words that aren't known."""
        if len(self) > KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
        new = set(words) - self.keys()
        self.update((word, self.older[word]) for word in new & self.older.keys())
        new = [word for word in new - self.older.keys() if len(word) <= WORD_CHARS]
        encoded = self.pieces.encode(new, num_threads=1)
        clean = [(word, b, whole) for word, b in zip(new, encoded) if b"".join(map(self.b_bytes.__getitem__, b)) == (whole := f" {word}".encode())]
        if not clean:
            return
        new, encoded, whole = zip(*clean)
        a, b = self.encode(f" {' '.join(new)}"), np.fromiter(chain.from_iterable(encoded), np.int64)
        if self.a_lengths[a].sum() != sum(map(len, whole)):
            return
        ends = slices(self.a_lengths[a], self.b_lengths[b])
        a_ends, word_ends = np.cumsum(self.a_lengths[a])[ends[0] - 1], np.cumsum(list(map(len, whole)))
        begins = np.concatenate([[[0], [0]], ends[:, :-1]], axis=1)
        mixed = np.flatnonzero((ends - begins != 1).any(axis=0))
        groups = list(map(self.single.__getitem__, ((a[begins[0]] << 32) | b[begins[1]]).tolist()))
        a_ids, b_ids = a.tolist(), b.tolist()
        for group, i, j, i_end, j_end in zip(mixed.tolist(), *begins[:, mixed].tolist(), *ends[:, mixed].tolist()):
            small = (i_end - i) * (j_end - j) <= WORD_LINKS
            groups[group] = _small_group(tuple(a_ids[i:i_end]), tuple(b_ids[j:j_end])) if small else None
        i = j = group = 0
        last = np.searchsorted(a_ends, word_ends) + 1
        for word, i_end, j_end, group_end in zip(new, ends[0][last - 1].tolist(), ends[1][last - 1].tolist(), last.tolist()):
            here = groups[group:group_end]
            if None not in here:
                texts, links = zip(*here)
                self[word] = i_end - i, j_end - j, group_end - group, ";".join(texts), tuple(chain.from_iterable(links))
            i, j, group = i_end, j_end, group_end


def align_documents(documents: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """Encode whole texts with a byte-level and a sentencepiece tokenizer and align the tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. The
    sentencepiece tokenizer puts a space before a text, so the other one gets
    the text with a space too. Returns ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``groups`` (ids of both, such as
    ``a1,a2|b1;a3|b2,b3``) and the linked pairs of ids: ``pairs`` (a * 2^32 +
    b) and how often each is linked, ``times``. A text that is NULL or empty,
    or that a tokenizer doesn't give back byte by byte, has no tokens.

    Tokens of both end before each single space, so every word is aligned
    once and remembered. Texts with other white space around spaces are
    aligned whole, and so are those with words that can't be cut out.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoder, width), a_lengths = load_encoder(bytes_file), _byte_lengths(bytes_file)
        pieces, b_bytes = _pieces(pieces_file)

        def encode(text: str) -> np.ndarray:
            return np.frombuffer(encoder.encode(text), f"<u{width}").astype(np.int64)

        words, names = WordAlignments(encode, a_lengths, pieces, b_bytes), PairNames()
        crossing = any(b" " in piece.lstrip(b" ") for piece in b_bytes)

        def align_whole(text: str) -> tuple:
            whole, b = f" {text}", pieces.encode(text)
            a = encode(whole)
            if b"".join(map(b_bytes.__getitem__, b)) != whole.encode() or a_lengths[a].sum() != len(whole.encode()):
                return NO_TOKENS
            b = np.array(b, np.int64)
            groups, links = group_tokens(a, b, a_lengths[a], words.b_lengths[b], names)
            return len(a), len(b), len(groups), ";".join(groups), list(links), list(links.values())

        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                texts, rows = [t or "" for t in part.column("text").to_pylist()], []
                split = [None if crossing or LOOSE_SPACE.search(f" {text}") else text.split(" ") for text in texts]
                words.learn(chain.from_iterable(filter(None, split)))
                for text, parts in zip(texts, split):
                    found = list(map(words.get, parts or [None]))
                    if not text:
                        rows.append(NO_TOKENS)
                    elif None in found:
                        rows.append(align_whole(text))
                    else:
                        n_a, n_b, n_groups, groups, links = zip(*found)
                        counts = Counter(chain.from_iterable(links))
                        rows.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), list(counts), list(counts.values())))
                types = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(align, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def score_links(aligned: DataFrame) -> DataFrame:
    """Judge each document's links by how many documents of the corpus hold the same pair of ids linked.

    Replaces ``pairs`` and ``times`` by ``n_links``, ``n_best`` (links whose
    pair is the most frequent one of its first id, ties included) and
    ``count_sum`` (frequencies, summed over links). Other columns are stored
    with the pairs in between, so leave out what isn't needed.

    Pairs are counted before they are shuffled. Only frequencies above 1 are
    looked up; the highest one of each first id takes a row per vocabulary
    entry at most.
    """
    kept = aligned.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = kept.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")).checkpoint()
    first = F.shiftright("pair", 32).alias("first")
    best = found.groupBy(first).agg(F.max("documents").alias("most"))
    links = kept.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    judged = (links.join(bounded_broadcast(found.filter("documents > 1")), "pair", "left").withColumn("documents", F.coalesce("documents", F.lit(1)))
              .withColumn("first", first).join(bounded_broadcast(best), "first"))
    sums = judged.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return kept.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
