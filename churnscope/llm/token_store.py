"""Token ids in binary shards with constant-time access by document key.

A store is a Parquet folder with one row per shard. ``payload`` holds the raw
ids of the shard's documents one after another; ``bounds`` says where each
starts. A minimal perfect hash (``seeds``, ``slots``) leads from a document
key to its place without storing keys in the index: a slot holds a 32-bit
fingerprint of its key, so a key that was never stored is recognised but for
a chance of 2^-32. ``keys`` lists the stored keys in order for full reads.
``before`` counts the ids that the same task stored earlier, so offsets in the
whole store only need one total per writing task.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from churnscope.llm.chunks import ChunkEncoder, Memo
from churnscope.sources.store import checkpoint_dir

#: Bytes of ids after which a shard is closed; a longer document has a shard of its own.
SHARD_BYTES = 4_000_000
#: Characters of words whose ids an encoding task remembers.
MEMO_CHARS = 12_000_000
#: Id appended to each document.
END_ID = 0
#: Byte-level vocabularies write bytes as printable signs: those without one, and the space, get the signs from U+0100 on.
BYTE_SIGNS = {byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b == 32 or not chr(b).isprintable())}
#: Latin letters. Texts of these and ASCII are split here, and the library splits others.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
LATIN_TEXT = re.compile(rf"[\0-\x7f{LATIN}]*")
#: The byte-level split pattern for such texts.
LATIN_PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+", re.ASCII)

SHARD_SCHEMA = ("partition int, shard int, before long, n_ids long, width int, first_key long, last_key long, "
                "payload binary, bounds binary, seeds binary, slots binary, keys array<long>")


def _mixed(key: int, seed: int) -> int:
    """64-bit hash of a key for one seed."""
    x = (key + 0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & 0xFFFFFFFFFFFFFFFF
    return x ^ (x >> 31)


class KeyIndex:
    """Minimal perfect hash from n distinct keys to the n slots of a table.

    Keys fall into small groups. Groups are placed from the largest on, each
    by the first seed that sends all its keys to free slots; a group of one
    key is simply given a free slot, stored as a negative seed.
    """

    def __init__(self, seeds: np.ndarray, slots: np.ndarray):
        self.seeds, self.slots = seeds, slots

    @classmethod
    def build(cls, places: dict[int, int]) -> "KeyIndex":
        n = len(places)
        groups: dict[int, list[int]] = {}
        for key in places:
            groups.setdefault(_mixed(key, 0) % max(1, n // 3), []).append(key)
        seeds, taken = np.zeros(max(1, n // 3), np.int32), [None] * n
        by_size = sorted(groups.items(), key=lambda g: -len(g[1]))
        for group, keys in by_size:
            if len(keys) == 1:
                break
            seed = 1
            while len({s for k in keys if taken[s := _mixed(k, seed) % n] is None}) < len(keys):
                seed += 1
            seeds[group] = seed
            for key in keys:
                taken[_mixed(key, seed) % n] = key
        free = (s for s in range(n) if taken[s] is None)
        for group, keys in by_size:
            if len(keys) == 1:
                slot = next(free)
                seeds[group], taken[slot] = -slot - 1, keys[0]
        slots = np.array([(_mixed(k, 0) >> 32, places[k]) for k in taken], np.uint32).reshape(-1, 2)
        return cls(seeds, slots)

    def place(self, key: int) -> int | None:
        """Where the key was stored, or None for a key that wasn't."""
        if not len(self.slots):
            return None
        mixed = _mixed(key, 0)
        seed = int(self.seeds[mixed % len(self.seeds)])
        mark, place = self.slots[-seed - 1 if seed < 0 else _mixed(key, seed) % len(self.slots)]
        return int(place) if mark == mixed >> 32 else None


class Shard:
    """One row of a store, opened for reading."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["payload"], f"<u{row['width']}")
        self.bounds = np.frombuffer(row["bounds"], "<i8")
        self.index = KeyIndex(np.frombuffer(row["seeds"], "<i4"), np.frombuffer(row["slots"], "<u4").reshape(-1, 2))

    def at(self, place: int) -> tuple[int, np.ndarray]:
        """Offset and ids of the document stored at a place."""
        start, end = self.bounds[place:place + 2]
        return int(start), self.ids[start:end]

    def get(self, key: int) -> np.ndarray | None:
        """Ids of the (first) document with this key, or None."""
        place = self.index.place(key)
        return None if place is None else self.at(place)[1]


def pack_shard(keys: list[int | None], encoded: list[bytes], width: int) -> dict:
    """One row of a store but for its place among the others; keys come in ascending order, None first."""
    places: dict[int, int] = {}
    for place, key in enumerate(keys):
        if key is not None:
            places.setdefault(key, place)
    index = KeyIndex.build(places)
    bounds = np.cumsum([0, *(len(ids) // width for ids in encoded)], dtype="<i8")
    return {"n_ids": int(bounds[-1]), "width": width, "first_key": next(iter(places), None), "last_key": keys[-1],
            "payload": b"".join(encoded), "bounds": bounds.tobytes(),
            "seeds": index.seeds.astype("<i4").tobytes(), "slots": index.slots.astype("<u4").tobytes(), "keys": keys}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tuple[Callable[[str], bytes], int]:
    """Encoder of a byte-level ``tokenizers`` file, and the bytes that its ids take.

    Special tokens that a text spells out are ordinary text, so that no text
    can forge the end of a document.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    if tokenizer.normalizer or not isinstance(tokenizer.pre_tokenizer, ByteLevel) or tokenizer.pre_tokenizer.add_prefix_space:
        raise ValueError(f"{path} isn't a plain byte-level tokenizer")
    tokenizer.encode_special_tokens = True
    width = 2 if tokenizer.get_vocab_size() <= 65_536 else 4
    packed = [i.to_bytes(width, "little") for i in range(tokenizer.get_vocab_size())]
    merge = tokenizer.model.tokenize

    def encode_piece(piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            signs = piece.replace(" ", BYTE_SIGNS[32])
        else:
            signs = piece.encode().decode("latin-1").translate(BYTE_SIGNS)
        return b"".join([packed[token.id] for token in merge(signs)])

    pieces = Memo(encode_piece, MEMO_CHARS // 4)

    def encode(text: str) -> bytes:
        """Merge each piece by itself, which spares the library's record of where each sign came from."""
        if text.isascii() or LATIN_TEXT.fullmatch(text):
            return b"".join(map(pieces.__getitem__, LATIN_PIECE.findall(text)))
        return b"".join([packed[i] for i in tokenizer.encode(text, add_special_tokens=False).ids])

    return ChunkEncoder(encode, MEMO_CHARS), width


def write_store(documents: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode whole texts and write them to ``folder`` in ascending ``doc_id`` order, each closed by ``END_ID``.

    NULL text counts as empty. Rows that repeat a doc_id are all stored,
    side by side, and keyed access finds the first; rows without doc_id come
    first and can only be read in full. Documents are range-partitioned by
    key, so every task writes its own shards and a lost task is simply redone.
    """
    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode, width = load_encoder(tokenizer)
        end, keys, encoded, size = END_ID.to_bytes(width, "little"), [], [], 0
        for batch in batches:
            for key, text in zip(batch.column("doc_id"), batch.column("text")):
                keys.append(key.as_py())
                encoded.append(encode(text.as_py() or "") + end)
                size += len(encoded[-1])
                if size >= SHARD_BYTES:
                    yield pack_shard(keys, encoded, width)
                    keys, encoded, size = [], [], 0
        if keys:
            yield pack_shard(keys, encoded, width)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, before = TaskContext.get().partitionId(), 0
        schema = pa.schema([("partition", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
                            ("first_key", pa.int64()), ("last_key", pa.int64()), *((c, pa.binary()) for c in ("payload", "bounds", "seeds", "slots")),
                            ("keys", pa.list_(pa.int64()))])
        for number, shard in enumerate(filled(batches)):
            yield pa.RecordBatch.from_pylist([{"partition": partition, "shard": number, "before": before, **shard}], schema)
            before += shard["n_ids"]

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(shards, SHARD_SCHEMA).write.parquet(folder)


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document of a store back through its index.

    Returns ``doc_id``, ``start`` (ids stored before it in the whole store),
    ``n_tokens`` (with the closing id) and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers).
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, found, last = Shard(row), [], (None, 0)
                for place, key in enumerate(row["keys"]):
                    if key is not None and key != last[0]:
                        last = (key, shard.index.place(key))
                        if last[1] != place:
                            raise ValueError(f"the index of key {key} is damaged")
                    start, ids = shard.at(place)
                    found.append((key, row["earlier"] + row["before"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    stored = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    # One row per task that wrote the store, so neither the window nor the broadcast grows with its shards.
    totals = stored.groupBy("partition").agg(F.sum("n_ids").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("partition")) - F.col("total")
    return stored.join(F.broadcast(totals.select("partition", earlier.alias("earlier"))), "partition").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def look_up(spark: SparkSession, folder: str, keys: Iterable[int]) -> DataFrame:
    """Token ids (``doc_id``, ``ids`` with the closing id) of the documents with the given keys.

    Keys that were never stored have no row; of documents that share a key,
    the first is returned. Only shards whose range of keys holds a wanted one
    are read, and each finds a document without reading through the others.
    """
    wanted = np.array(sorted(set(keys)), np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                here = wanted[np.searchsorted(wanted, row["first_key"]):np.searchsorted(wanted, row["last_key"], "right")].tolist()
                found = [(key, ids.astype(np.int64)) for key in here if (ids := shard.get(key)) is not None]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array([i for _, i in found], pa.list_(pa.int64())),
                                                  pa.array([row["shard"]] * len(found), pa.int32())], ["doc_id", "ids", "shard"])

    stored = spark.read.schema(SHARD_SCHEMA).parquet(folder).drop("keys")
    if not len(wanted):
        stored = stored.limit(0)
    else:
        # The outer range reaches the files' statistics; the exact one drops shards between wanted keys.
        holds = F.exists(F.lit(wanted.tolist()), lambda key: key.between(F.col("first_key"), F.col("last_key")))
        stored = stored.filter((F.col("last_key") >= int(wanted[0])) & (F.col("first_key") <= int(wanted[-1])) & holds)
    # Documents that share a key lie side by side, at most across shards of one task.
    return stored.mapInArrow(find, "doc_id long, ids array<long>, shard int").groupBy("doc_id").agg(F.min_by("ids", "shard").alias("ids"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, on the storage that all executors share."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
