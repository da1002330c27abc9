"""Token ids against the public tokenizer libraries, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from churnscope.llm import bpe, token_store

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference():
    with open(bpe.rank_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("reference", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_transducer_equals_reference_on_random_text(reference):
    draw, encoder = random.Random(5), bpe.load(bpe.rank_file())
    signs = " \n\t  abé'sxtre19 \r\x0b\x1c\x85\u3000中文😀AB!?.-_"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(40))) for _ in range(5_000)] + ["a" * 3_000, " " * 500, "ab" * 2_000, "<|endoftext|>"]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == packed(reference.encode_ordinary(text)), repr(text)
        assert "".join(encoder.decode(np.frombuffer(ids, "<u4").tolist(), tokens_at_once=3)) == text


def test_every_code_point_is_split_like_the_library(reference):
    signs, encoder = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000], bpe.load(bpe.rank_file())
    for start in range(0, len(signs), 500):
        text = " ".join(f"a{c}1{c}{c}.{c} " for c in signs[start:start + 500])
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference.encode_ordinary(text)


def test_memo_starts_afresh(reference, monkeypatch):
    monkeypatch.setattr("churnscope.llm.chunks.MEMO_CHARS", 50)
    monkeypatch.setattr(bpe, "MAX_STATES", 20)
    encoder = bpe.ByteBpe(bpe.rank_file())
    for i in range(50):
        text = f"some words number{i} and othersuch{i * 7} here"
        assert encoder.encode(text) == packed(reference.encode_ordinary(text))


def test_transducer_stays_small_on_ever_new_words():
    draw, encoder = random.Random(7), bpe.load(bpe.rank_file())
    syllables = ["th", "er", "on", "an", "re", "in", "ed", "nd", "ha", "at", "en", "es", "of", "or", "ti", "hi", "ing", "tion"]
    words = {"".join(draw.choices(syllables, k=5)).encode() for _ in range(20_000)}
    transducer = bpe.BytePairTransducer(encoder.transducer.ranks)
    tracemalloc.start()
    for word in words:
        transducer.tokens(word)
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert taken < 10_000_000


def test_round_trip_of_documents(corpus, odd_documents, reference):
    for documents in (corpus, odd_documents, odd_documents.limit(0)):
        texts = [(r.doc_id, r.text or "") for r in documents.select("doc_id", "text").collect()]
        expected = [(i, len(ids := reference.encode_ordinary(t)), hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts]
        assert sorted(map(str, map(tuple, bpe.round_trip(documents, bpe.rank_file()).collect()))) == sorted(map(str, expected))


def test_store_returns_what_was_encoded(spark, corpus, odd_documents, tmp_path, monkeypatch):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for number, documents in enumerate((corpus, odd_documents, odd_documents.limit(0))):
        folder = str(tmp_path / f"store-{number}")
        token_store.write_store(documents, TOKENIZER, folder)
        rows = sorted(((r.doc_id is not None, r.doc_id, r.text or "") for r in documents.select("doc_id", "text").collect()), key=lambda r: (r[0], r[1] or 0))
        ids = [tokenizer.encode(t, add_special_tokens=False).ids + [0] for _, _, t in rows]
        found = sorted(token_store.read_store(spark, folder).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in found] == [r[1] for r in rows]
        assert [r.start for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
        if number != 1:  # rows without a key may be stored in any order
            assert [(r.n_tokens, r.ids_crc32) for r in found] == [(len(i), zlib.crc32(packed(i))) for i in ids]


def test_documents_are_found_by_key(spark, tmp_path, monkeypatch):
    """Many small shards, one key on several rows, one row without a key."""
    monkeypatch.setattr(token_store, "SHARD_BYTES", 200)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {i * 7 - 300: f"document {i} " + "word " * (i % 40) for i in range(300)} | {2**62 + 1: "a large key", 5: None}
    rows = [*texts.items(), *[(2**62 + 1, "a large key")] * 60, (None, "no key")]
    folder = str(tmp_path / "store")
    token_store.write_store(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER, folder)
    assert spark.read.parquet(folder).count() > 20
    starts = sorted((r.start, r.n_tokens) for r in token_store.read_store(spark, folder).collect())
    assert len(starts) == len(rows) and all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))
    keys = [*list(texts)[::9], 2**62 + 1, 5, 6, -10**9, 2**62]
    found = {r.doc_id: r.ids for r in token_store.look_up(spark, folder, keys).collect()}
    assert found == {k: tokenizer.encode(texts[k] or "", add_special_tokens=False).ids + [0] for k in keys if k in texts}
    assert token_store.look_up(spark, folder, []).count() == 0


def test_store_encoder_equals_library_on_random_text():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    encode, width = token_store.load_encoder(TOKENIZER)
    draw = random.Random(6)
    signs = " \n\t  abé'sxtre19 \r\x0b\x1c\x7f\x85\xa0\xad²½×ßŁǅɏ\u3000中文😀AB!?.-_"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(40))) for _ in range(5_000)]
    texts += ["".join(map(chr, range(0x250))), " ".join(map(chr, range(0x250))), "a" * 3_000, "ends <|endoftext|> here<|endoftext|>"]
    for text in texts:
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, f"<u{width}").tobytes(), repr(text)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 3_000])
def test_key_index_is_minimal_and_knows_its_keys(size):
    draw = random.Random(size)
    places = {draw.randrange(-2**63, 2**63): i for i in range(size)}
    index = token_store.KeyIndex.build(places)
    assert len(index.slots) == size
    assert all(index.place(key) == place for key, place in places.items())
    assert sum(index.place(draw.randrange(2**63)) is not None for _ in range(2_000)) == 0
