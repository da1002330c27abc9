"""Aligned tokens against a byte-by-byte walk with the public tokenizer libraries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnscope.llm import token_alignment

BYTES_FILE, PIECES_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def walk(text: str, tokenizer: Tokenizer, pieces: SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Groups of ids, closed wherever both sides have spelled out the same number of bytes."""
    if not text:
        return []
    encoded = tokenizer.encode(f" {text}", add_special_tokens=False)
    ours, theirs = encoded.ids, pieces.encode(text)
    a_sizes = [len(tokenizer.id_to_token(i)) for i in ours]
    b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in theirs]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    groups, a_at, b_at, a_group, b_group = [], 0, 0, [], []
    ours, theirs = list(zip(ours, a_sizes)), list(zip(theirs, map(len, b_bytes)))
    while ours or theirs:
        if a_at <= b_at:
            token, size = ours.pop(0)
            a_at += size
            a_group.append(token)
        else:
            token, size = theirs.pop(0)
            b_at += size
            b_group.append(token)
        if a_at == b_at:
            groups.append((a_group, b_group))
            a_group, b_group = [], []
    return groups


@pytest.mark.parametrize("which", ["corpus", "odd_documents"])
def test_alignment_equals_a_walk_over_bytes(spark, request, which):
    documents = request.getfixturevalue(which)
    extra = [(90_001, " two  spaces \n and\ttabs "), (90_002, "a▁b"), (90_003, "<|endoftext|> <s> </s>"), (90_004, "中文" * 40 + "\U0001f600"), (90_005, " " * 300 + "x")]
    documents = documents.select("doc_id", "text").filter("doc_id IS NOT NULL").distinct().union(spark.createDataFrame(extra, "doc_id long, text string"))
    tokenizer, pieces = Tokenizer.from_file(BYTES_FILE), SentencePieceProcessor(model_file=PIECES_FILE)
    tokenizer.encode_special_tokens = True
    groups = {r.doc_id: walk(r.text or "", tokenizer, pieces) for r in documents.collect()}
    links = {i: [(a, b) for left, right in g for a in left for b in right] for i, g in groups.items()}
    documents_of, most = Counter(pair for pairs in links.values() for pair in set(pairs)), defaultdict(int)
    for (a, _), n in documents_of.items():
        most[a] = max(most[a], n)
    expected = {i: (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g),
                    len(links[i]), sum(documents_of[p] == most[p[0]] for p in links[i]), sum(documents_of[p] for p in links[i])) for i, g in groups.items()}
    found = token_alignment.score_links(token_alignment.align_documents(documents, BYTES_FILE, PIECES_FILE)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert expected[90_002][:3] == (0, 0, 0) and expected[90_003][0] > 5


def test_words_are_aligned_once(monkeypatch):
    encoder, width = token_alignment.load_encoder(BYTES_FILE)
    pieces, b_bytes = token_alignment._pieces(PIECES_FILE)
    asked = []

    class Counting:
        def encode(self, words, num_threads):
            asked.extend(words)
            return pieces.encode(words, num_threads=num_threads)

    def encode(text):
        return np.frombuffer(encoder.encode(text), f"<u{width}").astype(np.int64)

    words = token_alignment.WordAlignments(encode, token_alignment._byte_lengths(BYTES_FILE), Counting(), b_bytes)
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 3)
    texts = ["the cat's naïve friend, the other cat", "the cat's 中文 friend", "an unheard-of the cat's\nfriend a▁b"]
    tokenizer = Tokenizer.from_file(BYTES_FILE)
    for text in texts:
        words.learn(text.split(" "))
        for word in set(text.split(" ")) - {"a▁b"}:
            groups = walk(word, tokenizer, pieces)
            expected = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
            links = Counter(a << 32 | b for left, right in groups for a in left for b in right)
            assert words[word][:4] == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), expected)
            assert Counter(words[word][4]) == links
    assert "a▁b" not in words
    assert len(asked) == len(set(asked))


def test_tables_without_tokens(spark, odd_documents):
    aligned = token_alignment.align_documents(odd_documents.limit(0), BYTES_FILE, PIECES_FILE)
    assert token_alignment.score_links(aligned).count() == 0
    only_empty = token_alignment.score_links(token_alignment.align_documents(odd_documents.filter("text IS NULL"), BYTES_FILE, PIECES_FILE))
    assert all((r.n_a, r.groups, r.n_links, r.n_best, r.count_sum) == (0, "", 0, 0, 0) for r in only_empty.collect())
