"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import (bpe, edit_fingerprints, language_id, minhash, mixing, ngram_join, sharding, token_alignment,
                            token_store, toxicity, url_filter, vector_search)

#: Hosts and path beginnings whose pages are not wanted, and exceptions that are.
BLOCKED_URLS = [("net", "/"), ("example.com", "/de/")]
ALLOWED_URLS = [("example.net", "/en/"), ("org", "/fr/")]
#: Words from which a document counts as long-form writing.
LONG_FORM_WORDS = 1_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest is ``held_out``."""
    documents = _table(spark, folder, "documents")
    model = language_id.train(documents.filter(~_held_out()))
    return language_id.identify(documents.select("doc_id", "text"), model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into size-limited shards and report where each one lies."""
    target = token_store.new_folder(spark, "shards")
    sharding.write_shards(_table(spark, folder, "documents"), target)
    return sharding.read_shards(spark, target)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL, with the rule that decides it."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), BLOCKED_URLS, ALLOWED_URLS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their three-word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return edit_fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE of every document and back, as digests."""
    return bpe.round_trip(_table(spark, folder, "documents"), bpe.rank_file())


def with_form(documents: DataFrame) -> DataFrame:
    """Add ``form``: whether a document is long-form or short-form writing."""
    return documents.withColumn("form", F.when(mixing.word_count(F.col("text")) >= LONG_FORM_WORDS, "long").otherwise("short"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mixture balanced by form, language and source, with small sources read twice."""
    documents = with_form(_table(spark, folder, "documents"))
    return mixing.mix(documents, ["form", "lang", "source"], epochs=2).select("doc_id", "form", "lang", "source", "n_tokens", "copies")


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a keyed binary store and read every document back from it."""
    target = token_store.new_folder(spark, "token-ids")
    token_store.write_store(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), target)
    return token_store.read_store(spark, target)


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train(documents, _table(spark, folder, "labels"))
    return toxicity.grade(documents.select("doc_id", "text"), model).select("doc_id", "severity", "toxic")


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 80 % or more of their five-word shingles, no link missed."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), words=5, percent=80)


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies cover each other in every document, and how common their links are."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_documents(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
