"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before has kept, and works on all of it. All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import bpe, jobs, language_id, minhash, mixing, token_store, toxicity

#: Setting that lists the languages which documents may be in.
LANGUAGES_SETTING = "churnscope.corpus.languages"
#: Column that tells documents apart while near duplicates are dropped.
KEY = "key (of doc_id and text)"


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column, added: list[str]) -> DataFrame:
    """Rows for which ``condition`` holds on the columns that ``judge`` adds; columns of these names in ``docs`` are kept as they are."""
    aside = {c: f"{c} (given)" for c in docs.columns if c.lower() in added}
    judged = judge(docs.withColumnsRenamed(aside)).filter(condition).drop(*added)
    return judged.withColumnsRenamed({new: old for old, new in aside.items()}).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not; the model learns from the labels table."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _keep(docs, lambda d: toxicity.grade(d, model), ~F.col("toxic"), ["severity", "toxic"])


def drop_unidentified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text is in a wanted language, as judged by a model that learns from the labelled ones.

    The setting ``churnscope.corpus.languages`` lists the wanted languages,
    separated by commas; without it all languages that were learned are
    wanted. Texts without letters are in none. If no document is labelled,
    languages can't be told apart, and all texts with letters stay.
    """
    wanted = [name.strip() for name in (spark.conf.get(LANGUAGES_SETTING, None) or "").split(",") if name.strip()]
    model = language_id.train(docs.filter(F.col("lang") != language_id.UNDETERMINED))
    if model.languages:
        return _keep(docs, lambda d: language_id.identify(d, model), F.col("lang_pred").isin(wanted or model.languages), ["lang_pred", "score"])
    if wanted and not docs.isEmpty():
        raise ValueError(f"{LANGUAGES_SETTING} is set, but no document has a label to learn languages from")
    return docs.filter(F.col("text").cast("string").rlike(r"\p{L}"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest doc_id, of each group that shares 80 % of its five-word shingles.

    Documents are told apart by doc_id and text together, so different texts
    under one doc_id are compared like any others, and so are those without
    doc_id, which count as the largest. Of rows that agree in both, one is kept.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    keys = docs.select("doc_id", key).groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).checkpoint()
    groups = minhash.near_duplicates(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "key")).alias("first")
    kept = keys.join(groups, "key").groupBy("component_id").agg(first).select("first.key").checkpoint()
    repeated = keys.filter("n > 1").select("key")
    gone = keys.select("key").join(kept, "key", "left_anti").union(repeated)
    keyed = docs.withColumn(KEY, key)
    single = keyed.join(gone.toDF(KEY), KEY, "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return single
    again = repeated.join(kept, "key", "left_semi").toDF(KEY)
    return single.union(keyed.join(again, KEY, "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw a mixture of 80 % of all words that is balanced by form, language and source; no document is repeated."""
    return _keep(docs, lambda d: mixing.mix(jobs.with_form(d), ["form", "lang", "source"]), F.col("copies") > 0, ["form", "n_tokens", "copies"])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers)."""
    encoded = bpe.encode_documents(docs.select("doc_id", "text"), bpe.rank_file())
    return encoded.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near duplicates", drop_near_duplicates),
    ("mixture", balance_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read back by the next."""
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), token_store.new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{target}/stage-{number}")
        docs = spark.read.parquet(path)
    return docs
