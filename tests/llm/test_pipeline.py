"""The stages of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from churnscope.llm import bpe


def test_stages_keep_columns_and_decide(spark, sf0001, odd_documents):
    for documents in (odd_documents, odd_documents.limit(0)):
        docs = documents
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, sf0001)
            assert kept.columns == documents.columns, name
            docs = kept.checkpoint()
        encoded = corpus_pipeline.encode(spark, docs, sf0001).collect()
        assert len(encoded) == docs.count()


def test_near_duplicates_leave_one_document(spark, sf0001, odd_documents):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_documents, sf0001).collect()
    ids = [r.doc_id for r in kept]
    assert sorted(i for i in ids if i is not None) == [-9, 1, 2, 3, 4, 5, 7, 8] and ids.count(None) == 2


def test_near_duplicates_are_found_whatever_their_ids(spark, sf0001):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, one), (1, two), (2, one + " more"), (None, three), (None, three), (None, three + " more"), (None, two), (3, two), (0, two + " more"), (4, one)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, documents, sf0001).collect()]
    assert len(kept) == 3 and {(1, one), (0, two + " more")} < set(kept)
    assert [text.startswith(three) for i, text in kept if i is None] == [True]


def test_unidentified_documents_go(spark, sf0001, odd_documents):
    kept = {r.doc_id for r in corpus_pipeline.drop_unidentified(spark, odd_documents, sf0001).collect()}
    assert kept == {1, 5, 6, 8, -9, None}


def test_documents_without_labels_stay_if_they_have_letters(spark, sf0001, odd_documents):
    for label in (None, "und"):
        unlabelled = odd_documents.withColumn("lang", F.lit(label).cast("string"))
        kept = {r.doc_id for r in corpus_pipeline.drop_unidentified(spark, unlabelled, sf0001).collect()}
        assert kept == {1, 5, 6, 8, -9, None}


def test_predicted_language_decides(spark, sf0001, corpus):
    """Labels are hidden from some documents, so only the prediction can tell that these are wanted."""
    labels = {r.doc_id: r.lang for r in corpus.collect()}
    wanted = sorted({lang for lang in labels.values() if lang})[0]
    hidden = corpus.withColumn("lang", F.when(F.col("doc_id") % 4 != 0, F.col("lang")))
    spark.conf.set(corpus_pipeline.LANGUAGES_SETTING, f"{wanted}, none")
    try:
        kept = {r.doc_id for r in corpus_pipeline.drop_unidentified(spark, hidden, sf0001).collect()}
    finally:
        spark.conf.unset(corpus_pipeline.LANGUAGES_SETTING)
    unseen = [i for i in labels if i % 4 == 0 and labels[i]]
    assert {labels[i] == wanted for i in unseen} == {True, False}
    assert sum((i in kept) == (labels[i] == wanted) for i in unseen) >= 0.9 * len(unseen)


def test_run_ends_in_token_ids_of_whole_texts(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows, encoder = corpus_pipeline.run(spark, sf0001).collect(), bpe.load(bpe.rank_file())
    assert 0 < len(rows) < len(texts)
    for row in rows:
        assert "".join(encoder.decode(np.frombuffer(row.token_ids, "<u4").tolist())) == texts[row.doc_id]
