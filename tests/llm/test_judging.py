"""Language, toxicity and URL judgements: held-out accuracy and brute force."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from churnscope.llm import jobs, language_id, toxicity, url_filter


def test_language_of_held_out_documents(spark, sf001):
    found = jobs.identify_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, rows = found.filter("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 200 and right > 0.97


def test_languages_of_unusual_documents(unusual):
    model = language_id.train(unusual)
    found = language_id.identify(unusual, model).collect()
    assert len(found) == unusual.count()
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    if by_id:
        assert {by_id[i].lang_pred for i in (2, 3, 4, 7)} == {"und"} and by_id[5].lang_pred == "de" and 0 < by_id[5].score <= 1


def test_toxicity_of_documents_outside_the_sample(spark):
    documents, labels = (spark.read.parquet(os.environ["TEST_DATA_DIR"] + f"/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    learned = F.col("doc_id") % 3 > 0
    model = toxicity.train(documents, labels.filter(learned))
    rows = toxicity.grade(documents, model).withColumnRenamed("toxic", "found").join(labels.filter(~learned), "doc_id").select("found", "toxic", "severity").collect()
    toxic, clean = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    assert len(toxic) > 5 and sum(r.found for r in toxic) >= 0.8 * len(toxic)
    assert sum(r.found for r in clean) <= 0.01 * len(clean)
    assert sum(r.severity for r in toxic) / len(toxic) > 1 > 0.1 > sum(r.severity for r in clean) / len(clean)


def test_toxicity_of_unusual_documents(spark, unusual):
    labels = spark.createDataFrame([(1, 1), (5, 0), (None, 1), (6, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        found = toxicity.grade(unusual, toxicity.train(unusual, known)).collect()
        assert len(found) == unusual.count() and not any(r.toxic for r in found if not r.text)


RULES = {("net", "/"): "block", ("example.com", "/de/"): "block", ("example.net", "/en/"): "allow", ("org", "/fr/"): "allow"}


def judged(url: str | None):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [(len(h + p), h + p, v) for (h, p), v in RULES.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else "allow"


def test_urls_equal_brute_force(spark):
    pages = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/pages.parquet").select("page_id", "url")
    urls = [None, "", "no scheme", "http://NET/", "http://net", "https://a.Example.NET/en/x?y#z", "http://example.com/de/", "http://xexample.com/de/a", "x://a.org/fr/://net/", "://", "http://.net/a",
            "http://a.net?x=/", "http://example.org/fr", "http://" + "a." * 50_000 + "net/en/", "http://example.com/de/\nhttp://net/"]
    pages = pages.union(spark.createDataFrame([(-i, u) for i, u in enumerate([*urls, "http://NET/"], 1)], "page_id long, url string"))
    found = jobs.url_filter.judge_urls(pages, jobs.BLOCKED_URLS, jobs.ALLOWED_URLS)
    url_of = {r.page_id: r.url for r in pages.collect()}
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {i: judged(u) for i, u in url_of.items()}
    assert url_filter.judge_urls(pages.limit(0), jobs.BLOCKED_URLS, []).count() == 0


@pytest.mark.parametrize("listed", [0, 1, 300])
def test_cascade_is_exact_over_its_universe(spark, listed):
    keys = spark.range(5_000).select(F.concat(F.lit("key"), "id").alias("key"), F.col("id"))
    cascade = url_filter.Cascade.build(keys.filter(F.col("id") < listed).select("key"), keys.select("key"))
    found = cascade.attach(keys, "filters").filter(cascade.contains(F.col("key"), F.col("filters")))
    assert sorted(r.id for r in found.collect()) == list(range(listed))
