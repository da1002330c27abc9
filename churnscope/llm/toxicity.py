"""Toxicity grades by cumulative-link ordinal regression over sparse text features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents, at most, that a model is fitted on: those with the lowest hash of their doc_id.
TRAINING_DOCUMENTS = 20_000
#: Features of a model, at most.
MAX_FEATURES = 5_000
#: Toxic training documents that a feature must occur in, and how many times likelier than in others.
LEAST_DOCUMENTS, LEAST_RATIO = 4, 8.0
#: Lengths of the word beginnings that are features beside the whole words.
STEMS = (4, 5, 6)

_WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> Iterator[str]:
    """The text's words in lower case, and the beginnings of the longer ones, marked by a hyphen."""
    for word in _WORD.findall((text or "").lower()):
        yield word
        for size in STEMS:
            if len(word) > size:
                yield f"{word[:size]}-"


class OrdinalModel:
    """Grades 0 to n from one weighted sum that is held against n ordered thresholds."""

    def __init__(self, names: list[str], weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = dict(zip(names, weights.tolist())), thresholds

    def above(self, text: str | None) -> np.ndarray:
        """Probabilities that the text's grade is above 0, above 1, and so on."""
        counts = Counter(filter(self.weights.__contains__, features(text)))
        total = sum(self.weights[name] * np.log1p(n) for name, n in counts.items())
        return 1 / (1 + np.exp(np.clip(self.thresholds - total, -500, 500)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_features: int,
                penalty: float = 1e-4, steps: int = 1_500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the likeliest cumulative logit model, by gradient steps.

    Weights are held at 0 or above, since features are chosen for raising a grade.
    """
    levels = int(grades.max(initial=1))
    weights, thresholds = np.full(n_features, 0.5), np.arange(1.0, levels + 1)
    moments = [np.zeros(n_features), np.zeros(n_features), np.zeros(levels), np.zeros(levels)]
    for step in range(1, steps + 1):
        total = np.bincount(rows, values * weights[columns], len(grades))
        over = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -50, 50)))
        # A grade's likelihood is the difference between neighbouring thresholds' probabilities.
        bounds = np.column_stack([np.ones(len(grades)), over, np.zeros(len(grades))])
        at = np.arange(len(grades))
        likely = np.maximum(bounds[at, grades] - bounds[at, grades + 1], 1e-12)
        slope = bounds * (1 - bounds)
        pull = (slope[at, grades] - slope[at, grades + 1]) / likely
        to_weights = np.bincount(columns, values * pull[rows], n_features) / len(grades) - penalty * weights
        to_thresholds = np.array([(slope[:, j + 1] * ((grades == j) * 1.0 - (grades == j + 1)) / likely).mean() for j in range(levels)])
        for value, gradient, mean, square in ((weights, to_weights, *moments[:2]), (thresholds, to_thresholds, *moments[2:])):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        np.maximum(weights, 0, out=weights)
        thresholds.sort()
    return weights, thresholds


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> OrdinalModel:
    """Fit on up to ``limit`` documents that ``labels`` calls ``toxic`` (1) or not (0).

    Labels with a NULL, and documents without text, are left out.

    The three grades are clean, toxic, and heavily toxic: toxic documents
    with more telling words than the median of the toxic ones.
    Spark chooses and counts the features; the driver gets their names and
    the sample's counts. Without toxic examples every text is clean.
    """
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    sample = documents.select("doc_id", F.col("text").cast("string").alias("text")).dropna().join(F.broadcast(chosen), "doc_id").checkpoint()

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                counts[int(toxic.as_py() > 0)].update(set(features(text.as_py())))
            names = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([counts[1][n] for n in names], pa.int64()), pa.array([counts[0][n] for n in names], pa.int64())], ["name", "toxic", "clean"])

    sizes = {r.toxic: r.n for r in sample.groupBy((F.col("toxic") > 0).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    ratio = (F.col("toxic") / sizes.get(True, 1)) / ((F.col("clean") + 0.5) / (sizes.get(False, 0) + 1))
    names = [r.name for r in sample.mapInArrow(occurrences, "name string, toxic long, clean long").groupBy("name").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO)).orderBy(F.desc(F.col("toxic") * F.log(ratio)), "name").limit(MAX_FEATURES).collect()]
    if not names:
        return OrdinalModel([], np.empty(0), np.full(2, 500.0))
    column = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(filter(column.__contains__, features(t.as_py()))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([[column[n] for n in c] for c in found], pa.list_(pa.int32())),
                                              pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))], ["toxic", "columns", "counts"])

    table = sample.mapInArrow(count, "toxic int, columns array<int>, counts array<int>").toArrow()
    toxic = np.asarray(table["toxic"]) > 0
    lengths = np.array([len(c) for c in table["columns"]])
    rows = np.repeat(np.arange(len(toxic)), lengths)
    columns, counts = (np.asarray(table[c].combine_chunks().flatten(), np.int64) for c in ("columns", "counts"))
    telling = np.bincount(rows, counts, len(toxic))
    grades = toxic * 1 + (toxic & (telling > np.median(telling[toxic])))
    return OrdinalModel(names, *fit_ordinal(rows, columns, np.log1p(counts), grades, len(names)))


def grade(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``severity`` (expected grade, 0 to 2) and ``toxic`` (likelier than not above grade 0) to documents.

    NULL and empty texts have no features and are graded as clean.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array([shared.value.above(t.as_py()) for t in batch.column("text")]).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= 0.5) if batch.num_rows else pa.array([], pa.bool_())],
                                             [*batch.schema.names, "severity", "toxic"])

    kept = documents.drop("severity", "toxic").withColumn("text", F.col("text").cast("string"))
    return kept.mapInArrow(judge, kept.select("*", F.lit(0.0).alias("severity"), F.lit(True).alias("toxic")).schema)
