"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets for n-grams; with the number of languages this bounds the model.
BUCKETS = 1 << 16
#: Most languages that a model may hold: its matrix is sent to every executor.
MAX_LANGUAGES = 1_000
#: Characters scored at once.
BLOCK_CHARS = 1_000_000
#: Answer for a text without any letter.
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of the text's character pairs and triples, in lower case and with a space at both ends."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    pairs = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + chars[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([pairs, triples]) >> np.uint32(16)


def _blocks(text: str) -> Iterator[np.ndarray]:
    for start in range(0, len(text), BLOCK_CHARS):
        yield ngram_buckets(text[start:start + BLOCK_CHARS])


class LanguageModel:
    """Log-probabilities of every bucket in every language, and the languages' priors."""

    def __init__(self, languages: list[str], log_probability: np.ndarray, log_prior: np.ndarray):
        self.languages, self.log_probability, self.log_prior = languages, log_probability, log_prior

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Likeliest language of each text and its posterior probability.

        ``und`` with 0 for a text that is NULL or has no letter, and for all
        texts if nothing was learned. Ties go to the first language by name.
        """
        names, scores = [], []
        for text in texts:
            if not text or not self.languages or not _LETTER.search(text):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = self.log_prior.copy()
            for found in _blocks(text):
                total += self.log_probability[found].sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            names.append(self.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return names, scores


def train(examples: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows of ``text`` and ``lang``; rows with a NULL in either are left out.

    Each task counts n-grams for its whole partition, Spark adds the counts,
    and only the finished language-by-bucket table reaches the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                own = counts.setdefault(lang.as_py(), np.zeros(BUCKETS + 1, np.int64))
                own[BUCKETS] += 1
                for found in _blocks(text.as_py()):
                    own[:BUCKETS] += np.bincount(found, minlength=BUCKETS) if len(found) > 10_000 else 0
                    if len(found) <= 10_000:
                        np.add.at(own, found, 1)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(own[used])], ["lang", "bucket", "n"])

    known = examples.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    table = known.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = table.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).limit(MAX_LANGUAGES + 1).toArrow()
    if found.num_rows > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    order = sorted(range(found.num_rows), key=lambda i: found["lang"][i].as_py())
    counts = np.zeros((len(order), BUCKETS + 1))
    for row, i in enumerate(order):
        pairs = found["counts"][i].values
        counts[row, pairs.field("bucket").to_numpy()] = pairs.field("n").to_numpy()
    grams = counts[:, :BUCKETS] + smoothing
    return LanguageModel([found["lang"][i].as_py() for i in order], np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32).copy(),
                         np.log(counts[:, BUCKETS] / max(1, counts[:, BUCKETS].sum())))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), judged from ``text`` alone, to documents."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict([t.as_py() for t in batch.column("text")])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    kept = documents.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    return kept.mapInArrow(predict, kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)
