"""Classify quality with learned subword embeddings, averaged over each document.

A word is known by its own hashed bucket and those of its character n-grams, so unseen words
still have a vector. A document is the mean of these vectors, to which the mean of a few
vectors for how words recur is added (a word again after one to three others, or a word
triple seen before). A softmax layer on top gives the classes' probabilities. All vectors are
learned together by stochastic gradient descent in numpy, in one task, on at most
TRAINING_ROWS labelled texts.

Only the mean of vectors enters the linear layer, so scoring needs one number per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.labelled import labelled_texts
from featureflow.llm.words import window_keys, word_keys

TRAINING_ROWS = 3_000
BUCKETS = 1 << 18
#: Kinds of recurrence; their vectors lie after the buckets.
RECURRENCES = 4
WIDTH = 12
EPOCHS = 6
RATE = 0.3
GRAMS = (3, 4, 5)


def buckets(word: bytes) -> np.ndarray:
    """The buckets of a word and its character n-grams, with marks at its ends."""
    text = f"<{word.decode('utf-8', 'replace')}>"
    parts = [text, *[text[i : i + n] for n in GRAMS for i in range(len(text) - n + 1)]]
    return np.array([xxhash.xxh3_64_intdigest(p) % BUCKETS for p in parts])


_buckets = lru_cache(100_000)(buckets)


def recurrence(words: list[bytes]) -> np.ndarray:
    """For each kind of recurrence the share of words that show it."""
    keys = word_keys(words)
    shares = [np.mean(keys[k:] == keys[:-k]) if len(keys) > k else 0.0 for k in (1, 2, 3)]
    triples = window_keys(keys, 3)
    return np.array([*shares, 1 - len(np.unique(triples)) / len(triples) if len(triples) else 0.0])


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and their weights in its mean."""
    words = (text or b"").split()
    if not words:
        return np.empty(0, int), np.empty(0)
    found, counts = np.unique(np.concatenate([_buckets(w) for w in words]), return_counts=True)
    return (
        np.concatenate([found, BUCKETS + np.arange(RECURRENCES)]),
        np.concatenate([counts / counts.sum(), recurrence(words)]),
    )


def fit(texts: list[bytes | None], labels: list[int], seed: int = 1) -> np.ndarray:
    """Per feature its part in the log-odds of label 1, and the log-odds' offset last."""
    rng = np.random.default_rng(seed)
    rows = [features(text) for text in texts]
    vectors = rng.uniform(-1, 1, (BUCKETS + RECURRENCES, WIDTH)) / WIDTH
    layer, offset = np.zeros((WIDTH, 2)), np.zeros(2)
    steps, done = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            rate = RATE * (1 - done / steps)
            done += 1
            ids, weights = rows[i]
            mean = weights @ vectors[ids]
            odds = mean @ layer + offset
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            change = np.clip(layer @ wrong, -1, 1)
            layer = np.clip(layer - rate * np.outer(mean, wrong), -10, 10)
            offset -= rate * wrong
            # Each bucket has a small part in the mean, so it moves by a larger step.
            vectors[ids] -= rate * 20 * np.outer(weights, change)
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), offset[1] - offset[0]).astype(np.float32)


class Scorer(dict):
    """Scores texts; remembers each word's sum over its buckets and their number."""

    def __init__(self, model: np.ndarray) -> None:
        super().__init__()
        self._model = model

    def __missing__(self, word: bytes) -> complex:
        if len(self) >= 400_000:
            self.clear()
        ids = buckets(word)
        found = self[word] = complex(self._model[ids].sum(), len(ids))
        return found

    def score(self, text: bytes | None) -> float:
        words = (text or b"").split()
        odds = float(self._model[-1])
        if words:
            total = sum(map(self.__getitem__, words))
            odds += total.real / total.imag + float(recurrence(words) @ self._model[BUCKETS : BUCKETS + RECURRENCES])
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def quality_scores(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, learned from labelled ``texts``.

    The score is the probability of label 1. Null and empty texts get that of the offset.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(*[c.to_pylist() for c in b.columns], strict=True))
        model = fit([text for _, text, _ in rows], [label for _, _, label in rows])
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], names=["model"])

    # A shuffle, so that many tasks find the labelled texts and only those reach the one that learns.
    fitted = texts.select("doc_id", "text", "label").repartition(1).mapInArrow(train, "model binary").first()
    weights = np.frombuffer(fitted.model, np.float32) if fitted else fit([], [])
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model.value)
        for rows in batches:
            yield pd.Series([scorer.score(text) for text in rows], dtype="float64")

    return docs.select("doc_id", score(F.col("text").cast("binary")).alias("score"))


def document_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; labels of a third, by a hash of the id, are not learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    texts = labelled_texts(docs, spark.read.parquet(f"{tables}/labels.parquet"), "quality", ~held_out, TRAINING_ROWS)
    return quality_scores(docs, texts).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
