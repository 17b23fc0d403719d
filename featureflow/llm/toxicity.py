"""Score toxicity by two Kneser-Ney word-pair models, one of toxic and one of ordinary texts.

Both models discount what they have seen and give the rest to a shared word distribution
(in how many different contexts a word occurs in either class), so an expression that only
one class happens to hold counts little until it recurs. A text's score is the difference of
its two log-likelihoods, normalised by length and turned into a probability by a logistic curve fitted on
labelled texts that neither model has counted.

A word that enough training texts hold is known by itself, a rarer one by its first letters,
which join its forms and compounds. Scripts that put no spaces between words are read as
overlapping pairs of characters, so every character of a run counts.

The models are fitted on at most TRAINING_ROWS labelled texts, which bounds what goes to the
tasks; every text is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.labelled import labelled_texts
from featureflow.llm.words import window_keys, word_keys
from featureflow.session import stored

TRAINING_ROWS = 20_000
#: One in so many training texts is kept for the logistic curve.
CALIBRATION = 4
DISCOUNT = 0.75
#: Words and pairs are left to the shared counts unless toxic texts hold them this many times
#: as often as all texts do, and chance explains that less than once in 10,000 times (a
#: likelihood ratio of the second size). Differences in subject or language so don't count.
LEAST_TIMES, LEAST_RATIO = 3.0, 15.0
STEM = 4
#: Words in fewer training texts than this are known by their first STEM letters.
OWN_TEXTS = 5
_EDGE = "\n"
_AROUND = ".,;:!?\"'()[]*#$%&|<>-_"


#: Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_RUNS = re.compile(f"([{_UNSPACED}]+)")


def split_words(text: bytes | None) -> list[str]:
    """The text's words, lower case and without punctuation around them.

    Of a run in a script without spaces, all pairs of neighbouring characters.
    """
    found = (text or b"").decode("utf-8", "replace").lower()
    if not _RUNS.search(found):
        return [w.strip(_AROUND) for w in found.split()]
    words = []
    for word in found.split():
        for i, part in enumerate(_RUNS.split(word)):
            if i % 2:
                words += [part[at : at + 2] for at in range(max(len(part) - 1, 1))]
            elif part:
                words.append(part.strip(_AROUND))
    return words


def text_keys(text: bytes | None, own: np.ndarray) -> np.ndarray:
    """Keys of the text's words, an edge before them.

    ``own`` has the sorted keys of words known by themselves; others go by their stem.
    """
    words = split_words(text)
    whole = word_keys([_EDGE, *words])
    # A mark sets stems apart from whole words that are as short.
    stems = word_keys([_EDGE, *[_EDGE + w[:STEM] for w in words]])
    return np.where(_find(own, whole)[1], whole, stems)


def own_words(texts: DataFrame) -> np.ndarray:
    """Sorted keys of the words that at least OWN_TEXTS of the texts hold."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                keys = np.unique(word_keys(split_words(text.as_py())))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["word"])

    often = texts.select("text").mapInArrow(distinct, "word long").groupBy("word").count().where(F.col("count") >= OWN_TEXTS)
    return np.sort(often.toPandas()["word"].to_numpy(np.int64).view(np.uint64))


class Models(NamedTuple):
    """Probabilities by class (column 0 ordinary, 1 toxic) for sorted keys of words and pairs.

    ``known`` has the words that don't go by their stem. ``own`` is a word's discounted part and ``before`` its count as the first of a pair. What
    discounted words leave to the ``shared`` counts (``rest``) and discounted pairs to the next
    word alone (``left``, by the first word) is taken over both classes, so that an expression
    neither class has much of says nothing.
    """

    known: np.ndarray
    words: np.ndarray
    own: np.ndarray
    before: np.ndarray
    left: np.ndarray
    shared: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    rest: float

    def margin(self, keys: np.ndarray) -> float:
        """Toxic minus ordinary log-likelihood over the root of the number of words.

        What chance adds to the difference grows with that root. 0 for a text without words.
        """
        if len(keys) < 2 or not len(self.words):
            return 0.0
        at, known = _find(self.words, keys)
        # A word that no text held gets half of what a word with one context has.
        shared = np.where(known, self.shared[at], 0.5) / (self.shared.sum() + 1)
        own = self.own[at] * known[:, None] + self.rest * shared[:, None]
        before = self.before[at[:-1]] * known[:-1, None]
        left = np.where(known[:-1], self.left[at[:-1]], 1.0)[:, None]
        both = np.zeros((len(keys) - 1, 2))
        if len(self.pairs):
            pair_at, pair_known = _find(self.pairs, window_keys(keys, 2))
            both = self.pair_counts[pair_at] * pair_known[:, None]
        likely = both / np.maximum(before, 1) + left * own[1:]
        return float(np.sum(np.log(likely[:, 1]) - np.log(likely[:, 0])) / np.sqrt(len(likely)))


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)


def fit_models(texts: DataFrame) -> Models:
    """The two models from (text, label)."""
    known = own_words(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                keys = text_keys(text.as_py(), known)
                # Each text counts a pair once and a word once, however often they repeat.
                pair, at = np.unique(window_keys(keys, 2), return_index=True)
                word = keys[1:][at]
                new = np.isin(at, np.unique(keys[1:], return_index=True)[1]).astype(np.int64)
                n = len(pair)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at].view(np.int64)), pa.array(word.view(np.int64)),
                     pa.array(np.full(n, 1 - label)), pa.array(np.full(n, label)), pa.array(new * (1 - label)), pa.array(new * label)],
                    names=["before", "word", "n0", "n1", "w0", "w1"],
                )

    pairs = stored(
        texts.select("text", "label")
        .mapInArrow(count, "before long, word long, n0 long, n1 long, w0 long, w1 long")
        .groupBy("before", "word")
        .agg(*[F.sum(n).alias(n) for n in ("n0", "n1", "w0", "w1")])
    )
    words = pairs.groupBy("word").agg(F.sum("w0").alias("n0"), F.sum("w1").alias("n1"), F.count("*").alias("contexts"))
    sums = np.array(pairs.agg(*map(F.sum, ("w0", "w1", "n0", "n1"))).na.fill(0).first(), np.float64)
    totals, pair_totals = sums[:2], sums[2:]
    shares = totals / max(totals.sum(), 1)

    def telling(shares: np.ndarray) -> tuple[Column, list[Column]]:
        """Whether a row counts by itself, and its discounted counts, 0 if it doesn't."""

        def surprise(name: str, share: float) -> Column:
            expected = (F.col("n0") + F.col("n1")) * float(share)
            return F.when(F.col(name) > 0, F.col(name) * F.log(F.col(name) / expected)).otherwise(0.0)

        often = (2 * (surprise("n0", shares[0]) + surprise("n1", shares[1])) >= LEAST_RATIO) & (
            F.col("n1") >= LEAST_TIMES * float(shares[1]) * (F.col("n0") + F.col("n1"))
        )
        return often, [F.when(often, F.greatest(F.col(n) - DISCOUNT, F.lit(0.0))).otherwise(0.0) for n in ("n0", "n1")]

    own = [x.alias(f"o{i}") for i, x in enumerate(telling(shares)[1])]
    often, kept = telling(pair_totals / max(pair_totals.sum(), 1))
    before = pairs.groupBy(F.col("before").alias("word")).agg(
        F.sum("n0").alias("b0"), F.sum("n1").alias("b1"),
        (F.sum("n0") - F.sum(kept[0])).alias("l0"), (F.sum("n1") - F.sum(kept[1])).alias("l1"),
    )
    table = words.select("word", "contexts", *own).join(before, "word", "full").na.fill(0).toPandas()
    table["key"] = table["word"].to_numpy(np.int64).view(np.uint64)
    table = table.sort_values("key")
    frequent = pairs.where(often).select("before", "word", kept[0].alias("n0"), kept[1].alias("n1")).toPandas()
    both = frequent[["before", "word"]].to_numpy(np.int64).view(np.uint64)
    frequent["key"] = window_keys(both.ravel(), 2)[::2]
    frequent = frequent.sort_values("key")
    own = table[["o0", "o1"]].to_numpy(np.float64) / np.maximum(totals, 1)
    return Models(
        known=known,
        words=table["key"].to_numpy(),
        own=own,
        before=table[["b0", "b1"]].to_numpy(np.float64),
        left=((table["l0"] + table["l1"]) / (table["b0"] + table["b1"])).fillna(1.0).to_numpy(np.float64),
        shared=table["contexts"].to_numpy(np.float64),
        pairs=frequent["key"].to_numpy(),
        pair_counts=frequent[["n0", "n1"]].to_numpy(np.float64),
        rest=1 - float(own.sum(axis=0) @ shares),
    )


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a slight pull to 0."""
    if not len(labels):
        return 1.0, 0.0
    scale = margins.std() or 1.0
    x = np.stack([(margins - margins.mean()) / scale, np.ones(len(margins))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (labels - p) - 0.1 * weights)
        weights += np.clip(step, -2, 2)
    return float(weights[0] / scale), float(weights[1] - weights[0] * margins.mean() / scale)


def toxicity(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(doc_id, margin, score) for every row of ``docs``, learned from labelled ``texts``.

    The score is between 0 and 1. Null and empty texts have no words, so a margin of 0.
    """
    kept_back = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(CALIBRATION)) == 0
    texts = stored(texts)
    context = docs.sparkSession.sparkContext
    models = context.broadcast(fit_models(texts.where(~kept_back)))

    @F.pandas_udf("double")
    def margin(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([models.value.margin(text_keys(text, models.value.known)) for text in rows], dtype="float64")

    known = texts.where(kept_back).select("label", margin("text").alias("margin")).toPandas()
    slope, offset = fit_curve(known["margin"].to_numpy(np.float64), known["label"].to_numpy(np.float64))
    found = docs.select("doc_id", margin(F.col("text").cast("binary")).alias("margin"))
    return found.withColumn("score", 1 / (1 + F.exp(-(F.col("margin") * slope + offset))))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth, by a hash of the id, are not learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    texts = labelled_texts(docs, spark.read.parquet(f"{tables}/labels.parquet"), "toxic", ~held_out, TRAINING_ROWS)
    return toxicity(docs, texts).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "margin"
    )
