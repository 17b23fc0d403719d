"""Score texts with a word-pair language model held in a log-frequency Bloom filter.

Counts of words and word pairs are rounded to levels that grow by a fifth each. The filter
holds, for an n-gram of level k, the items (n-gram, 1) to (n-gram, k); a reader probes level
after level until one is missing and so reads back the rounded count. The probability of a
word after another is its pair count, smoothed with the word's own probability.

Counting covers all training texts. The filter takes BITS bits for an item however many there
are, so the chance of a false hit stays at about 2 % per probe. It is cut into regions by key,
which hold their words' exact counts too; those give a plain score with add-one smoothing.

Regions go to the tasks in parts of about FILTER_BYTES or TABLE_WORDS words, so neither a task
nor the driver holds more than one part. Each part takes a pass over the texts. With several,
a pass returns the levels that its part knows for a text's words and pairs; these are put
together before smoothing, which needs all counts of a token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.words import mixed, window_keys, word_keys

BITS = 12
FILTER_BYTES = 256 << 20
TABLE_WORDS = 6_000_000
#: Weight of a word's own probability, in observations, against what followed the word before.
PRIOR = 1_000.0

#: Texts of about so many characters fill one region of the filter.
_REGION_CHARS = 1 << 23
#: Tokens counted together in one task, where repeated n-grams become one, and tokens scored
#: together, beside a part of the model.
_COUNTED, _SCORED = 1 << 21, 1 << 18
#: Keys looked up in the filter at a time, to keep what that takes small.
_PROBED = 1 << 17
_END = np.array([0x5F3759DF5F3759DF], np.uint64)


def _levels() -> np.ndarray:
    steps = [1]
    while steps[-1] < 1 << 50:
        steps.append(max(steps[-1] + 1, int(steps[-1] * 1.2)))
    return np.array(steps, np.int64)


LEVELS = _levels()
#: The count that a level stands for; 0 for an n-gram that isn't there.
MEANT = np.concatenate([[0.0], np.sqrt(LEVELS[:-1] * (LEVELS[1:] - 1.0)), [float(LEVELS[-1])]])


class Filter(NamedTuple):
    """A Bloom filter of 64-bit blocks in regions; an item sets five bits of one block.

    Regions of size 0 are not held here, and n-grams of theirs have level 0.
    """

    blocks: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def level(self, keys: np.ndarray) -> np.ndarray:
        """The level of each n-gram key, 0 if it isn't there."""
        found = np.zeros(len(keys), np.uint8)
        for first in range(0, len(keys), _PROBED):
            some = keys[first : first + _PROBED]
            region = (some % np.uint64(len(self.sizes))).astype(np.int64)
            active = np.flatnonzero(self.sizes[region])
            for level in range(1, len(LEVELS) + 1):
                at, bits = places(some[active], level, self.sizes[region[active]])
                active = active[self.blocks[self.starts[region[active]] + at] & bits == bits]
                if not len(active):
                    break
                found[first + active] = level
        return found


class Part(NamedTuple):
    """Some regions of the model: their filter, and their words in order with exact counts."""

    filter: Filter
    words: np.ndarray
    counts: np.ndarray


def places(keys: np.ndarray, level: int | np.ndarray, size: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item its block among ``size`` blocks and the bits that stand for it."""
    item = mixed(keys + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    at = ((item >> np.uint64(32)) * np.asarray(size, np.uint64)) >> np.uint64(32)
    bits = np.zeros(len(keys), np.uint64)
    for k in range(5):
        bits |= np.uint64(1) << ((item >> np.uint64(6 * k)) & np.uint64(63))
    return at.astype(np.int64), bits


def region_blocks(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The blocks of one region, holding every key at its count's level."""
    levels = np.searchsorted(LEVELS, counts, side="right")
    blocks = np.zeros(int(levels.sum()) * BITS // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        at, bits = places(keys[levels >= level], level, len(blocks))
        np.bitwise_or.at(blocks, at, bits)
    return blocks


def grams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word keys and pair keys of all texts in a row, and each text's number of tokens.

    Every text ends with an end token, which also stands before its first word.
    """
    keys = [np.concatenate([word_keys((t or b"").lower().split()), _END]) for t in texts]
    words = np.concatenate(keys)
    pairs = window_keys(np.concatenate([_END, words]), 2)
    return words, pairs, np.array([len(k) for k in keys])


def _groups(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[tuple[list, list[bytes | None]]]:
    """The rows of (doc_id, text), so many at a time that they hold about so many ``tokens``."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or b"")
            if size >= 6 * tokens:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def count_ngrams(docs: DataFrame) -> DataFrame:
    """One row per region: its filter blocks and the exact counts of its words.

    Tasks send their counts as one row for each region and group of texts, which takes half the
    room of a row for each n-gram.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    regions = 1 << (chars // _REGION_CHARS).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _groups(batches, _COUNTED):
            words, pairs, _ = grams(texts)
            for order, found in ((1, words), (2, pairs)):
                keys, counts = np.unique(found, return_counts=True)
                region = (keys % np.uint64(regions)).astype(np.int32)
                by_region = np.argsort(region, kind="stable")
                held, starts = np.unique(region[by_region], return_index=True)
                ends = [*starts[1:], len(keys)]
                keys, counts = keys[by_region], counts[by_region].astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held), pa.array(np.full(len(held), order, np.int8)),
                     *[pa.array([x[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]) for x in (keys, counts)]],
                    names=["region", "order", "grams", "counts"],
                )

    def added_up(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams and their counts, from rows that hold many of each."""
        found, counts = (b"".join(rows[name].to_pylist()) for name in ("grams", "counts"))
        keys, at = np.unique(np.frombuffer(found, np.uint64), return_inverse=True)
        return keys, np.bincount(at, np.frombuffer(counts, np.uint32), len(keys)).astype(np.int64)

    def build(rows: pa.Table) -> pa.Table:
        (words, counts), (pairs, pair_counts) = (added_up(rows.filter(pc.equal(rows["order"], n))) for n in (1, 2))
        return pa.table(
            {
                "region": rows["region"][:1],
                "blocks": [region_blocks(np.append(words, pairs), np.append(counts, pair_counts)).tobytes()],
                "words": [words.tobytes()],
                "counts": [counts.tobytes()],
                "n_words": [len(words)],
                "n_tokens": [int(counts.sum())],
            }
        )

    return (
        _texts(docs)
        .mapInArrow(count, "region int, order tinyint, grams binary, counts binary")
        .groupBy("region")
        .applyInArrow(build, "region int, blocks binary, words binary, counts binary, n_words long, n_tokens long")
        .checkpoint()
    )


def _parts(model: DataFrame, regions: int) -> Iterator[Part]:
    """The model part by part, at least one."""
    parts, n_bytes, n_words = [[]], 0, 0
    for row in model.select("region", F.length("blocks").alias("n_bytes"), "n_words").collect():
        if n_bytes >= FILTER_BYTES or n_words >= TABLE_WORDS:
            parts.append([])
            n_bytes, n_words = 0, 0
        parts[-1].append(row)
        n_bytes += row.n_bytes
        n_words += row.n_words
    rows = model.select("region", "blocks", "words", "counts", "n_words").toLocalIterator()
    for held in parts:
        yield _part(held, rows, regions)


def _part(held: list[Row], rows: Iterator[Row], regions: int) -> Part:
    """The part whose regions ``held`` describes, from the next ``rows``.

    Each region goes straight to its place, so that only one is there twice.
    """
    sizes = np.zeros(regions, np.int64)
    for row in held:
        sizes[row.region] = row.n_bytes // 8
    starts = np.cumsum(sizes) - sizes
    blocks = np.empty(sizes.sum(), np.uint64)
    n_words = sum(row.n_words for row in held)
    words, counts, at = np.empty(n_words, np.uint64), np.empty(n_words, np.int64), 0
    for row in islice(rows, len(held)):
        start, end = starts[row.region], at + row.n_words
        blocks[start : start + sizes[row.region]] = np.frombuffer(row.blocks, np.uint64)
        words[at:end] = np.frombuffer(row.words, np.uint64)
        counts[at:end] = np.frombuffer(row.counts, np.int64)
        at = end
    order = np.argsort(words)
    return Part(Filter(blocks, starts, sizes), words[order], counts[order])


def score_texts(docs: DataFrame, training: Column, prior: float = PRIOR) -> DataFrame:
    """Scores of every text under a model of the texts where ``training`` holds.

    Returns doc_id, n_tokens, n_known (tokens that training texts hold), train_tokens,
    base_score (exact counts, add-one smoothing) and score (the filter's model), both sums of
    log10 probabilities. A null text is empty and has only its end. Rows that share a doc_id
    are added up.
    """
    context = docs.sparkSession.sparkContext
    model = count_ngrams(docs.where(training))
    train_words, train_tokens, last = model.agg(F.sum("n_words"), F.sum("n_tokens"), F.max("region")).first()
    total = float((train_tokens or 0) + (train_words or 0) + 1)
    # Nothing here keeps a part that was sent while the next one is read.
    parts = list(map(context.broadcast, _parts(model, 1 << (last or 0).bit_length())))
    alone = len(parts) == 1

    def smoothed(count: np.ndarray, both: np.ndarray) -> np.ndarray:
        before = np.concatenate([count[-1:], count[:-1]])  # each text begins after an end
        own = (count + 1) / total
        return np.log10((np.minimum(both, before) + prior * own) / (before + prior))

    def looked_up(number: int, part: Broadcast) -> DataFrame:
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, known, counts = part.value
            for ids, texts in _groups(batches, _SCORED):
                words, pairs, sizes = grams(texts)
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                distinct, at = np.unique(pairs, return_inverse=True)
                both = held.level(distinct)[at]
                del pairs
                distinct, at = np.unique(words, return_inverse=True)
                place = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
                exact = np.where(known[place] == distinct, counts[place], 0) if len(known) else np.zeros(len(distinct))
                count = held.level(distinct)[at]
                found = {
                    "doc_id": pa.array(ids, pa.int64()),
                    "n_tokens": pa.array(sizes if number == 0 else 0 * sizes, pa.int64()),
                    "n_known": pa.array(np.add.reduceat((exact > 0)[at].astype(np.int64), starts)),
                    "base": pa.array(np.add.reduceat(np.log10(exact + 1.0)[at], starts)),
                }
                if alone:
                    found["score"] = pa.array(np.add.reduceat(smoothed(MEANT[count], MEANT[both]), starts))
                else:
                    levels = np.stack([count, both])
                    found["text_key"] = pa.array([xxhash.xxh3_64_intdigest(t or b"") for t in texts], pa.uint64()).view(pa.int64())
                    found["levels"] = pa.array(
                        [zlib.compress(levels[:, i : i + n].tobytes(), 1) for i, n in zip(starts, sizes, strict=True)], pa.binary()
                    )
                yield pa.RecordBatch.from_pydict(found)

        last = "score double" if alone else "text_key long, levels binary"
        return _texts(docs).mapInArrow(look, f"doc_id long, n_tokens long, n_known long, base double, {last}")

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for n_tokens, found in zip(batch.column("n_tokens").to_pylist(), batch.column("levels"), strict=True):
                # Each n-gram has a level in one part only and 0 in the others.
                levels = np.max([np.frombuffer(zlib.decompress(x.as_py()), np.uint8) for x in found], axis=0)
                count, both = MEANT[levels].reshape(2, -1)
                scores.append(float(smoothed(count, both).sum()) * (n_tokens // len(count)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(scores, pa.float64())], names=[*batch.schema.names[:4], "score"])

    found = reduce(DataFrame.union, [looked_up(i, part) for i, part in enumerate(parts)])
    if not alone:
        # Copies of a text under one id have equal levels, so they are scored once and multiplied.
        found = (
            found.groupBy("doc_id", "text_key")
            .agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base")], F.collect_set("levels").alias("levels"))
            .select("doc_id", "n_tokens", "n_known", "base", "levels")
            .mapInArrow(put_together, "doc_id long, n_tokens long, n_known long, base double, score double")
        )
    sums = found.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens or 0).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a hash of the id, is not learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
