"""Quality rules by compression bands: repetitive or incompressible documents go.

Zstandard shrinks ordinary prose by a factor that depends little on its subject but on
its length. A document is rejected when its whole text, or more than a quarter of its
fixed-size chunks, compress outside the band for that length: below it lies text that
repeats itself, above it noise such as encoded data.

Plain counts (words, symbols, repeated lines, repeated word windows) are reported with
the ratios, and two of them reject on their own: under 50 words, or more than half of all
words inside repeated three-word windows.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.words import window_keys, word_keys


class Band(NamedTuple):
    """Compressed size over raw size that texts of fewer than ``below`` bytes may have."""

    below: float
    least: float
    most: float


BANDS = (
    Band(512, 0.42, 0.95),
    Band(2_048, 0.36, 0.80),
    Band(16_384, 0.32, 0.72),
    Band(float("inf"), 0.26, 0.68),
)
CHUNK_BYTES = 2_048
MAX_BAD_CHUNKS = 0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "whole_ratio double, bad_chunks double, base_failed boolean, kept boolean"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = window_keys(word_keys(words), 3)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(words), bool)
    again = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        covered[again + k] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def within(size: int, ratio: float, bands: Sequence[Band]) -> bool:
    band = bands[bisect.bisect_right([b.below for b in bands], size)]
    return band.least <= ratio <= band.most


def measure(text: bytes, bands: Sequence[Band], packer: zstandard.ZstdCompressor) -> tuple:
    """The fields of RESULT for one text."""
    words = text.split()
    n_words = len(words)
    spaces = len(text) - len(text.translate(None, SPACE))
    word_chars = len(text.decode("utf-8", "replace")) - spaces
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    repeats = repeated_words(words)
    base_failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n_words

    def ratio(part: bytes) -> float:
        return len(packer.compress(part)) / len(part)

    whole, bad = 1.0, 0.0
    if text:
        whole = ratio(text)
        # A short rest joins the chunk before it, so every chunk has a meaningful ratio.
        starts = range(0, max(1, len(text) - CHUNK_BYTES // 2), CHUNK_BYTES)
        ends = [*starts[1:], len(text)]
        chunks = [text[a:b] for a, b in zip(starts, ends, strict=True)]
        bad = sum(not within(min(len(c), CHUNK_BYTES - 1), ratio(c), bands) for c in chunks)
        bad /= len(chunks)
    kept = not base_failed and within(len(text), whole, bands) and bad <= MAX_BAD_CHUNKS
    return n_words, word_chars, n_symbols, repeated_lines(text), repeats, whole, bad, base_failed, kept


def quality(text: Column, bands: Sequence[Band] = BANDS) -> Column:
    """A struct of RESULT's fields for a string column; null counts as empty text."""

    @F.pandas_udf(RESULT)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=3)
        names = [field.split()[0] for field in RESULT.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure(t or b"", bands, packer) for t in texts], columns=names)

    return measured(text.cast("binary"))


def drop_low_quality(docs: DataFrame, bands: Sequence[Band] = BANDS) -> DataFrame:
    """The rows of ``docs`` whose text passes; columns stay as they are, null texts go."""
    return docs.where(quality(F.col("text"), bands)["kept"])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, compression figures and verdict for every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return docs.select("doc_id", quality(F.col("text")).alias("found")).select("doc_id", "found.*")
