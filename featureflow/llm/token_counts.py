"""Token counts of whole texts from the lengths of their words, without moving any word.

No token crosses white space, so a text has as many tokens as its words have together.
Lengths come from two tiers on the worker that reads the text:

* a compact table of the corpus's frequent words, encoded once and broadcast. Its size is
  bounded by FREQUENT words of at most LONGEST characters. Sketches find these words over all
  texts; only the sketches travel, never the words of a text;
* a memory of each worker for all other words, filled by the tokenizer as they turn up and
  emptied when it is full.

The table decides speed only: any table, an empty one too, gives the same counts. Strings of
special tokens inside a text count as those tokens, as the tokenizer has it by default.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.tokens import tokenizer_text

TOKENIZER = "word_bpe_49k.json"
#: Tokens that fit into one training sequence.
LIMIT = 2048
#: Words in the broadcast table, and the greatest length of one.
FREQUENT, LONGEST = 16_384, 32
#: Words that a sketch follows, and the number of places where sketches first meet.
FOLLOWED, MEETINGS = 65_536, 64
#: Words that a worker remembers beside the table, some 150 bytes each.
REMEMBERED = 1_000_000
#: Bytes of text that are split into words at a time.
PIECE = 1_000_000

_SPACE = re.compile(rb"[ \t-\r]")


def load(tokenizer: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(tokenizer)
    found.no_padding()
    found.no_truncation()
    return found


def lengths(tokenizer, words: list[str]) -> list[int]:
    """The number of tokens of each word."""
    return [len(found.ids) for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def frequent_words(texts: DataFrame) -> list[str]:
    """The most frequent words of the column ``text``, about FREQUENT of them.

    Every task sketches its own texts. The sketches meet in MEETINGS groups before the last
    merge, so that no task takes one from every other task.
    """
    words = texts.select(F.explode(F.split("text", r"[ \t-\r]+")).alias("word")).where(
        F.length("word").between(1, LONGEST)
    )
    sketches = words.groupBy(F.pmod(F.spark_partition_id(), F.lit(MEETINGS))).agg(
        F.expr(f"approx_top_k_accumulate(word, {FOLLOWED}) AS sketch")
    )
    # Grouped, so that a table without words gives no row: there is nothing to combine.
    top = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {FOLLOWED}) AS sketch"))
    found = top.select(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT}) AS top")).first()
    return [item["item"] for item in found["top"]] if found else []


class WordLengths(dict):
    """Token counts by word (UTF-8 bytes): the frequent words, and those met since."""

    def __init__(self, tokenizer: str, frequent: bytes, counts: bytes) -> None:
        self._tokenizer = load(tokenizer)
        self._frequent = dict(zip(frequent.split(b" "), counts, strict=True)) if counts else {}
        super().__init__(self._frequent)

    def _learn(self, words: list[bytes]) -> None:
        new = list(set(words) - self.keys())
        if len(self) + len(new) > len(self._frequent) + REMEMBERED:
            self.clear()
            self.update(self._frequent)
            new = list(set(words) - self.keys())
        self.update(zip(new, lengths(self._tokenizer, [w.decode() for w in new]), strict=True))

    def count(self, texts: list[bytes]) -> list[int]:
        """The tokens of each text, taking some PIECE bytes of words at a time."""
        totals = [0] * len(texts)
        waiting: list[tuple[int, list[bytes]]] = []
        size = 0

        def settle() -> None:
            self._learn([word for _, words in waiting for word in words])
            for i, words in waiting:
                totals[i] += sum(map(self.__getitem__, words))
            waiting.clear()

        for i, text in enumerate(texts):
            at = 0
            while at < len(text):
                cut = _SPACE.search(text, at + PIECE)
                end = cut.start() if cut else len(text)
                waiting.append((i, text[at:end].split()))
                size += end - at
                at = end
                if size >= PIECE:
                    settle()
                    size = 0
        settle()
        return totals


@lru_cache(maxsize=2)
def _worker_lengths(tokenizer: str, frequent: bytes, counts: bytes) -> WordLengths:
    """One table for each worker, with what it has learned."""
    return WordLengths(tokenizer, frequent, counts)


def frequent_table(texts: DataFrame, tokenizer: str) -> Broadcast:
    """The tokenizer and the frequent words with their lengths, for all workers."""
    words = frequent_words(texts)
    counted = [(w.encode(), n) for w, n in zip(words, lengths(load(tokenizer), words), strict=True)]
    short = [(w, n) for w, n in counted if n < 256]  # one byte holds a length
    table = (tokenizer, b" ".join(w for w, _ in short), bytes(n for _, n in short))
    return texts.sparkSession.sparkContext.broadcast(table)


def token_count(text: Column, table: Broadcast) -> Column:
    """The number of tokens of a string column; null counts as empty text."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _worker_lengths(*table.value)
        for texts in batches:
            yield pd.Series(known.count([t or b"" for t in texts]), dtype="int64")

    return counted(text.cast("binary"))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Null and empty texts have no bytes and no tokens. Repeated rows each give a row, a null
    doc_id stays null, other columns are not looked at, and an empty table gives none.
    """
    texts = docs.select("doc_id", "text")
    counted = texts.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), frequent_table(texts, tokenizer)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return count_tokens(docs, tokenizer_text(TOKENIZER))
