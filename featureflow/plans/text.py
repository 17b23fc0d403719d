"""Word counts over text lines.

Tokens are the non-empty pieces of a line split on U+0020 (see
``featureflow.functions.text``). Counting is a group-by with partial aggregation
before the shuffle, so very frequent words cost one row per task; top lists use a
bounded per-partition ordering; sketches give bounded-memory estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions.text import tokens
from featureflow.operators.approx import distinct_estimate, frequent_items
from featureflow.sources.tables import read_table
from featureflow.sources.text import read_lines, read_lines_stream
from featureflow.streaming.runner import BatchLog

TOP_N = 10


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def token_rows(lines: DataFrame) -> DataFrame:
    """``line_id, position, token``: 1-based position among the line's tokens."""
    return lines.select("line_id", F.posexplode(tokens("value")).alias("pos", "token")).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("position"), "token"
    )


def words(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(tokens("value")).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_words_per_file(lines: DataFrame) -> DataFrame:
    return (
        lines.select("file_name", F.explode(tokens("value")).alias("word"))
        .groupBy("file_name", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words_of(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most frequent words; equal counts put the greater word first.

    ``orderBy().limit()`` keeps n rows per partition before one small merge.
    """
    top = counts.orderBy(F.desc("count"), F.desc("word")).limit(n)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "word", "count"
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("count"), F.desc("word"))


def approx_top(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Sketched top words: bounded memory per task whatever the vocabulary size."""
    top = words(lines).agg(frequent_items("word", n).alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("count_estimate")
    )


def approx_distinct(lines: DataFrame) -> DataFrame:
    return words(lines).agg(
        F.count(F.lit(1)).alias("n_tokens"), distinct_estimate("word").alias("distinct_estimate")
    )


def stream_word_counts(
    spark: SparkSession, lines_folder: str, out_dir: str, *, interval: str | None = None
) -> DataFrame:
    """Word counts over text files streamed from ``lines_folder``, complete mode.

    Each micro-batch writes the whole current table to the batch log; the final
    result is the last batch. The checkpoint under ``out_dir`` makes a restart
    resume from the last committed batch.
    """
    lines = read_lines_stream(spark, lines_folder)
    counts = lines.select(F.explode(tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    log = BatchLog(f"{out_dir}/counts")
    log.run(counts, f"{out_dir}/checkpoint", output_mode="complete", interval=interval)
    return log.last_batch(spark, counts.schema)


# ---------------------------------------------------------------- jobs over a tables folder


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_rows(read_text_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_words(read_text_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words_of(count_words(read_text_lines(spark, tables_dir)))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_words_per_file(read_text_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top(read_text_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct(read_text_lines(spark, tables_dir))


def scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, value`` for the text files under ``path``."""
    return read_lines(spark, path)
