"""A word index over text lines, written so that looking up a word reads a small part of it.

Words are the longest runs of letters, combining marks and numbers of a line, in lower case and
composed form, so capitals, punctuation around a word and the way an accent is encoded make no
difference. Accents themselves do.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.plans.text import read_text_lines
from featureflow.session import work_path

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
#: Folders of the index, by a hash of the word; a lookup opens one.
PARTS = 64
COLUMNS = ["word", "line_id", "file_name", "line_no", "occurrences"]


def normal_form(text: str) -> str:
    return unicodedata.normalize("NFC", text.lower())


def _count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.map_(pa.string(), pa.int64())
    for lines in batches:
        counts = [Counter(WORD.findall(normal_form(line or ""))) for line in lines.to_pylist()]
        yield pa.array([list(found.items()) for found in counts], kind)


def word_occurrences(text: Column | str) -> Column:
    """map<word, occurrences> of a text; NULL counts as empty.

    In Python, a batch at a time, because Spark has no function that composes accents.
    """
    return F.arrow_udf(_count, "map<string, bigint>")(text)


def word_part(word: Column | str) -> Column:
    return F.pmod(F.crc32(word), F.lit(PARTS)).cast("int")


def write_index(lines: DataFrame, path: str) -> None:
    """Write one row for each word and line that holds it.

    A frequent word's rows may take several files of its folder, and several tasks to write.
    """
    rows = lines.select(
        "line_id", "file_name", "line_no", F.explode(word_occurrences("value")).alias("word", "occurrences")
    )
    (
        rows.withColumn("part", word_part("word"))
        .hint("rebalance", "part")
        .sortWithinPartitions("part", "word", "line_id")
        .write.partitionBy("part")
        .parquet(path)
    )


def lines_with(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The lines that hold ``word``, in whatever case and encoding it is given."""
    wanted = F.lit(normal_form(word))
    index = spark.read.parquet(path)
    return index.where((F.col("part") == word_part(wanted)) & (F.col("word") == wanted)).select(COLUMNS)


def text_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole index of the text lines, as written."""
    path = work_path(spark, "text_search_index")
    write_index(read_text_lines(spark, tables_dir), path)
    return spark.read.parquet(path).select(COLUMNS)


#: Reference query (DuckDB dialect).
TEXT_SEARCH_INDEX_SQL = r"""
SELECT word, line_id, file_name, line_no, count(*) AS occurrences
FROM (SELECT line_id, file_name, line_no,
             unnest(regexp_extract_all(nfc_normalize(lower(value)), '[\p{L}\p{M}\p{N}]+')) AS word
      FROM text_lines)
GROUP BY ALL
"""
