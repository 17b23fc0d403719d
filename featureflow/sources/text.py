"""Text files as one row per line, with file name and 1-based line number.

Line numbers are computed without reading any file whole: each input split (file
block) numbers its own lines by their position in the scan, and a small per-block
table of line counts gives every block its offset within the file. Only that table
(one row per block) is shuffled; the lines themselves are joined to it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """``file_name, line_no, value`` for every line of the files under ``path``.

    Blank and whitespace-only lines are kept; the value is the line without its
    break. ``line_sep`` is the only break recognised, so a stray carriage return
    stays inside the value.
    """
    raw = (
        spark.read.option("lineSep", line_sep)
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_rid"),
        )
    )
    # Rows of one block are contiguous within one scan partition, so the distance
    # from the block's smallest row id is the line's position within the block.
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return raw.join(blocks, ["_path", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "value",
    )


def read_lines_stream(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Stream the lines of text files landing in ``folder`` (``file_name, value``)."""
    return (
        spark.readStream.option("lineSep", line_sep)
        .text(folder)
        .select(F.col("_metadata.file_name").alias("file_name"), "value")
    )
