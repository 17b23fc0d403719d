"""Header CSV sources, bounded and streaming.

Bounded loads keep every column as text (no inference), exactly as the raw files
hold it: 'NA' stays text and an empty cell is NULL. Streaming loads watch a staging
folder and parse each new file with a declared schema; a field that fails to parse
becomes NULL while the rest of the row survives (PERMISSIVE mode). Declared schemas
bind by position, not by header name. In staged files an unquoted empty field is
NULL and a quoted empty field ``""`` is the empty string. No text stands for NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Second-precision local times as staged files carry them, with an optional offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]"
# Spark reads this text as NULL. It is no character, so no text is lost, and with it a quoted
# empty field stays distinct from a missing one.
NULL_MARKER = "\uffff"


def read_header_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column as a string ('NA' stays text; an empty cell is NULL)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("nullValue", NULL_MARKER)
        .csv(path)
    )


def _csv_options(reader, schema: StructType, timestamp_format: str):
    return (
        reader.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("nullValue", NULL_MARKER)
        .option("timestampFormat", timestamp_format)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # Quoted text may hold line breaks, so a file is read by one task: land many small ones.
        .option("multiLine", True)
    )


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    max_files_per_trigger: int | None = None,
    with_file_name: bool = True,
    timestamp_format: str = TIMESTAMP_FORMAT,
) -> DataFrame:
    """Stream the CSV files landing in ``folder``, oldest first, with ``schema``.

    ``max_files_per_trigger=1`` replays files one per micro-batch (modification
    time order), which is what decides lateness for watermarked state.
    """
    reader = _csv_options(spark.readStream, schema, timestamp_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.csv(folder)
    if with_file_name:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream parquet files landing in ``folder`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
