"""Parquet tables stored one per file (or folder) under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featureflow.sources.csv import read_parquet_stream


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; projections and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of table ``name``, those it has and those that come."""
    # As a pattern, since the file source takes a plain path for a folder and a table may be one file.
    folder, _, file = table_path(tables_dir, name).rpartition("/")
    return read_parquet_stream(
        spark, f"{folder}/{{{file}}}", schema, max_files_per_trigger=max_files_per_trigger
    )
