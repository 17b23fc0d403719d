"""Readers: parquet tables, header CSV (bounded and streaming), text lines, JDBC."""

from featureflow.sources.csv import (
    read_csv_stream,
    read_header_csv,
    read_parquet_stream,
)
from featureflow.sources.jdbc import read_jdbc, schema_report
from featureflow.sources.tables import read_table, table_path
from featureflow.sources.text import read_lines, read_lines_stream

__all__ = [
    "read_csv_stream",
    "read_header_csv",
    "read_jdbc",
    "read_lines",
    "read_lines_stream",
    "read_parquet_stream",
    "read_table",
    "schema_report",
    "table_path",
]
