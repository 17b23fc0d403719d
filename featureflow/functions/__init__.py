"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from featureflow.functions.parsing import integer_part_text, is_na_marker, lenient_int
from featureflow.functions.telemetry import (
    CPU_TOPIC,
    MEM_TOPIC,
    cpu_pct,
    finite_or_null,
    is_finite,
    mem_pct,
)
from featureflow.functions.text import tokens

__all__ = [
    "CPU_TOPIC",
    "MEM_TOPIC",
    "cpu_pct",
    "finite_or_null",
    "integer_part_text",
    "is_finite",
    "is_na_marker",
    "lenient_int",
    "mem_pct",
    "tokens",
]
