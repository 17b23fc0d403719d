"""Usage percentages computed from host samples.

CPU usage is the sampled load times 100 with no range check (a load of -1.0, the
probe's "not available", gives -100). Memory usage is the used share of total
memory in double arithmetic; a zero or missing total gives NULL instead of a
division error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic names that the two usage messages are routed to.
CPU_TOPIC = "cpu-monitor"
MEM_TOPIC = "mem-monitor"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cpu_pct(load: Column | str = "cpu_load") -> Column:
    """cpu_load x 100; NULL stays NULL and NaN stays NaN."""
    return _c(load) * F.lit(100.0)


def mem_pct(free: Column | str = "free_bytes", total: Column | str = "total_bytes") -> Column:
    """(total - free) / total x 100, NULL when either is NULL or the total is 0."""
    t = _c(total).cast("double")
    f = _c(free).cast("double")
    return F.when(t != 0, (t - f) / t * F.lit(100.0))


def is_finite(col: Column | str) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double."""
    c = _c(col)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def finite_or_null(col: Column | str) -> Column:
    """The value when finite, else NULL (so aggregates skip it)."""
    c = _c(col)
    return F.when(is_finite(c), c)
