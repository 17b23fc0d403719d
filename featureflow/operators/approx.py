"""Approximate aggregates with stated error bounds.

All are mergeable sketches, aggregated partially before the shuffle, so memory per
group is bounded by the sketch size and a hot group is no harder than a small one.

* quantiles: ``percentile_approx`` with accuracy A has rank error at most n / A;
* distinct counts: HyperLogLog++ with a chosen relative standard deviation;
* frequent items: the frequent-items sketch behind ``approx_top_k``, whose count
  error is at most about 3.5 N / (0.75 x map size) for N items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank error 1/10,000 of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Sketch for per-group streaming state: up to 2^12 registers, within 5% at three standard deviations.
STATE_SKETCH_BITS = 12
# Items tracked by the frequent-items sketch: error about 2e-4 of all items.
TOP_K_TRACKED = 65_536


def quantiles(col: Column | str, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """array of values of ``col`` at the given probabilities (values from the data)."""
    return F.percentile_approx(col, list(probabilities), accuracy)


def distinct_estimate(col: Column | str, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(col, rsd)


def state_distinct_estimate(col: Column | str) -> Column:
    """Distinct count from a sketch that grows with its group, for state that holds many small ones."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, STATE_SKETCH_BITS))


def frequent_items(col: str, k: int, tracked: int = TOP_K_TRACKED) -> Column:
    """array<struct<item, count>> of the ``k`` most frequent values (sketched)."""
    return F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(tracked)})")
