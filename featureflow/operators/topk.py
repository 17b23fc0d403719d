"""Top-k rows per group.

``row_number() <= k`` over a window lets Spark plan a partial WindowGroupLimit
before the shuffle, so every map task forwards at most k rows per group and a group
holding a third of all rows costs the same as any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    group_by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with a 1-based rank.

    ``order`` must be a total order (end it with a key) so the result is unique.
    """
    w = Window.partitionBy(*group_by).orderBy(*order) if group_by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k
    )
