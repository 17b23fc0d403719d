"""Running totals over large ordered groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    rows: DataFrame, group: str, chunk: Column, order: list[str], value: str, name: str
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one in its group.

    ``chunk`` is an integer that never falls along ``order`` within a group. Rows are summed
    inside each (group, chunk), and the chunks' totals, one short row each, are summed
    before them; so a group that holds most rows is still spread over all tasks.
    Null groups are a group of their own.
    """
    rows = rows.withColumn("_chunk", chunk)
    totals = rows.groupBy(F.col(group).alias("_group"), F.col("_chunk").alias("_at")).agg(
        F.sum(value).alias("_sum")
    )
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "_group", "_at", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")
    )
    inside = (
        Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_chunk") == F.col("_at")))
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_group", "_at", "_before", "_inside", "_chunk")
    )
