"""Feature transforms: min-max scaling, level dictionaries, one-hot blocks, buckets.

Fitting works on many fields at once: one aggregation for all minima and maxima,
one unpivot + group-by for the level counts of every categorical field. What comes
back to the driver is bounded by the schema (two numbers per field, one entry per
level), never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bedroom buckets: below 3, 3 to 4, 5 or more.
BEDROOM_SPLITS = (3, 5)


def bucketize(col: Column | str, splits: Sequence[float]) -> Column:
    """Bucket index as a double: 0 below splits[0], i for splits[i-1] <= x < splits[i].

    NULL stays NULL. The outer bounds are open (-inf and +inf), so negatives fall in
    bucket 0.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit(None).cast("double"))
    for i, s in enumerate(splits):
        expr = expr.when(c < F.lit(s), F.lit(float(i)))
    return expr.otherwise(F.lit(float(len(splits))))


# ---------------------------------------------------------------- min / max


@dataclass(frozen=True)
class Range:
    low: int | float
    high: int | float


def min_max_stats(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row: ``n_rows`` and ``min_<f>``/``max_<f>`` for every field, in one pass."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in fields:
        aggs += [F.min(f).alias(f"min_{f}"), F.max(f).alias(f"max_{f}")]
    return df.agg(*aggs)


def min_max_long(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``feature, n_rows, min_value, max_value`` with one row per field."""
    stats = min_max_stats(df, fields)
    pairs = ", ".join(f"'{f}', `min_{f}`, `max_{f}`" for f in fields)
    return stats.selectExpr(
        "n_rows", f"stack({len(fields)}, {pairs}) as (feature, min_value, max_value)"
    ).select("feature", "n_rows", "min_value", "max_value")


def fit_ranges(df: DataFrame, fields: Sequence[str]) -> dict[str, Range]:
    """Minimum and maximum per field (a single small row comes back)."""
    row = min_max_stats(df, fields).first()
    return {f: Range(row[f"min_{f}"], row[f"max_{f}"]) for f in fields}


def min_max_scaled(col: Column | str, r: Range) -> Column:
    """(x - min) / (max - min), or 0.5 for a constant field; no clipping."""
    c = F.col(col) if isinstance(col, str) else col
    if r.low is None or r.high is None:
        return F.lit(None).cast("double")
    if r.high == r.low:
        return F.when(c.isNotNull(), F.lit(0.5))
    return (c.cast("double") - F.lit(float(r.low))) / F.lit(float(r.high - r.low))


# ---------------------------------------------------------------- level dictionaries


def level_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``field, level, frequency`` over all rows; NULL cells are not levels.

    The unpivot (one Expand, no per-row arrays) fans each row out once per field,
    and the partial aggregation before
    the shuffle folds that back to one row per distinct level per task, so a level
    held by a third of all rows costs no more than any other.
    """
    texts = df.select(*[F.col(f).cast("string").alias(f) for f in fields])
    long = texts.unpivot([], list(fields), "field", "level")
    return (
        long.where(F.col("level").isNotNull())
        .groupBy("field", "level")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def level_index(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``field, level, frequency, level_index``: 0 for the most frequent level.

    Ties go to the smaller text in code-point order (UTF-8 byte order). The window
    runs over the aggregated levels of one field, so its size is the field's
    cardinality, not its row count.
    """
    w = Window.partitionBy("field").orderBy(F.desc("frequency"), F.asc("level"))
    return level_counts(df, fields).withColumn(
        "level_index", (F.row_number().over(w) - 1).cast("int")
    )


@dataclass(frozen=True)
class Levels:
    """Ordered levels of one categorical field; position = level index.

    ``index_col`` names a column that already holds the level index (for example in
    a prepared table); otherwise the index is looked up from the field's text.
    """

    field: str
    levels: tuple[str, ...]
    index_col: str | None = None

    @property
    def width(self) -> int:
        """One-hot width: levels minus one (the last level is all zeros)."""
        return len(self.levels) - 1

    def index_of(self, col: Column | str | None = None) -> Column:
        """Level index of the cell's text; NULL for NULL or unseen text."""
        c = F.col(col or self.field) if not isinstance(col, Column) else col
        pairs = []
        for i, level in enumerate(self.levels):
            pairs += [F.lit(level), F.lit(i)]
        return F.try_element_at(F.create_map(*pairs), c) if pairs else F.lit(None).cast("int")

    def index(self) -> Column:
        """The level index: the prepared column when there is one, else a lookup."""
        return F.col(self.index_col) if self.index_col else self.index_of()

    def bound_to(self, index_col: str) -> "Levels":
        return Levels(self.field, self.levels, index_col)

    def block(self) -> Column:
        """array<double> of ``width`` positions with 1.0 at the cell's index."""
        idx = self.index()
        return F.transform(
            F.sequence(F.lit(0), F.lit(self.width - 1)),
            lambda p: F.when(p == idx, F.lit(1.0)).otherwise(F.lit(0.0)),
        )


def fit_levels(df: DataFrame, fields: Sequence[str]) -> dict[str, Levels]:
    """The level dictionary of every field, for a model's feature vector.

    One aggregation pass. A model has a coefficient for each level and solves for all of
    them on the driver, so the dictionary is small against the model itself. Levels are in
    the order that :func:`level_index` gives.
    """
    found: dict[str, list[tuple[int, str]]] = {f: [] for f in fields}
    for r in level_counts(df, fields).collect():
        found[r["field"]].append((-r["frequency"], r["level"]))
    return {f: Levels(f, tuple(level for _, level in sorted(found[f]))) for f in fields}
