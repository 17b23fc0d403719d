"""Row preparation: typed projections, completeness filters and repeatable splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.functions.parsing import lenient_int

TRAIN = "train"
TEST = "test"
# Split resolution: hash buckets per unit of train fraction.
SPLIT_BUCKETS = 10_000


def cast_lenient(df: DataFrame, fields: Sequence[str], bits: int = 32) -> DataFrame:
    """Replace each text field by its lenient integer reading in one projection."""
    wanted = set(fields)
    return df.select(
        *[lenient_int(c, bits).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def complete_rows(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep rows where every field is present (and not NaN for floating types)."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for f in fields:
        c = F.col(f)
        ok = c.isNotNull()
        if types.get(f) in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.where(cond)


def split_bucket(key: Column | str, seed: int) -> Column:
    """A bucket in [0, 10000) that depends only on ``seed`` and the key's text.

    The first 32 bits of md5(seed ':' key) make the side a function of the record
    itself, so it survives repartitioning, reordering and repeated rows, and rows
    with equal keys always land together.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(SPLIT_BUCKETS))


def side_of(key: Column | str, seed: int = 42, train_fraction: float = 0.7) -> Column:
    """'train' for about ``train_fraction`` of keys, else 'test'."""
    cut = int(round(train_fraction * SPLIT_BUCKETS))
    return F.when(split_bucket(key, seed) < cut, F.lit(TRAIN)).otherwise(F.lit(TEST))
