"""Connected groups of similar items, found through shared buckets.

Items that may be similar share a bucket. Joining every pair within a bucket grows with the
square of its size, so each item is first compared with its bucket's leader only. What that
joins needs no further look; then the pairs that still lie in different groups and may be
similar are compared, all of them. The groups are the same as if every pair had been compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureflow.session import stored

Verify = Callable[[DataFrame], DataFrame]
Admits = Callable[[Column, Column], Column]

#: Rounds in which buckets are compared with a leader only.
ROUNDS = 2


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every linked id; the component is its smallest id.

    ``links`` has integer columns a and b. Each pass points the neighbours of every id to the
    smallest one known, first the larger neighbours, then all the others (the large-star and
    small-star steps of distributed union-find); the passes needed grow with the logarithm of
    the longest chain. Every pass is stored.
    """

    def pointed(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return edges.join(least, "a")

    def kept(edges: DataFrame) -> DataFrame:
        return edges.where("a > b").distinct()

    edges = stored(kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    state = None
    while True:
        # The sum of hashes is taken in decimals, which don't overflow.
        found = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if tuple(found) == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = tuple(found)
        both = edges.union(edges.select("b", "a"))
        edges = kept(pointed(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        near = pointed(edges)
        edges = stored(kept(near.select("a", F.col("least").alias("b")).union(near.select("b", "least"))))


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of (key, id, info) whose bucket holds two items or more, stored."""
    around = Window.partitionBy("key")
    return stored(
        buckets.withColumn("first", F.min("id").over(around))
        .withColumn("last", F.max("id").over(around))
        .where("first < last")
        .select("key", "id", "info")
    )


def _around(rows: DataFrame, keys: list[str], *found: Column) -> DataFrame:
    """``rows`` with aggregates over all rows of the same keys; large groups stay spread out."""
    return rows.join(rows.groupBy(*keys).agg(*found), keys)


def _several(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose group holds two components or more."""
    ends = F.min("component").alias("first"), F.max("component").alias("last")
    return _around(rows, keys, *ends).where("first < last").drop("first", "last")


def linked_groups(shared: DataFrame, admits: Admits, verify: Verify) -> DataFrame:
    """(id, component) for the items that verified links join with others.

    ``shared`` has key, id and info, all integers. The high half of info is the item's kind,
    the low half its rank in the bucket. ``admits`` says from two infos whether a pair may be
    similar; a lower rank never admits less. ``verify`` takes pairs (a, b), a < b, and returns
    those that are similar; it sees each pair once.

    An item of the lowest rank leads its bucket. After ROUNDS, or when a round links nothing,
    the items still apart are compared one by one, but for those that no kind in their bucket
    admits even at its lowest rank.
    """
    links = tried = shared.sparkSession.createDataFrame([], "a long, b long")
    apart = shared.withColumn("component", F.col("id"))

    def verified(pairs: DataFrame) -> DataFrame:
        nonlocal links, tried
        pairs = stored(pairs.distinct().join(tried, ["a", "b"], "left_anti"))
        found = stored(verify(pairs).select("a", "b"))
        links, tried = links.union(found), tried.union(pairs)
        return found

    for turn in range(ROUNDS):
        rank = F.col("info").bitwiseAND(F.lit(0xFFFFFFFF))
        leader = F.min(F.struct(rank, F.xxhash64("id", F.lit(turn)), "id", "info", "component")).alias("leader")
        pairs = (
            _around(apart, ["key"], leader)
            .where(F.col("component") != F.col("leader.component"))
            .where(admits(F.col("leader.info"), F.col("info")))
            .select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b"))
        )
        if verified(pairs).isEmpty():
            break
        placed = apart.drop("component").join(components(links), "id", "left")
        apart = stored(_several(placed.withColumn("component", F.coalesce("component", "id")), ["key"]))

    kinds = apart.groupBy("key", F.shiftright("info", 32).alias("partner")).agg(F.min("info").alias("best"))
    kind = F.shiftright("info", 32)
    bucket = ["key", "small", "large"]
    able = stored(
        _several(
            apart.join(kinds, "key")
            .where(admits(F.col("info"), F.col("best")))
            .withColumn("small", F.least(kind, "partner"))
            .withColumn("large", F.greatest(kind, "partner"))
            .select(*bucket, kind.alias("kind"), "id", "info", "component"),
            bucket,
        )
    )
    one = able.where("kind = small").select(*bucket, "component", F.col("id").alias("x"), F.col("info").alias("x_info"))
    two = able.where("kind = large").select(
        *bucket, F.col("component").alias("other"), F.col("id").alias("y"), F.col("info").alias("y_info")
    )
    parts = (
        one.select(*bucket, "component")
        .distinct()
        .join(two.select(*bucket, "other").distinct(), bucket)
        .where("component < other or (small < large and component > other)")
    )
    verified(
        parts.join(one, [*bucket, "component"])
        .join(two, [*bucket, "other"])
        .where(admits(F.col("x_info"), F.col("y_info")))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )
    return components(links)


#: Bits of the map that stands for a set of keys; as a broadcast, 1 MB whatever the set.
_MAP_BITS = 1 << 23


def only_wanted(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, a table of that one column without repeats.

    A bit map of the wanted keys' hashes goes to all tasks first, so that few other rows are
    shuffled for the join.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(_MAP_BITS)) + 1
    maps = wanted.groupBy(F.bitmap_bucket_number(slot).alias("_map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")
    )
    place = F.bitmap_bit_position(F.col("_slot"))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (
        rows.withColumn("_slot", slot)
        .withColumn("_map", F.bitmap_bucket_number("_slot"))
        .join(F.broadcast(maps), "_map")
        .where(F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1)
        .select(*[rows[f"`{name}`"] for name in rows.columns])
        .join(wanted, key, "left_semi")
    )
