"""Link documents whose word n-gram sets overlap, and group what is linked.

Exact Jaccard join by prefix filtering. All shingles have one order, rare ones first; two
sets that overlap by the limit then share a shingle among the first few of each, so only
those prefixes are joined. Pairs from the join are dropped when their set sizes differ too
much (length filter), when too little is left after the shared shingle (positional filter),
or when the sets spread too differently over ranges of keys (suffix filter, a lower bound on
how many shingles they don't share). The rest are verified once per pair on the whole sets.

How rare a shingle is comes from a table of counters over all documents, one counter for many
shingles. Counters and the key make a total order whatever they count, so sharing them costs
speed at most, and their size doesn't grow with the data. A shingle whose counter is one is
in no other set and needn't be joined. Documents with equal sets are one item in the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.linking import linked_groups, only_wanted, shared_buckets
from featureflow.llm.words import window_keys, word_keys
from featureflow.session import stored

SHINGLE_WORDS = 4
#: Least overlap in percent: 100 * shared >= PERCENT * union.
PERCENT = 85

#: Makes the set of a text: distinct keys, evenly spread over 64 bits, sorted.
Shingles = Callable[[bytes | None], np.ndarray]
#: Takes pairs (a, b, a_doc_id, b_doc_id) and returns (a, b) of those whose sets overlap enough.
Compare = Callable[[DataFrame], DataFrame]

#: Counters of how frequent shingles are; 32 MB in all, moved in packed chunks.
_COUNTERS, _CHUNK = 1 << 24, 1 << 18
_MOST = np.iinfo(np.uint16).max
#: Ranges of shingle keys that the suffix filter compares.
_RANGES = 32
#: Sets that a task remembers to pass over their repeats.
_REMEMBERED = 1 << 20


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted keys.

    ASCII letters count as lower case. A text of fewer words is one shingle; without words
    the set is empty.
    """
    found = (text or b"").lower().split()
    return np.unique(window_keys(word_keys(found), min(words, len(found)))) if found else np.empty(0, np.uint64)


def _item(shingles: np.ndarray) -> int:
    """The id of a set, an integer of 64 bits."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)).astype(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def _described(docs: DataFrame, shingles_of: Shingles) -> DataFrame:
    """Each document's set and, in further rows, how frequent shingles are; one pass over the texts.

    (doc_id, item, size, spread) has a set's id, its size and its shingles per range of keys.
    (chunk, counts) has a task's counters, packed; chunk is null in rows of documents.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("item", pa.int64()), ("size", pa.int64()), ("spread", pa.list_(pa.int32())),
         ("chunk", pa.int32()), ("counts", pa.binary())]
    )

    def rows(**columns: list) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns.get(field.name, [None] * n), field.type) for field in schema], schema=schema
        )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.uint32)
        for batch in batches:
            items, sizes, spreads = [], [], []
            for text in batch.column(1):
                shingles = shingles_of(text.as_py())
                np.add.at(counts, _counter(shingles), np.uint32(1))
                items.append(_item(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                spreads.append(np.bincount((shingles >> np.uint64(59)).astype(np.int64), minlength=_RANGES))
            yield rows(doc_id=batch.column(0).to_pylist(), item=items, size=sizes, spread=spreads)
        chunks = np.minimum(counts, _MOST).astype(np.uint16).reshape(-1, _CHUNK)
        yield rows(chunk=list(range(len(chunks))), counts=[zstandard.compress(c.tobytes(), 1) for c in chunks])

    return _texts(docs).mapInArrow(
        describe, "doc_id long, item long, size long, spread array<int>, chunk int, counts binary"
    )


def _frequencies(described: DataFrame) -> np.ndarray:
    """The counters of all tasks, summed."""

    def unpacked(counts: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(counts), np.uint16)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(_CHUNK, np.uint32)
        for counts in rows["counts"]:
            total = np.minimum(total + unpacked(counts), _MOST)
        packed = zstandard.compress(total.astype(np.uint16).tobytes(), 1)
        return pd.DataFrame({"chunk": rows["chunk"][:1], "counts": [packed]})

    counted = described.where("chunk is not null").select("chunk", "counts")
    total = np.zeros((_COUNTERS // _CHUNK, _CHUNK), np.uint16)
    for row in counted.groupBy("chunk").applyInPandas(add, "chunk int, counts binary").collect():
        total[row.chunk] = unpacked(row.counts)
    return total.reshape(-1)


def _least(size: int, percent: int) -> int:
    """The fewest shingles of a set of this size that a similar set shares."""
    return (size * percent + 99) // 100


def _size_class(size: int) -> int:
    """The size rounded down to seven binary digits, so that a bucket holds few different ones."""
    spare = max(0, size.bit_length() - 7)
    return size >> spare << spare


def _prefixes(docs: DataFrame, counts: np.ndarray, shingles_of: Shingles, percent: int) -> DataFrame:
    """(key, id, info): each set's rarest shingles with the set's size class and position, packed."""
    frequencies = docs.sparkSession.sparkContext.broadcast(counts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, items, sizes, places = [], [], [], []
            for text in batch.column(1):
                shingles = shingles_of(text.as_py())
                n = len(shingles)
                if not n or (item := _item(shingles)) in seen:
                    continue
                if len(seen) >= _REMEMBERED:
                    seen.clear()
                seen.add(item)
                counted = frequencies.value[_counter(shingles)]
                order = np.lexsort((shingles, counted))[: n - _least(n, percent) + 1]
                place = np.flatnonzero(counted[order] > 1)
                keys.append(shingles[order[place]])
                items.append(np.full(len(place), item))
                sizes.append(np.full(len(place), _size_class(n)))
                places.append(place)
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(items), pa.int64()),
                     pa.array(np.concatenate(sizes), pa.int32()), pa.array(np.concatenate(places), pa.int32())],
                    names=["key", "id", "size", "place"],
                )

    found = _texts(docs).mapInArrow(cut, "key long, id long, size int, place int")
    return found.select("key", "id", (F.shiftleft(F.col("size").cast("long"), 32) + F.col("place")).alias("info"))


def similar_texts(docs: DataFrame, shingles_of: Shingles, percent: int, compare: Compare) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``, as its texts' sets overlap."""
    found = stored(_described(docs, shingles_of))
    described = found.where("chunk is null").drop("chunk", "counts")
    items = stored(
        described.where("item is not null")
        .groupBy("item")
        .agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("spread").alias("spread"))
    )

    def needed(a_size: Column, b_size: Column) -> Column:
        return (a_size + b_size) * percent / (100 + percent)

    def admits(a: Column, b: Column) -> Column:
        (a_size, a_place), (b_size, b_place) = [
            (F.shiftright(info, 32), info.bitwiseAND(F.lit(0xFFFFFFFF))) for info in (a, b)
        ]
        a_most, b_most = [size + F.floor(size / 64) for size in (a_size, b_size)]  # of the size class
        fit = (a_most * 100 >= b_size * percent) & (b_most * 100 >= a_size * percent)
        return fit & (F.least(a_most - a_place, b_most - b_place) >= needed(a_size, b_size) - 1e-6)

    def verify(pairs: DataFrame) -> DataFrame:
        def side(name: str) -> DataFrame:
            return items.select(
                F.col("item").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("doc_id", "size", "spread")]
            )

        unshared = F.aggregate(
            F.zip_with("a_spread", "b_spread", lambda a, b: F.abs(a - b)), F.lit(0), lambda x, y: x + y
        )
        size = F.col("a_size") + F.col("b_size")
        return compare(
            pairs.join(side("a"), "a")
            .join(side("b"), "b")
            .where(unshared <= size - 2 * needed(F.col("a_size"), F.col("b_size")) + 1e-6)
            .select("a", "b", "a_doc_id", "b_doc_id")
        )

    prefixes = _prefixes(docs, _frequencies(found), shingles_of, percent)
    groups = linked_groups(shared_buckets(prefixes), admits, verify)
    grouped = items.select("item", "doc_id").join(groups.withColumnRenamed("id", "item"), "item", "left").select(
        "item", "doc_id", F.coalesce("component", "item").alias("component")
    )
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        described.select("doc_id", F.col("size").alias("n_shingles"), "item")
        .join(grouped.join(first, "component").select("item", "component_id"), "item", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    The component is the smallest doc_id reachable by links, the document's own included.
    Null and empty texts are linked with nothing. Rows that share a doc_id are described
    each on its own; a null doc_id stays null.
    """

    def shingles(texts: DataFrame) -> DataFrame:
        def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = [shingle_set(text.as_py(), words).view(np.int64) for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "set"]
                )

        return _texts(texts).mapInArrow(make, "doc_id long, set array<long>")

    def compare(pairs: DataFrame) -> DataFrame:
        likely = stored(pairs)
        wanted = likely.select(F.col("a_doc_id").alias("doc_id")).union(likely.select("b_doc_id")).distinct()
        sets = shingles(only_wanted(docs.select("doc_id", "text"), "doc_id", wanted))
        shared = F.size(F.array_intersect("a_set", "b_set"))
        return (
            likely.join(sets.select(F.col("doc_id").alias("a_doc_id"), F.col("set").alias("a_set")), "a_doc_id")
            .join(sets.select(F.col("doc_id").alias("b_doc_id"), F.col("set").alias("b_set")), "b_doc_id")
            .where(shared * 100 >= (F.size("a_set") + F.size("b_set") - shared) * percent)
            .select("a", "b")
        )

    return similar_texts(docs, partial(shingle_set, words=words), percent, compare)


def drop_similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest doc_id."""
    gone = similar_documents(docs, words, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[f"`{name}`" for name in docs.columns])


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Set size and group of every document."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
